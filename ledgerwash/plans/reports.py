"""One function per named report or job over a folder of Parquet tables.

Each takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir/<table>.parquet`` and returns a DataFrame.  Jobs that publish
write under a fresh folder below the session's shared ``spark.checkpoint.dir``
and return the rows they leave in their table.

Tables:

* ``invoice_lines`` - raw invoice lines as landed, with ``file_name`` and
  ``landed_at``.
* ``landed_csv`` - lines of raw CSV export files from the manual channel.
* ``export_csv`` - lines of the cleansed CSV parts awaiting the warehouse load.
* ``published_lines`` - the warehouse table as the previous run left it.
* ``load_log`` - earlier load attempts of landed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwash.functions import patterns as P
from ledgerwash.functions import rules as R
from ledgerwash.operators import (
    activity, audit, baskets, boxplot, cleanse, customers, demand, dependencies, misspellings, prices, profile, returns, validate,
)
from ledgerwash.plans import jobs
from ledgerwash.schemas import (
    CLEANSED_COLUMNS, CLEANSED_SCHEMA, NUMERIC_SOURCE_COLUMNS, PUBLISHED_SCHEMA, SOURCE_COLUMNS,
)
from ledgerwash.session import case_sensitive_session, materialize, new_name, new_run_dir
from ledgerwash.sources import csv_files, csv_lines, tables

BOX_COLUMNS = ["Quantity", "UnitPrice"]
PREVIEW_ROWS = 20
SORTED_DISTINCT_ROWS = 38
TOP_DESCRIPTIONS = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``data_dir/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw invoice lines of ``data_dir``."""
    return read_table(spark, data_dir, "invoice_lines")


def _pair(spark: SparkSession, data_dir: str, source: str, target: str, expr) -> DataFrame:
    """A stored column beside its repair, also when their names differ only in case."""
    session = case_sensitive_session(spark) if source.lower() == target.lower() else spark
    return invoice_lines(session, data_dir).select(F.col(source), expr.alias(target))


# Cleansing rules, one column at a time: the stored value and its repair.

def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored invoice date text beside the UTC timestamp parsed from it."""
    return _pair(spark, data_dir, "InvoiceDate", "timestamp", R.parse_invoice_date("InvoiceDate"))


def clean_invoice_no(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored invoice number beside it with the cancellation C removed and spaces trimmed."""
    return _pair(spark, data_dir, "InvoiceNo", "invoiceno", R.clean_invoice_no("InvoiceNo"))


def fix_quantity_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored quantity beside its non-negative repair."""
    return _pair(spark, data_dir, "Quantity", "QuantityUpdate", R.make_non_negative("Quantity"))


def fix_price_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored unit price beside its non-negative repair."""
    return _pair(spark, data_dir, "UnitPrice", "unitprice", R.make_non_negative("UnitPrice"))


def truncate_code_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored stock code beside it cut to six characters when it ends in two letters."""
    return _pair(spark, data_dir, "StockCode", "stockcode", R.truncate_code_suffix("StockCode"))


def uppercase_code_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored stock code beside it with a lower-case suffix letter upper-cased."""
    return _pair(spark, data_dir, "StockCode", "stockcode", R.uppercase_code_suffix("StockCode"))


def default_invalid_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored stock code beside it, or 00000 when it is in no accepted format."""
    return _pair(spark, data_dir, "StockCode", "stockcode", R.default_invalid_code("StockCode"))


def clean_stock_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored stock code beside the fully repaired code."""
    return _pair(spark, data_dir, "StockCode", "stockcode", R.clean_stock_code("StockCode"))


def clean_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored float customer number beside its text form, 00000 when unknown."""
    return _pair(spark, data_dir, "CustomerID", "customerid", R.clean_customer_id("CustomerID"))


def fill_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored description beside it with NULL and ? replaced by No Description."""
    return _pair(spark, data_dir, "Description", "description", R.fill_placeholder("Description"))


def strip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored description beside it without apostrophes and double quotes."""
    return _pair(spark, data_dir, "Description", "description", R.strip_quotes("Description"))


def clean_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored description beside the fully repaired text."""
    return _pair(spark, data_dir, "Description", "description", R.clean_description("Description"))


def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines with every column name in lower case."""
    return cleanse.lowercase_columns(invoice_lines(spark, data_dir))


def cleanse_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published product: eight cleansed columns per raw line."""
    return cleanse.cleanse_retail(invoice_lines(spark, data_dir))


def cleanse_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed lines after repeating the text repairs until no row changes, with the pass count."""
    return cleanse.cleanse_fixpoint(invoice_lines(spark, data_dir))


def cleanse_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each rule changed, per output column: an audit of the repair."""
    return cleanse.cleanse_change_counts(invoice_lines(spark, data_dir))


def stock_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw stock code the repair changes, its repaired code and how many lines carry it."""
    return cleanse.stock_code_repairs(invoice_lines(case_sensitive_session(spark), data_dir))


def profile_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and unit price statistics of the raw and the cleansed values."""
    return cleanse.profile_before_after(invoice_lines(spark, data_dir))


# Filters over the raw lines.

def filter_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines without a customer, for inspection."""
    return validate.filter_null(invoice_lines(spark, data_dir), "CustomerID")


def filter_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with a negative quantity, for inspection."""
    return validate.filter_negative(invoice_lines(spark, data_dir), "Quantity")


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose description is only the ? placeholder."""
    return validate.filter_equals(invoice_lines(spark, data_dir), "Description", P.PLACEHOLDER)


def filter_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose invoice number is exactly six digits."""
    return validate.filter_regex(invoice_lines(spark, data_dir), "InvoiceNo", P.SIX_DIGITS)


def filter_not_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose invoice number is not exactly six digits."""
    return validate.filter_not_regex(invoice_lines(spark, data_dir), "InvoiceNo", P.SIX_DIGITS)


def filter_no_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose stock code fits no accepted format, i.e. what the repair must handle."""
    return validate.filter_no_format(invoice_lines(spark, data_dir), "StockCode", [P.FIVE_DIGITS, P.ENDS_DIGITS_LETTER])


def sql_not_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invalid-invoice filter written as parameterised SQL over a session view."""
    return validate.sql_not_regex(spark, invoice_lines(spark, data_dir), "invoice_lines_view", "InvoiceNo", P.SIX_DIGITS)


# Validation counts.

def negative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative values per numeric raw column."""
    return validate.negative_counts(invoice_lines(spark, data_dir), NUMERIC_SOURCE_COLUMNS)


def format_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice numbers matching, breaking or missing each invoice format, in one pass."""
    checks = {"six_digits": P.SIX_DIGITS, "cancel_prefix": P.CANCEL_PREFIX}
    return validate.format_conformance(invoice_lines(spark, data_dir), "InvoiceNo", checks)


def format_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per raw stock-code shape, plus the total they reconcile with."""
    return validate.format_breakdown(invoice_lines(spark, data_dir), "StockCode")


def distinct_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct stock codes with a two-letter suffix."""
    return validate.distinct_violations(invoice_lines(spark, data_dir), "StockCode", P.ENDS_DIGITS_TWO_LETTERS)


def post_clean_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defects left after cleansing, one count per check, to confirm the repair."""
    return validate.post_clean_checks(cleanse.cleanse_retail(invoice_lines(spark, data_dir)))


# Profiles of the raw lines.

def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of the raw lines."""
    return profile.profile_shape(invoice_lines(spark, data_dir))


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names, types and nullability of the raw lines, as rows."""
    return profile.profile_schema(spark, invoice_lines(spark, data_dir))


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max per source column; text keeps text bounds."""
    return profile.profile_describe(invoice_lines(spark, data_dir), SOURCE_COLUMNS)


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, approximate quartiles and max per numeric column."""
    return profile.profile_summary(invoice_lines(spark, data_dir), NUMERIC_SOURCE_COLUMNS)


def profile_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL values per column and whether the column is incomplete."""
    return profile.profile_non_null(invoice_lines(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL values per column."""
    return profile.profile_nulls(invoice_lines(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, row, non-NULL, NULL, distinct and negative counts per source column, in one pass."""
    return profile.column_profile(invoice_lines(spark, data_dir), SOURCE_COLUMNS)


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values per source column, NULL counted as one value."""
    return profile.distinct_count(invoice_lines(spark, data_dir), SOURCE_COLUMNS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated distinct values per source column, cheap at any scale."""
    return profile.approx_distinct_counts(invoice_lines(spark, data_dir), SOURCE_COLUMNS)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct countries, NULL included."""
    return profile.distinct_values(invoice_lines(spark, data_dir), "Country")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per distinct description, NULL as one group."""
    return profile.value_counts(invoice_lines(spark, data_dir), "Description")


def sorted_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 38 distinct countries in ascending order, NULL first."""
    return profile.sorted_distinct(invoice_lines(spark, data_dir), "Country", SORTED_DISTINCT_ROWS)


def top_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent raw descriptions with their line counts."""
    return profile.top_values(invoice_lines(spark, data_dir), "Description", TOP_DESCRIPTIONS)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quick look at 20 raw lines."""
    return profile.preview_rows(invoice_lines(spark, data_dir), PREVIEW_ROWS)


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot numbers for quantity and unit price: quartiles, fences, whiskers, outliers."""
    return boxplot.boxplot_stats(invoice_lines(spark, data_dir), BOX_COLUMNS, exact=True)


def approx_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers from approximate quartiles, cheap at scale."""
    return boxplot.boxplot_stats(invoice_lines(spark, data_dir), BOX_COLUMNS, exact=False)


def boxplot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines a box plot draws beyond its whiskers, reported and not removed."""
    return boxplot.boxplot_outliers(invoice_lines(spark, data_dir), BOX_COLUMNS, exact=True)


# Landing audits.

def file_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing: lines, distinct invoices and the invoice-time range."""
    return audit.file_line_counts(invoice_lines(spark, data_dir))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines stored more than once within a landing, with their number of copies."""
    return audit.duplicate_lines(invoice_lines(spark, data_dir))


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose invoice time is over a day behind what earlier landings already held."""
    return audit.late_lines(invoice_lines(spark, data_dir))


def load_status_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current load state of every file, to decide what a restarted run must load."""
    return audit.load_status_latest(invoice_lines(spark, data_dir), read_table(spark, data_dir, "load_log"))


# CSV text of landed files and export parts.

def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The header of every landed raw CSV file against the expected column list."""
    return csv_lines.header_check(read_table(spark, data_dir, "landed_csv"))


def csv_scan_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the landed raw CSV files, bound to columns by each file's own header."""
    return csv_lines.parse_landed_lines(read_table(spark, data_dir, "landed_csv"))


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the parts of a finished export; fails on any malformed line."""
    return csv_lines.read_export_strict(read_table(spark, data_dir, "loaded_csv"))


def export_part_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export part: header as expected, data lines, rejected lines, loadable."""
    return csv_lines.export_part_validation(read_table(spark, data_dir, "export_csv"))


# CSV folders.

def csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed lines written as a CSV folder in overwrite mode, then read back."""
    folder = f"{new_run_dir(spark, 'csv_write')}/retail_updated.csv"
    cleansed = cleanse.cleanse_retail(invoice_lines(spark, data_dir))
    csv_files.write_csv(cleansed, folder, mode="overwrite")
    return csv_files.read_csv_typed(spark, folder, CLEANSED_SCHEMA)


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed lines through a lossless CSV write and typed read."""
    folder = f"{new_run_dir(spark, 'csv_roundtrip')}/lines.csv"
    csv_files.write_csv(cleanse.cleanse_retail(invoice_lines(spark, data_dir)), folder, lossless=True)
    return csv_files.read_csv_typed(spark, folder, CLEANSED_SCHEMA, lossless=True)


def cleanse_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily cleansing job over the landed CSV files."""
    folder = f"{new_run_dir(spark, 'cleanse_to_csv')}/retail_updated.csv"
    return jobs.cleanse_to_csv(read_table(spark, data_dir, "landed_csv"), folder)


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and gross amount of each invoice in each landed export."""
    cleansed = cleanse.cleanse_retail(invoice_lines(spark, data_dir), keep=["file_name", "landed_at"])
    return audit.invoice_totals(cleansed)


def export_vs_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that a finished load left out of the table, and rows the table holds beyond it."""
    verdicts = csv_lines.parse_export_lines(read_table(spark, data_dir, "loaded_csv"))
    return audit.table_difference(verdicts, read_table(spark, data_dir, "loaded_lines"))


def recover_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed lines, with a missing description taken from other lines of the same stock code."""
    return cleanse.recover_descriptions(invoice_lines(spark, data_dir))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share at least one basket in a hundred, and how strongly each implies the other."""
    return baskets.basket_pairs(invoice_lines(spark, data_dir))


def net_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales, credits and net amount per country, each file's newest landing counted once."""
    return audit.net_sales_by_month(counted_lines(spark, data_dir))


def counted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines of each file's newest landing."""
    return audit.latest_landings(invoice_lines(spark, data_dir))


def sales_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's net sales as known at every month's end, to explain what late and repeated files changed."""
    return audit.sales_as_known(invoice_lines(spark, data_dir))


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cancelled line with the sale that it most likely reverses."""
    return returns.match_cancellations(counted_lines(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known customers in four segments by how recently, how often and for how much they buy."""
    return customers.customer_segments(read_table(spark, data_dir, "published_lines"))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the customers who first bought in a month come back in each later month."""
    return customers.retention_cohorts(counted_lines(spark, data_dir))


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the raw lines determine others, to see what can be checked or repaired from what."""
    return dependencies.column_dependencies(invoice_lines(spark, data_dir).select(*SOURCE_COLUMNS))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse table's sales as a price list with validity periods."""
    return prices.price_history(read_table(spark, data_dir, "published_lines"))


def off_price_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales charged at another price than the price list has for that product and day."""
    return prices.off_price_sales(counted_lines(spark, data_dir), price_history(spark, data_dir))


def unusual_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a product sold far more or far less than it usually does."""
    return demand.unusual_sales_days(counted_lines(spark, data_dir))


def near_identical_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions that differ in a single character: misspellings, or products that are easily confused."""
    return misspellings.near_identical_descriptions(read_table(spark, data_dir, "published_lines"))


def rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers, invoices and the typical price over the last 7, 28 and 364 days, from stored daily summaries."""
    daily = materialize(activity.daily_activity(read_table(spark, data_dir, "published_lines")), "daily-activity")
    return activity.rolling_activity(daily)


# Publishing to the warehouse table, which starts as published_lines.

def _start_table(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    """A fresh run folder and a warehouse table holding the previous run's rows."""
    root = new_run_dir(spark, job)
    table = new_name(job)
    tables.replace_table(spark, read_table(spark, data_dir, "published_lines"), table, root)
    return table, root


def table_truncate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse table after replacing all its rows with the cleansed lines."""
    table, root = _start_table(spark, data_dir, "retail_table")
    rows = jobs.widen_quantity(cleanse.cleanse_retail(invoice_lines(spark, data_dir)))
    tables.replace_table(spark, rows, table, root)
    return spark.table(table)


def load_cleansed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse table after loading the export parts, or unchanged if any line is bad."""
    table, root = _start_table(spark, data_dir, "retail_table")
    jobs.load_cleansed_table(spark, read_table(spark, data_dir, "export_csv"), table, root)
    return spark.table(table)


def load_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per export line after loading the good ones and quarantining the rest."""
    table, root = _start_table(spark, data_dir, "retail_table")
    quarantine = new_name("retail_rejects")
    return jobs.load_with_rejects(spark, read_table(spark, data_dir, "export_csv"), table, quarantine, root)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse table after the whole path from landed CSV through the export."""
    table, root = _start_table(spark, data_dir, "retail_table")
    landed = read_table(spark, data_dir, "landed_csv")
    jobs.full_refresh(spark, landed, table, root)
    return spark.table(table)


def partition_overwrite_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day-partitioned table after the batch replaced the days it contains."""
    root = new_run_dir(spark, "retail_by_day")
    table = new_name("retail_by_day")
    start = read_table(spark, data_dir, "published_lines").withColumn("day", R.utc_date("timestamp"))
    tables.create_partitioned_table(spark, start, table, root, ["day"])
    batch = cleanse.cleanse_retail(invoice_lines(spark, data_dir))
    jobs.publish_by_day(spark, batch, table)
    return spark.table(table).select(*CLEANSED_COLUMNS, "day")


def replace_relanded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-file table after each file's newest landing replaced its earlier lines."""
    root = new_run_dir(spark, "retail_by_file")
    table = new_name("retail_by_file")
    raw = invoice_lines(spark, data_dir)
    empty = cleanse.cleanse_retail(raw.limit(0), keep=["file_name", "landed_at"]).withColumn("file_key", jobs.file_key())
    tables.create_partitioned_table(spark, empty, table, root, ["file_key"])
    jobs.upsert_files(spark, raw, table)
    return spark.table(table).select(*CLEANSED_COLUMNS, "file_name", "landed_at")


def incremental_load_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleansed lines of landings the load log did not cover, as this run published them."""
    root = new_run_dir(spark, "retail_incremental")
    table, log_table = new_name("retail_incremental"), new_name("load_log")
    tables.replace_table(spark, read_table(spark, data_dir, "load_log"), log_table, root)
    start = read_table(spark, data_dir, "published_lines").select(
        *[F.col(c) for c in CLEANSED_COLUMNS],
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("timestamp").alias("landed_at"),
        F.lit("published").alias("landing_key"),
    )
    tables.create_partitioned_table(spark, start, table, root, ["landing_key"])
    return jobs.incremental_load(spark, invoice_lines(spark, data_dir), log_table, table)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleansed line with the checks it fails, from the table and the quarantine."""
    root = new_run_dir(spark, "retail_quarantine")
    table, quarantine = new_name("retail_clean"), new_name("retail_quarantine")
    jobs.route_quarantine(spark, invoice_lines(spark, data_dir), table, quarantine, root)
    clean = spark.table(table).withColumn("reasons", F.array().cast("array<string>"))
    failed = spark.table(quarantine).select(*CLEANSED_COLUMNS, "file_name", "reasons")
    return clean.unionByName(failed)


# The notebook's whole profiling session as one long report.

def notebook_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every summary, count, listing and plot statistic, as long rows.

    Columns: ``section``, ``item`` (a column, check or value), ``metric``
    and ``value`` (as text).  Each section is its own aggregate over the
    pruned columns it needs.  Listings hold every distinct value with its
    number of lines.
    """
    raw = invoice_lines(spark, data_dir)
    cleansed = cleanse.cleanse_retail(raw)
    sections = {
        "shape": (profile.profile_shape(raw).withColumn("item", F.lit("invoice_lines")), "item"),
        "schema": (profile.profile_schema(spark, raw), "column_name"),
        "columns": (profile.column_profile(raw, SOURCE_COLUMNS), "column_name"),
        "describe": (profile.profile_describe(raw, SOURCE_COLUMNS), "column_name"),
        "summary": (profile.profile_summary(raw, NUMERIC_SOURCE_COLUMNS), "column_name"),
        "invoice_formats": (format_conformance(spark, data_dir), "check"),
        "stock_code_shapes": (validate.format_breakdown(raw, "StockCode"), "shape"),
        "boxplot": (boxplot.boxplot_stats(raw, BOX_COLUMNS), "column_name"),
        "two_letter_codes": (profile.value_counts(
            raw.where(F.col("StockCode").rlike(P.ENDS_DIGITS_TWO_LETTERS)), "StockCode"), "StockCode"),
        "countries": (profile.value_counts(raw, "Country"), "Country"),
        "top_descriptions": (profile.value_counts(raw, "Description"), "Description"),
        "after_cleansing": (validate.post_clean_checks(cleansed), "check"),
        "before_after": (cleanse.profile_before_after(raw)
                         .withColumn("item", F.concat_ws(":", "stage", "column_name")), "item"),
    }
    parts = []
    for section, (df, key) in sections.items():
        metrics = [c for c in df.columns if c != key]
        melted = df.select(
            F.lit(section).alias("section"), F.col(key).cast("string").alias("item"),
            F.inline(F.array(*[
                F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value")) for m in metrics
            ])),
        )
        parts.append(melted)
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report
