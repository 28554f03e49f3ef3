"""The projections and built-in scalar functions the cleansing job is made of.

Each function shows one building block on the raw lines, as the job uses
it, with the stored input beside the result.  They run as plain Spark
expressions; the time functions are written so that results do not depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwash.functions import patterns as P
from ledgerwash.functions import rules as R
from ledgerwash.plans.reports import invoice_lines


def _date_parts():
    parts = F.split(F.col("InvoiceDate"), " ")
    return F.get(parts, 0), F.get(parts, 1)


# Projections.

def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the three columns the profiling inspects first."""
    return invoice_lines(spark, data_dir).select("InvoiceNo", "StockCode", "InvoiceDate")


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the parsed invoice time as a new column."""
    return invoice_lines(spark, data_dir).withColumns({"timestamp": R.parse_invoice_date("InvoiceDate")})


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the invoice date text once the time has been derived from it."""
    derived = invoice_lines(spark, data_dir).withColumns({"timestamp": R.parse_invoice_date("InvoiceDate")})
    return derived.drop("InvoiceDate")


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the invoice number column."""
    return invoice_lines(spark, data_dir).withColumnsRenamed({"InvoiceNo": "invoice_number"})


def sql_view_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw lines through a session view and SQL."""
    invoice_lines(spark, data_dir).createOrReplaceTempView("invoice_lines_data")
    return spark.sql("SELECT * FROM invoice_lines_data")


# Scalar functions.

def fn_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoice_lines(spark, data_dir).select("InvoiceDate", F.split("InvoiceDate", " ").alias("parts"))


def fn_array_item(spark: SparkSession, data_dir: str) -> DataFrame:
    day, time = _date_parts()
    return invoice_lines(spark, data_dir).select("InvoiceDate", day.alias("date_text"), time.alias("time_text"))


def fn_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    day, time = _date_parts()
    return invoice_lines(spark, data_dir).select("InvoiceDate", F.concat(day, F.lit(" "), time).alias("joined"))


def fn_concat_ws(spark: SparkSession, data_dir: str) -> DataFrame:
    code = F.col("StockCode")
    joined = F.concat_ws("", F.substring(code, 1, 5), F.upper(F.substring(code, -1, 1)))
    return invoice_lines(spark, data_dir).select("StockCode", joined.alias("joined"))


def fn_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    code = F.col("StockCode")
    return invoice_lines(spark, data_dir).select(
        "StockCode", F.substring(code, 1, 6).alias("first_six"), F.substring(code, -1, 1).alias("last_one"),
    )


def fn_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoice_lines(spark, data_dir).select("StockCode", F.upper("StockCode").alias("upper_code"))


def fn_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoice_lines(spark, data_dir).select("InvoiceNo", F.trim("InvoiceNo").alias("trimmed"))


def fn_regexp_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    replaced = F.regexp_replace("InvoiceNo", P.CANCEL_PREFIX_CAPTURE, "$1")
    return invoice_lines(spark, data_dir).select("InvoiceNo", replaced.alias("replaced"))


def fn_rlike(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoice_lines(spark, data_dir).select("StockCode", F.col("StockCode").rlike(P.ENDS_DIGITS_LOWER).alias("matches"))


def fn_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    day, _ = _date_parts()
    return invoice_lines(spark, data_dir).select("InvoiceDate", F.try_to_date(day, "M/d/yyyy").alias("invoice_day"))


def fn_date_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad the time token to HH:mm:ss; parsing and formatting share one zone."""
    _, time = _date_parts()
    padded = F.date_format(F.try_to_timestamp(time, F.lit("H:m[:s]")), "HH:mm:ss")
    return invoice_lines(spark, data_dir).select("InvoiceDate", padded.alias("time_text"))


def fn_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date and padded time joined, then parsed as UTC with an explicit offset."""
    day, time = _date_parts()
    date_text = F.date_format(F.try_to_date(day, "M/d/yyyy"), "yyyy-MM-dd")
    time_text = F.date_format(F.try_to_timestamp(time, F.lit("H:m[:s]")), "HH:mm:ss")
    text = F.concat(date_text, F.lit(" "), time_text, F.lit(" +0000"))
    return invoice_lines(spark, data_dir).select(
        "InvoiceDate", F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss Z")).alias("timestamp"),
    )


def fn_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    as_int = F.col("CustomerID").try_cast("int")
    return invoice_lines(spark, data_dir).select("CustomerID", as_int.alias("as_int"), as_int.cast("string").alias("as_text"))


def fn_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoice_lines(spark, data_dir).select("Quantity", F.try_multiply("Quantity", F.lit(-1)).alias("negated"))


def fn_case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    q = F.col("Quantity")
    sign = (F.when(q.isNull(), F.lit("missing")).when(q < 0, F.lit("negative"))
            .when(q == 0, F.lit("zero")).when(~(q < 0) & (q > 0), F.lit("positive")))
    return invoice_lines(spark, data_dir).select("Quantity", sign.alias("sign"))
