"""The cleansing projection and reports built on it.

``cleanse_retail`` repairs seven of the eight raw columns in a single
projection: no shuffle, no Python, one output row per input row.  The other
functions here audit what the repair does.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwash.functions import patterns as P
from ledgerwash.functions import rules as R
from ledgerwash.schemas import CLEANSED_COLUMNS
from ledgerwash.session import materialize, new_run_dir
from ledgerwash.sources.tables import write_routes


def cleansed_expressions() -> list[Column]:
    """The eight cleansed columns, in published order, over raw columns.

    Raw names resolve case-insensitively, as in the source files.
    """
    return [
        R.clean_description("Description").alias("description"),
        R.clean_customer_id("CustomerID").alias("customerid"),
        F.col("Country").alias("country"),
        R.parse_invoice_date("InvoiceDate").alias("timestamp"),
        R.clean_invoice_no("InvoiceNo").alias("invoiceno"),
        R.make_non_negative("Quantity").alias("quantity"),
        R.make_non_negative("UnitPrice").alias("unitprice"),
        R.clean_stock_code("StockCode").alias("stockcode"),
    ]


def cleanse_retail(raw: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Repair raw invoice lines into the eight published columns.

    ``keep`` names raw columns to carry through unchanged after the eight,
    such as the landing columns ``file_name`` and ``landed_at``.
    """
    return raw.select(*cleansed_expressions(), *[F.col(k) for k in keep])


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case, keeping types, order and rows."""
    return df.toDF(*[c.lower() for c in df.columns])


def _text_pass(df: DataFrame) -> dict[str, Column]:
    """One more application of the text repairs to already cleansed columns."""
    return {
        "description": R.clean_description(F.col("description")),
        "invoiceno": R.clean_invoice_no(F.col("invoiceno")),
        "stockcode": R.clean_stock_code(F.col("stockcode")),
    }


def cleanse_fixpoint(raw: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Apply the text repairs until no row changes; count passes per row.

    Pass 1 is ``cleanse_retail``.  A row that one more pass would not change
    is final, and stays final, because the repairs are deterministic per
    row.  Each round therefore computes, in one projection, the next pass and
    whether it changes the row, and writes every row once under ``work_dir``
    (by default a fresh folder below the session's shared checkpoint
    folder): settled rows to one route, changed rows (the frontier) to the
    other.  Only the frontier, usually a handful of rows, is read into the
    next round, and writing it cuts the lineage.

    ``passes`` is the number of the last pass that changed the row (1 when
    only the first pass did, or nothing did).  Every repair that changes a text
    shortens it or settles it, so the frontier empties.
    """
    spark = raw.sparkSession
    root = work_dir or new_run_dir(spark, "cleanse_fixpoint")
    current = cleanse_retail(raw).withColumn("passes", F.lit(1))
    columns = [*CLEANSED_COLUMNS, "passes"]
    settled: list[DataFrame] = []
    for number in count(2):
        nxt = _text_pass(current)
        changed = F.lit(False)
        for name, expr in nxt.items():
            changed = changed | ~expr.eqNullSafe(F.col(name))
        stepped = current.select(
            *[F.when(changed, nxt[c]).otherwise(F.col(c)).alias(c) if c in nxt else F.col(c)
              for c in CLEANSED_COLUMNS],
            F.when(changed, F.lit(number)).otherwise(F.col("passes")).alias("passes"),
            F.when(changed, F.lit("frontier")).otherwise(F.lit("settled")).alias("step"),
        )
        routes = write_routes(spark, stepped, F.col("step"), {"settled": columns, "frontier": columns},
                              f"{root}/round-{number}")
        settled.append(routes["settled"])
        if routes["frontier"].isEmpty():
            break
        current = routes["frontier"]
    result = settled[0]
    for part in settled[1:]:
        result = result.unionByName(part)
    return result


def recover_descriptions(raw: DataFrame) -> DataFrame:
    """Cleansed rows whose missing descriptions come from their stock code.

    A line that has no description, or only the placeholder, gets the one that
    most lines with its repaired stock code have; the least text wins a tie.
    Unknown codes and codes without any description keep the repair's filler.
    """
    lacks = F.col("Description").isNull() | (F.col("Description") == "?")
    rows = cleanse_retail(raw.withColumn("lacks", lacks), keep=["lacks"])
    known = rows.where(~F.col("lacks") & (F.col("stockcode") != "00000"))
    counts = known.groupBy("stockcode", "description").agg(F.count(F.lit(1)).alias("lines"))
    usual = materialize(
        counts.groupBy("stockcode").agg(F.min_by("description", F.struct(-F.col("lines"), "description")).alias("usual")),
        "usual-descriptions",
    )
    best = F.when(F.col("lacks"), F.coalesce("usual", "description")).otherwise(F.col("description"))
    return rows.join(usual, "stockcode", "left").withColumn("description", best).select(*CLEANSED_COLUMNS)


def cleanse_change_counts(raw: DataFrame) -> DataFrame:
    """How many rows each rule changed, per output column, in one pass."""
    originals = ["InvoiceNo", "StockCode", "Description", "Quantity", "UnitPrice", "InvoiceDate"]
    both = raw.select(*[F.col(c).alias(f"raw_{c.lower()}") for c in originals], *cleansed_expressions())

    def differs(name: str) -> Column:
        return F.count_if(~F.col(name).eqNullSafe(F.col(f"raw_{name}")))

    counts = {
        "invoiceno": differs("invoiceno"),
        "stockcode": differs("stockcode"),
        "description": differs("description"),
        "quantity": differs("quantity"),
        "unitprice": differs("unitprice"),
        "customerid": F.count_if(F.col("customerid") == F.lit(P.UNKNOWN_CUSTOMER)),
        "timestamp": F.count_if(F.col("raw_invoicedate").isNotNull() & F.col("timestamp").isNull()),
        "country": F.lit(0).cast("bigint"),
    }
    agg = both.agg(*[v.alias(f"n_{k}") for k, v in counts.items()])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("column_name"), F.col(f"n_{k}").cast("bigint").alias("changed"))
        for k in counts
    ])))


def stock_code_repairs(raw: DataFrame) -> DataFrame:
    """Each raw stock code the repair changes, its repaired code and line count.

    Lines are counted per raw code first (a partial, map-side aggregation),
    so the rule runs once per distinct code rather than once per line.
    """
    per_code = (
        raw.where(F.col("StockCode").isNotNull())
        .groupBy(F.col("StockCode").alias("raw_code")).agg(F.count(F.lit(1)).alias("rows"))
    )
    repaired = per_code.select("raw_code", R.clean_stock_code("raw_code").alias("fixed"), "rows")
    return repaired.where(F.col("fixed") != F.col("raw_code")).select(
        F.col("raw_code").alias("StockCode"), F.col("fixed").alias("stockcode"), "rows",
    )


# Failed checks a cleansed line can carry, in sorted order.
QUARANTINE_CHECKS = ["bad_invoice", "bad_price", "bad_quantity", "bad_stock_code", "bad_timestamp"]


def quarantine_reasons() -> Column:
    """Sorted list of the checks a cleansed line still fails."""
    conditions = {
        "bad_invoice": F.col("invoiceno").isNull() | ~F.col("invoiceno").rlike(P.SIX_DIGITS),
        "bad_price": F.col("unitprice").isNull(),
        "bad_quantity": F.col("quantity").isNull(),
        "bad_stock_code": F.col("stockcode").isNull() | (F.col("stockcode") == F.lit(P.UNKNOWN_CODE)),
        "bad_timestamp": F.col("timestamp").isNull(),
    }
    flagged = F.array(*[F.when(conditions[name], F.lit(name)) for name in QUARANTINE_CHECKS])
    return F.array_sort(F.filter(flagged, lambda x: x.isNotNull()))


def profile_before_after(raw: DataFrame) -> DataFrame:
    """Quantity and unit price statistics before and after the repair.

    One pass computes count, mean, min, max and negatives of the raw and the
    cleansed values of the same rows; four rows come out (stage x column).
    """
    series = {
        ("raw", "quantity"): F.col("Quantity").cast("double"),
        ("raw", "unitprice"): F.col("UnitPrice").cast("double"),
        ("cleansed", "quantity"): R.make_non_negative("Quantity").cast("double"),
        ("cleansed", "unitprice"): R.make_non_negative("UnitPrice").cast("double"),
    }
    values = raw.select(*[expr.alias(f"{s}__{c}") for (s, c), expr in series.items()])
    aggs = []
    for s, c in series:
        v = F.col(f"{s}__{c}")
        aggs += [
            F.count(v).alias(f"{s}__{c}__count"), F.avg(v).alias(f"{s}__{c}__mean"),
            F.min(v).alias(f"{s}__{c}__min"), F.max(v).alias(f"{s}__{c}__max"),
            F.count_if(v < 0).alias(f"{s}__{c}__negatives"),
        ]
    wide = values.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(
            F.lit(s).alias("stage"), F.lit(c).alias("column_name"),
            F.col(f"{s}__{c}__count").alias("count"), F.col(f"{s}__{c}__mean").alias("mean"),
            F.col(f"{s}__{c}__min").alias("min"), F.col(f"{s}__{c}__max").alias("max"),
            F.col(f"{s}__{c}__negatives").alias("negatives"),
        )
        for s, c in series
    ])))
