"""Profiling reports over a table: shape, schema, counts, statistics, listings.

Each report over many columns is a single aggregate, so the table is read
once per report, and every aggregate is split into a map-side partial and a
final merge.  Nothing is collected to the driver except the schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwash.operators._unpivot import per_column_report

# log2 of the number of HLL buckets per column in approx_distinct_counts:
# 2^14 buckets give about 0.8% relative standard error in about 16 KB.
HLL_LG_BUCKETS = 14
# Accuracy of percentile_approx; relative rank error is 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def _is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.NumericType)


def profile_shape(df: DataFrame) -> DataFrame:
    """Row count and column count."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
    )


def profile_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Column names, Spark type names and nullability, one row per column."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString().lower(), f.nullable)
        for i, f in enumerate(df.schema.fields)
    ]
    schema = "position int, column_name string, data_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)


def profile_non_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Non-NULL count per column and whether the column is incomplete."""
    columns = columns or df.columns
    report = per_column_report(df, columns, {
        "non_null": lambda c: F.count(F.col(c)),
        "rows": lambda c: F.count(F.lit(1)),
    })
    return report.select("column_name", "non_null", (F.col("non_null") < F.col("rows")).alias("incomplete"))


def profile_nulls(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NULL count per column (NaN, zero and empty text are values)."""
    columns = columns or df.columns
    return per_column_report(df, columns, {"nulls": lambda c: F.count_if(F.col(c).isNull())})


def _distinct_with_null(c: str) -> Column:
    """Exact distinct values, NULL counted as one more value when present.

    Spark normalizes NaN and -0.0 in distinct aggregation, so all NaNs are
    one value.
    """
    return F.count_distinct(F.col(c)) + F.coalesce(F.max(F.col(c).isNull().cast("int")), F.lit(0))


def distinct_count(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact number of distinct values per column, NULL counted as a value."""
    return per_column_report(df, columns, {
        "distinct_values": lambda c: _distinct_with_null(c).cast("bigint"),
        "with_null": lambda c: F.coalesce(F.max(F.col(c).isNull()), F.lit(False)),
    })


def _sketchable(df: DataFrame, name: str) -> Column:
    """The column in a type HLL sketches accept, equal values kept equal.

    Integers go in as they are.  Text goes in as a 64-bit hash, since sketches
    skip empty text, and so do other numbers, with -0.0 folded into 0.0 so equal numbers hash
    alike; a hash collision between two of them is vanishingly rare.
    """
    c = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return c
    if isinstance(dtype, T.StringType):
        return F.when(c.isNotNull(), F.xxhash64(c))
    return F.xxhash64(F.when(c == 0, F.lit(0).cast(dtype)).otherwise(c))


def approx_distinct_counts(df: DataFrame, columns: list[str], lg_buckets: int = HLL_LG_BUCKETS) -> DataFrame:
    """Estimated distinct non-NULL values per column, with an exact NULL flag.

    One HLL sketch per column, built on the executors and merged across
    partitions: memory is fixed per column however large the table.  Small
    counts are exact, since the sketch lists values until it fills.
    """
    return per_column_report(df, columns, {
        "approx_distinct": lambda c: F.coalesce(
            F.round(F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(df, c), lg_buckets))),
            F.lit(0),
        ).cast("bigint"),
        "exact_nulls": lambda c: F.coalesce(F.max(F.col(c).isNull()), F.lit(False)),
    })


def column_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Type, row, non-NULL, NULL, distinct and negative counts per column."""
    numeric = {c for c in columns if _is_numeric(df, c)}
    report = per_column_report(df, columns, {
        "rows": lambda c: F.count(F.lit(1)),
        "non_null": lambda c: F.count(F.col(c)),
        "distinct_values": lambda c: _distinct_with_null(c).cast("bigint"),
        "negatives": lambda c: (F.count_if(F.col(c) < 0) if c in numeric else F.lit(None)).cast("bigint"),
    })
    types = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(df.schema[c].dataType.simpleString()))])
    return report.select(
        "column_name",
        types[F.col("column_name")].alias("data_type"),
        "rows", "non_null",
        (F.col("rows") - F.col("non_null")).alias("nulls"),
        "distinct_values", "negatives",
    )


def profile_describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample stddev, min and max; text keeps text min and max.

    Numbers are never parsed out of text, and text is ordered by code point.
    """
    numeric = {c for c in columns if _is_numeric(df, c)}

    def num(fn):
        return lambda c: (fn(F.col(c).cast("double")) if c in numeric else F.lit(None)).cast("double")

    def text(fn):
        return lambda c: (fn(F.col(c)) if c not in numeric else F.lit(None)).cast("string")

    return per_column_report(df, columns, {
        "count": lambda c: F.count(F.col(c)),
        "mean": num(F.avg),
        "stddev": num(F.stddev_samp),
        "min_num": num(F.min),
        "max_num": num(F.max),
        "min_text": text(F.min),
        "max_text": text(F.max),
    })


def profile_summary(df: DataFrame, columns: list[str], accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Count, mean, stddev, min, approximate quartiles and max per column.

    Quartiles come from ``percentile_approx`` (a bounded-size sketch per
    column), so the report stays one cheap pass at any scale.
    """
    quarts = {
        c: F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy) for c in columns
    }
    report = per_column_report(df, columns, {
        "count": lambda c: F.count(F.col(c)),
        "mean": lambda c: F.avg(F.col(c).cast("double")),
        "stddev": lambda c: F.stddev_samp(F.col(c).cast("double")),
        "min": lambda c: F.min(F.col(c).cast("double")),
        "q": lambda c: quarts[c],
        "max": lambda c: F.max(F.col(c).cast("double")),
    })
    return report.select(
        "column_name", "count", "mean", "stddev", "min",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"),
        "max",
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value, NULL as one group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column, NULL included."""
    return df.select(column).distinct()


def sorted_distinct(df: DataFrame, column: str, n: int) -> DataFrame:
    """The first ``n`` distinct values ascending, NULL first, ranked from 1.

    Spark plans ``orderBy`` plus ``limit`` as a top-k that keeps at most
    ``n`` rows per partition, so only ``n`` rows ever meet in one task.
    """
    top = df.select(column).distinct().orderBy(F.col(column).asc_nulls_first()).limit(n)
    order = Window.orderBy(F.col(column).asc_nulls_first())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), column)


def top_values(df: DataFrame, column: str, n: int) -> DataFrame:
    """The ``n`` most frequent values with their row counts, ranked from 1.

    Ties go to the smaller value, NULL last.  Counting is a partial
    aggregation; the ranking is a top-k over the per-value counts.
    """
    counts = value_counts(df, column)
    order = [F.col("rows").desc(), F.col(column).asc_nulls_last()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), column, "rows")


def preview_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows, unchanged, in no defined order."""
    return df.limit(n)
