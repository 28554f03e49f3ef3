"""Row filters and validation counts for format and sign checks.

Filters keep every column and every repeated row.  Counting reports run all
their checks in one aggregate so a table is read once per report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwash.functions import patterns as P
from ledgerwash.operators._unpivot import per_column_report


def filter_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is NULL."""
    return df.where(F.col(column).isNull())


def filter_negative(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is below zero (NULL and NaN are not)."""
    return df.where(F.col(column) < 0)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose value equals ``value`` exactly."""
    return df.where(F.col(column) == F.lit(value))


def filter_regex(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose text matches ``pattern``: a search anywhere unless anchored."""
    return df.where(F.col(column).rlike(pattern))


def filter_not_regex(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose text does not match ``pattern``; NULL is in neither filter."""
    return df.where(~F.col(column).rlike(pattern))


def filter_no_format(df: DataFrame, column: str, patterns: list[str]) -> DataFrame:
    """Non-NULL rows that match none of ``patterns``."""
    matches_none = F.lit(True)
    for p in patterns:
        matches_none = matches_none & ~F.col(column).rlike(p)
    return df.where(matches_none)


def sql_not_regex(spark: SparkSession, df: DataFrame, view: str, column: str, pattern: str) -> DataFrame:
    """The same as ``filter_not_regex``, written as SQL over a session view.

    The pattern is bound as a named parameter, never pasted into the text.
    """
    df.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT * FROM `{view}` WHERE `{column}` NOT RLIKE :pattern",
        args={"pattern": pattern},
    )


def negative_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Values below zero per numeric column."""
    return per_column_report(df, columns, {"negatives": lambda c: F.count_if(F.col(c) < 0)})


def format_conformance(df: DataFrame, column: str, checks: dict[str, str]) -> DataFrame:
    """Matching, breaking and NULL rows for each named pattern, in one pass."""
    c = F.col(column)
    aggs = []
    for i, pattern in enumerate(checks.values()):
        aggs += [
            F.count_if(c.rlike(pattern)).alias(f"m{i}"),
            F.count_if(~c.rlike(pattern)).alias(f"b{i}"),
        ]
    aggs.append(F.count_if(c.isNull()).alias("nulls"))
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(f"m{i}").alias("matching"),
                 F.col(f"b{i}").alias("breaking"), F.col("nulls").alias("nulls"))
        for i, name in enumerate(checks)
    ])))


# Raw stock-code shapes, tested in this order; the first that fits wins.
STOCK_CODE_SHAPES = {
    "five_digits": P.FIVE_DIGITS,
    "upper_suffix": P.ENDS_DIGITS_UPPER,
    "lower_suffix": P.ENDS_DIGITS_LOWER,
    "two_letter_suffix": P.ENDS_DIGITS_TWO_LETTERS,
}


def stock_code_shape(c: Column) -> Column:
    """Name of the first shape a stock code fits: null, a pattern, or other."""
    shape = F.when(c.isNull(), F.lit("null"))
    for name, pattern in STOCK_CODE_SHAPES.items():
        shape = shape.when(c.rlike(pattern), F.lit(name))
    return shape.otherwise(F.lit("other"))


def format_breakdown(df: DataFrame, column: str) -> DataFrame:
    """Rows per stock-code shape, every shape present, plus a total row."""
    shape = stock_code_shape(F.col(column))
    names = ["null", *STOCK_CODE_SHAPES, "other"]
    wide = df.agg(
        *[F.count_if(shape == F.lit(n)).alias(n) for n in names],
        F.count(F.lit(1)).alias("total"),
    )
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("shape"), F.col(n).alias("rows")) for n in [*names, "total"]
    ])))


def distinct_violations(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Distinct values matching a defect pattern."""
    return df.where(F.col(column).rlike(pattern)).select(column).distinct()


# Defects that may remain after cleansing, as predicates over cleansed columns.
def post_clean_defects() -> dict[str, Column]:
    inv, code = F.col("invoiceno"), F.col("stockcode")
    return {
        "prefixed_invoice": inv.rlike(P.CANCEL_PREFIX),
        "invalid_invoice": inv.isNotNull() & ~inv.rlike(P.SIX_DIGITS),
        "negative_quantity": F.col("quantity") < 0,
        "negative_price": F.col("unitprice") < 0,
        "lowercase_suffix": code.rlike(P.ENDS_DIGITS_LOWER),
        "two_letter_suffix": code.rlike(P.ENDS_TWO_LETTERS),
        "no_code_format": code.isNotNull() & ~code.rlike(P.ENDS_VALID_CODE),
        "null_customer": F.col("customerid").isNull(),
        "placeholder_description": F.col("description").isNull() | (F.col("description") == F.lit(P.PLACEHOLDER)),
        "null_timestamp": F.col("timestamp").isNull(),
    }


def post_clean_checks(cleansed: DataFrame) -> DataFrame:
    """Count of cleansed rows failing each defect check, one row per check."""
    checks = post_clean_defects()
    wide = cleansed.agg(*[F.count_if(p).alias(n) for n, p in checks.items()])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(n).alias("defects")) for n in checks
    ])))
