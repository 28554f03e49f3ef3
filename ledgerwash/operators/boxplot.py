"""Box-plot statistics and the lines a box plot draws as outliers.

Quartiles, fences and whiskers follow the common box-plot rule: fences lie
1.5 interquartile ranges beyond the quartiles, and whiskers end at the last
values inside the fences.  The statistics are computed on the executors
rather than by plotting a local copy of the table.

Plan: the measured columns are stacked into ``(column_name, value)`` rows;
counts of their values yield the quartiles per column; the fences (one row per
column, so their size is fixed by the column list) are broadcast and joined
back on ``column_name`` for the whiskers and outliers in a second pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwash.operators.profile import PERCENTILE_ACCURACY
from ledgerwash.session import materialize

QUARTILES = [0.25, 0.5, 0.75]
WHISKER_REACH = 1.5


def _stack(df: DataFrame, columns: list[str], keep_row: bool = False) -> DataFrame:
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
    ])
    cols = [F.inline(pairs)] + ([F.col(c) for c in df.columns] if keep_row else [])
    return df.select(*cols)


def exact_quartiles(values: DataFrame) -> DataFrame:
    """``n`` and the interpolated quartiles ``q`` of ``value`` per ``column_name``.

    Values are counted, and the counts are laid out in ranges of ascending
    values.  The ranges' totals, one row per range, say in which range a
    wanted rank lies and how many values come before it, so no task ever holds
    all distinct values.
    """
    counts = materialize(
        values.where("value is not null").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("copies")), "value-copies")
    ranges = materialize(
        counts.repartitionByRange("column_name", "value").withColumn("part", F.spark_partition_id()), "value-counts")
    totals = ranges.groupBy("column_name", "part").agg(F.sum("copies").alias("held"))
    order = Window.partitionBy("column_name").orderBy("part")
    before = totals.select("column_name", "part", (F.sum("held").over(order) - F.col("held")).alias("before"),
                           F.sum("held").over(Window.partitionBy("column_name")).alias("n"))
    within = Window.partitionBy("column_name", "part").orderBy("value")
    placed = ranges.join(before, ["column_name", "part"]).withColumn("last", F.col("before") + F.sum("copies").over(within))
    rank = {q: (F.col("n") - 1) * q for q in QUARTILES}
    holds = lambda at: (F.col("last") > at) & (F.col("last") - F.col("copies") <= at)
    ends = placed.groupBy("column_name", "n").agg(*[
        F.max(F.when(holds(end(at)), F.col("value"))).alias(f"{name}_{k}")
        for k, at in enumerate(rank.values()) for name, end in (("low", F.floor), ("high", F.ceil))
    ])

    def between(k: int, at: Column) -> Column:
        low, high, share = F.col(f"low_{k}"), F.col(f"high_{k}"), at - F.floor(at)
        return F.when(low == high, low).otherwise((1 - share) * low + share * high)

    return ends.select("column_name", "n", F.array(*[between(k, at) for k, at in enumerate(rank.values())]).alias("q"))


def box_fences(df: DataFrame, columns: list[str], exact: bool = True,
               accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Count, quartiles, IQR and fences per column over its non-NULL values.

    ``exact`` interpolates between observed values.  Otherwise
    ``percentile_approx`` picks observed values within ``1/accuracy`` of the
    exact rank, in bounded memory.  There is at most one row per column, and
    with ``exact`` none for a column without values.
    """
    values = _stack(df, columns)
    if exact:
        stats = exact_quartiles(values)
    else:
        q = F.percentile_approx("value", QUARTILES, accuracy)
        stats = values.groupBy("column_name").agg(F.count("value").alias("n"), q.alias("q"))
    q1, q3 = F.col("q")[0], F.col("q")[2]
    iqr = q3 - q1
    return stats.select(
        "column_name", "n",
        q1.alias("q1"), F.col("q")[1].alias("median"), q3.alias("q3"),
        iqr.alias("iqr"),
        (q1 - F.lit(WHISKER_REACH) * iqr).alias("low_fence"),
        (q3 + F.lit(WHISKER_REACH) * iqr).alias("high_fence"),
    )


def boxplot_stats(df: DataFrame, columns: list[str], exact: bool = True,
                  accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Quartiles, fences, whiskers and outlier count per column.

    The fences are computed once and broadcast; every stacked value is
    joined to its column's fences and the whiskers are aggregated grouped by
    the fence columns themselves, so no second quartile pass is needed.  A
    column without values has ``n`` and ``outliers`` 0 and NULL for the rest.
    """
    fences = box_fences(df, columns, exact, accuracy)
    v, lo, hi = F.col("value"), F.col("low_fence"), F.col("high_fence")
    stats = _stack(df, columns).join(F.broadcast(fences), "column_name").groupBy(*fences.columns).agg(
        F.min(F.when(v >= lo, v)).alias("whisker_low"),
        F.max(F.when(v <= hi, v)).alias("whisker_high"),
        F.count_if((v < lo) | (v > hi)).alias("outliers"),
    )
    named = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    number = lambda c: F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint")).alias(c)
    return named.join(F.broadcast(stats), "column_name", "left").select(
        "column_name", number("n"), "q1", "median", "q3", "iqr", "low_fence", "high_fence",
        "whisker_low", "whisker_high", number("outliers"),
    )


def boxplot_outliers(df: DataFrame, columns: list[str], exact: bool = True,
                     accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Every (column, line) pair whose value lies beyond the fences.

    Reported, not removed: the line's own columns are returned unchanged
    after ``column_name`` and ``value``.
    """
    fences = box_fences(df, columns, exact, accuracy)
    bounds = F.broadcast(fences.select("column_name", "low_fence", "high_fence"))
    stacked = _stack(df, columns, keep_row=True)
    v = F.col("value")
    return (
        stacked.join(bounds, "column_name")
        .where((v < F.col("low_fence")) | (v > F.col("high_fence")))
        .select("column_name", "value", *df.columns)
    )
