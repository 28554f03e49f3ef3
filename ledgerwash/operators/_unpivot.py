"""Turn one wide aggregate row into one row per column."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def per_column_report(df: DataFrame, columns: list[str], metrics: dict[str, Callable[[str], Column]]) -> DataFrame:
    """Compute ``metrics`` for every column in one aggregate, then unpivot.

    ``metrics`` maps an output name to a function ``(column_name) -> Column``
    that returns an aggregate expression (or ``None`` for a typed NULL).  The
    table is scanned once whatever the number of columns; Spark combines the
    partial aggregates on the map side before the single final merge.
    """
    aggs: list[Column] = []
    for i, name in enumerate(columns):
        for metric, fn in metrics.items():
            aggs.append(fn(name).alias(f"c{i}__{metric}"))
    wide = df.agg(*aggs)
    rows = []
    for i, name in enumerate(columns):
        fields = [F.lit(name).alias("column_name")]
        fields += [F.col(f"c{i}__{metric}").alias(metric) for metric in metrics]
        rows.append(F.struct(*fields))
    return wide.select(F.inline(F.array(*rows)))
