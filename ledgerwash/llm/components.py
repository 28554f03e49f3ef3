"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwash.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    ``links`` has the long columns ``a`` and ``b``, one row per link in either
    direction; the result has ``node`` and ``component``.  Each step takes the
    smallest label among a node's neighbours and then the label of that label,
    so the number of steps grows with the logarithm of the longest path.
    An empty table of links gives an empty result.
    """
    both = staged(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
            .join(labels, "node").select("node", F.col("component").alias("before"), F.least("near", "component").alias("label"))
        )
        onward = labels.select(F.col("node").alias("label"), F.col("component").alias("onward"))
        step = staged(
            near.join(onward, "label", "left").select("node", "before", F.least("label", "onward").alias("component")),
            "labels",
        )
        labels = step.select("node", "component")
        if step.where(F.col("component") < F.col("before")).isEmpty():
            return labels
