"""Shuffle rows uniformly into shards of exact sizes, with Spark expressions only.

A uniform shuffle of rows that lie in blocks can be drawn in two parts: how many
rows each block sends to each place, and which ones.  The numbers follow the
multivariate hypergeometric distribution.  They form a small matrix that is
drawn first.  Then each block permutes its rows and deals them out by its row of
the matrix, and each place permutes what it has received.

A place is a shard or a part of one, so no sort covers more than about
``block_rows`` rows.  Smaller tables are cut into blocks too, at least one for
each shard, so that tasks share the work at any size.  Blocks, permutations and matrix follow from the rows'
values and the seed alone: a task that runs again after a lost executor gives
the same rows the same slots.
"""

from __future__ import annotations

import json
from math import ceil

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Most blocks and places, and so the bound on the matrix: at most this squared.
MOST_BLOCKS = 1024
#: Fewest blocks, for tables that go to fewer shards.
LEAST_BLOCKS = 32


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items without replacement are good.

    Inverts the distribution over twelve deviations around its mean, which
    works for populations of any size.
    """
    total = good + bad
    least, most = max(0, drawn - bad), min(good, drawn)
    if least == most:
        return least
    mean = drawn * (good / total)
    spread = 12 * np.sqrt(mean * (bad / total) * ((total - drawn) / max(1, total - 1))) + 30
    x = np.arange(max(least, int(mean - spread)), min(most, int(mean + spread)) + 1, dtype=np.float64)
    steps = np.log((good - x[:-1]) * (drawn - x[:-1])) - np.log((x[:-1] + 1) * (bad - drawn + x[:-1] + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return int(x[min(np.searchsorted(chances, rng.random() * chances[-1], "right"), len(x) - 1)])


def communication_matrix(blocks: list[int], places: list[int], seed: int) -> list[list[int]]:
    """Rows that each block sends to each place in a uniform shuffle."""
    rng, left, matrix = np.random.default_rng(seed), list(places), []
    for size in blocks:
        row, rest = [], sum(left)
        for k, room in enumerate(left):
            row.append(hypergeometric(rng, room, rest - room, size))
            rest -= room
            size -= row[-1]
            left[k] -= row[-1]
        matrix.append(row)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, block_rows: int = 5_000_000, seed: int = 1) -> DataFrame:
    """Deal all rows to ``shards`` shards whose sizes differ by one at most.

    Returns the columns of ``rows`` with ``shard`` from 0 and ``slot``, the
    row's place in the shard, gapless from 0; these replace columns of the same
    names.  Every order of the rows is equally likely.  Equal rows count one by
    one, nulls are values like others, and an empty table stays empty.
    """
    spark, names = rows.sparkSession, [x for x in rows.columns if x not in ("shard", "slot")]
    row = F.struct(*[F.col(f"`{x}`") for x in names])
    total = rows.count()
    parts = min(MOST_BLOCKS, max(LEAST_BLOCKS, shards, ceil(total / block_rows)))
    inner = ceil(parts / shards)
    sizes = [total // shards + (k < total % shards) for k in range(shards)]
    places = [size // inner + (k < size % inner) for size in sizes for k in range(inner)]

    keyed = rows.select(row.alias("row"), F.xxhash64(F.lit(seed), row).alias("first"), F.xxhash64(F.lit(~seed), row).alias("second"))
    keyed = keyed.withColumn("block", F.pmod("first", F.lit(parts)).cast("int"))
    counts = {r["block"]: r["count"] for r in keyed.groupBy("block").count().collect()}
    matrix = communication_matrix([counts.get(k, 0) for k in range(parts)], places, seed)
    ends = np.cumsum(matrix, axis=1).tolist()
    begins = np.concatenate([[0], np.cumsum(places)])
    starts = [int(begins[k] - begins[k - k % inner]) for k in range(len(places))]

    as_table = lambda value, kind, name: spark.range(1).select(F.posexplode(F.from_json(F.lit(json.dumps(value)), f"array<{kind}>")).alias(name, "value"))
    ends = as_table(ends, "array<bigint>", "block").withColumnRenamed("value", "ends")
    starts = as_table(starts, "bigint", "place").withColumnRenamed("value", "start")
    local = F.row_number().over(Window.partitionBy("block").orderBy("second", "first", "row"))
    again = F.row_number().over(Window.partitionBy("place").orderBy(F.xxhash64("second", F.lit(seed)), "second", "first", "row"))
    sent = (
        keyed.withColumn("turn", local).join(F.broadcast(ends), "block")
        .withColumn("place", F.size(F.filter("ends", lambda end: end < F.col("turn"))))
        .select("row", "first", "second", "place")
    )
    return sent.withColumn("turn", again).join(F.broadcast(starts), "place").select(
        "row.*", F.floor(F.col("place") / inner).cast("int").alias("shard"), (F.col("start") + F.col("turn") - 1).cast("long").alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All of ``documents`` in 40 shards of equal counts, with each text's size and checksum."""
    text = F.col("text").cast("binary")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"), F.lit("rows").alias("law"),
    )
    return shuffle_into_shards(rows, 40).withColumn("grown_shard", F.lit(None).cast("int"))
