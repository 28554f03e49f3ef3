"""Approximate nearest neighbours along shifted Hilbert curves.

Every vector is projected at random to a few dimensions and placed on a Hilbert
curve through them.  Several projections with different shifts give several
orderings.  Each ordering is cut into ranges with a fixed number of vectors, a
query visits its own range and its neighbours, and all vectors there are compared
with it exactly.  The best of all orderings are merged.

How far a query has to look depends on the vectors, not on their number: a short
way when they form clusters, further when they lie as if at random.  So it is
measured, by an exact search for a few queries.

Equal vectors are searched once.  As no query can use more than a few copies of
a vector, only those with the smallest ids travel with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwash.llm.staging import staged

CURVES, DIMENSIONS, BITS, TIE_BITS = 24, 8, 5, 20
_U = np.uint64


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of cell numbers below ``2 ** bits`` on a Hilbert curve.

    Works from the highest bit down: the cell's half in each dimension decides
    how the curve inside it is mirrored or has its axes swapped, and the
    resulting bits, read as a Gray code, count along the curve.
    """
    x = [cells[:, k].astype(_U) for k in range(cells.shape[1])]
    for level in range(bits - 1, 0, -1):
        half, below = _U(1 << level), _U((1 << level) - 1)
        for k in range(len(x)):
            upper = (x[k] & half) != 0
            swap = np.where(upper, _U(0), (x[0] ^ x[k]) & below)
            x[0] = np.where(upper, x[0] ^ below, x[0] ^ swap)
            x[k] = x[k] ^ swap
    key, parity = np.zeros(len(cells), _U), np.zeros(len(cells), _U)
    for level in range(bits - 1, -1, -1):
        for part in x:
            parity ^= (part >> _U(level)) & _U(1)
            key = (key << _U(1)) | parity
    return key


class Curves:
    """Projections, shifts and scales, fitted on a sample of vectors."""

    def __init__(self, sample: np.ndarray, seed: int = 11):
        rng = np.random.default_rng(seed)
        size = sample.shape[1]
        draw = rng.normal(size=(CURVES, size, min(DIMENSIONS, size)))
        self.axes = np.stack([np.linalg.qr(x)[0] for x in draw])
        shown = np.einsum("nd,cdk->cnk", sample, self.axes)
        self.low, self.span = shown.min(1), np.maximum(np.ptp(shown, axis=1), 1e-12)
        self.shift = rng.random(self.low.shape) * 0.3

    def keys(self, vectors: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """A row of keys for each curve; vectors in one cell are ordered by ``ties``."""
        keys = np.empty((CURVES, len(vectors)), np.int64)
        for k in range(CURVES):
            place = ((vectors @ self.axes[k] - self.low[k]) / self.span[k] + self.shift[k]) / 1.3
            cells = np.clip(place * (1 << BITS), 0, (1 << BITS) - 1)
            keys[k] = (hilbert_keys(cells, BITS) << _U(TIE_BITS)) | (ties.view(_U) >> _U(64 - TIE_BITS))
        return keys


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def _keys(batches: Iterator[pa.RecordBatch], curves: Curves) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = curves.keys(_matrix(batch.column(1)), batch.column(0).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(CURVES, dtype=np.int32), len(batch))), pa.array(keys.ravel())], ["curve", "key"])


def _ranges(batches: Iterator[pa.RecordBatch], curves: Curves, edges: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """A row for each range where a vector is found, or which a query visits."""
    for batch in batches:
        ids = batch.column(3)
        asks = ids.is_null().to_numpy(zero_copy_only=False)
        for k, keys in enumerate(curves.keys(_matrix(batch.column(2)), batch.column(0).to_numpy())):
            own = np.searchsorted(edges[k], keys, "right")
            for step in (-1, 0, 1):
                to = own + step
                chosen = np.flatnonzero((to >= 0) & (to <= len(edges[k])) & (asks | (step == 0)))
                part = batch.take(pa.array(chosen))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(chosen), k, np.int32)), pa.array(to[chosen].astype(np.int32)), *part.columns],
                    ["curve", "range", "hash_a", "hash_b", "vector", "ids"],
                )


def _compared(batches: Iterator[pa.RecordBatch], trials: np.ndarray, count: int) -> Iterator[pa.RecordBatch]:
    """The nearest vectors of each batch to each trial query, itself left out."""
    for batch in batches:
        points = _matrix(batch.column(1))
        for k, trial in enumerate(trials):
            scores = ((points - trial) ** 2).sum(1)
            scores[scores == 0] = np.inf
            best = np.argsort(scores)[:count]
            part = batch.take(pa.array(best[scores[best] < np.inf]))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), k, np.int32)), pa.array(scores[best][: len(part)]), *part.columns],
                                             ["trial", "score", "hash_a", "vector"])


def _reach(points: DataFrame, curves: Curves, edges: list[np.ndarray], trials: list[tuple[int, list[float]]], count: int, recall: float) -> int:
    """How many ranges to each side hold the share ``recall`` of the trial queries' true neighbours."""
    asked = np.array([x for _, x in trials])
    found = points.select("hash_a", "vector").mapInArrow(
        lambda batches: _compared(batches, asked, count), "trial int, score double, hash_a long, vector array<double>")
    first = F.row_number().over(Window.partitionBy("trial").orderBy("score", "hash_a"))
    true = found.withColumn("turn", first).where(F.col("turn") <= count).select("trial", "hash_a", "vector").collect()
    if not true:
        return 1
    ranges = lambda rows: np.stack([np.searchsorted(edge, keys, "right") for edge, keys in zip(
        edges, curves.keys(np.array([x for _, x in rows]), np.array([x for x, _ in rows], np.int64)), strict=True)])
    apart = np.abs(ranges([(r["hash_a"], r["vector"]) for r in true]) - ranges(trials)[:, [r["trial"] for r in true]]).min(0)
    return max(1, int(np.sort(apart)[ceil(recall * len(apart)) - 1]))


def _nearest(found: pa.Table, count: int) -> pa.Table:
    """The nearest vectors of one range to each query that visits it."""
    asks = found.column("ids").is_null()
    queries, points = found.filter(asks), found.filter(pa.compute.invert(asks))
    out = {name: [] for name in ("hash_a", "hash_b", "vec_id", "score")}
    if len(queries) and len(points):
        here, there = _matrix(queries.column("vector")), _matrix(points.column("vector"))
        names, ids = queries.select(["hash_a", "hash_b"]).to_pylist(), points.column("ids").to_pylist()
        # Around their middle, vectors are short enough for the quick formula to keep small differences.
        middle = there.mean(0)
        near = there - middle
        squares = (near**2).sum(1)
        for a in range(0, len(here), 256):
            rough = squares - 2 * (here[a : a + 256] - middle) @ near.T
            some = min(2 * count, len(there))
            best = np.argpartition(rough, some - 1, axis=1)[:, :some]
            for k, row in enumerate(best, a):
                scores = np.sqrt(((there[row] - here[k]) ** 2).sum(1))
                nearest = sorted((s, x) for s, p in zip(scores.tolist(), row, strict=True) for x in ids[p])[:count]
                for score, vec_id in nearest:
                    for name, value in (*names[k].items(), ("vec_id", vec_id), ("score", score)):
                        out[name].append(value)
    return pa.table([pa.array(x, pa.float64() if name == "score" else pa.int64()) for name, x in out.items()], list(out))


def nearest_neighbours(vectors: DataFrame, queries: F.Column, count: int = 10, range_rows: int = 256, recall: float = 0.95,
                       sample: int = 10_000, trials: int = 100) -> DataFrame:
    """The ``count`` nearest rows by Euclidean distance to each row where ``queries`` holds.

    Reads ``vec_id`` and ``embedding`` and returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``, the exact distance; ties go to the smaller id.
    Each ordering is cut into ranges of ``range_rows`` vectors, or of a multiple
    that holds the share ``recall`` of the true neighbours of ``trials`` vectors.  The curves are fitted on about ``sample`` vectors and hold all of
    them.  An empty table gives no rows.  A row takes no part if its id or vector is null or its vector is zero, holds a
    null, NaN or infinity, or isn't of the most common length.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), queries.alias("asks")).where(sound & F.col("vec_id").isNotNull())
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    if not sizes:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    same = ["hash_a", "hash_b"]
    rows = staged(
        rows.where(F.size("vector") == sizes[0]["size"])
        .select(F.xxhash64("vector").alias("hash_a"), F.xxhash64(F.lit(1), "vector").alias("hash_b"), "*"),
        "vectors",
    )
    turn = F.row_number().over(Window.partitionBy(*same).orderBy("vec_id"))
    points = staged(
        rows.withColumn("turn", turn).where(F.col("turn") <= count + 1)
        .groupBy(*same).agg(F.any_value("vector").alias("vector"), F.collect_list("vec_id").alias("ids")),
        "points",
    )
    asked = rows.where("asks").groupBy(*same).agg(F.any_value("vector").alias("vector")).withColumn("ids", F.lit(None).cast("array<long>"))

    total = points.count()
    chosen = points.where(F.pmod("hash_b", F.lit(1 << 20)) <= min(1.0, sample / total) * (1 << 20)).select("hash_a", "vector")
    fitted = [(r["hash_a"], r["vector"]) for r in chosen.collect() or [points.first()]]
    curves = Curves(np.array([x for _, x in fitted]))
    parts = ceil(total / range_rows)
    edges = [np.zeros(0, np.int64)] * CURVES
    if parts > 1:
        cuts = F.percentile_approx("key", F.array(*[F.lit(k / parts) for k in range(1, parts)]), 20 * parts)
        keys = points.select("hash_a", "vector").mapInArrow(lambda batches: _keys(batches, curves), "curve int, key long")
        for row in keys.groupBy("curve").agg(cuts.alias("cuts")).collect():
            edges[row["curve"]] = np.array(row["cuts"])
    # Ranges are made as wide as a query has to look, so it visits three of each ordering, however far that is.
    wide = _reach(points, curves, edges, fitted[:trials], count, recall) if parts > 1 else 1
    edges = [x[wide - 1 :: wide] for x in edges]
    visits = points.unionByName(asked).select(*same, "vector", "ids").mapInArrow(
        lambda batches: _ranges(batches, curves, edges),
        "curve int, range int, hash_a long, hash_b long, vector array<double>, ids array<long>",
    )
    near = visits.groupBy("curve", "range").applyInArrow(
        lambda found: _nearest(found, count + 1), "hash_a long, hash_b long, vec_id long, score double")
    best = Window.partitionBy(*same).orderBy("score", "vec_id")
    near = staged(near.distinct().withColumn("turn", F.row_number().over(best)).where(F.col("turn") <= count + 1), "nearest")
    own = Window.partitionBy("query_id").orderBy("turn")
    return (
        rows.where("asks").select(*same, F.col("vec_id").alias("query_id")).join(near, same).where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest rows of ``embeddings`` to every hundredth id."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
