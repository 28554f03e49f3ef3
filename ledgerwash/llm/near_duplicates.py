"""Near-duplicate documents: MinHash bands, Bayesian pruning, exact verification.

Two documents are linked when the word shingles that they share make up at
least a given part of the shingles that either has.  The steps are:

1. Each document becomes its set of shingle hashes, and the set a signature of
   420 MinHash values.  Documents with equal sets form one class, and only the
   class's smallest id goes on, so copies cost nothing further.
2. Signatures are cut into bands.  Documents that agree in a whole band share
   a bucket and are candidates.
3. The signatures of a candidate pair are compared a batch at a time.  A pair
   is dropped as soon as the posterior chance that it is similar enough, given
   the matches so far, falls below ``miss``.
4. Survivors are verified on their full shingle sets.

In a bucket of many near copies, comparing each member with one of them usually
connects them all.  That one is the member whose bands most others share, as a
rule the text that the others were copied from.  Members that are still apart
after that are compared and verified in blocks of bounded size, which report only
links that join something.  So no link between components is lost, and a large
group never produces all its pairs as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwash.llm.components import components
from ledgerwash.llm.staging import staged
from ledgerwash.llm.words import Texts, keys_of, mix, slices, span_hashes, windows

#: At a similarity of 0.8 no band agrees once in a million pairs; at 0.3, one does in one pair of eighty.
BANDS, ROWS = 60, 7
BATCH = 20
#: Members of a bucket that are compared at once with as many others, and the shingles that they may have together.
BLOCK, BLOCK_SHINGLES = 1024, 1 << 20
_U = np.uint64
_HASH = _U((1 << 52) - 1)
_FACTORS = np.random.default_rng(52).integers(1 << 20, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, and where each text's begin."""
    words = texts.hashes(fold_case=True)
    at, hashes = windows(words, texts.word_at, size)
    short = np.flatnonzero((texts.n_words > 0) & (texts.n_words < size))
    whole = span_hashes(words, texts.word_at[short], texts.word_at[short + 1])
    keys = np.sort(keys_of(np.concatenate([texts.text_of_word()[at], short]), np.concatenate([hashes, whole])))
    keys = keys[np.diff(keys, prepend=keys[:1] + _U(1)) != 0]
    return keys & _HASH, np.searchsorted(keys >> _U(52), np.arange(texts.n + 1, dtype=_U))


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(1)):
            hashes, at = shingle_sets(texts, size)
            count, full = np.diff(at), np.flatnonzero(np.diff(at))
            sums = np.zeros((2, texts.n), _U)
            signatures = np.zeros((texts.n, BANDS * ROWS), np.uint16)
            if len(full):
                for row, seed in zip(sums, (1, 2), strict=True):
                    row[full] = np.add.reduceat(mix(hashes + _U(seed << 56)), at[full])
                low = (mix(hashes) >> _U(32)).astype(np.uint32)
                for k, factor in enumerate(_FACTORS):
                    least = np.minimum.reduceat((low * factor) ^ (low >> np.uint32(15)), at[full])
                    signatures[full, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first, texts.n), pa.array(count, pa.int64()),
                 *(pa.array(x.view(np.int64)) for x in sums),
                 pa.FixedSizeBinaryArray.from_buffers(pa.binary(signatures.shape[1] * 2), texts.n, [None, pa.py_buffer(signatures)]).cast(pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
            )


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(1)):
            hashes, at = shingle_sets(texts, size)
            lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, texts.n), lists], ["doc_id", "shingles"])


def fewest_matches(similarity: float, miss: float) -> list[int]:
    """For each number of compared batches, the matches below which a pair is dropped.

    With a uniform prior, the chance that the similarity is at least ``s``
    after ``m`` matches in ``n`` comparisons is the chance of at most ``m``
    successes in ``n + 1`` trials of probability ``s``.
    """
    least = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        least.append(m)
    return least


def _pruned(batches: Iterator[pa.RecordBatch], least: list[int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        one, other = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(-1, BANDS * ROWS) for k in (2, 3))
        alive, matches = np.arange(len(one)), np.zeros(len(one), np.int64)
        for k, fewest in enumerate(least):
            part = slice(k * BATCH, (k + 1) * BATCH)
            matches[alive] += (one[alive, part] == other[alive, part]).sum(1)
            alive = alive[matches[alive] >= fewest]
        yield pa.RecordBatch.from_arrays([batch.column(k).take(pa.array(alive)) for k in (0, 1)], ["a", "b"])


def _block_links(members: pa.Table, least: list[int], percent: int) -> pa.Table:
    """Verified links between two blocks of a bucket, or within one: enough to join what they join."""
    column = lambda name: members.column(name).to_numpy()
    ids, groups, blocks = column("doc_id"), column("component"), column("block")
    signatures = np.frombuffer(b"".join(members.column("signature").to_pylist()), np.uint16).reshape(len(ids), -1)
    one, other = np.flatnonzero(blocks == column("low")), np.flatnonzero(blocks == column("high"))
    here, there = np.ascontiguousarray(signatures[one].T), np.ascontiguousarray(signatures[other].T)
    alive = groups[one][:, None] != groups[other]
    matches = np.zeros(alive.shape, np.uint16)
    for k, fewest in enumerate(least):
        if not alive.any():
            break
        for hashed in range(k * BATCH, (k + 1) * BATCH):
            matches += here[hashed][:, None] == there[hashed]
        alive &= matches >= fewest

    lists = members.column("shingles").combine_chunks()
    at, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    _, joined = np.unique(groups, return_inverse=True)
    links = []
    rows, columns = np.nonzero(alive)
    for k in np.argsort(-matches[rows, columns].astype(np.int64), kind="stable"):
        a, b = one[rows[k]], other[columns[k]]
        if joined[a] == joined[b]:
            continue
        first, second = values[at[a] : at[a + 1]], values[at[b] : at[b + 1]]
        shared = len(np.intersect1d(first, second, assume_unique=True))
        if 100 * shared >= percent * (len(first) + len(second) - shared):
            links.append((ids[a], ids[b]))
            joined[joined == joined[b]] = joined[a]
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})


def _links_across(members: DataFrame, firsts: DataFrame, texts: DataFrame, size: int, percent: int, least: list[int]) -> DataFrame:
    """Links between components among the members of each bucket, found block by block.

    A bucket of several blocks keeps its largest component apart from the rest.
    The rest meets every block, but the largest component's blocks don't meet
    each other.
    """
    share = F.greatest(F.lit(1 / BLOCK), F.col("n_shingles") / BLOCK_SHINGLES)
    filled = members.join(firsts.select("doc_id", "n_shingles"), "doc_id").groupBy("band", "component").agg(F.sum(share).alias("filled"))
    most, total = F.max("filled"), F.sum("filled")
    rest = F.when(total <= 1, 1).otherwise(F.ceil(total - most)).cast("int")
    every = F.when(total <= 1, 1).otherwise(rest + F.ceil(most)).cast("int")
    largest = F.max_by("component", F.struct("filled", "component"))
    blocks = staged(filled.groupBy("band").agg(largest.alias("largest"), rest.alias("rest"), every.alias("every")), "blocks")
    wanted = staged(members.select("doc_id").distinct(), "open-documents")
    sets = staged(
        texts.join(wanted, "doc_id").select("doc_id", "text").mapInArrow(lambda batches: _sets(batches, size), "doc_id long, shingles array<long>"),
        "shingle-sets",
    )
    known = firsts.join(wanted, "doc_id").select("doc_id", "signature").join(sets, "doc_id")
    place, apart = F.xxhash64("doc_id"), F.greatest(F.col("every") - F.col("rest"), F.lit(1))
    block = F.when(F.col("component") == F.col("largest"), F.col("every") - 1 - F.pmod(place, apart)).otherwise(F.pmod(place, "rest"))
    dealt = members.join(blocks, "band").withColumn("block", block.cast("int"))
    partners = F.when(F.col("block") < F.col("rest"), F.col("every")).otherwise(F.col("rest"))
    met = dealt.select("*", F.explode(F.sequence(F.lit(0), partners - 1)).alias("with")).join(known, "doc_id")
    rows = met.select("band", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "doc_id", "component", "signature", "shingles")
    return rows.groupBy("band", "low", "high").applyInArrow(lambda group: _block_links(group, least, percent), "a long, b long")


def _likely(pairs: DataFrame, firsts: DataFrame, least: list[int]) -> DataFrame:
    side = lambda name: firsts.select(F.col("doc_id").alias(name), F.col("signature").alias(f"of_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "of_a", "of_b")
    return both.mapInArrow(lambda batches: _pruned(batches, least), "a long, b long")


def _verified(likely: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs of ``a`` and ``b`` that are similar enough by their full shingle sets."""
    wanted = staged(likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).distinct(), "likely-documents")
    sets = staged(
        texts.join(wanted, "doc_id").select("doc_id", "text").mapInArrow(lambda batches: _sets(batches, size), "doc_id long, shingles array<long>"),
        "shingle-sets",
    )
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"of_{name}"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    both = F.size("of_a") + F.size("of_b")
    return (
        likely.join(side("a"), "a").join(side("b"), "b").withColumn("shared", shared)
        .where(100 * F.col("shared") >= percent * (both - F.col("shared"))).select("a", "b")
    )


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80, miss: float = 1e-7) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent``.

    Reads ``doc_id`` and ``text`` and returns one row per input row with
    ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (smallest id
    reachable over links) and ``kept`` (whether it is that id).  ASCII capitals
    count as small letters.  A text shorter than a shingle is one shingle; a
    null text or one without words has none and stays alone.  Rows that repeat
    an id share its component.  ``miss`` bounds the posterior chance at which a
    candidate is given up unverified.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marks = staged(
        texts.mapInArrow(
            lambda batches: _signatures(batches, shingle_words),
            "doc_id long, n_shingles long, set_a long, set_b long, signature binary",
        ),
        "signatures",
    )
    same = ["set_a", "set_b", "n_shingles"]
    classes = staged(marks.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first")), "equal-sets")
    firsts = staged(
        marks.join(classes.withColumnRenamed("first", "doc_id"), ["doc_id", *same]).select("doc_id", "n_shingles", "signature"), "first-signatures"
    )
    width = 2 * ROWS
    bands = firsts.select("doc_id", F.explode(F.array(*[
        F.xxhash64(F.lit(k), F.substring("signature", k * width + 1, width)) for k in range(BANDS)
    ])).alias("band"))
    shared = staged(bands.groupBy("band").agg(F.count("*").alias("members")).where("members > 1"), "buckets")
    members = staged(bands.join(shared, "band"), "bucket-members")
    weights = staged(members.groupBy("doc_id").agg(F.sum("members").alias("weight")), "weights")
    central = F.max_by("doc_id", F.struct("weight", -F.col("doc_id")))
    leaders = staged(members.join(weights, "doc_id").groupBy("band").agg(central.alias("leader")), "leaders")
    ends = F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")
    stars = staged(members.join(leaders, "band").where("doc_id <> leader").select(*ends).distinct(), "pairs")
    least = fewest_matches(percent / 100, miss)
    links = staged(_verified(staged(_likely(stars, firsts, least), "likely-pairs"), texts, shingle_words, percent), "links")
    labels = components(links)

    placed = members.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    apart = placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    open_ = staged(placed.join(apart.where("least < most").select("band"), "band"), "open-buckets")
    more = staged(_links_across(open_, firsts, texts, shingle_words, percent, least), "links")
    if not more.isEmpty():
        labels = components(links.union(more))

    groups = staged(
        classes.join(labels.withColumnRenamed("node", "first"), "first", "left")
        .select(*same, F.coalesce("component", "first").alias("group")),
        "groups",
    )
    component = F.coalesce("group", "doc_id")
    return marks.join(groups, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table on two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=2)
