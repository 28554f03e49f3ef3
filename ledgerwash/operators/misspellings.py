"""Texts that differ in a single character."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwash.functions import patterns as P
from ledgerwash.session import materialize

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = _U(pow(_BASE, -1, 1 << 64))
_WHOLE, _SHORTER, _GAP = range(3)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _keys(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text and of what is left without each of its characters, with their kinds.

    Hashes of all shorter texts come from running sums, so a text of n
    characters takes n steps and not n times n.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(_U)
    n = len(codes)
    powers = np.full(n + 1, _BASE, _U)
    powers[0] = 1
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(_mix(codes + _U(1)) * np.multiply.accumulate(powers)[:n], dtype=_U)])
    shorter = sums[:-1] + (sums[-1] - sums[1:]) * _INVERSE
    gaps = _mix(shorter) + _mix(np.arange(n, dtype=_U) + _U(1 << 32))
    once = np.unique(shorter)
    keys = np.concatenate([sums[-1:], once, gaps])
    return keys, np.repeat([_WHOLE, _SHORTER, _GAP], [1, len(once), n])


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            keys, kinds = _keys(text)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(kinds.astype(np.int32)), pa.array(np.full(len(keys), number))],
                                             ["key", "kind", "id"])


def one_character_apart(texts: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ids whose texts one inserted, deleted or replaced character turns into each other.

    ``texts`` has different texts with an ``id``.  Two texts of one length form a
    pair when they agree without the character at one place; otherwise the longer
    one without a character is the shorter one.  So pairs meet by equal keys, and
    only texts that do form pairs share a key.
    """
    keys = materialize(texts.select("id", "text").mapInArrow(_keyed, "key long, kind int, id long"), "text-keys")
    of = lambda kind, name: keys.where(F.col("kind") == kind).select("key", F.col("id").alias(name))
    replaced = of(_GAP, "a").join(of(_GAP, "b"), "key").where("a < b")
    inserted = of(_WHOLE, "a").join(of(_SHORTER, "b"), "key")
    pairs = replaced.union(inserted).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    side = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(F.levenshtein("text_a", "text_b", 1) == 1).select("a", "b")


def near_identical_descriptions(published: DataFrame) -> DataFrame:
    """Pairs of descriptions that differ in one character, with their rows and the products they share.

    A shared product suggests a misspelling, none that two products have similar
    names.  Case, accents and outer spaces count as characters.
    """
    counted = published.where("description is not null").groupBy("description").agg(F.count(F.lit(1)).alias("lines"))
    texts = materialize(counted.select(F.monotonically_increasing_id().alias("id"), F.col("description").alias("text"), "lines"), "descriptions")
    pairs = materialize(one_character_apart(texts), "similar-descriptions")
    paired = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(texts, "id"), "paired-descriptions")
    products = published.where(F.col("stockcode") != P.UNKNOWN_CODE).join(paired.withColumnRenamed("text", "description"), "description")
    products = materialize(products.select("id", "stockcode").distinct(), "description-products")
    shared = pairs.join(products.withColumnRenamed("id", "a"), "a").join(products.withColumnRenamed("id", "b"), ["b", "stockcode"])
    counts = shared.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_codes"))
    side = lambda name: paired.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"), F.col("lines").alias(f"lines_{name}"))
    rows = pairs.join(side("a"), "a").join(side("b"), "b").join(counts, ["a", "b"], "left")
    first = F.col("text_a") < F.col("text_b")
    either = lambda x, y: F.when(first, F.col(x)).otherwise(F.col(y))
    return rows.select(
        F.least("text_a", "text_b").alias("description_a"), F.greatest("text_a", "text_b").alias("description_b"),
        either("lines_a", "lines_b").alias("lines_a"), either("lines_b", "lines_a").alias("lines_b"),
        F.coalesce("shared_codes", F.lit(0).cast("bigint")).alias("shared_codes"))
