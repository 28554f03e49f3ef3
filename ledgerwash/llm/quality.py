"""Quality rules: counts over the whole text, then a calibrated classifier.

A document fails outright when it has too few words or mostly repeats itself.
The rest is judged by a logistic regression on hashed words and character
triples, fitted on labelled documents and calibrated on others, against a fixed
probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from ledgerwash.llm.ngram_model import BITS, FEATURES, Example, characters, follow_the_leader, grams, means, packed, softmax, temperature, unpacked
from ledgerwash.llm.staging import staged
from ledgerwash.llm.words import Texts, keys_of, slices, windows

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A document stays unless the chance that it is good falls below this.
MIN_CHANCE = 0.2
SCALE = 30.0
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def counts(texts: Texts, words: np.ndarray) -> list[np.ndarray]:
    """The columns of ``COUNTS`` for each text."""
    owner, lines = texts.lines()
    lines = np.sort(keys_of(owner, lines))
    again = (lines[1:][lines[1:] == lines[:-1]] >> np.uint64(52)).astype(np.int64)

    at, hashes = windows(words, texts.word_at, 3)
    keys = keys_of(texts.text_of_word()[at], hashes)
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    repeated = np.zeros(len(words) + 1, np.int64)
    if len(twice):
        near = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
        found = at[twice[near] == keys]
        for k in range(3):
            repeated[found + k] = 1
    sums = np.concatenate([[0], np.cumsum(repeated)])
    return [
        texts.n_words, texts.total(texts.inside & ((texts.data & 0xC0) != 0x80)), texts.total(_SYMBOLS[texts.data]),
        np.bincount(again, minlength=texts.n), np.diff(sums[texts.word_at]),
    ]


def _features(texts: Texts, words: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    code, begins = characters(texts)
    return [((words >> np.uint64(64 - BITS)).astype(np.int64), texts.word_at), (grams(code, begins, 3), begins)]


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(0)):
            found = _features(texts, texts.hashes(fold_case=False))
            features, shares = [], []
            for k in range(texts.n):
                parts = [np.bincount(x[at[k] : at[k + 1]], minlength=FEATURES) / max(1, at[k + 1] - at[k]) for x, at in found]
                parts = np.concatenate(parts)
                features.append(np.flatnonzero(parts))
                shares.append(parts[features[-1]])
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).slice(texts.first, texts.n), *packed(features, shares)], ["good", "features", "shares"])


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = 3000) -> np.ndarray:
    """Weights from the documents whose ``quality`` in ``labels`` is 0 or 1.

    About ``sample`` different texts of either kind are used, or all if there
    are fewer, chosen by a hash and each taken once, so what is broadcast stays
    small.  Without labelled texts of both kinds the weights are 0.
    """
    labels = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("good"))
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null").withColumn("key", F.xxhash64("text"))
    known = staged(texts.select("doc_id", "key").join(labels, "doc_id").select("key", "good").distinct(), "labelled-texts")
    sizes = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    if len(sizes) < 2:
        return np.zeros((2 * FEATURES, 2), np.float32)
    share = F.when(F.col("good") == 1, min(1.0, sample / sizes[1])).otherwise(min(1.0, sample / sizes[0]))
    chosen = known.where(F.pmod("key", F.lit(1 << 20)) < share * (1 << 20))
    rows = (
        texts.select("text", "key").join(F.broadcast(chosen), "key")
        .select("text", "good").distinct().mapInArrow(_vectors, "good int, features binary, shares binary").collect()
    )
    examples = []
    for row in sorted(rows, key=lambda r: (r["good"], r["features"], r["shares"])):
        at, shares = unpacked(row)
        if len(at):
            examples.append(Example(at, shares.astype(float) * SCALE, row["good"]))
    weights = follow_the_leader([x for k, x in enumerate(examples) if k % 5] or examples, 2 * FEATURES, 2)
    weights[FEATURES - 1 :: FEATURES] = 0
    return (weights * SCALE / temperature(examples[::5], weights)).astype(np.float32)


def _judged(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(1)):
            words = texts.hashes()
            scores = sum(means(weights[k * FEATURES : (k + 1) * FEATURES], x, at) for k, (x, at) in enumerate(_features(texts, words)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first, texts.n), *(pa.array(x, pa.int64()) for x in counts(texts, words)), pa.array(softmax(scores)[:, 1])],
                ["row", *COUNTS, "chance"],
            )


def judge_quality(documents: DataFrame, weights: np.ndarray, carried: list[str] | None = None) -> DataFrame:
    """Counts, probability of good quality and verdict for each row's whole ``text``.

    Returns ``row``, a struct of the input's columns or those in ``carried``,
    the columns of ``COUNTS``, ``base_failed``, ``kept`` and ``chance``.  A null
    text has no words and fails.
    """
    row = F.struct(*[F.col(f"`{x}`") for x in carried or documents.columns])
    rows = documents.select(row.alias("row"), F.col("text").cast("string").alias("text"))
    schema = StructType([rows.schema["row"], *[StructField(x, LongType()) for x in COUNTS], StructField("chance", DoubleType())])
    judged = rows.mapInArrow(lambda batches: _judged(batches, weights), schema)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return judged.select("row", *COUNTS, failed.alias("base_failed"), (~failed & (F.col("chance") >= MIN_CHANCE)).alias("kept"), "chance")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict for every row of ``documents``, learnt from ``labels``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    weights = fit_quality(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return judge_quality(documents, weights, ["doc_id"]).select("row.doc_id", *COUNTS, "base_failed", "kept", "chance")
