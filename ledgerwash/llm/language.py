"""Language identification from the characters of a text.

Every language has weights for hashed pairs and triples of characters, scaled by
inverse document frequency.  The weights are fitted by sparse multinomial
logistic regression on a bounded sample of labelled documents; the document
frequencies come from all of them.  A last step finds the temperature at which
the stated probabilities fit documents that the weights haven't seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ledgerwash.llm.ngram_model import FEATURES, Example, characters, follow_the_leader, grams, means, packed, softmax, temperature, unpacked
from ledgerwash.llm.words import Texts, slices

SIZES = (2, 3)
UNDETERMINED = "und"
SCALE = 30.0


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray


def _features(texts: Texts) -> tuple[list[np.ndarray], np.ndarray]:
    code, begins = characters(texts)
    return [grams(code, begins, size) for size in SIZES], begins


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of this task's texts each feature occurs."""
    seen = np.zeros(len(SIZES) * FEATURES, np.int64)
    for batch in batches:
        for texts in slices(batch.column(0)):
            found, begins = _features(texts)
            owner = np.repeat(np.arange(texts.n, dtype=np.uint32) << np.uint32(17), np.diff(begins))
            for k, features in enumerate(found):
                pairs = np.sort(owner | features)
                pairs = pairs[np.diff(pairs, prepend=pairs[:1] + np.uint32(1)) != 0]
                seen[k * FEATURES : (k + 1) * FEATURES] += np.bincount(pairs & np.uint32((1 << 17) - 1), minlength=FEATURES)
    at = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(seen[at])], ["feature", "texts"])


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(0)):
            found, begins = _features(texts)
            vectors, shares = [], []
            for a, b in zip(begins[:-1], begins[1:], strict=True):
                counts = np.concatenate([np.bincount(x[a:b], minlength=FEATURES) for x in found])
                vectors.append(np.flatnonzero(counts))
                shares.append(counts[vectors[-1]] / max(1, b - a))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).slice(texts.first, texts.n), *packed(vectors, shares)], ["lang", "features", "shares"])


def fit_languages(labelled: DataFrame, sample: int = 1500) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of rows that have both.

    Document frequencies cover all rows.  The weights see about ``sample``
    different texts of each language, or all if it has fewer, chosen by a hash
    and each taken once.  So copies don't crowd out other texts, and what
    reaches the Spark driver depends on the number of languages only.
    """
    labelled = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    labelled = labelled.where("text is not null and lang is not null")
    key = F.xxhash64("text")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("rows"), F.count_distinct(key).alias("texts")).collect()
    languages = sorted(r["lang"] for r in sizes)
    if not languages:
        return LanguageModel([], np.zeros((len(SIZES) * FEATURES, 0), np.float32))
    seen = np.zeros(len(SIZES) * FEATURES)
    frequencies = labelled.select("text").mapInArrow(_frequencies, "feature int, texts long")
    for row in frequencies.groupBy("feature").agg(F.sum("texts").alias("texts")).toLocalIterator():
        seen[row["feature"]] = row["texts"]
    idf = np.log((1 + sum(r["rows"] for r in sizes)) / (1 + seen)) + 0.1
    idf[FEATURES - 1 :: FEATURES] = 0

    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, sample / r["texts"]))])
    chosen = F.pmod(key, F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)
    rows = labelled.where(chosen).select("text", "lang").distinct().mapInArrow(_vectors, "lang string, features binary, shares binary").collect()
    number = {lang: k for k, lang in enumerate(languages)}
    examples = []
    for row in sorted(rows, key=lambda r: (r["lang"], r["features"], r["shares"])):
        at, shares = unpacked(row)
        examples.append(Example(at, shares * idf[at] * SCALE, number[row["lang"]]))
    held = examples[::5]
    weights = follow_the_leader([x for k, x in enumerate(examples) if k % 5] or examples, len(idf), len(languages))
    return LanguageModel(languages, (weights * idf[:, None] * SCALE / temperature(held, weights)).astype(np.float32))


def _predicted(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    names = pa.array([*model.languages, UNDETERMINED])
    for batch in batches:
        for texts in slices(batch.column(1)):
            found, begins = _features(texts)
            lettered = batch.column(2).slice(texts.first, texts.n).to_numpy(zero_copy_only=False).astype(bool)
            best, score = np.full(texts.n, len(model.languages)), np.zeros(texts.n)
            if model.languages:
                chances = softmax(sum(means(model.weights[k * FEATURES : (k + 1) * FEATURES], x, begins) for k, x in enumerate(found)))
                best, score = np.where(lettered, chances.argmax(1), best), np.where(lettered, chances.max(1), 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first, texts.n), names.take(pa.array(best)), pa.array(score)],
                ["row", "lang_pred", "score"],
            )


def identify_languages(documents: DataFrame, model: LanguageModel, carried: list[str] | None = None) -> DataFrame:
    """The likeliest language of each row's whole ``text`` and its probability.

    Returns ``row``, a struct of the input's columns, with ``lang_pred`` and
    ``score``.  A null text, one without a letter, and every text under a model
    without languages is ``und`` with score 0.  ``carried`` names the columns of
    ``row``; by default it has all.
    """
    text, row = F.col("text").cast("string"), F.struct(*[F.col(f"`{x}`") for x in carried or documents.columns])
    rows = documents.select(row.alias("row"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    schema = StructType([rows.schema["row"], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return rows.mapInArrow(lambda batches: _predicted(batches, model), schema)


def in_known_language(documents: DataFrame, model: LanguageModel, min_score: float = 0.35) -> DataFrame:
    """The rows whose language the model recognises with at least ``min_score``, unchanged."""
    known = identify_languages(documents, model).where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score))
    return known.select("row.*")


def held_out() -> F.Column:
    """Whether a document is kept from training, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every row of ``documents``; a quarter of the rows is never learnt from."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_languages(documents.where(~held_out()))
    found = identify_languages(documents, model, ["doc_id"]).select("row.doc_id", "lang_pred", "score")
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")
