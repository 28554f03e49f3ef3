"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns the
columns of the ``documents`` table; the last returns packed pieces.  Results are
written between stages, so a failed stage starts again from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwash.llm.language import fit_languages, in_known_language
from ledgerwash.llm.near_duplicates import near_duplicates
from ledgerwash.llm.packing import pack_documents
from ledgerwash.llm.quality import fit_quality, judge_quality
from ledgerwash.llm.repeated_passages import without_repeats
from ledgerwash.llm.staging import staged
from ledgerwash.llm.tokens import vocabulary_path


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach."""
    return in_known_language(docs, fit_languages(docs))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    weights = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judge_quality(docs, weights).where("kept").select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    others = staged(near_duplicates(docs).where("not kept").select("doc_id"), "near-duplicates")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages that an earlier document has, and drop documents that have nothing else."""
    cut = without_repeats(docs, as_written=True).where("n_removed < n_words or n_words = 0")
    changed = F.col("n_removed") > 0
    new = {"text": F.when(changed, F.col("kept_text")).otherwise(F.col("row.text")),
           "n_chars": F.when(changed, F.length("kept_text")).otherwise(F.col("row.n_chars"))}
    return cut.select(*[new.get(x, F.col(f"row.`{x}`")).alias(x) for x in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack what is left into training sequences."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("language", language),
    ("quality", quality),
    ("near_duplicates", one_of_each),
    ("repeated_passages", new_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
