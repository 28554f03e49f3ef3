"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A change holds what a document counted before and what it counts after.  Either
may be missing: an insert has no before, a delete no after.  A batch of changes
adds a few rows of signed sums to the rollup, and the totals are the sums of all
batches, so no document is counted again.

A batch is written under its own name, and only its first complete copy ever
counts.  So it can be sent again when its writer failed or wasn't sure, and other
content under a known name changes nothing.  Nothing in the rollup's folder is
replaced or removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwash.llm.staging import staged
from ledgerwash.llm.tokens import encoder

KEYS = ["source", "lang", "tokenizer"]
COUNT = "struct<source:string,lang:string,tokenizer:string,tokens:bigint>"
_ROWS = "batch string, attempt string, rows long, source string, lang string, tokenizer string, documents long, tokens long"


def _counted(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(batch.num_columns - 1)
        counts = [pa.array(encoder(path).count(texts.slice(a, 256).to_pylist())) for a in range(0, len(texts), 256)]
        tokens = pa.concat_arrays(counts) if counts else pa.array([], pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], tokens], [*batch.schema.names[:-1], "tokens"])


def count_tokens(documents: DataFrame, vocabulary: str, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``count``, the document's entry in the rollup; a null text has 0 tokens."""
    rows = documents.select("doc_id", *[F.col(x).cast("string").alias(x) for x in ("source", "lang", "text")])
    counted = rows.mapInArrow(lambda batches: _counted(batches, vocabulary), "doc_id long, source string, lang string, tokens long")
    return counted.select("doc_id", F.struct("source", "lang", F.lit(tokenizer).alias("tokenizer"), "tokens").alias("count"))


def _complete(rows: DataFrame) -> DataFrame:
    """The first complete attempt of each batch, by the time at which its last file was written."""
    attempts = rows.groupBy("batch", "attempt").agg(
        F.count("*").alias("found"), F.max("rows").alias("rows"), F.max("_metadata.file_modification_time").alias("done"))
    return attempts.where("found = rows").groupBy("batch").agg(F.min_by("attempt", F.struct("done", "attempt")).alias("attempt"))


def _holds(spark: SparkSession, path: str, batch: str) -> bool:
    try:
        rows = spark.read.schema(_ROWS).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return not _complete(rows.where(F.col("batch") == batch)).isEmpty()


def commit(changes: DataFrame, path: str, batch: str) -> None:
    """Add the changes' signed sums to the rollup at ``path`` as ``batch``.

    ``changes`` has the structs ``before`` and ``after``.  A missing source or
    language is a group of its own.  A batch that the rollup already holds is
    ignored, whatever it has this time; that includes a batch without changes,
    which leaves a row of zeros.  Each row of ``changes`` counts, also when it repeats.
    """
    spark = changes.sparkSession
    if _holds(spark, path, batch):
        return
    signed = F.explode(F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").cast(COUNT).alias("of")),
                               F.struct(F.lit(1).alias("sign"), F.col("after").cast(COUNT).alias("of")))).alias("entry")
    sums = staged(
        changes.select(signed).where("entry.of is not null").select("entry.sign", "entry.of.*").groupBy(*KEYS)
        .agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.coalesce("tokens", F.lit(0))).alias("tokens")),
        "signed-sums",
    )
    zeros = spark.range(1).select(*[F.lit(None).cast("string").alias(x) for x in KEYS], F.lit(0).alias("documents"), F.lit(0).alias("tokens"))
    names = F.lit(batch).alias("batch"), F.lit(uuid.uuid4().hex).alias("attempt"), F.lit(sums.count() + 1).cast("long").alias("rows")
    sums.union(zeros).select(*names, "*").write.mode("append").parquet(path)


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens of each source, language and tokenizer over all batches."""
    rows = spark.read.schema(_ROWS).parquet(path)
    return (
        rows.join(_complete(rows), ["batch", "attempt"]).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents <> 0 or tokens <> 0")
    )
