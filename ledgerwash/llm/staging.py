"""Intermediate tables kept as Parquet in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerwash.session import new_run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, write it down and read it back.

    Work after this point restarts from the files when an executor is lost.
    As the result is a plain scan of known size, Spark broadcasts it in joins
    only while it is small, and otherwise splits skewed keys on either side.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
