"""Session helpers: a configured local session and the shared work folder.

Jobs that write intermediate results or tables need a folder that every
executor can reach.  They use the session's ``spark.checkpoint.dir``, which
a cluster points at shared storage; nothing falls back to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", app: str = "ledgerwash") -> SparkSession:
    """A local session configured the way the library expects to run."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", "8")
        .getOrCreate()
    )


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` in which names that differ only in case are different columns.

    A frame keeps the rules of the session that made it, so one with such columns can
    be addressed by name and saved, and ``spark`` stays as it is.  Reading the saved
    files needs ``spark.sql.caseSensitive`` too.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint folder when one was set
    programmatically, and raises when there is none rather than guessing a
    local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/ledgerwash/{job}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared work folder and read it back.

    Fixes a small intermediate result, cuts its lineage, and tells Spark its
    real size: a join with it broadcasts it while it is small, and shuffles
    otherwise.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/data"
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_name(prefix: str) -> str:
    """A unique catalog table name for one run."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
