"""Landed files that no load took in time, reported while landings and load attempts arrive.

Landings are the clock: a landing is due 24 hours after it arrived, and it is
reported once a landing arrives at that time or later.  Load attempts may stop
altogether, so they never hold the clock back nor move it.  Both sides keep only
what can still be matched, and the checkpoint remembers what was reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwash.operators.audit import LANDING, normalized_status
from ledgerwash.streaming.jobs import stream_settings

#: An attempt's own watermark lies so far back that only landings move the common one.
_NEVER = "36500 days"
_POLICY = "spark.sql.streaming.multipleWatermarkPolicy"


def overdue_landings(lines: DataFrame, attempts: DataFrame, hours: int = 24, patience: str = "0 seconds") -> DataFrame:
    """Landings without an ``ok`` attempt that started within ``hours`` of them.

    ``lines`` and ``attempts`` are streams of landed lines and load attempts.
    Attempts that arrive after landings from later than their start are only seen
    when the landings are at most ``patience`` ahead, which delays each report.
    """
    # A landing that comes exactly when another is due counts, so the clock runs a millisecond ahead.
    clock = (F.col("landed_at") + F.expr("interval 1 millisecond")).alias("clock")
    landings = lines.select(*LANDING, clock).withWatermark("clock", patience).dropDuplicates(["file_name", "clock"])
    taken = attempts.where(normalized_status() == "ok").select(F.col("file_name").alias("taken_file"), "started_at").withWatermark("started_at", _NEVER)
    in_time = F.expr(f"file_name = taken_file and started_at >= clock - interval 1 millisecond "
                     f"and started_at <= clock - interval 1 millisecond + interval {hours} hours")
    return landings.join(taken, in_time, "left_outer").where("taken_file is null").select(
        *LANDING, (F.col("landed_at") + F.expr(f"interval {hours} hours")).alias("due_at"))


def start_overdue_stream(lines: DataFrame, attempts: DataFrame, sink_dir: str, checkpoint_dir: str, hours: int = 24,
                         patience: str = "0 seconds", available_now: bool = True) -> StreamingQuery:
    """Append each overdue landing to ``sink_dir`` once, also when the stream is stopped and started again."""
    writer = (overdue_landings(lines, attempts, hours, patience).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    with stream_settings(lines.sparkSession, **{_POLICY: "max"}):
        return (writer.trigger(availableNow=True) if available_now else writer).start(sink_dir)
