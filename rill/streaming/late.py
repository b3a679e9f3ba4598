"""Download counts of a live feed that keep what comes too late.

A line is late when its window was closed by the batches before: their largest
time, less the allowed delay, had reached the window's end.  Late lines go to a
table of their own, so what the counts lack can be reported or added later
without reading the feed again.  Between batches only the sums of open windows
are carried on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rill.functions.time import interval_ms
from rill.operators.access_log import parse_access_log
from rill.operators.windows import counted as takes_part
from rill.streaming.aggregates import DOWNLOAD_DELAY
from rill.streaming.carried import Carried, counted
from rill.streaming.runner import trigger

WINDOW = ["package", "window_start", "window_end"]
SUMS = "package string, window_start timestamp, window_end timestamp, success long, failure long"
LATE = "seq long, ts timestamp, package string, success int, failure int, value string"


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*WINDOW).agg(*(F.sum(c).cast("long").alias(c) for c in ("success", "failure")))


def count_batches(folder: str, size: str, delay: str):
    """A ``foreachBatch`` function for access log lines: closed windows to ``counts``, late lines to ``late``."""
    carried = Carried(f"{folder}/state", SUMS, "latest long")

    def work(batch: DataFrame, batch_id: int) -> None:
        spark, attempt = batch.sparkSession, uuid.uuid4().hex
        if carried.done(spark, batch_id):
            return
        before, still_open = carried.before(spark, batch_id)
        window = F.window("ts", size)
        parsed = (parse_access_log(batch, keep=("value",)).withColumn("counts", takes_part())
                  .withColumn("window_start", window["start"]).withColumn("window_end", window["end"]).persist())

        def closed(latest: int | None):
            """Whether a window has ended once ``latest`` (microseconds) was seen."""
            return F.lit(False) if latest is None else F.unix_micros("window_end") <= latest - interval_ms(delay) * 1000

        try:
            newest = parsed.agg(F.max(F.unix_micros("ts"))).first()[0]  # a reject moves the time on too
            known = before and before.latest
            latest = max((t for t in (newest, known) if t is not None), default=None)
            came_late = closed(known)
            sums = _summed(parsed.where(F.col("counts") & ~came_late))
            if still_open is not None:
                sums = _summed(sums.unionByName(still_open))
            place = f"batch={batch_id}/attempt={attempt}"
            (parsed.where(F.col("counts") & came_late).select("seq", "ts", "package", "success", "failure", "value")
             .write.parquet(f"{folder}/late/{place}"))
            sums.where(closed(latest)).write.parquet(f"{folder}/counts/{place}")
            carried.finish(batch_id, attempt, sums.where(~closed(latest)), latest)
        finally:
            parsed.unpersist()

    return work


def start_counts(lines: DataFrame, folder: str, checkpoint: str, size: str = "10 seconds", delay: str = DOWNLOAD_DELAY,
                 every: str | None = None) -> StreamingQuery:
    """Count a stream of access log lines under ``folder``: once over what is there, or with ``every`` until stopped."""
    return trigger(lines.writeStream.foreachBatch(count_batches(folder, size, delay))
                   .option("checkpointLocation", checkpoint), every).start()


def _output(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    found = spark.read.schema(f"{schema}, batch long, attempt string").parquet(f"{folder}/{name}")
    return counted(spark, f"{folder}/state", found).drop("batch", "attempt")


def window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``package``, ``window_start``, ``window_end``, ``success``, ``failure`` of the windows closed so far."""
    return _output(spark, folder, "counts", SUMS)


def late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that came after their window had closed, parsed, with the line itself as ``value``."""
    return _output(spark, folder, "late", LATE)
