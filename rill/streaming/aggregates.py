"""Watermarked streaming aggregations built from the batch operators.

The batch operators are written so that they also plan as streaming
aggregations: grouping keys include ``F.window`` over the watermarked event
time, so Spark evicts and emits each window once the watermark passes its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.operators import windows

# Watermark delays of the three jobs: largest event time seen minus this.
DOWNLOAD_DELAY = "3500 milliseconds"
SEQUENCE_DELAY = "1 second"
EDIT_DELAY = "2 seconds"


def with_event_time(df: DataFrame, ts: str = "ts", delay: str = DOWNLOAD_DELAY) -> DataFrame:
    """Declare ``ts`` as event time with a bounded-disorder watermark ``delay`` behind the largest seen."""
    return df.withWatermark(ts, delay)


def stream_outcome_counts(parsed: DataFrame, size: str = "10 seconds", time_policy: str = "first",
                          delay: str = DOWNLOAD_DELAY) -> DataFrame:
    """Closed-window outcome counts of a parsed download stream (``first`` or ``mean`` time)."""
    if time_policy == "pairwise":
        raise ValueError("use rill.streaming.processors.package_windows for the pairwise time")
    return windows.outcome_counts(with_event_time(parsed, "ts", delay), size, time_policy)


def stream_edit_totals(edits: DataFrame, size: str = "3 seconds", delay: str = EDIT_DELAY) -> DataFrame:
    """Closed-window net bytes per user of an edit stream; every edit moves the watermark, skipped ones too."""
    return _closed_totals(_marked(edits), size, delay)


def stream_edit_totals_with_heartbeat(edits: DataFrame, heartbeats: DataFrame, size: str = "3 seconds",
                                      delay: str = EDIT_DELAY) -> DataFrame:
    """Closed-window net bytes per user, with heartbeat rows moving the watermark.

    Heartbeat rows (only a ``ts``) are unioned before the watermark.
    """
    beats = heartbeats.select("ts", F.lit(None).cast("string").alias("user"), F.lit(None).cast("long").alias("byte_diff"),
                              F.lit(False).alias("_real"))
    return _closed_totals(_marked(edits).unionByName(beats), size, delay)


def _marked(edits: DataFrame) -> DataFrame:
    """Edits with a flag for those that count: a user and a byte count are there."""
    real = F.col("user").isNotNull() & F.col("byte_diff").isNotNull()
    return edits.select("ts", "user", F.col("byte_diff").cast("long").alias("byte_diff"), real.alias("_real"))


def _closed_totals(rows: DataFrame, size: str, delay: str) -> DataFrame:
    """Net bytes per user and window of the marked rows.

    Other rows are left out by a count of real ones, not by a filter: a filter
    on the user would be pushed below the watermark, which they must move.
    """
    timed = with_event_time(rows, "ts", delay)
    out = timed.groupBy("user", F.window("ts", size).alias("window")).agg(
        F.sum(F.when(F.col("_real"), F.col("byte_diff"))).alias("byte_diff"),
        F.count_if(F.col("_real")).alias("_rows"))
    return out.where(F.col("_rows") > 0).select(
        "user", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "byte_diff")
