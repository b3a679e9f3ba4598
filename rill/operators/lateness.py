"""How far behind the feed's running maximum time each record arrives.

For a record r, ``behind_ms`` is the largest event time among records
delivered before it (smaller ``seq``) minus r's own time: zero or less means
in order; a positive value is the delay a watermark needs to tolerate r.
Copies of a record share its ``seq`` and do not count as delivered before it.

The running maximum follows one global order, so rows are cut into contiguous
``seq`` ranges (``rill.operators.ordered``); each range's maximum is carried
forward over the small table of ranges (one row per range, broadcast), and
each task finishes its ranges with numpy.  No task sees more than its ranges.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rill.operators.ordered import BUCKET, with_order_bucket

_BEHIND = "seq long, ts timestamp, behind_ms long"


def _behind_one_range(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("seq", kind="stable")
    ms = pdf["ms"].to_numpy(dtype="int64")
    seq = pdf["seq"].to_numpy(dtype="int64")
    lowest = np.iinfo("int64").min
    carry = pdf["carry_ms"].to_numpy()[0]
    carry = lowest if pd.isna(carry) else int(carry)
    # Largest time per seq, then the running maximum over strictly smaller seqs.
    starts = np.flatnonzero(np.r_[True, seq[1:] != seq[:-1]])
    per_seq = np.maximum.reduceat(ms, starts)
    before = np.maximum.accumulate(np.r_[carry, per_seq[:-1]])
    prior = np.repeat(before, np.diff(np.r_[starts, len(seq)]))
    behind = np.where(prior == lowest, 0, prior - ms)
    return pd.DataFrame({"seq": seq, "ts": pdf["ts"].to_numpy(), "behind_ms": np.maximum(behind, 0)})


def _behind_in_ranges(batches):
    """Rows arrive sorted by range then seq; a range may span several batches."""
    pending = None
    for pdf in batches:
        if pending is not None:
            pdf = pd.concat([pending, pdf], ignore_index=True)
        if pdf.empty:
            continue
        last = pdf["_bucket"].iloc[-1]
        done = pdf[pdf["_bucket"] != last]
        pending = pdf[pdf["_bucket"] == last]
        for _, rows in done.groupby("_bucket", sort=True):
            yield _behind_one_range(rows)
    if pending is not None and not pending.empty:
        yield _behind_one_range(pending)


def arrival_lateness(rows: DataFrame, seq: str = "seq", ts: str = "ingest_ts",
                     partitions: int | None = None) -> DataFrame:
    """``seq, ts, behind_ms`` for every row (copies included), in no particular order."""
    timed = (rows.where(F.col(ts).isNotNull())
             .select(F.col(seq).alias("seq"), F.col(ts).alias("ts"), F.unix_millis(ts).alias("ms")))
    bucketed = with_order_bucket(timed, F.col("seq"), partitions).withColumnRenamed(BUCKET, "_bucket")
    # One row per range: the largest time of all earlier ranges.
    ranges = bucketed.groupBy("_bucket").agg(F.max("ms").alias("range_max"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = ranges.select("_bucket", F.max("range_max").over(earlier).alias("carry_ms"))
    # The range table has one row per range, so broadcasting it is bounded by the range count.
    joined = bucketed.join(F.broadcast(carry), "_bucket", "left")
    spread = joined.repartition(partitions, "_bucket") if partitions else joined.repartition("_bucket")
    return (spread.sortWithinPartitions("_bucket", "seq")
            .select("_bucket", "seq", "ts", "ms", "carry_ms")
            .mapInPandas(_behind_in_ranges, _BEHIND))


# Lateness classes reported per hour, by how far behind the running maximum a line arrives:
# the 3.5 s delay of the download watermark, one minute and one hour.
LATENESS_BOUNDS_MS = (3_500, 60_000, 3_600_000)


def lateness_profile(lateness: DataFrame) -> DataFrame:
    """Per UTC hour of arrival time: lines in order and behind by up to 3.5 s, 1 min, 1 h, or more."""
    behind = F.col("behind_ms")
    low, minute, hour = LATENESS_BOUNDS_MS
    return lateness.groupBy(F.date_trunc("hour", "ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(behind <= 0).alias("in_order"),
        F.count_if((behind > 0) & (behind <= low)).alias("behind_3500ms"),
        F.count_if((behind > low) & (behind <= minute)).alias("behind_1min"),
        F.count_if((behind > minute) & (behind <= hour)).alias("behind_1h"),
        F.count_if(behind > hour).alias("behind_more"),
        F.max("behind_ms").alias("max_behind_ms"),
    )
