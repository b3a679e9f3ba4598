"""Keyed tumbling-window aggregations.

``outcome_counts`` sums download outcomes per package and epoch-aligned
window and stamps each window with one of three times:

``first``
    the time of the row that arrived first (smallest ``seq``); a plain
    ``min`` over ``struct(seq, time)``, so partial aggregation runs before the
    shuffle.
``mean``
    the floor of the mean row time, computed exactly as the window start plus
    the integer mean of the offsets inside the window (offsets are smaller
    than the window, so their sum cannot overflow).  Also partial-aggregated.
``pairwise``
    the monitor's folded time: rows in ``seq`` order, starting from the first
    row's time, ``t = floor((t + next) / 2)``.  The fold is not associative,
    so it cannot be a plain aggregate; see :func:`pairwise_time_counts`.

``edit_totals`` is the signed byte sum per user and window.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.functions.time import interval_ms
from rill.schemas import REJECT

TIME_POLICIES = ("first", "pairwise", "mean")


def counted(time_col: str = "ts"):
    """Whether a parsed row takes part in the counts: sentinels yes, rejects and untimed rows no."""
    return (F.col("parse_status") != F.lit(REJECT)) & F.col(time_col).isNotNull()



def outcome_counts(parsed: DataFrame, size: str = "10 seconds", time_policy: str = "first",
                   time_col: str = "ts", partitions: int | None = None, seq_ties: str = "copies") -> DataFrame:
    """Per package and window: ``package, window_start, window_end, time_ms, success, failure``.

    ``parsed`` is the output of ``parse_access_log``; rejects are skipped here.
    ``time_col`` is the event time the windows are built on.

    ``seq_ties`` says what rows sharing an arrival number are: ``"copies"``
    (redelivered duplicates with the same time, as the feeds promise) lets the
    first-arrival time be a ``min_by`` that hash-aggregates; ``"distinct"``
    breaks ties by the smaller time, which needs a struct minimum and a
    sort-based aggregation.

    Rejects are left out with conditional aggregates and a filter on the
    aggregated row count, rather than a filter before the aggregation: a filter
    on the parse status would be pushed below the parser's projections into the scan, where Catalyst inlines the whole parser into the predicate.
    """
    if time_policy not in TIME_POLICIES:
        raise ValueError(f"time_policy must be one of {TIME_POLICIES}")
    if time_policy == "pairwise":
        return pairwise_time_counts(parsed, size, time_col, partitions)
    keep = counted(time_col)
    w = parsed.select(
        "package", "seq", "success", "failure", keep.alias("_keep"),
        F.unix_millis(time_col).alias("_ms"),
        F.window(time_col, size).alias("window"),
    )
    kept = F.col("_keep")
    if time_policy == "first" and seq_ties == "copies":
        time_agg = F.min_by(F.when(kept, F.col("_ms")), F.when(kept, F.col("seq")))
    elif time_policy == "first":
        time_agg = F.min(F.when(kept, F.struct(F.col("seq"), F.col("_ms").alias("ms"))))["ms"]
    else:
        offset = F.col("_ms") - F.unix_millis(F.col("window.start"))
        time_agg = F.unix_millis(F.min("window.start")) + _floor_div(F.sum(F.when(kept, offset)), F.count_if(kept))
    out = w.groupBy("package", "window").agg(
        time_agg.alias("time_ms"),
        F.sum(F.when(kept, F.col("success"))).cast("long").alias("success"),
        F.sum(F.when(kept, F.col("failure"))).cast("long").alias("failure"),
        F.count_if(kept).alias("_rows"),
    )
    return out.where(F.col("_rows") > 0).select(
        "package", F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"), "time_ms", "success", "failure")


def _floor_div(num, den):
    """Integer division of two non-negative long columns (truncation is the floor)."""
    return F.call_function("div", num, den)


def mean_time_rollup(parsed: DataFrame, size: str = "1 minute", time_col: str = "ts") -> DataFrame:
    """Per package and window: ``mean_time_ms``, ``success``, ``failure`` (the SQL roll-up)."""
    counts = outcome_counts(parsed, size, "mean", time_col)
    return counts.select("package", "window_start", "window_end",
                         F.col("time_ms").alias("mean_time_ms"), "success", "failure")


# --- pairwise folded time -------------------------------------------------
#
# Every row after the first applies f(t) = floor((t + x) / 2) to the running
# time.  With times measured from the window start, t and every x lie in [0, W).
# A run of k rows x1..xk applies
#     F(t) = floor((t + c) / 2^k),  c = x1 + 2*x2 + ... + 2^(k-1)*xk.
# Once 2^k >= W, F takes at most two adjacent values, q = floor(c / 2^k) and
# q + 1.  A further row keeps them apart only if q + x is odd.  So any run of
# rows comes down to four numbers, exactly: c and k of its first rows, where q
# ends after the others (low), and whether the values are still apart (apart):
#     F(t) = low + apart * (floor((t + c) / 2^k) - floor(c / 2^k)).
#
# Rows are grouped by package, window and a fixed range of arrival numbers, so
# no list is longer than such a range, however hot the window.  The few runs of
# each window are then applied in the order of their ranges.

SEQ_CHUNK_BITS = 12


def _folded(start, times):
    """Where the time ``start`` ends after ``times``, and 1 if ``start + 1`` ends one later, otherwise 0."""
    def step(state, x):
        total = state["low"] + x
        return F.struct(F.shiftright(total, 1).alias("low"), (state["apart"] * total.bitwiseAND(F.lit(1))).alias("apart"))

    return F.aggregate(times, F.struct(start.alias("low"), F.lit(1).cast("long").alias("apart")), step)


def _applied(time, run):
    """The running ``time`` after a run; its first row starts the time if there is none yet."""
    t = F.when(time.isNull(), run["first"]).otherwise(F.shiftright(time + run["first"], 1))
    halved = F.call_function("shiftright", t + run["c"], run["k"]) - F.call_function("shiftright", run["c"], run["k"])
    return run["low"] + run["apart"] * halved


def pairwise_time_counts(rows: DataFrame, size: str = "10 seconds", time_col: str = "ts",
                         partitions: int | None = None) -> DataFrame:
    """Outcome counts with the pairwise folded time, exact and without per-window lists.

    ``rows`` are parsed access-log rows; rejects and untimed rows are skipped.
    """
    width = interval_ms(size)
    most = max(1, math.ceil(math.log2(width)))
    # Rejects travel with a flag and are left out of the aggregates (see
    # outcome_counts for why they are not filtered out here).
    staged = rows.select(
        "package", "seq", "success", "failure", counted(time_col).alias("keep"),
        F.unix_millis(F.window(time_col, size).start).alias("ws"),
        F.unix_millis(time_col).alias("_ms"),
    )
    keys = ["package", "ws", F.shiftright("seq", SEQ_CHUNK_BITS).alias("run")]
    if partitions:
        staged = staged.repartition(partitions, "package", "ws", F.shiftright("seq", SEQ_CHUNK_BITS))
    kept = F.col("keep")
    runs = staged.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.when(kept, F.struct("seq", (F.col("_ms") - F.col("ws")).alias("d"))))).alias("rows"),
        F.sum(F.when(kept, F.col("success"))).cast("long").alias("success"),
        F.sum(F.when(kept, F.col("failure"))).cast("long").alias("failure"),
    ).where(F.size("rows") > 0).select("package", "ws", "run", "success", "failure", F.col("rows.d").alias("times"))
    exact = runs.select("*", F.slice("times", 2, most).alias("_head")).select(
        "*", F.size("_head").alias("k"),
        F.aggregate(F.reverse("_head"), F.lit(0).cast("long"), lambda c, x: c * 2 + x).alias("c"))
    rest = F.slice("times", most + 2, F.greatest(F.size("times"), F.lit(1)))
    folded = exact.select("*", _folded(F.call_function("shiftright", F.col("c"), F.col("k")), rest).alias("_end"))
    combined = folded.groupBy("package", "ws").agg(
        F.sort_array(F.collect_list(F.struct("run", F.col("times")[0].alias("first"), "c", "k", "_end.low", "_end.apart")))
        .alias("runs"),
        F.sum("success").alias("success"),
        F.sum("failure").alias("failure"),
    )
    return combined.select(
        "package",
        F.timestamp_millis("ws").alias("window_start"),
        F.timestamp_millis(F.col("ws") + F.lit(width)).alias("window_end"),
        (F.col("ws") + F.aggregate("runs", F.lit(None).cast("long"), _applied)).alias("time_ms"),
        "success", "failure",
    )


def pairwise_fold_reference(times: list[int]) -> int:
    """The folded time of a list of times in arrival order, one step at a time."""
    t = times[0]
    for x in times[1:]:
        t = (t + x) // 2
    return t


def edit_totals(edits: DataFrame, size: str = "3 seconds", user: str = "user",
                byte_diff: str = "byte_diff", ts: str = "ts") -> DataFrame:
    """Net bytes per user and window: ``user, window_start, window_end, byte_diff``.

    Edits without a user or a byte count are skipped.  Users are compared
    exactly (case, spaces and Unicode form all distinguish editors).
    """
    rows = edits.where(F.col(user).isNotNull() & F.col(byte_diff).isNotNull() & F.col(ts).isNotNull())
    out = rows.groupBy(F.col(user).alias("user"), F.window(ts, size).alias("window")).agg(
        F.sum(F.col(byte_diff).cast("long")).alias("byte_diff"))
    return out.select("user", F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "byte_diff")


def editor_activity(edits: DataFrame, size: str = "1 day") -> DataFrame:
    """Per editor and window: edits, bot edits, net, added and removed bytes, largest single change.

    Edits without a user are skipped; an edit without a byte count still
    counts as an edit but adds no bytes.  ``largest_change`` is the byte
    count of largest magnitude (ties go to the removal).  Editors are compared
    exactly.  One partially combined aggregation, so a very active account
    (a bot) is reduced where its edits are read.
    """
    rows = edits.where(F.col("user").isNotNull() & F.col("ts").isNotNull())
    diff = F.col("byte_diff").cast("long")
    out = rows.groupBy("user", F.window("ts", size).alias("window")).agg(
        F.count(F.lit(1)).alias("edits"),
        F.count_if(F.coalesce(F.col("is_bot"), F.lit(False))).alias("bot_edits"),
        F.coalesce(F.sum(diff), F.lit(0)).alias("net_bytes"),
        F.coalesce(F.sum(F.when(diff > 0, diff)), F.lit(0)).alias("bytes_added"),
        F.coalesce(F.sum(F.when(diff < 0, -diff)), F.lit(0)).alias("bytes_removed"),
        F.max_by(diff, F.struct(F.abs(diff), -diff)).alias("largest_change"),
    )
    return out.select("user", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "edits", "bot_edits", "net_bytes", "bytes_added", "bytes_removed", "largest_change")
