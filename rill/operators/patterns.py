"""Ordered patterns: repeated failures per package, and an event directly followed by another.

Failure alarms work on window counts (one row per package and window).  A
window *fails* when ``success < failure``; ties are healthy and the
all-zero sentinel windows never fail.

``relaxed`` contiguity
    each failing window pairs with the package's next failing window;
    healthy and empty windows in between are skipped and pairs overlap, so n
    failing windows give n - 1 alarms.  This is the pattern the monitor runs.
``strict`` contiguity
    a package's consecutive non-empty windows must both fail.  Every strict
    alarm is also a relaxed one.

Both are a ``lead`` over the package's windows ordered by start.  A package's
window rows are bounded by the time span divided by the window size (60,480
per week at 10 s) however many lines the feed carries, so one package per
window partition is safe even for the hottest package.

``adjacent_pairs`` finds a first event immediately followed by a second one in
one global order.  A global ``lead`` would run in a single task, so the rows
are cut into contiguous ranges of the order instead: each task pairs
neighbours inside its ranges, and only the first and last row of each range
are compared across range boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rill.operators.ordered import BUCKET, with_order_bucket
from rill.schemas import OK

CONTIGUITY = ("relaxed", "strict")


def failing(success: Column | str = "success", failure: Column | str = "failure") -> Column:
    s = F.col(success) if isinstance(success, str) else success
    f = F.col(failure) if isinstance(failure, str) else failure
    return s < f


def failing_windows(counts: DataFrame) -> DataFrame:
    """Window counts where failures outnumber successes."""
    return counts.where(failing())


def _alarm_rows(first: Column, second: Column) -> list[Column]:
    fails = first["failure"] + second["failure"]
    total = first["success"] + second["success"] + fails
    return [
        first["time_ms"].alias("time_ms"),
        first["window_start"].alias("first_window_start"),
        second["window_start"].alias("second_window_start"),
        F.when(total == 0, F.lit(0.0)).otherwise(fails / total).cast("double").alias("failure_rate"),
        F.when(total == 0, F.lit(0)).otherwise(F.call_function("div", fails, total)).cast("int")
        .alias("failure_rate_int"),
    ]


def failure_alarms(counts: DataFrame, contiguity: str = "relaxed") -> DataFrame:
    """``package, time_ms, first_window_start, second_window_start, failure_rate, failure_rate_int``.

    ``failure_rate`` is the pooled rate ``(f1 + f2) / (s1 + s2 + f1 + f2)``;
    ``failure_rate_int`` is the same in integer division (1 only when neither
    window had a success).  ``time_ms`` is the first window's time.
    """
    if contiguity not in CONTIGUITY:
        raise ValueError(f"contiguity must be one of {CONTIGUITY}")
    row = F.struct("window_start", "time_ms", "success", "failure")
    by_package = Window.partitionBy("package").orderBy("window_start")
    candidates = failing_windows(counts) if contiguity == "relaxed" else counts
    paired = candidates.select("package", row.alias("first"), F.lead(row, 1).over(by_package).alias("second"))
    paired = paired.where(F.col("second").isNotNull())
    if contiguity == "strict":
        paired = paired.where(failing("first.success", "first.failure")
                              & failing("second.success", "second.failure"))
    return paired.select("package", *_alarm_rows(F.col("first"), F.col("second")))


def failing_packages(alarms: DataFrame) -> DataFrame:
    """Per package with alarms: how many, its failing windows, first and last alarm start."""
    return alarms.groupBy("package").agg(
        F.count(F.lit(1)).alias("alarms"),
        (F.count(F.lit(1)) + 1).alias("failing_windows"),
        F.min("first_window_start").alias("first_alarm_start"),
        F.max("first_window_start").alias("last_alarm_start"),
    )


def outages(counts: DataFrame) -> DataFrame:
    """Runs of consecutive failing windows per package, merged into outage spans.

    A package's non-empty windows are taken in start order; each maximal run
    of failing windows (no healthy window in between; empty windows do not
    exist, so they do not split a run) is one outage: ``package,
    outage_start, outage_end, windows, successes, failures``.  A run of two or
    more windows is where strict alarms fire.  The run number is a running
    count of healthy-to-failing changes, so the whole job is one partitioning
    by package: the window functions and the grouping by (package, run) share it.
    """
    by_package = Window.partitionBy("package").orderBy("window_start")
    flagged = counts.select("package", "window_start", "window_end", "success", "failure",
                            failing().alias("_fails"))
    starts = flagged.withColumn(
        "_starts", F.col("_fails") & ~F.coalesce(F.lag("_fails", 1).over(by_package), F.lit(False)))
    runs = starts.withColumn("_run", F.sum(F.col("_starts").cast("long")).over(
        by_package.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return runs.where("_fails").groupBy("package", "_run").agg(
        F.min("window_start").alias("outage_start"),
        F.max("window_end").alias("outage_end"),
        F.count(F.lit(1)).alias("windows"),
        F.sum("success").alias("successes"),
        F.sum("failure").alias("failures"),
    ).drop("_run")


# --- adjacent pairs in one global order ------------------------------------

def adjacent_pairs(events: DataFrame, first: Column, second: Column,
                   order_by: tuple[str, ...] = ("ts", "seq"), partitions: int | None = None) -> DataFrame:
    """Every row matching ``first`` whose very next row (in ``order_by``) matches ``second``.

    Returns ``first_seq, second_seq, ts`` (the second row's time) and both rows'
    ``value``.  Every input row occupies a place in the order, so any row in
    between breaks a pair.  Rows equal in all ordering columns must be
    interchangeable (copies of one record).

    The rows are cut into contiguous ranges of the leading order column (see
    ``rill.operators.ordered``); if ``events`` already carries the
    ``_order_bucket`` column (added before parsing, say), those ranges are used.
    One pass finds each row's successor within its range.  Only pairs and the
    first and last row of each range go on; the latter meet in one small group,
    where the last row of a range finds its successor in the next one.
    """
    if BUCKET not in events.columns:
        lead_col = F.col(order_by[0])
        key = F.unix_micros(lead_col) if dict(events.dtypes)[order_by[0]].startswith("timestamp") else lead_col
        events = with_order_bucket(events, key, partitions)
    row = F.struct("seq", "ts", "value", F.coalesce(second, F.lit(False)).alias("is_second"))
    slim = events.select(BUCKET, *order_by, row.alias("_row"), F.coalesce(first, F.lit(False)).alias("_is_first"))
    if partitions:
        slim = slim.repartition(partitions, BUCKET)
    in_range = Window.partitionBy(BUCKET).orderBy(*order_by)
    placed = slim.select(BUCKET, "_row", "_is_first", F.lead("_row").over(in_range).alias("_next"),
                         F.lag("_row").over(in_range).isNull().alias("_opens"))
    closes = F.col("_next").isNull()
    edge = F.col("_opens") | closes
    kept = placed.where(edge | F.col("_is_first") & F.col("_next.is_second"))
    # Ranges are numbered from 0, so -1 is free for the edges.
    among_edges = Window.partitionBy(F.when(edge, F.lit(-1)).otherwise(F.col(BUCKET))).orderBy(BUCKET, closes)
    following = kept.select("_row", "_is_first", F.when(closes, F.lead("_row").over(among_edges))
                            .otherwise(F.col("_next")).alias("_next"))
    return following.where(F.col("_is_first") & F.col("_next.is_second")).select(
        F.col("_row.seq").alias("first_seq"), F.col("_next.seq").alias("second_seq"), F.col("_next.ts").alias("ts"),
        F.col("_row.value").alias("first_value"), F.col("_next.value").alias("second_value"))


def sequence_matches(tokens: DataFrame, first_type: str = "a", second_type: str = "b",
                     order_by: tuple[str, ...] = ("ts", "seq"), partitions: int | None = None) -> DataFrame:
    """``first_seq, second_seq, ts, result``: an ok ``first_type`` event directly followed by an ok ``second_type``.

    All parsed rows (sentinels and rejects too) take part in the order; event
    types are compared exactly.  ``result`` is the label such as ``a7b-1``.
    """
    ok = F.col("parse_status") == F.lit(OK)
    pairs = adjacent_pairs(tokens, ok & (F.col("event_type") == first_type),
                           ok & (F.col("event_type") == second_type), order_by, partitions)
    return pairs.select("first_seq", "second_seq", "ts",
                        F.concat(F.lit(first_type), F.col("first_value").cast("string"),
                                 F.lit(second_type), F.col("second_value").cast("string")).alias("result"))
