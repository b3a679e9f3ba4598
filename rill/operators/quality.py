"""Hourly feed health: how many lines parsed, became sentinels or were rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.schemas import OK, REJECT, SENTINEL


def _status_counts(parsed: DataFrame, extra: list) -> DataFrame:
    status = F.col("parse_status")
    return parsed.groupBy(F.date_trunc("hour", "ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(status == F.lit(OK)).alias("ok"),
        F.count_if(status == F.lit(SENTINEL)).alias("sentinel"),
        F.count_if(status == F.lit(REJECT)).alias("reject"),
        *extra,
    )


def access_log_quality(parsed: DataFrame) -> DataFrame:
    """``hour_start, lines, ok, sentinel, reject, failures`` from parsed access-log rows."""
    failures = F.sum(F.when(F.col("parse_status") == F.lit(OK), F.col("failure")).otherwise(0)).cast("long")
    return _status_counts(parsed, [failures.alias("failures")])


def token_quality(parsed: DataFrame) -> DataFrame:
    """``hour_start, lines, ok, sentinel, reject`` from parsed token rows."""
    return _status_counts(parsed, [])


def matches_per_hour(matches: DataFrame) -> DataFrame:
    """``hour_start, matches``: pattern matches per UTC hour of the match time."""
    return matches.groupBy(F.date_trunc("hour", "ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("matches"))
