"""Result tables to the one-column ``value`` lines the sinks write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def counts_json(counts: DataFrame) -> DataFrame:
    """Window counts as JSON objects with keys ``time``, ``package``, ``success``, ``failure``."""
    return counts.select(F.to_json(F.struct(
        F.col("time_ms").alias("time"), "package", "success", "failure")).alias("value"))


def alarms_json(alarms: DataFrame, rate: str = "int") -> DataFrame:
    """Alarms as JSON objects with keys ``time``, ``package``, ``failureRate``.

    ``rate="int"`` writes the integer rate (0 or 1), ``"true"`` the pooled rate.
    """
    column = {"int": "failure_rate_int", "true": "failure_rate"}[rate]
    return alarms.select(F.to_json(F.struct(
        F.col("time_ms").alias("time"), "package", F.col(column).alias("failureRate"))).alias("value"))


def totals_text(totals: DataFrame) -> DataFrame:
    """Edit totals as ``(user,total)`` lines; the window is not shown."""
    return totals.select(F.concat(F.lit("("), F.col("user"), F.lit(","),
                                  F.col("byte_diff").cast("string"), F.lit(")")).alias("value"))


def labels_text(matches: DataFrame) -> DataFrame:
    """Sequence matches as their label lines, such as ``a1b2``."""
    return matches.select(F.col("result").alias("value"))


def rollup_rows(rollup: DataFrame) -> DataFrame:
    """The SQL roll-up in its delimited-file column order: mean time, package, sums."""
    return rollup.select("mean_time_ms", "package", "success", "failure")


def sums_rows(counts: DataFrame) -> DataFrame:
    """Just the two sums per package and window (equal rows repeat)."""
    return counts.select("success", "failure")
