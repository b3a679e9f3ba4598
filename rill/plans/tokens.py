"""The sequence detector's batch jobs over the stored token feed.

Every function takes ``(spark, root)``: ``root`` is the folder holding
``token_lines.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from rill.operators import export, patterns, quality, tokens
from rill.operators.ordered import BUCKET, with_order_bucket
from rill.session import run_dir
from rill.sinks import read_text_folder, write_text
from rill.sources import read_lines

FEED = "token_lines"


def parsed(spark: SparkSession, root: str) -> DataFrame:
    return tokens.parse_tokens(read_lines(spark, root, FEED))


def token_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each raw token line as a typed event with its parse status."""
    return parsed(spark, root)


def token_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose value is not an integer, written to a quarantine table."""
    path = f"{run_dir(spark, 'token-quarantine')}/quarantine"
    tokens.token_rejects(read_lines(spark, root, FEED)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def token_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality.token_quality(parsed(spark, root))


def sequence_a_then_b(spark: SparkSession, root: str) -> DataFrame:
    """Every ``a`` event immediately followed by a ``b`` event in (ts, seq) order.

    The order ranges are cut on the raw lines' arrival time, so working out
    their bounds reads one column of the feed and the parse runs once.
    """
    lines = with_order_bucket(read_lines(spark, root, FEED), F.unix_micros("ingest_ts"))
    return patterns.sequence_matches(tokens.parse_tokens(lines, keep=(BUCKET,)))


def sequence_labels_text(spark: SparkSession, root: str) -> DataFrame:
    return export.labels_text(sequence_a_then_b(spark, root))


def sequence_matches_hourly(spark: SparkSession, root: str) -> DataFrame:
    return quality.matches_per_hour(sequence_a_then_b(spark, root))


def sequence_detector_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Match labels over the whole stored feed, written to a text folder and read back."""
    path = write_text(export.labels_text(sequence_a_then_b(spark, root)),
                      f"{run_dir(spark, 'sequence-backfill')}/labels")
    return read_text_folder(spark, path)
