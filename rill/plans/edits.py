"""The edit-volume job's batch forms over stored edits and the JSON edit feed.

Every function takes ``(spark, root)``: ``root`` is the folder holding
``edits.parquet`` and ``edit_feed_lines.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.operators import edit_feed, editors, export, windows
from rill.session import run_dir
from rill.sinks import read_text_folder, write_text
from rill.sources import read_edits, read_lines

EDIT_WINDOW = "3 seconds"
FEED = "edit_feed_lines"


def edit_bytes_per_user(spark: SparkSession, root: str) -> DataFrame:
    return windows.edit_totals(read_edits(spark, root), EDIT_WINDOW)


def edit_bytes_per_user_daily(spark: SparkSession, root: str) -> DataFrame:
    return windows.edit_totals(read_edits(spark, root), "1 day")


def editor_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per editor and UTC day: how much they edited, how much by bot, bytes added and removed."""
    return windows.editor_activity(read_edits(spark, root), "1 day")


def edit_totals_text(spark: SparkSession, root: str) -> DataFrame:
    return export.totals_text(edit_bytes_per_user(spark, root))


def edit_volume_backfill(spark: SparkSession, root: str) -> DataFrame:
    """``(user,total)`` lines over the whole stored history, written and read back."""
    path = write_text(export.totals_text(edit_bytes_per_user(spark, root)),
                      f"{run_dir(spark, 'edit-backfill')}/totals")
    return read_text_folder(spark, path)


TYPED_COLUMNS = ("seq", "ingest_ts", "ts", "channel", "title", "user", "byte_diff", "is_bot", "is_minor",
                 "parse_status")


def split_feed(lines: DataFrame, out_dir: str) -> str:
    """Validate each message once and write one table partitioned by ``parse_status``.

    The ``ok`` partition holds the typed edits; the ``reject`` partition is the
    quarantine and keeps each message's raw text in ``raw``.
    """
    parsed = edit_feed.parse_edit_feed(lines, keep=("value",))
    path = f"{out_dir}/parsed"
    (parsed.withColumn("raw", F.when(F.col("parse_status") == "reject", F.col("value"))).drop("value")
     .write.mode("errorifexists").partitionBy("parse_status").parquet(path))
    return path


def edit_feed_parse(spark: SparkSession, root: str) -> DataFrame:
    """Feed messages typed and validated, with rejects quarantined in their own partition."""
    path = split_feed(read_lines(spark, root, FEED), run_dir(spark, "edit-feed"))
    return spark.read.parquet(path).select(*TYPED_COLUMNS)



def editor_sessions(spark: SparkSession, root: str) -> DataFrame:
    return editors.editor_sessions(read_edits(spark, root))


def lookalike_editors(spark: SparkSession, root: str) -> DataFrame:
    return editors.lookalike_editors(read_edits(spark, root))
