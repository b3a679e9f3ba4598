"""Streaming jobs equal the batch reports restricted to what the watermark has closed."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rill.plans import downloads, edits, tokens
from rill.streaming import jobs
from tests.oracle_compare import normalized


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


def cutoff(spark, root, table, column, delay_ms):
    latest = spark.read.parquet(f"{root}/{table}.parquet").agg(F.max(column)).collect()[0][0]
    return latest - dt.timedelta(milliseconds=delay_ms)


def test_stream_counts_equal_closed_batch_windows(spark, root):
    end = cutoff(spark, root, "access_log_lines", "ingest_ts", 3500)
    batch = downloads.download_counts_first(spark, root).where(F.col("window_end") <= F.lit(end))
    assert rows(jobs.stream_download_counts(spark, root)) == rows(batch)


def test_stream_pairwise_and_alarms_equal_batch(spark, root):
    end = cutoff(spark, root, "access_log_lines", "ingest_ts", 3500)
    batch_counts = downloads.download_counts_pairwise(spark, root).where(F.col("window_end") <= F.lit(end))
    assert rows(jobs.stream_download_counts_pairwise(spark, root)) == rows(batch_counts)
    closed = F.col("second_window_start") + F.expr("INTERVAL 10 SECONDS") <= F.lit(end)
    for contiguity, stream_job in (("relaxed", jobs.stream_failure_alarms), ("strict", jobs.stream_failure_alarms_strict)):
        batch = getattr(downloads, f"failure_alarms_{contiguity}")(spark, root).where(closed)
        assert rows(stream_job(spark, root)) == rows(batch)


def test_stream_sequence_equals_batch_before_watermark(spark, root):
    end = cutoff(spark, root, "token_lines", "ingest_ts", 1000)
    batch = tokens.sequence_a_then_b(spark, root).where(F.col("ts") <= F.lit(end))
    assert rows(jobs.stream_sequence(spark, root)) == rows(batch)


def test_stream_edit_bytes_equal_closed_batch_windows(spark, root):
    for delay, job in ((2000, jobs.stream_edit_bytes), (0, jobs.stream_edit_bytes_ascending)):
        end = cutoff(spark, root, "edits", "ts", delay)
        batch = edits.edit_bytes_per_user(spark, root).where(F.col("window_end") <= F.lit(end))
        assert rows(job(spark, root)) == rows(batch)


def test_stream_rollup_and_landing(spark, root):
    end = cutoff(spark, root, "access_log_lines", "ingest_ts", 3500)
    batch = downloads.download_rollup_sql(spark, root).where(F.col("window_end") <= F.lit(end))
    assert rows(jobs.stream_download_rollup_sql(spark, root)) == rows(batch)
    feed = spark.read.parquet(f"{root}/access_log_lines.parquet")
    assert rows(jobs.access_lines_landing(spark, root)) == rows(feed)
    parsed = downloads.access_log_parse(spark, root).where(F.col("parse_status") != "reject")
    assert rows(jobs.stream_access_parse(spark, root)) == rows(parsed)


def test_monitor_outputs_equal_closed_batch_outputs(spark, root):
    from rill.operators import alarms_json, counts_json
    end = cutoff(spark, root, "access_log_lines", "ingest_ts", 3500)
    closed = F.col("window_end") <= F.lit(end)
    first = counts_json(downloads.download_counts_first(spark, root).where(closed))
    pairwise = downloads.download_counts_pairwise(spark, root)
    alarms = alarms_json(downloads.failure_alarms_relaxed(spark, root).where(
        F.col("second_window_start") + F.expr("INTERVAL 10 SECONDS") <= F.lit(end)))
    expected = (first.select(F.lit("counts").alias("output"), "value")
                .unionByName(counts_json(pairwise.where(closed)).select(F.lit("counts_pairwise").alias("output"),
                                                                          "value"))
                .unionByName(alarms.select(F.lit("alarms").alias("output"), "value")))
    assert rows(jobs.download_monitor(spark, root)) == rows(expected)
    fanned = jobs.fan_out_counts(spark, root)
    for sink in ("text", "topic"):
        assert rows(fanned.where(F.col("sink") == sink).select("value")) == rows(downloads.counts_json(spark, root))
    assert rows(jobs.counts_topic(spark, root)) == rows(downloads.counts_json(spark, root))


def test_edit_volume_from_feed_and_idle_close(spark, root):
    from rill.operators import edit_feed, export, windows
    from rill.sources import read_lines
    ok = edit_feed.feed_edits(edit_feed.parse_edit_feed(read_lines(spark, root, "edit_feed_lines")))
    latest = ok.agg(F.max("ts")).collect()[0][0]
    closed = F.col("window_end") <= F.lit(latest - dt.timedelta(seconds=2))
    expected = export.totals_text(windows.edit_totals(ok, "3 seconds").where(closed))
    assert rows(jobs.edit_volume_from_feed(spark, root)) == rows(expected)
    # With the wall-clock heartbeat every past window closes.
    assert rows(jobs.edit_volume_idle_close(spark, root)) == rows(edits.edit_totals_text(spark, root))


def test_stream_table_reads_a_folder_of_files(spark, root):
    from rill import schemas
    from rill.session import run_dir
    from rill.sources.streams import stream_table
    from rill.streaming.runner import run
    folder = run_dir(spark, "folder-table")
    feed = spark.read.parquet(f"{root}/token_lines.parquet")
    feed.repartition(3).write.parquet(f"{folder}/token_lines.parquet")
    out = f"{folder}/out"
    run(stream_table(spark, folder, "token_lines", schemas.LINE), out, f"{folder}/_checkpoint")
    assert rows(spark.read.parquet(out)) == rows(feed)
