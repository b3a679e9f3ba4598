"""The continuous jobs, each run over a stored feed as a stream.

Every function takes ``(spark, root)`` like the batch jobs: ``root`` holds the
feeds.  The feed is read as a file stream with a declared schema, processed
with the watermark of its job, written with a checkpoint to a fresh run folder
under the session's shared folder, and the written result is read back.  Runs
use the available-now trigger: everything stored is processed, windows the
watermark has passed are emitted, and the query stops; the same query started
again with the same checkpoint continues where it stopped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rill.operators import access_log as al
from rill.operators import edit_feed, export, tokens
from rill.plans import downloads as batch_downloads
from rill.session import run_dir
from rill.sinks.batch import read_text_folder, read_topic_folder, write_console, write_topic
from rill.sources.streams import make_folder, stream_edits, stream_folder, stream_lines
from rill.streaming import aggregates, fan_out, processors, sequence
from rill.streaming.runner import run, trigger

COUNT_WINDOW = "10 seconds"
EDIT_WINDOW = "3 seconds"


@dataclass
class RunPaths:
    """Output and checkpoint folders of one run of a streaming job."""

    root: str

    def out(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def _paths(spark: SparkSession, job: str) -> RunPaths:
    return RunPaths(run_dir(spark, job))


def _drain(spark: SparkSession, df: DataFrame, paths: RunPaths, name: str, fmt: str = "parquet",
           **kwargs) -> DataFrame:
    run(df, paths.out(name), paths.checkpoint(name), fmt, **kwargs)
    if fmt == "text":
        return read_text_folder(spark, paths.out(name))
    return spark.read.parquet(paths.out(name))


# --- parsing and landing ----------------------------------------------------

def landing_stream(lines: DataFrame) -> DataFrame:
    """The feed as delivered, unchanged: the landed table's rows."""
    return lines.select("seq", "ingest_ts", "value")


def parsed_table_stream(lines: DataFrame) -> DataFrame:
    """Parsed rows for the typed table, rejects keeping their raw line and reason.

    Written partitioned by ``parse_status``: the downloads table is the ``ok``
    and ``sentinel`` partitions, the quarantine the ``reject`` partition.
    """
    return batch_downloads.parsed_table(lines)


def access_lines_landing(spark: SparkSession, root: str) -> DataFrame:
    paths = _paths(spark, "access-landing")
    return _drain(spark, landing_stream(stream_lines(spark, root, "access_log_lines")), paths, "landed")


def parse_to_tables(lines: DataFrame, paths: RunPaths, every: str | None = None) -> StreamingQuery:
    """Run the continuous parse into the status-partitioned table in the ``parsed`` folder."""
    return run(parsed_table_stream(lines), paths.out("parsed"), paths.checkpoint("parsed"),
               partition_by=("parse_status",), every=every)


def downloads_from(spark: SparkSession, parsed_folder: str) -> DataFrame:
    return batch_downloads.downloads_table(spark, parsed_folder)


def quarantine_from(spark: SparkSession, parsed_folder: str) -> DataFrame:
    return batch_downloads.quarantine_table(spark, parsed_folder)


def stream_access_parse(spark: SparkSession, root: str) -> DataFrame:
    paths = _paths(spark, "access-parse")
    parse_to_tables(stream_lines(spark, root, "access_log_lines"), paths)
    return downloads_from(spark, paths.out("parsed"))


# --- window counts ------------------------------------------------------------

def _parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    return al.parse_access_log(stream_lines(spark, root, "access_log_lines"))


def stream_download_counts(spark: SparkSession, root: str) -> DataFrame:
    paths = _paths(spark, "stream-counts")
    counts = aggregates.stream_outcome_counts(_parsed_lines(spark, root), COUNT_WINDOW, "first")
    return _drain(spark, counts, paths, "counts")


def stream_download_rollup_sql(spark: SparkSession, root: str) -> DataFrame:
    paths = _paths(spark, "stream-rollup")
    parsed = aggregates.with_event_time(_parsed_lines(spark, root))
    return _drain(spark, batch_downloads.rollup_by_sql(parsed), paths, "rollup")


def _package_events(spark: SparkSession, root: str, contiguity: str = "relaxed") -> tuple[RunPaths, DataFrame]:
    paths = _paths(spark, f"stream-windows-{contiguity}")
    events = processors.package_windows(_parsed_lines(spark, root), COUNT_WINDOW, contiguity)
    return paths, _drain(spark, events, paths, "events")


def stream_download_counts_pairwise(spark: SparkSession, root: str) -> DataFrame:
    _, events = _package_events(spark, root)
    return processors.window_counts_from_events(events, COUNT_WINDOW)


def stream_failure_alarms(spark: SparkSession, root: str) -> DataFrame:
    _, events = _package_events(spark, root, "relaxed")
    return processors.alarms_from_events(events)


def stream_failure_alarms_strict(spark: SparkSession, root: str) -> DataFrame:
    _, events = _package_events(spark, root, "strict")
    return processors.alarms_from_events(events)


# --- the download monitor ---------------------------------------------------

def publish_stream(lines: DataFrame, topic: str, checkpoint: str, brokers: str | None = None,
                   folder: str | None = None, every: str | None = None) -> StreamingQuery:
    """Publish a stream's ``value`` lines as unkeyed records of a topic (``every``: see :func:`run`).

    With ``brokers`` the records go to Kafka (UTF-8 values, no key); without,
    the topic is a folder of JSON records ``{"key": null, "value": ...}``.
    Either way delivery is at least once: a batch replayed after a restart may
    publish its records again.
    """
    records = lines.select(F.lit(None).cast("string").alias("key"), "value")
    if brokers:
        query = trigger(records.writeStream.format("kafka").option("kafka.bootstrap.servers", brokers)
                        .option("topic", topic).option("checkpointLocation", checkpoint), every).start()
        if not every:
            query.awaitTermination()
        return query
    return run(records, f"{folder}/{topic}", checkpoint, "json", every=every)


def monitor_queries(spark: SparkSession, lines: DataFrame, paths: RunPaths, brokers: str | None = None,
                    topic: str = "counts", every: str | None = None) -> list[StreamingQuery]:
    """Run the monitor: parse once, then three outputs and a topic.

    It works through what the source holds and ends, or with ``every`` takes up
    new lines at that interval until its queries are stopped.

    1. the parse writes the status-partitioned table (downloads and quarantine);
    2. first-time counts are read from it as a stream and written as JSON lines
       to the ``counts`` folder, and the same lines to the topic;
    3. the per-package processor writes pairwise counts and alarms as JSON lines,
       one folder per output.
    """
    parsing = parse_to_tables(lines, paths, every)
    downloads = stream_folder(spark, make_folder(spark, paths.out("parsed")), _PARSED_SCHEMA)  # rejects move the watermark too
    counts = export.counts_json(aggregates.stream_outcome_counts(downloads, COUNT_WINDOW, "first"))
    counting = run(counts, paths.out("counts"), paths.checkpoint("counts"), "text", every=every)
    publishing = publish_stream(counts, topic, paths.checkpoint("topic"), brokers, paths.out("topics"), every)
    events = processors.package_windows(downloads, COUNT_WINDOW, "relaxed")
    tagged = events.select(
        F.when(F.col("kind") == "count", F.lit("counts_pairwise")).otherwise(F.lit("alarms")).alias("output"),
        F.when(F.col("kind") == "count",
               F.to_json(F.struct(F.col("time_ms").alias("time"), "package", "success", "failure")))
        .otherwise(F.to_json(F.struct(F.col("time_ms").alias("time"), "package",
                                      F.col("failure_rate_int").alias("failureRate")))).alias("value"))
    pairing = run(tagged, paths.out("windows"), paths.checkpoint("windows"), "text", partition_by=("output",), every=every)
    return [parsing, counting, publishing, pairing]


_PARSED_SCHEMA = ("seq long, ts timestamp, package string, success int, failure int, raw string, reason string, "
                  "parse_status string")


def monitor_outputs(spark: SparkSession, paths: RunPaths) -> DataFrame:
    counts = read_text_folder(spark, paths.out("counts")).select(F.lit("counts").alias("output"), "value")
    windows = read_text_folder(spark, paths.out("windows"))
    if "output" not in windows.columns:  # no window has closed yet, so there is no folder per output
        windows = windows.withColumn("output", F.lit("windows"))
    return counts.unionByName(windows)


def download_monitor(spark: SparkSession, root: str) -> DataFrame:
    paths = _paths(spark, "download-monitor")
    monitor_queries(spark, stream_lines(spark, root, "access_log_lines"), paths)
    return monitor_outputs(spark, paths)


def fan_out_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts JSON lines of the stored feed delivered at once to a text folder, a topic and the console.

    The feed has ended, so its last windows are closed and every count is sent.
    Returns one row per record a sink received: ``sink`` ('text' or 'topic') and ``value``.
    """
    paths = _paths(spark, "fan-out")
    fan_out.fan_out_writer(paths.out("text"), "counts", paths.out("topics"))(batch_downloads.counts_json(spark, root), 0)
    text = fan_out.delivered(spark, paths.out("text")).select(F.lit("text").alias("sink"), "value")
    topic = fan_out.delivered(spark, f"{paths.out('topics')}/counts", "json").select(F.lit("topic").alias("sink"), "value")
    return text.unionByName(topic)


def counts_topic(spark: SparkSession, root: str) -> DataFrame:
    """The topic's record values after all counts of the stored feed were published to it."""
    folder = _paths(spark, "counts-topic").out("topics")
    write_topic(batch_downloads.counts_json(spark, root), "counts", folder=folder)
    return read_topic_folder(spark, f"{folder}/counts")


# --- the sequence detector ----------------------------------------------------

def _parsed_tokens(spark: SparkSession, root: str) -> DataFrame:
    return tokens.parse_tokens(stream_lines(spark, root, "token_lines"))


def stream_sequence(spark: SparkSession, root: str) -> DataFrame:
    paths = _paths(spark, "stream-sequence")
    sequence.start_detector(_parsed_tokens(spark, root), paths.out("detector"),
                            paths.checkpoint("matches")).awaitTermination()
    return sequence.detected(spark, paths.out("detector"))


def sequence_detector_queries(lines: DataFrame, paths: RunPaths, every: str | None = None) -> list[StreamingQuery]:
    """Quarantine rejects and write labels: once over what the source holds, or ``every`` interval until stopped."""
    rejects = run(tokens.token_rejects(lines), paths.out("quarantine"), paths.checkpoint("quarantine"), every=every)
    place = tuple(c for c in ("partition", "offset") if c in lines.columns)
    labels = sequence.start_detector(tokens.parse_tokens(lines, keep=place), paths.out("detector"), paths.checkpoint("labels"),
                                     text=True, every=every)
    if not every:
        labels.awaitTermination()
    return [rejects, labels]


def sequence_labels(spark: SparkSession, paths: RunPaths) -> DataFrame:
    return sequence.detected(spark, paths.out("detector"), text=True)


def sequence_detector(spark: SparkSession, root: str) -> DataFrame:
    """Labels written as text lines; rejects also go to a quarantine folder."""
    paths = _paths(spark, "sequence-detector")
    sequence_detector_queries(stream_lines(spark, root, "token_lines"), paths)
    return sequence_labels(spark, paths)


# --- edit volume --------------------------------------------------------------

def stream_edit_bytes(spark: SparkSession, root: str) -> DataFrame:
    paths = _paths(spark, "stream-edit-bytes")
    return _drain(spark, aggregates.stream_edit_totals(stream_edits(spark, root), EDIT_WINDOW), paths, "totals")


def stream_edit_bytes_ascending(spark: SparkSession, root: str) -> DataFrame:
    paths = _paths(spark, "stream-edit-bytes-asc")
    totals = aggregates.stream_edit_totals(stream_edits(spark, root), EDIT_WINDOW, delay="0 seconds")
    return _drain(spark, totals, paths, "totals")


def print_stream(rows: DataFrame, checkpoint: str) -> StreamingQuery:
    """Print every row of a stream as its batches complete, once over what is available."""
    return (rows.writeStream.foreachBatch(lambda batch, _: write_console(batch))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def edit_volume_queries(spark: SparkSession, edits: DataFrame, paths: RunPaths, console: bool = True) -> str:
    """Run the edit-volume job once over what the source holds: text folder, and the console."""
    lines = export.totals_text(aggregates.stream_edit_totals(edits, EDIT_WINDOW))
    if console:
        printed = print_stream(lines, paths.checkpoint("console"))
    run(lines, paths.out("totals"), paths.checkpoint("totals"), "text")
    if console:
        printed.awaitTermination()
    return paths.out("totals")


def edit_volume(spark: SparkSession, root: str) -> DataFrame:
    """``(user,total)`` lines of closed windows to a text folder; each batch's lines also printed."""
    paths = _paths(spark, "edit-volume")
    return read_text_folder(spark, edit_volume_queries(spark, stream_edits(spark, root), paths))


def edit_volume_idle_close(spark: SparkSession, root: str) -> DataFrame:
    """Edit volume whose watermark follows the wall clock, so windows close on a quiet feed.

    A heartbeat file stamped with the current time is written to a heartbeat
    folder before each run and streamed beside the edits: the watermark (2 s
    behind the largest time seen) then reaches the present even when no edit
    arrives, and every window of the past closes.
    """
    paths = _paths(spark, "edit-volume-idle")
    heartbeat_folder = paths.out("heartbeat")
    write_heartbeat(spark, heartbeat_folder)
    heartbeats = stream_folder(spark, heartbeat_folder, "ts timestamp")
    totals = aggregates.stream_edit_totals_with_heartbeat(stream_edits(spark, root), heartbeats, EDIT_WINDOW)
    return _drain(spark, export.totals_text(totals), paths, "totals", "text")


def edit_volume_service(edits: DataFrame, paths: RunPaths, every: str = "1 second") -> StreamingQuery:
    """Edit volume by the clock, until stopped: ``(user,total)`` lines to the ``totals`` folder and the console.

    Read the folder with :func:`rill.streaming.fan_out.delivered`.

    An edit is timed when it is taken up.  A beat each second keeps the
    watermark 2 s behind the clock, so windows close while no edit comes.
    """
    beats = (edits.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load()
             .select(F.col("timestamp").alias("ts")))
    totals = aggregates.stream_edit_totals_with_heartbeat(edits.withColumn("ts", F.current_timestamp()), beats, EDIT_WINDOW)
    writer = (export.totals_text(totals).writeStream.foreachBatch(fan_out.fan_out_writer(paths.out("totals")))
              .option("checkpointLocation", paths.checkpoint("totals")))
    return trigger(writer, every).start()


def write_heartbeat(spark: SparkSession, folder: str) -> None:
    """Append one row stamped with the current time to a heartbeat folder."""
    spark.range(1).select(F.current_timestamp().alias("ts")).write.mode("append").parquet(folder)


def edit_volume_from_feed(spark: SparkSession, root: str) -> DataFrame:
    paths = _paths(spark, "edit-volume-feed")
    lines = stream_lines(spark, root, "edit_feed_lines")
    run(edit_feed.edit_feed_rejects(lines), paths.out("quarantine"), paths.checkpoint("quarantine"))
    parsed = edit_feed.parse_edit_feed(lines)
    ok = parsed.select("ts", "user", "byte_diff",
                       F.when(F.col("parse_status") == "ok", F.lit(True)).otherwise(F.lit(False)).alias("_ok"))
    totals = aggregates.stream_edit_totals(
        ok.select("ts", F.when(F.col("_ok"), F.col("user")).alias("user"), "byte_diff"), EDIT_WINDOW)
    return _drain(spark, export.totals_text(totals), paths, "totals", "text")


def edit_totals_console(spark: SparkSession, root: str) -> DataFrame:
    """Print the closed-window totals to the console; returns the printed lines' source rows."""
    paths = _paths(spark, "edit-console")
    totals = aggregates.stream_edit_totals(stream_edits(spark, root), EDIT_WINDOW)
    print_stream(totals, paths.checkpoint("console")).awaitTermination()
    return _drain(spark, totals, paths, "totals")

