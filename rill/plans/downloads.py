"""The download monitor's batch jobs over the stored access log.

Every function takes ``(spark, root)``: ``root`` is the folder holding
``access_log_lines.parquet``.  Jobs that write files create a fresh run folder
under the session's shared folder and return what they wrote, read back.
"""

from __future__ import annotations

from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.operators import access_log as al
from rill.operators import export, lateness, patterns, quality, windows
from rill.operators.fence import fence
from rill.schemas import OK
from rill.session import run_dir
from rill.sinks import read_text_folder, write_delimited, write_text
from rill.sources import read_lines

FEED = "access_log_lines"
COUNT_WINDOW = "10 seconds"
ROLLUP_WINDOW = "1 minute"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_lines(spark, root, FEED)


def parsed(spark: SparkSession, root: str) -> DataFrame:
    return al.parse_access_log(_lines(spark, root))


def parsed_by_log_time(spark: SparkSession, root: str) -> DataFrame:
    """Parsed rows timed by the server's log time where it parses, else arrival time."""
    # Fenced: the window's not-null check on the event time must not pull the parser into the scan.
    rows = fence(al.parse_access_log(_lines(spark, root), log_time=True))
    event_time = F.when(F.col("parse_status") == F.lit(OK), F.coalesce("log_ts", "ts")).otherwise(F.col("ts"))
    return rows.withColumn("ts", event_time).drop("log_ts")


# --- parsing ----------------------------------------------------------------

def access_log_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each raw line as a typed download row with its parse status."""
    return parsed(spark, root)


PARSED_COLUMNS = ("seq", "ts", "package", "success", "failure", "raw", "reason", "parse_status")


def parsed_table(lines: DataFrame) -> DataFrame:
    """Rows of the parsed table: typed columns, plus the raw line and reason for rejects."""
    return al.parse_access_log(lines, quarantine=True).select(*PARSED_COLUMNS)


def split_feed(lines: DataFrame, out_dir: str) -> str:
    """Parse once and write one table partitioned by ``parse_status``.

    The ``ok`` and ``sentinel`` partitions are the downloads table and the
    ``reject`` partition is the quarantine, so rejects never reach the
    downloads and readers of either prune the other's files.
    """
    path = f"{out_dir}/parsed"
    parsed_table(lines).write.mode("errorifexists").partitionBy("parse_status").parquet(path)
    return path


def downloads_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("parse_status") != "reject").select(
        "seq", "ts", "package", "success", "failure", "parse_status")


def quarantine_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("parse_status") == "reject").select(
        "seq", F.col("ts").alias("ingest_ts"), F.col("raw").alias("value"), "reason")


def access_log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined lines with a reason code, from the parsed table's reject partition."""
    return quarantine_table(spark, split_feed(_lines(spark, root), run_dir(spark, "access-quarantine")))


def access_log_quality(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts of parsed, sentinel and rejected lines, and failures."""
    return quality.access_log_quality(parsed(spark, root))


def access_log_time(spark: SparkSession, root: str) -> DataFrame:
    """Ok rows with the server's own log time as an instant."""
    rows = fence(al.parse_access_log(_lines(spark, root), log_time=True))
    return rows.where(F.col("parse_status") == F.lit(OK)).select("seq", "ts", "log_ts")


def feed_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per hour: how many lines arrived in order, or behind the feed's running maximum time by how much."""
    return lateness.lateness_profile(lateness.arrival_lateness(read_lines(spark, root, FEED)))


# --- window counts ----------------------------------------------------------

def download_counts_first(spark: SparkSession, root: str) -> DataFrame:
    return windows.outcome_counts(parsed(spark, root), COUNT_WINDOW, "first")


def download_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    return windows.outcome_counts(parsed(spark, root), "1 hour", "first")


def download_counts_minute(spark: SparkSession, root: str) -> DataFrame:
    return windows.outcome_counts(parsed(spark, root), "60 seconds", "first")


def download_counts_log_time(spark: SparkSession, root: str) -> DataFrame:
    return windows.outcome_counts(parsed_by_log_time(spark, root), COUNT_WINDOW, "first")


def download_counts_mean(spark: SparkSession, root: str) -> DataFrame:
    return windows.outcome_counts(parsed(spark, root), COUNT_WINDOW, "mean")


def download_counts_pairwise(spark: SparkSession, root: str) -> DataFrame:
    return windows.outcome_counts(parsed(spark, root), COUNT_WINDOW, "pairwise")


def download_sums_table(spark: SparkSession, root: str) -> DataFrame:
    return export.sums_rows(download_counts_first(spark, root))


ROLLUP_SQL = (Path(__file__).with_name("download_rollup.sql")).read_text()


def rollup_by_sql(downloads: DataFrame, size: str = ROLLUP_WINDOW) -> DataFrame:
    """The roll-up written in SQL over a DataFrame of typed download rows."""
    spark = downloads.sparkSession
    return spark.sql(ROLLUP_SQL, downloads=downloads, size=size)


def download_rollup_sql(spark: SparkSession, root: str) -> DataFrame:
    return rollup_by_sql(parsed(spark, root))


def _delimited_lines(spark: SparkSession, rows: DataFrame, job: str) -> DataFrame:
    path = write_delimited(rows, f"{run_dir(spark, job)}/out")
    return read_text_folder(spark, path)


def download_sums_csv(spark: SparkSession, root: str) -> DataFrame:
    """The sums table written as ``success|failure`` lines, read back."""
    return _delimited_lines(spark, download_sums_table(spark, root), "sums-csv")


def rollup_csv(spark: SparkSession, root: str) -> DataFrame:
    """The SQL roll-up written as ``mean|package|success|failure`` lines, read back."""
    return _delimited_lines(spark, export.rollup_rows(download_rollup_sql(spark, root)), "rollup-csv")


# --- exports ------------------------------------------------------------------

def counts_json(spark: SparkSession, root: str) -> DataFrame:
    return export.counts_json(download_counts_first(spark, root))


def counts_json_pairwise(spark: SparkSession, root: str) -> DataFrame:
    return export.counts_json(download_counts_pairwise(spark, root))


# --- alarms -----------------------------------------------------------------

def failing_windows(spark: SparkSession, root: str) -> DataFrame:
    return patterns.failing_windows(download_counts_pairwise(spark, root))


def failure_alarms_relaxed(spark: SparkSession, root: str) -> DataFrame:
    return patterns.failure_alarms(download_counts_pairwise(spark, root), "relaxed")


def failure_alarms_strict(spark: SparkSession, root: str) -> DataFrame:
    return patterns.failure_alarms(download_counts_pairwise(spark, root), "strict")


def failure_alarms_first_time(spark: SparkSession, root: str) -> DataFrame:
    return patterns.failure_alarms(download_counts_first(spark, root), "relaxed")


def failure_alarms_minute(spark: SparkSession, root: str) -> DataFrame:
    counts = windows.outcome_counts(parsed(spark, root), "60 seconds", "pairwise")
    return patterns.failure_alarms(counts, "relaxed")


def failure_alarms_log_time(spark: SparkSession, root: str) -> DataFrame:
    counts = windows.outcome_counts(parsed_by_log_time(spark, root), COUNT_WINDOW, "pairwise")
    return patterns.failure_alarms(counts, "relaxed")


def failing_packages(spark: SparkSession, root: str) -> DataFrame:
    return patterns.failing_packages(failure_alarms_relaxed(spark, root))


def package_outages(spark: SparkSession, root: str) -> DataFrame:
    """Outage spans: each package's runs of consecutive failing 10-second windows."""
    return patterns.outages(download_counts_first(spark, root))


def alarms_json(spark: SparkSession, root: str) -> DataFrame:
    return export.alarms_json(failure_alarms_relaxed(spark, root), "int")


def alarms_json_true_rate(spark: SparkSession, root: str) -> DataFrame:
    return export.alarms_json(failure_alarms_relaxed(spark, root), "true")


# --- the whole monitor over stored history ---------------------------------

MONITOR_OUTPUTS = ("counts", "counts_pairwise", "alarms")


def monitor_backfill(lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Run the monitor over stored lines: quarantine, then three text outputs.

    Lines are parsed once into the downloads table; both count branches and
    the alarms read that table instead of re-parsing the feed.
    """
    spark = lines.sparkSession
    typed = downloads_table(spark, split_feed(lines, out_dir))
    # Both the pairwise counts output and the alarms read the folded counts:
    # keep them (memory, spilling to disk) for the two writes instead of folding twice.
    pairwise = windows.outcome_counts(typed, COUNT_WINDOW, "pairwise").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        outputs = {
            "counts": export.counts_json(windows.outcome_counts(typed, COUNT_WINDOW, "first")),
            "counts_pairwise": export.counts_json(pairwise),
            "alarms": export.alarms_json(patterns.failure_alarms(pairwise, "relaxed"), "int"),
        }
        return {name: write_text(df, f"{out_dir}/{name}") for name, df in outputs.items()}
    finally:
        pairwise.unpersist()


def tagged_outputs(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Read text outputs back as ``output, value`` rows."""
    frames = [read_text_folder(spark, path).select(F.lit(name).alias("output"), "value")
              for name, path in paths.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def download_monitor_backfill(spark: SparkSession, root: str) -> DataFrame:
    paths = monitor_backfill(_lines(spark, root), run_dir(spark, "monitor-backfill"))
    return tagged_outputs(spark, paths)
