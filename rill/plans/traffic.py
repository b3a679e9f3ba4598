"""Reports over a lasting downloads table, and corrections of counts that came out too early.

Every function takes ``(spark, root)``: ``root`` is the folder holding
``access_log_lines.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.functions.time import interval_ms
from rill.operators import lateness, traffic
from rill.operators.access_log import parse_access_log
from rill.operators.windows import counted
from rill.plans.downloads import COUNT_WINDOW, FEED
from rill.schemas import OK, REJECT, SENTINEL
from rill.session import run_dir
from rill.sources import read_lines

DELAY_MS = 3_500
DOWNLOAD_SCHEMA = ("seq long, ts timestamp, client string, package string, file string, status int, bytes long, "
                   "success int, failure int, day date")


def load_downloads(lines: DataFrame, table: str, run: str) -> None:
    """Add the downloads of ``lines`` to ``table``, a folder partitioned by day, unless they are there.

    Only new ``seq`` numbers are appended, so loading lines again, or days in
    any order, leaves the same table, and no stored file changes.  One load
    runs at a time.  ``run`` is a new folder for this load's ``parsed`` lines
    (its ``reject`` partition is the quarantine) and its ``report`` by day.
    """
    spark = lines.sparkSession
    parsed = traffic.with_file_and_day(parse_access_log(lines, quarantine=True, request=True))
    parsed.write.partitionBy("parse_status").parquet(f"{run}/parsed")
    parsed = spark.read.schema(parsed.schema).parquet(f"{run}/parsed")
    spark.createDataFrame([], DOWNLOAD_SCHEMA).write.mode("append").partitionBy("day").parquet(table)
    there = spark.read.schema(DOWNLOAD_SCHEMA).parquet(table).select("day", "seq")
    ok = parsed.where(F.col("parse_status") == OK)
    new = ok.dropDuplicates(["seq"]).join(there, ["day", "seq"], "left_anti").select(*traffic.DOWNLOAD)
    new.write.partitionBy("day").parquet(f"{run}/new")
    new = spark.read.schema(DOWNLOAD_SCHEMA).parquet(f"{run}/new")
    new.select(*traffic.DOWNLOAD).write.mode("append").partitionBy("day").parquet(table)
    status = F.col("parse_status")
    (parsed.groupBy("day").agg(
        F.count("*").alias("read"), F.count_if(status == OK).alias("_ok"), F.count_if(status == SENTINEL).alias("sentinel"),
        F.count_if(status == REJECT).alias("rejected"))
     .join(new.groupBy(F.col("day").alias("_day")).agg(F.count("*").alias("_new")), F.col("day").eqNullSafe(F.col("_day")), "left")
     .withColumn("loaded", F.coalesce("_new", F.lit(0)))
     .select("day", "read", "loaded", (F.col("_ok") - F.col("loaded")).alias("repeated"), "sentinel", "rejected")
     .write.json(f"{run}/report"))


def downloads_load(spark: SparkSession, root: str) -> DataFrame:
    """The downloads table after the stored feed was loaded into it."""
    folder = run_dir(spark, "downloads-load")
    load_downloads(read_lines(spark, root, FEED), f"{folder}/downloads", f"{folder}/load")
    return spark.read.schema(DOWNLOAD_SCHEMA).parquet(f"{folder}/downloads").select(*traffic.DOWNLOAD)


def _downloads(spark: SparkSession, root: str) -> DataFrame:
    return traffic.served_downloads(read_lines(spark, root, FEED))


def bandwidth_report(spark: SparkSession, root: str) -> DataFrame:
    return traffic.bandwidth(_downloads(spark, root))


def download_recovery(spark: SparkSession, root: str) -> DataFrame:
    return traffic.recovery(_downloads(spark, root))


def failure_surges(spark: SparkSession, root: str) -> DataFrame:
    return traffic.failure_surges(_downloads(spark, root))


def version_adoption(spark: SparkSession, root: str) -> DataFrame:
    return traffic.version_adoption(_downloads(spark, root))


def late_count_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Windows that lines joined after their counts were published: the published and the right counts."""
    lines = read_lines(spark, root, FEED)
    end = F.unix_millis(F.window("ts", COUNT_WINDOW).end)
    # A late line's time plus its lag is the largest time delivered before it.
    late = (lateness.arrival_lateness(lines).where("behind_ms > 0").withColumn("_end", end)
            .where(F.unix_millis("ts") + F.col("behind_ms") - DELAY_MS >= F.col("_end"))
            .select("seq", F.lit(True).alias("late")).distinct())
    width = interval_ms(COUNT_WINDOW)
    rows = parse_access_log(lines).select("seq", "package", "success", "failure", counted().alias("_keep"),
                                          (F.floor(F.unix_millis("ts") / width) * width).alias("ws"))
    kept, on_time = F.col("_keep"), F.col("_keep") & F.col("late").isNull()
    return (rows.join(late, "seq", "left").groupBy("package", "ws").agg(
        F.count_if(kept & F.col("late")).alias("late_lines"),
        F.sum(F.when(on_time, F.col("success"))).alias("published_success"),
        F.sum(F.when(on_time, F.col("failure"))).alias("published_failure"),
        F.sum(F.when(kept, F.col("success"))).alias("success"), F.sum(F.when(kept, F.col("failure"))).alias("failure"))
        .where("late_lines > 0")
        .select("package", F.timestamp_millis("ws").alias("window_start"),
                F.timestamp_millis(F.col("ws") + width).alias("window_end"), "late_lines", "published_success",
                "published_failure", "success", "failure"))
