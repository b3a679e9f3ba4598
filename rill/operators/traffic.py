"""Downloads as lasting rows, and what they say about traffic, failures and releases.

``served_downloads`` gives one row per delivered line, however often the line
was redelivered.  The reports below work on those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rill.operators.access_log import parse_access_log
from rill.operators.fence import fence
from rill.schemas import OK

DOWNLOAD = ("seq", "ts", "day", "client", "package", "file", "status", "bytes", "success", "failure")
SLOT_SECONDS, SLOTS_A_DAY = 300, 288
# The busiest 5 % of a day's slots, which the 95th percentile leaves out.
BUSIEST = 14


def file_of(package: Column) -> Column:
    """One name for a download however it was requested: no query string, lower case, no final ``.apk``."""
    return F.regexp_replace(F.lower(F.substring_index(package, "?", 1)), r"\.apk\z", "")


def with_file_and_day(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("file", file_of(F.col("package"))).withColumn("day", F.to_date("ts"))


def served_downloads(lines: DataFrame) -> DataFrame:
    """The ok lines as typed downloads (see ``DOWNLOAD``), one per ``seq``."""
    parsed = fence(parse_access_log(lines, request=True))
    return with_file_and_day(parsed.where(F.col("parse_status") == OK)).dropDuplicates(["seq"]).select(*DOWNLOAD)


def bandwidth(downloads: DataFrame) -> DataFrame:
    """Per UTC day: bytes served, the busiest five minutes and the 95th percentile of the 288 slots.

    A slot without downloads counts as one of 0 bytes, so a day's 274th
    smallest slot is the 15th largest of those with downloads, or 0.
    """
    slot = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / SLOT_SECONDS) * SLOT_SECONDS)
    slots = downloads.groupBy("day", slot.alias("slot")).agg(F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"))
    days = slots.groupBy("day").agg(
        F.sum("bytes").alias("bytes"), F.max("bytes").alias("peak_bytes"),
        F.min_by("slot", F.struct(-F.col("bytes"), "slot")).alias("busiest"),
        F.sort_array(F.collect_list("bytes"), asc=False).alias("_slots"))  # at most 288
    p95 = F.coalesce(F.try_element_at("_slots", F.lit(BUSIEST + 1)), F.lit(0))
    return days.select(
        "day", "bytes", F.when(F.col("peak_bytes") > 0, F.col("busiest")).otherwise(F.col("day").cast("timestamp"))
        .alias("peak_start"), "peak_bytes", p95.alias("p95_bytes"), (p95 * 8 / SLOT_SECONDS / 1e6).alias("p95_mbit"))


def recovery(downloads: DataFrame) -> DataFrame:
    """Per file: runs of failures of one client, how many ended in a success, and the mean wait for it.

    A row's ``_run`` is the number of successes before it, so a run of failures
    shares its number with the success that ends it.
    """
    before = (Window.partitionBy("client", "file").orderBy("ts", "seq")
              .rowsBetween(Window.unboundedPreceding, -1))
    failed = F.col("failure") == 1
    runs = (downloads.select("client", "file", "ts", "failure",
                             F.coalesce(F.sum("success").over(before), F.lit(0)).alias("_run"))
            .groupBy("client", "file", "_run")
            .agg(F.sum("failure").alias("failures"), F.min(F.when(failed, F.unix_millis("ts"))).alias("failed_ms"),
                 F.max(F.when(~failed, F.unix_millis("ts"))).alias("served_ms")).where("failures > 0"))
    return runs.groupBy("file").agg(
        F.count("*").alias("episodes"), F.count("served_ms").alias("recovered"), F.sum("failures").alias("failures"),
        F.avg(F.col("served_ms") - F.col("failed_ms")).alias("mean_wait_ms"))


def failure_surges(downloads: DataFrame) -> DataFrame:
    """Hours in which a file failed at least 3 times and over 3 standard deviations above its usual rate.

    The comparison is done on whole numbers, squared, so that equality is no
    surge.  Counts whose square passes 38 digits are compared as doubles.
    """
    by_file = Window.partitionBy("file")
    hours = (downloads.groupBy("file", F.date_trunc("hour", "ts").alias("hour_start"))
             .agg(F.count("*").alias("requests"), F.sum("failure").alias("failures"))
             .withColumn("_all", F.sum("requests").over(by_file))
             .withColumn("_failed", F.sum("failures").over(by_file)))
    n, f, total, failed = (F.col(c).cast("decimal(19,0)") for c in ("requests", "failures", "_all", "_failed"))
    above = f * total - n * failed
    nine = F.lit(9).cast("decimal(19,0)")
    exact = F.try_multiply(above, above) > F.try_multiply((nine * n), (failed * (total - failed)).cast("decimal(38,0)"))
    rate = F.col("_failed") / F.col("_all")
    expected = F.col("requests") * F.col("_failed") / F.col("_all")
    deviation = F.sqrt(F.col("requests") * rate * (1 - rate))
    surge = (above > 0) & F.coalesce(exact, F.col("failures") - expected > 3 * deviation)
    return hours.where((F.col("failures") >= 3) & surge).select(
        "file", "hour_start", "requests", "failures", expected.alias("expected"),
        ((F.col("failures") - expected) / deviation).alias("score"))


RELEASE = r"(?s)\A(.+)-([0-9]{1,9}(?:\.[0-9]{1,9})*)\z"


def version_adoption(downloads: DataFrame) -> DataFrame:
    """Per app, UTC day and version: successful downloads, their share, and how many newer versions were out.

    Versions are arrays of numbers, which compare as versions do.  The list
    joined to an app's rows has one entry per release of it.
    """
    split = downloads.where("success = 1").select(
        "day", F.regexp_extract("file", RELEASE, 1).alias("app"), F.regexp_extract("file", RELEASE, 2).alias("_version"))
    daily = (split.where("app <> ''")
             .withColumn("_version", F.transform(F.split("_version", r"\."), lambda part: part.cast("int")))
             .groupBy("app", "day", "_version").agg(F.count("*").alias("downloads")))
    releases = (daily.groupBy("app", "_version").agg(F.min("day").alias("since"))
                .groupBy("app").agg(F.collect_list(F.struct("_version", "since")).alias("_releases")))
    newer = F.expr("cast(size(filter(_releases, r -> r._version > _version AND r.since <= day)) AS long)")
    return (daily.withColumn("share", F.col("downloads") / F.sum("downloads").over(Window.partitionBy("app", "day")))
            .join(releases, "app")
            .select("app", "day", F.array_join(F.col("_version").cast("array<string>"), ".").alias("version"),
                    "downloads", "share", newer.alias("newer")))
