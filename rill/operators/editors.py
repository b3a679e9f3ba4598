"""Who edits and how: working sessions, and names that readers can't tell apart."""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

PAUSE_SECONDS = 3600
# Unicode's White_Space property: what \s matches, less the information separators.
WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


def single_edits(edits: DataFrame) -> DataFrame:
    """Edits with a user, redelivered copies taken out."""
    return edits.where("user IS NOT NULL").dropDuplicates(["edit_id"])


def editor_sessions(edits: DataFrame) -> DataFrame:
    """Each editor's sessions: edits with pauses of at most an hour between them.

    Edits within one clock hour always share a session, so they are reduced to
    one row per hour first; a bot with a third of all edits stays small.
    """
    diff = F.coalesce(F.col("byte_diff").cast("long"), F.lit(0))
    pages = (single_edits(edits)
             .groupBy("user", F.floor(F.unix_seconds("ts") / PAUSE_SECONDS).alias("hour"), "channel", "title")
             .agg(F.min("ts").alias("start"), F.max("ts").alias("end"), F.count("*").alias("edits"),
                  F.sum(diff).alias("byte_diff")))
    in_order = Window.partitionBy("user").orderBy("hour")
    pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_order))
    hours = (pages.groupBy("user", "hour").agg(F.min("start").alias("start"), F.max("end").alias("end"))
             .withColumn("opens", F.when(F.coalesce(pause > PAUSE_SECONDS * 1_000_000, F.lit(True)), F.col("start")))
             .select("user", "hour", F.last("opens", ignorenulls=True).over(in_order).alias("session_start")))
    return pages.join(hours, ["user", "hour"]).groupBy("user", "session_start").agg(
        F.max("end").alias("session_end"), F.sum("edits").alias("edits"),
        F.count_distinct(F.struct("channel", "title")).alias("pages"), F.sum("byte_diff").alias("byte_diff"))


def look(name: str) -> str:
    """A name as readers see it: compatible forms, case and white space made alike."""
    folded = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", name).casefold())
    return WHITE_SPACE.sub(" ", folded).strip(" ")


@F.arrow_udf(StringType())
def looks(names: pa.Array) -> pa.Array:
    return pa.array([look(name.as_py()) for name in names], pa.string())


def lookalike_editors(edits: DataFrame) -> DataFrame:
    """Editors whose names look the same although they differ as text, with their activity.

    Edits are added up per name before names are compared.
    """
    names = single_edits(edits).groupBy("user").agg(
        F.count("*").alias("edits"), F.min("ts").alias("first_edit"),
        F.coalesce(F.sum(F.col("byte_diff").cast("long")), F.lit(0)).alias("byte_diff"))
    return (names.withColumn("look", looks("user"))
            .withColumn("_names", F.count("*").over(Window.partitionBy("look"))).where("_names > 1")
            .select("look", "user", "edits", "first_edit", "byte_diff"))
