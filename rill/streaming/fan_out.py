"""One counted stream feeding several sinks at once (text folder, topic, console).

``foreachBatch`` hands each micro-batch to a function that persists it and
writes it to every sink, so lines are parsed and counted once and every sink
sees the same values.

Each attempt at a batch writes to a folder of its own and counts from the moment
its row is in the ``commits`` table beside it.  A write that dies halfway and is
replayed so gives each line once: read a folder with :func:`delivered`.  A Kafka
topic is at least once, as Kafka writes are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.sinks.batch import write_console, write_topic
from rill.streaming.runner import committed

ATTEMPT = "batch long, attempt string"


def _deliver(lines: DataFrame, folder: str, batch_id: int, fmt: str) -> None:
    """Write a batch's lines as a new attempt, unless an earlier one is committed."""
    commit = f"{folder}/commits/of={batch_id}"
    if committed(lines.sparkSession, commit):
        return
    attempt = uuid.uuid4().hex
    lines.write.format(fmt).save(f"{folder}/lines/batch={batch_id}/attempt={attempt}")
    (lines.sparkSession.createDataFrame([(batch_id, attempt)], ATTEMPT).coalesce(1)
     .write.mode("append").parquet(commit))


def delivered(spark: SparkSession, folder: str, fmt: str = "text") -> DataFrame:
    """The ``value`` lines of all committed batches of a text or topic (``json``) folder."""
    counted = spark.read.schema(f"{ATTEMPT}, of long").parquet(f"{folder}/commits").groupBy("batch").agg(
        F.min("attempt").alias("attempt"))
    reader = spark.read.schema(f"value string, {ATTEMPT}").option("lineSep", "\n")
    return reader.format(fmt).load(f"{folder}/lines").join(F.broadcast(counted), ["batch", "attempt"], "left_semi").select("value")


def fan_out_writer(text_folder: str, topic: str | None = None, topic_folder: str | None = None, brokers: str | None = None,
                   console: bool = True):
    """A ``foreachBatch`` function writing each batch's ``value`` lines to text, a topic if named, and the console."""

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("value").persist()
        try:
            _deliver(lines, text_folder, batch_id, "text")
            if brokers:
                write_topic(lines, topic, brokers=brokers)
            elif topic:
                records = lines.select(F.lit(None).cast("string").alias("key"), "value")
                _deliver(records, f"{topic_folder}/{topic}", batch_id, "json")
            if console:
                write_console(lines)
        finally:
            lines.unpersist()

    return write
