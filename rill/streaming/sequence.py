"""The a-then-b detector over a stream, spread over tasks.

Each micro-batch runs the distributed batch operator over the events that the
watermark has passed.  Between batches only the events ahead of the watermark
and one row with the largest time and the last released event are carried on;
:mod:`rill.streaming.carried` says how.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rill.functions.time import interval_ms
from rill.operators.patterns import adjacent_pairs
from rill.schemas import OK
from rill.streaming.aggregates import SEQUENCE_DELAY
from rill.streaming.carried import Carried, counted
from rill.streaming.runner import trigger

EVENT = "ts timestamp, part int, seq long, line string, is_first boolean, is_second boolean, value int"
CLOCK = f"latest long, last struct<{EVENT}>"
COLUMNS = [c.split()[0] for c in EVENT.split(", ")]
MATCH_COLUMNS = ("first_seq", "second_seq", "ts", "result")


def events(tokens: DataFrame, first_type: str = "a", second_type: str = "b", line: str | None = None) -> DataFrame:
    """Parsed tokens as ``EVENT`` rows; all of them take a place in the order.

    Records of a topic are ordered by time, partition and offset, stored lines by time and arrival number.
    """
    of_topic = "offset" in tokens.columns
    part, seq = (F.col("partition"), F.col("offset")) if of_topic else (F.lit(0), F.col("seq"))
    ok = F.col("parse_status") == F.lit(OK)
    return tokens.where("ts IS NOT NULL").select(
        "ts", part.alias("part"), seq.alias("seq"), (F.col(line) if line else F.lit(None).cast("string")).alias("line"),
        F.coalesce(ok & (F.col("event_type") == first_type), F.lit(False)).alias("is_first"),
        F.coalesce(ok & (F.col("event_type") == second_type), F.lit(False)).alias("is_second"), "value")


def match_batches(folder: str, types: tuple[str, str], delay: str, text: bool):
    """A ``foreachBatch`` function that writes each batch's matches, or only their labels as ``text``."""
    carried = Carried(f"{folder}/state", EVENT, CLOCK)

    def work(batch: DataFrame, batch_id: int) -> None:
        spark, attempt = batch.sparkSession, uuid.uuid4().hex
        if carried.done(spark, batch_id):
            return
        before, held = carried.before(spark, batch_id)
        if before:
            passed = before.latest - interval_ms(delay) * 1000
            batch = batch.where(F.unix_micros("ts") > passed).unionByName(held)  # others come too late
        pending = batch.persist()
        try:
            newest = pending.agg(F.max(F.unix_micros("ts"))).first()[0]
            latest = max(t for t in (newest, before and before.latest, 0) if t is not None)
            due = F.unix_micros("ts") <= latest - interval_ms(delay) * 1000
            ready = pending.where(due)
            last = ready.agg(F.max(F.struct(*COLUMNS))).first()[0] or (before and before.last)
            if before and before.last:
                ready = ready.unionByName(spark.createDataFrame([before.last], EVENT))
            pairs = adjacent_pairs(ready, F.col("is_first"), F.col("is_second"), ("ts", "part", "seq", "line"))
            label = F.concat(F.lit(types[0]), F.col("first_value").cast("string"),
                             F.lit(types[1]), F.col("second_value").cast("string"))
            out = f"{folder}/matches/batch={batch_id}/attempt={attempt}"
            if text:
                pairs.select(label.alias("value")).write.text(out)
            else:
                pairs.withColumn("result", label).select(*MATCH_COLUMNS).write.parquet(out)
            carried.finish(batch_id, attempt, pending.where(~due), latest, last)
        finally:
            pending.unpersist()

    return work


def start_detector(tokens: DataFrame, folder: str, checkpoint: str, types: tuple[str, str] = ("a", "b"),
                   delay: str = SEQUENCE_DELAY, text: bool = False, every: str | None = None) -> StreamingQuery:
    """Write every ``types`` match of a parsed token stream under ``folder``.

    An event is matched once the watermark, ``delay`` behind the largest time
    seen, has passed it.  Runs once over what is there, or with ``every`` (an
    interval) until stopped.
    """
    writer = (events(tokens, *types).writeStream.foreachBatch(match_batches(folder, types, delay, text))
              .option("checkpointLocation", checkpoint))
    return trigger(writer, every).start()


def detected(spark: SparkSession, folder: str, text: bool = False) -> DataFrame:
    """The matches written so far (or their labels), those of unfinished attempts left out."""
    reader = spark.read.schema(("value string" if text else "first_seq long, second_seq long, ts timestamp, result string")
                               + ", batch long, attempt string")
    found = reader.text(f"{folder}/matches", lineSep="\n") if text else reader.parquet(f"{folder}/matches")
    return counted(spark, f"{folder}/state", found).select(*(["value"] if text else MATCH_COLUMNS))
