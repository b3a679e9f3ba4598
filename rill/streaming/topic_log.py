"""A topic kept as a lasting log, so that a job can be run again on the same records in the same order.

A live topic delivers its partitions side by side, and forgets old records.
The log takes up every record once, whatever batches they come in.  Its order
is that of the record times, then partitions, then offsets, which no later run
can change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rill.operators.ordered import numbered
from rill.streaming.runner import run

RECORD = "partition int, offset long, timestamp timestamp, value string"


def keep_log(records: DataFrame, folder: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Write the records of a topic to ``folder``: once over what is there, or ``every`` interval until stopped.

    A run with the same checkpoint goes on where the last one stopped; no record is lost or written twice.
    """
    kept = records.select("partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))
    return run(kept, folder, checkpoint, every=every)


def replay(spark: SparkSession, folder: str) -> DataFrame:
    """The log with each record's ``position``, from 1, in the fixed order."""
    return numbered(spark.read.schema(RECORD).parquet(folder), ("timestamp", "partition", "offset"))
