"""Starting, draining and reading back streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rill.session import ROCKSDB_PROVIDER

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def ensure_state_store(spark: SparkSession) -> None:
    """Stateful processors need the RocksDB state store; set it unless one is configured."""
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    if current != ROCKSDB_PROVIDER:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a finished write is in the folder, on whatever file system it lies."""
    return exists(spark, f"{path}/_SUCCESS")


def exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run wrote itself."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """Run once over everything available, or start a batch at each interval until stopped."""
    return writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)


def start(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", output_mode: str = "append",
          partition_by: tuple[str, ...] = (), every: str | None = None) -> StreamingQuery:
    """Write a stream to files with a checkpoint.

    Everything available is processed, then the query stops (a replay or a
    scheduled run); with ``every`` it runs at that interval until stopped.
    File sinks commit each micro-batch through their metadata log, so output is
    exactly once across restarts from the same checkpoint.
    """
    writer = (df.writeStream.format(fmt).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).option("path", path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return trigger(writer, every).start()


def run(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", every: str | None = None,
        **kwargs) -> StreamingQuery:
    """Start a query; without ``every``, wait until it has worked through everything available."""
    query = start(df, path, checkpoint, fmt, every=every, **kwargs)
    if not every:
        query.awaitTermination()
    return query
