"""Streaming sources with the same schemas as the batch readers.

A landed feed is a folder of Parquet files; ``stream_table`` reads the files
matching one table name as a stream, so the same folder serves batch replays
and continuous jobs.  ``stream_kafka_lines`` reads a topic into the line
schema, with the record timestamp as arrival time and each record's place in
its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rill import schemas
from rill.session import prepare


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path (on any Hadoop-supported file system) is an existing folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table: ``<root>/<name>.parquet`` as a folder of files or one file."""
    prepare(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{root.rstrip('/')}/{name}.parquet"
    if _is_folder(spark, path):
        return reader.parquet(path)
    # A single stored file is streamed through a name filter on its folder,
    # since a file source watches folders.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def stream_lines(spark: SparkSession, root: str, name: str, **kwargs) -> DataFrame:
    return stream_table(spark, root, name, schemas.LINE, **kwargs)


def stream_edits(spark: SparkSession, root: str, name: str = "edits", **kwargs) -> DataFrame:
    return stream_table(spark, root, name, schemas.EDIT, **kwargs)


def stream_folder(spark: SparkSession, folder: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file of a landing folder."""
    prepare(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_kafka_lines(spark: SparkSession, brokers: str, topic: str,
                       starting_offsets: str = "latest") -> DataFrame:
    """A Kafka topic of text lines in the line schema.

    Needs the ``spark-sql-kafka`` package on the classpath.
    """
    prepare(spark)
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", brokers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return record_lines(raw)


def record_lines(records: DataFrame) -> DataFrame:
    """Topic records (``value``, ``timestamp``, ``offset``) in the line schema.

    A topic's records are ordered by time, then ``partition``, then ``offset``,
    which are returned as well.  ``seq`` follows the time alone: it orders the
    records for whatever depends on their times, but not those of one millisecond.
    """
    number = F.shiftleft(F.unix_millis("timestamp"), OFFSET_BITS) + F.col("offset") % (1 << OFFSET_BITS)
    return records.select(number.alias("seq"), F.col("timestamp").alias("ingest_ts"),
                          F.col("value").cast("string").alias("value"), "partition", "offset")


# With 41 bits for the milliseconds this fills a positive long until 2039.
OFFSET_BITS = 22


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder, on any file system, that a stream can watch before anything is in it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return path
