"""Batch sinks."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Options of the pipe-delimited writer: no header, values written as they are
# (Spark would otherwise trim spaces and quote empty strings), quoting only
# for values holding the delimiter, a quote or a line break.
DELIMITED_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "quoteAll": "false",
    "escapeQuotes": "true",
}


def write_text(lines: DataFrame, path: str) -> str:
    """Write a ``value`` column as a folder of text files, one line per row."""
    lines.select("value").write.mode("errorifexists").text(path)
    return path


def write_delimited(rows: DataFrame, path: str, sep: str = "|") -> str:
    """Write rows as delimited text without a header (the table sink of the monitor)."""
    rows.write.mode("errorifexists").options(sep=sep, **DELIMITED_OPTIONS).csv(path)
    return path


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of text files back as a ``value`` column; only a line feed ends a line."""
    return spark.read.text(path, lineSep="\n")


def write_console(rows: DataFrame) -> None:
    """Print every row, tab-separated, in the task that holds it.

    The driver receives no rows.  A local session shows them in its terminal, a
    cluster in its executors' logs.
    """
    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One write for each batch, so that the lines of different tasks don't mix.
            sys.stdout.write("".join("\t".join(map(str, row.values())) + "\n" for row in batch.to_pylist()))
            sys.stdout.flush()
            yield batch.slice(0, 0)

    rows.mapInArrow(show, rows.schema).write.format("noop").mode("append").save()


def write_topic(lines: DataFrame, topic: str, brokers: str | None = None, folder: str | None = None) -> str:
    """Publish a ``value`` column as unkeyed records of a topic.

    With ``brokers`` the records go to Kafka (UTF-8 values, no key; needs the
    ``spark-sql-kafka`` package).  Without a broker the topic is a folder of
    JSON records ``{"key": null, "value": ...}`` under ``folder``, which keeps
    the record shape so consumers can be tested against it.
    """
    records = lines.select(F.lit(None).cast("binary").alias("key"),
                           F.encode(F.col("value"), "UTF-8").alias("value"))
    if brokers:
        (records.write.format("kafka").option("kafka.bootstrap.servers", brokers)
         .option("topic", topic).save())
        return topic
    if folder is None:
        raise ValueError("a topic needs brokers or a folder")
    path = f"{folder.rstrip('/')}/{topic}"
    records.select(F.col("key").cast("string").alias("key"),
                   F.decode("value", "UTF-8").alias("value")).write.mode("errorifexists").json(path)
    return path


def read_topic_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder-backed topic's record values."""
    return spark.read.schema("key string, value string").json(path).select("value")
