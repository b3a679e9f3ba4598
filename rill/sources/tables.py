"""Batch readers for the stored feeds.

Each table lives at ``<root>/<name>.parquet``.  Reads declare their schema and
select only the columns a job names, so Parquet column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rill import schemas
from rill.session import default_parallelism, prepare


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one stored table, with a declared schema when given."""
    prepare(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def balanced(df: DataFrame) -> DataFrame:
    """Spread a scan over the session's parallelism when it yields fewer splits.

    A feed stored as a few large Parquet row groups scans in a few tasks,
    which leaves most cores idle during CPU-heavy parsing.  Only then are the
    rows dealt round-robin over the shuffle partitions; a large table already
    splits into many more tasks than cores and is left alone (no shuffle).
    """
    wanted = default_parallelism(df.sparkSession)
    if df.rdd.getNumPartitions() * 2 <= wanted:
        return df.repartition(wanted)
    return df


def read_lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A feed of delivered lines: ``seq``, ``ingest_ts``, ``value``."""
    return balanced(read_table(spark, root, name, schemas.LINE))


def read_edits(spark: SparkSession, root: str, name: str = "edits") -> DataFrame:
    """Typed edit events."""
    return read_table(spark, root, name, schemas.EDIT)
