"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A store is a folder with two append-only tables: ``deltas`` holds what each
batch adds to the totals, ``commits`` which attempt of a batch counts.  A batch
that is run again, or twice at once, counts once, and nothing is rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ("source", "lang", "tokenizer")
DELTAS = "batch string, attempt string, source string, lang string, tokenizer string, documents long, tokens long"
COMMITS = "batch string, attempt string"


def open_store(spark: SparkSession, store: str) -> None:
    """Create the tables of a store unless they exist."""
    for name, schema in (("deltas", DELTAS), ("commits", COMMITS)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{store}/{name}")


def signed(changes: DataFrame) -> DataFrame:
    """Changes of single documents as additions to the totals.

    ``change`` is ``insert`` (``n_tokens`` counts), ``delete`` (``n_tokens`` is
    taken off) or ``revise`` (``n_tokens`` replaces ``old_tokens``).  Missing
    counts are zero; a null key is a group of its own; other changes are
    refused with an error.
    """
    new, old = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("n_tokens", "old_tokens"))
    unknown = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("change", F.lit("null"))))
    kind = F.col("change")
    documents = F.when(kind == "insert", 1).when(kind == "delete", -1).when(kind == "revise", 0).otherwise(unknown)
    tokens = F.when(kind == "insert", new).when(kind == "delete", -new).otherwise(new - old)
    return changes.select(*KEYS, documents.cast("long").alias("documents"), tokens.alias("tokens"))


def _sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def commit(store: str, batch: str, changes: DataFrame) -> bool:
    """Add a batch of changes to the totals; False if it was committed before.

    The sums are appended first and count from the moment the commit row is
    there, so a run that dies between the two leaves the totals as they were.
    """
    spark, attempt = changes.sparkSession, uuid.uuid4().hex
    open_store(spark, store)
    commits = spark.read.schema(COMMITS).parquet(f"{store}/commits")
    if not commits.where(F.col("batch") == batch).isEmpty():
        return False
    (_sums(signed(changes)).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), *KEYS,
                                   "documents", "tokens").write.mode("append").parquet(f"{store}/deltas"))
    spark.createDataFrame([(batch, attempt)], COMMITS).write.mode("append").parquet(f"{store}/commits")
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Current ``documents`` and ``tokens`` by source, language and tokenizer; groups that fell to zero are left out."""
    counted = (spark.read.schema(COMMITS).parquet(f"{store}/commits")
               .groupBy("batch").agg(F.min("attempt").alias("attempt")))
    deltas = spark.read.schema(DELTAS).parquet(f"{store}/deltas")
    return _sums(deltas.join(counted, ["batch", "attempt"])).where("documents <> 0 OR tokens <> 0")
