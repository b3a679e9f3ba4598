"""Prepare a corpus for training: reject poor documents, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, root)``: the documents its predecessor kept,
and the folder of the stored tables.  All but the last return documents with
the same columns.  A null or empty text passes like any other; rows without a
``doc_id`` cannot be named by a stage that compares documents and so stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm import byte_bpe, decontaminate, line_dedup, quality, simhash
from rill.llm.reports import ACCEPTED
from rill.llm.tables import read, stored


def without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """The documents that ``removed`` (``doc_id``) does not name."""
    return docs.join(removed.select(F.col("doc_id").alias("_removed")).distinct(),
                     docs["doc_id"] == F.col("_removed"), "left_anti")


def reject_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove the documents that the quality classifier rejects."""
    trusted = read(spark, root, "labels").where("quality = 1")
    return without(docs, quality.quality_scores(docs, trusted).where(F.col("score") < ACCEPTED))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that stand in an earlier document or line already; ``n_chars`` follows the text."""
    shorter = line_dedup.without_repeated_lines(docs)
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return shorter.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id."""
    return without(docs, simhash.near_duplicates(docs).where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove the documents that hold a passage of a benchmark item."""
    return without(docs, decontaminate.contamination(docs, read(spark, root, "benchmark")).where("n_hit > 0"))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, checked to decode to its text."""
    ids = docs.select("doc_id", "text", byte_bpe.encode(spark, "text").alias("tokens"))
    back = ids.withColumn("decoded", byte_bpe.decode(spark, "tokens"))
    return back.select("doc_id", "tokens", F.size("tokens").alias("n_tokens"),
                       (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("exact"))


STAGES = [
    ("quality", reject_poor),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in turn over the stored documents, each result written before the next stage reads it."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
