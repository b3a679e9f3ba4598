"""Each corpus operator applied to the stored tables: functions of ``(spark, root)``.

``root`` is the folder holding ``documents.parquet``, ``labels.parquet``,
``benchmark.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm import byte_bpe, collocations, decontaminate, licences, line_dedup, manifest, neighbours, quality, secrets
from rill.llm import set_join, simhash, token_rollup, toxicity
from rill.llm.tables import read
from rill.session import run_dir

ACCEPTED = 0.3


def held_out(folds: int, fold: int) -> Column:
    """Whether a document's label is kept from fitting, by a hash of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def judged(scores: DataFrame, out: Column) -> DataFrame:
    return scores.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic; a quarter of the labels is held out."""
    out = held_out(4, 2)
    labels = read(spark, root, "labels").where(~out)
    return judged(toxicity.toxicity_scores(read(spark, root, "documents"), labels), out)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is good; a fifth of the labels is held out."""
    out = held_out(5, 0)
    trusted = read(spark, root, "labels").where(~out & (F.col("quality") == 1))
    return judged(quality.quality_scores(read(spark, root, "documents"), trusted), out)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in a ten-word passage of a benchmark item."""
    found = decontaminate.contamination(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def line_deduplication(spark: SparkSession, root: str) -> DataFrame:
    """The documents without lines that stand elsewhere already, exactly or nearly."""
    return line_dedup.without_repeated_lines(read(spark, root, "documents")).select("doc_id", "text")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the bytes they decode to."""
    ids = read(spark, root, "documents").select("doc_id", byte_bpe.encode(spark, "text").alias("ids"))
    return ids.withColumn("decoded", byte_bpe.decode(spark, "ids")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, from a new store loaded with all documents."""
    store = run_dir(spark, "token-totals")
    counted = read(spark, root, "documents").select(
        "source", "lang", F.lit(byte_bpe.RANK_FILE).alias("tokenizer"), F.lit("insert").alias("change"),
        F.size(byte_bpe.encode(spark, "text")).alias("n_tokens"), F.lit(0).alias("old_tokens"))
    token_rollup.commit(store, "load", counted)
    return token_rollup.totals(spark, store)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest(read(spark, root, "embeddings"), "vec_id % 20 = 0")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each document and the group of near copies it belongs to."""
    return simhash.near_duplicates(read(spark, root, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices found in the documents, by family."""
    return licences.licence_notices(read(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of the secrets in each document."""
    found = read(spark, root, "documents").select("doc_id", secrets.secrets("text").alias("spans"))
    pattern = "('assign', 'access', 'hex')"
    written = "transform({}, s -> concat_ws(':', s.kind, s.start, s.end))"
    return found.select("doc_id", *(F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) AS long)").alias(f"n_{kind}")
                                    for kind in secrets.KINDS[:3]),
                        F.sha2(F.array_join(F.expr(written.format(f"filter(spans, s -> s.kind IN {pattern})")), ","), 256)
                        .alias("base_sha256"),
                        F.array_join(F.expr(written.format("spans")), ",").alias("spans"))


def language_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together best."""
    return collocations.collocations(read(spark, root, "documents"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """A digest and a proof for each document, and whether the proof holds after a third of the texts were altered.

    The altered documents, chosen by a hash of their id, have their capital
    letters A-Z made small.
    """
    docs, row = read(spark, root, "documents"), ("source", "lang", "n_chars")
    small = F.translate("text", decontaminate.UPPER, decontaminate.UPPER.lower())
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.withColumn("altered", F.when(chosen, manifest.digest("doc_id", *row, small)))
    found = manifest.manifest(leaves, "lang", "doc_id", manifest.digest("doc_id", *row, "text"), "doc_id", "altered")
    beside = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    folded = found.withColumn("folded_root", manifest.fold(F.coalesce("altered", "leaf")))
    return folded.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of documents that share 85 % of their sequences of four words, directly or through others."""
    return set_join.similar_documents(read(spark, root, "documents")).select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id")
