"""Benchmark passages in training documents, found through a positional index of the training words.

The index is stored with one row per document, whose word array gives each
word's position.  A test phrase is looked up by its rarest word in the whole
corpus: every posting of that word, shifted by the word's offset in the
phrase, is a possible start, and the other words' postings must lie at their
own offsets from it.  Index rows hold all postings of a document, so lists
are intersected where they are stored and only matches are shuffled.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rill.llm.tables import stored

# Digits, ASCII letters and every character beyond ASCII make words.
GAPS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Test phrases are broadcast in blocks of this many (10 words each: under 20 MB),
# so a larger test set costs more passes over the index, not a larger broadcast.
BLOCK = 50_000


def words(text: Column | str) -> Column:
    """The words of ``text`` with A-Z in lower case; null has none."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    spaced = F.translate(text, UPPER + GAPS, UPPER.lower() + " " * len(GAPS))
    return F.array_remove(F.split(spaced, " "), "")


def build_index(documents: DataFrame) -> DataFrame:
    """Store the postings of ``doc_id``, ``text``: ``row``, ``doc_id``, ``words`` (array, by position).

    ``row`` numbers the stored documents, so that rows with a null or repeated
    ``doc_id`` stay apart.
    """
    return stored(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", words("text").alias("words")),
                  "postings")


def phrases(items: DataFrame, size: int = 10) -> DataFrame:
    """Every run of ``size`` words of ``item_id``, ``text``; a shorter item is one phrase, an empty one none."""
    found = items.select("item_id", words("text").alias("all")).where(F.size("all") > 0)
    return found.select("item_id", F.explode(F.expr(
        f"transform(sequence(1, greatest(1, size(all) - {size - 1})), k -> slice(all, k, {size}))")).alias("phrase"))


def rarest_first(index: DataFrame, sought: DataFrame) -> list[DataFrame]:
    """The distinct phrases of ``sought`` in blocks: ``word`` (the rarest), its ``offset`` and the ``phrase``.

    How often each test word occurs is counted over the whole index; words
    that no document has come first and so end the search at once.
    """
    distinct = sought.select("phrase").distinct()
    test_words = distinct.select(F.explode("phrase").alias("word")).distinct()
    n = distinct.count()
    counted = (index.select(F.explode("words").alias("word")).join(_small(test_words, n * 10), "word")
               .groupBy("word").count())
    parts = (distinct.select("phrase", F.posexplode("phrase").alias("offset", "word"))
             .join(counted, "word", "left")
             .groupBy("phrase").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "offset"))
                                    .alias("first"))
             .select("first.word", "first.offset", "phrase", "first.count"))
    chosen = stored(parts.where("count > 0").drop("count"), "phrases")
    blocks = max(1, math.ceil(n / BLOCK))
    return [chosen.where(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == k) for k in range(blocks)]


def _small(df: DataFrame, rows: int) -> DataFrame:
    """``df``, broadcast if ``rows`` bounds it well; else Spark joins it by shuffling."""
    return F.broadcast(df) if rows <= 10 * BLOCK else df


def _postings(index: DataFrame, block: DataFrame) -> DataFrame:
    """Postings of the rarest words, joined with the phrases they may be part of."""
    return (index.select("row", "words", F.posexplode("words").alias("position", "word"))
            .join(F.broadcast(block), "word"))


def exact_matches(index: DataFrame, sought: DataFrame) -> DataFrame:
    """Every occurrence of a phrase: ``row``, ``start`` (from 0) and the ``phrase``."""
    found = [_postings(index, block).select("row", "words", "phrase", (F.col("position") - F.col("offset")).alias("start"))
             # Evaluated within the join, where the document's words are not copied per posting.
             .where("start >= 0 AND slice(words, greatest(start, 0) + 1, size(phrase)) = phrase")
             .select("row", "start", "phrase") for block in rarest_first(index, sought)]
    return _union(found)


def proximity_matches(index: DataFrame, sought: DataFrame, within: int = 20) -> DataFrame:
    """Where all words of a phrase lie in any order within ``within`` words of its rarest one.

    Returns ``row``, ``position`` (that of the rarest word) and the ``phrase``.
    """
    near = f"slice(words, greatest(position - {within}, 0) + 1, position - greatest(position - {within}, 0) + {within + 1})"
    found = [_postings(index, block).where(f"size(array_except(phrase, {near})) = 0").select("row", "position", "phrase")
             for block in rarest_first(index, sought)]
    return _union(found)


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole


def contamination(documents: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit`` words inside a phrase of a test item, and the ``items``.

    ``items`` holds the distinct ``item_id`` values as strings, sorted.  A
    null or empty text has no words and no hits; an item without an id marks
    words but is not listed.  With no test items every document is clean.
    """
    index = build_index(documents)
    sought = stored(phrases(items, size), "test-phrases")
    matches = stored(exact_matches(index, sought), "matches")
    # A document's distinct matches are at most one per word and phrase length.
    hit = matches.select("row", "start", F.size("phrase").alias("length")).distinct().groupBy("row").agg(
        F.expr("size(array_distinct(flatten(transform(collect_list(struct(start, length)), "
               "m -> sequence(m.start, m.start + m.length - 1)))))").cast("long").alias("n_hit"))
    of_items = (matches.select("row", "phrase").distinct().join(sought.distinct(), "phrase").groupBy("row")
                .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    return (index.select("row", "doc_id", F.size("words").cast("long").alias("n_words"))
            .join(hit, "row", "left").join(of_items, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
