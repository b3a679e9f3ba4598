"""Phrases whose words stand together more often than their parts would by chance.

A phrase must occur ``least`` times to count.  Which ones do is found without
counting every phrase of the corpus.  Each task sums up the phrases of its texts
as hashes with counts, cut into ranges of the hash.  The summaries of a range
are merged the way of Misra and Gries (1982; Agarwal et al., 2012, on merging):
while a summary holds more phrases than fit, the count of the first that doesn't
fit is taken off all.  A range fits more phrases than its mass divided by
``least``, so what is taken off stays below ``least`` and every frequent phrase
survives.  A second pass counts the survivors exactly, by their words.

Survivors are handed to the tasks as a bit map of fixed size.  In a corpus with
so many of them that the map fills up, more phrases are counted, none fewer.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rill.llm.tables import stored
from rill.llm.words import Block, blocks, byte_kinds, sequences
from rill.session import default_parallelism

KINDS = byte_kinds(b" \t", b".,;:!?\n\x0b\x0c\r")
LONGEST = 5
# Half of what words are usually read in: beside the phrases, a task has little memory to spare.
BLOCK_BYTES = 1 << 19
MAP_BITS = 27  # 16 MB
# Phrases that a task sums up before it sends them on, and phrases merged at once.
SUMMARY, MERGED = 1 << 21, 1 << 20
NO_LANGUAGE = "und"
COUNTED = {"lang": pa.string(), "phrase": pa.string(), "words": pa.int32(), "n": pa.int64()}
SUMMARIES = "range int, mass long, phrases binary, counts binary"


def summed(phrases: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct phrase in order, with the sum of its counts."""
    if not len(phrases):
        return phrases, counts
    order = np.argsort(phrases)
    phrases, counts = phrases[order], counts[order]
    starts = np.flatnonzero(np.r_[True, phrases[1:] != phrases[:-1]])
    return phrases[starts], np.add.reduceat(counts, starts)


def tallied(waiting: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct phrase in order, with how often it occurs.  Empties ``waiting`` and sorts in place, to spare memory."""
    phrases = np.concatenate(waiting)
    waiting.clear()
    phrases.sort()
    starts = np.flatnonzero(np.r_[True, phrases[1:] != phrases[:-1]][:len(phrases)])
    return phrases[starts], np.diff(starts, append=len(phrases)).astype(np.uint32)


class Summary:
    """A mergeable summary of phrase counts: no count is too high, or too low by more than ``lost``."""

    def __init__(self, capacity: int):
        self.capacity, self.lost, self.waiting, self.size = capacity, 0, [], 0
        self.phrases, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((phrases, counts))
        self.size += len(phrases)
        if self.size >= MERGED:
            self.merge()

    def merge(self) -> None:
        phrases, counts = zip((self.phrases, self.counts), *self.waiting)
        self.phrases, self.counts = summed(np.concatenate(phrases), np.concatenate(counts))
        self.waiting, self.size = [], 0
        if len(self.counts) > self.capacity:
            over = np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]
            held = self.counts > over
            self.phrases, self.counts, self.lost = self.phrases[held], self.counts[held] - over, self.lost + int(over)

    def reaching(self, least: int) -> np.ndarray:
        """All phrases that may occur ``least`` times or more."""
        self.merge()
        return self.phrases[self.counts + self.lost >= least]


class Survivors:
    """The phrases that may be frequent, as one bit for each of ``2**MAP_BITS`` ranges of their hash."""

    def __init__(self, found: bytes):
        self.bits = np.frombuffer(found, np.uint8)

    def holds(self, phrases: np.ndarray) -> np.ndarray:
        at = (phrases >> np.uint64(64 - MAP_BITS)).astype(np.int64)
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def language_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Block, list[str], np.ndarray]]:
    """Blocks of words with the languages of their batch's texts and a hash of each word's language."""
    for batch in batches:
        languages = [lang.as_py() or NO_LANGUAGE if lang.is_valid else NO_LANGUAGE for lang in batch.column("lang")]
        names = {lang: xxhash.xxh64_intdigest(lang) for lang in set(languages)}
        salts = np.array([names[lang] for lang in languages], np.uint64)
        data = (text.as_buffer().to_pybytes() if text.is_valid else b"" for text in batch.column("text").cast(pa.binary()))
        for block in blocks(data, KINDS, LONGEST, BLOCK_BYTES):
            yield block, languages, salts[block.text]


def phrases_of(block: Block, salt: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every phrase of ``size`` words, different in each language."""
    first, found = sequences(block, size)
    return first, found * np.uint64(3) ^ salt[first]


def hash_ranges(spark: SparkSession) -> int:
    """Into how many ranges phrases are cut by their hash: a power of two that follows the session's shuffle partitions."""
    return 1 << min(MAP_BITS - 3, max(3, (default_parallelism(spark) - 1).bit_length()))


def frequent(texts: DataFrame, sizes: tuple[int, ...], least: int, known: Survivors | None) -> bytes:
    """The bit map of the phrases of some ``sizes`` that may occur ``least`` times.

    Phrases of three or more words are left out if two neighbouring words of
    theirs are not among the ``known`` ones: they can't be more frequent.
    """
    spark = texts.sparkSession
    ranges = hash_ranges(spark)
    width = np.uint64(64 - ranges.bit_length() + 1)
    shared = spark.sparkContext.broadcast(known and known.bits.tobytes())

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = shared.value and Survivors(shared.value)
        waiting: list[np.ndarray] = []

        def send() -> pa.RecordBatch:
            phrases, counts = tallied(waiting)
            cuts = np.searchsorted(phrases >> width, np.arange(ranges + 1, dtype=np.uint64))
            parts = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            return pa.record_batch([
                pa.array([k for k, _ in parts], pa.int32()), pa.array([int(counts[s].sum()) for _, s in parts], pa.int64()),
                pa.array([phrases[s].tobytes() for _, s in parts], pa.binary()),
                pa.array([counts[s].tobytes() for _, s in parts], pa.binary())],
                ["range", "mass", "phrases", "counts"])

        for block, _, salt in language_blocks(batches):
            if pairs:
                first, hashes = phrases_of(block._replace(old=0), salt, 2)
                joined = np.zeros(len(block.hash), np.int64)
                joined[first[pairs.holds(hashes)]] = 1
                joined = np.r_[0, np.cumsum(joined)]
            for size in sizes:
                first, hashes = phrases_of(block, salt, size)
                if pairs:
                    hashes = hashes[joined[first + size - 1] - joined[first] == size - 1]
                waiting.append(hashes)
            if sum(map(len, waiting)) >= SUMMARY:
                yield send()
        if waiting:
            yield send()

    summaries = stored(texts.mapInArrow(summarise, SUMMARIES), "phrase-summaries")
    mass = dict(summaries.groupBy("range").agg(F.sum("mass")).collect())  # one row for each range of the hash

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = (1 << MAP_BITS) // ranges
        now, summary = None, None

        def bits() -> pa.RecordBatch:
            at = (summary.reaching(least) >> np.uint64(64 - MAP_BITS)).astype(np.int64) - now * size
            held = np.zeros(size, np.uint8)
            held[at] = 1
            return pa.record_batch([pa.array([now], pa.int32()), pa.array([np.packbits(held, bitorder="little").tobytes()])],
                                   ["range", "bits"])

        for batch in batches:
            for part, phrases, counts in zip(*(batch.column(c) for c in ("range", "phrases", "counts"))):
                if part.as_py() != now:
                    if summary:
                        yield bits()
                    now = part.as_py()
                    summary = Summary(mass[now] // least + 1)
                summary.add(np.frombuffer(phrases.as_buffer(), np.uint64),
                            np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64))
        if summary:
            yield bits()

    found = (summaries.select("range", "phrases", "counts").repartition(ranges, "range").sortWithinPartitions("range")
             .mapInArrow(merge, "range int, bits binary").collect())
    whole = np.zeros((ranges, (1 << MAP_BITS) // ranges // 8), np.uint8)
    for part, bits in found:
        whole[part] = np.frombuffer(bits, np.uint8)
    return whole.tobytes()


def count_phrases(texts: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` (how many) and ``n`` of every phrase that occurs ``least`` times in its language.

    The row with no words has the number of all words of the language.
    """
    spark = texts.sparkSession
    short = frequent(texts, (1, 2), least, None)
    long = frequent(texts, (3, 4, 5), least, Survivors(short))
    shared, ranges = spark.sparkContext.broadcast((short, long)), hash_ranges(spark)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short, long = map(Survivors, shared.value)
        totals: dict[int, list] = {}

        def send() -> pa.RecordBatch:
            parts: list[list] = [[] for _ in range(ranges)]
            for row in totals.values():
                parts[xxhash.xxh64_intdigest("\0".join(row[:2])) % ranges].append(row)
            totals.clear()
            columns = [[list(c) for c in zip(*part)] for part in parts if part]
            return pa.record_batch([pa.array([k for k, part in enumerate(parts) if part], pa.int32()),
                                    *(pa.array([c[k] for c in columns], pa.list_(kind)) for k, kind in enumerate(COUNTED.values()))],
                                   ["range", *COUNTED])

        for block, languages, salt in language_blocks(batches):
            for text, n in zip(*np.unique(block.text[block.old:], return_counts=True)):
                totals.setdefault(languages[text], [languages[text], "", 0, 0])[3] += int(n)
            for size in range(1, LONGEST + 1):
                first, hashes = phrases_of(block, salt, size)
                held = (short if size < 3 else long).holds(hashes)
                found, at, n = np.unique(hashes[held], return_index=True, return_counts=True)
                for key, word, more in zip(found.tolist(), first[held][at].tolist(), n.tolist()):
                    if key in totals:
                        totals[key][3] += more
                    else:
                        words = b" ".join(block.data[a:b] for a, b in zip(block.start[word:word + size], block.end[word:word + size]))
                        totals[key] = [languages[block.text[word]], words.lower().decode(), size, more]
            if len(totals) >= SUMMARY // 8:
                yield send()
        yield send()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, totals = None, Counter()

        def total() -> pa.RecordBatch:
            rows = [(*key, n) for key, n in totals.items() if n >= least or not key[2]]
            return pa.record_batch([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(COUNTED.values())], [*COUNTED])

        for batch in batches:
            for part, *columns in zip(*(batch.column(c) for c in ("range", *COUNTED))):
                if part.as_py() != now:
                    yield total()
                    now, totals = part.as_py(), Counter()
                for *key, n in zip(*(c.values.to_pylist() for c in columns)):
                    totals[tuple(key)] += n
        yield total()

    rows = "lang {0}string{1}, phrase {0}string{1}, words {0}int{1}, n {0}long{1}"
    return (texts.mapInArrow(count, f"range int, {rows.format('array<', '>')}").repartition(ranges, "range")
            .sortWithinPartitions("range").mapInArrow(add, rows.format("", "")))


def collocations(documents: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to 5 words of each language that occur ``least`` times and hold together best.

    Words are cut at spaces and tabs, phrases also end at punctuation and line
    ends; A-Z count as lower case.  Columns: ``lang`` (``und`` for null),
    ``rank``, ``phrase``, how often it occurs (``a``), its first part (``l``) and
    the rest (``r``), the language's words ``n``, and ``score``, a thousand
    times ``a * n / (l * r)`` rounded down, at the cut where this is lowest.
    A phrase that never occurs outside a longer one is left out.  Null and
    empty texts have no words; repeated rows count each time.
    """
    counts = stored(count_phrases(documents.select("lang", "text"), least), "phrase-counts")
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    of = counts.where("words > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    cuts = (phrases.withColumn("cut", F.explode(F.expr("sequence(1, words - 1)")))
            .withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', cut - words)")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(of.withColumnsRenamed({"part": side, "times": name}), ["lang", side])
    total = counts.where("words = 0").select("lang", F.col("n").alias("n"))
    wide = [F.col(c).cast("decimal(18,0)") for c in ("a", "n", "l", "r")]
    product = F.lit(1000).cast("decimal(4,0)") * (wide[0] * wide[1]).cast("decimal(34,0)")
    scored = cuts.join(total, "lang").withColumn(
        "score", F.call_function("div", product.cast("decimal(38,0)"), (wide[2] * wide[3]).cast("decimal(38,0)")))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    # What is inside a longer phrase as often is also inside one that is longer by a single word.
    inside = (phrases.where("words > 2").select("lang", "a", F.explode(F.expr(
        "array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))")).alias("phrase")).distinct())
    alone = best.join(inside, ["lang", "phrase", "a"], "left_anti")
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("a"), "phrase"))
    return alone.withColumn("rank", order).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "at.l", "at.r", "n", "at.score")
