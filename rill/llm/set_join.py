"""Documents with nearly the same word sequences: an exact Jaccard join by shared rare features.

All sets sort their features in one order.  Of two similar sets each lacks so
few features of the other that the first feature they share stands near the
front of both (the prefix filter of Bayardo, Ma and Srikant, 2007).  So only
those front features are joined.  Frequent features come last in the order,
hence boilerplate that many documents hold seldom brings unlike ones together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rill.llm.tables import components, paired, similar_groups, stored, thrifty
from rill.llm.words import blocks, byte_kinds, mixed, sequences

KINDS = byte_kinds(b" \t\n\x0b\x0c\r")
# Features known to be frequent, at most: 16 bytes each in every task.  They only choose the order, not the result.
FREQUENT = 1 << 17
FOUND = "signature long, doc_id long, size long, rest long, digest binary, bits binary"


def word_sets(texts: Iterator[bytes], words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Number of each text that has words, and the sorted distinct hashes of its runs of ``words`` words.

    A text of fewer words is one run.
    """
    waiting: list[np.ndarray] = []
    last = None
    for block in blocks(texts, KINDS, words):
        counts = np.bincount(block.text - block.text[0]) if len(block.text) else np.empty(0, np.int64)
        runs = [sequences(block, words)]
        for size in range(1, words):
            first, found = sequences(block, size)
            whole = counts[block.text[first] - block.text[0]] == size if len(first) and not block.old else np.zeros(len(first), bool)
            runs.append((first[whole], found[whole]))
        first, found = (np.concatenate(columns) for columns in zip(*runs))
        of = block.text[first]
        order = np.lexsort((found, of))
        of, found = of[order], found[order]
        new = np.r_[True, (of[1:] != of[:-1]) | (found[1:] != found[:-1])][:len(of)]
        of, found = of[new], found[new]
        cuts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])[:len(of)]
        for text, hashes in zip(of[cuts].tolist(), np.split(found, cuts[1:])):
            if waiting and text != last:
                yield last, np.unique(np.concatenate(waiting)) if len(waiting) > 1 else waiting[0]
                waiting = []
            waiting.append(hashes)
            last = text
    if waiting:
        yield last, np.unique(np.concatenate(waiting)) if len(waiting) > 1 else waiting[0]


class Ranks(NamedTuple):
    """Frequent features in ascending order, and how frequent each is."""

    features: np.ndarray
    n: np.ndarray

    def of(self, features: np.ndarray) -> np.ndarray:
        """The frequency of each feature, 0 if it isn't a frequent one."""
        if not len(self.features):
            return np.zeros(len(features), np.int64)
        at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
        return np.where(self.features[at] == features, self.n[at], 0)


NO_RANKS = Ranks(np.empty(0, np.uint64), np.empty(0, np.int64))


def signatures(features: np.ndarray, percent: int, ranks: Ranks = NO_RANKS) -> np.ndarray:
    """The first of a set's sorted 64-bit features, rarest first: similar sets that aren't equal share one of them."""
    size = len(features)
    if 100 * size < percent * (size + 1):  # too small for any but an equal set
        return features[:0]
    return features[np.argsort(ranks.of(features), kind="stable")[:size + percent * -size // 100 + 1]]


def bit_map(features: np.ndarray) -> bytes:
    """A map of at least two bits for each feature, in which every feature toggles one."""
    size = max(8, 1 << (2 * len(features) - 1).bit_length())
    toggled = np.bincount((features & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(toggled.astype(np.uint8), bitorder="little").tobytes()


def may_be_similar(a: bytes, b: bytes, total: int, percent: int) -> bool:
    """Whether the maps of two sets of ``total`` features differ in no more bits than similar sets do in features."""
    a, b = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(b) > len(a):  # a map folded in half is that of half the size
        b = b[:len(b) // 2] ^ b[len(b) // 2:]
    return (100 + percent) * int(np.bitwise_count(a ^ b).sum()) <= (100 - percent) * total


def similar_enough(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets have so many percent of all their features in common."""
    common = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _data(column: pa.Array) -> Iterator[bytes]:
    return (text.as_buffer().to_pybytes() if text.is_valid else b"" for text in column.cast(pa.binary()))


def _columns(**columns) -> pa.RecordBatch:
    kinds = {"signature": pa.int64(), "doc_id": pa.int64(), "size": pa.int64(), "rest": pa.int64(),
             "digest": pa.binary(), "bits": pa.binary()}
    length = max(map(len, columns.values()), default=0)
    return pa.record_batch({name: pa.array(columns[name], kind) if name in columns else pa.nulls(length, kind)
                            for name, kind in kinds.items()})


def _digest(features: np.ndarray) -> bytes:
    """Two sums of independent functions of the features, which name the set."""
    return np.array([features.sum(dtype=np.uint64), mixed(features).sum(dtype=np.uint64)]).tobytes()


def frequent(documents: DataFrame, words: int) -> Ranks:
    """The features that most documents hold, up to ``FREQUENT`` of them.

    Features are counted where several sets of one batch hold them, so the many rare ones are never moved.
    """
    @thrifty
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = {_digest(features): features for _, features in word_sets(_data(batch.column("text")), words)}
            if distinct:
                features, n = np.unique(np.concatenate(list(distinct.values())), return_counts=True)
                yield pa.record_batch([pa.array(features[n > 1].view(np.int64)), pa.array(n[n > 1])], ["feature", "n"])

    counted = stored(documents.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")),
                     "set-frequent")
    total, least = 0, None
    for n, features in sorted(counted.groupBy("n").count().collect(), reverse=True):
        total += features
        if total > FREQUENT:
            break
        least = n
    if least is None:
        return NO_RANKS
    found = counted.where(F.col("n") >= least).toArrow()
    features, n = found["feature"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(features)
    return Ranks(features[order], n[order])


def _describe(words: int, percent: int, ranks: Ranks):
    """For each document a row with the size, digest and bit map of its set, and rows with its signatures.

    ``rest`` counts the features from a signature on.  Of the documents of a
    batch with equal sets only the smallest sends signatures.
    """
    @thrifty
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = batch.column("doc_id").to_pylist(), np.zeros(len(batch), np.int64)
            digests, maps, first = [b""] * len(batch), [b""] * len(batch), {}
            for text, features in word_sets(_data(batch.column("text")), words):
                sizes[text] = len(features)
                digests[text] = digest = _digest(features)
                maps[text] = bit_map(features)
                if ids[text] is not None:
                    known = first.get(digest)
                    keys = known[1] if known else signatures(features, percent, ranks)
                    first[digest] = min(ids[text], known[0]) if known else ids[text], keys, len(features)
            yield _columns(doc_id=ids, size=sizes, digest=digests, bits=maps)
            if first:
                own, keys, size = zip(*first.values())
                n = [len(k) for k in keys]
                yield _columns(signature=np.concatenate(keys).view(np.int64), doc_id=np.repeat(own, n), size=np.repeat(size, n),
                               rest=np.concatenate([np.arange(s, s - k, -1) for s, k in zip(size, n)]))

    return describe


def _likely(pairs: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b`` and other columns) whose sizes and bit maps allow them to be similar enough."""
    @F.arrow_udf("boolean")
    def allowed(a: pa.Array, b: pa.Array, total: pa.Array) -> pa.Array:
        return pa.array([may_be_similar(x.as_buffer(), y.as_buffer(), n, percent) for x, y, n in zip(a, b, total.to_pylist())],
                        pa.bool_())

    for side in "ab":
        pairs = pairs.join(points.select(F.col("first").alias(side), F.col("size").alias(f"size_{side}"),
                                         F.col("bits").alias(f"bits_{side}")), side)
    return (pairs.where(f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)")
            .where(allowed("bits_a", "bits_b", F.col("size_a") + F.col("size_b"))).drop("size_a", "size_b", "bits_a", "bits_b"))


def _verified(pairs: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets are similar enough.

    ``a`` may be in very many pairs; its text is joined last, so it isn't moved once for each.
    """
    @F.arrow_udf("boolean")
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        none = np.empty(0, np.uint64)
        of_a, of_b = (dict(word_sets(_data(column), words)) for column in (a, b))
        return pa.array([similar_enough(of_a.get(k, none), of_b.get(k, none), percent) for k in range(len(a))], pa.bool_())

    pairs, rows = paired(pairs, documents.select(F.col("doc_id").alias("key"), "text"), "set-compared")
    written = stored(rows.dropDuplicates(), "set-texts")
    return (pairs.join(written.toDF("b", "of_b"), "b").join(written.toDF("a", "of_a"), "a")
            .where(alike("of_a", "of_b")).select("a", "b"))


def similar_documents(documents: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id``, ``size`` and ``component_id`` of every row of ``doc_id``, ``text``.

    A text's set holds its distinct runs of ``words`` words; with fewer words it
    is the whole text, without any it is empty and linked with nothing.
    Documents link if the common part of their sets is ``percent`` or more of
    all their features; ``component_id`` is the smallest ``doc_id`` reachable.
    Rows that share a ``doc_id`` count as one document and are each returned;
    those without one are linked with nothing and have no component.
    """
    ranks = frequent(documents, words)
    found = stored(documents.select("doc_id", "text").mapInArrow(_describe(words, percent, ranks), FOUND), "set-signatures")
    rows = found.where("digest IS NOT NULL").select("doc_id", "size", "digest", "bits")
    # Equal sets are one point of the graph.
    points = stored(rows.where("size > 0 AND doc_id IS NOT NULL")
                    .groupBy("digest").agg(F.min("doc_id").alias("first"), F.first("size").alias("size"), F.first("bits").alias("bits")),
                    "set-points")
    points_of = points.select("digest", "first")
    # What no other document sends is left out before anything is joined; the smallest of equal sets stands for all.
    in_bucket = Window.partitionBy("bucket").orderBy("key")
    shared = (found.where("signature IS NOT NULL").select(F.col("signature").alias("bucket"), F.col("doc_id").alias("key"), "size", "rest")
              .select("*", F.first("key").over(in_bucket).alias("near"), F.lead("key").over(in_bucket).alias("next"))
              .where("near <> key OR next IS NOT NULL").drop("next"))
    posts = stored(shared.join(points.select(F.col("first").alias("key")).distinct(), "key", "left_semi"), "set-buckets")
    met = posts.where("key <> near").groupBy(F.col("key").alias("b"), F.col("near").alias("a")).agg(F.count("*").alias("n"))
    likely = stored(_likely(met, points, percent).select(F.col("b").alias("key"), F.col("a").alias("near"), "n"), "set-pairs")
    # The first feature that two sets share is followed by all others they share, so both must have enough left there.
    near = similar_groups(likely, posts.drop("near"), f"{100 + percent} * least(x.rest, y.rest) >= {percent} * (x.size + y.size)",
                          lambda pairs: _verified(_likely(pairs, points, percent), documents, words, percent), "set-links")
    named = rows.where("doc_id IS NOT NULL").join(points_of, "digest").select("doc_id", "first").distinct()
    # A document of several rows joins the sets of all of them.
    own = named.join(named.groupBy("doc_id").agg(F.min("first").alias("b")), "doc_id").select(F.col("first").alias("a"), "b")
    whole = components(near.select(F.col("node").alias("a"), F.col("component").alias("b")).union(own.where("a <> b")), "set-groups")
    return (rows.join(points_of, "digest", "left").join(whole, F.col("first") == F.col("node"), "left")
            .select("doc_id", "size", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id"))
                    .alias("component_id")))
