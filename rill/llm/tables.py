"""Shared steps of the corpus operators: reading, intermediate tables and connected components."""

from __future__ import annotations

import ctypes
import functools
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.session import run_dir
from rill.sources.tables import read_table

# Bytes of one Arrow batch sent to a Python worker.  Texts differ in length by
# orders of magnitude, so batches are bounded by size, not by rows.  The JVM and
# the workers of all its tasks hold several times as much at once.
BATCH_BYTES = 4 << 20
# Nodes whose links a task joins in memory, and links that are few enough to be joined at once.
TASK_NODES = 1 << 17
FEW_LINKS = 1 << 18


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table, with Arrow batches small enough for long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return read_table(spark, root, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    The copy ends the lineage: a lost executor costs a re-read, not the work before it.
    """
    path = f"{run_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(column: pa.Array) -> Iterator[str]:
    """The texts of an Arrow column one by one, null as the empty text."""
    return (value.as_py() or "" for value in column)


def thrifty(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` on the batches of a task, after which its process returns the memory that it has freed.

    Spark keeps Python workers for later tasks.  Without this an idle one holds
    as much memory as its largest task took.
    """
    @functools.wraps(work)
    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc alone has it, and keeps numpy's memory without it
        if trim:
            trim(0)

    return run


def pieces(text, space: re.Pattern, size: int = 1 << 20) -> Iterator:
    """Cut a text (or its bytes) before white space into pieces of about ``size``.

    Joined, the pieces are the text again.  One very long text is so worked
    through in steps instead of being split into all its words at once.
    """
    start = 0
    while start < len(text):
        cut = space.search(text, start + size)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def cross_pairs(posts: DataFrame, condition: str) -> DataFrame:
    """All pairs of keys that share a ``bucket`` but not a ``group``, as ``a``, ``b``, their groups and ``n``, the buckets they share.

    ``posts`` has ``bucket``, ``key``, ``group`` and whatever else ``condition``
    asks of a pair of its rows ``x`` and ``y``.  The keys of a bucket's largest
    group are not paired with each other: a group with a third of all keys
    costs one comparison per outsider and key.
    """
    largest = (posts.groupBy("bucket", "group").agg(F.count("*").alias("n")).groupBy("bucket")
               .agg(F.max_by("group", F.struct("n", "group")).alias("largest"), F.count("*").alias("groups"))
               .where("groups > 1").select("bucket", "largest"))
    mixed = posts.join(largest, "bucket")
    return (mixed.where("group <> largest").alias("x").join(mixed.alias("y"), "bucket")
            .where("x.group <> y.group AND (y.group = y.largest OR x.key < y.key)").where(condition)
            .groupBy(F.col("x.key").alias("a"), F.col("y.key").alias("b"), F.col("x.group").alias("group_a"),
                     F.col("y.group").alias("group_b")).agg(F.count("*").alias("n")))


def closest_groups(posts: DataFrame) -> DataFrame:
    """For each group that shares buckets with a larger one, the pair ``a``, ``b`` of theirs that shares most."""
    heads = (posts.groupBy("bucket", "group").agg(F.count("*").alias("n"), F.min("key").alias("head")).groupBy("bucket")
             .agg(F.max_by(F.struct("group", "head"), F.struct("n", "group")).alias("top"), F.count("*").alias("groups"))
             .where("groups > 1").select("bucket", F.col("top.group").alias("of"), "top.head"))
    return (posts.join(heads, "bucket").where("group <> of").groupBy("group", "of", "key", "head").agg(F.count("*").alias("n"))
            .groupBy("group", "of").agg(F.max_by(F.struct("key", "head"), F.struct("n", "key", "head")).alias("best"))
            .select(F.col("best.head").alias("a"), F.col("best.key").alias("b")))


def similar_groups(met: DataFrame, posts: DataFrame, condition: str, verified: Callable[[DataFrame], DataFrame],
                   name: str) -> DataFrame:
    """Components (``node``, ``component``) of all ``verified`` pairs of keys that share a bucket.

    ``met`` has each ``key`` with the first one of its buckets (``near``), and in
    how many (``n``); ``posts`` as :func:`cross_pairs` takes them, without groups.
    Comparing each key with the one it met most often, and then each group so
    made with the largest one it meets, joins most copies with as many
    comparisons as there are keys.  What is then still apart is paired; of two
    groups the closest pair is compared first, and the others only if that
    doesn't join them.  So the copies of one text are never all compared.
    """
    def grouped(near: DataFrame) -> DataFrame:
        return posts.join(near, F.col("key") == F.col("node"), "left").withColumn("group", F.coalesce("component", "key")).drop(
            "node", "component")

    def joined(near: DataFrame, pairs: DataFrame) -> DataFrame:
        return components(near.select(F.col("node").alias("a"), F.col("component").alias("b")).union(
            verified(pairs).select("a", "b")), name)

    first = met.groupBy("key").agg(F.max_by("near", F.struct("n", -F.col("near"))).alias("a")).select("a", F.col("key").alias("b"))
    near = components(verified(first), name)
    near = joined(near, closest_groups(grouped(near)))
    rivals = stored(cross_pairs(grouped(near), condition), f"{name}-rivals")
    groups = [F.least("group_a", "group_b"), F.greatest("group_a", "group_b")]
    closest = rivals.groupBy(*groups).agg(F.max_by(F.struct("a", "b"), F.struct("n", "a", "b")).alias("best")).select("best.*")
    near = joined(near, closest)
    of = near.select("node", "component")
    apart = (rivals.join(of.toDF("group_a", "now_a"), "group_a", "left").join(of.toDF("group_b", "now_b"), "group_b", "left")
             .where("coalesce(now_a, group_a) <> coalesce(now_b, group_b)").select("a", "b"))
    return joined(near, apart)


def paired(pairs: DataFrame, rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """``pairs`` (``a``, ``b``), and those of ``rows`` whose ``key`` they name.

    Pairs and keys are stored first, so that Spark knows their size: few keys are
    broadcast, and then only the rows they name are moved.
    """
    pairs = stored(pairs.select("a", "b").distinct(), name)
    keys = stored(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), f"{name}-keys")
    return pairs, rows.join(keys, "key", "left_semi")


class Joined:
    """Union-find over the links that one task reads; each component is named by its smallest node."""

    def __init__(self) -> None:
        self.above: dict[int, int] = {}

    def root(self, node: int) -> int:
        above, top = self.above, node
        while (up := above.setdefault(top, top)) != top:
            top = up
        while node != top:
            above[node], node = top, above[node]
        return top

    def add(self, links: pa.RecordBatch) -> None:
        for a, b in zip(*(column.to_pylist() for column in links.columns)):
            low, high = sorted((self.root(a), self.root(b)))
            self.above[high] = low

    def rows(self, names: list[str], roots: bool) -> pa.RecordBatch:
        """Each node with its root; ``roots`` themselves only if asked for."""
        pairs = [(node, top) for node in list(self.above) if (top := self.root(node)) != node or roots]
        return pa.record_batch([pa.array([pair[k] for pair in pairs], pa.int64()) for k in (0, 1)], names)


@thrifty
def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of the same components, in which each node that some links of a task join points at the smallest one."""
    joined = Joined()
    for batch in batches:
        joined.add(batch)
        if len(joined.above) >= TASK_NODES:
            yield joined.rows(["node", "to"], roots=False)
            joined = Joined()
    yield joined.rows(["node", "to"], roots=False)


@thrifty
def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The components of all links, if one task reads them."""
    joined = Joined()
    for batch in batches:
        joined.add(batch)
    yield joined.rows(["node", "component"], roots=True)


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """Connected components of ``links`` (``a``, ``b``: long): each linked ``node`` and its ``component``.

    A component is named by its smallest node.  Distributed union-find: each
    round hooks every node's larger neighbours to the smallest one it sees,
    then shortens the paths, until every node points at its root.  The smallest
    neighbours are found by a minimum, which is reduced before the shuffle.
    Each task first joins the links it has, so that few rounds are needed, and
    none if up to ``FEW_LINKS`` are left: one more task joins those.
    Nodes with over a thousandth of all links are few, so what they point at is
    broadcast and their links stay where they are.
    """
    def changed(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())

    def pointed(links: DataFrame, most: int) -> DataFrame:
        """Each link's ``to``, and the smallest one of its node or the node itself as ``low``."""
        low = links.groupBy("node").agg(F.min("to").alias("low"), F.count("*").alias("n")).withColumn("low", F.least("node", "low"))
        hubs = F.broadcast(low.where(F.col("n") > most).select("node", "low"))
        return (links.join(hubs, "node").select("to", "low", "node")
                .union(links.join(hubs, "node", "left_anti").join(low, "node").select("to", "low", "node")))

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
                   .mapInArrow(_shortened, "node long, to long"), name)
    before, now = None, changed(edges)
    if now[0] <= FEW_LINKS:
        return stored(edges.coalesce(1).mapInArrow(_joined, "node long, component long"), name)
    while before != now:
        most = now[0] // 500 + 10
        both = edges.union(edges.select(F.col("to"), F.col("node")))
        hooked = stored(pointed(both, most).where("`to` > node").select(F.col("to").alias("node"), F.col("low").alias("to"))
                        .distinct(), name)
        shorter = pointed(hooked, most)
        edges = stored(shorter.where("`to` <> low").select(F.col("to").alias("node"), F.col("low").alias("to"))
                       .union(shorter.select("node", F.col("low").alias("to"))).distinct(), name)
        before, now = now, changed(edges)
    roots = edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return edges.select("node", F.col("to").alias("component")).union(roots)
