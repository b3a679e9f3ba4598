"""A Merkle manifest: one root digest for a dataset, and a proof for every row that it belongs to it.

Rows are leaves of one tree per group, in order.  Every ``FAN`` neighbours are
hashed together, level by level, until one digest is left for the group; the
groups' digests form a tree of their own in the same way.

A leaf's place is written in digits of base ``FAN``.  Grouping by all but the
last digit gathers the leaves below one node as an array of structs, grouping by
one digit less gathers those nodes, and so on for ``LEVELS`` levels: a block of
4,096 leaves is one nested row.  Taking it apart again yields each leaf with the
neighbours it met at every level.  The digests of the blocks are the leaves of
the next tier, so no row grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rill.llm.tables import stored

FAN, LEVELS = 8, 4
BLOCK = FAN**LEVELS
DIGITS = [f"d{k}" for k in range(LEVELS)]
NO_PATH = "cast(array() AS array<struct<before:string,after:string>>)"


def digest(*values: Column | str) -> Column:
    """SHA-256 (lower-case hex) of the values: ``-`` for a null, else the length in UTF-8 bytes, a colon and the text."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)),
                  256)


def fold(leaf: Column | str, path: str = "path") -> Column:
    """The root that a leaf's digest and its path lead to; it differs from the manifest's if the row was changed."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def placed(leaves: DataFrame, name: str) -> DataFrame:
    """Add each leaf's ``place`` (from 0) by ``sort`` in its ``tree``, and the tree's number of leaves ``n``.

    The rows are dealt into ranges of the order, so a tree with most of the
    leaves is numbered by many tasks.  Equal leaves are told apart by their
    row number in the stored table.
    """
    rows = stored(leaves.withColumn("row", F.monotonically_increasing_id()), f"{name}-leaves")
    order = ["tree", "sort", "hash", "row"]
    ranged = stored(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), f"{name}-ranges")
    tree = Window.partitionBy("tree")
    counts = ranged.groupBy("tree", "range").agg(F.count("*").alias("held")).select(
        "tree", "range", F.sum("held").over(tree).alias("n"),
        (F.sum("held").over(tree.orderBy("range")) - F.col("held")).alias("earlier"))
    number = F.row_number().over(Window.partitionBy("tree", "range").orderBy("sort", "hash", "row"))
    return (ranged.withColumn("number", number).join(counts, ["tree", "range"])
            .select("tree", "n", (F.col("earlier") + F.col("number") - 1).alias("place"), "hash", "item"))


def nested(nodes: DataFrame) -> DataFrame:
    """Blocks of ``BLOCK`` nodes as one row each: ``tree``, ``n``, ``block``, ``hash`` and the nodes below in ``held``.

    A level is hashed only in trees that have several nodes left there.
    """
    digits = [F.expr(f"cast(place div {FAN**k} % {FAN} AS int)").alias(d) for k, d in enumerate(DIGITS)]
    rows = (nodes.select("tree", "n", F.expr(f"place div {BLOCK}").alias("block"), *digits, "hash", F.col("item").alias("held"))
            .repartition("tree", "block"))
    for level, digit in enumerate(DIGITS):
        above = ["tree", "n", "block", *DIGITS[level + 1:]]
        rows = rows.groupBy(*above).agg(F.collect_list(F.struct(digit, "hash", "held")).alias("held")).select(
            *above, F.array_sort("held").alias("held"))
        together = F.sha2(F.array_join(F.col("held.hash"), ""), 256)
        rows = rows.select(*above, F.when(F.col("n") > FAN**level, together).otherwise(F.col("held")[0]["hash"]).alias("hash"),
                           "held")
    return rows


def tiers(nodes: DataFrame, name: str) -> list[DataFrame]:
    """The blocks of the nodes, the blocks of those blocks and so on, until each tree is a single block."""
    found = [stored(nested(nodes), f"{name}-blocks")]
    while not found[-1].where("block > 0").isEmpty():
        upper = found[-1].select("tree", F.expr(f"(n + {BLOCK - 1}) div {BLOCK}").alias("n"), F.col("block").alias("place"),
                                 "hash", F.struct("block").alias("item"))
        found.append(stored(nested(upper), f"{name}-blocks"))
    return found


def taken_apart(blocks: DataFrame, kept: list[str]) -> DataFrame:
    """Each node of the blocks as ``tree``, ``hash``, ``item`` and ``path``, its neighbours from its own level upwards."""
    for level in reversed(range(LEVELS)):
        blocks = blocks.select("tree", "n", "path", *kept, F.explode(F.expr("""transform(held, (node, k) -> struct(
            array_join(transform(slice(held, 1, k), x -> x.hash), '') AS before,
            array_join(transform(slice(held, k + 2, size(held)), x -> x.hash), '') AS after,
            node.hash AS hash, node.held AS held))""")).alias("node"))
        step = F.array(F.struct("node.before", "node.after"))
        blocks = blocks.select("tree", "n", *kept, "node.hash", "node.held",
                               F.when(F.col("n") > FAN**level, F.concat(step, "path")).otherwise(F.col("path")).alias("path"))
    return blocks.select("tree", *kept, "hash", F.col("held").alias("item"), "path")


def descend(found: list[DataFrame], top: DataFrame, kept: list[str]) -> DataFrame:
    """The lowest nodes of all tiers, given each tree's ``path`` from its own root on and the columns ``kept``."""
    rows = found[-1].join(top, "tree")
    for tier in reversed(found[:-1]):
        above = taken_apart(rows, kept).select("tree", *kept, "path", F.col("item.block").alias("block"))
        rows = tier.join(above, ["tree", "block"])  # one row per 4,096 leaves
    return taken_apart(rows, kept)


def manifest(rows: DataFrame, group: str, sort: str, leaf: Column, *carried: str) -> DataFrame:
    """Every row's ``leaf`` digest, its group's ``subroot``, the dataset's ``root`` and the ``path`` between them.

    Leaves stand in order of ``sort`` within their ``group``; groups stand in
    order of their UTF-8 bytes, the null group first.  Rows equal in ``sort``
    are ordered by their digests.  ``carried`` columns are returned as well.
    The path lists, from the leaf upwards, the digests ``before`` and ``after``
    it at each level, joined.  An empty table has no rows and no root.
    """
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group)), F.lit(""))  # joins drop nulls
    leaves = rows.select(tree.alias("tree"), F.col(sort).alias("sort"), leaf.alias("hash"), F.struct(*carried).alias("item"))
    groups = tiers(placed(leaves, "manifest"), "manifest")
    subroots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("sort"), "hash",
                                 F.struct(F.col("tree").alias("group")).alias("item"))
    whole = tiers(placed(subroots, "manifest-groups"), "manifest-groups")
    top = whole[-1].select("tree", F.col("hash").alias("root"), F.expr(NO_PATH).alias("path"))
    above = descend(whole, top, ["root"]).select(F.col("item.group").alias("tree"), F.col("hash").alias("subroot"), "root", "path")
    return descend(groups, above, ["subroot", "root"]).select("item.*", F.col("hash").alias("leaf"), "subroot", "root", "path")
