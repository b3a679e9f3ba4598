"""Nearest neighbours by inner product, through several shifted Hilbert orderings.

Vectors are projected to a few dimensions, shifted, and sorted along a Hilbert
curve; each ordering uses its own projection and shift.  Rows near a query in
any ordering are compared with it.  That finds close groups quickly, but where
vectors point in all directions alike no ordering keeps most neighbours
together.  So the best scores found this way become a bar for each query, and
one scan in blocks adds every row that passes it: the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rill.llm.tables import stored

ORDERINGS, DIMENSIONS, BITS, REACH = 4, 6, 10, 100
# Queries broadcast at once (about 5 MB at 64 dimensions); more of them take more scans.
QUERY_BLOCK = 10_000
SCAN_ROWS = 2_048
# Two ways to add up a product differ by less than this share of both vectors' lengths.
ROUNDING = 1e-12
FOUND = "query_id long, vec_id long, score double"
VALID = ("embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND "
         "abs(x) < double('Infinity')) AND exists(embedding, x -> x <> 0)")


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of each row of whole numbers below ``2**bits`` on the Hilbert curve (Skilling, 2004)."""
    x = points.astype(np.int64).T.copy()
    for bit in 1 << np.arange(bits - 1, 0, -1):
        for axis in range(len(x)):
            swap = np.where(x[axis] & bit, 0, (x[0] ^ x[axis]) & (bit - 1))
            x[0] ^= np.where(x[axis] & bit, bit - 1, swap)
            if axis:
                x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for bit in 1 << np.arange(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & bit, bit - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> bit & 1
    return key


def curve_keys(vectors: np.ndarray, ordering: int) -> np.ndarray:
    """Hilbert keys of the vectors' directions in one of the orderings."""
    rng = np.random.default_rng(ordering)
    dimensions = min(DIMENSIONS, vectors.shape[1])
    axes = np.linalg.qr(rng.normal(size=(vectors.shape[1], dimensions)))[0]
    spread = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ axes * vectors.shape[1] ** 0.5
    cells = (np.clip(spread, -3, 3) + 3 + rng.random(dimensions)) / 7 * 2**BITS
    return hilbert_keys(np.minimum(cells.astype(np.int64), 2**BITS - 1))


def best(query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, float]]:
    """The ``k`` best distinct rows for a query: largest inner product first, ties by smaller id.

    Each product is summed in the same order wherever it is computed, so equal vectors tie exactly.
    """
    scores = (vectors * query).sum(1)
    found: dict[int, float] = {}
    for at in np.lexsort((ids, -scores)):
        if ids[at] != own:
            found.setdefault(int(ids[at]), float(scores[at]))
            if len(found) == k:
                break
    return list(found.items())


def _rows(query_ids: list[int], found: list[list[tuple[int, float]]]) -> pa.RecordBatch:
    flat = [(q, i, s) for q, rows in zip(query_ids, found) for i, s in rows]
    columns = zip(*flat) if flat else ((), (), ())
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                           ["query_id", "vec_id", "score"])


def _windows(k: int) -> Callable:
    """For rows in curve order: each query's best among the ``REACH`` rows before and after it."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, queries, done = np.empty(0, np.int64), None, np.empty(0, bool), 0

        def of(upto: int) -> pa.RecordBatch:
            at = [i for i in np.flatnonzero(queries[:upto]) if i >= done]
            near = [slice(max(0, i - REACH), i + REACH + 1) for i in at]
            return _rows(ids[at].tolist(), [best(vectors[i], ids[i], ids[s], vectors[s], k) for i, s in zip(at, near)])

        for batch in batches:
            if not len(batch):
                continue
            new = matrix(batch.column("embedding"))
            vectors = new if vectors is None else np.concatenate([vectors, new])
            ids = np.append(ids, batch.column("vec_id").to_numpy())
            queries = np.append(queries, batch.column("is_query").to_numpy(zero_copy_only=False))
            ready = len(ids) - REACH
            if ready > done:
                yield of(ready)
                past = max(0, ready - REACH)
                ids, vectors, queries, done = ids[past:], vectors[past:], queries[past:], ready - past
        if len(ids):
            yield of(len(ids))

    return search


def _scan(shared, k: int) -> Callable:
    """Every row of a block that reaches a query's bar, at most the ``k`` best of each task's block."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries, bars = shared.value
        lengths = np.linalg.norm(queries, axis=1)
        for batch in batches:
            for start in range(0, len(batch), SCAN_ROWS):
                part = batch.slice(start, SCAN_ROWS)
                ids, vectors = part.column("vec_id").to_numpy(), matrix(part.column("embedding"))
                slack = ROUNDING * lengths[:, None] * np.linalg.norm(vectors, axis=1)
                passing = queries @ vectors.T >= bars[:, None] - slack
                at = np.flatnonzero(passing.any(1))
                yield _rows([int(query_ids[q]) for q in at],
                            [best(queries[q], query_ids[q], ids[passing[q]], vectors[passing[q]], k) for q in at])

    return search


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, queries: str, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` of the ``k`` nearest rows of each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` is a condition on
    its rows.  Ties go to the smaller ``vec_id``; a query is never its own
    neighbour.  Rows whose vector is null, zero or has a null or non-finite
    component take no part.  With fewer than ``k`` other rows all are returned.
    """
    spark = vectors.sparkSession
    rows = vectors.where(VALID).where("vec_id IS NOT NULL").select(
        "vec_id", "embedding", F.coalesce(F.expr(queries), F.lit(False)).alias("is_query"))

    @F.arrow_udf("array<long>")
    def keys(column: pa.Array) -> pa.Array:
        found = [curve_keys(matrix(column), n) for n in range(ORDERINGS)] if len(column) else []
        return pa.array(np.column_stack(found).tolist() if found else [], pa.list_(pa.int64()))

    ordered = (rows.select("*", F.posexplode(keys("embedding")).alias("ordering", "key"))
               .repartitionByRange("ordering", "key").sortWithinPartitions("ordering", "key", "vec_id")
               .select("vec_id", "embedding", "is_query"))
    close = stored(_top(ordered.mapInArrow(_windows(k), FOUND), k).drop("rank"), "close-vectors")
    bars = close.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("bar"))
    asked = stored(rows.where("is_query").join(bars, F.col("vec_id") == F.col("query_id"), "left")
                   .select("vec_id", "embedding", F.when(F.col("n") >= k, F.col("bar")).alias("bar"))
                   .dropDuplicates(["vec_id"]), "queries")
    found, blocks = close, -(-asked.count() // QUERY_BLOCK)
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        if part:
            shared = spark.sparkContext.broadcast((
                np.array([r.vec_id for r in part]), np.array([r.embedding for r in part], np.float64),
                np.array([-np.inf if r.bar is None else r.bar for r in part])))
            # Stored at once, so that only one block of queries is held at a time.
            found = found.union(stored(rows.select("vec_id", "embedding").mapInArrow(_scan(shared, k), FOUND), "scanned-vectors"))
            shared.destroy()
    return _top(found, k).select("query_id", "rank", "vec_id", "score")
