"""Deterministic order buckets: contiguous key ranges for work that follows one global order.

Operators that need a global order (adjacent pairs, running maxima) split the
rows into contiguous ranges of the leading order key, process each range in one
task, and stitch neighbouring ranges through a small table of per-range edges.
The ranges must be the same in every branch of such a plan, so they are not
left to a range-partitioning exchange (which samples its bounds separately for
each exchange that is not reused).  Instead the bounds are computed once, as
approximate quantiles of the key (one pass reading only that column, a result
bounded by the range count), and each row gets its range number by binary
search.  Rows equal in the key always share a range.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rill.session import default_parallelism

BUCKET = "_order_bucket"


def order_bounds(rows: DataFrame, key: Column, ranges: int) -> list[float]:
    """About ``ranges - 1`` increasing split points of ``key`` (a numeric expression)."""
    keyed = rows.select(key.cast("double").alias("_key")).where(F.col("_key").isNotNull())
    probabilities = [i / ranges for i in range(1, ranges)]
    quantiles = keyed.approxQuantile("_key", probabilities, 1.0 / (4 * ranges)) if probabilities else []
    return sorted(set(quantiles))


def with_order_bucket(rows: DataFrame, key: Column, ranges: int | None = None) -> DataFrame:
    """Add ``_order_bucket``: the number of the contiguous ``key`` range each row falls in.

    A null key sorts first, so it gets range 0 with the smallest keys.
    """
    n = ranges or default_parallelism(rows.sparkSession)
    bounds = order_bounds(rows, key, n)
    if not bounds:
        return rows.withColumn(BUCKET, F.lit(0))
    splits = [float("-inf"), *bounds, float("inf")]
    keyed = rows.withColumn("_order_key", F.coalesce(key.cast("double"), F.lit(float("-inf"))))
    bucketizer = Bucketizer(splits=splits, inputCol="_order_key", outputCol=BUCKET)
    return bucketizer.transform(keyed).withColumn(BUCKET, F.col(BUCKET).cast("int")).drop("_order_key")


def numbered(rows: DataFrame, order_by: tuple[str, ...], name: str = "position") -> DataFrame:
    """Number all rows from 1 in the order of some columns, the first a timestamp; equal rows in any order.

    Each range of the leading column is numbered by itself, after as many rows
    as the ranges before it hold.  The joined table has one row per range.
    """
    ranged = with_order_bucket(rows, F.unix_micros(order_by[0]))
    earlier = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy(BUCKET).count().select(BUCKET, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy(BUCKET).orderBy(*order_by))
    return (ranged.withColumn("_number", number).join(F.broadcast(before), BUCKET)
            .withColumn(name, F.col("_before") + F.col("_number")).drop(BUCKET, "_before", "_number"))
