"""Near-duplicate documents by SimHash, linked through popcounts of fingerprint segments.

A fingerprint's 32 two-bit segments hold 0, 1 or 2 set bits each.  These
counts are a point in a grid, and the Manhattan distance of two points never
exceeds the number of bits in which the fingerprints differ.  Links are
therefore found by a range join on the grid and then checked bit by bit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.llm.tables import components, pieces, stored, thrifty

SPACE = re.compile(rb"[\x20\x09-\x0D]")
SEED = 42
BLOCK = 1 << 16
MAX_BITS = 3


def shingles(data: bytes, size: int) -> Iterator[bytes]:
    """Every run of ``size`` words, space-joined; of a shorter text, all its words; of none, nothing."""
    held: list[bytes] = []
    whole = True
    for piece in pieces(data, SPACE):
        words = held + piece.split()
        if len(words) >= size:
            whole = False
            yield from map(b" ".join, zip(*(words[k:] for k in range(size))))
            held = words[len(words) - size + 1:]
        else:
            held = words
    if whole and held:
        yield b" ".join(held)


def fingerprint(text: str, size: int) -> int:
    """Bit i is set if it is set in over half of the shingles' hashes; 0 without words."""
    ones, total, hashes = np.zeros(64, np.int64), 0, []

    def count() -> None:
        nonlocal ones, total
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        for start in range(0, len(bits), 255):  # a byte counts up to 255
            ones += np.add.reduce(bits[start:start + 255], axis=0, dtype=np.uint8)
        total += len(hashes)
        hashes.clear()

    for shingle in shingles(text.encode().lower(), size):  # lower() of bytes changes A-Z alone
        hashes.append(xxhash.xxh64_intdigest(shingle, SEED))
        if len(hashes) == BLOCK:
            count()
    count()
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, size: int = 3) -> DataFrame:
    """``doc_id`` and its 64-bit ``print`` (a long) from ``text``; a null text has no words."""

    @F.arrow_udf("long")
    @thrifty
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint(text.as_py() or "", size) for text in batch], pa.int64())

    return documents.select("doc_id", prints("text").alias("print"))


def close_pairs(prints: DataFrame, bits: int = 2) -> DataFrame:
    """All pairs ``a`` < ``b`` of the distinct values in ``print`` that differ in at most ``bits`` (up to 3) bits.

    Of up to three differing bits, one half of the fingerprint holds at most
    one.  In that half the two grid points are equal or one step apart, so
    each point is joined with itself and with the points one step above it.
    """
    if not 0 <= bits <= MAX_BITS:
        raise ValueError(f"bits must be 0 to {MAX_BITS}")
    halves = prints.select("print", F.explode(F.expr(
        "array(struct(0 AS half, print & 4294967295L AS value), "
        "struct(1 AS half, shiftrightunsigned(print, 32) AS value))")).alias("of")).select("print", "of.*")
    # Each two-bit segment ab becomes the number a + b, all segments at once.
    points = halves.select("print", "half", F.expr(
        f"value - (shiftrightunsigned(value, 1) & {0x55555555}L)").alias("point"))
    steps = points.select(F.col("print").alias("other"), "half", F.explode(F.expr(
        "concat(array(point), transform("
        "filter(sequence(0, 30, 2), k -> (shiftrightunsigned(point, k) & 3L) < 2), "
        "k -> point + shiftleft(1L, k)))")).alias("point"))
    return (points.join(steps, ["half", "point"])
            .where((F.col("print") != F.col("other")) & (F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= bits))
            .select(F.least("print", "other").alias("a"), F.greatest("print", "other").alias("b")).distinct())


def near_duplicates(documents: DataFrame, size: int = 3, bits: int = 2) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id``, the smallest ``doc_id`` reachable over links.

    Documents with equal fingerprints, those without words included, are one
    point; only distinct fingerprints are compared, so copies cost nothing
    more.  Rows that share a ``doc_id`` are each returned.
    """
    rows = stored(fingerprints(documents, size), "fingerprints")
    points = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first")), "fingerprint-points")
    pairs = close_pairs(points.select("print"), bits)
    links = (pairs.join(points.select(F.col("print").alias("a"), F.col("first").alias("first_a")), "a")
             .join(points.select(F.col("print").alias("b"), F.col("first").alias("first_b")), "b")
             .select(F.col("first_a").alias("a"), F.col("first_b").alias("b")))
    named = points.join(components(links, "fingerprint-links"), F.col("first") == F.col("node"), "left").select(
        "print", F.coalesce("component", "first").alias("component_id"))
    return rows.join(named, "print").select("doc_id", "print", "component_id")
