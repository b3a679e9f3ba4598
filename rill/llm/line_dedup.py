"""Remove lines that repeat, exactly or nearly, across a corpus.

Lines are compared by their sets of character shingles.  MinHash bands bring
likely pairs together in buckets, and every pair of lines in a bucket is
compared unless both already belong to one group.  Union-find joins similar
lines into components, of which the first line stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.llm.tables import components, paired, stored, texts, thrifty
from rill.session import default_parallelism

SHINGLE = 7
SIMILAR = 0.8
# A pair at the threshold shares at least one band with probability 0.99, a pair at 0.9 nearly always.
BANDS, ROWS = 9, 4
# Characters and lines hashed at once, and lines a task remembers before it starts afresh.
BLOCK_CHARS, BLOCK_LINES, MEMO_LINES = 1 << 20, 1 << 13, 1 << 20
MIX = np.uint32(0x9E3779B1)
SENT = "range long, buckets binary, keys binary, key long, near long, n long"
WIDE_MIX = np.uint64(0x9E3779B97F4A7C15)
# Bits of a line's map, lines that are compared with as many others in one list, and pairs compared at once.
MAP_BITS, CELL, BLOCK_PAIRS = 1024, 256, 1 << 17


def shingles(line: str) -> set[str]:
    """The characters from each position on, up to ``SHINGLE`` of them, so that every line has some."""
    return {line[k:k + SHINGLE] for k in range(len(line))}


def jaccard(a: str, b: str) -> float:
    a, b = shingles(a), shingles(b)
    shared = len(a & b)
    return shared / max(1, len(a) + len(b) - shared)


def line_key(line: str) -> int:
    """The 64-bit hash that names a line, equal to ``xxhash64(line)``."""
    value = xxhash.xxh64_intdigest(line, 42)
    return value - (value >> 63 << 64)


def hashed(lines: list[str], mix: np.unsignedinteger) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the shingles at all positions, as wide as ``mix``, and where each non-empty line starts and ends."""
    gap = "\0" * SHINGLE
    codes = np.frombuffer((gap.join(lines) + gap).encode("utf-32-le", "surrogatepass"), np.uint32)
    hashes = np.zeros(len(codes) - SHINGLE + 1, mix.dtype)
    for k in range(SHINGLE):
        hashes = (hashes + codes[k:k + len(hashes)]) * mix
    hashes ^= hashes >> mix.dtype.type(mix.nbytes * 4 - 1)
    ends = np.cumsum([len(line) + SHINGLE for line in lines]) - SHINGLE
    return hashes, np.array([0, *(ends[:-1] + SHINGLE)]), ends


def band_keys(lines: list[str]) -> np.ndarray:
    """One row per non-empty line with its ``BANDS`` bucket keys."""
    hashes, starts, ends = hashed(lines, MIX)
    edges = np.column_stack([starts, ends]).ravel()
    keys = np.empty((len(lines), BANDS), np.int64)
    permuted = np.empty_like(hashes)
    seeds = np.random.default_rng(1).integers(1 << 31, 1 << 32, (BANDS, ROWS), np.uint32) | np.uint32(1)
    for band in range(BANDS):
        key = np.full(len(lines), band, np.uint64)
        for seed in seeds[band]:
            np.multiply(hashes, seed, out=permuted)
            least = np.minimum.reduceat(permuted, edges)[::2]
            key = (key ^ least) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        keys[:, band] = key.view(np.int64)
    return keys


def distinct_shingles(lines: list[str]) -> np.ndarray:
    """The distinct shingles of each non-empty line in order: the line's number in the upper 13 bits, a hash in the others."""
    hashes, starts, ends = hashed(lines, WIDE_MIX)
    sizes = ends - starts
    inside = np.repeat(np.tile([True, False], len(lines)), np.column_stack([sizes, np.full(len(lines), SHINGLE)]).ravel())[:len(hashes)]
    # One sort by line and hash: a block has no more lines than the upper 13 bits can number.
    found = np.sort(np.repeat(np.arange(len(lines), dtype=np.uint64) << np.uint64(51), sizes) | hashes[inside] >> np.uint64(13))
    return found[np.r_[True, found[1:] != found[:-1]]]


def line_of(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(51)).astype(np.int64)


def similarities(a: list[str], b: list[str]) -> np.ndarray:
    """The :func:`jaccard` of each line in ``a`` and the one beside it in ``b``, for a block of pairs.

    Shingles are compared by their hashes; close to ``SIMILAR`` the texts decide.
    """
    of_a, of_b = distinct_shingles(a), distinct_shingles(b)
    both = np.sort(np.concatenate([of_a, of_b]))
    shared = np.bincount(line_of(both[1:][both[1:] == both[:-1]]), minlength=len(a))
    found = shared / (np.bincount(line_of(of_a), minlength=len(a)) + np.bincount(line_of(of_b), minlength=len(a)) - shared)
    for k in np.flatnonzero(abs(found - SIMILAR) < 0.005):
        found[k] = jaccard(a[k], b[k])
    return found


def line_sets(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """How many distinct shingles each non-empty line has, and a map of ``MAP_BITS`` bits in which each toggles one.

    Two lines' maps never differ in more bits than their sets do in shingles.
    """
    found = distinct_shingles(lines)
    line, bits = line_of(found), (found % np.uint64(MAP_BITS)).astype(np.int64)
    toggled = np.bincount(line * MAP_BITS + bits, minlength=len(lines) * MAP_BITS).reshape(-1, MAP_BITS) & 1
    return np.bincount(line, minlength=len(lines)), np.packbits(toggled.astype(np.uint8), axis=1)


def in_blocks(lines: Iterable, text: Callable = str) -> Iterator[list]:
    """The lines in lists that bound what is hashed at once, by characters and by number."""
    held, chars = [], 0
    for line in lines:
        held.append(line)
        chars += len(text(line))
        if chars >= BLOCK_CHARS or len(held) >= BLOCK_LINES:
            yield held
            held, chars = [], 0
    if held:
        yield held


def _buckets(ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of ``range``, ``buckets``, ``keys``, ``key``, ``near``, ``n``.

    Of the lines of a block that share a bucket only the first is sent on, with
    all others of its range of buckets in one row; the rest are paired with it at
    once (``n``: in how many buckets), so that one with a third of all lines is
    small before the shuffle.  The ``range`` of such a pair only spreads it.
    """
    @thrifty
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()

        def fresh() -> Iterator[str]:
            for batch in batches:
                for text in texts(batch.column(0)):
                    for line in text.split("\n"):
                        if line and not line.isspace() and (key := hash(line)) not in seen:
                            if len(seen) >= MEMO_LINES:
                                seen.clear()
                            seen.add(key)
                            yield line

        for lines in in_blocks(fresh()):
            keys = np.repeat(np.array(list(map(line_key, lines)), np.int64), BANDS)
            buckets = band_keys(lines).ravel()
            order = np.lexsort((keys, buckets, buckets % ranges))
            keys, buckets = keys[order], buckets[order]
            heads = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
            near = np.repeat(keys[heads], np.diff(np.r_[heads, len(keys)]))
            pairs, n = np.unique(np.column_stack([keys, near])[keys != near], axis=0, return_counts=True)
            keys, buckets = keys[heads], buckets[heads]
            cuts = np.searchsorted(buckets % ranges, np.arange(ranges + 1))
            parts = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield _sent(range=[k for k, _ in parts], buckets=[buckets[s].tobytes() for _, s in parts], keys=[keys[s].tobytes() for _, s in parts])
            yield _sent(range=pairs[:, 0] % ranges, key=pairs[:, 0], near=pairs[:, 1], n=n)

    return found


def _sent(**columns) -> pa.RecordBatch:
    kinds = {"range": pa.int64(), "buckets": pa.binary(), "keys": pa.binary(), "key": pa.int64(), "near": pa.int64(), "n": pa.int64()}
    return pa.record_batch({name: pa.array(columns[name], kind) if name in columns else pa.nulls(len(columns["range"]), kind)
                            for name, kind in kinds.items()})


@thrifty
def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key``, ``near``, ``n``: the pairs of :func:`_buckets`, and each other line with the first one of its bucket.

    Takes the rows by range, and holds the buckets of one range at a time.
    """
    held: list[tuple[bytes, bytes]] = []
    now = None

    def first_ones() -> pa.RecordBatch:
        buckets, keys = (np.frombuffer(b"".join(column), np.int64) for column in (zip(*held) if held else (b"", b"")))
        order = np.lexsort((keys, buckets))
        buckets, keys = buckets[order], keys[order]
        heads = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]][:len(keys)])
        near = np.repeat(keys[heads], np.diff(np.r_[heads, len(keys)]))
        other = keys != near
        held.clear()
        return pa.record_batch([pa.array(keys[other]), pa.array(near[other]), pa.array(np.ones(other.sum(), np.int64))], ["key", "near", "n"])

    for batch in batches:
        yield batch.filter(batch["near"].is_valid()).select(["key", "near", "n"])
        for part, buckets, keys in zip(*(column.to_pylist() for column in batch.filter(batch["near"].is_null()).columns[:3])):
            if part != now:
                yield first_ones()
                now = part
            held.append((buckets, keys))
    yield first_ones()


@thrifty
def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``key``, ``line`` with the ``size`` and bit map of the line's shingles."""
    for batch in batches:
        for rows in in_blocks(zip(batch.column("key").to_pylist(), texts(batch.column("line"))), lambda row: row[1]):
            keys, lines = zip(*rows)
            sizes, maps = line_sets(lines)
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(lines, pa.string()), pa.array(sizes),
                                   pa.array([bits.tobytes() for bits in maps], pa.binary())], ["key", "line", "size", "map"])


@thrifty
def _posts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``bucket`` and ``key`` for each bucket of each line."""
    for batch in batches:
        for rows in in_blocks(zip(batch.column("key").to_pylist(), texts(batch.column("line"))), lambda row: row[1]):
            keys, lines = zip(*rows)
            yield pa.record_batch([pa.array(band_keys(lines).ravel()), pa.array(np.repeat(np.array(keys, np.int64), BANDS))], ["bucket", "key"])


def difference(sizes: np.ndarray, maps: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For the pairs of lines at ``a`` and ``b`` the bits that differ per shingle; infinite if a similarity of ``SIMILAR`` is ruled out."""
    x, y = sizes[a], sizes[b]
    share = np.bitwise_count(maps[a] ^ maps[b]).sum(axis=1, dtype=np.int64) / (x + y)
    able = (np.minimum(x, y) >= SIMILAR * np.maximum(x, y) - 1e-6) & (share * (1 + SIMILAR) <= 1 - SIMILAR + 1e-6)
    return np.where(able, share, np.inf)


def as_maps(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, MAP_BITS // 64)


def may_be_similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``key``, ``near``) whose sizes and maps allow a similarity of ``SIMILAR``."""

    @F.arrow_udf("boolean")
    def able(size_a: pa.Array, map_a: pa.Array, size_b: pa.Array, map_b: pa.Array) -> pa.Array:
        n = len(size_a)
        sizes, maps = (np.concatenate(x) for x in ((size_a, size_b), (as_maps(map_a), as_maps(map_b))))
        return pa.array(np.isfinite(difference(sizes, maps, np.arange(n), np.arange(n, 2 * n))))

    return (pairs.join(sets.toDF("key", "size_a", "map_a"), "key").join(sets.toDF("near", "size_b", "map_b"), "near")
            .where(able("size_a", "map_a", "size_b", "map_b")).select(*pairs.columns))


def cells(posts: DataFrame, near: DataFrame, sets: DataFrame) -> DataFrame:
    """Lists of up to ``2 * CELL`` or so ``lines`` such that any two in one bucket but not in one group meet in a list.

    The lines of a bucket's largest group (``main``) needn't meet each other.
    They and the others are dealt to places of about ``CELL`` lines, and each
    two places that have to meet are a list.
    """
    grouped = posts.join(near, F.col("key") == F.col("node"), "left").select("bucket", "key", F.coalesce("component", "key").alias("group"))
    places = f"cast(ceil({{}} / {CELL}) AS int)"
    mixed = (grouped.groupBy("bucket", "group").agg(F.count("*").alias("n")).groupBy("bucket")
             .agg(F.max_by("group", F.struct("n", "group")).alias("largest"), F.max("n").alias("most"), F.sum("n").alias("n"))
             .where("n > most").select("bucket", "largest", F.expr(places.format("(n - most)")).alias("others"),
                                       F.expr(places.format("most")).alias("mains")))
    dealt = (grouped.join(mixed, "bucket").withColumn("main", F.expr("group = largest"))
             .withColumn("place", F.expr("if(main, others + pmod(hash(key), mains), pmod(hash(key), others))"))
             .withColumn("other", F.explode(F.expr("filter(sequence(0, if(main, others, others + mains) - 1), x -> x <> place)"))))
    return (dealt.join(sets, "key").groupBy("bucket", F.least("place", "other"), F.greatest("place", "other"))
            .agg(F.collect_list(F.struct("key", "group", "main", "size", "map")).alias("lines")).select("lines"))


def meetings(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of any two members of each list, for lists of these ``lengths`` one after another, some lists at a time."""
    starts, squares = np.cumsum(lengths) - lengths, np.cumsum(lengths * lengths)
    first = 0
    while first < len(lengths):
        done = squares[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(squares, done + BLOCK_PAIRS, "right")))
        n = lengths[first:last]
        of = np.repeat(np.arange(last - first), n * n)
        at = np.arange(len(of)) - (squares[first:last] - n * n - done)[of]
        a, b = at // n[of], at % n[of]
        yield (starts[first:last][of] + a)[a < b], (starts[first:last][of] + b)[a < b]
        first = last


def met_in_cells(lists: DataFrame, closest: bool) -> DataFrame:
    """Pairs ``a``, ``b`` of lines that meet in different groups and may be similar.

    With ``closest`` only the closest one of the largest group and the closest other one are paired with each line.
    """
    @thrifty
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("lines")
            keys, groups, main, sizes, maps = column.flatten().flatten()
            keys, groups, sizes = (x.to_numpy() for x in (keys, groups, sizes))
            main, maps = main.to_numpy(zero_copy_only=False), as_maps(maps)
            for a, b in meetings(column.value_lengths().to_numpy().astype(np.int64)):
                apart = groups[a] != groups[b]
                a, b = a[apart], b[apart]
                share = difference(sizes, maps, a, b)
                able = np.isfinite(share)
                a, b, share = a[able], b[able], share[able]
                if closest:
                    a, b, share = np.r_[a, b], np.r_[b, a], np.r_[share, share]
                    a, b, share = (x[~main[a]] for x in (a, b, share))
                    order = np.lexsort((keys[b], share, main[b], keys[a]))
                    a, b, share = a[order], b[order], share[order]
                    new = np.ones(len(a), bool)
                    new[1:] = (keys[a[1:]] != keys[a[:-1]]) | (main[b[1:]] != main[b[:-1]])
                    a, b, share = a[new], b[new], share[new]
                yield pa.record_batch([pa.array(keys[a]), pa.array(keys[b]), pa.array(main[b]), pa.array(share)], ["a", "b", "main", "share"])

    found = lists.mapInArrow(compare, "a long, b long, main boolean, share double")
    if closest:
        found = found.groupBy("a", "main").agg(F.min_by("b", F.struct("share", "b")).alias("b"))
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def similar(pairs: DataFrame, written: DataFrame) -> DataFrame:
    """Those of ``pairs`` (keys ``a``, ``b``) whose lines have a similarity of ``SIMILAR`` or more."""

    @F.arrow_udf("double")
    def similarity(a: pa.Array, b: pa.Array) -> pa.Array:
        found = [similarities(*zip(*pairs)) for pairs in in_blocks(zip(texts(a), texts(b)), "".join)]
        return pa.array(np.concatenate([np.empty(0), *found]))

    pairs, lines = paired(pairs, written.select("key", "line"), "line-compared")
    return (pairs.join(lines.toDF("a", "line_a"), "a").join(lines.toDF("b", "line_b"), "b")
            .where(similarity("line_a", "line_b") >= SIMILAR).select("a", "b"))


def at_places(lines: DataFrame, places: DataFrame) -> DataFrame:
    """The ``lines`` whose ``place`` (a hash) is among ``places``.

    A bit map of the places, of fixed size (16 MB), rules out most others before any line is moved.
    The last join is an inner one, as Spark would carry out a semi join before the map's.
    """
    place = F.expr(f"pmod(place, {1 << 27}) + 1")
    bits = (places.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit"))
            .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    bit = f"conv(hex(substring(bits, cast(pmod(place, {1 << 15}) / 8 AS int) + 1, 1)), 16, 10)"
    return (lines.withColumn("part", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "part")
            .where(f"shiftright(cast({bit} AS int), cast(pmod(place, 8) AS int)) & 1 = 1").select(*lines.columns)
            .join(places.distinct(), "place").select(*lines.columns))


def similar_lines(lines: DataFrame, firsts: DataFrame, documents: DataFrame) -> DataFrame:
    """The key of each line that is similar to another (``node``) and its ``component`` of similar lines.

    ``firsts`` has the ``first`` place (``doc_id``, ``line_no``) of each ``key``.

    All pairs of lines in a bucket are compared unless their components already
    join them.  Each line is compared first with the one it met most often, then
    with the closest ones outside its component, so that few pairs are left.
    Sizes and bit maps rule out most pairs before any text is fetched.
    """
    ranges = default_parallelism(documents.sparkSession)
    met = stored(documents.select("text").mapInArrow(_buckets(ranges), SENT)
                 .repartition(ranges, "range").sortWithinPartitions("range").mapInArrow(_met, "key long, near long, n long")
                 .groupBy("key", "near").agg(F.sum("n").alias("n")), "line-pairs")
    # A line that stands in many places is fetched from the first one only.
    wanted = firsts.join(met.select(F.explode(F.array("key", "near")).alias("key")).distinct(), "key", "left_semi")
    places = stored(wanted.select(F.xxhash64("first.doc_id", "first.line_no", "key").alias("place")), "line-wanted")
    written = stored(at_places(lines.select(F.xxhash64("doc_id", "line_no", "key").alias("place"), "key", "line"), places)
                     .select("key", "line").dropDuplicates(["key"])
                     .mapInArrow(_described, "key long, line string, size long, map binary"), "line-texts")
    sets = written.select("key", "size", "map")
    posts = stored(written.select("key", "line").mapInArrow(_posts, "bucket long, key long"), "line-posts")
    first = (may_be_similar(met, sets).groupBy("key").agg(F.max_by("near", F.struct("n", -F.col("near"))).alias("b"))
             .select(F.col("key").alias("a"), "b"))
    near = components(similar(first, written), "line-links")
    for closest in (True, False):
        links = similar(met_in_cells(cells(posts, near, sets), closest), written)
        near = components(near.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links), "line-links")
    return near


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``drop``, the sorted line numbers (from 0) to leave out of each document that has any.

    Of each component of similar lines the one with the smallest ``doc_id``
    and line number stays.  Blank lines always stay.
    """
    documents = documents.select("doc_id", "text").where("doc_id IS NOT NULL AND text <> ''")
    lines = (documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
             .select("doc_id", "line_no", F.xxhash64("line").alias("key"), "line").where(r"line RLIKE '\\S'"))
    placed = stored(lines.select("doc_id", "line_no", "key"), "line-places")
    # An exact copy shares its key, so the places of a key are reduced before any join.
    firsts = stored(placed.groupBy("key").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n")), "line-firsts")
    grouped = similar_lines(lines, firsts, documents)
    named = stored(firsts.join(grouped, F.col("key") == F.col("node"), "left")
                   .select("key", "first", "n", F.coalesce("component", "key").alias("component")), "line-components")
    kept = named.groupBy("component").agg(F.min("first").alias("kept"), F.sum("n").alias("size")).where("size > 1")
    repeated = named.join(kept, "component").select("key", "kept")
    return (placed.join(repeated, "key").where("struct(doc_id, line_no) <> kept").groupBy("doc_id")
            .agg(F.array_sort(F.collect_set("line_no")).alias("drop")))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents, all columns kept, with repeated lines cut out of ``text``.

    No document is removed: one whose lines all stand elsewhere keeps an empty
    text.  Null and empty texts, and rows without a ``doc_id``, stay as they
    are.  Rows that share a ``doc_id`` count as one document.
    """
    drops = repeated_lines(documents).select(F.col("doc_id").alias("_of"), F.col("drop").alias("_drop"))
    # The lines between one dropped line and the next are taken as a whole.
    cut = F.expr("""transform(array(struct(split(text, '\n') AS lines, concat(array(-1), _drop) AS cuts)), x -> array_join(
        flatten(transform(x.cuts, (cut, k) -> slice(x.lines, cut + 2,
            coalesce(get(x.cuts, k + 1), size(x.lines)) - cut - 1))), '\n'))[0]""")
    return (documents.join(drops, documents["doc_id"] == F.col("_of"), "left")
            .withColumn("text", F.when(F.col("_drop").isNull(), F.col("text")).otherwise(cut)).drop("_of", "_drop"))
