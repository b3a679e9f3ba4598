"""Byte-level BPE: texts to token ids by a local rank file, and ids back to the exact bytes.

A null text encodes like the empty one, to no tokens; ids of no tokens decode
to no bytes.  Special tokens are ordinary text.  Any UTF-8 text survives the
round trip, since every single byte has a rank.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rill.llm.tables import pieces, texts

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# How a text splits before merging; it belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No match of the pattern runs from a visible character into white space, so a
# text may be cut there and its pieces encoded one after another.
BOUNDARY = re.compile(r"(?<=\S)(?=\s)")
PIECE = 1 << 18


def read_ranks(path: str) -> bytes:
    """The rank file's content.  The driver reads it; tasks get it by broadcast (under 1 MB)."""
    with open(path, "rb") as f:
        return f.read()


def default_rank_file() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@functools.lru_cache(maxsize=2)
def encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The tokenizer of a rank file; each worker builds it once."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges, special_tokens={})


def encode_text(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of one text, however long."""
    if len(text) <= PIECE:
        return encoder.encode_ordinary(text)
    return [i for piece in pieces(text, BOUNDARY, PIECE) for i in encoder.encode_ordinary(piece)]


def encode(spark: SparkSession, text: Column | str, rank_file: str | None = None) -> Column:
    """Token ids of ``text`` as ``array<int>``."""
    shared = spark.sparkContext.broadcast(read_ranks(rank_file or default_rank_file()))

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoding(shared.value)
        for batch in batches:
            found, offsets = array("i"), [0]
            for text in texts(batch):
                found.extend(encode_text(encoder, text))
                offsets.append(len(found))
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(found, np.int32)))

    return ids(text)


def decode(spark: SparkSession, ids: Column | str, rank_file: str | None = None) -> Column:
    """The bytes that an ``array<int>`` of token ids stands for, as ``binary``."""
    shared = spark.sparkContext.broadcast(read_ranks(rank_file or default_rank_file()))

    @F.arrow_udf("binary")
    def data(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoding(shared.value)
        for batch in batches:
            found, offsets = batch.values.to_numpy(), batch.offsets.to_pylist()
            yield pa.array([encoder.decode_bytes(found[start:end].tolist())
                            for start, end in zip(offsets, offsets[1:])], pa.binary())

    return data(ids)
