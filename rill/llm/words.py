"""Hashes of the words and word sequences of many texts at once.

A text is worked through as bytes.  Each word gets a 64-bit hash from running
sums over its block, so there is no loop over words.  Long texts are cut into
blocks that repeat the last words of the block before, so that no sequence of
words is lost or seen twice and memory is bounded by the block.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

BLOCK_BYTES = 1 << 20
WORD, SPACE, BREAK = 0, 1, 2
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def byte_kinds(spaces: bytes, breaks: bytes = b"") -> np.ndarray:
    """What each byte is: part of a word, a space between words, or a break that no sequence of words crosses."""
    kinds = np.full(256, WORD, np.uint8)
    kinds[list(spaces)] = SPACE
    kinds[list(breaks)] = BREAK
    return kinds


def _codes() -> np.ndarray:
    """A random number for each byte, the same for A-Z as for a-z."""
    codes = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
    codes[65:91] = codes[97:123]
    return codes


CODES = _codes()


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    found = []
    for base in (BASE, INVERSE):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        found.append(np.multiply.accumulate(powers))
    return found[0], found[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of the values over all 64."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


class Block(NamedTuple):
    """Words of some texts.  Words ``i`` to ``j`` stand in a row if their ``part`` is the same."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    part: np.ndarray
    text: np.ndarray  # number of the text
    hash: np.ndarray
    old: int  # so many first words were in the block before


def read_block(values: list[bytes], first: int, kinds: np.ndarray, old: int = 0) -> Block:
    """The words of whole texts (or one part of a text), which are numbered from ``first``."""
    data = b"\n".join(values) + b"\n"
    codes = np.frombuffer(data, np.uint8)
    ends = np.cumsum([len(v) + 1 for v in values])
    kind = kinds[codes]
    kind[ends - 1] = BREAK
    edges = np.flatnonzero(np.diff(kind == WORD, prepend=False))
    start, end = edges[::2], edges[1::2]
    size = 1 << max(20, len(data).bit_length())
    powers, inverse = _powers(size)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(CODES[codes] * powers[:len(codes)], dtype=np.uint64)])
    hashes = mixed((sums[end] - sums[start]) * inverse[start])
    return Block(data, start, end, np.searchsorted(np.flatnonzero(kind == BREAK), start),
                 np.searchsorted(ends, start, "right") + first, hashes, old)


def blocks(texts: Iterable[bytes], kinds: np.ndarray, longest: int, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The words of all texts in blocks of about ``size`` bytes; sequences have up to ``longest`` words."""
    held, total, first, number = [], 0, 0, 0
    for number, text in enumerate(texts):
        if total and total + len(text) > size:
            yield read_block(held, first, kinds)
            held, total, first = [], 0, number
        if len(text) <= size:
            held.append(text)
            total += len(text) + 1
        else:
            yield from _long_text(text, number, kinds, longest, size)
            first = number + 1
    if held:
        yield read_block(held, first, kinds)


def _long_text(text: bytes, number: int, kinds: np.ndarray, longest: int, size: int) -> Iterator[Block]:
    codes, at, old, reach = np.frombuffer(text, np.uint8), 0, 0, size
    while at < len(text):
        end = at + reach
        while end < len(text):  # go on to the end of the word
            gaps = np.flatnonzero(kinds[codes[end:end + size]])
            if len(gaps):
                end += gaps[0]
                break
            end += size
        block = read_block([text[at:end]], number, kinds, old)
        if end < len(text) and len(block.start) < longest:
            reach *= 2  # words as long as blocks
            continue
        yield block
        if end >= len(text):
            break
        old, reach = longest - 1, size
        at += int(block.start[-old]) if old else end - at


def sequences(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every new run of ``size`` words."""
    count = len(block.hash) - size + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    value = block.hash[:count] + np.uint64(size)
    for k in range(1, size):
        value = value * np.uint64(BASE) + block.hash[k:k + count]
    new = block.part[:count] == block.part[size - 1:]
    new[:max(0, block.old - size + 1)] = False
    first = np.flatnonzero(new)
    return first, mixed(value[first])
