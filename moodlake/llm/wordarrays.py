"""Words and word shingles of Arrow text columns as NumPy arrays.

The operators of this package look at every word of every text, so a
Python object per word would dominate their cost.  These helpers work on
the UTF-8 buffer of a whole block of texts at once: a byte table says which
bytes belong to words, and hashes of words and shingles come from prefix
sums.  A null text counts as an empty one.

Hashes have 64 bits and depend only on the bytes hashed, so they are equal
across tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD1342543DE82EF95)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def byte_table(inside) -> np.ndarray:
    """A table of 256 flags from a predicate on byte values."""
    return np.array([bool(inside(b)) for b in range(256)])


#: Everything but ASCII white space.
NOT_SPACE = byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Digits, lower-case ASCII letters and all bytes of non-ASCII characters.
WORD_BYTES = byte_table(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one, so that every bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of an odd number and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        ups, downs = np.full(size, _ODD), np.full(size, _ODD_INVERSE)
        ups[0] = downs[0] = 1
        _powers = np.cumprod(ups), np.cumprod(downs)
    return _powers


class Block(NamedTuple):
    """Texts ``first`` to ``last`` (exclusive) of a column, lower-cased in A-Z.

    ``data`` holds their bytes; ``bounds`` has one entry more than there are
    texts and says where each begins.
    """
    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Byte ranges of the words of a block; ``bounds`` gives each text's words."""
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES,
           lower: bool = True) -> Iterator[Block]:
    """Cuts a text column into blocks of at most ``limit`` bytes, or one text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = column.cast(pa.large_string()).fill_null("")
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        part = data[offsets[first]:offsets[last]]
        yield Block(first, last, LOWER[part] if lower else part,
                    offsets[first:last + 1] - offsets[first])
        first = last


def find_words(block: Block, inside: np.ndarray = NOT_SPACE, cuts: np.ndarray | None = None) -> Words:
    """Maximal runs of bytes that ``inside`` marks; no run crosses into the next text.

    ``cuts`` names further byte positions at which a run must end.
    """
    flags = inside[block.data]
    n = len(flags)
    if not n:
        empty = np.zeros(0, np.int64)
        return Words(empty, empty, np.zeros(len(block.bounds), np.int64))
    edges = block.bounds if cuts is None else np.concatenate([block.bounds, cuts])
    before = np.empty(n + 1, bool)
    before[0], before[1:] = False, flags
    before[edges] = False
    starts = np.flatnonzero(flags & ~before[:n])
    after = np.empty(n + 1, bool)
    after[n], after[:n] = False, flags
    after[edges] = False
    ends = np.flatnonzero(flags & ~after[1:]) + 1
    return Words(starts, ends, np.searchsorted(starts, block.bounds))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte range, from prefix sums of a polynomial modulo 2**64."""
    ups, downs = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply(_BYTE_VALUES[data], ups[:len(data)], out=sums[1:])
    np.cumsum(sums, out=sums)
    return mix((sums[ends] - sums[starts]) * downs[starts])


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, and each text's bounds.

    A text with fewer words, but at least one, has its whole word sequence as
    its only shingle.
    """
    counts = np.diff(bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(made)])
    texts = np.repeat(np.arange(len(counts)), made)
    first = bounds[:-1][texts] + np.arange(len(texts)) - out_bounds[:-1][texts]
    length = np.minimum(counts[texts], size)
    total = length.astype(np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    short = length < size
    for k in range(size):
        word = padded[first + k]
        total = total * _STEP + (np.where(short & (length <= k), 0, word).astype(np.uint64)
                                 if short.any() else word)
    return mix(total), out_bounds


def word_shingles(block: Block, size: int, inside: np.ndarray = NOT_SPACE
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of the texts of a block with their bounds."""
    words = find_words(block, inside)
    return shingles(hash_ranges(block.data, words.starts, words.ends), words.bounds, size)
