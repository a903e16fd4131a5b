"""Token ids of whole text columns with a byte-level tokenizer file.

Corpora repeat their words, so each distinct word of a block is encoded
once, and words met before come from a table of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from moodlake.llm.wordarrays import Block, blocks, byte_table, hash_ranges

#: How byte-level tokenizers cut a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SLOTS = 1 << 20
_WIDTH = 6

# First bytes of characters that may be white space, in ASCII or beyond.
_MAYBE_SPACE = byte_table(lambda b: b == 0x20 or 0x09 <= b <= 0x0D or b in (0xC2, 0xE1, 0xE2, 0xE3))
_PLAIN = byte_table(lambda b: 0x20 < b < 0x80 or b < 0x09 or 0x0E <= b < 0x20)
_TWO_BYTE_LETTER = byte_table(lambda b: 0xC3 <= b <= 0xDF)


def _byte_of_char() -> dict[str, int]:
    """The characters that stand for bytes in the vocabulary of a tokenizer file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ColumnEncoder:
    """Encodes text columns with the tokenizer in ``path``, a byte-level BPE file.

    The ids are those the file's own library gives without special tokens
    added.  Use ``encoder(path)``, which keeps one per Python worker.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        if type(tokenizer.pre_tokenizer).__name__ != "ByteLevel" or tokenizer.normalizer is not None:
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        chars = _byte_of_char()
        ranks = {bytes(chars[c] for c in word): i
                 for word, i in tokenizer.get_vocab().items() if word not in special}
        self._bpe = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._bytes = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for word, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self._bytes[i] = len(word)
        self._keys = np.zeros(_SLOTS, np.uint64)
        self._widths = np.zeros(_SLOTS, np.uint8)
        self._ids = np.zeros((_SLOTS, _WIDTH), np.uint32)

    def _cuts(self, block: Block) -> np.ndarray:
        """Single spaces between other characters: a token always begins there."""
        data = block.data
        at = np.flatnonzero(data[2:-1] == 0x20) + 2 if len(data) > 3 else np.zeros(0, np.int64)
        before = _PLAIN[data[at - 1]] | _TWO_BYTE_LETTER[data[at - 2]] & (data[at - 1] >= 0x80)
        return at[before & ~_MAYBE_SPACE[data[at + 1]]]

    def _encode_new(self, data: np.ndarray, starts, ends, apart) -> tuple[np.ndarray, np.ndarray]:
        """Ids and id counts of byte ranges; those not ``apart`` are encoded as one text."""
        order = np.argsort(apart, kind="stable")
        lengths = (ends - starts)[order]
        joined = data[_spread(starts[order], lengths)].tobytes()
        bounds = np.append(0, np.cumsum(lengths))
        n = int(np.count_nonzero(~apart))
        found = [self._bpe.encode_to_numpy(joined[s:e].decode(), allowed_special="all")
                 for s, e in [(0, bounds[n]), *zip(bounds[n:-1], bounds[n + 1:])]]
        ids = np.concatenate(found)
        at = np.searchsorted(np.append(0, np.cumsum(self._bytes[ids])), bounds)
        counts = np.empty(len(order), np.int64)
        counts[order] = np.diff(at)
        first = np.empty(len(order), np.int64)
        first[order] = at[:-1]
        return ids[_spread(first, counts)], counts

    def _encode_distinct(self, data: np.ndarray, hashes, starts, ends, apart) -> tuple[np.ndarray, np.ndarray]:
        """All ids of distinct byte ranges, one range after the other, and their counts."""
        slots = (hashes % np.uint64(_SLOTS)).astype(np.int64)
        known = self._keys[slots] == hashes
        new = np.flatnonzero(~known)
        counts = self._widths[slots].astype(np.int64)
        fresh, counts[new] = self._encode_new(data, starts[new], ends[new], apart[new])
        first = np.cumsum(counts) - counts
        ids = np.empty(int(counts.sum()), np.uint32)
        for k in range(_WIDTH):
            use = np.flatnonzero(known & (counts > k))
            ids[first[use] + k] = self._ids[slots[use], k]
        ids[_spread(first[new], counts[new])] = fresh
        small = new[counts[new] <= _WIDTH]
        # Of new words with the same slot, one stays.
        small = small[np.unique(slots[small], return_index=True)[1]]
        self._keys[slots[small]], self._widths[slots[small]] = hashes[small], counts[small]
        for k in range(_WIDTH):
            use = small[counts[small] > k]
            self._ids[slots[use], k] = ids[first[use] + k]
        return ids, counts

    def encode(self, column: pa.Array, end_id: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For each block of texts: first and last row, ids, and each text's bounds in them.

        ``end_id`` follows every text, also an empty or null one.
        """
        for block in blocks(column, lower=False):
            first_bytes = block.bounds[:-1][np.diff(block.bounds) > 0]
            cut = np.zeros(len(block.data) + 1, bool)
            cut[self._cuts(block)] = True
            cut[first_bytes] = False
            starts = np.sort(np.concatenate([first_bytes, np.flatnonzero(cut)]))
            ends = np.append(starts[1:], len(block.data)) if len(starts) else starts
            hashes = hash_ranges(block.data, starts, ends)
            distinct, at, which = np.unique(hashes, return_index=True, return_inverse=True)
            # A word between two cuts has the same ids beside any other such word.
            apart = ~(cut[starts[at]] & cut[ends[at]])
            ids, counts = self._encode_distinct(block.data, distinct, starts[at], ends[at], apart)
            first = np.cumsum(counts) - counts
            # The end id is one more word, which stands after each text's words.
            ends_at = np.searchsorted(starts, block.bounds[1:])
            which = np.insert(which, ends_at, len(distinct))
            first, counts = np.append(first, len(ids)), np.append(counts, 1)
            ids = np.append(ids, np.uint32(end_id))
            bounds = np.concatenate([[0], np.cumsum(counts[which])])
            text_ends = bounds[ends_at + np.arange(1, len(ends_at) + 1)]
            yield block.first, block.last, ids[_spread(first[which], counts[which])], np.append(0, text_ends)


def _spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``first[i]`` to ``first[i] + counts[i]`` of all i in turn."""
    total = np.cumsum(counts)
    return np.repeat(first - (total - counts), counts) + np.arange(int(total[-1]) if len(total) else 0)


@lru_cache(maxsize=2)
def encoder(path: str) -> ColumnEncoder:
    return ColumnEncoder(path)
