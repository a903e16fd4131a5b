"""Benchmark passages in documents, found by SimHash windows and verified by shingles."""

from __future__ import annotations

from collections.abc import Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.scratch import Scratch
from moodlake.llm.wordarrays import blocks, find_words, hash_ranges, shingles
from moodlake.sources.tables import read_table

#: Window sizes in words and how far apart an item's windows begin.  A copy with
#: a similarity of 0.8 keeps a run of 24 words unchanged, or all but 4 words of
#: an item under 50, and so at least one whole window.
SIZES, STEP = (8, 16), 4
#: Items from this length on are looked for by the larger windows.
LONG_ITEM = 28
#: Fingerprints have 64 bits in 4 parts, so two that differ in at most 3 bits agree in a part.
PARTS, RADIUS = 4, 3
SHINGLE = 5
#: Items looked up in one pass over the documents.
ITEMS_PER_PASS = 20_000
_TEXT_BYTES = 256 << 10


def fingerprints(hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each size, the SimHash of the window that begins at each word.

    A bit is set if more than half of the window's word hashes have it set.
    Sums over a window come from those over its halves.
    """
    sums, width = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1), 1
    while width < SIZES[-1] and len(sums) > width:
        sums = sums[width:] + sums[:-width]
        width *= 2
        if width in SIZES:
            yield width, np.packbits(sums > width // 2, axis=1).view(np.uint64).ravel()


class Index(NamedTuple):
    """Fingerprints of one window size: rows of item, offset from the item's start."""
    prints: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    order: np.ndarray   # by part: fingerprints sorted by the part's value
    starts: np.ndarray  # by part: where each value begins in that order


class Items(NamedTuple):
    keys: list
    shingles: list[np.ndarray]
    lengths: np.ndarray
    weights: dict[int, float]
    common: float
    windows: dict[int, Index]
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # by number of words: sorted hashes of whole items, items


def _part(prints: np.ndarray, part: int) -> np.ndarray:
    return (prints >> np.uint64(16 * part)).astype(np.uint16)


def _word_hashes(texts: pa.Array) -> list[np.ndarray]:
    hashes = []
    for block in blocks(texts):
        words = find_words(block)
        found = hash_ranges(block.data, words.starts, words.ends)
        hashes += np.split(found, words.bounds[1:-1])
    return hashes


def _distinct_shingles(hashes: np.ndarray) -> np.ndarray:
    return np.unique(shingles(hashes, np.array([0, len(hashes)]), SHINGLE)[0])


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_distinct_shingles(h) if len(h) else h for h in _word_hashes(batch.column("text"))]
        number = np.repeat(batch.column("pass").to_numpy(), [len(f) for f in found])
        yield pa.RecordBatch.from_arrays(
            [pa.array(number), pa.array(np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64))],
            names=["pass", "shingle"])


def build_items(keys: list, texts: list[str], n_items: int, shared: dict[int, int]) -> Items:
    """The search structure of benchmark items; those under 8 words are looked for as a whole.

    ``shared`` tells in how many of all ``n_items`` items a shingle occurs, if
    in more than one.
    """
    hashes = _word_hashes(pa.array(texts, pa.string()))
    kept = [i for i, h in enumerate(hashes) if len(h)]
    hashes = [hashes[i] for i in kept]
    own = [_distinct_shingles(h) for h in hashes]
    # Wording that many items share says little about any of them.
    weights = {x: 1 + log(n_items / n) for x, n in shared.items()}
    rows: dict[int, list] = {}
    whole: dict[int, list] = {}
    for i, h in enumerate(hashes):
        if len(h) < SIZES[0]:
            whole.setdefault(len(h), []).append((shingles(h, np.array([0, len(h)]), len(h))[0][0], i))
            continue
        size = SIZES[len(h) >= LONG_ITEM]
        prints = dict(fingerprints(h))[size]
        last = len(prints) - 1
        rows.setdefault(size, []).extend((prints[k], i, k) for k in sorted({*range(0, last, STEP), last}))
    windows = {}
    for size, found in rows.items():
        prints = np.array([r[0] for r in found], np.uint64)
        parts = [_part(prints, k) for k in range(PARTS)]
        windows[size] = Index(prints, np.array([r[1] for r in found]), np.array([r[2] for r in found]),
                              np.array([np.argsort(p, kind="stable") for p in parts]),
                              np.array([np.append(0, np.cumsum(np.bincount(p, minlength=1 << 16))) for p in parts]))
    return Items([keys[i] for i in kept], own, np.array([len(h) for h in hashes], np.int64), weights,
                 1 + log(max(n_items, 1)), windows,
                 {n: (np.array([h for h, _ in sorted(found)], np.uint64), np.array([i for _, i in sorted(found)]))
                  for n, found in whole.items()})


def _within_radius(prints: np.ndarray, index: Index) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a window and an indexed fingerprint that differ in at most RADIUS bits."""
    at, rows = [], []
    for part in range(PARTS):
        values = _part(prints, part)
        first = index.starts[part][values]
        counts = index.starts[part][values.astype(np.int64) + 1] - first
        hit = np.flatnonzero(counts)
        n = counts[hit]
        where = np.repeat(hit, n)
        found = index.order[part][np.repeat(first[hit] - (np.cumsum(n) - n), n) + np.arange(len(where))]
        near = np.bitwise_count(prints[where] ^ index.prints[found]) <= RADIUS
        at.append(where[near])
        rows.append(found[near])
    pairs = np.unique(np.stack([np.concatenate(at), np.concatenate(rows)]), axis=1)
    return pairs[0], pairs[1]


def weighted_similarity(a: np.ndarray, b: np.ndarray, items: Items) -> float:
    """Weight of the shingles that a passage ``a`` and an item ``b`` share, over the weight of all.

    Shingles that the item lacks have the full weight.
    """
    weigh = lambda x: sum(items.weights.get(s, items.common) for s in x.tolist())
    both = np.intersect1d(a, b)
    return weigh(both) / (weigh(b) + items.common * (len(a) - len(both)))


def _verified(hashes: np.ndarray, low: int, high: int, start: int, item: int, items: Items, similarity: float
              ) -> tuple[float, int, int]:
    """Similarity, first word and end of the likest passage of a text around an item's supposed ``start``."""
    def like(start: int, end: int) -> tuple[float, int, int]:
        own, _ = shingles(hashes[start:end], np.array([0, end - start]), SHINGLE)
        return weighted_similarity(np.unique(own), items.shingles[item], items), start, end

    best = like(max(start, low), min(start + int(items.lengths[item]), high))
    # Words may have been lost or added on either side of the window that matched.
    while similarity / 2 <= best[0] < 1:
        _, first, end = best
        near = [like(a, b) for a, b in ((first - 1, end), (first + 1, end), (first, end - 1), (first, end + 1))
                if low <= a < b <= high]
        better = max(near, key=lambda n: n[0], default=best)
        if better[0] <= best[0]:
            break
        best = better
    return best[0], best[1] - low, best[2] - low


_MATCH = pa.struct([("item", pa.string()), ("first", pa.int64()), ("end", pa.int64()), ("similarity", pa.float64())])


def _searcher(items: Items, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[] for _ in range(len(batch))]
            for block in blocks(batch.column("text"), _TEXT_BYTES):
                words = find_words(block)
                hashes = hash_ranges(block.data, words.starts, words.ends)
                found: dict[tuple[int, int], set] = {}
                seen: set[tuple[int, int]] = set()
                for size, prints in fingerprints(hashes):
                    if size not in items.windows:
                        continue
                    index = items.windows[size]
                    at, rows = _within_radius(prints, index)
                    texts = np.searchsorted(words.bounds, at, "right") - 1
                    inside = at + size <= words.bounds[texts + 1]
                    for place, row, text in zip(at[inside].tolist(), rows[inside].tolist(), texts[inside].tolist()):
                        item, start = int(index.items[row]), place - int(index.offsets[row])
                        if (item, start) in seen:
                            continue
                        seen.add((item, start))
                        low, high = int(words.bounds[text]), int(words.bounds[text + 1])
                        like, first, end = _verified(hashes, low, high, start, item, items, similarity)
                        if like >= similarity:
                            found.setdefault((text, item), set()).add((first, end, like))
                for size, (wanted, numbers) in items.short.items():
                    own, bounds = shingles(hashes, words.bounds, size)
                    first, last = (np.searchsorted(wanted, own, side) for side in ("left", "right"))
                    for at in np.flatnonzero(last > first).tolist():
                        text = int(np.searchsorted(bounds, at, "right")) - 1
                        start = at - int(bounds[text])
                        for item in numbers[first[at]:last[at]].tolist():
                            found.setdefault((text, item), set()).add((start, start + size, 1.0))
                for (text, item), places in found.items():
                    # Windows a word or two off find the same passage.
                    kept: list[tuple[int, int]] = []
                    for first, end, like in sorted(places, key=lambda p: (-p[2], p[0])):
                        if all(end <= f or first >= e for f, e in kept):
                            kept.append((first, end))
                            out[block.first + text].append(dict(item=items.keys[item], first=first, end=end,
                                                                similarity=like))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(out, pa.list_(_MATCH))],
                                             names=["row", "found"])
    return run


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                            item_text: str = "text", similarity: float = 0.8, keep: list[str] | None = None
                            ) -> DataFrame:
    """Adds ``benchmark_passages`` to ``docs`` or to its columns ``keep``.

    It lists the places where a document holds a benchmark item with a
    weighted shingle similarity of ``similarity`` or more: ``item``, ``first``
    word, ``end`` and ``similarity``.  Words are runs of anything but ASCII
    white space, in lower case.  Null texts hold nothing, and items without
    words match nothing.  Items under 8 words match only word for word.

    The items are sent to all tasks, at most ``ITEMS_PER_PASS`` at a time; a
    larger benchmark takes more passes over the documents.  Shingles are
    weighted over all items, so the passes don't change a similarity.
    """
    kept = [c for c in (keep or docs.columns) if c.lower() != "benchmark_passages"]
    items = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item).cast("string").alias("key"),
                                                               F.col(item_text).alias("text"))
    n_items = items.count()
    passes = max(1, -(-n_items // ITEMS_PER_PASS))
    items = items.withColumn("pass", F.pmod(F.xxhash64("key", "text"), F.lit(passes)))
    shared = Scratch(docs.sparkSession, "benchmark").keep(
        items.select("pass", "text").mapInArrow(_item_shingles, "pass long, shingle long").groupBy("shingle")
        .agg(F.count("*").alias("n"), F.collect_set("pass").alias("passes")).where("n > 1"), "shared")
    name = benchmark.schema[item].dataType.simpleString()
    done = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.col(text).alias("text"),
                       F.expr(f"cast(array() as array<struct<item: {name}, first: long, end: long, similarity: double>>)")
                       .alias("passages"))
    for number in range(passes):
        own = items.where(F.col("pass") == number).collect()
        counts = shared.where(F.array_contains("passes", F.lit(number).cast("long"))).select("shingle", "n").collect()
        built = build_items([r["key"] for r in own], [r["text"] for r in own], n_items,
                            {r["shingle"] % (1 << 64): r["n"] for r in counts})
        rows = done.select(F.struct("row", "passages", *(["text"] if number + 1 < passes else [])).alias("row"), "text")
        found = rows.mapInArrow(_searcher(built, similarity), f"row {rows.schema['row'].dataType.simpleString()},"
                                " found array<struct<item: string, first: long, end: long, similarity: double>>")
        named = F.concat("row.passages", F.transform("found", lambda m: m.withField("item", m["item"].cast(name))))
        done = found.select(F.col("row.row").alias("row"), *([F.col("row.text").alias("text")] if number + 1 < passes else []),
                            named.alias("passages"))
    return done.select(*(F.col("row")[c].alias(c) for c in kept), F.col("passages").alias("benchmark_passages"))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every place where a document repeats a benchmark item."""
    found = find_benchmark_passages(read_table(spark, base, "documents", "doc_id", "text"),
                                    read_table(spark, base, "benchmark", "item_id", "text"), keep=["doc_id"])
    passage = found.select("doc_id", F.explode("benchmark_passages").alias("p"))
    return passage.select("doc_id", F.col("p.item").alias("item_id"), F.col("p.first").alias("first_word"),
                          (F.col("p.end") - F.col("p.first")).alias("n_words"), F.col("p.similarity").alias("similarity"))
