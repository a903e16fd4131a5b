"""Passages that repeat across documents, wherever they stand in them."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlake.llm.components import connected_components
from moodlake.llm.scratch import Scratch
from moodlake.llm.wordarrays import blocks, mix, word_shingles
from moodlake.operators.joins import bounded_broadcast
from moodlake.sources.tables import read_table

#: Words of a paragraph and of its shingles.
PARAGRAPH, SHINGLE = 50, 5
RUN = PARAGRAPH - SHINGLE + 1
#: Two equal paragraphs always meet, and with a similarity of 0.8 they do in
#: 994 of 1,000 cases; a longer passage has more paragraphs that can meet.
BANDS, BAND_ROWS = 5, 2

#: Buckets that hold different passages are split by keys of more values.  Two
#: paragraphs with a similarity of 0.8 share such a key in 991 of 1,000 cases.
FINE_BANDS, FINE_ROWS = 12, 5

#: Repeated keys (8 bytes each) that are sent to the texts; beyond that the keys are shuffled.
MAX_BROADCAST_KEYS = 8_000_000
#: Members from which on a bucket is common; there is at most one such bucket for as many keys.
COMMON = 5_000
#: Shingles whose fine keys are computed at a time.
CHUNK = 1 << 20
#: How many words off a repeated paragraph may be, nearest first.
SHIFTS = (0, 1, -1, 2, -2)

_PLACE = np.uint64((1 << 24) - 1)


def _sliding_minima(values: np.ndarray, run: int) -> np.ndarray:
    """Where the smallest value of each run of ``run`` values is."""
    packed = (values & ~_PLACE) | np.arange(len(values), dtype=np.uint64)
    width = 1
    while 2 * width <= run:
        packed = np.minimum(packed[:-width], packed[width:])
        width *= 2
    rest = run - width
    return ((np.minimum(packed[:-rest], packed[rest:]) if rest else packed) & _PLACE).astype(np.int64)


def paragraph_keys(hashes: np.ndarray, bounds: np.ndarray, bands: int = BANDS, rows: int = BAND_ROWS
                   ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each band: first paragraph, key and anchor of every run of paragraphs with one key.

    A paragraph begins at each word.  Its key joins ``rows`` MinHash values of
    its shingles; the anchor is where the first of these stands.
    ``bounds`` says where texts begin; a run never goes on into the next text.
    """
    for band in range(bands):
        key, anchor = np.full(1, band, np.uint64), None
        for row in range(rows):
            seed = np.uint64(0xA0761D6478BD642F * (band * rows + row + 1) % (1 << 64))
            at = _sliding_minima(mix(hashes ^ seed), RUN)
            anchor = at if anchor is None else anchor
            key = mix(hashes[at] + key * np.uint64(0x9E3779B97F4A7C15))
        changes = np.append(True, (key[1:] != key[:-1]) | (anchor[1:] != anchor[:-1]))
        changes[bounds[bounds < len(changes)]] = True
        changed = np.flatnonzero(changes)
        yield changed, key[changed], anchor[changed]


def _own_keys(hashes: np.ndarray, bounds: np.ndarray, bands: int = BANDS, rows: int = BAND_ROWS
              ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each band: key, text and place in it of all runs of paragraphs that lie in one text."""
    if len(hashes) < RUN:
        return
    for first, key, anchor in paragraph_keys(hashes, bounds, bands, rows):
        # Keys of paragraphs that reach into the next text are taken at the text's last own one.
        text = np.searchsorted(bounds, anchor, "right") - 1
        begins = np.searchsorted(bounds, first, "right") - 1
        own = (text == begins) & (first + RUN <= bounds[begins + 1])
        yield key[own], text[own], (anchor - bounds[text])[own]


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            for key, text, at in _own_keys(*word_shingles(block, SHINGLE)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), batch.column("doc").take(pa.array(block.first + text)),
                     pa.array(at.astype(np.int32))], names=["key", "doc", "at"])


def _fine_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of more values for the paragraphs that contain one of the given places of a text."""
    for batch in batches:
        parts, rows, starts, size = [], [], [], 0

        def keyed() -> Iterator[pa.RecordBatch]:
            bounds = np.append(0, np.cumsum([len(p) for p in parts]))
            row, start = np.array(rows), np.array(starts)
            for key, part, at in _own_keys(np.concatenate(parts), bounds, FINE_BANDS, FINE_ROWS):
                own = pa.array(row[part])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), batch.column("doc").take(own), pa.array((at + start[part]).astype(np.int32)),
                     batch.column("settled").take(own)], names=["key", "doc", "at", "settled"])

        for i, (places, shingles) in enumerate(zip(batch.column("places"), batch.column("shingles"))):
            at, x = places.values.to_numpy(), np.frombuffer(shingles.as_buffer(), np.uint32).astype(np.uint64)
            edges = np.zeros(len(x) + 2, np.int64)
            np.add.at(edges, np.maximum(at - RUN + 1, 0), 1)
            np.add.at(edges, np.minimum(at, len(x) - RUN) + 1, -1)
            inside = np.flatnonzero(np.diff(np.append(0, np.cumsum(edges)) > 0)).reshape(-1, 2)
            for low, high in inside.tolist():
                parts.append(x[low:high + RUN - 1])
                rows.append(i)
                starts.append(low)
                size += high - low + RUN
            if size > CHUNK:
                yield from keyed()
                parts, rows, starts, size = [], [], [], 0
        if parts:
            yield from keyed()


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Half of each shingle's hash, which is enough to compare two texts."""
    for batch in batches:
        for block in blocks(batch.column("text")):
            hashes, bounds = word_shingles(block, SHINGLE)
            halves = (hashes >> np.uint64(32)).astype(np.uint32)
            rows = [halves[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc").slice(block.first, len(rows)),
                                              pa.array(rows, pa.binary())], names=["doc", "shingles"])


def _distinct(rows: np.ndarray) -> np.ndarray:
    """How many distinct values each row has."""
    ordered = np.sort(rows, axis=1)
    return 1 + np.count_nonzero(ordered[:, 1:] != ordered[:, :-1], axis=1)


class _Sides(NamedTuple):
    """Shingles of pairs of stretches, each pair in a part of its own of two long arrays."""
    x: np.ndarray
    y: np.ndarray
    starts: np.ndarray
    n_x: np.ndarray
    n_y: np.ndarray


def _laid_out(x: list[np.ndarray], y: list[np.ndarray]) -> _Sides:
    """Gaps between the parts hold numbers that differ on both sides, so nothing is equal across parts."""
    n_x, n_y = (np.array([len(v) for v in side]) for side in (x, y))
    starts = max(SHIFTS) + np.append(0, np.cumsum(np.maximum(n_x, n_y) + RUN + max(SHIFTS)))
    sides = [np.full(starts[-1] + RUN, gap, x[0].dtype) for gap in (0, 1)]
    for side, parts in zip(sides, (x, y)):
        for start, part in zip(starts.tolist(), parts):
            side[start:start + len(part)] = part
    return _Sides(*sides, starts[:-1], n_x, n_y)


def _similar(sides: _Sides, pair: np.ndarray, at: np.ndarray, percent: int) -> np.ndarray:
    """Whether the paragraph of ``x`` at each place has the similarity with one of ``y`` near it."""
    inside, last = np.arange(RUN), (sides.starts + sides.n_y - RUN)[pair]
    own = sides.x[at[:, None] + inside]
    n_own, similar = _distinct(own), np.zeros(len(at), bool)
    for shift in SHIFTS:
        left = np.flatnonzero(~similar)
        other = sides.y[np.clip(at + shift, sides.starts[pair], last)[left, None] + inside]
        either = _distinct(np.concatenate([own[left], other], axis=1))
        similar[left] = 100 * (n_own[left] + _distinct(other) - either) >= percent * either
    return similar


def shared_runs(x: list[np.ndarray], y: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All parts of each stretch in ``x`` that its partner in ``y`` repeats at about the same place.

    Returns for each part the pair's number, and its first shingle and end in
    ``x`` and in ``y``.  A part is a run of paragraphs that share most of
    their shingles with ``y``, at most two words off, and of which one has a
    similarity of ``percent`` or more.  It begins and ends with a shared
    shingle.
    """
    sides, reach = _laid_out(x, y), max(SHIFTS)
    size, none = len(sides.x), reach + 1
    off = np.full(size, none, np.int8)  # how far off the shingle is in y
    for shift in reversed(SHIFTS):
        equal = sides.x[reach:size - reach] == sides.y[reach + shift:size - reach + shift]
        off[reach:size - reach][equal] = shift
    equal = np.flatnonzero(off != none)
    same = np.append(0, np.cumsum(off != none, dtype=np.int32))
    shared = same[RUN:] - same[:-RUN]
    whole = np.zeros(size + 1, np.int32)
    long = (sides.n_x >= RUN) & (sides.n_y >= RUN)
    np.add.at(whole, sides.starts[long], 1)
    np.add.at(whole, (sides.starts + sides.n_x - RUN + 1)[long], -1)
    enough = (np.cumsum(whole)[:len(shared)] > 0) & (shared >= 2 * RUN * percent / (100 + percent) - SHINGLE)
    low, high = np.flatnonzero(np.diff(np.concatenate([[False], enough, [False]]))).reshape(-1, 2).T
    if not len(low):
        return np.zeros(0, np.int64), np.zeros((0, 4), np.int64)
    pair = np.searchsorted(sides.starts, low, "right") - 1
    # The likest paragraph of each run decides most cases.
    ranked = np.append(shared.astype(np.int64) * size - np.arange(len(shared)), 0)
    best = np.maximum.reduceat(ranked, np.column_stack([low, high]).ravel())[::2]
    similar = _similar(sides, pair, -best % size, percent)
    for run in np.flatnonzero(~similar).tolist():
        for start in range(low[run], high[run], 256):
            at = np.arange(start, min(start + 256, high[run]))
            if _similar(sides, np.full(len(at), pair[run]), at, percent).any():
                similar[run] = True
                break
    low, high, pair = low[similar], high[similar], pair[similar]
    first = equal[np.searchsorted(equal, low)]
    last = equal[np.searchsorted(equal, high + RUN - 1) - 1]
    ends = np.column_stack([first, last + 1, first + off[first], last + 1 + off[last]])
    return pair, ends - sides.starts[pair, None]


_FOUND = ("first", "end", "from_first", "from_end")


def _verify(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = ([np.frombuffer(v.as_buffer(), np.uint32) for v in batch.column(c)] for c in ("x", "y"))
            parts = np.cumsum([len(v) for v in x]) // CHUNK
            for part in np.unique(parts):
                low, high = np.searchsorted(parts, [part, part + 1])
                row, spans = shared_runs(x[low:high], y[low:high], percent)
                row = row + low
                starts = [batch.column(c).to_numpy()[row] for c in ("start", "from_start")]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(row)) for c in ("doc", "from_doc")),
                     *(pa.array((spans[:, k] + starts[k // 2]).astype(np.int32)) for k in range(4)),
                     pa.array((starts[0] - starts[1]).astype(np.int32))], names=["doc", "from_doc", *_FOUND, "shift"])
    return run


def _split(members: DataFrame, found: DataFrame, shingled: DataFrame, scratch: Scratch) -> DataFrame | None:
    """Pairs of places in buckets whose first document lacks the passage of some members.

    Wording that very many documents share fills such buckets with different
    passages around it.  Keys of more values tell these apart.  Each member
    whose passage is still alone meets the first other one in its new bucket,
    and the first of those that have company.
    """
    spans = found.select("doc", "from_doc", "shift", "first", "end")
    placed = scratch.keep(
        members.withColumn("shift", F.col("at") - F.col("from_at")).alias("m")
        .join(spans.alias("s"), F.expr("m.doc = s.doc and m.from_doc = s.from_doc and m.shift = s.shift"
                                       " and m.at >= s.first and m.at < s.end"), "left")
        .select("key", "m.doc", "at", F.col("s.doc").isNotNull().alias("settled")), "placed")
    mixed = scratch.keep(placed.groupBy("key").agg(F.bool_and("settled").alias("all"), F.min("doc").alias("low"),
                                                   F.max("doc").alias("high"))
                         .where("not all and low != high").select("key"), "mixed")
    if mixed.isEmpty():
        return None
    places = (placed.join(bounded_broadcast(mixed), "key").groupBy("doc", "settled")
              .agg(F.collect_set("at").alias("places")))
    kind = members.schema
    keys = places.join(shingled, "doc").select("doc", "settled", "places", "shingles").mapInArrow(
        _fine_keys, T.StructType([kind["key"], kind["doc"], kind["at"], T.StructField("settled", T.BooleanType())]))
    keys = scratch.keep(keys, "fine")
    place = F.struct("doc", "at")
    firsts = (keys.groupBy("key").agg(F.min(F.when(F.col("settled"), place)).alias("settled_first"),
                                      F.min(F.when(~F.col("settled"), place)).alias("first"),
                                      F.min("doc").alias("low"), F.max("doc").alias("high"))
              .where("first is not null and low != high").select("key", F.array("settled_first", "first").alias("firsts")))
    return (keys.where(~F.col("settled")).join(firsts, "key").select("doc", "at", F.explode("firsts").alias("f"))
            .where("f is not null and f.doc != doc")
            .select("doc", "at", F.col("f.doc").alias("from_doc"), F.col("f.at").alias("from_at")))


def _alignments(pairs: DataFrame) -> DataFrame:
    """The stretches of two documents around places ``at`` and ``from_at`` that are equally far apart."""
    return (pairs.groupBy("doc", "from_doc", (F.col("at") - F.col("from_at")).alias("shift"))
            .agg(F.greatest(F.min("at") - RUN, F.lit(0), F.col("shift")).alias("start"), (F.max("at") + RUN).alias("end"))
            .select("doc", "from_doc", "start", (F.col("start") - F.col("shift")).alias("from_start"),
                    (F.col("end") - F.col("start")).alias("length")))


def _new_alignments(more: DataFrame, done: DataFrame) -> DataFrame:
    """Stretches of ``more`` that don't lie in one of ``done``."""
    within = F.expr("m.doc = d.doc and m.from_doc = d.from_doc and m.start - m.from_start = d.start - d.from_start"
                    " and m.start >= d.start and m.start + m.length <= d.start + d.length")
    return more.alias("m").join(done.alias("d"), within, "left_anti")


def _compared(aligned: DataFrame, shingled: DataFrame, percent: int) -> DataFrame:
    """All passages that the two documents of each alignment share there."""
    cut = lambda start: F.substring("shingles", 4 * F.col(start) + 1, 4 * F.col("length"))
    sides = (aligned.join(shingled, "doc").select(*aligned.columns, cut("start").alias("x"))
             .join(shingled.withColumnRenamed("doc", "from_doc"), "from_doc")
             .select("doc", "from_doc", "start", "from_start", "x", cut("from_start").alias("y")))
    return sides.mapInArrow(_verify(percent), T.StructType([
        sides.schema["doc"], sides.schema["from_doc"], *(T.StructField(c, T.IntegerType()) for c in (*_FOUND, "shift"))]))


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """Finds passages of 50 words or more that documents share, and which copy to keep.

    Returns a row per repeated passage: ``key``, ``first_word``, ``n_words``,
    ``kept_in`` (the document that keeps the passage's text) and ``removed``
    (false for the kept copy).  Documents without such passages, null and
    short texts have no rows.  Rows with a null key are left out; rows that
    repeat a key are compared with other documents, not with each other.

    Every run of 50 words is a paragraph, so a passage is found wherever its
    copy begins and ends.  Neighbouring paragraphs mostly have the same
    MinHash keys, which keeps these few.  In each bucket the other paragraphs
    are aligned with the first document's, and every part of an alignment
    counts in which the exact Jaccard similarity of two paragraphs is high
    enough.  Buckets with paragraphs that the first document lacks are split by
    finer keys, and these paragraphs compared again in the new buckets.
    Overlapping finds are one passage; linked passages form components, of
    which the first document keeps its copy.  Equal texts are compared once.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "passages")
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).where("doc is not null and text is not null")
    kind = docs.schema["doc"]
    digests = scratch.keep(docs.select("doc", F.sha2(F.col("text").cast("binary"), 256).alias("digest")), "digests")
    first = digests.groupBy("digest").agg(F.min("doc").alias("first"))
    copies = scratch.keep(digests.join(first, "digest").where("doc != first").select("doc", "first").distinct(), "copies")
    # Up to a few million keys go to the texts; only beyond that are texts shuffled.
    distinct = docs.join(bounded_broadcast(copies.select("doc")), "doc", "left_anti")

    keys = distinct.mapInArrow(_keys, T.StructType([T.StructField("key", T.LongType()), kind,
                                                    T.StructField("at", T.IntegerType())]))
    # Most keys occur once.  They are counted alone first, and only places of repeated ones are shuffled.
    repeated = scratch.keep(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "repeated")
    places = scratch.keep(keys.join(bounded_broadcast(repeated, MAX_BROADCAST_KEYS), "key"), "places")
    buckets = scratch.keep(places.groupBy("key").agg(F.min(F.struct("doc", "at")).alias("least"), F.max("doc").alias("most"),
                                                     F.count("*").alias("n"))
                           .where("least.doc != most").select("key", "least", "n"), "buckets")
    # Very common keys, which are few, meet their buckets without a shuffle.
    common, rare = F.broadcast(buckets.where(F.col("n") > COMMON)), buckets.where(F.col("n") <= COMMON)
    met = places.join(common, "key").union(places.join(common, "key", "left_anti").join(rare, "key"))
    members = scratch.keep(met.where("doc != least.doc").select(
        "key", "doc", "at", F.col("least.doc").alias("from_doc"), F.col("least.at").alias("from_at")), "members")
    for name in ("repeated", "places", "buckets"):
        scratch.drop(name)
    aligned = scratch.keep(_alignments(members), "aligned")

    needed = bounded_broadcast(scratch.keep(
        aligned.select("doc").union(aligned.select("from_doc")).distinct(), "needed"))
    shingled = scratch.keep(distinct.join(needed, "doc", "left_semi").mapInArrow(
        _shingled, T.StructType([kind, T.StructField("shingles", T.BinaryType())])), "shingled")
    found = scratch.keep(_compared(aligned, shingled, percent), "found")
    more = _split(members, found, shingled, scratch)
    if more is not None:
        more = scratch.keep(_new_alignments(_alignments(more), aligned), "more")
        found = found.union(scratch.keep(_compared(more, shingled, percent), "found-more"))
    for name in ("members", "placed", "fine", "shingled"):
        scratch.drop(name)

    ends = found.select("doc", "first", "end").union(found.select("from_doc", "from_first", "from_end")).distinct()
    by_place = Window.partitionBy("doc").orderBy("first", "end")
    spans = (ends.withColumn("before", F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("new", F.coalesce(F.col("first") >= F.col("before"), F.lit(True)))
             .withColumn("begin", F.max(F.when(F.col("new"), F.col("first"))).over(by_place)))
    spans = scratch.keep(spans.select("doc", "first", "end", "begin"), "spans")
    node = F.struct("doc", "begin")
    named = spans.groupBy("doc", "first").agg(F.min(node).alias("node"))
    links = (found.select("doc", "first", "from_doc", "from_first")
             .join(named.withColumnRenamed("node", "a"), ["doc", "first"])
             .join(named.toDF("from_doc", "from_first", "b"), ["from_doc", "from_first"]).select("a", "b"))
    components = connected_components(links, scratch)
    passages = (spans.groupBy("doc", "begin").agg(F.max("end").alias("end"))
                .join(components.select("node.*", F.col("component.doc").alias("kept_in"),
                                        (F.col("node") != F.col("component")).alias("removed")), ["doc", "begin"])
                .select("doc", F.col("begin").alias("first_word"), (F.col("end") - F.col("begin") + SHINGLE - 1).alias("n_words"),
                        "kept_in", "removed"))
    copied = bounded_broadcast(scratch.keep(copies.select("doc").union(copies.select("first")).distinct(), "copied"))
    long = (docs.join(copied, "doc", "left_semi")
            .groupBy("doc").agg(F.max(F.regexp_count("text", F.lit(r"[^ \t-\r]+"))).alias("n_words"))
            .where(F.col("n_words") >= PARAGRAPH))
    whole = long.join(copies, "doc", "left").select(
        "doc", F.lit(0).alias("first_word"), "n_words", F.coalesce("first", "doc").alias("kept_in"),
        F.col("first").isNotNull().alias("removed"))
    return passages.union(whole).withColumnRenamed("doc", key)


def find_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """All passages that documents share, with the copy to keep."""
    return repeated_passages(read_table(spark, base, "documents", "doc_id", "text"))
