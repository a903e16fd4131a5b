"""Packing documents into training sequences of a fixed token length."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlake.llm.scratch import Scratch
from moodlake.llm.tokens import encoder
from moodlake.sources.tables import read_table

CAPACITY = 2048
#: Token ids that are placed together, which bounds a task's memory.
WINDOW_IDS = 4 << 20
#: Free tokens up to which a sequence counts as full.
SLACK = 16
#: Underfull sequences of so many partitions meet in one merging task.
FAN_IN = 16


class OpenBins:
    """Best fit: an item goes where it leaves the least room."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._rooms = 0  # bit r is set while a bin with room r is open
        self.count = 0

    def place(self, length: int) -> tuple[int, int]:
        """The bin of an item and the item's offset in it."""
        fitting = self._rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            bin_ = self._by_room[room].pop()
            if not self._by_room[room]:
                self._rooms ^= 1 << room
        else:
            room, bin_ = self._capacity, self.count
            self.count += 1
        left = room - length
        if left:
            self._by_room[left].append(bin_)
            self._rooms |= 1 << left
        return bin_, self._capacity - room


def _cut(counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For texts of ``counts`` tokens: each piece's text, its number there and its length."""
    pieces = -(-counts // capacity)
    text = np.repeat(np.arange(len(counts)), pieces)
    number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    rest = counts - (pieces - 1) * capacity
    return text, number, np.where(number == 0, rest[text], capacity)


def _packer(tokenizer: str, capacity: int, end_id: int):
    """Tokenises one partition and packs it, a window of pieces at a time."""
    def placed(rows, bins: OpenBins, part: int) -> Iterator[pa.RecordBatch]:
        lengths = np.concatenate([r[3] for r in rows])
        places = np.empty((len(lengths), 2), np.int64)
        for i in np.argsort(-lengths, kind="stable").tolist():
            places[i] = bins.place(int(lengths[i]))
        at = 0
        for keys, ids, number, length, start in rows:
            here = places[at:at + len(length)]
            at += len(length)
            bounds = np.append(0, np.cumsum(length * 4)).astype(np.int32)
            binary = pa.Array.from_buffers(pa.binary(), len(length),
                                           [None, pa.py_buffer(bounds), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(number.astype(np.int32)), pa.array(start), pa.array(length), binary,
                 pa.array((part << 32) + here[:, 0]), pa.array(here[:, 1])],
                names=["key", "piece", "start", "length", "ids", "bin", "offset"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, bins, rows, held = TaskContext.get().partitionId(), OpenBins(capacity), [], 0
        for batch in batches:
            for first, last, ids, bounds in encoder(tokenizer).encode(batch.column("text"), end_id):
                text, number, length = _cut(np.diff(bounds), capacity)
                start = np.cumsum(length) - length - bounds[:-1][text]
                keys = batch.column("key").slice(first, last - first).take(pa.array(text))
                rows.append((keys, ids, number, length, start))
                held += len(ids)
                if held >= WINDOW_IDS:
                    yield from placed(rows, bins, part)
                    rows, held = [], 0
        if rows:
            yield from placed(rows, bins, part)
    return pack


def _merge(capacity: int):
    """Best fit of one group's sequences, whose members move along with them."""
    def merge(members: pd.DataFrame) -> pd.DataFrame:
        fills = members.drop_duplicates("sequence").set_index("sequence")["fill"]
        fills = fills.sort_index().sort_values(ascending=False, kind="stable")
        bins, places, names = OpenBins(capacity), {}, {}
        for sequence, fill in fills.items():
            bin_, offset = bins.place(int(fill))
            places[sequence] = names.setdefault(bin_, sequence), offset
        moved = members["sequence"].map(places)
        members = members.assign(sequence=moved.str[0], base=members["base"] + moved.str[1])
        totals = fills.groupby(fills.index.map(lambda s: places[s][0])).sum()
        return members.assign(fill=members["sequence"].map(totals))[["bin", "sequence", "base", "fill", "part"]]
    return merge


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                   capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Packs whole documents into as few sequences of ``capacity`` tokens as it can.

    A document is the ids of its text followed by ``end_id``; null and empty
    texts have just that.  Only longer documents are cut, into pieces of
    ``capacity`` tokens of which the first may be shorter.  Returns a row per
    piece: ``key``, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length``, ``ids`` (unsigned 32-bit integers, little-endian),
    ``sequence_id`` and ``offset`` in the sequence.  Keys may be null or
    repeat: every row is a document of its own.

    Every partition packs its own documents by best fit.  Then the sequences
    it left with more than a little room are the items of further best-fit
    rounds, each over the leftovers of ``FAN_IN`` groups of the round before.
    Each group hands on only sequences at most half full, of which best fit
    leaves one, so the last round's single task is as small as the first's.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "packing")
    columns = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = T.StructType([columns.schema["key"], *T.StructType.fromDDL(
        "piece int, start long, length long, ids binary, bin long, offset long")])
    pieces = scratch.keep(columns.mapInArrow(_packer(tokenizer, capacity, end_id), schema), "pieces")

    fills = pieces.groupBy("bin").agg(F.sum("length").alias("fill")).where(F.col("fill") < capacity - SLACK)
    open_ = scratch.keep(fills.select("bin", F.col("bin").alias("sequence"), F.lit(0).cast("long").alias("base"),
                                      "fill", F.shiftright("bin", 32).alias("part")), "open-0")
    moved, round_ = None, 0
    while True:
        groups = open_.agg(F.countDistinct("part")).first()[0]
        if groups < 2:
            break
        round_ += 1
        merged = (open_.withColumn("part", F.expr(f"part div {FAN_IN}")).groupBy("part")
                  .applyInPandas(_merge(capacity), open_.schema))
        merged = scratch.keep(merged, f"open-{round_}")
        final = merged.where(F.col("fill") > capacity // 2)
        moved = final if moved is None else moved.union(final)
        open_ = merged.where(F.col("fill") <= capacity // 2)
    moved = open_ if moved is None else moved.union(open_)
    # A few rows for each partition of the input; adaptive execution broadcasts them if they are small.
    return (pieces.join(moved.select("bin", "sequence", "base"), "bin", "left")
            .select(F.col("key").alias(key), "piece", "start", "length", "ids",
                    F.coalesce("sequence", "bin").alias("sequence_id"),
                    (F.col("offset") + F.coalesce("base", F.lit(0))).alias("offset")))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document stands in the packed sequences."""
    packed = pack_documents(read_table(spark, base, "documents", "doc_id", "text"), tokenizer_file())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")
