"""Near-duplicate documents: MinHash bands, verified links, connected components."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlake.llm.components import connected_components
from moodlake.llm.scratch import Scratch
from moodlake.llm.wordarrays import blocks, mix, word_shingles
from moodlake.operators.joins import bounded_broadcast
from moodlake.sources.tables import read_table

#: Two texts that share four fifths of their shingles meet in at least one of
#: 24 bands of 4 minima but for 3 pairs in a million.
BANDS, BAND_ROWS = 24, 4
#: Members of a bucket that one task compares with each other or with as many more.
BLOCK_ROWS = 1024
#: Buckets of up to so many members are compared by a join, larger ones in blocks.
SMALL_BUCKET = 64

_LONG = np.random.default_rng(20240229)
_MULTIPLIERS = (_LONG.integers(0, 1 << 31, (BANDS * BAND_ROWS, 1)) * 2 + 1).astype(np.uint32)
_ADDENDS = _LONG.integers(0, 1 << 32, (BANDS * BAND_ROWS, 1)).astype(np.uint32)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function over a shingle set."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_ADDENDS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, (short[at:at + 2048] * _MULTIPLIERS + _ADDENDS).min(axis=1), out=least)
    return least


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One hash per band of each signature (rows of ``minima``)."""
    rows = minima.reshape(len(minima), BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64) + np.uint64(1)
    for k in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    return keys.view(np.int64)


def _shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for block in blocks(column):
        hashes, bounds = word_shingles(block, size)
        for k in range(len(bounds) - 1):
            own = np.sort(hashes[bounds[k]:bounds[k + 1]])
            yield own[np.append(True, own[1:] != own[:-1])] if len(own) else own


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, minima = [], [], []
            for own in _shingle_sets(batch.column("text"), size):
                counts.append(len(own))
                digests.append(hashlib.blake2b(own, digest_size=16).digest() if len(own) else None)
                minima.append(signature(own))
            if not counts:
                continue
            minima = np.array(minima)
            keys = pa.array(band_keys(minima).ravel())
            low = np.ascontiguousarray(minima.astype(np.uint8))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1, dtype=np.int32) * BANDS), keys),
                 pa.array([row.tobytes() for row in low], pa.binary())],
                names=["key", "n_shingles", "digest", "bands", "minima"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [own.tobytes() for own in _shingle_sets(batch.column("text"), size)]
            for at in range(0, len(sets), 500):
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(at, 500),
                                                  pa.array(sets[at:at + 500], pa.binary())], names=["key", "shingles"])
    return run


def _short_sets(size: int):
    """Shingle sets with 32 bits of each hash, enough to tell which pairs to compare in full."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(own >> np.uint64(32)).astype(np.uint32).tobytes() for own in _shingle_sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(sets, pa.binary())], names=["key", "short"])
    return run


def _agreeing(least: float):
    """Keeps pairs whose signatures agree in at least the share ``least`` of the minima."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(len(batch), -1)
                    for c in ("a_minima", "b_minima"))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= least)) if len(batch) else \
                batch.select(["a", "b"])
    return run


def _similar(percent: int):
    """Keeps pairs whose whole shingle sets have the similarity asked for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("a_shingles"), batch.column("b_shingles")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = _overlap(x, y)
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _overlap(x: np.ndarray, y: np.ndarray) -> int:
    """The number of values that two sorted arrays of distinct values share."""
    if not len(x) or not len(y):
        return 0
    return int(np.count_nonzero(x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y))


def _across_components(least: float, percent: int):
    """Links between the components of a bucket's two blocks, one for each that joins two of them."""
    def run(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        left, right = members[members["block"] == low], members[members["block"] == high]
        x, y = (np.frombuffer(b"".join(t["minima"]), np.uint8).reshape(len(t), -1) for t in (left, right))
        sets = [[np.frombuffer(s, np.uint32) for s in t["short"]] for t in (left, right)]
        names, groups = pd.factorize(np.concatenate([left["component"], right["component"]]))[0], []
        root = np.arange(names.max() + 1 if len(names) else 0)
        mine, theirs = names[:len(left)], names[len(left):]
        for i in range(len(x)):
            near = np.flatnonzero((root[theirs] != root[mine[i]]) & ((y == x[i]).mean(axis=1) >= least))
            for j in near.tolist():
                one, other = root[mine[i]], root[theirs[j]]
                if one == other:
                    continue
                u, v = sets[0][i], sets[1][j]
                both = _overlap(u, v)
                if 100 * both >= percent * (len(u) + len(v) - both):
                    root[root == other] = one
                    groups.append((left["a"].iloc[i], right["a"].iloc[j]))
        return pd.DataFrame(groups, columns=["a", "b"])
    return run


def _least_agreement(percent: int, deviations: float = 4.0) -> float:
    """A share of equal minima that similar texts hardly ever fall short of."""
    wanted = percent / 100
    return wanted - deviations * (wanted * (1 - wanted) / (BANDS * BAND_ROWS)) ** 0.5


def _verified(pairs: DataFrame, signatures: DataFrame, docs: DataFrame, size: int, percent: int,
              scratch: Scratch, label: str) -> DataFrame:
    """The pairs ``a, b`` whose signatures agree and whose whole sets are similar."""
    minima = signatures.select("key", "minima")
    for side in "ab":
        pairs = pairs.join(minima.select(F.col("key").alias(side), F.col("minima").alias(f"{side}_minima")), side)
    ends = T.StructType([pairs.schema["a"], pairs.schema["b"]])
    close = scratch.keep(pairs.mapInArrow(_agreeing(_least_agreement(percent)), ends), f"{label}-close")
    # Up to a few million keys go to the texts; only beyond that are texts shuffled.
    needed = bounded_broadcast(scratch.keep(
        close.select(F.col("a").alias("key")).union(close.select("b")).distinct(), f"{label}-needed"))
    schema = T.StructType([docs.schema["key"], T.StructField("shingles", T.BinaryType())])
    sets = scratch.keep(docs.join(needed, "key", "left_semi").mapInArrow(_sets(size), schema), f"{label}-sets")
    for side in "ab":
        close = close.join(sets.select(F.col("key").alias(side), F.col("shingles").alias(f"{side}_shingles")), side)
    return close.mapInArrow(_similar(percent), ends)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                    percent: int = 80) -> DataFrame:
    """Groups documents whose word shingles overlap by ``percent`` or more.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; a
    text of fewer than ``size`` words is one shingle.  Returns a row for each
    input row: ``key``, ``n_shingles`` (distinct ones), ``component_id`` (the
    smallest key reachable by links) and ``kept`` (whether it is this one).
    Null and texts without words link with nothing.  Rows that repeat a key
    are one document with the links of all; a null key links with nothing
    and is kept.

    Texts with equal shingle sets are one node, so copies cost nothing more.
    In every bucket of every band the other members are compared with the
    smallest one; what that leaves unconnected is then compared block by
    block, and a block returns only the links that join components.  Links
    count only after a comparison of the whole sets.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "minhash")
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = T.StructType([docs.schema["key"], *T.StructType.fromDDL(
        "n_shingles long, digest binary, bands array<long>, minima binary")])
    signatures = scratch.keep(docs.mapInArrow(_signatures(size), schema), "signatures")

    named = signatures.where("key is not null and digest is not null")
    # Equal sets have equal bands and minima.
    nodes = scratch.keep(named.groupBy("digest").agg(F.min("key").alias("key"), F.first("bands").alias("bands"),
                                                     F.first("minima").alias("minima")), "nodes")
    first = nodes.select("digest", F.col("key").alias("first"))
    copies = named.select("key", "digest").join(first, "digest").where("key != first").select("key", "first").distinct()

    members = nodes.select("key", F.explode("bands").alias("band"))
    buckets = scratch.keep(members.groupBy("band").agg(F.min("key").alias("least"), F.count("*").alias("n"))
                           .where("n > 1"), "buckets")
    # Most members are alone in their buckets; all that follows reads the others only.
    members = scratch.keep(members.join(buckets, "band"), "members")
    scratch.drop("buckets")
    stars = members.where("key != least").select(F.col("least").alias("a"), F.col("key").alias("b")).distinct()
    docs = docs.where("key is not null")
    links = scratch.keep(_verified(stars, nodes, docs, size, percent, scratch, "stars"), "links")
    for table in ("close", "needed", "sets"):
        scratch.drop(f"stars-{table}")
    groups = connected_components(links, scratch, "first-star")

    more = _unconnected(nodes, members, groups, docs, size, percent, scratch)
    if more is not None:
        links = links.union(_verified(more, nodes, docs, size, percent, scratch, "blocks"))
    components = connected_components(links.union(copies), scratch)
    found = scratch.keep(
        signatures.select("key", "n_shingles").join(components.withColumnRenamed("node", "key"), "key", "left")
        .select(F.col("key").alias(key), "n_shingles", F.coalesce("component", "key").alias("component_id"),
                F.coalesce(F.col("component") == F.col("key"), F.lit(True)).alias("kept")), "found")
    scratch.drop_all_but("found")
    return found


def _unconnected(nodes: DataFrame, members: DataFrame, groups: DataFrame, docs: DataFrame,
                 size: int, percent: int, scratch: Scratch) -> DataFrame | None:
    """Pairs that share a bucket and may be links, but aren't connected yet."""
    # A bucket of two has been compared.
    placed = (members.where("n > 2").select("key", "band", "n")
              .join(groups.withColumnRenamed("node", "key"), "key", "left")
              .withColumn("component", F.coalesce("component", "key")))
    mixed = scratch.keep(placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                                    F.count("*").alias("n")).where("low != high"), "mixed")
    if mixed.isEmpty():
        return None
    placed = scratch.keep(placed.select("band", "key", "component").join(mixed.select("band", "n"), "band"), "placed")
    small = placed.where(F.col("n") <= SMALL_BUCKET)
    near = (small.select("band", F.col("key").alias("a"), F.col("component").alias("own"))
            .join(small.select("band", F.col("key").alias("b"), F.col("component").alias("theirs")), "band")
            .where("a < b and own != theirs").select("a", "b"))
    large = placed.where(F.col("n") > SMALL_BUCKET)
    needed = bounded_broadcast(scratch.keep(large.select("key").distinct(), "large"))
    short = docs.join(needed, "key", "left_semi").mapInArrow(
        _short_sets(size), T.StructType([docs.schema["key"], T.StructField("short", T.BinaryType())]))
    wide = (large.join(nodes.select("key", "minima"), "key").join(short.dropDuplicates(["key"]), "key")
            .withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS))
            .withColumn("block", F.pmod(F.xxhash64("key", "band"), "blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = wide.withColumn("other", other).select(
        "band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block",
        F.col("key").alias("a"), "component", "minima", "short")
    kind = nodes.schema["key"].dataType
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = dealt.repartition(tasks, "band", "low", "high").groupBy("band", "low", "high").applyInPandas(
        _across_components(_least_agreement(percent), percent),
        T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))
    return near.union(found.select(F.least("a", "b"), F.greatest("a", "b"))).distinct()


def group_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents by shingles of four words."""
    return near_duplicates(read_table(spark, base, "documents", "doc_id", "text"), size=4)
