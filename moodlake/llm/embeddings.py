"""Links between near-equal embeddings by counting collisions of projections."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, erf, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlake.llm.components import connected_components
from moodlake.llm.scratch import Scratch
from moodlake.sources.tables import read_table

PROJECTIONS = 16
#: Half the width of a window, in standard deviations of a borderline pair's distance.
WINDOW = 2.0
#: The same for the projection that rows are sorted and dealt out by.
FIRST_WINDOW = 3.5
#: Share of borderline pairs that reach the collision count asked for.
RECALL = 0.999
BLOCK_ROWS = 2048
#: Steps of a stored projection in half a window.
STEPS = 64


def least_collisions(recall: float = RECALL, projections: int = PROJECTIONS, window: float = WINDOW) -> int:
    """The highest count that borderline pairs reach with probability ``recall``."""
    p = erf(window / sqrt(2))
    reached = 0.0
    for count in range(projections, -1, -1):
        reached += comb(projections, count) * p ** count * (1 - p) ** (projections - count)
        if reached >= recall:
            return count
    return 0


def _directions(dimension: int) -> np.ndarray:
    found = np.random.default_rng(7).standard_normal((dimension, PROJECTIONS + 1))
    return found / np.linalg.norm(found, axis=0)


def _spread(dimension: int, cosine: float) -> float:
    """Standard deviation of a projected difference of two unit vectors at ``cosine``."""
    return sqrt((2 - 2 * cosine) / dimension)


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    # Scaled first, so that squares neither overflow nor vanish.
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def _projector(dimension: int, cosine: float):
    """The place of each usable vector on the first projection, and its steps on the others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            rows = batch.column("vector").to_pylist()
            vectors = np.array(rows, np.float64)
            usable = np.isfinite(vectors).all(axis=1) & (vectors != 0).any(axis=1)
            vectors = vectors[usable]
            unit = _unit(vectors) if len(vectors) else vectors
            places = unit @ _directions(dimension)
            steps = np.rint(places[:, 1:] * STEPS / (WINDOW * _spread(dimension, cosine))).astype(np.int16)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").filter(pa.array(usable)), pa.array(places[:, 0]),
                 pa.array([v.tobytes() for v in steps], pa.binary()),
                 pa.array([v.tobytes() for v in unit], pa.binary())], names=["id", "place", "steps", "unit"])
    return run


def _dealer(edges: np.ndarray, reach: float):
    """Sends each vector to every pair of blocks whose windows it may share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            own = np.searchsorted(edges, place, "right")
            low = np.searchsorted(edges, place - reach, "right")
            high = np.searchsorted(edges, place + reach, "right")
            counts = high - low + 1
            row = np.repeat(np.arange(len(place)), counts)
            other = low[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            for at in range(0, len(row), 4096):
                part = slice(at, at + 4096)
                mine, theirs = own[row[part]], other[part]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(mine, theirs)), pa.array(np.maximum(mine, theirs)), pa.array(mine),
                     *(batch.column(c).take(pa.array(row[part])) for c in ("node", "copies", "steps", "unit"))],
                    names=["low", "high", "block", "node", "copies", "steps", "unit"])
    return run


def _near(a: pd.DataFrame, b: pd.DataFrame, cosine: float, least: int) -> np.ndarray:
    """Which rows of two blocks collide often enough and have the cosine asked for."""
    x, y = (np.frombuffer(b"".join(t["steps"]), np.int16).reshape(len(t), -1).T for t in (a, b))
    counts = np.zeros((len(a), len(b)), np.int8)
    for mine, theirs in zip(x, y):
        counts += np.abs(mine[:, None] - theirs[None, :]) <= STEPS + 1
    near = counts >= least
    u, v = (np.frombuffer(b"".join(t["unit"])).reshape(len(t), -1) for t in (a, b))
    for at in range(0, len(a), 256):
        i, j = np.nonzero(near[at:at + 256])
        for part in range(0, len(i), 1 << 16):
            p, q = at + i[part:part + (1 << 16)], j[part:part + (1 << 16)]
            near[p, q] = np.einsum("ij,ij->i", u[p], v[q]) >= cosine
    return near


def _linker(cosine: float, least: int):
    """For each vector of two blocks: how many rows it links with and the smallest node they lead to."""
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        low, high = key
        a, b = rows[rows["block"] == low], rows[rows["block"] == high]
        if not len(a) or not len(b):
            return pd.DataFrame({"node": rows["node"][:0], "n": [], "root": rows["node"][:0]})
        near = _near(a, b, cosine, least)
        if low == high:
            np.fill_diagonal(near, False)
        linked = near.any(axis=1), near.any(axis=0)
        a, b, near = a[linked[0]], b[linked[1]], near[linked[0]][:, linked[1]]
        ids = np.unique(np.concatenate([a["node"], b["node"]]))
        left, right = np.searchsorted(ids, a["node"]), np.searchsorted(ids, b["node"])
        while len(ids):
            before = left.sum() + right.sum()
            left = np.minimum(left, np.where(near, right[None, :], len(ids)).min(axis=1))
            right = np.minimum(right, np.where(near, left[:, None], len(ids)).min(axis=0))
            if left.sum() + right.sum() == before:
                break
        found = [pd.DataFrame({"node": a["node"], "n": near @ b["copies"].to_numpy(), "root": ids[left]})]
        if low != high:
            found.append(pd.DataFrame({"node": b["node"], "n": a["copies"].to_numpy() @ near, "root": ids[right]}))
        return pd.concat(found)
    return run


def _linked(vectors: DataFrame, dimension: int, cosine: float, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """For vectors of one length: ``id, first, n`` (its node's smallest id and links), and links of nodes."""
    schema = T.StructType([vectors.schema["id"], *T.StructType.fromDDL("place double, steps binary, unit binary")])
    placed = scratch.keep(vectors.mapInArrow(_projector(dimension, cosine), schema)
                          .withColumn("node", F.unhex(F.sha2("unit", 256))), f"placed-{dimension}")
    nodes = scratch.keep(placed.groupBy("node").agg(F.min("id").alias("first"), F.count("*").alias("copies"),
                                                    *(F.first(c).alias(c) for c in ("place", "steps", "unit"))), f"nodes-{dimension}")
    n_blocks = -(-nodes.count() // BLOCK_ROWS)
    edges = nodes.approxQuantile("place", [k / n_blocks for k in range(1, n_blocks)], 0.1 / n_blocks) \
        if n_blocks > 1 else []
    dealt = nodes.mapInArrow(_dealer(np.unique(edges), FIRST_WINDOW * _spread(dimension, cosine)), T.StructType([
        *T.StructType.fromDDL("low long, high long, block long, node binary, copies long, steps binary, unit binary")]))
    found = scratch.keep(dealt.groupBy("low", "high").applyInPandas(
        _linker(cosine, least_collisions()), "node binary, n long, root binary"), f"found-{dimension}")
    linked = nodes.join(found.groupBy("node").agg(F.sum("n").alias("n")), "node", "left").select(
        "node", "first", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"))
    members = scratch.keep(placed.select("id", "node").join(linked, "node").select("id", "first", "n"), f"members-{dimension}")
    first = nodes.select("node", "first")
    return members, (found.select("node", "root").distinct().join(first, "node")
                     .join(first.toDF("root", "other"), "root").select("first", "other"))


def linked_embeddings(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                      cosine: float = 0.95) -> DataFrame:
    """Links vectors whose cosine, in double precision, is ``cosine`` or more.

    Returns a row for each input row: ``key``, ``n_links`` (other vectors it
    links with), ``component_id`` (the smallest key reachable) and ``kept``.
    Vectors that are null or zero, hold null or non-finite components, or have
    a null key link with nothing.  Vectors of each length are searched on
    their own.  Rows that repeat a key share the links of all of them.

    Equal vectors are one node, so copies cost nothing more.  Nodes are
    sorted by one random projection and cut into blocks, and a block
    meets only those within the window around its own rows.  There, pairs
    that collide in enough further projections have their cosine computed.
    Each pair meets in one task, which returns counts and local components
    in place of links.  The work grows with the square of the rows that
    share a window, as counting collisions does.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "embeddings")
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    full = rows.where("id is not null and vector is not null and size(vector) > 0"
                      " and not exists(vector, x -> x is null)")
    members, links = None, None
    for size, in full.select(F.size("vector")).distinct().collect() or [(1,)]:
        own, found = _linked(full.where(F.size("vector") == size), size, cosine, scratch)
        members = own if members is None else members.union(own)
        links = found if links is None else links.union(found)
    counts = members.groupBy("id").agg(F.sum("n").alias("n_links"))
    components = connected_components(links.union(members.select("id", "first")), scratch).withColumnRenamed("node", "id")
    return (rows.select("id").join(counts, "id", "left").join(components, "id", "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"),
                    F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept")))


def link_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate links among all embeddings, whatever their labels."""
    return linked_embeddings(read_table(spark, base, "embeddings", "vec_id", "embedding"))
