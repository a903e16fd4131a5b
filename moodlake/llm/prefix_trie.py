"""A trie of conversations: which openings they share, and what sharing them saves.

Training and serving can compute a common opening once.  Every node stands
for one distinct sequence of first turns and tells how many conversations
start with it.

The trie grows as a burst trie.  Conversations lie in containers, at first in
a single one.  A container with too many distinct conversations bursts: their
common opening becomes a chain of head nodes, and each next turn gets a
container of its own, dealt to another task.  The rest are sorted and swept
once, holding only one container's nodes.  Texts are replaced by digests in
the scan and never shuffled; conversations that are equal throughout are one
entry with a count, so copies never fill a container.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.llm.scratch import Scratch
from moodlake.operators.joins import bounded_broadcast

#: Distinct conversations from which on a container bursts.
CONTAINER_ROWS = 1000

#: Conversation ids whose text is joined at a time.
IDS_A_CHUNK = 1 << 16

NO_ENDS = hashlib.sha256(b"").hexdigest()
ROOT = b""

_NODE = ("node binary, of binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string")
_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``conv_id, turns`` from rows of (conv_id, turn, role, text).

    ``turns`` is an array of (turn, turn_id, n_bytes), ordered by turn, null
    first; turns with the same number are ordered by their digest.  A null
    role or text is empty.  Rows without a ``conv_id`` belong to no
    conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    written = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    turn = F.struct("turn", F.unhex(F.md5(written)).alias("turn_id"), F.octet_length(text).cast("long").alias("n_bytes"))
    return (turns.where(F.col("conv_id").isNotNull()).select("conv_id", turn.alias("_turn"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("turns")))


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``path``: for each turn, a digest of it and all turns before it."""
    for batch in batches:
        paths = []
        for ids in batch.column("ids").to_pylist():
            path, last = [], ROOT
            for turn_id in ids:
                last = hashlib.md5(last + turn_id).digest()
                path.append(last)
            paths.append(path)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(paths, pa.list_(pa.binary()))],
                                         [*batch.schema.names, "path"])


def _hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each ``end`` over its pieces of text, which arrive in order."""
    end, digest = None, None
    for batch in batches:
        ends, shas = [], []
        for new, ids in zip(batch.column("end").to_pylist(), batch.column("ids").to_pylist()):
            if new != end:
                if end is not None:
                    ends.append(end)
                    shas.append(digest.hexdigest())
                end, digest = new, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(ends, pa.binary()), pa.array(shas, pa.string())], ["end", "ends"])
    if end is not None:
        yield pa.RecordBatch.from_arrays([pa.array([end], pa.binary()), pa.array([digest.hexdigest()])],
                                         ["end", "ends"])


def _distinct_conversations(conversations: DataFrame, scratch: Scratch) -> DataFrame:
    """``path, sizes, n, least, ends``: each distinct conversation, its number, smallest id and digest of ids."""
    listed = conversations.select("conv_id", F.transform("turns", lambda t: t["turn_id"]).alias("ids"),
                                  F.transform("turns", lambda t: t["n_bytes"]).alias("sizes"))
    chained = listed.mapInArrow(_chained, "conv_id long, ids array<binary>, sizes array<long>, path array<binary>")
    end = F.coalesce(F.get("path", F.size("path") - 1), F.lit(ROOT))
    entries = scratch.keep(chained.select("conv_id", end.alias("end"), "path", "sizes"), "conversations")
    # Ids are joined piece by piece, so that a conversation with very many copies is never in one place.
    pieces = (entries.groupBy("end", F.floor(F.col("conv_id") / IDS_A_CHUNK).alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    ends = (pieces.repartition("end").sortWithinPartitions("end", "piece").select("end", "ids")
            .mapInArrow(_hashed_ends, "end binary, ends string"))
    counts = entries.groupBy("end").agg(F.count("*").alias("n"), F.min("conv_id").alias("least"))
    firsts = counts.join(ends, "end").withColumnRenamed("least", "conv_id")
    return (firsts.join(entries.drop("end"), "conv_id")
            .select("path", "sizes", "n", F.col("conv_id").alias("least"), "ends"))


def _swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of containers whose conversations arrive sorted by container and path."""
    container, nodes, open_, before = None, [], [], []

    def close(depth: int) -> None:
        # A node is complete once the sweep has left it; it then counts for its parent.
        while len(open_) > depth:
            node = open_.pop()
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_tokens"] += (node["n_convs"] - 1) * node.pop("bytes")
            if open_:
                parent = open_[-1]
                parent["n_children"] += 1
                for total in ("n_convs", "n_leaves", "saved_tokens"):
                    parent[total] += node[total]
                parent["conv_id"] = min(parent["conv_id"], node["conv_id"])

    def finished() -> pa.RecordBatch:
        close(0)
        for node in nodes:
            parent = node.pop("parent")
            node["parent_conv_id"] = parent and parent["conv_id"]
        return pa.RecordBatch.from_pylist(nodes, schema=_ARROW_NODE)

    for batch in batches:
        for row in batch.to_pylist():
            top, path, sizes = row["top"], row["path"], row["sizes"]
            if row["container"] != container:
                if nodes:
                    yield finished()
                container, nodes, before = row["container"], [], None
            shared = 0
            if before is not None:
                shared = next((i for i, (a, b) in enumerate(zip(path, before)) if a != b), min(len(path), len(before)))
                shared = shared + 1 - top
                close(shared)
            for depth in range(top + shared, len(path) + 1):
                parent = open_[-1] if open_ else None
                node = {"node": path[depth - 1] if depth else ROOT, "of": None if parent or not depth else row["parent"],
                        "conv_id": row["least"], "depth": depth, "parent": parent, "n_convs": 0, "n_children": 0,
                        "n_leaves": 0, "saved_tokens": 0, "ends_sha256": NO_ENDS,
                        "bytes": sizes[depth - 1] if depth else 0}
                nodes.append(node)
                open_.append(node)
            open_[-1]["n_convs"] += row["n"]
            open_[-1]["ends_sha256"] = row["ends"]
            open_[-1]["conv_id"] = min(open_[-1]["conv_id"], row["least"])
            before = path
    if nodes:
        yield finished()


_ARROW_NODE = pa.schema([
    ("node", pa.binary()), ("of", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())])


def _burst(rows: DataFrame, limit: int, scratch: Scratch, label: str) -> tuple[DataFrame, DataFrame, DataFrame] | None:
    """Splits containers of more than ``limit`` rows; None if there are none.

    Returns their head nodes (one row for each container, with its chain of
    common turns), the rows of the containers that replace them, and the rows
    of those that stay.
    """
    counts = rows.groupBy("container").count().where(F.col("count") > limit).select("container")
    full = scratch.keep(counts, f"{label}-full")
    if full.isEmpty():
        return None
    full = bounded_broadcast(full)
    bursting = rows.join(full, "container")
    heads = bursting.groupBy("container", "parent", "top").agg(
        F.min(F.struct("path", "sizes")).alias("_low"), F.max("path").alias("_high"),
        F.sum("n").alias("n_convs"), F.min("least").alias("conv_id"))
    # Entries of paths are digests of whole openings, so equal entries are exactly the common ones.
    common = F.size(F.filter(F.zip_with("_low.path", "_high", lambda a, b: a == b), lambda same: same))
    heads = heads.select("container", "parent", "top", "n_convs", "conv_id", common.alias("depth"),
                         F.slice("_low.path", F.lit(1), common).alias("path"),
                         F.slice("_low.sizes", F.lit(1), common).alias("sizes"))
    heads = scratch.keep(heads, f"{label}-heads")
    branch = bounded_broadcast(heads.select("container", F.col("depth").alias("_depth")))
    split = rows.join(branch, "container")
    deeper = split.where(F.size("path") > F.col("_depth")).select(
        F.get("path", F.col("_depth")).alias("container"), F.col("container").alias("parent"),
        (F.col("_depth") + 1).alias("top"), "path", "sizes", "n", "least", "ends")
    ended = split.where(F.size("path") == F.col("_depth")).select("container", "ends")
    heads = heads.join(bounded_broadcast(scratch.keep(ended, f"{label}-ended")), "container", "left")
    return heads, scratch.keep(deeper, f"{label}-rows"), rows.join(full, "container", "left_anti")


def _head_nodes(heads: DataFrame, below: DataFrame) -> DataFrame:
    """The chain of nodes of each burst container, given the totals of the containers below it."""
    known = heads.join(below, "container")
    # Turns at or below each node of the chain, which all of the container's conversations have.
    depth = F.explode(F.sequence("top", "depth")).alias("_at")
    at = known.select("*", depth)
    chain = F.slice("sizes", F.greatest(F.col("_at"), F.lit(1)), F.col("depth") - F.greatest(F.col("_at"), F.lit(1)) + 1)
    chain_bytes = F.aggregate(chain, F.lit(0).cast("long"), lambda a, b: a + b)
    last, first = F.col("_at") == F.col("depth"), F.col("_at") == F.col("top")
    return at.select(
        F.coalesce(F.get("path", F.col("_at") - 1), F.lit(ROOT)).alias("node"),
        F.when(first, F.col("parent")).alias("of"), "conv_id", F.col("_at").cast("long").alias("depth"),
        F.when(~first, F.col("conv_id")).alias("parent_conv_id"), "n_convs",
        F.when(last, F.col("_children")).otherwise(F.lit(1)).cast("long").alias("n_children"),
        F.col("_leaves").alias("n_leaves"),
        (F.col("_saved") + (F.col("n_convs") - 1) * chain_bytes).alias("saved_tokens"),
        F.when(last, F.coalesce("ends", F.lit(NO_ENDS))).otherwise(F.lit(NO_ENDS)).alias("ends_sha256"))


def _totals(nodes: DataFrame) -> DataFrame:
    return (nodes.where(F.col("of").isNotNull()).groupBy(F.col("of").alias("container"))
            .agg(F.count("*").alias("_children"), F.sum("n_leaves").alias("_leaves"), F.sum("saved_tokens").alias("_saved")))


def build_trie(conversations: DataFrame, container_rows: int = CONTAINER_ROWS) -> DataFrame:
    """The trie's nodes from ``conv_id, turns``, as ``turn_sequences`` returns them.

    Each ``conv_id`` occurs once; a conversation may have no turns.  One row
    for each distinct sequence of first turns, the empty one (the root)
    included: ``conv_id``, the smallest of the conversations that start with
    it; ``depth``, its turns; ``parent_conv_id``, null for the root;
    ``n_convs``; ``n_children``; ``n_leaves``, the childless nodes at or below
    it; ``saved_tokens``, the bytes that need not be computed again if each
    node at or below it is computed once; ``ends_sha256``, of the ids, in
    order, of the conversations that end here.  Without conversations there
    are no nodes.  A task holds one conversation's digests, 24 bytes a turn.
    """
    scratch = Scratch(conversations.sparkSession, "trie")
    distinct = _distinct_conversations(conversations, scratch)
    rows = scratch.keep(distinct.select(F.lit(ROOT).alias("container"), F.lit(None).cast("binary").alias("parent"),
                                        F.lit(0).alias("top"), *distinct.columns), "rows")
    bursts, resting = [], None
    while (split := _burst(rows, container_rows, scratch, f"burst{len(bursts)}")) is not None:
        heads, rows, staying = split
        bursts.append(heads)
        resting = staying if resting is None else resting.union(staying)
    rows = rows if resting is None else resting.union(rows)
    sorted_rows = rows.repartition("container").sortWithinPartitions("container", "path")
    nodes = scratch.keep(sorted_rows.mapInArrow(_swept, _NODE), "nodes")
    below = _totals(nodes)
    for i, heads in reversed(list(enumerate(bursts))):
        chain = scratch.keep(_head_nodes(heads, below), f"chain{i}")
        nodes = nodes.union(chain)
        below = below.union(_totals(chain)).groupBy("container").agg(
            *(F.sum(c).alias(c) for c in ("_children", "_leaves", "_saved")))
    if not bursts:
        return nodes.select(*_COLUMNS)
    parents = bursts[0]
    for heads in bursts[1:]:
        parents = parents.union(heads)
    parents = bounded_broadcast(parents.select(F.col("container").alias("of"), F.col("conv_id").alias("_above")))
    return (nodes.join(parents, "of", "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above")).select(*_COLUMNS))
