"""A Merkle tree over a table of documents: proves what a dataset held, record by record.

Every record is a leaf.  The leaves of a language, in the order of their ids,
are hashed in pairs until one node is left, the language's subroot; the
subroots, in the order of the languages, are hashed in pairs to the root.
Whoever has the root can check one record with its siblings alone.

The tree is built in blocks of 1024 consecutive nodes.  In a block, a window
looks a fixed number of rows back or ahead for the sibling of each node, and
the first row of each pair hashes the parent.  All ten levels of a block use
one partitioning and one order, so they need a single shuffle, and no task
ever holds more than a block.  The blocks' top nodes are the leaves of the
next, 1024 times smaller, round.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlake.llm.scratch import Scratch
from moodlake.operators.joins import bounded_broadcast
from moodlake.operators.sequence import positions

#: The fields of a document in the order in which they are hashed.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

LEVELS = 10
_SIBLING = "struct<left: string, right: string>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: each field as its length in bytes, a colon and its text; ``-`` if null."""
    def written(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*(written(f) for f in fields)), 256)


def parent_digest(left: Column, node: Column, right: Column) -> Column:
    """The digest of the pair that ``node`` is in; the side without a sibling is null."""
    return F.sha2(F.concat(F.coalesce(left, F.lit("")), node, F.coalesce(right, F.lit(""))), 256)


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(siblings, leaf, lambda node, s: parent_digest(s["left"], node, s["right"]))


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of all siblings of a leaf, from the lowest to the highest."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.coalesce(s["left"], s["right"])), ""), 256)


def _block_tops(nodes: DataFrame) -> DataFrame:
    """Adds ``_siblings`` below the block's top node and that node's digest, ``_top``.

    ``nodes`` has ``_group``, ``_position`` in it, ``_nodes`` (how many the
    group has) and ``_digest``.
    """
    rows = Window.partitionBy("_group", "_block").orderBy("_position")
    so_far = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nodes = (nodes.withColumn("_block", F.shiftright("_position", LEVELS)).withColumn("_top", F.col("_digest")))
    for level in range(LEVELS):
        width = 1 << level
        # Every row knows the node above it; the first row below a node acts for it.
        acts = (F.col("_position") % width == 0) & (F.col("_nodes") > width)
        is_right = F.shiftright("_position", level) % 2 == 1
        pair = F.struct(F.when(is_right, F.lag("_top", width).over(rows)).alias("left"),
                        F.when(~is_right, F.lead("_top", width).over(rows)).alias("right"))
        nodes = nodes.withColumn("_pair", F.when(acts, pair))
        parent = F.when(acts & ~is_right, parent_digest(F.lit(None), F.col("_top"), F.col("_pair.right")))
        nodes = (nodes.withColumn("_parent", parent)
                 .withColumns({f"_sibling{level}": F.last("_pair", True).over(so_far),
                               "_parent": F.last("_parent", True).over(so_far)})
                 .withColumn("_top", F.coalesce("_parent", "_top")))
    found = F.array_compact(F.array(*(F.col(f"_sibling{level}") for level in range(LEVELS))))
    return (nodes.withColumn("_siblings", found)
            .drop("_pair", "_parent", *(f"_sibling{level}" for level in range(LEVELS))))


def _grown(nodes: DataFrame, largest: int, scratch: Scratch, label: str) -> DataFrame:
    """Adds ``_siblings`` and ``_top`` up to the top of each group, which has ``largest`` nodes at most."""
    built = _block_tops(nodes)
    if largest <= 1 << LEVELS:
        return built.drop("_block")
    built = scratch.keep(built, label)
    tops = built.where(F.col("_position") % (1 << LEVELS) == 0).select(
        "_group", F.col("_block").alias("_position"),
        F.ceil(F.col("_nodes") / (1 << LEVELS)).alias("_nodes"), F.col("_top").alias("_digest"))
    above = _grown(tops, -(-largest >> LEVELS), scratch, label + "-above")
    above = scratch.keep(above.select("_group", F.col("_position").alias("_block"), F.col("_top").alias("_over"),
                                      F.col("_siblings").alias("_higher")), label + "-tops")
    return (built.join(bounded_broadcast(above), ["_group", "_block"])
            .withColumn("_siblings", F.concat("_siblings", "_higher")).withColumn("_top", F.col("_over"))
            .drop("_block", "_over", "_higher"))


def seal(leaves: DataFrame, group: str = "lang", order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Adds ``subroot``, ``root`` and ``siblings`` to rows with a ``leaf`` digest.

    Groups come in the byte order of their UTF-8 text, null first; rows in
    ``order``, null first, and rows that tie there by their digests, so that
    equal tables have equal roots.  ``siblings`` is an array of (left, right)
    digests from the leaf's own sibling up to that of its subroot; a node
    without a sibling has two nulls.  A table without rows has no root.
    """
    scratch = Scratch(leaves.sparkSession, "manifest")
    # A null can't be joined on, so the groups get a key that is never null.
    key = F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0"))
    placed = positions(scratch.keep(leaves.withColumn("_group", key), "leaves"), "_group",
                       [*order, "leaf"], "_position")
    sizes = scratch.keep(placed.groupBy("_group").agg(F.count("*").alias("_nodes")), "sizes")
    largest = sizes.agg(F.max("_nodes")).first()[0] or 0
    nodes = placed.join(bounded_broadcast(sizes), "_group").withColumn("_digest", F.col("leaf"))
    below = scratch.keep(_grown(nodes, largest, scratch, "nodes"), "groups")

    subroots = below.where("_position = 0").select(F.col("_group").alias("_of"), F.col("_top").alias("_digest"))
    n_groups = sizes.count()
    ranked = positions(subroots.withColumn("_group", F.lit("")), "_group", ["_of"], "_position")
    above = _grown(ranked.withColumn("_nodes", F.lit(n_groups).cast("long")), n_groups, scratch, "subroots")
    above = scratch.keep(above.select(F.col("_of").alias("_group"), F.col("_top").alias("root"),
                                      F.col("_siblings").alias("_higher")), "roots")
    return (below.join(bounded_broadcast(above), "_group")
            .select(*leaves.columns, F.col("_top").alias("subroot"), "root",
                    F.concat("_siblings", "_higher").alias("siblings")))


def verify_documents(docs: DataFrame, received: Mapping[str, str]) -> DataFrame:
    """Seals ``docs`` and checks each one as it was received, against the root.

    ``received`` maps a field to the column that holds its value on arrival;
    the other fields arrived as they are.  One row for each document, also for
    repeated and null ids: ``doc_id``, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256``, ``folded_root`` (from the received record and the sealed
    siblings) and ``verified``.
    """
    arrived = record_digest(*(F.col(received.get(f, f)) for f in FIELDS))
    differs = F.lit(False)
    for field, column in received.items():
        differs = differs | ~F.col(field).eqNullSafe(F.col(column))
    leaves = (docs.select("doc_id", "lang", record_digest(*(F.col(f) for f in FIELDS)).alias("leaf"),
                          F.when(differs, arrived).alias("_arrived")))
    sealed = seal(leaves)
    found = sealed.withColumn("folded_root", folded(F.coalesce("_arrived", "leaf"), F.col("siblings")))
    return found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("siblings")).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
