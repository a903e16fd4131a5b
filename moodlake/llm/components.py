"""Connected components of a link table by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.llm.scratch import Scratch


def _large_star(links: DataFrame) -> DataFrame:
    """Hangs each node's larger neighbours on the smallest node around it."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hangs each node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = (links.join(least, "high").where("low != least")
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.union(least.select("high", "least")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")),
                           F.expr("count_if(low is null)")).first())


def connected_components(links: DataFrame, scratch: Scratch, label: str = "star") -> DataFrame:
    """``node, component`` for every node of ``links``; a component is its smallest node.

    ``links`` has two columns of one comparable type; direction, repeats and
    links of a node with itself don't matter, and links with a null end are
    ignored.  A node only linked with itself isn't returned.  Every round
    keeps at most as many links as there are, minima are pre-aggregated
    before they are shuffled, and no neighbourhood is gathered in one place.
    Each round's links are written to the scratch folder.
    """
    a, b = links.columns
    current = scratch.keep(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(),
        f"{label}-0")
    state, round_ = _state(current), 0
    while state[0]:
        following = scratch.keep(_small_star(_large_star(current)), f"{label}-{round_ + 1}")
        scratch.drop(f"{label}-{round_}")
        current, before, round_ = following, state, round_ + 1
        state = _state(current)
        if state == before:
            break
    roots = current.select(F.col("low").alias("node")).distinct()
    return (current.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
