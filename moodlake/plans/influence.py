"""Influence of authors over chains of reposts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.operators import messages as M
from moodlake.operators.joins import materialize, materialize_bucketed
from moodlake.plans.common import Inputs

#: The share of its influence that an author passes on to those it reposts.
PASSED_ON = 0.85
#: Largest relative error of an author's influence.
TOLERANCE = 5e-4


def reposted_user_id(fields: Column) -> Column:
    """The author of the post that a message reposts, as exact text, or null."""
    return F.from_json(fields["retweeted_status"], "user struct<id: string>")["user"]["id"]


def ranked_authors(links: DataFrame, authors: DataFrame, passed_on: float = PASSED_ON,
                   tolerance: float = TOLERANCE) -> DataFrame:
    """``author_id, influence`` for all ``authors``; ``links`` are distinct (source, target) pairs.

    Authors without links spread their influence over everybody, which only
    scales all values alike.  So the values are found without them, as the sum
    of what reaches an author over chains of 0, 1, 2, ... links, and scaled to
    add up to 1.  Each step keeps the authors' table bucketed, and shuffles
    one partial sum for each link's target.

    With ``r`` the largest share that the last step added to a value and
    ``y`` the largest value, later steps add less than ``r * y`` to any value
    in proportion; the steps stop when that is within ``tolerance``.
    """
    n_links = links.groupBy("source").agg(F.count("*").alias("_n"))
    shares = materialize_bucketed(links.join(n_links, "source").select(
        F.col("source").alias("author_id"), "target", (F.lit(passed_on) / F.col("_n")).alias("_share")), ["author_id"])
    one = F.lit(1.0)
    reached = materialize_bucketed(authors.select("author_id", one.alias("_total"), one.alias("_step")), ["author_id"])
    while True:
        step = (shares.join(reached.where(F.col("_step") > 0), "author_id")
                .groupBy(F.col("target").alias("author_id")).agg(F.sum(F.col("_share") * F.col("_step")).alias("_new")))
        new = F.coalesce("_new", F.lit(0.0))
        reached = materialize_bucketed(reached.join(step, "author_id", "left").select(
            "author_id", (F.col("_total") + new).alias("_total"), new.alias("_step")), ["author_id"])
        added, largest, total = reached.agg(F.max(F.col("_step") / F.col("_total")), F.max("_total"), F.sum("_total")).first()
        if not added or added * largest <= tolerance:
            return reached.select("author_id", (F.col("_total") / F.lit(total)).alias("influence"))


def repost_influence(spark: SparkSession, base: str) -> DataFrame:
    """Every author's influence and how often live posts repost the author."""
    posts = materialize(M.latest_posts(Inputs(spark, base).messages(), {
        "source": M.user_id(F.col("fields")), "target": reposted_user_id(F.col("fields"))}).select("source", "target"))
    pairs = posts.groupBy("source", "target").agg(F.count("*").alias("n"))
    links = pairs.where("source is not null and target is not null and source != target").select("source", "target")
    counts = pairs.where("target is not null").groupBy(F.col("target").alias("author_id")).agg(F.sum("n").alias("n_reposts"))
    authors = (pairs.select(F.explode(F.array("source", "target")).alias("author_id"))
               .where(F.col("author_id").isNotNull()).distinct())
    ranked = ranked_authors(links, authors).join(counts, "author_id", "left")
    return ranked.select("author_id", "influence", F.coalesce("n_reposts", F.lit(0)).alias("n_reposts"))
