"""Full-text search over classified posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlake.operators.joins import bounded_broadcast, materialize, materialize_bucketed
from moodlake.operators.normalize import tokens
from moodlake.plans.common import POST_KEY, Inputs
from moodlake.plans.merged import merged_emotion_writes
from moodlake.plans.tracking import track_terms

#: How fast repeats of a token stop counting, and how much long posts lose.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def search(posts: DataFrame, terms: DataFrame, size: int) -> DataFrame:
    """The ``size`` best posts of a project for each of its terms, by BM25.

    ``posts`` has project, tweet_id and tweet_text, ``terms`` project and
    term.  A post matches if it holds any token of the term, whatever the
    case.  Texts are tokenised once; from there on only occurrences of
    searched tokens are shuffled, and ranking drops a term's weaker posts
    before they leave their task.
    """
    lowered = F.transform(tokens(F.col("tweet_text")), lambda t: F.lower(t))
    tokenized = posts.select(*POST_KEY, lowered.alias("_tokens")).where(F.size("_tokens") > 0)
    wanted = materialize(terms.select("project", "term", F.explode(F.array_distinct(
        F.transform(tokens(F.col("term")), lambda t: F.lower(t)))).alias("token")))
    searched = bounded_broadcast(wanted.select("project", "token").distinct())
    sizes = tokenized.groupBy("project").agg(F.count("*").alias("_posts"), F.avg(F.size("_tokens")).alias("_mean"))
    occurrences = (tokenized.select(*POST_KEY, F.size("_tokens").alias("_length"), F.explode("_tokens").alias("token"))
                   .join(searched, ["project", "token"]))
    found = materialize(occurrences.groupBy(*POST_KEY, "token", "_length").agg(F.count("*").alias("_times")))
    holding = found.groupBy("project", "token").agg(F.count("*").alias("_holding"))
    rarity = F.log(1 + (F.col("_posts") - F.col("_holding") + 0.5) / (F.col("_holding") + 0.5))
    weights = materialize(holding.join(sizes, "project").select("project", "token", "_mean", rarity.alias("_rarity")))
    length = SATURATION * (1 - LENGTH_WEIGHT) + SATURATION * LENGTH_WEIGHT * F.col("_length") / F.col("_mean")
    weight = F.col("_rarity") * (SATURATION + 1) * F.col("_times") / (F.col("_times") + length)
    scored = (found.join(bounded_broadcast(weights), ["project", "token"])
              .select(*POST_KEY, "token", weight.alias("_weight"))
              .join(bounded_broadcast(wanted), ["project", "token"])
              .groupBy("project", "term", "tweet_id").agg(F.round(F.sum("_weight"), 6).alias("score")))
    best = Window.partitionBy("project", "term").orderBy(F.desc("score"), "tweet_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)


def search_posts(spark: SparkSession, base: str, size: int = 10) -> DataFrame:
    """For each track term of a project, the most relevant of its live and archived posts."""
    inp = Inputs(spark, base)
    posts = materialize_bucketed(merged_emotion_writes(inp).select(*POST_KEY, "tweet_text"), POST_KEY)
    top = bounded_broadcast(materialize(search(posts, track_terms(inp.projects()), size)))
    return posts.join(top, list(POST_KEY)).select("project", "term", "rank", "tweet_id", "tweet_text", "score")
