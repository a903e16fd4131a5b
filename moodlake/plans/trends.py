"""Reports that compare posts with what is usual: emotion spikes, words for the lexicon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlake import EMOTIONS
from moodlake.operators import messages as M
from moodlake.operators.joins import materialize_bucketed
from moodlake.plans.common import POST_KEY, Inputs
from moodlake.plans.scored import live_posts, scored_live_posts, word_rows


def _carrying() -> list[Column]:
    """Per emotion, the number of posts with at least one word that carries it."""
    return [F.count_if(F.col(e) >= 1).alias(e) for e in EMOTIONS]


def emotion_spike_alerts(spark: SparkSession, base: str, hours: int = 168, least: float = 3.0) -> DataFrame:
    """Hours in which far more posts of a project carry an emotion than in the ``hours`` before.

    ``usual`` is the share of earlier posts that carry it (with one carrying
    and one other post added), ``score`` how many standard deviations the
    hour lies above it.  The window runs over hourly counts, not posts.
    """
    scored = scored_live_posts(Inputs(spark, base), {"created": M.created_at(F.col("fields"))})
    hourly = (scored.where(F.col("created").isNotNull())
              .groupBy("project", M.utc_hour(F.col("created")).alias("hour"))
              .agg(F.count("*").alias("n_posts"), *_carrying()))
    before = Window.partitionBy("project").orderBy(F.unix_seconds("hour")).rangeBetween(-hours * 3600, -1)
    hourly = hourly.select("*", F.sum("n_posts").over(before).alias("earlier_posts"),
                           *[F.sum(e).over(before).alias(f"earlier_{e}") for e in EMOTIONS])
    each = F.explode(F.array(*[
        F.struct(F.lit(e).alias("emotion"), F.col(e).alias("n_carrying"), F.col(f"earlier_{e}").alias("earlier"))
        for e in EMOTIONS]))
    rows = (hourly.select("project", "hour", "n_posts", "earlier_posts", each.alias("e"))
            .where(F.col("earlier_posts").isNotNull()))
    usual = (F.col("e.earlier") + 1) / (F.col("earlier_posts") + 2)
    rows = rows.select("project", "hour", "e.emotion", "n_posts", "e.n_carrying", usual.alias("usual"))
    expected = F.col("n_posts") * F.col("usual")
    score = (F.col("n_carrying") - expected) / F.sqrt(expected * (1 - F.col("usual")))
    return rows.withColumn("score", score).where(F.col("score") >= least)


def suggest_lexicon_entries(spark: SparkSession, base: str, evidence: float = 10.83) -> DataFrame:
    """Emotions for words that the lexicon lacks, from the posts that hold them.

    ``lift`` is how much more often posts with the word carry the emotion than
    all posts do; ``evidence`` is the log-likelihood ratio of the two by two
    table of posts (10.83: one chance in a thousand without a connection).
    """
    inp = Inputs(spark, base)
    posts = live_posts(inp)
    scored = materialize_bucketed(inp.scorer.score(posts, POST_KEY).select(*POST_KEY, *EMOTIONS), POST_KEY)
    words = (word_rows(inp, posts).join(inp.scorer.lexicon_side().select("word"), "word", "left_anti")
             .select(*POST_KEY, "word").distinct())
    per_word = words.join(scored, list(POST_KEY)).groupBy("word").agg(F.count("*").alias("n_posts"), *_carrying())
    # One row of eleven counts.
    totals = scored.agg(F.count("*").alias("all"), *_carrying()).first()
    each = F.explode(F.array(*[
        F.struct(F.lit(e).alias("emotion"), F.col(e).alias("n_carrying"), F.lit(totals[e]).alias("carrying"))
        for e in EMOTIONS]))
    rows = per_word.select("word", "n_posts", each.alias("e")).select("word", "e.emotion", "n_posts", "e.n_carrying",
                                                                      "e.carrying")
    n, with_word, both, carrying = F.lit(float(totals["all"])), F.col("n_posts"), F.col("n_carrying"), F.col("carrying")

    def part(count: Column, row: Column, column: Column) -> Column:
        return F.when(count > 0, count * F.ln(count * n / (row * column))).otherwise(0.0)

    ratio = 2 * (part(both, with_word, carrying) + part(with_word - both, with_word, n - carrying)
                 + part(carrying - both, n - with_word, carrying)
                 + part(n - with_word - carrying + both, n - with_word, n - carrying))
    return (rows.where(carrying > 0)
            .select("word", "emotion", "n_posts", "n_carrying",
                    ((both / with_word) / (carrying / n)).alias("lift"), ratio.alias("evidence"))
            .where((F.col("lift") > 1) & (F.col("evidence") >= evidence)))
