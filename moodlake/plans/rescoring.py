"""Moving the emotion tables to another lexicon without scoring every post again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake import EMOTIONS
from moodlake.operators.joins import bounded_broadcast, materialize, materialize_bucketed
from moodlake.operators.normalize import TextNormalizer, token_rows
from moodlake.operators.scoring import score_columns
from moodlake.plans.common import POST_KEY, Inputs
from moodlake.plans.merged import merged_emotion_writes
from moodlake.plans.scored import word_rows
from moodlake.session import new_run_dir
from moodlake.sinks.collections import RESCORED, by_time, emotions_table
from moodlake.sinks.keyed import ORDER

WRITER = "rescore_normalized_lexicon"


def normalized_lexicon(lexicon: DataFrame, normalizer: TextNormalizer) -> DataFrame:
    """The lexicon with its words normalised like texts, so that ``happy`` matches.

    Words that give no normalised word, or several, are left out.  Words that
    become equal are merged; an emotion is flagged if any of them has it.
    """
    occurrences = token_rows(lexicon, ["word"], "word").withColumnRenamed("word", "listed")
    words = normalizer.occurrence_words(occurrences, normalizer.word_map(occurrences.select("token").distinct()))
    single = words.groupBy("listed").agg(F.count("*").alias("n"), F.min("word").alias("word")).where("n = 1")
    return (lexicon.withColumnRenamed("word", "listed").join(single, "listed")
            .groupBy("word").agg(*(F.max(e).alias(e) for e in EMOTIONS)))


def lexicon_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What one occurrence of a word adds to each score under ``new``, beyond what ``old`` gave."""
    scores = score_columns()

    def side(lexicon: DataFrame, name: str) -> DataFrame:
        return lexicon.select("word", F.struct(*EMOTIONS, F.lit(1).alias("n_matched")).alias(name))
    zero = F.lit(0)
    both = side(old, "old").join(side(new, "new"), "word", "full_outer")
    changes = both.select("word", *((F.coalesce(F.col("new")[s], zero) - F.coalesce(F.col("old")[s], zero)).alias(s)
                                    for s in scores))
    return changes.where(" or ".join(f"{s} != 0" for s in scores))


def word_index(inp: Inputs, posts: DataFrame) -> DataFrame:
    """``word, project, tweet_id, n``: in which posts each normalised word occurs, and how often.

    The rows lie in the order of the words, so that a reader who looks for a
    few words skips the rest by the files' statistics.
    """
    index = word_rows(inp, posts).groupBy("word", *POST_KEY).agg(F.count("*").alias("n"))
    return materialize(index.repartitionByRange("word", *POST_KEY).sortWithinPartitions("word"))


def score_changes(index: DataFrame, changes: DataFrame) -> DataFrame:
    """By how much each post's scores change; posts without a changed word aren't read."""
    hits = index.join(bounded_broadcast(materialize(changes)), "word")
    return hits.groupBy(*POST_KEY).agg(*(F.sum(F.col(s) * F.col("n")).cast("long").alias(s) for s in score_columns()))


def rescore_normalized_lexicon(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Scores the merged emotion tables with the normalised lexicon; returns and writes the posts that change."""
    inp, scores = Inputs(spark, base), score_columns()
    posts = materialize_bucketed(merged_emotion_writes(inp), POST_KEY)
    table = emotions_table(spark, root or new_run_dir(spark, "rescore"))
    table.write(inp.scorer.score(posts, POST_KEY), "merged", 0)
    lexicon = inp.lexicon.select("word", *EMOTIONS)
    changes = lexicon_changes(lexicon, normalized_lexicon(lexicon, inp.normalizer))
    changed = score_changes(word_index(inp, posts), changes).where(" or ".join(f"{s} != 0" for s in scores))
    changed = changed.select(*POST_KEY, F.struct(*scores).alias("_by"))
    before = table.log().where(F.col("writer") == "merged")
    new = materialize(before.join(changed, list(POST_KEY)).select(
        *POST_KEY, "tweet_text", "source", ORDER, *((F.col(s) + F.col("_by")[s]).alias(s) for s in scores),
        F.col("n_matched").alias("old_matched")))
    # A rescored post takes the place of the write that it was scored from, and of no later one.
    order = by_time(F.col(ORDER)["t"], RESCORED, F.col(ORDER)["a"], F.col(ORDER)["b"])
    table.write(new.withColumn(ORDER, order), WRITER, 0)
    return new.select(*POST_KEY, *scores, "old_matched")
