"""Jobs over the scored live posts: the latest usable message per
(project, tweet_id), normalised and scored against the lexicon.

The post table is materialised once per job because the scorer reads it
twice (vocabulary pass, then the hit join).  It comes out of a keyed
aggregate, so it is hash-partitioned by (project, tweet_id) and the
per-post sums and joins that follow need no further exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlake import EMOTIONS
from moodlake.operators import messages as M
from moodlake.operators.joins import lookup_join, materialize, materialize_bucketed
from moodlake.operators.normalize import remove_stop_words, stem_vocabulary, lemma_of, token_rows
from moodlake.operators.scoring import score_columns
from moodlake.plans.common import POST_KEY, Inputs

SCORED_COLUMNS = ["project", "tweet_id", "tweet_text", *score_columns()]


def live_posts(inp: Inputs, extra: dict[str, Column] | None = None) -> DataFrame:
    """Latest usable post per (project, tweet_id), written once to the checkpoint folder."""
    return materialize_bucketed(M.latest_posts(inp.messages(), extra), POST_KEY)


def scored_live_posts(inp: Inputs, extra: dict[str, Column] | None = None) -> DataFrame:
    return inp.scorer.score(live_posts(inp, extra), POST_KEY)


def classify_messages(spark: SparkSession, base: str) -> DataFrame:
    """Batch form of the live classifier: one scored row per (project, tweet_id)."""
    return scored_live_posts(Inputs(spark, base)).select(*SCORED_COLUMNS)


def emotion_record(spark: SparkSession, base: str) -> DataFrame:
    """Each scored post as the flat string map the emotion collection stores."""
    scored = scored_live_posts(Inputs(spark, base))
    pairs = [F.lit("tweet_id"), F.col("tweet_id"), F.lit("tweet_text"), F.col("tweet_text")]
    for e in EMOTIONS:
        pairs += [F.lit(e), F.col(e).cast("string")]
    return scored.select("project", "tweet_id", F.create_map(*pairs).alias("record"))


def zero_fill(spark: SparkSession, base: str) -> DataFrame:
    """Scored posts without any lexicon word; every count is zero."""
    return (scored_live_posts(Inputs(spark, base)).where(F.col("n_matched") == 0)
            .select(*SCORED_COLUMNS))


# ------------------------------------------------------------ text stages

def tokenize(spark: SparkSession, base: str) -> DataFrame:
    """Token occurrences of each scored post, numbered from 0, case kept."""
    posts = live_posts(Inputs(spark, base))
    return token_rows(posts, POST_KEY).select("project", "tweet_id",
                                              F.col("pos").cast("int"), "token")


def remove_stop_words_job(spark: SparkSession, base: str) -> DataFrame:
    """Token occurrences without exact stop words; positions keep the token numbering."""
    inp = Inputs(spark, base)
    occ = token_rows(live_posts(inp), POST_KEY)
    kept = remove_stop_words(occ, inp.normalizer.join_sides()[0], checked=True)
    return kept.select("project", "tweet_id", F.col("pos").cast("int"), "token")


def _vocabulary(inp: Inputs) -> DataFrame:
    occ = token_rows(live_posts(inp), POST_KEY)
    return remove_stop_words(occ.select("token").distinct(), inp.normalizer.join_sides()[0],
                             checked=True)


def stem_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Porter stem of every distinct non-stop-word token of the scored posts."""
    return stem_vocabulary(_vocabulary(Inputs(spark, base)))


def lemmatize_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Noun lemma of every distinct stem of the scored posts."""
    inp = Inputs(spark, base)
    stems = stem_vocabulary(_vocabulary(inp)).select("stem").distinct()
    _, nouns, exc = inp.normalizer.join_sides()
    return lemma_of(stems, nouns, exc, "stem", checked=True)


def word_rows(inp: Inputs, posts: DataFrame) -> DataFrame:
    """One row per normalised word occurrence: post key, token ``pos``, ``word``."""
    occ = token_rows(posts, POST_KEY)
    vocab = occ.select("token").distinct()
    wmap = materialize(inp.normalizer.word_map(vocab).select("token", "word"))
    return lookup_join(occ, wmap, "token", inp.normalizer.max_broadcast_rows).drop("token")


def _word_lists(inp: Inputs, posts: DataFrame) -> DataFrame:
    """Post key and its ordered word list; posts without words get an empty list."""
    words = (word_rows(inp, posts).groupBy(*POST_KEY)
             .agg(F.sort_array(F.collect_list(F.struct("pos", "word"))).alias("w")))
    lists = words.select(*POST_KEY, F.transform("w", lambda x: x["word"]).alias("words"))
    joined = posts.select(*POST_KEY).join(lists, list(POST_KEY), "left")
    empty = F.array().cast("array<string>")
    return joined.select(*POST_KEY, F.coalesce("words", empty).alias("words"))


def normalize_text(spark: SparkSession, base: str) -> DataFrame:
    """Each scored post's ordered list of normalised words (empty when it has none)."""
    inp = Inputs(spark, base)
    return _word_lists(inp, live_posts(inp))


def lexicon_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Every lexicon hit among a post's words; ``pos`` indexes the word list."""
    inp = Inputs(spark, base)
    lists = _word_lists(inp, live_posts(inp))
    occ = lists.select(*POST_KEY, F.posexplode("words").alias("pos", "word"))
    lex = inp.scorer.lexicon_side()
    return (occ.join(lex, "word")
            .select(*POST_KEY, F.col("pos").cast("int"), "word", *EMOTIONS))


# ------------------------------------------------------------- analytics

def _totals(scored: DataFrame, keys: list[str]) -> DataFrame:
    sums = [F.sum(c).cast("bigint").alias(c) for c in score_columns()]
    return scored.groupBy(*keys).agg(F.count("*").alias("n_posts"), *sums)


def author_emotion_totals(spark: SparkSession, base: str) -> DataFrame:
    """Totals per author (``user.id``); a hot author is combined map-side."""
    scored = scored_live_posts(Inputs(spark, base), {"author_id": M.user_id(F.col("fields"))})
    scored = scored.where(F.col("author_id").isNotNull())
    sums = [F.sum(c).cast("bigint").alias(c) for c in score_columns()]
    return (scored.groupBy("author_id")
            .agg(F.count("*").alias("n_posts"),
                 F.count_distinct("project").alias("n_projects"), *sums))


def hashtag_emotions(spark: SparkSession, base: str) -> DataFrame:
    """Emotion totals per project and lower-cased hashtag, each hashtag once per post."""
    scored = scored_live_posts(Inputs(spark, base), {"tags": M.hashtags(F.col("fields"))})
    tagged = scored.select("*", F.explode("tags").alias("hashtag"))
    return _totals(tagged, ["project", "hashtag"])


def language_emotion_totals(spark: SparkSession, base: str) -> DataFrame:
    """Emotion totals per project and declared post language (null forms its own group)."""
    scored = scored_live_posts(Inputs(spark, base), {"lang": M.top_level_lang(F.col("fields"))})
    return _totals(scored, ["project", "lang"])


def hourly_project_emotions(spark: SparkSession, base: str) -> DataFrame:
    """Emotion totals per project and UTC hour of posting; posts without a readable time are left out."""
    scored = scored_live_posts(Inputs(spark, base), {"created": M.created_at(F.col("fields"))})
    hourly = (scored.where(F.col("created").isNotNull())
              .withColumn("hour", M.utc_hour(F.col("created"))))
    return _totals(hourly, ["project", "hour"])


def approx_score_quantiles(spark: SparkSession, base: str,
                           quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Per project, approximate quantiles of ``n_matched`` (rank error 1e-4).

    percentile_approx keeps a bounded sketch per group and merges partials.
    """
    scored = scored_live_posts(Inputs(spark, base))
    qs = F.array(*[F.lit(q) for q in quantiles])
    per = scored.groupBy("project").agg(
        F.percentile_approx("n_matched", qs, 10_000).alias("values"))
    z = F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))
    return per.select("project", F.explode(z).alias("z")).select(
        "project", F.col("z.q").alias("q"), F.col("z.value").cast("bigint").alias("value"))


def heavy_hitter_words(spark: SparkSession, base: str, support: float = 0.001) -> DataFrame:
    """Words making up at least ``support`` of all normalised word occurrences.

    Counts are exact: word counts are combined map-side, so the shuffle is one
    row per (word, map task), and the total is a scalar subquery.
    """
    inp = Inputs(spark, base)
    words = word_rows(inp, live_posts(inp))
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return (counts.where(F.col("n") >= total * F.lit(support))
            .select("word", F.col("n").cast("double").alias("est_count")))


def top_emotion_words(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """For each project and emotion, the k lexicon words contributing most often.

    A ranking window runs per (project, emotion) over distinct words, so a
    window partition holds at most one row per lexicon word.
    """
    inp = Inputs(spark, base)
    hits = inp.scorer.hits(live_posts(inp), POST_KEY)
    flags = F.array(*[F.struct(F.lit(e).alias("emotion"), F.col(e).alias("flag"))
                      for e in EMOTIONS])
    per = (hits.select("project", "word", F.explode(flags).alias("f"))
           .where(F.col("f.flag") == 1)
           .groupBy("project", F.col("f.emotion").alias("emotion"), "word")
           .agg(F.count("*").alias("occurrences")))
    w = Window.partitionBy("project", "emotion").orderBy(F.desc("occurrences"), F.asc("word"))
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("project", "emotion", F.col("rank").cast("int"), "word", "occurrences"))


def unmatched_vocabulary(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The k most frequent normalised words missing from the lexicon.

    The top-k is a per-partition top-k merged on the driver (k rows each).
    """
    inp = Inputs(spark, base)
    words = word_rows(inp, live_posts(inp))
    lex = inp.scorer.lexicon_side().select("word")
    missing = words.join(lex, "word", "left_anti")
    per_post = missing.groupBy(*POST_KEY, "word").agg(F.count("*").alias("n"))
    per_word = per_post.groupBy("word").agg(F.sum("n").cast("bigint").alias("occurrences"),
                                            F.count("*").alias("n_posts"))
    top = per_word.orderBy(F.desc("occurrences"), F.asc("word")).limit(k)
    w = Window.orderBy(F.desc("occurrences"), F.asc("word"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "word", "occurrences", "n_posts")


def lexicon_coverage_by_project(spark: SparkSession, base: str) -> DataFrame:
    """Per project: posts, words, matched words, their ratio and posts without a match."""
    inp = Inputs(spark, base)
    posts = live_posts(inp)
    scored = inp.scorer.score(posts, POST_KEY)
    n_words = word_rows(inp, posts).groupBy(*POST_KEY).agg(F.count("*").alias("n_words"))
    per_post = scored.join(n_words, list(POST_KEY), "left")
    out = per_post.groupBy("project").agg(
        F.count("*").alias("n_posts"),
        F.coalesce(F.sum("n_words"), F.lit(0)).cast("bigint").alias("n_words"),
        F.sum("n_matched").cast("bigint").alias("n_matched"),
        F.count_if(F.col("n_matched") == 0).alias("n_unmatched_posts"))
    coverage = F.when(F.col("n_words") > 0, F.col("n_matched") / F.col("n_words"))
    return out.select("project", "n_posts", "n_words", "n_matched",
                      coverage.cast("double").alias("coverage"), "n_unmatched_posts")
