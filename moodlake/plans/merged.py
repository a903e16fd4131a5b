"""Jobs that combine the live and archive sides of a project."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.operators import messages as M
from moodlake.operators.joins import materialize_bucketed
from moodlake.operators.scoring import score_columns
from moodlake.plans.common import POST_KEY, Inputs
from moodlake.plans.uploads import accepted_archive_records, stored_keys
from moodlake.sinks.collections import ARCHIVED, LIVE, by_time
from moodlake.sinks.keyed import LAST, ORDER, resolve


def merged_emotion_writes(inp: Inputs) -> DataFrame:
    """Last live and last archive write per key, in one comparable write order.

    Live writes are ordered (timestamp, live, partition, offset), archive
    writes (arrived, archive, upload_id, record); live wins ties on time.
    """
    live = M.latest_posts(inp.messages()).select(
        *POST_KEY, "tweet_text", F.lit("online").alias("source"),
        by_time(F.col("timestamp"), LIVE, F.col("partition"), F.col("offset")).alias(ORDER))
    archived = accepted_archive_records(inp).select(
        *POST_KEY, "tweet_text", F.lit("offline").alias("source"),
        by_time(F.col("arrived"), ARCHIVED, F.col("upload_id"), F.col("record")).alias(ORDER))
    return resolve(live.unionByName(archived), POST_KEY, LAST)


def merged_emotion_table(spark: SparkSession, base: str) -> DataFrame:
    """Each project's emotion table when live and archive classifiers both write to it."""
    inp = Inputs(spark, base)
    posts = materialize_bucketed(merged_emotion_writes(inp), POST_KEY)
    scored = inp.scorer.score(posts, POST_KEY)
    return scored.select(*POST_KEY, "tweet_text", "source", *score_columns())


def reconcile_raw_and_scores(spark: SparkSession, base: str) -> DataFrame:
    """Live post keys archived without a score, or scored without an archived copy."""
    inp = Inputs(spark, base)
    posts = M.usable_posts(inp.messages())
    archived_ids = posts.where(F.map_contains_key(F.col("fields"), "id")).select(*POST_KEY)
    raw = archived_ids.unionByName(stored_keys(inp.store_writes(), "raw_online_")).distinct()
    scored = posts.select(*POST_KEY).distinct()
    both = (raw.withColumn("__raw", F.lit(True))
            .join(scored.withColumn("__scored", F.lit(True)), list(POST_KEY), "full_outer"))
    side = (F.when(F.col("__scored").isNull(), F.lit("raw_only"))
             .when(F.col("__raw").isNull(), F.lit("scored_only")))
    return both.select(*POST_KEY, side.alias("side")).where(F.col("side").isNotNull())
