"""Hourly emotion totals per project by posting time, with a watermark.

Scoring needs a join and a grouping per micro-batch, so the window
aggregation cannot be a plain streaming ``groupBy(window(...))`` over
scored rows.  Instead each micro-batch, in ``foreachBatch``:

1. parses and scores its posts (latest message per post id in the batch);
2. drops posts whose posting time is older than the watermark, which is
   the latest posting time seen in *earlier* batches minus ``delay`` (a
   post without a readable time is kept, so that it replaces an earlier
   version, and left out of the totals);
3. writes the survivors to a keyed table of post contributions
   (project, tweet_id) -> (hour, scores), last write wins, idempotent per
   batch.

Totals per (project, hour) are a grouping over the current contributions,
so a redelivered post counts once and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodlake.operators import messages as M
from moodlake.operators.joins import materialize, scratch_scope
from moodlake.operators.scoring import Scorer, score_columns
from moodlake.plans.common import POST_KEY, Inputs
from moodlake.sinks.keyed import LAST, ORDER, KeyedTable
from moodlake.streaming.live import StreamPaths, live_order
from moodlake.streaming.topics import read_topic_files

WRITER = "windows"


def contributions_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, "hourly_contributions", ["tweet_id"], LAST)


def start_hourly_emotions(stream: DataFrame, scorer: Scorer, paths: StreamPaths,
                          delay_seconds: int = 6 * 3600) -> StreamingQuery:
    table = contributions_table(stream.sparkSession, paths.tables)

    def handle(batch: DataFrame, batch_id: int) -> None:
        posts = M.latest_posts(batch, {"created": M.created_at(F.col("fields"))})
        posts = posts.withColumn(ORDER, live_order())
        before = table.log_without(WRITER, batch_id)
        if before is not None:
            seen = before.where(F.col("batch") < batch_id).agg(F.max("created")).first()[0]
            if seen is not None:
                limit = F.lit(seen) - F.expr(f"INTERVAL {delay_seconds} SECONDS")
                posts = posts.where(F.col("created").isNull() | (F.col("created") >= limit))
        with scratch_scope(batch.sparkSession):
            posts = materialize(posts)
            scored = scorer.score(posts.select(*POST_KEY, "tweet_text", "created", ORDER),
                                  POST_KEY)
            table.write(scored.withColumn("hour", M.utc_hour(F.col("created"))),
                        WRITER, batch_id)

    return (stream.writeStream.queryName("hourly_emotions").foreachBatch(handle)
            .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start())


def hourly_totals(contributions: DataFrame) -> DataFrame:
    """Totals per (project, hour); posts whose latest version has no readable time are left out."""
    sums = [F.sum(c).cast("bigint").alias(c) for c in score_columns()]
    timed = contributions.where(F.col("hour").isNotNull())
    return timed.groupBy("project", "hour").agg(F.count("*").alias("n_posts"), *sums)


def emotion_windows_stream(spark: SparkSession, base: str, delay_seconds: int = 6 * 3600,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Runs the hourly-totals stream over the messages topic and returns the totals."""
    inp = Inputs(spark, base)
    paths = StreamPaths.fresh(spark, "hourly-emotions")
    stream = read_topic_files(spark, f"{base}/messages.parquet", files_per_trigger)
    start_hourly_emotions(stream, inp.scorer, paths, delay_seconds).awaitTermination()
    return hourly_totals(contributions_table(spark, paths.tables).current())
