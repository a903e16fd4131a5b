"""Structured Streaming jobs over live message topics.

Each job reads a topic stream and handles every micro-batch in
``foreachBatch`` with the same ``DataFrame -> DataFrame`` functions as the
batch jobs, writing into keyed tables (``moodlake.sinks.keyed``).  Writes
are idempotent per batch id and the query keeps a checkpoint, so a
restart resumes after the last committed batch and a replayed batch
changes nothing.  Scoring needs a join and a grouping per batch, which is
why it runs inside ``foreachBatch`` rather than as a stateful stream.
"""

from __future__ import annotations

from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodlake.operators import messages as M
from moodlake.operators.joins import bounded_broadcast, materialize, scratch_scope
from moodlake.operators.scoring import Scorer
from moodlake.operators.sequence import positions
from moodlake.plans.common import POST_KEY, Inputs
from moodlake.plans.scored import SCORED_COLUMNS
from moodlake.plans.store import store_documents
from moodlake.plans.tracking import track_terms, tracked_messages
from moodlake.session import new_run_dir
from moodlake.sinks.collections import (ADDED, LIVE, TRACKED, by_rank, by_time, emotions_table, raw_online_table,
                                        seed_raw_online, tracked_table)
from moodlake.sinks.keyed import FIRST, LAST, ORDER, KeyedTable, resolve
from moodlake.sources.tables import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from moodlake.streaming.topics import read_topic_files

# Tables record which job made a write.
ONLINE_WRITER = "classify_message_stream"
ARCHIVE_WRITER = "archive_message_stream"
PUBLISHER = "publish_tracked"
#: Messages of a micro-batch that one task handles after a shuffle.
TASK_MESSAGES = 100_000


@dataclass
class StreamPaths:
    """Where a job keeps its tables and its stream checkpoint."""
    tables: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "StreamPaths":
        root = new_run_dir(spark, label)
        return cls(tables=f"{root}/tables", checkpoint=f"{root}/checkpoint")


def quarantine_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, "quarantine", ["topic", "partition", "offset"], FIRST)


def live_order() -> F.Column:
    """Write order shared by both classifiers: time, live before archive on ties."""
    return by_time(F.col("timestamp"), LIVE, F.col("partition"), F.col("offset"))


def _start(stream: DataFrame, fn, checkpoint: str, name: str) -> StreamingQuery:
    return (stream.writeStream.queryName(name).foreachBatch(fn)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def quarantine(batch: DataFrame) -> DataFrame:
    """Messages that cannot become a stored post, with the reason and their bytes.

    ``batch`` may already carry ``payload`` and ``fields``.
    """
    parsed = batch if "fields" in batch.columns else M.with_fields(batch)
    reason = M.reject_reason(F.col("payload"), F.col("fields"))
    return (parsed.where(reason.isNotNull())
            .select(M.project_of(F.col("topic")).alias("project"), "topic", "partition", "offset",
                    reason.alias("reason"), F.col("value").alias("payload"),
                    F.struct(F.col("timestamp"), F.col("partition"), F.col("offset")).alias(ORDER)))


def parsed_messages(batch: DataFrame) -> DataFrame:
    """A batch with ``payload`` and ``fields``, parsed once.

    Kept as a table and not in memory: a topic file may hold all its messages
    in one row group, which one task would cache and read back whole, while
    several tasks share the files of a table.
    """
    return materialize(M.with_fields(batch))


def deal_by_size(parsed: DataFrame) -> None:
    """Lets shuffles of a micro-batch begin with as many partitions as its messages ask for.

    The session is the stream's own; small partitions are put together again.
    """
    conf = parsed.sparkSession.conf
    tasks = max(int(conf.get("spark.sql.shuffle.partitions")), -(-parsed.count() // TASK_MESSAGES))
    conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", tasks)


# ------------------------------------------------------------- classifier

def start_classify_messages(stream: DataFrame, scorer: Scorer, paths: StreamPaths) -> StreamingQuery:
    emotions = emotions_table(stream.sparkSession, paths.tables)
    rejects = quarantine_table(stream.sparkSession, paths.tables)

    def handle(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            parsed = parsed_messages(batch)
            deal_by_size(parsed)
            rejects.write(quarantine(parsed), ONLINE_WRITER, batch_id)
            posts = materialize(M.latest_posts(parsed).withColumn(ORDER, live_order()))
            scored = scorer.score(posts.withColumn("source", F.lit("online")), POST_KEY)
            emotions.write(scored, ONLINE_WRITER, batch_id)

    return _start(stream, handle, paths.checkpoint, "classify_messages")


def classify_message_stream(spark: SparkSession, base: str) -> DataFrame:
    """Runs the live classifier over the messages topic and returns its emotion table."""
    inp = Inputs(spark, base)
    paths = StreamPaths.fresh(spark, "classify-messages")
    stream = read_topic_files(spark, f"{base}/messages.parquet")
    start_classify_messages(stream, inp.scorer, paths).awaitTermination()
    return emotions_table(spark, paths.tables).current().select(*SCORED_COLUMNS)


# ---------------------------------------------------------------- archive

def start_archive_messages(stream: DataFrame, paths: StreamPaths) -> StreamingQuery:
    spark = stream.sparkSession
    raw = raw_online_table(spark, paths.tables)
    rejects = quarantine_table(spark, paths.tables)

    def handle(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            parsed = parsed_messages(batch)
            deal_by_size(parsed)
            rejects.write(quarantine(parsed), ARCHIVE_WRITER, batch_id)
            posts = M.usable_posts(parsed).where(F.map_contains_key(F.col("fields"), "id"))
            writes = posts.select(
                "project", "tweet_id", F.col("payload").alias("body"), F.lit("messages").alias("origin"),
                by_rank(ADDED, F.col("timestamp"), F.col("partition"), F.col("offset")).alias(ORDER))
            # The table resolves each key to its first write in message order, so
            # an earlier message wins also if it arrives in a later batch.
            raw.write(resolve(writes, POST_KEY, FIRST), ARCHIVE_WRITER, batch_id)

    return _start(stream, handle, paths.checkpoint, "archive_messages")


def archive_message_stream(spark: SparkSession, base: str) -> DataFrame:
    """Runs the archive stream after loading stored documents; returns the raw collection."""
    inp = Inputs(spark, base)
    paths = StreamPaths.fresh(spark, "archive-messages")
    raw = raw_online_table(spark, paths.tables)
    seed_raw_online(raw, store_documents(inp.store_writes(), "raw_online_"))
    stream = read_topic_files(spark, f"{base}/messages.parquet")
    start_archive_messages(stream, paths).awaitTermination()
    return raw.current().select("project", "tweet_id", "body", "origin")


# ------------------------------------------------------- message delivery

def message_log_table(spark: SparkSession, root: str, family: str = "messages") -> KeyedTable:
    return KeyedTable(spark, root, family, ["topic", "partition", "offset"], FIRST)


def start_message_log(stream: DataFrame, paths: StreamPaths) -> StreamingQuery:
    log = message_log_table(stream.sparkSession, paths.tables)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = (M.distinct_messages(batch)
                .withColumn("project", M.project_of(F.col("topic")))
                .withColumn(ORDER, F.struct("timestamp", "partition", "offset")))
        log.write(rows, "deliver", batch_id)

    return _start(stream, handle, paths.checkpoint, "message_log")


def message_stream(spark: SparkSession, base: str) -> DataFrame:
    """Subscribes to every topic from the earliest offset; each message once."""
    paths = StreamPaths.fresh(spark, "message-stream")
    start_message_log(read_topic_files(spark, f"{base}/messages.parquet"), paths).awaitTermination()
    return message_log_table(spark, paths.tables).current().select(
        "key", "value", "topic", "partition", "offset", "timestamp")


# ------------------------------------------------------------- tracking

def publish(messages: DataFrame, terms: DataFrame, tracked: KeyedTable, batch_id: int,
            limit: int | None = None, known: DataFrame | None = None) -> None:
    """Appends the messages that match their project's terms to its tracked topic, in message order.

    Payloads stay as they are, without a key.  A message that an earlier batch
    published, or that matches one of the ``known`` terms, is left out.  With
    ``limit``, the topics never hold more messages than that in total.
    """
    found = M.distinct_messages(tracked_messages(messages, terms))
    if known is not None:
        forwarded = tracked_messages(messages, known).select(*M.MESSAGE_KEY)
        found = found.join(forwarded, list(M.MESSAGE_KEY), "left_anti")
    found = found.select(
        M.project_of(F.col("topic")).alias("project"), "value", "timestamp", F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
    source, starts, done = ["source_topic", "source_partition", "source_offset"], None, 0
    before = tracked.log_without(PUBLISHER, batch_id)
    if before is not None:
        # Only small key columns of the published messages are read.
        found = found.join(before.select(*source), source, "left_anti")
        starts = before.groupBy("project").agg((F.max("offset") + 1).alias("_start"))
        done = before.count() if limit is not None else 0
    if limit is not None:
        found = found.orderBy("timestamp", *source).limit(max(limit - done, 0))
    rows = positions(found, "project", ["timestamp", *source], "offset")
    if starts is not None:
        rows = (rows.join(bounded_broadcast(materialize(starts)), "project", "left")
                .withColumn("offset", F.col("offset") + F.coalesce("_start", F.lit(0))))
    rows = (rows.withColumn("topic", F.concat(F.lit(M.TRACKED_PREFIX), "project")).withColumn("partition", F.lit(0))
            .withColumn(ORDER, F.struct("timestamp", "topic", "partition", "offset")))
    tracked.write(rows, PUBLISHER, batch_id)


def start_publish_tracked(stream: DataFrame, terms: DataFrame, paths: StreamPaths,
                          limit: int | None = None, full: Event | None = None,
                          known: DataFrame | None = None) -> StreamingQuery:
    """Publishes messages matching their project's terms to ``tracked_<project>``.

    A message is published once, however often and in however many batches it
    arrives.  ``full`` is set as soon as the topics hold ``limit`` messages.
    """
    tracked = tracked_table(stream.sparkSession, paths.tables)
    terms = materialize(terms)
    known = None if known is None else materialize(known)

    def handle(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            publish(batch, terms, tracked, batch_id, limit, known)
        if limit is not None and full is not None and tracked.log().count() >= limit:
            full.set()

    return _start(stream, handle, paths.checkpoint, "publish_tracked")


def published(spark: SparkSession, root: str) -> DataFrame:
    """Published messages by the coordinates they were first delivered under."""
    return tracked_table(spark, root).current().select(
        F.col("source_topic").alias("topic"), F.col("source_partition").alias("partition"),
        F.col("source_offset").alias("offset"), "value")


def read_tracked_topics(spark: SparkSession, root: str) -> DataFrame:
    """Subscribes to all tracked topics below ``root`` from their first message."""
    stored = f"{MESSAGE_SCHEMA}, project string, writer string, batch long"
    return spark.readStream.schema(stored).parquet(f"{root}/{TRACKED}").select(*MESSAGE_COLUMNS)


def publish_tracked(spark: SparkSession, base: str) -> DataFrame:
    """Runs the tracked-message stream; returns the messages it published."""
    inp = Inputs(spark, base)
    paths = StreamPaths.fresh(spark, "publish-tracked")
    stream = read_topic_files(spark, f"{base}/messages.parquet")
    start_publish_tracked(stream, track_terms(inp.projects()), paths).awaitTermination()
    return published(spark, paths.tables)


def publish_added_terms(spark: SparkSession, base: str, added: str = "RT,don't") -> DataFrame:
    """Tracks every project by further terms too; returns the messages that only these match.

    ``added`` is a comma-separated list, cleaned and matched like stored terms.
    """
    projects = Inputs(spark, base).projects()
    paths = StreamPaths.fresh(spark, "publish-added")
    extra = track_terms(projects.withColumn("search_terms", F.lit(added)))
    stream = read_topic_files(spark, f"{base}/messages.parquet")
    start_publish_tracked(stream, extra, paths, known=track_terms(projects)).awaitTermination()
    return published(spark, paths.tables)


def message_publish(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Publishes tracked messages in one batch; ``position`` numbers each topic's messages from 0.

    ``root`` holds the published topics.  Running it again appends the
    messages that have come since, and nothing else.
    """
    inp = Inputs(spark, base)
    tracked = tracked_table(spark, root or new_run_dir(spark, "publish"))
    log = tracked.log()
    last = None if log is None else log.agg(F.max("batch")).first()[0]
    publish(inp.messages(), track_terms(inp.projects()), tracked, 0 if last is None else last + 1)
    return tracked.current().select("topic", F.col("offset").alias("position"), "key", "value")


def stream_limit(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Runs the tracked-message stream with a total limit of ``n`` messages."""
    inp = Inputs(spark, base)
    paths = StreamPaths.fresh(spark, "stream-limit")
    stream = read_topic_files(spark, f"{base}/messages.parquet")
    full = Event()
    query = start_publish_tracked(stream, track_terms(inp.projects()), paths, n, full)
    while not query.awaitTermination(1):
        if full.is_set():
            query.stop()
    return published(spark, paths.tables)


def upsert_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Live posts written under (project, tweet_id), the last write replacing earlier ones."""
    table = KeyedTable(spark, new_run_dir(spark, "upsert") + "/tables", "posts", ["tweet_id"], LAST)
    posts = M.usable_posts(Inputs(spark, base).messages())
    writes = posts.select("project", "tweet_id", "payload", "partition", "offset", "timestamp",
                          M.message_order().alias(ORDER))
    table.write(writes, "upsert", 0)
    return table.current().select("project", "tweet_id", "payload", "partition", "offset",
                                  "timestamp")
