"""The collections of every project: one schema and one write order for each.

Streams, batch loads and the backfill all write a project's posts.  They can
share its collections because each collection fixes its columns and how two
writes of one key compare, whoever made them:

* ``raw_online``, live posts as JSON text: stored documents come before
  messages, and the first write stays;
* ``raw_offline``, archived records as column -> text: the last uploaded
  record stays, then stored or inserted ones;
* ``emotions``, scored posts: the latest write by time stays, a live post
  before an archived one of the same time;
* ``topic_emotions``, topic labels by X: the latest write stays;
* ``tracked``, the topics that matching messages are published to.

Posts that are removed for good are listed in ``removals``; no later write
brings them back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake import EMOTIONS
from moodlake.sinks.keyed import FIRST, LAST, ORDER, KeyedTable

_BY_TIME = f"{ORDER} struct<t: timestamp, src: int, a: bigint, b: bigint>"
_BY_RANK = f"{ORDER} struct<src: int, t: timestamp, a: bigint, b: bigint>"
_SCORES = ", ".join(f"{e} bigint" for e in (*EMOTIONS, "n_matched"))

ARCHIVED, LIVE, RESCORED = 0, 1, 2
STORED, ADDED = 0, 1

RAW_ONLINE = "raw_online"
RAW_OFFLINE = "raw_offline"
EMOTION_TABLE = "emotions"
TOPIC_TABLE = "topic_emotions"
TRACKED = "tracked"


def _order(names: str, *values: Column) -> Column:
    return F.struct(*(v.alias(n) for n, v in zip(names.split(), values)))


def by_time(time: Column, rank: int, a: Column, b: Column) -> Column:
    """A write order that compares times first, then ``rank``."""
    return _order("t src a b", time, F.lit(rank), a.cast("long"), b.cast("long"))


def by_rank(rank: int, time: Column, a: Column, b: Column) -> Column:
    """A write order that compares ranks first, then times."""
    return _order("src t a b", F.lit(rank), time, a.cast("long"), b.cast("long"))


def removals_table(spark: SparkSession, root: str) -> KeyedTable:
    """Removed posts by project, id and collection, without their texts."""
    return KeyedTable(spark, root, "removals", ["tweet_id", "collection"], FIRST,
                      f"project string, tweet_id string, collection string, {_BY_RANK}")


def _posts(spark: SparkSession, root: str, family: str, policy: str, columns: str, key: str = "tweet_id") -> KeyedTable:
    return KeyedTable(spark, root, family, [key], policy, f"project string, {columns}", removals_table(spark, root))


def raw_online_table(spark: SparkSession, root: str) -> KeyedTable:
    return _posts(spark, root, RAW_ONLINE, FIRST, f"tweet_id string, body string, origin string, {_BY_RANK}")


def raw_offline_table(spark: SparkSession, root: str) -> KeyedTable:
    columns = f"tweet_id string, tweet_text string, record map<string, string>, {_BY_RANK}"
    return _posts(spark, root, RAW_OFFLINE, LAST, columns)


def emotions_table(spark: SparkSession, root: str) -> KeyedTable:
    columns = f"tweet_id string, tweet_text string, source string, {_SCORES}, {_BY_TIME}"
    return _posts(spark, root, EMOTION_TABLE, LAST, columns)


def topic_emotions_table(spark: SparkSession, root: str) -> KeyedTable:
    columns = f"_c0 int, X bigint, topic int, probability double, keywords string, {_BY_TIME}"
    return _posts(spark, root, TOPIC_TABLE, LAST, columns, key="X")


def tracked_table(spark: SparkSession, root: str) -> KeyedTable:
    """Topics ``tracked_<project>``: a message's columns, and where it was first published."""
    columns = ("project string, topic string, partition int, offset bigint, key binary, value binary, "
               "timestamp timestamp, source_topic string, source_partition int, source_offset bigint")
    return KeyedTable(spark, root, TRACKED, ["topic", "partition", "offset"], FIRST,
                      f"{columns}, {ORDER} struct<timestamp: timestamp, topic: string, partition: int, offset: bigint>")


def seed_raw_online(table: KeyedTable, documents: DataFrame) -> None:
    """Loads current store documents (``project, tweet_id, body, written, seq``) ahead of any message."""
    table.write(documents.withColumn("origin", F.lit("store"))
                .withColumn(ORDER, by_rank(STORED, F.col("written"), F.col("seq"), F.lit(0))), "store", 0)


def seed_raw_offline(table: KeyedTable, documents: DataFrame) -> None:
    """Loads current store documents; one that isn't a JSON object stays whole under ``_unread``."""
    record = F.coalesce(F.from_json("body", "map<string, string>"), F.create_map(F.lit("_unread"), F.col("body")))
    table.write(documents.withColumn("record", record).withColumn("tweet_text", F.col("record")["tweet_text"])
                .withColumn(ORDER, by_rank(STORED, F.col("written"), F.col("seq"), F.lit(0))), "store", 0)
