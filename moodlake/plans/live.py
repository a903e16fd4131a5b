"""Batch jobs over the live message topics.

Row-level outputs keyed by the message coordinate (topic, partition,
offset) remove whole-row copies with one keyed distinct, after parsing
where the payload itself isn't returned, so payloads stay out of its shuffle.  Outputs that
aggregate by another key skip that shuffle whenever copies cannot change
the result (max_by / min_by / distinct counts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from moodlake.functions import vectorized
from moodlake.operators import messages as M
from moodlake.plans.common import Inputs
from moodlake.session import new_run_dir

DEFAULT_SAMPLE_TOPIC = "tweets_harbor_voices"


def _parsed(spark: SparkSession, base: str) -> DataFrame:
    return M.with_fields(M.distinct_messages(Inputs(spark, base).messages()))


def decode_payload(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct message's payload as UTF-8 text; null for bytes that are not UTF-8."""
    msgs = M.distinct_messages(Inputs(spark, base).messages())
    return msgs.select("topic", "partition", "offset",
                       M.decoded_payload(F.col("value")).alias("payload"))


def json_to_map(spark: SparkSession, base: str) -> DataFrame:
    """Top-level fields of each usable message (one JSON object) as a string map."""
    return (_parsed(spark, base).where(F.col("fields").isNotNull())
            .select("topic", "partition", "offset", "fields"))


def extract_id_text(spark: SparkSession, base: str) -> DataFrame:
    """Top-level id and text of each usable message: absent gives "0" / "", JSON null stays null."""
    rows = (M.with_fields(Inputs(spark, base).messages()).where(F.col("fields").isNotNull())
            .select("topic", "partition", "offset",
                    M.tweet_id(F.col("fields")).alias("tweet_id"),
                    M.tweet_text(F.col("fields")).alias("tweet_text")))
    return M.distinct_messages(rows)


def require_id(spark: SparkSession, base: str) -> DataFrame:
    """Usable messages that carry a top-level ``id`` key, whatever its value."""
    rows = (M.with_fields(Inputs(spark, base).messages())
            .where(F.map_contains_key(F.col("fields"), "id"))
            .select("topic", "partition", "offset"))
    return M.distinct_messages(rows)


def message_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Messages that cannot become a stored post, with the reason and their bytes."""
    parsed = _parsed(spark, base)
    reason = M.reject_reason(F.col("payload"), F.col("fields"))
    return (parsed.select("topic", "partition", "offset", reason.alias("reason"),
                          F.col("value").alias("payload"))
            .where(F.col("reason").isNotNull()))


def latest_per_id(spark: SparkSession, base: str) -> DataFrame:
    """The last usable message per (project, tweet_id) in message order."""
    return M.latest_posts(Inputs(spark, base).messages()).select(
        "project", "tweet_id", "partition", "offset", "timestamp", "tweet_text")


def redelivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Per topic: rows, distinct messages, copies, distinct payloads, redeliveries.

    Two aggregation levels: per message coordinate (folding copies), then per
    topic.  Payloads are compared by their SHA-256 digest, so the shuffles
    carry 32 bytes per message instead of the payload.
    """
    msgs = Inputs(spark, base).messages()
    per_msg = (msgs.groupBy("topic", "partition", "offset")
               .agg(F.count("*").alias("n"), F.first(F.sha2("value", 256)).alias("value")))
    per_topic = per_msg.groupBy("topic").agg(F.sum("n").alias("n_rows"),
                                             F.count("*").alias("n_messages"))
    payloads = (per_msg.select("topic", "value").distinct()
                .groupBy("topic").agg(F.count("*").alias("n_payloads")))
    out = per_topic.join(payloads, "topic", "left")
    return out.select("topic", F.col("n_rows").cast("bigint"), "n_messages",
                      (F.col("n_rows") - F.col("n_messages")).cast("bigint").alias("n_copies"),
                      F.coalesce("n_payloads", F.lit(0)).cast("bigint").alias("n_payloads"),
                      (F.col("n_messages") - F.coalesce("n_payloads", F.lit(0)))
                      .cast("bigint").alias("n_redelivered"))


def late_message_report(spark: SparkSession, base: str, lag_seconds: int = 3600) -> DataFrame:
    """Per topic: posts with a readable ``created_at``, how many arrived late or ahead, and the largest lag."""
    parsed = M.with_fields(Inputs(spark, base).messages()).where(F.col("fields").isNotNull())
    posted = parsed.select(*M.MESSAGE_KEY, "timestamp",
                           M.created_at(F.col("fields")).alias("created"))
    posted = M.distinct_messages(posted.where(F.col("created").isNotNull()))
    lag = F.unix_micros("timestamp") - F.unix_micros("created")
    return (posted.groupBy("topic")
            .agg(F.count("*").alias("n_posts"),
                 F.count_if(lag > F.lit(lag_seconds * 1_000_000)).alias("n_late"),
                 F.count_if(lag < 0).alias("n_ahead"),
                 F.floor(F.max(lag) / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds")))


def approx_distinct_authors(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``user.id`` per topic.

    Copies of a message cannot change a distinct count, so no dedupe shuffle;
    the sketch is merged map-side.
    """
    parsed = M.with_fields(Inputs(spark, base).messages())
    authors = parsed.select("topic", M.user_id(F.col("fields")).alias("author"))
    return (authors.where(F.col("author").isNotNull())
            .groupBy("topic")
            .agg(F.approx_count_distinct("author", rsd=0.01).cast("double").alias("estimate")))


def message_range_scan(spark: SparkSession, base: str, topic: str = DEFAULT_SAMPLE_TOPIC,
                       partition: int = 0, start: int | None = None,
                       end: int | None = None) -> DataFrame:
    """Messages of one topic partition with start <= offset < end, each once.

    ``start`` defaults to the partition's smallest offset (a scalar subquery)
    and ``end`` to start + 2.  Topic and partition filters reach the scan.
    """
    part = (Inputs(spark, base).messages()
            .where((F.col("topic") == topic) & (F.col("partition") == partition)))
    lo = F.lit(start) if start is not None else part.select(F.min("offset")).scalar()
    hi = F.lit(end) if end is not None else lo + F.lit(2)
    return M.distinct_messages(part.where((F.col("offset") >= lo) & (F.col("offset") < hi)))


def text_sample_sink(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Saves the default message range as UTF-8 text lines unless ``path`` exists."""
    path = path or new_run_dir(spark, "message-sample") + "/sample"
    lines = (message_range_scan(spark, base)
             .select(M.decoded_payload(F.col("value")).alias("value"))
             .where(F.col("value").isNotNull()))
    lines.write.mode("ignore").text(path)
    return spark.read.text(path).withColumnRenamed("value", "line")


# ---------------------------------------------------------------- schema

_PATH_TYPE = ArrayType(StructType([StructField("path", StringType()),
                                   StructField("kinds", ArrayType(StringType())),
                                   StructField("present", BooleanType())]))


def _json_paths(payloads):
    """Per payload: each field path, the kinds of its non-null values, presence."""
    import json

    import pandas as pd

    def kind(v):
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, int):
            return "bigint"
        if isinstance(v, float):
            return "double"
        if isinstance(v, str):
            return "string"
        if isinstance(v, dict):
            return "struct"
        if isinstance(v, list):
            return "array"
        return None

    def walk(v, path, acc):
        k = kind(v)
        entry = acc.setdefault(path, set())
        if k:
            entry.add(k)
        if isinstance(v, dict):
            for name, child in v.items():
                walk(child, f"{path}.{name}", acc)
        elif isinstance(v, list):
            for child in v:
                walk(child, f"{path}[]", acc)

    def one(text):
        try:
            doc = json.loads(text)
        except (ValueError, TypeError):
            return None
        if not isinstance(doc, dict):
            return None
        acc: dict = {}
        for name, child in doc.items():
            walk(child, name, acc)
        return [{"path": p, "kinds": sorted(k), "present": bool(k)} for p, k in acc.items()]

    return pd.Series([one(t) for t in payloads])


def json_schema_infer(spark: SparkSession, base: str, topic: str = DEFAULT_SAMPLE_TOPIC) -> DataFrame:
    """Merged JSON type and document count of every field path of a topic."""
    paths_udf = vectorized(_json_paths, _PATH_TYPE)
    msgs = M.distinct_messages(Inputs(spark, base).messages().where(F.col("topic") == topic))
    parsed = M.with_fields(msgs).where(F.col("fields").isNotNull())
    rows = parsed.select(F.explode(paths_udf(F.col("payload"))).alias("p")).select("p.*")
    # Both aggregates are partial: a path present in every document folds to one
    # count and at most six kinds per task before the shuffle.
    counts = rows.groupBy("path").agg(F.count_if("present").cast("bigint").alias("n_docs"))
    kinds = (rows.select("path", F.explode("kinds").alias("kind")).distinct()
             .groupBy("path").agg(F.array_sort(F.collect_set("kind")).alias("kinds")))
    agg = counts.join(kinds, "path", "left").withColumn(
        "kinds", F.coalesce("kinds", F.array().cast("array<string>")))
    kinds = F.col("kinds")
    json_type = (F.when(F.size(kinds) == 0, F.lit("string"))
                 .when(F.size(kinds) == 1, F.get(kinds, 0))
                 .when(F.array_join(kinds, ",") == "bigint,double", F.lit("double"))
                 .otherwise(F.lit("string")))
    return agg.select("path", json_type.alias("json_type"), "n_docs")



# ------------------------------------------- the results stated in SQL (DuckDB)
# Each statement states what the job of the same name returns, over the
# input tables registered as views under their own names.

_USABLE_SQL = """
WITH d AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages
), p AS (
  SELECT topic, "partition", "offset", "timestamp", value, try(decode(value)) AS payload FROM d
), u AS (
  SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS usable
  FROM p
)
"""

DECODE_PAYLOAD_SQL = _USABLE_SQL + """
SELECT topic, "partition", "offset", payload FROM u
"""

EXTRACT_ID_TEXT_SQL = _USABLE_SQL + """
SELECT topic, "partition", "offset",
  CASE WHEN list_contains(json_keys(payload), 'id') THEN json_extract_string(payload, '$.id')
       ELSE '0' END AS tweet_id,
  CASE WHEN list_contains(json_keys(payload), 'text') THEN json_extract_string(payload, '$.text')
       ELSE '' END AS tweet_text
FROM u WHERE usable
"""

REQUIRE_ID_SQL = _USABLE_SQL + """
SELECT topic, "partition", "offset" FROM u
WHERE usable AND list_contains(json_keys(payload), 'id')
"""

MESSAGE_REJECTS_SQL = _USABLE_SQL + """
SELECT topic, "partition", "offset",
  CASE WHEN payload IS NULL THEN 'not_utf8'
       WHEN NOT usable THEN 'not_object'
       ELSE 'null_id' END AS reason,
  value AS payload
FROM u
WHERE payload IS NULL OR NOT usable
   OR (list_contains(json_keys(payload), 'id') AND json_type(payload, '$.id') = 'NULL')
"""

LATEST_PER_ID_SQL = _USABLE_SQL + """
, posts AS (
  SELECT regexp_replace(topic, '^tweets_', '') AS project,
    CASE WHEN list_contains(json_keys(payload), 'id') THEN json_extract_string(payload, '$.id')
         ELSE '0' END AS tweet_id,
    CASE WHEN list_contains(json_keys(payload), 'text') THEN json_extract_string(payload, '$.text')
         ELSE '' END AS tweet_text,
    "partition", "offset", "timestamp"
  FROM u WHERE usable
)
SELECT project, tweet_id,
  arg_max("partition", ("timestamp", "partition", "offset")) AS "partition",
  arg_max("offset", ("timestamp", "partition", "offset")) AS "offset",
  arg_max("timestamp", ("timestamp", "partition", "offset")) AS "timestamp",
  arg_max(tweet_text, ("timestamp", "partition", "offset")) AS tweet_text
FROM posts WHERE tweet_id IS NOT NULL
GROUP BY project, tweet_id
"""

REDELIVERY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages),
rows_ AS (SELECT topic, count(*) AS n_rows FROM messages GROUP BY topic),
msgs AS (SELECT topic, count(*) AS n_messages, count(DISTINCT value) AS n_payloads
         FROM d GROUP BY topic)
SELECT r.topic, r.n_rows, m.n_messages, r.n_rows - m.n_messages AS n_copies,
       m.n_payloads, m.n_messages - m.n_payloads AS n_redelivered
FROM rows_ r JOIN msgs m USING (topic)
"""

LATE_MESSAGE_REPORT_SQL = _USABLE_SQL + """
, t AS (
  SELECT topic, "timestamp",
    try_strptime(json_extract_string(payload, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') AS created
  FROM u WHERE usable
), lags AS (
  SELECT topic, epoch_us("timestamp") - epoch_us(created) AS lag FROM t WHERE created IS NOT NULL
)
SELECT topic, count(*) AS n_posts, count(*) FILTER (WHERE lag > 3600000000) AS n_late,
  count(*) FILTER (WHERE lag < 0) AS n_ahead, CAST(floor(max(lag) / 1000000) AS BIGINT) AS max_lag_seconds
FROM lags GROUP BY topic
"""

MESSAGE_RANGE_SCAN_SQL = """
WITH part AS (
  SELECT DISTINCT ON ("offset") * FROM messages
  WHERE topic = 'tweets_harbor_voices' AND "partition" = 0
), lo AS (SELECT min("offset") AS s FROM part)
SELECT key, value, topic, "partition", "offset", "timestamp"
FROM part, lo WHERE "offset" >= lo.s AND "offset" < lo.s + 2
"""

MESSAGE_STREAM_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp"
FROM messages
"""

_POSTS_SQL = _USABLE_SQL + """
, posts AS (
  SELECT regexp_replace(topic, '^tweets_', '') AS project, payload, "partition", "offset",
    "timestamp", list_contains(json_keys(payload), 'id') AS has_id,
    CASE WHEN list_contains(json_keys(payload), 'id') THEN json_extract_string(payload, '$.id')
         ELSE '0' END AS tweet_id
  FROM u WHERE usable
)
"""

UPSERT_BY_KEY_SQL = _POSTS_SQL + """
SELECT project, tweet_id,
  arg_max(payload, ("timestamp", "partition", "offset")) AS payload,
  arg_max("partition", ("timestamp", "partition", "offset")) AS "partition",
  arg_max("offset", ("timestamp", "partition", "offset")) AS "offset",
  arg_max("timestamp", ("timestamp", "partition", "offset")) AS "timestamp"
FROM posts WHERE tweet_id IS NOT NULL GROUP BY project, tweet_id
"""

RECONCILE_RAW_AND_SCORES_SQL = _POSTS_SQL + """
, raw AS (
  SELECT project, tweet_id FROM posts WHERE has_id AND tweet_id IS NOT NULL
  UNION
  SELECT substring(store_index, 12), doc_id FROM store_writes WHERE starts_with(store_index, 'raw_online_')
), scored AS (
  SELECT DISTINCT project, tweet_id FROM posts WHERE tweet_id IS NOT NULL
)
SELECT project, tweet_id, 'raw_only' AS side FROM (SELECT * FROM raw EXCEPT SELECT * FROM scored)
UNION ALL
SELECT project, tweet_id, 'scored_only' FROM (SELECT * FROM scored EXCEPT SELECT * FROM raw)
"""

ARCHIVE_MESSAGE_STREAM_SQL = _POSTS_SQL + """
, stored AS (
  SELECT substring(store_index, 12) AS project, doc_id AS tweet_id, arg_max(body, seq) AS body
  FROM store_writes WHERE starts_with(store_index, 'raw_online_') GROUP BY ALL
), firsts AS (
  SELECT project, tweet_id, arg_min(payload, ("timestamp", "partition", "offset")) AS body
  FROM posts WHERE has_id AND tweet_id IS NOT NULL GROUP BY project, tweet_id
)
SELECT project, tweet_id, body, 'store' AS origin FROM stored
UNION ALL
SELECT f.project, f.tweet_id, f.body, 'messages' FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.project = f.project AND s.tweet_id = f.tweet_id)
"""
