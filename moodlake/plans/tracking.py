"""Project configuration: track terms, keyword matching, routing and jobs.

A project's track terms come from ``projects.search_terms``: split at
commas, trimmed, lower-cased, empty pieces dropped (an empty term would
match every message).  A term matches a message when every one of its
tokens occurs among the lower-cased tokens of the message's top-level
``text``: OR across terms, AND within a term, order and case ignored.

The projects table is configuration (tens of rows), so its term list is
broadcast after a row-count check; messages are never shuffled to match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.operators import messages as M
from moodlake.operators.joins import bounded_broadcast
from moodlake.operators.normalize import tokens
from moodlake.plans.common import Inputs

# Configured job names and the job each one starts.
JOB_NAMES = {
    "online_classifier": "classify_message_stream",
    "online_loader": "archive_message_stream",
    "offline_classifier": "classify_file_stream",
    "topic_loader": "load_topic_stream",
}
TRACK_JOB = "publish_tracked"

COLLECTION_PREFIXES = {
    "raw_online": "raw_online_",
    "raw_offline": "raw_offline_",
    "emotions": "emotions_",
    "topic_emotions": "topic_emotions_",
}


def track_terms(projects: DataFrame) -> DataFrame:
    """(project, term, tokens): cleaned terms of each project, once each."""
    pieces = projects.select(F.col("name").alias("project"),
                             F.explode(F.split("search_terms", ",")).alias("piece"))
    terms = (pieces.select("project", F.lower(F.trim("piece")).alias("term"))
             .where(F.col("term") != "").distinct())
    return terms.withColumn("tokens", tokens(F.col("term")))


def project_track_terms(spark: SparkSession, base: str) -> DataFrame:
    """Each project's cleaned track terms and their tokens."""
    return track_terms(Inputs(spark, base).projects())


def term_matches(msgs: DataFrame, terms: DataFrame) -> DataFrame:
    """(message columns..., term) for each message and each of its project's terms it matches.

    ``msgs`` must carry ``topic`` and ``value``.  The term list is broadcast;
    the match is a per-row array test, so no shuffle of messages happens.
    """
    parsed = M.with_fields(msgs).where(F.col("fields").isNotNull())
    text = F.col("fields")["text"]
    with_text = (parsed.where(text.isNotNull())
                 .withColumn("project", M.project_of(F.col("topic")))
                 .withColumn("__toks", F.array_distinct(tokens(F.lower(text)))))
    terms = bounded_broadcast(terms.select(F.col("project").alias("__tp"), "term",
                                      F.col("tokens").alias("__term_toks")))
    joined = with_text.join(terms, F.col("project") == F.col("__tp"))
    hit = F.forall("__term_toks", lambda t: F.array_contains(F.col("__toks"), t))
    # The type is looked up last, as it takes a second parse of the payload.
    return joined.where(hit).where(M.is_string(F.col("payload"), "text")).drop("__tp", "__term_toks", "__toks")


def track_filter(spark: SparkSession, base: str) -> DataFrame:
    """Each (message, term) where every token of one of its project's terms occurs in the text."""
    inp = Inputs(spark, base)
    return term_matches(inp.messages(), track_terms(inp.projects())).select(
        "topic", "partition", "offset", "term").distinct()


def tracked_messages(msgs: DataFrame, terms: DataFrame) -> DataFrame:
    """Messages matching at least one of their project's terms, each once, unchanged."""
    hits = term_matches(msgs, terms)
    return hits.dropDuplicates(["topic", "partition", "offset"]).select(*msgs.columns)


def publish_tracked_batch(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    return tracked_messages(inp.messages(), track_terms(inp.projects())).select(
        "topic", "partition", "offset", "value")


def track_term_hits(spark: SparkSession, base: str) -> DataFrame:
    """Per (project, term): matching distinct messages and distinct post ids."""
    inp = Inputs(spark, base)
    terms = track_terms(inp.projects())
    hits = term_matches(inp.messages(), terms).select(
        "project", "term", *M.MESSAGE_KEY, M.tweet_id(F.col("fields")).alias("tweet_id"))
    hits = hits.dropDuplicates(["project", "term", *M.MESSAGE_KEY])
    counts = hits.groupBy("project", "term").agg(
        F.count("*").alias("n_messages"),
        F.count_distinct("tweet_id").alias("n_posts"))
    out = terms.select("project", "term").join(counts, ["project", "term"], "left")
    return out.select("project", "term",
                      F.coalesce("n_messages", F.lit(0)).cast("bigint").alias("n_messages"),
                      F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts"))


def launch_project_jobs(spark: SparkSession, base: str) -> DataFrame:
    """The (project, job) pairs to start for the configured projects, each once."""
    projects = Inputs(spark, base).projects()
    mapping = F.create_map(*[x for k, v in JOB_NAMES.items() for x in (F.lit(k), F.lit(v))])
    listed = (projects.select(F.col("name").alias("project"), F.explode("jobs").alias("name"))
              .select("project", mapping[F.col("name")].alias("job"))
              .where(F.col("job").isNotNull()))
    tracked = (track_terms(projects).select("project").distinct()
               .select("project", F.lit(TRACK_JOB).alias("job")))
    return listed.unionByName(tracked).distinct()


def project_routing(spark: SparkSession, base: str) -> DataFrame:
    """Per topic: its project, whether it is configured, and its collection names."""
    inp = Inputs(spark, base)
    msgs = inp.messages()
    per_topic = (msgs.select("topic", "partition", "offset").distinct()
                 .groupBy("topic").agg(F.count("*").alias("n_messages")))
    names = bounded_broadcast(inp.projects().select(F.col("name").alias("__name")).distinct())
    routed = (per_topic.withColumn("project", M.project_of(F.col("topic")))
              .join(names, F.col("project") == F.col("__name"), "left"))
    cols = [F.concat(F.lit(p), F.col("project")).alias(c) for c, p in COLLECTION_PREFIXES.items()]
    return routed.select("topic", "project", F.col("__name").isNotNull().alias("in_catalog"),
                         *cols, "n_messages")


# ------------------------------------------- the results stated in SQL (DuckDB)

PROJECT_TRACK_TERMS_SQL = """
WITH pieces AS (
  SELECT name AS project, lower(trim(unnest(string_split(search_terms, ',')))) AS term
  FROM projects WHERE search_terms IS NOT NULL
)
SELECT DISTINCT project, term, regexp_extract_all(term, '[\\p{L}\\p{N}_]+') AS tokens
FROM pieces WHERE term <> ''
"""

LAUNCH_PROJECT_JOBS_SQL = """
WITH listed AS (
  SELECT name AS project, unnest(jobs) AS j FROM projects
), mapped AS (
  SELECT project, CASE j WHEN 'online_classifier' THEN 'classify_message_stream'
                         WHEN 'online_loader' THEN 'archive_message_stream'
                         WHEN 'offline_classifier' THEN 'classify_file_stream'
                         WHEN 'topic_loader' THEN 'load_topic_stream' END AS job
  FROM listed
), tracked AS (
  SELECT DISTINCT name AS project, 'publish_tracked' AS job
  FROM (SELECT name, trim(unnest(string_split(search_terms, ','))) AS t
        FROM projects WHERE search_terms IS NOT NULL)
  WHERE t <> ''
)
SELECT DISTINCT project, job FROM mapped WHERE job IS NOT NULL
UNION
SELECT project, job FROM tracked
"""

_TERM_MATCH_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages),
p AS (SELECT topic, "partition", "offset", try(decode(value)) AS payload FROM d),
u AS (
  SELECT topic, "partition", "offset", payload,
         regexp_replace(topic, '^tweets_', '') AS project,
         json_extract_string(payload, '$.text') AS text
  FROM p
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    AND json_type(payload, '$.text') = 'VARCHAR'
),
terms AS (""" + PROJECT_TRACK_TERMS_SQL + """),
hits AS (
  SELECT u.topic, u."partition", u."offset", u.project, u.payload, t.term
  FROM u JOIN terms t ON u.project = t.project
  WHERE list_has_all(regexp_extract_all(lower(u.text), '[\\p{L}\\p{N}_]+'), t.tokens)
)
"""

TRACK_FILTER_SQL = _TERM_MATCH_SQL + """
SELECT topic, "partition", "offset", term FROM hits
"""

TRACK_TERM_HITS_SQL = _TERM_MATCH_SQL + """
, counts AS (
  SELECT project, term, count(*) AS n_messages,
    count(DISTINCT CASE WHEN list_contains(json_keys(payload), 'id')
                        THEN json_extract_string(payload, '$.id') ELSE '0' END) AS n_posts
  FROM hits GROUP BY project, term
)
SELECT t.project, t.term, coalesce(c.n_messages, 0) AS n_messages, coalesce(c.n_posts, 0) AS n_posts
FROM terms t LEFT JOIN counts c USING (project, term)
"""

PROJECT_ROUTING_SQL = """
WITH per_topic AS (
  SELECT topic, count(DISTINCT ("partition", "offset")) AS n_messages FROM messages GROUP BY topic
)
SELECT topic, regexp_replace(topic, '^tweets_', '') AS project,
  regexp_replace(topic, '^tweets_', '') IN (SELECT name FROM projects) AS in_catalog,
  'raw_online_' || regexp_replace(topic, '^tweets_', '') AS raw_online,
  'raw_offline_' || regexp_replace(topic, '^tweets_', '') AS raw_offline,
  'emotions_' || regexp_replace(topic, '^tweets_', '') AS emotions,
  'topic_emotions_' || regexp_replace(topic, '^tweets_', '') AS topic_emotions,
  n_messages
FROM per_topic
"""

PUBLISH_TRACKED_SQL = _TERM_MATCH_SQL + """
SELECT DISTINCT h.topic, h."partition", h."offset", m.value
FROM hits h JOIN (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages) m
  USING (topic, "partition", "offset")
"""

STREAM_LIMIT_SQL = "SELECT topic, \"partition\", \"offset\", value FROM (" + _TERM_MATCH_SQL + """
SELECT DISTINCT h.topic, h."partition", h."offset", m.value, m."timestamp"
FROM hits h JOIN (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages) m
  USING (topic, "partition", "offset")
) ORDER BY "timestamp", topic, "partition", "offset" LIMIT 10
"""

MESSAGE_PUBLISH_SQL = "SELECT 'tracked_' || regexp_replace(topic, '^tweets_', '') AS topic, " + """
  row_number() OVER (PARTITION BY topic ORDER BY "timestamp", "partition", "offset") - 1 AS position,
  NULL::BLOB AS key, value
FROM (""" + _TERM_MATCH_SQL + """
SELECT DISTINCT h.topic, h."partition", h."offset", m.value, m."timestamp"
FROM hits h JOIN (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages) m
  USING (topic, "partition", "offset"))
"""
