"""Live messages: decoding, JSON parsing, id and text extraction.

A message row has Kafka's columns (key, value, topic, partition, offset,
timestamp).  A payload is *usable* when its bytes are valid UTF-8 and the
text is exactly one JSON object.  Usable payloads expose their top-level
fields as a ``map<string,string>``: string values unescaped, numbers as
their literal digits (so 19-digit ids stay exact), nested values as JSON
text.  Keeping the map rather than a struct preserves the difference
between an absent key and an explicit JSON null.

Everything here is built-in Spark SQL; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE_KEY = ("topic", "partition", "offset")
TOPIC_PREFIX = "tweets_"
TRACKED_PREFIX = "tracked_"

# Reasons a payload is quarantined instead of becoming a post.
NOT_UTF8 = "not_utf8"
NOT_OBJECT = "not_object"
NULL_ID = "null_id"

_CLOSING = "last element"


def message_order() -> Column:
    """Write order of live messages: broker time, then partition, then offset."""
    return F.struct(F.col("timestamp"), F.col("partition"), F.col("offset"))


def project_of(topic: Column) -> Column:
    """The project a topic belongs to: its name without the ``tweets_`` or ``tracked_`` prefix."""
    return F.regexp_replace(topic, f"^({TOPIC_PREFIX}|{TRACKED_PREFIX})", "")


def distinct_messages(msgs: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); rows sharing it are whole copies.

    A hash aggregate with map-side partial dedupe, keyed on the full message
    coordinate, so no single key can be hot.
    """
    return msgs.dropDuplicates(list(MESSAGE_KEY))


def decoded_payload(value: Column) -> Column:
    """Value bytes as UTF-8 text, or null for bytes that are not UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _wrapped_objects(payload: Column) -> Column:
    """The payload and a closing object, as elements of one array of maps.

    Trailing junk, a second object, a bracket that closes the array early,
    arrays, scalars and truncated text all fail to give exactly these two.
    """
    closing = f',{{"{_CLOSING}":""}}]'
    return F.from_json(F.concat(F.lit("["), payload, F.lit(closing)), "array<map<string,string>>",
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def _single_object(parsed: Column) -> Column:
    first = F.get(parsed, 0)
    last = F.get(parsed, 1)
    return F.when((F.size(parsed) == 2) & first.isNotNull() & F.map_contains_key(last, _CLOSING), first)


def object_fields(payload: Column) -> Column:
    """Top-level fields of a payload that is exactly one JSON object, else null.

    As a column expression it parses more than once; frames should go
    through ``with_fields``, which parses each payload once.
    """
    return _single_object(_wrapped_objects(payload))


def with_fields(msgs: DataFrame) -> DataFrame:
    """Adds ``payload`` (decoded text or null) and ``fields`` (map or null).

    The parse runs inside a generator (``inline`` of a one-element array), a
    boundary the optimizer cannot inline through, so each payload is parsed
    exactly once however often ``fields`` is used or filtered on later.
    """
    payload = decoded_payload(F.col("value"))
    parsed = F.struct(payload.alias("payload"), _wrapped_objects(payload).alias("__objs"))
    once = msgs.select("*", F.inline(F.array(parsed)))
    return once.withColumn("fields", _single_object(F.col("__objs"))).drop("__objs")


def is_string(payload: Column, name: str) -> Column:
    """Whether a top-level field of a payload is a JSON string."""
    value = F.try_variant_get(F.try_parse_json(payload), f"$.{name}", "variant")
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def field_or(fields: Column, name: str, absent: str) -> Column:
    """A top-level field; ``absent`` when the key is missing, null when JSON null."""
    return F.when(F.map_contains_key(fields, name), fields[name]).otherwise(F.lit(absent))


def tweet_id(fields: Column) -> Column:
    """Top-level ``id`` as exact text: absent gives "0", JSON null gives null."""
    return field_or(fields, "id", "0")


def tweet_text(fields: Column) -> Column:
    """Top-level ``text``: absent gives "", JSON null gives null."""
    return field_or(fields, "text", "")


def reject_reason(payload: Column, fields: Column) -> Column:
    """Why a message cannot become a stored post, or null when it can."""
    return (F.when(payload.isNull(), F.lit(NOT_UTF8))
             .when(fields.isNull(), F.lit(NOT_OBJECT))
             .when(F.map_contains_key(fields, "id") & fields["id"].isNull(), F.lit(NULL_ID)))


def usable_posts(msgs: DataFrame) -> DataFrame:
    """Usable messages with project, tweet_id and tweet_text; null ids dropped.

    Control notices (no top-level ``id``) stay, under tweet_id "0", as the
    live classifier keys them.  ``msgs`` may already carry ``fields``.
    """
    parsed = msgs if "fields" in msgs.columns else with_fields(msgs)
    parsed = parsed.where(F.col("fields").isNotNull())
    return (parsed
            .withColumn("project", project_of(F.col("topic")))
            .withColumn("tweet_id", tweet_id(F.col("fields")))
            .withColumn("tweet_text", tweet_text(F.col("fields")))
            .where(F.col("tweet_id").isNotNull()))


def latest_posts(msgs: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per (project, tweet_id): the last usable message in message order.

    ``extra`` names further expressions over the parsed message (they may use
    ``fields``) to carry from the winning message.  ``max_by`` is a partial
    aggregate, so a hot key (all control notices of a topic share id "0") is
    combined map-side before the shuffle.  Whole-row copies are identical and
    cannot change the winner.
    """
    extra = extra or {}
    posts = usable_posts(msgs)
    carried = [F.col("partition"), F.col("offset"), F.col("timestamp"), F.col("tweet_text")]
    carried += [expr.alias(name) for name, expr in extra.items()]
    winner = F.max_by(F.struct(*carried), message_order()).alias("w")
    return (posts.groupBy("project", "tweet_id").agg(winner)
                 .select("project", "tweet_id", "w.*"))


def top_level_lang(fields: Column) -> Column:
    return fields["lang"]


def user_id(fields: Column) -> Column:
    """Nested ``user.id`` as exact decimal text, or null."""
    return F.from_json(fields["user"], "id string")["id"]


def hashtags(fields: Column) -> Column:
    """Distinct lower-cased ``entities.hashtags[].text`` values of a post."""
    tags = F.from_json(fields["entities"], "hashtags array<struct<text: string>>")["hashtags"]
    texts = F.transform(tags, lambda t: F.lower(t["text"]))
    return F.array_distinct(F.filter(texts, lambda t: t.isNotNull()))


# Feed timestamps look like "Sun Mar 01 01:53:47 +0000 2026".  Spark's parser
# does not accept day names, so the day name is checked by pattern and the
# rest is parsed as "MMM dd HH:mm:ss Z yyyy".
_DAY_PREFIX = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
_CREATED_AT_REST = "MMM dd HH:mm:ss Z yyyy"


def parse_created_at(text: Column) -> Column:
    """A feed timestamp string as a timestamp, or null when unreadable."""
    rest = F.regexp_replace(text, _DAY_PREFIX, "")
    return F.when(text.rlike(_DAY_PREFIX),
                  F.try_to_timestamp(rest, F.lit(_CREATED_AT_REST)))


def utc_hour(ts: Column) -> Column:
    """The UTC hour a timestamp falls in, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def created_at(fields: Column) -> Column:
    """Top-level ``created_at`` parsed as a feed timestamp, or null when unreadable."""
    return parse_created_at(fields["created_at"])
