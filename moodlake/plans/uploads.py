"""Batch jobs over uploaded CSV files (archived posts and topic labels).

Files are ordered by (arrived, upload_id) and records by position, so
"first" and "last" writes are defined across files.  Resolution by key
uses partial aggregates (min/max over an order struct) or joins on the
unique record coordinate (upload_id, record), never a window over a key,
so a hot id cannot pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.operators.joins import bounded_broadcast, materialize, materialize_bucketed
from moodlake.operators.scoring import score_columns
from moodlake.plans.common import Inputs
from moodlake.session import new_run_dir
from moodlake.sinks.collections import ARCHIVED, STORED, by_rank, by_time, raw_offline_table, topic_emotions_table
from moodlake.sinks.keyed import ORDER
from moodlake.sources import csvtext
from moodlake.sources.csvtext import record_map
from moodlake.sources.declared import declared_records

TWEETS = "tweets"
TOPICS = "topics"
UPLOAD_KEYS = ("upload_id", "project", "kind", "arrived")


def _upload_records(inp: Inputs, kind: str | None = None) -> DataFrame:
    files = inp.uploads()
    if kind:
        files = files.where(F.col("kind") == kind)
    return csvtext.data_records(files, keep=UPLOAD_KEYS)


def csv_scan_strings(spark: SparkSession, base: str) -> DataFrame:
    """One row per (upload, data record, header column) with the cell text."""
    recs = _upload_records(Inputs(spark, base))
    cols = recs.select("upload_id", "record", "cells",
                       F.posexplode("header").alias("__i", "column_name"))
    return cols.select("upload_id", "record", "column_name",
                       F.get(F.col("cells"), F.col("__i")).alias("value"))


def csv_scan_inferred(spark: SparkSession, base: str) -> DataFrame:
    """Per non-empty upload and header column, the narrowest type of its cells.

    Cell types are folded per (upload, column) by a partial aggregate, so
    the shuffle carries one small row per column and task.
    """
    files = csvtext.parse_files(Inputs(spark, base).uploads()).where(F.col("header").isNotNull())
    columns = files.select("upload_id", F.posexplode("header").alias("__i", "name"))
    cells = (files.select("upload_id", F.explode("data").alias("__rec"))
             .select("upload_id", F.posexplode(csvtext.cells(F.col("__rec"))).alias("__i", "v"))
             .where(F.col("v").isNotNull()))
    types = (cells.groupBy("upload_id", "__i")
             .agg(F.collect_set(csvtext.cell_type(F.col("v"))).alias("types")))
    out = columns.join(types, ["upload_id", "__i"], "left")
    empty = F.array().cast("array<string>")
    return out.select("upload_id", (F.col("__i") + 1).cast("int").alias("position"), "name",
                      csvtext.merged_type(F.coalesce("types", empty)).alias("inferred_type"))


def _topic_rows(inp: Inputs) -> DataFrame:
    recs = _upload_records(inp, TOPICS)
    return recs.select(
        *UPLOAD_KEYS, "record",
        F.get(F.col("cells"), 0).alias("_c0"),
        csvtext.cell("X").try_cast("bigint").alias("X"),
        csvtext.cell("topic").try_cast("int").alias("topic"),
        csvtext.cell("probability").try_cast("double").alias("probability"),
        csvtext.cell("keywords").alias("keywords"))


def csv_scan_drop_index(spark: SparkSession, base: str) -> DataFrame:
    """Topic-label records with typed columns; the leading row label is dropped."""
    return _topic_rows(Inputs(spark, base)).select(
        "upload_id", "record", "X", "topic", "probability", "keywords")


def load_topic_batch(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Writes topic-label records to the tables below ``root``; the last of each X stays, an empty X is rejected."""
    rows = _topic_rows(Inputs(spark, base)).where(F.col("X").isNotNull())
    columns = ["project", "X", "topic", "probability", "keywords"]
    order = by_time(F.col("arrived"), ARCHIVED, F.col("upload_id"), F.col("record"))
    table = topic_emotions_table(spark, root or new_run_dir(spark, "topics"))
    table.write(rows.select(*columns, order.alias(ORDER)), "load_topic_batch", 0)
    return table.current().select(*columns)


def csv_schema_drift(spark: SparkSession, base: str) -> DataFrame:
    """Uploads whose header departs from their project's first header of that kind."""
    files = (csvtext.parse_files(Inputs(spark, base).uploads())
             .where(F.col("header").isNotNull())
             .select("upload_id", "project", "kind", "arrived", "header"))
    order = F.struct("arrived", "upload_id")
    refs = (files.groupBy("project", "kind")
            .agg(F.min_by(F.struct(order.alias("o"), F.col("header")), order).alias("r"))
            .select("project", "kind", F.col("r.o").alias("ref_order"),
                    F.col("r.header").alias("ref")))
    later = (files.join(bounded_broadcast(refs), ["project", "kind"])
             .where((order > F.col("ref_order")) & (F.col("header") != F.col("ref"))))
    hdr, ref = F.col("header"), F.col("ref")
    shared_hdr = F.filter(hdr, lambda c: F.array_contains(ref, c))
    shared_ref = F.filter(ref, lambda c: F.array_contains(hdr, c))
    return later.select("upload_id", "project", "kind",
                        F.filter(ref, lambda c: ~F.array_contains(hdr, c)).alias("missing"),
                        F.filter(hdr, lambda c: ~F.array_contains(ref, c)).alias("extra"),
                        (shared_hdr != shared_ref).alias("reordered"))


def multi_format_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every record of the files dropped by projects, read as the CSV, JSON or XML that each declares."""
    inp = Inputs(spark, base)
    types = bounded_broadcast(inp.projects().select(F.col("name").alias("project"), "file_type"))
    return declared_records(inp.table("project_files", "project", "path", "body").join(types, "project", "left"))


# ------------------------------------------------------- archived posts

def field_columns(projects: DataFrame) -> DataFrame:
    """(project, id_col, text_col): the columns that hold a project's ids and texts."""
    mapped = F.col("field_mappings")
    return bounded_broadcast(projects.select(
        F.col("name").alias("project"), F.coalesce(mapped["id"], F.lit("id")).alias("id_col"),
        F.coalesce(mapped["text"], F.lit("text")).alias("text_col")))


def archived_records(inp: Inputs) -> DataFrame:
    """Every data record of every ``tweets`` upload with its mapped id and text."""
    recs = _upload_records(inp, TWEETS).join(field_columns(inp.projects()), "project", "left")
    id_col = F.coalesce(F.col("id_col"), F.lit("id"))
    text_col = F.coalesce(F.col("text_col"), F.lit("text"))
    return recs.select(*UPLOAD_KEYS, "record", "header", "cells",
                       csvtext.cell(id_col).alias("tweet_id"),
                       csvtext.cell(text_col).alias("tweet_text"))


def field_mapping(spark: SparkSession, base: str) -> DataFrame:
    """Each archived record's id and text, picked by its project's field mapping."""
    return archived_records(Inputs(spark, base)).select(
        "upload_id", "record", "project", "tweet_id", "tweet_text")


def head_rows(spark: SparkSession, base: str, n: int | None = 100, k: int = 0) -> DataFrame:
    """Records k + 1 .. k + n of each archive upload (all when n is 0 or None)."""
    recs = _upload_records(Inputs(spark, base), TWEETS)
    keep = F.col("record") > k
    if n:
        keep = keep & (F.col("record") <= k + n)
    return recs.where(keep).select("upload_id", "record")


def emotion_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every archived record scored on its own, repeated and empty ids included."""
    inp = Inputs(spark, base)
    recs = materialize_bucketed(archived_records(inp).select("upload_id", "record", "tweet_text"),
                                ["upload_id", "record"])
    scored = inp.scorer.score(recs, ["upload_id", "record"])
    return scored.select("upload_id", "record", *score_columns())


def stored_keys(writes: DataFrame, prefix: str) -> DataFrame:
    """(project, tweet_id) keys present in the store under ``prefix<project>``."""
    return (writes.where(F.col("store_index").startswith(prefix))
            .select(F.expr(f"substring(store_index, {len(prefix) + 1})").alias("project"),
                    F.col("doc_id").alias("tweet_id"))
            .distinct())


def insert_outcomes(recs: DataFrame, existing: DataFrame) -> DataFrame:
    """Outcome of inserting records first-write-wins under (project, tweet_id).

    ``reason`` is null for an accepted record, ``null_key`` for an empty id,
    ``stored`` when the key already existed, ``repeated`` when an earlier
    record of this input took it.  The first record per key is found with a
    partial ``min`` over the order, then matched back on the unique record
    coordinate, so a hot key costs no more than any other.
    """
    order = F.struct("arrived", "upload_id", "record")
    keyed = recs.where(F.col("tweet_id").isNotNull())
    firsts = (keyed.groupBy("project", "tweet_id").agg(F.min(order).alias("o"))
              .select(F.col("o.upload_id").alias("__u"), F.col("o.record").alias("__r"),
                      F.lit(True).alias("__first")))
    flagged = recs.join(firsts, (F.col("upload_id") == F.col("__u"))
                        & (F.col("record") == F.col("__r")), "left")
    existing = existing.select(F.col("project").alias("__p"), F.col("tweet_id").alias("__t"),
                               F.lit(True).alias("__stored"))
    flagged = flagged.join(existing, (F.col("project") == F.col("__p"))
                           & (F.col("tweet_id") == F.col("__t")), "left")
    reason = (F.when(F.col("tweet_id").isNull(), F.lit("null_key"))
               .when(F.col("__stored").isNotNull(), F.lit("stored"))
               .when(F.col("__first").isNull(), F.lit("repeated")))
    return flagged.withColumn("reason", reason).drop("__u", "__r", "__first", "__p", "__t",
                                                      "__stored")


def insert_archived(inp: Inputs, root: str | None = None, head: int | None = None,
                    writer: str = "load_raw_batch") -> DataFrame:
    """Inserts archived records into the raw collections below ``root``, first write wins.

    Returns every record with its outcome.  ``head`` takes only the first
    records of each file.  Keys that the store or another job's write holds
    are refused, so running it again leaves the collections as they are.
    """
    recs = archived_records(inp)
    if head:
        recs = recs.where(F.col("record") <= head)
    table = raw_offline_table(inp.spark, root or new_run_dir(inp.spark, "archive"))
    existing = stored_keys(inp.store_writes(), "raw_offline_")
    others = table.log_without(writer, 0)
    if others is not None:
        existing = existing.union(others.select("project", "tweet_id")).distinct()
    outcomes = materialize(insert_outcomes(recs, existing))
    table.write(outcomes.where(F.col("reason").isNull()).select(
        "project", "tweet_id", "tweet_text", record_map(F.col("header"), F.col("cells")).alias("record"),
        by_rank(STORED, F.col("arrived"), F.col("upload_id"), F.col("record")).alias(ORDER)), writer, 0)
    return outcomes


def insert_if_absent(spark: SparkSession, base: str) -> DataFrame:
    """Archived records accepted by a first-write-wins insert into the raw collection."""
    out = insert_archived(Inputs(spark, base))
    return out.where(F.col("reason").isNull()).select("project", "tweet_id", "upload_id", "record")


def bulk_insert_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Archived records the first-write-wins insert refuses, with the reason."""
    out = insert_archived(Inputs(spark, base))
    return out.where(F.col("reason").isNotNull()).select(
        "project", "upload_id", "record", "tweet_id", "reason")


def load_raw_batch(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The first ``n`` records of each archive file, inserted first-write-wins, each marked accepted or not."""
    out = insert_archived(Inputs(spark, base), head=n)
    return out.select("project", "upload_id", "record", "tweet_id",
                      F.col("reason").isNull().alias("accepted"))


def topic_emotion_join(spark: SparkSession, base: str) -> DataFrame:
    """Emotion totals per (project, topic) over posts that carry a topic label."""
    from moodlake.plans.scored import scored_live_posts

    inp = Inputs(spark, base)
    topics = load_topic_batch(spark, base).select(
        "project", F.col("X").cast("string").alias("tweet_id"), "topic")
    scored = scored_live_posts(inp)
    joined = scored.join(topics, ["project", "tweet_id"])
    sums = [F.sum(c).cast("bigint").alias(c) for c in score_columns()]
    return joined.groupBy("project", "topic").agg(F.count("*").alias("n_posts"), *sums)


def accepted_archive_records(inp: Inputs) -> DataFrame:
    """Archive records the file classifier accepts: files whose header equals the
    project's first header (names and order), records with a non-empty id."""
    files = csvtext.parse_files(inp.uploads().where(F.col("kind") == TWEETS))
    heads = files.where(F.col("header").isNotNull()).select("upload_id", "project", "arrived",
                                                            "header")
    order = F.struct("arrived", "upload_id")
    refs = (heads.groupBy("project").agg(F.min_by(F.col("header"), order).alias("ref")))
    ok = (heads.join(bounded_broadcast(refs), "project")
          .where(F.col("header") == F.col("ref")).select("upload_id"))
    recs = archived_records(inp).join(bounded_broadcast(materialize(ok)), "upload_id", "left_semi")
    return recs.where(F.col("tweet_id").isNotNull())
