"""Streams: same result as batch, across micro-batches, restarts and replays."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from locations import odd_dir
from moodlake.plans import scored
from moodlake.plans.common import Inputs
from moodlake.plans.tracking import track_terms
from moodlake.sinks.keyed import KeyedTable
from moodlake.streaming import live as S


def _split_topic(base, parts):
    """Writes the messages table as several topic files, oldest first."""
    folder = tempfile.mkdtemp(prefix="topic-")
    msgs = pd.read_parquet(f"{base}/messages.parquet").sort_values("offset", kind="stable")
    for i in range(parts):
        chunk = msgs.iloc[i::parts]
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        chunk.to_parquet(path, index=False)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return folder


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_classify_stream_equals_batch_over_many_batches(spark):
    base = odd_dir()
    folder = _split_topic(base, 4)
    inp = Inputs(spark, base)
    paths = S.StreamPaths.fresh(spark, "test-classify")
    stream = S.read_topic_files(spark, folder, max_files_per_trigger=1)
    S.start_classify_messages(stream, inp.scorer, paths).awaitTermination()
    got = S.emotions_table(spark, paths.tables).current()
    want = scored.classify_messages(spark, base)
    cols = scored.SCORED_COLUMNS
    assert _rows(got, cols) == _rows(want, cols)
    log = S.emotions_table(spark, paths.tables).log()
    assert log.select("batch").distinct().count() == 4


def test_restart_resumes_and_replay_changes_nothing(spark):
    base = odd_dir()
    folder = _split_topic(base, 3)
    inp = Inputs(spark, base)
    paths = S.StreamPaths.fresh(spark, "test-restart")
    S.start_classify_messages(S.read_topic_files(spark, folder, 1), inp.scorer, paths).awaitTermination()
    table = S.emotions_table(spark, paths.tables)
    before = _rows(table.current(), scored.SCORED_COLUMNS)
    n_files = len(table.log().inputFiles())
    # Restarting on the same checkpoint finds nothing new to do.
    S.start_classify_messages(S.read_topic_files(spark, folder, 1), inp.scorer, paths).awaitTermination()
    assert _rows(table.current(), scored.SCORED_COLUMNS) == before
    # Replaying batch 0 by hand overwrites only its own files.
    msgs = spark.read.parquet(os.path.join(folder, "part-000.parquet"))
    posts = S.M.latest_posts(msgs).withColumn(S.ORDER, S.live_order())
    replay = inp.scorer.score(posts, ("project", "tweet_id"))
    table.write(replay, S.ONLINE_WRITER, 0)
    assert _rows(table.current(), scored.SCORED_COLUMNS) == before
    assert len(table.log().inputFiles()) == n_files


def test_keyed_table_first_and_last(spark):
    root = tempfile.mkdtemp(prefix="keyed-")
    rows = [("p", "1", "a", 1), ("p", "2", "b", 2), ("p", "1", "c", 3)]
    df = spark.createDataFrame(rows, "project string, tweet_id string, v string, o int")
    df = df.withColumn("_order", df.o)
    last = KeyedTable(spark, root, "last", ["tweet_id"], "last")
    first = KeyedTable(spark, root, "first", ["tweet_id"], "first")
    last.write(df, "w", 0)
    first.write(df, "w", 0)
    assert _rows(last.current(), ["tweet_id", "v"]) == [("1", "c"), ("2", "b")]
    assert _rows(first.current(), ["tweet_id", "v"]) == [("1", "a"), ("2", "b")]


def test_stream_limit_holds_across_batches(spark):
    base = odd_dir()
    folder = _split_topic(base, 3)
    inp = Inputs(spark, base)
    paths = S.StreamPaths.fresh(spark, "test-limit")
    terms = track_terms(inp.projects())
    S.start_publish_tracked(S.read_topic_files(spark, folder, 1), terms, paths, limit=2).awaitTermination()
    out = S.tracked_table(spark, paths.tables).current()
    assert out.count() == 2


def test_hourly_windows_watermark(spark):
    from moodlake.streaming import windows as W

    base = odd_dir()
    folder = _split_topic(base, 3)
    inp = Inputs(spark, base)
    want = {(r.project, r.hour): r.n_posts for r in scored.hourly_project_emotions(spark, base).collect()}

    def run(delay):
        paths = S.StreamPaths.fresh(spark, "test-hourly")
        S_stream = S.read_topic_files(spark, folder, 1)
        W.start_hourly_emotions(S_stream, inp.scorer, paths, delay).awaitTermination()
        table = W.contributions_table(spark, paths.tables).current()
        return {(r.project, r.hour): r.n_posts for r in W.hourly_totals(table).collect()}

    # With a lateness bound longer than the data's span nothing is dropped.
    assert run(400 * 24 * 3600) == want
    # With no allowed lateness, later batches drop posts older than those already seen.
    strict = run(0)
    assert sum(strict.values()) < sum(want.values())
    assert all(want[k] >= v for k, v in strict.items() if k in want)


def test_archive_keeps_first_write(spark):
    import json

    base = odd_dir()
    got = {(r.project, r.tweet_id): (r.body, r.origin) for r in S.archive_message_stream(spark, base).collect()}
    w = pd.read_parquet(f"{base}/store_writes.parquet").sort_values("seq")
    want = {}
    for r in w.itertuples(index=False):
        if r.store_index.startswith("raw_online_"):
            want[(r.store_index[len("raw_online_"):], r.doc_id)] = (r.body, "store")
    msgs = pd.read_parquet(f"{base}/messages.parquet")
    msgs = msgs.sort_values(["timestamp", "partition", "offset"], kind="stable")
    for r in msgs.itertuples(index=False):
        try:
            text = bytes(r.value).decode("utf-8")
            doc = json.loads(text)
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(doc, dict) or "id" not in doc or doc["id"] is None:
            continue
        key = (r.topic.removeprefix("tweets_"), str(doc["id"]))
        want.setdefault(key, (text, "messages"))
    assert got == want


def _messages(folder, *batches):
    """Topic files of invented posts: (id, text, offset, minute) each, one file for each batch."""
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                            ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", "UTC"))])
        pq.write_table(pa.Table.from_pylist(
            [{"value": ('{"id":%d,"text":"%s"}' % (id_, text)).encode(), "topic": "tweets_demo", "partition": 0,
              "offset": offset, "timestamp": datetime(2026, 3, 1, 0, minute, tzinfo=timezone.utc)}
             for id_, text, offset, minute in rows], schema), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return folder


def test_compacted_table_reads_the_same(spark):
    root = tempfile.mkdtemp(prefix="keyed-")
    rows = [("p", "1", "a", 1), ("p", "2", "b", 2), ("q", "1", "c", 3)]
    df = spark.createDataFrame(rows, "project string, tweet_id string, v string, o int")
    df = df.withColumn("_order", df.o)
    table = KeyedTable(spark, root, "t", ["tweet_id"], "last")
    table.write(df, "w", 0)
    from pyspark.sql import functions as F

    later = df.withColumn("v", F.concat(df.v, F.lit("2"))).withColumn("_order", df.o + 10)
    table.write(later, "w", 1)
    target = tempfile.mkdtemp(prefix="compact-") + "/out"
    table.compact(target)
    again = KeyedTable(spark, target, "t", ["tweet_id"], "last")
    cols = ["project", "tweet_id", "v"]
    assert _rows(again.current(), cols) == _rows(table.current(), cols)
    assert _rows(table.current(), cols) == [("p", "1", "a2"), ("p", "2", "b2"), ("q", "1", "c2")]
