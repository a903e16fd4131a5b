"""Streams of uploaded files: how uploads are fed, and what each micro-batch writes."""

from __future__ import annotations

from datetime import datetime, timezone

from moodlake.sinks.keyed import KeyedTable
from moodlake.streaming.live import StreamPaths

SCHEMA = "upload_id long, project string, kind string, arrived timestamp, body string"


def _uploads(spark, n, kind="tweets", body="id,text\n{i},sun\n"):
    """Invented uploads of one project, the last to arrive with the lowest id."""
    rows = [(n - i, "demo", kind, datetime(2026, 3, 1, i, tzinfo=timezone.utc), body.format(i=i)) for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def _jobs(spark, group, fn):
    spark.sparkContext.setJobGroup(group, group)
    fn()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_a_large_table_is_resolved_by_more_tasks(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), "t", ["tweet_id"], "last", "project string, tweet_id string, _order int")
    for batch in range(2):
        rows = spark.range(500).selectExpr("'p' as project", "cast(id as string) as tweet_id", f"{batch} as _order")
        table.write(rows, "w", batch)
    few = table.current()
    monkeypatch.setattr("moodlake.sinks.keyed.TASK_BYTES", 100)
    many = table.current()
    assert many.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions")) >= few.rdd.getNumPartitions()
    assert sorted(many.collect()) == sorted(few.collect())
    assert many.where("_order = 1").count() == 500
