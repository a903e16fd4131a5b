"""Physical plan shapes the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from locations import data_dir
from moodlake.plans import live, scored, uploads
from moodlake.plans.common import POST_KEY, Inputs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_scoring_plan_broadcasts_and_keeps_key_partitioning(spark):
    inp = Inputs(spark, data_dir("sf0.01"))
    posts = scored.live_posts(inp)
    text = plan_text(inp.scorer.score(posts, POST_KEY))
    assert "BroadcastHashJoin" in text
    assert "BatchEvalPython" not in text
    assert "Bucketed: true" in text
    # Per-post sums and the zero-fill join reuse the bucketing: no shuffle at all.
    assert "Exchange hashpartitioning" not in text


def test_vocabulary_python_is_arrow_batched(spark):
    inp = Inputs(spark, data_dir("sf0.01"))
    vocab = spark.createDataFrame([("joy",), ("feet",)], "token string")
    text = plan_text(inp.normalizer.word_map(vocab))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text


def test_range_scan_pushes_filters_and_prunes(spark):
    text = plan_text(live.message_range_scan(spark, data_dir("sf0.01"), start=0, end=2))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(topic), IsNotNull(partitio" in scan
    assert "(topic#" in scan and "tweets_harbor_voice" in scan
    text = plan_text(live.latest_per_id(spark, data_dir("sf0.01")))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "key:" not in read_schema


def test_upload_bodies_are_parsed_once(spark):
    for job in (uploads.csv_scan_strings, uploads.field_mapping):
        plan = job(spark, data_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
        # One for a file's records, one for its header's cells and one for a record's.
        assert plan.count("regexp_extract_all(") == 3
