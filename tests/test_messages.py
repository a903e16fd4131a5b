"""Message parsing jobs against plain-Python parsing of the odd tables."""

from __future__ import annotations

import pandas as pd

import brute
from locations import odd_dir
from moodlake.plans import live


def _distinct(base):
    msgs = pd.read_parquet(f"{base}/messages.parquet")
    return msgs.drop_duplicates(["topic", "partition", "offset"])


def test_extract_id_text(spark):
    base = odd_dir()
    got = {(r.topic, r.partition, r.offset): (r.tweet_id, r.tweet_text)
           for r in live.extract_id_text(spark, base).collect()}
    expected = {}
    for r in _distinct(base).itertuples(index=False):
        _, doc = brute.parse(r.value)
        if doc is None:
            continue
        tid = brute.as_text(doc["id"]) if "id" in doc else "0"
        text = brute.as_text(doc["text"]) if "text" in doc else ""
        expected[(r.topic, r.partition, r.offset)] = (tid, text)
    assert got == expected


def test_rejects_and_require_id(spark):
    base = odd_dir()
    got = {(r.topic, r.partition, r.offset): r.reason
           for r in live.message_rejects(spark, base).collect()}
    with_id = {(r.topic, r.partition, r.offset) for r in live.require_id(spark, base).collect()}
    expected, expected_ids = {}, set()
    for r in _distinct(base).itertuples(index=False):
        key = (r.topic, r.partition, r.offset)
        text, doc = brute.parse(r.value)
        if text is None:
            expected[key] = "not_utf8"
        elif doc is None:
            expected[key] = "not_object"
        else:
            if "id" in doc:
                expected_ids.add(key)
            if "id" in doc and doc["id"] is None:
                expected[key] = "null_id"
    assert got == expected
    assert with_id == expected_ids


def test_latest_per_id_is_last_in_message_order(spark):
    base = odd_dir()
    got = live.latest_per_id(spark, base).toPandas()
    expected = brute.latest_posts(pd.read_parquet(f"{base}/messages.parquet"))
    assert len(got) == len(expected)
    for r in got.itertuples(index=False):
        order, text, _ = expected[(r.project, r.tweet_id)]
        assert (r.partition, r.offset) == order[1:]
        assert r.tweet_text == text


def test_redelivery_counts(spark):
    base = odd_dir()
    msgs = pd.read_parquet(f"{base}/messages.parquet")
    got = {r.topic: r for r in live.redelivery_report(spark, base).collect()}
    for topic, g in msgs.groupby("topic"):
        d = g.drop_duplicates(["partition", "offset"])
        r = got[topic]
        assert r.n_rows == len(g) and r.n_messages == len(d)
        assert r.n_payloads == d.value.map(bytes).nunique()


def test_only_a_whole_json_object_is_a_post(spark):
    from moodlake.operators import messages as M
    from pyspark.sql import functions as F

    # Invented payloads, most of them broken on purpose.
    payloads = {'{"id":1}': True, ' {"id":1} ': True, "{}": True, '{"id":1}]': False, '{"id":1}],[2': False,
                "{'id':1}": False, '{"id":1},{}': False, "[1]": False, "null": False, "": False, '{"id":NaN}': False}
    frame = spark.createDataFrame([(p,) for p in payloads], "p string")
    assert {r[0]: r[1] for r in frame.select("p", M.object_fields(F.col("p")).isNotNull()).collect()} == payloads
    texts = spark.createDataFrame([('{"text":"5"}',), ('{"text":5}',), ('{"text":null}',), ("{}",)], "p string")
    assert [r[0] for r in texts.select(M.is_string(F.col("p"), "text")).collect()] == [True, False, False, False]


def test_a_number_before_a_line_break_is_text(spark):
    from moodlake.sources.csvtext import cell_type
    from pyspark.sql import functions as F

    cells = spark.createDataFrame([("123",), ("123\n",), ("1.5\n",)], "c string")
    assert [r[0] for r in cells.select(cell_type(F.col("c"))).collect()] == ["int", "string", "string"]
