"""Building blocks on small frames the tests build, including lopsided ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from moodlake.operators.joins import lookup_join, materialize
from moodlake.operators.sequence import positions
from moodlake.sinks.keyed import resolve


def test_positions_consecutive_with_a_hot_group(spark):
    # One group holds most rows, as a busy topic would.
    rows = [("hot", i % 97, i) for i in range(3000)] + [("cold", 5, i) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, t int, o int")
    out = positions(df, "g", ["t", "o"], slices=6).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append(((r.t, r.o), r.position))
    for g, items in by_group.items():
        items.sort()
        assert [p for _, p in items] == list(range(len(items)))


def test_resolve_last_and_first_with_a_hot_key(spark):
    rows = [("p", "0", f"v{i}", i) for i in range(500)] + [("p", "1", "x", 3), ("q", "0", "y", 1)]
    df = spark.createDataFrame(rows, "project string, tweet_id string, v string, o int")
    df = df.withColumn("_order", F.col("o"))
    last = {(r.project, r.tweet_id): r.v for r in resolve(df, ["project", "tweet_id"], "last").collect()}
    first = {(r.project, r.tweet_id): r.v for r in resolve(df, ["project", "tweet_id"], "first").collect()}
    assert last == {("p", "0"): "v499", ("p", "1"): "x", ("q", "0"): "y"}
    assert first == {("p", "0"): "v0", ("p", "1"): "x", ("q", "0"): "y"}


def test_lookup_join_gives_the_same_rows_however_long_the_lookup_is(spark):
    # One word holds most rows, as a common word would; some words are unknown or null.
    words = ["the"] * 900 + [f"w{i}" for i in range(200)] * 2 + ["unknown", None]
    rows = spark.createDataFrame(list(enumerate(words)), "id int, word string")
    lookup = materialize(spark.createDataFrame([("the", 0), *((f"w{i}", i) for i in range(200))], "word string, n int"))
    want = sorted((i, w, 0 if w == "the" else int(w[1:])) for i, w in enumerate(words) if w not in ("unknown", None))
    for limit in (1000, 10):
        found = lookup_join(rows, lookup, "word", max_rows=limit, heavy_share=0.01)
        assert sorted((r.id, r.word, r.n) for r in found.collect()) == want
    assert lookup_join(rows.limit(0), lookup, "word", max_rows=10).count() == 0
