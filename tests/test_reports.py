"""Spike alerts, lexicon suggestions, added track terms and declared formats against plain Python."""

from __future__ import annotations

import csv
import io
import json
import math
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from locations import data_dir, odd_dir
from moodlake import EMOTIONS
from moodlake.plans import scored, tracking, trends, uploads
from moodlake.plans.common import Inputs
from moodlake.operators import messages as M
from moodlake.sources.declared import declared_records
from moodlake.streaming import live as streams


def test_emotion_spikes(spark):
    base = data_dir("sf0.01")
    rows = scored.scored_live_posts(Inputs(spark, base), {"created": M.created_at(F.col("fields"))}).where(
        "created is not null").select("project", F.unix_seconds("created").alias("t"), *EMOTIONS).collect()
    hours = defaultdict(lambda: [0, Counter()])
    for r in rows:
        cell = hours[r.project, r.t // 3600]
        cell[0] += 1
        cell[1].update(e for e in EMOTIONS if r[e] >= 1)
    want = {}
    for (project, hour), (n, carrying) in hours.items():
        earlier = [hours[project, h] for h in range(hour - 168, hour) if (project, h) in hours]
        total = sum(c[0] for c in earlier)
        for e in EMOTIONS if total else ():
            usual = (sum(c[1][e] for c in earlier) + 1) / (total + 2)
            score = (carrying[e] - n * usual) / math.sqrt(n * usual * (1 - usual))
            if score >= 3:
                want[project, hour, e] = (n, carrying[e], pytest.approx(usual), pytest.approx(score))
    got = {(r.project, r.t // 3600, r.emotion): (r.n_posts, r.n_carrying, r.usual, r.score)
           for r in trends.emotion_spike_alerts(spark, base).withColumn("t", F.unix_seconds("hour")).collect()}
    assert want and got == want


def test_lexicon_suggestions(spark):
    base = data_dir("sf0.01")
    inp = Inputs(spark, base)
    posts = {(r.project, r.tweet_id): {e for e in EMOTIONS if r[e] >= 1}
             for r in scored.scored_live_posts(inp).collect()}
    known = {r.word for r in inp.lexicon.select("word").collect()}
    holding = defaultdict(list)
    for r in scored.normalize_text(spark, base).collect():
        for word in set(r.words) - known:
            holding[word].append(posts[r.project, r.tweet_id])
    n, all_carrying = len(posts), Counter(e for found in posts.values() for e in found)
    want = {}
    for word, found in holding.items():
        for e in EMOTIONS:
            both, rows, column = sum(e in f for f in found), len(found), all_carrying[e]
            if not both or both / rows <= column / n:
                continue
            cells = [(both, rows, column), (rows - both, rows, n - column), (column - both, n - rows, column),
                     (n - rows - column + both, n - rows, n - column)]
            evidence = 2 * sum(c * math.log(c * n / (r * k)) for c, r, k in cells if c)
            if evidence >= 10.83:
                want[word, e] = (rows, both, pytest.approx(both * n / rows / column), pytest.approx(evidence))
    got = {(r.word, r.emotion): (r.n_posts, r.n_carrying, r.lift, r.evidence)
           for r in trends.suggest_lexicon_entries(spark, base).collect()}
    assert want and got == want


def test_added_terms_forward_what_stored_terms_miss(spark):
    base = odd_dir()
    inp = Inputs(spark, base)
    keys = lambda df: {(r.topic, r.partition, r.offset) for r in df.collect()}
    projects = inp.projects()
    stored = keys(tracking.tracked_messages(inp.messages(), tracking.track_terms(projects)))
    more = projects.withColumn("search_terms", F.concat_ws(",", "search_terms", F.lit("RT,don't")))
    every = keys(tracking.tracked_messages(inp.messages(), tracking.track_terms(more)))
    rows = streams.publish_added_terms(spark, base)
    assert keys(rows) == every - stored and rows.count() == len(every - stored)


def test_declared_csv_and_json_equal_plain_parsers(spark):
    base = data_dir("sf0.01")
    types = dict(pd.read_parquet(f"{base}/projects.parquet", columns=["name", "file_type"]).values)
    want = Counter()
    for r in pd.read_parquet(f"{base}/project_files.parquet").itertuples(index=False):
        body = r.body.removeprefix("\ufeff")
        if types[r.project] == "CSV":
            rows = [x for x in csv.reader(io.StringIO(body, newline="")) if x]
            want.update((r.path, frozenset(zip(rows[0], (v or None for v in x)))) for x in rows[1:])
        elif types[r.project] == "JSON":
            for line in filter(str.strip, body.split("\n")):
                try:
                    record = json.loads(line)
                except ValueError:
                    want[r.path, line.rstrip("\r")] += 1
                    continue
                want[r.path, frozenset((k, str(v) if isinstance(v, int) else v) for k, v in record.items()
                                       if not isinstance(v, dict))] += 1
    nested = lambda v: v is not None and v.startswith("{")
    got = Counter((r.path, r.raw if r.record is None else frozenset((k, v) for k, v in r.record.items() if not nested(v)))
                  for r in uploads.multi_format_scan(spark, base).where("file_type != 'XML'").collect())
    assert got == want


def test_declared_xml(spark):
    # Made up for the test; the second record is left open on purpose.
    body = ("<?xml version='1.0'?>\n<posts>\n<post><id>007</id><text>a &lt;b&gt; &amp;lt;\nc</text><n/></post>\n"
            "<post><id>8</id><text>open</post>\n<post>\n  <text></text>\n  <id> 9</id>\n</post>\n</posts>\n")
    files = spark.createDataFrame([("p", "XML", "x", body), ("p", "XML", "empty", ""), ("p", "XML", "none", "<posts/>")],
                                  "project string, file_type string, path string, body string")
    rows = declared_records(files).collect()
    assert [r.record for r in rows] == [{"id": "007", "text": "a <b> &lt;\nc", "n": None}, None,
                                        {"text": None, "id": " 9"}]
    assert [r.raw and r.raw.strip() for r in rows] == [None, "<post><id>8</id><text>open</post>", None]
