"""Live-message reports against plain-Python versions on the odd tables."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd

import brute
from locations import odd_dir
from moodlake.plans import live


def _distinct(base):
    return pd.read_parquet(f"{base}/messages.parquet").drop_duplicates(["topic", "partition", "offset"])


def _created(doc):
    try:
        return dt.datetime.strptime(doc["created_at"], "%a %b %d %H:%M:%S %z %Y")
    except (KeyError, TypeError, ValueError):
        return None


def test_json_to_map_values(spark):
    base = odd_dir()
    got = {(r.topic, r.partition, r.offset): r.fields for r in live.json_to_map(spark, base).collect()}
    n = 0
    for r in _distinct(base).itertuples(index=False):
        _, doc = brute.parse(r.value)
        key = (r.topic, r.partition, r.offset)
        if doc is None:
            assert key not in got
            continue
        fields = got[key]
        assert set(fields) == set(doc)
        for k, v in doc.items():
            if isinstance(v, (dict, list)):
                assert json.loads(fields[k]) == v
            else:
                assert fields[k] == brute.as_text(v)
        n += 1
    assert n == len(got)


def test_decode_payload(spark):
    base = odd_dir()
    got = {(r.topic, r.partition, r.offset): r.payload for r in live.decode_payload(spark, base).collect()}
    for r in _distinct(base).itertuples(index=False):
        try:
            want = bytes(r.value).decode("utf-8")
        except UnicodeDecodeError:
            want = None
        assert got[(r.topic, r.partition, r.offset)] == want


def test_late_message_report(spark):
    base = odd_dir()
    got = {r.topic: r for r in live.late_message_report(spark, base).collect()}
    per: dict = {}
    for r in _distinct(base).itertuples(index=False):
        _, doc = brute.parse(r.value)
        if doc is None:
            continue
        c = _created(doc)
        if c is None:
            continue
        lag = (pd.Timestamp(r.timestamp).to_pydatetime() - c).total_seconds()
        s = per.setdefault(r.topic, [0, 0, 0, None])
        s[0] += 1
        s[1] += lag > 3600
        s[2] += lag < 0
        s[3] = lag if s[3] is None else max(s[3], lag)
    assert set(got) == set(per)
    for topic, (n, late, ahead, mx) in per.items():
        r = got[topic]
        assert (r.n_posts, r.n_late, r.n_ahead) == (n, late, ahead)
        assert r.max_lag_seconds == int(mx // 1)


def test_approx_distinct_authors_within_5_percent(spark):
    base = odd_dir()
    got = {r.topic: r.estimate for r in live.approx_distinct_authors(spark, base).collect()}
    exact: dict = {}
    for r in _distinct(base).itertuples(index=False):
        _, doc = brute.parse(r.value)
        if doc is None or not isinstance(doc.get("user"), dict) or doc["user"].get("id") is None:
            continue
        exact.setdefault(r.topic, set()).add(str(doc["user"]["id"]))
    assert set(got) == set(exact)
    for topic, ids in exact.items():
        assert abs(got[topic] - len(ids)) <= 0.05 * len(ids)


def test_message_range_scan_defaults(spark):
    base = odd_dir()
    msgs = _distinct(base)
    part = msgs[(msgs.topic == "tweets_harbor_voices") & (msgs.partition == 0)]
    lo = part.offset.min()
    want = set(part[(part.offset >= lo) & (part.offset < lo + 2)].offset)
    got = live.message_range_scan(spark, base).collect()
    assert {r.offset for r in got} == want and len(got) == len(want)


def test_json_schema_infer_counts(spark):
    base = odd_dir()
    got = {r.path: (r.json_type, r.n_docs) for r in live.json_schema_infer(spark, base).collect()}
    docs = []
    for r in _distinct(base).itertuples(index=False):
        if r.topic != "tweets_harbor_voices":
            continue
        _, doc = brute.parse(r.value)
        if doc is not None:
            docs.append(doc)
    n_text = sum(1 for d in docs if isinstance(d.get("text"), str))
    assert got["text"] == ("string", n_text)
    assert got["id"][0] == "bigint"
    assert got["user"][0] == "struct"
    assert got["entities.hashtags"][0] == "array"
    assert got["entities.hashtags[].text"][0] == "string"
