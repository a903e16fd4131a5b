"""Store and track-term jobs against plain-Python versions."""

from __future__ import annotations

import json

import pandas as pd
import regex

import brute
from locations import data_dir
from moodlake.plans import tracking

WORD = regex.compile(r"[\p{L}\p{N}_]+")


def _current(base):
    w = pd.read_parquet(f"{base}/store_writes.parquet")
    return w.sort_values("seq").groupby(["store_index", "doc_id"], as_index=False).last()


def _doc(body):
    try:
        d = json.loads(body)
    except ValueError:
        return {}
    return d if isinstance(d, dict) else {}


def _raw(base):
    rows = []
    for r in _current(base).itertuples(index=False):
        if r.store_index.startswith("raw_online_"):
            d = _doc(r.body)
            rows.append((r.store_index[len("raw_online_"):], r.doc_id, "online", d.get("text"), d.get("lang")))
        elif r.store_index.startswith("raw_offline_"):
            d = _doc(r.body)
            rows.append((r.store_index[len("raw_offline_"):], r.doc_id, "offline", d.get("tweet_text"),
                         d.get("tweet_language")))
    return rows


def _merge(rows):
    out = {}
    for p, t, src, text, _ in rows:
        if (p, t) not in out or src == "offline":
            out[(p, t)] = (text, src)
    return out


def _terms(base):
    p = pd.read_parquet(f"{base}/projects.parquet")
    out = {}
    for r in p.itertuples(index=False):
        if r.search_terms is None:
            continue
        for piece in r.search_terms.split(","):
            t = piece.strip().lower()
            if t:
                out.setdefault(r.name, set()).add(t)
    return out


def test_track_terms_and_filter(spark):
    base = data_dir("sf0.01")
    terms = _terms(base)
    got = {(r.project, r.term) for r in tracking.project_track_terms(spark, base).collect()}
    assert got == {(p, t) for p, ts in terms.items() for t in ts}
    msgs = pd.read_parquet(f"{base}/messages.parquet").drop_duplicates(["topic", "partition", "offset"])
    want = set()
    for r in msgs.itertuples(index=False):
        _, doc = brute.parse(r.value)
        if doc is None or not isinstance(doc.get("text"), str):
            continue
        toks = set(WORD.findall(doc["text"].lower()))
        for t in terms.get(r.topic.removeprefix("tweets_"), ()):
            if set(WORD.findall(t)) <= toks:
                want.add((r.topic, r.partition, r.offset, t))
    got = {tuple(r) for r in tracking.track_filter(spark, base).collect()}
    assert got == want
