"""Jobs combining live posts, uploads and the store, against plain Python."""

from __future__ import annotations

import csv
import io

import pandas as pd
import pytest
import regex

import brute
from locations import odd_dir
from moodlake.plans import merged, uploads, tracking
from moodlake.streaming import live as S

WORD = regex.compile(r"[\p{L}\p{N}_]+")


@pytest.fixture(scope="module")
def world():
    base = odd_dir()
    msgs = pd.read_parquet(f"{base}/messages.parquet")
    lex = brute.lexicon(pd.read_parquet(f"{base}/lexicon_entries.parquet"))
    exc = pd.read_parquet(f"{base}/noun_exceptions.parquet")
    norm = brute.Normalizer(pd.read_parquet(f"{base}/stop_words.parquet").word,
                            pd.read_parquet(f"{base}/noun_lemmas.parquet").lemma,
                            list(zip(exc.form, exc.lemma)))
    return base, msgs, lex, norm, brute.latest_posts(msgs)


def _archive_records(base, accepted_only):
    files = pd.read_parquet(f"{base}/uploads.parquet").sort_values(["arrived", "upload_id"])
    projects = pd.read_parquet(f"{base}/projects.parquet")
    maps = {r.name: dict(r.field_mappings) if r.field_mappings is not None else {}
            for r in projects.itertuples(index=False)}
    first, out = {}, []
    for f in files[files.kind == "tweets"].itertuples(index=False):
        text = f.body[1:] if f.body.startswith("﻿") else f.body
        rows = [x for x in csv.reader(io.StringIO(text, newline="")) if x]
        if not rows:
            continue
        header = [h if h else f"_c{i}" for i, h in enumerate(rows[0])]
        first.setdefault(f.project, header)
        if accepted_only and header != first[f.project]:
            continue
        m = maps.get(f.project, {})
        for n, rec in enumerate(rows[1:], start=1):
            def cell(c):
                if c not in header:
                    return None
                i = header.index(c)
                return rec[i] if i < len(rec) and rec[i] != "" else None
            out.append((f.project, f.upload_id, n, pd.Timestamp(f.arrived),
                        cell(m.get("id", "id")), cell(m.get("text", "text"))))
    return out


def test_emotion_scores(spark, world):
    base, _, lex, norm, _ = world
    want = {(u, n): brute.score(norm.words(t), lex) for _, u, n, _, _, t in _archive_records(base, False)}
    got = uploads.emotion_scores(spark, base).collect()
    assert len(got) == len(want)
    for r in got:
        s = want[(r.upload_id, r.record)]
        assert (r.n_matched, r.joy, r.fear, r.trust) == (s["n_matched"], s["joy"], s["fear"], s["trust"])


def test_merged_table(spark, world):
    base, _, lex, norm, live_posts = world
    best = {}
    for key, (order, text, _) in live_posts.items():
        best[key] = ((pd.Timestamp(order[0]), 1, order[1], order[2]), text, "online")
    for p, u, n, arrived, tid, text in _archive_records(base, True):
        if tid is None:
            continue
        cand = ((arrived, 0, u, n), text, "offline")
        if (p, tid) not in best or cand[0] > best[(p, tid)][0]:
            best[(p, tid)] = cand
    got = {(r.project, r.tweet_id): (r.tweet_text, r.source, r.n_matched)
           for r in merged.merged_emotion_table(spark, base).collect()}
    want = {k: (t, s, brute.score(norm.words(t), lex)["n_matched"]) for k, (_, t, s) in best.items()}
    assert got == want


def test_reconcile(spark, world):
    base, msgs, _, _, live_posts = world
    raw = set()
    w = pd.read_parquet(f"{base}/store_writes.parquet")
    for s, d in zip(w.store_index, w.doc_id):
        if s.startswith("raw_online_"):
            raw.add((s[len("raw_online_"):], d))
    for r in msgs.itertuples(index=False):
        _, doc = brute.parse(r.value)
        if doc is not None and doc.get("id") is not None:
            raw.add((r.topic.removeprefix("tweets_"), brute.as_text(doc["id"])))
    scored = set(live_posts)
    want = {k: "raw_only" for k in raw - scored} | {k: "scored_only" for k in scored - raw}
    got = {(r.project, r.tweet_id): r.side for r in merged.reconcile_raw_and_scores(spark, base).collect()}
    assert got == want


def test_publish_and_limit(spark, world):
    base, msgs, _, _, _ = world
    p = pd.read_parquet(f"{base}/projects.parquet")
    terms = {}
    for r in p.itertuples(index=False):
        for piece in (r.search_terms or "").split(","):
            t = piece.strip().lower()
            if t:
                terms.setdefault(r.name, set()).add(t)
    d = msgs.drop_duplicates(["topic", "partition", "offset"])
    selected = []
    for r in d.itertuples(index=False):
        _, doc = brute.parse(r.value)
        if doc is None or not isinstance(doc.get("text"), str):
            continue
        toks = set(WORD.findall(doc["text"].lower()))
        if any(set(WORD.findall(t)) <= toks for t in terms.get(r.topic.removeprefix("tweets_"), ())):
            selected.append((pd.Timestamp(r.timestamp), r.topic, r.partition, r.offset, bytes(r.value)))
    selected.sort()
    published = {(r.topic, r.partition, r.offset) for r in S.publish_tracked(spark, base).collect()}
    assert published == {(t, pa, o) for _, t, pa, o, _ in selected}
    limited = [(r.topic, r.partition, r.offset) for r in S.stream_limit(spark, base).collect()]
    assert sorted(limited) == sorted((t, pa, o) for _, t, pa, o, _ in selected[:10])
    numbered = {}
    for _, t, _, _, v in selected:
        numbered.setdefault("tracked_" + t.removeprefix("tweets_"), []).append(v)
    got = {(r.topic, r.position): bytes(r.value) for r in S.message_publish(spark, base).collect()}
    assert got == {(t, i): v for t, vs in numbered.items() for i, v in enumerate(vs)}
    hits = {(r.project, r.term): (r.n_messages, r.n_posts)
            for r in tracking.track_term_hits(spark, base).collect()}
    assert sum(n for n, _ in hits.values()) >= len(selected)
