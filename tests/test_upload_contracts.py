"""Upload jobs against plain-Python versions using Python's csv module."""

from __future__ import annotations

import csv
import io
import re

import pandas as pd
import pytest

from locations import data_dir, odd_dir
from moodlake.plans import uploads


def parse(body):
    text = body[1:] if body.startswith("﻿") else body
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    if not rows:
        return None, []
    header = [h if h else f"_c{i}" for i, h in enumerate(rows[0])]
    recs = [[(rec[i] if i < len(rec) and rec[i] != "" else None) for i in range(len(header))]
            for rec in rows[1:]]
    return header, recs


def files(base, kind=None):
    u = pd.read_parquet(f"{base}/uploads.parquet").sort_values(["arrived", "upload_id"])
    if kind:
        u = u[u.kind == kind]
    return u


def mapping(base):
    p = pd.read_parquet(f"{base}/projects.parquet")
    out = {}
    for r in p.itertuples(index=False):
        m = dict(r.field_mappings) if r.field_mappings is not None else {}
        out[r.name] = (m.get("id", "id"), m.get("text", "text"))
    return out


def records(base):
    """(project, upload_id, record, tweet_id, text, arrived) in write order."""
    mp = mapping(base)
    out = []
    for f in files(base, "tweets").itertuples(index=False):
        header, recs = parse(f.body)
        if header is None:
            continue
        idc, txc = mp.get(f.project, ("id", "text"))
        for n, rec in enumerate(recs, start=1):
            cell = lambda c: rec[header.index(c)] if c in header else None
            out.append((f.project, f.upload_id, n, cell(idc), cell(txc)))
    return out


def typ(values):
    vals = [v for v in values if v is not None]
    def is_int(v, bits):
        return re.fullmatch(r"[+-]?[0-9]+", v) and -(2 ** (bits - 1)) <= int(v) < 2 ** (bits - 1)
    if not vals:
        return "string"
    if all(is_int(v, 32) for v in vals):
        return "int"
    if all(is_int(v, 64) for v in vals):
        return "bigint"
    if all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in vals):
        return "double"
    if all(v.lower() in ("true", "false") for v in vals):
        return "boolean"
    return "string"


@pytest.mark.parametrize("base", [odd_dir(), data_dir("sf0.1")])
def test_inferred_types(spark, base):
    want = {}
    for f in files(base).itertuples(index=False):
        header, recs = parse(f.body)
        if header is None:
            continue
        for i, name in enumerate(header):
            want[(f.upload_id, i + 1)] = (name, typ([r[i] for r in recs]))
    got = {(r.upload_id, r.position): (r.name, r.inferred_type)
           for r in uploads.csv_scan_inferred(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("base", [odd_dir(), data_dir("sf0.1")])
def test_insert_outcomes(spark, base):
    w = pd.read_parquet(f"{base}/store_writes.parquet")
    stored = {(s[len("raw_offline_"):], d) for s, d in zip(w.store_index, w.doc_id)
              if s.startswith("raw_offline_")}
    taken = set()
    want = {}
    for p, u, n, tid, _ in records(base):
        if tid is None:
            want[(u, n)] = "null_key"
        elif (p, tid) in stored:
            want[(u, n)] = "stored"
        elif (p, tid) in taken:
            want[(u, n)] = "repeated"
        else:
            taken.add((p, tid))
            want[(u, n)] = None
    rejects = {(r.upload_id, r.record): r.reason for r in uploads.bulk_insert_rejects(spark, base).collect()}
    assert rejects == {k: v for k, v in want.items() if v}
    accepted = {(r.upload_id, r.record) for r in uploads.insert_if_absent(spark, base).collect()}
    assert accepted == {k for k, v in want.items() if v is None}


def test_field_mapping_and_head(spark):
    base = odd_dir()
    want = {(u, n): (p, tid, text) for p, u, n, tid, text in records(base)}
    got = {(r.upload_id, r.record): (r.project, r.tweet_id, r.tweet_text)
           for r in uploads.field_mapping(spark, base).collect()}
    assert got == want
    head = {(r.upload_id, r.record) for r in uploads.head_rows(spark, base, n=3, k=1).collect()}
    assert head == {(u, n) for (u, n) in want if 2 <= n <= 4}


def test_topic_batch_and_drift(spark):
    base = odd_dir()
    last = {}
    for f in files(base, "topics").itertuples(index=False):
        header, recs = parse(f.body)
        if header is None:
            continue
        for rec in recs:
            x = rec[header.index("X")] if "X" in header else None
            if x is None:
                continue
            last[(f.project, int(x))] = rec[header.index("topic")]
    got = {(r.project, r.X): r.topic for r in uploads.load_topic_batch(spark, base).collect()}
    assert got == {k: (int(v) if v is not None else None) for k, v in last.items()}
    refs, drift = {}, {}
    for f in files(base).itertuples(index=False):
        header, _ = parse(f.body)
        if header is None:
            continue
        ref = refs.setdefault((f.project, f.kind), header)
        if ref is not header and header != ref:
            drift[f.upload_id] = ([c for c in ref if c not in header], [c for c in header if c not in ref])
    got = {r.upload_id: (list(r.missing), list(r.extra)) for r in uploads.csv_schema_drift(spark, base).collect()}
    assert got == drift


def test_batch_inserts_are_written_and_repeat_without_change(spark, tmp_path):
    from moodlake.plans import uploads
    from moodlake.plans.common import Inputs
    from moodlake.sinks.collections import raw_offline_table

    inp, rows = Inputs(spark, odd_dir()), []
    for _ in range(2):
        accepted = uploads.insert_archived(inp, str(tmp_path)).where("reason is null").count()
        table = raw_offline_table(spark, str(tmp_path))
        rows.append(sorted((r.project, r.tweet_id, r._order.a, r._order.b) for r in table.log().collect()))
        assert len(rows[-1]) == accepted > 0
    assert rows[0] == rows[1]
