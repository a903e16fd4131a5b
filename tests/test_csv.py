"""The Spark SQL CSV parser against Python's csv module, file by file."""

from __future__ import annotations

import csv
import datetime
import io

import pandas as pd
import pytest

from locations import data_dir, odd_dir
from moodlake.plans import uploads


def python_cells(body: str):
    text = body[1:] if body.startswith("﻿") else body
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    if len(rows) < 1:
        return {}
    header = [h if h != "" else f"_c{i}" for i, h in enumerate(rows[0])]
    out = {}
    for n, rec in enumerate(rows[1:], start=1):
        for i, name in enumerate(header):
            v = rec[i] if i < len(rec) else None
            out[(n, name)] = v if v != "" else None
    return out


@pytest.mark.parametrize("base", [odd_dir(), data_dir("sf0.1")])
def test_cells_match_python_csv(spark, base):
    got = uploads.csv_scan_strings(spark, base).toPandas()
    files = pd.read_parquet(f"{base}/uploads.parquet")
    expected = {}
    for r in files.itertuples(index=False):
        for (n, name), v in python_cells(r.body).items():
            expected[(r.upload_id, n, name)] = v
    actual = {(r.upload_id, r.record, r.column_name): r.value for r in got.itertuples(index=False)}
    assert len(got) == len(actual)
    assert actual == expected


def test_quoting_cases(spark):
    # Made-up file bodies covering quoting, CRLF, BOM and short records.
    bodies = [
        (1, 'id,text\r\n1,"a, ""b""\nc"\r\n2,\r\n3,""\r\n'),
        (2, '﻿id,text\n007,x'),
        (3, ''),
        (4, 'id,text\n'),
        (5, ',X,topic\n0,5,\n1\n'),
    ]
    df = spark.createDataFrame(
        [(u, "p", "tweets", f"uploads/p/tweets/{u}.csv", datetime.datetime(2026, 3, 1), b)
         for u, b in bodies],
        "upload_id bigint, project string, kind string, path string, arrived timestamp, body string")
    from moodlake.sources import csvtext
    rows = csvtext.data_records(df, keep=("upload_id",)).collect()
    got = {(r.upload_id, r.record): list(r.cells) for r in rows}
    assert got == {
        (1, 1): ["1", 'a, "b"\nc'], (1, 2): ["2", None], (1, 3): ["3", None],
        (2, 1): ["007", "x"],
        (5, 1): ["0", "5", None], (5, 2): ["1"],
    }
