"""Plain-Python versions of the jobs, written independently of Spark, used
as the expected results for small inputs."""

from __future__ import annotations

import json

import pandas as pd
import regex

from moodlake import EMOTIONS
from moodlake.functions.porter import stem
from moodlake.operators.lexicon import MISSING_WORD_MARKERS

TOKEN = regex.compile(r"[\p{L}\p{N}_]+")


def tokens(text):
    return TOKEN.findall(text) if isinstance(text, str) else []


def parse(value):
    """(payload text or None, fields dict or None) with the library's rules."""
    if value is None:
        return None, None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None, None
    try:
        doc = json.loads(text)
    except ValueError:
        return text, None
    return text, doc if isinstance(doc, dict) else None


def as_text(v):
    """A top-level JSON value as map text."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (dict, list)):
        return json.dumps(v)
    return str(v)


def latest_posts(msgs: pd.DataFrame) -> dict:
    """(project, tweet_id) -> (order, text, fields) of the last usable message."""
    out = {}
    for r in msgs.itertuples(index=False):
        _, doc = parse(r.value)
        if doc is None:
            continue
        tid = as_text(doc["id"]) if "id" in doc else "0"
        if tid is None:
            continue
        text = doc["text"] if "text" in doc else ""
        text = as_text(text)
        key = (r.topic.removeprefix("tweets_"), tid)
        order = (pd.Timestamp(r.timestamp), r.partition, r.offset)
        if key not in out or order > out[key][0]:
            out[key] = (order, text, doc)
    return out


def lexicon(entries: pd.DataFrame) -> dict:
    wide: dict = {}
    for r in entries.itertuples(index=False):
        if r.word is None or r.word in MISSING_WORD_MARKERS:
            continue
        flags = wide.setdefault(r.word, dict.fromkeys(EMOTIONS, 0))
        flags[r.emotion] = max(flags[r.emotion], int(r.association))
    return wide


def lemma(form: str, nouns: set, exceptions: dict) -> str:
    from moodlake.functions.lemma import rewrites

    if form in exceptions:
        found = [c for c in [form, *exceptions[form]] if c in nouns]
    else:
        found = [c for c in [form, *rewrites(form)] if c in nouns]
        layer = rewrites(form)
        while not found and layer:
            layer = [r for c in layer for r in rewrites(c)]
            found = [c for c in layer if c in nouns]
    if not found:
        return form
    return min(found, key=lambda c: (len(c), c != form, c))


class Normalizer:
    def __init__(self, stop, nouns, exceptions):
        self.stop = set(stop)
        self.nouns = set(nouns)
        self.exc: dict = {}
        for f, lem in exceptions:
            self.exc.setdefault(f, [])
            if lem not in self.exc[f]:
                self.exc[f].append(lem)

    def words(self, text):
        return [lemma(stem(t), self.nouns, self.exc) for t in tokens(text) if t not in self.stop]


def score(words, lex):
    hits = [lex[w] for w in words if w in lex]
    row = {e: sum(h[e] for h in hits) for e in EMOTIONS}
    row["n_matched"] = len(hits)
    return row
