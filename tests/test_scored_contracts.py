"""Scored-post reports against plain-Python versions on the odd tables."""

from __future__ import annotations

import collections
import datetime as dt

import pandas as pd
import pytest

import brute
from locations import odd_dir
from moodlake import EMOTIONS
from moodlake.plans import scored


@pytest.fixture(scope="module")
def world():
    base = odd_dir()
    msgs = pd.read_parquet(f"{base}/messages.parquet")
    lex = brute.lexicon(pd.read_parquet(f"{base}/lexicon_entries.parquet"))
    exc = pd.read_parquet(f"{base}/noun_exceptions.parquet")
    norm = brute.Normalizer(pd.read_parquet(f"{base}/stop_words.parquet").word,
                            pd.read_parquet(f"{base}/noun_lemmas.parquet").lemma,
                            list(zip(exc.form, exc.lemma)))
    posts = {}
    for key, (_, text, doc) in brute.latest_posts(msgs).items():
        words = norm.words(text)
        posts[key] = {"doc": doc, "words": words, "score": brute.score(words, lex)}
    return base, lex, posts


def test_normalize_and_lookup(spark, world):
    base, lex, posts = world
    got = {(r.project, r.tweet_id): list(r.words) for r in scored.normalize_text(spark, base).collect()}
    assert got == {k: v["words"] for k, v in posts.items()}
    hits = {(r.project, r.tweet_id, r.pos): r.word for r in scored.lexicon_lookup(spark, base).collect()}
    want = {(k[0], k[1], i): w for k, v in posts.items() for i, w in enumerate(v["words"]) if w in lex}
    assert hits == want


def test_emotion_record(spark, world):
    base, _, posts = world
    for r in scored.emotion_record(spark, base).collect():
        rec = r.record
        assert set(rec) == {"tweet_id", "tweet_text", *EMOTIONS}
        s = posts[(r.project, r.tweet_id)]["score"]
        assert all(rec[e] == str(s[e]) for e in EMOTIONS)


def test_totals_by_author_language_hour_hashtag(spark, world):
    base, _, posts = world
    authors, langs, hours, tags = (collections.defaultdict(lambda: collections.Counter())
                                   for _ in range(4))
    projects_of = collections.defaultdict(set)
    for (p, _), v in posts.items():
        d, s = v["doc"], v["score"]
        u = d.get("user")
        if isinstance(u, dict) and u.get("id") is not None:
            authors[str(u["id"])].update(s, n_posts=1)
            projects_of[str(u["id"])].add(p)
        lang = d.get("lang")
        langs[(p, lang if isinstance(lang, str) else None)].update(s, n_posts=1)
        try:
            c = dt.datetime.strptime(d["created_at"], "%a %b %d %H:%M:%S %z %Y")
            hours[(p, c.replace(minute=0, second=0, tzinfo=None))].update(s, n_posts=1)
        except (KeyError, TypeError, ValueError):
            pass
        ent = d.get("entities")
        if isinstance(ent, dict):
            seen = {h["text"].lower() for h in ent.get("hashtags") or [] if isinstance(h, dict)
                    and isinstance(h.get("text"), str)}
            for h in seen:
                tags[(p, h)].update(s, n_posts=1)
    cols = ["n_posts", *EMOTIONS, "n_matched"]

    def check(df, keys, want):
        got = {tuple(getattr(r, k) for k in keys): [getattr(r, c) for c in cols] for r in df.collect()}
        assert got == {k: [v[c] for c in cols] for k, v in want.items()}

    check(scored.author_emotion_totals(spark, base), ["author_id"], {(a,): v for a, v in authors.items()})
    np = {r.author_id: r.n_projects for r in scored.author_emotion_totals(spark, base).collect()}
    assert np == {a: len(ps) for a, ps in projects_of.items()}
    check(scored.language_emotion_totals(spark, base), ["project", "lang"], langs)
    check(scored.hourly_project_emotions(spark, base), ["project", "hour"], hours)
    check(scored.hashtag_emotions(spark, base), ["project", "hashtag"], tags)


def test_vocabulary_reports(spark, world):
    base, lex, posts = world
    occ = collections.Counter()
    n_posts = collections.Counter()
    total = 0
    for v in posts.values():
        total += len(v["words"])
        missing = [w for w in v["words"] if w not in lex]
        occ.update(missing)
        n_posts.update(set(missing))
    ranked = sorted(occ.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    got = [(r.rank, r.word, r.occurrences, r.n_posts) for r in
           scored.unmatched_vocabulary(spark, base).orderBy("rank").collect()]
    assert got == [(i + 1, w, c, n_posts[w]) for i, (w, c) in enumerate(ranked)]
    allw = collections.Counter(w for v in posts.values() for w in v["words"])
    heavy = {r.word: r.est_count for r in scored.heavy_hitter_words(spark, base).collect()}
    assert {w for w, c in allw.items() if c >= 0.001 * total} <= set(heavy)
    assert all(allw[w] >= 0.0005 * total and abs(c - allw[w]) <= 0.0001 * total
               for w, c in heavy.items())


def test_top_words_and_coverage(spark, world):
    base, lex, posts = world
    counts = collections.Counter()
    for (p, _), v in posts.items():
        for w in v["words"]:
            if w in lex:
                for e in EMOTIONS:
                    if lex[w][e] == 1:
                        counts[(p, e, w)] += 1
    want = {}
    groups = collections.defaultdict(list)
    for (p, e, w), c in counts.items():
        groups[(p, e)].append((w, c))
    for (p, e), items in groups.items():
        items.sort(key=lambda x: (-x[1], x[0].encode("utf-8")))
        for i, (w, c) in enumerate(items[:10]):
            want[(p, e, i + 1)] = (w, c)
    got = {(r.project, r.emotion, r.rank): (r.word, r.occurrences)
           for r in scored.top_emotion_words(spark, base).collect()}
    assert got == want
    cov = {r.project: (r.n_posts, r.n_words, r.n_matched, r.n_unmatched_posts)
           for r in scored.lexicon_coverage_by_project(spark, base).collect()}
    agg = collections.defaultdict(lambda: [0, 0, 0, 0])
    for (p, _), v in posts.items():
        a = agg[p]
        a[0] += 1
        a[1] += len(v["words"])
        a[2] += v["score"]["n_matched"]
        a[3] += v["score"]["n_matched"] == 0
    assert cov == {p: tuple(a) for p, a in agg.items()}


def test_quantiles_within_rank_bound(spark, world):
    base, _, posts = world
    per = collections.defaultdict(list)
    for (p, _), v in posts.items():
        per[p].append(v["score"]["n_matched"])
    for r in scored.approx_score_quantiles(spark, base).collect():
        vals = sorted(per[r.project])
        n = len(vals)
        ranks = [i for i, x in enumerate(vals, start=1) if x == r.value]
        assert ranks and any(abs(k - r.q * n) <= 0.01 * n + 1 for k in ranks)


def test_stem_and_lemma_corpora(spark, world):
    base, _, posts = world
    exc = pd.read_parquet(f"{base}/noun_exceptions.parquet")
    norm = brute.Normalizer(pd.read_parquet(f"{base}/stop_words.parquet").word,
                            pd.read_parquet(f"{base}/noun_lemmas.parquet").lemma,
                            list(zip(exc.form, exc.lemma)))
    from moodlake.functions.porter import stem

    texts = [v["doc"].get("text", "") for v in posts.values()]
    tokens = {t for text in texts for t in brute.tokens(brute.as_text(text)) if t not in norm.stop}
    stems = {r.token: r.stem for r in scored.stem_corpus(spark, base).collect()}
    assert stems == {t: stem(t) for t in tokens}
    lemmas = {r.stem: r.lemma for r in scored.lemmatize_corpus(spark, base).collect()}
    assert lemmas == {s: brute.lemma(s, norm.nouns, norm.exc) for s in set(stems.values())}
