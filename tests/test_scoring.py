"""The live classifier against a plain-Python version of the same rules."""

from __future__ import annotations

import pandas as pd
import pytest

import brute
from locations import data_dir, odd_dir
from moodlake import EMOTIONS
from moodlake.operators.normalize import TextNormalizer
from moodlake.operators.scoring import Scorer
from moodlake.plans import scored


def _expected(base):
    msgs = pd.read_parquet(f"{base}/messages.parquet")
    lex = brute.lexicon(pd.read_parquet(f"{base}/lexicon_entries.parquet"))
    exc = pd.read_parquet(f"{base}/noun_exceptions.parquet")
    norm = brute.Normalizer(pd.read_parquet(f"{base}/stop_words.parquet").word,
                            pd.read_parquet(f"{base}/noun_lemmas.parquet").lemma,
                            list(zip(exc.form, exc.lemma)))
    rows = {}
    for key, (_, text, _) in brute.latest_posts(msgs).items():
        rows[key] = (text, brute.score(norm.words(text), lex))
    return rows


@pytest.mark.parametrize("base", [odd_dir(), data_dir("sf0.01")])
def test_classify_matches_plain_python(spark, base):
    got = scored.classify_messages(spark, base).toPandas()
    expected = _expected(base)
    assert len(got) == len(expected)
    assert not got.duplicated(["project", "tweet_id"]).any()
    for r in got.itertuples(index=False):
        text, sc = expected[(r.project, r.tweet_id)]
        assert r.tweet_text == text
        for c in [*EMOTIONS, "n_matched"]:
            assert getattr(r, c) == sc[c], (r.project, r.tweet_id, c)


def test_few_posts_are_scored_like_many_without_gathering_a_vocabulary(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    frame = session.createDataFrame
    normalizer = TextNormalizer(frame([("the",)], "word string"), frame([("sun",), ("wolf",)], "lemma string"),
                                frame([("wolv", "wolf")], "form string, lemma string"))
    lexicon = frame([("sun", 1, 0), ("wolf", 0, 1)], "word string, joy int, fear int")
    scorer = Scorer(lexicon, normalizer, emotions=("joy", "fear"))
    # Posts made up for this test.
    posts = frame([("a", "1", "the suns, the sun"), ("a", "2", "wolves"), ("b", "1", "the"), ("b", "2", None)],
                  "project string, tweet_id string, tweet_text string")
    keys = ["project", "tweet_id"]
    dealt = posts.repartition(session.sparkContext.defaultParallelism, *keys).persist()
    few = scorer.score(dealt, keys, few=True)
    assert "ENSURE_REQUIREMENTS" not in few._jdf.queryExecution().executedPlan().toString()
    rows = sorted(map(tuple, few.collect()), key=lambda r: r[:2])
    assert [r[3:] for r in rows] == [(2, 0, 2), (0, 1, 1), (0, 0, 0), (0, 0, 0)]
    assert rows == sorted(map(tuple, scorer.score(posts, keys).collect()), key=lambda r: r[:2])
    dealt.unpersist()
