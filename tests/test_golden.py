"""Hand-worked scoring cases on a tiny made-up lexicon and word lists."""

from __future__ import annotations

import pytest

from moodlake import EMOTIONS
from moodlake.operators.lexicon import pivot_lexicon
from moodlake.operators.normalize import TextNormalizer
from moodlake.operators.scoring import Scorer

# Made-up lexicon for the test: word -> emotions flagged 1 (others 0).
LEXICON = {
    "joy": ["joy", "positive"],
    "happy": ["joy", "positive"],
    "love": ["joy", "positive", "trust"],
    "fear": ["fear", "negative"],
    "foot": ["trust"],
    "chair": [],
    "null": ["negative"],
}
STOP = ["i", "don", "t", "the", "and"]
NOUNS = ["joy", "love", "fear", "chair", "foot"]
EXCEPTIONS = [("feet", "foot")]

CASES = [
    # (text, n_matched, non-zero scores)
    ("joy joy and fear", 3, {"joy": 2, "positive": 2, "fear": 1, "negative": 1}),
    ("I don't love the chairs", 2, {"joy": 1, "positive": 1, "trust": 1}),
    ("The happy", 0, {}),
    ("chair", 1, {}),
    ("#FEAR!! http://t.co/x", 1, {"fear": 1, "negative": 1}),
    ("feet", 1, {"trust": 1}),
    ("null", 0, {}),
    ("café 😀", 0, {}),
    ("", 0, {}),
    (None, 0, {}),
]


@pytest.fixture(scope="module")
def scorer(spark):
    rows = [(w, e, int(e in flagged)) for w, flagged in LEXICON.items() for e in EMOTIONS]
    entries = spark.createDataFrame(rows, "word string, emotion string, association int")
    normalizer = TextNormalizer(
        spark.createDataFrame([(w,) for w in STOP], "word string"),
        spark.createDataFrame([(w,) for w in NOUNS], "lemma string"),
        spark.createDataFrame(EXCEPTIONS, "form string, lemma string"))
    return Scorer(pivot_lexicon(entries), normalizer)


def test_golden_scores(spark, scorer):
    posts = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)],
                                  "id int, tweet_text string")
    got = {r.id: r for r in scorer.score(posts, ["id"]).collect()}
    assert len(got) == len(CASES)
    for i, (text, n, scores) in enumerate(CASES):
        r = got[i]
        assert r.n_matched == n, text
        assert {e: getattr(r, e) for e in EMOTIONS if getattr(r, e)} == scores, text


def test_golden_words(spark, scorer):
    vocab = spark.createDataFrame([(t,) for t in ["The", "happy", "feet", "chairs", "joy", "I"]],
                                  "token string")
    words = {r.token: r.word for r in scorer.normalizer.word_map(vocab).collect()}
    assert words == {"The": "the", "happy": "happi", "feet": "foot", "chairs": "chair",
                     "joy": "joy", "I": "I"}


def test_track_terms_and_matching(spark):
    import datetime

    from moodlake.plans.tracking import term_matches, track_terms

    projects = spark.createDataFrame(
        [("p", "Coronavirus, Covid-19"), ("q", "covid,"), ("r", None)],
        "name string, search_terms string")
    terms = track_terms(projects)
    assert sorted((r.project, r.term, tuple(r.tokens)) for r in terms.collect()) == [
        ("p", "coronavirus", ("coronavirus",)), ("p", "covid-19", ("covid", "19")),
        ("q", "covid", ("covid",))]
    t = datetime.datetime(2026, 3, 1)
    msgs = spark.createDataFrame(
        [(b'{"id":1,"text":"new COVID-19 cases"}', "tweets_p", 0, 1, t),
         (b'{"id":2,"text":"covid news"}', "tweets_p", 0, 2, t),
         (b'{"id":3,"text":"Covid news"}', "tweets_q", 0, 3, t),
         (b'{"id":4,"text":"weather"}', "tweets_q", 0, 4, t)],
        "value binary, topic string, partition int, offset bigint, timestamp timestamp")
    hits = sorted((r.offset, r.term) for r in term_matches(msgs, terms).collect())
    assert hits == [(1, "covid-19"), (3, "covid")]


def test_first_write_outcomes(spark):
    import datetime

    from moodlake.plans.uploads import insert_outcomes

    t = datetime.datetime(2026, 3, 1)
    recs = spark.createDataFrame(
        [("p", 1, t, 1, "1"), ("p", 1, t, 2, "2"), ("p", 2, t, 1, "1"), ("p", 2, t, 2, None),
         ("p", 2, t, 3, "9")],
        "project string, upload_id bigint, arrived timestamp, record int, tweet_id string")
    stored = spark.createDataFrame([("p", "9")], "project string, tweet_id string")
    got = {(r.upload_id, r.record): r.reason for r in insert_outcomes(recs, stored).collect()}
    assert got == {(1, 1): None, (1, 2): None, (2, 1): "repeated", (2, 2): "null_key",
                   (2, 3): "stored"}


def test_command_line_lists_jobs(capsys):
    from moodlake.__main__ import JOBS, main

    assert main(["--list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)
    assert main(["no_such_job", "a", "b"]) == 2


def test_scores_add_over_joined_texts_and_ignore_order(spark, scorer):
    import random

    rng = random.Random(5)
    words = ["joy", "feet", "The", "happy", "love", "chairs", "fear", "null", "x", "I", "don't"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 8))) for _ in range(12)]
    rows = []
    for i in range(0, len(texts), 2):
        a, b = texts[i], texts[i + 1]
        shuffled = (a + " " + b).split()
        rng.shuffle(shuffled)
        rows += [(f"{i}a", a), (f"{i}b", b), (f"{i}ab", a + " " + b), (f"{i}ba", " ".join(shuffled))]
    got = {r.id: r for r in scorer.score(spark.createDataFrame(rows, "id string, tweet_text string"),
                                          ["id"]).collect()}
    for i in range(0, len(texts), 2):
        for c in [*EMOTIONS, "n_matched"]:
            total = getattr(got[f"{i}a"], c) + getattr(got[f"{i}b"], c)
            assert getattr(got[f"{i}ab"], c) == total
            assert getattr(got[f"{i}ba"], c) == total


def test_accepted_and_rejected_records_make_up_the_input(spark):
    from locations import odd_dir
    from moodlake.plans import uploads

    base = odd_dir()
    accepted = {(r.upload_id, r.record) for r in uploads.insert_if_absent(spark, base).collect()}
    rejected = [(r.upload_id, r.record) for r in uploads.bulk_insert_rejects(spark, base).collect()]
    everything = {(r.upload_id, r.record) for r in uploads.field_mapping(spark, base).collect()}
    assert len(rejected) == len(set(rejected))
    assert accepted.isdisjoint(rejected)
    assert accepted | set(rejected) == everything
