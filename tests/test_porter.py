"""Stemmer and noun-rewrite checks on worked examples."""

from __future__ import annotations

import pytest

from moodlake.functions.lemma import candidates
from moodlake.functions.porter import stem

# (word, stem) pairs worked by hand from Porter (1980) and the variant rules.
CASES = [
    ("caresses", "caress"), ("ponies", "poni"), ("ties", "tie"), ("caress", "caress"),
    ("cats", "cat"), ("feed", "feed"), ("agreed", "agre"), ("plastered", "plaster"),
    ("bled", "bled"), ("motoring", "motor"), ("sing", "sing"), ("conflated", "conflat"),
    ("troubled", "troubl"), ("sized", "size"), ("hopping", "hop"), ("tanned", "tan"),
    ("falling", "fall"), ("hissing", "hiss"), ("fizzed", "fizz"), ("failing", "fail"),
    ("filing", "file"), ("happy", "happi"), ("sky", "sky"), ("skies", "sky"),
    ("relational", "relat"), ("conditional", "condit"), ("rational", "ration"),
    ("digitizer", "digit"), ("generalization", "gener"), ("oscillators", "oscil"),
    ("triplicate", "triplic"), ("formative", "form"), ("electrical", "electr"),
    ("hopeful", "hope"), ("goodness", "good"), ("revival", "reviv"), ("allowance", "allow"),
    ("adjustable", "adjust"), ("adoption", "adopt"), ("rate", "rate"), ("cease", "ceas"),
    ("controll", "control"), ("roll", "roll"), ("joy", "joy"), ("dying", "die"),
    ("lying", "lie"), ("dies", "die"), ("flies", "fli"), ("died", "die"), ("spied", "spi"),
    ("news", "news"), ("innings", "inning"), ("proceed", "proceed"),
    ("Joy", "joy"), ("The", "the"), ("I", "I"), ("Is", "Is"), ("café", "café"),
]


@pytest.mark.parametrize("word,expected", CASES)
def test_stem(word, expected):
    assert stem(word) == expected


def test_noun_candidates_by_round():
    got = dict(candidates("boxes"))
    assert got["boxes"] == 1 and got["boxe"] == 1 and got["box"] == 1
    assert ("wife", 1) not in candidates("wives")
    assert ("wif", 1) in candidates("wives")
    assert dict(candidates("dishes"))["dish"] == 1
    assert dict(candidates("women"))["woman"] == 1
