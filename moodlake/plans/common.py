"""Shared inputs of the jobs: tables of one dataset folder and the scorer.

The lookup tables (lexicon, stop words, noun lists) are small and
change rarely, so their size-checked, materialised join sides are built
once per session and folder and reused by later jobs, the way a
long-running service loads its lexicon once.  The cache key includes the
files' modification times, so a changed table is read afresh.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from moodlake.operators.lexicon import pivot_lexicon
from moodlake.operators.normalize import TextNormalizer
from moodlake.operators.scoring import Scorer
from moodlake.sources import tables

POST_KEY = ("project", "tweet_id")
LOOKUP_TABLES = ("lexicon_entries", "stop_words", "noun_lemmas", "noun_exceptions")

_SCORERS: dict = {}


def _lookup_key(spark: SparkSession, base: str):
    """(application, folder, modification times) or None when the files cannot be stat'ed."""
    stamps = []
    for name in LOOKUP_TABLES:
        path = tables.table_path(base, name)
        try:
            stamps.append(os.stat(path.removeprefix("file:")).st_mtime_ns)
        except OSError:
            return None
    return (spark.sparkContext.applicationId, base, tuple(stamps))


class Inputs:
    """Lazily built readers over one folder of input tables."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def table(self, name: str, *columns: str) -> DataFrame:
        return tables.read_table(self.spark, self.base, name, *columns)

    def messages(self) -> DataFrame:
        return tables.messages(self.spark, self.base)

    def uploads(self) -> DataFrame:
        return tables.uploads(self.spark, self.base)

    def store_writes(self) -> DataFrame:
        return tables.store_writes(self.spark, self.base)

    def projects(self) -> DataFrame:
        return tables.projects(self.spark, self.base)

    def lexicon_entries(self) -> DataFrame:
        return tables.lexicon_entries(self.spark, self.base)

    @cached_property
    def scorer(self) -> Scorer:
        key = _lookup_key(self.spark, self.base)
        if key is not None and key in _SCORERS:
            return _SCORERS[key]
        normalizer = TextNormalizer(tables.stop_words(self.spark, self.base),
                                    tables.noun_lemmas(self.spark, self.base),
                                    tables.noun_exceptions(self.spark, self.base))
        scorer = Scorer(pivot_lexicon(self.lexicon_entries()), normalizer)
        if key is not None:
            _SCORERS[key] = scorer
        return scorer

    @property
    def normalizer(self) -> TextNormalizer:
        return self.scorer.normalizer

    @property
    def lexicon(self) -> DataFrame:
        return self.scorer.lexicon
