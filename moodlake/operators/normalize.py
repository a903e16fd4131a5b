"""Text normalisation: tokens, stop words, stems and noun lemmas.

The order is fixed: tokenize, drop stop words (case-sensitive), stem,
lemmatize.  Stop-word removal, stemming and lemmatisation depend only on
the token, so they run once per *distinct* token (the vocabulary) and the
result, a token -> word map, is joined back to token occurrences.  The
vocabulary is a map-side-combined distinct, far smaller than the text.

Only the stemmer and the rewrite enumerator run in Python, as
Arrow-batched pandas UDFs over the vocabulary; every lookup against the
word lists is a Spark join.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from moodlake.functions import ship_by_value
from moodlake.functions.lemma import candidates as noun_candidates
from moodlake.functions.porter import stem as porter_stem
from moodlake.operators.joins import MAX_BROADCAST_ROWS, bounded_broadcast, materialize

# A token is a maximal run of Unicode letters, Unicode numbers or underscore.
WORD_PATTERN = r"[\p{L}\p{N}_]+"


def tokens(text: Column) -> Column:
    """Tokens of a text, in order, case kept; null for null text."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def token_rows(df: DataFrame, keys: Sequence[str], text_col: str = "tweet_text") -> DataFrame:
    """One row per token occurrence: keys, ``pos`` from 0, ``token``."""
    return df.select(*keys, F.posexplode(tokens(F.col(text_col))).alias("pos", "token"))


def _stem_batch(tok: pd.Series) -> pd.Series:
    return tok.map(porter_stem, na_action="ignore")


def _candidate_records(form: str) -> list[dict]:
    return [{"c": c, "r": r} for c, r in noun_candidates(form)]


def _candidate_batch(form: pd.Series) -> pd.Series:
    return form.map(_candidate_records, na_action="ignore")


def stem_udf(col: Column) -> Column:
    """Porter stem of a string column, Arrow-batched."""
    ship_by_value()
    return pandas_udf(_stem_batch, StringType())(col)


_CANDIDATES_TYPE = ArrayType(StructType([StructField("c", StringType()),
                                         StructField("r", IntegerType())]))


def lemma_candidates_udf(col: Column) -> Column:
    """(candidate, round) pairs of a noun form, Arrow-batched."""
    ship_by_value()
    return pandas_udf(_candidate_batch, _CANDIDATES_TYPE)(col)


def remove_stop_words(df: DataFrame, stop_words: DataFrame, col: str = "token",
                      checked: bool = False) -> DataFrame:
    """Rows whose ``col`` is not exactly a stop word (case counts).

    ``checked`` says ``stop_words`` is already a size-checked join side.
    """
    stop = stop_words if checked else bounded_broadcast(stop_words)
    stop = stop.select(F.col("word").alias("__stop"))
    return df.join(stop, F.col(col) == F.col("__stop"), "left_anti")


def _stem_candidate_batch(tok: pd.Series) -> pd.DataFrame:
    # Tokens of a text repeat; each is stemmed once in a batch.
    codes, distinct = pd.factorize(tok, use_na_sentinel=False)
    stems = pd.Series(distinct, dtype=object).map(porter_stem, na_action="ignore")
    both = pd.DataFrame({"stem": stems, "cands": stems.map(_candidate_records, na_action="ignore")})
    return both.take(codes).reset_index(drop=True)


_STEM_CANDIDATES_TYPE = StructType([StructField("stem", StringType()),
                                    StructField("cands", _CANDIDATES_TYPE)])


def stem_and_candidates_udf(col: Column) -> Column:
    """Stem of a token and the noun-rewrite candidates of that stem, in one Python pass."""
    ship_by_value()
    return pandas_udf(_stem_candidate_batch, _STEM_CANDIDATES_TYPE)(col)


def stem_vocabulary(vocab: DataFrame) -> DataFrame:
    """``token -> stem`` for a frame of distinct tokens."""
    return vocab.select("token", stem_udf(F.col("token")).alias("stem"))


def exception_lists(noun_exceptions: DataFrame) -> DataFrame:
    """(form, lemmas) from the irregular-form table, size-checked for broadcast."""
    exc = (noun_exceptions.groupBy(F.col("form").alias("__exc_form"))
           .agg(F.collect_set("lemma").alias("__exc")))
    return bounded_broadcast(exc)


def noun_list(noun_lemmas: DataFrame) -> DataFrame:
    return bounded_broadcast(noun_lemmas.select(F.col("lemma").alias("__noun")).distinct())


def lemma_of(forms: DataFrame, noun_lemmas: DataFrame, noun_exceptions: DataFrame,
             form_col: str = "stem", checked: bool = False,
             rewrites_col: str | None = None) -> DataFrame:
    """Adds ``lemma`` to a frame whose ``form_col`` values are distinct per row key.

    A form listed in the exceptions has the form itself and its listed lemmas
    as candidates; any other form has itself and its rewrites by noun ending,
    round after round.  The lemma is the shortest candidate of the earliest
    round that is a listed noun (ties: the form itself, then alphabetical);
    the form itself when none is.  ``rewrites_col`` names a column already
    holding the rewrite candidates (it is dropped from the result).
    """
    form = F.col(form_col)
    exc = noun_exceptions if checked else exception_lists(noun_exceptions)
    nouns = noun_lemmas if checked else noun_list(noun_lemmas)
    listed = F.concat(F.array(F.struct(form.alias("c"), F.lit(1).alias("r"))),
                      F.transform(F.col("__exc"),
                                  lambda x: F.struct(x.alias("c"), F.lit(1).alias("r"))))
    rewritten = F.col(rewrites_col) if rewrites_col else lemma_candidates_udf(form)
    cands = (forms.join(exc, form == F.col("__exc_form"), "left")
             .withColumn("__cands", F.when(F.col("__exc").isNotNull(), listed)
                                     .otherwise(rewritten))
             .drop("__exc", "__exc_form"))
    if rewrites_col:
        cands = cands.drop(rewrites_col)
    exploded = cands.withColumn("__cand", F.explode("__cands")).drop("__cands")
    found = exploded.join(nouns, F.col("__cand.c") == F.col("__noun"), "left")
    rank = F.struct(F.col("__cand.r"), F.length(F.col("__cand.c")),
                    (F.col("__cand.c") != form), F.col("__cand.c").alias("c"))
    keys = [c for c in forms.columns if c != rewrites_col]
    best = found.groupBy(*keys).agg(F.min(F.when(F.col("__noun").isNotNull(), rank)).alias("__best"))
    return best.select(*keys, F.coalesce(F.col("__best.c"), form).alias("lemma"))


class TextNormalizer:
    """Token -> normalised word, from the stop-word, noun and exception tables."""

    def __init__(self, stop_words: DataFrame, noun_lemmas: DataFrame,
                 noun_exceptions: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS):
        self.stop_words = stop_words
        self.noun_lemmas = noun_lemmas
        self.noun_exceptions = noun_exceptions
        self.max_broadcast_rows = max_broadcast_rows
        self._sides: tuple[DataFrame, DataFrame, DataFrame] | None = None

    def join_sides(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Stop words, noun list and exception lists, size-checked once."""
        if self._sides is None:
            # The derived lists are written out, so that queries don't derive them again.
            self._sides = (bounded_broadcast(self.stop_words, self.max_broadcast_rows),
                           bounded_broadcast(materialize(noun_list(self.noun_lemmas), keep=True)),
                           bounded_broadcast(materialize(exception_lists(self.noun_exceptions), keep=True)))
        return self._sides

    def word_map(self, vocab: DataFrame) -> DataFrame:
        """``token, stem, word`` for distinct tokens that are not stop words."""
        kept = remove_stop_words(vocab.select("token"), self.join_sides()[0], checked=True)
        # Spread the vocabulary over all cores before the Python stage; adaptive
        # coalescing would otherwise pack a small vocabulary into one task.
        spark = vocab.sparkSession
        slots = max(spark.sparkContext.defaultParallelism,
                    int(spark.conf.get("spark.sql.shuffle.partitions")))
        return self._words(kept.repartition(slots))

    def _words(self, tokens: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Adds ``stem`` and ``word`` to rows that differ in their columns, ``token`` among them.

        With ``keys``, the one shuffle deals the rows by them.
        """
        _, nouns, exc = self.join_sides()
        both = stem_and_candidates_udf(F.col("token"))
        stems = tokens.withColumn("__sc", both).select(
            *tokens.columns, F.col("__sc.stem").alias("stem"), F.col("__sc.cands").alias("__rw"))
        if keys:
            stems = stems.repartition(tokens.sparkSession.sparkContext.defaultParallelism, *keys)
        lemmas = lemma_of(stems, nouns, exc, "stem", checked=True, rewrites_col="__rw")
        return lemmas.withColumnRenamed("lemma", "word")

    def occurrence_words_of_few(self, occ: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Token occurrences of few texts replaced by their words, partitioned by ``keys``.

        Stemming a token wherever it occurs then takes less time than the
        shuffles that gather the vocabulary and join it back.
        """
        kept = remove_stop_words(occ, self.join_sides()[0], checked=True)
        return self._words(kept, keys).drop("token", "stem")

    def occurrence_words(self, occ: DataFrame, word_map: DataFrame) -> DataFrame:
        """Token occurrences replaced by their words; stop words drop out."""
        return occ.join(word_map.select("token", "word"), "token").drop("token")
