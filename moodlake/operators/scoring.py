"""Emotion scoring of posts against the lexicon.

score(d, e) is the sum of the lexicon flag for emotion e over the
normalised words of d found in the lexicon; ``n_matched`` counts those
word occurrences.  A post without a lexicon word keeps its row with zeros.

Plan, chosen so the text is never shuffled by word:

1. Explode token occurrences next to their post (no shuffle).
2. Build the vocabulary (a distinct, combined map-side) and normalise it
   once per token.
3. Join the vocabulary to the broadcast lexicon: the *hit map* holds only
   tokens whose word is a lexicon word, so it is bounded by the lexicon's
   surface forms, not by the text.  It is materialised, counted, and
   broadcast when under the bound (shuffle join otherwise).
4. Join occurrences to the hit map and sum per post.  The post frame is
   already hash-partitioned by its key when it comes out of a keyed
   aggregate, so the sums and the zero-filling left join add no exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake import EMOTIONS
from moodlake.operators.joins import MAX_BROADCAST_ROWS, bounded_broadcast, materialize
from moodlake.operators.normalize import TextNormalizer, token_rows


class Scorer:
    """Scores posts with a wide lexicon (``word`` + one flag per emotion)."""

    def __init__(self, lexicon: DataFrame, normalizer: TextNormalizer | None,
                 emotions: Sequence[str] = EMOTIONS, max_broadcast_rows: int = MAX_BROADCAST_ROWS):
        self.lexicon = lexicon
        self.normalizer = normalizer
        self.emotions = tuple(emotions)
        self.max_broadcast_rows = max_broadcast_rows
        self._lex: DataFrame | None = None

    def lexicon_side(self) -> DataFrame:
        """The wide lexicon as a join side, size-checked once."""
        if self._lex is None:
            self._lex = bounded_broadcast(materialize(self.lexicon, keep=True),
                                          self.max_broadcast_rows)
        return self._lex

    def join_sides(self) -> None:
        """Prepares the lookup tables, so that jobs in several threads share them."""
        self.lexicon_side()
        if self.normalizer is not None:
            self.normalizer.join_sides()

    def word_map(self, vocab: DataFrame) -> DataFrame:
        """``token, word`` for distinct tokens; the token itself without a normalizer."""
        if self.normalizer is None:
            return vocab.select("token", F.col("token").alias("word"))
        return self.normalizer.word_map(vocab).select("token", "word")

    def hit_map(self, occ: DataFrame) -> DataFrame:
        """``token, word`` + flags for the tokens of ``occ`` that hit the lexicon.

        Without a normalizer a token hits exactly when it is a lexicon word,
        so the hit map is the (size-checked) lexicon and no vocabulary pass
        over the text is needed.
        """
        if self.normalizer is None:
            lex = self.lexicon_side()
            return lex.select(F.col("word").alias("token"), "word", *self.emotions)
        vocab = occ.select("token").distinct()
        hits = self.word_map(vocab).join(self.lexicon_side(), "word").select("token", "word", *self.emotions)
        return bounded_broadcast(materialize(hits), self.max_broadcast_rows)

    def hits(self, posts: DataFrame, keys: Sequence[str], text_col: str = "tweet_text",
             few: bool = False) -> DataFrame:
        """One row per lexicon hit: keys, ``pos`` of the token, ``word`` and flags."""
        occ = token_rows(posts, keys, text_col)
        if few and self.normalizer is not None:
            lexicon = self.lexicon_side().select("word", *self.emotions)
            return self.normalizer.occurrence_words_of_few(occ, keys).join(lexicon, "word")
        return occ.join(self.hit_map(occ), "token").drop("token")

    def score(self, posts: DataFrame, keys: Sequence[str], text_col: str = "tweet_text",
              few: bool = False) -> DataFrame:
        """``posts`` with one bigint column per emotion and ``n_matched``.

        ``keys`` must identify a row of ``posts``.  ``few`` posts, such as
        those of one file, are scored without a hit map, in one shuffle if
        they are already partitioned by ``keys``, in as many parts as cores.
        """
        sums = (self.hits(posts, keys, text_col, few)
                .groupBy(*keys)
                .agg(*[F.sum(e).cast("bigint").alias(e) for e in self.emotions],
                     F.count("*").alias("n_matched")))
        scored = posts.join(sums, list(keys), "left")
        zero = F.lit(0).cast("bigint")
        return scored.select(*posts.columns,
                             *[F.coalesce(F.col(e), zero).alias(e) for e in self.emotions],
                             F.coalesce(F.col("n_matched"), zero).alias("n_matched"))


def score_columns(emotions: Sequence[str] = EMOTIONS) -> list[str]:
    return [*emotions, "n_matched"]
