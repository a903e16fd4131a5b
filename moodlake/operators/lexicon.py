"""The word-emotion lexicon: cleaning, pivoting and quality checks.

The lexicon arrives long, one row per (word, emotion, association).  It is
fixed-size lookup data (thousands of words), so its wide form is
broadcast to every join after a row-count check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake import EMOTIONS

# Strings that a dataframe reader takes as a missing value; a lexicon word
# equal to one of them is treated as missing.
MISSING_WORD_MARKERS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def clean_lexicon(entries: DataFrame) -> DataFrame:
    """Rows whose word is present: not null and not a missing-value marker.

    Matching is exact, so ``Null`` and ``nan `` (trailing space) stay.
    Repeated rows are kept.
    """
    return entries.where(F.col("word").isNotNull()
                         & ~F.col("word").isin(*MISSING_WORD_MARKERS))


def pivot_lexicon(entries: DataFrame, emotions: Sequence[str] = EMOTIONS) -> DataFrame:
    """One row per distinct word, one int flag column per emotion.

    A flag is the largest association listed for that word and emotion, 0
    when the pair is not listed.  Words compare exactly (case and spaces
    count).  The pivot values are given, so Spark does not run a job to
    discover them.
    """
    wide = (clean_lexicon(entries)
            .groupBy("word")
            .pivot("emotion", list(emotions))
            .agg(F.max("association")))
    return wide.select("word", *[F.coalesce(F.col(e), F.lit(0)).cast("int").alias(e)
                                 for e in emotions])


def repeated_pairs(entries: DataFrame) -> DataFrame:
    """Word-emotion pairs listed more than once, with every value listed.

    ``conflicting`` is true when the repeats disagree.
    """
    return (clean_lexicon(entries)
            .groupBy("word", "emotion")
            .agg(F.count("*").alias("n_rows"),
                 F.sort_array(F.collect_list("association")).alias("values"))
            .where(F.col("n_rows") > 1)
            .withColumn("conflicting", F.array_min("values") != F.array_max("values")))


def lexicon_file_lines(entries: DataFrame) -> DataFrame:
    """The lexicon as headerless tab-separated lines; a null word is empty."""
    return entries.select(F.concat_ws("\t", F.coalesce(F.col("word"), F.lit("")),
                                      F.col("emotion"),
                                      F.col("association").cast("string")).alias("value"))
