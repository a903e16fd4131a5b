"""Lexicon jobs: cleaning, pivoting, repeats and the tab-separated file form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodlake.operators.lexicon import (clean_lexicon, lexicon_file_lines, pivot_lexicon,
                                        repeated_pairs)
from moodlake.plans.common import Inputs
from moodlake.session import new_run_dir

LEXICON_FILE_SCHEMA = "word string, emotion string, association int"


def lexicon_clean(spark: SparkSession, base: str) -> DataFrame:
    """Lexicon rows whose word is present (not null, not a missing-value marker)."""
    return clean_lexicon(Inputs(spark, base).lexicon_entries())


def lexicon_pivot(spark: SparkSession, base: str) -> DataFrame:
    """The lexicon as one row per word with one flag per emotion."""
    return pivot_lexicon(Inputs(spark, base).lexicon_entries())


def lexicon_repeated_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Word-emotion pairs listed more than once, with their values."""
    return repeated_pairs(Inputs(spark, base).lexicon_entries())


def read_lexicon_file(spark: SparkSession, path: str) -> DataFrame:
    """A headerless tab-separated lexicon file with the fixed three-column schema.

    Quoting is off so words keep any quote characters; an empty word is null.
    """
    return (spark.read.schema(LEXICON_FILE_SCHEMA)
            .option("sep", "\t").option("header", "false")
            .option("quote", "\u0000").option("mode", "PERMISSIVE")
            .csv(path))


def write_lexicon_file(entries: DataFrame, path: str) -> None:
    lexicon_file_lines(entries).write.mode("errorifexists").text(path)


def lexicon_scan(spark: SparkSession, base: str) -> DataFrame:
    """Round trip of the lexicon through its tab-separated file form."""
    path = new_run_dir(spark, "lexicon-file") + "/lexicon"
    write_lexicon_file(Inputs(spark, base).lexicon_entries(), path)
    return read_lexicon_file(spark, path)


# ------------------------------------------- the results stated in SQL (DuckDB)

LEXICON_CLEAN_SQL = """
SELECT word, emotion, association FROM lexicon_entries
WHERE word IS NOT NULL AND word NOT IN (
  '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
  '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
"""

LEXICON_PIVOT_SQL = "WITH clean AS (" + LEXICON_CLEAN_SQL + """)
SELECT word,
  coalesce(max(association) FILTER (WHERE emotion = 'anger'), 0) AS anger,
  coalesce(max(association) FILTER (WHERE emotion = 'anticipation'), 0) AS anticipation,
  coalesce(max(association) FILTER (WHERE emotion = 'disgust'), 0) AS disgust,
  coalesce(max(association) FILTER (WHERE emotion = 'fear'), 0) AS fear,
  coalesce(max(association) FILTER (WHERE emotion = 'joy'), 0) AS joy,
  coalesce(max(association) FILTER (WHERE emotion = 'negative'), 0) AS negative,
  coalesce(max(association) FILTER (WHERE emotion = 'positive'), 0) AS positive,
  coalesce(max(association) FILTER (WHERE emotion = 'sadness'), 0) AS sadness,
  coalesce(max(association) FILTER (WHERE emotion = 'surprise'), 0) AS surprise,
  coalesce(max(association) FILTER (WHERE emotion = 'trust'), 0) AS trust
FROM clean GROUP BY word
"""

LEXICON_SCAN_SQL = "SELECT word, emotion, association FROM lexicon_entries"

LEXICON_REPEATED_PAIRS_SQL = "WITH clean AS (" + LEXICON_CLEAN_SQL + """)
SELECT word, emotion, count(*) AS n_rows, list_sort(list(association)) AS "values",
  min(association) <> max(association) AS conflicting
FROM clean GROUP BY word, emotion HAVING count(*) > 1
"""
