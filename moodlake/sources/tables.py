"""Named input tables.

Every table is one Parquet dataset ``<base>/<name>.parquet``.  Readers
select only the columns a job needs so the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")
MESSAGE_SCHEMA = ("key binary, value binary, topic string, partition int, "
                  "offset bigint, timestamp timestamp")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "messages", *MESSAGE_COLUMNS)


def uploads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "uploads")


def store_writes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "store_writes")


def projects(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "projects")


def lexicon_entries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "lexicon_entries", "word", "emotion", "association")


def stop_words(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stop_words", "word")


def noun_lemmas(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "noun_lemmas", "lemma")


def noun_exceptions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "noun_exceptions", "form", "lemma")
