"""From raw documents to packed training sequences, in five stages.

Every stage reads all that the one before it kept.  ``run`` writes what a
stage returns as Parquet below the session's checkpoint folder, so a lost
executor never sends the pipeline back to its start.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.contamination import find_benchmark_passages
from moodlake.llm.language import UNKNOWN, label_languages, train_on_documents
from moodlake.llm.minhash import near_duplicates
from moodlake.llm.packing import pack_documents, tokenizer_file
from moodlake.llm.personal_data import find_personal_data, masked, train
from moodlake.llm.scratch import Scratch
from moodlake.operators.joins import bounded_broadcast
from moodlake.sources.tables import read_table

#: Texts that a Python worker gets at a time; it holds them all in memory, and so does the executor.
BATCH_ROWS = 1000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Has the session hand texts to Python ``BATCH_ROWS`` at a time, also once the stage's result is read."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, sf_dir)
    return run


@in_small_batches
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a text in any language and labels those that have no label."""
    found = label_languages(docs, train_on_documents(docs)).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def by_place(docs: DataFrame, row: str) -> DataFrame | None:
    """``docs`` with a number in ``row`` that every later read gives to the same row again.

    It stands for the row's place in the Parquet files that ``docs`` is read
    from.  None if ``docs`` isn't such a table, or has rows of one place twice.
    """
    place = "_metadata.file_path", "_metadata.row_index"
    try:
        paths = sorted(r[0] for r in docs.select(place[0]).distinct().collect())
        docs.select(place[1]).schema
    except AnalysisException:
        return None
    file, number = f"{row}_file", f"{row}_number"
    files = docs.sparkSession.createDataFrame(list(enumerate(paths)), f"{number} long, path string")
    # Executors hold a broadcast by integers in less memory than one by strings.
    files = files.select(number, F.xxhash64("path").alias(file))
    placed = docs.select("*", F.xxhash64(place[0]).alias(file), F.col(place[1]).alias(row)).join(F.broadcast(files), file)
    rows = placed.select(*docs.columns, (F.shiftleft(number, 40) + F.col(row)).alias(row))
    return rows if rows.groupBy(row).count().where("count > 1").isEmpty() else None


@in_small_batches
def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of every group of near duplicates.

    Every row counts as a document of its own, also if its id is null or repeated.
    """
    row = next(name for name in (f"row{i}" for i in count()) if name not in map(str.lower, docs.columns))
    scratch = Scratch(spark, "rows")
    rows = by_place(docs, row)
    if rows is None:
        # Written once, so that every later read gives a row the same number.
        rows = scratch.keep(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    copies = scratch.keep(near_duplicates(rows, key=row).where("not kept").select(row), "copies")
    # Up to a few million numbers go to the texts; only beyond that are texts shuffled.
    return rows.join(bounded_broadcast(copies), row, "left_anti").select(docs.columns)


@in_small_batches
def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat a benchmark item."""
    found = find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark", "item_id", "text"))
    return found.where(F.size("benchmark_passages") == 0).select(docs.columns)


@in_small_batches
def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts the kind of data in place of every piece of personal data."""
    found = find_personal_data(docs, train(docs)).withColumn("text", masked())
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@in_small_batches
def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of token ids."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents of a folder of tables."""
    scratch = Scratch(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = scratch.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
