"""Keyed tables on plain Parquet: idempotent batch writes, resolution on read.

A keyed table is a folder of write batches laid out as
``<root>/<family>/project=<p>/writer=<w>/batch=<n>/``.  A batch is written
with dynamic partition overwrite, so replaying it (same writer, same
batch id) replaces exactly its own files and nothing else: replays are
harmless and a stream restart that re-runs its last batch changes
nothing.  Every row carries an explicit write order ``_order`` (a struct
comparable across writers), and readers resolve each key to its last
(upsert) or first (insert-if-absent) write with ``max_by`` / ``min_by``,
partial aggregates that fold hot keys map-side.

The table is partitioned by project, so one project's collection is one
directory and reads of it prune the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from moodlake.operators.joins import materialize
from moodlake.session import file_system

ORDER = "_order"
LAST, FIRST = "last", "first"
#: Stored bytes that one task resolves; it reads a few times as much, as shuffled rows are larger.
TASK_BYTES = 16 << 20


class KeyedTable:
    """One family of collections; ``schema`` fixes its columns, whoever writes them.

    Without a schema the first write decides.  ``removals`` lists posts by the
    text of their key that must not come back.  A small registry that is only
    read whole does without a folder for each project (``by_project``).
    """

    def __init__(self, spark: SparkSession, root: str, family: str, keys: Sequence[str],
                 policy: str = LAST, schema: str | None = None, removals: "KeyedTable | None" = None,
                 by_project: bool = True):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{family}"
        self.family = family
        self.keys = list(keys)
        self.policy = policy
        self.removals = removals
        self.folders = ["project", "writer", "batch"] if by_project else ["writer", "batch"]
        self._columns = StructType.fromDDL(schema) if schema else None
        self._known_schema = self._with_partitions(self._columns) if schema else None

    def write(self, df: DataFrame, writer: str, batch_id: int, few: bool = False) -> None:
        """Write one batch; ``df`` needs ``project``, the keys and ``_order``.

        Columns that the table doesn't have are left out.  ``few`` rows of many
        projects take longer to open files for than to write, so all cores do it.
        """
        if self._columns is not None:
            df = df.select(*((F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None))
                             .cast(f.dataType).alias(f.name) for f in self._columns))
        removed = self.removals.log() if self.removals else None
        if removed is not None:
            df = self._without(df, removed.select("tweet_id").distinct())
        self._replace(df.withColumn("writer", F.lit(writer)).withColumn("batch", F.lit(batch_id).cast("long")), few)
        if self._known_schema is None:
            self._known_schema = self._with_partitions(df.schema)

    def _replace(self, rows: DataFrame, few: bool = False) -> None:
        """Replaces the batches that ``rows`` belong to, with few files for each project."""
        if "project" in self.folders:
            cores = self.spark.sparkContext.defaultParallelism
            rows = rows.repartition(cores, "project") if few else rows.hint("rebalance", "project")
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*self.folders).parquet(self.path))

    def _without(self, rows: DataFrame, ids: DataFrame) -> DataFrame:
        """``rows`` whose first key, as text, isn't among ``ids`` (one column)."""
        ids = ids.toDF("_removed")
        return rows.join(ids, F.col(self.keys[0]).cast("string") == F.col("_removed"), "left_anti")

    def remove(self, ids: DataFrame) -> DataFrame | None:
        """Removes every version of the keys whose text is in ``ids``; returns (project, tweet_id) removed.

        Only batches that hold such a key are rewritten.  One that loses all
        its rows keeps a row without keys, which readers skip, as a batch can
        only be replaced by another.
        """
        log = self.log()
        if log is None:
            return None
        ids = ids.toDF("_removed")
        key = F.col(self.keys[0]).cast("string")
        held = log.join(ids, key == F.col("_removed"), "left_semi")
        removed = materialize(held.select("project", key.alias("tweet_id"), "writer", "batch").distinct())
        touched = materialize(removed.select("project", "writer", "batch").distinct())
        if touched.isEmpty():
            return removed.select("project", "tweet_id")
        batches = F.broadcast(touched)
        kept = log.join(batches, ["project", "writer", "batch"], "left_semi").join(ids, key == F.col("_removed"), "left_anti")
        marks = touched.select(*((F.col(f.name) if f.name in touched.columns else F.lit(None).cast(f.dataType).alias(f.name))
                                 for f in kept.schema))
        self._replace(kept.select(*marks.columns).union(marks))
        return removed.select("project", "tweet_id").distinct()

    def _with_partitions(self, data: StructType) -> StructType:
        fields = [f for f in data.fields if f.name not in self.folders]
        return StructType([*fields, *(StructField(name, LongType() if name == "batch" else StringType())
                                      for name in self.folders)])

    def _schema(self) -> StructType | None:
        if self._known_schema is not None:
            return self._known_schema
        try:
            data = self.spark.read.parquet(self.path).schema
        except AnalysisException:
            return None
        self._known_schema = self._with_partitions(data)
        return self._known_schema

    def log(self) -> DataFrame | None:
        """Every write ever made, with ``writer`` and ``batch``; None before the first write."""
        schema = self._schema()
        if schema is None:
            return None
        try:
            rows = self.spark.read.schema(schema).parquet(self.path)
        except AnalysisException:
            return None
        return rows.where(F.coalesce(*(F.col(k).cast("string") for k in self.keys)).isNotNull())

    def log_without(self, writer: str, batch_id: int) -> DataFrame | None:
        """The log minus one batch, for checks that must ignore a batch being replayed."""
        log = self.log()
        if log is None:
            return None
        return log.where(~((F.col("writer") == writer) & (F.col("batch") == batch_id)))

    def current(self) -> DataFrame | None:
        """One row per (project, keys): the last or first write by ``_order``.

        A table too large for the session's number of shuffle partitions is
        dealt over as many tasks as its size asks for.
        """
        log = self.log()
        if log is None:
            return None
        keys = ["project", *self.keys]
        fs, path = file_system(self.spark, self.path)
        tasks = -(-fs.getContentSummary(path(self.path)).getLength() // TASK_BYTES)
        if tasks > int(self.spark.conf.get("spark.sql.shuffle.partitions")):
            log = log.repartition(tasks, *keys)
        return resolve(log, keys, self.policy)

    def compact(self, target: str) -> str:
        """Writes the resolved table to ``target`` as a single batch and returns its path.

        The log is left untouched; a new ``KeyedTable`` rooted at ``target``
        reads the same current rows from one batch per project.
        """
        cur = self.current()
        path = f"{target.rstrip('/')}/{self.family}"
        if cur is not None:
            out = cur.drop("writer", "batch").withColumn("writer", F.lit("compact"))
            (out.withColumn("batch", F.lit(0).cast("long")).write.mode("errorifexists")
                .partitionBy(*self.folders).parquet(path))
        return path


def resolve(rows: DataFrame, keys: Sequence[str], policy: str = LAST) -> DataFrame:
    """One row per key: its last (``max_by``) or first (``min_by``) row by ``_order``."""
    others = [c for c in rows.columns if c not in keys]
    pick = F.max_by if policy == LAST else F.min_by
    best = pick(F.struct(*others), F.col(ORDER)).alias("__w")
    return rows.groupBy(*keys).agg(best).select(*keys, "__w.*")
