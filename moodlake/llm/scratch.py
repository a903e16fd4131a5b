"""Intermediate tables of a job, below the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from moodlake.session import checkpoint_root


class Scratch:
    """One run's own folder of Parquet tables.

    Writing a table and reading it back cuts the lineage with data that
    every executor can read, so a lost executor costs no more than its own
    tasks.  A result may still read these tables after the job's function
    returns; only tables that ``drop`` or ``drop_all_but`` name are deleted.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
        self._made: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def keep(self, frame: DataFrame, name: str) -> DataFrame:
        frame.write.mode("errorifexists").parquet(self.path(name))
        self._made.add(name)
        return self.spark.read.schema(frame.schema).parquet(self.path(name))

    def drop(self, name: str) -> None:
        """Deletes a table that this object has written."""
        if name not in self._made:
            return
        self._made.remove(name)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def drop_all_but(self, *names: str) -> None:
        """Deletes the tables that this object has written, except those named."""
        for name in self._made - set(names):
            self.drop(name)
