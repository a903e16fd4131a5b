"""Join helpers: materialisation and size-checked broadcasts.

A side is broadcast only after its row count has been measured against a
bound; above the bound the caller's join falls back to a shuffle join
(sort-merge, with adaptive skew splitting).  Derived sides are first
written as Parquet tables under the checkpoint folder: one job computes
them, the lineage is cut, a lost executor cannot lose them, counting them
reads file footers only, and later plans see their real size.
"""

from __future__ import annotations

import contextlib
import uuid
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.session import checkpoint_root, file_system

# Default bound on broadcast rows.  A broadcast row here is a word or token
# with a few small columns, well under 200 bytes, so the bound keeps every
# broadcast below a few hundred MB per executor.
MAX_BROADCAST_ROWS = 2_000_000


# The tables of the innermost scope; streams run in threads, and each thread has its own.
_SCOPE: ContextVar[list[str] | None] = ContextVar("scratch_tables", default=None)


def materialize(df: DataFrame, keep: bool = False) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    Inside ``scratch_scope`` the table is removed when the scope ends, unless
    ``keep`` is set (for tables cached beyond the scope).
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    tables = _SCOPE.get()
    if tables is not None and not keep:
        tables.append(path)
    return spark.read.parquet(path)


def _delete(spark: SparkSession, path: str) -> None:
    fs, path_class = file_system(spark, path)
    fs.delete(path_class(path), True)


@contextlib.contextmanager
def scratch_scope(spark: SparkSession):
    """Removes the tables ``materialize`` writes inside the block when it ends.

    For work whose results are written out inside the block, such as one
    micro-batch of a stream; frames read from those tables must not be used
    after the block.
    """
    tables: list[str] = []
    outer = _SCOPE.set(tables)
    try:
        yield
    finally:
        _SCOPE.reset(outer)
        for path in tables:
            _delete(spark, path)


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    Meant for base tables (a Parquet count is answered from file footers) and
    for frames already materialised; it triggers one count.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def lookup_join(rows: DataFrame, lookup: DataFrame, key: str, max_rows: int = MAX_BROADCAST_ROWS,
                heavy_share: float = 1e-5) -> DataFrame:
    """Inner join of ``rows`` with ``lookup``, a materialised table with one row per ``key``.

    A lookup of at most ``max_rows`` rows is broadcast.  Of a longer one, only
    the keys that hold ``heavy_share`` of all rows or more are, of which there
    can't be more than ``1 / heavy_share``; the other rows are shuffled.  So no
    task receives all rows of a frequent key.
    """
    if lookup.count() <= max_rows:
        return rows.join(F.broadcast(lookup), key)
    counts = materialize(rows.groupBy(key).agg(F.count("*").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("n") >= total * heavy_share)
    heavy = materialize(lookup.join(F.broadcast(frequent), key, "left_semi"))
    rest = rows.join(F.broadcast(heavy.select(key)), key, "left_anti")
    return rows.join(F.broadcast(heavy), key).unionByName(rest.join(lookup, key))


def materialize_bucketed(df: DataFrame, keys: list[str] | tuple[str, ...],
                         buckets: int | None = None) -> DataFrame:
    """Write ``df`` as a table bucketed by ``keys`` under the checkpoint folder.

    Reading it back keeps the hash partitioning by ``keys``, so later
    aggregations and joins on those keys need no exchange.  The bucket count
    defaults to the shuffle partition count, which makes a frame that is
    already hash-partitioned by ``keys`` write one file per task.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"moodlake_{uuid.uuid4().hex}"
    path = f"{checkpoint_root(spark)}/tables/{name}"
    df.write.bucketBy(n, *keys).option("path", path).saveAsTable(name)
    return spark.table(name)
