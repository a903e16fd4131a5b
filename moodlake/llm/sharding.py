"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlake.llm.scratch import Scratch
from moodlake.sources.tables import read_table


def _running_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers the rows of one partition and sums the sizes before each of them."""
    part, rows, size = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        ends = size + np.cumsum(sizes)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("size"),
             pa.array(np.full(len(sizes), part, np.int32)),
             pa.array(rows + np.arange(len(sizes))), pa.array(ends - sizes)],
            names=["row", "size", "part", "rows_before", "bytes_before"])
        rows += len(sizes)
        size = int(ends[-1]) if len(ends) else size


def balanced_shards(docs: DataFrame, n_shards: int, text: str = "text") -> DataFrame:
    """Cuts a corpus, in its stored order, into ``n_shards`` runs of equal byte size.

    Returns the columns of ``docs`` with ``size`` (UTF-8 bytes of the text
    plus one; a null text has none), ``shard`` and ``slot`` (the row's place
    in its shard, gapless from 0); input columns with these names are
    replaced.  A shard departs from the equal share by at most one text.  An
    empty table gives an empty result, and repeated rows are separate rows.

    The rows are written once with their running totals inside their own
    partition.  Prefix sums over the partitions' totals, one row for each
    partition, then give every row its place in the whole corpus, so no text
    is shuffled or sorted.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    spark = docs.sparkSession
    sized = docs.select(F.struct("*").alias("row"),
                        (F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + 1).alias("size"))
    schema = T.StructType([*sized.schema, T.StructField("part", T.IntegerType()),
                           *(T.StructField(c, T.LongType()) for c in ("rows_before", "bytes_before"))])
    placed = Scratch(spark, "shards").keep(sized.mapInArrow(_running_totals, schema), "rows")

    totals = placed.groupBy("part").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = totals.select("part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first_row"),
                           F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("first_byte"),
                           F.sum("bytes").over(everywhere).alias("all_bytes"))
    # One row for each partition of the input.
    located = placed.join(F.broadcast(starts), "part").select(
        "row", "size", (F.col("first_row") + F.col("rows_before")).alias("number"),
        F.expr(f"least({n_shards - 1}, ((first_byte + bytes_before + size div 2) * {n_shards}L)"
               " div all_bytes)").cast("int").alias("shard"))
    # At most n_shards rows.
    firsts = located.groupBy("shard").agg(F.min("number").alias("first"))
    made = {"size": F.col("size"), "shard": F.col("shard"), "slot": F.col("number") - F.col("first")}
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in made]
    return located.join(F.broadcast(firsts), "shard").select(*kept, *(v.alias(k) for k, v in made.items()))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes the result of ``balanced_shards`` as one folder for each shard."""
    sharded.write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """Places every document in one of 16 shards of nearly equal byte size."""
    placed = balanced_shards(read_table(spark, base, "documents", "doc_id", "text"), 16)
    return placed.select("doc_id", "size",
                         F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
