"""Consecutive positions within groups, without a per-group window.

A window ``row_number() over (partition by g order by o)`` sends a whole
group to one task; with a topic holding a tenth of all rows that task
becomes the job.  Here rows are range-partitioned on (g, o) so each task
holds a contiguous, balanced slice; each task numbers its slice locally,
and a tiny table of per-(task, group) counts turns local numbers into
global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlake.operators.joins import bounded_broadcast, materialize


def positions(df: DataFrame, group: str, order: Sequence[str], out: str = "position",
              slices: int | None = None) -> DataFrame:
    """``df`` plus ``out``: 0-based position of each row within its group by ``order``."""
    n = slices or df.sparkSession.sparkContext.defaultParallelism
    ranged = materialize(df.repartitionByRange(n, group, *order)
                         .withColumn("__slice", F.spark_partition_id()))
    local = Window.partitionBy("__slice", group).orderBy(*order)
    numbered = ranged.withColumn("__local", F.row_number().over(local) - 1)
    counts = ranged.groupBy("__slice", group).agg(F.count("*").alias("__n"))
    before = Window.partitionBy(group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("__slice", group,
                           F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    starts = bounded_broadcast(materialize(starts))
    return (numbered.join(starts, ["__slice", group])
            .withColumn(out, (F.col("__start") + F.col("__local")).cast("long"))
            .drop("__slice", "__local", "__start"))
