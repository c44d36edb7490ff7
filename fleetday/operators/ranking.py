"""Row numbers over a global order without gathering the rows in one task.

A window with no partition moves every row to a single task.  Instead the
rows are range-partitioned by the order, numbered within each range, and
offset by the counts of the ranges before it; only the per-range counts (one
row per range) are combined in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetday.session import checkpoint_root


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number",
                      ranges: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... following ``order``, which must be total."""
    ranges = ranges or df.sparkSession.sparkContext.defaultParallelism
    # Range bounds come from sampling, and each use of a range-partitioned
    # input would sample again; the ranged rows are materialized once so the
    # counts and the numbering agree.
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    numbered = local.join(F.broadcast(offsets), "_range")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_range", "_offset", "_local")
