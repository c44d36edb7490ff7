"""Comparing the rows of groups of any size, in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparison_cells(rows: DataFrame, keys: list[str], row_hash: str, max_rows: int) -> DataFrame:
    """Deal each group of ``keys`` to cells in which every two of its rows meet exactly once.

    A group of at most ``max_rows`` rows is one cell.  A larger one is cut into
    parts by ``row_hash``, and each two parts form a cell, so no cell holds
    more than about twice ``max_rows`` rows however large the group is.

    Adds ``cell_a`` and ``cell_b``, which together with ``keys`` name the cell,
    and ``in_a``.  In a cell with ``cell_a = cell_b`` all rows are to be
    compared; in any other only rows with ``in_a`` against rows without.
    """
    parts = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / max_rows).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64(row_hash), F.col("parts")).cast("int")
    return (rows.join(parts, keys).withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("cell_a", F.least("part", "other")).withColumn("cell_b", F.greatest("part", "other"))
            .withColumn("in_a", F.col("part") == F.col("cell_a"))
            .drop("part", "parts", "other"))
