"""Expand rentals into days and count active reservations per day.

Two plans give identical rows:

* ``expand``: one row per (reservation, rented day), then a grouped count.
  Simple, but the map side produces rows x average duration rows, and one
  mistyped return year turns a single row into hundreds of days.
* ``sweep`` (default): each rental becomes a +1 event at pickup and a -1
  event at return; events are summed per (agency, group, day) with a
  map-side partial aggregation, a running sum per (agency, group) gives the
  level at every change point, and only the final constant-level segments
  are expanded.  Work before the shuffle is two events per rental whatever
  its length, and the window runs over the already aggregated change points
  (at most one row per agency, group and day), so a hot agency cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetday.functions.intervals import rented_days, rents_days

GROUP_KEYS = ["agencia", "cod_grupo"]
OCCUPANCY_COLUMNS = ["agencia", "cod_grupo", "dt_referencia", "qtd"]


def occupancy_order() -> list:
    """Agency, group and day ascending with nulls first."""
    return [F.col(c).asc_nulls_first() for c in ("agencia", "cod_grupo", "dt_referencia")]


def renting_rows(stage: DataFrame) -> DataFrame:
    """Stage rows that rent at least one day (filter before any expansion)."""
    return stage.where(rents_days(F.col("dt_retirada"), F.col("dt_devolucao")))


def reservation_days(stage: DataFrame) -> DataFrame:
    """One row per stage row and rented day: code, agency, group and day."""
    return renting_rows(stage).select(
        "cod_reserva", "agencia", "cod_grupo",
        F.explode(rented_days(F.col("dt_retirada"), F.col("dt_devolucao"))).alias("dt_referencia"),
    )


def change_points(stage: DataFrame, keys: list[str] = GROUP_KEYS, weight: str | None = None) -> DataFrame:
    """Per key and day on which the level changes: pickups, returns and the level after it.

    Columns: keys, ``day``, ``pickups``, ``returns``, ``level`` (rentals
    active on ``day``) and ``next_day`` (the following change point, null on
    the last one, where the level is back to zero).  With ``weight``, each
    row counts that many times (negative weights remove rows).
    """
    w = F.col(weight) if weight else F.lit(1)
    zero = F.lit(0) if not weight else F.lit(0).cast(stage.schema[weight].dataType)
    events = renting_rows(stage).select(
        *keys,
        F.explode(F.array(
            F.struct(F.col("dt_retirada").alias("day"), w.alias("up"), zero.alias("down")),
            F.struct(F.col("dt_devolucao").alias("day"), zero.alias("up"), w.alias("down")),
        )).alias("e"),
    ).select(*keys, "e.day", "e.up", "e.down")
    per_day = events.groupBy(*keys, "day").agg(
        F.sum("up").cast("bigint").alias("pickups"),
        F.sum("down").cast("bigint").alias("returns"),
    )
    w = Window.partitionBy(*keys).orderBy("day")
    return (per_day
            .withColumn("level", F.sum(F.col("pickups") - F.col("returns"))
                        .over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("next_day", F.lead("day").over(w)))


def occupancy_segments(stage: DataFrame, keys: list[str] = GROUP_KEYS, dense: bool = False) -> DataFrame:
    """Constant-level runs ``[day, next_day)``; only positive levels unless ``dense``."""
    points = change_points(stage, keys).where(F.col("next_day").isNotNull())
    if not dense:
        points = points.where(F.col("level") > 0)
    return points


def _expand_segments(segments: DataFrame, keys: list[str]) -> DataFrame:
    return segments.select(
        *keys,
        F.explode(F.sequence(F.col("day"), F.date_sub(F.col("next_day"), 1))).alias("dt_referencia"),
        F.col("level").alias("qtd"),
    )


def daily_occupancy(stage: DataFrame, method: str = "sweep", keys: list[str] = GROUP_KEYS) -> DataFrame:
    """Active reservations per agency, group and day (days with none are absent)."""
    if method == "expand":
        return (reservation_days(stage).groupBy(*keys, "dt_referencia")
                .agg(F.count(F.lit(1)).alias("qtd")))
    if method != "sweep":
        raise ValueError(f"unknown occupancy method {method!r}")
    return _expand_segments(occupancy_segments(stage, keys), keys)


def weighted_occupancy(rows: DataFrame, weight: str, keys: list[str] = GROUP_KEYS) -> DataFrame:
    """Sum of ``weight`` over the rows that rent each day, where it is not zero."""
    points = change_points(rows, keys, weight).where(F.col("next_day").isNotNull() & (F.col("level") != 0))
    return _expand_segments(points, keys)


def occupancy_delta(added: DataFrame, removed: DataFrame, keys: list[str] = GROUP_KEYS) -> DataFrame:
    """Change in daily occupancy when ``removed`` rows leave and ``added`` rows arrive.

    Rows: (keys, dt_referencia, qtd) with a non-zero signed ``qtd``.  Work is
    proportional to the changed rows, not to the table.
    """
    cols = [*keys, "dt_retirada", "dt_devolucao"]
    rows = (added.select(*cols, F.lit(1).alias("_w"))
            .unionByName(removed.select(*cols, F.lit(-1).alias("_w"))))
    return weighted_occupancy(rows, "_w", keys)


def apply_occupancy_delta(occupancy: DataFrame, delta: DataFrame, keys: list[str] = GROUP_KEYS) -> DataFrame:
    """Add a delta to an occupancy table; days that drop to zero disappear."""
    both = occupancy.select(*keys, "dt_referencia", "qtd").unionByName(delta.select(*keys, "dt_referencia", "qtd"))
    summed = both.groupBy(*keys, "dt_referencia").agg(F.sum("qtd").cast("bigint").alias("qtd"))
    return summed.where(F.col("qtd") != 0)


def dense_occupancy(stage: DataFrame, keys: list[str] = GROUP_KEYS) -> DataFrame:
    """Daily series per key from its first to its last rented day, zeros included."""
    return _expand_segments(occupancy_segments(stage, keys, dense=True), keys)


def occupancy_sorted(occupancy: DataFrame) -> DataFrame:
    """Agency, group and day ascending, nulls first; text by code point."""
    return occupancy.orderBy(*occupancy_order())


def occupancy_top_k(occupancy: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` rows of that order (a top-k, not a full sort)."""
    return occupancy.orderBy(*occupancy_order()).limit(k)
