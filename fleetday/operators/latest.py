"""Keep the latest version per key.

Implemented as an aggregation of ``max(struct(order..., row...))`` rather
than a window: the aggregation combines map-side, so a hot key costs one row
per map task in the shuffle instead of landing whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetday.schemas import POSITION_COLUMNS, STAGE_COLUMNS


def latest_by(df: DataFrame, key: str | list[str], order: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    ``order`` columns compare in sequence; a null sorts below any value.
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = columns or [c for c in df.columns]
    rest = [c for c in columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in rest])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_m"))
    picks = {c: F.col("_m").getField(f"_o{i}") for i, c in enumerate(order)}
    picks.update({c: F.col("_m").getField(c) for c in rest})
    picks.update({k: F.col(k) for k in keys})
    return agg.select(*[picks[c].alias(c) for c in columns])


def latest_per_key(valid: DataFrame, key: str = "cod_reserva") -> DataFrame:
    """Latest valid message per code: greatest creation time, then partition, then offset."""
    columns = POSITION_COLUMNS + STAGE_COLUMNS
    return latest_by(valid, key, ["dt_geracao_f", "partition", "offset"], columns)
