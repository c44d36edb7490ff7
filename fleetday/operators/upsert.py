"""Keyed upserts of a change set into the stage table.

The change set holds at most one row per key (see ``latest_per_key``).  An
upsert keeps every target row whose key has no change (null keys never
match) and adds the changes; for unique change keys this equals
``MERGE INTO ... WHEN MATCHED UPDATE * WHEN NOT MATCHED INSERT *`` and runs
on any table format.

It is a left-anti join of the target against the change keys plus a union.
The join key carries a salt that is zero for real keys and a row hash for
null keys, so null keys (which never match) spread over tasks instead of
hashing to one; a hot real key on the target side is split by adaptive
execution's skew-join handling, which covers left-anti joins.  The change
set is used twice (keys and rows), so callers should pass a materialized one
when it is expensive to compute (see ``plans.merge.backlog_changes``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetday.schemas import STAGE_COLUMNS


def _salted(df: DataFrame, key: str) -> DataFrame:
    salt = F.when(F.col(key).isNull(), F.xxhash64(*STAGE_COLUMNS)).otherwise(F.lit(0).cast("bigint"))
    return df.withColumn("_salt", salt)


def upsert(target: DataFrame, changes: DataFrame, key: str = "cod_reserva") -> DataFrame:
    """Later batch wins: each change replaces all target rows with its key."""
    changes = changes.select(*STAGE_COLUMNS)
    keys = changes.select(
        key, F.when(F.col(key).isNull(), F.xxhash64(key)).otherwise(F.lit(0).cast("bigint")).alias("_salt"))
    kept = _salted(target.select(*STAGE_COLUMNS), key).join(keys, [key, "_salt"], "left_anti")
    return kept.select(*STAGE_COLUMNS).unionByName(changes)


def event_time_winners(target: DataFrame, changes: DataFrame, key: str = "cod_reserva") -> DataFrame:
    """Changes that are at least as new as every target row of their key.

    A null target creation time loses; an exact tie goes to the change.  Only
    target rows with a changed key are grouped, so a small change set does
    not shuffle the target.
    """
    newest = (target.join(changes.select(key), key, "left_semi")
              .groupBy(key).agg(F.max("dt_geracao_f").alias("_target_newest")))
    joined = changes.select(*STAGE_COLUMNS).join(newest, key, "left")
    keep = F.col("_target_newest").isNull() | (F.col("dt_geracao_f") >= F.col("_target_newest"))
    return joined.where(keep).select(*STAGE_COLUMNS)


def upsert_event_time(target: DataFrame, changes: DataFrame, key: str = "cod_reserva") -> DataFrame:
    """The version with the later creation time wins, stored or incoming."""
    return upsert(target, event_time_winners(target, changes, key), key)


def merge_statement(table: str, source_view: str, key: str = "cod_reserva", policy: str = "later_batch") -> str:
    """``MERGE INTO`` text upserting ``source_view`` into ``table`` by ``key``.

    For table formats with row-level merge (for example Delta Lake).  With
    ``event_time`` a stored row is only replaced by a change at least as new
    (a stored null creation time always loses).  Unlike the rewrite form,
    several stored rows with one key are each updated rather than collapsed.
    """
    when_matched = "WHEN MATCHED"
    if policy == "event_time":
        when_matched += " AND (t.dt_geracao_f IS NULL OR s.dt_geracao_f >= t.dt_geracao_f)"
    elif policy != "later_batch":
        raise ValueError(f"unknown policy {policy!r}")
    return (f"MERGE INTO {table} AS t USING {source_view} AS s ON t.{key} = s.{key} "
            f"{when_matched} THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *")


def merge_into(changes: DataFrame, table: str, key: str = "cod_reserva", policy: str = "later_batch") -> None:
    """Upsert ``changes`` into a catalog table whose format supports ``MERGE INTO``."""
    view = f"fleetday_changes_{uuid.uuid4().hex[:12]}"
    changes.select(*STAGE_COLUMNS).createOrReplaceTempView(view)
    try:
        changes.sparkSession.sql(merge_statement(table, view, key, policy))
    finally:
        changes.sparkSession.catalog.dropTempView(view)
