"""Jobs that merge the message backlog into the stage table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetday.functions.intervals import utc_day
from fleetday.operators import messages as msg
from fleetday.operators import occupancy as occ
from fleetday.operators.latest import latest_by, latest_per_key
from fleetday.operators.upsert import upsert as upsert_op
from fleetday.operators.upsert import event_time_winners
from fleetday.plans._job import job
from fleetday.plans.messages import DECODED_MESSAGES_SQL as _DECODED
from fleetday.schemas import POSITION_COLUMNS, STAGE_COLUMNS, STAGE_SCHEMA
from fleetday.session import checkpoint_root, scratch_path
from fleetday.sources.files import child_names
from fleetday.sources.tables import read_messages, read_stage, stage_scan

DEFAULT_CUTOFF = "2025-07-01 00:00:00"


def backlog_changes(spark: SparkSession, data_dir: str, before: str | None = None,
                    materialize: bool = True) -> DataFrame:
    """Latest valid message per code, optionally only those created before a cutoff.

    The change set feeds both sides of an upsert, so by default it is
    computed once and checkpointed to the session's checkpoint folder
    (one row per changed code, far smaller than the message log it comes
    from), which also cuts the lineage back to the decode.
    """
    rows = msg.valid_messages(read_messages(spark, data_dir), keep_copies=True)
    if before is not None:
        rows = rows.where(F.col("dt_geracao_f") < F.lit(before).cast("timestamp"))
    changes = latest_per_key(rows)
    if materialize:
        checkpoint_root(spark)
        changes = changes.checkpoint(eager=True)
    return changes


def merged_stage(spark: SparkSession, data_dir: str, before: str | None = None) -> DataFrame:
    return upsert_op(read_stage(spark, data_dir), backlog_changes(spark, data_dir, before))


@job
def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage table with each code's latest valid message replacing its rows."""
    return merged_stage(spark, data_dir)


@job
def upsert_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage table upserted so that the later creation time wins, stored or incoming.

    The winning changes (at most one row per changed code) are materialized
    once, since both the anti-join keys and the inserted rows come from them.
    """
    stage = read_stage(spark, data_dir)
    winners = event_time_winners(stage, backlog_changes(spark, data_dir)).checkpoint()
    return upsert_op(stage, winners)


@job
def upsert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the batch upsert does to each changed code: inserted, replaced or unchanged."""
    changes = backlog_changes(spark, data_dir).select(*STAGE_COLUMNS)
    stage = read_stage(spark, data_dir).where(F.col("cod_reserva").isNotNull())
    ch = changes.select(*[F.col(c).alias(f"c_{c}") for c in STAGE_COLUMNS])
    same = None
    for c in STAGE_COLUMNS[1:]:
        eq = F.col(c).eqNullSafe(F.col(f"c_{c}"))
        same = eq if same is None else same & eq
    matched = (stage.join(ch, stage["cod_reserva"] == ch["c_cod_reserva"])
               .groupBy("cod_reserva")
               .agg(F.count(F.lit(1)).alias("stage_rows"),
                    F.count(F.when(same, 1)).alias("_same")))
    out = changes.select("cod_reserva").join(matched, "cod_reserva", "left")
    rows = F.coalesce(F.col("stage_rows"), F.lit(0))
    action = (F.when(rows == 0, F.lit("inserted"))
              .when(F.col("_same") == F.col("stage_rows"), F.lit("unchanged"))
              .otherwise(F.lit("replaced")))
    return out.select("cod_reserva", rows.cast("bigint").alias("stage_rows"), action.alias("action"))


@job
def occupancy_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily occupancy of the stage table after the backlog is merged into it."""
    return occ.daily_occupancy(merged_stage(spark, data_dir))


@job
def occupancy_as_of(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Daily occupancy with only changes created before ``cutoff`` (UTC) merged."""
    return occ.daily_occupancy(merged_stage(spark, data_dir, before=cutoff))


@job
def occupancy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """How merging the backlog changes daily occupancy, per agency, group and day.

    The change is the occupancy of the applied changes minus that of the
    stage rows they replace, so only those rows are expanded a second time;
    the full stage table is counted once, for the "before" side.  Both sides
    are tagged and summed in one aggregation (null keys group as values)
    rather than joined on nullable keys.
    """
    keys = ["agencia", "cod_grupo", "dt_referencia"]
    stage = read_stage(spark, data_dir)
    changes = backlog_changes(spark, data_dir)
    replaced = stage.join(changes.select("cod_reserva"), "cod_reserva", "left_semi")
    delta = occ.occupancy_delta(changes, replaced)
    before = occ.daily_occupancy(stage).select(
        *keys, F.col("qtd").alias("qtd_before"), F.lit(0).cast("bigint").alias("delta"))
    both = before.unionByName(delta.select(*keys, F.lit(0).cast("bigint").alias("qtd_before"),
                                           F.col("qtd").cast("bigint").alias("delta")))
    summed = both.groupBy(*keys).agg(F.sum("qtd_before").cast("bigint").alias("qtd_before"),
                                     F.sum("delta").cast("bigint").alias("delta"))
    return (summed.where(F.col("delta") != 0)
            .select(*keys, "qtd_before", (F.col("qtd_before") + F.col("delta")).alias("qtd_after"), "delta"))


def daily_batch_changes(valid_rows: DataFrame) -> DataFrame:
    """Per arrival day and code, the message that day's batch applies."""
    rows = valid_rows.withColumn("batch_day", utc_day(F.col("timestamp")))
    return latest_by(rows, ["batch_day", "cod_reserva"], ["dt_geracao_f", "partition", "offset"],
                     ["batch_day", *POSITION_COLUMNS, *STAGE_COLUMNS])


def write_daily_batches(changes: DataFrame, log_path: str) -> None:
    """Write each day's change set as its own partition of a change log.

    Dynamic partition overwrite makes a rerun of a finished day rewrite the
    same rows, so it changes nothing.  The rebalance hint groups rows by day
    for few files per day, while adaptive execution splits a day that is too
    large for one task.
    """
    (changes.hint("rebalance", "batch_day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_day").parquet(log_path))


def stage_after_days(stage: DataFrame, log: DataFrame, through: dt.date | str | None = None) -> DataFrame:
    """The stage table after applying the logged daily batches in day order.

    Later batch wins: each code takes its row from the last day holding one.
    """
    if through is not None:
        log = log.where(F.col("batch_day") <= F.lit(through).cast("date"))
    last = latest_by(log, "cod_reserva", ["batch_day"], ["cod_reserva", "batch_day", *STAGE_COLUMNS[1:]])
    return upsert_op(stage, last)


def read_daily_log(spark: SparkSession, path: str) -> DataFrame:
    """The change log of the committed days; empty before the first one."""
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in STAGE_SCHEMA.fields)}, batch_day date"
    return spark.read.schema(schema).parquet(path) if child_names(spark, path) else spark.createDataFrame([], schema)


@job
def upsert_batch_replay(spark: SparkSession, data_dir: str, target: str | None = None,
                        through: str | None = None) -> DataFrame:
    """Replay the backlog into the stage table in daily batches, later batch wins.

    Each day's changes are a partition of a change log, written in place, and the
    table after a day is the stage table with the log up to then.  A rerun with
    the same ``target`` leaves the days in the log as they are.  ``through`` stops
    after that day.  The table after the last day is written whole and returned.
    """
    target = target or scratch_path(spark, "batch-replay")
    log = f"{target}/changes"
    changes = daily_batch_changes(msg.valid_messages(read_messages(spark, data_dir), extra=["timestamp"], keep_copies=True))
    done = child_names(spark, log, "batch_day=")
    if done:
        changes = changes.where(~F.concat(F.lit("batch_day="), F.col("batch_day")).isin(done))
    if through is not None:
        changes = changes.where(F.col("batch_day") <= F.lit(through).cast("date"))
    write_daily_batches(changes, log)
    stage_after_days(read_stage(spark, data_dir), read_daily_log(spark, log)).write.mode("overwrite").parquet(f"{target}/stage")
    return stage_scan(spark, f"{target}/stage")


# DuckDB SQL restating the merge jobs over views named stage_reservations and
# reservation_messages; the tests run it against the same tables and compare.

_STAGE_COLS = "cod_reserva, agencia, dt_retirada, cod_grupo, dt_geracao_f, dt_devolucao, dt_geracao"


def _latest_sql(where: str = "TRUE") -> str:
    return f"""
SELECT {_STAGE_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY cod_reserva
                               ORDER BY dt_geracao_f DESC, "partition" DESC, "offset" DESC) AS rn
  FROM ({_DECODED}) WHERE reason IS NULL AND {where})
WHERE rn = 1
"""


def _upsert_sql(changes: str) -> str:
    return f"""
WITH ch AS ({changes})
SELECT {_STAGE_COLS} FROM stage_reservations
WHERE cod_reserva IS NULL OR cod_reserva NOT IN (SELECT cod_reserva FROM ch)
UNION ALL
SELECT {_STAGE_COLS} FROM ch
"""


def _occupancy_sql(table: str) -> str:
    return f"""
SELECT agencia, cod_grupo, dt_referencia, count(*) AS qtd FROM (
  SELECT agencia, cod_grupo, CAST(dt_retirada + CAST(i AS INTEGER) AS DATE) AS dt_referencia
  FROM (SELECT *, unnest(range(date_diff('day', dt_retirada, dt_devolucao))) AS i
        FROM ({table}) WHERE dt_devolucao > dt_retirada))
GROUP BY ALL
"""


UPSERT_SQL = _upsert_sql(_latest_sql())

UPSERT_EVENT_TIME_SQL = _upsert_sql(f"""
SELECT c.* FROM ({_latest_sql()}) c
LEFT JOIN (SELECT cod_reserva, max(dt_geracao_f) AS newest FROM stage_reservations GROUP BY cod_reserva) s
  USING (cod_reserva)
WHERE s.newest IS NULL OR c.dt_geracao_f >= s.newest
""")

UPSERT_AUDIT_SQL = f"""
WITH ch AS ({_latest_sql()})
SELECT ch.cod_reserva, count(s.cod_reserva) AS stage_rows,
       CASE WHEN count(s.cod_reserva) = 0 THEN 'inserted'
            WHEN bool_and(s.agencia IS NOT DISTINCT FROM ch.agencia AND s.dt_retirada IS NOT DISTINCT FROM ch.dt_retirada
                 AND s.cod_grupo IS NOT DISTINCT FROM ch.cod_grupo AND s.dt_geracao_f IS NOT DISTINCT FROM ch.dt_geracao_f
                 AND s.dt_devolucao IS NOT DISTINCT FROM ch.dt_devolucao AND s.dt_geracao IS NOT DISTINCT FROM ch.dt_geracao)
            THEN 'unchanged' ELSE 'replaced' END AS action
FROM ch LEFT JOIN stage_reservations s ON s.cod_reserva = ch.cod_reserva
GROUP BY ch.cod_reserva
"""

OCCUPANCY_AFTER_MERGE_SQL = _occupancy_sql(UPSERT_SQL)

OCCUPANCY_AS_OF_SQL = _occupancy_sql(_upsert_sql(_latest_sql("dt_geracao_f < TIMESTAMPTZ '2025-07-01 00:00:00+00'")))

OCCUPANCY_CHANGE_SQL = f"""
WITH b AS ({_occupancy_sql('SELECT * FROM stage_reservations')}), a AS ({OCCUPANCY_AFTER_MERGE_SQL}),
u AS (SELECT agencia, cod_grupo, dt_referencia, qtd AS qb, 0 AS qa FROM b
      UNION ALL SELECT agencia, cod_grupo, dt_referencia, 0, qtd FROM a)
SELECT agencia, cod_grupo, dt_referencia, sum(qb) AS qtd_before, sum(qa) AS qtd_after, sum(qa) - sum(qb) AS delta
FROM u GROUP BY ALL HAVING sum(qb) <> sum(qa)
"""

UPSERT_BATCH_REPLAY_SQL = f"""
WITH v AS (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS batch_day FROM ({_DECODED}) WHERE reason IS NULL),
ch AS (SELECT {_STAGE_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY cod_reserva
                               ORDER BY batch_day DESC, dt_geracao_f DESC, "partition" DESC, "offset" DESC) AS rn
  FROM v) WHERE rn = 1)
SELECT {_STAGE_COLS} FROM stage_reservations
WHERE cod_reserva IS NULL OR cod_reserva NOT IN (SELECT cod_reserva FROM ch)
UNION ALL
SELECT {_STAGE_COLS} FROM ch
"""
