"""Jobs on what corrections, late messages and fleet moves change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetday.functions.intervals import utc_day
from fleetday.operators import occupancy as occ
from fleetday.operators.latest import latest_by, latest_per_key
from fleetday.operators.messages import rejected_messages, valid_messages
from fleetday.operators.upsert import event_time_winners, upsert
from fleetday.plans._job import job
from fleetday.plans.merge import UPSERT_BATCH_REPLAY_SQL, UPSERT_SQL, daily_batch_changes, merged_stage
from fleetday.plans.messages import DECODED_MESSAGES_SQL
from fleetday.plans.occupancy import DAILY_OCCUPANCY_SQL
from fleetday.schemas import POSITION_COLUMNS, STAGE_COLUMNS
from fleetday.session import scratch_path, stored
from fleetday.sources.tables import read_messages, read_stage, read_table


@job
def fleet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars on rent as a share of the cars available, per agency, group and day.

    A car's stays in one agency and group are cut where they overlap, so it
    counts once a day; counting them is then the same as counting rentals.
    """
    keys = ["agencia", "cod_grupo", "dt_referencia"]
    rented = stored(occ.daily_occupancy(read_stage(spark, data_dir)), "occupancy")
    first, last = rented.agg(F.min("dt_referencia"), F.date_add(F.max("dt_referencia"), 1)).first()
    stays = read_table(spark, data_dir, "fleet_stays").where(F.lit(first is not None)).select(
        F.col("agency_code").alias("agencia"), F.col("car_group").alias("cod_grupo"), "car_id",
        F.greatest("available_from", F.lit(first).cast("date")).alias("from"),
        F.least("available_until", F.lit(last).cast("date")).alias("dt_devolucao")).where("from < dt_devolucao")
    earlier = (Window.partitionBy("agencia", "cod_grupo", "car_id").orderBy("from")
               .rowsBetween(Window.unboundedPreceding, -1))
    apart = stays.withColumn("dt_retirada", F.greatest("from", F.max("dt_devolucao").over(earlier)))
    available = occ.daily_occupancy(apart)
    both = (rented.select(*keys, "qtd", F.lit(0).cast("bigint").alias("cars"))
            .unionByName(available.select(*keys, F.lit(0).cast("bigint").alias("qtd"), F.col("qtd").alias("cars"))))
    return (both.groupBy(*keys).agg(F.sum("qtd").alias("qtd"), F.sum("cars").alias("cars"))
            .withColumn("utilization", F.when(F.col("cars") > 0, F.col("qtd") / F.col("cars"))))


@job
def late_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How occupancy changed through messages that arrived after the day had passed.

    What was known of a rental by the end of each day is an interval: its dates,
    cut to the days on which that version was the newest to have arrived.  Only
    reservations with messages can differ, and of those only intervals are
    compared, not days.
    """
    stage = read_stage(spark, data_dir)
    arrived = stored(daily_batch_changes(valid_messages(read_messages(spark, data_dir), ["timestamp"], keep_copies=True)),
                     "daily-changes")
    in_order = Window.partitionBy("cod_reserva").orderBy("batch_day")
    version = F.struct("dt_geracao_f", "partition", "offset", *[c for c in STAGE_COLUMNS if c not in ("cod_reserva", "dt_geracao_f")])
    newest = stored(arrived.select("cod_reserva", "batch_day", F.lead("batch_day").over(in_order).alias("until"),
                                   F.max(version).over(in_order).alias("v"), F.row_number().over(in_order).alias("nth")),
                    "newest-versions")
    final = newest.where("until is null").select("cod_reserva", "v.*").select(*STAGE_COLUMNS)
    first = newest.where("nth = 1").select("cod_reserva", F.col("batch_day").alias("first_day"))

    keys = ["cod_reserva", *occ.GROUP_KEYS]
    known = newest.select("cod_reserva", "v.agencia", "v.cod_grupo", F.greatest("v.dt_retirada", "batch_day").alias("dt_retirada"),
                          F.least("v.dt_devolucao", "until").alias("dt_devolucao"), F.lit(-1).alias("change"))
    before = occ.renting_rows(stage).join(first, "cod_reserva").select(
        *keys, "dt_retirada", F.least("dt_devolucao", "first_day").alias("dt_devolucao"), F.lit(-1).alias("change"))
    after = final.select(*keys, "dt_retirada", "dt_devolucao", F.lit(1).alias("change"))
    differing = (occ.change_points(known.unionByName(before).unionByName(after), keys, "change")
                 .where("next_day is not null and level != 0")
                 .select(*occ.GROUP_KEYS, F.col("day").alias("dt_retirada"), F.col("next_day").alias("dt_devolucao"), "level"))

    days = [*occ.GROUP_KEYS, "dt_referencia"]
    parts = {"qtd_final": occ.daily_occupancy(upsert(stage, final)),
             "added": occ.weighted_occupancy(differing.where("level > 0"), "level"),
             "removed": occ.weighted_occupancy(differing.where("level < 0").withColumn("level", -F.col("level")), "level")}
    rows = [part.select(*days, *[(F.col("qtd") if n == name else F.lit(0)).cast("bigint").alias(n) for n in parts])
            for name, part in parts.items()]
    summed = rows[0].unionByName(rows[1]).unionByName(rows[2]).groupBy(*days).agg(*[F.sum(n).alias(n) for n in parts])
    return summed.select(*days, (F.col("qtd_final") - F.col("added") + F.col("removed")).alias("qtd_known"), *parts)


@job
def quarantine_replay(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The merged stage table after quarantined messages are ingested again with corrected payloads.

    A correction only wins over rows that are not newer.  Messages without a
    usable correction stay in the quarantine, written to ``<target>/quarantine``.
    """
    target = target or scratch_path(spark, "quarantine-replay")
    quarantine = stored(rejected_messages(read_messages(spark, data_dir)), "quarantine")
    corrections = latest_by(read_table(spark, data_dir, "message_corrections"), POSITION_COLUMNS, ["corrected_at"],
                            [*POSITION_COLUMNS, "corrected_at", "value"])
    usable = stored(valid_messages(corrections.join(quarantine, POSITION_COLUMNS, "left_semi"), keep_copies=True), "corrected")
    quarantine.join(usable, POSITION_COLUMNS, "left_anti").write.parquet(f"{target}/quarantine")
    table = stored(merged_stage(spark, data_dir), "merged-stage")
    return upsert(table, stored(event_time_winners(table, latest_per_key(usable)), "winners"))


def held_and_newest(valid_rows: DataFrame) -> DataFrame:
    """Per code, the version that daily batches leave in the stage table (``held``) and the ``newest`` one.

    Both are maxima of one grouping, so a code with many versions is combined before the shuffle.
    """
    version = ["dt_geracao_f", "partition", "offset", *[c for c in STAGE_COLUMNS if c not in ("cod_reserva", "dt_geracao_f")]]
    return valid_rows.groupBy("cod_reserva").agg(
        F.max(F.struct(utc_day(F.col("timestamp")).alias("batch_day"), *version)).alias("held"), F.max(F.struct(*version)).alias("newest"))


@job
def stage_reconciliation(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Reservations that the daily ingest left on an outdated version, with the rented days that were wrong.

    The repaired stage table is written to ``target``, by default a fresh folder.
    """
    versions = stored(held_and_newest(valid_messages(read_messages(spark, data_dir), ["timestamp"], keep_copies=True)), "versions")
    upsert(read_stage(spark, data_dir), versions.select("cod_reserva", "newest.*")).write.parquet(target or scratch_path(spark, "repaired-stage"))

    values = lambda v: F.struct(*[F.col(f"{v}.{c}") for c in STAGE_COLUMNS[1:]])
    days = lambda first, last: F.greatest(F.datediff(last, first), F.lit(0)).cast("bigint")
    rented = lambda v: days(F.col(f"{v}.dt_retirada"), F.col(f"{v}.dt_devolucao"))
    same_place = (F.col("held.agencia") == F.col("newest.agencia")) & (F.col("held.cod_grupo") == F.col("newest.cod_grupo"))
    shared = F.when(same_place & (rented("held") > 0) & (rented("newest") > 0), days(
        F.greatest("held.dt_retirada", "newest.dt_retirada"), F.least("held.dt_devolucao", "newest.dt_devolucao"))).otherwise(0)
    return versions.where(~values("held").eqNullSafe(values("newest"))).select(
        "cod_reserva", F.col("held.dt_geracao_f").alias("held_created"), F.col("newest.dt_geracao_f").alias("newest_created"),
        (rented("newest") - shared).alias("missing_days"), (rented("held") - shared).alias("extra_days"))


# DuckDB SQL restating the jobs day by day; the tests run it on the same tables.
FLEET_UTILIZATION_SQL = f"""
WITH r AS ({DAILY_OCCUPANCY_SQL}), span AS (SELECT min(dt_referencia) AS lo, max(dt_referencia) AS hi FROM r),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
c AS (SELECT agency_code, car_group, d, count(DISTINCT car_id) AS cars FROM fleet_stays
      JOIN days ON d >= available_from AND (available_until IS NULL OR d < available_until) GROUP BY ALL)
SELECT coalesce(agencia, agency_code) AS agencia, coalesce(cod_grupo, car_group) AS cod_grupo,
       coalesce(dt_referencia, d) AS dt_referencia, coalesce(qtd, 0) AS qtd, coalesce(cars, 0) AS cars, qtd0 / cars AS utilization
FROM (SELECT *, coalesce(qtd, 0) AS qtd0 FROM r FULL JOIN c ON agencia = agency_code AND cod_grupo = car_group AND dt_referencia = d)
"""

LATE_CHANGE_IMPACT_SQL = f"""
WITH v AS (SELECT DISTINCT *, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NULL),
md AS (SELECT *, CAST(dt_retirada + CAST(unnest(range(date_diff('day', dt_retirada, dt_devolucao))) AS INTEGER) AS DATE) AS d
       FROM v WHERE dt_devolucao > dt_retirada),
sd AS (SELECT *, CAST(dt_retirada + CAST(unnest(range(date_diff('day', dt_retirada, dt_devolucao))) AS INTEGER) AS DATE) AS d
       FROM stage_reservations WHERE dt_devolucao > dt_retirada),
fd AS (SELECT *, CAST(dt_retirada + CAST(unnest(range(date_diff('day', dt_retirada, dt_devolucao))) AS INTEGER) AS DATE) AS d
       FROM ({UPSERT_SQL}) WHERE dt_devolucao > dt_retirada),
known AS (
  SELECT cod_reserva, agencia, cod_grupo, d FROM md WHERE day <= d AND NOT EXISTS (
    SELECT 1 FROM v WHERE v.cod_reserva = md.cod_reserva AND v.day <= md.d AND (v.dt_geracao_f > md.dt_geracao_f
      OR v.dt_geracao_f = md.dt_geracao_f AND (v."partition" > md."partition"
         OR v."partition" = md."partition" AND v."offset" > md."offset")))
  UNION ALL
  SELECT cod_reserva, agencia, cod_grupo, d FROM sd WHERE NOT EXISTS (
    SELECT 1 FROM v WHERE v.cod_reserva = sd.cod_reserva AND v.day <= sd.d)),
n AS (SELECT agencia, cod_grupo, d, cod_reserva, sum(k) AS k, sum(f) AS f FROM (
        SELECT agencia, cod_grupo, d, cod_reserva, 1 AS k, 0 AS f FROM known
        UNION ALL SELECT agencia, cod_grupo, d, cod_reserva, 0, 1 FROM fd) GROUP BY ALL)
SELECT agencia, cod_grupo, d AS dt_referencia, CAST(sum(k) AS BIGINT) AS qtd_known, CAST(sum(f) AS BIGINT) AS qtd_final,
       CAST(sum(greatest(f - k, 0)) AS BIGINT) AS added, CAST(sum(greatest(k - f, 0)) AS BIGINT) AS removed
FROM n GROUP BY ALL
"""

_CORRECTED_SQL = DECODED_MESSAGES_SQL.replace("FROM reservation_messages", """FROM (
  SELECT topic, "partition", "offset", corrected_at AS "timestamp", value FROM message_corrections c
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY corrected_at DESC) = 1)""")

QUARANTINE_REPLAY_SQL = f"""
WITH t AS ({UPSERT_SQL}),
q AS (SELECT DISTINCT topic, "partition", "offset" FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NOT NULL),
c AS (SELECT * FROM ({_CORRECTED_SQL}) SEMI JOIN q USING (topic, "partition", "offset") WHERE reason IS NULL
      QUALIFY row_number() OVER (PARTITION BY cod_reserva ORDER BY dt_geracao_f DESC, "partition" DESC, "offset" DESC) = 1),
w AS (SELECT * FROM c WHERE NOT EXISTS (
        SELECT 1 FROM t WHERE t.cod_reserva = c.cod_reserva AND t.dt_geracao_f > c.dt_geracao_f))
SELECT * FROM t WHERE cod_reserva IS NULL OR cod_reserva NOT IN (SELECT cod_reserva FROM w)
UNION ALL
SELECT {', '.join(STAGE_COLUMNS)} FROM w
"""

STAGE_RECONCILIATION_SQL = f"""
WITH v AS (SELECT DISTINCT cod_reserva FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NULL),
h AS (SELECT * FROM ({UPSERT_BATCH_REPLAY_SQL}) SEMI JOIN v USING (cod_reserva)),
n AS (SELECT * FROM ({UPSERT_SQL}) SEMI JOIN v USING (cod_reserva)),
x AS (SELECT cod_reserva FROM (FROM h EXCEPT FROM n)),
d AS (SELECT cod_reserva, agencia, cod_grupo, dt_retirada + CAST(unnest(range(dt_devolucao - dt_retirada)) AS INTEGER) AS d, 1 AS held, 0 AS newest FROM h
      UNION ALL
      SELECT cod_reserva, agencia, cod_grupo, dt_retirada + CAST(unnest(range(dt_devolucao - dt_retirada)) AS INTEGER), 0, 1 FROM n),
w AS (SELECT cod_reserva, agencia, cod_grupo, d, sum(newest) - sum(held) AS diff FROM d SEMI JOIN x USING (cod_reserva) GROUP BY ALL)
SELECT cod_reserva, any_value(h.dt_geracao_f) AS held_created, any_value(n.dt_geracao_f) AS newest_created,
       count(*) FILTER (WHERE diff > 0) AS missing_days, count(*) FILTER (WHERE diff < 0) AS extra_days
FROM x JOIN h USING (cod_reserva) JOIN n USING (cod_reserva) LEFT JOIN w USING (cod_reserva) GROUP BY cod_reserva
"""
