"""Jobs over the stage table alone: rental lengths, day lists, audits and repairs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetday.functions.intervals import rental_days as rental_days_expr
from fleetday.functions.intervals import rented_day_texts, utc_day
from fleetday.functions.messages import creation_time_from_text
from fleetday.operators.latest import latest_by
from fleetday.plans._job import job
from fleetday.schemas import STAGE_COLUMNS
from fleetday.sources.tables import read_stage

# Longest rental the booking service creates, in days.
LONGEST_RENTAL_DAYS = 14


def with_rental_days(stage: DataFrame) -> DataFrame:
    return stage.withColumn("qtd_diarias", rental_days_expr(F.col("dt_retirada"), F.col("dt_devolucao")))


def with_day_list(stage: DataFrame) -> DataFrame:
    return with_rental_days(stage).withColumn(
        "lista_datas", rented_day_texts(F.col("dt_retirada"), F.col("dt_devolucao")))


@job
def rental_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stage row with the signed number of rental days, return minus pickup."""
    return with_rental_days(read_stage(spark, data_dir))


@job
def day_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stage row with its rented days as 'yyyy-MM-dd 00:00:00' text."""
    return with_day_list(read_stage(spark, data_dir))


@job
def reservation_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stage rows with a code (not distinct)."""
    return read_stage(spark, data_dir).agg(F.count("cod_reserva").alias("qtd_reservas"))


@job
def rental_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage rows per rental length, including empty, reversed and unknown lengths."""
    return (with_rental_days(read_stage(spark, data_dir))
            .groupBy("qtd_diarias").agg(F.count(F.lit(1)).alias("rows")))


@job
def rental_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average, shortest and longest positive rental per agency and group."""
    rows = with_rental_days(read_stage(spark, data_dir)).where(F.col("qtd_diarias") > 0)
    return rows.groupBy("agencia", "cod_grupo").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.avg("qtd_diarias").alias("avg_days"),
        F.min("qtd_diarias").alias("min_days"),
        F.max("qtd_diarias").alias("max_days"),
    )


@job
def booking_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from creation to pickup per agency (may be negative)."""
    stage = read_stage(spark, data_dir).where(
        F.col("dt_geracao_f").isNotNull() & F.col("dt_retirada").isNotNull())
    lead = F.datediff(F.col("dt_retirada"), utc_day(F.col("dt_geracao_f")))
    return stage.select("agencia", lead.alias("lead")).groupBy("agencia").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.avg("lead").alias("avg_lead"),
        F.min("lead").alias("min_lead"),
        F.max("lead").alias("max_lead"),
    )


def interval_issue() -> Column:
    """Why a stage row's interval cannot be counted normally, or null."""
    n = F.datediff("dt_devolucao", "dt_retirada")
    return (F.when(n.isNull(), F.lit("null_date"))
            .when(n == 0, F.lit("same_day"))
            .when(n < 0, F.lit("reversed"))
            .when(n > LONGEST_RENTAL_DAYS, F.lit("over_14_days")))


@job
def invalid_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage rows whose interval cannot be counted normally, with the issue."""
    rows = with_rental_days(read_stage(spark, data_dir))
    return rows.withColumn("issue", interval_issue()).where(F.col("issue").isNotNull())


@job
def stage_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes breaking one-row-per-code: null codes and codes stored more than once."""
    stage = read_stage(spark, data_dir)
    per_row = stage.groupBy(*STAGE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_code = per_row.groupBy("cod_reserva").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_code.where(F.col("cod_reserva").isNull() | (F.col("rows") >= 2))


def backfill_creation_time(stage: DataFrame) -> DataFrame:
    """Fill a null parsed creation time from its text when the text is well formed."""
    filled = F.coalesce(F.col("dt_geracao_f"), creation_time_from_text(F.col("dt_geracao")))
    return stage.withColumn("dt_geracao_f", filled).select(*STAGE_COLUMNS)


@job
def stage_timestamp_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage table with creation times the old job left null filled in."""
    return backfill_creation_time(read_stage(spark, data_dir))


def repair_stage(stage: DataFrame) -> DataFrame:
    """One row per non-null code, choosing among repeats deterministically.

    Preference: latest creation time, then latest return, then latest
    pickup (nulls last each), then greatest agency, group and creation text.
    """
    order = ["dt_geracao_f", "dt_devolucao", "dt_retirada", "agencia", "cod_grupo", "dt_geracao"]
    return latest_by(stage.where(F.col("cod_reserva").isNotNull()), "cod_reserva", order, STAGE_COLUMNS)


@job
def stage_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stage table with one row per code."""
    return repair_stage(backfill_creation_time(read_stage(spark, data_dir)))


@job
def active_reservations_on(spark: SparkSession, data_dir: str, agency: str | None = None,
                           day: dt.date | str = "2024-12-20") -> DataFrame:
    """Stage rows on rent at one agency on one day.

    Without an agency, the agency with the most stage rows is used (ties to
    the smaller code); that choice is a one-row aggregate, not a collect of data.
    """
    stage = read_stage(spark, data_dir)
    day_col = F.lit(day).cast("date")
    if agency is None:
        top = (stage.where(F.col("agencia").isNotNull()).groupBy("agencia").count()
               .orderBy(F.col("count").desc(), F.col("agencia").asc()).limit(1)
               .select(F.col("agencia").alias("_agency")))
        rows = stage.join(F.broadcast(top), F.col("agencia") == F.col("_agency"), "inner").drop("_agency")
    else:
        rows = stage.where(F.col("agencia") == F.lit(agency))
    return rows.where((F.col("dt_retirada") <= day_col) & (day_col < F.col("dt_devolucao"))).select(*STAGE_COLUMNS)


# DuckDB SQL restating the stage jobs over a view named stage_reservations;
# the tests run it against the same tables and compare results.
RENTAL_DAYS_SQL = """
SELECT *, CAST(date_diff('day', dt_retirada, dt_devolucao) AS INTEGER) AS qtd_diarias
FROM stage_reservations
"""

RESERVATION_COUNT_SQL = "SELECT count(cod_reserva) AS qtd_reservas FROM stage_reservations"

RENTAL_LENGTH_HISTOGRAM_SQL = """
SELECT CAST(date_diff('day', dt_retirada, dt_devolucao) AS INTEGER) AS qtd_diarias, count(*) AS rows
FROM stage_reservations GROUP BY 1
"""

RENTAL_LENGTH_STATS_SQL = """
SELECT agencia, cod_grupo, count(*) AS rentals, avg(d) AS avg_days, CAST(min(d) AS INTEGER) AS min_days,
       CAST(max(d) AS INTEGER) AS max_days
FROM (SELECT agencia, cod_grupo, date_diff('day', dt_retirada, dt_devolucao) AS d FROM stage_reservations)
WHERE d > 0 GROUP BY agencia, cod_grupo
"""

BOOKING_LEAD_TIME_SQL = """
SELECT agencia, count(*) AS bookings, avg(lead) AS avg_lead, CAST(min(lead) AS INTEGER) AS min_lead,
       CAST(max(lead) AS INTEGER) AS max_lead
FROM (SELECT agencia, date_diff('day', CAST(timezone('UTC', dt_geracao_f) AS DATE), dt_retirada) AS lead
      FROM stage_reservations WHERE dt_geracao_f IS NOT NULL AND dt_retirada IS NOT NULL)
GROUP BY agencia
"""

INVALID_INTERVALS_SQL = """
SELECT * FROM (
  SELECT *, CAST(date_diff('day', dt_retirada, dt_devolucao) AS INTEGER) AS qtd_diarias,
         CASE WHEN dt_retirada IS NULL OR dt_devolucao IS NULL THEN 'null_date'
              WHEN dt_devolucao = dt_retirada THEN 'same_day'
              WHEN dt_devolucao < dt_retirada THEN 'reversed'
              WHEN date_diff('day', dt_retirada, dt_devolucao) > 14 THEN 'over_14_days' END AS issue
  FROM stage_reservations)
WHERE issue IS NOT NULL
"""

STAGE_KEY_AUDIT_SQL = """
SELECT cod_reserva, count(*) AS rows,
       count(DISTINCT (agencia, dt_retirada, cod_grupo, dt_geracao_f, dt_devolucao, dt_geracao)) AS distinct_rows
FROM stage_reservations GROUP BY cod_reserva
HAVING cod_reserva IS NULL OR count(*) >= 2
"""

ACTIVE_RESERVATIONS_ON_SQL = """
WITH top AS (SELECT agencia FROM stage_reservations WHERE agencia IS NOT NULL
             GROUP BY agencia ORDER BY count(*) DESC, agencia LIMIT 1)
SELECT s.* FROM stage_reservations s JOIN top USING (agencia)
WHERE s.dt_retirada <= DATE '2024-12-20' AND DATE '2024-12-20' < s.dt_devolucao
"""

DAY_LIST_SQL = """
SELECT *, CAST(date_diff('day', dt_retirada, dt_devolucao) AS INTEGER) AS qtd_diarias,
       CASE WHEN dt_devolucao > dt_retirada
            THEN list_transform(range(date_diff('day', dt_retirada, dt_devolucao)),
                                lambda i: strftime(dt_retirada + CAST(i AS INTEGER), '%Y-%m-%d 00:00:00'))
            ELSE [] END AS lista_datas
FROM stage_reservations
"""

STAGE_TIMESTAMP_BACKFILL_SQL = r"""
SELECT cod_reserva, agencia, dt_retirada, cod_grupo,
       coalesce(dt_geracao_f,
                CASE WHEN regexp_full_match(dt_geracao,
                                            '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{6})?')
                     THEN timezone('UTC', try_strptime(dt_geracao, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']))
                END) AS dt_geracao_f,
       dt_devolucao, dt_geracao
FROM stage_reservations
"""

STAGE_REPAIR_SQL = f"""
SELECT cod_reserva, agencia, dt_retirada, cod_grupo, dt_geracao_f, dt_devolucao, dt_geracao FROM (
  SELECT *, row_number() OVER (PARTITION BY cod_reserva
      ORDER BY dt_geracao_f DESC NULLS LAST, dt_devolucao DESC NULLS LAST, dt_retirada DESC NULLS LAST,
               agencia DESC NULLS LAST, cod_grupo DESC NULLS LAST, dt_geracao DESC NULLS LAST) AS rn
  FROM ({STAGE_TIMESTAMP_BACKFILL_SQL}) WHERE cod_reserva IS NOT NULL)
WHERE rn = 1
"""
