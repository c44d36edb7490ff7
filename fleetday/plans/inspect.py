"""Direct views of the stage table: scans by path, SQL over files, previews,
sorted occupancy through the SQL API, and the wire encoding of stage rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetday.functions.intervals import day_from_text, rented_day_texts
from fleetday.functions.messages import encode_reservation
from fleetday.operators import occupancy as occ
from fleetday.plans._job import job
from fleetday.schemas import STAGE_COLUMNS
from fleetday.sources.tables import read_stage, sql_on_path as run_sql_on_path, stage_scan as scan, table_path

# Daily occupancy in Spark SQL over a view of reservation-day rows.
OCCUPANCY_VIEW_SQL = """
SELECT agencia, cod_grupo, dt_referencia, count(1) AS qtd
FROM {view}
GROUP BY agencia, cod_grupo, dt_referencia
"""


@job
def stage_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current stage table, scanned by path in stage column order."""
    return scan(spark, table_path(data_dir, "stage_reservations"))


@job
def sql_on_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of non-null codes, in SQL directly over the stage table's path."""
    return run_sql_on_path(spark, "SELECT count(cod_reserva) AS qtd_reservas FROM {table}",
                           table_path(data_dir, "stage_reservations"))


@job
def stage_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` stage rows by code (nulls first) with their rental days."""
    stage = read_stage(spark, data_dir).withColumn(
        "qtd_diarias", F.datediff(F.col("dt_devolucao"), F.col("dt_retirada")))
    order = [F.col(c).asc_nulls_first() for c in STAGE_COLUMNS]
    return stage.orderBy(*order).limit(n)


@job
def occupancy_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily occupancy through the SQL API: reservation days as a view, then a grouped count."""
    view = f"reservation_days_{uuid.uuid4().hex[:12]}"
    occ.reservation_days(read_stage(spark, data_dir)).createOrReplaceTempView(view)
    return spark.sql(OCCUPANCY_VIEW_SQL.format(view=view))


@job
def occupancy_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily occupancy sorted by agency, group and day, nulls first."""
    return occ.occupancy_sorted(occ.daily_occupancy(read_stage(spark, data_dir)))


@job
def parse_day_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservation days expanded through their midnight text and parsed back to dates.

    The same rows as ``reservation_days``; it exercises the text form of a day.
    """
    rows = occ.renting_rows(read_stage(spark, data_dir))
    texts = rows.select("cod_reserva", "agencia", "cod_grupo",
                        F.explode(rented_day_texts(F.col("dt_retirada"), F.col("dt_devolucao"))).alias("_day"))
    return texts.select("cod_reserva", "agencia", "cod_grupo", day_from_text(F.col("_day")).alias("dt_referencia"))


@job
def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stage row as a wire message: the code as key and a six-field JSON value."""
    stage = read_stage(spark, data_dir)
    value = encode_reservation(F.col("cod_reserva"), F.col("agencia"), F.col("dt_retirada"), F.col("cod_grupo"),
                               F.col("dt_geracao_f"), F.col("dt_devolucao"), creation_text=F.col("dt_geracao"))
    return stage.select(F.encode(F.col("cod_reserva"), "UTF-8").alias("key"), value.alias("value"))


# DuckDB SQL restating these views; the tests run it and compare.
STAGE_SCAN_SQL = "SELECT * FROM stage_reservations"

SQL_ON_PATH_SQL = "SELECT count(cod_reserva) AS qtd_reservas FROM stage_reservations"

STAGE_PREVIEW_SQL = """
SELECT *, CAST(date_diff('day', dt_retirada, dt_devolucao) AS INTEGER) AS qtd_diarias FROM stage_reservations
ORDER BY cod_reserva NULLS FIRST, agencia NULLS FIRST, dt_retirada NULLS FIRST, cod_grupo NULLS FIRST,
         dt_geracao_f NULLS FIRST, dt_devolucao NULLS FIRST, dt_geracao NULLS FIRST
LIMIT 5
"""

OCCUPANCY_SORTED_SQL = """
SELECT agencia, cod_grupo, dt_referencia, count(*) AS qtd
FROM (SELECT agencia, cod_grupo, CAST(dt_retirada + CAST(i AS INTEGER) AS DATE) AS dt_referencia
      FROM (SELECT *, unnest(range(date_diff('day', dt_retirada, dt_devolucao))) AS i
            FROM stage_reservations WHERE dt_devolucao > dt_retirada))
GROUP BY ALL ORDER BY agencia NULLS FIRST, cod_grupo NULLS FIRST, dt_referencia NULLS FIRST
"""
