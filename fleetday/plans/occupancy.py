"""Occupancy reports over the stage table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetday.functions.intervals import iso_week_start, month_start
from fleetday.operators import occupancy as occ
from fleetday.plans._job import job
from fleetday.plans.stage import with_day_list
from fleetday.session import scratch_path
from fleetday.sources.tables import read_agencies, read_stage, sql_on_path, table_path


@job
def reservation_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stage row and rented day."""
    return occ.reservation_days(read_stage(spark, data_dir))


@job
def daily_occupancy(spark: SparkSession, data_dir: str, method: str = "sweep") -> DataFrame:
    """Active reservations per agency, car group and calendar day."""
    return occ.daily_occupancy(read_stage(spark, data_dir), method=method)


@job
def occupancy_top_k(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The first ``k`` occupancy rows by agency, group and day."""
    return occ.occupancy_top_k(occ.daily_occupancy(read_stage(spark, data_dir)), k)


@job
def daily_occupancy_report(spark: SparkSession, data_dir: str, show_steps: bool = True) -> DataFrame:
    """Sorted daily occupancy of the stage table, with the console steps of the report.

    With ``show_steps``, prints the stage schema, five stage rows with their
    rental days and the first twenty result rows (a top-k, not a full sort);
    the returned DataFrame is the full sorted result.
    """
    stage = read_stage(spark, data_dir)
    result = occ.occupancy_sorted(occ.daily_occupancy(stage))
    if show_steps:
        stage.printSchema()
        with_day_list(stage).drop("lista_datas").show(5)
        occ.occupancy_top_k(occ.daily_occupancy(stage), 20).show(20)
    return result


@job
def stage_inspection(spark: SparkSession, data_dir: str, show_steps: bool = True) -> DataFrame:
    """Inspect the stage table by path: schema, code count in SQL, previews, occupancy.

    Returns the unsorted occupancy counts.
    """
    path = table_path(data_dir, "stage_reservations")
    stage = read_stage(spark, data_dir)
    if show_steps:
        stage.printSchema()
        sql_on_path(spark, "SELECT count(cod_reserva) AS qtd_reservas FROM {table}", path).show()
        with_day_list(stage).show(5, truncate=False, vertical=True)
    return occ.daily_occupancy(stage)


@job
def occupancy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy per (agency, group, day) with agency-day subtotals and day totals."""
    daily = occ.daily_occupancy(read_stage(spark, data_dir))
    rolled = (daily.rollup("dt_referencia", "agencia", "cod_grupo")
              .agg(F.sum("qtd").cast("bigint").alias("qtd"), F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, F.lit("agency_group"))
             .when(F.col("_g") == 1, F.lit("agency"))
             .when(F.col("_g") == 3, F.lit("all")))
    return (rolled.where(F.col("_g").isin(0, 1, 3) & (F.col("qtd") > 0))
            .select(level.alias("level"), "agencia", "cod_grupo", "dt_referencia", "qtd"))


@job
def peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest day per agency and group, with active and rented day totals."""
    daily = occ.daily_occupancy(read_stage(spark, data_dir))
    agg = daily.groupBy("agencia", "cod_grupo").agg(
        F.min(F.struct((-F.col("qtd")).alias("neg"), F.col("dt_referencia").alias("day"))).alias("_peak"),
        F.count(F.when(F.col("qtd") > 0, 1)).alias("active_days"),
        F.sum("qtd").cast("bigint").alias("rented_days"),
    )
    return agg.select("agencia", "cod_grupo",
                      (-F.col("_peak.neg")).alias("peak_qtd"),
                      F.col("_peak.day").alias("peak_day"),
                      "active_days", "rented_days")


@job
def occupancy_rolling_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense daily series per agency and group with a trailing seven-day mean."""
    dense = occ.dense_occupancy(read_stage(spark, data_dir))
    w = (Window.partitionBy("agencia", "cod_grupo").orderBy("dt_referencia")
         .rowsBetween(-6, Window.currentRow))
    return dense.withColumn("avg_7d", F.sum("qtd").over(w) / F.lit(7.0))


@job
def weekly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rented days and busiest day per agency, group and ISO week."""
    daily = occ.daily_occupancy(read_stage(spark, data_dir))
    return (daily.withColumn("week", iso_week_start(F.col("dt_referencia")))
            .groupBy("agencia", "cod_grupo", "week")
            .agg(F.sum("qtd").cast("bigint").alias("rented_days"),
                 F.max("qtd").alias("peak_qtd")))


@job
def monthly_agency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rented days and distinct reservations per agency and month.

    Each rental is split into its calendar months (at most one row per month
    it touches, not one per day) before aggregating.
    """
    rows = occ.renting_rows(read_stage(spark, data_dir))
    last_day = F.date_sub(F.col("dt_devolucao"), 1)
    months = rows.select(
        "cod_reserva", "agencia", "dt_retirada", "dt_devolucao",
        F.explode(F.sequence(month_start(F.col("dt_retirada")), month_start(last_day),
                             F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    start = F.greatest(F.col("dt_retirada"), F.col("month"))
    end = F.least(F.col("dt_devolucao"), F.add_months(F.col("month"), 1))
    per_row = months.select("agencia", "month", "cod_reserva", F.datediff(end, start).alias("days"))
    return per_row.groupBy("agencia", "month").agg(
        F.sum("days").cast("bigint").alias("rented_days"),
        F.countDistinct("cod_reserva").alias("reservations"),
    )


@job
def agency_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups, returns and cars on rent per agency and day.

    From the per-agency change points in one pass: each change point emits
    its own day with its pickups and returns, followed, while cars are on
    rent, by the quiet days up to the next change point.
    """
    points = occ.change_points(read_stage(spark, data_dir), ["agencia"])
    last_day = F.when(F.col("next_day").isNotNull() & (F.col("level") > 0),
                      F.date_sub(F.col("next_day"), 1)).otherwise(F.col("day"))
    days = points.select("agencia", "day", "pickups", "returns", "level",
                         F.explode(F.sequence(F.col("day"), last_day)).alias("_d"))
    first = F.col("_d") == F.col("day")
    out = days.select("agencia", F.col("_d").alias("day"),
                      F.when(first, F.col("pickups")).otherwise(F.lit(0)).cast("bigint").alias("pickups"),
                      F.when(first, F.col("returns")).otherwise(F.lit(0)).cast("bigint").alias("returns"),
                      F.col("level").cast("bigint").alias("on_rent"))
    return out.where((F.col("pickups") > 0) | (F.col("returns") > 0) | (F.col("on_rent") > 0))


@job
def occupancy_with_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily occupancy labelled with the agency's name, city and kind."""
    daily = occ.daily_occupancy(read_stage(spark, data_dir))
    agencies = read_agencies(spark, data_dir).select(
        F.col("agency_code").alias("agencia"), "agency_name", "city", "kind")
    return daily.join(agencies, "agencia", "left")


@job
def approx_occupancy_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of daily cars on rent per agency."""
    per_day = occ.daily_occupancy(read_stage(spark, data_dir), keys=["agencia"])
    return per_day.groupBy("agencia").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx("qtd", 0.5, accuracy).alias("p50"),
        F.percentile_approx("qtd", 0.95, accuracy).alias("p95"),
    )


@job
def occupancy_table_write(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write daily occupancy partitioned by month, replacing only recomputed months.

    Uses dynamic partition overwrite, so months absent from the new result
    keep their earlier files; the rebalance hint keeps few files per month
    without forcing a month into one task.  ``target`` should hold only this
    table; without one a fresh folder of this run is used.  Returns the table
    read back.
    """
    target = target or scratch_path(spark, "occupancy")
    daily = occ.daily_occupancy(read_stage(spark, data_dir))
    out = daily.withColumn("month", F.trunc("dt_referencia", "month"))
    (out.hint("rebalance", "month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(target))
    back = spark.read.parquet(target)
    return back.select("agencia", "cod_grupo", "dt_referencia", "qtd", F.col("month").cast("date"))


# DuckDB SQL restating the occupancy jobs over a view named stage_reservations;
# the tests run it against the same tables and compare results.
RESERVATION_DAYS_SQL = """
SELECT cod_reserva, agencia, cod_grupo, CAST(dt_retirada + CAST(i AS INTEGER) AS DATE) AS dt_referencia
FROM (SELECT *, unnest(range(date_diff('day', dt_retirada, dt_devolucao))) AS i
      FROM stage_reservations WHERE dt_devolucao > dt_retirada)
"""

DAILY_OCCUPANCY_SQL = f"""
SELECT agencia, cod_grupo, dt_referencia, count(*) AS qtd
FROM ({RESERVATION_DAYS_SQL}) GROUP BY agencia, cod_grupo, dt_referencia
"""

OCCUPANCY_TOP_K_SQL = f"""
SELECT * FROM ({DAILY_OCCUPANCY_SQL})
ORDER BY agencia NULLS FIRST, cod_grupo NULLS FIRST, dt_referencia NULLS FIRST LIMIT 20
"""

OCCUPANCY_ROLLUP_SQL = f"""
WITH d AS ({DAILY_OCCUPANCY_SQL})
SELECT 'agency_group' AS level, agencia, cod_grupo, dt_referencia, qtd FROM d
UNION ALL
SELECT 'agency', agencia, NULL, dt_referencia, sum(qtd) FROM d GROUP BY agencia, dt_referencia
UNION ALL
SELECT 'all', NULL, NULL, dt_referencia, sum(qtd) FROM d GROUP BY dt_referencia
"""

PEAK_OCCUPANCY_SQL = f"""
WITH d AS ({DAILY_OCCUPANCY_SQL})
SELECT agencia, cod_grupo, max(qtd) AS peak_qtd, arg_min(dt_referencia, (-qtd, dt_referencia)) AS peak_day,
       count(*) FILTER (WHERE qtd > 0) AS active_days, sum(qtd) AS rented_days
FROM d GROUP BY agencia, cod_grupo
"""

OCCUPANCY_ROLLING_7D_SQL = f"""
WITH d AS ({DAILY_OCCUPANCY_SQL}),
span AS (SELECT agencia, cod_grupo, min(dt_referencia) AS lo, max(dt_referencia) AS hi FROM d GROUP BY ALL),
days AS (SELECT agencia, cod_grupo, CAST(lo + CAST(i AS INTEGER) AS DATE) AS dt_referencia
         FROM (SELECT *, unnest(range(date_diff('day', lo, hi) + 1)) AS i FROM span)),
dense AS (SELECT x.agencia, x.cod_grupo, x.dt_referencia, coalesce(d.qtd, 0) AS qtd
          FROM days x LEFT JOIN d ON x.agencia IS NOT DISTINCT FROM d.agencia
           AND x.cod_grupo IS NOT DISTINCT FROM d.cod_grupo AND x.dt_referencia = d.dt_referencia)
SELECT a.agencia, a.cod_grupo, a.dt_referencia, a.qtd,
       (SELECT sum(b.qtd) FROM dense b WHERE b.agencia IS NOT DISTINCT FROM a.agencia
          AND b.cod_grupo IS NOT DISTINCT FROM a.cod_grupo
          AND b.dt_referencia BETWEEN a.dt_referencia - 6 AND a.dt_referencia) / 7.0 AS avg_7d
FROM dense a
"""

WEEKLY_OCCUPANCY_SQL = f"""
SELECT agencia, cod_grupo, CAST(date_trunc('week', dt_referencia) AS DATE) AS week,
       sum(qtd) AS rented_days, max(qtd) AS peak_qtd
FROM ({DAILY_OCCUPANCY_SQL}) GROUP BY ALL
"""

MONTHLY_AGENCY_SUMMARY_SQL = f"""
SELECT agencia, CAST(date_trunc('month', dt_referencia) AS DATE) AS month, count(*) AS rented_days,
       count(DISTINCT cod_reserva) AS reservations
FROM ({RESERVATION_DAYS_SQL}) GROUP BY ALL
"""

AGENCY_DAILY_FLOW_SQL = f"""
WITH ok AS (SELECT * FROM stage_reservations WHERE dt_devolucao > dt_retirada),
p AS (SELECT agencia, dt_retirada AS day, count(*) AS n FROM ok GROUP BY ALL),
r AS (SELECT agencia, dt_devolucao AS day, count(*) AS n FROM ok GROUP BY ALL),
o AS (SELECT agencia, dt_referencia AS day, count(*) AS n FROM ({RESERVATION_DAYS_SQL}) GROUP BY ALL),
k AS (SELECT agencia, day FROM p UNION SELECT agencia, day FROM r UNION SELECT agencia, day FROM o)
SELECT k.agencia, k.day, coalesce(p.n, 0) AS pickups, coalesce(r.n, 0) AS returns, coalesce(o.n, 0) AS on_rent
FROM k
LEFT JOIN p ON k.agencia IS NOT DISTINCT FROM p.agencia AND k.day = p.day
LEFT JOIN r ON k.agencia IS NOT DISTINCT FROM r.agencia AND k.day = r.day
LEFT JOIN o ON k.agencia IS NOT DISTINCT FROM o.agencia AND k.day = o.day
"""

OCCUPANCY_WITH_AGENCY_SQL = f"""
SELECT d.*, a.agency_name, a.city, a.kind
FROM ({DAILY_OCCUPANCY_SQL}) d LEFT JOIN agencies a ON d.agencia = a.agency_code
"""


@job
def occupancy_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars on rent per day for airport and downtown agencies, and for unlisted codes.

    Occupancy is computed per agency first (aggregated change points), so
    only one row per agency and day meets the agency list.
    """
    per_agency = occ.daily_occupancy(read_stage(spark, data_dir), keys=["agencia"])
    kinds = read_agencies(spark, data_dir).select(F.col("agency_code").alias("agencia"), "kind")
    labelled = per_agency.join(kinds, "agencia", "left")
    return (labelled.groupBy(F.coalesce(F.col("kind"), F.lit("unlisted")).alias("kind"), "dt_referencia")
            .agg(F.sum("qtd").cast("bigint").alias("qtd")))


@job
def group_mix_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rented days per agency and car group, and the group's share of the agency's rented days.

    Rented days are summed from interval lengths, without expanding days.
    """
    rows = occ.renting_rows(read_stage(spark, data_dir))
    per_group = (rows.groupBy("agencia", "cod_grupo")
                 .agg(F.sum(F.datediff("dt_devolucao", "dt_retirada")).cast("bigint").alias("rented_days")))
    agency_total = F.sum("rented_days").over(Window.partitionBy("agencia"))
    return per_group.withColumn("share", F.col("rented_days") / agency_total)


OCCUPANCY_BY_KIND_SQL = f"""
WITH d AS (SELECT agencia, dt_referencia, count(*) AS qtd FROM ({RESERVATION_DAYS_SQL}) GROUP BY ALL)
SELECT coalesce(a.kind, 'unlisted') AS kind, d.dt_referencia, sum(d.qtd) AS qtd
FROM d LEFT JOIN agencies a ON d.agencia = a.agency_code GROUP BY ALL
"""

GROUP_MIX_BY_AGENCY_SQL = """
WITH g AS (SELECT agencia, cod_grupo, sum(date_diff('day', dt_retirada, dt_devolucao)) AS rented_days
           FROM stage_reservations WHERE dt_devolucao > dt_retirada GROUP BY ALL)
SELECT agencia, cod_grupo, rented_days, rented_days / sum(rented_days) OVER (PARTITION BY agencia) AS share FROM g
"""
