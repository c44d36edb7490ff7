"""Predictive jobs: rental length and occupancy forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetday.functions.intervals import utc_day
from fleetday.operators import occupancy as occ
from fleetday.operators.latest import latest_per_key
from fleetday.operators.messages import valid_messages
from fleetday.plans._job import job
from fleetday.session import checkpoint_root, stored
from fleetday.plans.merge import merged_stage
from fleetday.sources.tables import read_messages

TRAIN_BEFORE = "2025-10-01 00:00:00"
# Fewest training rows a segment needs before its own median is trusted.
MIN_SUPPORT = 30


def rental_features(rows: DataFrame) -> DataFrame:
    """Rental length and its features: agency, group, lead time and pickup weekday."""
    return (rows.select(
        "cod_reserva", "agencia", "cod_grupo", "dt_geracao_f",
        F.datediff("dt_devolucao", "dt_retirada").alias("days"),
        F.datediff(F.col("dt_retirada"), utc_day(F.col("dt_geracao_f"))).alias("lead"),
        F.dayofweek("dt_retirada").alias("weekday"))
        .where(F.col("days") > 0))


def fit_median_model(train: DataFrame, min_support: int = MIN_SUPPORT) -> tuple[DataFrame, DataFrame, float | None]:
    """Medians of rental length per (agency, group), per group and overall.

    The median minimises absolute error, and backing off to a coarser
    segment when a segment is thin keeps a few long outliers from steering
    small segments.
    """
    med = F.percentile_approx("days", 0.5, 10_000).cast("double")
    by_pair = (train.groupBy("agencia", "cod_grupo").agg(med.alias("m_pair"), F.count(F.lit(1)).alias("n_pair"))
               .where(F.col("n_pair") >= min_support))
    by_group = (train.groupBy("cod_grupo").agg(med.alias("m_group"), F.count(F.lit(1)).alias("n_group"))
                .where(F.col("n_group") >= min_support))
    overall = train.agg(med.alias("m_all")).first()["m_all"]
    return by_pair, by_group, overall


def predict_median_model(model: tuple[DataFrame, DataFrame, float | None], rows: DataFrame) -> DataFrame:
    """Score rows with the segment medians, backing off to coarser segments."""
    by_pair, by_group, overall = model
    scored = (rows.join(by_pair, ["agencia", "cod_grupo"], "left")
              .join(by_group, "cod_grupo", "left"))
    return scored.withColumn("predicted_days",
                             F.coalesce("m_pair", "m_group", F.lit(overall).cast("double")))


@job
def rental_duration_model(spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE) -> DataFrame:
    """Predict each test reservation's rental length from a model fit on earlier bookings.

    Rows are the latest valid version per code with a positive length;
    bookings created before ``train_before`` train, later ones are scored.
    """
    checkpoint_root(spark)
    # One row per code, reused for the split and five aggregations: computed once.
    rows = rental_features(latest_per_key(valid_messages(read_messages(spark, data_dir), keep_copies=True))).checkpoint()
    cut = F.lit(train_before).cast("timestamp")
    train = rows.where(F.col("dt_geracao_f") < cut)
    test = rows.where(F.col("dt_geracao_f") >= cut)
    scored = predict_median_model(fit_median_model(train), test)
    return scored.select("cod_reserva", F.col("days").cast("int"), "predicted_days")


def forecast(daily: DataFrame, end: dt.date, horizon_days: int = 28, history_weeks: int = 8) -> DataFrame:
    """Forecast the ``horizon_days`` days after ``end`` from a daily occupancy table.

    Each day gets the mean occupancy of the same weekday over the last
    ``history_weeks`` weeks (days without rentals count as zero), and never less
    than what is already booked for that day.
    """
    end_day = F.lit(end).cast("date")
    last_day = F.date_add(end_day, horizon_days)
    day = F.col("dt_referencia")
    recent = daily.where((day > F.date_sub(end_day, history_weeks * 7)) & (day <= end_day))
    # Each past day counts towards the days of the horizon with its weekday.
    ahead = F.explode(F.filter(F.sequence(F.date_add(end_day, 1), last_day),
                               lambda d: F.dayofweek(d) == F.dayofweek(day)))
    by_weekday = (recent.groupBy("agencia", "cod_grupo", F.date_add(end_day, 1 + F.pmod(F.datediff(day, end_day) - 1, F.lit(7)))
                                 .alias("dt_referencia")).agg((F.sum("qtd") / F.lit(float(history_weeks))).alias("seasonal")))
    seasonal = by_weekday.select("agencia", "cod_grupo", ahead.alias("dt_referencia"), "seasonal", F.lit(0.0).alias("booked"))
    active = recent.select("agencia", "cod_grupo").distinct().select(
        "*", F.explode(F.sequence(F.date_add(end_day, 1), last_day)).alias("dt_referencia"),
        F.lit(0.0).alias("seasonal"), F.lit(0.0).alias("booked"))
    booked = daily.where((day > end_day) & (day <= last_day)).select(
        "agencia", "cod_grupo", "dt_referencia", F.lit(0.0).alias("seasonal"), F.col("qtd").cast("double").alias("booked"))
    both = (seasonal.unionByName(active).unionByName(booked).groupBy("agencia", "cod_grupo", "dt_referencia")
            .agg(F.sum("seasonal").alias("seasonal"), F.sum("booked").alias("booked_qtd")))
    return both.select("agencia", "cod_grupo", "dt_referencia", "booked_qtd",
                       F.greatest("seasonal", "booked_qtd").alias("qtd_forecast"))


@job
def occupancy_forecast(spark: SparkSession, data_dir: str, horizon_days: int = 28, history_weeks: int = 8) -> DataFrame:
    """Forecast daily occupancy per agency and group for the days after the last creation time in the merged table."""
    stage = merged_stage(spark, data_dir)
    end = stage.agg(F.max(utc_day(F.col("dt_geracao_f")))).first()[0]
    return forecast(stored(occ.daily_occupancy(stage), "occupancy"), end, horizon_days, history_weeks)


@job
def occupancy_forecast_backtest(spark: SparkSession, data_dir: str, cutoff: str = "2025-10-01",
                                horizon_days: int = 28, history_weeks: int = 8) -> DataFrame:
    """Error of the forecast made at the midnight that starts ``cutoff``, per agency and group.

    Beside it stands the error of a simple baseline: the mean daily occupancy
    of the 28 days before.  Both see only messages created before the cutoff.
    """
    first = F.lit(cutoff).cast("date")
    last = F.date_add(first, horizon_days - 1)
    day, keys = F.col("dt_referencia"), ["agencia", "cod_grupo"]
    known = stored(occ.daily_occupancy(merged_stage(spark, data_dir, before=f"{cutoff} 00:00:00")), "known-occupancy")
    actual = occ.daily_occupancy(merged_stage(spark, data_dir)).where(day.between(first, last))
    predicted = forecast(known, dt.date.fromisoformat(cutoff) - dt.timedelta(days=1), horizon_days, history_weeks)
    usual = (known.where((day >= F.date_sub(first, 28)) & (day < first)).groupBy(*keys)
             .agg((F.sum("qtd") / 28.0).alias("usual"))
             .withColumn("dt_referencia", F.explode(F.sequence(first, last))))
    none = F.lit(0.0)
    sides = [actual.select(*keys, day, F.col("qtd").cast("double").alias("actual"), none.alias("forecast"), none.alias("usual")),
             predicted.select(*keys, day, none.alias("actual"), F.col("qtd_forecast").alias("forecast"), none.alias("usual")),
             usual.select(*keys, day, none.alias("actual"), none.alias("forecast"), "usual")]
    daily = sides[0].unionByName(sides[1]).unionByName(sides[2]).groupBy(*keys, "dt_referencia").agg(
        *[F.sum(c).alias(c) for c in ("actual", "forecast", "usual")])
    squared = lambda c: F.sum((F.col(c) - F.col("actual")) ** 2) / float(horizon_days)
    return (daily.groupBy(*keys).agg(
        F.sum("actual").cast("bigint").alias("actual_days"), F.sum("forecast").alias("forecast_days"),
        squared("forecast").alias("mse"), squared("usual").alias("baseline_mse"),
        F.max(F.greatest("actual", "usual")).alias("most")).where("most > 0").drop("most"))
