"""Laws that hold on the full tables: sums, partitions of the input, idempotence, repeatability."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetday.operators import occupancy as occ
from fleetday.operators.generate import generate_reservations
from fleetday.operators.latest import latest_per_key
from fleetday.operators.messages import decode_envelope, rejected_messages, valid_messages
from fleetday.operators.upsert import upsert
from fleetday.plans import models, occupancy, stage
from fleetday.schemas import GROUP_WEIGHTS, KNOWN_GROUPS
from fleetday.sources.tables import read_agencies, read_messages, read_stage
from tests.conftest import data_dir


def test_occupancy_sum_is_sum_of_positive_durations(spark):
    where = data_dir("sf0.01")
    s = read_stage(spark, where)
    want = s.select(F.datediff("dt_devolucao", "dt_retirada").alias("d")).where("d > 0").agg(F.sum("d")).first()[0]
    assert occ.daily_occupancy(s).agg(F.sum("qtd")).first()[0] == want
    assert occ.daily_occupancy(s, "expand").agg(F.sum("qtd")).first()[0] == want


def test_valid_and_rejected_partition_the_envelope(spark):
    env = read_messages(spark, data_dir("odd"))
    distinct = env.select("topic", "partition", "offset").distinct().count()
    v = valid_messages(env)
    r = rejected_messages(env)
    assert v.count() + r.count() == distinct
    assert v.join(r, ["topic", "partition", "offset"]).count() == 0
    assert v.where(" OR ".join(f"{c} IS NULL" for c in
                               ["cod_reserva", "agencia", "dt_retirada", "cod_grupo", "dt_geracao_f",
                                "dt_devolucao", "dt_geracao"])).count() == 0


def test_upsert_is_idempotent_and_keys_unique(spark):
    where = data_dir("odd")
    changes = latest_per_key(valid_messages(read_messages(spark, where)))
    assert changes.count() == changes.select("cod_reserva").distinct().count()
    once = upsert(read_stage(spark, where), changes)
    twice = upsert(once, changes)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))


def test_generation_is_repeatable_and_follows_rules(spark):
    agencies = read_agencies(spark, data_dir("sf0.001"))
    a = generate_reservations(spark, agencies, 100_000, seed=7, as_of="2025-03-01", num_partitions=3)
    b = generate_reservations(spark, agencies, 100_000, seed=7, as_of="2025-03-01", num_partitions=11)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    stats = a.agg(F.count("*"), F.countDistinct("cod_reserva"), F.countDistinct("dt_geracao"),
                  F.min(F.datediff("dt_devolucao", "dt_retirada")), F.max(F.datediff("dt_devolucao", "dt_retirada")),
                  F.min("dt_retirada"), F.max("dt_retirada")).first()
    assert stats[0] == stats[1] == stats[2] == 100_000
    assert (stats[3], stats[4]) == (1, 14)
    assert str(stats[5]) == "2025-03-01" and str(stats[6]) == "2025-03-16"
    shares = {r.cod_grupo: r["count"] / 100_000 for r in a.groupBy("cod_grupo").count().collect()}
    for code, weight in zip(KNOWN_GROUPS, GROUP_WEIGHTS):
        assert abs(shares[code] - weight) < 0.01
    codes = [r.cod_reserva for r in a.limit(200).collect()]
    for code in codes:
        digits = [int(c) for c in code]
        assert len(digits) == 8
        assert (sum(d * w for d, w in zip(digits[:7], [3, 1, 3, 1, 3, 1, 3])) + digits[7]) % 10 == 0
    assert set(r.agencia for r in a.select("agencia").distinct().collect()) == \
        set(r.agency_code for r in agencies.collect())


def test_duration_model_beats_segment_means(spark):
    where = data_dir("odd")
    out = models.rental_duration_model(spark, where)
    rows = models.rental_features(latest_per_key(valid_messages(read_messages(spark, where))))
    cut = F.lit(models.TRAIN_BEFORE).cast("timestamp")
    train = rows.where(F.col("dt_geracao_f") < cut)
    overall = train.agg(F.avg("days")).first()[0]
    base = train.groupBy("agencia", "cod_grupo").agg(F.avg("days").alias("b"))
    test = (rows.where(F.col("dt_geracao_f") >= cut).join(base, ["agencia", "cod_grupo"], "left")
            .withColumn("b", F.coalesce("b", F.lit(overall))))
    baseline = test.agg(F.avg(F.abs(F.col("days") - F.col("b")))).first()[0]
    model = out.agg(F.avg(F.abs(F.col("days") - F.col("predicted_days")))).first()[0]
    assert out.count() == test.count()
    assert model <= baseline


def test_percentiles_within_rank_tolerance(spark):
    where = data_dir("sf0.01")
    got = {r.agencia: r for r in occupancy.approx_occupancy_percentiles(spark, where).collect()}
    per_day = occ.daily_occupancy(read_stage(spark, where), keys=["agencia"]).collect()
    values = {}
    for r in per_day:
        values.setdefault(r.agencia, []).append(r.qtd)
    for agency, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[agency].days == n
        tol = max(1, int(0.01 * n))
        for q, v in ((0.5, got[agency].p50), (0.95, got[agency].p95)):
            ranks = [i for i, x in enumerate(vals, 1) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= tol + 1


def test_approx_distinct_within_five_percent(spark):
    from fleetday.plans import messages
    where = data_dir("sf0.01")
    approx = messages.approx_distinct_codes(spark, where)
    rows = valid_messages(read_messages(spark, where))
    exact = (rows.select("agencia", F.trunc(F.to_date("dt_geracao_f"), "month").alias("month"), "cod_reserva")
             .groupBy("agencia", "month").agg(F.countDistinct("cod_reserva").alias("exact")))
    joined = exact.join(approx, ["agencia", "month"], "full")
    assert joined.where(F.col("codes").isNull() | F.col("exact").isNull()).count() == 0
    assert joined.where(F.abs(F.col("codes") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_report_plans_stay_in_the_jvm(spark):
    where = data_dir("sf0.001")
    for df in (occupancy.daily_occupancy(spark, where), stage.day_list(spark, where)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = occupancy.daily_occupancy(spark, where)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<agencia:string,dt_retirada:date,cod_grupo:string,dt_devolucao:date>" in plan


def test_encoding_stage_rows_decodes_back(spark):
    from fleetday.plans import inspect
    where = data_dir("odd")
    encoded = inspect.encode_json(spark, where)
    env = encoded.select("key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                         F.monotonically_increasing_id().alias("offset"))
    cols = ["cod_reserva", "agencia", "dt_retirada", "cod_grupo", "dt_geracao_f", "dt_devolucao"]
    back = decode_envelope(env).select(*cols)
    want = stage.backfill_creation_time(read_stage(spark, where)).select(*cols)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_table_write_replaces_only_recomputed_months(spark, scratch):
    import datetime as dt
    where = data_dir("sf0.001")
    target = f"{scratch}/occupancy"
    # A month the stage table never rents (made up for the test) must survive a rewrite.
    old = spark.createDataFrame(
        [("ZZZ", "A", dt.date(1999, 1, 5), 7, dt.date(1999, 1, 1))],
        "agencia string, cod_grupo string, dt_referencia date, qtd bigint, month date")
    old.write.partitionBy("month").parquet(target)
    first = occupancy.occupancy_table_write(spark, where, target=target).count()
    second = occupancy.occupancy_table_write(spark, where, target=target)
    daily = occ.daily_occupancy(read_stage(spark, where)).count()
    assert first == second.count() == daily + 1
    assert second.where("agencia = 'ZZZ'").count() == 1


def test_global_row_number_matches_sorting(spark):
    from fleetday.operators.ranking import global_row_number
    rows = [(i % 37, f"k{(i * 7919) % 1000:04d}") for i in range(1000)]
    df = spark.createDataFrame(rows, "n int, k string")
    got = global_row_number(df, [F.col("n").desc(), F.col("k").asc()], "r", ranges=7).collect()
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert sorted((r.r, r.n, r.k) for r in got) == [(i + 1, n, k) for i, (n, k) in enumerate(want)]


def test_generation_can_draw_one_length_per_batch(spark):
    agencies = read_agencies(spark, data_dir("sf0.001"))
    rows = generate_reservations(spark, agencies, 2_000, seed=3, duration_per_batch=True)
    lengths = rows.select(F.datediff("dt_devolucao", "dt_retirada").alias("d")).distinct().collect()
    assert len(lengths) == 1 and 1 <= lengths[0].d <= 14


def test_forecast_covers_horizon_and_respects_bookings(spark):
    import datetime as dt
    from fleetday.plans.merge import merged_stage

    where = data_dir("odd")
    fc = models.occupancy_forecast(spark, where, horizon_days=14)
    rows = fc.collect()
    days = sorted({r.dt_referencia for r in rows})
    assert len(days) == 14 and (days[-1] - days[0]).days == 13
    assert all(r.qtd_forecast >= r.booked_qtd >= 0 for r in rows)
    stage = merged_stage(spark, where)
    end = days[0] - dt.timedelta(days=1)
    assert stage.agg(F.max(F.to_date("dt_geracao_f"))).first()[0] == end
    history = occ.daily_occupancy(stage).where(
        (F.col("dt_referencia") > F.lit(end - dt.timedelta(days=56))) & (F.col("dt_referencia") <= F.lit(end)))
    active = {(r.agencia, r.cod_grupo) for r in history.select("agencia", "cod_grupo").distinct().collect()}
    covered = {}
    for r in rows:
        covered.setdefault((r.agencia, r.cod_grupo), set()).add(r.dt_referencia)
    assert active and all(len(covered.get(g, ())) == 14 for g in active)


def test_forecast_beats_the_recent_mean(spark):
    rows = models.occupancy_forecast_backtest(spark, data_dir("sf0.01")).agg(
        F.avg("mse").alias("mse"), F.avg("baseline_mse").alias("baseline")).first()
    assert rows.mse <= rows.baseline, rows
