"""Physical-plan checks: pruning and pushdown reach the scan, nothing leaves
the JVM, and joins and aggregations take the intended shape."""

from __future__ import annotations

import pytest

from fleetday.operators.upsert import event_time_winners
from fleetday.plans import inspect, merge, messages, occupancy, quality, stage
from fleetday.schemas import STAGE_SCHEMA
from tests.conftest import data_dir

BATCH_JOBS = [
    stage.rental_days, stage.day_list, stage.reservation_count, stage.rental_length_histogram,
    stage.rental_length_stats, stage.booking_lead_time, stage.invalid_intervals, stage.stage_key_audit,
    stage.stage_timestamp_backfill, stage.stage_repair,
    occupancy.reservation_days, occupancy.daily_occupancy, occupancy.occupancy_top_k, occupancy.occupancy_rollup,
    occupancy.peak_occupancy, occupancy.occupancy_rolling_7d, occupancy.weekly_occupancy,
    occupancy.monthly_agency_summary, occupancy.agency_daily_flow, occupancy.occupancy_with_agency,
    occupancy.approx_occupancy_percentiles,
    messages.decode_reservations, messages.rejected_messages, messages.valid_messages, messages.latest_per_key,
    messages.delivery_summary, messages.rejection_summary, messages.duplicate_payloads,
    messages.payload_size_stats, messages.producer_mix, messages.rejected_samples, messages.arrival_lag_summary,
    messages.offset_gaps, messages.message_share_by_agency, messages.approx_distinct_codes,
    messages.change_frequency, messages.top_changed_reservations, messages.out_of_order_messages,
    messages.reservation_history, messages.daily_bookings,
    merge.upsert, merge.upsert_event_time, merge.upsert_audit, merge.occupancy_after_merge,
    merge.occupancy_change, quality.agency_code_anomalies, quality.group_code_anomalies,
    quality.closed_agency_rentals, inspect.occupancy_sql, inspect.parse_day_text, inspect.encode_json,
    occupancy.occupancy_by_kind, occupancy.group_mix_by_agency,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("fn", BATCH_JOBS, ids=[f.__name__ for f in BATCH_JOBS])
def test_no_python_evaluation(spark, fn):
    plan = plan_of(fn(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_occupancy_scan_is_pruned_and_filtered(spark):
    df = occupancy.daily_occupancy(spark, data_dir("sf0.001"))
    plan = plan_of(df)
    assert "ReadSchema: struct<agencia:string,dt_retirada:date,cod_grupo:string,dt_devolucao:date>" in plan
    assert "PushedFilters: [IsNotNull(dt_retirada), IsNotNull(dt_devolucao)]" in plan
    optimized = optimized_of(df)
    # The interval filter sits below the generator, so empty intervals never expand.
    assert optimized.index("Generate") < optimized.index("Filter")


def test_message_jobs_read_only_needed_columns(spark):
    plan = plan_of(messages.latest_per_key(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan


def test_schema_report_parses_each_payload_once(spark, monkeypatch):
    monkeypatch.setattr(quality, "stored", lambda report, label: report)
    assert optimized_of(quality.payload_schema_report(spark, data_dir("sf0.001"))).count("from_json") == 1


def test_latest_version_is_combined_map_side(spark):
    plan = plan_of(messages.latest_per_key(spark, data_dir("sf0.001")))
    assert "partial_max" in plan


def test_upsert_is_salted_anti_join(spark):
    plan = plan_of(merge.upsert(spark, data_dir("sf0.001")))
    assert "LeftAnti" in plan
    assert "_salt" in plan


def test_latest_version_needs_one_shuffle(spark):
    for fn in (messages.latest_per_key, messages.approx_distinct_codes):
        assert plan_of(fn(spark, data_dir("sf0.001"))).count("Exchange hashpartitioning") == 1


def test_event_time_upsert_does_not_shuffle_the_table_for_few_changes(spark):
    stage = lambda n: spark.range(n).selectExpr("cast(id as string) cod_reserva", *[
        f"cast(null as {f.dataType.simpleString()}) {f.name}" for f in STAGE_SCHEMA.fields[1:]])
    winners = event_time_winners(stage(10_000_000), stage(3))
    plan = plan_of(winners)
    # Below the join that keeps only changed codes, nothing of the table is shuffled.
    assert "Exchange hashpartitioning" in plan
    assert "Exchange hashpartitioning" not in plan[plan.index("LeftSemi"):]


def test_sorted_reports_are_in_order(spark):
    key = lambda r: tuple((v is not None, v.encode() if isinstance(v, str) else v) for v in r[:3])
    for fn in (occupancy.daily_occupancy_report, inspect.occupancy_sorted):
        rows = [tuple(r) for r in fn(spark, data_dir("odd")).collect()]
        assert len(rows) > 100 and rows == sorted(rows, key=key)
