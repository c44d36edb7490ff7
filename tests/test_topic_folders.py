"""Topics stored as folders, empty topics, time limits, and payloads with text after the object."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from fleetday.functions.messages import parse_payload
from fleetday.plans import occupancy, quality
from fleetday.schemas import ENVELOPE_SCHEMA, STAGE_SCHEMA
from fleetday.sources.tables import read_messages, read_stage
from fleetday.streaming import jobs
from tests.conftest import data_dir


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture()
def folder(spark, scratch):
    """The small tables, with the topic as a folder of part files."""
    os.makedirs(f"{scratch}/tables")
    shutil.copy(f"{data_dir('odd')}/stage_reservations.parquet", f"{scratch}/tables/stage_reservations.parquet")
    read_messages(spark, data_dir("odd")).repartition(3).write.parquet(f"{scratch}/tables/reservation_messages.parquet")
    return f"{scratch}/tables"


def test_folder_and_file_give_the_same_rows(spark, folder):
    for job in (jobs.stream_ingest_upsert, jobs.envelope_dedup_stream, jobs.stream_windowed_message_counts):
        assert rows(job(spark, folder)) == rows(job(spark, data_dir("odd")))


def test_append_adds_only_new_files(spark, folder, scratch):
    first = jobs.stream_append_once(spark, folder, target=f"{scratch}/table").count()
    added = read_messages(spark, data_dir("odd")).limit(5).withColumn("topic", F.lit("other"))
    positions = added.select("partition", "offset").distinct().count()
    added.write.mode("append").parquet(f"{folder}/reservation_messages.parquet")
    assert jobs.stream_append_once(spark, folder, target=f"{scratch}/table").count() == first + positions


def test_without_messages_the_starting_table_is_the_result(spark, folder, scratch):
    os.makedirs(f"{scratch}/empty")
    shutil.copy(f"{folder}/stage_reservations.parquet", f"{scratch}/empty/stage_reservations.parquet")
    spark.createDataFrame([], ENVELOPE_SCHEMA).write.parquet(f"{scratch}/empty/reservation_messages.parquet")
    stage = read_stage(spark, folder)
    assert rows(jobs.stream_ingest_upsert(spark, f"{scratch}/empty")) == rows(stage)
    assert rows(jobs.stream_occupancy(spark, f"{scratch}/empty")) == rows(occupancy.daily_occupancy(spark, folder))
    assert jobs.stream_append_once(spark, f"{scratch}/empty").isEmpty()


def test_a_short_limit_finishes_the_batch_in_progress(spark, folder):
    whole = rows(jobs.stream_ingest_upsert(spark, folder))
    assert rows(jobs.stream_ingest_upsert(spark, folder, run_seconds=0.5)) in (whole, rows(read_stage(spark, folder)))
    assert rows(jobs.stream_bounded_run(spark, folder, run_seconds=15)) == whole


@pytest.mark.parametrize("text, valid", [
    ('{"cod_reserva":"1"}', True), (' {"cod_reserva":"1","x":[{}]}\n', True), ('{"cod_reserva":"1"} x', False),
    ('{"cod_reserva":"1"}{"cod_reserva":"2"}', False), ('{"cod_reserva":"1"}}', False), ('{"cod_reserva":"1"},{}', False),
    ('{"cod_reserva":"1"}],"x":[1', False), ('{"cod_reserva":"1"}],"end":[]} x', False), ('{"cod_reserva":"1"}],"x":[]} x', False), ('[{"cod_reserva":"1"}]', False), ("null", False), ("", False)])
def test_only_one_whole_object_is_valid(spark, text, valid):
    # Made-up payloads, some damaged on purpose.
    found = spark.createDataFrame([(text,)], "t string").select(parse_payload(F.col("t")).alias("p")).first()["p"]
    assert (found is not None and found["cod_reserva"] == "1") == valid


def test_numbers_keep_their_text(spark):
    # Made-up payloads with numbers where text is expected.
    cases = {"1.10": "1.10", "1e5": "1e5", "-0": "-0", "12345678901234567890.125": "12345678901234567890.125", "007": None, "1.": None,
             "12": "12", '"1.10"': "1.10", "true": "true", "null": None, r'"a\": 5, \"agencia\": 1.50"': 'a": 5, "agencia": 1.50'}
    rows = [(i, f'{{"x": "\\\\", "agencia" :\t{value} , "obs": {{"n": [1.50]}}, "cod_grupo":{value}}}') for i, value in enumerate(cases)]
    found = spark.createDataFrame(rows, "i int, t string").select("i", parse_payload(F.col("t")).alias("p")).orderBy("i").collect()
    assert [r["p"] and r["p"]["agencia"] for r in found] == list(cases.values())
    assert [r["p"] and r["p"]["cod_grupo"] for r in found] == list(cases.values())


def test_long_payloads_are_parsed(spark):
    text = '{"obs": "' + "\\n x" * 300_000 + '", "agencia": 1.0}'
    assert spark.createDataFrame([(text,)], "t string").select(parse_payload(F.col("t"))["agencia"]).first()[0] == "1.0"


def test_closed_agency_needs_a_pickup_date(spark, scratch):
    import datetime as dt
    day = dt.date(2025, 3, 1)
    stage = [("1", "AAA", None, "A", None, dt.date(2025, 3, 10), None), ("2", "AAA", dt.date(2025, 2, 27), "A", None, dt.date(2025, 3, 3), None)]
    spark.createDataFrame(stage, STAGE_SCHEMA).write.parquet(f"{scratch}/stage_reservations.parquet")
    spark.createDataFrame([("AAA", day)], "agency_code string, closed_on date").write.parquet(f"{scratch}/agencies.parquet")
    found = quality.closed_agency_rentals(spark, scratch).collect()
    assert [(r["cod_reserva"], r["days_after_close"]) for r in found] == [("2", 2)]
