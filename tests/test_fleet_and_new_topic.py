"""The fleet's timeline, cars for rentals, the topic keyed by code, and payload fields.

All stays, rentals and messages built below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hypothesis import  settings

from fleetday.plans import changes, curated, merge, messages, quality
from fleetday.plans.stage import STAGE_REPAIR_SQL
from fleetday.schemas import ENVELOPE_SCHEMA, PAYLOAD_FIELDS, STAGE_SCHEMA
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck, norm_rows

START = dt.date(2025, 1, 1)
STAYS = "car_id long, agency_code string, car_group string, available_from date, available_until date"
RENTALS = "cod_reserva string, agencia string, cod_grupo string, dt_retirada date, dt_devolucao date"


def day(n):
    return None if n is None else START + dt.timedelta(n)


def broken_rules(rows, runs):
    """Codes whose car breaks a rule, and codes left without a car although one was free, from all pairs."""
    wrong, given_to = set(), {}
    for r in rows:
        if r.car_id is not None:
            given_to.setdefault(r.car_id, []).append(r)
    apart = lambda a, b: a.dt_devolucao <= b.dt_retirada or b.dt_devolucao <= a.dt_retirada
    places = {}
    for run in runs:
        places.setdefault((run.agency_code, run.car_group), []).append(run)
    for r in rows:
        there = {run.car_id for run in places.get((r.agencia, r.cod_grupo), []) if run.available_from <= r.dt_retirada
                 and (run.available_until is None or r.dt_devolucao <= run.available_until)}
        free = {car for car in there if all(o is r or apart(o, r) for o in given_to.get(car, []))}
        if r.car_id not in free if r.car_id is not None else free:
            wrong.add(r.cod_reserva)
    return wrong


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_the_new_topic_holds_each_usable_message_in_order(spark, scratch, folder):
    where = data_dir(folder)
    moved = curated.topic_rekey(spark, where, target=scratch).toArrow()
    con = duck(where)
    con.register("moved", moved)
    con.execute(f"CREATE TABLE m AS SELECT moved.*, v.cod_reserva, v.dt_geracao_f, v.value AS sent FROM moved JOIN "
                f"({messages.DECODED_MESSAGES_SQL}) v ON source_topic = v.topic AND source_partition = v.\"partition\" "
                "AND source_offset = v.\"offset\" WHERE reason IS NULL")
    usable, = con.execute(f"SELECT count(*) FROM ({messages.VALID_MESSAGES_SQL})").fetchone()
    assert usable == len(moved) == con.execute("SELECT count(*) FROM m WHERE value = sent AND key = encode(cod_reserva)").fetchone()[0]
    assert con.execute("SELECT max(n) FROM (SELECT count(DISTINCT \"partition\") AS n FROM m GROUP BY cod_reserva)").fetchone() == (1,)
    assert con.execute("SELECT bool_and(lo = 0 AND hi = n - 1 AND d = n) FROM (SELECT min(\"offset\") AS lo, max(\"offset\") AS hi, "
                       "count(*) AS n, count(DISTINCT \"offset\") AS d FROM m GROUP BY \"partition\")").fetchone() == (True,)
    assert con.execute("SELECT count(*) FROM (SELECT \"offset\" AS o, row_number() OVER (PARTITION BY \"partition\" ORDER BY dt_geracao_f, "
                       "source_partition, source_offset) - 1 AS n FROM m) WHERE o <> n").fetchone() == (0,)
    quarantine = norm_rows(spark.read.parquet(f"{scratch}/quarantine").collect())
    assert_same_rows(quarantine, norm_rows(con.execute(messages.REJECTED_MESSAGES_SQL).fetchall()))


def message(offset, body):
    return (None, body if body is None else body.encode(), "t", 0, offset, dt.datetime(2025, 1, 1 + offset), 0, None)


def test_payload_fields_with_repeated_names_and_nested_objects(spark, scratch):
    full = {"cod_reserva": "1", "agencia": "AAA", "dt_retirada": "x", "cod_grupo": "A", "dt_geracao": "x", "dt_devolucao": None}
    rows = [message(0, json.dumps(full)), message(0, json.dumps(full)), message(1, "[1]"), message(2, None), message(3, "{} x"),
            message(4, json.dumps(full)[:-1] + ', "agencia": 1.50, "agencia": 2, "o": {"a": 1, "a": [2]}, "\\u006f": [], "COD_RESERVA": true}')]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{scratch}/reservation_messages.parquet")
    found = {(r.field, r.type): (r.messages, r.first_time.day, r.last_time.day, r.expected)
             for r in quality.payload_schema_report(spark, scratch).collect()}
    assert found == {**{(f, "string"): (2, 1, 5, True) for f in full if f != "dt_devolucao"}, ("dt_devolucao", "null"): (2, 1, 5, True),
                     ("agencia", "number"): (1, 5, 5, True), ("o", "object"): (1, 5, 5, False), ("o", "array"): (1, 5, 5, False),
                     ("COD_RESERVA", "boolean"): (1, 5, 5, False)}


def test_an_empty_object_lacks_every_expected_field(spark, scratch):
    rows = [message(0, "{}"), message(1, None), message(2, ""), message(3, "null"), message(4, "{}")]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{scratch}/reservation_messages.parquet")
    found = {(r.field, r.type, r.messages, r.first_time.day, r.last_time.day) for r in quality.payload_schema_report(spark, scratch).collect()}
    assert found == {(f, "absent", 2, 1, 5) for f in PAYLOAD_FIELDS}


def test_rows_set_aside_tell_why(spark, scratch):
    stage = [(code, agency, day(0), group, None, day(length), None) for code, agency, group, length in [
        ("0000000012", " aaa", "fx ", 3), ("13", "ZZZ", "A", 3), ("14", "AAA", "Q", 3), ("15", "AAA", "A", 0), (None, "AAA", "A", 3), ("16\n", "AAA", "A", 1)]]
    newer = {"cod_reserva": 12, "agencia": "AAA", "dt_retirada": "2025-01-01", "cod_grupo": "gx", "dt_geracao": "2025-01-01 00:00:00",
             "dt_devolucao": "2025-01-02"}
    for name, rows, schema in [("stage_reservations", stage, STAGE_SCHEMA), ("agencies", [("AAA",)], "agency_code string"),
                               ("reservation_messages", [message(0, json.dumps(newer)), message(1, "")], ENVELOPE_SCHEMA)]:
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    clean = curated.curated_reservations(spark, scratch, target=f"{scratch}/out").collect()
    assert sorted((r.cod_reserva, r.agencia, r.cod_grupo) for r in clean) == [("0000000012", "AAA", "GX"), ("16\n", "AAA", "A")]
    aside = spark.read.parquet(f"{scratch}/out/set_aside").collect()
    assert {r.cod_reserva: r.reason for r in aside} == {
        "0000000013": "unknown_agency", "0000000014": "unknown_group", "0000000015": "same_day", None: "null_code"}
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == 1


def test_the_repaired_stage_table_needs_no_repair(spark, scratch):
    where = data_dir("odd")
    assert changes.stage_reconciliation(spark, where, target=f"{scratch}/stage").count() > 0
    repaired = spark.read.parquet(f"{scratch}/stage")
    assert_same_rows(norm_rows(repaired.collect()), norm_rows(merge.upsert(spark, where).collect()))
