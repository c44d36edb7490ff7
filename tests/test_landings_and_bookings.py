"""Literal cases for the repair of a landing and for the booking curve.

All messages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from fleetday.plans.bookings import booking_curve
from fleetday.plans.landings import landing_repair
from fleetday.schemas import ENVELOPE_SCHEMA, STAGE_SCHEMA


def message(offset, code, made="2024-01-01 10:00:00.000000", pickup="2024-01-10", back="2024-01-12", group="A"):
    body = {"cod_reserva": code, "agencia": "AAA", "dt_retirada": pickup, "cod_grupo": group, "dt_geracao": made,
            "dt_devolucao": back}
    return (None, json.dumps(body).encode(), "t", 0, offset, dt.datetime(2024, 1, 1), 0, None)


def write(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_repair_across_buckets_and_once_more(spark, scratch):
    # Nine codes take turns; the message at offset 3 is not current, as its code comes again at 12.
    other = [message(o, f"c{o % 9}", made=f"2024-01-01 10:00:{o:02d}.000000") for o in range(20) if o not in (5, 13)]
    copy = [m for m in other if m[4] in (1, 2, 7, 8, 15, 16)]
    write(spark, scratch, reservation_messages=([*other, other[3]], ENVELOPE_SCHEMA), landing_copy=([*copy, copy[0]], ENVELOPE_SCHEMA))
    found = landing_repair(spark, scratch, target=f"{scratch}/again/landing_copy.parquet", bucket=4)
    # Current versions stand at offsets 11 to 19 and, as 5 and 13 are missing, at 4.
    assert sorted(tuple(r) for r in found.collect()) == [("t", 0, 3, 6, 4, 3, 1), ("t", 0, 9, 14, 6, 5, 3)]

    repaired = spark.read.parquet(f"{scratch}/again/landing_copy.parquet")
    assert sorted(r["offset"] for r in repaired.collect()) == [1, 2, 3, 4, 6, 7, 8, 9, 10, 11, 12, 14, 15, 16]
    assert repaired.exceptAll(spark.createDataFrame(other, ENVELOPE_SCHEMA)).isEmpty()
    write(spark, f"{scratch}/again", reservation_messages=(other, ENVELOPE_SCHEMA))
    again = landing_repair(spark, f"{scratch}/again", bucket=4).collect()
    assert sorted((r.gap_start, r.gap_end, r.recovered, r.outdated) for r in again) == [(5, 5, 0, 0), (13, 13, 0, 0)]


def test_booking_curve_follows_a_change_of_group(spark, scratch):
    rows = [message(0, "new", made="2024-01-07 09:00:00.000000"),
            message(1, "new", made="2024-01-09 00:00:00.000000", group="B", back="2024-01-11"),
            message(2, "staged", made="2024-01-01 00:00:00.000000")]
    stage = [("staged", "AAA", dt.date(2024, 1, 10), "A", None, dt.date(2024, 1, 12), None)]
    write(spark, scratch, reservation_messages=([*rows, rows[0]], ENVELOPE_SCHEMA), stage_reservations=(stage, STAGE_SCHEMA))
    # Group A holds at the midnights of the 8th and 9th, for the days 10 and 11; group B from the 10th on, for the 10th.
    assert sorted(tuple(r) for r in booking_curve(spark, scratch).collect()) == [
        ("AAA", "A", 1, 1, 0), ("AAA", "A", 2, 2, 0), ("AAA", "A", 3, 1, 0), ("AAA", "B", 0, 1, 1)]
