"""Hand-built cases for intervals, message decoding and upsert conflicts.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetday.operators import occupancy as occ
from fleetday.operators.latest import latest_per_key
from fleetday.operators.messages import classify_messages, decode_distinct
from fleetday.operators.upsert import upsert, upsert_event_time
from fleetday.plans.stage import with_day_list
from fleetday.schemas import ENVELOPE_SCHEMA, STAGE_COLUMNS, STAGE_SCHEMA

D = dt.date


def stage_rows(spark, rows):
    full = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6]) for r in rows]
    return spark.createDataFrame(full, STAGE_SCHEMA)


INTERVALS = [
    (D(2021, 1, 1), D(2021, 1, 5), 4, ["2021-01-01", "2021-01-02", "2021-01-03", "2021-01-04"]),
    (D(2024, 2, 1), D(2024, 2, 2), 1, ["2024-02-01"]),
    (D(2024, 2, 1), D(2024, 2, 1), 0, []),
    (D(2024, 2, 3), D(2024, 2, 1), -2, []),
    (D(2024, 2, 28), D(2024, 3, 1), 2, ["2024-02-28", "2024-02-29"]),
    (D(2023, 12, 31), D(2024, 1, 2), 2, ["2023-12-31", "2024-01-01"]),
    (D(2024, 2, 1), None, None, []),
]


def test_interval_edges(spark):
    rows = [(f"{i:08d}", "AAA", start, "A", None, end, None) for i, (start, end, _, _) in enumerate(INTERVALS)]
    got = {r.cod_reserva: r for r in with_day_list(stage_rows(spark, rows)).collect()}
    for i, (_, _, n, days) in enumerate(INTERVALS):
        r = got[f"{i:08d}"]
        assert r.qtd_diarias == n
        assert r.lista_datas == [f"{d} 00:00:00" for d in days]
    expanded = occ.reservation_days(stage_rows(spark, rows)).collect()
    assert sorted(str(r.dt_referencia) for r in expanded) == sorted(d for *_, ds in INTERVALS for d in ds)


def test_sweep_equals_expand_with_nulls_and_repeats(spark):
    rows = [(None, None, D(2024, 1, 1), None, None, D(2024, 1, 4), None),
            ("1", "AAA", D(2024, 1, 2), "B", None, D(2024, 1, 3), None),
            ("1", "AAA", D(2024, 1, 2), "B", None, D(2024, 1, 3), None),
            ("2", " aaa", D(2024, 1, 1), "B", None, D(2024, 3, 1), None),
            ("3", "AAA", D(2024, 1, 10), "B", None, D(2024, 1, 12), None),
            ("4", "AAA", D(2024, 1, 5), "B", None, D(2024, 1, 2), None)]
    stage = stage_rows(spark, rows)
    a = sorted((tuple(r) for r in occ.daily_occupancy(stage, "sweep").collect()), key=repr)
    b = sorted((tuple(r) for r in occ.daily_occupancy(stage, "expand").collect()), key=repr)
    assert a == b
    assert sum(r[3] for r in a) == 3 + 1 + 1 + 60 + 2


# Payloads made up for the test, altering one valid example message.
GOOD = {"cod_reserva": "00000017", "agencia": "GRU", "dt_retirada": "2024-02-01", "cod_grupo": "FX",
        "dt_geracao": "2024-01-30 10:00:00.123456", "dt_devolucao": "2024-02-04"}


def payload(**changes):
    import json
    body = dict(GOOD)
    for k, v in changes.items():
        if v is ...:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body).encode()


MESSAGE_CASES = [
    (payload(), None),
    (payload(canal="app", obs="São \U0001F4B3"), None),
    (payload(dt_geracao="2024-01-30 10:00:00"), None),
    (payload(cod_reserva=12), None),
    (payload(dt_devolucao="2024-01-01"), None),
    (payload(cod_reserva=...), "missing_field"),
    (payload(cod_reserva=...).replace(b'{"', b'{"COD_RESERVA": "1", "', 1), "missing_field"),
    (payload(agencia=None), "missing_field"),
    (payload(dt_retirada="2024-02-30"), "bad_date"),
    (payload(dt_retirada=""), "bad_date"),
    (payload(dt_devolucao="01/02/2024"), "bad_date"),
    (payload(dt_geracao="soon"), "bad_timestamp"),
    (payload(dt_geracao="2024-01-30 10:00:00.12"), "bad_timestamp"),
    (payload(dt_geracao="2024-01-30T10:00:00.123456Z"), "bad_timestamp"),
    (b"{bad", "malformed_json"),
    (b"null", "malformed_json"),
    (b"[1, 2, 3]", "malformed_json"),
    (b"", "malformed_json"),
    (None, "malformed_json"),
    (payload(obs="x").replace(b'"x"', b'"S\xe3o"'), None),
]


def envelope(spark, values, partition=0, start=0):
    ts = dt.datetime(2024, 1, 30, 12, 0, 0)
    rows = [(None, v, "t", partition, start + i, ts, 0, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_message_reasons(spark):
    env = envelope(spark, [v for v, _ in MESSAGE_CASES])
    got = {r.offset: r for r in classify_messages(env).collect()}
    for i, (_, reason) in enumerate(MESSAGE_CASES):
        assert got[i].reason == reason, (i, MESSAGE_CASES[i][0], got[i].reason)
    assert got[3].cod_reserva == "12"
    assert got[2].dt_geracao_f == dt.datetime(2024, 1, 30, 10, 0, 0)
    assert got[0].dt_geracao_f == dt.datetime(2024, 1, 30, 10, 0, 0, 123456)
    assert got[0].dt_retirada == D(2024, 2, 1)
    assert got[4].dt_devolucao == D(2024, 1, 1)
    assert got[11].dt_geracao == "soon" and got[11].dt_geracao_f is None
    for i in (14, 15, 16, 17, 18):
        assert all(getattr(got[i], c) is None for c in STAGE_COLUMNS)
    assert "�" in got[19].payload if got[19].payload else True
    assert got[18].payload is None


def test_copies_of_a_position_decode_once(spark):
    env = envelope(spark, [payload(), payload()]).union(envelope(spark, [payload()]))
    assert decode_distinct(env).count() == 2


def change(key, group, hour, offset):
    ts = dt.datetime(2024, 1, 1, hour)
    return ("t", 0, offset, key, "AAA", D(2024, 2, 1), group, ts, D(2024, 2, 3), str(ts))


def changes_df(spark, rows):
    schema = "topic string, partition int, offset bigint, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in STAGE_SCHEMA.fields)
    return spark.createDataFrame(rows, schema)


def table_of(df):
    return {r.cod_reserva: r.cod_grupo for r in df.collect()}


def test_upsert_conflicts_under_both_policies(spark):
    start = changes_df(spark, [change("k1", "A", 10, 0), change("k2", "A", 10, 1)]).select(*STAGE_COLUMNS)
    batches = [
        [change("k1", "B", 12, 2), change("k1", "C", 11, 3), change("k3", "F", 11, 4)],
        [change("k1", "GX", 9, 5)],
        [change("k4", "A", 13, 6), change("k4", "B", 13, 7)],
    ]
    expected_default = [{"k1": "B", "k2": "A", "k3": "F"}, {"k1": "GX", "k2": "A", "k3": "F"},
                        {"k1": "GX", "k2": "A", "k3": "F", "k4": "B"}]
    expected_event = [{"k1": "B", "k2": "A", "k3": "F"}, {"k1": "B", "k2": "A", "k3": "F"},
                      {"k1": "B", "k2": "A", "k3": "F", "k4": "B"}]
    for policy, expected in (("later", expected_default), ("event", expected_event)):
        table = start
        for batch, want in zip(batches, expected):
            ch = latest_per_key(changes_df(spark, batch))
            op = upsert if policy == "later" else upsert_event_time
            table = op(table, ch)
            table = spark.createDataFrame(table.collect(), STAGE_SCHEMA)
            assert table_of(table) == want
        again = op(table, latest_per_key(changes_df(spark, batches[-1])))
        assert sorted(map(repr, again.collect())) == sorted(map(repr, table.collect()))
        empty = op(table, latest_per_key(changes_df(spark, [])))
        assert sorted(map(repr, empty.collect())) == sorted(map(repr, table.collect()))


def test_null_codes_never_match(spark):
    target = stage_rows(spark, [(None, "AAA", D(2024, 1, 1), "A", None, D(2024, 1, 2), None)] * 2)
    ch = changes_df(spark, [change("k1", "B", 12, 0)])
    out = upsert(target, latest_per_key(ch))
    assert out.where(F.col("cod_reserva").isNull()).count() == 2
    assert out.count() == 3


def test_merge_statement_parses_and_needs_a_merge_capable_format(spark, scratch):
    import pytest
    from pyspark.errors import UnsupportedOperationException

    from fleetday.operators.upsert import merge_into, merge_statement

    text = merge_statement("stage", "changes", policy="event_time")
    assert text.startswith("MERGE INTO stage AS t USING changes AS s ON t.cod_reserva = s.cod_reserva")
    assert "t.dt_geracao_f IS NULL OR s.dt_geracao_f >= t.dt_geracao_f" in text
    stage_rows(spark, []).write.format("parquet").option("path", f"{scratch}/stage").saveAsTable("plain_stage")
    try:
        with pytest.raises(UnsupportedOperationException):
            merge_into(latest_per_key(changes_df(spark, [change("k1", "B", 12, 0)])), "plain_stage")
    finally:
        spark.sql("DROP TABLE IF EXISTS plain_stage")


def test_offset_gaps_across_buckets(spark, scratch):
    from fleetday.plans import messages

    # Made-up landed rows: two partitions with missing offsets, one copy repeated.
    present = {0: [0, 1, 2, 5, 6, 7, 8, 20, 21, 22, 23, 24, 40], 1: [3, 4, 5, 6, 7]}
    rows = [(None, payload(), "t", p, o, dt.datetime(2024, 1, 1), 0, None)
            for p, offs in present.items() for o in offs]
    rows.append(rows[0])
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{scratch}/reservation_messages.parquet")
    got = sorted(tuple(r) for r in messages.offset_gaps(spark, scratch, bucket=4).collect())
    want = []
    for p, offs in present.items():
        for a, b in zip(offs, offs[1:]):
            if b > a + 1:
                want.append(("t", p, a + 1, b - 1, b - a - 1))
    assert got == sorted(want)


def test_producer_header_is_the_first_exact_match(spark):
    from fleetday.functions.messages import header_text

    # Made-up producer headers.
    cases = [
        ([("trace_id", b"1"), ("producer", b"svc/1"), ("producer", b"svc/2")], "svc/1"),
        ([("Producer", b"svc/9")], None),
        ([], None),
        (None, None),
        ([("producer", None)], None),
        ([("producer", b"S\xe3o")], "S�o"),
    ]
    df = spark.createDataFrame([(i, h) for i, (h, _) in enumerate(cases)],
                               "i int, headers array<struct<key:string,value:binary>>")
    got = {r.i: r.p for r in df.select("i", header_text(F.col("headers"), "producer").alias("p")).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}
