"""Random payloads decoded by Spark agree with a plain-Python reading of the
same rules: exact field names, JSON values as text, strict date and time
patterns, and the first rejection reason that applies.  All payloads are
made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetday.operators.messages import decode_envelope
from fleetday.schemas import ENVELOPE_SCHEMA, PAYLOAD_FIELDS

DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{6})?")

date_text = st.one_of(
    st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2030, 12, 31)).map(str),
    st.sampled_from(["2024-02-30", "2024-13-01", "13/12/2024", "2024/03/14", "", "2024-2-3", " 2024-02-03"]),
)
time_text = st.one_of(
    st.datetimes(min_value=dt.datetime(2020, 1, 1), max_value=dt.datetime(2026, 1, 1)).map(
        lambda t: t.strftime("%Y-%m-%d %H:%M:%S.%f")),
    st.datetimes(min_value=dt.datetime(2020, 1, 1), max_value=dt.datetime(2026, 1, 1)).map(
        lambda t: t.strftime("%Y-%m-%d %H:%M:%S")),
    st.sampled_from(["soon", "", "2025-01-01 10:00:00.12", "2025-06-30T02:20:14.170686Z", "31/12/2025 10:00",
                     "2025-01-01 24:00:00"]),
)
plain_value = st.one_of(st.text(alphabet="ABCFGXabc 0123456789çã", max_size=6),
                        st.integers(min_value=0, max_value=10**9), st.none(), st.booleans())
field_value = {
    "cod_reserva": plain_value, "agencia": plain_value, "cod_grupo": plain_value,
    "dt_retirada": st.one_of(date_text, st.none()), "dt_devolucao": st.one_of(date_text, st.none()),
    "dt_geracao": st.one_of(time_text, st.none()),
}


@st.composite
def payloads(draw):
    body = {}
    for name in PAYLOAD_FIELDS:
        presence = draw(st.sampled_from(["present", "present", "present", "present", "absent", "upper"]))
        if presence == "absent":
            continue
        body[name.upper() if presence == "upper" else name] = draw(field_value[name])
    if draw(st.booleans()):
        body["obs"] = draw(st.text(max_size=20))
    raw = json.dumps(body).encode("utf-8")
    damage = draw(st.sampled_from(["none"] * 6 + ["truncate", "list", "null", "empty", "missing", "latin1"]))
    if damage == "truncate":
        raw = raw[: max(1, len(raw) // 2)]
    elif damage == "list":
        raw = b"[" + raw + b"]"
    elif damage == "null":
        raw = b"null"
    elif damage == "empty":
        raw = b""
    elif damage == "missing":
        raw = None
    elif damage == "latin1":
        raw = raw[:-1] + b', "x": "S\xe3o"}'
    return raw


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def expected(raw):
    """Decoded fields and reason by the rules, in plain Python."""
    nothing = {name: None for name in PAYLOAD_FIELDS}
    if not raw:
        return nothing, None, None, None, "malformed_json"
    try:
        obj = json.loads(raw.decode("utf-8", "replace"))
    except ValueError:
        return nothing, None, None, None, "malformed_json"
    if not isinstance(obj, dict):
        return nothing, None, None, None, "malformed_json"
    fields = {name: as_text(obj.get(name)) for name in PAYLOAD_FIELDS}

    def to_date(s):
        if s is None or not DATE.fullmatch(s):
            return None
        try:
            return dt.date.fromisoformat(s)
        except ValueError:
            return None

    def to_time(s):
        if s is None or not TIME.fullmatch(s):
            return None
        try:
            return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S.%f" if "." in s else "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None

    ret, dev, ts = to_date(fields["dt_retirada"]), to_date(fields["dt_devolucao"]), to_time(fields["dt_geracao"])
    if any(v is None for v in fields.values()):
        reason = "missing_field"
    elif ret is None or dev is None:
        reason = "bad_date"
    elif ts is None:
        reason = "bad_timestamp"
    else:
        reason = None
    return fields, ret, dev, ts, reason


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payloads(), min_size=1, max_size=60))
def test_decoding_matches_the_rules(spark, values):
    stamp = dt.datetime(2025, 1, 1)
    env = spark.createDataFrame([(None, v, "t", 0, i, stamp, 0, None) for i, v in enumerate(values)],
                                ENVELOPE_SCHEMA)
    got = {r.offset: r for r in decode_envelope(env, with_reason=True).collect()}
    for i, raw in enumerate(values):
        fields, ret, dev, ts, reason = expected(raw)
        r = got[i]
        assert r.reason == reason, (raw, r)
        for name in ("cod_reserva", "agencia", "cod_grupo", "dt_geracao"):
            assert getattr(r, name) == fields[name], (raw, name, r)
        assert (r.dt_retirada, r.dt_devolucao, r.dt_geracao_f) == (ret, dev, ts), (raw, r)
