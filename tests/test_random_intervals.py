"""Random stage rows: the sweep and expand occupancy plans agree with a
plain-Python count, and occupancy deltas rebuild the occupancy of a change."""

from __future__ import annotations

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetday.operators import occupancy as occ
from fleetday.schemas import STAGE_SCHEMA

BASE = dt.date(2024, 12, 25)

agency = st.sampled_from(["AAA", "BBB", " aaa", None])
group = st.sampled_from(["A", "FX", "fx", None])
day = st.one_of(st.none(), st.integers(min_value=0, max_value=20).map(lambda d: BASE + dt.timedelta(days=d)))
length = st.one_of(st.none(), st.integers(min_value=-3, max_value=16), st.just(400))
row = st.tuples(agency, group, day, length)


def to_stage(spark, rows):
    out = []
    for i, (a, g, start, n) in enumerate(rows):
        end = None if start is None or n is None else start + dt.timedelta(days=n)
        out.append((str(i % 5), a, start, g, None, end, None))
    return spark.createDataFrame(out, STAGE_SCHEMA)


def brute(rows):
    counts = collections.Counter()
    for a, g, start, n in rows:
        if start is None or n is None:
            continue
        for i in range(max(n, 0)):
            counts[(a, g, start + dt.timedelta(days=i))] += 1
    return counts


def as_counter(df):
    return collections.Counter({(r.agencia, r.cod_grupo, r.dt_referencia): r.qtd for r in df.collect()})


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=25))
def test_sweep_and_expand_match_brute_force(spark, rows):
    stage = to_stage(spark, rows)
    want = brute(rows)
    assert as_counter(occ.daily_occupancy(stage, "sweep")) == want
    assert as_counter(occ.daily_occupancy(stage, "expand")) == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=15), st.lists(row, max_size=15))
def test_delta_turns_one_occupancy_into_another(spark, before, after):
    old = to_stage(spark, before)
    new = to_stage(spark, after)
    rebuilt = occ.apply_occupancy_delta(occ.daily_occupancy(old), occ.occupancy_delta(new, old))
    assert as_counter(rebuilt) == brute(after)
