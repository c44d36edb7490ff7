"""Comparison helpers for tests: run DuckDB SQL over the same Parquet tables
and compare row multisets with Spark results."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["reservation_messages", "stage_reservations", "booking_batches", "agencies", "people",
          "fleet_stays", "message_corrections", "landing_copy"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(norm_value(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows, columns=None):
    out = []
    for r in rows:
        values = list(r) if columns is None else [r[c] for c in columns]
        out.append(tuple(norm_value(v) for v in values))
    return out


def _close(x, y):
    if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, int):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def _sort_key(row):
    return tuple((x is None, type(x).__name__, round(x, 3) if isinstance(x, float) else x)
                 for x in row)


def assert_same_rows(spark_rows, duck_rows, label=""):
    a = collections.Counter(spark_rows)
    b = collections.Counter(duck_rows)
    if a != b and len(spark_rows) == len(duck_rows):
        left = sorted(spark_rows, key=_sort_key)
        right = sorted(duck_rows, key=_sort_key)
        if all(len(p) == len(q) and all(_close(x, y) for x, y in zip(p, q)) for p, q in zip(left, right)):
            return
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(
            f"{label}: {len(spark_rows)} spark rows vs {len(duck_rows)} duckdb rows\n"
            f"only in spark: {only_a}\nonly in duckdb: {only_b}")
