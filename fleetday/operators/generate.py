"""Repeatable synthetic reservations.

Every value is a function of the row id, a seed and the column name
(``xxhash64``), so the same parameters give the same rows under any
partition count.  Codes come from a bijection of the row id, so they are
distinct without any shuffle.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetday.operators.ranking import global_row_number
from fleetday.schemas import GROUP_WEIGHTS, KNOWN_GROUPS

# Codes up to this many rows are EAN-8: seven digits and a check digit.
EAN8_BODIES = 10_000_000
# Multiplier of the code permutation; coprime to every power of ten.
_CODE_STEP = 7_919_111
# Spacing of generated creation times, in microseconds.
_CREATION_STEP_MICROS = 1_000


def _draw(seed: int, column: str, modulus: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(column)), F.lit(modulus))


def _batch_draw(seed: int, modulus: int) -> int:
    """One draw in [0, modulus) for a whole batch, from the seed alone."""
    digest = hashlib.sha256(f"{seed}:batch-duration".encode()).digest()
    return int.from_bytes(digest[:8], "big") % modulus


def check_digit(body: F.Column, digits: int) -> F.Column:
    """EAN check digit of a zero-padded body: weights 3,1,3,... from the left for 7 digits.

    Weights alternate 3 and 1 ending with 3 on the rightmost body digit, so a
    seven-digit body uses 3,1,3,1,3,1,3.
    """
    text = F.lpad(body.cast("string"), digits, "0")
    total = F.lit(0)
    for i in range(digits):
        weight = 3 if (digits - i) % 2 == 1 else 1
        total = total + F.substring(text, i + 1, 1).cast("int") * F.lit(weight)
    return F.pmod(F.lit(10) - F.pmod(total, F.lit(10)), F.lit(10))


def reservation_code(n: int, seed: int) -> F.Column:
    """Distinct digit codes: a seeded permutation of the row id plus a check digit."""
    digits = 7
    while 10 ** digits < n:
        digits += 1
    space = 10 ** digits
    offset = (seed * 1_000_003) % space
    body = F.pmod(F.col("id") * F.lit(_CODE_STEP) + F.lit(offset), F.lit(space))
    return F.concat(F.lpad(body.cast("string"), digits, "0"), check_digit(body, digits).cast("string"))


def group_choice(draw: F.Column) -> F.Column:
    """Car group from a uniform draw in [0, 100) by the cumulative group weights."""
    expr = None
    upper = 0.0
    for code, weight in zip(KNOWN_GROUPS, GROUP_WEIGHTS):
        upper += weight * 100
        cond = draw < F.lit(round(upper))
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(KNOWN_GROUPS[-1]))


def generate_reservations(spark: SparkSession, agencies: DataFrame, n: int, seed: int = 42,
                          as_of: dt.date | str = "2025-01-01", num_partitions: int | None = None,
                          duration_per_batch: bool = False) -> DataFrame:
    """``n`` reservations following the booking service's column rules.

    Agency uniform over ``agencies.agency_code``; pickup as-of plus 0 to 15
    days; group by the fixed weights; creation time distinct, microseconds;
    return pickup plus 1 to 14 days, drawn per row (or, with
    ``duration_per_batch``, one length drawn for the whole batch).
    """
    indexed = global_row_number(agencies.select("agency_code").distinct(), [F.col("agency_code")], "_nth").select(
        "agency_code", (F.col("_nth") - 1).cast("bigint").alias("_idx"))
    # Without agencies no row finds one, and none is left.
    n_agencies = max(1, indexed.count())
    as_of_date = F.lit(as_of).cast("date")
    base_micros = F.unix_micros(as_of_date.cast("timestamp")) - F.lit(n * _CREATION_STEP_MICROS)
    rows = spark.range(0, n, 1, num_partitions).select(
        "id",
        reservation_code(n, seed).alias("cod_reserva"),
        _draw(seed, "agencia", n_agencies).alias("_idx"),
        F.date_add(as_of_date, _draw(seed, "dt_retirada", 16).cast("int")).alias("dt_retirada"),
        group_choice(_draw(seed, "cod_grupo", 100)).alias("cod_grupo"),
        F.timestamp_micros(base_micros + F.col("id") * F.lit(_CREATION_STEP_MICROS)
                           + _draw(seed, "dt_geracao", _CREATION_STEP_MICROS)).alias("dt_geracao"),
        (F.lit(1) + (F.lit(_batch_draw(seed, 14)) if duration_per_batch
                     else _draw(seed, "dt_devolucao", 14))).cast("int").alias("_days"),
    )
    joined = rows.join(indexed, "_idx")
    return joined.select("cod_reserva", "agency_code", "dt_retirada", "cod_grupo", "dt_geracao",
                         F.date_add(F.col("dt_retirada"), F.col("_days")).alias("dt_devolucao"),
                         ).withColumnRenamed("agency_code", "agencia")
