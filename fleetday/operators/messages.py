"""Decode landed messages and split them into valid and rejected.

Decoding is a projection over the envelope; it runs map-side.  Copies of one
envelope row (same topic, partition and offset) are identical, so removing
them is a ``distinct`` over the small decoded projection rather than over
the raw payloads: the shuffle carries ~100 bytes per message, not the
multi-kilobyte payload, except for rejected rows, which keep their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetday.functions.messages import (
    creation_time_from_text,
    date_from_text,
    is_malformed,
    parse_payload,
    payload_text,
)
from fleetday.schemas import PAYLOAD_FIELDS, POSITION_COLUMNS

def _reason() -> F.Column:
    """The first rejection reason, from the columns :func:`decode_envelope` prepares."""
    missing = F.col(f"_r_{PAYLOAD_FIELDS[0]}").isNull()
    for name in PAYLOAD_FIELDS[1:]:
        missing = missing | F.col(f"_r_{name}").isNull()
    bad_date = F.col("_ret").isNull() | F.col("_dev").isNull()
    return (
        F.when(F.col("_bad"), F.lit("malformed_json"))
        .when(missing, F.lit("missing_field"))
        .when(bad_date, F.lit("bad_date"))
        .when(F.col("_ts").isNull(), F.lit("bad_timestamp"))
    )


def decode_envelope(envelope: DataFrame, extra: list[str] | None = None,
                    with_reason: bool = False, with_payload: str | None = None) -> DataFrame:
    """Decode each envelope row into the seven stage columns.

    Returns the position columns, the stage columns and, on request, the
    rejection ``reason`` (null for valid messages) and the payload text
    (``with_payload="rejected"`` keeps it only on rejected rows,
    ``"all"`` on every row).  ``extra`` envelope columns are carried along.
    Copies are not removed here; see :func:`decode_distinct`.

    The decoded columns come out of a one-element ``inline`` generator.
    Filters on them (valid or rejected, a creation-time cutoff) then stay
    above the parse; pushed below a plain projection they would re-run the
    JSON parse and date parsing a second time for every message.
    """
    extra = list(extra or [])
    step = (envelope.select(*POSITION_COLUMNS, *extra, F.col("value"),
                            payload_text(F.col("value")).alias("_text"))
            .withColumn("_p", parse_payload(F.col("_text"))))
    step = step.withColumn("_bad", is_malformed(F.col("value"), F.col("_p")))
    step = step.select(*POSITION_COLUMNS, *extra, "_text", "_bad",
                       *[F.when(~F.col("_bad"), F.col("_p").getField(name)).alias(f"_r_{name}")
                         for name in PAYLOAD_FIELDS])
    step = step.select("*",
                       date_from_text(F.col("_r_dt_retirada")).alias("_ret"),
                       date_from_text(F.col("_r_dt_devolucao")).alias("_dev"),
                       creation_time_from_text(F.col("_r_dt_geracao")).alias("_ts"))
    fields = [
        F.col("_r_cod_reserva").alias("cod_reserva"),
        F.col("_r_agencia").alias("agencia"),
        F.col("_ret").alias("dt_retirada"),
        F.col("_r_cod_grupo").alias("cod_grupo"),
        F.col("_ts").alias("dt_geracao_f"),
        F.col("_dev").alias("dt_devolucao"),
        F.col("_r_dt_geracao").alias("dt_geracao"),
    ]
    reason = _reason()
    if with_reason or with_payload == "rejected":
        fields.append(reason.alias("reason"))
    if with_payload == "all":
        fields.append(F.col("_text").alias("payload"))
    elif with_payload == "rejected":
        fields.append(F.when(reason.isNotNull(), F.col("_text")).alias("payload"))
    return step.select(*POSITION_COLUMNS, *extra, F.inline(F.array(F.struct(*fields))))


def decode_distinct(envelope: DataFrame, **kwargs) -> DataFrame:
    """:func:`decode_envelope` with copies of one topic position removed."""
    return decode_envelope(envelope, **kwargs).distinct()


def classify_messages(envelope: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct decoded messages with ``reason`` and, for rejected rows, ``payload``."""
    return decode_distinct(envelope, extra=extra, with_reason=True, with_payload="rejected")


def valid_only(classified: DataFrame) -> DataFrame:
    """Valid messages: all seven stage columns non-null."""
    return classified.where(F.col("reason").isNull()).drop("reason", "payload")


def rejected_only(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull())


def valid_messages(envelope: DataFrame, extra: list[str] | None = None, keep_copies: bool = False) -> DataFrame:
    """Decoded rows of usable messages, one per distinct topic position.

    ``keep_copies`` leaves repeated positions in, which saves a shuffle where
    they cannot change the result, as when the latest version is chosen.
    """
    decoded = decode_envelope(envelope, extra=extra, with_reason=True)
    rows = decoded.where(F.col("reason").isNull()).drop("reason")
    return rows if keep_copies else rows.distinct()


def rejected_messages(envelope: DataFrame) -> DataFrame:
    """One row per distinct rejected message: position, payload text and reason."""
    decoded = decode_envelope(envelope, with_reason=True, with_payload="all")
    return (decoded.where(F.col("reason").isNotNull())
            .select(*POSITION_COLUMNS, "payload", "reason")
            .distinct())
