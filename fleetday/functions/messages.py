"""Column expressions for the reservation wire format.

All of them are built-in Spark expressions, so decoding stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetday.schemas import CREATION_TIME_FORMAT, DATE_TEXT_FORMAT, PAYLOAD_FIELDS

# Strict JSON: standard quoting and numbers only.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}

_FIELDS_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in PAYLOAD_FIELDS])

# A payload field with a bare number, and any string, which is stepped over.  The
# second group is a quotation mark, to be put on both sides of the number.
_BARE_NUMBER = (rf'(?s)("(?:{"|".join(PAYLOAD_FIELDS)})(")\s*+:\s*+)'
                r'(-?(?:0|[1-9][0-9]*+)(?:[.][0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,}])'
                r'|("[^"\\]*+(?:\\.[^"\\]*+)*+")')
_ANY_NUMBER = r'"\s*+:\s*+-?[0-9]'

# yyyy-MM-dd, digits only.
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# yyyy-MM-dd HH:mm:ss with an optional fraction of exactly six digits.
_CREATION_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{6})?$"


def payload_text(value: Column) -> Column:
    """Payload bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast(T.StringType()))


def _one_object(text: Column, written: Column, schema: T.DataType) -> Column:
    """``written`` parsed with ``schema``; null unless it is one JSON object.

    The parser stops at the end of the first value, so the text is wrapped as the
    one element of a list that another list has to follow: anything after the object then
    breaks the whole.  Both are named after the hash of ``text``, so no fixed text can stand in for
    them.  The names are few, because the parser keeps every name that it meets.
    """
    name = F.pmod(F.xxhash64(text), F.lit(1000)).cast("string")
    end = F.concat(F.lit("end"), name)
    wrapped = F.from_json(F.concat(F.lit('{"'), name, F.lit('":['), written, F.lit('],"'), end, F.lit('":[]}')),
                          T.MapType(T.StringType(), T.ArrayType(schema)), _JSON_OPTIONS)
    whole = lambda w: (F.size(w) == 2) & w[end].isNotNull() & (F.size(w[name]) == 1)
    return F.get(F.transform(F.array(wrapped), lambda w: F.when(whole(w), F.get(w[name], 0))), 0)


def parse_payload(text: Column) -> Column:
    """Parse payload text with the fixed six-field schema; a null struct unless it is one JSON object.

    Field names match exactly (case-sensitive).  A number keeps its JSON text,
    digit for digit: it is put in quotation marks before parsing, because the
    parser would write it anew.
    """
    quoted = F.when(text.rlike(_ANY_NUMBER), F.regexp_replace(text, _BARE_NUMBER, "$1$2$3$2$4")).otherwise(text)
    return _one_object(text, quoted, _FIELDS_SCHEMA)


def payload_members(text: Column) -> Column:
    """Field name and JSON type of each member of the payload's object, repeated names included; else null.

    Objects that repeat a name inside a member are only read with the setting
    ``spark.sql.variant.allowDuplicateKeys``.
    """
    members = F.map_entries(_one_object(text, text, T.MapType(T.StringType(), T.VariantType())))
    return F.transform(members, lambda m: F.struct(m["key"].alias("field"), _json_type(m["value"]).alias("type")))


def _json_type(value: Column) -> Column:
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    named = F.when(kind.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(kind))
    return named.when(value.isNull() | (kind == "VOID"), F.lit("null")).otherwise(F.lit("number"))


def is_malformed(value: Column, parsed: Column) -> Column:
    """True when a payload is null, empty or not one JSON object."""
    return value.isNull() | (F.length(value) == 0) | parsed.isNull()


def date_from_text(text: Column) -> Column:
    """A calendar date written yyyy-MM-dd, else null (never raises)."""
    return F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, DATE_TEXT_FORMAT))


def creation_time_from_text(text: Column) -> Column:
    """Creation time 'yyyy-MM-dd HH:mm:ss[.ffffff]' in the session zone, else null."""
    return F.when(
        text.rlike(_CREATION_TEXT),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")),
    )


def creation_time_text(ts: Column) -> Column:
    """Creation time as wire text, always with six fraction digits."""
    return F.date_format(ts, CREATION_TIME_FORMAT)


def encode_reservation(cod_reserva: Column, agencia: Column, dt_retirada: Column,
                       cod_grupo: Column, dt_geracao: Column, dt_devolucao: Column,
                       creation_text: Column | None = None) -> Column:
    """One reservation as a UTF-8 JSON object of six text fields.

    Dates are written yyyy-MM-dd and the creation time with six fraction
    digits (``creation_text`` supplies the text where the time is null);
    null columns are written as JSON null, not dropped.
    """
    created = creation_time_text(dt_geracao)
    if creation_text is not None:
        created = F.coalesce(created, creation_text)
    body = F.struct(
        cod_reserva.cast("string").alias("cod_reserva"),
        agencia.cast("string").alias("agencia"),
        F.date_format(dt_retirada, DATE_TEXT_FORMAT).alias("dt_retirada"),
        cod_grupo.cast("string").alias("cod_grupo"),
        created.alias("dt_geracao"),
        F.date_format(dt_devolucao, DATE_TEXT_FORMAT).alias("dt_devolucao"),
    )
    return F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8")


def header_text(headers: Column, name: str) -> Column:
    """UTF-8 text of the first header called exactly ``name``, or null."""
    matching = F.filter(headers, lambda h: h.getField("key") == F.lit(name))
    first = F.get(matching, 0)
    return payload_text(first.getField("value"))
