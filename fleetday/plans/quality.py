"""Checks of what comes in: codes outside the agency list or the car groups, rentals
that run past an agency's closing date, and the JSON fields that producers send."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetday.functions.intervals import rents_days
from fleetday.functions.messages import payload_members, payload_text
from fleetday.operators.messages import valid_messages
from fleetday.plans._job import job
from fleetday.plans.messages import DECODED_MESSAGES_SQL, VALID_MESSAGES_SQL
from fleetday.schemas import KNOWN_GROUPS, PAYLOAD_FIELDS, POSITION_COLUMNS, STAGE_COLUMNS
from fleetday.session import setting, stored
from fleetday.sources.tables import read_agencies, read_messages, read_stage


def value_counts(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Rows per value of ``column`` in the stage table and in the valid messages."""
    stage = read_stage(spark, data_dir).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    msgs = valid_messages(read_messages(spark, data_dir)).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return (stage.select(F.lit("stage").alias("source"), column, "rows")
            .unionByName(msgs.select(F.lit("messages").alias("source"), column, "rows")))


@job
def agency_code_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency values in stage rows and valid messages that are not a listed code.

    Values are counted first, so only the distinct values meet the agency list.
    """
    counts = value_counts(spark, data_dir, "agencia")
    codes = read_agencies(spark, data_dir).select(F.col("agency_code")).distinct()
    unknown = counts.join(codes.withColumnRenamed("agency_code", "agencia"), "agencia", "left_anti")
    cleaned = unknown.withColumn("_clean", F.upper(F.trim(F.col("agencia"))))
    known = codes.select(F.col("agency_code").alias("_clean"), F.lit(True).alias("_known"))
    flagged = cleaned.join(known, "_clean", "left")
    return flagged.select("source", "agencia", "rows",
                          F.coalesce(F.col("_known"), F.lit(False)).alias("trimmed_upper_known"))


@job
def group_code_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car-group values in stage rows and valid messages outside the seven groups."""
    counts = value_counts(spark, data_dir, "cod_grupo")
    known = F.col("cod_grupo").isin(*KNOWN_GROUPS)
    return counts.where(F.col("cod_grupo").isNull() | ~known).select("source", "cod_grupo", "rows")


@job
def closed_agency_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage rows renting days at an agency on or after its closing date."""
    closed = (read_agencies(spark, data_dir).where(F.col("closed_on").isNotNull())
              .select(F.col("agency_code").alias("agencia"), "closed_on"))
    rows = read_stage(spark, data_dir).join(closed, "agencia", "inner")
    rows = rows.where(rents_days(F.col("dt_retirada"), F.col("dt_devolucao")))
    first_day = F.greatest(F.col("dt_retirada"), F.col("closed_on"))
    after = F.datediff(F.col("dt_devolucao"), first_day)
    return (rows.withColumn("days_after_close", after.cast("int"))
            .where(F.col("days_after_close") > 0)
            .select(*STAGE_COLUMNS, "closed_on", "days_after_close"))


@job
def payload_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which JSON fields the messages carry, as which type, how often and since when.

    An expected field that a message lacks counts with the type ``absent``.
    Each message is first cut down to its distinct fields and types.  Few such
    shapes exist, so they are counted instead of the single fields.  Messages that
    are not one object have a null shape, which the last step leaves out: a filter
    before it would parse every payload again.
    """
    texts = read_messages(spark, data_dir).select(*POSITION_COLUMNS, "timestamp", payload_text(F.col("value")).alias("text"))
    shape = F.array_sort(F.array_distinct(payload_members(F.col("text"))))
    shapes = (texts.select(*POSITION_COLUMNS, "timestamp", shape.alias("shape")).distinct()
              .groupBy("shape").agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")))
    absent = F.array_except(F.array(*[F.lit(f) for f in PAYLOAD_FIELDS]), F.transform("shape", lambda m: m["field"]))
    with_absent = F.concat("shape", F.transform(absent, lambda f: F.struct(f.alias("field"), F.lit("absent").alias("type"))))
    report = (shapes.select(F.explode(with_absent).alias("m"), "n", "first", "last").groupBy("m.field", "m.type")
              .agg(F.sum("n").alias("messages"), F.min("first").alias("first_time"), F.max("last").alias("last_time"))
              .withColumn("expected", F.col("field").isin(PAYLOAD_FIELDS)))
    with setting(spark, "spark.sql.variant.allowDuplicateKeys", "true"):
        return stored(report, "payload-fields")


# DuckDB SQL restating the checks over views of the same tables; the tests
# run it and compare.
AGENCY_CODE_ANOMALIES_SQL = f"""
WITH c AS (SELECT 'stage' AS source, agencia, count(*) AS rows FROM stage_reservations GROUP BY agencia
           UNION ALL
           SELECT 'messages', agencia, count(*) FROM ({VALID_MESSAGES_SQL}) GROUP BY agencia)
SELECT source, agencia, rows,
       coalesce(upper(trim(agencia)) IN (SELECT agency_code FROM agencies), false) AS trimmed_upper_known
FROM c WHERE agencia IS NULL OR agencia NOT IN (SELECT agency_code FROM agencies)
"""

GROUP_CODE_ANOMALIES_SQL = f"""
WITH c AS (SELECT 'stage' AS source, cod_grupo, count(*) AS rows FROM stage_reservations GROUP BY cod_grupo
           UNION ALL
           SELECT 'messages', cod_grupo, count(*) FROM ({VALID_MESSAGES_SQL}) GROUP BY cod_grupo)
SELECT source, cod_grupo, rows FROM c
WHERE cod_grupo IS NULL OR cod_grupo NOT IN ('A', 'B', 'C', 'F', 'FX', 'GC', 'GX')
"""

CLOSED_AGENCY_RENTALS_SQL = """
SELECT * FROM (
  SELECT s.*, a.closed_on,
         CAST(date_diff('day', greatest(s.dt_retirada, a.closed_on), s.dt_devolucao) AS INTEGER) AS days_after_close
  FROM stage_reservations s JOIN agencies a ON s.agencia = a.agency_code
  WHERE a.closed_on IS NOT NULL AND s.dt_retirada IS NOT NULL)
WHERE days_after_close > 0
"""

PAYLOAD_SCHEMA_REPORT_SQL = f"""
WITH d AS (SELECT row_number() OVER () AS id, "timestamp" AS t, payload
           FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS DISTINCT FROM 'malformed_json'),
m AS (SELECT DISTINCT d.id, t, j.key AS field,
             CASE j.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                         WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS type
      FROM d, json_each(d.payload) j),
e AS (SELECT unnest({PAYLOAD_FIELDS}) AS field),
a AS (SELECT id, t, field, 'absent' AS type FROM d, e WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.id = d.id AND m.field = e.field))
SELECT field, type, count(*) AS messages, min(t) AS first_time, max(t) AS last_time, field IN (FROM e) AS expected
FROM (FROM m UNION ALL FROM a) GROUP BY field, type
"""
