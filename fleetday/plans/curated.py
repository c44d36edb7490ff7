"""Tables made for others to build on: clean reservations for analysts, and the topic keyed by reservation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetday.operators.latest import latest_by
from fleetday.operators.messages import decode_envelope, rejected_messages, valid_messages
from fleetday.plans._job import job
from fleetday.plans.messages import DECODED_MESSAGES_SQL
from fleetday.plans.stage import STAGE_TIMESTAMP_BACKFILL_SQL, backfill_creation_time, interval_issue
from fleetday.schemas import KNOWN_GROUPS, STAGE_COLUMNS
from fleetday.session import scratch_path, stored
from fleetday.sources.tables import read_agencies, read_messages, read_stage

CODE_DIGITS = 10
SOURCE_COLUMNS = ["source_topic", "source_partition", "source_offset"]


def restored_code(code: Column) -> Column:
    """A shorter code of digits gets back the leading zeros that it lost as a number."""
    short = code.rlike(rf"\A[0-9]{{1,{CODE_DIGITS - 1}}}\z")
    return F.when(short, F.lpad(code, CODE_DIGITS, "0")).otherwise(code)


def plain_code(text: Column) -> Column:
    """An agency or group code without outer spaces and in capitals."""
    return F.translate(F.trim(text), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def current_rows(stage: DataFrame, messages: DataFrame) -> DataFrame:
    """The newest row of each restored code, and every row without a code.

    Equal creation times go to messages before stage rows, then to the later
    topic position, then as in ``repair_stage``.
    """
    nowhere = [F.lit(None).cast(t).alias(c) for c, t in (("partition", "int"), ("offset", "bigint"))]
    both = (backfill_creation_time(stage).select(F.lit(0).alias("sent"), *nowhere, *STAGE_COLUMNS)
            .unionByName(messages.select(F.lit(1).alias("sent"), "partition", "offset", *STAGE_COLUMNS))
            .withColumns({"cod_reserva": restored_code(F.col("cod_reserva")), "agencia": plain_code(F.col("agencia")),
                          "cod_grupo": plain_code(F.col("cod_grupo"))}))
    order = ["dt_geracao_f", "sent", "partition", "offset", "dt_devolucao", "dt_retirada", "agencia", "cod_grupo", "dt_geracao"]
    newest = latest_by(both.where("cod_reserva is not null"), "cod_reserva", order, STAGE_COLUMNS)
    return newest.unionByName(both.where("cod_reserva is null").select(*STAGE_COLUMNS))


@job
def curated_reservations(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One current, clean row per reservation, at a listed agency and in a known car group.

    Under ``target``, by default a fresh folder, ``set_aside`` holds all other rows
    with the first reason that applies, and ``quarantine`` the unusable messages.
    """
    target = target or scratch_path(spark, "curated")
    messages = read_messages(spark, data_dir)
    rejected_messages(messages).write.parquet(f"{target}/quarantine")
    listed = read_agencies(spark, data_dir).select(F.col("agency_code").alias("agencia"), F.lit(True).alias("listed"))
    reason = (F.when(F.col("cod_reserva").isNull(), F.lit("null_code"))
              .when(F.col("listed").isNull(), F.lit("unknown_agency"))
              .when(F.col("cod_grupo").isNull() | ~F.col("cod_grupo").isin(KNOWN_GROUPS), F.lit("unknown_group"))
              .otherwise(interval_issue()))
    rows = current_rows(read_stage(spark, data_dir), valid_messages(messages, keep_copies=True))
    judged = stored(rows.join(listed, "agencia", "left").select(*STAGE_COLUMNS, reason.alias("reason")), "judged-reservations")
    judged.where("reason is not null").write.parquet(f"{target}/set_aside")
    return judged.where("reason is null").select(*STAGE_COLUMNS)


@job
def topic_rekey(spark: SparkSession, data_dir: str, partitions: int = 3, target: str | None = None,
                name: str = "bookings.reservations.by-code") -> DataFrame:
    """Move the usable messages to a new topic in which a reservation's versions lie in order in one partition.

    The new topic lands in ``<target>/topic``, by default under a fresh folder, and each
    message there also tells its old position; unusable messages go to
    ``<target>/quarantine``.  Offsets come from one sort by range, so that a partition
    or a busy reservation is spread over many tasks.
    """
    target = target or scratch_path(spark, "rekeyed")
    messages = read_messages(spark, data_dir)
    rejected_messages(messages).write.parquet(f"{target}/quarantine")
    carried = ["timestamp", "timestampType", "headers", "payload"]
    usable = (decode_envelope(messages.withColumn("payload", F.col("value")), extra=carried, with_reason=True).where("reason is null")
              .select(F.encode("cod_reserva", "UTF-8").alias("key"), F.pmod(F.xxhash64("cod_reserva"), F.lit(partitions)).cast("int").alias("new"),
                      "dt_geracao_f", *[F.col(c.removeprefix("source_")).alias(c) for c in SOURCE_COLUMNS], *carried))
    order = ["new", "dt_geracao_f", "source_partition", "source_offset", "source_topic"]
    # Copies of a message are equal in all of the order, so they meet in one range.
    ranged = usable.repartitionByRange(*order).dropDuplicates(order).sortWithinPartitions(*order)
    placed = stored(ranged.withColumns({"range": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), "ranged-messages")

    earlier = Window.partitionBy("new").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("new", "range").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
              .select("new", "range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    moved = placed.join(starts, ["new", "range"]).select(
        "key", F.col("payload").alias("value"), F.lit(name).alias("topic"), F.col("new").alias("partition"),
        (F.col("place") + F.col("shift")).alias("offset"), "timestamp", "timestampType", "headers", *SOURCE_COLUMNS)
    moved.write.parquet(f"{target}/topic")
    return spark.read.schema(moved.schema).parquet(f"{target}/topic").select(*SOURCE_COLUMNS, "key", "value", "partition", "offset")


# DuckDB SQL restating the clean table; the tests run it on the same tables.
CURATED_RESERVATIONS_SQL = f"""
WITH u AS (
  SELECT 0 AS sent, NULL AS p, NULL AS o, * FROM ({STAGE_TIMESTAMP_BACKFILL_SQL})
  UNION ALL
  SELECT 1, "partition", "offset", {', '.join(STAGE_COLUMNS)} FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NULL),
c AS (SELECT * REPLACE (
        CASE WHEN regexp_full_match(cod_reserva, '[0-9]{{1,9}}') THEN lpad(cod_reserva, 10, '0') ELSE cod_reserva END AS cod_reserva,
        upper(trim(agencia, ' ')) AS agencia, upper(trim(cod_grupo, ' ')) AS cod_grupo) FROM u),
r AS (SELECT * FROM c WHERE cod_reserva IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY cod_reserva ORDER BY dt_geracao_f DESC NULLS LAST, sent DESC, p DESC, o DESC, dt_devolucao DESC NULLS LAST,
        dt_retirada DESC NULLS LAST, agencia DESC NULLS LAST, cod_grupo DESC NULLS LAST, dt_geracao DESC NULLS LAST) = 1)
SELECT {', '.join(STAGE_COLUMNS)} FROM r
WHERE agencia IN (SELECT agency_code FROM agencies) AND cod_grupo IN {tuple(KNOWN_GROUPS)}
  AND dt_devolucao - dt_retirada BETWEEN 1 AND 14
"""
