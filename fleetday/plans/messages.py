"""Jobs over the landed message topic: decoding, quality, delivery and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetday.functions.intervals import month_start, utc_day
from fleetday.functions.messages import header_text
from fleetday.operators import messages as msg
from fleetday.operators.latest import latest_by
from fleetday.operators.ranking import global_row_number
from fleetday.operators.latest import latest_per_key as latest_per_key_op
from fleetday.plans._job import job
from fleetday.schemas import POSITION_COLUMNS, STAGE_COLUMNS
from fleetday.session import checkpoint_root
from fleetday.sources.tables import read_messages, read_stage

# Lag above which a message counts as late, in seconds.
LATE_AFTER_SECONDS = 60
# Payloads above this size count as oversized, in bytes.
LARGE_PAYLOAD_BYTES = 1024
# Offsets are bucketed in runs of this length to look for gaps in parallel.
OFFSET_BUCKET = 1 << 20


def valid(spark: SparkSession, data_dir: str, extra: list[str] | None = None, keep_copies: bool = False) -> DataFrame:
    return msg.valid_messages(read_messages(spark, data_dir), extra=extra, keep_copies=keep_copies)


@job
def decode_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed messages decoded into typed stage rows, one per topic position."""
    return msg.decode_distinct(read_messages(spark, data_dir))


@job
def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable messages with the first reason that applies and their payload text."""
    return msg.rejected_messages(read_messages(spark, data_dir))


@job
def valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded rows of usable messages, one per topic position."""
    return valid(spark, data_dir)


@job
def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest valid version of each reservation code."""
    return latest_per_key_op(valid(spark, data_dir, keep_copies=True))


@job
def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and offset and time ranges per topic partition."""
    positions = read_messages(spark, data_dir).select(*POSITION_COLUMNS, "timestamp").distinct()
    return positions.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


@job
def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per reason and arrival day, with the day's total."""
    decoded = msg.decode_envelope(read_messages(spark, data_dir), extra=["timestamp"], with_reason=True)
    per_position = decoded.select(*POSITION_COLUMNS, utc_day(F.col("timestamp")).alias("day"), "reason").distinct()
    counts = per_position.groupBy("day", "reason").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("day"))
    return (counts.withColumn("total", total)
            .where(F.col("reason").isNotNull())
            .select("day", "reason", F.col("n").alias("rejected"), F.col("total").cast("bigint").alias("total"),
                    (F.col("n") / F.col("total")).alias("share")))


@job
def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical payloads stored at two or more topic positions.

    Payloads are grouped by a SHA-256 digest and length, so the shuffles carry
    digests, not payloads.  Each repeated payload is then fetched from its
    first position alone.
    """
    messages = read_messages(spark, data_dir).where(F.col("value").isNotNull() & (F.length("value") > 0))
    digest = F.sha2(F.col("value"), 256)
    positions = messages.select(*POSITION_COLUMNS, "timestamp", digest.alias("digest"),
                                F.octet_length("value").alias("size")).distinct()
    checkpoint_root(spark)
    # One row per repeated payload, used twice below: materialized once.
    repeated = (positions.groupBy("digest", "size")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.min("timestamp").alias("first_time"),
                     F.max("timestamp").alias("last_time"),
                     F.min(F.struct(*POSITION_COLUMNS)).alias("position"))
                .where(F.col("copies") >= 2)
                .select("position.*", "copies", "first_time", "last_time")
                .checkpoint())
    bodies = messages.join(repeated.select(*POSITION_COLUMNS), POSITION_COLUMNS, "left_semi")
    decoded = msg.decode_envelope(bodies, with_payload="all").dropDuplicates(POSITION_COLUMNS)
    return (decoded.join(repeated, POSITION_COLUMNS)
            .select("payload", "cod_reserva", "copies", "first_time", "last_time"))


@job
def payload_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload sizes per partition and arrival day."""
    size = F.coalesce(F.octet_length("value"), F.lit(0))
    positions = read_messages(spark, data_dir).select(
        *POSITION_COLUMNS, utc_day(F.col("timestamp")).alias("day"), size.alias("bytes")).distinct()
    return positions.groupBy("partition", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("bytes").cast("bigint").alias("total_bytes"),
        F.max("bytes").cast("int").alias("max_bytes"),
        F.count(F.when(F.col("bytes") > LARGE_PAYLOAD_BYTES, 1)).alias("over_1kb"),
    )


@job
def producer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and rejections per producer header and key presence."""
    envelope = read_messages(spark, data_dir).select(
        "*", header_text(F.col("headers"), "producer").alias("producer"), F.col("key").isNotNull().alias("keyed"))
    decoded = msg.decode_envelope(envelope, extra=["producer", "keyed"], with_reason=True)
    per_position = decoded.select(*POSITION_COLUMNS, "producer", "keyed",
                                  F.col("reason").isNotNull().alias("rejected")).distinct()
    return per_position.groupBy("producer", "keyed").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("rejected"), 1)).alias("rejected"),
    )


@job
def rejected_samples(spark: SparkSession, data_dir: str, per_reason: int = 5) -> DataFrame:
    """The first few rejected messages per reason, by partition and offset.

    The ``row_number() <= n`` filter lets Spark insert a partial per-task
    group limit before the shuffle, so each task sends at most ``n`` rows
    per reason.
    """
    rejected = msg.rejected_messages(read_messages(spark, data_dir))
    w = Window.partitionBy("reason").orderBy("partition", "offset", "topic")
    return (rejected.withColumn("n", F.row_number().over(w)).where(F.col("n") <= per_reason)
            .select("reason", "n", "topic", "partition", "offset", "payload"))


@job
def arrival_lag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag from creation to broker time per partition and arrival day."""
    rows = valid(spark, data_dir, extra=["timestamp"])
    lag = (F.unix_micros("timestamp") - F.unix_micros("dt_geracao_f")) / F.lit(1_000_000.0)
    return (rows.select("partition", utc_day(F.col("timestamp")).alias("day"), lag.alias("lag"))
            .groupBy("partition", "day").agg(
                F.count(F.lit(1)).alias("messages"),
                F.avg("lag").alias("avg_lag"),
                F.max("lag").alias("max_lag"),
                F.count(F.when(F.col("lag") > LATE_AFTER_SECONDS, 1)).alias("late")))


@job
def offset_gaps(spark: SparkSession, data_dir: str, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Runs of offsets missing between each partition's first and last offset."""
    return missing_runs(read_messages(spark, data_dir), bucket)


def missing_runs(messages: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Maximal runs of offsets that ``messages`` lacks, per topic and partition.

    Offsets are cut into fixed-size buckets so the ordering work is spread
    over (topic, partition, bucket) rather than one task per topic
    partition.  One ordered pass keeps only gap starts and each bucket's
    first and last offset; that small table is materialized, and gaps that
    cross bucket borders are found on it.
    """
    offsets = (messages.select("topic", "partition", "offset").distinct()
               .withColumn("bucket", F.floor(F.col("offset") / F.lit(bucket))))
    in_bucket = Window.partitionBy("topic", "partition", "bucket").orderBy("offset")
    marked = (offsets.withColumn("next_offset", F.lead("offset").over(in_bucket))
              .withColumn("prev_offset", F.lag("offset").over(in_bucket)))
    checkpoint_root(messages.sparkSession)
    candidates = marked.where(F.col("next_offset").isNull() | F.col("prev_offset").isNull()
                              | (F.col("next_offset") > F.col("offset") + 1)).checkpoint()
    inner = (candidates.where(F.col("next_offset") > F.col("offset") + 1)
             .select("topic", "partition", "offset", "next_offset"))
    edges = candidates.groupBy("topic", "partition", "bucket").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    edge_w = Window.partitionBy("topic", "partition").orderBy("bucket")
    across = (edges.withColumn("next_lo", F.lead("lo").over(edge_w))
              .where(F.col("next_lo") > F.col("hi") + 1)
              .select("topic", "partition", F.col("hi").alias("offset"), F.col("next_lo").alias("next_offset")))
    gaps = inner.unionByName(across)
    return gaps.select("topic", "partition",
                       (F.col("offset") + 1).alias("gap_start"),
                       (F.col("next_offset") - 1).alias("gap_end"),
                       (F.col("next_offset") - F.col("offset") - 1).alias("missing"))


@job
def message_share_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages per agency, their share and rank, to spot hot keys."""
    checkpoint_root(spark)
    # One row per agency, read three times below: materialized once.
    counts = valid(spark, data_dir).groupBy("agencia").agg(F.count(F.lit(1)).alias("messages")).checkpoint()
    total = counts.agg(F.sum("messages").alias("t")).first()["t"]
    ranked = global_row_number(counts, [F.col("messages").desc(), F.col("agencia").asc_nulls_first()], "rank")
    return ranked.select("agencia", "messages",
                         (F.col("messages") / F.lit(total).cast("double")).alias("share"), "rank")


@job
def approx_distinct_codes(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct reservations changed per agency and month.

    Uses mergeable HLL sketches (exact coupon lists while a group is small,
    about 1% relative error with 2^14 registers beyond), combined map-side.
    """
    rows = valid(spark, data_dir, keep_copies=True)
    return (rows.select("agencia", month_start(utc_day(F.col("dt_geracao_f"))).alias("month"), "cod_reserva")
            .groupBy("agencia", "month")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("cod_reserva", lg_k)).alias("codes")))


def change_counts(valid_rows: DataFrame) -> DataFrame:
    return valid_rows.groupBy("cod_reserva").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("agencia", "dt_retirada", "cod_grupo", "dt_geracao_f", "dt_devolucao").alias("versions"),
        F.min("dt_geracao_f").alias("first_created"),
        F.max("dt_geracao_f").alias("last_created"),
    )


@job
def change_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages and distinct versions per code, with first and last creation time."""
    return change_counts(valid(spark, data_dir))


@job
def top_changed_reservations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` codes with the most valid messages (ties to the smaller code)."""
    order = [F.col("messages").desc(), F.col("cod_reserva").asc()]
    top = change_counts(valid(spark, data_dir)).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "cod_reserva", "messages", "versions")


@job
def out_of_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages that arrived after a newer version of the same code.

    The running maximum of creation time in arrival order is computed in two
    levels so that a hot code is split by arrival hour: a running maximum
    within each (code, hour), and a prefix maximum over the small per-(code,
    hour) table for everything that arrived in earlier hours.
    """
    checkpoint_root(spark)
    # The decoded rows feed two branches; materializing them avoids a second decode.
    rows = (valid(spark, data_dir, extra=["timestamp"])
            .select("cod_reserva", "dt_geracao_f", *POSITION_COLUMNS, "timestamp")
            .withColumn("_arrival_hour", F.date_trunc("hour", F.col("timestamp")))
            .checkpoint())
    arrival = ["timestamp", "partition", "offset", "topic"]
    in_hour = (Window.partitionBy("cod_reserva", "_arrival_hour").orderBy(*arrival)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = rows.withColumn("newer_this_hour", F.max("dt_geracao_f").over(in_hour))
    per_hour = rows.groupBy("cod_reserva", "_arrival_hour").agg(F.max("dt_geracao_f").alias("hour_max"))
    before = (Window.partitionBy("cod_reserva").orderBy("_arrival_hour")
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier_hours = per_hour.withColumn("newer_before", F.max("hour_max").over(before)).drop("hour_max")
    joined = local.join(earlier_hours, ["cod_reserva", "_arrival_hour"])
    newer = F.greatest(F.col("newer_this_hour"), F.col("newer_before"))
    return (joined.withColumn("newer_created", newer)
            .where(F.col("newer_created") > F.col("dt_geracao_f"))
            .select(*POSITION_COLUMNS, "cod_reserva", "dt_geracao_f", "timestamp", "newer_created"))


@job
def reservation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history of every code with validity intervals in creation time.

    Resent copies collapse into one version, represented by its smallest
    (partition, offset).  Versions are numbered in two levels so a code with
    a very long history is split by creation day: a row number within each
    (code, day), offset by a prefix sum over the small per-(code, day)
    table; the next version of a day's last row is the first of the next
    day that has one.
    """
    rows = valid(spark, data_dir, keep_copies=True)
    checkpoint_root(spark)
    # The versions feed two branches; materializing them avoids a second decode.
    versions = (rows.groupBy(*STAGE_COLUMNS).agg(F.min(F.struct("partition", "offset")).alias("_pos"))
                .withColumn("_day", utc_day(F.col("dt_geracao_f")))
                .checkpoint())
    order = ["dt_geracao_f", "_pos"]
    in_day = Window.partitionBy("cod_reserva", "_day").orderBy(*order)
    local = (versions.withColumn("_n", F.row_number().over(in_day))
             .withColumn("_next", F.lead("dt_geracao_f").over(in_day)))
    days = versions.groupBy("cod_reserva", "_day").agg(
        F.count(F.lit(1)).alias("_count"), F.min("dt_geracao_f").alias("_first"))
    by_day = Window.partitionBy("cod_reserva").orderBy("_day")
    days = (days
              .withColumn("_before", F.coalesce(
                  F.sum("_count").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("_next_day_first", F.lead("_first").over(by_day))
              .select("cod_reserva", "_day", "_before", "_next_day_first"))
    joined = local.join(days, ["cod_reserva", "_day"])
    return joined.select(
        *STAGE_COLUMNS,
        (F.col("_before") + F.col("_n")).cast("int").alias("version"),
        F.col("dt_geracao_f").alias("valid_from"),
        F.coalesce(F.col("_next"), F.col("_next_day_first")).alias("valid_to"),
        F.col("_pos.partition").alias("partition"),
        F.col("_pos.offset").alias("offset"),
    )


@job
def daily_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """New reservations per agency and creation day: codes with no stage row."""
    rows = valid(spark, data_dir, keep_copies=True)
    stage_codes = read_stage(spark, data_dir).select("cod_reserva").where(F.col("cod_reserva").isNotNull()).distinct()
    first = latest_by(
        rows.select("cod_reserva", "agencia",
                        F.negative(F.unix_micros("dt_geracao_f")).alias("_t"),
                        F.negative(F.col("partition")).alias("_p"),
                        F.negative(F.col("offset")).alias("_o"),
                        "dt_geracao_f"),
        "cod_reserva", ["_t", "_p", "_o"], ["cod_reserva", "agencia", "dt_geracao_f", "_t", "_p", "_o"])
    return (first.join(stage_codes, "cod_reserva", "left_anti").select("agencia", utc_day(F.col("dt_geracao_f")).alias("day"))
            .groupBy("agencia", "day").agg(F.count(F.lit(1)).alias("bookings")))


# DuckDB SQL restating the message jobs over a view named reservation_messages;
# the tests run it against the same tables and compare results.  Payload text
# is decoded as UTF-8; the rare payload with invalid bytes is parsed from its
# escaped form, which yields the same fields.
DECODED_MESSAGES_SQL = r"""
WITH env AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM reservation_messages
), txt AS (
  SELECT *, CASE WHEN value IS NOT NULL
                 THEN coalesce(try(decode(value)),
                               replace(replace(CAST(value AS VARCHAR), '\x22', '"'), '\x', '?x')) END AS t
  FROM env
), flag AS (
  SELECT *, CASE WHEN t IS NULL OR t = '' OR NOT coalesce(json_valid(t), false) THEN true
                 ELSE json_type(t) <> 'OBJECT' END AS bad
  FROM txt
), raw AS (
  SELECT topic, "partition", "offset", "timestamp", value, t, bad,
         CASE WHEN NOT bad THEN json_extract_string(t, '$.cod_reserva') END AS cod_reserva,
         CASE WHEN NOT bad THEN json_extract_string(t, '$.agencia') END AS agencia,
         CASE WHEN NOT bad THEN json_extract_string(t, '$.dt_retirada') END AS r_retirada,
         CASE WHEN NOT bad THEN json_extract_string(t, '$.cod_grupo') END AS cod_grupo,
         CASE WHEN NOT bad THEN json_extract_string(t, '$.dt_geracao') END AS dt_geracao,
         CASE WHEN NOT bad THEN json_extract_string(t, '$.dt_devolucao') END AS r_devolucao
  FROM flag
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(r_retirada, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(r_retirada, '%Y-%m-%d') AS DATE) END AS dt_retirada,
    CASE WHEN regexp_full_match(r_devolucao, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(r_devolucao, '%Y-%m-%d') AS DATE) END AS dt_devolucao,
    CASE WHEN regexp_full_match(dt_geracao, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{6})?')
         THEN timezone('UTC', try_strptime(dt_geracao, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']))
    END AS dt_geracao_f
  FROM raw
)
SELECT topic, "partition", "offset", "timestamp", value, t AS payload, cod_reserva, agencia, dt_retirada, cod_grupo,
       dt_geracao_f, dt_devolucao, dt_geracao,
       CASE WHEN bad THEN 'malformed_json'
            WHEN cod_reserva IS NULL OR agencia IS NULL OR r_retirada IS NULL OR cod_grupo IS NULL
              OR dt_geracao IS NULL OR r_devolucao IS NULL THEN 'missing_field'
            WHEN dt_retirada IS NULL OR dt_devolucao IS NULL THEN 'bad_date'
            WHEN dt_geracao_f IS NULL THEN 'bad_timestamp' END AS reason
FROM typed
"""

DECODE_RESERVATIONS_SQL = f"""
SELECT topic, "partition", "offset", cod_reserva, agencia, dt_retirada, cod_grupo, dt_geracao_f,
       dt_devolucao, dt_geracao
FROM ({DECODED_MESSAGES_SQL})
"""

REJECTED_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", payload, reason FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NOT NULL
"""

VALID_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", cod_reserva, agencia, dt_retirada, cod_grupo, dt_geracao_f,
       dt_devolucao, dt_geracao
FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NULL
"""

LATEST_PER_KEY_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY cod_reserva
                               ORDER BY dt_geracao_f DESC, "partition" DESC, "offset" DESC) AS rn
  FROM ({VALID_MESSAGES_SQL}))
WHERE rn = 1
"""

DELIVERY_SUMMARY_SQL = """
SELECT topic, "partition", count(DISTINCT "offset") AS messages, min("offset") AS first_offset,
       max("offset") AS last_offset, min("timestamp") AS first_time, max("timestamp") AS last_time
FROM reservation_messages GROUP BY topic, "partition"
"""

REJECTION_SUMMARY_SQL = f"""
WITH d AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, reason FROM ({DECODED_MESSAGES_SQL})),
t AS (SELECT day, count(*) AS total FROM d GROUP BY day)
SELECT d.day, d.reason, count(*) AS rejected, t.total, count(*) / t.total AS share
FROM d JOIN t USING (day) WHERE d.reason IS NOT NULL GROUP BY d.day, d.reason, t.total
"""

PAYLOAD_SIZE_STATS_SQL = """
WITH e AS (SELECT DISTINCT topic, "partition", "offset", CAST(timezone('UTC', "timestamp") AS DATE) AS day,
                  coalesce(octet_length(value), 0) AS bytes FROM reservation_messages)
SELECT "partition", day, count(*) AS messages, sum(bytes) AS total_bytes, CAST(max(bytes) AS INTEGER) AS max_bytes,
       count(*) FILTER (WHERE bytes > 1024) AS over_1kb
FROM e GROUP BY ALL
"""

ARRIVAL_LAG_SUMMARY_SQL = f"""
WITH v AS (SELECT "partition", CAST(timezone('UTC', "timestamp") AS DATE) AS day,
                  (epoch_us("timestamp") - epoch_us(dt_geracao_f)) / 1e6 AS lag
           FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NULL)
SELECT "partition", day, count(*) AS messages, avg(lag) AS avg_lag, max(lag) AS max_lag,
       count(*) FILTER (WHERE lag > 60) AS late
FROM v GROUP BY ALL
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM reservation_messages),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
"""

MESSAGE_SHARE_BY_AGENCY_SQL = f"""
WITH c AS (SELECT agencia, count(*) AS messages FROM ({VALID_MESSAGES_SQL}) GROUP BY agencia)
SELECT agencia, messages, messages / sum(messages) OVER () AS share,
       CAST(row_number() OVER (ORDER BY messages DESC, agencia ASC) AS INTEGER) AS rank
FROM c
"""

CHANGE_FREQUENCY_SQL = f"""
SELECT cod_reserva, count(*) AS messages,
       count(DISTINCT (agencia, dt_retirada, cod_grupo, dt_geracao_f, dt_devolucao)) AS versions,
       min(dt_geracao_f) AS first_created, max(dt_geracao_f) AS last_created
FROM ({VALID_MESSAGES_SQL}) GROUP BY cod_reserva
"""

TOP_CHANGED_RESERVATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY messages DESC, cod_reserva) AS INTEGER) AS rank, cod_reserva,
       messages, versions
FROM ({CHANGE_FREQUENCY_SQL}) ORDER BY messages DESC, cod_reserva LIMIT 20
"""

OUT_OF_ORDER_MESSAGES_SQL = f"""
WITH v AS (SELECT * FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NULL),
m AS (SELECT *, max(dt_geracao_f) OVER (PARTITION BY cod_reserva ORDER BY "timestamp", "partition", "offset", topic
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_created
      FROM v)
SELECT topic, "partition", "offset", cod_reserva, dt_geracao_f, "timestamp", newer_created
FROM m WHERE newer_created > dt_geracao_f
"""

RESERVATION_HISTORY_SQL = f"""
WITH v AS ({VALID_MESSAGES_SQL}),
g AS (SELECT cod_reserva, agencia, dt_retirada, cod_grupo, dt_geracao_f, dt_devolucao, dt_geracao,
             min(("partition", "offset")) AS pos
      FROM v GROUP BY ALL)
SELECT cod_reserva, agencia, dt_retirada, cod_grupo, dt_geracao_f, dt_devolucao, dt_geracao,
       CAST(row_number() OVER w AS INTEGER) AS version, dt_geracao_f AS valid_from,
       lead(dt_geracao_f) OVER w AS valid_to, pos[1] AS "partition", pos[2] AS "offset"
FROM g WINDOW w AS (PARTITION BY cod_reserva ORDER BY dt_geracao_f, pos)
"""

DAILY_BOOKINGS_SQL = f"""
WITH v AS ({VALID_MESSAGES_SQL}),
n AS (SELECT * FROM v WHERE cod_reserva NOT IN (SELECT cod_reserva FROM stage_reservations
                                                 WHERE cod_reserva IS NOT NULL)),
f AS (SELECT *, row_number() OVER (PARTITION BY cod_reserva ORDER BY dt_geracao_f, "partition", "offset") AS rn
      FROM n)
SELECT agencia, CAST(timezone('UTC', dt_geracao_f) AS DATE) AS day, count(*) AS bookings
FROM f WHERE rn = 1 GROUP BY ALL
"""

PRODUCER_MIX_SQL = f"""
WITH h AS (SELECT DISTINCT topic, "partition", "offset",
                  decode(list_filter(headers, lambda x: x.key = 'producer')[1].value) AS producer,
                  key IS NOT NULL AS keyed
           FROM reservation_messages),
d AS ({DECODED_MESSAGES_SQL})
SELECT h.producer, h.keyed, count(*) AS messages, count(*) FILTER (WHERE d.reason IS NOT NULL) AS rejected
FROM h JOIN d USING (topic, "partition", "offset") GROUP BY ALL
"""

REJECTED_SAMPLES_SQL = f"""
SELECT reason, CAST(n AS INTEGER) AS n, topic, "partition", "offset", payload FROM (
  SELECT *, row_number() OVER (PARTITION BY reason ORDER BY "partition", "offset", topic) AS n
  FROM ({REJECTED_MESSAGES_SQL}))
WHERE n <= 5
"""

DECODED_APPEND_SQL = f"""
SELECT cod_reserva, agencia, dt_retirada, cod_grupo, dt_geracao_f, dt_devolucao, dt_geracao,
       topic, "partition", "offset"
FROM ({DECODED_MESSAGES_SQL})
"""

ENVELOPE_DEDUP_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") * FROM reservation_messages
"""

WINDOWED_MESSAGE_COUNTS_SQL = f"""
SELECT CAST(date_trunc('hour', timezone('UTC', "timestamp")) AS TIMESTAMP) AS window_start,
       CASE WHEN reason IS NULL THEN agencia END AS agencia,
       count(*) FILTER (WHERE reason IS NULL) AS valid, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM ({DECODED_MESSAGES_SQL}) GROUP BY ALL
"""

DUPLICATE_PAYLOADS_SQL = f"""
WITH d AS (SELECT * FROM ({DECODED_MESSAGES_SQL}) WHERE value IS NOT NULL AND octet_length(value) > 0),
g AS (SELECT value, count(*) AS copies, min("timestamp") AS first_time, max("timestamp") AS last_time
      FROM d GROUP BY value HAVING count(*) >= 2),
one AS (SELECT DISTINCT value, payload, cod_reserva FROM d)
SELECT one.payload, one.cod_reserva, g.copies, g.first_time, g.last_time FROM g JOIN one USING (value)
"""
