"""Streaming jobs over the reservation topic.

They read the landed topic in a folder of tables, or another ``Topic`` if given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetday.operators.messages import decode_envelope
from fleetday.operators.occupancy import daily_occupancy
from fleetday.plans._job import job
from fleetday.schemas import ENVELOPE_SCHEMA, POSITION_COLUMNS, STAGE_COLUMNS
from fleetday.session import scratch_path
from fleetday.sources.files import path_exists
from fleetday.sources.tables import table_path
from fleetday.sources.topic import Topic
from fleetday.streaming.ingest import (IngestLayout, finish, read_batches, record_positions, run_ingest, unseen_positions,
                                       write_batch_partition)

WINDOW_COUNTS = "window_start timestamp, agencia string, valid long, rejected long"


def landed_topic(data_dir: str, max_files_per_trigger: int | None = None) -> Topic:
    """The landed topic, whether it is one file or a folder to which files are added."""
    return Topic(landings=(table_path(data_dir, "reservation_messages"),), max_per_trigger=max_files_per_trigger)


def _ingested(spark: SparkSession, data_dir: str, topic: Topic | None, root: str, **options) -> DataFrame:
    source = (topic or landed_topic(data_dir)).stream(spark)
    return run_ingest(spark, source, root, table_path(data_dir, "stage_reservations"), **options)


@job
def stream_ingest_upsert(spark: SparkSession, data_dir: str, root: str | None = None, run_seconds: float = 600,
                         topic: Topic | None = None, stage_format: str = "parquet") -> DataFrame:
    """Stream the topic into the stage table, later micro-batch wins; returns the final table."""
    return _ingested(spark, data_dir, topic, root or scratch_path(spark, "ingest"), run_seconds=run_seconds,
                     stage_format=stage_format)


@job
def stream_event_time_upsert(spark: SparkSession, data_dir: str, root: str | None = None, run_seconds: float = 600,
                             topic: Topic | None = None, stage_format: str = "parquet") -> DataFrame:
    """Stream upsert in which the latest creation time wins, whatever batch it arrives in."""
    return _ingested(spark, data_dir, topic, root or scratch_path(spark, "ingest-event-time"), policy="event_time",
                     run_seconds=run_seconds, stage_format=stage_format)


@job
def stream_occupancy(spark: SparkSession, data_dir: str, root: str | None = None, run_seconds: float = 600,
                     topic: Topic | None = None) -> DataFrame:
    """Occupancy refreshed after every ingest micro-batch; returns the latest one."""
    root = root or scratch_path(spark, "ingest-occupancy")
    stage = _ingested(spark, data_dir, topic, root, publish_occupancy=True, run_seconds=run_seconds)
    published = IngestLayout(root).occupancy
    return spark.read.parquet(published) if path_exists(spark, published) else daily_occupancy(stage)


@job
def stream_bounded_run(spark: SparkSession, data_dir: str, root: str | None = None, run_seconds: float = 60,
                       trigger: str = "1 second", stop_session: bool = False, topic: Topic | None = None) -> DataFrame:
    """Ingest for ``run_seconds``, whether or not messages keep arriving, then stop the query.

    The micro-batch in progress at the end is finished.  With ``stop_session``
    the Spark session is stopped as well (the command-line use); the returned
    DataFrame is then not usable.
    """
    result = _ingested(spark, data_dir, topic, root or scratch_path(spark, "ingest-bounded"), run_seconds=run_seconds,
                       processing_time=trigger)
    if stop_session:
        spark.stop()
    return result


def _run_once(spark: SparkSession, topic: Topic, root: str, rows_of: Callable[[DataFrame], DataFrame],
              write: Callable[[DataFrame, int], None]) -> None:
    """Read the backlog once; ``write`` gets what ``rows_of`` makes of each batch, each topic position once over all runs."""
    applied = f"{root}/applied_positions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = unseen_positions(spark, rows_of(batch), applied, batch_id).persist()
        try:
            if not rows.isEmpty():
                record_positions(rows, applied, batch_id)
                write(rows, batch_id)
        finally:
            rows.unpersist()

    finish(topic.stream(spark).writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/_checkpoint")
           .trigger(availableNow=True).start())


@job
def stream_append_once(spark: SparkSession, data_dir: str, target: str | None = None, topic: Topic | None = None) -> DataFrame:
    """Append the decoded backlog (not validated) once, with its own checkpoint, then stop.

    Copies of a topic position are appended once, also across runs.
    """
    target = target or scratch_path(spark, "append-once")
    _run_once(spark, topic or landed_topic(data_dir), target, lambda batch: decode_envelope(batch).distinct(),
              lambda rows, batch_id: write_batch_partition(rows, f"{target}/table", batch_id))
    columns = decode_envelope(spark.createDataFrame([], ENVELOPE_SCHEMA)).select(*STAGE_COLUMNS, *POSITION_COLUMNS)
    return read_batches(spark, f"{target}/table", _declared(columns)).drop("batch_id")


@job
def envelope_dedup_stream(spark: SparkSession, data_dir: str, target: str | None = None, topic: Topic | None = None) -> DataFrame:
    """Stream the topic into a clean copy holding each topic position once."""
    target = target or scratch_path(spark, "envelope-dedup")
    columns = [f.name for f in ENVELOPE_SCHEMA.fields]
    _run_once(spark, topic or landed_topic(data_dir), target,
              lambda batch: batch.select(*columns).dropDuplicates(POSITION_COLUMNS),
              lambda rows, batch_id: write_batch_partition(rows, f"{target}/table", batch_id))
    return read_batches(spark, f"{target}/table", _declared(spark.createDataFrame([], ENVELOPE_SCHEMA))).drop("batch_id")


def _declared(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def window_counts(rows: DataFrame) -> DataFrame:
    """Valid and rejected messages per hour of broker time and agency; rejected ones have none."""
    ok = F.col("reason").isNull()
    return rows.groupBy(F.date_trunc("hour", "timestamp").alias("window_start"), F.when(ok, F.col("agencia")).alias("agencia")).agg(
        F.count_if(ok).alias("valid"), F.count_if(~ok).alias("rejected"))


@job
def stream_windowed_message_counts(spark: SparkSession, data_dir: str, root: str | None = None,
                                   topic: Topic | None = None) -> DataFrame:
    """Valid and rejected messages per agency in hourly windows of broker time, as a stream.

    Each micro-batch adds its own counts, which are summed up on reading, so late
    messages still count and copies of a position count once.
    """
    root = root or scratch_path(spark, "window-counts")
    decode = lambda batch: decode_envelope(batch, extra=["timestamp"], with_reason=True).select(
        *POSITION_COLUMNS, "timestamp", "agencia", "reason").distinct()
    _run_once(spark, topic or landed_topic(data_dir), root, decode,
              lambda rows, batch_id: write_batch_partition(window_counts(rows), f"{root}/counts", batch_id))
    return read_batches(spark, f"{root}/counts", WINDOW_COUNTS).groupBy("window_start", "agencia").agg(
        F.sum("valid").alias("valid"), F.sum("rejected").alias("rejected"))
