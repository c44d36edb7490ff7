"""Batch access to stored tables.

Tables are addressed by path; a folder of inputs holds one ``<name>.parquet``
per table.  Readers take the stored schema and only cast where a column must
have a fixed type (timestamps stored without zone are read as instants).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetday.schemas import ENVELOPE_SCHEMA, STAGE_COLUMNS, STAGE_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _as_instant(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast zone-less timestamp columns to instants (the session zone is UTC)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name in columns:
        if isinstance(fields.get(name), T.TimestampNTZType):
            df = df.withColumn(name, F.col(name).cast(T.TimestampType()))
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def stage_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan the current stage table by path, in stage column order."""
    df = spark.read.format(fmt).load(path)
    df = _as_instant(df, ["dt_geracao_f"])
    return df.select(*[F.col(c).cast(STAGE_SCHEMA[c].dataType).alias(c) for c in STAGE_COLUMNS])


def read_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_scan(spark, table_path(data_dir, "stage_reservations"))


def read_messages(spark: SparkSession, data_dir: str, name: str = "reservation_messages") -> DataFrame:
    """A landing of the topic with the fixed envelope schema."""
    return envelope_rows(read_table(spark, data_dir, name))


def envelope_rows(df: DataFrame) -> DataFrame:
    df = _as_instant(df, ["timestamp"])
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENVELOPE_SCHEMA.fields])


def read_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _as_instant(read_table(spark, data_dir, "booking_batches"), ["dt_geracao"])


def read_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "agencies")


def sql_on_path(spark: SparkSession, sql_template: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Run SQL over a stored table addressed by path.

    ``sql_template`` names the table as ``{table}``; it is replaced with
    ``<fmt>.`<path>```, Spark's syntax for querying files directly.
    """
    return spark.sql(sql_template.format(table=f"{fmt}.`{path}`"))


def write_parquet_overwrite(df: DataFrame, uri: str) -> None:
    """Write Parquet to a URI, replacing whatever is there."""
    df.write.mode("overwrite").format("parquet").save(uri)
