"""Session settings the jobs rely on, and shared scratch space.

Wire timestamps carry no zone and are read as UTC, and every "day" in the
reports is a UTC calendar day, so jobs pin the session zone to UTC.

Jobs that write intermediate or result tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a real
cluster).  Only when that setting is missing do they use a folder under the
session's warehouse, which executors can reach as well.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Rows in a batch of whole documents.
BATCH_ROWS = 500
#: Folders that ``stored`` has written since the innermost ``settled`` call began.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def use_utc(spark: SparkSession) -> None:
    """Make UTC the session time zone (parsing and day boundaries use it)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def short_batches(spark: SparkSession) -> None:
    """Send rows to Python, and take them back, in batches of ``BATCH_ROWS`` at most, from now on in the session.

    Each task holds a batch several times over, in the JVM and in Python, and a
    batch of Spark's usual 10,000 rows can have hundreds of megabytes of text.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    # Zero or less means no limit.
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registering one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/fleetday-checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/fleetday/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Within this block, the session setting ``key`` is ``value``; for queries that also run within it."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def brief_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, Spark deletes a query's shuffle files when the query ends, not when memory is next tidied."""
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def stored(df: DataFrame, label: str, by: str | None = None) -> DataFrame:
    """Write ``df`` once under the checkpoint root and read it back.

    Cuts the lineage and fixes the rows: later uses neither recompute the
    input nor depend on the executors that made it.  With ``by``, later filters on
    that column read only the files they need.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.partitionBy(*[by] if by else []).parquet(path)
    if (made := _on_the_way.get()) is not None:
        made.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(make: Callable[[], DataFrame | tuple[DataFrame, ...]], label: str) -> DataFrame | tuple[DataFrame, ...]:
    """Store what ``make()`` returns, one frame or several, then remove the tables that it stored on the way.

    The result must be all that is used afterwards: frames that ``make`` built
    and kept elsewhere may read tables that are gone.
    """
    made: list[str] = []
    outer = _on_the_way.set(made)
    try:
        results = make()
        frames = results if isinstance(results, tuple) else (results,)
        kept = tuple(stored(frame, label) for frame in frames)
    finally:
        _on_the_way.reset(outer)
    if (around := _on_the_way.get()) is not None:
        around.extend(made[-len(kept):])
    session = kept[0].sparkSession
    for path in made[:-len(kept)]:
        folder = session.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(session.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return kept if isinstance(results, tuple) else kept[0]
