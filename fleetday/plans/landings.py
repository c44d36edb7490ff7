"""Repair of a landed copy of the topic from another landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetday.operators.latest import latest_per_key
from fleetday.operators.messages import valid_messages
from fleetday.plans._job import job
from fleetday.plans.messages import LATEST_PER_KEY_SQL, OFFSET_BUCKET, missing_runs
from fleetday.schemas import POSITION_COLUMNS
from fleetday.session import scratch_path, stored
from fleetday.sources.tables import read_messages

PARTITION = ["topic", "partition"]


@job
def landing_repair(spark: SparkSession, data_dir: str, target: str | None = None,
                   bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Each run of messages that the landed copy lost, and what the other landing restores of it.

    The repaired copy is written to ``target``, by default a fresh folder.
    """
    copy, other = read_messages(spark, data_dir, "landing_copy"), read_messages(spark, data_dir)
    runs = stored(missing_runs(copy, bucket), "missing-runs")
    recovered = stored(recoverable(copy, other, runs, bucket), "recovered")
    repaired_copy(copy, other, recovered).write.parquet(target or scratch_path(spark, "repaired-landing"))
    counts = recovered.groupBy(*PARTITION, "gap_start").agg(
        F.count(F.lit(1)).alias("recovered"), F.sum("outdated").alias("outdated"))
    return runs.join(counts, [*PARTITION, "gap_start"], "left").fillna(0, ["recovered", "outdated"]).select(
        *PARTITION, "gap_start", "gap_end", "missing", "recovered", "outdated")


def recoverable(copy: DataFrame, other: DataFrame, runs: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Positions of ``other`` inside the missing ``runs`` of ``copy``, with the run's ``gap_start``.

    ``outdated`` is 1 where the message is the current version of a reservation.
    A position's run is the last one to start at or before it.  That is looked up
    in order within buckets of offsets, each continued from the buckets before it,
    so that a large topic partition is not one task.
    """
    latest = latest_per_key(valid_messages(other, keep_copies=True))
    flags = {"held": copy, "known": other, "outdated": latest}
    rows = [table.select(*POSITION_COLUMNS, *[F.lit(int(f == flag)).alias(f) for f in flags]) for flag, table in flags.items()]
    lost = (rows[0].unionByName(rows[1]).unionByName(rows[2]).groupBy(*POSITION_COLUMNS)
            .agg(*[F.max(f).alias(f) for f in flags]).where("held = 0"))

    run = F.struct("gap_start", "gap_end")
    starts = runs.select(*PARTITION, F.col("gap_start").alias("offset"), F.lit(None).cast("int").alias("outdated"), run.alias("run"))
    marked = lost.select(*POSITION_COLUMNS, "outdated", F.lit(None).cast(starts.schema["run"].dataType).alias("run")).unionByName(
        starts).withColumn("bucket", F.floor(F.col("offset") / F.lit(bucket)))
    # The default frame takes in equal offsets: a run's first position finds the run.
    inside = Window.partitionBy(*PARTITION, "bucket").orderBy("offset")
    earlier = Window.partitionBy(*PARTITION).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = marked.groupBy(*PARTITION, "bucket").agg(F.max("run").alias("run")).select(
        *PARTITION, "bucket", F.max("run").over(earlier).alias("carried"))
    return (marked.withColumn("run", F.max("run").over(inside)).where("outdated is not null")
            .join(carried, [*PARTITION, "bucket"]).withColumn("run", F.coalesce("run", "carried"))
            .where("offset <= run.gap_end").select(*POSITION_COLUMNS, "run.gap_start", "outdated"))


def repaired_copy(copy: DataFrame, other: DataFrame, recovered: DataFrame) -> DataFrame:
    """``copy`` and the ``recovered`` messages of ``other``, each position once."""
    restored = other.join(recovered.select(*POSITION_COLUMNS), POSITION_COLUMNS, "left_semi").select(*copy.columns)
    return copy.unionByName(restored).dropDuplicates(POSITION_COLUMNS)


LANDING_REPAIR_SQL = f"""
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM landing_copy),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o),
g AS (SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end FROM n WHERE nxt > "offset" + 1),
m AS (SELECT DISTINCT topic, "partition", "offset" FROM reservation_messages),
l AS (SELECT topic, "partition", "offset", 1 AS latest FROM ({LATEST_PER_KEY_SQL}))
SELECT g.topic, g."partition", gap_start, gap_end, gap_end - gap_start + 1 AS missing,
       count(m."offset") AS recovered, CAST(coalesce(sum(latest), 0) AS BIGINT) AS outdated
FROM g LEFT JOIN m ON m.topic = g.topic AND m."partition" = g."partition" AND m."offset" BETWEEN gap_start AND gap_end
LEFT JOIN l ON l.topic = m.topic AND l."partition" = m."partition" AND l."offset" = m."offset"
GROUP BY ALL
"""
