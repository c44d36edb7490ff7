"""How rentals build up ahead of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetday.functions.intervals import rents_days, utc_day
from fleetday.operators.latest import latest_by
from fleetday.operators.messages import valid_messages
from fleetday.plans._job import job
from fleetday.plans.messages import VALID_MESSAGES_SQL
from fleetday.session import stored
from fleetday.sources.tables import read_messages, read_stage

GROUP = ["agencia", "cod_grupo"]


@job
def booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rented days already on the books a number of days ahead, per agency and car group.

    Bookings are looked at each midnight, so only a code's last message of a day
    counts, and it holds from the next midnight to that of the day of its next
    message.  Over all days of one rental, the count by days ahead rises and
    falls in straight lines; only their bends are summed, and no rental is
    expanded into days.
    """
    new = valid_messages(read_messages(spark, data_dir), keep_copies=True).join(
        read_stage(spark, data_dir).select("cod_reserva"), "cod_reserva", "left_anti")
    daily = latest_by(new.withColumn("day", utc_day(F.col("dt_geracao_f"))), ["cod_reserva", "day"],
                      ["dt_geracao_f", "partition", "offset"], ["cod_reserva", "day", "dt_geracao_f", "partition", "offset",
                                                                *GROUP, "dt_retirada", "dt_devolucao"])
    until = F.lead("day").over(Window.partitionBy("cod_reserva").orderBy("day"))
    held = stored(daily.withColumn("until", until).where(rents_days(F.col("dt_retirada"), F.col("dt_devolucao"))).select(
        *GROUP, F.unix_date("dt_retirada").alias("pickup"), F.unix_date("dt_devolucao").alias("return"),
        (F.unix_date("day") + 1).alias("first"), F.unix_date("until").alias("last")), "held-bookings")
    final = held.where("last is null").groupBy(*GROUP).agg(F.sum(F.col("return") - F.col("pickup")).alias("final_days"))

    # Midnights after the return see no day ahead, so a booking that still holds may end there.
    seen = held.withColumn("last", F.least("last", "return")).where("first <= last")
    bend = lambda at, by: F.struct(at.cast("int").alias("at"), F.lit(by).alias("by"))
    bends = F.inline(F.array(bend(F.col("pickup") - F.col("last"), 1), bend(F.col("return") - F.col("last"), -1),
                             bend(F.col("pickup") - F.col("first") + 1, -1), bend(F.col("return") - F.col("first") + 1, 1)))
    summed = seen.select(*GROUP, bends).groupBy(*GROUP, "at").agg(F.sum("by").alias("by"))
    in_order = Window.partitionBy(*GROUP).orderBy("at")
    lines = (summed.withColumn("slope", F.sum("by").over(in_order)).withColumn("next", F.lead("at").over(in_order))
             .withColumn("before", F.coalesce(F.sum(F.col("slope") * (F.col("next") - F.col("at"))).over(
                 in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    ahead = F.explode(F.sequence(F.greatest("at", F.lit(0)), F.col("next") - 1))
    curve = (lines.where("next > 0").withColumn("days_before", ahead)
             .withColumn("on_books", F.col("before") + F.col("slope") * (F.col("days_before") - F.col("at") + 1))
             .where("on_books > 0"))
    return curve.join(final, GROUP, "left").select(
        *GROUP, "days_before", "on_books", F.coalesce("final_days", F.lit(0)).cast("long").alias("final_days"))


BOOKING_CURVE_SQL = f"""
WITH v AS (SELECT *, lead(dt_geracao_f) OVER (PARTITION BY cod_reserva ORDER BY dt_geracao_f, "partition", "offset") AS nxt
           FROM ({VALID_MESSAGES_SQL})
           WHERE cod_reserva NOT IN (SELECT cod_reserva FROM stage_reservations WHERE cod_reserva IS NOT NULL)),
d AS (SELECT agencia, cod_grupo, timezone('UTC', dt_geracao_f) AS made, timezone('UTC', nxt) AS nxt,
             unnest(generate_series(dt_retirada, dt_devolucao - 1, INTERVAL 1 DAY)) AS day
      FROM v WHERE dt_devolucao > dt_retirada),
n AS (SELECT *, unnest(range(0, greatest(0, date_diff('day', made, day) + 1))) AS days_before FROM d),
b AS (SELECT agencia, cod_grupo, days_before, count(*) AS on_books FROM n
      WHERE made < day - to_days(CAST(days_before AS INTEGER))
        AND (nxt IS NULL OR nxt >= day - to_days(CAST(days_before AS INTEGER))) GROUP BY ALL),
f AS (SELECT agencia, cod_grupo, count(*) AS final_days FROM d WHERE nxt IS NULL GROUP BY ALL)
SELECT agencia, cod_grupo, CAST(days_before AS INTEGER) AS days_before, on_books, coalesce(final_days, 0) AS final_days
FROM b LEFT JOIN f USING (agencia, cod_grupo)
"""
