"""How many songs play at the same moment: a sweep over starts and ends.

A play adds one at its first second and takes one away after its last. Changes are
summed per second before the shuffle, running sums work within an hour, and only one
total per hour is carried on to the next. A play is never spread over its seconds,
however long it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.functions.timeparts import epoch_seconds, start_time
from starflow.operators.analytics import unique_plays

HOUR = 3600
#: A play without an end in sight counts as running for this many seconds, some 30,000 years.
ENDLESS = 10**12


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """Per clock hour in which a play starts: starts, the most plays running at once, and when first.

    Plays whose length is null, NaN or not above 0 are left out; others last whole seconds, rounded up.
    """
    plays = unique_plays(events).where("length > 0 AND NOT isnan(length)")
    begin, lasts = epoch_seconds("ts"), F.ceil(F.least("length", F.lit(float(ENDLESS))))
    change = lambda second, running, starts: F.struct(
        second.alias("second"), F.lit(running).alias("running"), F.lit(starts).alias("starts"))
    # The third change is none: it makes the first second of the hour count, with what runs on from before.
    changes = plays.select(F.inline(F.array(
        change(begin, 1, 1), change(begin + lasts, -1, 0), change(begin - F.pmod(begin, F.lit(HOUR)), 0, 0))))
    seconds = changes.groupBy("second").agg(F.sum("running").alias("running"), F.sum("starts").alias("starts")).withColumn(
        "hour", F.floor(F.col("second") / HOUR))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = seconds.groupBy("hour").agg(F.sum("running").alias("running")).select(
        "hour", F.coalesce(F.sum("running").over(earlier), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    running = seconds.withColumn("running", F.sum("running").over(so_far)).join(carried, "hour")
    peaks = running.groupBy("hour").agg(
        F.sum("starts").alias("starts"), F.max(F.struct(F.col("running") + F.col("carried"), -F.col("second"))).alias("top")).where("starts > 0")
    return peaks.select(start_time(F.col("hour") * HOUR * 1000).alias("window_start"), "starts",
                        F.col("top.col1").alias("peak"), start_time(-F.col("top.col2") * 1000).alias("peak_at"))


PEAK_CONCURRENT_PLAYS_SQL = """
WITH p AS (SELECT DISTINCT sessionId, itemInSession, ts // 1000 AS s, CAST(ceil(length) AS BIGINT) AS n
           FROM event_stg WHERE page = 'NextSong' AND length > 0 AND NOT isnan(length)),
t AS (SELECT DISTINCT s FROM p UNION SELECT DISTINCT s // 3600 * 3600 FROM p),
r AS (SELECT t.s, count(*) FILTER (p.s IS NOT NULL) AS running
      FROM t LEFT JOIN p ON p.s <= t.s AND t.s < p.s + p.n GROUP BY t.s),
h AS (SELECT s // 3600 AS hour, max(running) AS peak, arg_max(s, (running, -s)) AS top FROM r GROUP BY 1),
b AS (SELECT s // 3600 AS hour, count(*) AS starts FROM p GROUP BY 1)
SELECT make_timestamp(hour * 3600000000) AS window_start, starts, peak, make_timestamp(top * 1000000) AS peak_at
FROM h JOIN b USING (hour)"""
