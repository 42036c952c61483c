"""Accounts that play songs in two sessions at once.

A session's plays are first cut to pieces that do not overlap, so that every second
counts once. Pieces of different sessions then meet in time bins as wide as the longer
of the two: a piece lies in at most three bins of its own width and looks for longer
ones in at most two bins of each greater width. So the work follows the overlaps found,
however many sessions a user has and however long a play lasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.functions.timeparts import epoch_seconds, start_time
from starflow.operators.analytics import unique_plays
from starflow.operators.concurrency import ENDLESS
from starflow.session import stored

DAY = 86_400
#: Pieces up to 2 ** SHORTEST seconds share the narrowest bins.
SHORTEST = 8


def playing_pieces(events: DataFrame) -> DataFrame:
    """(userId, sessionId, begin, until): the seconds in which a play runs, each in one piece per session.

    A piece is what a play adds to all that began before it. The latest end so far
    is found within a day, and one row per day carries it on.
    """
    plays = unique_plays(events, "userId").where("length > 0 AND length < double('Infinity')")
    begin = epoch_seconds("ts")
    session = ["userId", "sessionId"]
    by_second = plays.select(*session, begin.alias("begin"), (begin + F.ceil(F.least("length", F.lit(float(ENDLESS))))).alias("until")).groupBy(
        *session, "begin").agg(F.max("until").alias("until")).withColumn("day", F.floor(F.col("begin") / DAY))
    before = lambda *key, by: Window.partitionBy(*key).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    carried = by_second.groupBy(*session, "day").agg(F.max("until").alias("last")).select(
        *session, "day", F.max("last").over(before(*session, by="day")).alias("carried"))
    ends = by_second.withColumn("today", F.max("until").over(before(*session, "day", by="begin"))).join(carried, [*session, "day"])
    return ends.select(*session, F.greatest("begin", "today", "carried").alias("begin"), "until").where("begin < until")


def overlapping_sessions(events: DataFrame) -> DataFrame:
    """Per user and pair of sessions: in how many seconds both play something, and the first of them.

    Plays without a user, and those whose length is null, not finite or not above 0,
    are left out; others last whole seconds, rounded up.
    """
    width = F.greatest(F.length(F.bin(F.col("until") - F.col("begin"))) - 1, F.lit(SHORTEST))
    pieces = stored(playing_pieces(events).withColumn("width", width), "playing-pieces")
    widths = F.array(*[F.lit(r["width"]) for r in pieces.select("width").distinct().collect()]).cast("array<int>")    # about 40 at most
    bins = F.explode(F.expr("sequence(shiftright(begin, width), shiftright(until - 1, width))")).alias("bin")
    longer = pieces.select("userId", "width", bins, F.struct("sessionId", "begin", "until").alias("a"))
    looking = pieces.withColumnRenamed("width", "own").withColumn("width", F.explode(F.filter(widths, lambda w: w >= F.col("own")))).select(
        "userId", "width", bins, "own", F.struct("sessionId", "begin", "until").alias("b"))
    first, end = F.greatest("a.begin", "b.begin"), F.least("a.until", "b.until")
    # Two pieces of one width find each other twice, and long ones meet in several bins: only one meeting counts.
    met = longer.join(looking, ["userId", "width", "bin"]).where(
        (F.col("a.sessionId") != F.col("b.sessionId")) & ((F.col("own") < F.col("width")) | (F.col("a.sessionId") < F.col("b.sessionId")))
        & (first < end)).withColumn("first", first).where("bin = shiftright(first, width)")
    return met.groupBy("userId", F.least("a.sessionId", "b.sessionId").alias("session_a"), F.greatest("a.sessionId", "b.sessionId").alias("session_b")).agg(
        F.sum(end - F.col("first")).alias("seconds"), F.min("first").alias("first")).select(
        "userId", "session_a", "session_b", "seconds", start_time(F.col("first") * 1000).alias("first_at"))


OVERLAPPING_SESSIONS_SQL = """
WITH p AS (SELECT DISTINCT userId, sessionId, ts // 1000 AS s, CAST(ceil(length) AS BIGINT) AS n FROM event_stg
           WHERE page = 'NextSong' AND userId IS NOT NULL AND length > 0 AND isfinite(length)),
x AS (SELECT DISTINCT userId, sessionId, unnest(range(s, s + n)) AS second FROM p)
SELECT userId, a.sessionId AS session_a, b.sessionId AS session_b, count(*) AS seconds, make_timestamp(min(second) * 1000000) AS first_at
FROM x a JOIN x b USING (userId, second) WHERE a.sessionId < b.sessionId GROUP BY ALL"""
