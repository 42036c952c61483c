"""What became of the log: where the lines of every file ended up, and which events never came."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.timeparts import start_time
from starflow.operators.ordered import neighbour

#: So many numbers of a session are compared in one task.
CHUNK = 1024


def trace_log_files(parsed: DataFrame, songs: DataFrame) -> DataFrame:
    """Per file: its lines by outcome, its plays, those without a catalogue record, and the facts they make.

    ``parsed`` comes from ``parse_log_lines``. Lines are counted by outcome and played
    song first, in the one pass that parses them. Facts are then products of two counts:
    no play is ever paired with a record.
    """
    play = F.col("reason").isNull() & F.col("page").eqNullSafe("NextSong")
    counted = parsed.groupBy(
        "file", F.coalesce("reason", F.lit("staged")).alias("outcome"), play.alias("play"),
        F.when(play, F.col("song")).alias("song"), F.when(play, F.col("artist")).alias("artist")).agg(F.count("*").alias("n"))
    records = songs.where("title IS NOT NULL AND artist_name IS NOT NULL").groupBy(
        F.col("title").alias("song"), F.col("artist_name").alias("artist")).agg(F.count("*").alias("records"))
    traced = counted.join(records, ["song", "artist"], "left")
    total = lambda condition, n=F.col("n"): F.coalesce(F.sum(F.when(condition, n)), F.lit(0))
    outcome = F.col("outcome")
    return traced.groupBy("file").agg(
        F.sum("n").alias("lines"), *[total(outcome == o).alias(o) for o in ("empty", "malformed", "bad_value", "staged")],
        total(F.col("play")).alias("plays"), total(F.col("play") & F.col("records").isNull()).alias("unmatched_plays"),
        total(F.col("play"), F.col("n") * F.col("records")).alias("facts"))


def missing_session_events(events: DataFrame) -> DataFrame:
    """Per run of numbers that no event of a session has: its ends, its length, and when it began and ended.

    Clients number a session's events from 0. What was lost after the last event
    that came cannot be seen. Events without a session or number, and negative
    numbers, are left out; of events that share a number the earliest time counts.
    """
    came = events.where("sessionId IS NOT NULL AND itemInSession >= 0").groupBy("sessionId", "itemInSession").agg(F.min("ts").alias("ts"))
    number = F.col("itemInSession")
    after = neighbour(came, ["sessionId"], ["itemInSession"], F.floor(number / CHUNK), F.struct("itemInSession", "ts"), out="before")
    first = F.coalesce(F.col("before.v.itemInSession") + 1, F.lit(0))
    return after.where(first < number).select(
        "sessionId", first.alias("first_missing"), (number - 1).alias("last_missing"), (number - first).cast("bigint").alias("missing"),
        start_time("before.v.ts").alias("previous_at"), start_time("ts").alias("next_at"))


MISSING_SESSION_EVENTS_SQL = """
WITH e AS (SELECT sessionId, itemInSession AS i, min(ts) AS ts FROM received WHERE sessionId IS NOT NULL AND itemInSession >= 0 GROUP BY ALL),
n AS (SELECT *, lag(i, 1, -1) OVER w + 1 AS first, lag(ts) OVER w AS before FROM e WINDOW w AS (PARTITION BY sessionId ORDER BY i))
SELECT sessionId, first AS first_missing, i - 1 AS last_missing, i - first AS missing,
       make_timestamp(before // 1000 * 1000000) AS previous_at, make_timestamp(ts // 1000 * 1000000) AS next_at
FROM n WHERE first < i"""
