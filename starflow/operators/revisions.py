"""The daily listening report as each delivery left it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflow.functions.timeparts import utc_date
from starflow.schemas import FIRST_PLAYS
from starflow.sources.eventlog import rows_where


def delivery_date(file: str = "file") -> Column:
    """The first date in a file's name, which says when it was delivered; '' where it has none."""
    return F.regexp_extract(file, r"(\d{4}-\d{2}-\d{2})", 1)


def first_plays(parsed: DataFrame) -> DataFrame:
    """Each play of the parsed log lines once, as first delivered.

    Plays without a session, number or time, and files without a date, are left out.
    """
    used = ["file", "line_no", "sessionId", "itemInSession", "userId", "day", "delivered"]
    dated = parsed.select("*", utc_date("ts").alias("day"), delivery_date().try_cast("date").alias("delivered"))
    whole = F.col("reason").isNull() & F.col("page").eqNullSafe("NextSong")
    for c in ("sessionId", "itemInSession", "day", "delivered"):
        whole = whole & F.col(c).isNotNull()
    first = F.min(F.struct("delivered", "file", "line_no", "day", "userId")).alias("first")
    return rows_where(dated, whole, used).groupBy("sessionId", "itemInSession").agg(first).select(
        "sessionId", "itemInSession", "first.*").select(*FIRST_PLAYS.columns)


def revisions(plays: DataFrame) -> DataFrame:
    """Per day and delivery with new plays of that day: the new plays, and the day's figures so far.

    A listener or session counts from the delivery that first had it on that day, so
    distinct counts become sums over a day's few deliveries.
    """
    def first_seen(column: str, name: str) -> DataFrame:
        first = plays.where(F.col(column).isNotNull()).groupBy("day", column).agg(F.min("delivered").alias("delivered"))
        return first.groupBy("day", "delivered").agg(F.count("*").alias(name))

    by_day = Window.partitionBy("day").orderBy("delivered")
    so_far = lambda c: F.coalesce(F.sum(c).over(by_day), F.lit(0)).alias(c)
    added = plays.groupBy("day", "delivered").agg(F.count("*").alias("plays"))
    for column, name in (("userId", "listeners"), ("sessionId", "sessions")):
        added = added.join(first_seen(column, name), ["day", "delivered"], "left")
    return added.select("day", "delivered", F.row_number().over(by_day).alias("revision"), F.col("plays").alias("plays_added"),
                        so_far("plays"), so_far("listeners"), so_far("sessions"))
