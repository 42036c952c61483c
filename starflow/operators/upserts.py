"""Keyed dimension maintenance: current rows, level history, majority variants.

Parquet tables have no MERGE, so a merge is a DataFrame computation over
the table's current rows plus the new input, written back as the table's
next version. Each merge is order-independent and idempotent: the result
depends only on the set of rows seen so far, so reruns change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.functions.timeparts import MS_PER_DAY, start_time
from starflow.operators.analytics import unique_events
from starflow.operators.ordered import neighbour
from starflow.schemas import ARTISTS, SONGS, USERS

EVENT_ORDER = ["ts", "sessionId", "itemInSession"]


def latest_user_state(events: DataFrame) -> DataFrame:
    """Per user, the state of the latest event, keeping its ordering key.

    ``max_by`` is a partial aggregate, so a very active user costs one
    running maximum per task before the shuffle.
    """
    known = events.where(F.col("userId").isNotNull())
    order = F.struct(*EVENT_ORDER)
    state = F.struct(*EVENT_ORDER, "firstName", "lastName", "gender", "level")
    return known.groupBy("userId").agg(F.max_by(state, order).alias("s")).select(
        "userId", "s.*")


def merge_users_current(current: DataFrame | None, events: DataFrame) -> DataFrame:
    """Current table (with ordering key) merged with new events."""
    new = latest_user_state(events)
    if current is None:
        return new
    both = current.unionByName(new.select(*current.columns))
    return latest_user_state(both)


def users_current_view(state: DataFrame) -> DataFrame:
    return state.select("userId", "firstName", "lastName", "gender", "level",
                        start_time("ts").alias("last_seen"))


def _day_chunk() -> F.Column:
    return F.floor(F.col("ts") / F.lit(MS_PER_DAY))


def _period_starts(rows: DataFrame) -> DataFrame:
    """Rows whose level differs from the user's previous row (or that come first)."""
    rows = neighbour(rows, ["userId"], EVENT_ORDER, _day_chunk(), F.col("level"), out="_prev")
    new = F.col("_prev").isNull() | ~F.col("level").eqNullSafe(F.col("_prev.v"))
    return rows.where(new).select("userId", "level", *EVENT_ORDER)


def level_periods(events: DataFrame) -> DataFrame:
    """Validity intervals of each user's plan level (one row per period).

    Level changes come from a chunked neighbour lookup (one day per chunk),
    so a very active user never forms a single task.
    """
    e = unique_events(events.where(F.col("userId").isNotNull())).select(
        "userId", "level", *EVENT_ORDER)
    return periods_from_starts(_period_starts(e))


def periods_from_starts(starts: DataFrame) -> DataFrame:
    nxt = neighbour(starts, ["userId"], EVENT_ORDER, _day_chunk(), F.col("ts"),
                    direction="next", out="_next")
    end = F.col("_next.v")
    return nxt.select(
        "userId", "level", start_time("ts").alias("valid_from"),
        start_time(end).alias("valid_to"), F.col("_next").isNull().alias("is_current"))


def merge_level_history(starts: DataFrame | None, new: DataFrame, staged: DataFrame) -> DataFrame:
    """Period starts after ``new`` events arrived; ``staged`` holds all events so far, new ones included.

    The periods of every user with new events are rebuilt from staging, since a
    late event can split a period that the history had closed; all other users
    keep theirs. The result is the same for any order and split of deliveries.
    """
    known = staged.where(F.col("userId").isNotNull())
    touched = new.where(F.col("userId").isNotNull()).select("userId").distinct()
    if starts is not None:
        known = known.join(touched, "userId", "left_semi")
    rebuilt = _period_starts(unique_events(known).select("userId", "level", *EVENT_ORDER))
    return rebuilt if starts is None else starts.join(touched, "userId", "left_anti").unionByName(rebuilt)


ARTIST_VARIANT = ["artist_name", "artist_location", "artist_latitude", "artist_longitude"]
SONG_VARIANT = ["title", "artist_id", "year", "duration"]


def variant_counts(df: DataFrame, key: str, variant_cols: list[str], delivery: str = "catalogue") -> DataFrame:
    """Rows of one delivery per (key, variant), NULLs equal; partial aggregation first."""
    return df.groupBy(key, *variant_cols).agg(F.count(F.lit(1)).alias("n")).withColumn("delivery", F.lit(delivery))


def merge_variant_counts(state: DataFrame | None, counts: DataFrame, key: str,
                         variant_cols: list[str]) -> DataFrame:
    """Add the counts of a delivery to those kept so far.

    Different deliveries add up. Merging a delivery again, or part of it,
    changes nothing: it keeps the largest count seen for each variant.
    """
    if state is None:
        return counts
    return (state.unionByName(counts).groupBy(key, *variant_cols, "delivery")
            .agg(F.max("n").alias("n")))


def majority_variant(counts: DataFrame, key: str, variant_cols: list[str]) -> DataFrame:
    """Per key, the variant on most rows; ties go to the smallest variant.

    Works on counts summed over deliveries, so the window that picks the winner
    sees one row per distinct variant of a key, never the key's raw rows.
    Order: count descending, then the variant ascending in binary order
    with NULLs after every value.
    """
    total = counts.groupBy(key, *variant_cols).agg(F.sum("n").alias("n"))
    w = Window.partitionBy(key).orderBy(
        F.col("n").desc(), *[F.col(c).asc_nulls_last() for c in variant_cols])
    best = total.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return best.select(key, *variant_cols)


def current_artists(counts: DataFrame) -> DataFrame:
    best = majority_variant(counts, "artist_id", ARTIST_VARIANT)
    return best.select(F.col("artist_id").alias("artistId"), F.col("artist_name").alias("name"),
                       F.col("artist_location").alias("location"),
                       F.col("artist_latitude").alias("latitude"),
                       F.col("artist_longitude").alias("longitude"))


def current_songs(counts: DataFrame) -> DataFrame:
    best = majority_variant(counts, "song_id", SONG_VARIANT)
    return best.select(F.col("song_id").alias("songId"), "title",
                       F.col("artist_id").alias("artistId"), "year", "duration")


def keyed_dimensions(events: DataFrame, songs: DataFrame) -> dict:
    """Users, songs and artists with one row per key, by table spec."""
    return {
        USERS: latest_user_state(events),
        SONGS: current_songs(variant_counts(songs, "song_id", SONG_VARIANT)),
        ARTISTS: current_artists(variant_counts(songs, "artist_id", ARTIST_VARIANT)),
    }


UPSERT_USERS_CURRENT_SQL = """
WITH l AS (SELECT userId, arg_max([firstName, lastName, gender, level],
                                  (ts, sessionId, itemInSession)) AS s, max(ts) AS ts
           FROM event_stg WHERE userId IS NOT NULL GROUP BY userId)
SELECT userId, s[1] AS firstName, s[2] AS lastName, s[3] AS gender, s[4] AS level,
       make_timestamp((ts // 1000) * 1000000) AS last_seen
FROM l"""

USERS_LEVEL_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT userId, level, ts, sessionId, itemInSession FROM event_stg
           WHERE userId IS NOT NULL),
c AS (SELECT *, lag(level) OVER w AS prev, row_number() OVER w AS rn FROM u
      WINDOW w AS (PARTITION BY userId ORDER BY ts, sessionId, itemInSession)),
s AS (SELECT * FROM c WHERE rn = 1 OR prev IS DISTINCT FROM level)
SELECT userId, level, make_timestamp((ts // 1000) * 1000000) AS valid_from,
       make_timestamp((lead(ts) OVER w // 1000) * 1000000) AS valid_to,
       lead(ts) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY userId ORDER BY ts, sessionId, itemInSession)"""

UPSERT_ARTISTS_SQL = """
WITH c AS (SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude,
                  count(*) AS n FROM song_stg GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY n DESC,
        artist_name ASC NULLS LAST, artist_location ASC NULLS LAST,
        artist_latitude ASC NULLS LAST, artist_longitude ASC NULLS LAST) AS rn FROM c)
SELECT artist_id AS artistId, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude FROM r WHERE rn = 1"""

UPSERT_SONGS_SQL = """
WITH c AS (SELECT song_id, title, artist_id, year, duration, count(*) AS n
           FROM song_stg GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY n DESC,
        title ASC NULLS LAST, artist_id ASC NULLS LAST, year ASC NULLS LAST,
        duration ASC NULLS LAST) AS rn FROM c)
SELECT song_id AS songId, title, artist_id AS artistId, year, duration FROM r WHERE rn = 1"""
