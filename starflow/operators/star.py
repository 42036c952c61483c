"""Star-schema builders: the song-play fact and the four dimensions.

Each builder is pure: staging DataFrames in, a lazy DataFrame out, in the
table's declared column order. Writing, keys and guards live in
``starflow.operators.keys`` and ``starflow.plans``.

Semantics kept on purpose:
- the fact joins every play to every catalogue row with equal title and
  artist name (exact, binary); repeats on either side repeat facts;
- dimensions are whole-row DISTINCT, so a user who changed level, or an
  artist with two locations, keeps one row per variant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.timeparts import calendar_fields, start_time

FACT_COLUMNS = ["startTime", "userId", "level", "songId", "artistId",
                "sessionId", "location", "userAgent"]


def plays(events: DataFrame) -> DataFrame:
    """Events that are song plays (page exactly 'NextSong')."""
    return events.where(F.col("page") == "NextSong")


def matched_plays(events: DataFrame, songs: DataFrame,
                  event_cols: list[str] | None = None,
                  song_cols: list[str] | None = None) -> DataFrame:
    """Every play paired with every catalogue row of equal title and artist.

    An inner equi-join on (song, artist) = (title, artist_name). NULL keys
    never match, and Catalyst adds the not-null filters to both scans.
    Spark picks broadcast or sort-merge by measured size; adaptive
    execution splits a hot key's partition if one song dominates.
    """
    e = plays(events).select(*(event_cols or events.columns))
    s = songs.select(*(song_cols or songs.columns))
    return e.join(s, (e["song"] == s["title"]) & (e["artist"] == s["artist_name"]), "inner")


def songplays(events: DataFrame, songs: DataFrame, *extra: str) -> DataFrame:
    """Fact rows without the generated key, in table order after the key, then ``extra`` event columns."""
    m = matched_plays(
        events, songs,
        ["ts", "userId", "level", "sessionId", "location", "userAgent", "song", "artist", *extra],
        ["song_id", "artist_id", "title", "artist_name"])
    return m.select(
        start_time("ts").alias("startTime"),
        F.col("userId").cast("bigint").alias("userId"),
        "level",
        F.col("song_id").alias("songId"),
        F.col("artist_id").alias("artistId"),
        F.col("sessionId").cast("bigint").alias("sessionId"),
        "location", "userAgent", *extra)


def users(events: DataFrame) -> DataFrame:
    """Distinct user states over events on any page that have a user."""
    return (events.where(F.col("userId").isNotNull())
            .select(F.col("userId").cast("bigint").alias("userId"),
                    "firstName", "lastName", "gender", "level")
            .distinct())


def songs(song_stg: DataFrame) -> DataFrame:
    """Distinct catalogue song tuples, no filter and no cleaning."""
    return song_stg.select(
        F.col("song_id").alias("songId"), "title",
        F.col("artist_id").alias("artistId"), "year", "duration").distinct()


def artists(song_stg: DataFrame) -> DataFrame:
    """Distinct artist variants: id, name, location and coordinates."""
    return song_stg.select(
        F.col("artist_id").alias("artistId"),
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude")).distinct()


def time(events: DataFrame) -> DataFrame:
    """Distinct event seconds over all events with their calendar fields.

    The second is deduplicated first, so the calendar fields are computed
    once per distinct second rather than once per event.
    """
    seconds = events.select(start_time("ts").alias("startTime")).distinct()
    return seconds.select("startTime", *calendar_fields("startTime"))


# DuckDB SQL stating what each builder returns, over views named after the
# staging tables. Used by the tests as an independent statement of the result.
SONGPLAYS_SQL = """
SELECT make_timestamp((e.ts // 1000) * 1000000) AS startTime,
       CAST(e.userId AS BIGINT) AS userId, e.level,
       s.song_id AS songId, s.artist_id AS artistId,
       CAST(e.sessionId AS BIGINT) AS sessionId, e.location, e.userAgent
FROM event_stg e JOIN song_stg s ON e.song = s.title AND e.artist = s.artist_name
WHERE e.page = 'NextSong'
"""

USERS_SQL = """
SELECT DISTINCT CAST(userId AS BIGINT) AS userId, firstName, lastName, gender, level
FROM event_stg WHERE userId IS NOT NULL
"""

SONGS_SQL = """
SELECT DISTINCT song_id AS songId, title, artist_id AS artistId, year, duration
FROM song_stg
"""

ARTISTS_SQL = """
SELECT DISTINCT artist_id AS artistId, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_stg
"""

TIME_SQL = """
WITH t AS (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS startTime FROM event_stg)
SELECT startTime,
       CAST(hour(startTime) AS SMALLINT) AS hour,
       CAST(day(startTime) AS SMALLINT) AS day,
       CAST(weekofyear(startTime) AS SMALLINT) AS week,
       CAST(month(startTime) AS SMALLINT) AS month,
       CAST(year(startTime) AS SMALLINT) AS year,
       CAST(dayofweek(startTime) AS SMALLINT) AS weekday
FROM t
"""
