"""Reports over the song-play fact joined to the catalogue row it matched.

These read the same (play, catalogue row) pairs as the fact build, so they
agree with the stored fact row for row, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.timeparts import start_time, weekday_sunday0
from starflow.operators.star import matched_plays


def decade(year):
    """floor(year / 10) * 10, or NULL for an unknown (0 or NULL) year."""
    return F.when((year.isNull()) | (year == 0), F.lit(None)).otherwise(
        (F.floor(year / F.lit(10)) * 10).cast("int"))


def plays_by_release_decade(events: DataFrame, songs: DataFrame) -> DataFrame:
    m = matched_plays(events, songs, ["song", "artist", "userId"],
                      ["title", "artist_name", "song_id", "year"])
    return m.groupBy(decade(F.col("year")).alias("decade")).agg(
        F.count(F.lit(1)).alias("facts"), F.countDistinct("userId").alias("listeners"),
        F.countDistinct("song_id").alias("songs"))


def plays_by_artist_place(events: DataFrame, songs: DataFrame) -> DataFrame:
    m = matched_plays(events, songs, ["song", "artist", "userId"],
                      ["title", "artist_name", "artist_id", "artist_location"])
    trimmed = F.regexp_replace("artist_location", r"^\s+|\s+$", "")
    place = F.when(trimmed == "", F.lit(None)).otherwise(trimmed)
    return m.groupBy(place.alias("place")).agg(
        F.count(F.lit(1)).alias("facts"), F.countDistinct("artist_id").alias("artists"),
        F.countDistinct("userId").alias("listeners"))


def plays_wide(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Denormalised facts: play, song, artist and calendar attributes."""
    m = matched_plays(
        events, songs,
        ["song", "artist", "ts", "userId", "level", "sessionId", "firstName", "lastName", "gender"],
        ["title", "artist_name", "song_id", "year", "duration", "artist_id", "artist_location"])
    st = start_time("ts")
    return m.select(
        st.alias("startTime"), F.col("userId").cast("bigint"), "level",
        F.col("sessionId").cast("bigint"), F.col("song_id").alias("songId"), "title", "year",
        "duration", F.col("artist_id").alias("artistId"), "artist_name", "artist_location",
        "firstName", "lastName", "gender", F.hour(st).cast("smallint").alias("hour"),
        weekday_sunday0(st).alias("weekday"))


def catalogue_by_decade(songs: DataFrame) -> DataFrame:
    d = songs.distinct()
    return d.groupBy(decade(F.col("year")).alias("decade")).agg(
        F.countDistinct("song_id").alias("songs"), F.countDistinct("artist_id").alias("artists"),
        F.avg("duration").alias("avg_duration"))


_JOIN = ("FROM event_stg e JOIN song_stg s ON e.song = s.title AND e.artist = s.artist_name "
         "WHERE e.page = 'NextSong'")
_DEC = "CASE WHEN {y} IS NULL OR {y} = 0 THEN NULL ELSE CAST(floor({y} / 10) * 10 AS INTEGER) END"

PLAYS_BY_RELEASE_DECADE_SQL = f"""
SELECT {_DEC.format(y='s.year')} AS decade, count(*) AS facts,
       count(DISTINCT e.userId) AS listeners, count(DISTINCT s.song_id) AS songs
{_JOIN} GROUP BY 1"""

PLAYS_BY_ARTIST_PLACE_SQL = f"""
SELECT nullif(regexp_replace(s.artist_location, '^\\s+|\\s+$', '', 'g'), '') AS place,
       count(*) AS facts, count(DISTINCT s.artist_id) AS artists,
       count(DISTINCT e.userId) AS listeners
{_JOIN} GROUP BY 1"""

PLAYS_WIDE_SQL = f"""
SELECT make_timestamp((e.ts // 1000) * 1000000) AS startTime, CAST(e.userId AS BIGINT) AS userId,
       e.level, CAST(e.sessionId AS BIGINT) AS sessionId, s.song_id AS songId, s.title, s.year,
       s.duration, s.artist_id AS artistId, s.artist_name, s.artist_location,
       e.firstName, e.lastName, e.gender,
       CAST(hour(make_timestamp((e.ts // 1000) * 1000000)) AS SMALLINT) AS hour,
       CAST(dayofweek(make_timestamp((e.ts // 1000) * 1000000)) AS SMALLINT) AS weekday
{_JOIN}"""

CATALOGUE_BY_DECADE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM song_stg)
SELECT {_DEC.format(y='year')} AS decade, count(DISTINCT song_id) AS songs,
       count(DISTINCT artist_id) AS artists, avg(duration) AS avg_duration
FROM d GROUP BY 1"""
