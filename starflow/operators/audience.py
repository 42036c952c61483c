"""Monthly audience of each artist, from a star whose dimensions hold one row per id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.session import stored


def artist_audience_monthly(facts: DataFrame, users: DataFrame, songs: DataFrame,
                            artists: DataFrame, time: DataFrame) -> DataFrame:
    """Facts, listeners and top song per month and artist.

    Facts are counted per listener and song before anything is joined to them but
    their month, so a popular artist moves one row per listener and song. The counts
    are stored, as listeners and top songs both start from them.
    """
    dated = facts.join(time.select("startTime", F.make_date("year", "month", F.lit(1)).alias("month")), "startTime")
    counted = stored(dated.groupBy("month", "artistId", "userId", "songId").agg(
        F.count("*").alias("facts"), F.count_if(F.col("level") == "paid").alias("paid")), "counted-facts")
    listeners = counted.groupBy("month", "artistId", "userId").agg(F.sum("facts").alias("facts"), F.sum("paid").alias("paid")).join(
        users.select("userId", "gender"), "userId")
    audience = listeners.groupBy("month", "artistId").agg(
        F.sum("facts").alias("facts"), F.sum("paid").alias("paid_facts"), F.count("*").alias("listeners"),
        *[F.count_if(F.col("gender") == g).alias(f"listeners_{g.lower()}") for g in ("F", "M")])
    played = counted.groupBy("month", "artistId", "songId").agg(F.sum("facts").alias("n"))
    top = played.groupBy("month", "artistId").agg(F.min(F.struct(-F.col("n"), "songId")).alias("top")).select(
        "month", "artistId", F.col("top.songId").alias("top_song_id"))
    titles = songs.select(F.col("songId").alias("top_song_id"), F.col("title").alias("top_title"))
    return (audience.join(top, ["month", "artistId"]).join(titles, "top_song_id").join(artists.select("artistId", "name", "location"), "artistId")
            .select("month", "artistId", "name", "location", "facts", "paid_facts", "listeners", "listeners_f", "listeners_m", "top_song_id", "top_title"))


ARTIST_AUDIENCE_MONTHLY_SQL = """
WITH f AS (SELECT date_trunc('month', startTime)::DATE AS month, * FROM songplays),
n AS (SELECT month, artistId, songId, count(*) AS n FROM f GROUP BY ALL),
t AS (SELECT *, row_number() OVER (PARTITION BY month, artistId ORDER BY n DESC, songId) AS place FROM n)
SELECT f.month, f.artistId, a.name, a.location, count(*) AS facts, count(*) FILTER (f.level = 'paid') AS paid_facts,
       count(DISTINCT f.userId) AS listeners, count(DISTINCT f.userId) FILTER (u.gender = 'F') AS listeners_f,
       count(DISTINCT f.userId) FILTER (u.gender = 'M') AS listeners_m, t.songId AS top_song_id, s.title AS top_title
FROM f JOIN users u USING (userId) JOIN artists a ON a.artistId = f.artistId
JOIN t ON t.month = f.month AND t.artistId = f.artistId AND t.place = 1 JOIN songs s ON s.songId = t.songId
GROUP BY ALL"""
