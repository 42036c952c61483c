"""Session reports: logged sessions, gap-based sessions, in-session order.

Orderings inside a session or a user's timeline are cut into chunks (of
item numbers or days), so that no task ever holds a whole session or user,
however long it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.functions.timeparts import MS_PER_DAY, start_time
from starflow.operators.analytics import unique_events, unique_plays
from starflow.operators.ordered import neighbour

SESSION_GAP_MS = 1_800_000


def session_summary(events: DataFrame) -> DataFrame:
    e = unique_events(events)
    return e.groupBy("sessionId").agg(
        F.max("userId").alias("userId"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("page") == "NextSong", 1)).alias("plays"),
        F.count(F.when(F.col("userId").isNull(), 1)).alias("anonymous_events"),
        start_time(F.min("ts")).alias("started"),
        start_time(F.max("ts")).alias("ended"),
        ((F.max("ts") - F.min("ts")) / F.lit(1000.0)).alias("duration_seconds"))


def gap_sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS,
                 chunk_ms: int = MS_PER_DAY) -> DataFrame:
    """Sessions rebuilt from activity: a new one after more than ``gap_ms``.

    Exact and skew-safe. Each user's events are cut into chunks of
    ``chunk_ms``; gaps inside a chunk come from a window over that chunk
    only, and the gap before a chunk's first event comes from a window over
    one summary row per (user, chunk). Session numbers are a running count
    of session starts, offset by the starts in earlier chunks. No task
    holds more than one chunk of one user.
    """
    e = (unique_events(events.where(F.col("userId").isNotNull()))
         .select("userId", "ts", "sessionId", "itemInSession", "page",
                 F.floor(F.col("ts") / F.lit(chunk_ms)).alias("chunk")))
    in_chunk = Window.partitionBy("userId", "chunk").orderBy("ts", "sessionId", "itemInSession")
    e = e.withColumn("prev", F.lag("ts").over(in_chunk))
    chunks = e.groupBy("userId", "chunk").agg(F.min("ts").alias("first_ts"),
                                              F.max("ts").alias("last_ts"))
    by_user = Window.partitionBy("userId").orderBy("chunk")
    chunks = chunks.withColumn("before", F.lag("last_ts").over(by_user))
    starts_first = F.col("before").isNull() | (F.col("first_ts") - F.col("before") > gap_ms)
    e = e.join(chunks.select("userId", "chunk", "first_ts", "before"), ["userId", "chunk"])
    is_start = F.when(F.col("prev").isNull(), starts_first).otherwise(
        F.col("ts") - F.col("prev") > gap_ms)
    e = e.withColumn("start", is_start.cast("int"))
    per_chunk = e.groupBy("userId", "chunk").agg(F.sum("start").alias("n_starts"))
    offsets = per_chunk.withColumn(
        "offset", F.coalesce(F.sum("n_starts").over(
            by_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    running = F.sum("start").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))
    numbered = (e.join(offsets.select("userId", "chunk", "offset"), ["userId", "chunk"])
                .withColumn("session_no", (F.col("offset") + running).cast("int")))
    return numbered.groupBy("userId", "session_no").agg(
        start_time(F.min("ts")).alias("started"), start_time(F.max("ts")).alias("ended"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("page") == "NextSong", 1)).alias("plays"))


ITEM_CHUNK = 1024


def _item_chunk() -> F.Column:
    return F.floor(F.col("itemInSession") / F.lit(ITEM_CHUNK))


def song_feedback(events: DataFrame) -> DataFrame:
    """Plays and thumbs per song; a thumb goes to the session's previous play.

    The previous play is found with a chunked neighbour lookup, so a very
    long session never forms a single task.
    """
    e = unique_events(events.where(F.col("page").isin("NextSong", "Thumbs Up", "Thumbs Down")))
    is_play = (F.col("page") == "NextSong") & F.col("song").isNotNull() & F.col("artist").isNotNull()
    e = e.select("sessionId", "itemInSession", "page", "song", "artist", is_play.alias("is_play"))
    e = neighbour(e, ["sessionId"], ["itemInSession"], _item_chunk(),
                  F.struct("song", "artist"), F.col("is_play"), out="prior")
    credited = e.where(F.col("is_play") | (F.col("page") != "NextSong")).select(
        F.when(F.col("is_play"), F.col("song")).otherwise(F.col("prior.v.song")).alias("song"),
        F.when(F.col("is_play"), F.col("artist")).otherwise(F.col("prior.v.artist")).alias("artist"),
        "is_play", "page")
    per = credited.where(F.col("song").isNotNull()).groupBy("song", "artist").agg(
        F.count(F.when(F.col("is_play"), 1)).alias("plays"),
        F.count(F.when(F.col("page") == "Thumbs Up", 1)).alias("thumbs_up"),
        F.count(F.when(F.col("page") == "Thumbs Down", 1)).alias("thumbs_down"))
    return per.where(F.col("plays") > 0)


def consecutive_repeats(events: DataFrame) -> DataFrame:
    """Plays whose previous play in the session is the same song."""
    p = unique_plays(events, "song", "artist").select("sessionId", "itemInSession", "song", "artist")
    p = neighbour(p, ["sessionId"], ["itemInSession"], _item_chunk(),
                  F.struct("song", "artist"), out="prev")
    rep = p.where((F.col("prev.v.song") == F.col("song")) & (F.col("prev.v.artist") == F.col("artist")))
    return rep.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("repeats"),
                                             F.countDistinct("sessionId").alias("sessions"))


_ST = "make_timestamp((ts // 1000) * 1000000)"

SESSION_SUMMARY_SQL = """
WITH u AS (SELECT DISTINCT * FROM event_stg)
SELECT sessionId, max(userId) AS userId, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(*) FILTER (WHERE userId IS NULL) AS anonymous_events,
       make_timestamp((min(ts) // 1000) * 1000000) AS started,
       make_timestamp((max(ts) // 1000) * 1000000) AS ended,
       (max(ts) - min(ts)) / 1000.0 AS duration_seconds
FROM u GROUP BY sessionId"""

SESSIONIZE_BY_GAP_SQL = """
WITH u AS (SELECT DISTINCT * FROM event_stg WHERE userId IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY userId ORDER BY ts) IS NULL
                       OR ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) > 1800000
                     THEN 1 ELSE 0 END AS s FROM u),
n AS (SELECT *, CAST(sum(s) OVER (PARTITION BY userId ORDER BY ts
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_no FROM g)
SELECT userId, session_no, make_timestamp((min(ts) // 1000) * 1000000) AS started,
       make_timestamp((max(ts) // 1000) * 1000000) AS ended, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM n GROUP BY userId, session_no"""

SONG_FEEDBACK_SQL = """
WITH u AS (SELECT DISTINCT * FROM event_stg
           WHERE page IN ('NextSong', 'Thumbs Up', 'Thumbs Down')),
p AS (SELECT * FROM u WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL),
t AS (SELECT u.page, (SELECT arg_max([p.song, p.artist], p.itemInSession) FROM p
                      WHERE p.sessionId = u.sessionId AND p.itemInSession < u.itemInSession) AS c
      FROM u WHERE u.page <> 'NextSong'),
pc AS (SELECT song, artist, count(*) AS plays FROM p GROUP BY song, artist),
tc AS (SELECT c[1] AS song, c[2] AS artist,
              count(*) FILTER (WHERE page = 'Thumbs Up') AS up,
              count(*) FILTER (WHERE page = 'Thumbs Down') AS down
       FROM t WHERE c IS NOT NULL GROUP BY 1, 2)
SELECT pc.song, pc.artist, pc.plays, coalesce(up, 0) AS thumbs_up, coalesce(down, 0) AS thumbs_down
FROM pc LEFT JOIN tc ON pc.song = tc.song AND pc.artist = tc.artist"""

CONSECUTIVE_REPEATS_SQL = """
WITH p AS (SELECT DISTINCT * FROM event_stg
           WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL),
l AS (SELECT *, lag(song) OVER w AS ps, lag(artist) OVER w AS pa FROM p
      WINDOW w AS (PARTITION BY sessionId ORDER BY itemInSession))
SELECT song, artist, count(*) AS repeats, count(DISTINCT sessionId) AS sessions
FROM l WHERE ps = song AND pa = artist GROUP BY song, artist"""

STREAM_USER_SESSIONS_SQL = """
SELECT userId, started, ended, events, plays FROM (""" + SESSIONIZE_BY_GAP_SQL + ")"
