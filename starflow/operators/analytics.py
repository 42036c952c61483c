"""Listening analytics over the play log: plays, listeners, days, hours.

Conventions shared by every report:
- a play is an event with page exactly 'NextSong';
- rows equal in (sessionId, itemInSession) are one logged event, so
  reports that count events deduplicate on that key first (after the page
  filter, so the shuffle only moves plays);
- days, hours and weekdays are UTC, computed from epoch milliseconds
  without the session time zone;
- distinct-user counts ignore NULL users.

Each report has a DuckDB statement of its result (``*_SQL``) over views
named after the input tables, used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.functions.timeparts import (month_start, start_time, utc_date, utc_hour,
                                          weekday_sunday0)

EVENT_KEY = ["sessionId", "itemInSession"]


def unique_events(events: DataFrame) -> DataFrame:
    """One row per logged event: copies share (sessionId, itemInSession).

    Copies are few, so looking for them before the shuffle would only sort every
    input split, and spill it.
    """
    return events.repartition(*EVENT_KEY).dropDuplicates(EVENT_KEY)


def unique_plays(events: DataFrame, *not_null: str) -> DataFrame:
    """Deduplicated plays, optionally only those with the named columns set."""
    cond = F.col("page") == "NextSong"
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    return unique_events(events.where(cond))


def _listeners(col: str = "userId") -> F.Column:
    return F.countDistinct(col)


# top lists --------------------------------------------------------------------
def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def top_songs(events: DataFrame, n: int = 100) -> DataFrame:
    """The n most played (song, artist) pairs with distinct listeners."""
    per = (unique_plays(events, "song", "artist").groupBy("song", "artist")
           .agg(F.count(F.lit(1)).alias("plays"), _listeners().alias("listeners")))
    order = [F.col("plays").desc(), F.col("song").asc(), F.col("artist").asc()]
    return _ranked(per, order, n).select("rank", "song", "artist", "plays", "listeners")


def top_artists(events: DataFrame, n: int = 100) -> DataFrame:
    per = (unique_plays(events, "song", "artist").groupBy("artist")
           .agg(F.count(F.lit(1)).alias("plays"), _listeners().alias("listeners"),
                F.countDistinct("song").alias("songs")))
    order = [F.col("plays").desc(), F.col("artist").asc()]
    return _ranked(per, order, n).select("rank", "artist", "plays", "listeners", "songs")


def top_songs_per_day(events: DataFrame, n: int = 10) -> DataFrame:
    """The n most played songs of each UTC day.

    ``row_number() <= n`` lets Spark keep only each day's top n in every
    task before the shuffle (a partial window group limit).
    """
    per = (unique_plays(events, "song", "artist")
           .groupBy(utc_date("ts").alias("day"), "song", "artist")
           .agg(F.count(F.lit(1)).alias("plays")))
    w = Window.partitionBy("day").orderBy(F.col("plays").desc(), "song", "artist")
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("day", "rank", "song", "artist", "plays"))


def artist_listeners(events: DataFrame) -> DataFrame:
    return (unique_plays(events, "artist").groupBy("artist")
            .agg(F.count(F.lit(1)).alias("plays"), _listeners().alias("listeners")))


# time series ------------------------------------------------------------------
def daily_plays(events: DataFrame) -> DataFrame:
    return (unique_plays(events).groupBy(utc_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("plays"), _listeners().alias("listeners"),
                 F.countDistinct("sessionId").alias("sessions"),
                 F.sum("length").alias("seconds")))


def _hours(spark) -> DataFrame:
    return spark.range(24).select(F.col("id").cast("smallint").alias("hour"))


def plays_by_hour(events: DataFrame) -> DataFrame:
    """All 24 UTC hours with plays (0 if none) and their share of all plays."""
    per = unique_plays(events).groupBy(utc_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"))
    full = _hours(events.sparkSession).join(per, "hour", "left").select(
        "hour", F.coalesce("plays", F.lit(0)).alias("plays"))
    total = F.sum("plays").over(Window.partitionBy())
    return full.select("hour", "plays", F.try_divide("plays", total).alias("share"))


def plays_by_weekday(events: DataFrame) -> DataFrame:
    per = (unique_plays(events).groupBy(weekday_sunday0(utc_date("ts")).alias("weekday"))
           .agg(F.count(F.lit(1)).alias("plays"), _listeners().alias("listeners")))
    days = events.sparkSession.range(7).select(F.col("id").cast("smallint").alias("weekday"))
    return days.join(per, "weekday", "left").select(
        "weekday", F.coalesce("plays", F.lit(0)).alias("plays"),
        F.coalesce("listeners", F.lit(0)).alias("listeners"))


def _known(events: DataFrame) -> DataFrame:
    return events.where(F.col("userId").isNotNull())


def daily_active_users(events: DataFrame) -> DataFrame:
    return (_known(events).groupBy(utc_date("ts").alias("day"))
            .agg(F.countDistinct("userId").alias("active_users"),
                 F.countDistinct(F.when(F.col("level") == "paid", F.col("userId")))
                 .alias("paid_users")))


def monthly_active_users(events: DataFrame) -> DataFrame:
    return (_known(events).groupBy(month_start("ts").alias("month"))
            .agg(F.countDistinct("userId").alias("active_users"),
                 F.countDistinct(F.when(F.col("page") == "NextSong", F.col("userId")))
                 .alias("listeners")))


def plays_by_level(events: DataFrame) -> DataFrame:
    return (unique_plays(events).groupBy(utc_date("ts").alias("day"), "level")
            .agg(F.count(F.lit(1)).alias("plays"), _listeners().alias("listeners")))


def rolling_7day_active_users(events: DataFrame) -> DataFrame:
    """Distinct users over each day and the six before it, for every day.

    Each distinct (user, day) is spread to the seven days whose window
    holds it, so the count per day is a plain distinct count: no window
    over all rows and no per-user task. The calendar spans the first to
    the last active day, so idle days report 0.
    """
    active = _known(events).select("userId", utc_date("ts").alias("d")).distinct()
    spread = active.select("userId", F.explode(
        F.sequence(F.col("d"), F.date_add("d", 6))).alias("day"))
    bounds = active.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    counts = spread.groupBy("day").agg(F.countDistinct("userId").alias("active_7d"))
    return calendar.join(counts, "day", "left").select(
        "day", F.coalesce("active_7d", F.lit(0)).cast("bigint").alias("active_7d"))


def new_vs_returning_users(events: DataFrame) -> DataFrame:
    active = _known(events).select("userId", utc_date("ts").alias("day")).distinct()
    first = active.groupBy("userId").agg(F.min("day").alias("first_day"))
    tagged = active.join(first, "userId")
    return tagged.groupBy("day").agg(
        F.count(F.when(F.col("day") == F.col("first_day"), 1)).alias("new_users"),
        F.count(F.when(F.col("day") != F.col("first_day"), 1)).alias("returning_users"))


def page_counts_daily(events: DataFrame) -> DataFrame:
    return (unique_events(events).groupBy(utc_date("ts").alias("day"), "page")
            .agg(F.count(F.lit(1)).alias("events"), _listeners().alias("users"),
                 F.count(F.when(F.col("userId").isNull(), 1)).alias("anonymous_events")))


def error_rate_daily(events: DataFrame) -> DataFrame:
    per = unique_events(events).groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("status") == 404, 1)).alias("errors"))
    return per.withColumn("error_rate", F.col("errors") / F.col("events"))


def plays_rollup_cube(events: DataFrame) -> DataFrame:
    """Plays for all 8 groupings of (level, gender, weekday), with a bitmask."""
    p = unique_plays(events).select("level", "gender",
                                    weekday_sunday0(utc_date("ts")).alias("weekday"))
    return p.cube("level", "gender", "weekday").agg(
        F.grouping_id().cast("int").alias("grouping"),
        F.count(F.lit(1)).alias("plays")).select("level", "gender", "weekday", "grouping", "plays")


# users ------------------------------------------------------------------------
def user_listening_time(events: DataFrame) -> DataFrame:
    p = unique_plays(events, "userId")
    return p.groupBy("userId").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("length").alias("seconds"),
        F.countDistinct("song", "artist").alias("songs"),
        start_time(F.min("ts")).alias("first_play"),
        start_time(F.max("ts")).alias("last_play"))


def upgrade_conversions(events: DataFrame) -> DataFrame:
    """Earliest paid upgrade per user, plays before it, days since sign-up."""
    order = F.struct("ts", "sessionId", "itemInSession")
    up = (_known(events).where(F.col("page") == "Submit Upgrade").groupBy("userId")
          .agg(F.min("ts").alias("up_ts"),
               F.min_by(F.struct("registration"), order)["registration"].alias("registration")))
    plays = unique_plays(events, "userId").select("userId", "ts")
    before = (plays.join(up.select("userId", "up_ts"), "userId")
              .where(F.col("ts") < F.col("up_ts")).groupBy("userId")
              .agg(F.count(F.lit(1)).alias("plays_before")))
    return up.join(before, "userId", "left").select(
        "userId", start_time("up_ts").alias("upgraded_at"),
        F.coalesce("plays_before", F.lit(0)).alias("plays_before"),
        ((F.col("up_ts") - F.col("registration")) / F.lit(86_400_000.0)).alias(
            "days_since_registration"))


def churned_users(events: DataFrame) -> DataFrame:
    order = F.struct("ts", "sessionId", "itemInSession")
    cancel = (_known(events).where(F.col("page") == "Cancellation Confirmation")
              .groupBy("userId").agg(
                  F.min("ts").alias("c_ts"),
                  F.min_by(F.struct("level", "registration"), order).alias("row")))
    plays = unique_plays(events, "userId").groupBy("userId").agg(
        F.count(F.lit(1)).alias("plays"))
    return cancel.join(plays, "userId", "left").select(
        "userId", start_time("c_ts").alias("cancelled_at"),
        F.col("row.level").alias("level"),
        F.coalesce("plays", F.lit(0)).alias("plays"),
        ((F.col("c_ts") - F.col("row.registration")) / F.lit(86_400_000.0)).alias("tenure_days"))


def monthly_churn_rate(events: DataFrame) -> DataFrame:
    per = _known(events).groupBy(month_start("ts").alias("month")).agg(
        F.countDistinct("userId").alias("active_users"),
        F.countDistinct(F.when(F.col("page") == "Cancellation Confirmation", F.col("userId")))
        .alias("churned_users"))
    return per.withColumn("churn_rate", F.col("churned_users") / F.col("active_users"))


def registration_cohort_retention(events: DataFrame) -> DataFrame:
    """Active users per sign-up month and week since the user's sign-up."""
    rows = _known(events).where(F.col("registration").isNotNull()).select(
        "userId", "ts", "registration")
    reg = rows.groupBy("userId").agg(F.min("registration").alias("reg"))
    weeks = (rows.select("userId", "ts").join(reg, "userId")
             .select("userId", month_start("reg").alias("cohort"),
                     F.floor((F.col("ts") - F.col("reg")) / F.lit(604_800_000)).cast("int")
                     .alias("week"))
             .where(F.col("week") >= 0).distinct())
    active = weeks.groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("active_users"))
    size = weeks.groupBy("cohort").agg(F.countDistinct("userId").alias("cohort_size"))
    return active.join(size, "cohort").select("cohort", "week", "active_users", "cohort_size")


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Users reaching each step, each step after the previous one's row.

    Each step is an aggregate (earliest qualifying row per user) joined to
    the next page's rows: one row per user on the probe side, so a heavy
    user never forms a large group.
    """
    steps = ["NextSong", "Roll Advert", "Upgrade", "Submit Upgrade"]
    known = _known(events).select("userId", "page",
                                  F.struct("ts", "sessionId", "itemInSession").alias("o"))
    reached = known.where(F.col("page") == steps[0]).groupBy("userId").agg(F.min("o").alias("o"))
    counts = [reached.agg(F.count(F.lit(1)).alias("users")).select(
        F.lit(1).alias("step"), F.lit(steps[0]).alias("page"), "users")]
    for i, page in enumerate(steps[1:], start=2):
        cand = known.where(F.col("page") == page).select("userId", F.col("o").alias("c"))
        reached = (cand.join(reached, "userId").where(F.col("c") > F.col("o"))
                   .groupBy("userId").agg(F.min("c").alias("o")))
        counts.append(reached.agg(F.count(F.lit(1)).alias("users")).select(
            F.lit(i).alias("step"), F.lit(page).alias("page"), "users"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select(F.col("step").cast("int"), "page", F.col("users").cast("bigint"))


# text-derived -----------------------------------------------------------------
def _strip_quotes(ua):
    enclosed = ua.startswith('"') & ua.endswith('"') & (F.length(ua) >= 2)
    return F.when(enclosed, ua.substr(F.lit(2), F.length(ua) - F.lit(2))).otherwise(ua)


def user_agent_family(ua) -> tuple:
    """(client, os) of a user-agent string by ordered substring rules."""
    bare = _strip_quotes(ua)
    client = (F.when(bare.startswith("TuneDeck/"), "app")
              .when(ua.contains("Edg/"), "edge").when(ua.contains("Chrome/"), "chrome")
              .when(ua.contains("Firefox/"), "firefox").when(ua.contains("Safari/"), "safari")
              .otherwise("other"))
    os = (F.when(ua.contains("iPhone") | ua.contains("iPad") | ua.contains("iOS"), "ios")
          .when(ua.contains("Android"), "android").when(ua.contains("Windows"), "windows")
          .when(ua.contains("Macintosh"), "macos").when(ua.contains("Linux"), "linux")
          .otherwise("other"))
    return client, os


def user_agent_breakdown(events: DataFrame) -> DataFrame:
    e = unique_events(events.where(F.col("userAgent").isNotNull()))
    client, os = user_agent_family(F.col("userAgent"))
    return (e.groupBy(client.alias("client"), os.alias("os"))
            .agg(_listeners().alias("users"),
                 F.count(F.when(F.col("page") == "NextSong", 1)).alias("plays")))


def state_codes(location):
    """Distinct state codes of a location: the text after its last ', ',
    split on '-' and trimmed."""
    part = F.substring_index(location, ", ", -1)
    return F.array_distinct(F.transform(F.split(part, "-"), lambda c: F.trim(c)))


def plays_by_user_state(events: DataFrame) -> DataFrame:
    p = unique_plays(events, "location")
    codes = p.select("userId", F.explode(state_codes(F.col("location"))).alias("state"))
    return codes.groupBy("state").agg(F.count(F.lit(1)).alias("plays"),
                                      _listeners().alias("listeners"))


# DuckDB statements ------------------------------------------------------------
_U = "WITH u AS (SELECT DISTINCT * FROM event_stg) "
_UP = "WITH u AS (SELECT DISTINCT * FROM event_stg WHERE page = 'NextSong') "
_DAY = "CAST(make_timestamp(ts * 1000) AS DATE)"
_ST = "make_timestamp((ts // 1000) * 1000000)"

TOP_SONGS_SQL = _UP + """, per AS (
  SELECT song, artist, count(*) AS plays, count(DISTINCT userId) AS listeners
  FROM u WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY song, artist)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song, artist) AS INTEGER) AS rank,
       song, artist, plays, listeners
FROM per ORDER BY plays DESC, song, artist LIMIT 100"""

TOP_ARTISTS_SQL = _UP + """, per AS (
  SELECT artist, count(*) AS plays, count(DISTINCT userId) AS listeners,
         count(DISTINCT song) AS songs
  FROM u WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY artist)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist) AS INTEGER) AS rank,
       artist, plays, listeners, songs
FROM per ORDER BY plays DESC, artist LIMIT 100"""

TOP_SONGS_PER_DAY_SQL = _UP + f""", per AS (
  SELECT {_DAY} AS day, song, artist, count(*) AS plays
  FROM u WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY plays DESC, song, artist)
      AS INTEGER) AS rank FROM per)
SELECT day, rank, song, artist, plays FROM r WHERE rank <= 10"""

ARTIST_LISTENERS_SQL = _UP + """
SELECT artist, count(*) AS plays, count(DISTINCT userId) AS listeners
FROM u WHERE artist IS NOT NULL GROUP BY artist"""

DAILY_PLAYS_SQL = _UP + f"""
SELECT {_DAY} AS day, count(*) AS plays, count(DISTINCT userId) AS listeners,
       count(DISTINCT sessionId) AS sessions, sum(length) AS seconds
FROM u GROUP BY 1"""

PLAYS_BY_HOUR_SQL = _UP + """, per AS (
  SELECT CAST(hour(make_timestamp(ts * 1000)) AS SMALLINT) AS hour, count(*) AS plays
  FROM u GROUP BY 1),
h AS (SELECT CAST(range AS SMALLINT) AS hour FROM range(24)),
f AS (SELECT h.hour, coalesce(per.plays, 0) AS plays FROM h LEFT JOIN per USING (hour))
SELECT hour, plays, plays / sum(plays) OVER () AS share FROM f"""

PLAYS_BY_WEEKDAY_SQL = _UP + """, per AS (
  SELECT CAST(dayofweek(make_timestamp(ts * 1000)) AS SMALLINT) AS weekday,
         count(*) AS plays, count(DISTINCT userId) AS listeners
  FROM u GROUP BY 1),
d AS (SELECT CAST(range AS SMALLINT) AS weekday FROM range(7))
SELECT d.weekday, coalesce(plays, 0) AS plays, coalesce(listeners, 0) AS listeners
FROM d LEFT JOIN per USING (weekday)"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_DAY} AS day, count(DISTINCT userId) AS active_users,
       count(DISTINCT CASE WHEN level = 'paid' THEN userId END) AS paid_users
FROM event_stg WHERE userId IS NOT NULL GROUP BY 1"""

MONTHLY_ACTIVE_USERS_SQL = f"""
SELECT CAST(date_trunc('month', {_DAY}) AS DATE) AS month,
       count(DISTINCT userId) AS active_users,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN userId END) AS listeners
FROM event_stg WHERE userId IS NOT NULL GROUP BY 1"""

PLAYS_BY_LEVEL_SQL = _UP + f"""
SELECT {_DAY} AS day, level, count(*) AS plays, count(DISTINCT userId) AS listeners
FROM u GROUP BY 1, 2"""

ROLLING_7DAY_ACTIVE_USERS_SQL = f"""
WITH a AS (SELECT DISTINCT userId, {_DAY} AS d FROM event_stg WHERE userId IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM a)
SELECT cal.day, (SELECT count(DISTINCT userId) FROM a WHERE a.d BETWEEN cal.day - 6 AND cal.day)
       AS active_7d
FROM cal"""

NEW_VS_RETURNING_USERS_SQL = f"""
WITH a AS (SELECT DISTINCT userId, {_DAY} AS day FROM event_stg WHERE userId IS NOT NULL),
f AS (SELECT userId, min(day) AS first_day FROM a GROUP BY userId)
SELECT day, count(*) FILTER (WHERE day = first_day) AS new_users,
       count(*) FILTER (WHERE day <> first_day) AS returning_users
FROM a JOIN f USING (userId) GROUP BY day"""

PAGE_COUNTS_DAILY_SQL = _U + f"""
SELECT {_DAY} AS day, page, count(*) AS events, count(DISTINCT userId) AS users,
       count(*) FILTER (WHERE userId IS NULL) AS anonymous_events
FROM u GROUP BY 1, 2"""

ERROR_RATE_DAILY_SQL = _U + f"""
SELECT {_DAY} AS day, count(*) AS events, count(*) FILTER (WHERE status = 404) AS errors,
       (count(*) FILTER (WHERE status = 404)) / count(*) AS error_rate
FROM u GROUP BY 1"""

PLAYS_ROLLUP_CUBE_SQL = _UP + """
SELECT level, gender, CAST(dayofweek(make_timestamp(ts * 1000)) AS SMALLINT) AS weekday,
       CAST(grouping(level, gender, dayofweek(make_timestamp(ts * 1000))) AS INTEGER) AS grouping,
       count(*) AS plays
FROM u GROUP BY CUBE (level, gender, dayofweek(make_timestamp(ts * 1000)))"""

USER_LISTENING_TIME_SQL = _UP + f"""
SELECT userId, count(*) AS plays, sum(length) AS seconds,
       count(DISTINCT CASE WHEN song IS NOT NULL AND artist IS NOT NULL
                           THEN [song, artist] END) AS songs,
       make_timestamp((min(ts) // 1000) * 1000000) AS first_play,
       make_timestamp((max(ts) // 1000) * 1000000) AS last_play
FROM u WHERE userId IS NOT NULL GROUP BY userId"""

UPGRADE_CONVERSIONS_SQL = f"""
WITH up AS (
  SELECT userId, min(ts) AS up_ts,
         arg_min([registration], (ts, sessionId, itemInSession))[1] AS reg
  FROM event_stg WHERE page = 'Submit Upgrade' AND userId IS NOT NULL GROUP BY userId),
p AS (SELECT DISTINCT * FROM event_stg WHERE page = 'NextSong' AND userId IS NOT NULL)
SELECT up.userId, make_timestamp((up_ts // 1000) * 1000000) AS upgraded_at,
       (SELECT count(*) FROM p WHERE p.userId = up.userId AND p.ts < up.up_ts) AS plays_before,
       (up_ts - reg) / 86400000.0 AS days_since_registration
FROM up"""

CHURNED_USERS_SQL = """
WITH c AS (
  SELECT userId, min(ts) AS c_ts,
         arg_min({'level': level, 'reg': registration}, (ts, sessionId, itemInSession)).level
           AS level,
         arg_min({'level': level, 'reg': registration}, (ts, sessionId, itemInSession)).reg AS reg
  FROM event_stg WHERE page = 'Cancellation Confirmation' AND userId IS NOT NULL GROUP BY userId),
p AS (SELECT userId, count(*) AS plays FROM (SELECT DISTINCT * FROM event_stg
      WHERE page = 'NextSong' AND userId IS NOT NULL) GROUP BY userId)
SELECT c.userId, make_timestamp((c_ts // 1000) * 1000000) AS cancelled_at, c.level,
       coalesce(p.plays, 0) AS plays, (c_ts - reg) / 86400000.0 AS tenure_days
FROM c LEFT JOIN p USING (userId)"""

MONTHLY_CHURN_RATE_SQL = f"""
SELECT CAST(date_trunc('month', {_DAY}) AS DATE) AS month,
       count(DISTINCT userId) AS active_users,
       count(DISTINCT CASE WHEN page = 'Cancellation Confirmation' THEN userId END) AS churned_users,
       count(DISTINCT CASE WHEN page = 'Cancellation Confirmation' THEN userId END)
         / count(DISTINCT userId) AS churn_rate
FROM event_stg WHERE userId IS NOT NULL GROUP BY 1"""

REGISTRATION_COHORT_RETENTION_SQL = """
WITH r AS (SELECT userId, ts, registration FROM event_stg
           WHERE userId IS NOT NULL AND registration IS NOT NULL),
g AS (SELECT userId, min(registration) AS reg FROM r GROUP BY userId),
w AS (SELECT DISTINCT r.userId,
             CAST(date_trunc('month', CAST(make_timestamp(g.reg * 1000) AS DATE)) AS DATE) AS cohort,
             CAST(floor((r.ts - g.reg) / 604800000) AS INTEGER) AS week
      FROM r JOIN g USING (userId)),
w2 AS (SELECT * FROM w WHERE week >= 0),
s AS (SELECT cohort, count(DISTINCT userId) AS cohort_size FROM w2 GROUP BY cohort)
SELECT cohort, week, count(*) AS active_users, any_value(cohort_size) AS cohort_size
FROM w2 JOIN s USING (cohort) GROUP BY cohort, week"""

UPGRADE_FUNNEL_SQL = """
WITH k AS (SELECT userId, page, (ts, sessionId, itemInSession) AS o FROM event_stg
           WHERE userId IS NOT NULL),
s1 AS (SELECT userId, min(o) AS o FROM k WHERE page = 'NextSong' GROUP BY userId),
s2 AS (SELECT k.userId, min(k.o) AS o FROM k JOIN s1 USING (userId)
       WHERE k.page = 'Roll Advert' AND k.o > s1.o GROUP BY k.userId),
s3 AS (SELECT k.userId, min(k.o) AS o FROM k JOIN s2 USING (userId)
       WHERE k.page = 'Upgrade' AND k.o > s2.o GROUP BY k.userId),
s4 AS (SELECT k.userId, min(k.o) AS o FROM k JOIN s3 USING (userId)
       WHERE k.page = 'Submit Upgrade' AND k.o > s3.o GROUP BY k.userId)
SELECT 1 AS step, 'NextSong' AS page, (SELECT count(*) FROM s1) AS users
UNION ALL SELECT 2, 'Roll Advert', (SELECT count(*) FROM s2)
UNION ALL SELECT 3, 'Upgrade', (SELECT count(*) FROM s3)
UNION ALL SELECT 4, 'Submit Upgrade', (SELECT count(*) FROM s4)"""

USER_AGENT_BREAKDOWN_SQL = """
WITH u AS (SELECT DISTINCT * FROM event_stg WHERE userAgent IS NOT NULL),
c AS (SELECT *, CASE WHEN length(userAgent) >= 2 AND starts_with(userAgent, '"')
                          AND ends_with(userAgent, '"')
                     THEN substr(userAgent, 2, length(userAgent) - 2) ELSE userAgent END AS bare
      FROM u)
SELECT CASE WHEN starts_with(bare, 'TuneDeck/') THEN 'app'
            WHEN contains(userAgent, 'Edg/') THEN 'edge'
            WHEN contains(userAgent, 'Chrome/') THEN 'chrome'
            WHEN contains(userAgent, 'Firefox/') THEN 'firefox'
            WHEN contains(userAgent, 'Safari/') THEN 'safari' ELSE 'other' END AS client,
       CASE WHEN contains(userAgent, 'iPhone') OR contains(userAgent, 'iPad')
                 OR contains(userAgent, 'iOS') THEN 'ios'
            WHEN contains(userAgent, 'Android') THEN 'android'
            WHEN contains(userAgent, 'Windows') THEN 'windows'
            WHEN contains(userAgent, 'Macintosh') THEN 'macos'
            WHEN contains(userAgent, 'Linux') THEN 'linux' ELSE 'other' END AS os,
       count(DISTINCT userId) AS users, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM c GROUP BY 1, 2"""

PLAYS_BY_USER_STATE_SQL = """
WITH u AS (SELECT DISTINCT * FROM event_stg WHERE page = 'NextSong' AND location IS NOT NULL),
p AS (SELECT userId, sessionId, itemInSession,
             CASE WHEN strpos(location, ', ') > 0
                  THEN split_part(location, ', ', len(string_split(location, ', ')))
                  ELSE location END AS part FROM u),
c AS (SELECT DISTINCT sessionId, itemInSession, userId, trim(unnest(string_split(part, '-'))) AS state
      FROM p)
SELECT state, count(*) AS plays, count(DISTINCT userId) AS listeners FROM c GROUP BY state"""

HOURLY_PLAYS_SQL = _UP + """
SELECT make_timestamp((ts // 3600000) * 3600000000) AS window_start, count(*) AS plays,
       count(DISTINCT userId) AS listeners
FROM u GROUP BY 1"""
STREAM_HOURLY_PLAYS_SQL = HOURLY_PLAYS_SQL
