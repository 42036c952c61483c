"""Table specs: column types, declared keys, required columns and layout.

The seven tables of the warehouse: two staging tables filled from JSON and
a star schema of one fact and four dimensions. A spec is plain data; the
warehouse in ``starflow.plans.warehouse`` turns it into DDL and writes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Layout:
    """How a table is stored.

    bucket_by: hash-distribute rows on this column (co-located joins and
      grouping without a shuffle), into at least ``buckets`` buckets.
    sort_by: order rows inside each file so row-group statistics skip data.
    partition_by: split into folders by value (partition pruning).
    replicated: small enough to broadcast to every task when joined.
    """

    bucket_by: str | None = None
    buckets: int = 8
    sort_by: str | None = None
    partition_by: str | None = None
    replicated: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    layout: Layout = field(default_factory=Layout)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, I, L, D, F = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.FloatType()
SMALL, TS, DAY = T.ShortType(), T.TimestampNTZType(), T.DateType()

EVENT_STG = TableSpec("event_stg", _struct(
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S),
    ("itemInSession", I), ("lastName", S), ("length", D), ("level", S),
    ("location", S), ("method", S), ("page", S), ("registration", L),
    ("sessionId", L), ("song", S), ("status", I), ("ts", L),
    ("userAgent", S), ("userId", L)))

SONG_STG = TableSpec("song_stg", _struct(
    ("song_id", S), ("title", S), ("duration", D), ("year", I),
    ("artist_id", S), ("artist_name", S), ("artist_latitude", F),
    ("artist_longitude", F), ("artist_location", S), ("num_songs", I)))

SONGPLAYS = TableSpec("songplays", _struct(
    ("songplayId", L), ("startTime", TS), ("userId", L), ("level", S),
    ("songId", S), ("artistId", S), ("sessionId", L), ("location", S),
    ("userAgent", S)),
    key=("songplayId",), required=("songplayId", "startTime", "userId"),
    layout=Layout(bucket_by="userId", sort_by="startTime"))

USERS = TableSpec("users", _struct(
    ("userId", L), ("firstName", S), ("lastName", S), ("gender", S), ("level", S)),
    key=("userId",), required=("userId",),
    layout=Layout(sort_by="userId", replicated=True))

SONGS = TableSpec("songs", _struct(
    ("songId", S), ("title", S), ("artistId", S), ("year", I), ("duration", D)),
    key=("songId",), required=("songId",),
    layout=Layout(bucket_by="artistId", sort_by="songId"))

ARTISTS = TableSpec("artists", _struct(
    ("artistId", S), ("name", S), ("location", S), ("latitude", F), ("longitude", F)),
    key=("artistId",), required=("artistId",),
    layout=Layout(sort_by="artistId", replicated=True))

TIME = TableSpec("time", _struct(
    ("startTime", TS), ("hour", SMALL), ("day", SMALL), ("week", SMALL),
    ("month", SMALL), ("year", SMALL), ("weekday", SMALL)),
    key=("startTime",), required=("startTime",),
    layout=Layout(partition_by="year", sort_by="startTime"))

#: The fact with one row per play; plays without a user are kept, so it is not bucketed by user.
RESOLVED_PLAYS = TableSpec("resolved_plays", _struct(
    ("sessionId", L), ("itemInSession", I), ("startTime", TS), ("userId", L), ("level", S),
    ("songId", S), ("artistId", S), ("location", S), ("userAgent", S), ("match", S)),
    key=("sessionId", "itemInSession"), required=("sessionId", "itemInSession"),
    layout=Layout(sort_by="startTime"))

#: The same with a generated key, for a star whose plays all have a user.
KEYED_PLAYS = TableSpec("songplays", T.StructType([SONGPLAYS.schema["songplayId"], *RESOLVED_PLAYS.schema.fields]),
                        key=SONGPLAYS.key, required=(*SONGPLAYS.required, *RESOLVED_PLAYS.key), layout=SONGPLAYS.layout)

#: Log lines that did not load, and why.
BAD_LINES = TableSpec("event_quarantine", _struct(("file", S), ("line_no", L), ("body", S), ("reason", S)))

#: Each play once, with the delivery that first brought it.
FIRST_PLAYS = TableSpec("first_plays", _struct(
    ("sessionId", L), ("itemInSession", I), ("day", DAY), ("userId", L), ("delivered", DAY)),
    key=("sessionId", "itemInSession"), required=("sessionId", "itemInSession", "day", "delivered"), layout=Layout(sort_by="day"))

#: What each delivery made of a day's figures.
PLAY_REVISIONS = TableSpec("daily_plays_revisions", _struct(
    ("day", DAY), ("delivered", DAY), ("revision", I), ("plays_added", L), ("plays", L), ("listeners", L), ("sessions", L)),
    key=("day", "delivered"), required=("day", "delivered"), layout=Layout(sort_by="day"))

STAGING_TABLES = (EVENT_STG, SONG_STG)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = STAGING_TABLES + STAR_TABLES

# The page names the service logs, as listed for the play log.
PAGE_NAMES = (
    "NextSong", "Home", "Thumbs Up", "Thumbs Down", "Add to Playlist",
    "Add Friend", "Roll Advert", "Logout", "Login", "Settings",
    "Save Settings", "Help", "About", "Error", "Upgrade", "Submit Upgrade",
    "Downgrade", "Submit Downgrade", "Cancel", "Cancellation Confirmation",
    "Register", "Submit Registration",
)
