"""A star whose declared keys hold: one row per play, user, song, artist and second."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.operators import star
from starflow.operators.keys import ConstraintError, duplicate_keys, with_surrogate_key
from starflow.operators.resolve import resolved_plays
from starflow.operators.upserts import keyed_dimensions
from starflow.plans import pipeline as P
from starflow.plans.warehouse import Warehouse, new_load_id
from starflow.schemas import ARTISTS, EVENT_STG, KEYED_PLAYS, SONG_STG, SONGS, TIME, USERS
from starflow.sources import catalogue, eventlog


def first_events(parsed: DataFrame) -> DataFrame:
    """Good lines with session, number and time; of those equal in session and number the first by file and line."""
    whole = F.col("reason").isNull()
    for c in ("sessionId", "itemInSession", "ts"):
        whole = whole & F.col(c).isNotNull()
    rows = eventlog.rows_where(parsed, whole, ["file", "line_no", *EVENT_STG.columns])
    first = F.min_by(F.struct(*EVENT_STG.columns), F.struct("file", "line_no")).alias("first")
    return rows.groupBy("sessionId", "itemInSession").agg(first).select("first.*")


def build_keyed_star(wh: Warehouse, lines: DataFrame, manifest: DataFrame, files: DataFrame) -> None:
    """Fill an empty warehouse from raw files; bad lines and files go to quarantine.

    Plays without a user are left out, and so are catalogue records without a song or
    artist id. Raises ConstraintError if a key is null or repeats.
    """
    load_id = new_load_id()
    parsed = P.judged(eventlog.parse_log_lines(lines, eventlog.manifest_paths(manifest)))
    P.guarded_write(wh, first_events(parsed), EVENT_STG, load_id)
    P.write_quarantine(wh, eventlog.bad_rows(parsed), P.EVENT_QUARANTINE, load_id)
    parsed = P.judged(catalogue.parse_song_files(files))
    P.guarded_write(wh, catalogue.good_rows(parsed).where("song_id IS NOT NULL AND artist_id IS NOT NULL"), SONG_STG, load_id)
    P.write_quarantine(wh, catalogue.bad_rows(parsed), P.SONG_QUARANTINE, load_id)
    events, songs = wh.read(EVENT_STG), wh.read(SONG_STG)
    plays = wh.arranged(resolved_plays(events, songs).where("userId IS NOT NULL"), KEYED_PLAYS)
    for spec, rows in {KEYED_PLAYS: with_surrogate_key(plays, "songplayId"), TIME: star.time(events), **keyed_dimensions(events, songs)}.items():
        P.guarded_write(wh, rows, spec, load_id)
    require_unique(wh)


def require_unique(wh: Warehouse) -> None:
    """Raise ConstraintError if a stored table repeats a key."""
    keyed = [duplicate_keys(wh.read(spec), spec.key[0], spec.name) for spec in (KEYED_PLAYS, USERS, SONGS, ARTISTS, TIME)]
    plays = wh.read(KEYED_PLAYS).select(F.struct("sessionId", "itemInSession").alias("play"))
    repeated = reduce(DataFrame.unionByName, [*keyed, duplicate_keys(plays, "play", KEYED_PLAYS.name)]).first()
    if repeated:
        raise ConstraintError(f"{repeated['table_name']}: {repeated['row_count']} rows have the key {repeated['key_value']}")


def plays_with_dimensions(wh: Warehouse) -> DataFrame:
    """Every play of the keyed star with its user's level now, song title, artist name and weekday.

    Plays that no catalogue record matches meet no songs and artists: their null ids would all go to one task.
    """
    plays = wh.read(KEYED_PLAYS)
    known = (plays.where("songId IS NOT NULL")
             .join(wh.read(SONGS).select("songId", "title"), "songId", "left")
             .join(wh.replicated(ARTISTS).select("artistId", F.col("name").alias("artist_name")), "artistId", "left"))
    return (known.unionByName(plays.where("songId IS NULL"), allowMissingColumns=True)
            .join(wh.replicated(USERS).select("userId", F.col("level").alias("user_level")), "userId", "left")
            .join(wh.read(TIME).select("startTime", "weekday"), "startTime", "left")
            .select(*KEYED_PLAYS.columns, "user_level", "title", "artist_name", "weekday"))
