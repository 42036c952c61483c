"""Runnable jobs over a folder of input tables: one function per job.

Each job takes a SparkSession and the folder holding the input Parquet
tables, runs on Spark, and returns a DataFrame. Jobs that write build a
fresh warehouse below the session's scratch root and return what they read
back from it, so a caller sees exactly what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.operators import analytics as _a
from starflow.operators import approx as _x
from starflow.operators import audience as _d
from starflow.operators import audits as _q
from starflow.operators import concurrency as _c
from starflow.operators import cooccurrence as _o
from starflow.operators import facts as _f
from starflow.operators import models as _m
from starflow.operators import overlaps as _l
from starflow.operators import recommend as _r
from starflow.operators import resolve as _v
from starflow.operators import sessions as _s
from starflow.operators import star
from starflow.operators import tracing as _t
from starflow.operators import upserts as _u
from starflow.operators.analytics import unique_events
from starflow.operators.keys import with_surrogate_key
from starflow.plans import deliveries as _p
from starflow.plans import incremental as I
from starflow.plans import keyed as _k
from starflow.plans import pipeline as P
from starflow.plans.warehouse import Warehouse, new_load_id
from starflow.schemas import (ARTISTS, EVENT_STG, PLAY_REVISIONS, RESOLVED_PLAYS, SONG_STG, SONGPLAYS, SONGS, STAR_TABLES,
                              TIME, USERS)
from starflow.sources import eventlog
from starflow.sources import tables as src
from starflow.sources.eventlog import LoadError


def _staging(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return src.event_stg(spark, data_dir), src.song_stg(spark, data_dir)


def _warehouse(spark: SparkSession, data_dir: str, label: str) -> Warehouse:
    """A new warehouse whose songs and facts get buckets to fit the input tables that they come from."""
    sources = {SONGS: ("song_stg", "song_files")}
    return Warehouse.fresh(spark, label, expected_bytes=lambda spec: max(
        src.table_bytes(spark, data_dir, name) for name in sources.get(spec, ("event_stg", "log_lines"))))


def _build_and_store(spark, data_dir, spec, label) -> DataFrame:
    events, songs = _staging(spark, data_dir)
    wh = _warehouse(spark, data_dir, label)
    load_id = new_load_id()
    P.guarded_write(wh, P.build_table(wh, spec, events, songs, load_id), spec, load_id)
    return wh.read(spec)


# star builds -----------------------------------------------------------------
def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song-play fact, stored bucketed by user and read back."""
    return _build_and_store(spark, data_dir, SONGPLAYS, "songplays")


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_and_store(spark, data_dir, USERS, "users")


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_and_store(spark, data_dir, SONGS, "songs")


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_and_store(spark, data_dir, ARTISTS, "artists")


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_and_store(spark, data_dir, TIME, "time")


def songplays_unstored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact rows with keys, without writing: the flagship read path."""
    events, songs = _staging(spark, data_dir)
    return with_surrogate_key(star.songplays(events, songs), "songplayId", 1)


# loads -----------------------------------------------------------------------
def load_event_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict load of the log lines; returns event staging afterwards.

    A bad line fails the load, which appends nothing: staging stays empty.
    """
    wh = _warehouse(spark, data_dir, "evload")
    wh.create(EVENT_STG)
    try:
        P.load_event_log(wh, src.log_lines(spark, data_dir), src.log_jsonpaths(spark, data_dir))
    except LoadError:
        pass
    return wh.read(EVENT_STG)


def load_song_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir, "songload")
    wh.create(SONG_STG)
    try:
        P.load_song_files(wh, src.song_files(spark, data_dir))
    except LoadError:
        pass
    return wh.read(SONG_STG)


def load_event_staging_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tolerant load; returns the quarantined lines with their reasons."""
    wh = _warehouse(spark, data_dir, "evquar")
    P.load_event_log_tolerant(wh, src.log_lines(spark, data_dir), src.log_jsonpaths(spark, data_dir))
    return P.quarantine(wh, P.EVENT_QUARANTINE)


def load_song_staging_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir, "songquar")
    P.load_song_files_tolerant(wh, src.song_files(spark, data_dir))
    return P.quarantine(wh, P.SONG_QUARANTINE)


# pipelines -------------------------------------------------------------------
def populate_star(spark: SparkSession, data_dir: str) -> DataFrame:
    events, songs = _staging(spark, data_dir)
    wh = _warehouse(spark, data_dir, "populate")
    load_id = new_load_id()
    P.stage_events(wh, events, load_id)
    P.stage_songs(wh, songs, load_id)
    return P.populate_star(wh, load_id)


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole strict job; rows appended per table (none if a load fails)."""
    wh = _warehouse(spark, data_dir, "etl")
    P.reset_schema(wh)
    return P.run_etl(wh, src.log_lines(spark, data_dir), src.log_jsonpaths(spark, data_dir),
                     src.song_files(spark, data_dir), raise_on_error=False)


def run_etl_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    events, songs = _staging(spark, data_dir)
    wh = _warehouse(spark, data_dir, "twice")
    P.reset_schema(wh)
    P.run_from_staging_frames(wh, events, songs)
    P.run_from_staging_frames(wh, events, songs)
    return P.table_sizes(wh)


def refresh_star(spark: SparkSession, data_dir: str) -> DataFrame:
    events, songs = _staging(spark, data_dir)
    wh = _warehouse(spark, data_dir, "refresh")
    return P.refresh(wh, events, songs)


def run_etl_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir, "etlq")
    P.reset_schema(wh)
    return P.run_etl_tolerant(wh, src.log_lines(spark, data_dir),
                              src.log_jsonpaths(spark, data_dir), src.song_files(spark, data_dir))


def layout_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the star with declared layouts; describe each table."""
    events, songs = _staging(spark, data_dir)
    wh = _warehouse(spark, data_dir, "layout")
    load_id = new_load_id()
    P.stage_events(wh, events, load_id)
    P.stage_songs(wh, songs, load_id)
    P.populate_star(wh, load_id)
    layouts = spark.createDataFrame([(spec.name, *wh.stored_layout(spec)) for spec in STAR_TABLES],
                                    "table_name string, group_column string, sort_column string")
    return wh.row_counts(list(STAR_TABLES)).join(layouts, "table_name").select("table_name", "row_count", "group_column", "sort_column")


def continue_songplay_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append facts in two batches split at 2026-11-01; keys keep growing."""
    events, songs = _staging(spark, data_dir)
    cut = 1793491200000
    wh = _warehouse(spark, data_dir, "keys")
    for batch in (events.where(F.col("ts") < cut), events.where(~(F.col("ts") < cut))):
        load_id = new_load_id()
        facts = with_surrogate_key(wh.arranged(star.songplays(batch, songs), SONGPLAYS), "songplayId",
                                   P.next_key(wh, load_id) if wh.exists(SONGPLAYS) else 1)
        P.guarded_write(wh, facts, SONGPLAYS, load_id)
    return wh.read(SONGPLAYS)


# staging maintenance ---------------------------------------------------------
def dedupe_event_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event staging with one row per logged event, written and read back."""
    wh = _warehouse(spark, data_dir, "dedupe")
    P.guarded_write(wh, unique_events(src.event_stg(spark, data_dir)), EVENT_STG, new_load_id())
    return wh.read(EVENT_STG)


# audits ----------------------------------------------------------------------
def _audit(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(*_staging(spark, data_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def _events_job(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(src.event_stg(spark, data_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def _songs_job(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(src.song_stg(spark, data_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def _lines_job(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(src.log_lines(spark, data_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job



primary_key_audit = _audit(_q.primary_key_audit)
not_null_audit = _audit(_q.not_null_audit)
unmatched_plays = _audit(_q.unmatched_plays)
ambiguous_plays = _audit(_q.ambiguous_plays)
validate_event_values = _events_job(_q.validate_event_values)
catalogue_conflicts = _songs_job(_q.catalogue_conflicts)
artist_variants = _songs_job(_q.artist_variants)
raw_key_drift = _lines_job(_q.raw_key_drift)
duplicate_log_lines = _lines_job(_q.duplicate_log_lines)
late_log_lines = _lines_job(_q.late_log_lines)

top_songs = _events_job(_a.top_songs)
top_artists = _events_job(_a.top_artists)
top_songs_per_day = _events_job(_a.top_songs_per_day)
artist_listeners = _events_job(_a.artist_listeners)
daily_plays = _events_job(_a.daily_plays)
plays_by_hour = _events_job(_a.plays_by_hour)
plays_by_weekday = _events_job(_a.plays_by_weekday)
daily_active_users = _events_job(_a.daily_active_users)
monthly_active_users = _events_job(_a.monthly_active_users)
plays_by_level = _events_job(_a.plays_by_level)
rolling_7day_active_users = _events_job(_a.rolling_7day_active_users)
new_vs_returning_users = _events_job(_a.new_vs_returning_users)
page_counts_daily = _events_job(_a.page_counts_daily)
error_rate_daily = _events_job(_a.error_rate_daily)
plays_rollup_cube = _events_job(_a.plays_rollup_cube)
user_listening_time = _events_job(_a.user_listening_time)
upgrade_conversions = _events_job(_a.upgrade_conversions)
churned_users = _events_job(_a.churned_users)
monthly_churn_rate = _events_job(_a.monthly_churn_rate)
registration_cohort_retention = _events_job(_a.registration_cohort_retention)
upgrade_funnel = _events_job(_a.upgrade_funnel)
user_agent_breakdown = _events_job(_a.user_agent_breakdown)
plays_by_user_state = _events_job(_a.plays_by_user_state)

session_summary = _events_job(_s.session_summary)
sessionize_by_gap = _events_job(_s.gap_sessions)
song_feedback = _events_job(_s.song_feedback)
consecutive_repeats = _events_job(_s.consecutive_repeats)

plays_by_release_decade = _audit(_f.plays_by_release_decade)
plays_by_artist_place = _audit(_f.plays_by_artist_place)
plays_wide = _audit(_f.plays_wide)
catalogue_by_decade = _songs_job(_f.catalogue_by_decade)


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the star, then look for fact rows without their dimension rows.

    Tables are stored without the not-null guard, so rows it would stop are counted too.
    """
    events, songs = _staging(spark, data_dir)
    wh = _warehouse(spark, data_dir, "integrity")
    load_id = new_load_id()
    for spec in STAR_TABLES:
        wh.write(P.build_table(wh, spec, events, songs, load_id), spec, load_id, guard=False)
    return _q.referential_integrity(wh.read(SONGPLAYS), wh.replicated(USERS), wh.read(SONGS),
                                    wh.replicated(ARTISTS), wh.read(TIME))


# keyed dimensions ------------------------------------------------------------
def _store_version(wh: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the next committed version of a keyed table; read it back."""
    wh.write_version(df, name)
    return wh.read_current(name)


def upsert_users_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all events into the current-users table, then merge again (no-op)."""
    events = src.event_stg(spark, data_dir)
    wh = _warehouse(spark, data_dir, "usercur")
    state = _store_version(wh, "users_current", _u.merge_users_current(None, events))
    state = _store_version(wh, "users_current", _u.merge_users_current(state, events))
    return _u.users_current_view(state)


def users_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    events = src.event_stg(spark, data_dir)
    wh = _warehouse(spark, data_dir, "levelhist")
    starts = _store_version(wh, "level_starts", _u.merge_level_history(None, events, events))
    starts = _store_version(wh, "level_starts", _u.merge_level_history(starts, events, events))
    return _u.periods_from_starts(starts)


def _merge_variants(spark, data_dir, label, key, cols, view):
    songs = src.song_stg(spark, data_dir)
    wh = _warehouse(spark, data_dir, label)
    counts = _u.variant_counts(songs, key, cols)
    state = _store_version(wh, f"{label}_counts", _u.merge_variant_counts(None, counts, key, cols))
    # Merging the same catalogue again changes nothing.
    state = _store_version(wh, f"{label}_counts", _u.merge_variant_counts(state, counts, key, cols))
    return _store_version(wh, label, view(state))


def upsert_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per artist id: the variant most catalogue records carry."""
    return _merge_variants(spark, data_dir, "artistcur", "artist_id", _u.ARTIST_VARIANT,
                           _u.current_artists)


def upsert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per song id: the record most catalogue rows carry."""
    return _merge_variants(spark, data_dir, "songcur", "song_id", _u.SONG_VARIANT,
                           _u.current_songs)


# increments ------------------------------------------------------------------
def incremental_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from staging, add the delivered log files, add them again (no-op)."""
    events, songs = _staging(spark, data_dir)
    wh = _warehouse(spark, data_dir, "incr")
    P.reset_schema(wh)
    P.run_from_staging_frames(wh, events, songs)
    lines, manifest = src.log_lines(spark, data_dir), src.log_jsonpaths(spark, data_dir)
    I.add_log_files(wh, lines, manifest)
    I.add_log_files(wh, lines, manifest)
    return I.star_sizes(wh)


def incremental_catalogue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from staging, then add the delivered catalogue files: rows gained and held per star table."""
    wh = _warehouse(spark, data_dir, "catalogue")
    P.reset_schema(wh)
    P.run_from_staging_frames(wh, *_staging(spark, data_dir))
    return I.added_rows(wh, I.add_song_files(wh, src.song_files(spark, data_dir)))


def erase_cancelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every stored row of users who cancelled: rows removed and left per table with user data."""
    wh = _warehouse(spark, data_dir, "erase")
    P.reset_schema(wh)
    P.run_from_staging_frames(wh, *_staging(spark, data_dir))
    return P.erase_users(wh, wh.read(EVENT_STG).where("page = 'Cancellation Confirmation'"))


def withdraw_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star from all delivered log files, then take back those of 2026-12-08."""
    wh = _warehouse(spark, data_dir, "withdraw")
    P.reset_schema(wh)
    _p.load_deliveries(wh, src.log_lines(spark, data_dir), src.log_jsonpaths(spark, data_dir), src.song_stg(spark, data_dir))
    return _p.withdraw(wh, ["2026-12-08"])


def daily_plays_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure of the daily listening report that a delivery brought or changed."""
    wh = _warehouse(spark, data_dir, "revisions")
    _p.update_daily_plays(wh, src.log_lines(spark, data_dir), src.log_jsonpaths(spark, data_dir))
    return wh.read(PLAY_REVISIONS)


def build_keyed_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star from raw files with one row per play, user, song, artist and second, joined by its keys."""
    wh = _warehouse(spark, data_dir, "keyed")
    _k.build_keyed_star(wh, src.log_lines(spark, data_dir), src.log_jsonpaths(spark, data_dir), src.song_files(spark, data_dir))
    return _k.plays_with_dimensions(wh)


# resolved plays --------------------------------------------------------------
def resolve_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact with one row per play and its best catalogue record, stored and read back."""
    wh = _warehouse(spark, data_dir, "resolved")
    P.guarded_write(wh, _v.resolved_plays(*_staging(spark, data_dir)), RESOLVED_PLAYS, new_load_id())
    return wh.read(RESOLVED_PLAYS)


def artist_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each paying listener's monthly unit, divided among the artists they played."""
    return _v.artist_payouts(resolve_songplays(spark, data_dir))


peak_concurrent_plays = _events_job(_c.peak_concurrent_plays)
overlapping_sessions = _events_job(_l.overlapping_sessions)
song_pairs_in_sessions = _events_job(_o.song_pairs_in_sessions)
artist_colisten_components = _events_job(_o.artist_colisten_components)
artist_colisten_rank = _events_job(_o.artist_colisten_rank)


def trace_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the lines of every log file to staging, quarantine and facts."""
    paths = eventlog.manifest_paths(src.log_jsonpaths(spark, data_dir))
    return _t.trace_log_files(eventlog.parse_log_lines(src.log_lines(spark, data_dir), paths), src.song_stg(spark, data_dir))


def missing_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numbered events that neither staging nor the delivered log lines hold."""
    used = ["sessionId", "itemInSession", "ts"]
    parsed = eventlog.parse_log_lines(src.log_lines(spark, data_dir), eventlog.manifest_paths(src.log_jsonpaths(spark, data_dir)))
    delivered = eventlog.rows_where(parsed, F.col("reason").isNull(), used)
    return _t.missing_session_events(src.event_stg(spark, data_dir).select(*used).unionByName(delivered))


def artist_audience_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the star with one row per user, song and artist, and report each artist's month from it."""
    events, songs = _staging(spark, data_dir)
    wh = _warehouse(spark, data_dir, "audience")
    load_id = new_load_id()
    keyed = _u.keyed_dimensions(events, songs)
    for spec in STAR_TABLES:
        rows = keyed[spec] if spec in keyed else P.build_table(wh, spec, events, songs, load_id)
        P.guarded_write(wh, rows, spec, load_id)
    return _d.artist_audience_monthly(wh.read(SONGPLAYS), wh.replicated(USERS), wh.read(SONGS),
                                      wh.replicated(ARTISTS), wh.read(TIME))


# approximate -----------------------------------------------------------------

approx_artist_listeners = _events_job(_x.approx_artist_listeners)
approx_daily_active_users = _events_job(_x.approx_daily_active_users)
approx_session_length_quantiles = _events_job(_x.approx_session_length_quantiles)
approx_top_songs = _events_job(_x.approx_top_songs)


# models ----------------------------------------------------------------------
user_segments = _events_job(_m.user_segments)
churn_prediction = _events_job(_m.churn_scores)
upgrade_propensity = _events_job(_m.upgrade_scores)


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unplayed catalogue songs per user from implicit play counts."""
    return _r.recommend(*_staging(spark, data_dir))
