"""The ETL pipelines: reset, load staging, populate the star, run the job.

Steps run in order and each table commits on its own, as the job always
has: a failing step stops the run and earlier commits stay. Nothing is
cleared before a run, so a second run appends again; ``refresh`` (reset,
then run) is the repeatable form.

Each run has a load id. Every table write of a run replaces that run's
partition of the table, and the commit log says which tables a run has
finished, so restarting a stopped run with the same load id skips what
was committed and rewrites, never re-appends, what was not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.operators import star
from starflow.operators.keys import NULL_GUARD_MARK, ConstraintError, with_surrogate_key
from starflow.plans.warehouse import COMMITS, Warehouse, new_load_id, overwrite_partitions
from starflow.schemas import (ALL_TABLES, ARTISTS, EVENT_STG, SONG_STG, SONGPLAYS, SONGS,
                              STAR_TABLES, TIME, USERS, TableSpec)
from starflow.sources import catalogue, eventlog
from starflow.session import ensure_checkpoint_dir, stored
from starflow.sources.eventlog import BAD_LINE_MARK, LoadError

STAGING_NAMES = {EVENT_STG.name: "event_staging", SONG_STG.name: "song_staging"}
EVENT_QUARANTINE = "event_quarantine"
SONG_QUARANTINE = "song_quarantine"
#: Files that an increment has begun to load, and files that it has loaded.
LOAD_RECORDS = ("_announced_files", "_processed_files")


def _translate(err: Exception) -> Exception:
    text = str(err)
    if BAD_LINE_MARK in text:
        return LoadError(text.split(BAD_LINE_MARK, 1)[1].split("\n", 1)[0].strip(": "))
    if NULL_GUARD_MARK in text:
        return ConstraintError(text.split(NULL_GUARD_MARK, 1)[1].split("\n", 1)[0].strip(": "))
    return err


def guarded_write(wh: Warehouse, df: DataFrame, spec: TableSpec, load_id: str | None = None) -> int:
    """Write one table for a load, or for those that rows name, and commit it; returns the rows written."""
    try:
        stats = wh.write(df, spec, load_id)
    except Exception as err:  # the job failed inside Spark; say why in our terms
        new = _translate(err)
        if new is err:
            raise
        raise new from None
    if load_id:
        wh.commit(load_id, spec.name, stats["rows"], stats.get("max_key"))
    else:
        wh.commit_held(spec)
    return stats["rows"]


# schema ----------------------------------------------------------------------
def reset_schema(wh: Warehouse) -> None:
    """Drop all tables and what is remembered of earlier loads, then create the seven tables empty."""
    for table in (*ALL_TABLES, COMMITS, *LOAD_RECORDS, EVENT_QUARANTINE, SONG_QUARANTINE):
        wh.drop(table)
    for spec in ALL_TABLES:
        wh.create(spec)
    wh._create_commits()


# staging ---------------------------------------------------------------------
def stage_events(wh: Warehouse, events: DataFrame, load_id: str) -> int:
    """Append already typed event rows to event staging."""
    return guarded_write(wh, events.select(*EVENT_STG.columns), EVENT_STG, load_id)


def stage_songs(wh: Warehouse, songs: DataFrame, load_id: str) -> int:
    """Append already typed catalogue rows to song staging."""
    return guarded_write(wh, songs.select(*SONG_STG.columns), SONG_STG, load_id)


def load_event_log(wh: Warehouse, lines: DataFrame, manifest: DataFrame,
                   load_id: str | None = None) -> int:
    """Load JSON log lines into event staging; any bad line fails the load.

    The manifest is checked before any data is read. A failure raises
    ``LoadError`` and appends nothing.
    """
    paths = eventlog.manifest_paths(manifest)
    rows = eventlog.strict_rows(eventlog.parse_log_lines(lines, paths))
    return guarded_write(wh, rows, EVENT_STG, load_id or new_load_id())


def load_song_files(wh: Warehouse, files: DataFrame, load_id: str | None = None) -> int:
    """Load catalogue files into song staging; any bad record fails the load."""
    rows = catalogue.strict_rows(catalogue.parse_song_files(files))
    return guarded_write(wh, rows, SONG_STG, load_id or new_load_id())


def judged(parsed: DataFrame) -> DataFrame:
    """Parsed lines or files, written once for all who read them; only bad ones keep their text."""
    return stored(parsed.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body"))), "judged")


def load_event_log_tolerant(wh: Warehouse, lines: DataFrame, manifest: DataFrame,
                            load_id: str | None = None) -> tuple[int, int]:
    """Stage good lines and quarantine bad ones: (good rows, bad rows).

    Good and bad rows come from the same single parse.
    """
    load_id = load_id or new_load_id()
    paths = eventlog.manifest_paths(manifest)
    parsed = judged(eventlog.parse_log_lines(lines, paths))
    good = guarded_write(wh, eventlog.good_rows(parsed), EVENT_STG, load_id)
    bad = write_quarantine(wh, eventlog.bad_rows(parsed), EVENT_QUARANTINE, load_id)
    return good, bad


def load_song_files_tolerant(wh: Warehouse, files: DataFrame,
                             load_id: str | None = None) -> tuple[int, int]:
    """Stage the records of good files and quarantine bad files."""
    load_id = load_id or new_load_id()
    parsed = judged(catalogue.parse_song_files(files))
    good = guarded_write(wh, catalogue.good_rows(parsed), SONG_STG, load_id)
    bad = write_quarantine(wh, catalogue.bad_rows(parsed), SONG_QUARANTINE, load_id)
    return good, bad


def write_quarantine(wh: Warehouse, bad: DataFrame, table: str, load_id: str) -> int:
    """Append bad input rows with their reason to a quarantine table."""
    name = wh.name(table)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in bad.schema.fields)
    wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}, load_id string) "
                 "USING parquet PARTITIONED BY (load_id)")
    overwrite_partitions(bad.withColumn("load_id", F.lit(load_id)), name)
    rows = wh.spark.table(name).where(F.col("load_id") == load_id).count()
    wh.commit(load_id, table, rows)
    return rows


def quarantine(wh: Warehouse, table: str) -> DataFrame:
    return wh.spark.table(wh.name(table)).drop("load_id")


# star ------------------------------------------------------------------------
def next_key(wh: Warehouse, load_id: str) -> int:
    """One above the largest fact key held by other loads (1 when empty).

    Read from the commit log, which keeps each load's largest key, so an
    append never scans the fact table. Loads written without a commit
    record are covered by a scan of just those partitions.
    """
    if not wh.exists(SONGPLAYS):
        return 1
    logged = (wh.commits().where((F.col("table_name") == SONGPLAYS.name)
                                 & (F.col("load_id") != load_id))
              .groupBy().agg(F.max("max_key").alias("k"),
                             F.collect_set("load_id").alias("ids")).first())
    top = int(logged["k"] or 0)
    unlogged = sorted(wh.load_ids(SONGPLAYS) - set(logged["ids"] or []) - {load_id})
    if unlogged:
        part = wh.read_with_load(SONGPLAYS).where(F.col("load_id").isin(*unlogged))
        top = max(top, int(part.agg(F.max("songplayId")).first()[0] or 0))
    return top + 1


def build_table(wh: Warehouse, spec: TableSpec, events: DataFrame, songs: DataFrame,
                load_id: str) -> DataFrame:
    """The rows one star table gains from the given staging rows."""
    if spec is SONGPLAYS:
        return with_surrogate_key(wh.arranged(star.songplays(events, songs), SONGPLAYS), "songplayId",
                                  next_key(wh, load_id))
    if spec is USERS:
        return star.users(events)
    if spec is SONGS:
        return star.songs(songs)
    if spec is ARTISTS:
        return star.artists(songs)
    if spec is TIME:
        return star.time(events)
    raise ValueError(spec.name)


def populate_star(wh: Warehouse, load_id: str | None = None,
                  tables: tuple[TableSpec, ...] = STAR_TABLES) -> DataFrame:
    """Fill the star tables from all staged rows, in order, one commit each.

    Tables already committed for ``load_id`` are skipped, so calling again
    with the id of a stopped run finishes it. Returns (table_name,
    row_count) of the rows this load appended, read from the commit log.
    """
    load_id = load_id or new_load_id()
    done = wh.committed_tables(load_id)
    events, songs = wh.read(EVENT_STG), wh.read(SONG_STG)
    for spec in tables:
        if spec.name in done:
            continue
        guarded_write(wh, build_table(wh, spec, events, songs, load_id), spec, load_id)
    return report(wh, load_id, [s.name for s in tables])


def report(wh: Warehouse, load_id: str, names: list[str],
           rename: dict[str, str] | None = None) -> DataFrame:
    """Rows committed by a load, one per table, in pipeline order."""
    rename = rename or {}
    order = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i))])
    label = F.coalesce(F.create_map(*[x for n in names for x in (F.lit(n), F.lit(rename.get(n, n)))])[
        F.col("table_name")], F.col("table_name"))
    latest = (wh.commits(load_id).where(F.col("table_name").isin(names))
              .groupBy("table_name")
              .agg(F.max_by("row_count", "committed_at").alias("row_count")))
    return (latest.select(label.alias("table_name"), F.col("row_count").cast("bigint"),
                          order[F.col("table_name")].alias("_o"))
            .orderBy("_o").drop("_o"))


def run_etl(wh: Warehouse, lines: DataFrame, manifest: DataFrame, files: DataFrame,
            load_id: str | None = None, raise_on_error: bool = True) -> DataFrame:
    """Load log lines, then catalogue files, then populate the star.

    Stops at the first failure with earlier commits kept. With
    ``raise_on_error=False`` the failure is swallowed and the report lists
    only what was committed (nothing, when the first load fails).
    """
    load_id = load_id or new_load_id()
    names = [EVENT_STG.name, SONG_STG.name] + [s.name for s in STAR_TABLES]
    try:
        done = wh.committed_tables(load_id)
        if EVENT_STG.name not in done:
            load_event_log(wh, lines, manifest, load_id)
        if SONG_STG.name not in done:
            load_song_files(wh, files, load_id)
        populate_star(wh, load_id)
    except (LoadError, ConstraintError, eventlog.ManifestError):
        if raise_on_error:
            raise
    return report(wh, load_id, names, STAGING_NAMES)


def run_etl_tolerant(wh: Warehouse, lines: DataFrame, manifest: DataFrame,
                     files: DataFrame, load_id: str | None = None) -> DataFrame:
    """Tolerant loads (quarantine), then the star; rows per table afterwards."""
    load_id = load_id or new_load_id()
    load_event_log_tolerant(wh, lines, manifest, load_id)
    load_song_files_tolerant(wh, files, load_id)
    populate_star(wh, load_id)
    names = [EVENT_STG.name, SONG_STG.name, EVENT_QUARANTINE, SONG_QUARANTINE] + [
        s.name for s in STAR_TABLES]
    return report(wh, load_id, names, STAGING_NAMES)


def run_from_staging_frames(wh: Warehouse, events: DataFrame, songs: DataFrame,
                            load_id: str | None = None) -> str:
    """Append typed staging frames, then populate the star; returns the load id."""
    load_id = load_id or new_load_id()
    done = wh.committed_tables(load_id)
    if EVENT_STG.name not in done:
        stage_events(wh, events, load_id)
    if SONG_STG.name not in done:
        stage_songs(wh, songs, load_id)
    populate_star(wh, load_id)
    return load_id


def erase_users(wh: Warehouse, cancelled: DataFrame) -> DataFrame:
    """Remove the rows of the users in ``cancelled`` (userId) from every table with user data.

    Staging comes last: if the run stops, the users can still be found there.
    """
    ensure_checkpoint_dir(wh.spark)
    users = cancelled.where("userId IS NOT NULL").select("userId").distinct().checkpoint()
    rows = [(STAGING_NAMES.get(spec.name, spec.name), *wh.delete(spec, users, "userId")) for spec in (SONGPLAYS, USERS, EVENT_STG)]
    return wh.spark.createDataFrame(rows, "table_name string, rows_removed bigint, rows_left bigint")


def table_sizes(wh: Warehouse, specs=ALL_TABLES) -> DataFrame:
    """Total rows per table now, with staging tables under their report names."""
    return wh.row_counts(list(specs), [STAGING_NAMES.get(s.name, s.name) for s in specs])


def refresh(wh: Warehouse, events: DataFrame, songs: DataFrame) -> DataFrame:
    """Reset the schema, stage the inputs, populate: the single-run tables."""
    reset_schema(wh)
    run_from_staging_frames(wh, events, songs)
    return table_sizes(wh)
