"""Incremental loads: add newly delivered log or catalogue files to a built warehouse.

An increment first announces which files it takes under its load id, and records
them as processed when all tables are written. A run that stopped in between is
finished first, with exactly its own files and id, so it replaces and never
repeats what it had written; files delivered since form a load of their own. While
the files of a stopped load are missing, nothing else is loaded: it would count them
as done, or pair plays and songs twice.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.operators import star
from starflow.operators.keys import with_surrogate_key
from starflow.plans import pipeline as P
from starflow.plans.warehouse import Warehouse, new_load_id, overwrite_partitions
from starflow.schemas import ARTISTS, EVENT_STG, SONG_STG, SONGPLAYS, SONGS, STAR_TABLES, TIME, USERS
from starflow.sources import eventlog
from starflow.sources.eventlog import LoadError

ANNOUNCED, PROCESSED = P.LOAD_RECORDS
#: How the ids of catalogue loads begin.
CATALOGUE = "catalogue-"
#: Spark's Bloom filters before a join: for any size of the two sides, with 8 MB for up to 4 million keys.
BLOOM = "spark.sql.optimizer.runtime.bloomFilter."
EARLY_FILTERS = {"enabled": "true", "applicationSideScanSizeThreshold": "0", "creationSideThreshold": str(1 << 40),
                 "expectedNumItems": "4000000", "numBits": str(1 << 26)}


@contextmanager
def early_filters(spark: SparkSession):
    """Let joins drop most rows without a partner before they are shuffled, then restore the settings.

    By default Spark does so only where one side is small and the other very large.
    """
    before = {key: spark.conf.get(BLOOM + key, None) for key in EARLY_FILTERS}
    for key, value in EARLY_FILTERS.items():
        spark.conf.set(BLOOM + key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(BLOOM + key)
            else:
                spark.conf.set(BLOOM + key, value)


def _recorded(wh: Warehouse, table: str) -> DataFrame:
    wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.name(table)} "
                 "(file string, load_id string) USING parquet PARTITIONED BY (load_id)")
    return wh.spark.table(wh.name(table))


def _load_new(wh: Warehouse, delivered: DataFrame, prefix: str, load) -> str | None:
    """Finish a stopped load, then load the delivered files (file) not seen before."""
    load_id = None
    finished = _recorded(wh, PROCESSED).select("load_id").distinct()
    unfinished = _recorded(wh, ANNOUNCED).join(finished, "load_id", "left_anti")
    for row in unfinished.select("load_id").distinct().collect():    # at most the one load that stopped
        load_id = row["load_id"]
        files = unfinished.where(F.col("load_id") == load_id)
        missing = files.join(delivered, "file", "left_anti").first()
        if missing or load_id.startswith(CATALOGUE) != (prefix == CATALOGUE):
            raise LoadError(f"load {load_id} was stopped: deliver its files again first, such as {(missing or files.first())['file']}")
        load(load_id)
    files = delivered.distinct().join(_recorded(wh, ANNOUNCED).select("file"), "file", "left_anti")
    if files.isEmpty():
        return load_id
    load_id = prefix + new_load_id()
    overwrite_partitions(files.withColumn("load_id", F.lit(load_id)), wh.name(ANNOUNCED))
    load(load_id)
    return load_id


def _files(wh: Warehouse, load_id: str) -> DataFrame:
    return _recorded(wh, ANNOUNCED).where(F.col("load_id") == load_id)


def _add_new_rows(wh: Warehouse, builds: dict, staged: DataFrame, load_id: str) -> None:
    """Append to each dimension the rows that ``staged`` gives and other loads have not."""
    for spec, build in builds.items():
        have = wh.read_with_load(spec).where(F.col("load_id") != load_id).drop("load_id")
        P.guarded_write(wh, build(staged).subtract(have), spec, load_id)


def _add_facts(wh: Warehouse, events: DataFrame, songs: DataFrame, load_id: str) -> None:
    facts = with_surrogate_key(wh.arranged(star.songplays(events, songs), SONGPLAYS), "songplayId", P.next_key(wh, load_id))
    P.guarded_write(wh, facts, SONGPLAYS, load_id)


def add_log_files(wh: Warehouse, lines: DataFrame, manifest: DataFrame) -> str | None:
    """Stage the lines of files not seen before and extend the star.

    Returns the last load id used, or None when there was nothing to do. Raises
    LoadError if files of a stopped load are missing from ``lines``.
    """
    eventlog.manifest_paths(manifest)   # reject a bad manifest before reading data

    def load(load_id: str) -> None:
        files = _files(wh, load_id)
        P.load_event_log_tolerant(wh, lines.join(files.select("file"), "file", "left_semi"), manifest, load_id)
        events = wh.read(EVENT_STG, load_id)
        _add_facts(wh, events, wh.read(SONG_STG), load_id)
        _add_new_rows(wh, {USERS: star.users, TIME: star.time}, events, load_id)
        overwrite_partitions(files, wh.name(PROCESSED))

    return _load_new(wh, lines.select("file"), "", load)


def add_song_files(wh: Warehouse, files: DataFrame) -> str | None:
    """Stage the records of catalogue files (path, body) not seen before and extend the star.

    Plays staged earlier gain the facts that the new records give them. Returns
    and raises as ``add_log_files`` does.
    """
    def load(load_id: str) -> None:
        new = _files(wh, load_id)
        P.load_song_files_tolerant(wh, files.join(new.select(F.col("file").alias("path")), "path", "left_semi"), load_id)
        songs = wh.read(SONG_STG, load_id)
        with early_filters(wh.spark):    # most plays staged earlier match no new record
            _add_facts(wh, wh.read(EVENT_STG), songs, load_id)
        _add_new_rows(wh, {SONGS: star.songs, ARTISTS: star.artists}, songs, load_id)
        overwrite_partitions(new, wh.name(PROCESSED))

    return _load_new(wh, files.select(F.col("path").alias("file")), CATALOGUE, load)


def added_rows(wh: Warehouse, load_id: str | None) -> DataFrame:
    """(table_name, rows_added, row_count) of every star table: what a load added, and what is there now."""
    added = wh.commits(load_id or "").groupBy("table_name").agg(F.max_by("row_count", "committed_at").alias("rows_added"))
    return star_sizes(wh).join(added, "table_name", "left").select(
        "table_name", F.coalesce("rows_added", F.lit(0)).alias("rows_added"), "row_count")


def star_sizes(wh: Warehouse) -> DataFrame:
    return wh.row_counts(list(STAR_TABLES))
