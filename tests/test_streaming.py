"""Streams survive stop and restart: final tables equal the batch results."""

from __future__ import annotations

import shutil
import tempfile

from pyspark.sql import functions as F

from starflow.operators import sessions, star
from starflow.operators.analytics import unique_plays
from starflow.functions.timeparts import utc_hour_start
from starflow.plans.warehouse import Warehouse
from starflow.schemas import EVENT_STG, SONGPLAYS, TIME
from starflow.sources import eventlog
from starflow.sources import tables as src
from starflow.streaming import jobs as stream_jobs
from starflow.streaming import streams as S
from tests.conftest import assert_same_rows


def split_events(spark, data_dir, parts=3):
    """Write event_stg as ``parts`` files, to arrive one per batch."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events = src.event_stg(spark, data_dir)
    cuts = [1788220800000 + i * (7948800000 // parts) for i in range(1, parts)]
    bounds = [None] + cuts + [None]
    for i in range(parts):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col("ts") >= bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (F.col("ts") < bounds[i + 1])
        events.where(cond).coalesce(1).write.parquet(f"{folder}/part{i}")
    return folder


def new_run(spark, name):
    wh = Warehouse.fresh(spark, name)
    return S.StreamRun(wh, f"{wh.location}/_ck", name)


def test_songplays_stream_restart_no_loss_no_repeats(spark, sf001):
    folder = split_events(spark, sf001)
    songs = src.song_stg(spark, sf001)
    r = new_run(spark, "sp")
    # First run sees only the first part; the restart picks up the rest.
    S.stream_songplays(S.event_stream(spark, f"{folder}/part0"), songs, r)
    first = r.warehouse.read(SONGPLAYS).count()
    for i in (1, 2):
        shutil.copytree(f"{folder}/part{i}", f"{folder}/part0/more{i}", dirs_exist_ok=False)
    stream = spark.readStream.schema(EVENT_STG.schema).option("recursiveFileLookup", "true") \
        .option("pathGlobFilter", "*.parquet").option("maxFilesPerTrigger", 1).parquet(f"{folder}/part0")
    S.stream_songplays(stream, songs, r)
    got = r.warehouse.read(SONGPLAYS)
    expect = star.songplays(src.event_stg(spark, sf001), songs)
    assert 0 < first < got.count()
    assert_same_rows(got.drop("songplayId").collect(), expect.collect())
    assert got.select("songplayId").distinct().count() == got.count()


def test_time_hourly_and_sessions_streams_equal_batch(spark, sf001):
    folder = split_events(spark, sf001)
    events = src.event_stg(spark, sf001)
    def stream():
        return (spark.readStream.schema(EVENT_STG.schema)
                .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
                .option("maxFilesPerTrigger", 1).parquet(folder))
    r = new_run(spark, "td")
    S.stream_time(stream(), r)
    S.stream_time(stream(), r)   # rerun on the same checkpoint changes nothing
    assert_same_rows(r.warehouse.read(TIME).collect(), star.time(events).collect())

    r = new_run(spark, "hp")
    S.stream_hourly_plays(stream(), r)
    got = spark.table(r.warehouse.name(S.HOURLY)).select("window_start", "plays", "listeners")
    expect = unique_plays(events).groupBy(utc_hour_start("ts").alias("window_start")).agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("userId").alias("listeners"))
    assert_same_rows(got.collect(), expect.collect())

    r = new_run(spark, "us")
    S.stream_sessions(stream(), r)
    got = spark.table(r.warehouse.name("user_sessions"))
    expect = sessions.gap_sessions(events).drop("session_no")
    assert_same_rows(got.collect(), expect.collect())


def test_log_ingest_stream_equals_tolerant_batch_load(spark, sf001):
    lines = src.log_lines(spark, sf001)
    paths = eventlog.manifest_paths(src.log_jsonpaths(spark, sf001))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, day in enumerate(["2026-12-0", "2026-12-1"]):
        lines.where(F.col("file").contains(day)).coalesce(1).write.parquet(f"{folder}/p{i}")
    def stream():
        return (spark.readStream.schema(S.LINE_SCHEMA)
                .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
                .option("maxFilesPerTrigger", 1).parquet(folder))
    r = new_run(spark, "li")
    S.ingest_log_lines(stream(), paths, r)
    S.ingest_log_lines(stream(), paths, r)
    parsed = eventlog.parse_log_lines(lines, paths)
    assert_same_rows(r.warehouse.read(EVENT_STG).collect(), eventlog.good_rows(parsed).collect())

    r = new_run(spark, "dd")
    S.dedupe_log_lines(stream(), paths, r)
    got = spark.table(r.warehouse.name("event_unique")).select(*EVENT_STG.columns)
    good = parsed.where(F.col("reason").isNull())
    first = good.groupBy("sessionId", "itemInSession").agg(
        F.min_by(F.struct(*EVENT_STG.columns), F.struct("file", "line_no")).alias("r")).select("r.*")
    assert_same_rows(got.collect(), first.collect())


def test_raw_log_folder_stream_with_restart(spark):
    from tests import fixtures as fx

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fx.write_tree(root, {"2019/01/a.json": "\n".join(fx.EVENTS[:4]) + "\n"})
    paths = eventlog.manifest_paths(fx.manifest(spark))
    r = new_run(spark, "raw")
    S.ingest_log_lines(S.raw_log_stream(spark, root), paths, r)
    assert r.warehouse.read(EVENT_STG).count() == 4
    # A second delivery, with one bad line, nested one level deeper.
    fx.write_tree(root, {"2019/02/deep/b.json": "\n".join(fx.EVENTS[4:] + ["<html>"])})
    S.ingest_log_lines(S.raw_log_stream(spark, root), paths, r)
    S.ingest_log_lines(S.raw_log_stream(spark, root), paths, r)
    assert r.warehouse.read(EVENT_STG).count() == 7
    bad = spark.table(r.warehouse.name("event_quarantine")).collect()
    assert [(b["line_no"], b["reason"]) for b in bad] == [(4, "malformed")]


def test_streams_read_tables_stored_as_a_file_or_as_a_folder(spark, tiny):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events, lines = src.event_stg(spark, tiny), src.log_lines(spark, tiny)
    events.repartition(3).write.parquet(f"{folder}/event_stg.parquet")
    lines.repartition(3).write.parquet(f"{folder}/log_lines.parquet")
    shutil.copy(f"{tiny}/log_jsonpaths.parquet", folder)
    sessions_ = sessions.gap_sessions(events).drop("session_no").collect()
    staged = eventlog.good_rows(eventlog.parse_log_lines(
        lines, eventlog.manifest_paths(src.log_jsonpaths(spark, tiny)))).collect()
    assert sessions_ and staged
    for stored in (tiny, folder):
        assert_same_rows(stream_jobs.stream_user_sessions(spark, stored).collect(), sessions_)
        assert_same_rows(stream_jobs.stream_log_ingest(spark, stored).collect(), staged)
