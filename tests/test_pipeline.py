"""Pipeline behaviour: commits per table, failures, reruns, resume, layout."""

from __future__ import annotations

import pytest

from starflow.operators.keys import ConstraintError
from starflow.plans import pipeline as P
from starflow.plans.warehouse import Warehouse
from starflow.schemas import ARTISTS, EVENT_STG, SONG_STG, SONGPLAYS, SONGS, TIME, USERS
from tests import fixtures as fx


def run(spark, wh, events=fx.EVENTS, songs=fx.SONGS, load_id=None):
    return P.run_etl(wh, fx.lines_frame(spark, events), fx.manifest(spark),
                     fx.files_frame(spark, songs), load_id=load_id)


def sizes(wh):
    return {r["table_name"]: r["row_count"] for r in P.table_sizes(wh).collect()}


SINGLE = {"event_staging": 7, "song_staging": 5, "songplays": 5, "users": 4, "songs": 4,
          "artists": 3, "time": 5}


def test_single_run_report(spark):
    wh = Warehouse.fresh(spark, "t")
    P.reset_schema(wh)
    report = {r["table_name"]: r["row_count"] for r in run(spark, wh).collect()}
    assert report == SINGLE
    assert sizes(wh) == SINGLE


def test_second_run_appends(spark):
    wh = Warehouse.fresh(spark, "t")
    P.reset_schema(wh)
    run(spark, wh)
    run(spark, wh)
    assert sizes(wh) == {"event_staging": 14, "song_staging": 10, "songplays": 25, "users": 8,
                         "songs": 8, "artists": 6, "time": 10}
    keys = wh.read(SONGPLAYS).select("songplayId")
    assert keys.distinct().count() == 25 and keys.where("songplayId < 1").count() == 0


def test_reset_then_run_repeats_single_run(spark):
    wh = Warehouse.fresh(spark, "t")
    for _ in range(2):
        P.reset_schema(wh)
        run(spark, wh)
        assert sizes(wh) == SINGLE


def test_matching_play_without_user_fails_fact_insert(spark):
    wh = Warehouse.fresh(spark, "t")
    P.reset_schema(wh)
    bad = '{"page":"NextSong","sessionId":50,"song":"Beta","artist":"Ann","ts":1546214400999}'
    with pytest.raises(ConstraintError):
        run(spark, wh, fx.EVENTS + [bad])
    s = sizes(wh)
    assert s["event_staging"] == 8 and s["song_staging"] == 5 and s["songplays"] == 0


def test_unmatched_play_without_user_adds_no_fact(spark):
    wh = Warehouse.fresh(spark, "t")
    P.reset_schema(wh)
    ok = '{"page":"NextSong","sessionId":50,"song":"Nope","artist":"Ann","ts":1546214400999}'
    run(spark, wh, fx.EVENTS + [ok])
    assert sizes(wh)["songplays"] == 5


def test_event_without_ts_fails_time_only(spark):
    wh = Warehouse.fresh(spark, "t")
    P.reset_schema(wh)
    with pytest.raises(ConstraintError):
        run(spark, wh, fx.EVENTS + ['{"page":"Home","sessionId":60}'])
    s = sizes(wh)
    assert (s["songplays"], s["users"], s["songs"], s["artists"], s["time"]) == (5, 4, 4, 3, 0)


def test_song_without_id_fails_songs_and_stops(spark):
    wh = Warehouse.fresh(spark, "t")
    P.reset_schema(wh)
    with pytest.raises(ConstraintError):
        run(spark, wh, songs=fx.SONGS + ['{"title":"Lone","artist_id":"A9","artist_name":"Nobody"}'])
    s = sizes(wh)
    assert s["songplays"] == 5 and s["users"] == 4 and s["songs"] == 0
    assert s["artists"] == 0 and s["time"] == 0


def test_resume_after_stop_finishes_without_duplicates(spark):
    wh = Warehouse.fresh(spark, "t")
    P.reset_schema(wh)
    load_id = "resume-test"
    P.stage_events(wh, P.eventlog.good_rows(P.eventlog.parse_log_lines(
        fx.lines_frame(spark, fx.EVENTS), P.eventlog.manifest_paths(fx.manifest(spark)))), load_id)
    P.stage_songs(wh, P.catalogue.good_rows(P.catalogue.parse_song_files(
        fx.files_frame(spark, fx.SONGS))), load_id)
    # Stop after two tables, with part of the third written but not committed.
    P.populate_star(wh, load_id, tables=(SONGPLAYS, USERS))
    events, songs = wh.read(EVENT_STG), wh.read(SONG_STG)
    wh.write(P.build_table(wh, SONGS, events, songs, load_id).limit(2), SONGS, load_id)
    P.populate_star(wh, load_id)
    s = sizes(wh)
    assert (s["songplays"], s["users"], s["songs"], s["artists"], s["time"]) == (5, 4, 4, 3, 5)


def test_layouts_and_plans(spark):
    wh = Warehouse.fresh(spark, "t", buckets=4)
    P.reset_schema(wh)
    run(spark, wh)
    per_user = wh.read(SONGPLAYS).groupBy("userId").count()
    plan = per_user._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan, "bucketed fact should group by user without a shuffle"
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = wh.read(SONGPLAYS).join(wh.replicated(ARTISTS), "artistId")
        assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "year" in wh.spark.table(wh.name(TIME)).columns
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {wh.name(TIME)}").collect()]
    assert all(p.startswith("year=") for p in parts)


def test_star_builds_use_no_python(spark, sf001):
    from starflow import jobs
    from starflow.operators import star
    from starflow.sources import tables as src

    events, songs = src.event_stg(spark, sf001), src.song_stg(spark, sf001)
    for df in [star.songplays(events, songs), star.users(events), star.songs(songs),
               star.artists(songs), star.time(events), jobs.songplays_unstored(spark, sf001)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_page_filter_and_columns_reach_the_scan(spark, sf001):
    from starflow.operators import star
    from starflow.sources import tables as src

    df = star.songplays(src.event_stg(spark, sf001), src.song_stg(spark, sf001))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in plan
    assert "ReadSchema: struct<artist:string,level:string,location:string,page:string" in plan


def test_variant_merge_is_idempotent_for_subsets(spark, sf001):
    from starflow.operators import upserts as U
    from starflow.sources import tables as src

    songs = src.song_stg(spark, sf001)
    key, cols = "artist_id", U.ARTIST_VARIANT
    full = U.variant_counts(songs, key, cols)
    state = U.merge_variant_counts(None, full, key, cols)
    once = sorted(tuple(r) for r in U.current_artists(state).collect())
    half = U.variant_counts(songs.sample(fraction=0.5, seed=3), key, cols)
    again = U.merge_variant_counts(U.merge_variant_counts(state, full, key, cols), half, key, cols)
    assert sorted(tuple(r) for r in U.current_artists(again).collect()) == once


def test_replicated_falls_back_above_the_size_limit(spark):
    wh = Warehouse.fresh(spark, "t")
    P.reset_schema(wh)
    run(spark, wh)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = wh.read(SONGPLAYS).join(wh.replicated(ARTISTS, max_bytes=1), "artistId")
        plan = small._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
