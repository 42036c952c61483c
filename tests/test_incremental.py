"""Incremental log loads equal full builds over everything staged."""

from __future__ import annotations

import pytest

from starflow.operators import star
from starflow.plans import incremental as I
from starflow.plans import pipeline as P
from starflow.plans.warehouse import Warehouse
from starflow.schemas import ARTISTS, EVENT_STG, SONG_STG, SONGPLAYS, SONGS, TIME, USERS
from starflow.sources import catalogue, eventlog
from starflow.sources import tables as src
from tests.conftest import assert_same_rows


def test_increment_then_rerun(spark, tiny):
    events, songs = src.event_stg(spark, tiny), src.song_stg(spark, tiny)
    lines, manifest = src.log_lines(spark, tiny), src.log_jsonpaths(spark, tiny)
    wh = Warehouse.fresh(spark, "inc")
    P.reset_schema(wh)
    P.run_from_staging_frames(wh, events, songs)
    assert I.add_log_files(wh, lines, manifest) is not None
    before = {r[0]: r[1] for r in I.star_sizes(wh).collect()}
    assert I.add_log_files(wh, lines, manifest) is None
    assert {r[0]: r[1] for r in I.star_sizes(wh).collect()} == before

    good = eventlog.good_rows(eventlog.parse_log_lines(lines, eventlog.manifest_paths(manifest)))
    everything = events.unionByName(good)
    assert wh.read(EVENT_STG).count() == everything.count()
    assert_same_rows(wh.read(SONGPLAYS).drop("songplayId").collect(),
                     star.songplays(everything, songs).collect())
    assert_same_rows(wh.read(USERS).collect(), star.users(everything).collect())
    assert_same_rows(wh.read(TIME).collect(), star.time(everything).collect())
    assert wh.read(SONG_STG).count() == songs.count()
    keys = wh.read(SONGPLAYS).select("songplayId")
    assert keys.distinct().count() == keys.count()


def test_increment_stopped_midway_then_rerun(spark, tiny, monkeypatch):
    events, songs = src.event_stg(spark, tiny), src.song_stg(spark, tiny)
    lines, manifest = src.log_lines(spark, tiny), src.log_jsonpaths(spark, tiny)

    def build():
        wh = Warehouse.fresh(spark, "inc")
        P.reset_schema(wh)
        P.run_from_staging_frames(wh, events, songs)
        return wh

    clean = build()
    I.add_log_files(clean, lines, manifest)
    expect = {r[0]: r[1] for r in I.star_sizes(clean).collect()}

    wh = build()
    real = P.guarded_write

    def stop_at_time(w, df, spec, load_id):
        if spec is TIME:
            raise KeyboardInterrupt("stopped")   # the job dies before the time table
        return real(w, df, spec, load_id)

    monkeypatch.setattr(P, "guarded_write", stop_at_time)
    try:
        I.add_log_files(wh, lines, manifest)
    except KeyboardInterrupt:
        pass
    monkeypatch.setattr(P, "guarded_write", real)
    assert I.add_log_files(wh, lines, manifest) is not None
    assert {r[0]: r[1] for r in I.star_sizes(wh).collect()} == expect
    assert wh.read(EVENT_STG).count() == clean.read(EVENT_STG).count()


def test_files_delivered_after_a_stop_and_reload_after_reset(spark, tiny, monkeypatch):
    lines, manifest = src.log_lines(spark, tiny), src.log_jsonpaths(spark, tiny)
    names = [r["file"] for r in lines.select("file").distinct().orderBy("file").collect()]
    first = lines.where(lines["file"] != names[-1])
    good = eventlog.good_rows(eventlog.parse_log_lines(lines, eventlog.manifest_paths(manifest))).count()
    wh = Warehouse.fresh(spark, "inc")
    P.reset_schema(wh)
    P.stage_songs(wh, src.song_stg(spark, tiny), "songs")

    def stop(*args):
        raise KeyboardInterrupt("stopped")   # the job dies after staging, before the facts

    with monkeypatch.context() as patched:
        patched.setattr(I, "with_surrogate_key", stop)
        with pytest.raises(KeyboardInterrupt):
            I.add_log_files(wh, first, manifest)
    I.add_log_files(wh, lines, manifest)
    assert wh.read(EVENT_STG).count() == good
    facts = wh.read(SONGPLAYS).count()
    assert facts == star.songplays(wh.read(EVENT_STG), wh.read(SONG_STG)).count()

    P.reset_schema(wh)
    assert I.add_log_files(wh, lines, manifest) is not None
    assert wh.read(EVENT_STG).count() == good


def test_a_stopped_load_waits_for_its_files(spark, tiny, monkeypatch):
    lines, manifest = src.log_lines(spark, tiny), src.log_jsonpaths(spark, tiny)
    names = [r["file"] for r in lines.select("file").distinct().orderBy("file").collect()]
    good = eventlog.good_rows(eventlog.parse_log_lines(lines, eventlog.manifest_paths(manifest))).count()
    wh = Warehouse.fresh(spark, "inc")
    P.reset_schema(wh)
    P.stage_songs(wh, src.song_stg(spark, tiny), "songs")

    def stop(*args, **kw):
        raise KeyboardInterrupt("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(P, "load_event_log_tolerant", stop)
        with pytest.raises(KeyboardInterrupt):
            I.add_log_files(wh, lines.where(lines["file"] == names[0]), manifest)
    for call in (lambda: I.add_log_files(wh, lines.where(lines["file"] == names[1]), manifest),
                 lambda: I.add_song_files(wh, src.song_files(spark, tiny))):
        with pytest.raises(eventlog.LoadError, match="deliver its files again"):
            call()
    I.add_log_files(wh, lines, manifest)
    assert wh.read(EVENT_STG).count() == good
    assert wh.read(SONGPLAYS).count() == star.songplays(wh.read(EVENT_STG), wh.read(SONG_STG)).count()


def test_catalogue_delivery_equals_a_full_build(spark, tiny, monkeypatch):
    events, songs, files = src.event_stg(spark, tiny), src.song_stg(spark, tiny), src.song_files(spark, tiny)
    wh = Warehouse.fresh(spark, "cat")
    P.reset_schema(wh)
    P.run_from_staging_frames(wh, events, songs)
    sizes = {r[0]: r[1] for r in I.star_sizes(wh).collect()}
    real = P.guarded_write

    def stop_at_artists(w, df, spec, load_id):
        if spec is ARTISTS:
            raise KeyboardInterrupt("stopped")
        return real(w, df, spec, load_id)

    with monkeypatch.context() as patched:
        patched.setattr(P, "guarded_write", stop_at_artists)
        with pytest.raises(KeyboardInterrupt):
            I.add_song_files(wh, files)
    added = {r[0]: (r[1], r[2]) for r in I.added_rows(wh, I.add_song_files(wh, files)).collect()}
    assert I.add_song_files(wh, files) is None
    everything = songs.unionByName(catalogue.good_rows(catalogue.parse_song_files(files)))
    assert wh.read(SONG_STG).count() == everything.count() > songs.count()
    assert_same_rows(wh.read(SONGPLAYS).drop("songplayId").collect(), star.songplays(events, everything).collect())
    assert_same_rows(wh.read(SONGS).collect(), star.songs(everything).collect())
    assert_same_rows(wh.read(ARTISTS).collect(), star.artists(everything).collect())
    keys = wh.read(SONGPLAYS).select("songplayId")
    assert keys.distinct().count() == keys.count()
    assert set(added) == set(sizes)
    for name, (gained, now) in added.items():
        assert gained == now - sizes[name] and (gained > 0 or name in ("users", "time", "artists"))
