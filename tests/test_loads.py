"""Loader behaviour: typing rules, strict failure, quarantine, folder reads."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from starflow.operators import star
from starflow.plans import pipeline as P
from starflow.plans.warehouse import Warehouse
from starflow.schemas import EVENT_STG, SONG_STG
from starflow.sources import catalogue, eventlog
from starflow.sources.eventlog import LoadError, ManifestError
from starflow.sources.raw import read_files, read_log_folder
from tests import fixtures as fx


def staged(spark):
    wh = Warehouse.fresh(spark, "t")
    P.load_event_log(wh, fx.lines_frame(spark, fx.EVENTS), fx.manifest(spark))
    P.load_song_files(wh, fx.files_frame(spark, fx.SONGS))
    return wh


def test_golden_events_load_typed(spark):
    wh = staged(spark)
    ev = wh.read(EVENT_STG).orderBy("ts").collect()
    assert len(ev) == 7
    assert ev[0]["userId"] == 1 and ev[0]["registration"] == 1540000000000
    assert [r["userId"] for r in ev].count(None) == 1   # '' is NULL for a number
    assert wh.read(SONG_STG).count() == 5


def test_golden_star(spark):
    wh = staged(spark)
    events, songs = wh.read(EVENT_STG), wh.read(SONG_STG)
    facts = sorted((r["startTime"], r["userId"], r["level"], r["songId"], r["artistId"], r["sessionId"])
                   for r in star.songplays(events, songs).collect())
    t0 = dt.datetime(2018, 12, 31)
    t1 = dt.datetime(2021, 1, 3, 23, 59, 59)
    assert facts == [(t0, 1, "free", "S1", "A1", 10), (t0, 1, "free", "S1", "A1", 10),
                     (t0, 1, "paid", "S2", "A1", 10), (t1, 2, "free", "S3", "A2", 20),
                     (t1, 2, "free", "S4", "A2", 20)]
    users = sorted(tuple(r) for r in star.users(events).select("userId", "firstName", "level").collect())
    assert users == [(1, "Ada", "free"), (1, "Ada", "paid"), (2, "Bo", "free"), (3, "Cy", "paid")]
    assert star.songs(songs).count() == 4
    artists = sorted(tuple(r) for r in star.artists(songs).collect())
    assert ("A1", "Ann", "", None, None) in artists and len(artists) == 3
    times = {r["startTime"]: tuple(r)[1:] for r in star.time(events).collect()}
    assert times[t0] == (0, 31, 1, 12, 2018, 1)
    assert times[dt.datetime(2020, 2, 29, 12)] == (12, 29, 9, 2, 2020, 6)
    assert times[t1] == (23, 3, 53, 1, 2021, 0)
    assert times[dt.datetime(2024, 3, 10, 2, 30)] == (2, 10, 10, 3, 2024, 0)
    assert times[dt.datetime(2100, 1, 1)] == (0, 1, 53, 1, 2100, 5)


def test_time_does_not_depend_on_session_zone(spark):
    wh = staged(spark)
    events = wh.read(EVENT_STG)
    before = sorted(tuple(r) for r in star.time(events).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = sorted(tuple(r) for r in star.time(events).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


@pytest.mark.parametrize("bad", ['"abc"', "1.5", '{"x":1}', "true", '"12a"'])
def test_bad_user_id_fails_load_and_appends_nothing(spark, bad):
    wh = Warehouse.fresh(spark, "t")
    lines = fx.EVENTS + ['{"page":"Home","userId":%s,"sessionId":1,"ts":1}' % bad]
    with pytest.raises(LoadError):
        P.load_event_log(wh, fx.lines_frame(spark, lines), fx.manifest(spark))
    assert wh.read(EVENT_STG).count() == 0


@pytest.mark.parametrize("body", ['{"page":"Home"', "<html>", '{"a":1} {"b":2}', '{"a":1}x',
                                  '[{"a":1}]', '{"a":1},"#starflow-eol#"]'])
def test_malformed_lines_are_quarantined(spark, body):
    lines = fx.EVENTS + [body, ""]
    parsed = eventlog.parse_log_lines(fx.lines_frame(spark, lines),
                                      eventlog.manifest_paths(fx.manifest(spark)))
    reasons = {r["line_no"]: r["reason"] for r in parsed.collect()}
    assert reasons[8] == "malformed" and reasons[9] == "empty"
    assert all(reasons[i] is None for i in range(1, 8))


def test_value_rules(spark):
    lines = ['{"page":"Home","sessionId":1,"ts":"1796714942246","itemInSession":"3"}',
             '{"page":"Home","sessionId":"","ts":1.0e3,"length":"12.5"}',
             '{"page":"Home","sessionId":1,"ts":1,"itemInSession":19.5}',
             '{"page":"Home","sessionId":99999999999999999999,"ts":1}',
             '{"page":"Home","sessionId":1,"ts":1,"status":3000000000}',
             '{"page":"Home","sessionId":1,"ts":1,"length":"x"}']
    parsed = eventlog.parse_log_lines(fx.lines_frame(spark, lines),
                                      eventlog.manifest_paths(fx.manifest(spark))).orderBy("line_no")
    rows = parsed.collect()
    assert rows[0]["reason"] is None and rows[0]["ts"] == 1796714942246 and rows[0]["itemInSession"] == 3
    assert rows[1]["reason"] is None and rows[1]["sessionId"] is None and rows[1]["ts"] == 1000
    assert rows[1]["length"] == 12.5
    assert [r["reason"] for r in rows[2:]] == ["bad_value"] * 4


def test_manifest_with_17_paths_is_rejected_before_reading(spark):
    with pytest.raises(ManifestError):
        eventlog.manifest_paths(fx.manifest(spark, fx.MANIFEST_COLUMNS[:17]))


def test_manifest_maps_by_position(spark):
    # Column 1 is filled from a renamed, nested key.
    cols = ["$['meta']['who']"] + [f"$['{c}']" for c in fx.MANIFEST_COLUMNS[1:]]
    man = spark.createDataFrame([(i + 1, p) for i, p in enumerate(cols)], "pos int, jsonpath string")
    lines = ['{"meta":{"who":"Zed"},"page":"Home","sessionId":1,"ts":5}']
    row = eventlog.good_rows(eventlog.parse_log_lines(
        fx.lines_frame(spark, lines), eventlog.manifest_paths(man))).first()
    assert row["artist"] == "Zed"


def test_song_files_two_objects_pretty_printed_and_empty(spark):
    bodies = [fx.SONGS[0] + "\n" + fx.SONGS[2],
              '{\n  "song_id": "S9",\n  "title": "Nine",\n  "year": "1999"\n}\n',
              "", "   \n", '{"song_id": "S8", "year": 1.5}', '{"song_id": "S7"']
    parsed = catalogue.parse_song_files(fx.files_frame(spark, bodies))
    reasons = [r["reason"] for r in parsed.orderBy("path").collect()]
    assert reasons == [None, None, "empty", "empty", "bad_value", "malformed"]
    good = catalogue.good_rows(parsed).orderBy("song_id").collect()
    assert [r["song_id"] for r in good] == ["S1", "S2", "S9"]
    assert good[2]["year"] == 1999


def test_strict_song_load_ignores_empty_and_fails_on_truncated(spark):
    wh = Warehouse.fresh(spark, "t")
    assert P.load_song_files(wh, fx.files_frame(spark, fx.SONGS + [""])) == 5
    with pytest.raises(LoadError):
        P.load_song_files(wh, fx.files_frame(spark, fx.SONGS + ['{"song_id": "S7"']))
    assert wh.read(SONG_STG).count() == 5


def test_folder_readers_find_nested_files(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fx.write_tree(root + "/log", {"2019/01/a.json": "\n".join(fx.EVENTS[:3]) + "\n",
                                  "2019/02/deep/b.json": "\n".join(fx.EVENTS[3:])})
    lines = read_log_folder(spark, root + "/log")
    rows = lines.collect()
    assert len(rows) == 7
    assert sorted(r["line_no"] for r in rows if r["file"].endswith("a.json")) == [1, 2, 3]
    fx.write_tree(root + "/song", {f"A/B/{i}/x.json": b for i, b in enumerate(fx.SONGS)})
    assert read_files(spark, root + "/song").count() == 5
    wh = Warehouse.fresh(spark, "t")
    assert P.load_event_log(wh, lines, fx.manifest(spark)) == 7
