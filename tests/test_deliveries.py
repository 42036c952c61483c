"""Deliveries taken back and reported, keyed stars and stored layouts, against plain versions."""

from __future__ import annotations

import collections
import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from starflow import jobs
from starflow.operators.keys import ConstraintError
from starflow.plans import deliveries, keyed
from starflow.plans import pipeline as P
from starflow.plans.warehouse import BUCKET_BYTES, Warehouse
from starflow.schemas import (ARTISTS, BAD_LINES, EVENT_STG, FIRST_PLAYS, KEYED_PLAYS, PLAY_REVISIONS, SONGPLAYS, SONGS, STAR_TABLES,
                              TIME, USERS)
from starflow.sources import tables as src
from starflow.sources.eventlog import LoadError
from tests.conftest import assert_same_rows, data_root
from tests.fixtures import EVENTS, SONGS as SONG_LINES, files_frame, lines_frame, manifest
from tests.test_bruteforce import line_reason, strict_object

DATE = re.compile(r"\d{4}-\d{2}-\d{2}")


def whole(v):
    return None if v in (None, "") else int(float(v)) if isinstance(v, float) else int(v)


def test_withdrawn_files_might_never_have_come(spark, tiny):
    lines, paths, songs = src.log_lines(spark, tiny), src.log_jsonpaths(spark, tiny), src.song_stg(spark, tiny)
    day = sorted({DATE.search(r.file)[0] for r in lines.select("file").distinct().collect()})[1]
    copies = lines.where(lines.file.contains(day)).selectExpr("'log/2030-01-01-again.json' AS file", "line_no", "body").where("line_no % 3 = 0")
    lines = lines.unionByName(copies)
    full, without = Warehouse.fresh(spark, "full"), Warehouse.fresh(spark, "without")
    for wh, given in ((full, lines), (without, lines.where(~lines.file.contains(day)))):
        P.reset_schema(wh)
        deliveries.load_deliveries(wh, given, paths, songs)
    tables = [EVENT_STG, BAD_LINES, SONGPLAYS, USERS, SONGS, ARTISTS, TIME]
    before = {s.name: full.read(s).collect() for s in tables}
    report = deliveries.withdraw(full, [day]).collect()
    assert report[0].rows_removed > 0 and report[2].rows_removed > 0
    for spec, line in zip(tables, report):
        now = full.read(spec).collect()
        assert (line.rows_removed + line.rows_left, line.rows_left) == (len(before[spec.name]), len(now)), spec.name
        assert not collections.Counter(map(str, now)) - collections.Counter(map(str, before[spec.name]))
        plain = [c for c in spec.columns if c != "songplayId"]
        assert_same_rows(full.read(spec).select(*plain).collect(), without.read(spec).select(*plain).collect())
    assert [r.rows_removed for r in deliveries.withdraw(full, [day]).collect()] == [0] * 7


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_revisions_match_a_replay_of_deliveries(spark, which):
    d = f"{data_root()}/{which}"
    plays, by_delivery = {}, collections.defaultdict(list)
    for r in pq.read_table(f"{d}/log_lines.parquet").to_pylist():
        found = DATE.search(r["file"])
        line = strict_object(r["body"]) if line_reason(r["body"]) is None else {}
        if found and line.get("page") == "NextSong":
            by_delivery[found[0]].append((r["file"], r["line_no"], *[whole(line.get(c)) for c in ("sessionId", "itemInSession", "userId", "ts")]))
    want = []
    for delivered in sorted(by_delivery):
        new = collections.Counter()
        for _, _, session, item, user, ts in sorted(by_delivery[delivered], key=lambda x: x[:2]):
            if None not in (session, item, ts) and (session, item) not in plays:
                plays[session, item] = dt.date(1970, 1, 1) + dt.timedelta(ts // 86_400_000), user
                new[plays[session, item][0]] += 1
        for day, n in new.items():
            held = [(s, u) for (s, _), (when, u) in plays.items() if when == day]
            revision = 1 + sum(w[0] == day for w in want)
            want.append((day, dt.date.fromisoformat(delivered), revision, n, len(held), len({u for _, u in held} - {None}), len({s for s, _ in held})))
    assert_same_rows(jobs.daily_plays_revisions(spark, d).collect(), want)

    # One update per delivery, each of them twice, records the same.
    lines, paths, wh = src.log_lines(spark, d), src.log_jsonpaths(spark, d), Warehouse.fresh(spark, "daily")
    dates = sorted(by_delivery)
    for upto in (dates[len(dates) // 2], dates[-1], dates[-1]):
        deliveries.update_daily_plays(wh, lines.where(lines.file.rlike(DATE.pattern)).where(f"regexp_substr(file, '{DATE.pattern.replace(chr(92), chr(92) * 2)}') <= '{upto}'"), paths)
    assert_same_rows(wh.read(PLAY_REVISIONS).collect(), want)
    last = {w[0]: w[4:] for w in want}
    assert {r.day: tuple(r)[1:] for r in wh.read_current(deliveries.DAILY_PLAYS).collect()} == last
    late = lines_frame(spark, ['{"page":"NextSong","sessionId":987654,"itemInSession":1,"ts":1546214400123}'], "log/2000-01-01.json")
    with pytest.raises(LoadError):
        deliveries.update_daily_plays(wh, late, paths)
    assert wh.count(FIRST_PLAYS) == len(plays)


def test_keyed_star_has_each_play_once(spark, tiny):
    first = {}
    for r in sorted(pq.read_table(f"{tiny}/log_lines.parquet").to_pylist(), key=lambda r: (r["file"].encode(), r["line_no"])):
        line = strict_object(r["body"]) if line_reason(r["body"]) is None else {}
        key = whole(line.get("sessionId")), whole(line.get("itemInSession"))
        if None not in (*key, line.get("ts")):
            first.setdefault(key, line)
    want = {k: whole(e["userId"]) for k, e in first.items() if e.get("page") == "NextSong" and whole(e.get("userId")) is not None}
    latest = {}
    for (session, item), e in first.items():
        if whole(e.get("userId")) is not None:
            user = whole(e["userId"])
            latest[user] = max(latest.get(user, ((),)), ((whole(e["ts"]), session, item), e.get("level")), key=lambda x: x[0])
    got = jobs.build_keyed_star(spark, tiny).collect()
    assert {(r.sessionId, r.itemInSession): r.userId for r in got} == want and len(got) == len(want)
    assert len({r.songplayId for r in got}) == len(got) and min(r.songplayId for r in got) > 0
    assert all(r.user_level == latest[r.userId][1] and r.weekday == r.startTime.isoweekday() % 7 for r in got)
    assert any(r.songId for r in got) and all((r.songId is None) == (r.title is None) == (r.artist_name is None) for r in got)


def test_repeated_keys_stop_a_keyed_star(spark):
    numbered = [e.replace("{", f'{{"itemInSession":{i},', 1) for i, e in enumerate(EVENTS)]
    wh = Warehouse.fresh(spark, "keyed")
    keyed.build_keyed_star(wh, lines_frame(spark, numbered * 2), manifest(spark), files_frame(spark, SONG_LINES))
    assert wh.count(KEYED_PLAYS) == 5
    report = keyed.plays_with_dimensions(wh)
    titles = collections.Counter(r.title for r in report.collect())
    assert sum(titles.values()) == 5 and titles[None] == wh.read(KEYED_PLAYS).where("songId IS NULL").count() > 0
    assert re.search(r"Filter isnull\(songId", report._jdf.queryExecution().optimizedPlan().toString())   # unmatched plays stay out of the song join
    P.guarded_write(wh, wh.read(USERS).limit(1), USERS, "again")
    with pytest.raises(ConstraintError, match="users"):
        keyed.require_unique(wh)


def test_stored_layouts(spark, tiny, monkeypatch):
    built = []
    fresh = Warehouse.fresh.__func__
    monkeypatch.setattr(Warehouse, "fresh", classmethod(lambda cls, *a, **kw: built.append(fresh(cls, *a, **kw)) or built[-1]))
    got = {r.table_name: (r.row_count, r.group_column, r.sort_column) for r in jobs.layout_star_tables(spark, tiny).collect()}
    groups = {"songplays": "userId", "songs": "artistId", "time": "year"}
    for spec in STAR_TABLES:
        count, group, order = got[spec.name]
        assert (count, group, order) == (built[0].count(spec), groups.get(spec.name), spec.layout.sort_by)
        files = collections.defaultdict(list)
        for r in spark.table(built[0].name(spec)).selectExpr("_metadata.file_path AS file", "_metadata.row_index AS place", f"`{order}` AS value").collect():
            files[r.file].append((r.place, r.value))
        for rows in files.values():
            values = [v for _, v in sorted(rows, key=lambda r: r[0])]
            assert values == sorted(values), spec.name


def test_buckets_follow_the_expected_size(spark):
    small = Warehouse.fresh(spark, "buckets", expected_bytes=lambda spec: 1)
    assert small.bucket_count(SONGPLAYS) == SONGPLAYS.layout.buckets
    large = Warehouse.fresh(spark, "buckets", expected_bytes=lambda spec: 40 * BUCKET_BYTES + 1)
    large.create(SONGPLAYS)
    assert Warehouse(spark, large.database, large.location).bucket_count(SONGPLAYS) == large.bucket_count(SONGPLAYS) == 41
