"""Resolved plays, payouts, concurrency, file traces, audiences and erasure, against independent versions."""

from __future__ import annotations

import collections
import math
import unicodedata

import pyarrow.parquet as pq
import pytest

from starflow import jobs
from starflow.operators.audience import ARTIST_AUDIENCE_MONTHLY_SQL
from starflow.operators.concurrency import PEAK_CONCURRENT_PLAYS_SQL, peak_concurrent_plays
from starflow.plans import pipeline as P
from starflow.plans.warehouse import Warehouse
from starflow.schemas import EVENT_STG, SONGPLAYS, STAR_TABLES, USERS
from starflow.sources import tables as src
from tests.conftest import assert_same_rows, data_root, duck
from tests.test_bruteforce import line_reason, strict_object


def loose(text):
    return unicodedata.normalize("NFC", text.strip()).casefold()


def best_record(play, songs):
    """The record for a play by comparing it with all others: (song_id, artist_id, match)."""
    if play["song"] is None or play["artist"] is None:
        return None, None, "none"
    named = [s for s in songs if s["title"] is not None and s["artist_name"] is not None]
    for kind, key in (("exact", lambda x: x), ("loose", loose)):
        found = [s for s in named if key(s["title"]) == key(play["song"]) and key(s["artist_name"]) == key(play["artist"])]
        if found:
            def order(s):
                known = s["duration"] is not None and play["length"] is not None
                return not known, abs(s["duration"] - play["length"]) if known else 0, s["song_id"], s["artist_id"]
            best = min(found, key=order)
            return best["song_id"], best["artist_id"], kind
    return None, None, "none"


#: Made-up plays and records: spellings that only match loosely, ties, and unknown lengths.
PLAYS = [("STRASSE", "Kai", 200.0), ("Straße", "Kai", 200.0), (" café ", "KAI", 100.0), ("Café", "Kai", None), ("Two", "Kai", 150.0),
         ("Two", "Kai", 175.0), ("Two", None, 1.0), ("Gone", "Kai", 5.0), ("two", "kai", 1e9)]
RECORDS = [("S1", "Straße", "A1", "Kai", 190.0), ("S2", "Café", "A1", "Kai", None), ("S3", "Café", "A1", "Kai", 300.0), ("S9", "Two", "A1", "Kai", 100.0),
           ("S4", "Two", "A2", "Kai", 200.0), ("S4", "Two", "A1", "Kai", 200.0), ("S5", None, "A1", "Kai", 150.0), ("S5", "TWO", "A9", "Kai", 1e9)]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_peaks_match_sql(spark, which):
    d = f"{data_root()}/{which}"
    assert_same_rows(jobs.peak_concurrent_plays(spark, d).collect(), duck(d).execute(PEAK_CONCURRENT_PLAYS_SQL).fetchall())


def test_peak_counts_a_play_from_days_before(spark):
    day = 86_400_000
    rows = [(1, 0, 0, 3.0 * 86_400), (1, 1, 2 * day + 5_000, 2.5), (1, 2, 2 * day + 7_999, 1.0), (1, 3, 4 * day, 1.0), (1, 4, 0, float("nan")), (1, 5, 0, 0.0)]
    events = spark.createDataFrame([(s, i, t, n, "NextSong") for s, i, t, n in rows], "sessionId long, itemInSession int, ts long, length double, page string")
    got = {r.window_start.day: (r.starts, r.peak, r.peak_at.second) for r in peak_concurrent_plays(events).collect()}
    assert got == {1: (1, 1, 0), 3: (2, 3, 7), 5: (1, 1, 0)}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_file_traces_match_a_plain_count(spark, which):
    d = f"{data_root()}/{which}"
    records = collections.Counter((s["title"], s["artist_name"]) for s in pq.read_table(f"{d}/song_stg.parquet").to_pylist()
                                  if s["title"] is not None and s["artist_name"] is not None)
    want = collections.defaultdict(collections.Counter)
    for r in pq.read_table(f"{d}/log_lines.parquet").to_pylist():
        file, reason = want[r["file"]], line_reason(r["body"])
        file["lines"] += 1
        file[reason or "staged"] += 1
        line = strict_object(r["body"]) if reason is None else {}
        if line.get("page") == "NextSong":
            n = records[line.get("song"), line.get("artist")]
            file["plays"] += 1
            file["unmatched_plays"] += n == 0
            file["facts"] += n
    got = {r.file: r.asDict() for r in jobs.trace_log_files(spark, d).collect()}
    assert set(got) == set(want)
    for name, row in got.items():
        assert all(row[c] == want[name][c] for c in row if c != "file"), name


def test_audience_matches_sql_over_the_stored_star(spark, tiny, monkeypatch):
    built = []
    fresh = Warehouse.fresh.__func__
    monkeypatch.setattr(Warehouse, "fresh", classmethod(lambda cls, *a, **kw: built.append(fresh(cls, *a, **kw)) or built[-1]))
    got = jobs.artist_audience_monthly(spark, tiny)
    con = duck(tiny)
    for spec in STAR_TABLES:
        con.register(spec.name, built[0].read(spec).toArrow())
    assert_same_rows(got.collect(), con.execute(ARTIST_AUDIENCE_MONTHLY_SQL).fetchall())
    assert sum(r.facts for r in got.collect()) == built[0].count(SONGPLAYS)
    assert not [f for f in got.inputFiles() if f"/{SONGPLAYS.name}/" in f]    # facts are counted once, for listeners and top songs


def test_erasure_leaves_no_trace_in_any_file(spark, tiny):
    events, songs = src.event_stg(spark, tiny), src.song_stg(spark, tiny)
    wh = Warehouse.fresh(spark, "erase")
    P.reset_schema(wh)
    gone = {r.userId for r in events.where("page = 'Cancellation Confirmation' AND userId IS NOT NULL").collect()}
    assert gone
    # The second load holds nothing but rows of users to be erased, so its partitions become empty.
    P.run_from_staging_frames(wh, events, songs)
    P.run_from_staging_frames(wh, events.where(events.userId.isin(*gone)), songs.limit(0))
    before = {s.name: wh.read(s).collect() for s in (EVENT_STG, SONGPLAYS, USERS)}
    cancelled = events.where("page = 'Cancellation Confirmation'")
    report = {r[0].replace("event_staging", "event_stg"): (r[1], r[2]) for r in P.erase_users(wh, cancelled).collect()}
    for spec in (EVENT_STG, SONGPLAYS, USERS):
        keep = [r for r in before[spec.name] if r.userId not in gone]
        assert_same_rows(wh.read(spec).collect(), keep)
        assert report[spec.name] == (len(before[spec.name]) - len(keep), len(keep))
        files = spark.read.option("recursiveFileLookup", "true").parquet(f"{wh.location}/{spec.name}")
        assert files.where(files.userId.isin(*gone)).isEmpty()
    assert [r[1] for r in P.erase_users(wh, cancelled).collect()] == [0, 0, 0]
