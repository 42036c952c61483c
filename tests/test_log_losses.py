"""Sessions that overlap and events that never came, against plain versions."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starflow import jobs
from starflow.operators.overlaps import OVERLAPPING_SESSIONS_SQL, overlapping_sessions
from starflow.operators.tracing import MISSING_SESSION_EVENTS_SQL, missing_session_events
from tests.conftest import assert_same_rows, data_root, duck
from tests.test_bruteforce import line_reason, strict_object

EVENT = "userId long, sessionId long, itemInSession int, ts long, length double, page string"


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_overlaps_match_second_by_second(spark, which):
    d = f"{data_root()}/{which}"
    assert_same_rows(jobs.overlapping_sessions(spark, d).collect(), duck(d).execute(OVERLAPPING_SESSIONS_SQL).fetchall())


def test_overlaps_of_long_short_and_touching_plays(spark):
    """Made-up plays of one busy user: (session, second, length)."""
    day = 86_400
    plays = [(1, 0, 3.0 * day), (1, 10, 5.0), (1, 2 * day, 1.5), (2, 12, 2.5), (2, 14, 1.0), (2, 3 * day - 1, 9.0), (3, 3 * day + 8, 1.0),
             (4, -5, 5.0), (4, 7 * day, 1e300), (5, 9 * day, 600.0), (5, 9 * day + 300, 600.0), (6, 3 * day + 7, 1.0), (7, 0, float("inf")), (7, 0, float("nan")), (7, 0, 0.0)]
    rows = [(9, s, i, t * 1000 + 999, n, "NextSong") for i, (s, t, n) in enumerate(plays)]
    events = spark.createDataFrame(rows * 2 + [(None, 8, 1, 0, 50.0, "NextSong"), (3, 8, 2, 0, 50.0, "NextSong"), (9, 8, 3, 0, 50.0, "Home")], EVENT)
    got = {(r.session_a, r.session_b): r.seconds for r in overlapping_sessions(events).collect()}
    seconds = {s: set() for s in range(1, 7)}
    for s, t, n in plays[:-3]:
        seconds[s].update(range(t, t + min(-int(-n // 1), 4 * day)))
    want = {(a, b): len(seconds[a] & seconds[b]) for a in seconds for b in seconds if a < b and seconds[a] & seconds[b]}
    assert got == want and want[1, 2] == 4 and want[4, 5] == 900
    assert overlapping_sessions(events.limit(0)).count() == 0


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_missing_events_match_sql(spark, which):
    d = f"{data_root()}/{which}"
    good = [strict_object(b) for b in pq.read_table(f"{d}/log_lines.parquet")["body"].to_pylist() if line_reason(b) is None]
    whole = lambda v: None if v is None else int(float(v)) if not str(v).lstrip("-").isdigit() else int(v)
    keys = ["sessionId", "itemInSession", "ts"]
    con = duck(d)
    con.register("delivered", pa.table({k: pa.array([whole(r.get(k)) for r in good], pa.int64()) for k in keys}))
    con.execute(f"CREATE VIEW received AS SELECT {', '.join(keys)} FROM event_stg UNION ALL SELECT * FROM delivered")
    assert_same_rows(jobs.missing_session_events(spark, d).collect(), con.execute(MISSING_SESSION_EVENTS_SQL).fetchall())


def test_missing_events_over_many_numbers(spark):
    events = spark.createDataFrame([(1, 5000, 9000), (1, 2, None), (1, 2, 3999), (1, 2, 4500), (1, -4, 1), (2, 0, 0), (None, 7, 0), (3, None, 0)], "sessionId long, itemInSession int, ts long")
    got = [(r.sessionId, r.first_missing, r.last_missing, r.missing, r.previous_at and r.previous_at.second, r.next_at.second) for r in missing_session_events(events).orderBy("first_missing").collect()]
    assert got == [(1, 0, 1, 2, None, 3), (1, 3, 4999, 4997, 3, 9)]
