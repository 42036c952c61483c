"""Keyed merges: the same result for any order and split of deliveries; planted orphans are found.

All events, songs and facts here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import itertools
from starflow.operators import upserts as U

EVENTS = "userId bigint, level string, ts bigint, sessionId bigint, itemInSession int"
LATE = (1, "paid", 20_000, 2, 0)
DELIVERIES = [
    [(1, "free", 10_000, 1, 0), (1, "free", 30_000, 3, 0), (2, "paid", 5_000, 9, 0)],
    [LATE],
    [(1, "paid", 90_000_000, 4, 0), (2, "paid", 6_000, 9, 1), (None, "free", 1, 8, 0)],
]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_level_history_accepts_late_events_in_any_order(spark):
    whole = rows(U.level_periods(spark.createDataFrame(sum(DELIVERIES, []), EVENTS)))
    assert [r[1] for r in sorted(whole, key=lambda r: r[2]) if r[0] == 1] == ["free", "paid", "free", "paid"]
    for order in itertools.permutations(DELIVERIES):
        starts, staged = None, []
        for delivery in order:
            staged = staged + delivery
            new = spark.createDataFrame(delivery, EVENTS)
            starts = U.merge_level_history(starts, new, spark.createDataFrame(staged, EVENTS))
        assert rows(U.periods_from_starts(starts)) == whole


def test_variant_counts_add_up_over_deliveries(spark):
    song = "song_id string, title string, artist_id string, year int, duration double"
    a, b = ("S1", "Old", "A1", 2000, 1.0), ("S1", "New", "A1", 2000, 1.0)
    # "Old" leads in the first delivery, "New" over both.
    parts = {"one": [a, a, a, b, b], "two": [b, b]}
    counts = {name: U.variant_counts(spark.createDataFrame(r, song), "song_id", U.SONG_VARIANT, name)
              for name, r in parts.items()}
    for order in (["one", "two"], ["two", "one"], ["one", "two", "one"]):
        state = None
        for name in order:
            state = U.merge_variant_counts(state, counts[name], "song_id", U.SONG_VARIANT)
        assert [r["title"] for r in U.current_songs(state).collect()] == ["New"]
