"""Each job against an independent DuckDB statement of its result.

Run on the sf0.01 tables and on the odd tables (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from starflow import jobs
from starflow.operators import star
from tests.conftest import assert_same_rows, duck


def test_songplays_without_key_matches_duckdb(spark, sf001):
    got = jobs.build_songplays(spark, sf001).drop("songplayId").collect()
    assert_same_rows(got, duck(sf001).execute(star.SONGPLAYS_SQL).fetchall())


def test_songplay_keys_are_distinct_and_positive(spark, sf001):
    df = jobs.build_songplays(spark, sf001)
    row = df.selectExpr("count(*) n", "count(distinct songplayId) d", "min(songplayId) lo").first()
    assert row["n"] == row["d"] and row["lo"] >= 1


ZONE_SENSITIVE = ["build_time", "daily_plays", "plays_by_hour", "plays_by_weekday",
                  "monthly_active_users", "top_songs_per_day", "sessionize_by_gap",
                  "upgrade_conversions", "registration_cohort_retention", "plays_rollup_cube",
                  "primary_key_audit", "rolling_7day_active_users", "plays_wide"]
