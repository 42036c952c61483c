"""Approximate reports stay inside their stated error bounds."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from starflow.functions import heavyhitters
from starflow.operators import analytics as A
from starflow.operators import approx as X
from starflow.operators import sessions as S
from starflow.sources import tables as src


def test_distinct_estimates(spark, sf001):
    events = src.event_stg(spark, sf001)
    exact = {r["artist"]: (r["plays"], r["listeners"]) for r in A.artist_listeners(events).collect()}
    est = {r["artist"]: (r["plays"], r["listeners_est"]) for r in X.approx_artist_listeners(events).collect()}
    assert exact.keys() == est.keys()
    for a, (plays, n) in exact.items():
        assert est[a][0] == plays
        assert abs(est[a][1] - n) <= (2 if n < 20 else 0.1 * n)
    exact = {r["day"]: r["active_users"] for r in A.daily_active_users(events).collect()}
    est = {r["day"]: r["active_users_est"] for r in X.approx_daily_active_users(events).collect()}
    assert exact.keys() == est.keys()
    for d, n in exact.items():
        assert abs(est[d] - n) <= (2 if n < 40 else 0.05 * n)


def test_quantiles_rank_error(spark, sf001):
    events = src.event_stg(spark, sf001)
    plays = sorted(r["plays"] for r in S.session_summary(events).select("plays").collect())
    n = len(plays)
    for r in X.approx_session_length_quantiles(events).collect():
        lo = sum(1 for p in plays if p < r["value"])
        hi = sum(1 for p in plays if p <= r["value"])
        target = r["q"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_bounds(spark, sf001):
    events = src.event_stg(spark, sf001)
    plays = A.unique_plays(events, "song", "artist")
    n = plays.count()
    exact = {(r["song"], r["artist"]): r["c"] for r in
             plays.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {(r["song"], r["artist"]): r["plays_est"]
           for r in X.approx_top_songs(plays.repartition(8)).collect()}
    for key, c in exact.items():
        if c >= 0.002 * n:
            assert key in got
        if c < 0.0005 * n:
            assert key not in got
    for key, e in got.items():
        assert abs(exact[key] - e) <= 0.0005 * n
    # Few counters over many tasks: the summaries must cut, and stay in bound.
    small = {(r["song"], r["artist"]): r["plays_est"]
             for r in X.approx_top_songs(plays.repartition(8), share=0.0, k=50).collect()}
    assert 0 < len(small)
    for key, e in small.items():
        assert exact[key] - n / 51 <= e <= exact[key]


def test_counters_are_cut_once_for_many_batches(monkeypatch):
    cuts, cut = [], heavyhitters.reduce_to
    monkeypatch.setattr(heavyhitters, "reduce_to", lambda counts, k: cuts.append(len(counts)) or cut(counts, k))
    # One song in every batch, and others that are played once.
    batches = (pd.DataFrame({"song": ["hit"] * 5 + [f"s{b}-{i}" for i in range(20)], "artist": "a"}) for b in range(200))
    (found,) = heavyhitters.misra_gries_partitions(50)(batches)
    assert len(cuts) <= 200 * 20 / 900 + 2
    assert found[found["is_total"]]["count"].tolist() == [5000]
    assert 1000 - 5000 / 51 <= found[found["song"] == "hit"]["count"].item() <= 1000
    assert len(found) <= 51


def test_sketches_of_artists_grow_with_their_listeners(spark):
    events = spark.range(60_000).selectExpr(
        "'NextSong' AS page", "id AS sessionId", "0 AS itemInSession", "id AS userId",
        "IF(id < 5000, 'known', string(id % 20000)) AS artist")
    X.approx_artist_listeners(events).write.format("noop").mode("overwrite").save()
    plan = X.approx_artist_listeners(events)._jdf.queryExecution().executedPlan().toString()
    # A HashAggregate of approx_count_distinct keeps full-size registers for every artist.
    assert "approx_count_distinct" not in plan and "hll_sketch_agg" in plan
