"""The chunked neighbour lookup equals a plain scan, across chunk borders."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starflow.operators.ordered import neighbour


def brute(rows, direction):
    out = {}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
        if direction == "next":
            seq = list(reversed(seq))
        last = None
        for r in seq:
            out[(r[0], r[1])] = last
            if r[3]:
                last = (r[2],)
    return out


def test_neighbour_matches_scan(spark):
    rnd = random.Random(7)
    rows = []
    for key in range(5):
        n = rnd.choice([1, 4, 40])
        for pos in rnd.sample(range(200), n):
            # made-up values; None included to check that a found NULL is kept
            rows.append((key, pos, rnd.choice(["a", "b", None]), rnd.random() < 0.6))
    df = spark.createDataFrame(rows, "k int, pos int, val string, cand boolean")
    for direction in ("previous", "next"):
        got = neighbour(df, ["k"], ["pos"], F.floor(F.col("pos") / 3), F.col("val"),
                        F.col("cand"), direction=direction, out="nb").collect()
        found = {(r["k"], r["pos"]): (None if r["nb"] is None else (r["nb"]["v"],)) for r in got}
        assert found == brute(rows, direction)
        assert len(got) == len(rows)
