"""Neighbour lookups along an ordering, without holding a group in one task.

``lag``/``lead`` over ``Window.partitionBy(key)`` put every row of a key in
one task, so one very long session or very active user would make one
huge task. Here the ordering is cut into chunks (a bucket of the order
column); the window runs per (key, chunk), and the value carried across a
chunk boundary comes from a second window over one summary row per
(key, chunk). Both windows are bounded by the chunk size, however large
the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def neighbour(df: DataFrame, key: list[str], order: list[str], chunk: Column,
              value: Column, candidate: Column | None = None,
              direction: str = "previous", out: str = "_nb") -> DataFrame:
    """Add ``out``: ``value`` of the nearest earlier (or later) candidate row.

    The value is wrapped in a struct, so a NULL value of a found row is
    told apart from finding no row (``out`` is NULL only then). Rows tied
    on ``order`` must not both be candidates for the same lookup.
    """
    cand = F.lit(True) if candidate is None else candidate
    prev = direction == "previous"
    wrapped = F.when(cand, F.struct(value.alias("v")))
    rows = df.withColumn("_chunk", chunk).withColumn("_w", wrapped).withColumn(
        "_o", F.when(cand, F.struct(*order)))
    inner = Window.partitionBy(*key, "_chunk").orderBy(*order)
    inner = (inner.rowsBetween(Window.unboundedPreceding, -1) if prev
             else inner.rowsBetween(1, Window.unboundedFollowing))
    pick = F.last if prev else F.first
    rows = rows.withColumn("_in", pick("_w", ignorenulls=True).over(inner))
    edge = F.max_by("_w", "_o") if prev else F.min_by("_w", "_o")
    summary = rows.groupBy(*key, "_chunk").agg(edge.alias("_edge"))
    across = Window.partitionBy(*key).orderBy("_chunk")
    across = (across.rowsBetween(Window.unboundedPreceding, -1) if prev
              else across.rowsBetween(1, Window.unboundedFollowing))
    carry = summary.select(*key, "_chunk", pick("_edge", ignorenulls=True).over(across).alias("_carry"))
    joined = rows.join(carry, [*key, "_chunk"], "left")
    return joined.withColumn(out, F.coalesce("_in", "_carry")).drop(
        "_chunk", "_w", "_o", "_in", "_carry")
