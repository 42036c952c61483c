"""Approximate reports: sketches that stay cheap over the full log.

- distinct counts use HyperLogLog sketches, merged across tasks, with a
  relative standard error of 1% or less. Where groups are many, the sketch
  is one that grows with what it has seen, as most groups are small;
- quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``);
- heavy hitters use Misra-Gries summaries: each task keeps at most ``k``
  counters, and summaries merge by adding counters. Every estimate
  undercounts by at most N / (k + 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow.functions.heavyhitters import misra_gries_partitions
from starflow.functions.timeparts import utc_date
from starflow.operators.analytics import unique_plays
from starflow.operators.sessions import session_summary
from starflow.session import ensure_checkpoint_dir

HLL_RSD = 0.01
#: The same precision for sketches that grow: 2 to this power registers at most.
HLL_LOG_REGISTERS = 14


def approx_artist_listeners(events: DataFrame) -> DataFrame:
    return (unique_plays(events, "artist").groupBy("artist")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("userId", HLL_LOG_REGISTERS)).alias("listeners_est")))


def approx_daily_active_users(events: DataFrame) -> DataFrame:
    return (events.where(F.col("userId").isNotNull()).groupBy(utc_date("ts").alias("day"))
            .agg(F.approx_count_distinct("userId", HLL_RSD).alias("active_users_est")))


def approx_session_length_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 of plays per session (rank error <= n / accuracy)."""
    qs = [0.5, 0.9, 0.99]
    per = session_summary(events).select("plays")
    got = per.agg(F.percentile_approx("plays", qs, accuracy).alias("v"))
    return got.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("bigint"))


def approx_top_songs(events: DataFrame, share: float = 0.001, k: int = 4000) -> DataFrame:
    """Songs with at least ``share`` of all plays, from Misra-Gries summaries.

    Each task summarises its plays in at most k counters, each at most
    n_task / (k + 1) below the true count; summing a song's counters over
    tasks is then at most N / (k + 1) below its true count (k = 4000: 0.025%
    of N). So a song above 0.2% of N is always reported and none below
    0.05%. The summaries (k rows per task) are checkpointed once, so the
    total N and the sums come from the same pass over the plays.
    """
    plays = unique_plays(events, "song", "artist").select("song", "artist")
    ensure_checkpoint_dir(events.sparkSession)
    summaries = plays.mapInPandas(misra_gries_partitions(k), misra_gries_schema()).checkpoint()
    n = summaries.where(F.col("is_total")).agg(F.sum("count")).first()[0] or 0
    sums = (summaries.where(~F.col("is_total")).groupBy("song", "artist")
            .agg(F.sum("count").alias("plays_est")))
    return sums.where(F.col("plays_est") >= F.lit(n * share)).select(
        "song", "artist", F.col("plays_est").cast("bigint"))


def misra_gries_schema() -> T.StructType:
    return T.StructType([T.StructField("song", T.StringType()),
                         T.StructField("artist", T.StringType()),
                         T.StructField("count", T.LongType()),
                         T.StructField("is_total", T.BooleanType())])

