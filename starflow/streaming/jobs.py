"""Streaming jobs over a folder of input tables, run to completion.

Each job reads its input table as a file stream (trigger ``availableNow``:
everything present is processed, then the query stops), keeps its
progress in a checkpoint below a fresh warehouse folder, and returns the
final table. Running the same job again on the same checkpoint resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.plans.warehouse import Warehouse
from starflow.schemas import EVENT_STG, SONGPLAYS, TIME
from starflow.sources import eventlog
from starflow.sources import tables as src
from starflow.streaming import streams as S


def _run(spark: SparkSession, name: str) -> S.StreamRun:
    wh = Warehouse.fresh(spark, name)
    return S.StreamRun(wh, f"{wh.location}/_checkpoints/{name}", name)


def _table(data_dir: str, name: str) -> str:
    """A table's path as a pattern: a stream then accepts a table stored as one file as well as a folder of files."""
    return f"{data_dir.rstrip('/')}/{{{name}}}.parquet"


def _events(spark, data_dir):
    return S.event_stream(spark, _table(data_dir, "event_stg"))


def _lines(spark, data_dir):
    return S.line_stream(spark, _table(data_dir, "log_lines"))


def _paths(spark, data_dir):
    return eventlog.manifest_paths(src.log_jsonpaths(spark, data_dir))


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _run(spark, "ingest")
    S.ingest_log_lines(_lines(spark, data_dir), _paths(spark, data_dir), r)
    return r.warehouse.read(EVENT_STG)


def stream_dedup_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _run(spark, "dedup")
    S.dedupe_log_lines(_lines(spark, data_dir), _paths(spark, data_dir), r)
    return spark.table(r.warehouse.name("event_unique")).select(*EVENT_STG.columns)


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _run(spark, "facts")
    S.stream_songplays(_events(spark, data_dir), src.song_stg(spark, data_dir), r)
    return r.warehouse.read(SONGPLAYS)


def stream_time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _run(spark, "timedim")
    S.stream_time(_events(spark, data_dir), r)
    return r.warehouse.read(TIME)


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _run(spark, "hourly")
    S.stream_hourly_plays(_events(spark, data_dir), r)
    return spark.table(r.warehouse.name(S.HOURLY)).select("window_start", "plays", "listeners")


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _run(spark, "sessions")
    S.stream_sessions(_events(spark, data_dir), r)
    return spark.table(r.warehouse.name("user_sessions"))


def stream_hourly_plays_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _run(spark, "hourlywm")
    S.stream_hourly_plays_watermark(_lines(spark, data_dir), _paths(spark, data_dir), r)
    return spark.table(r.warehouse.name("hourly_plays_final")).drop("load_id").orderBy(
        F.col("window_start"))


JOBS = {
    "stream_log_ingest": stream_log_ingest,
    "stream_dedup_log_lines": stream_dedup_log_lines,
    "stream_songplays": stream_songplays,
    "stream_time_dimension": stream_time_dimension,
    "stream_hourly_plays": stream_hourly_plays,
    "stream_user_sessions": stream_user_sessions,
    "stream_hourly_plays_watermark": stream_hourly_plays_watermark,
}
