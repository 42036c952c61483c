"""Structured Streaming over the play log: sources, idempotent sinks, jobs.

Sources read Parquet or raw JSON files from a folder as a file stream
with a schema fixed up front (never inferred). Every sink is a
``foreachBatch`` that writes the micro-batch as its own load (partition
``load_id = <stream>-b<batch id>``) with a dynamic partition overwrite. A
restart replays the last unfinished batch under the same id, so it
replaces what that batch wrote instead of repeating it: together with the
checkpointed offsets and state this gives exactly-once tables.

Stateful steps (deduplication by event key or event second, session
windows) use Spark's state store, which is checkpointed with the offsets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starflow.functions.timeparts import calendar_fields, start_time, utc_hour_start
from starflow.operators import star
from starflow.operators.keys import with_surrogate_key
from starflow.plans import pipeline as P
from starflow.plans.warehouse import Warehouse, overwrite_partitions
from starflow.schemas import EVENT_STG, SONGPLAYS, TIME, TableSpec
from starflow.sources import eventlog
from starflow.sources.raw import split_lines

LINE_SCHEMA = "file string, line_no bigint, body string"
SESSION_GAP = "1800 seconds 1 microsecond"   # gaps of exactly 30 minutes stay in the session


@dataclass
class StreamRun:
    """Where a stream keeps its tables and its progress."""

    warehouse: Warehouse
    checkpoint: str
    name: str

    def load_id(self, batch_id: int) -> str:
        return f"{self.name}-b{batch_id}"


# sources ---------------------------------------------------------------------
def table_stream(spark: SparkSession, folder: str, schema, pattern: str = "*.parquet",
                 files_per_batch: int | None = None) -> DataFrame:
    """Parquet files in ``folder`` matching ``pattern`` as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def event_stream(spark, folder, pattern="*.parquet", files_per_batch=None) -> DataFrame:
    return table_stream(spark, folder, EVENT_STG.schema, pattern, files_per_batch)


def line_stream(spark, folder, pattern="*.parquet", files_per_batch=None) -> DataFrame:
    """Stored log lines (file, line_no, body) as a stream."""
    return table_stream(spark, folder, LINE_SCHEMA, pattern, files_per_batch)


def raw_log_stream(spark: SparkSession, folder: str, files_per_batch: int | None = 1) -> DataFrame:
    """Raw JSON-lines files below ``folder`` as a stream of (file, line_no, body)."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.text(folder, wholetext=True, recursiveFileLookup=True).select(F.col("_metadata.file_path").alias("path"),
                                       F.col("value").alias("body"))
    return split_lines(files)


def run(stream_writer, run_: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Start a writer with the run's checkpoint; with ``available_now`` wait for it."""
    w = stream_writer.option("checkpointLocation", run_.checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    q = w.queryName(f"{run_.name}_{run_.warehouse.database}").start()
    if available_now:
        q.awaitTermination()
    return q


def _write(run_: StreamRun, df: DataFrame, spec: TableSpec, batch_id: int) -> None:
    P.guarded_write(run_.warehouse, df, spec, run_.load_id(batch_id))


# jobs ------------------------------------------------------------------------
def ingest_log_lines(lines: DataFrame, manifest_paths: list[str], run_: StreamRun,
                     available_now: bool = True) -> StreamingQuery:
    """Stage good log lines and quarantine bad ones, batch by batch."""
    wh = run_.warehouse
    wh.create(EVENT_STG)

    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = eventlog.parse_log_lines(df, manifest_paths).persist()
        try:
            _write(run_, eventlog.good_rows(parsed), EVENT_STG, batch_id)
            P.write_quarantine(wh, eventlog.bad_rows(parsed), P.EVENT_QUARANTINE,
                               run_.load_id(batch_id))
        finally:
            parsed.unpersist()

    return run(lines.writeStream.foreachBatch(batch), run_, available_now)


def dedupe_log_lines(lines: DataFrame, manifest_paths: list[str], run_: StreamRun,
                     table: str = "event_unique", available_now: bool = True) -> StreamingQuery:
    """Stage one row per event: the first delivery by (file, line_no) wins.

    Within a batch the first delivery is chosen with ``min_by``; across
    batches a key already staged by an earlier batch is skipped (anti-join
    on the key, with files arriving in name order).
    """
    wh = run_.warehouse
    spec = TableSpec(table, EVENT_STG.schema)
    wh.create(spec)

    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = eventlog.parse_log_lines(df, manifest_paths).persist()
        try:
            P.write_quarantine(wh, eventlog.bad_rows(parsed), P.EVENT_QUARANTINE,
                               run_.load_id(batch_id))
            good = parsed.where(F.col("reason").isNull())
            first = (good.groupBy("sessionId", "itemInSession")
                     .agg(F.min_by(F.struct(*EVENT_STG.columns), F.struct("file", "line_no"))
                          .alias("r"))
                     .select("r.*"))
            seen = (wh.read_with_load(spec).where(F.col("load_id") != run_.load_id(batch_id))
                    .select("sessionId", "itemInSession"))
            fresh = first.join(seen, ["sessionId", "itemInSession"], "left_anti")
            wh.write(fresh.select(*EVENT_STG.columns), spec, run_.load_id(batch_id), guard=False)
        finally:
            parsed.unpersist()

    return run(lines.writeStream.foreachBatch(batch), run_, available_now)


def stream_songplays(events: DataFrame, songs: DataFrame, run_: StreamRun,
                     available_now: bool = True) -> StreamingQuery:
    """Facts for each arriving batch of events, joined to the catalogue."""
    wh = run_.warehouse
    wh.create(SONGPLAYS)

    def batch(df: DataFrame, batch_id: int) -> None:
        load = run_.load_id(batch_id)
        facts = with_surrogate_key(wh.arranged(star.songplays(df, songs), SONGPLAYS), "songplayId", P.next_key(wh, load))
        P.guarded_write(wh, facts, SONGPLAYS, load)

    return run(events.writeStream.foreachBatch(batch), run_, available_now)


def stream_time(events: DataFrame, run_: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Each event second once: streaming deduplication on the second."""
    run_.warehouse.create(TIME)
    seconds = events.select(start_time("ts").alias("startTime")).dropDuplicates(["startTime"])

    def batch(df: DataFrame, batch_id: int) -> None:
        _write(run_, df.select("startTime", *calendar_fields("startTime")), TIME, batch_id)

    return run(seconds.writeStream.foreachBatch(batch), run_, available_now)


HOURLY = "hourly_plays"


def stream_hourly_plays(events: DataFrame, run_: StreamRun,
                        available_now: bool = True) -> StreamingQuery:
    """Plays and listeners per UTC hour; late rows still count.

    Plays are deduplicated on the event key in the state store, appended to
    a unique-plays table, and the hours a batch touched are recounted from
    that table, so an hour's row is always exact for everything seen.
    """
    wh = run_.warehouse
    plays = (events.where(F.col("page") == "NextSong")
             .dropDuplicates(["sessionId", "itemInSession"])
             .select(utc_hour_start("ts").alias("window_start"), "userId",
                     "sessionId", "itemInSession"))
    spark = events.sparkSession
    wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.name('unique_plays')} "
                 "(window_start timestamp_ntz, userId bigint, sessionId bigint, "
                 "itemInSession int, load_id string) USING parquet PARTITIONED BY (load_id)")
    wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.name(HOURLY)} "
                 "(window_start timestamp_ntz, plays bigint, listeners bigint, day date) "
                 "USING parquet PARTITIONED BY (day)")

    def batch(df: DataFrame, batch_id: int) -> None:
        overwrite_partitions(df.withColumn("load_id", F.lit(run_.load_id(batch_id))),
                             wh.name("unique_plays"))
        days = df.select(F.to_date("window_start").alias("day")).distinct()
        seen = spark.table(wh.name("unique_plays")).withColumn("day", F.to_date("window_start"))
        touched = seen.join(days, "day", "left_semi")
        hourly = touched.groupBy("window_start", "day").agg(
            F.count(F.lit(1)).alias("plays"), F.countDistinct("userId").alias("listeners"))
        overwrite_partitions(hourly.select("window_start", "plays", "listeners", "day"),
                             wh.name(HOURLY))

    return run(plays.writeStream.foreachBatch(batch), run_, available_now)


def stream_sessions(events: DataFrame, run_: StreamRun,
                    available_now: bool = True) -> StreamingQuery:
    """Per-user session windows (30 minutes of inactivity closes one).

    Events are deduplicated on their key, then grouped into session windows
    with no watermark, so no row is ever dropped as late; the complete
    result is rewritten each batch.
    """
    wh = run_.warehouse
    e = (events.where(F.col("userId").isNotNull())
         .dropDuplicates(["sessionId", "itemInSession"])
         .withColumn("event_time", F.timestamp_millis("ts")))
    sessions = e.groupBy(F.session_window("event_time", SESSION_GAP).alias("w"), "userId").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("page") == "NextSong", 1)).alias("plays"))
    name = wh.name("user_sessions")

    def batch(df: DataFrame, batch_id: int) -> None:
        out = df.select("userId", start_time("first_ts").alias("started"),
                        start_time("last_ts").alias("ended"), "events", "plays")
        out.write.mode("overwrite").format("parquet").saveAsTable(name)

    return run(sessions.writeStream.outputMode("complete").foreachBatch(batch), run_, available_now)


def stream_hourly_plays_watermark(lines: DataFrame, manifest_paths: list[str], run_: StreamRun,
                                  available_now: bool = True) -> StreamingQuery:
    """Hourly plays from raw lines, final once the watermark passes the hour.

    Event time gets a two-hour watermark: an hour is emitted once, when the
    watermark passes its end, and lines arriving after that are dropped.
    Listeners are a HyperLogLog estimate, the distinct count a streaming
    aggregate supports.
    """
    wh = run_.warehouse
    good = eventlog.good_rows(eventlog.parse_log_lines(lines, manifest_paths))
    plays = (good.where(F.col("page") == "NextSong")
             .withColumn("event_time", F.timestamp_millis("ts"))
             .withWatermark("event_time", "2 hours")
             .dropDuplicatesWithinWatermark(["sessionId", "itemInSession"]))
    hourly = plays.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.approx_count_distinct("userId", 0.01).alias("listeners_est"))
    name = wh.name("hourly_plays_final")
    wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (window_start timestamp_ntz, "
                 "plays bigint, listeners_est bigint, load_id string) USING parquet "
                 "PARTITIONED BY (load_id)")

    def batch(df: DataFrame, batch_id: int) -> None:
        out = df.select(utc_hour_start(F.unix_millis(F.col("w.start"))).alias("window_start"),
                        "plays", "listeners_est", F.lit(run_.load_id(batch_id)).alias("load_id"))
        overwrite_partitions(out, name)

    return run(hourly.writeStream.outputMode("append").foreachBatch(batch), run_, available_now)

