"""Reading the warehouse's input tables from a folder of Parquet files.

Inputs are one Parquet file (or folder) per table, named ``<table>.parquet``.
Reading through ``spark.read.parquet`` keeps column pruning and filter
pushdown: each job only reads the columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.schemas import EVENT_STG, SONG_STG


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Size of a table's files; none is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{data_dir.rstrip('/')}/{name}.parquet")
    return files.agg(F.sum("length")).first()[0] or 0


def event_stg(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, EVENT_STG.name)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in EVENT_STG.schema.fields])


def song_stg(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, SONG_STG.name)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SONG_STG.schema.fields])


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines").select("file", "line_no", "body")


def log_jsonpaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_jsonpaths")


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_files").select("path", "body")
