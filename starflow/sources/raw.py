"""Readers for raw JSON deliveries in a folder tree.

Both readers set ``recursiveFileLookup`` so that every file below the
location is read at any depth; without it Spark silently reads zero rows
from nested folders. Each file is read whole (``wholetext``) because line
numbers and multi-line catalogue objects need the file's full text; play-log
files are one per day and shard, and catalogue files hold one record, so a
file always fits in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_files(spark: SparkSession, location: str) -> DataFrame:
    """One row per file below ``location``: (path, body)."""
    df = spark.read.text(location, wholetext=True, recursiveFileLookup=True)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))


def split_lines(files: DataFrame) -> DataFrame:
    """(path, body) file rows to (file, line_no, body) line rows.

    Lines are split on '\\n' (a trailing '\\r' is kept, as the bytes are);
    the empty piece after a final newline is not a line.
    """
    parts = F.split(F.col("body"), "\n")
    lines = files.select(F.col("path").alias("file"), F.posexplode(parts).alias("pos", "line"),
                         F.size(parts).alias("n"), F.col("body").endswith("\n").alias("nl"))
    return (lines.where(~((F.col("pos") == F.col("n") - 1) & F.col("nl")))
            .select("file", (F.col("pos") + 1).cast("bigint").alias("line_no"),
                    F.col("line").alias("body")))


def read_log_folder(spark: SparkSession, location: str) -> DataFrame:
    """One row per line of every file below ``location``: (file, line_no, body)."""
    return split_lines(read_files(spark, location))
