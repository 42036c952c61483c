"""Session helpers: a sensible local session and the shared scratch folder.

Jobs that write (staging, star tables, stream checkpoints) put their files
below the folder the cluster names in ``spark.checkpoint.dir``. The library
never invents a machine-local folder; callers that run without a cluster
setting (tests, notebooks) set one first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).config(
        "spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for job output, read from the session.

    ``spark.checkpoint.dir`` is the cluster's answer; a checkpoint folder set
    on the context at run time is accepted too.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for job output")
    return root.rstrip("/")


def new_location(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the scratch root for one job run."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Later steps then start from files instead of recomputing the lineage, and
    a lost executor costs only its own tasks.
    """
    path = new_location(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, column: str, parts: int, label: str) -> DataFrame:
    """As ``stored``, dealt to ``parts`` by a column: joins with rows dealt alike need not move the stored ones."""
    path = new_location(df.sparkSession, label)
    table = path.rsplit("/", 1)[1].replace("-", "_")
    df.repartition(parts, column).write.bucketBy(parts, column).option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the scratch root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch_root(spark) + "/rdd-checkpoints")
