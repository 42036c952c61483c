"""Intermediate tables that outlive a lost executor, and rows kept whole beside a filter's columns."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.session import stored

__all__ = ["packed", "small_batches", "stored"]

#: Bytes of rows that a Python worker is sent at once inside ``small_batches``.
BATCH_BYTES = 4_000_000


@contextmanager
def small_batches(spark: SparkSession):
    """Send rows to Python workers in small batches, then restore the setting.

    By default a batch has 10,000 rows however long their texts are, and each
    task holds several copies of it. Holds for what is computed inside the block.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(BATCH_BYTES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def packed(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` beside the whole row as the struct ``row``.

    A filter works on the columns and gives back ``row.*``, whatever other
    columns the rows have.
    """
    return docs.select(F.struct(*docs.columns).alias("row"), *columns)
