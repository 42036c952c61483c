"""Generated keys, not-null guards and key audits.

Spark's Parquet tables have no identity columns and do not enforce NOT
NULL or PRIMARY KEY, so these are applied by the write job itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ConstraintError(RuntimeError):
    """A required column held NULL; the insert appended nothing."""


NULL_GUARD_MARK = "starflow not-null violation"


def with_surrogate_key(df: DataFrame, name: str, base: int | Column = 1) -> DataFrame:
    """Add a positive BIGINT key, distinct on every row, starting at ``base``.

    ``monotonically_increasing_id`` numbers rows inside each task (partition
    index in the upper bits), so keys are unique across the whole job with
    no global sort, no single-task window and no extra shuffle. Keys are not
    dense. Passing ``base`` = current maximum + 1 keeps keys growing across
    appends (single writer per table). Number rows after the last
    shuffle before a write, or a task that runs again may repeat keys.
    """
    base_col = base if isinstance(base, Column) else F.lit(base).cast("bigint")
    return df.select((F.monotonically_increasing_id() + base_col).alias(name), *df.columns)


def require_not_null(df: DataFrame, columns: list[str] | tuple[str, ...], table: str) -> DataFrame:
    """Fail the job that evaluates ``df`` if a listed column is NULL.

    The check runs inside the write, so a violation aborts the job and the
    output committer discards everything the job wrote.
    """
    out = []
    for c in df.columns:
        if c in columns:
            msg = F.concat(F.lit(f"{NULL_GUARD_MARK}: {table}.{c} is null in "), F.to_json(F.struct(*df.columns)))
            out.append(F.when(F.col(c).isNull(), F.raise_error(msg)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def null_counts(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    """One row per column: (table_name, column_name, null_rows), in one pass."""
    agg = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(columns)}, {stack}) AS (column_name, null_rows)"))


def duplicate_keys(df: DataFrame, key: str, table: str, as_text: Column | None = None) -> DataFrame:
    """Key values held by two or more rows: (table_name, key_value, row_count).

    A grouped count with partial aggregation before the shuffle, so a hot
    key costs one partial count per task, not its rows.
    """
    text = as_text if as_text is not None else F.col(key).cast("string")
    return (df.groupBy(F.col(key)).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
            .select(F.lit(table).alias("table_name"), text.alias("key_value"), "row_count"))
