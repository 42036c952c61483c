"""The warehouse: Parquet catalog tables built from table specs.

One Spark database holds the seven tables. Every table carries a hidden
partition column ``load_id``: each load writes its own partition with a
dynamic partition overwrite, so re-running a load (after a stop, a lost
executor or a failed commit) replaces that load's rows instead of adding
them twice, while different loads append. A small commit log records which
tables each load committed.

Layouts follow the specs: bucketed and sorted for the fact and songs,
partitioned by year for time, sorted files for the replicated dimensions,
which are broadcast at join time only after their stored size is checked.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starflow.operators.keys import require_not_null
from starflow.schemas import ALL_TABLES, SONGPLAYS, TableSpec
from starflow.session import new_location

LOAD_COLUMN = "load_id"
COMMITS = "_commits"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
#: What a value of a row to delete is taken to need in memory.
VALUE_BYTES = 32
#: A bucket holds about so much, and a table no more buckets than Spark allows.
BUCKET_BYTES, MOST_BUCKETS = 1 << 30, 100_000
SORTED_BY = "sorted_by"


def new_load_id() -> str:
    return uuid.uuid4().hex[:16]


@contextmanager
def dynamic_overwrite(spark: SparkSession):
    """Run writes with dynamic partition overwrite, then restore the setting.

    Only the partitions present in the written rows are replaced. Set on the
    session (not only as a write option) because the check that refuses to
    overwrite a table the query also reads consults the session setting.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Insert ``df`` (in table column order) replacing only its partitions."""
    with dynamic_overwrite(df.sparkSession):
        (df.write.option("partitionOverwriteMode", "dynamic").insertInto(table, overwrite=True))


def _is_numbered(spec: TableSpec) -> bool:
    """Whether the table's key is generated."""
    return spec.key == SONGPLAYS.key


class Warehouse:
    """A database of spec-defined tables at ``location``.

    Bucketed tables are created with ``buckets`` buckets, or else with as many as suit
    the size that ``expected_bytes`` gives for their spec.
    """

    def __init__(self, spark: SparkSession, database: str, location: str,
                 buckets: int | None = None, expected_bytes: Callable[[TableSpec], int] | None = None):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
            raise ValueError(f"bad database name {database!r}")
        self.spark, self.database, self.location = spark, database, location
        self.buckets, self.expected_bytes, self._counts = buckets, expected_bytes, {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse", **kw) -> "Warehouse":
        """A new, empty warehouse in its own folder below the scratch root."""
        location = new_location(spark, label)
        database = f"{label}_{location.rsplit('-', 1)[1]}"
        return cls(spark, database, location, **kw)

    # catalog ---------------------------------------------------------------
    def name(self, spec: TableSpec | str) -> str:
        return f"{self.database}.`{spec if isinstance(spec, str) else spec.name}`"

    def exists(self, spec: TableSpec | str) -> bool:
        n = spec if isinstance(spec, str) else spec.name
        return self.spark.catalog.tableExists(f"{self.database}.{n}")

    def bucket_count(self, spec: TableSpec) -> int:
        """How many buckets the table has, or will have."""
        if spec.name not in self._counts:
            n = self.buckets or spec.layout.buckets
            if self.exists(spec):
                n = int(self._described(spec)["Num Buckets"])
            elif self.expected_bytes and not self.buckets:
                n = min(max(n, -(-self.expected_bytes(spec) // BUCKET_BYTES)), MOST_BUCKETS)
            self._counts[spec.name] = n
        return self._counts[spec.name]

    def _described(self, spec: TableSpec) -> dict[str, str]:
        return {r["col_name"]: r["data_type"] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(spec)}").collect()}

    def stored_layout(self, spec: TableSpec) -> tuple[str | None, str | None]:
        """The columns that the stored table is grouped and sorted by, as the catalog has them."""
        columns = self.spark.catalog.listColumns(f"{self.database}.{spec.name}")
        group = [c.name for c in columns if c.isBucket] or [c.name for c in columns if c.isPartition and c.name != LOAD_COLUMN]
        properties = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name(spec)}").collect()}
        order = self._described(spec).get("Sort Columns", "").strip("[]`") or properties.get(SORTED_BY)
        return group[0] if group else None, order

    def ddl(self, spec: TableSpec) -> str:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
        lay = spec.layout
        parts = ([lay.partition_by] if lay.partition_by else []) + [LOAD_COLUMN]
        sql = (f"CREATE TABLE IF NOT EXISTS {self.name(spec)} ({cols}, {LOAD_COLUMN} string) "
               f"USING parquet OPTIONS (compression 'zstd') PARTITIONED BY ({', '.join(parts)})")
        if lay.bucket_by:
            sql += f" CLUSTERED BY (`{lay.bucket_by}`)"
            if lay.sort_by:
                sql += f" SORTED BY (`{lay.sort_by}`)"
            sql += f" INTO {self.bucket_count(spec)} BUCKETS"
        elif lay.sort_by:
            sql += f" TBLPROPERTIES ('{SORTED_BY}' = '{lay.sort_by}')"
        return sql

    def create(self, spec: TableSpec) -> None:
        self.spark.sql(self.ddl(spec))

    def drop(self, spec: TableSpec | str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(spec)}")

    def create_all(self, specs=ALL_TABLES) -> None:
        for s in specs:
            self.create(s)
        self._create_commits()

    def _create_commits(self) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(COMMITS)} "
            "(load_id string, table_name string, row_count bigint, max_key bigint, "
            "committed_at timestamp) USING parquet")

    # reads -----------------------------------------------------------------
    def read(self, spec: TableSpec, load_id: str | None = None) -> DataFrame:
        """The table's rows in declared column order (``load_id`` hidden)."""
        df = self.spark.table(self.name(spec))
        if load_id is not None:
            df = df.where(F.col(LOAD_COLUMN) == load_id)
        return df.select(*spec.columns)

    def read_with_load(self, spec: TableSpec) -> DataFrame:
        return self.spark.table(self.name(spec)).select(*spec.columns, LOAD_COLUMN)

    def load_ids(self, spec: TableSpec) -> set[str]:
        """Loads present in the table, from partition metadata (no data read)."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name(spec)}").collect()
        out = set()
        for r in rows:
            for part in r[0].split("/"):
                k, _, v = part.partition("=")
                if k == LOAD_COLUMN:
                    out.add(v)
        return out

    def stored_bytes(self, spec: TableSpec) -> int | None:
        """Total file size from a metadata-only ANALYZE (no data is read)."""
        self.spark.sql(f"ANALYZE TABLE {self.name(spec)} COMPUTE STATISTICS NOSCAN")
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(spec)}").where(
            F.col("col_name") == "Statistics").collect()
        if not rows:
            return None
        m = re.match(r"\s*(\d+)\s+bytes", rows[0]["data_type"])
        return int(m.group(1)) if m else None

    def replicated(self, spec: TableSpec, max_bytes: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
        """The table, hinted for broadcast when its stored size is under ``max_bytes``.

        Above the limit the plain table is returned and Spark shuffles as
        for any join, so a dimension that outgrows memory degrades to a
        sort-merge join instead of failing.
        """
        df = self.read(spec)
        size = self.stored_bytes(spec)
        if spec.layout.replicated and size is not None and size <= max_bytes:
            return F.broadcast(df)
        return df

    # writes ----------------------------------------------------------------
    def write(self, df: DataFrame, spec: TableSpec, load_id: str | None,
              guard: bool = True) -> dict:
        """Write ``df`` as load ``load_id`` of the table, replacing that load.

        Without a load id, rows name theirs in a column ``load_id``.

        The not-null guard for required columns runs inside the job; a
        violation aborts it and the table keeps what it had. Returns the
        rows written (and the largest key for a keyed fact), observed while
        writing, so no second pass reads the data back.

        Facts come ``arranged``: they are numbered after that shuffle, so that a
        task run again cannot give a key twice.
        """
        if not self.exists(spec):
            self.create(spec)
        out = df.select(*spec.columns, *([] if load_id else [LOAD_COLUMN]))
        if guard and spec.required:
            out = require_not_null(out, spec.required, spec.name)
        if not _is_numbered(spec):
            out = self.arranged(out, spec)
        return self._replace(out, spec, load_id)

    def arranged(self, rows: DataFrame, spec: TableSpec) -> DataFrame:
        """Rows dealt to tasks as the table stores them.

        Rows of one bucket go to one task, so each bucket gets one file per
        load, and adaptive execution splits a bucket that a hot key makes too
        large. Tables without buckets are written straight from their producing
        stage.
        """
        lay = spec.layout
        return rows.hint("rebalance", self.bucket_count(spec), lay.bucket_by) if lay.bucket_by else rows

    def _replace(self, out: DataFrame, spec: TableSpec, load_id: str | None = None) -> dict:
        """Store rows in the table's layout, replacing the partitions they belong to.

        The id of a single load is added last: Spark then sees a constant and does not
        sort all rows by it before they are written.
        """
        lay = spec.layout
        if lay.sort_by and not lay.bucket_by:
            keys = ([lay.partition_by] if lay.partition_by else []) + [lay.sort_by]
            out = out.sortWithinPartitions(*keys)
        table_cols = self.spark.table(self.name(spec)).columns
        seen = Observation(f"write_{spec.name}_{new_load_id()[:8]}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        if _is_numbered(spec):
            metrics.append(F.max(spec.key[0]).alias("max_key"))
        out = out.observe(seen, *metrics)
        if load_id:
            out = out.withColumn(LOAD_COLUMN, F.lit(load_id))
        overwrite_partitions(out.select(*table_cols), self.name(spec))
        return seen.get

    def delete(self, spec: TableSpec, doomed: DataFrame, *columns: str) -> tuple[int, int]:
        """Remove every row that equals one of ``doomed`` in ``columns``, nulls too: (rows removed, rows left).

        Only partitions that hold such rows are written again, so no stored file
        keeps them. A partition of which nothing is left is dropped. If the job
        stops, running it again removes the rest.
        """
        rows = self.spark.table(self.name(spec))
        parts = ([spec.layout.partition_by] if spec.layout.partition_by else []) + [LOAD_COLUMN]
        doomed = doomed.select(*[F.col(c).alias(f"_{c}") for c in columns]).distinct()
        if doomed.count() * len(columns) * VALUE_BYTES <= DEFAULT_BROADCAST_LIMIT:
            doomed = F.broadcast(doomed)    # the table's rows then stay where they are
        equal = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
        hit = rows.join(doomed, equal, "left_semi").groupBy(*parts).agg(F.count(F.lit(1)).alias("hit"))
        sizes = rows.groupBy(*parts).agg(F.count(F.lit(1)).alias("n"))
        counts = sizes.join(hit, parts, "left").collect()    # one row per partition
        touched = [r for r in counts if r["hit"]]
        rest = [r for r in touched if r["hit"] < r["n"]]
        if rest:
            keys = self.spark.createDataFrame([tuple(r[p] for p in parts) for r in rest], sizes.select(*parts).schema)
            kept = rows.join(F.broadcast(keys), parts, "left_semi").join(doomed, equal, "left_anti")
            self._replace(self.arranged(kept, spec), spec)
        for r in touched:
            if r["hit"] == r["n"]:
                place = ", ".join(f"`{p}` = '{r[p]}'" for p in parts)
                self.spark.sql(f"ALTER TABLE {self.name(spec)} DROP IF EXISTS PARTITION ({place})")
        removed = sum(r["hit"] for r in touched)
        return removed, sum(r["n"] for r in counts) - removed

    def count(self, spec: TableSpec, load_id: str | None = None) -> int:
        return self.read(spec, load_id).count()

    # versioned keyed tables ------------------------------------------------
    def write_version(self, df: DataFrame, name: str) -> str:
        """Store ``df`` as the next version of table ``name`` and commit it.

        Each version is its own partition; the commit log names the current
        one. A merge that dies before its commit leaves the current version
        untouched, and readers never see a half-written version.
        """
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(name)} ({cols}, {LOAD_COLUMN} string) "
                       f"USING parquet PARTITIONED BY ({LOAD_COLUMN})")
        version = f"v{time.time_ns():020d}-{new_load_id()[:6]}"
        table_cols = self.spark.table(self.name(name)).columns
        overwrite_partitions(df.withColumn(LOAD_COLUMN, F.lit(version)).select(*table_cols),
                             self.name(name))
        rows = self.spark.table(self.name(name)).where(F.col(LOAD_COLUMN) == version).count()
        self.commit(version, name, rows)
        return version

    def read_current(self, name: str) -> DataFrame:
        """The latest committed version of a versioned table."""
        latest = (self.commits().where(F.col("table_name") == name)
                  .orderBy(F.col("committed_at").desc(), F.col("load_id").desc()).first())
        df = self.spark.table(self.name(name))
        return df.where(F.col(LOAD_COLUMN) == latest["load_id"]).drop(LOAD_COLUMN)

    # commit log ------------------------------------------------------------
    def commit(self, load_id: str, table: str, row_count: int,
               max_key: int | None = None) -> None:
        """Record that ``table`` holds ``row_count`` rows of load ``load_id``."""
        self._create_commits()
        row = self.spark.createDataFrame(
            [(load_id, table, int(row_count), max_key)],
            "load_id string, table_name string, row_count bigint, max_key bigint")
        row.select("*", F.current_timestamp().alias("committed_at")).write.insertInto(
            self.name(COMMITS))

    def commit_held(self, spec: TableSpec) -> None:
        """Record all loads of which the table holds rows."""
        self._create_commits()
        top = F.max(spec.key[0]) if _is_numbered(spec) else F.lit(None)
        held = self.read_with_load(spec).groupBy(LOAD_COLUMN).agg(F.count(F.lit(1)).alias("row_count"), top.cast("bigint").alias("max_key"))
        held.select(LOAD_COLUMN, F.lit(spec.name), "row_count", "max_key", F.current_timestamp()).write.insertInto(self.name(COMMITS))

    def commits(self, load_id: str | None = None) -> DataFrame:
        self._create_commits()
        df = self.spark.table(self.name(COMMITS))
        if load_id is not None:
            df = df.where(F.col("load_id") == load_id)
        return df

    def committed_tables(self, load_id: str) -> set[str]:
        return {r["table_name"] for r in self.commits(load_id).select("table_name").distinct().collect()}

    def row_counts(self, specs, names: list[str] | None = None) -> DataFrame:
        """(table_name, row_count) for each table, counted from storage."""
        names = names or [s.name for s in specs]
        parts = [self.read(s).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(n).alias("table_name"), "row_count")
                 for s, n in zip(specs, names)]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
