"""What tables cost to write: no needless sort or shuffle, and well compressed files."""

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starflow.plans import incremental
from starflow.plans import pipeline as P
from starflow.plans.warehouse import Warehouse
from starflow.schemas import EVENT_STG, SONG_STG, STAGING_TABLES, STAR_TABLES, USERS
from starflow.sources import tables as src


def write_plans(spark):
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    return [p for p in plans if "InsertIntoHadoopFsRelationCommand" in p]


def last_plan(spark):
    return write_plans(spark)[-1]


def test_staging_is_written_without_a_sort(spark):
    wh = Warehouse.fresh(spark, "unsorted")
    for spec in (EVENT_STG, SONG_STG):
        rows = spark.range(300).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in spec.schema.fields])
        assert wh.write(rows, spec, "a") == {"rows": 300}
        assert "Sort" not in last_plan(spark)
        assert wh.load_ids(spec) == {"a"} and wh.count(spec, "a") == 300


def test_stored_tables_are_compressed_well(spark, tiny):
    wh = Warehouse.fresh(spark, "compressed")
    P.run_from_staging_frames(wh, src.event_stg(spark, tiny), src.song_stg(spark, tiny))
    for spec in (*STAGING_TABLES, *STAR_TABLES):
        files = glob.glob(f"{wh.location}/{spec.name}/**/*.parquet", recursive=True)
        assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}


def test_erasing_few_users_leaves_other_rows_in_their_tasks(spark):
    wh = Warehouse.fresh(spark, "few")
    rows = spark.range(300).select(F.col("id").alias("userId"), *[F.lit("x").alias(c) for c in USERS.columns[1:]])
    wh.write(rows, USERS, "a")
    gone = spark.range(7).select(F.col("id").alias("userId"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert wh.delete(USERS, gone, "userId") == (7, 293)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in last_plan(spark)
    assert wh.count(USERS) == 293


def test_plays_that_no_delivered_record_matches_are_not_shuffled(spark, tiny):
    wh = Warehouse.fresh(spark, "late")
    P.reset_schema(wh)
    P.run_from_staging_frames(wh, src.event_stg(spark, tiny), src.song_stg(spark, tiny))
    filters = "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold"
    before = spark.conf.get(filters)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")    # as for a large delivery
    try:
        incremental.add_song_files(wh, src.song_files(spark, tiny))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    facts = [p for p in write_plans(spark) if f"{wh.database}.db/songplays" in p or f"{wh.location}/songplays" in p][-1]
    assert "might_contain" in facts
    assert spark.conf.get(filters) == before
