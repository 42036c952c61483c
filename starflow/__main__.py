"""Command line: run the ETL into a warehouse, or run one report.

    python -m starflow etl --warehouse PATH --database NAME \\
        --log-folder PATH --manifest PATH --song-folder PATH [--tolerant] [--reset]
    python -m starflow report NAME --tables DIR [--output PATH]
    python -m starflow list

The session comes from ``spark-submit`` (or a local one when run with
plain ``python``); output folders must be on storage every executor sees.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _reports() -> dict:
    from starflow import jobs
    from starflow.streaming import jobs as stream_jobs

    names = {n: getattr(jobs, n) for n in dir(jobs)
             if callable(getattr(jobs, n)) and getattr(getattr(jobs, n), "__module__", "") ==
             "starflow.jobs" and not n.startswith("_")}
    names.update(stream_jobs.JOBS)
    return names


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starflow")
    sub = parser.add_subparsers(dest="cmd", required=True)
    etl = sub.add_parser("etl", help="load raw JSON into staging and fill the star schema")
    etl.add_argument("--warehouse", required=True, help="folder of the warehouse database")
    etl.add_argument("--database", required=True)
    etl.add_argument("--log-folder", required=True)
    etl.add_argument("--manifest", required=True, help="Parquet table (pos, jsonpath)")
    etl.add_argument("--song-folder", required=True)
    etl.add_argument("--buckets", type=int, default=None)
    etl.add_argument("--tolerant", action="store_true", help="quarantine bad input instead of failing")
    etl.add_argument("--reset", action="store_true", help="drop and recreate all tables first")
    rep = sub.add_parser("report", help="run one job over a folder of input tables")
    rep.add_argument("name")
    rep.add_argument("--tables", required=True)
    rep.add_argument("--output", default=None, help="write the result as Parquet here")
    sub.add_parser("list", help="list the job names")
    args = parser.parse_args(argv)

    if args.cmd == "list":
        print("\n".join(sorted(_reports())))
        return 0
    spark = SparkSession.builder.getOrCreate()
    if args.cmd == "etl":
        from starflow.plans import pipeline as P
        from starflow.plans.warehouse import Warehouse
        from starflow.sources.raw import read_files, read_log_folder

        wh = Warehouse(spark, args.database, args.warehouse, buckets=args.buckets)
        if args.reset:
            P.reset_schema(wh)
        else:
            wh.create_all()
        lines = read_log_folder(spark, args.log_folder)
        manifest = spark.read.parquet(args.manifest)
        files = read_files(spark, args.song_folder)
        run = P.run_etl_tolerant if args.tolerant else P.run_etl
        run(wh, lines, manifest, files).show(truncate=False)
        return 0
    df = _reports()[args.name](spark, args.tables)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
