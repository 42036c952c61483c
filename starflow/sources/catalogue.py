"""The catalogue loader: song JSON files to typed song-staging rows.

A file's body is a sequence of JSON objects separated by white space; an
object may span lines and an empty body holds none. Spark's JSON readers
take one value per line or per file, so splitting a body into its objects
is the one step done in Python: a vectorised (Arrow) UDF that only finds
object boundaries. Typing and checks are native Spark on each object text,
with keys matched to column names exactly.

Each file gets a reason: NULL (good), 'empty', 'malformed' or
'bad_value'. A bad file contributes no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.functions.jsonsplit import split_objects_udf
from starflow.functions.values import probe, verdict
from starflow.schemas import SONG_STG
from starflow.sources.eventlog import BAD_LINE_MARK, rows_where

def parse_song_files(files: DataFrame) -> DataFrame:
    """(path, body, reason, records) with records an array of typed rows.

    Checks run on each file's array with higher-order functions, one
    projection per step (parse each object once, extract its values once,
    then type them), so a file is judged within its own row: no shuffle.
    """
    fields = SONG_STG.schema.fields
    split = files.select("path", "body", split_objects_udf(F.col("body")).alias("s"))
    parsed = split.select("path", "body", F.col("s.status").alias("status"),
                          F.transform("s.objects", lambda o: F.try_parse_json(o)).alias("_v"))
    texts = parsed.select("path", "body", "status", F.transform("_v", lambda v: F.struct(
        v.isNotNull().alias("_parsed"),
        *[F.try_variant_get(v, f"$['{f.name}']", "string").alias(f.name) for f in fields]))
        .alias("_t"))
    probed = texts.select("path", "body", "status", F.transform("_t", lambda t: F.struct(
        t["_parsed"].alias("_parsed"), *[t[f.name].alias(f.name) for f in fields],
        *[c for f in fields for c in probe(t[f.name], f.dataType, f"_p_{f.name}")])).alias("_p"))

    def typed(p: Column) -> Column:
        out, oks = [], []
        for f in fields:
            value, ok = verdict(p[f.name], f.dataType, f"_p_{f.name}", p.getField)
            out.append(value.alias(f.name))
            oks.append(ok)
        all_ok = oks[0]
        for ok in oks[1:]:
            all_ok = all_ok & ok
        return F.struct(*out, p["_parsed"].alias("_parsed"), all_ok.alias("_valid"))

    with_records = probed.select("path", "body", "status",
                                 F.transform("_p", typed).alias("records"))
    malformed = F.exists("records", lambda r: ~r["_parsed"])
    bad = F.exists("records", lambda r: ~r["_valid"])
    reason = (F.when(F.col("status") == "empty", F.lit("empty"))
              .when((F.col("status") == "malformed") | malformed, F.lit("malformed"))
              .when(bad, F.lit("bad_value")))
    return with_records.select("path", "body", reason.alias("reason"), "records")


def _records(records: Column) -> list[Column]:
    return [F.col(f"r.{c}").alias(c) for c in SONG_STG.columns]


def good_rows(parsed: DataFrame) -> DataFrame:
    """Every record of every good file, in staging column order.

    Exploding the records of good files only (NULL otherwise) is the
    filter: no predicate is pushed below the checks to be evaluated again.
    """
    r = F.explode(F.when(F.col("reason").isNull(), F.col("records"))).alias("r")
    return parsed.select(r).select(*_records(F.col("r")))


def bad_rows(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: (path, body, reason) for files that do not load."""
    return rows_where(parsed, F.col("reason").isNotNull(), ["path", "body", "reason"])


def strict_rows(parsed: DataFrame) -> DataFrame:
    """All records; evaluating a bad file fails the job (all or nothing).

    An empty body holds no records and is not an error for the strict load.
    """
    bad = F.col("reason").isNotNull() & (F.col("reason") != "empty")
    msg = F.concat(F.lit(f"{BAD_LINE_MARK}: "), F.col("reason"), F.lit(" file "), F.col("path"))
    guarded = F.when(bad, F.raise_error(msg)).otherwise(F.col("records"))
    return parsed.select(F.explode(guarded).alias("r")).select(*_records(F.col("r")))
