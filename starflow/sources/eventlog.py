"""The play-log loader: JSON lines to typed event-staging rows.

Input is one row per line, (file, line_no, body), either from the
``log_lines`` table or from ``starflow.sources.raw.read_log_folder``. The
path manifest says which JSON path fills each staging column, by position.

Parsing is native Spark (``try_parse_json`` into a VARIANT). Spark's JSON
reader stops after the first value, so "one object per line" is checked by
parsing the line inside an array with a sentinel after it: the array must
hold exactly the object and the sentinel. A body that itself contains the
sentinel text is checked again with a second sentinel, which no single
object can satisfy together with the first unless it really is one object.

Each line gets a reason: NULL (good), 'empty' (blank, skipped),
'malformed' (not exactly one JSON object) or 'bad_value' (a mapped value
its column rejects).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow.functions.values import coerce_frame
from starflow.schemas import EVENT_STG


class LoadError(RuntimeError):
    """A load found bad input; nothing was appended."""


class ManifestError(ValueError):
    """The path manifest does not map every staging column."""


BAD_LINE_MARK = "starflow bad input"
_SENTINELS = ("#starflow-eol#", "#starflow-end#")


def manifest_paths(manifest: DataFrame, width: int = len(EVENT_STG.columns)) -> list[str]:
    """The ordered JSON paths of a manifest table (pos, jsonpath).

    Rejected unless it holds exactly ``width`` rows with positions 1..width
    and a path each. The manifest is configuration (one row per column), so
    reading it on the driver is bounded by the table width.
    """
    rows = manifest.select("pos", "jsonpath").limit(width + 1).collect()
    positions = sorted(r["pos"] for r in rows if r["pos"] is not None)
    if len(rows) != width or positions != list(range(1, width + 1)):
        raise ManifestError(f"manifest must map exactly {width} positions 1..{width}; got {len(rows)} rows")
    paths = [r["jsonpath"] for r in sorted(rows, key=lambda r: r["pos"])]
    for p in paths:
        if not p or not p.startswith("$"):
            raise ManifestError(f"not a JSON path: {p!r}")
    return paths


def _wrap(body: Column, sentinel: str) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{sentinel}"]')))


def _holds(w: Column, sentinel: str) -> Column:
    """The wrapped array is exactly [value, sentinel]."""
    return (w.isNotNull()
            & (F.try_variant_get(w, "$[1]", "string") == F.lit(sentinel))
            & F.try_variant_get(w, "$[2]", "variant").isNull())


def _is_single_object(body: Column, w: Column) -> Column:
    """``w`` (the body wrapped with the first sentinel) holds one JSON object."""
    first, second = _SENTINELS
    return body.rlike(r"^\s*\{") & _holds(w, first) & F.when(
        F.instr(body, f'"{first}"') > 0, _holds(_wrap(body, second), second)).otherwise(F.lit(True))


def single_object_check(body: Column) -> tuple[Column, Column]:
    """(variant array [object, sentinel], is exactly one JSON object)."""
    w = _wrap(body, _SENTINELS[0])
    return w, _is_single_object(body, w)


def _object_path(path: str) -> str:
    """A manifest path rooted at the first element of the wrapping array."""
    return "$[0]" + path[1:]


def parse_log_lines(lines: DataFrame, paths: list[str]) -> DataFrame:
    """Typed staging columns plus (file, line_no, body, reason) for every line.

    Separate projections, so each step reads the previous one's columns:
    the line is parsed once, its 18 mapped values are extracted once, and
    the typing rules then work on plain strings. User ids must fit 32 bits,
    although their column is wider.
    """
    if len(paths) != len(EVENT_STG.columns):
        raise ManifestError(f"{len(paths)} paths for {len(EVENT_STG.columns)} columns")
    keep = ["file", "line_no", "body"]
    parsed = lines.select(*keep, _wrap(F.col("body"), _SENTINELS[0]).alias("_w"))
    texts = parsed.select(
        *keep, _is_single_object(F.col("body"), F.col("_w")).alias("_single"),
        *[F.try_variant_get("_w", _object_path(p), "string").alias(f"_t{i}")
          for i, p in enumerate(paths)])
    typed = coerce_frame(texts, keep + ["_single"],
                         {f.name: F.col(f"_t{i}") for i, f in enumerate(EVENT_STG.schema.fields)},
                         EVENT_STG.schema, within={"userId": T.IntegerType()})
    body = F.col("body")
    reason = (F.when(F.trim(body, F.lit(" \t\r\n")) == "", F.lit("empty"))
              .when(~F.col("_single"), F.lit("malformed"))
              .when(~F.col("_ok"), F.lit("bad_value")))
    return typed.select("file", "line_no", "body", reason.alias("reason"), *EVENT_STG.columns)


def rows_where(df: DataFrame, cond: Column, columns: list[str]) -> DataFrame:
    """The given columns of rows meeting ``cond``, evaluating it once per row.

    A plain filter on a column derived from the parse would be pushed
    below the parse, and a pushed-down predicate repeats the whole JSON
    parse for every check it holds. A generator is a barrier for that
    push-down: each row emits a one-element array when it qualifies and
    nothing otherwise, and the checks stay computed once in the projection.
    """
    return df.select(F.inline(F.when(cond, F.array(F.struct(*[F.col(c) for c in columns])))))


def good_rows(parsed: DataFrame) -> DataFrame:
    """Lines that load, in staging column order."""
    return rows_where(parsed, F.col("reason").isNull(), EVENT_STG.columns)


def bad_rows(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: (file, line_no, body, reason) for lines that do not load."""
    return rows_where(parsed, F.col("reason").isNotNull() & (F.col("reason") != "empty"),
                      ["file", "line_no", "body", "reason"])


def strict_rows(parsed: DataFrame) -> DataFrame:
    """All non-empty lines as staging rows; evaluating a bad line fails the job.

    The guard runs inside the write job, so one bad line aborts the job and
    the output committer keeps nothing of it: the load is all or nothing in
    a single pass over the input.
    """
    msg = F.concat(F.lit(f"{BAD_LINE_MARK}: "), F.col("reason"), F.lit(" line "),
                   F.col("line_no").cast("string"), F.lit(" of "), F.col("file"))
    first = EVENT_STG.columns[0]
    guarded = F.when(F.col("reason").isNotNull(), F.raise_error(msg)).otherwise(F.col(first))
    nonempty = rows_where(parsed, F.col("reason").isNull() | (F.col("reason") != "empty"),
                          ["reason", "file", "line_no", *EVENT_STG.columns])
    return nonempty.select(guarded.alias(first), *EVENT_STG.columns[1:])
