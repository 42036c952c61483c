"""Coercion of JSON values to declared column types, with a verdict per value.

Every rule is a native Spark expression so that it stays inside whole-stage
code generation. A value is given as its JSON text (a JSON string's
content, or a number's literal text); JSON null and a missing key arrive
as SQL NULL.

- string columns keep the text byte for byte;
- integer columns accept a number or numeric string that denotes a whole
  number inside the column's range ('1776597423540.0' is accepted);
- floating columns accept any number or numeric string;
- '' is NULL for numeric columns; anything else (other text, an object, a
  boolean, a fraction for an integer) is rejected.

Coercion runs in two projections: ``probe`` computes the expensive parts
(pattern match, numeric cast) once per value as plain columns, and
``verdict`` combines those columns. Written as one expression, the casts
inside CASE branches would be evaluated again for every branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMBER_PATTERN = r"^-?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

_INT_RANGES = {
    T.ShortType(): (-(2**15), 2**15 - 1),
    T.IntegerType(): (-(2**31), 2**31 - 1),
    T.LongType(): (-(2**63), 2**63 - 1),
}


def _numeric_kind(dtype: T.DataType) -> str | None:
    if dtype in _INT_RANGES:
        return "int"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return "float"
    if isinstance(dtype, T.StringType):
        return None
    raise TypeError(f"no JSON coercion for {dtype}")


def probe(text: Column, dtype: T.DataType, name: str) -> list[Column]:
    """Helper columns for one value: ``{name}_n`` (looks numeric) and the cast."""
    kind = _numeric_kind(dtype)
    if kind is None:
        return []
    cast = "decimal(38,18)" if kind == "int" else "double"
    return [text.rlike(NUMBER_PATTERN).alias(f"{name}_n"), text.try_cast(cast).alias(f"{name}_c")]


def verdict(text: Column, dtype: T.DataType, name: str, field=F.col,
            within: T.DataType | None = None) -> tuple[Column, Column]:
    """(value, ok) from the text and the ``probe`` columns of the same name.

    ``within`` names a smaller integer type whose range the values must keep.

    ``field`` looks a probe column up by name (``F.col``, or a struct's
    field access inside a higher-order function).
    """
    kind = _numeric_kind(dtype)
    if kind is None:
        return text, F.lit(True)
    blank = text.isNull() | (text == F.lit(""))
    looks, cast = field(f"{name}_n"), field(f"{name}_c")
    if kind == "int":
        lo, hi = _INT_RANGES[within or dtype]
        good = (looks & cast.isNotNull() & (cast == F.floor(cast))
                & (cast >= F.lit(lo)) & (cast <= F.lit(hi)))
    else:
        good = looks & cast.isNotNull()
    ok = blank | good
    value = F.when(~blank & good, cast).cast(dtype)
    return value, ok


def coerce_frame(df: DataFrame, keep: list[str], texts: dict[str, Column],
                 schema: T.StructType, within: dict[str, T.DataType] | None = None) -> DataFrame:
    """Typed columns of ``schema`` plus ``_ok`` (all values accepted).

    ``texts`` maps each field name to its JSON text column in ``df``; ``within``
    names fields whose values must fit a smaller integer type than their column's.
    """
    probed = df.select(*keep, *[texts[f.name].alias(f"_t_{f.name}") for f in schema.fields],
                       *[c for f in schema.fields
                         for c in probe(texts[f.name], f.dataType, f"_p_{f.name}")])
    typed, oks = [], []
    for f in schema.fields:
        value, ok = verdict(F.col(f"_t_{f.name}"), f.dataType, f"_p_{f.name}", within=(within or {}).get(f.name))
        typed.append(value.alias(f.name))
        oks.append(ok)
    all_ok = oks[0]
    for ok in oks[1:]:
        all_ok = all_ok & ok
    return probed.select(*keep, *typed, all_ok.alias("_ok"))


def coerce(text: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(value, ok) as one expression, for places that check a single value."""
    kind = _numeric_kind(dtype)
    if kind is None:
        return text, F.lit(True)
    blank = text.isNull() | (text == F.lit(""))
    looks = text.rlike(NUMBER_PATTERN)
    if kind == "int":
        lo, hi = _INT_RANGES[dtype]
        cast = text.try_cast("decimal(38,18)")
        good = (looks & cast.isNotNull() & (cast == F.floor(cast))
                & (cast >= F.lit(lo)) & (cast <= F.lit(hi)))
    else:
        cast = text.try_cast("double")
        good = looks & cast.isNotNull()
    return F.when(~blank & good, cast).cast(dtype), blank | good
