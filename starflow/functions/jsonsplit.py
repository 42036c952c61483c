"""Splitting a text into its top-level JSON objects (a per-row helper).

This module is shipped to Python workers by value, so the workers need no
installed copy of the package.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

JSON_WHITESPACE = " \t\n\r"

SPLIT_TYPE = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("objects", T.ArrayType(T.StringType())),
])


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def split_objects(body, decoder=None):
    """('ok' | 'empty' | 'malformed', the text of each top-level object)."""
    if body is None or body.strip(JSON_WHITESPACE) == "":
        return "empty", []
    decoder = decoder or json.JSONDecoder(parse_constant=_reject_constant)
    out, i, n = [], 0, len(body)
    while True:
        while i < n and body[i] in JSON_WHITESPACE:
            i += 1
        if i == n:
            return "ok", out
        if body[i] != "{":
            return "malformed", []
        try:
            _, end = decoder.raw_decode(body, i)
        except ValueError:
            return "malformed", []
        out.append(body[i:end])
        i = end


@F.pandas_udf(SPLIT_TYPE)
def split_objects_udf(bodies: pd.Series) -> pd.DataFrame:
    decoder = json.JSONDecoder(parse_constant=_reject_constant)
    pairs = [split_objects(b, decoder) for b in bodies]
    return pd.DataFrame({"status": [p[0] for p in pairs], "objects": [p[1] for p in pairs]})
