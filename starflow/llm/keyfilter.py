"""A Bloom filter that drops most rows without a partner before they are shuffled."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter has this many bits, 16 MB, however many keys there are; with more keys it lets more rows pass.
BITS = 1 << 27


def key_filter(keys: DataFrame) -> Callable[[Column], Column]:
    """A test for 64-bit hashes: true for each in ``keys`` (hash), and by chance for a few others.

    Two pieces of each hash name a bit. Bits are gathered by word in Spark, so
    that at most BITS / 64 rows reach the driver.
    """
    places = F.explode(F.array(F.col("hash"), F.shiftrightunsigned("hash", 32))).alias("place")
    bits = keys.select(places).select(F.col("place").bitwiseAND(F.lit(BITS - 1)).alias("place"))
    words = bits.groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toPandas()
    held = np.zeros(BITS >> 6, dtype=np.uint64)
    held[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    shared = keys.sparkSession.sparkContext.broadcast(held)

    def known(hashes: pd.Series) -> pd.Series:
        out, whole = np.ones(len(hashes), dtype=bool), hashes.to_numpy(dtype=np.int64).view(np.uint64)
        for shift in (0, 32):
            place = whole >> np.uint64(shift) & np.uint64(BITS - 1)
            out &= (shared.value[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
        return pd.Series(out)

    return F.pandas_udf(known, "boolean")
