"""Per-task Misra-Gries summaries of (song, artist) pairs (a per-task helper).

Rows are counted as they come. When there are many more than ``k`` counters,
they are cut back to ``k`` by subtracting the (k+1)-th largest count, so the
cost of cutting is spread over the rows that brought new pairs. Memory stays at
``ROOM`` times k counters plus one batch. The task also reports how many rows it
saw. Shipped to Python workers by value.
"""

from __future__ import annotations

import sys
from collections import Counter
from heapq import nlargest

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Counters are cut back when there are so many times k.
ROOM = 20


def reduce_to(counts: Counter, k: int) -> Counter:
    """Keep at most k counters: subtract the (k+1)-th largest, drop the rest."""
    if len(counts) <= k:
        return counts
    cut = nlargest(k + 1, counts.values())[-1]
    return Counter({pair: n - cut for pair, n in counts.items() if n > cut})


def misra_gries_partitions(k: int):
    def summarise(batches):
        counters, total = Counter(), 0
        for pdf in batches:
            total += len(pdf)
            counters.update(zip(pdf["song"], pdf["artist"]))
            if len(counters) > ROOM * k:
                counters = reduce_to(counters, k)
        rows = [(song, artist, n, False) for (song, artist), n in reduce_to(counters, k).items()]
        yield pd.DataFrame([*rows, (None, None, total, True)], columns=["song", "artist", "count", "is_total"])
    return summarise
