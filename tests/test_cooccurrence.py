"""Pairs, groups and ranks of songs and artists, against plain Python and a dense solution."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from starflow.operators.components import components, thinned
from starflow.session import stored
from tests.conftest import assert_same_rows


def members(spark, rows):
    return spark.createDataFrame(rows, "place long, item string")


def test_thinned_edges_keep_the_components(spark):
    rng = np.random.default_rng(7)
    edges = [(int(a) * 4 + k, int(b) * 4 + k) for k in range(3) for a, b in rng.integers(0, 60, (2000, 2))] + [(1000, 1001), (1001, 5), (7, 7)]
    edges = spark.createDataFrame(edges, "a long, b long")
    few = thinned(edges)
    assert few.count() < 250
    assert_same_rows(components(few).collect(), components(edges).collect())
