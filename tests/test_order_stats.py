"""Ranks and percentiles of groups that hold most rows."""

import re

import numpy as np
import pytest

from wattlens.operators.order_stats import exact_percentiles


def test_percentiles_of_uneven_groups(spark):
    values = {"many": np.arange(1000.0) ** 2, "few": np.array([3.0, 3.0, 8.0]), None: np.array([5.0])}
    rows = spark.createDataFrame([(k, float(v)) for k, vs in values.items() for v in vs], "kind string, value double")
    found = exact_percentiles(rows, ["kind"], "value", [0.05, 0.5, 1.0], ["a", "b", "c"]).collect()
    assert {r.kind for r in found} == set(values)
    for r in found:
        assert (r.a, r.b, r.c) == pytest.approx(tuple(np.percentile(values[r.kind], [5, 50, 100])))
