"""Merged profiles of loads against exact figures of all their rows."""

import os

import numpy as np
import pandas as pd
import pytest

from wattlens.operators.load_summaries import merge_summaries, summarise_load


def within_bounds(found, values):
    """Whether a profile row keeps its promises for the values, which hold no nulls."""
    assert abs(found["distinct"] - len(set(values))) <= 0.05 * len(set(values))
    if isinstance(values[0], str) or found["median"] is None:
        return
    assert (found["min"], found["max"]) == (min(values), max(values))
    for name, share in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
        assert np.mean(values < found[name]) <= share + 0.01 and np.mean(values <= found[name]) >= share - 0.01


def test_unusual_values_merge_in_any_order(spark):
    first = spark.createDataFrame([(1, "", 0.0, None, "7"), (2, None, -0.0, None, "8"), (2**60, "a", float("nan"), None, "8")],
                                  "n long, t string, x double, empty double, mixed string")
    second = spark.createDataFrame([(1.0, "A", 5.0, None, 7), (2.5, "a ", float("inf"), None, 9)],
                                   "n double, t string, x double, empty double, mixed int")
    nothing = first.limit(0)
    loads = [summarise_load(x) for x in (first, second, nothing)]
    for order in ((0, 1, 2), (2, 1, 0)):
        a, b, c = (loads[i] for i in order)
        rows = {r["column"]: r for r in merge_summaries(a.union(b).union(c), ["column"]).collect()}
        assert all(r["rows"] == 5 for r in rows.values())
        assert (rows["n"]["distinct"], rows["n"]["nulls"], rows["n"]["max"]) == (4, 0, 2.0**60)
        assert (rows["t"]["distinct"], rows["t"]["nulls"], rows["t"]["min"]) == (4, 1, None)
        assert (rows["x"]["distinct"], rows["x"]["nulls"], rows["x"]["median"], rows["x"]["max"]) == (3, 1, 0.0, float("inf"))
        assert (rows["empty"]["distinct"], rows["empty"]["nulls"], rows["empty"]["q25"]) == (0, 5, None)
        assert rows["mixed"]["max"] is None and rows["mixed"]["median"] is None


@pytest.mark.parametrize("parts", [2, 7])
def test_many_merged_loads_keep_the_bounds(spark, parts):
    values = np.random.default_rng(parts).lognormal(0, 3, 60_000).round(2)
    loads = [summarise_load(spark.createDataFrame(pd.DataFrame({"v": part}))) for part in np.array_split(np.sort(values), parts)]
    merged = loads[0]
    for load in loads[1:]:
        merged = merged.union(load)
    within_bounds(merge_summaries(merged, ["column"]).first(), values)
