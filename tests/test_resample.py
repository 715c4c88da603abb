"""Seeded splits against ranks computed row by row, and where their rows go."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from wattlens.operators.resample import hash_split


def _expected(ids: list[int], seed: int, fraction: float) -> set[int]:
    order = sorted(ids, key=lambda i: (hashlib.md5(f"{seed}:{i}".encode()).hexdigest()[:15], i))
    return set(order[:math.ceil(fraction * len(ids))])


@pytest.mark.parametrize("fraction", [0.0, 0.3, 0.75, 1.0])
def test_split_takes_the_smallest_hashes_of_each_group(spark, fraction):
    groups = {"a": range(1, 20_000), "b": range(5, 12), None: range(40, 43), "one": [7]}
    rows = [(g, i) for g, ids in groups.items() for i in ids]
    df = spark.createDataFrame(rows, "kind string, id long")
    found = hash_split(df, "id", 42, fraction, ["kind"]).collect()
    assert len(found) == len(rows)
    for g, ids in groups.items():
        assert {r.id for r in found if r.kind == g and r.split == "test"} == _expected(list(ids), 42, fraction)
    whole = hash_split(df.where("kind = 'a'"), "id", 7, fraction)
    assert whole.count() == 19_999
    assert {r.id for r in whole.where("split = 'test'").collect()} == _expected(list(groups["a"]), 7, fraction)


def test_split_leaves_wide_rows_in_their_partitions(spark):
    """Ranking every row would deal all columns to other tasks."""
    df = spark.range(1000, numPartitions=5).select("id", F.lit("x").alias("kind"), F.spark_partition_id().alias("home"))
    moved = hash_split(df, "id", 1, 0.5, ["kind"]).where(F.col("home") != F.spark_partition_id())
    assert moved.isEmpty()
