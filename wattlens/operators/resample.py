"""Reproducible splits and folds defined by hashes and ranks, not by RNG state.

A row's side of a split is decided by ``md5('<seed>:<key>')`` and its rank
among the rows of its group, so the same data always gives the same split
whatever the partitioning, and a recomputed stage after a lost executor
gives identical folds.  Ranks come from the bucketed ranking operator, so a
group holding most rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlens.functions.columns import RANK_HASHES, md5_rank_hash
from wattlens.operators.order_stats import null_safe_join, running_rank

#: Ranges of hashes whose rows are counted to find where a split ends.
RANGES = 4096


def hash_rank(df: DataFrame, key: str, seed: str | Column, groups: Sequence[str] = ()) -> DataFrame:
    """Adds ``_pos`` (0-based rank by hash of seed and key, ties by key) and
    ``_n`` (group size) within each group."""
    hashed = df.withColumn("_h", md5_rank_hash(seed, key))
    ranked = running_rank(hashed, list(groups), ["_h", key], squash=False, bounds=(0, RANK_HASHES))
    return ranked.withColumnRenamed("_before", "_pos").drop("_w", "_h")


def hash_split(df: DataFrame, key: str, seed: int | str, test_fraction: float,
               groups: Sequence[str] = (), name: str = "split", hashes: str | None = None) -> DataFrame:
    """Adds ``name`` = 'test' for the ceil(f n) rows with the smallest hash
    (ties by key) in each group, 'train' for the rest.

    Only the last test row of each group is searched for, among the rows whose
    hash lies in the same small range, so no other row leaves its partition.
    ``groups`` tell few groups apart, such as targets: one row for each is
    broadcast.  ``df`` is read three times; where keys recur in many groups, a
    stored column of ``md5_rank_hash`` values, named by ``hashes``, saves time.
    """
    groups = list(groups)
    # A row without a key has no hash and comes last.
    hashed = df.withColumn("_h", F.coalesce(F.col(hashes) if hashes else md5_rank_hash(str(seed), key), F.lit(RANK_HASHES)))
    ranged = hashed.select(*groups, key, "_h", F.floor(F.col("_h") / F.lit(RANK_HASHES) * F.lit(RANGES)).alias("_range"))
    counts = ranged.groupBy(*groups, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(*groups)
    upto = F.sum("_rows").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0))
    n_test = F.ceil(F.sum("_rows").over(whole).cast("double") * F.lit(float(test_fraction)))
    place = counts.select(*groups, "_range", (n_test - upto + F.col("_rows")).cast("int").alias("_place"), "_rows")
    place = place.where((F.col("_place") > 0) & (F.col("_place") <= F.col("_rows"))).drop("_rows")
    near = null_safe_join(ranged, F.broadcast(place), [*groups, "_range"])
    ordered = F.sort_array(F.collect_list(F.struct("_h", key)))
    last = near.groupBy(*groups).agg(F.get(ordered, F.max("_place") - 1).alias("_last"))
    both = null_safe_join(hashed, F.broadcast(last), groups, "left")
    within = (F.col("_h") < F.col("_last._h")) | ((F.col("_h") == F.col("_last._h")) & (F.col(key) <= F.col(f"_last.{key}")))
    return both.withColumn(name, F.when(within, F.lit("test")).otherwise(F.lit("train"))).drop("_h", "_last")


def contiguous_folds(df: DataFrame, key: str, k: int, groups: Sequence[str] = (),
                     name: str = "fold") -> DataFrame:
    """Adds ``name``: contiguous folds in key order within each group, the
    first n mod k folds one row larger."""
    ranked = running_rank(df, list(groups), [key], squash=False)
    pos, n = F.col("_before"), F.col("_n")
    q = F.floor(n / k)
    r = n - q * k
    big = r * (q + 1)
    fold = F.when(pos < big, F.floor(pos / (q + 1))).otherwise(r + F.floor((pos - big) / q))
    return ranked.withColumn(name, fold.cast("int")).drop("_before", "_n", "_w")
