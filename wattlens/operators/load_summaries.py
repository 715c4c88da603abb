"""Column profiles that are kept up to date as new loads arrive.

Each load is reduced once to a small row per column: exact counts and bounds,
a HyperLogLog sketch of its distinct values and a KLL sketch of its order
statistics.  Summaries of any number of loads merge into the profile of all
their rows together, so older loads are never read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlens.sources.tables import nan_to_null, numeric_columns

#: Log2 of the distinct-count sketch's registers: standard error below 1%.
DISTINCT_SIZE = 14
#: Size of the quantile sketch: rank error about 0.2%.
QUANTILE_SIZE = 2048
#: Integers up to here are exact as doubles.
EXACT_INTEGER = 2**53
QUANTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def _value_key(value: Column, numeric: bool) -> Column:
    """Text that is equal for equal values, whether a load stores a number as integer or float."""
    text = value.cast("string")
    if numeric:
        # Adding zero turns -0.0 into 0.0.
        text = F.when(F.abs(value) < EXACT_INTEGER, (value.cast("double") + 0.0).cast("string")).otherwise(text)
    return F.concat(F.lit("="), text)  # the sketch would skip an empty text


def summarise_load(load: DataFrame) -> DataFrame:
    """One row per column of ``load``: ``column``, ``rows``, ``nulls`` (NaN
    included), ``min`` and ``max``, and the sketches ``distinct`` and
    ``quantiles``.  The last is NULL for columns that are not numeric, as are
    the bounds.  One pass over the load; an empty one has zero rows."""
    numeric, floating = set(numeric_columns(load)), {name for name, kind in load.dtypes if kind in ("double", "float")}
    summaries = []
    for name in load.columns:
        value = F.col(f"`{name}`")
        value = nan_to_null(value) if name in floating else value
        number = value.cast("double") if name in numeric else F.lit(None).cast("double")
        sketch = F.kll_sketch_agg_double(number, QUANTILE_SIZE) if name in numeric else F.lit(None).cast("binary")
        summaries.append(F.struct(
            F.lit(name).alias("column"), F.count(F.lit(1)).alias("rows"), F.count_if(value.isNull()).alias("nulls"),
            F.min(number).alias("min"), F.max(number).alias("max"),
            F.hll_sketch_agg(_value_key(value, name in numeric), DISTINCT_SIZE).alias("distinct"), sketch.alias("quantiles")))
    return load.agg(F.array(*summaries).alias("_columns")).select(F.inline("_columns"))


def merge_summaries(summaries: DataFrame, groups: list[str]) -> DataFrame:
    """The profile of each group's summaries together: exact ``rows``,
    ``nulls``, ``min`` and ``max``, approximate ``distinct`` and quartiles.
    Bounds and quartiles are NULL where a load holds the column as text or no
    load has a value."""
    merged = summaries.groupBy(*groups).agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("distinct"),
        F.kll_merge_agg_double("quantiles").alias("_sketch"), F.every(F.col("quantiles").isNotNull()).alias("_numeric"))
    known = F.col("_numeric") & (F.col("rows") > F.col("nulls"))
    quartiles = [F.when(known, F.kll_sketch_get_quantile_double("_sketch", F.lit(share))).alias(name) for name, share in QUANTILES.items()]
    return merged.select(*groups, "rows", "nulls", "distinct", F.when(known, F.col("min")).alias("min"), *quartiles,
                         F.when(known, F.col("max")).alias("max"))
