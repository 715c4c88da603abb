"""Exact order statistics that scale with hot groups.

Exact medians, percentiles, trimmed means and global ranks need each row's
position in its group's sort order.  A plain window partitioned by the group
sends a whole group to one task, which fails when one group holds a third of
a large table.  Here every group is cut into value buckets bounded by the
group's minimum and maximum, so a hot group spreads over many tasks:

1. per group: min and max of the (monotone-transformed) leading sort key,
   joined to its rows in as many parts as there are buckets;
2. every row gets a bucket in ``[0, B)`` from its key within that range;
3. per (group, bucket): the row weight total, a table of at most G x B rows;
4. a window over that small table gives each bucket's offset in its group;
5. a window partitioned by (group, bucket) gives each row's local offset.

All steps are deterministic functions of the data, so a recomputed stage
(for example after a lost executor) yields the same ranks.  Weighted input
(distinct values with counts) keeps the shuffled data as small as possible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
_ALL = "_all_rows"


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on keys that may be NULL, NULL matching NULL."""
    if not keys:
        return left.crossJoin(right)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Public form of the NULL-matching equi-join on ``keys``."""
    return _null_safe_join(left, right, keys, how)


def _monotone(c: Column) -> Column:
    """Order-preserving squash of a numeric key so that heavy tails still spread.

    Infinities map just beyond the largest finite image (about 709.8), so
    they sort last (or first) without widening the bucket range to infinity.
    """
    x = c.cast("double")
    return (F.when(x == F.lit(float("inf")), F.lit(710.0))
            .when(x == F.lit(float("-inf")), F.lit(-710.0))
            .otherwise(F.signum(x) * F.log1p(F.abs(x))))


def running_rank(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 weight: str | None = None, buckets: int | None = None,
                 squash: bool = True, bounds: tuple[float, float] | None = None) -> DataFrame:
    """Add ``_before`` (weight of rows strictly before, within the group),
    ``_w`` (the row weight) and ``_n`` (the group's total weight).

    ``order`` lists sort columns, the first numeric and non-null; rows equal
    in every order column get consecutive positions in an arbitrary order, so
    pass a unique tie-breaker when exact positions matter.  ``bounds`` of an
    evenly spread leading column save the search for each group's own.
    """
    b = buckets or max(DEFAULT_BUCKETS, 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keys = list(keys)
    base = df
    if not keys:
        base = base.withColumn(_ALL, F.lit(0))
        keys_eff = [_ALL]
    else:
        keys_eff = keys
    lead = F.col(order[0])
    key_val = _monotone(lead) if squash else lead.cast("double")
    base = base.withColumn("_w", (F.col(weight) if weight else F.lit(1)).cast("long"))
    base = base.withColumn("_kv", key_val)

    if bounds:
        with_bucket = base.select("*", F.lit(float(bounds[0])).alias("_lo"), F.lit(float(bounds[1])).alias("_hi"))
    else:
        ends = base.groupBy(*keys_eff).agg(F.min("_kv").alias("_lo"), F.max("_kv").alias("_hi"))
        if keys:
            # A join on the group alone would send a hot group to one task.
            parts = ends.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(b - 1))))
            part = F.pmod(F.xxhash64(*order), F.lit(b)).cast("int")
            with_bucket = _null_safe_join(base.withColumn("_part", part), parts, [*keys_eff, "_part"]).drop("_part")
        else:
            # Without groups the bounds are one row.
            with_bucket = base.crossJoin(F.broadcast(ends.drop(_ALL)))
    span = F.col("_hi") - F.col("_lo")
    bucket = F.when(span <= 0, F.lit(0)).otherwise(
        F.least(F.lit(b - 1), F.floor((F.col("_kv") - F.col("_lo")) / span * F.lit(b)).cast("int")))
    with_bucket = with_bucket.withColumn("_bucket", bucket.cast("int")).drop("_lo", "_hi", "_kv")

    totals = with_bucket.groupBy(*keys_eff, "_bucket").agg(F.sum("_w").alias("_bw"))
    w_off = Window.partitionBy(*keys_eff).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*keys_eff)
    offsets = (totals
               .withColumn("_off", F.coalesce(F.sum("_bw").over(w_off), F.lit(0)))
               .withColumn("_n", F.sum("_bw").over(w_all))
               .drop("_bw"))

    w_loc = (Window.partitionBy(*keys_eff, "_bucket").orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, -1))
    local = with_bucket.withColumn("_loc", F.coalesce(F.sum("_w").over(w_loc), F.lit(0)))
    ranked = _null_safe_join(local, offsets, keys_eff + ["_bucket"])
    ranked = ranked.withColumn("_before", F.col("_off") + F.col("_loc")).drop("_off", "_loc", "_bucket")
    if not keys:
        ranked = ranked.drop(_ALL)
    return ranked


def value_counts_table(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Distinct (keys, value) with their counts; NULL values dropped."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt")))


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                      probs: Sequence[float], names: Sequence[str] | None = None,
                      counted: bool = False) -> DataFrame:
    """Exact percentiles with linear interpolation between order statistics.

    One row per group with one column per probability (``names``).  The
    median is ``probs=[0.5]``: the midpoint of the two middle values.  When
    ``counted`` the input already holds distinct values with a ``_cnt``
    column.  Groups with no non-null value are absent.
    """
    keys = list(keys)
    names = list(names or [f"p{int(round(p * 100))}" for p in probs])
    vc = df if counted else value_counts_table(df, keys, value)
    ranked = running_rank(vc, keys, [value], weight="_cnt")
    # Every row knows its group's size, and so which of the wanted positions it covers.
    wanted = []
    for i, p in enumerate(probs):
        at = (F.col("_n") - 1) * F.lit(float(p))
        wanted.append(F.struct(F.lit(i).alias("_pi"), F.floor(at).cast("long").alias("_rlo"), F.ceil(at).cast("long").alias("_rhi"),
                               (at - F.floor(at)).alias("_frac")))

    def covers(position: Column) -> Column:
        return (F.col("_before") <= position) & (position < F.col("_before") + F.col("_w"))

    covered = F.filter(F.array(*wanted), lambda w: covers(w["_rlo"]) | covers(w["_rhi"]))
    hits = ranked.select(*keys, value, "_before", "_w", F.explode(covered).alias("_at")).select(*keys, value, "_before", "_w", "_at.*")
    per_p = (hits.groupBy(*keys, "_pi")
             .agg(F.max(F.when(covers(F.col("_rlo")), F.col(value))).alias("_vlo"),
                  F.max(F.when(covers(F.col("_rhi")), F.col(value))).alias("_vhi"),
                  F.first("_frac").alias("_frac")))
    per_p = per_p.withColumn(
        "_q", F.when((F.col("_frac") == 0) | (F.col("_vlo") == F.col("_vhi")), F.col("_vlo"))
        .otherwise(F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))))
    out = per_p.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_pi") == i, F.col("_q"))).alias(n) for i, n in enumerate(names)])
    return out


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact median per group (midpoint of the two middle values)."""
    return exact_percentiles(df, keys, value, [0.5], [name])


def trimmed_mean(df: DataFrame, keys: Sequence[str], value: str, cut: float = 0.1,
                 name: str = "trimmed_mean") -> DataFrame:
    """Mean after cutting floor(cut * n) values from each end of each group."""
    keys = list(keys)
    vc = value_counts_table(df, keys, value)
    ranked = running_rank(vc, keys, [value], weight="_cnt")
    c = F.floor(F.col("_n") * F.lit(cut))
    lo = c
    hi = F.col("_n") - c
    overlap = F.greatest(F.lit(0), F.least(F.col("_before") + F.col("_w"), hi) - F.greatest(F.col("_before"), lo))
    return (ranked.withColumn("_ov", overlap)
            .groupBy(*keys)
            .agg(F.try_divide(F.sum(F.col(value) * F.col("_ov")), F.sum("_ov").cast("double")).alias(name)))


def median_abs_deviation(df: DataFrame, keys: Sequence[str], value: str,
                         scale: float = 0.67448975, name: str = "mad") -> DataFrame:
    """median(|x - median(x)|) / scale per group, both medians exact."""
    keys = list(keys)
    vc = value_counts_table(df, keys, value)
    med = exact_percentiles(vc, keys, value, [0.5], ["_med"], counted=True)
    dev = (_null_safe_join(vc, med, keys)
           .withColumn("_dev", F.abs(F.col(value) - F.col("_med")))
           .groupBy(*keys, "_dev").agg(F.sum("_cnt").alias("_cnt")))
    mad = exact_percentiles(dev, keys, "_dev", [0.5], ["_mad"], counted=True)
    return mad.select(*keys, (F.col("_mad") / F.lit(scale)).alias(name))


def all_modes(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Every value tied for the highest count in its group, with that count."""
    keys = list(keys)
    vc = value_counts_table(df, keys, value)
    top = vc.groupBy(*keys).agg(F.max("_cnt").alias("_top"))
    return (_null_safe_join(vc, top, keys)
            .where(F.col("_cnt") == F.col("_top"))
            .select(*keys, value, F.col("_cnt").alias("count")))
