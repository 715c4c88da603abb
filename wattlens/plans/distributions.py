"""Distribution summaries: correlations, histograms, kernel density, map
cells and the source-to-site ratio."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.functions.columns import family_label
from wattlens.operators.order_stats import all_modes, exact_percentiles
from wattlens.operators.profile import moments
from wattlens.plans.common import ID, load_clean
from wattlens.plans.features import FEATURES, TARGETS, ml_table_of


def pairwise_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of feature-table columns over the
    rows where both are present."""
    table = ml_table_of(load_clean(spark, data_dir))
    cols = sorted(FEATURES + TARGETS)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    entries = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("double").alias("va"),
                        F.col(b).cast("double").alias("vb")) for a, b in pairs]
    long = table.select(F.explode(F.array(*entries)).alias("_p")).select("_p.*")
    long = long.where(F.col("va").isNotNull() & F.col("vb").isNotNull())
    per = long.groupBy("a", "b").agg(F.count(F.lit(1)).cast("long").alias("n"), F.corr("va", "vb").alias("_r"),
                                     F.stddev_pop("va").alias("_sa"), F.stddev_pop("vb").alias("_sb"))
    r = F.when((F.col("_sa") > 0) & (F.col("_sb") > 0), F.col("_r"))
    names = spark.createDataFrame(pairs, "a string, b string")
    return (names.join(per, ["a", "b"], "left")
            .select("a", "b", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), r.alias("r")))


HISTOGRAM_COLUMNS = ["site_eui_kbtu_sf", "site_eui_wn_kbtu_sf", "source_eui_kbtu_sf", "source_eui_wn_kbtu_sf",
                     "ghg_emissions_intensity"]
BINS = 50


def histogram(spark: SparkSession, data_dir: str, bins: int = BINS) -> DataFrame:
    """Equal-width histograms of the intensity columns, with and without zeros."""
    clean = load_clean(spark, data_dir)
    entries = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in HISTOGRAM_COLUMNS]
    long = clean.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*").where(F.col("v").isNotNull())
    both = long.select("column", F.explode(
        F.when(F.col("v") != 0, F.array(F.lit("all"), F.lit("nonzero"))).otherwise(F.array(F.lit("all")))
    ).alias("variant"), "v")
    stats = both.groupBy("column", "variant").agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"),
                                                 F.count(F.lit(1)).alias("_n"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    binned = both.join(F.broadcast(stats), ["column", "variant"]).select(
        "column", "variant",
        F.when(F.col("_hi") == F.col("_lo"), F.lit(0))
        .otherwise(F.least(F.lit(bins - 1), F.floor((F.col("v") - F.col("_lo")) / width).cast("int"))).alias("bin"))
    counts = binned.groupBy("column", "variant", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("column", "variant", "_lo", "_hi", "_n", F.explode(
        F.when(F.col("_hi") == F.col("_lo"), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).alias("bin"))
    out = grid.join(counts, ["column", "variant", "bin"], "left")
    w = F.when(F.col("_hi") == F.col("_lo"), F.lit(0.0)).otherwise((F.col("_hi") - F.col("_lo")) / bins)
    lo = F.col("_lo") + F.col("bin") * w
    hi = F.when(F.col("bin") == bins - 1, F.col("_hi")).otherwise(F.col("_lo") + (F.col("bin") + 1) * w)
    count = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    return out.select("column", "variant", F.col("bin").cast("int"), lo.alias("lo"), hi.alias("hi"),
                      count.alias("count"),
                      F.when(w > 0, count / (F.col("_n") * w)).alias("density"))


KDE_POINTS = 100


def kernel_density(spark: SparkSession, data_dir: str, points: int = KDE_POINTS) -> DataFrame:
    """Gaussian kernel density of log site EUI on an even grid, Scott's
    bandwidth.  Each partition adds its rows' kernels at every grid point in
    one vectorised pass; only (point, partial sum) rows are shuffled."""
    v = load_clean(spark, data_dir).where(F.col("site_eui_kbtu_sf") > 0).select(
        F.log("site_eui_kbtu_sf").alias("v"))
    stats = v.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"),
                  F.max("v").alias("hi"))
    joined = v.crossJoin(F.broadcast(stats))

    def partial_sums(batches):
        acc, grid, h = None, None, None
        for pdf in batches:
            if pdf.empty:
                continue
            if grid is None:
                n, s, lo, hi = (float(pdf[c].iloc[0]) for c in ("n", "s", "lo", "hi"))
                grid = np.linspace(lo, hi, points)
                h = s * n ** (-0.2)
                acc = np.zeros(points)
            vals = pdf["v"].to_numpy()
            for start in range(0, len(vals), 4096):
                chunk = vals[start:start + 4096]
                z = (grid[None, :] - chunk[:, None]) / h
                acc += np.exp(-0.5 * z * z).sum(axis=0)
        if acc is not None:
            yield pd.DataFrame({"point": np.arange(points, dtype=np.int32), "g": grid, "_sum": acc})

    sums = joined.mapInPandas(partial_sums, "point int, g double, _sum double")
    per = sums.groupBy("point").agg(F.first("g").alias("g"), F.sum("_sum").alias("_sum"))
    norm = stats.select((F.col("n") * F.col("s") * F.pow(F.col("n"), F.lit(-0.2)) * math.sqrt(2 * math.pi))
                        .alias("_norm"))
    return (per.crossJoin(F.broadcast(norm))
            .select("point", "g", (F.col("_sum") / F.col("_norm")).alias("density")))


CELL_DEGREES = 0.01


def binned_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building counts and mean intensities per 0.01-degree map cell and family."""
    clean = load_clean(spark, data_dir).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    cells = clean.select(F.floor(F.col("longitude") / CELL_DEGREES).cast("long").alias("cx"),
                         F.floor(F.col("latitude") / CELL_DEGREES).cast("long").alias("cy"),
                         family_label().alias("family"), "site_eui_kbtu_sf", "ghg_emissions_intensity")
    return cells.groupBy("cx", "cy", "family").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg("site_eui_kbtu_sf").alias("mean_eui"),
        F.avg("ghg_emissions_intensity").alias("mean_gi"))


def ratio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source-to-site ratio summary: count, median, moments, modes and the
    median plus or minus four standard deviations."""
    clean = load_clean(spark, data_dir)
    y, x = F.col("source_eui_kbtu_sf"), F.col("site_eui_kbtu_sf")
    r = (F.when(y.isNull() | x.isNull() | ((x == 0) & (y == 0)), F.lit(None).cast("double"))
         .when(x == 0, F.when(y > 0, F.lit(float("inf"))).otherwise(F.lit(float("-inf"))))
         .otherwise(y / x))
    rs = clean.select(r.alias("value")).where(F.col("value").isNotNull())
    finite = rs.where(~F.col("value").isin(float("inf"), float("-inf")))
    mom = moments(finite.select(F.lit("r").alias("column"), "value"))
    med = exact_percentiles(rs, [], "value", [0.5], ["median"])
    modes = all_modes(rs, [], "value").agg(F.sort_array(F.collect_list("value")).alias("modes"))
    one = mom.crossJoin(med).crossJoin(modes)
    return one.select(F.col("n").cast("long"), "median", "mean", "std", "kurt", "modes",
                      (F.col("median") - 4 * F.col("std")).alias("lo"),
                      (F.col("median") + 4 * F.col("std")).alias("hi"))
