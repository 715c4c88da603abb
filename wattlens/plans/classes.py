"""Class reports: per-type statistics, shares and contribution tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlens.functions.columns import is_compliant, is_residential, round_half_even
from wattlens.operators.order_stats import exact_percentiles, null_safe_join
from wattlens.plans.common import BUILDINGS_SQL, CLEAN_SQL, ID, load_buildings, load_clean

PTYPE = "primary_property_type"
BTYPE = "building_type"

# Measures of the class report: output prefix and source column.
CLASS_MEASURES = [
    ("area", "property_gfa_total"),
    ("eui", "site_eui_kbtu_sf"),
    ("gi", "ghg_emissions_intensity"),
]


def class_statistics_of(clean: DataFrame) -> DataFrame:
    """Per primary type: count, and sum/mean/median/std of area, site EUI and
    GHG intensity; area min and max; every figure rounded half-even to 1 decimal.

    Sums, means and deviations are one partial aggregation; the exact medians
    come from the bucketed order-statistics operator, on a long table of
    (type, measure, value) so that all three medians share one pass.
    """
    rows = clean.where(F.col(PTYPE).isNotNull())
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, src in CLASS_MEASURES:
        v = F.col(src).cast("double")
        aggs += [F.sum(v).alias(f"{name}_sum"), F.avg(v).alias(f"{name}_mean"),
                 F.stddev_samp(v).alias(f"{name}_std")]
    aggs += [F.min(F.col("property_gfa_total").cast("double")).alias("area_min"),
             F.max(F.col("property_gfa_total").cast("double")).alias("area_max")]
    basic = rows.groupBy(PTYPE).agg(*aggs)

    stack = ", ".join(f"'{n}', cast({s} as double)" for n, s in CLASS_MEASURES)
    long = rows.select(PTYPE, F.expr(f"stack({len(CLASS_MEASURES)}, {stack}) as (measure, value)"))
    med = exact_percentiles(long, [PTYPE, "measure"], "value", [0.5], ["median"])
    med_wide = med.groupBy(PTYPE).agg(
        *[F.max(F.when(F.col("measure") == n, F.col("median"))).alias(f"{n}_median") for n, _ in CLASS_MEASURES])
    joined = basic.join(med_wide, PTYPE, "left")
    cols = ["area_sum", "area_mean", "area_median", "area_std", "area_min", "area_max",
            "eui_sum", "eui_mean", "eui_median", "eui_std",
            "gi_sum", "gi_mean", "gi_median", "gi_std"]
    return joined.select(PTYPE, F.col("n").cast("long").alias("n"),
                         *[round_half_even(F.col(c), 1).alias(c) for c in cols])


def class_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-primary-type statistics of the clean buildings (the class report)."""
    return class_statistics_of(load_clean(spark, data_dir))


def class_statistics_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class statistics with Total, Min and Max rows; count and area as
    percentages; mean, median and std of area min-max scaled to 0-100."""
    stats = class_statistics_of(load_clean(spark, data_dir)).select(
        PTYPE, "n", "area_sum", "area_mean", "area_median", "area_std")
    scaled_cols = ["area_mean", "area_median", "area_std"]
    # One row of totals and extremes over the types: bounded by the column count.
    ext = stats.agg(F.sum("n").alias("_tn"), F.sum("area_sum").alias("_ta"),
                    *[F.min(c).alias(f"_min_{c}") for c in ["n", "area_sum"] + scaled_cols],
                    *[F.max(c).alias(f"_max_{c}") for c in ["n", "area_sum"] + scaled_cols])
    base = stats.crossJoin(F.broadcast(ext))

    def scale(c):
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        return F.when(hi == lo, F.lit(0.0)).otherwise(F.lit(100.0) * (F.col(c) - lo) / (hi - lo))

    typed = base.select(PTYPE, F.col("n").cast("long").alias("n"),
                        (F.lit(100.0) * F.col("n") / F.col("_tn")).alias("n_pct"),
                        F.col("area_sum"),
                        (F.lit(100.0) * F.col("area_sum") / F.col("_ta")).alias("area_pct"),
                        *[scale(c).alias(c) for c in scaled_cols])
    total = ext.select(F.lit("Total").alias(PTYPE), F.col("_tn").cast("long").alias("n"),
                       F.lit(100.0).alias("n_pct"), F.col("_ta").alias("area_sum"),
                       F.lit(100.0).alias("area_pct"),
                       *[F.lit(None).cast("double").alias(c) for c in scaled_cols])
    mins = ext.select(F.lit("Min").alias(PTYPE), F.col("_min_n").cast("long").alias("n"),
                      (F.lit(100.0) * F.col("_min_n") / F.col("_tn")).alias("n_pct"),
                      F.col("_min_area_sum").alias("area_sum"),
                      (F.lit(100.0) * F.col("_min_area_sum") / F.col("_ta")).alias("area_pct"),
                      *[F.col(f"_min_{c}").alias(c) for c in scaled_cols])
    maxs = ext.select(F.lit("Max").alias(PTYPE), F.col("_max_n").cast("long").alias("n"),
                      (F.lit(100.0) * F.col("_max_n") / F.col("_tn")).alias("n_pct"),
                      F.col("_max_area_sum").alias("area_sum"),
                      (F.lit(100.0) * F.col("_max_area_sum") / F.col("_ta")).alias("area_pct"),
                      *[F.col(f"_max_{c}").alias(c) for c in scaled_cols])
    return typed.unionByName(total).unionByName(mins).unionByName(maxs)


def weighted_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each primary type's share of clean buildings, floor area, energy and
    emissions, ranked by area share."""
    clean = load_clean(spark, data_dir).where(F.col(PTYPE).isNotNull())
    per = clean.groupBy(PTYPE).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.col("property_gfa_total").cast("double")), F.lit(0.0)).alias("area"),
        F.coalesce(F.sum("site_energy_use_kbtu"), F.lit(0.0)).alias("energy"),
        F.coalesce(F.sum("total_ghg_emissions"), F.lit(0.0)).alias("ghg"))
    tot = per.agg(*[F.sum(c).alias(f"_t_{c}") for c in ["n", "area", "energy", "ghg"]])
    out = per.crossJoin(F.broadcast(tot))
    for c in ["n", "area", "energy", "ghg"]:
        out = out.withColumn(f"share_{c}", F.try_divide(F.col(c).cast("double"), F.col(f"_t_{c}").cast("double")))
    w = Window.orderBy(F.desc_nulls_last("share_area"), F.asc(PTYPE))
    # The window runs over one row per type: a small, bounded table.
    return out.select(PTYPE, F.col("n").cast("long").alias("n"), "area", "energy", "ghg",
                      "share_n", "share_area", "share_energy", "share_ghg",
                      F.row_number().over(w).cast("int").alias("pos"))


def contribution_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, area, energy and emissions per building type with shares, and a Total row."""
    clean = load_clean(spark, data_dir).where(F.col(BTYPE).isNotNull())
    per = clean.groupBy(BTYPE).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.col("property_gfa_total").cast("double")), F.lit(0.0)).alias("area"),
        F.coalesce(F.sum("site_energy_use_kbtu"), F.lit(0.0)).alias("energy"),
        F.coalesce(F.sum("total_ghg_emissions"), F.lit(0.0)).alias("ghg"))
    tot = per.agg(F.sum("n").alias("n"), F.sum("area").alias("area"),
                  F.sum("energy").alias("energy"), F.sum("ghg").alias("ghg"))
    tot_named = tot.select(*[F.col(c).alias(f"_t_{c}") for c in ["n", "area", "energy", "ghg"]])
    rows = per.unionByName(tot.withColumn(BTYPE, F.lit("Total")))
    out = rows.crossJoin(F.broadcast(tot_named))
    return out.select(BTYPE, F.col("n").cast("long").alias("n"), "area", "energy", "ghg",
                      *[F.try_divide(F.col(c).cast("double"), F.col(f"_t_{c}").cast("double")).alias(f"share_{c}")
                        for c in ["n", "area", "energy", "ghg"]])


def binary_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, area, energy and emissions inside and outside the residential
    class, with shares, the pair's sum and its sample std."""
    clean = load_clean(spark, data_dir)
    inside = is_residential()
    measures = [("rows", F.lit(1.0)), ("area", F.col("property_gfa_total").cast("double")),
                ("energy", F.col("site_energy_use_kbtu")), ("ghg", F.col("total_ghg_emissions"))]
    aggs = []
    for name, v in measures:
        v0 = F.coalesce(v, F.lit(0.0))
        aggs += [F.sum(F.when(inside, v0).otherwise(0.0)).alias(f"{name}_in"),
                 F.sum(F.when(~inside, v0).otherwise(0.0)).alias(f"{name}_out")]
    one = clean.agg(*aggs)
    stack = ", ".join(f"'{n}', {n}_in, {n}_out" for n, _ in measures)
    long = one.select(F.expr(f"stack({len(measures)}, {stack}) as (measure, inside, outside)"))
    s = F.col("inside") + F.col("outside")
    return long.select(
        "measure", F.coalesce(F.col("inside"), F.lit(0.0)).alias("inside"),
        F.coalesce(F.col("outside"), F.lit(0.0)).alias("outside"),
        F.try_divide(F.col("inside"), s).alias("share_in"),
        F.try_divide(F.col("outside"), s).alias("share_out"),
        F.coalesce(s, F.lit(0.0)).alias("sum"),
        (F.abs(F.col("inside") - F.col("outside")) / F.sqrt(F.lit(2.0))).alias("std"))


def class_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universe residential, premise compliant, consequence: counts and
    shares per primary type (NULL type kept as a group)."""
    b = load_buildings(spark, data_dir)
    kept = b.where(is_residential()).where(is_compliant())
    per = kept.groupBy(PTYPE).agg(F.count(F.lit(1)).alias("n"))
    tot = kept.agg(F.count(F.lit(1)).alias("_tot"))
    return (per.crossJoin(F.broadcast(tot))
            .select(PTYPE, F.col("n").cast("long").alias("n"),
                    (F.col("n") / F.col("_tot")).alias("share")))


def group_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per primary type: rows, scored count, mean and exact median of the
    ENERGY STAR score, and the missing count."""
    clean = load_clean(spark, data_dir).where(F.col(PTYPE).isNotNull())
    per = clean.groupBy(PTYPE).agg(F.count(F.lit(1)).alias("rows"),
                                   F.count("energystar_score").alias("scored"),
                                   F.avg("energystar_score").alias("mean"))
    med = exact_percentiles(clean.select(PTYPE, "energystar_score"), [PTYPE], "energystar_score", [0.5], ["median"])
    out = null_safe_join(per, med, [PTYPE], "left")
    return out.select(PTYPE, F.col("rows").cast("long"), F.col("scored").cast("long"), "mean", "median",
                      (F.col("rows") - F.col("scored")).cast("long").alias("missing"))


def summary_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum, mean, exact median and sample std of the energy and area
    columns of the clean buildings, one row per column."""
    cols = ["property_gfa_total", "property_gfa_parking", "property_gfa_buildings",
            "largest_property_use_type_gfa", "second_largest_property_use_type_gfa",
            "third_largest_property_use_type_gfa", "site_energy_use_kbtu", "site_energy_use_wn_kbtu",
            "steam_use_kbtu", "electricity_kbtu", "natural_gas_kbtu", "total_ghg_emissions"]
    clean = load_clean(spark, data_dir)
    stack = ", ".join(f"'{c}', cast({c} as double)" for c in cols)
    long = clean.select(F.expr(f"stack({len(cols)}, {stack}) as (column, value)"))
    basic = long.groupBy("column").agg(F.count("value").alias("count"),
                                       F.coalesce(F.sum("value"), F.lit(0.0)).alias("sum"),
                                       F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"))
    med = exact_percentiles(long, ["column"], "value", [0.5], ["median"])
    return (basic.join(med, "column", "left")
            .select("column", F.col("count").cast("long"), "sum", "mean", "median", "std"))


# Reference SQL of the jobs above, over views named after the tables.
CLASS_STATISTICS_SQL = f"""
SELECT primary_property_type, count(*) AS n,
       round_even(sum(property_gfa_total)::DOUBLE, 1) AS area_sum,
       round_even(avg(property_gfa_total), 1) AS area_mean,
       round_even(median(property_gfa_total::DOUBLE), 1) AS area_median,
       round_even(stddev_samp(property_gfa_total), 1) AS area_std,
       round_even(min(property_gfa_total)::DOUBLE, 1) AS area_min,
       round_even(max(property_gfa_total)::DOUBLE, 1) AS area_max,
       round_even(sum(site_eui_kbtu_sf), 1) AS eui_sum, round_even(avg(site_eui_kbtu_sf), 1) AS eui_mean,
       round_even(median(site_eui_kbtu_sf), 1) AS eui_median, round_even(stddev_samp(site_eui_kbtu_sf), 1) AS eui_std,
       round_even(sum(ghg_emissions_intensity), 1) AS gi_sum, round_even(avg(ghg_emissions_intensity), 1) AS gi_mean,
       round_even(median(ghg_emissions_intensity), 1) AS gi_median,
       round_even(stddev_samp(ghg_emissions_intensity), 1) AS gi_std
FROM ({CLEAN_SQL}) WHERE primary_property_type IS NOT NULL GROUP BY 1
"""
WEIGHTED_SHARES_SQL = f"""
WITH per AS (SELECT primary_property_type, count(*) AS n,
                    coalesce(sum(property_gfa_total), 0)::DOUBLE AS area,
                    coalesce(sum(site_energy_use_kbtu), 0) AS energy, coalesce(sum(total_ghg_emissions), 0) AS ghg
             FROM ({CLEAN_SQL}) WHERE primary_property_type IS NOT NULL GROUP BY 1),
s AS (SELECT *, n / sum(n) OVER () AS share_n, area / nullif(sum(area) OVER (), 0) AS share_area,
             energy / nullif(sum(energy) OVER (), 0) AS share_energy, ghg / nullif(sum(ghg) OVER (), 0) AS share_ghg
      FROM per)
SELECT *, row_number() OVER (ORDER BY share_area DESC NULLS LAST, primary_property_type)::INTEGER AS pos FROM s
"""
CLASS_QUERY_SQL = f"""
WITH kept AS (SELECT * FROM ({BUILDINGS_SQL})
              WHERE (coalesce(contains(building_type, 'Multifamily'), false)
                     OR coalesce(contains(primary_property_type, 'Multifamily'), false))
                AND compliance_status = 'Compliant')
SELECT primary_property_type, count(*) AS n, count(*) / (SELECT count(*) FROM kept) AS share
FROM kept GROUP BY 1
"""
GROUP_MISSINGNESS_SQL = f"""
SELECT primary_property_type, count(*) AS rows, count(energystar_score) AS scored,
       avg(energystar_score) AS mean, median(energystar_score) AS median,
       count(*) - count(energystar_score) AS missing
FROM ({CLEAN_SQL}) WHERE primary_property_type IS NOT NULL GROUP BY 1
"""
SUMMARY_MARGINS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count({c}) AS count, coalesce(sum({c}::DOUBLE), 0) AS sum, avg({c}::DOUBLE) AS mean, "
    f"median({c}::DOUBLE) AS median, stddev_samp({c}::DOUBLE) AS std FROM ({CLEAN_SQL})"
    for c in ["property_gfa_total", "property_gfa_parking", "property_gfa_buildings",
              "largest_property_use_type_gfa", "second_largest_property_use_type_gfa",
              "third_largest_property_use_type_gfa", "site_energy_use_kbtu", "site_energy_use_wn_kbtu",
              "steam_use_kbtu", "electricity_kbtu", "natural_gas_kbtu", "total_ghg_emissions"])
