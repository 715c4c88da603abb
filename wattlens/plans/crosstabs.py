"""Frequency tables, cross-tabs, encodings and segmentations of the type columns.

Every job first aggregates rows to one row per label (or label pair) with a
partial, map-side aggregation; ranks, shares and zero-filling then run on
those small tables, never on the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlens.functions.columns import residential_label as residential_col, round_half_even
from wattlens.plans.common import BUILDINGS_SQL, CLEAN_SQL, ID, load_buildings, load_clean
from wattlens.plans.labels import strict_residential_rows
from wattlens.session import job_folder
from wattlens.sources.tables import write_table

BT = "building_type"
PT = "primary_property_type"


def _both_typed(df: DataFrame) -> DataFrame:
    return df.where(F.col(BT).isNotNull() & F.col(PT).isNotNull())


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings per observed (building type, primary type), both non-null."""
    df = _both_typed(load_buildings(spark, data_dir))
    return df.groupBy(BT, PT).agg(F.count(F.lit(1)).cast("long").alias("count"))


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled long cross-tab of building type against primary type with
    row totals ('Total' primary type), column totals ('Total' building type)
    and the grand total."""
    df = _both_typed(load_buildings(spark, data_dir))
    cells = df.groupBy(BT, PT).agg(F.count(F.lit(1)).alias("count"))
    rows = cells.select(BT).distinct()
    cols = cells.select(PT).distinct()
    # The label grid is the product of two label dictionaries, bounded by the
    # number of labels and independent of the row count.
    grid = rows.crossJoin(cols)
    filled = grid.join(cells, [BT, PT], "left").select(
        BT, PT, F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
    row_tot = cells.groupBy(BT).agg(F.sum("count").alias("count")).select(
        BT, F.lit("Total").alias(PT), F.col("count").cast("long"))
    col_tot = cells.groupBy(PT).agg(F.sum("count").alias("count")).select(
        F.lit("Total").alias(BT), PT, F.col("count").cast("long"))
    grand = cells.agg(F.sum("count").alias("count")).select(
        F.lit("Total").alias(BT), F.lit("Total").alias(PT), F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
    return filled.unionByName(row_tot).unionByName(col_tot).unionByName(grand)


def marginal_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building type: non-null primary types counted, rank and percentage."""
    df = load_buildings(spark, data_dir).where(F.col(BT).isNotNull())
    per = df.groupBy(BT).agg(F.count(PT).alias("n"))
    w = Window.orderBy(F.desc("n"), F.asc(BT))
    tot = per.agg(F.sum("n").alias("_tot"))
    return (per.crossJoin(F.broadcast(tot))
            .select(BT, F.col("n").cast("long"), F.row_number().over(w).cast("int").alias("rank"),
                    round_half_even(F.try_divide(F.lit(100.0) * F.col("n"), F.col("_tot").cast("double")), 1).alias("pct")))


def conditional_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(primary type | building type) for every observed pair."""
    df = _both_typed(load_buildings(spark, data_dir))
    cells = df.groupBy(BT, PT).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(BT)
    return cells.select(BT, PT, (F.col("n") / F.sum("n").over(w)).alias("p"))


def couple_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marginals and cross-tab of the two type columns on the strict
    residential rows, the variable with more labels on the rows (primary
    type on a tie)."""
    df = _both_typed(strict_residential_rows(load_buildings(spark, data_dir)))
    cells = df.groupBy(BT, PT).agg(F.count(F.lit(1)).alias("count"))
    decide = cells.agg(F.count_distinct(BT).alias("_nb"), F.count_distinct(PT).alias("_np"))
    rv = F.when(F.col("_np") >= F.col("_nb"), F.lit(PT)).otherwise(F.lit(BT))
    oriented = cells.crossJoin(F.broadcast(decide)).withColumn("row_var", rv)
    is_pt_row = F.col("row_var") == F.lit(PT)
    oriented = oriented.select(
        "row_var", F.when(is_pt_row, F.col(PT)).otherwise(F.col(BT)).alias("row_label"),
        F.when(is_pt_row, F.col(BT)).otherwise(F.col(PT)).alias("col_label"), "count")
    cell_rows = oriented.select(F.lit("cell").alias("kind"), "row_var", "row_label", "col_label", "count")
    row_tot = oriented.groupBy("row_var", "row_label").agg(F.sum("count").alias("count")).select(
        F.lit("row_total").alias("kind"), "row_var", "row_label", F.lit(None).cast("string").alias("col_label"), "count")
    col_tot = oriented.groupBy("row_var", "col_label").agg(F.sum("count").alias("count")).select(
        F.lit("col_total").alias("kind"), "row_var", F.lit(None).cast("string").alias("row_label"), "col_label", "count")
    grand = oriented.groupBy("row_var").agg(F.sum("count").alias("count")).select(
        F.lit("grand").alias("kind"), "row_var", F.lit(None).cast("string").alias("row_label"),
        F.lit(None).cast("string").alias("col_label"), "count")
    out = cell_rows.unionByName(row_tot).unionByName(col_tot).unionByName(grand)
    return out.withColumn("count", F.col("count").cast("long"))


def category_area_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per largest-use label: buildings, summed slot area, both shares and rank by area."""
    df = load_buildings(spark, data_dir).where(F.col("largest_property_use_type").isNotNull())
    per = df.groupBy(F.col("largest_property_use_type").alias("label")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.coalesce(F.col("largest_property_use_type_gfa"), F.lit(0.0))).alias("area"))
    tot = per.agg(F.sum("n").alias("_tn"), F.sum("area").alias("_ta"))
    w = Window.orderBy(F.desc("area"), F.asc("label"))
    return (per.crossJoin(F.broadcast(tot))
            .select("label", F.col("n").cast("long"), "area",
                    F.try_divide(F.col("n").cast("double"), F.col("_tn").cast("double")).alias("share_n"),
                    F.try_divide(F.col("area"), F.col("_ta")).alias("share_area"),
                    F.row_number().over(w).cast("int").alias("pos")))


def multipartition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of clean buildings by observed (building type, primary type),
    largest first; NULL key parts dropped."""
    df = _both_typed(load_clean(spark, data_dir))
    per = df.groupBy(BT, PT).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    w = Window.orderBy(F.desc("rows"), F.asc(BT), F.asc(PT))
    return per.select(BT, PT, "rows", (F.row_number().over(w) - 1).cast("int").alias("seg_rank"))


def partition(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean buildings segmented by the residential label of their building
    type, segments ordered by their smallest id.  The rows are written to
    ``out_path`` or a new job folder, partitioned by segment."""
    df = load_clean(spark, data_dir).select(ID, residential_col(BT).alias("segment"))
    first = df.groupBy("segment").agg(F.min(ID).alias("_first"))
    w = Window.orderBy("_first")
    order = first.select("segment", (F.row_number().over(w) - 1).cast("int").alias("seg_order"))
    out = df.join(F.broadcast(order), "segment").select(ID, "segment", "seg_order")
    return write_table(out, out_path or job_folder(spark, "segments"), partition_by=["segment"])


def rank_codes(clean: DataFrame, label: str, name: str = "code") -> DataFrame:
    """Dictionary of 0-based codes by summed total floor area, descending,
    ties by label; NULL labels have no code."""
    per = (clean.where(F.col(label).isNotNull()).groupBy(label)
           .agg(F.sum(F.col("property_gfa_total").cast("double")).alias("area")))
    w = Window.orderBy(F.desc("area"), F.asc(label))
    return per.select(label, "area", (F.row_number().over(w) - 1).cast("int").alias(name))


def rank_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary types coded by their rank in total floor area."""
    return rank_codes(load_clean(spark, data_dir), PT)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alphabetical (code-point) 0-based codes of the neighbourhood names."""
    df = load_buildings(spark, data_dir).where(F.col("neighborhood").isNotNull())
    names = df.select("neighborhood").distinct()
    w = Window.orderBy("neighborhood")
    return names.select("neighborhood", (F.row_number().over(w) - 1).cast("int").alias("code"))


# Reference SQL of the jobs above, over views named after the tables.
VALUE_COUNTS_SQL = f"""
SELECT building_type, primary_property_type, count(*) AS count FROM ({BUILDINGS_SQL})
WHERE building_type IS NOT NULL AND primary_property_type IS NOT NULL GROUP BY ALL
"""
CONTINGENCY_TABLE_SQL = f"""
WITH c AS ({VALUE_COUNTS_SQL})
SELECT r.building_type, k.primary_property_type, coalesce(c.count, 0) AS count
FROM (SELECT DISTINCT building_type FROM c) r CROSS JOIN (SELECT DISTINCT primary_property_type FROM c) k
LEFT JOIN c ON c.building_type = r.building_type AND c.primary_property_type = k.primary_property_type
UNION ALL SELECT building_type, 'Total', sum(count) FROM c GROUP BY building_type
UNION ALL SELECT 'Total', primary_property_type, sum(count) FROM c GROUP BY primary_property_type
UNION ALL SELECT 'Total', 'Total', coalesce(sum(count), 0) FROM c
"""
MARGINAL_DISTRIBUTION_SQL = f"""
WITH per AS (SELECT building_type, count(primary_property_type) AS n FROM ({BUILDINGS_SQL})
             WHERE building_type IS NOT NULL GROUP BY building_type)
SELECT building_type, n, row_number() OVER (ORDER BY n DESC, building_type)::INTEGER AS rank,
       round_even(100.0 * n / sum(n) OVER (), 1) AS pct FROM per
"""
CONDITIONAL_PROBABILITIES_SQL = f"""
WITH c AS ({VALUE_COUNTS_SQL})
SELECT building_type, primary_property_type, count / sum(count) OVER (PARTITION BY building_type) AS p FROM c
"""
CATEGORY_AREA_TABLE_SQL = f"""
WITH per AS (SELECT largest_property_use_type AS label, count(*) AS n,
                    sum(coalesce(largest_property_use_type_gfa, 0)) AS area
             FROM ({BUILDINGS_SQL}) WHERE largest_property_use_type IS NOT NULL GROUP BY 1)
SELECT label, n, area, n / sum(n) OVER () AS share_n, area / sum(area) OVER () AS share_area,
       row_number() OVER (ORDER BY area DESC, label)::INTEGER AS pos FROM per
"""
MULTIPARTITION_SQL = f"""
WITH per AS (SELECT building_type, primary_property_type, count(*) AS rows FROM ({CLEAN_SQL})
             WHERE building_type IS NOT NULL AND primary_property_type IS NOT NULL GROUP BY ALL)
SELECT *, (row_number() OVER (ORDER BY rows DESC, building_type, primary_property_type) - 1)::INTEGER AS seg_rank
FROM per
"""
RANK_ENCODE_SQL = f"""
WITH per AS (SELECT primary_property_type, sum(property_gfa_total)::DOUBLE AS area FROM ({CLEAN_SQL})
             WHERE primary_property_type IS NOT NULL GROUP BY 1)
SELECT *, (row_number() OVER (ORDER BY area DESC, primary_property_type) - 1)::INTEGER AS code FROM per
"""
LABEL_ENCODE_SQL = f"""
SELECT neighborhood, (row_number() OVER (ORDER BY neighborhood COLLATE "binary") - 1)::INTEGER AS code
FROM (SELECT DISTINCT neighborhood FROM buildings WHERE neighborhood IS NOT NULL)
"""
