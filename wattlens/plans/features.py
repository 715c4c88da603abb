"""Model features: the feature table, splits, folds, encodings and scaling."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlens.functions.columns import abstract_btype, residential_label, safe_div, safe_ln
from wattlens.operators.order_stats import exact_percentiles, null_safe_join
from wattlens.operators.resample import contiguous_folds, hash_rank, hash_split
from wattlens.operators.uses import allocate_uses
from wattlens.plans.common import CLEAN_SQL, ID, load_clean
from wattlens.plans.crosstabs import rank_codes
from wattlens.session import job_folder
from wattlens.sources.tables import write_table

FEATURES = ["x", "y", "z", "t", "a_sc", "_a_i", "_a_o"]
TARGETS = ["ies_wn", "ies", "ie_wn", "ie", "ie_e", "ie_s", "ie_g", "ig"]
REFERENCE_YEAR = 2016
SPLIT_SEED = 42
TEST_FRACTION = 0.75


def building_features(clean: DataFrame) -> DataFrame:
    """Both type labels, coordinates, age, floors, log area, area shares and
    the eight targets of each building, all from its own row."""
    a = F.col("property_gfa_total").cast("double")
    return clean.select(
        ID, "building_type", "primary_property_type",
        F.col("latitude").alias("x"), F.col("longitude").alias("y"),
        F.col("number_of_floors").cast("double").alias("z"),
        (F.lit(REFERENCE_YEAR) - F.col("year_built")).cast("double").alias("t"),
        safe_ln(a).alias("a_sc"), safe_div("property_gfa_buildings", a).alias("_a_i"),
        safe_div("property_gfa_parking", a).alias("_a_o"),
        F.col("source_eui_wn_kbtu_sf").alias("ies_wn"), F.col("source_eui_kbtu_sf").alias("ies"),
        safe_div("site_energy_use_wn_kbtu", a).alias("ie_wn"), safe_div("site_energy_use_kbtu", a).alias("ie"),
        safe_div("electricity_kbtu", a).alias("ie_e"), safe_div("steam_use_kbtu", a).alias("ie_s"),
        safe_div("natural_gas_kbtu", a).alias("ie_g"),
        safe_div(F.col("total_ghg_emissions") * 1000.0, a).alias("ig"))


def use_shares_of(clean: DataFrame) -> DataFrame:
    """Each building's listed uses and their shares of its floor area, as a map."""
    return (allocate_uses(clean, ID).groupBy(ID)
            .agg(F.map_from_entries(F.collect_list(F.struct("use", "share"))).alias("use_shares")))


def ml_table_of(clean: DataFrame) -> DataFrame:
    """The feature table of clean buildings: type codes, coordinates, age,
    floors, log area, area shares, use shares and the eight targets."""
    bid = rank_codes(clean, "building_type", "bid").select("building_type", "bid")
    pid = rank_codes(clean, "primary_property_type", "pid").select("primary_property_type", "pid")
    out = (building_features(clean).join(bid, "building_type", "left").join(pid, "primary_property_type", "left")
           .join(use_shares_of(clean), ID, "left"))
    return out.select(ID, F.col("bid").cast("int"), F.col("pid").cast("int"), *FEATURES,
                      F.coalesce(F.col("use_shares"), F.create_map().cast("map<string,double>")).alias("use_shares"),
                      *TARGETS)


def dataset_info(rows: DataFrame) -> DataFrame:
    """Number of rows and mean features of each dataset."""
    return rows.groupBy("dataset").agg(F.count("*").alias("n"), F.array(*(F.avg(f) for f in FEATURES)).alias("centre"))


def numeric_features(table: pa.Table, about: dict) -> np.ndarray:
    """The seven numeric features around their means, which keeps sums of products exact."""
    x = np.column_stack([table[f].cast(pa.float64()).to_numpy() for f in FEATURES])
    return x - np.array(about["centre"], float)


def listed_shares(table: pa.Table, listed: list[str]) -> np.ndarray:
    """One column per listed use from the lists ``uses`` and ``shares`` of each row; 0 where a row lacks the use."""
    uses = table["uses"].combine_chunks()
    shares = np.zeros((len(table), len(listed)))
    place = pc.list_parent_indices(uses).to_numpy(), pc.index_in(uses.flatten(), pa.array(listed, pa.string())).to_numpy(zero_copy_only=False).astype(int)
    shares[place] = table["shares"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return shares


def build_ml_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model feature table, written to ``<out_dir>/features`` (without
    ``out_dir``, in a new job folder) with the bid and pid code dictionaries
    beside it."""
    out_dir = out_dir or job_folder(spark, "feature-table")
    clean = load_clean(spark, data_dir)
    write_table(rank_codes(clean, "building_type", "bid"), f"{out_dir}/bid_codes")
    write_table(rank_codes(clean, "primary_property_type", "pid"), f"{out_dir}/pid_codes")
    return write_table(ml_table_of(clean).repartition(ID).sortWithinPartitions(ID), f"{out_dir}/features")


def train_test_split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED,
                     test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Seeded hash split of the clean buildings: 'test' or 'train'."""
    return hash_split(load_clean(spark, data_dir).select(ID), ID, seed, test_fraction)


def scale_stats(df: DataFrame, features: list[str], train_only: bool = True, groups: list[str] = ()) -> DataFrame:
    """Per group: training mean and population std of each feature (std 1
    for a constant feature)."""
    rows = df.where(F.col("split") == "train") if train_only else df
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"_m_{f}"), F.stddev_pop(f).alias(f"_s_{f}")]
    stats = rows.groupBy(*groups).agg(*aggs)
    for f in features:
        stats = stats.withColumn(f"_s_{f}", F.when(F.col(f"_s_{f}") == 0, F.lit(1.0)).otherwise(F.col(f"_s_{f}")))
    return stats


def apply_scale(df: DataFrame, stats: DataFrame, features: list[str], groups: list[str] = ()) -> DataFrame:
    """Centre and scale features by the given statistics."""
    joined = df.join(F.broadcast(stats), list(groups)) if groups else df.crossJoin(F.broadcast(stats))
    for f in features:
        joined = joined.withColumn(f, (F.col(f) - F.col(f"_m_{f}")) / F.col(f"_s_{f}"))
    return joined.drop(*[f"_m_{f}" for f in features], *[f"_s_{f}" for f in features])


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features scaled by the training mean and population std."""
    clean = load_clean(spark, data_dir)
    table = ml_table_of(clean).select(ID, *FEATURES)
    split = hash_split(clean.select(ID), ID, SPLIT_SEED, TEST_FRACTION)
    df = table.join(split, ID)
    return apply_scale(df, scale_stats(df, FEATURES), FEATURES).select(ID, "split", *FEATURES)


def kfold(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Contiguous, unshuffled folds in id order."""
    return contiguous_folds(load_clean(spark, data_dir).select(ID), ID, k)


def shuffle_split(spark: SparkSession, data_dir: str, repeats: int = 10, test_fraction: float = 0.1) -> DataFrame:
    """Independent seeded hold-outs: (repeat, test building)."""
    ids = load_clean(spark, data_dir).select(ID)
    reps = spark.range(repeats).select(F.col("id").cast("int").alias("repeat"))
    both = ids.crossJoin(F.broadcast(reps))
    ranked = hash_rank(both, ID, F.col("repeat").cast("string"), ["repeat"])
    n_test = F.ceil(F.col("_n").cast("double") * F.lit(test_fraction))
    return ranked.where(F.col("_pos") < n_test).select("repeat", ID)


def group_kfold(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Folds of whole primary types: largest type first to the lightest fold."""
    sizes = (load_clean(spark, data_dir).groupBy("primary_property_type")
             .agg(F.count(F.lit(1)).cast("long").alias("rows")))

    # The greedy assignment is sequential over the type dictionary, whose
    # size is the number of distinct types, not the number of rows.
    def assign(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.assign(_null=pdf["primary_property_type"].isna())
        pdf = pdf.sort_values(["rows", "_null", "primary_property_type"], ascending=[False, True, True],
                              kind="mergesort")
        load = [0] * k
        folds = []
        for rows in pdf["rows"]:
            f = min(range(k), key=lambda i: (load[i], i))
            load[f] += int(rows)
            folds.append(f)
        return pd.DataFrame({"primary_property_type": pdf["primary_property_type"].to_numpy(),
                             "rows": pdf["rows"].to_numpy(), "fold": folds})

    return (sizes.withColumn("_all", F.lit(0)).groupBy("_all")
            .applyInPandas(lambda pdf: assign(pdf.drop(columns="_all")),
                           "primary_property_type string, rows long, fold int"))


def group_shuffle_split(spark: SparkSession, data_dir: str, repeats: int = 5, test_fraction: float = 0.2) -> DataFrame:
    """Seeded hold-outs of whole primary types: (repeat, test type)."""
    types = (load_clean(spark, data_dir).where(F.col("primary_property_type").isNotNull())
             .select("primary_property_type").distinct())
    reps = spark.range(repeats).select(F.col("id").cast("int").alias("repeat"))
    both = types.crossJoin(F.broadcast(reps))
    ranked = hash_rank(both, "primary_property_type", F.col("repeat").cast("string"), ["repeat"])
    n_test = F.ceil(F.col("_n").cast("double") * F.lit(test_fraction))
    return ranked.where(F.col("_pos") < n_test).select("repeat", "primary_property_type")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators of the coarse building type, levels fitted on training rows
    (most frequent first), unseen or NULL levels all zero."""
    clean = load_clean(spark, data_dir).select(ID, abstract_btype("building_type").alias("_level"))
    split = hash_split(clean.select(ID), ID, SPLIT_SEED, TEST_FRACTION)
    train = clean.join(split.where(F.col("split") == "train"), ID)
    freq = (train.where(F.col("_level").isNotNull()).groupBy(F.col("_level").alias("level"))
            .agg(F.count(F.lit(1)).alias("_n")))
    w = F.row_number().over(Window.orderBy(F.desc("_n"), F.asc("level"))) - 1
    levels = freq.select("level", w.cast("int").alias("pos"))
    # One row holding the (few) fitted levels, exploded against every building.
    dictionary = levels.agg(F.collect_list(F.struct("level", "pos")).alias("_levels"))
    rows = clean.crossJoin(F.broadcast(dictionary)).select(ID, "_level", F.explode("_levels").alias("_l"))
    return rows.select(ID, F.col("_l.level").alias("level"), F.col("_l.pos").alias("pos"),
                       F.coalesce((F.col("_level") == F.col("_l.level")).cast("int"), F.lit(0)).alias("value"))


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """ENERGY STAR score with gaps filled by the primary-type median, or the
    overall median when the type has no scores."""
    clean = load_clean(spark, data_dir).select(ID, "primary_property_type", "energystar_score")
    group_med = exact_percentiles(clean, ["primary_property_type"], "energystar_score", [0.5], ["_gm"])
    all_med = exact_percentiles(clean, [], "energystar_score", [0.5], ["_am"])
    out = null_safe_join(clean, group_med, ["primary_property_type"], "left").crossJoin(F.broadcast(all_med))
    score = F.col("energystar_score")
    return out.select(ID, F.coalesce(score, F.col("_gm"), F.col("_am")).alias("star_score"),
                      score.isNull().alias("imputed"))


def discretize_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site energy intensity truncated to an integer class."""
    table = ml_table_of(load_clean(spark, data_dir))
    return table.select(ID, F.col("ie").cast("long").alias("class"))


def check_data_of(table: DataFrame) -> DataFrame:
    """(building, feature, problem) for every NULL or negative feature value."""
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f).alias("v")) for f in FEATURES]
    long = table.select(ID, F.explode(F.array(*entries)).alias("_e")).select(ID, "_e.feature", "_e.v")
    problem = F.when(F.col("v").isNull(), "null").when(F.col("v") < 0, "negative")
    return long.select(ID, "feature", problem.alias("problem")).where(F.col("problem").isNotNull())


def check_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features that are NULL or negative, per building."""
    return check_data_of(ml_table_of(load_clean(spark, data_dir)))


SEGMENT_MIN_ROWS = 14
SEGMENT_MIN_ROWS_RR = 10


def segment_datasets_of(clean: DataFrame) -> DataFrame:
    """(dataset, building) for 'all' and the four kinds of type segments
    with enough rows."""
    bt, pt = F.col("building_type"), F.col("primary_property_type")
    rb, rp = residential_label(bt), residential_label(pt)
    # Residential labels exist for unknown types too; only the last kind takes those rows.
    typed = bt.isNotNull() & pt.isNotNull()
    names = F.array(F.lit("all"),
                    F.when(typed, F.concat(F.lit("bt_rp|"), bt, F.lit("|"), rp)),
                    F.when(typed, F.concat(F.lit("rb_pt|"), rb, F.lit("|"), pt)),
                    F.concat(F.lit("bt_pt|"), bt, F.lit("|"), pt),
                    F.concat(F.lit("rb_rp|"), rb, F.lit("|"), rp))
    long = clean.select(ID, F.explode(F.filter(names, lambda s: s.isNotNull())).alias("dataset"))
    sizes = long.groupBy("dataset").agg(F.count(F.lit(1)).alias("_n"))
    minimum = F.when(F.col("dataset").startswith("rb_rp|"), SEGMENT_MIN_ROWS_RR).otherwise(SEGMENT_MIN_ROWS)
    kept = sizes.where(F.col("_n") > minimum).select("dataset")
    return long.join(kept, "dataset").select("dataset", ID)


def segment_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of every named dataset of the segment sweep."""
    return segment_datasets_of(load_clean(spark, data_dir))


# Reference SQL of the split and fold jobs, over views named after the tables.
TRAIN_TEST_SPLIT_SQL = f"""
WITH h AS (SELECT ose_building_id, ('0x' || substr(md5('42:' || ose_building_id::VARCHAR), 1, 15))::BIGINT AS h
           FROM ({CLEAN_SQL})),
r AS (SELECT ose_building_id, row_number() OVER (ORDER BY h, ose_building_id) - 1 AS pos, count(*) OVER () AS n FROM h)
SELECT ose_building_id, CASE WHEN pos < ceil(0.75 * n) THEN 'test' ELSE 'train' END AS split FROM r
"""
KFOLD_SQL = f"""
WITH c AS (SELECT ose_building_id, row_number() OVER (ORDER BY ose_building_id) - 1 AS pos, count(*) OVER () AS n
           FROM ({CLEAN_SQL}))
SELECT ose_building_id,
       (CASE WHEN pos < (n % 10) * (n // 10 + 1) THEN pos // (n // 10 + 1)
             ELSE (n % 10) + (pos - (n % 10) * (n // 10 + 1)) // (n // 10) END)::INTEGER AS fold
FROM c
"""
