"""Per-building labels, filters and derived measures.

These jobs are narrow projections and filters over the building table: no
shuffle beyond the de-duplication on the key (and the deny-list join for the
clean rows), and every expression is a built-in column function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.functions.columns import (abstract_btype as abstract_btype_col, family_label,
                                        is_compliant, is_residential, repair_neighborhood as repair_col,
                                        residential_label as residential_col, round_half_even, safe_div,
                                        safe_ln)
from wattlens.operators.order_stats import all_modes
from wattlens.operators.selection import id_set_algebra as id_sets
from wattlens.plans.common import BUILDINGS_SQL, CLEAN_SQL, ID, load_buildings, load_clean

SLOTS = [
    (1, "largest_property_use_type", "largest_property_use_type_gfa"),
    (2, "second_largest_property_use_type", "second_largest_property_use_type_gfa"),
    (3, "third_largest_property_use_type", "third_largest_property_use_type_gfa"),
]


def abstract_btype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coarse building type per building: Multifamily, NonResidential or School."""
    return load_buildings(spark, data_dir).select(ID, abstract_btype_col("building_type").alias("abstract"))


def residential_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Residential' or 'NonResidential' from the primary property type."""
    return load_buildings(spark, data_dir).select(ID, residential_col("primary_property_type").alias("label"))


def repair_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised neighbourhood name per building."""
    return load_buildings(spark, data_dir).select(ID, repair_col("neighborhood").alias("neighborhood"))


def family_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """'residential' or 'business' per building from its two type columns."""
    return load_buildings(spark, data_dir).select(ID, family_label().alias("family"))


def strict_residential_rows(buildings: DataFrame) -> DataFrame:
    """Compliant residential buildings whose type is neither Campus nor NonResidential."""
    not_excluded = ~F.coalesce(F.col("building_type").isin("Campus", "NonResidential"), F.lit(False))
    return buildings.where(is_compliant() & is_residential() & not_excluded)


def strict_residential(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict residential class with its two types."""
    return strict_residential_rows(load_buildings(spark, data_dir)).select(
        ID, "building_type", "primary_property_type")


# Downtown box (degrees), all bounds strict.
DOWNTOWN_BOX = {"lon_min": -122.35, "lon_max": -122.32, "lat_min": 47.60, "lat_max": 47.63}


def bounding_box(spark: SparkSession, data_dir: str, box: dict | None = None) -> DataFrame:
    """Buildings strictly inside a longitude / latitude box (edges are outside)."""
    b = box or DOWNTOWN_BOX
    df = load_buildings(spark, data_dir)
    return (df.where((F.col("longitude") > b["lon_min"]) & (F.col("longitude") < b["lon_max"])
                     & (F.col("latitude") > b["lat_min"]) & (F.col("latitude") < b["lat_max"]))
            .select(ID, "latitude", "longitude"))


def class_connectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All binary connectives of p = residential and q = compliant per building."""
    df = load_buildings(spark, data_dir)
    p = is_residential()
    q = is_compliant()
    return df.select(ID, (~p).alias("not_p"), (p & q).alias("p_and_q"), (p | q).alias("p_or_q"),
                     (p != q).alias("p_xor_q"), (~(p | q)).alias("p_nor_q"), (~(p & q)).alias("p_nand_q"),
                     ((~p) | q).alias("p_implies_q"), (p == q).alias("p_equiv_q"))


def id_set_algebra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union, intersection and differences of two id classes: residential
    buildings (A) and rejected-for-quality buildings (B)."""
    df = load_buildings(spark, data_dir)
    a = df.where(is_residential()).select(ID)
    b = df.where(F.col("outlier").isNotNull() | ~is_compliant()).select(ID)
    return id_sets(a, b, ID)


def area_per_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building floor area per floor for clean buildings with at least one floor."""
    clean = load_clean(spark, data_dir).where(F.col("number_of_floors") > 0)
    return clean.select(ID, (F.col("property_gfa_buildings") / F.col("number_of_floors")).alias("per_floor"))


def log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural logs of levels, areas, energy, emissions and emission intensity."""
    clean = load_clean(spark, data_dir)
    g = F.col("total_ghg_emissions") * F.lit(1000.0)
    return clean.select(
        ID, safe_ln(F.col("number_of_floors") + 1).alias("ln_n_l"),
        safe_ln("property_gfa_total").alias("ln_a"), safe_ln("property_gfa_buildings").alias("ln_a_i"),
        safe_ln("site_energy_use_kbtu").alias("ln_e"), safe_ln(g).alias("ln_g"),
        safe_ln(safe_div(g, "property_gfa_total")).alias("ln_ig"))


def energy_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fuel's share of site energy (3 decimals) and the rounded remainder."""
    clean = load_clean(spark, data_dir).where(F.col("site_energy_use_kbtu") > 0)
    e = F.col("site_energy_use_kbtu")

    def share(c):
        return round_half_even(F.coalesce(F.col(c), F.lit(0.0)) / e, 3)

    out = clean.select(ID, share("electricity_kbtu").alias("elec"), share("steam_use_kbtu").alias("steam"),
                       share("natural_gas_kbtu").alias("gas"))
    return out.withColumn("other", F.lit(1.0) - F.col("elec") - F.col("steam") - F.col("gas"))


def inner_intensities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source volumes and the energy and emission measures over building area."""
    clean = load_clean(spark, data_dir)
    a = F.col("property_gfa_total").cast("double")
    a_i = F.col("property_gfa_buildings")
    es = F.col("source_eui_kbtu_sf") * a
    es_wn = F.col("source_eui_wn_kbtu_sf") * a
    return clean.select(
        ID, es.alias("es"), es_wn.alias("es_wn"), safe_div(es, a_i).alias("_ies"),
        safe_div(es_wn, a_i).alias("_ies_wn"), safe_div("site_energy_use_kbtu", a_i).alias("_ie"),
        safe_div("site_energy_use_wn_kbtu", a_i).alias("_ie_wn"),
        safe_div("electricity_kbtu", a_i).alias("_ie_e"), safe_div("steam_use_kbtu", a_i).alias("_ie_s"),
        safe_div("natural_gas_kbtu", a_i).alias("_ie_g"),
        safe_div(F.col("total_ghg_emissions") * F.lit(1000.0), a_i).alias("_ig"))


def column_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean building's share of the column totals of energy, GHG and area."""
    clean = load_clean(spark, data_dir)
    cols = {"energy_share": "site_energy_use_kbtu", "ghg_share": "total_ghg_emissions",
            "area_share": "property_gfa_total"}
    # One row of totals: a bounded broadcast, no window over all rows.
    tot = clean.agg(*[F.sum(F.col(c).cast("double")).alias(f"_t_{k}") for k, c in cols.items()])
    out = clean.select(ID, *cols.values()).crossJoin(F.broadcast(tot))
    return out.select(ID, *[safe_div(F.col(c), F.col(f"_t_{k}")).alias(k) for k, c in cols.items()])


def energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether electricity, steam and gas add up to site energy (1% tolerance)."""
    clean = load_clean(spark, data_dir)
    e = F.col("site_energy_use_kbtu")
    e_v = (F.coalesce(F.col("electricity_kbtu"), F.lit(0.0)) + F.coalesce(F.col("steam_use_kbtu"), F.lit(0.0))
           + F.coalesce(F.col("natural_gas_kbtu"), F.lit(0.0)))
    out = clean.select(ID, e.alias("e"), e_v.alias("e_v"))
    err = F.when(F.col("e").isNull() | (F.col("e") == 0), F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * F.abs(F.col("e") - F.col("e_v")) / F.col("e"))
    out = out.withColumn("err", err)
    return out.withColumn("flagged", F.coalesce(F.col("err") > 1, F.lit(False))).withColumn(
        "over", F.coalesce(F.col("e_v") > F.col("e"), F.lit(False)))


def parking_slot(df: DataFrame) -> DataFrame:
    """Adds ``pos`` (highest slot labelled exactly 'Parking', else -1) and
    ``gfa`` (that slot's area, NULL as 0; 0 when none)."""
    pos = F.lit(-1)
    gfa = F.lit(0.0)
    for n, label, area in SLOTS:  # later slots override earlier ones
        hit = F.col(label).eqNullSafe(F.lit("Parking"))
        pos = F.when(hit, F.lit(n)).otherwise(pos)
        gfa = F.when(hit, F.coalesce(F.col(area), F.lit(0.0))).otherwise(gfa)
    return df.withColumn("pos", pos.cast("int")).withColumn("gfa", gfa.cast("double"))


def slot_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which use slot holds Parking for each building, and its area."""
    return parking_slot(load_buildings(spark, data_dir)).select(ID, "pos", "gfa")


def parking_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared parking area against the Parking slot area, in six cases."""
    clean = parking_slot(load_clean(spark, data_dir))
    s = F.coalesce(F.col("property_gfa_parking"), F.lit(0)).cast("long")
    out = clean.select(ID, s.alias("s"), F.col("gfa").alias("s_2"))
    s, s2 = F.col("s"), F.col("s_2")
    case = (F.when((s == 0) & (s2 == 0), F.lit("none"))
            .when((s == 0) & (s2 > 0), F.lit("undeclared"))
            .when((s > 0) & (s2 == 0), F.lit("not_itemised"))
            .when(s.cast("double") == s2, F.lit("consistent"))
            .when(s2 < s, F.lit("under_counted"))
            .otherwise(F.lit("over_counted")))
    return out.withColumn("case", case)


def source_site_ratio(df: DataFrame) -> DataFrame:
    """Adds ``r`` = source EUI / site EUI, NULL when an operand is NULL or site EUI is 0."""
    return df.withColumn("r", safe_div("source_eui_kbtu_sf", "site_eui_kbtu_sf"))


# Source-to-site ratio classes: (centre, relative tolerance), first match wins.
RATIO_CLASS_CENTRES = [(3.142857, 0.15), (2.3, 0.2), (1.5, 0.3)]


def ratio_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of each building's source-to-site ratio: 0, 1, 2 near the
    known conversion factors, 3 for anything else (NULL included)."""
    df = source_site_ratio(load_clean(spark, data_dir))
    cls = F.lit(len(RATIO_CLASS_CENTRES))
    for i, (centre, tol) in reversed(list(enumerate(RATIO_CLASS_CENTRES))):
        cls = F.when(F.abs(F.col("r") / F.lit(centre) - 1) < tol, F.lit(i)).otherwise(cls)
    return df.select(ID, "r", cls.cast("int").alias("class"))


SOURCE_SITE_HIGH = 3.62


def source_site_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings whose source intensity is zero, below site intensity, or
    more than 3.62 times it."""
    df = load_clean(spark, data_dir).where(
        F.col("source_eui_kbtu_sf").isNotNull() & F.col("site_eui_kbtu_sf").isNotNull())
    y, x = F.col("source_eui_kbtu_sf"), F.col("site_eui_kbtu_sf")
    r = (F.when(x != 0, y / x).when(y > 0, F.lit(float("inf"))).otherwise(F.lit(None).cast("double")))
    out = df.select(ID, y.alias("_y"), r.alias("r"))
    kind = (F.when(F.col("_y") == 0, F.lit("zero"))
            .when((F.col("_y") > 0) & (F.col("r") < 1), F.lit("low"))
            .when(F.col("r") > SOURCE_SITE_HIGH, F.lit("high")))
    return out.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(ID, "kind", "r")


def modal_slope_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings whose source-to-site ratio lies within 1% of the smallest
    modal ratio, against the rest."""
    df = load_clean(spark, data_dir).where(
        (F.col("site_eui_kbtu_sf") > 0) & F.col("source_eui_kbtu_sf").isNotNull())
    df = df.select(ID, (F.col("source_eui_kbtu_sf") / F.col("site_eui_kbtu_sf")).alias("r"))
    mode = all_modes(df, [], "r").agg(F.min("r").alias("_mode"))
    out = df.crossJoin(F.broadcast(mode))
    on = F.abs(F.try_divide(F.col("r"), F.col("_mode")) - 1) <= F.lit(0.01)
    return out.select(ID, "r", F.coalesce(on, F.lit(False)).alias("on_mode"))


# Reference SQL of the jobs above, over views named after the tables.
FAMILY_SPLIT_SQL = f"""
SELECT ose_building_id,
       CASE WHEN coalesce(contains(building_type, 'Multifamily'), false)
              OR coalesce(contains(primary_property_type, 'Multifamily'), false)
            THEN 'residential' ELSE 'business' END AS family
FROM ({BUILDINGS_SQL})
"""
ABSTRACT_BTYPE_SQL = f"""
SELECT ose_building_id,
       CASE WHEN building_type IS NULL THEN NULL
            WHEN contains(building_type, 'Multifamily') THEN 'Multifamily'
            WHEN contains(lower(building_type), 'nonresidential') THEN 'NonResidential'
            ELSE 'School' END AS abstract
FROM ({BUILDINGS_SQL})
"""
STRICT_RESIDENTIAL_SQL = f"""
SELECT ose_building_id, building_type, primary_property_type
FROM ({BUILDINGS_SQL})
WHERE compliance_status = 'Compliant'
  AND (coalesce(contains(building_type, 'Multifamily'), false)
       OR coalesce(contains(primary_property_type, 'Multifamily'), false))
  AND coalesce(building_type NOT IN ('Campus', 'NonResidential'), true)
"""
BOUNDING_BOX_SQL = f"""
SELECT ose_building_id, latitude, longitude FROM ({BUILDINGS_SQL})
WHERE longitude > -122.35 AND longitude < -122.32 AND latitude > 47.60 AND latitude < 47.63
"""
AREA_PER_FLOOR_SQL = f"""
SELECT ose_building_id, property_gfa_buildings / number_of_floors AS per_floor
FROM ({CLEAN_SQL}) WHERE number_of_floors > 0
"""
ENERGY_BALANCE_SQL = f"""
SELECT ose_building_id, e, e_v,
       CASE WHEN e IS NULL OR e = 0 THEN NULL ELSE 100 * abs(e - e_v) / e END AS err,
       coalesce(CASE WHEN e IS NULL OR e = 0 THEN NULL ELSE 100 * abs(e - e_v) / e END > 1, false) AS flagged,
       coalesce(e_v > e, false) AS over
FROM (SELECT ose_building_id, site_energy_use_kbtu AS e,
             coalesce(electricity_kbtu, 0) + coalesce(steam_use_kbtu, 0) + coalesce(natural_gas_kbtu, 0) AS e_v
      FROM ({CLEAN_SQL}))
"""
SLOT_LOOKUP_SQL = f"""
SELECT ose_building_id,
       CASE WHEN third_largest_property_use_type = 'Parking' THEN 3
            WHEN second_largest_property_use_type = 'Parking' THEN 2
            WHEN largest_property_use_type = 'Parking' THEN 1 ELSE -1 END AS pos,
       CASE WHEN third_largest_property_use_type = 'Parking' THEN coalesce(third_largest_property_use_type_gfa, 0)
            WHEN second_largest_property_use_type = 'Parking' THEN coalesce(second_largest_property_use_type_gfa, 0)
            WHEN largest_property_use_type = 'Parking' THEN coalesce(largest_property_use_type_gfa, 0)
            ELSE 0 END::DOUBLE AS gfa
FROM ({BUILDINGS_SQL})
"""
RATIO_CLASSES_SQL = f"""
SELECT ose_building_id, r,
       CASE WHEN abs(r / 3.142857 - 1) < 0.15 THEN 0 WHEN abs(r / 2.3 - 1) < 0.2 THEN 1
            WHEN abs(r / 1.5 - 1) < 0.3 THEN 2 ELSE 3 END AS class
FROM (SELECT ose_building_id,
             CASE WHEN site_eui_kbtu_sf = 0 THEN NULL ELSE source_eui_kbtu_sf / site_eui_kbtu_sf END AS r
      FROM ({CLEAN_SQL}))
"""
SOURCE_SITE_ANOMALIES_SQL = f"""
SELECT * FROM (
  SELECT ose_building_id,
         CASE WHEN y = 0 THEN 'zero' WHEN y > 0 AND r < 1 THEN 'low' WHEN r > 3.62 THEN 'high' END AS kind, r
  FROM (SELECT ose_building_id, source_eui_kbtu_sf AS y,
               CASE WHEN site_eui_kbtu_sf <> 0 THEN source_eui_kbtu_sf / site_eui_kbtu_sf
                    WHEN source_eui_kbtu_sf > 0 THEN 'Infinity'::DOUBLE END AS r
        FROM ({CLEAN_SQL}) WHERE source_eui_kbtu_sf IS NOT NULL AND site_eui_kbtu_sf IS NOT NULL))
WHERE kind IS NOT NULL
"""
