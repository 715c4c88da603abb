"""Consistency audits of the clean building records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.functions.columns import audit_ratio, formula_column
from wattlens.operators.audits import MEDIAN, RatioAudit, audit_summary, run_audits
from wattlens.operators.order_stats import running_rank
from wattlens.operators.uses import slot_area_sum
from wattlens.plans.common import ID, load_clean
from wattlens.session import job_folder, materialize
from wattlens.sources.tables import write_table

c = F.col

# kWh to kBtu.
KBTU_PER_KWH = 3.412


def default_audits() -> list[RatioAudit]:
    """The nine default audits: unit conversions, weather normalisation,
    source/site factor, area and energy decompositions, intensities."""
    total_gfa = c("property_gfa_total").cast("double")
    return [
        RatioAudit("gas_units", c("natural_gas_therms") * 100, c("natural_gas_kbtu")),
        RatioAudit("electricity_units", c("electricity_kbtu"), c("electricity_kwh") * KBTU_PER_KWH),
        RatioAudit("weather", c("site_energy_use_wn_kbtu"), c("site_energy_use_kbtu"), MEDIAN, 0.2),
        RatioAudit("source_site", c("source_eui_kbtu_sf"), c("site_eui_kbtu_sf"), MEDIAN),
        RatioAudit("area_parts", c("property_gfa_parking") + c("property_gfa_buildings"), total_gfa),
        RatioAudit("use_areas", slot_area_sum(), total_gfa),
        RatioAudit("energy_parts", c("electricity_kbtu") + c("steam_use_kbtu") + c("natural_gas_kbtu"),
                   c("site_energy_use_kbtu")),
        RatioAudit("site_intensity", audit_ratio(c("site_energy_use_kbtu"), total_gfa), c("site_eui_kbtu_sf")),
        RatioAudit("ghg_intensity", audit_ratio(c("total_ghg_emissions") * 1000, total_gfa),
                   c("ghg_emissions_intensity")),
    ]


def consistency_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per default audit: rows checked, set aside, the centre and the rows
    breaking the expected relation."""
    return audit_summary(run_audits(load_clean(spark, data_dir), default_audits(), ID))


def _ratio_check(clean: DataFrame, audit: RatioAudit) -> DataFrame:
    return run_audits(clean, [audit], ID)


def constant_ratio_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gas therms against kBtu / 100: each checked building's ratio (NULL
    when infinite) and whether it departs from the median ratio by > 0.1."""
    clean = load_clean(spark, data_dir).where(c("natural_gas_kbtu").isNotNull() & c("natural_gas_therms").isNotNull())
    audit = RatioAudit("gas_therms", c("natural_gas_therms") * 100, c("natural_gas_kbtu"), MEDIAN, 0.1)
    rows = _ratio_check(clean, audit)
    finite = F.when(F.col("r").isin(float("inf"), float("-inf")), F.lit(None).cast("double")).otherwise(F.col("r"))
    return rows.select(ID, finite.alias("ratio"), "flagged")


def relation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parking plus building area against total area: status 'null', 'ok'
    or 'flagged' against the median ratio, per building."""
    clean = load_clean(spark, data_dir)
    audit = RatioAudit("gfa_parts", c("property_gfa_parking") + c("property_gfa_buildings"),
                       c("property_gfa_total"), MEDIAN, 0.1)
    rows = _ratio_check(clean, audit)
    finite = F.when(F.col("r").isin(float("inf"), float("-inf")), F.lit(None).cast("double")).otherwise(F.col("r"))
    status = F.when(F.col("is_null"), "null").when(F.col("flagged"), "flagged").otherwise("ok")
    return rows.select(ID, F.when(~F.col("is_null"), finite).alias("ratio"), status.alias("status"))


@dataclass(frozen=True)
class FormulaAudit:
    """A relation that should hold: a formula over ``columns``, which it calls
    x, y, z, a, b and so on in their order, and the column it should match."""
    name: str
    columns: tuple[str, ...]
    formula: str
    target: str


FORMULA_AUDITS = (
    FormulaAudit("inner_area", ("property_gfa_total", "property_gfa_parking"), "x - y", "property_gfa_buildings"),
    FormulaAudit("fuel_intensity", ("electricity_kbtu", "steam_use_kbtu", "natural_gas_kbtu", "property_gfa_total"),
                 "(x + y + z) / a", "site_eui_kbtu_sf"),
    FormulaAudit("source_normalised", ("source_eui_kbtu_sf", "site_eui_wn_kbtu_sf", "site_eui_kbtu_sf"), "x * y / z",
                 "source_eui_wn_kbtu_sf"),
)


def formula_audits(spark: SparkSession, data_dir: str, audits: Sequence[FormulaAudit] = FORMULA_AUDITS,
                   out_path: str | None = None) -> DataFrame:
    """Per audit: rows checked, rows without a value, the median ratio of
    formula to target, and the rows more than 0.1 from it.  The flagged rows
    (audit, building, ratio) are written to ``out_path`` or a new job folder."""
    ratios = [RatioAudit(a.name, formula_column(a.formula, a.columns), c(a.target), MEDIAN, 0.1) for a in audits]
    rows = materialize(run_audits(load_clean(spark, data_dir), ratios, ID))
    write_table(rows.where("flagged").select("audit", ID, c("r").alias("ratio")),
                out_path or job_folder(spark, "flagged-rows"))
    names = spark.createDataFrame([(a.name,) for a in audits], "audit string")
    return (names.join(audit_summary(rows), "audit", "left").fillna(0, ["checked", "nulls", "flagged"])
            .select("audit", "checked", "nulls", c("centre").alias("median"), "flagged", "share"))


def outlier_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings flagged by the site-intensity audit with identity and
    context columns, highest ratio first."""
    clean = load_clean(spark, data_dir)
    audit = [a for a in default_audits() if a.name == "site_intensity"]
    flagged = run_audits(clean, audit, ID).where(F.col("flagged")).select(ID, F.col("r").alias("ratio"))
    ctx = clean.select(ID, "property_name", "primary_property_type", "property_gfa_total",
                       "site_energy_use_kbtu", "site_eui_kbtu_sf")
    rows = flagged.join(ctx, ID)
    # A global order over the flagged rows without one task holding them all.
    ranked = running_rank(rows.withColumn("_neg", -F.col("ratio")), [], ["_neg", ID])
    return ranked.select(ID, (F.col("_before") + 1).cast("int").alias("pos"), "ratio", "property_name",
                         "primary_property_type", "property_gfa_total", "site_energy_use_kbtu",
                         "site_eui_kbtu_sf")
