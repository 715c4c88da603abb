"""Ingest and cleaning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.plans.common import CLEAN_SQL, ID, load_buildings, load_tagged
from wattlens.session import job_folder, materialize
from wattlens.sources.tables import DROPPED_ON_CLEAN, write_table


def ingest_buildings(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One typed row per building: schema bound by name, NaN as NULL, repeats dropped.

    The typed table is written as parquet, sorted by building id within
    files, to ``out_path`` or a new job folder.
    """
    return write_table(load_buildings(spark, data_dir).sortWithinPartitions(ID),
                       out_path or job_folder(spark, "buildings"))


def clean_buildings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every building with its reject reason (NULL for kept rows).

    The kept rows (without the five administrative columns) go to
    ``<out_dir>/clean`` and the rejected rows with their reason to
    ``<out_dir>/rejected``; without ``out_dir`` a new job folder takes them.
    """
    out_dir = out_dir or job_folder(spark, "clean-buildings")
    tagged = materialize(load_tagged(spark, data_dir))
    kept = write_table(tagged.where(F.col("reason").isNull()).drop("reason", *DROPPED_ON_CLEAN), f"{out_dir}/clean")
    rejected = write_table(tagged.where(F.col("reason").isNotNull()), f"{out_dir}/rejected")
    return kept.select(ID, F.lit(None).cast("string").alias("reason")).unionByName(rejected.select(ID, "reason"))


# Reference SQL of the cleaning job, over views named after the tables.
CLEAN_BUILDINGS_SQL = """
SELECT ose_building_id,
       CASE WHEN outlier IS NOT NULL THEN 'outlier'
            WHEN compliance_status IS DISTINCT FROM 'Compliant' THEN 'not_compliant'
            WHEN ose_building_id IN (SELECT building_id FROM deny_ids WHERE building_id IS NOT NULL) THEN 'denied'
       END AS reason
FROM (SELECT DISTINCT * FROM buildings)
"""
