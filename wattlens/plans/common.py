"""Building blocks shared by the jobs: typed input, cleaning and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.functions.columns import is_compliant
from wattlens.session import table_path
from wattlens.sources.tables import (BUILDING_KEY, DROPPED_ON_CLEAN, ingest_buildings, read_buildings,
                                     read_deny_ids)

ID = BUILDING_KEY


def with_reject_reason(buildings: DataFrame, deny_ids: DataFrame) -> DataFrame:
    """Tag each building with why it leaves the analysis, first match wins.

    'outlier' when flagged an outlier, 'not_compliant' when the compliance
    status is not exactly 'Compliant' (NULL included), 'denied' when its id
    is deny-listed, NULL when kept.  The deny list is a left join on the id;
    the planner broadcasts it when its measured size is small.
    """
    deny = deny_ids.select(F.col("building_id").alias(ID), F.lit(True).alias("_denied"))
    tagged = buildings.join(deny, on=ID, how="left")
    reason = (F.when(F.col("outlier").isNotNull(), F.lit("outlier"))
              .when(~is_compliant("compliance_status"), F.lit("not_compliant"))
              .when(F.col("_denied"), F.lit("denied"))
              .otherwise(F.lit(None).cast("string")))
    return tagged.withColumn("reason", reason).drop("_denied")


def load_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed buildings, exact repeats dropped."""
    return read_buildings(spark, data_dir)


def load_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed buildings with their reject reason."""
    return with_reject_reason(read_buildings(spark, data_dir), read_deny_ids(spark, data_dir))


def load_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """The buildings that stay in the analysis, with all their columns."""
    # Repeated rows are equal in every column, so the rejected ones can go before repeats are
    # dropped: the filters reach the scan and only kept rows are shuffled.
    raw = spark.read.parquet(table_path(data_dir, "buildings")).where(
        F.col("outlier").isNull() & is_compliant("compliance_status"))
    tagged = with_reject_reason(ingest_buildings(raw), read_deny_ids(spark, data_dir))
    return tagged.where(F.col("reason").isNull()).drop("reason")


def load_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean buildings: kept rows without the constant administrative columns."""
    return load_kept(spark, data_dir).drop(*DROPPED_ON_CLEAN)


# Reference SQL (DuckDB dialect) for the building tables registered as views:
# distinct building rows, and the clean rows used by most jobs.
BUILDINGS_SQL = "SELECT DISTINCT * FROM buildings"
CLEAN_SQL = (
    "SELECT * FROM (SELECT DISTINCT * FROM buildings) b "
    "WHERE outlier IS NULL AND compliance_status IS NOT DISTINCT FROM 'Compliant' "
    "AND ose_building_id NOT IN (SELECT building_id FROM deny_ids WHERE building_id IS NOT NULL)"
)
