"""Typed readers for the building benchmark and score-log tables.

Columns are bound by name to a declared schema (never by position), float
NaN becomes SQL NULL so that ordering and aggregates treat it as missing, and
exact repeated rows are dropped on the table key.  Everything stays lazy: the
parquet scan sees only the columns and filters a job finally uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlens.session import table_path

# Declared schema of the building benchmark records, in export order.
BUILDING_COLUMNS: list[tuple[str, T.DataType]] = [
    ("ose_building_id", T.LongType()),
    ("data_year", T.IntegerType()),
    ("building_type", T.StringType()),
    ("primary_property_type", T.StringType()),
    ("property_name", T.StringType()),
    ("address", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("zip_code", T.StringType()),
    ("tax_parcel_identification_number", T.StringType()),
    ("council_district_code", T.IntegerType()),
    ("neighborhood", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("year_built", T.IntegerType()),
    ("number_of_buildings", T.IntegerType()),
    ("number_of_floors", T.IntegerType()),
    ("property_gfa_total", T.LongType()),
    ("property_gfa_parking", T.LongType()),
    ("property_gfa_buildings", T.LongType()),
    ("list_of_all_property_use_types", T.StringType()),
    ("largest_property_use_type", T.StringType()),
    ("largest_property_use_type_gfa", T.DoubleType()),
    ("second_largest_property_use_type", T.StringType()),
    ("second_largest_property_use_type_gfa", T.DoubleType()),
    ("third_largest_property_use_type", T.StringType()),
    ("third_largest_property_use_type_gfa", T.DoubleType()),
    ("years_energystar_certified", T.StringType()),
    ("energystar_score", T.DoubleType()),
    ("site_eui_kbtu_sf", T.DoubleType()),
    ("site_eui_wn_kbtu_sf", T.DoubleType()),
    ("source_eui_kbtu_sf", T.DoubleType()),
    ("source_eui_wn_kbtu_sf", T.DoubleType()),
    ("site_energy_use_kbtu", T.DoubleType()),
    ("site_energy_use_wn_kbtu", T.DoubleType()),
    ("steam_use_kbtu", T.DoubleType()),
    ("electricity_kwh", T.DoubleType()),
    ("electricity_kbtu", T.DoubleType()),
    ("natural_gas_therms", T.DoubleType()),
    ("natural_gas_kbtu", T.DoubleType()),
    ("default_data", T.BooleanType()),
    ("comments", T.StringType()),
    ("compliance_status", T.StringType()),
    ("outlier", T.StringType()),
    ("total_ghg_emissions", T.DoubleType()),
    ("ghg_emissions_intensity", T.DoubleType()),
]

BUILDING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in BUILDING_COLUMNS])
BUILDING_KEY = "ose_building_id"

# Administrative columns that carry no information once rows are cleaned.
DROPPED_ON_CLEAN = ["data_year", "city", "state", "default_data", "comments"]

SCORE_RUN_COLUMNS: list[tuple[str, T.DataType]] = [
    ("run_id", T.LongType()),
    ("run_at", T.TimestampType()),
    ("dataset", T.StringType()),
    ("target", T.StringType()),
    ("method", T.StringType()),
    ("params", T.MapType(T.StringType(), T.StringType())),
    ("seed", T.IntegerType()),
    ("test_size", T.DoubleType()),
    ("train_eval_time", T.DoubleType()),
    ("train_score", T.DoubleType()),
    ("test_score", T.DoubleType()),
    ("dummy", T.DoubleType()),
    ("dummy_r2", T.DoubleType()),
]
SCORE_RUN_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SCORE_RUN_COLUMNS])


def nan_to_null(c: Column) -> Column:
    """NULL for a float NaN, the value otherwise."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def bind_schema(df: DataFrame, columns: list[tuple[str, T.DataType]]) -> DataFrame:
    """Select the declared columns by name, cast to their type, NaN as NULL."""
    out = []
    for name, dtype in columns:
        c = F.col(name).cast(dtype)
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c)
        out.append(c.alias(name))
    return df.select(*out)


def ingest_buildings(raw: DataFrame) -> DataFrame:
    """One typed row per building from raw records.

    Rows equal in the key are exact copies, so keeping one per key is the
    same as dropping exact repeats, and shuffles only on the key.
    """
    return bind_schema(raw, BUILDING_COLUMNS).dropDuplicates([BUILDING_KEY])


def read_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed, de-duplicated building table of a data folder."""
    return ingest_buildings(spark.read.parquet(table_path(data_dir, "buildings")))


def read_building_export(spark: SparkSession, path: str) -> DataFrame:
    """One typed row per building from its CSV export, a file or a folder of files.

    Columns are found by their names in the header, and a file whose header
    differs from the others' is an error.  Text is kept as it is, white space
    and line breaks included; empty fields are NULL.  Fields may hold line
    breaks, so each file is read by one task: split a large export into files.
    """
    raw = (spark.read.option("header", "true").option("enforceSchema", "false").option("multiLine", "true")
           .option("quote", '"').option("escape", '"').csv(path))
    return ingest_buildings(raw.select(*[F.nullif(F.col(name), F.lit("")).alias(name) for name, _ in BUILDING_COLUMNS]))


def read_deny_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct deny-listed building ids (nulls dropped)."""
    deny = spark.read.parquet(table_path(data_dir, "deny_ids"))
    return (deny.select(F.col("building_id").cast("long").alias("building_id"))
            .where(F.col("building_id").isNotNull()).distinct())


def read_score_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged model runs, one row per run id."""
    raw = spark.read.parquet(table_path(data_dir, "score_runs"))
    return bind_schema(raw, SCORE_RUN_COLUMNS).dropDuplicates(["run_id"])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any other table of a data folder as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Write a job result as parquet, optionally partitioned, and return it
    read back.  By default the write fails when ``path`` already exists: a
    caller's folder is never replaced without being asked to."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer and floating columns (booleans excluded), in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def text_columns(df: DataFrame, with_boolean: bool = True) -> list[str]:
    """String (and optionally boolean) columns, in table order."""
    kinds = (T.StringType, T.BooleanType) if with_boolean else (T.StringType,)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]
