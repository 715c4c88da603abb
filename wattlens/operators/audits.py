"""Ratio audits: check that one expression relates to another as expected.

An audit is a ratio ``r = y / x`` and a centre (a fixed expected value or
the median of ``r``) with an absolute tolerance.  Rows with a NULL operand
are set aside, 0/0 passes, and a non-zero value over 0 is an infinite ratio
and always flagged.  Many audits run in one pass: the audits are stacked
into a long ``(audit, y, x)`` table, medians are exact per audit, and the
summary is one grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlens.functions.columns import audit_ratio
from wattlens.operators.order_stats import exact_percentiles

MEDIAN = "median"


@dataclass(frozen=True)
class RatioAudit:
    name: str
    y: Column
    x: Column
    centre: float | str = 1.0
    tolerance: float = 0.1


def stack_audits(df: DataFrame, audits: Sequence[RatioAudit], key: str) -> DataFrame:
    """(key, audit, y, x, r, passes_zero) for every row and audit."""
    entries = [F.struct(F.lit(a.name).alias("audit"), a.y.cast("double").alias("y"),
                        a.x.cast("double").alias("x")) for a in audits]
    long = df.select(key, F.explode(F.array(*entries)).alias("_a")).select(key, "_a.*")
    is_null = F.col("y").isNull() | F.col("x").isNull()
    return long.select(key, "audit", "y", "x", is_null.alias("is_null"),
                       audit_ratio(F.col("y"), F.col("x")).alias("r"),
                       ((F.col("y") == 0) & (F.col("x") == 0)).alias("zero_zero"))


def audit_centres(long: DataFrame, audits: Sequence[RatioAudit]) -> DataFrame:
    """(audit, centre, tolerance): fixed centres, or exact medians of r over
    the checked rows (infinite ratios included)."""
    spark = long.sparkSession
    fixed = spark.createDataFrame(
        [(a.name, None if a.centre == MEDIAN else float(a.centre), float(a.tolerance)) for a in audits],
        "audit string, _fixed double, tolerance double")
    med_names = [a.name for a in audits if a.centre == MEDIAN]
    if med_names:
        checked = long.where(~F.col("is_null") & F.col("audit").isin(med_names))
        med = exact_percentiles(checked, ["audit"], "r", [0.5], ["_median"])
        fixed = fixed.join(med, "audit", "left")
    else:
        fixed = fixed.withColumn("_median", F.lit(None).cast("double"))
    return fixed.select("audit", F.coalesce("_fixed", "_median").alias("centre"), "tolerance")


def flag_rows(long: DataFrame, centres: DataFrame) -> DataFrame:
    """Adds centre, tolerance and ``flagged`` to the checked rows (NULL for
    rows set aside)."""
    joined = long.join(F.broadcast(centres), "audit")
    dev = F.abs(F.col("r") - F.col("centre"))
    flagged = (F.when(F.col("is_null"), F.lit(None).cast("boolean"))
               .when(F.col("zero_zero"), F.lit(False))
               .when(F.col("r").isin(float("inf"), float("-inf")), F.lit(True))
               .otherwise(F.coalesce(dev > F.col("tolerance"), F.lit(False))))
    return joined.withColumn("flagged", flagged)


def audit_summary(flagged: DataFrame) -> DataFrame:
    """Per audit: checked rows, NULL rows, centre, flagged rows and share."""
    per = flagged.groupBy("audit").agg(
        F.sum(F.when(~F.col("is_null"), 1).otherwise(0)).cast("long").alias("checked"),
        F.sum(F.when(F.col("is_null"), 1).otherwise(0)).cast("long").alias("nulls"),
        F.first("centre").alias("centre"),
        F.sum(F.when(F.col("flagged"), 1).otherwise(0)).cast("long").alias("flagged"))
    return per.select("audit", "checked", "nulls", "centre", "flagged",
                      F.try_divide(F.col("flagged").cast("double"), F.col("checked").cast("double")).alias("share"))


def run_audits(df: DataFrame, audits: Sequence[RatioAudit], key: str) -> DataFrame:
    """Per-row audit results: (key, audit, r, centre, flagged, is_null)."""
    long = stack_audits(df, audits, key)
    return flag_rows(long, audit_centres(long, audits))
