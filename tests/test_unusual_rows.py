"""Rows that clean data lacks: missing types, zero areas, constant columns, far points, stopped streams."""

import os

import pytest
from pyspark.sql import functions as F

from wattlens.operators.neighbors import knn_2d
from wattlens.operators.selection import match_predicate
from wattlens.plans.audits import consistency_audits
from wattlens.plans.common import load_clean
from wattlens.plans.features import segment_datasets_of


def test_rows_without_a_type_join_two_kinds_of_segments(spark):
    rows = [(i, "Campus" if i % 2 else None, "Office") for i in range(60)]
    found = segment_datasets_of(spark.createDataFrame(
        rows, "ose_building_id long, building_type string, primary_property_type string"))
    names = {r.dataset for r in found.where("ose_building_id % 2 = 0").select("dataset").distinct().collect()}
    assert names == {"all", "rb_rp|NonResidential|NonResidential"}


def test_zero_total_area_is_flagged_and_not_missing(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    for name in ("buildings", "deny_ids"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "buildings":
            table = table.withColumn("property_gfa_total", F.expr("IF(ose_building_id % 7 = 0, 0, property_gfa_total)"))
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    audit = {d: {r[0]: r.asDict() for r in consistency_audits(spark, d).collect()}["site_intensity"] for d in (source, str(tmp_path))}
    nulls = [k for k, v in audit[source].items() if "null" in k or "aside" in k]
    assert nulls and all(audit[source][k] == audit[str(tmp_path)][k] for k in nulls)


def test_number_against_a_text_column(spark):
    rows = spark.createDataFrame([("98101",), ("98199-4535",), (None,)], "zip_code string")
    assert [r.zip_code for r in rows.where(match_predicate({"zip_code": 98101})).collect()] == ["98101"]


def test_far_query_points_are_answered(spark):
    train = spark.createDataFrame([(i, i * 1e-3, 0.0) for i in range(50)], "id long, x double, y double")
    query = spark.createDataFrame([(100, 0.0101, 0.0), (101, 5e12, -3e12)], "id long, x double, y double")
    found = knn_2d(train, query, 1, cell_size=1e-3).collect()
    assert {(r["query"], r.neighbour) for r in found} == {(100, 10), (101, 49)}
    with pytest.raises(ValueError):
        knn_2d(train, query.withColumn("x", F.lit(float("nan"))), 1)


def test_clean_filters_reach_the_scan(spark, sf_dir):
    plan = load_clean(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNull(outlier), " in plan
