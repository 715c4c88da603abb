"""CSV input, overlapping classes, caller's formulas, the elastic-net grid and estimates of missing readings."""

import csv
import os

import numpy as np
import pytest

from wattlens.functions.columns import formula_column
from wattlens.operators import linear as lm
from wattlens.plans.audits import formula_audits
from wattlens.plans.cleaning import clean_buildings
from wattlens.plans.common import ID, load_clean
from wattlens.plans.features import impute_group_median
from wattlens.plans.labels import family_split
from wattlens.plans.models import multi_target_search
from wattlens.sources.tables import BUILDING_COLUMNS, read_building_export


def test_csv_text_comes_back_exactly(spark, tmp_path):
    # Made-up field values with everything that CSV has to quote.
    texts = [' led, "quoted" \\ text ', "two\r\nlines\nand more", "NA", "null", "é\tñ", "00123", '"', "\\", " ", ""]
    names = [name for name, _ in reversed(BUILDING_COLUMNS)]
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, names, lineterminator="\n")
        writer.writeheader()
        for i, text in enumerate(texts + texts[:1]):
            writer.writerow({"ose_building_id": i % len(texts), "property_name": text, "zip_code": text, "latitude": "NaN",
                             "site_eui_kbtu_sf": 0.1, "property_gfa_total": 2**40, "default_data": "true"})
    found = read_building_export(spark, str(tmp_path / "export.csv"))
    assert found.columns == [name for name, _ in BUILDING_COLUMNS]
    rows = {r.ose_building_id: r for r in found.collect()}
    assert [rows[i].property_name for i in range(len(texts))] == texts[:-1] + [None] and len(rows) == len(texts)
    assert all(r.zip_code == r.property_name and r.latitude is None and r.default_data for r in rows.values())
    assert {(r.site_eui_kbtu_sf, r.property_gfa_total, r.year_built) for r in rows.values()} == {(0.1, 2**40, None)}


def test_formulas_over_named_columns(spark):
    rows = spark.createDataFrame([(7, 2, 4.0), (7, 2, 0.0), (None, 2, 4.0)], "p long, q long, r double")
    found = [r[0] for r in rows.select(formula_column("-(x - y * 1.5) / z + 1", ["p", "q", "r"])).collect()]
    assert found == [0.0, None, None]
    for bad in ("x ** 2", "a + 1", "abs(x)", "x if y else z"):
        with pytest.raises(ValueError):
            formula_column(bad, ["p", "q", "r"])


def test_formula_audits_against_numpy(spark, sf_dir, tmp_path):
    found = {r.audit: r for r in formula_audits(spark, sf_dir, out_path=str(tmp_path / "flagged")).collect()}["fuel_intensity"]
    names = ["electricity_kbtu", "steam_use_kbtu", "natural_gas_kbtu", "property_gfa_total", "site_eui_kbtu_sf"]
    clean = load_clean(spark, sf_dir).select(ID, *names).toPandas()
    used = clean.dropna()
    ratio = used[names[:3]].sum(axis=1) / used[names[3]] / used[names[4]]
    flagged = set(used[ID][np.abs(ratio - np.median(ratio)) > 0.1])
    assert (found.checked, found.nulls, found.flagged) == (len(used), len(clean) - len(used), len(flagged))
    assert found.median == pytest.approx(np.median(ratio))
    written = spark.read.parquet(str(tmp_path / "flagged")).where("audit = 'fuel_intensity'")
    assert {r[ID] for r in written.collect()} == flagged


def test_many_elastic_nets_equal_single_fits():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 4)) * [1, 30, 0.1, 1]
    x[:, 3] = 1 - x[:, 0]
    data = np.column_stack([x, x @ [2, 0.1, 5, 0] + rng.normal(size=200)])
    train, test = (lm.Moments(len(d), d.mean(0), (d - d.mean(0)).T @ (d - d.mean(0))) for d in (data[:150], data[150:]))
    alphas, ratios = (g.ravel() for g in np.meshgrid(np.logspace(-5, 3, 7), [0.01, 0.5, 0.99]))
    scores = lm.r2_many(test, train, lm.elastic_net_many(train, alphas, ratios))
    single = [lm.r2(test, lm.elastic_net(train, a, r)) for a, r in zip(alphas, ratios)]
    assert scores == pytest.approx(single, abs=1e-7)
