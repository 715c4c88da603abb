"""Grid-blocked nearest neighbours against an all-pairs search."""

import os

import numpy as np

from wattlens.operators.neighbors import knn_2d, knn_blocked
from wattlens.plans.models import model_frame


def test_knn_matches_all_pairs(spark):
    rng = np.random.default_rng(7)
    # Made-up points for the test: a dense cluster, a sparse spread, far
    # outliers and exact duplicates of coordinates (distance ties).
    pts = np.concatenate([rng.normal(0, 0.01, (300, 2)), rng.uniform(-1, 1, (100, 2)),
                          np.array([[50.0, 50.0], [-40.0, 3.0]]), np.repeat([[0.001, 0.002]], 6, axis=0)])
    ids = np.arange(len(pts))
    is_test = rng.random(len(pts)) < 0.3
    train = spark.createDataFrame([(int(i), float(x), float(y)) for i, (x, y) in zip(ids[~is_test], pts[~is_test])],
                                  "id long, x double, y double")
    test = spark.createDataFrame([(int(i), float(x), float(y)) for i, (x, y) in zip(ids[is_test], pts[is_test])],
                                 "id long, x double, y double")
    got = knn_2d(train, test, 3).toPandas()
    tr_ids, tr_pts = ids[~is_test], pts[~is_test]
    for qi, q in zip(ids[is_test], pts[is_test]):
        d = np.sqrt(((tr_pts - q) ** 2).sum(axis=1))
        order = sorted(range(len(d)), key=lambda j: (d[j], tr_ids[j]))[:3]
        mine = got[got["query"] == qi].sort_values("rank")
        assert list(mine["neighbour"]) == [int(tr_ids[j]) for j in order], qi


def test_blocked_search_in_many_dimensions(spark):
    rng = np.random.default_rng(11)
    # Made-up 5-dimensional points: correlated features, duplicates (distance
    # ties broken by id) and a few far rows; blocked on the first two
    # coordinates, which are an orthonormal projection of all five.
    base = rng.normal(0, 1, (400, 5)) @ rng.normal(0, 1, (5, 5))
    pts = np.concatenate([base, np.repeat(base[:1], 4, axis=0), rng.uniform(30, 40, (3, 5))])
    ids = np.arange(len(pts))
    is_test = rng.random(len(pts)) < 0.4
    cols = [f"d{i}" for i in range(5)]
    schema = "id long, " + ", ".join(f"{c} double" for c in cols)

    def frame(mask):
        return spark.createDataFrame([(int(i), *map(float, p)) for i, p in zip(ids[mask], pts[mask])], schema)

    got = knn_blocked(frame(~is_test), frame(is_test), 6, key="id", grid=("d0", "d1"), dims=cols,
                      cell_size=0.05).toPandas()
    tr_ids, tr_pts = ids[~is_test], pts[~is_test]
    for qi, q in zip(ids[is_test], pts[is_test]):
        d = np.sqrt(((tr_pts - q) ** 2).sum(axis=1))
        order = sorted(range(len(d)), key=lambda j: (d[j], tr_ids[j]))[:6]
        mine = got[got["query"] == qi].sort_values("rank")
        assert list(mine["neighbour"]) == [int(tr_ids[j]) for j in order], qi
