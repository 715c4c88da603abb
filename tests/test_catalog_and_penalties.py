"""Catalogue documents, sheet numbers and the penalties that the lasso jobs try."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattlens.operators import linear as lm
from wattlens.plans import models
from wattlens.plans.common import ID
from wattlens.plans.features import FEATURES


def test_raw_lasso_grid_starts_at_the_largest_uncentred_product(spark, data_root):
    found = models.lasso_cv(spark, f"{data_root}/sf0.001")
    first = {r.scaled: r.alpha for r in found.where("step = 0").collect()}
    train = models.model_frame(spark, f"{data_root}/sf0.001", ["ie"]).where(F.col("split") == "train").orderBy(ID).toPandas()
    x, y = train[FEATURES].to_numpy(float), train.label.to_numpy()
    assert first[False] == pytest.approx(np.abs(x.T @ y).max() / len(y))
    scale = x.std(0)
    assert first[True] == pytest.approx(np.abs(((x - x.mean(0)) / np.where(scale > 0, scale, 1)).T @ y).max() / len(y))


def test_least_angle_breakpoints_are_where_the_lasso_support_changes():
    rng = np.random.default_rng(1)
    dropped = 0
    for _ in range(60):
        x = rng.normal(size=(30, 6)) @ rng.normal(size=(6, 6))
        data = np.column_stack([x, x @ rng.normal(size=6) + 3 * rng.normal(size=30)])
        train = lm.Moments(30.0, data.mean(0), np.cov(data.T, bias=True) * 30)
        centre, scale = train.scale()
        points = models.lars_breakpoints(train, centre, scale)
        assert points == sorted(points, reverse=True) and points[-1] == 0
        gram, rhs = (part[None] / 30 for part in lm._scaled_system(train, centre, scale, True))
        support = lambda a: tuple(np.flatnonzero(lm.elastic_net_stack(gram, rhs, a, 0.0)[0]))
        # Steps narrower than the solver's own tolerance say nothing.
        steps = [(a, b) if a - b > 1e-5 * points[0] else None for a, b in zip(points, points[1:])]
        between = [step and (support(step[0] - (step[0] - step[1]) * 0.01), support(step[1] + (step[0] - step[1]) * 0.01)) for step in steps]
        assert all(step is None or step[0] == step[1] for step in between)
        pairs = [(a[1], b[0]) for a, b in zip(between, between[1:]) if a and b]
        assert all(a != b for a, b in pairs)
        dropped += any(len(b) < len(a) for a, b in pairs)
    assert dropped > 3
