"""Model jobs against brute-force numpy fits on the same model frame rows."""

import hashlib
import os

import numpy as np
import pytest

from wattlens.operators import svr
from wattlens.plans import models
from wattlens.plans.common import ID, load_clean
from wattlens.plans.features import FEATURES, ml_table_of
from wattlens.session import materialize


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def frame(spark, small_dir):
    pdf = models.model_frame(spark, small_dir, ["ie"]).toPandas().sort_values("ose_building_id")
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    mu = train[FEATURES].mean().to_numpy()
    sd = train[FEATURES].std(ddof=0).to_numpy()
    sd[sd == 0] = 1.0
    return pdf, train, test, mu, sd


def _r2(y, p):
    return 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()


def _ridge_np(x, y, alpha):
    xm, ym = x.mean(axis=0), y.mean()
    w = np.linalg.solve((x - xm).T @ (x - xm) + alpha * np.eye(x.shape[1]), (x - xm).T @ (y - ym))
    return ym - xm @ w, w


def test_ridge_matches_closed_form(spark, small_dir, frame):
    _, train, test, mu, sd = frame
    xs = (train[FEATURES].to_numpy() - mu) / sd
    b, w = _ridge_np(xs, train.label.to_numpy(), 1.0)
    got = models.ridge(spark, small_dir).where("target = 'ie'").toPandas().set_index("term")
    assert np.isclose(got.loc["intercept", "coef"], b, rtol=1e-8)
    assert np.allclose(got.loc[FEATURES, "coef"].to_numpy(), w, rtol=1e-6, atol=1e-8)
    pred = b + ((test[FEATURES].to_numpy() - mu) / sd) @ w
    assert np.isclose(got["test_r2"].iloc[0], _r2(test.label.to_numpy(), pred), rtol=1e-8)


def test_ols_matches_lstsq(spark, small_dir, frame):
    _, train, test, mu, sd = frame
    xs = np.column_stack([np.ones(len(train)), (train[FEATURES].to_numpy() - mu) / sd])
    beta = np.linalg.lstsq(xs, train.label.to_numpy(), rcond=None)[0]
    got = models.ols(spark, small_dir).where("target = 'ie'").toPandas().set_index("term")
    assert np.allclose(got.loc[["intercept"] + FEATURES, "coef"].to_numpy(), beta, rtol=1e-6, atol=1e-7)
    assert np.isclose(got["train_r2"].iloc[0], _r2(train.label.to_numpy(), xs @ beta), rtol=1e-8)


def test_lasso_meets_optimality(spark, small_dir, frame):
    _, train, _, mu, sd = frame
    xs = (train[FEATURES].to_numpy() - mu) / sd
    y = train.label.to_numpy()
    n = len(y)
    got = models.lasso(spark, small_dir).where("target = 'ie' and not positive").toPandas().set_index("term")
    w = got.loc[FEATURES, "coef"].to_numpy()
    b = got.loc["intercept", "coef"]
    grad = xs.T @ (y - b - xs @ w) / n
    alpha = models.SPARSE_ALPHA
    for j in range(len(w)):
        if w[j] != 0:
            assert np.isclose(grad[j], alpha * np.sign(w[j]), rtol=1e-6, atol=1e-8)
        else:
            assert abs(grad[j]) <= alpha * (1 + 1e-6)
    assert np.isclose(b, y.mean() - xs.mean(axis=0) @ w)


def test_cross_val_score_matches_refits(spark, small_dir, frame):
    pdf, _, _, _, _ = frame
    x = np.column_stack([np.ones(len(pdf)), pdf[FEATURES].to_numpy()])
    y = pdf.label.to_numpy()
    n, k = len(y), 3
    sizes = [n // k + (1 if i < n % k else 0) for i in range(k)]
    bounds = np.cumsum([0] + sizes)
    expected = []
    for i in range(k):
        test = np.zeros(n, bool)
        test[bounds[i]:bounds[i + 1]] = True
        beta = np.linalg.lstsq(x[~test], y[~test], rcond=None)[0]
        expected.append(_r2(y[test], x[test] @ beta))
    got = models.cross_val_score(spark, small_dir).toPandas().set_index("fold")["r2"]
    assert np.allclose([got[str(i)] for i in range(k)], expected, rtol=1e-6)
    assert np.isclose(got["std"], np.std(expected), rtol=1e-6)


def test_ridge_loo_matches_refits(spark, small_dir, frame):
    _, train, _, mu, sd = frame
    xs = (train[FEATURES].to_numpy() - mu) / sd
    y = train.label.to_numpy()
    got = models.ridge_loo(spark, small_dir).toPandas().set_index("step")
    for step in (0, 25, 49):
        alpha = got.loc[step, "alpha"]
        errs = []
        for i in range(0, len(y)):
            keep = np.arange(len(y)) != i
            b, w = _ridge_np(xs[keep], y[keep], alpha)
            errs.append((y[i] - b - xs[i] @ w) ** 2)
        assert np.isclose(got.loc[step, "loo_mse"], np.mean(errs), rtol=1e-6)


def test_nnls_slopes_are_optimal(spark, small_dir, frame):
    _, train, _, mu, sd = frame
    xs = (train[FEATURES].to_numpy() - mu) / sd
    y = train.label.to_numpy()
    got = models.nnls_vs_ols(spark, small_dir).toPandas().set_index("term")
    w = got.loc[FEATURES, "nnls_coef"].to_numpy()
    b = got.loc["intercept", "nnls_coef"]
    assert np.all(w >= 0)
    grad = xs.T @ (y - b - xs @ w)
    scale = np.abs(xs.T @ y).max()
    assert np.all(grad[w == 0] <= 1e-8 * scale)
    assert np.allclose(grad[w > 0], 0, atol=1e-7 * scale)


def test_svr_solver_meets_optimality_conditions(spark):
    rng = np.random.default_rng(5)
    # Made-up regression rows: three features, one constant, repeated rows
    # and a few gross outliers in the label.
    z = rng.normal(0, 1, (300, 3))
    z[:, 2] = 0.0
    z = np.concatenate([z, np.repeat(z[:1], 5, axis=0)])
    y = 2 * z[:, 0] - z[:, 1] + rng.normal(0, 0.5, len(z))
    y[:4] += 40
    rows = spark.createDataFrame([([float(v) for v in zi], float(yi)) for zi, yi in zip(z, y)],
                                 "_z array<double>, label double")
    cs = [0.1, 1.0, 10.0]
    thetas = svr.fit_grid(rows, "_z", "label", 3, cs, np.zeros(4), float(y.std()))
    for c, theta in zip(cs, thetas):
        w, b = theta[:-1], theta[-1]
        r = y - z @ w - b
        a = np.abs(r) - svr.EPSILON
        # The solver rounds the loss over a width of about 1e-5 of the label
        # spread, so rows that close to the tube edge count as on it.
        on, out = np.abs(a) <= 1e-3, a > 1e-3
        fixed = c * np.sign(r) * out
        lhs = np.vstack([z[on].T, np.ones(on.sum())])
        rhs = np.concatenate([w - z.T @ fixed, [-fixed.sum()]])
        beta = np.linalg.lstsq(lhs, rhs, rcond=None)[0]
        assert np.abs(lhs @ beta - rhs).max() <= 1e-4 * c * len(y)
        assert (np.abs(beta) <= c * (1 + 1e-3)).all()
        # No small move lowers the exact objective.
        best = svr.objective(z, y, w, b, c)
        for _ in range(50):
            d = rng.normal(0, 1e-3, 4)
            d[2] = 0.0
            assert svr.objective(z, y, w + d[:3], b + d[3], c) >= best - 1e-9 * max(1.0, best)


def test_linear_svr_scores_its_own_solution(spark, small_dir, frame):
    _, train, test, mu, sd = frame
    got = models.linear_svr(spark, small_dir).orderBy("step").toPandas()
    assert np.allclose(got.c.to_numpy(), np.logspace(-1, 2, 10))
    zt = (train[FEATURES].to_numpy() - mu) / sd
    zq = (test[FEATURES].to_numpy() - mu) / sd
    y = train.label.to_numpy()

    def evaluate(thetas, delta):
        return svr.split_terms(svr.loss_terms(zt, y, thetas, delta), *thetas.shape)

    start = np.linalg.lstsq(np.column_stack([zt, np.ones(len(zt))]), y, rcond=None)[0]
    thetas = svr.solve_grid(evaluate, len(FEATURES), models.SVR_C, start, float(y.std()))
    want = [_r2(test.label.to_numpy(), zq @ t[:-1] + t[-1]) for t in thetas]
    assert np.allclose(got.test_r2.to_numpy(), want, atol=1e-6)
    assert got.best.sum() == 1


def test_seeds_do_not_copy_the_rows(spark, data_root, monkeypatch):
    """Tables written on the way hold each row once, and every seed scores as a plain fit of its split."""
    written = []
    monkeypatch.setattr(models, "materialize", lambda df: written.append(materialize(df)) or written[-1])
    small = os.path.join(data_root, "sf0.001")
    found = {r.seed: r.test_r2 for r in models.seed_stability(spark, small, seeds=4).collect()}
    frame = models.long_frame(ml_table_of(load_clean(spark, small)), ["ie"]).toPandas()
    assert [t.count() for t in written] == [len(frame)]
    for seed in range(4):
        order = sorted(range(len(frame)), key=lambda i: hashlib.md5(f"{seed}:{frame[ID][i]}".encode()).hexdigest())
        test, train = np.split(frame.iloc[order], [int(np.ceil(0.3 * len(frame)))])
        centre = train[FEATURES].mean()
        x, z = ((side[FEATURES] - centre).assign(one=1.0).to_numpy() for side in (train, test))
        error = test["label"] - z @ np.linalg.lstsq(x, train["label"], rcond=1e-10)[0]
        assert found[str(seed)] == pytest.approx(1 - (error**2).mean() / test["label"].var(ddof=0))
    assert found["mean"] == pytest.approx(np.mean([found[str(s)] for s in range(4)]))
