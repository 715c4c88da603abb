"""Linear model jobs on the model frame.

The model frame of a target is the feature table restricted to rows with
all seven features and that target, split by the seeded hash rule, with
features scaled by the training mean and population std.  Every job here
reduces its rows to per-group sufficient statistics in one distributed
aggregation (see ``operators.linear``), solves small dense problems, and
scores on any subset from that subset's statistics.  Only jobs that return
one row per building go back to the rows, joining a small coefficient table.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.functions.columns import md5_rank_hash
from wattlens.operators import linear as lm
from wattlens.operators import svr
from wattlens.operators.nested_splits import least_squares, score_splits
from wattlens.operators.order_stats import exact_percentiles, running_rank
from wattlens.operators.resample import contiguous_folds, hash_rank, hash_split
from wattlens.operators.tdist import t_two_sided_p
from wattlens.plans.common import ID, load_clean
from wattlens.plans.features import (FEATURES, SPLIT_SEED, TARGETS, TEST_FRACTION, dataset_info, ml_table_of,
                                     numeric_features)
from wattlens.plans.scorelog import ridge_log_rows
from wattlens.session import job_folder, materialize

VARS = FEATURES + ["label"]
MAIN_TARGET = "ie"
RIDGE_ALPHA = 1.0
SPARSE_ALPHA = 0.01
ENET_RHO = 0.8
# Ridge penalty grid: 50 values evenly spaced in log10 from 1e-5 to 1e5.
RIDGE_GRID = np.logspace(-5, 5, 50)


def long_frame(table: DataFrame, targets=TARGETS, extra: list[str] = ()) -> DataFrame:
    """(target, id, features, label, extra columns) for every target whose
    value and all features are present."""
    entries = [F.struct(F.lit(t).alias("target"), F.col(t).cast("double").alias("label")) for t in targets]
    long = table.select(ID, *FEATURES, *extra, F.explode(F.array(*entries)).alias("_t")).select(
        "_t.target", ID, *FEATURES, "_t.label", *extra)
    complete = F.col("label").isNotNull()
    for f in FEATURES:
        complete = complete & F.col(f).isNotNull()
    return long.where(complete)


def model_frame(spark: SparkSession, data_dir: str, targets=TARGETS, seed: int = SPLIT_SEED,
                test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Model frame rows of the targets with their split (raw features)."""
    hashes = md5_rank_hash(str(seed), ID).alias("hash")
    table = materialize(ml_table_of(load_clean(spark, data_dir)).select(ID, *FEATURES, *targets, hashes))
    frame = hash_split(long_frame(table, targets, ["hash"]), ID, seed, test_fraction, groups=["target"], hashes="hash")
    return materialize(frame.drop("hash"))


def split_moments(frame: DataFrame, extra: list[str] = ()) -> dict:
    return lm.grouped_moments(frame, ["target", "split", *extra], VARS)


def _train_scale(train: lm.Moments):
    return train.scale()


def _coef_rows(target: str, fit: lm.Fit, **extra) -> list[dict]:
    rows = [dict(target=target, term="intercept", coef=float(fit.intercept), **extra)]
    rows += [dict(target=target, term=f, coef=float(c), **extra) for f, c in zip(FEATURES, fit.coef)]
    return rows


def _fit_per_target(spark, data_dir, make_fit, targets=TARGETS):
    mom = split_moments(model_frame(spark, data_dir, targets))
    out = []
    for t in targets:
        train, test = mom.get((t, "train")), mom.get((t, "test"))
        if train is None:
            continue
        centre, scale = _train_scale(train)
        out.append((t, train, test, centre, scale, make_fit(train, centre, scale)))
    return out


def ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares per target on the scaled model frame: coefficients and
    training and test R²."""
    rows = []
    for t, train, test, _, _, fit in _fit_per_target(spark, data_dir, lambda m, c, s: lm.ols(m, c, s)):
        rows += _coef_rows(t, fit, train_r2=lm.r2(train, fit), test_r2=lm.r2(test, fit) if test else None)
    return spark.createDataFrame(rows, "target string, term string, coef double, train_r2 double, test_r2 double")


def ridge(spark: SparkSession, data_dir: str, alpha: float = RIDGE_ALPHA) -> DataFrame:
    """Ridge per target on the scaled model frame."""
    rows = []
    for t, train, test, _, _, fit in _fit_per_target(spark, data_dir, lambda m, c, s: lm.ridge(m, alpha, c, s)):
        rows += _coef_rows(t, fit, train_r2=lm.r2(train, fit), test_r2=lm.r2(test, fit) if test else None)
    return spark.createDataFrame(rows, "target string, term string, coef double, train_r2 double, test_r2 double")


def _sparse(spark, data_dir, rho):
    signs = (False, True)
    fits = _fit_per_target(spark, data_dir,
                           lambda m, c, s: [lm.elastic_net(m, SPARSE_ALPHA, rho, positive, c, s) for positive in signs])
    rows = []
    for i, positive in enumerate(signs):
        for t, _, test, _, _, both in fits:
            rows += _coef_rows(t, both[i], positive=positive, test_r2=lm.r2(test, both[i]) if test else None)
    return spark.createDataFrame(
        [(r["target"], r["positive"], r["term"], r["coef"], r["test_r2"]) for r in rows],
        "target string, positive boolean, term string, coef double, test_r2 double")


def lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso per target (alpha 0.01), plain and with non-negative slopes."""
    return _sparse(spark, data_dir, 1.0)


def elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic net per target (alpha 0.01, L1 ratio 0.8), plain and positive."""
    return _sparse(spark, data_dir, ENET_RHO)


IMPORTANCE_EPS = 1e-3


def important_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The intercept and every plain-lasso coefficient above eps in size."""
    coefs = lasso(spark, data_dir).where(~F.col("positive"))
    keep = (F.col("term") == "intercept") | (F.abs("coef") > IMPORTANCE_EPS)
    return coefs.where(keep).select("target", "term", "coef")


def nnls_vs_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-negative slopes against ordinary least squares for target ie."""
    fits = _fit_per_target(spark, data_dir, lambda m, c, s: (lm.ols(m, c, s), lm.nnls(m, c, s)), [MAIN_TARGET])
    rows = []
    for _, _, test, _, _, (o, n) in fits:
        o_r2, n_r2 = lm.r2(test, o), lm.r2(test, n)
        terms = ["intercept"] + FEATURES
        for i, term in enumerate(terms):
            oc = o.intercept if i == 0 else o.coef[i - 1]
            nc = n.intercept if i == 0 else n.coef[i - 1]
            rows.append((term, float(oc), float(nc), o_r2, n_r2))
    return spark.createDataFrame(rows, "term string, ols_coef double, nnls_coef double, ols_test_r2 double, "
                                       "nnls_test_r2 double")


def ols_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard errors, t and p values and model criteria of least squares
    on the training rows."""
    rows = []
    for t, train, _, centre, scale, fit in _fit_per_target(spark, data_dir, lambda m, c, s: lm.ols(m, c, s)):
        n, p = train.n, train.p
        rss = lm.sse(train, fit)
        r2 = lm.r2(train, fit)
        dof = n - p - 1
        mu = (train.mean_x() - centre) / scale
        gz = train.sxx() / np.outer(scale, scale) + n * np.outer(mu, mu)
        aug = np.zeros((p + 1, p + 1))
        aug[0, 0] = n
        aug[0, 1:] = aug[1:, 0] = n * mu
        aug[1:, 1:] = gz
        s2 = rss / dof if dof > 0 else float("nan")
        cov = s2 * np.linalg.inv(aug)
        se = np.sqrt(np.maximum(np.diag(cov), 0.0))
        coefs = np.concatenate([[fit.intercept], fit.coef])
        llf = -n / 2 * (math.log(2 * math.pi) + math.log(rss / n) + 1)
        adj = 1 - (1 - r2) * (n - 1) / dof if r2 is not None and dof > 0 else None
        f = (r2 / p) / ((1 - r2) / dof) if r2 is not None and dof > 0 and r2 < 1 else None
        aic = -2 * llf + 2 * (p + 1)
        bic = -2 * llf + math.log(n) * (p + 1)
        for i, term in enumerate(["intercept"] + FEATURES):
            tv = coefs[i] / se[i] if se[i] > 0 else float("nan")
            rows.append((t, term, float(coefs[i]), float(se[i]), float(tv), float(t_two_sided_p(tv, dof)),
                         adj, f, aic, bic))
    return spark.createDataFrame(rows, "target string, term string, coef double, se double, t double, "
                                       "p_value double, adj_r2 double, f double, aic double, bic double")


DUMMY_QUANTILE = 0.6


def dummy_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constant predictors per target: training mean, median, 0.6 quantile and 0."""
    frame = model_frame(spark, data_dir)
    mom = split_moments(frame)
    q = exact_percentiles(frame.where(F.col("split") == "train"), ["target"], "label", [0.5, DUMMY_QUANTILE],
                          ["median", "q60"]).collect()
    quant = {r["target"]: (r["median"], r["q60"]) for r in q}
    rows = []
    for t in TARGETS:
        train, test = mom.get((t, "train")), mom.get((t, "test"))
        if train is None:
            continue
        med, q60 = quant[t]
        for name, value in [("mean", train.mean_y()), ("median", med), ("0.6_quantile", q60), ("constant", 0.0)]:
            fit = lm.constant_fit(value, train.p)
            rows.append((t, name, float(value), lm.r2(train, fit), lm.r2(test, fit) if test else None))
    return spark.createDataFrame(rows, "target string, strategy string, prediction double, train_r2 double, "
                                       "test_r2 double")


def regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE and R² of the ridge predictions on the test rows, per target."""
    rows = []
    fits = _fit_per_target(spark, data_dir, lambda m, c, s: lm.ridge(m, RIDGE_ALPHA, c, s))
    for t, _, test, _, _, fit in fits:
        if test is None:
            continue
        m = lm.mse(test, fit)
        rows.append((t, int(test.n), m, math.sqrt(m), lm.r2(test, fit)))
    return spark.createDataFrame(rows, "target string, n long, mse double, rmse double, r2 double")


def residual_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test building: ridge prediction for ie, its error and relative error."""
    frame = model_frame(spark, data_dir, [MAIN_TARGET])
    mom = split_moments(frame)
    train = mom[(MAIN_TARGET, "train")]
    centre, scale = train.scale()
    fit = lm.ridge(train, RIDGE_ALPHA, centre, scale)
    test = frame.where(F.col("split") == "test")
    pred = lm.prediction(fit, FEATURES)
    out = test.select(ID, F.col("label").alias("actual"), pred.alias("predicted"))
    err = F.col("predicted") - F.col("actual")
    return out.select(ID, "actual", "predicted", err.alias("err"),
                      F.when(F.col("actual") != 0, err / F.col("actual")).alias("rel"))


def ridge_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge coefficients and hold-out MSE over 50 penalties, with and
    without intercept; the lowest error wins."""
    mom = split_moments(model_frame(spark, data_dir, [MAIN_TARGET]))
    train, test = mom[(MAIN_TARGET, "train")], mom[(MAIN_TARGET, "test")]
    centre, scale = train.scale()
    rows = []
    for intercept in (True, False):
        block = []
        for step, alpha in enumerate(RIDGE_GRID):
            fit = lm.ridge(train, float(alpha), centre, scale, intercept)
            block.append([intercept, step, float(alpha), [float(c) for c in fit.coef], lm.mse(test, fit)])
        best = min(range(len(block)), key=lambda i: (block[i][4], block[i][2]))
        rows += [tuple(b + [i == best]) for i, b in enumerate(block)]
    return spark.createDataFrame(rows, "fit_intercept boolean, step int, alpha double, coefs array<double>, "
                                       "test_mse double, best boolean")


def ridge_loo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-out error of ridge on the training rows for each penalty.

    The refit without one row is exact through the hat-matrix identity
    e_loo = e / (1 - h): per penalty one small matrix is broadcast and each
    training row yields its leverage and residual in a single pass.
    """
    frame = model_frame(spark, data_dir, [MAIN_TARGET])
    train_rows = frame.where(F.col("split") == "train")
    train = lm.grouped_moments(train_rows, [], VARS)[()]
    centre, scale = train.scale()
    p = train.p
    mu = (train.mean_x() - centre) / scale
    aug = np.zeros((p + 1, p + 1))
    aug[0, 0] = train.n
    aug[0, 1:] = aug[1:, 0] = train.n * mu
    aug[1:, 1:] = train.sxx() / np.outer(scale, scale) + train.n * np.outer(mu, mu)
    grid = []
    for step, alpha in enumerate(RIDGE_GRID):
        fit = lm.ridge(train, float(alpha), centre, scale)
        pen = np.eye(p + 1) * alpha
        pen[0, 0] = 0.0
        inv = np.linalg.inv(aug + pen)
        grid.append((step, float(alpha), [float(fit.intercept)] + [float(c) for c in fit.coef],
                     [float(v) for v in inv.ravel()]))
    grid_df = spark.createDataFrame(grid, "step int, alpha double, beta array<double>, inv array<double>")
    z = [F.lit(1.0)] + [(F.col(f) - F.lit(float(c))) / F.lit(float(s)) for f, c, s in zip(FEATURES, centre, scale)]
    scaled = train_rows.select("label", *[zc.alias(f"_z{i}") for i, zc in enumerate(z)])
    both = scaled.crossJoin(F.broadcast(grid_df))
    zs = [F.col(f"_z{i}") for i in range(p + 1)]
    fitted = sum((zs[i] * F.col("beta")[i] for i in range(p + 1)), F.lit(0.0))
    lev = sum((zs[i] * zs[j] * F.col("inv")[i * (p + 1) + j] for i in range(p + 1) for j in range(p + 1)),
              F.lit(0.0))
    loo = (F.col("label") - fitted) / (F.lit(1.0) - lev)
    per = both.groupBy("step", "alpha").agg(F.avg(loo * loo).alias("loo_mse"))
    best = per.agg(F.min_by(F.struct("loo_mse", "alpha"), F.struct("loo_mse", "alpha")).alias("_b"))
    return (per.crossJoin(F.broadcast(best))
            .select("step", "alpha", "loo_mse", (F.col("alpha") == F.col("_b.alpha")).alias("best")))


PATH_STEPS = 100
PATH_RATIO = 0.005


def path_grid(train: lm.Moments, rho: float, centre, scale, intercept: bool) -> np.ndarray:
    amax = lm.lasso_alpha_max(train, rho, centre, scale, intercept)
    return lm.log_grid(amax, amax * PATH_RATIO, PATH_STEPS)


def regularization_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso and elastic-net coefficient paths without intercept, plain and
    positive, over 100 penalties from the largest useful one down."""
    train = lm.grouped_moments(model_frame(spark, data_dir, [MAIN_TARGET]).where(F.col("split") == "train"),
                               [], VARS)[()]
    centre, scale = train.scale()
    rows = []
    for model, rho in (("lasso", 1.0), ("elastic_net", ENET_RHO)):
        alphas = path_grid(train, rho, centre, scale, intercept=False)
        for positive in (False, True):
            start = None
            for step, alpha in enumerate(alphas):
                fit = lm.elastic_net(train, float(alpha), rho, positive, centre, scale, intercept=False, start=start)
                start = fit.coef
                rows.append((model, positive, step, float(alpha), [float(c) for c in fit.coef]))
    return spark.createDataFrame(rows, "model string, positive boolean, step int, alpha double, coefs array<double>")


def fold_moments(frame: DataFrame, k: int, groups: list[str] = ()) -> dict:
    """Moments per (groups..., fold) of contiguous id-ordered folds."""
    folded = contiguous_folds(frame, ID, k, groups)
    return lm.grouped_moments(folded, [*groups, "fold"], VARS)


def cv_scores(parts: list[lm.Moments], make_fit, scale_from=None) -> list[tuple[lm.Fit, lm.Moments]]:
    """For each held-out part: the fit on the other parts and the part."""
    whole = lm.total(parts)
    out = []
    for part in parts:
        rest = whole - part
        out.append((make_fit(rest), part))
    return out


def _folds_list(moms: dict, k: int, prefix: tuple = ()) -> list[lm.Moments]:
    return [moms[prefix + (i,)] for i in range(k) if prefix + (i,) in moms]


def _pop_std(values):
    return float(np.std(np.array(values, dtype=float))) if values else None


def cross_val_score(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """R² of least squares on each of three contiguous folds of the ie model
    frame (both splits, raw features), with mean and population std."""
    frame = model_frame(spark, data_dir, [MAIN_TARGET]).drop("split")
    parts = _folds_list(fold_moments(frame, k), k)
    scores = [lm.r2(part, fit) for fit, part in cv_scores(parts, lambda m: lm.ols(m))]
    rows = [(str(i), s) for i, s in enumerate(scores)]
    rows += [("mean", float(np.mean(scores))), ("std", _pop_std(scores))]
    return spark.createDataFrame(rows, "fold string, r2 double")


def cross_val_predict(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Out-of-fold least-squares prediction for every ie model-frame row."""
    frame = model_frame(spark, data_dir, [MAIN_TARGET]).drop("split")
    folded = contiguous_folds(frame, ID, k)
    moms = lm.grouped_moments(folded, ["fold"], VARS)
    parts = {f[0]: m for f, m in moms.items()}
    whole = lm.total(list(parts.values()))
    coef_rows = []
    for fold, part in parts.items():
        b0, c = lm.ols(whole - part).raw()
        coef_rows.append((int(fold), float(b0), [float(v) for v in c]))
    coefs = spark.createDataFrame(coef_rows, "fold int, _b0 double, _c array<double>")
    joined = folded.join(F.broadcast(coefs), "fold")
    pred = F.col("_b0")
    for i, f in enumerate(FEATURES):
        pred = pred + F.col(f) * F.col("_c")[i]
    return joined.select(ID, "fold", F.col("label").alias("actual"), pred.alias("predicted"))


def grid_search_of(train_folds: list[lm.Moments], test: lm.Moments, centre, scale, alphas,
                   all_folds3: list[lm.Moments] | None = None):
    """Cross-validated R² of ridge for each penalty; the best refit."""
    table = []
    for step, alpha in enumerate(alphas):
        scores = [lm.r2(part, fit) for fit, part in
                  cv_scores(train_folds, lambda m, a=alpha: lm.ridge(m, float(a), centre, scale))]
        table.append([step, float(alpha), float(np.mean(scores)), _pop_std(scores)])
    means = [r[2] for r in table]
    for r in table:
        r.append(1 + sum(1 for m in means if m > r[2]))
    best = min(table, key=lambda r: (r[4], r[1]))
    train = lm.total(train_folds)
    fit = lm.ridge(train, best[1], centre, scale)
    extra = {"train_r2": lm.r2(train, fit), "test_r2": lm.r2(test, fit) if test else None}
    if all_folds3:
        cv3 = [lm.r2(part, f) for f, part in
               cv_scores(all_folds3, lambda m: lm.ridge(m, best[1], centre, scale))]
        extra["cv3_r2"] = float(np.mean(cv3))
    return table, best, extra


def _search_inputs(spark, data_dir, targets, k_train=10, k_all=3):
    frame = model_frame(spark, data_dir, targets)
    train_rows = frame.where(F.col("split") == "train")
    tr = fold_moments(train_rows, k_train, ["target"])
    al = fold_moments(frame.drop("split"), k_all, ["target"])
    te = lm.grouped_moments(frame.where(F.col("split") == "test"), ["target"], VARS)
    return tr, al, te


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold ridge penalty search on the scaled ie training rows."""
    tr, al, te = _search_inputs(spark, data_dir, [MAIN_TARGET])
    folds = _folds_list(tr, 10, (MAIN_TARGET,))
    centre, scale = lm.total(folds).scale()
    table, best, extra = grid_search_of(folds, te.get((MAIN_TARGET,)), centre, scale, RIDGE_GRID,
                                        _folds_list(al, 3, (MAIN_TARGET,)))
    rows = [tuple(r) + (extra["train_r2"], extra["test_r2"], extra["cv3_r2"]) for r in table]
    return spark.createDataFrame(rows, "step int, alpha double, mean_r2 double, std_r2 double, rank int, "
                                       "train_r2 double, test_r2 double, cv3_r2 double")


def _round3(v):
    return None if v is None else float(np.round(v, 3))


def multi_target_search(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """The ridge grid search for each target; one score-log row per target is
    appended to ``log_path`` or a new job folder."""
    tr, _, te = _search_inputs(spark, data_dir, TARGETS)
    rows = []
    for t in TARGETS:
        folds = _folds_list(tr, 10, (t,))
        if len(folds) < 2:
            continue
        centre, scale = lm.total(folds).scale()
        _, best, extra = grid_search_of(folds, te.get((t,)), centre, scale, RIDGE_GRID)
        rows.append((t, best[1], _round3(best[2]), _round3(extra["train_r2"]), _round3(extra["test_r2"])))
    out = spark.createDataFrame(rows, "target string, alpha double, mean_r2 double, train_r2 double, test_r2 double")
    log = ridge_log_rows(out, "multi_target_search", F.create_map(F.lit("alpha"), F.col("alpha").cast("string")))
    log.write.mode("append").parquet(log_path or job_folder(spark, "search-log"))
    return out


# Elastic-net grid: 100 penalties evenly spaced in log10 from 1e-5 to 1e5, and 99 L1 ratios.
NET_ALPHAS = np.logspace(-5, 5, 100)
NET_RATIOS = np.arange(1, 100) / 100


def elastic_net_grid_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten-fold R² of the elastic net for ie on raw features, for all 9,900
    pairs of penalty and L1 ratio, and the test R² of the best pair refitted."""
    frame = model_frame(spark, data_dir, [MAIN_TARGET])
    parts = _folds_list(fold_moments(frame.where(F.col("split") == "train"), k), k)
    test = lm.grouped_moments(frame.where(F.col("split") == "test"), [], VARS).get(())
    alphas, ratios = (g.ravel() for g in np.meshgrid(NET_ALPHAS, NET_RATIOS, indexing="ij"))
    train = lm.total(parts)
    scores = np.stack([lm.r2_many(part, train - part, lm.elastic_net_many(train - part, alphas, ratios))
                       for part in parts])
    mean, std = scores.mean(0), scores.std(0)
    best = int(np.argmax(mean))
    test_r2 = lm.r2(test, lm.elastic_net(train, float(alphas[best]), float(ratios[best]))) if test else None
    rows = [(i // len(NET_RATIOS), i % len(NET_RATIOS), float(alphas[i]), float(ratios[i]), float(mean[i]), float(std[i]),
             i == best, test_r2) for i in range(len(alphas))]
    return spark.createDataFrame(rows, "alpha_step int, l1_step int, alpha double, l1_ratio double, mean_r2 double, "
                                       "std_r2 double, best boolean, test_r2 double")


def tuned_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search for ie on raw and on scaled features, the winner checked
    again on five folds of the same training rows."""
    frame = model_frame(spark, data_dir, [MAIN_TARGET])
    train_rows = frame.where(F.col("split") == "train")
    f10 = _folds_list(fold_moments(train_rows, 10), 10)
    f5 = _folds_list(fold_moments(train_rows, 5), 5)
    test = lm.grouped_moments(frame.where(F.col("split") == "test"), [], VARS)[()]
    rows = []
    for scaled in (True, False):
        centre, scale = lm.total(f10).scale() if scaled else lm.unit_scale(f10[0])
        _, best, extra = grid_search_of(f10, test, centre, scale, RIDGE_GRID)
        recheck = [lm.r2(part, f) for f, part in
                   cv_scores(f5, lambda m: lm.ridge(m, best[1], centre, scale))]
        rows.append((scaled, best[1], best[2], extra["test_r2"], float(np.mean(recheck))))
    return spark.createDataFrame(rows, "scaled boolean, alpha double, mean_r2 double, test_r2 double, recheck double")


SEEDS = 100
SEED_TEST_FRACTION = 0.3


def seed_stability(spark: SparkSession, data_dir: str, seeds: int = SEEDS) -> DataFrame:
    """Test R² of least squares for ie over 100 seeded splits, with mean and
    population std.  Each task adds up the splits of its rows, so no row is
    copied per seed."""
    frame = long_frame(ml_table_of(load_clean(spark, data_dir)), [MAIN_TARGET])
    rows = materialize(frame.select(F.col("target").alias("dataset"), ID, *FEATURES, "label"))
    found = score_splits(rows, dataset_info(rows), ID, ["label"], range(seeds), [SEED_TEST_FRACTION], numeric_features,
                         {"ols": least_squares})
    by_seed = {r.seed: r.test_r2 for r in found.select("seed", "test_r2").collect()}
    scores = [by_seed[s] for s in range(seeds)]
    rows = [(str(s), v) for s, v in enumerate(scores)]
    rows += [("mean", float(np.mean(scores))), ("std", _pop_std(scores))]
    return spark.createDataFrame(rows, "seed string, test_r2 double")


def _cv_mse(folds: list[lm.Moments], make_fit) -> float:
    return float(np.mean([lm.mse(part, fit) for fit, part in cv_scores(folds, make_fit)]))


def _path_mses(folds: list[lm.Moments], alphas, rho: float, centre, scale) -> list[float]:
    """Fold-mean held-out MSE at each penalty, each fold's path warm-started
    from the previous (larger) penalty."""
    whole = lm.total(folds)
    per_fold = []
    for part in folds:
        rest = whole - part
        start, errs = None, []
        for alpha in alphas:
            fit = lm.elastic_net(rest, float(alpha), rho, False, centre, scale, start=start)
            start = fit.coef
            errs.append(lm.mse(part, fit))
        per_fold.append(errs)
    return [float(v) for v in np.mean(np.array(per_fold), axis=0)]


def _lasso_cv_variant(folds, test, scaled: bool, rho: float = 1.0):
    train = lm.total(folds)
    centre, scale = train.scale() if scaled else lm.unit_scale(train)
    alphas = path_grid(train, rho, centre, scale, intercept=False)
    mses = _path_mses(folds, alphas, rho, centre, scale)
    best = min(range(len(alphas)), key=lambda i: (mses[i], -alphas[i]))
    refit = lm.elastic_net(train, float(alphas[best]), rho, False, centre, scale)
    return alphas, mses, best, (lm.r2(test, refit) if test else None), refit


def lasso_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso penalty chosen by fold MSE: 10 folds on raw features, 20 on
    scaled ones, refit at the best penalty."""
    frame = model_frame(spark, data_dir, [MAIN_TARGET])
    train_rows = frame.where(F.col("split") == "train")
    test = lm.grouped_moments(frame.where(F.col("split") == "test"), [], VARS)[()]
    rows = []
    for scaled, k in ((False, 10), (True, 20)):
        folds = _folds_list(fold_moments(train_rows, k), k)
        alphas, mses, best, test_r2, _ = _lasso_cv_variant(folds, test, scaled)
        rows += [(scaled, i, float(a), m, i == best, test_r2) for i, (a, m) in enumerate(zip(alphas, mses))]
    return spark.createDataFrame(rows, "scaled boolean, step int, alpha double, mse double, best boolean, "
                                       "test_r2 double")


ENET_RHOS = [0.5, 0.7, 0.8, 0.85, 0.9, 0.95]


def elastic_net_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold choice of penalty and L1 ratio for the elastic net."""
    frame = model_frame(spark, data_dir, [MAIN_TARGET])
    folds = _folds_list(fold_moments(frame.where(F.col("split") == "train"), 10), 10)
    best_rows = []
    for rho in ENET_RHOS:
        alphas, mses, best, _, _ = _lasso_cv_variant(folds, None, True, rho)
        best_rows.append([rho, float(alphas[best]), mses[best]])
    chosen = min(range(len(best_rows)), key=lambda i: (best_rows[i][2], best_rows[i][0]))
    rows = [tuple(r) + (i == chosen,) for i, r in enumerate(best_rows)]
    return spark.createDataFrame(rows, "rho double, best_alpha double, mse double, chosen boolean")


def lasso_information_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """AIC and BIC along the scaled lasso path for ie, with the noise
    variance taken from the full least-squares fit; the alpha minimising
    each criterion is marked."""
    frame = model_frame(spark, data_dir, [MAIN_TARGET])
    train = lm.grouped_moments(frame.where(F.col("split") == "train"), [], VARS)[()]
    centre, scale = train.scale()
    n, p = train.n, train.p
    sigma2 = lm.sse(train, lm.ols(train, centre, scale)) / (n - p - 1)
    rows = []
    start = None
    for step, alpha in enumerate(path_grid(train, 1.0, centre, scale, intercept=True)):
        fit = lm.elastic_net(train, float(alpha), 1.0, False, centre, scale, start=start)
        start = fit.coef
        rss = lm.sse(train, fit)
        df = int(np.sum(np.abs(fit.coef) > 0))
        base = n * math.log(2 * math.pi * sigma2) + rss / sigma2
        rows.append([step, float(alpha), df, rss, base + 2 * df, base + math.log(n) * df])
    best_aic = min(range(len(rows)), key=lambda i: (rows[i][4], -rows[i][1]))
    best_bic = min(range(len(rows)), key=lambda i: (rows[i][5], -rows[i][1]))
    out = [tuple(r) + (i == best_aic, i == best_bic) for i, r in enumerate(rows)]
    return spark.createDataFrame(out, "step int, alpha double, df int, rss double, aic double, bic double, "
                                      "best_aic boolean, best_bic boolean")


def lars_breakpoints(train: lm.Moments, centre, scale) -> list[float]:
    """Penalties at which the lasso active set changes (least-angle path),
    from the largest down to the least-squares end."""
    gram, rhs = lm._scaled_system(train, centre, scale, True)
    n = train.n
    g, c = gram / n, rhs / n
    p = len(c)
    w = np.zeros(p)
    active: list[int] = []
    signs = np.zeros(p)
    corr = c - g @ w
    lam = float(np.max(np.abs(corr)))
    points = [lam]
    active.append(int(np.argmax(np.abs(corr))))
    signs[active[0]] = np.sign(corr[active[0]])
    left = None  # the feature that the last step dropped, still at the same correlation
    for _ in range(4 * p):
        idx = np.array(active)
        direction = np.zeros(p)
        direction[idx] = np.linalg.solve(g[np.ix_(idx, idx)], signs[idx])
        a = g @ direction
        best_gamma, event = lam, None
        for j in range(p):
            if j in active:
                continue
            for s in (1.0, -1.0):
                if j == left and s == signs[j]:
                    continue
                den = s - a[j] if s == 1.0 else -1.0 - a[j]
                num = (lam - corr[j]) if s == 1.0 else (lam + corr[j])
                if abs(den) > 1e-15:
                    gamma = num / (1.0 - a[j]) if s == 1.0 else num / (1.0 + a[j])
                    if 1e-15 < gamma < best_gamma:
                        best_gamma, event = gamma, ("add", j)
        for j in active:
            if direction[j] != 0:
                gamma = -w[j] / direction[j]
                if 1e-15 < gamma < best_gamma:
                    best_gamma, event = gamma, ("drop", j)
        w = w + best_gamma * direction
        corr = c - g @ w
        lam = lam - best_gamma
        if lam <= 1e-12 or event is None:
            points.append(0.0)
            break
        points.append(lam)
        kind, j = event
        left = j if kind == "drop" else None
        if kind == "add":
            active.append(j)
            signs[j] = np.sign(corr[j])
        else:
            active.remove(j)
            w[j] = 0.0
    return points


def lasso_lars_cv(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Twenty-fold choice of the lasso penalty among the breakpoints of the
    least-angle path of the scaled ie training rows."""
    frame = model_frame(spark, data_dir, [MAIN_TARGET])
    folds = _folds_list(fold_moments(frame.where(F.col("split") == "train"), k), k)
    train = lm.total(folds)
    centre, scale = train.scale()
    alphas = [a for a in lars_breakpoints(train, centre, scale) if a > 0]
    mses = _path_mses(folds, alphas, 1.0, centre, scale)
    best = min(range(len(alphas)), key=lambda i: (mses[i], -alphas[i]))
    rows = [(i, float(a), m, i == best) for i, (a, m) in enumerate(zip(alphas, mses))]
    return spark.createDataFrame(rows, "step int, alpha double, mse double, best boolean")


def lasso_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the information-criteria alpha (itself the mean of the AIC and
    BIC choices), the 20-fold scaled lasso CV alpha and the least-angle CV alpha."""
    criteria = lasso_information_criteria(spark, data_dir)
    ic = float(np.mean([criteria.where(best).first()["alpha"] for best in ("best_aic", "best_bic")]))
    cv = lasso_cv(spark, data_dir).where("scaled and best").select("alpha").first()["alpha"]
    lars = lasso_lars_cv(spark, data_dir).where("best").select("alpha").first()["alpha"]
    return spark.createDataFrame([(ic, cv, lars, float(np.mean([ic, cv, lars])))],
                                 "ic_alpha double, cv_alpha double, lars_alpha double, consensus double")


METRIC_FOLDS = 5
EPS = 2.220446e-16
METRICS = ["explained_variance", "max_error", "mae", "mse", "rmse", "msle", "median_ae", "r2",
           "poisson_deviance", "gamma_deviance", "mape"]


def metric_suite(spark: SparkSession, data_dir: str, k: int = METRIC_FOLDS) -> DataFrame:
    """Eleven regression metrics of ridge per fold and side, refitting the
    scaling on each fold's training part, with their mean and sample std.

    Fits come from fold statistics; every training row is then scored by
    all k fits at once (a row and the k coefficient sets), and the metrics
    are grouped aggregations over (fold, side)."""
    frame = model_frame(spark, data_dir, [MAIN_TARGET]).where(F.col("split") == "train").drop("split")
    folded = materialize(contiguous_folds(frame, ID, k))
    moms = lm.grouped_moments(folded, ["fold"], VARS)
    whole = lm.total(list(moms.values()))
    fits = []
    for (fold,), part in moms.items():
        rest = whole - part
        b0, c = lm.ridge(rest, RIDGE_ALPHA, *rest.scale()).raw()
        fits.append((int(fold), float(b0), [float(v) for v in c]))
    coefs = spark.createDataFrame(fits, "fit int, _b0 double, _c array<double>")
    scored = folded.crossJoin(F.broadcast(coefs))
    pred = F.col("_b0")
    for i, f in enumerate(FEATURES):
        pred = pred + F.col(f) * F.col("_c")[i]
    rows = scored.select(F.col("fit").alias("fold"),
                         F.when(F.col("fold") == F.col("fit"), "test").otherwise("train").alias("side"),
                         F.col("label").alias("y"), pred.alias("p"))
    rows = rows.withColumn("err", F.col("y") - F.col("p"))
    y, p, err = F.col("y"), F.col("p"), F.col("err")
    agg = rows.groupBy("fold", "side").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("err").alias("_verr"), F.var_pop("y").alias("_vy"),
        F.max(F.abs(err)).alias("max_error"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
        F.min(F.least(y, p)).alias("_min_yp"), F.min(y).alias("_min_y"), F.min(p).alias("_min_p"),
        F.avg(F.pow(F.log1p(y) - F.log1p(p), 2)).alias("_msle"),
        F.avg(2 * (F.when(y > 0, y * F.log(F.try_divide(y, p))).otherwise(0.0) - y + p)).alias("_pois"),
        F.avg(2 * (F.log(F.try_divide(p, y)) + F.try_divide(y, p) - 1)).alias("_gamma"),
        F.avg(F.abs(err) / F.greatest(F.abs(y), F.lit(EPS))).alias("mape"))
    med = exact_percentiles(rows.select("fold", "side", F.abs(err).alias("ae")), ["fold", "side"], "ae", [0.5],
                            ["median_ae"])
    wide = agg.join(med, ["fold", "side"]).select(
        "fold", "side",
        (1 - F.try_divide(F.col("_verr"), F.col("_vy"))).alias("explained_variance"), "max_error", "mae", "mse",
        F.sqrt("mse").alias("rmse"), F.when(F.col("_min_yp") >= 0, F.col("_msle")).alias("msle"), "median_ae",
        (1 - F.try_divide(F.col("mse"), F.col("_vy"))).alias("r2"),
        F.when(F.col("_min_p") > 0, F.col("_pois")).alias("poisson_deviance"),
        F.when((F.col("_min_p") > 0) & (F.col("_min_y") > 0), F.col("_gamma")).alias("gamma_deviance"), "mape")
    parts = ", ".join(f"'{m}', {m}" for m in METRICS)
    long = wide.select(F.col("fold").cast("string").alias("fold"), "side",
                       F.expr(f"stack({len(METRICS)}, {parts}) as (metric, value)"))
    summary = long.groupBy("side", "metric").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"))
    summary = summary.select("side", "metric", F.expr("stack(2, 'mean', mean, 'std', std) as (fold, value)"))
    return long.unionByName(summary.select("fold", "side", "metric", "value"))


PERMUTATION_REPEATS = 10


def permutation_importance(spark: SparkSession, data_dir: str, repeats: int = PERMUTATION_REPEATS) -> DataFrame:
    """Drop in test R² of the ridge fit for ie when one feature's values are
    permuted by a seeded hash order, over 10 repeats.

    The permutation pairs the row at position p in id order with the row at
    position p in hash order: two ranks and one equi-join on (repeat,
    position), no collection of the test rows anywhere."""
    frame = model_frame(spark, data_dir, [MAIN_TARGET])
    mom = split_moments(frame)
    train, test_m = mom[(MAIN_TARGET, "train")], mom[(MAIN_TARGET, "test")]
    fit = lm.ridge(train, RIDGE_ALPHA, *train.scale())
    base = lm.r2(test_m, fit)
    b0, c = fit.raw()
    test = frame.where(F.col("split") == "test").drop("split", "target")
    reps = spark.range(repeats).select(F.col("id").cast("int").alias("repeat"))
    both = test.crossJoin(F.broadcast(reps))
    id_rank = running_rank(both, ["repeat"], [ID], squash=False).select(
        "repeat", F.col("_before").alias("pos"), ID, "label", *FEATURES)
    h_rank = hash_rank(both, ID, F.col("repeat").cast("string"), ["repeat"]).select(
        "repeat", F.col("_pos").alias("pos"), *[F.col(f).alias(f"_src_{f}") for f in FEATURES])
    paired = id_rank.join(h_rank, ["repeat", "pos"])
    pred = F.lit(float(b0))
    for f, w in zip(FEATURES, c):
        pred = pred + F.col(f) * F.lit(float(w))
    resid = F.col("label") - pred
    aggs = [F.avg("label").alias("_my"), F.var_pop("label").alias("_vy"), F.count(F.lit(1)).alias("_n")]
    for f, w in zip(FEATURES, c):
        r_f = resid - F.lit(float(w)) * (F.col(f"_src_{f}") - F.col(f))
        aggs.append(F.avg(r_f * r_f).alias(f"_mse_{f}"))
    per_rep = paired.groupBy("repeat").agg(*aggs)
    parts = ", ".join(f"'{f}', 1 - _mse_{f} / _vy" for f in FEATURES)
    long = per_rep.select("repeat", F.expr(f"stack({len(FEATURES)}, {parts}) as (feature, r2)"))
    drops = long.select("feature", (F.lit(base) - F.col("r2")).alias("drop"))
    return drops.groupBy("feature").agg(F.avg("drop").alias("mean_drop"), F.stddev_pop("drop").alias("std_drop"))


PD_POINTS = 20
PD_CURVES = 50


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial dependence of the ridge fit for ie on each scaled feature over
    a 20-point percentile grid: the mean curve and 50 single-building
    curves, each centred on its first point.  The model is linear, so a
    curve moves by coef * (g - g_0) whatever the other features are; the
    grid comes from exact percentiles of the training rows."""
    frame = model_frame(spark, data_dir, [MAIN_TARGET])
    mom = split_moments(frame)
    train = mom[(MAIN_TARGET, "train")]
    centre, scale = train.scale()
    fit = lm.ridge(train, RIDGE_ALPHA, centre, scale)
    rows = frame.where(F.col("split") == "train")
    entries = [F.struct(F.lit(f).alias("feature"),
                        ((F.col(f) - F.lit(float(m))) / F.lit(float(s))).alias("value"))
               for f, m, s in zip(FEATURES, centre, scale)]
    long = rows.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
    q = exact_percentiles(long, ["feature"], "value", [0.05, 0.95], ["_p5", "_p95"])
    coefs = spark.createDataFrame([(f, float(w)) for f, w in zip(FEATURES, fit.coef)], "feature string, _w double")
    ranked = hash_rank(rows.select(ID), ID, str(SPLIT_SEED))
    curves = (ranked.where(F.col("_pos") < PD_CURVES).select(F.col(ID).cast("string").alias("curve"))
              .unionByName(spark.createDataFrame([("mean",)], "curve string")))
    grid = q.join(coefs, "feature").select(
        "feature", "_w", F.posexplode(F.sequence(F.lit(0), F.lit(PD_POINTS - 1))).alias("_i", "point"),
        "_p5", "_p95")
    grid = grid.select("feature", "_w", F.col("point").cast("int"),
                       (F.col("_p5") + (F.col("_p95") - F.col("_p5")) * F.col("point") / (PD_POINTS - 1)).alias("g"),
                       "_p5")
    out = grid.crossJoin(F.broadcast(curves))
    return out.select("feature", "curve", "point", "g", (F.col("_w") * (F.col("g") - F.col("_p5"))).alias("value"))


# C grid of the linear support vector regression: 10 values evenly spaced
# in log from 0.1 to 100.
SVR_C = lm.log_grid(0.1, 100.0, 10)


def linear_svr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epsilon-insensitive linear regression of ie (epsilon 0.1) on the
    scaled model frame for each C of the grid: test R² and the best C."""
    frame = model_frame(spark, data_dir, [MAIN_TARGET])
    mom = split_moments(frame)
    train, test = mom[(MAIN_TARGET, "train")], mom.get((MAIN_TARGET, "test"))
    centre, scale = train.scale()
    z = [(F.col(f) - F.lit(float(c))) / F.lit(float(s)) for f, c, s in zip(FEATURES, centre, scale)]
    rows = materialize(frame.where(F.col("split") == "train").select(F.array(*z).alias("_z"), "label"))
    start = lm.ols(train, centre, scale)
    thetas = svr.fit_grid(rows, "_z", "label", len(FEATURES), SVR_C,
                          np.concatenate([start.coef, [start.intercept]]), math.sqrt(train.syy() / train.n))
    scores = []
    for step, (c, theta) in enumerate(zip(SVR_C, thetas)):
        fit = lm.Fit(float(theta[-1]), theta[:-1], centre, scale)
        scores.append((step, float(c), lm.r2(test, fit) if test else None))
    ranked = [s for s in scores if s[2] is not None]
    best = min(ranked, key=lambda s: (-s[2], s[1]))[0] if ranked else None
    return spark.createDataFrame([(s, c, r, s == best) for s, c, r in scores],
                                 "step int, c double, test_r2 double, best boolean")
