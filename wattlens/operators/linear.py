"""Linear models from sufficient statistics.

Least squares, ridge, lasso, elastic net and non-negative fits of a few
features depend on the rows only through their count, means and centred
cross-product matrix.  Those are computed for every group (target, fold,
split, ...) in one distributed aggregation with map-side combining; the
result is a table of groups x (p + 1)^2 numbers however many rows there
are.  Folds combine by adding and subtracting statistics, so a k-fold
cross-validation over a grid of penalties is one pass over the data plus
small dense solves.  Scores of a fitted model on any subset (SSE, R²) also
follow exactly from that subset's statistics.

Statistics are accumulated around a per-group shift (the group mean from a
first pass), which keeps the centred sums accurate when a feature has a
large offset and a small spread, such as latitude.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Count, mean vector and centred scatter matrix of variables
    (features first, label last)."""
    n: float
    mean: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        if self.n == 0:
            return other
        if other.n == 0:
            return self
        n = self.n + other.n
        d = other.mean - self.mean
        mean = self.mean + d * (other.n / n)
        scatter = self.scatter + other.scatter + np.outer(d, d) * (self.n * other.n / n)
        return Moments(n, mean, scatter)

    def __sub__(self, other: "Moments") -> "Moments":
        n = self.n - other.n
        if n <= 0:
            return Moments(0.0, np.zeros_like(self.mean), np.zeros_like(self.scatter))
        mean = (self.mean * self.n - other.mean * other.n) / n
        d = other.mean - mean
        scatter = self.scatter - other.scatter - np.outer(d, d) * (n * other.n / self.n)
        return Moments(n, mean, scatter)

    @property
    def p(self) -> int:
        return len(self.mean) - 1

    def sxx(self) -> np.ndarray:
        return self.scatter[:-1, :-1]

    def sxy(self) -> np.ndarray:
        return self.scatter[:-1, -1]

    def syy(self) -> float:
        return float(self.scatter[-1, -1])

    def mean_x(self) -> np.ndarray:
        return self.mean[:-1]

    def mean_y(self) -> float:
        return float(self.mean[-1])

    def scale(self) -> tuple[np.ndarray, np.ndarray]:
        """Feature means and population stds (1 for a constant feature)."""
        std = np.sqrt(np.maximum(np.diag(self.sxx()) / self.n, 0.0))
        std = np.where(std == 0, 1.0, std)
        return self.mean_x().copy(), std


def moments_frame(df: DataFrame, groups: Sequence[str], variables: Sequence[str]) -> DataFrame:
    """Per group: count, shift (first-pass mean), shifted sums and cross
    products of ``variables`` as columns ``_n``, ``_m{i}``, ``_s{i}``,
    ``_c{i}_{j}``.  Rows with a NULL in any variable must be filtered
    beforehand.  Both aggregations are partial (map-side combined) and
    their output is a few numbers per group."""
    groups = list(groups)
    variables = list(variables)
    k = len(variables)
    shift = df.groupBy(*groups).agg(*[F.avg(v).alias(f"_m{i}") for i, v in enumerate(variables)])
    joined = df.join(F.broadcast(shift), groups) if groups else df.crossJoin(F.broadcast(shift))
    d = [F.col(v) - F.col(f"_m{i}") for i, v in enumerate(variables)]
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.sum(d[i]).alias(f"_s{i}") for i in range(k)]
    aggs += [F.sum(d[i] * d[j]).alias(f"_c{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.first(f"_m{i}").alias(f"_m{i}") for i in range(k)]
    return joined.groupBy(*groups).agg(*aggs)


def moments_from_row(r, k: int) -> Moments:
    """Moments from one row of ``moments_frame`` (a Row or a mapping)."""
    n = float(r["_n"])
    m = np.array([r[f"_m{i}"] for i in range(k)], dtype=float)
    s = np.array([r[f"_s{i}"] for i in range(k)], dtype=float)
    c = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            c[i, j] = c[j, i] = r[f"_c{i}_{j}"]
    return Moments(n, m + s / n, c - np.outer(s, s) / n)


def grouped_moments(df: DataFrame, groups: Sequence[str], variables: Sequence[str]) -> dict[tuple, Moments]:
    """Moments of ``variables`` for every group of ``df``, as a dictionary
    keyed by the group values (the table is groups x (p + 1)^2 numbers)."""
    k = len(variables)
    rows = moments_frame(df, groups, variables).collect()
    return {tuple(r[g] for g in groups): moments_from_row(r, k) for r in rows}


def total(moments: Sequence[Moments]) -> Moments:
    acc = None
    for m in moments:
        acc = m if acc is None else acc + m
    return acc


@dataclass
class Fit:
    """A linear model in the scaled feature space: prediction =
    intercept + sum(coef * (x - centre) / scale)."""
    intercept: float
    coef: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def raw(self) -> tuple[float, np.ndarray]:
        """(intercept, slopes) on the unscaled features."""
        slopes = self.coef / self.scale
        return float(self.intercept - slopes @ self.centre), slopes


def _scaled_system(train: Moments, centre: np.ndarray, scale: np.ndarray, intercept: bool):
    """Gram matrix and right-hand side of the scaled problem (centred when
    fitting an intercept)."""
    s_outer = np.outer(scale, scale)
    if intercept:
        return train.sxx() / s_outer, train.sxy() / scale
    dx = train.mean_x() - centre
    gram = (train.sxx() + train.n * np.outer(dx, dx)) / s_outer
    rhs = (train.sxy() + train.n * dx * train.mean_y()) / scale
    return gram, rhs


def _finish(train: Moments, w: np.ndarray, centre: np.ndarray, scale: np.ndarray, intercept: bool) -> Fit:
    b = train.mean_y() - w @ ((train.mean_x() - centre) / scale) if intercept else 0.0
    return Fit(float(b), w, centre, scale)


def unit_scale(train: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Identity scaling (raw features)."""
    p = train.p
    return np.zeros(p), np.ones(p)


def ols(train: Moments, centre=None, scale=None, intercept: bool = True) -> Fit:
    """Least squares; the minimum-norm slopes when they are not unique."""
    if centre is None:
        centre, scale = unit_scale(train)
    gram, rhs = _scaled_system(train, centre, scale, intercept)
    w = np.linalg.pinv(gram, rcond=1e-12, hermitian=True) @ rhs
    return _finish(train, w, centre, scale, intercept)


def ridge(train: Moments, alpha: float, centre=None, scale=None, intercept: bool = True) -> Fit:
    """Squared error plus alpha times the squared slope norm (intercept free)."""
    if centre is None:
        centre, scale = unit_scale(train)
    gram, rhs = _scaled_system(train, centre, scale, intercept)
    w = np.linalg.solve(gram + alpha * np.eye(len(rhs)), rhs)
    return _finish(train, w, centre, scale, intercept)


def _exact_on_support(gram, rhs, l1, l2, w, positive):
    """The exact minimiser for the support and signs of ``w`` when it
    satisfies the optimality conditions, else None."""
    p = len(rhs)
    active = [j for j in range(p) if w[j] != 0]
    new = np.zeros(p)
    if active:
        idx = np.array(active)
        signs = np.sign(w[idx])
        try:
            new[idx] = np.linalg.solve(gram[np.ix_(idx, idx)] + l2 * np.eye(len(idx)), rhs[idx] - l1 * signs)
        except np.linalg.LinAlgError:
            return None
        if np.any(np.sign(new[idx]) != signs):
            return None
    grad = rhs - gram @ new - l2 * new
    slack = l1 * (1 + 1e-9) + 1e-15 * max(1.0, float(np.abs(rhs).max()))
    for j in range(p):
        if new[j] == 0 and (grad[j] > slack or (not positive and grad[j] < -slack)):
            return None
    return new


def coordinate_descent(gram: np.ndarray, rhs: np.ndarray, l1: float, l2: float, positive: bool = False,
                       start: np.ndarray | None = None, tol: float = 1e-13, max_sweeps: int = 200000) -> np.ndarray:
    """Minimise w'Gw/2 - r'w + l1 |w|_1 + l2 |w|^2 / 2.

    Cyclic coordinate descent finds the support and signs; every few sweeps
    the optimality conditions are solved exactly on that support, which ends
    the descent as soon as the support is right.
    """
    p = len(rhs)
    w = np.zeros(p) if start is None else start.astype(float).copy()
    g = gram.tolist()
    r = rhs.tolist()
    diag = [g[j][j] for j in range(p)]
    wl = w.tolist()
    for sweep in range(max_sweeps):
        biggest = 0.0
        for j in range(p):
            denom = diag[j] + l2
            if denom <= 0:
                new = 0.0
            else:
                gj = g[j]
                rho = r[j] - sum(gj[k] * wl[k] for k in range(p)) + diag[j] * wl[j]
                if positive:
                    new = max(rho - l1, 0.0) / denom
                elif rho > l1:
                    new = (rho - l1) / denom
                elif rho < -l1:
                    new = (rho + l1) / denom
                else:
                    new = 0.0
            biggest = max(biggest, abs(new - wl[j]))
            wl[j] = new
        if biggest <= tol * max(1.0, max(abs(v) for v in wl)):
            break
        if sweep % 10 == 9:
            exact = _exact_on_support(gram, rhs, l1, l2, np.array(wl), positive)
            if exact is not None:
                return exact
    w = np.array(wl)
    exact = _exact_on_support(gram, rhs, l1, l2, w, positive)
    return w if exact is None else exact


def elastic_net(train: Moments, alpha: float, rho: float = 1.0, positive: bool = False, centre=None, scale=None,
                intercept: bool = True, start: np.ndarray | None = None) -> Fit:
    """||Xw + b - y||^2 / (2n) + alpha rho |w|_1 + alpha (1 - rho) |w|^2 / 2."""
    if centre is None:
        centre, scale = unit_scale(train)
    gram, rhs = _scaled_system(train, centre, scale, intercept)
    w = coordinate_descent(gram / train.n, rhs / train.n, alpha * rho, alpha * (1 - rho), positive, start)
    return _finish(train, w, centre, scale, intercept)


def elastic_net_many(train: Moments, alphas: np.ndarray, rhos: np.ndarray, max_sweeps: int = 20_000) -> np.ndarray:
    """Slopes of the elastic net on raw features (free intercept), one row per
    (alpha, rho) pair.  Coordinate descent moves one slope of all pairs at a
    time; a pair is finished once the optimality conditions, solved exactly
    on its support, hold."""
    gram, rhs = train.sxx() / train.n, train.sxy() / train.n
    l1, l2 = alphas * rhos, alphas * (1 - rhos)
    slopes = np.zeros((len(alphas), train.p))
    left = np.arange(len(alphas))
    for sweep in range(1, max_sweeps + 1):
        w = slopes[left]
        for j in range(train.p):
            pull = rhs[j] - w @ gram[j] + gram[j, j] * w[:, j]
            w[:, j] = np.sign(pull) * np.maximum(np.abs(pull) - l1[left], 0) / (gram[j, j] + l2[left])
        slopes[left] = w
        if sweep & (sweep - 1) == 0 or sweep % 500 == 0:
            exact = [_exact_on_support(gram, rhs, l1[i], l2[i], slopes[i], False) for i in left]
            for i, found in zip(left, exact):
                if found is not None:
                    slopes[i] = found
            left = left[[found is None for found in exact]]
            if not len(left):
                return slopes
    raise RuntimeError(f"{len(left)} of {len(alphas)} elastic nets did not converge in {max_sweeps} sweeps")


def elastic_net_stack(gram: np.ndarray, rhs: np.ndarray, l1: float, l2: float, max_steps: int = 1000) -> np.ndarray:
    """Minimisers of w'Gw/2 - r'w + l1 |w|_1 + l2 |w|^2 / 2, one for each of many (G, r) of equal size.

    An active-set search: where the slopes with a sign are best, the zero
    slope with the steepest descent gets one; then the minimum for these
    signs is solved, and the best point on the way to it is taken, at most
    up to where a slope vanishes.  Every step lowers the objective, so the
    search ends.  A trace of ridge picks one of several minimisers.
    """
    p = rhs.shape[1]
    gram = gram + (l2 + 1e-10) * np.eye(p)
    slopes, signs, left = np.zeros_like(rhs), np.zeros_like(rhs), np.arange(len(rhs))
    slack = 1e-9 * (l1 + np.abs(rhs).max(1, initial=0))
    for _ in range(max_steps):
        g, r, w, s = gram[left], rhs[left], slopes[left], signs[left]
        pull = r - np.einsum("ijk,ik->ij", g, w)
        settled = ((np.abs(pull - l1 * s) <= slack[left][:, None]) | (s == 0)).all(1)
        steepest = np.where(s == 0, np.abs(pull), 0)
        entering, rows = steepest.argmax(1), np.arange(len(left))
        done = settled & (steepest[rows, entering] <= l1 + slack[left])
        enters = settled & ~done
        s[rows[enters], entering[enters]] = np.sign(pull[rows[enters], entering[enters]])
        g, r, w, s, left = (a[~done] for a in (g, r, w, s, left))
        if not len(left):
            return slopes
        active = s != 0
        system = g * active[:, :, None] * active[:, None, :] + np.eye(p) * ~active[:, :, None]
        goal = np.linalg.solve(system, ((r - l1 * s) * active)[:, :, None])[:, :, 0]
        crosses = (w != 0) & (np.sign(goal) != np.sign(w))
        share = np.where(crosses, w / np.where(crosses, w - goal, 1), 1.0)
        stops = np.concatenate([share, np.ones((len(left), 1))], 1)
        points = w[:, None] + stops[:, :, None] * (goal - w)[:, None]
        points[:, np.arange(p), np.arange(p)] *= ~crosses
        value = np.einsum("ikj,ikj->ik", np.einsum("ijl,ikl->ikj", g, points) / 2 - r[:, None], points) + l1 * np.abs(points).sum(2)
        slopes[left] = points[np.arange(len(left)), value.argmin(1)]
        signs[left] = np.sign(slopes[left])
    raise RuntimeError(f"{len(left)} of {len(rhs)} elastic nets did not converge in {max_steps} steps")


def r2_many(data: Moments, train: Moments, slopes: np.ndarray) -> np.ndarray:
    """R² on ``data`` of fits to ``train``, one per row of raw slopes, each with the intercept that suits it."""
    offset = (data.mean_y() - train.mean_y()) - slopes @ (data.mean_x() - train.mean_x())
    spread = data.syy() - 2 * slopes @ data.sxy() + np.einsum("ij,jk,ik->i", slopes, data.sxx(), slopes)
    return 1 - (np.maximum(spread, 0) + data.n * offset ** 2) / data.syy()


def nnls(train: Moments, centre=None, scale=None, intercept: bool = True, tol: float = 1e-12) -> Fit:
    """Least squares with non-negative slopes (active-set method on the
    normal equations)."""
    if centre is None:
        centre, scale = unit_scale(train)
    gram, rhs = _scaled_system(train, centre, scale, intercept)
    p = len(rhs)
    w = np.zeros(p)
    active: list[int] = []
    grad = rhs - gram @ w
    for _ in range(10 * p + 10):
        free = [j for j in range(p) if j not in active]
        if not free or max(grad[j] for j in free) <= tol * max(1.0, np.abs(rhs).max()):
            break
        active.append(max(free, key=lambda j: grad[j]))
        while True:
            s = np.zeros(p)
            idx = np.array(active)
            s[idx] = np.linalg.lstsq(gram[np.ix_(idx, idx)], rhs[idx], rcond=None)[0]
            if np.all(s[idx] > 0):
                w = s
                break
            ratios = [w[j] / (w[j] - s[j]) for j in active if s[j] <= 0]
            step = min(ratios) if ratios else 1.0
            w = w + step * (s - w)
            active = [j for j in active if w[j] > tol]
            w[[j for j in range(p) if j not in active]] = 0.0
        grad = rhs - gram @ w
    return _finish(train, w, centre, scale, intercept)


def sse(data: Moments, fit: Fit) -> float:
    """Sum of squared errors of the fit on the rows summarised by ``data``."""
    b0, c = fit.raw()
    resid_mean = data.mean_y() - c @ data.mean_x() - b0
    spread = data.syy() - 2 * c @ data.sxy() + c @ data.sxx() @ c
    return float(max(spread, 0.0) + data.n * resid_mean ** 2)


def r2(data: Moments, fit: Fit) -> float | None:
    """1 - SSE / SST on the rows summarised by ``data``."""
    sst = data.syy()
    if data.n == 0 or sst <= 0:
        return None
    return 1.0 - sse(data, fit) / sst


def mse(data: Moments, fit: Fit) -> float | None:
    return sse(data, fit) / data.n if data.n else None


def constant_fit(value: float, p: int) -> Fit:
    return Fit(float(value), np.zeros(p), np.zeros(p), np.ones(p))


def prediction(fit: Fit, features: Sequence[str]):
    """Spark column of the fit's prediction from the raw feature columns."""
    b0, c = fit.raw()
    expr = F.lit(float(b0))
    for f, w in zip(features, c):
        expr = expr + F.col(f) * F.lit(float(w))
    return expr


def lasso_alpha_max(train: Moments, rho: float, centre=None, scale=None, intercept: bool = True) -> float:
    """Smallest penalty at which every slope is zero."""
    if centre is None:
        centre, scale = unit_scale(train)
    _, rhs = _scaled_system(train, centre, scale, intercept)
    return float(np.max(np.abs(rhs)) / (train.n * rho))


def log_grid(start: float, stop: float, num: int) -> np.ndarray:
    """``num`` values evenly spaced in log from start to stop inclusive."""
    return np.exp(np.linspace(np.log(start), np.log(stop), num))
