"""Linear epsilon-insensitive regression (linear support vector regression).

For each C of a grid, find w, b minimising

    ||w||^2 / 2 + C * sum_i max(0, |y_i - x_i w - b| - epsilon)

with the intercept b unpenalised.  The loss is not differentiable, so it is
replaced by a version whose corners are rounded over a width delta (zero
inside the tube, quadratic for delta past it, then linear with slope one);
its minimiser is found by Newton's method and delta is shrunk tenfold at a
time, each solution starting the next, until the rounding is far below
the precision of the data.  The rounded objective is within C n delta / 2
of the exact one everywhere, so the last solution is the exact minimiser
to working precision.

Every Newton iteration is one pass over the training rows, shared by all C
values and all trial step lengths of the line search: each partition
reduces its rows with numpy to the losses, gradients and Hessians of every
(C, step) pair, and the partial sums are added across partitions.  The
number of passes depends on the solver's progress, not on the row count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from wattlens.operators.gram import grouped_vector_sums, symmetric

EPSILON = 0.1
STEPS = np.array([1.0, 0.5, 0.25, 0.1, 0.03, 0.01, 0.001, 0.0])
SHRINK = 10.0
FINAL_DELTA = 1e-5
MAX_NEWTON = 30
MAX_PASSES = 400


def _rounded(a: np.ndarray, delta: float):
    """Rounded hinge of the excess a = |r| - epsilon: value, slope and
    curvature."""
    quad = (a > 0) & (a <= delta)
    lin = a > delta
    value = np.where(quad, a * a / (2 * delta), np.where(lin, a - delta / 2, 0.0))
    slope = np.where(quad, a / delta, np.where(lin, 1.0, 0.0))
    curve = np.where(quad, 1.0 / delta, 0.0)
    return value, slope, curve


def loss_terms(z: np.ndarray, y: np.ndarray, thetas: np.ndarray, delta: float, epsilon: float = EPSILON):
    """Data terms of the rounded objective for each parameter row of
    ``thetas`` (slopes, then intercept): loss sums, their gradients and
    Hessians with respect to the parameters, flattened into one vector."""
    zb = np.hstack([z, np.ones((len(z), 1))])
    r = y[:, None] - zb @ thetas.T
    value, slope, curve = _rounded(np.abs(r) - epsilon, delta)
    loss = value.sum(0)
    grad = -(zb.T @ (np.sign(r) * slope)).T
    upper = np.triu_indices(zb.shape[1])
    hess = np.stack([(zb.T @ (zb * curve[:, [g]]))[upper] for g in range(thetas.shape[0])])
    return np.concatenate([loss, grad.ravel(), hess.ravel()])


def _objective_parts(rows: DataFrame, features: str, label: str, thetas: np.ndarray, delta: float, epsilon: float):
    q = thetas.shape[1]
    g = thetas.shape[0]

    def reduce(_, part: pd.DataFrame):
        z = np.vstack(part[features].to_numpy()).astype(float)
        return loss_terms(z, part[label].to_numpy(dtype=float), thetas, delta, epsilon)

    return split_terms(grouped_vector_sums(rows, [], [features, label], reduce, g * (1 + q + q * (q + 1) // 2))[()],
                       g, q)


def split_terms(total: np.ndarray, g: int, q: int):
    """(loss sums, gradients, Hessians) of g parameter rows of length q from
    the flat vector made by ``loss_terms``."""
    loss = total[:g]
    grad = total[g:g + g * q].reshape(g, q)
    halves = total[g + g * q:].reshape(g, -1)
    return loss, grad, np.stack([symmetric(h, q) for h in halves])


def fit_grid(rows: DataFrame, features: str, label: str, p: int, cs, start: np.ndarray, scale_y: float,
             epsilon: float = EPSILON) -> np.ndarray:
    """Minimisers (one row of slopes then intercept per C) for training rows
    holding an array column ``features`` of p values and a ``label``;
    ``start`` is a starting point (slopes then intercept) and ``scale_y``
    the spread of the label, which sets the first rounding width."""
    return solve_grid(lambda thetas, delta: _objective_parts(rows, features, label, thetas, delta, epsilon),
                      p, cs, start, scale_y, epsilon)


def solve_grid(evaluate, p: int, cs, start: np.ndarray, scale_y: float, epsilon: float = EPSILON) -> np.ndarray:
    """The Newton continuation behind ``fit_grid``; ``evaluate(thetas,
    delta)`` returns the data terms (loss sums, gradients, Hessians) of
    every parameter row."""
    cs = np.asarray(cs, dtype=float)
    n_c, q = len(cs), p + 1
    theta = np.tile(np.asarray(start, dtype=float), (n_c, 1))
    direction = np.zeros((n_c, q))
    damping = np.full(n_c, 1e-10)
    delta = max(scale_y, epsilon)
    last = delta * FINAL_DELTA
    iters = np.zeros(n_c, dtype=int)
    done = np.zeros(n_c, dtype=bool)
    reg = np.eye(q)
    reg[-1, -1] = 0.0
    for _ in range(MAX_PASSES):
        cand = (theta[:, None, :] + STEPS[None, :, None] * direction[:, None, :]).reshape(-1, q)
        loss, grad, hess = evaluate(cand, delta)
        m = len(STEPS)
        for c in range(n_c):
            block = slice(c * m, (c + 1) * m)
            w = cand[block, :p]
            f = 0.5 * (w * w).sum(1) + cs[c] * loss[block]
            best = int(np.argmin(f))
            theta[c] = cand[c * m + best]
            g = reg @ theta[c] + cs[c] * grad[c * m + best]
            h = reg + cs[c] * hess[c * m + best]
            moved = STEPS[best] > 0
            damping[c] = max(damping[c] / 10, 1e-12) if moved else damping[c] * 1e3
            lift = damping[c] * max(1.0, float(np.abs(np.diag(h)).max()))
            direction[c] = -np.linalg.solve(h + lift * np.eye(q), g)
            iters[c] += 1
            newton = float(-g @ direction[c])
            small = newton <= 1e-13 * max(1.0, abs(float(f[best])))
            done[c] = small or iters[c] >= MAX_NEWTON or (not moved and damping[c] > 1e6)
        if done.all():
            if delta <= last:
                return theta
            delta /= SHRINK
            done[:] = False
            iters[:] = 0
            damping[:] = 1e-10
    raise RuntimeError(f"the support vector regression did not converge in {MAX_PASSES} passes")


def objective(z: np.ndarray, y: np.ndarray, w: np.ndarray, b: float, c: float, epsilon: float = EPSILON) -> float:
    """The exact objective at (w, b), for checks on small data."""
    r = y - z @ w - b
    return float(0.5 * w @ w + c * np.maximum(0.0, np.abs(r) - epsilon).sum())
