"""Ridge, lasso and elastic net from one pass of co-moments.

The objective is (1 / 2n) sum (y - b0 - x'b)^2 + lambda ((1 - a) / 2 sum (s_j b_j)^2
+ a sum |s_j b_j|), with s_j the population sd of predictor j. In standardised
coordinates it depends on the data only through the predictor correlation
matrix and the predictor-outcome covariances, so coordinate descent runs on a
p x p summary after a single distributed aggregate. For a path of ridge
penalties, one eigendecomposition of that matrix solves them all. Cross-validation
takes each fold's moments from the total instead of reading the rows again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import grouped
from quarry.operators.gram import shifted_moments
from quarry.operators.linear import INTERCEPT


@dataclass
class Moments:
    names: list[str]
    n: float
    mean_x: np.ndarray
    mean_y: float
    cxx: np.ndarray      # population covariance of predictors
    cxy: np.ndarray
    vyy: float

    @classmethod
    def of(cls, names: list[str], n: float, mean: np.ndarray, cov: np.ndarray) -> "Moments":
        """From the moments of (y, xs)."""
        return cls(names, n, mean[1:], float(mean[0]), cov[1:, 1:], cov[1:, 0], float(cov[0, 0]))


def moments(df: DataFrame, y: str, xs: list[str]) -> Moments:
    """Co-moments of y and xs over complete rows."""
    return Moments.of(xs, *shifted_moments(df, [y] + xs))


def ridge_fits(m: Moments, lams: list[float]) -> list[tuple[float, np.ndarray]]:
    """Intercept and coefficients for each ridge penalty; predictors that do not vary get 0."""
    s = np.sqrt(np.maximum(np.diag(m.cxx), 0.0))
    live = s > 0
    sl = s[live]
    size, turn = np.linalg.eigh(m.cxx[np.ix_(live, live)] / np.outer(sl, sl))
    c = turn.T @ (m.cxy[live] / sl)
    fits = []
    for lam in lams:
        beta = np.zeros(len(s))
        beta[live] = turn @ (c / (np.maximum(size, 0.0) + lam)) / sl
        fits.append((float(m.mean_y - beta @ m.mean_x), beta))
    return fits


def tune_ridge(df: DataFrame, y: str, xs: list[str], fold: str, lams: list[float]) -> tuple[list[tuple[float, float, float | None]], float, tuple[float, np.ndarray]]:
    """Cross-validated error of each penalty, the best penalty, and its fit to all rows.

    ``fold`` tells each row's fold. An error is the mean of the folds' mean
    squared errors, with its standard error; of equal errors the larger penalty
    wins. One pass over the rows yields all of it.
    """
    folds = [grouped.Moments.of_row(r["n"], r["mean"], r["cross"]) for r in grouped.moments_by(df, fold, [y, *xs]).collect()]
    if len(folds) < 2:
        raise ValueError("cross-validation needs rows in two folds or more")
    total = folds[0]
    for part in folds[1:]:
        total = total + part
    solve = lambda m: ridge_fits(Moments.of(xs, m.n, m.mean, m.cross / m.n), lams)
    errors = np.array([[_mean_squared_error(part, *fit) for fit in solve(total - part)] for part in folds])
    spread = errors.std(axis=0, ddof=1) / np.sqrt(len(folds))
    table = list(zip(map(float, lams), errors.mean(axis=0).tolist(), spread.tolist()))
    best = min(range(len(lams)), key=lambda i: (table[i][1], -lams[i]))
    return table, float(lams[best]), solve(total)[best]


def _mean_squared_error(m: grouped.Moments, b0: float, beta: np.ndarray) -> float:
    """Of the rows behind the moments of (y, xs)."""
    weights = np.append(1.0, -beta)
    return float(weights @ m.cross @ weights / m.n + (weights @ m.mean - b0) ** 2)


def solve_penalized(m: Moments, lam: float, alpha: float, tol: float = 1e-13, max_sweeps: int = 100000) -> tuple[float, np.ndarray]:
    """Intercept and coefficients on the original scale."""
    s = np.sqrt(np.maximum(np.diag(m.cxx), 0.0))
    live = s > 0
    p = len(s)
    gamma = np.zeros(p)
    if live.any():
        sl = s[live]
        r = m.cxx[np.ix_(live, live)] / np.outer(sl, sl)
        c = m.cxy[live] / sl
        g = np.zeros(live.sum())
        if alpha == 0.0:
            g = np.linalg.solve(r + lam * np.eye(len(g)), c)
        else:
            thr = lam * alpha
            den = 1.0 + lam * (1.0 - alpha)
            for _ in range(max_sweeps):
                biggest = 0.0
                for j in range(len(g)):
                    rho = c[j] - r[j] @ g + r[j, j] * g[j]
                    new = np.sign(rho) * max(abs(rho) - thr, 0.0) / den
                    biggest = max(biggest, abs(new - g[j]))
                    g[j] = new
                if biggest < tol:
                    break
        gamma[live] = g
    beta = np.where(live, gamma / np.where(live, s, 1.0), 0.0)
    b0 = m.mean_y - beta @ m.mean_x
    return float(b0), beta


def prediction(names: list[str], b0: float, beta: np.ndarray):
    expr = F.lit(b0)
    for n, b in zip(names, beta):
        if b != 0.0:
            expr = expr + F.lit(float(b)) * F.col(n).cast("double")
    return expr


def coefficient_rows(model: str, names: list[str], b0: float, beta: np.ndarray) -> list[tuple]:
    return [(model, INTERCEPT, b0)] + [(model, n, float(b)) for n, b in zip(names, beta)]
