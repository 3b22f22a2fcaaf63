"""Least squares from distributed aggregates.

A fit is one pass over the rows: counts, means and population co-moments of
every pair of terms (Spark's co-moment aggregates are numerically stable and
combine map-side). The driver receives O(p^2) numbers and solves the p x p
system. Terms that are exact linear combinations of earlier terms are found
from the same matrix and dropped in term order. Residual-based inference
(robust and clustered errors, auxiliary regressions, intervals) takes one more
aggregate over the rows with the coefficients inlined as literals.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.distributions import f_sf, t_ppf, t_two_sided, vec
from quarry.operators.gram import batch_sums, from_upper, raw_moments, shifted_moments, upper

INTERCEPT = "(Intercept)"
_ALIAS_TOL = 1e-9


@dataclass
class LinearFit:
    y: str
    terms: list[str]                 # kept terms, intercept first when present
    dropped: list[str]
    beta: np.ndarray
    xtx_inv: np.ndarray              # (X'X)^-1 over kept terms
    n: int
    sse: float
    sst: float
    intercept: bool
    means: dict[str, float] = field(default_factory=dict)

    @property
    def p(self) -> int:
        return len(self.terms)

    @property
    def df_resid(self) -> int:
        return self.n - self.p

    @property
    def sigma2(self) -> float:
        return self.sse / self.df_resid if self.df_resid > 0 else float("nan")

    @property
    def r2(self) -> float:
        return 1.0 - self.sse / self.sst if self.sst > 0 else float("nan")

    @property
    def adj_r2(self) -> float:
        k = self.p - (1 if self.intercept else 0)
        if self.df_resid <= 0 or self.sst <= 0:
            return float("nan")
        dof_total = self.n - 1 if self.intercept else self.n
        return 1.0 - (1.0 - self.r2) * dof_total / self.df_resid if k >= 0 else float("nan")

    @property
    def std_error(self) -> np.ndarray:
        return np.sqrt(np.maximum(np.diag(self.xtx_inv) * self.sigma2, 0.0))

    def f_statistic(self) -> float:
        k = self.p - (1 if self.intercept else 0)
        if k <= 0 or self.df_resid <= 0 or self.sse <= 0:
            return float("nan")
        return ((self.sst - self.sse) / k) / (self.sse / self.df_resid)

    def prediction(self, source: dict[str, Column] | None = None) -> Column:
        """The fitted value as a column expression over the term columns."""
        expr = F.lit(0.0)
        for name, b in zip(self.terms, self.beta):
            if name == INTERCEPT:
                expr = expr + F.lit(float(b))
            else:
                col = source[name] if source and name in source else F.col(name)
                expr = expr + F.lit(float(b)) * col.cast("double")
        return expr

    def leverage(self) -> Column:
        """h_i = x_i' (X'X)^-1 x_i as a column expression."""
        cols = [F.lit(1.0) if t == INTERCEPT else F.col(t).cast("double") for t in self.terms]
        expr = F.lit(0.0)
        for i in range(self.p):
            for j in range(i, self.p):
                w = self.xtx_inv[i, j] * (1.0 if i == j else 2.0)
                if w != 0.0:
                    expr = expr + F.lit(float(w)) * cols[i] * cols[j]
        return expr

    def coefficient_rows(self) -> list[tuple]:
        se = self.std_error
        t = self.beta / np.where(se > 0, se, np.nan)
        p = vec(t_two_sided, t, np.full_like(t, self.df_resid, dtype=float))
        return [
            (name, float(b), _f(s), _f(tv), _f(pv))
            for name, b, s, tv, pv in zip(self.terms, self.beta, se, t, p)
        ]

    def interval(self, level: float) -> tuple[np.ndarray, np.ndarray]:
        q = t_ppf(1.0 - (1.0 - level) / 2.0, self.df_resid)
        se = self.std_error
        return self.beta - q * se, self.beta + q * se


def _f(v) -> float | None:
    v = float(v)
    return None if np.isnan(v) or np.isinf(v) else v


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def solve_from_moments(y: str, xs: list[str], n: int, mean: np.ndarray, m: np.ndarray, intercept: bool) -> LinearFit | None:
    """Solve least squares from (n, means, M) where M is the population covariance
    of (y, xs) for a model with intercept and the raw cross-products otherwise."""
    if n == 0:
        return None
    scale = float(n) if intercept else 1.0
    a_full = m[1:, 1:] * scale
    b_full = m[1:, 0] * scale
    syy = m[0, 0] * scale
    kept: list[int] = []
    for j in range(len(xs)):
        ajj = a_full[j, j]
        if ajj <= 0:
            continue
        if kept:
            akk = a_full[np.ix_(kept, kept)]
            akj = a_full[kept, j]
            resid = ajj - akj @ np.linalg.solve(akk, akj)
        else:
            resid = ajj
        if resid > _ALIAS_TOL * ajj:
            kept.append(j)
    dropped = [xs[j] for j in range(len(xs)) if j not in kept]
    if kept:
        akk = a_full[np.ix_(kept, kept)]
        inv = np.linalg.inv(akk)
        slopes = inv @ b_full[kept]
        sse = syy - slopes @ b_full[kept]
    else:
        inv = np.zeros((0, 0))
        slopes = np.zeros(0)
        sse = syy
    names = [xs[j] for j in kept]
    if intercept:
        xbar = mean[1:][kept]
        b0 = mean[0] - xbar @ slopes
        mx = inv @ xbar
        top = np.concatenate([[1.0 / n + xbar @ mx], -mx])
        full = np.zeros((len(kept) + 1, len(kept) + 1))
        full[0, :] = top
        full[:, 0] = top
        full[1:, 1:] = inv
        beta = np.concatenate([[b0], slopes])
        terms = [INTERCEPT] + names
    else:
        full = inv
        beta = slopes
        terms = names
    return LinearFit(y, terms, dropped, beta, full, n, max(float(sse), 0.0), float(syy), intercept,
                     {c: float(v) for c, v in zip([y] + xs, mean)})


def ols(df: DataFrame, y: str, xs: list[str], intercept: bool = True) -> LinearFit | None:
    """Least squares of y on xs over rows where y and every x are non-null.

    One cheap aggregate gives the means; one Arrow pass gives the shifted
    cross-products (see ``quarry.operators.gram``).
    """
    cols = [y] + xs
    if intercept:
        n, mean, cov = shifted_moments(df, cols)
        return solve_from_moments(y, xs, n, mean, cov, True)
    n, sums, cross = raw_moments(df, cols)
    return solve_from_moments(y, xs, n, sums / max(n, 1), cross, False)


def ols_many(df: DataFrame, ys: list[str], xs: list[str]) -> dict[str, LinearFit | None]:
    """Several outcomes on one design in a single pass; each outcome uses the rows
    where it and the design are non-null."""
    k = len(xs)
    cols = ys + xs
    cond = F.lit(True)
    for c in xs:
        cond = cond & F.col(c).isNotNull()
    row = df.filter(cond).agg(*[F.avg(F.col(c).cast("double")) for c in cols]).collect()[0]
    shift = np.array([0.0 if v is None else float(v) for v in row])
    q = len(ys)
    width_one = 1 + (k + 1) + (k + 1) * (k + 2) // 2

    def fn(x):
        x = x - shift
        design = x[:, q:]
        ok = ~np.isnan(design).any(axis=1)
        out = []
        for j in range(q):
            mask = ok & ~np.isnan(x[:, j])
            z = np.column_stack([x[mask, j], design[mask]])
            out.append(np.concatenate([[len(z)], z.sum(axis=0), upper(z.T @ z)]))
        return np.concatenate(out)

    v = batch_sums(df, cols, fn, q * width_one)
    fits = {}
    for j, y in enumerate(ys):
        part = v[j * width_one:(j + 1) * width_one]
        n = int(round(part[0]))
        if n == 0:
            fits[y] = None
            continue
        d = part[1:k + 2] / n
        cov = from_upper(part[k + 2:], k + 1) / n - np.outer(d, d)
        c0 = np.concatenate([[shift[j]], shift[q:]])
        fits[y] = solve_from_moments(y, xs, n, c0 + d, cov, True)
    return fits


def _term_cols(fit: LinearFit) -> list[Column]:
    return [F.lit(1.0) if t == INTERCEPT else F.col(t).cast("double") for t in fit.terms]


def hc_covariance(fit: LinearFit, df: DataFrame, kind: str = "HC3") -> np.ndarray:
    """Heteroskedasticity-robust covariance: HC0 weighs x x' by e^2, HC3 by e^2 / (1 - h)^2.

    The meat sum(w_i x_i x_i') is one Arrow pass with the fit's coefficients
    and (X'X)^-1 shipped to the tasks.
    """
    xs = [t for t in fit.terms if t != INTERCEPT]
    beta, inv, p = fit.beta, fit.xtx_inv, fit.p
    add_one = fit.intercept

    def fn(x):
        x = x[~np.isnan(x).any(axis=1)]
        design = np.column_stack([np.ones(len(x)), x[:, 1:]]) if add_one else x[:, 1:]
        e = x[:, 0] - design @ beta
        if kind == "HC3":
            h = np.einsum("ij,jk,ik->i", design, inv, design)
            w = e * e / (1.0 - h) ** 2
        else:
            w = e * e
        return upper(design.T @ (design * w[:, None]))

    meat = from_upper(batch_sums(df, [fit.y] + xs, fn, p * (p + 1) // 2), p)
    return inv @ meat @ inv


def residual_sums(fit: LinearFit, df: DataFrame, fn_rows, width: int) -> np.ndarray:
    """Sum a function of (design, residual) over the fit's complete rows."""
    xs = [t for t in fit.terms if t != INTERCEPT]
    beta = fit.beta
    add_one = fit.intercept

    def fn(x):
        x = x[~np.isnan(x).any(axis=1)]
        design = np.column_stack([np.ones(len(x)), x[:, 1:]]) if add_one else x[:, 1:]
        e = x[:, 0] - design @ beta
        return fn_rows(design, e, x[:, 0])

    return batch_sums(df, [fit.y] + xs, fn, width)


def cluster_covariance(fit: LinearFit, df: DataFrame, entity: str) -> np.ndarray:
    """Entity-clustered covariance without small-sample factor.

    Scores x_i e_i are summed per entity on the executors; only the sum of
    their outer products comes back.
    """
    rows = complete_rows(df, [fit.y, entity] + [t for t in fit.terms if t != INTERCEPT])
    e = F.col(fit.y).cast("double") - fit.prediction()
    cols = _term_cols(fit)
    scores = rows.groupBy(entity).agg(*[F.sum(c * e).alias(f"g{i}") for i, c in enumerate(cols)])
    p = fit.p
    r = scores.agg(
        *[F.sum(F.col(f"g{i}") * F.col(f"g{j}")).alias(f"s{i}_{j}") for i in range(p) for j in range(i, p)]
    ).collect()[0]
    meat = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            meat[i, j] = meat[j, i] = float(r[f"s{i}_{j}"] or 0.0)
    return fit.xtx_inv @ meat @ fit.xtx_inv


def wald_f(fit: LinearFit, cov: np.ndarray, restricted: list[str], targets: list[float] | None = None) -> tuple[float, float]:
    """F test of beta_j = target_j jointly for the named terms, with a given covariance."""
    idx = [fit.terms.index(t) for t in restricted if t in fit.terms]
    if not idx:
        return float("nan"), float("nan")
    q = np.array(targets if targets is not None else [0.0] * len(idx), dtype=float)
    d = fit.beta[idx] - q
    v = cov[np.ix_(idx, idx)]
    try:
        stat = float(d @ np.linalg.solve(v, d)) / len(idx)
    except np.linalg.LinAlgError:
        # A singular covariance (for example a constant outcome) leaves the test undefined.
        return float("nan"), float("nan")
    return stat, f_sf(stat, len(idx), fit.df_resid)


def treatment_levels(df: DataFrame, col: str) -> list[str]:
    """Distinct non-null levels of a factor, alphabetical; the first is the baseline.

    Factor levels are a small set, so they are brought to the driver to name
    the dummy columns.
    """
    return sorted(r[0] for r in df.select(col).filter(F.col(col).isNotNull()).distinct().collect())


def add_dummies(df: DataFrame, col: str, levels: list[str] | None = None, prefix: str | None = None) -> tuple[DataFrame, list[str]]:
    """Treatment dummies for every level but the first (named factor + level)."""
    levels = levels if levels is not None else treatment_levels(df, col)
    prefix = col if prefix is None else prefix
    names = []
    exprs = []
    for lvl in levels[1:]:
        name = f"{prefix}{lvl}"
        names.append(name)
        exprs.append(F.when(F.col(col).isNull(), F.lit(None).cast("double")).when(F.col(col) == lvl, 1.0).otherwise(0.0).alias(name))
    return df.select("*", *exprs), names
