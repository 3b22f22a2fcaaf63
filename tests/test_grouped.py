"""Fits of many groups in one pass, and cross-validated ridge, against NumPy."""

import numpy as np
import pytest

from quarry.operators import grouped
from quarry.operators.penalized import tune_ridge


def test_thousands_of_groups_equal_separate_fits(spark, monkeypatch):
    monkeypatch.setattr(grouped, "OPEN_GROUPS", 100)
    rng = np.random.default_rng(1)
    group = np.append(rng.integers(0, 2000, 20_000), [5000, 5001, 5001])
    x = rng.standard_normal((len(group), 2)) * [1, 100] + [1e6, 0]  # far from zero, where raw sums of squares lose digits
    y = 3 + x @ [2.0, -0.5] + group % 7 + rng.standard_normal(len(group))
    rows = [(int(g), float(a), float(b), float(v)) for g, (a, b), v in zip(group, x, y)] + [(1, None, 1.0, 1.0)]
    table = spark.createDataFrame(rows, "g int, a double, b double, y double").repartition(5)
    found = {(r.g, r.term): r for r in grouped.ols_by(table, "g", "y", ["a", "b"]).collect()}
    for g in (0, 17, 1999):
        mine = group == g
        design = np.column_stack([np.ones(mine.sum()), x[mine] - x[mine].mean(axis=0)])
        b = np.linalg.lstsq(design, y[mine], rcond=None)[0]
        assert found[g, "a"].estimate == pytest.approx(b[1], rel=1e-6) and found[g, "b"].estimate == pytest.approx(b[2], rel=1e-6)
        assert found[g, "a"].n == mine.sum()
    assert len({g for g, _ in found}) == len(set(group))
    assert {t for g, t in found if g == 5000} == {"(Intercept)"} and found[5000, "(Intercept)"].std_error is None


def test_ridge_tuning_equals_refits(spark):
    rng = np.random.default_rng(2)
    x, fold = rng.standard_normal((300, 4)) * [1, 5, 0.1, 0] + 10, rng.integers(0, 5, 300)
    y = x @ [1.0, 0.2, 3.0, 0.0] + rng.standard_normal(300)
    names, lams = ["a", "b", "c", "constant"], [10.0, 1.0, 0.1, 0.001]
    table = spark.createDataFrame([(int(f), float(v), *map(float, r)) for f, v, r in zip(fold, y, x)], "f int, y double, " + ", ".join(f"{n} double" for n in names))

    def ridge(x, y, lam):
        s = x.std(axis=0)
        s[s < 1e-9] = np.inf
        z = (x - x.mean(axis=0)) / s
        b = np.linalg.solve(z.T @ z / len(y) + lam * np.eye(4), z.T @ (y - y.mean()) / len(y)) / s
        return y.mean() - b @ x.mean(axis=0), b

    errors, best, (b0, b) = tune_ridge(table, "y", names, "f", lams)
    want = []
    for lam in lams:
        fits = [(ridge(x[fold != k], y[fold != k], lam), k) for k in range(5)]
        want.append(np.mean([np.mean((y[fold == k] - c - x[fold == k] @ d) ** 2) for (c, d), k in fits]))
    assert np.allclose([e for _, e, _ in errors], want, rtol=1e-9) and best == lams[int(np.argmin(want))]
    intercept, slopes = ridge(x, y, best)
    assert np.isclose(b0, intercept) and np.allclose(b, slopes)
