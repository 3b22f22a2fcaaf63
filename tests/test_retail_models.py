import math

import numpy as np
import pytest
from quarry.plans import retail, retail_models as rm
from tests.oracle import duckdb_rows


@pytest.fixture(scope="module")
def rows(sf001):
    _, r = duckdb_rows(retail.ENRICHED_SALES_CTE + "SELECT sales, sell_price, category_of_product, state, weekday, sold, sales_band FROM enriched WHERE sell_price IS NOT NULL AND sales IS NOT NULL", sf001)
    return r


def _dummies(rows, idx, name):
    levels = sorted({r[idx] for r in rows if r[idx] is not None})
    return [f"{name}{lv}" for lv in levels[1:]], np.column_stack([[1.0 if r[idx] == lv else 0.0 for r in rows] for lv in levels[1:]])


def _design(rows, factors):
    names, blocks = ["sell_price"], [np.array([[r[1]] for r in rows])]
    for idx, name in factors:
        n, b = _dummies(rows, idx, name)
        names += n
        blocks.append(b)
    return names, np.column_stack(blocks)


def test_ols_coefficients(spark, sf001, rows):
    sub = [r for r in rows if r[3] is not None]
    names, x = _design(sub, [(2, "category_of_product"), (3, "state"), (4, "weekday")])
    y = np.array([r[0] for r in sub], dtype=float)
    X = np.column_stack([np.ones(len(y)), x])
    b = np.linalg.lstsq(X, y, rcond=None)[0]
    got = {r.term: r for r in rm.sales_ols_coefficients(spark, sf001).collect()}
    assert got["(Intercept)"].n == len(y)
    for t, bj in zip(["(Intercept)"] + names, b):
        assert math.isclose(got[t].estimate, bj, rel_tol=1e-6, abs_tol=1e-8), t


def _cd(x, y, lam, alpha):
    n = len(y)
    mx, s = x.mean(0), x.std(0)
    z = (x - mx) / s
    yc = y - y.mean()
    g = np.zeros(x.shape[1])
    for _ in range(20000):
        old = g.copy()
        for j in range(len(g)):
            r = yc - z @ g + z[:, j] * g[j]
            rho = z[:, j] @ r / n
            g[j] = np.sign(rho) * max(abs(rho) - lam * alpha, 0) / (z[:, j] @ z[:, j] / n + lam * (1 - alpha))
        if np.abs(g - old).max() < 1e-14:
            break
    b = g / s
    return y.mean() - b @ mx, b


def test_penalized_fits(spark, sf001, rows):
    names, x = _design(rows, [(2, "category_of_product"), (4, "weekday")])
    y = np.array([r[0] for r in rows], dtype=float)
    got = {(r.model, r.term): r.estimate for r in rm.sales_penalized_fits(spark, sf001).collect()}
    for model, alpha in rm.PENALTIES.items():
        b0, b = _cd(x, y, 4.0, alpha)
        assert math.isclose(got[(model, "(Intercept)")], b0, rel_tol=1e-4, abs_tol=1e-6)
        for t, bj in zip(names, b):
            assert math.isclose(got[(model, t)], bj, rel_tol=1e-4, abs_tol=1e-6), (model, t)
            if bj == 0.0:
                assert got[(model, t)] == 0.0


def _newton_logit(X, y):
    b = np.zeros(X.shape[1])
    for _ in range(50):
        mu = 1 / (1 + np.exp(-X @ b))
        H = X.T @ (X * (mu * (1 - mu))[:, None])
        b = b + np.linalg.solve(H, X.T @ (y - mu))
    return b, np.sqrt(np.diag(np.linalg.inv(H)))


def test_sold_logit_and_roc(spark, sf001, rows):
    names, x = _design(rows, [(2, "category_of_product"), (4, "weekday")])
    y = np.array([r[5] for r in rows], dtype=float)
    X = np.column_stack([np.ones(len(y)), x])
    b, se = _newton_logit(X, y)
    got = rm.sold_flag_logit(spark, sf001).collect()
    for r, bj, sj in zip(got, b, se):
        assert math.isclose(r.estimate, bj, rel_tol=1e-6, abs_tol=1e-8)
        assert math.isclose(r.std_error, sj, rel_tol=1e-5)
    p = 1 / (1 + np.exp(-X @ b))
    pos, neg = p[y == 1], p[y == 0]
    auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert math.isclose(got[0].auc, auc, rel_tol=1e-6)
    pts = sorted((r.fpr, r.tpr) for r in rm.sold_flag_roc_curve(spark, sf001).collect())
    area = sum((b2[0] - a2[0]) * (a2[1] + b2[1]) / 2 for a2, b2 in zip(pts, pts[1:]))
    assert math.isclose(area, auc, rel_tol=1e-6)


def test_deviance_table_adds_up(spark, sf001):
    t = sorted(rm.sold_flag_deviance_table(spark, sf001).collect(), key=lambda r: r.step)
    assert [r.term for r in t] == ["NULL", "sell_price", "category_of_product", "weekday"]
    for a, b in zip(t, t[1:]):
        assert math.isclose(a.resid_deviance - b.resid_deviance, b.deviance_drop, rel_tol=1e-9)
        assert a.resid_df - b.resid_df == b.df


def test_poisson_matches_numpy(spark, sf001, rows):
    sub = [r for r in rows if r[0] >= 0]
    names, x = _design(sub, [(2, "category_of_product"), (4, "weekday")])
    y = np.array([r[0] for r in sub], dtype=float)
    X = np.column_stack([np.ones(len(y)), x])
    b = np.zeros(X.shape[1])
    b[0] = math.log(y.mean())
    for _ in range(50):
        mu = np.exp(X @ b)
        b = b + np.linalg.solve(X.T @ (X * mu[:, None]), X.T @ (y - mu))
    got = rm.sales_poisson_rate_ratios(spark, sf001).collect()
    for r, bj in zip(got, b):
        assert math.isclose(r.estimate, bj, rel_tol=1e-6, abs_tol=1e-8)
        assert math.isclose(r.rate_ratio, math.exp(bj), rel_tol=1e-6)
    mu = np.exp(X @ b)
    lgam = np.array([math.lgamma(v + 1) for v in y])
    ll = np.sum(y * np.log(mu) - mu - lgam)
    ll0 = np.sum(y * math.log(y.mean()) - y.mean() - lgam)
    assert math.isclose(got[0].mcfadden_r2, 1 - ll / ll0, rel_tol=1e-6)


def test_multinomial_matches_numpy(spark, sf01):
    _, rows = duckdb_rows(retail.ENRICHED_SALES_CTE + "SELECT sales, sell_price, category_of_product, state, weekday, sold, sales_band FROM enriched WHERE sell_price IS NOT NULL AND sales IS NOT NULL", sf01)
    sub = [r for r in rows if r[6] is not None]
    names, x = _design(sub, [(2, "category_of_product")])
    X = np.column_stack([np.ones(len(sub)), x])
    yk = np.array([r[6] for r in sub])
    p = X.shape[1]
    b = np.zeros(2 * p)
    for _ in range(60):
        eta = np.column_stack([X @ b[:p], X @ b[p:]])
        ex = np.exp(eta)
        den = 1 + ex.sum(1)
        pr = ex / den[:, None]
        ind = np.column_stack([(yk == 2), (yk == 3)]).astype(float)
        g = np.concatenate([X.T @ (ind[:, 0] - pr[:, 0]), X.T @ (ind[:, 1] - pr[:, 1])])
        H = np.zeros((2 * p, 2 * p))
        for k in range(2):
            for m in range(2):
                w = pr[:, k] * ((k == m) - pr[:, m])
                H[k * p:(k + 1) * p, m * p:(m + 1) * p] = X.T @ (X * w[:, None])
        b = b + np.linalg.solve(H, g)
    got = {(r.band, r.term): r.estimate for r in rm.sales_band_multinomial(spark, sf01).collect()}
    terms = ["(Intercept)"] + names
    for k, band in enumerate([2, 3]):
        for i, t in enumerate(terms):
            assert math.isclose(got[(band, t)], b[k * p + i], rel_tol=1e-5, abs_tol=1e-7)


def test_regression_tree_leaves_hold_all_rows(spark, sf001, rows):
    leaves = rm.sales_regression_tree(spark, sf001).collect()
    complete = [r for r in rows if r[3] is not None]
    assert sum(r.n_train + r.n_test for r in leaves) == len(complete)
    errors = sum(r.n_test * r.test_rmse**2 for r in leaves if r.n_test)
    assert leaves[0].test_rmse_all == pytest.approx(math.sqrt(errors / sum(r.n_test for r in leaves)))


def test_leaderboard_ranks_each_metric(spark, sf001):
    found = rm.retail_model_leaderboard(spark, sf001).collect()
    board = {m: sorted((r for r in found if r.metric == m), key=lambda r: r["rank"]) for m in ("r2", "rmse", "auc")}
    assert [r.value for r in board["rmse"]] == sorted(r.value for r in board["rmse"])
    assert [r.value for r in board["r2"]] == sorted((r.value for r in board["r2"]), reverse=True)
    assert [r.model for r in board["rmse"]] == [r.model for r in board["r2"]] and len(board["r2"]) >= 5
    assert all(0.5 < r.value <= 1 for r in board["auc"])
