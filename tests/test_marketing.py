import math

import numpy as np
import pytest

from quarry.operators.smoothing import lowess
from quarry.plans import marketing as mk
from tests.oracle import assert_matches_sql, duckdb_rows


@pytest.fixture(scope="module")
def prep(sf01):
    cols, rows = duckdb_rows("WITH p AS (" + mk.SHOPPER_FEATURES_SQL + ") SELECT * FROM p ORDER BY ID", sf01)
    return {c: np.array([r[i] for r in rows], dtype=object) for i, c in enumerate(cols)}


def _f(prep, *names):
    return np.column_stack([prep[n].astype(float) for n in names])


def test_features_match_sql(spark, sf01):
    assert_matches_sql(mk.shopper_features(spark, sf01), mk.SHOPPER_FEATURES_SQL, sf01)


def test_channel_means_match_sql(spark, sf01):
    assert_matches_sql(mk.channel_purchase_means(spark, sf01), mk.CHANNEL_PURCHASE_MEANS_SQL, sf01)


def _ols(X, y):
    X1 = np.column_stack([np.ones(len(y)), X])
    b = np.linalg.lstsq(X1, y, rcond=None)[0]
    return X1, b, y - X1 @ b


def test_lpm_hc3(spark, sf01, prep):
    X = _f(prep, *mk.LPM_TERMS)
    y = prep["Complain"].astype(float)
    X1, b, e = _ols(X, y)
    inv = np.linalg.inv(X1.T @ X1)
    h = np.einsum("ij,jk,ik->i", X1, inv, X1)
    V = inv @ (X1.T @ (X1 * (e**2 / (1 - h) ** 2)[:, None])) @ inv
    got = {r.term: r for r in mk.complain_lpm_robust(spark, sf01).collect()}
    for t, bj, sj in zip(["(Intercept)"] + mk.LPM_TERMS, b, np.sqrt(np.diag(V))):
        assert math.isclose(got[t].estimate, bj, rel_tol=1e-6, abs_tol=1e-12)
        assert math.isclose(got[t].se_hc3, sj, rel_tol=1e-6)
    idx = [1 + mk.LPM_TERMS.index("Recency"), 1 + mk.LPM_TERMS.index("Response")]
    d = b[idx]
    wf = d @ np.linalg.solve(V[np.ix_(idx, idx)], d) / 2
    assert math.isclose(got["Recency"].wald_f, wf, rel_tol=1e-6)
    assert math.isclose(got["Recency"].fitted_max, (X1 @ b).max(), rel_tol=1e-9)


def _separated(X, y):
    """A 0/1 regressor whose level 1 (or 0) holds only one outcome value."""
    for j in range(X.shape[1]):
        col = X[:, j]
        if set(np.unique(col)) <= {0.0, 1.0}:
            for v in (0.0, 1.0):
                m = col == v
                if m.any() and len(np.unique(y[m])) == 1:
                    return True
    return False


def test_confusion(spark, sf01, prep):
    got = mk.complain_confusion_metrics(spark, sf01).collect()
    if not got:
        assert _separated(_f(prep, *mk.BINARY_TERMS), prep["Complain"].astype(float))
        return
    r = got[0]
    assert r.tp + r.fp + r.tn + r.fn == len(prep["ID"])
    assert math.isclose(r.accuracy, (r.tp + r.tn) / (r.tp + r.fp + r.tn + r.fn))


def test_triple_difference(spark, sf01, prep):
    ph = prep["phd"].astype(float)
    gz = (prep["Year_Birth"].astype(float) > 2000).astype(float)
    ac = prep["accepted_any"].astype(float)
    X = np.column_stack([ph, gz, ph * gz, ac, ph * ac, gz * ac, ph * gz * ac])
    got = {(r.outcome, r.term): r for r in mk.campaign_triple_difference(spark, sf01).collect()}
    for y_name in mk.TRIPLE_OUTCOMES:
        y = prep[y_name].astype(float)
        X1 = np.column_stack([np.ones(len(y)), X])
        b = np.linalg.lstsq(X1, y, rcond=None)[0]
        fitted = X1 @ b
        mine = np.full(len(y), got[(y_name, "(Intercept)")].estimate)
        for j, t in enumerate(mk.TRIPLE_TERMS):
            est = got[(y_name, t)].estimate
            if est is not None:
                mine = mine + est * X[:, j]
        assert np.allclose(mine, fitted, rtol=1e-7, atol=1e-7)


def test_breusch_pagan(spark, sf01, prep):
    X = _f(prep, *mk.ELASTICITY_TERMS)
    y = prep["ln_expenditure"].astype(float)
    X1, b, e = _ols(X, y)
    _, g, u = _ols(X, e * e)
    r2 = 1 - (u @ u) / (((e * e) - (e * e).mean()) @ ((e * e) - (e * e).mean()))
    r = mk.expenditure_breusch_pagan(spark, sf01).collect()[0]
    assert r.df == 5 and math.isclose(r.bp_statistic, len(y) * r2, rel_tol=1e-6)


def test_panel_estimators(spark, sf01, prep):
    got = {(r.model, r.term): r for r in mk.expenditure_panel_estimators(spark, sf01).collect()}
    ent = prep["yr_customer"].astype(int)
    ids = prep["ID"].astype(int)
    y = prep["ln_expenditure"].astype(float)
    X = _f(prep, *mk.PANEL_TERMS)
    X1, b, e = _ols(X, y)
    inv = np.linalg.inv(X1.T @ X1)
    meat = sum(np.outer(X1[ent == g].T @ e[ent == g], X1[ent == g].T @ e[ent == g]) for g in np.unique(ent))
    sc = np.sqrt(np.diag(inv @ meat @ inv))
    for j, t in enumerate(["(Intercept)"] + mk.PANEL_TERMS):
        assert math.isclose(got[("pooled", t)].estimate, b[j], rel_tol=1e-7, abs_tol=1e-10)
        assert math.isclose(got[("pooled", t)].se_cluster, sc[j], rel_tol=1e-6)
    yd, Xd = y.copy(), X.copy()
    for g in np.unique(ent):
        m = ent == g
        yd[m] -= y[m].mean()
        Xd[m] -= X[m].mean(0)
    bw = np.linalg.lstsq(Xd, yd, rcond=None)[0]
    ew = yd - Xd @ bw
    s2 = ew @ ew / (len(y) - len(np.unique(ent)) - X.shape[1])
    se = np.sqrt(np.diag(s2 * np.linalg.inv(Xd.T @ Xd)))
    for j, t in enumerate(mk.PANEL_TERMS):
        assert math.isclose(got[("within", t)].estimate, bw[j], rel_tol=1e-7)
        assert math.isclose(got[("within", t)].std_error, se[j], rel_tol=1e-7)
    order = np.lexsort((ids, ent))
    dy, dX = [], []
    for a, c in zip(order, order[1:]):
        if ent[a] == ent[c]:
            dy.append(y[c] - y[a])
            dX.append(X[c] - X[a])
    _, bf, _ = _ols(np.array(dX), np.array(dy))
    for j, t in enumerate(["(Intercept)"] + mk.PANEL_TERMS):
        assert math.isclose(got[("first_difference", t)].estimate, bf[j], rel_tol=1e-6, abs_tol=1e-9)


def test_serial_correlation_over_lags(spark, sf01, prep):
    ent, ids = prep["yr_customer"].astype(int), prep["ID"].astype(int)
    rows = np.column_stack([prep["ln_expenditure"].astype(float), _f(prep, *mk.PANEL_TERMS)])
    order = np.lexsort((ids, ent))
    pairs = [(a, c) for a, c in zip(order, order[1:]) if ent[a] == ent[c]]
    diff, entity = np.array([rows[c] - rows[a] for a, c in pairs]), np.array([ent[a] for a, _ in pairs])
    _, _, e = _ols(diff[:, 1:], diff[:, 0])
    found = {r.lags: r for r in mk.expenditure_serial_correlation(spark, sf01).collect()}
    assert sorted(found) == [1, 2, 3, 4]
    lagged = diff[:, 1:]
    for lags in range(1, 5):
        earlier = np.append(np.zeros(lags), e[:-lags]) * np.append(np.zeros(lags), entity[lags:] == entity[:-lags])
        lagged = np.column_stack([lagged, earlier])
        rest = _ols(lagged, e)[2]
        chi2 = len(e) * (1 - rest @ rest / ((e - e.mean()) @ (e - e.mean())))
        assert found[lags].n == len(e) and math.isclose(found[lags].chi2, chi2, rel_tol=1e-7)
        assert 0 <= found[lags].p_value <= 1


def test_web_visits_by_cohort(spark, sf01, prep):
    found = {(r["sample"], r.term): r for r in mk.web_visits_ols_by_cohort(spark, sf01).collect()}
    terms = mk.CAMPAIGNS + ["Response"]
    for sample in ("all", "genz", "millennial"):
        rows = np.ones(len(prep["ID"]), bool) if sample == "all" else prep["cohort"] == sample
        x, y = _f(prep, *terms)[rows], prep["NumWebVisitsMonth"].astype(float)[rows]
        kept = [t for t in terms if (sample, t) in found]
        design, b, e = _ols(x[:, [terms.index(t) for t in kept]], y)
        assert np.linalg.matrix_rank(np.column_stack([np.ones(len(y)), x])) == len(kept) + 1
        errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * (e @ e) / (len(y) - len(b)))
        for t, estimate, error in zip(["(Intercept)", *kept], b, errors):
            r = found[sample, t]
            assert (r.n, r.estimate, r.std_error) == (len(y), pytest.approx(estimate, rel=1e-7, abs=1e-10), pytest.approx(error, rel=1e-7))


def test_cohort_welch_tests(spark, sf01, prep):
    for r in mk.cohort_welch_tests(spark, sf01).collect():
        a, b = (prep[r.measure][prep["cohort"] == c].astype(float) for c in ("genz", "millennial"))
        assert (r.n_a, r.n_b, r.mean_a, r.mean_b) == (len(a), len(b), pytest.approx(a.mean()), pytest.approx(b.mean()))
        assert r.t == pytest.approx((a.mean() - b.mean()) / math.sqrt(a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b)))


def _lowess_rows(x, y, f=2 / 3, it=3):
    n = len(x)
    q = int(math.floor(f * n + 1e-5))
    rw = np.ones(n)
    xs = np.unique(x)
    for k in range(it + 1):
        fit = {}
        for x0 in xs:
            d = np.abs(x - x0)
            h = np.sort(d)[q - 1]
            w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0) * rw
            X = np.column_stack([np.ones(n), x])
            W = X.T @ (X * w[:, None])
            b = np.linalg.solve(W, X.T @ (w * y))
            fit[x0] = b[0] + b[1] * x0
        if k < it:
            r = y - np.array([fit[v] for v in x])
            s = np.median(np.abs(r))
            u = np.abs(r) / (6 * s)
            rw = np.where(u < 1, (1 - u * u) ** 2, 0)
    return fit


def test_lowess_matches_row_level(spark, sf001):
    cols, rows = duckdb_rows("WITH p AS (" + mk.SHOPPER_FEATURES_SQL + ") SELECT total_purchases, ln_expenditure FROM p", sf001)
    a = np.array(rows, dtype=float)
    want = _lowess_rows(a[:, 0], a[:, 1])
    got = {r.total_purchases: r.fitted for r in mk.expenditure_lowess(spark, sf001).collect()}
    assert set(got) == set(want)
    for x0, v in want.items():
        assert math.isclose(got[x0], v, rel_tol=1e-7, abs_tol=1e-9), x0


def test_lowess_of_continuous_values(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(-2, 3, 3000)
    y = np.sin(2 * x) + rng.standard_normal(3000) * 0.1 + 20.0 * (rng.random(3000) < 0.02)
    got = {r.x: r.fitted for r in lowess(spark.createDataFrame(list(zip(x.tolist(), y.tolist())), "x double, y double"), "x", "y", span=0.2).collect()}
    want = _lowess_rows(x, y, f=0.2)
    assert len(got) == 3000 and max(abs(got[v] - want[v]) for v in want) < 2e-3
