import math

import numpy as np
import pytest
from quarry.plans import loans
from tests.oracle import assert_matches_sql, duckdb_rows

SQL_CASES = [
    "loan_applications_ingest", "loan_missing_report", "loan_defaulter_profile", "defaulter_credit_breakdowns",
    "loan_shape_statistics", "loan_pair_grid", "loan_correlation_matrix", "organization_term_frequencies",
    "annuity_regression_metrics", "annuity_standardized_residuals", "annuity_influential_applications",
]


@pytest.mark.parametrize("name", SQL_CASES)
def test_matches_sql(spark, sf01, name):
    assert_matches_sql(getattr(loans, name)(spark, sf01), getattr(loans, name.upper() + "_SQL"), sf01, rel=1e-6, abs_tol=1e-9)


def test_value_profile(spark, sf01):
    got = {r.column_name: r for r in loans.loan_value_profile(spark, sf01).collect()}
    for c in ["AMT_CREDIT", "OWN_CAR_AGE", "CNT_CHILDREN"]:
        _, rows = duckdb_rows(f"SELECT {c} FROM loan_applications", sf01)
        x = np.sort(np.array([r[0] for r in rows if r[0] is not None], dtype=float))
        n = len(x)
        r = got[c]
        assert r.n == n and r.missing == len(rows) - n and r.distinct == len(np.unique(x))
        k = np.arange(1, n + 1)
        gmd = 2 * np.sum(x * (2 * k - n - 1)) / (n * (n - 1))
        assert math.isclose(r.gmd, gmd, rel_tol=1e-9)
        for p, v in [(0.05, r.p05), (0.5, r.p50), (0.95, r.p95)]:
            assert math.isclose(v, np.quantile(x, p), rel_tol=1e-12)
        u = np.unique(x)
        assert list(r.lowest) == list(u[:5]) and list(r.highest) == list(u[-5:])


def test_density_by_target(spark, sf001):
    got = loans.loan_density_by_target(spark, sf001).collect()
    _, rows = duckdb_rows("SELECT TARGET, AMT_CREDIT FROM loan_applications WHERE AMT_CREDIT IS NOT NULL", sf001)
    allx = np.array([r[1] for r in rows])
    grid = np.linspace(allx.min(), allx.max(), 200)
    for t in (0, 1):
        x = np.array([r[1] for r in rows if r[0] == t])
        h = x.std(ddof=1) * len(x) ** -0.2
        dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(1) / (len(x) * h * math.sqrt(2 * math.pi))
        mine = sorted((r.point, r.density) for r in got if r.target == t)
        assert len(mine) == 200
        assert np.allclose([d for _, d in mine], dens, rtol=1e-7, atol=1e-300)


def test_residual_diagnostics(spark, sf01):
    r = loans.annuity_residual_diagnostics(spark, sf01).collect()[0]
    _, rows = duckdb_rows("SELECT SK_ID_CURR, AMT_INCOME_TOTAL, AMT_ANNUITY FROM loan_applications WHERE TARGET = 1 AND AMT_ANNUITY IS NOT NULL ORDER BY SK_ID_CURR", sf01)
    a = np.array([(x, y) for _, x, y in rows])
    b1, b0 = np.polyfit(a[:, 0], a[:, 1], 1)
    e = a[:, 1] - b0 - b1 * a[:, 0]
    assert math.isclose(r.durbin_watson, np.sum(np.diff(e) ** 2) / np.sum(e * e), rel_tol=1e-8)
    d = e - e.mean()
    s = (d**3).mean() / (d**2).mean() ** 1.5
    k = (d**4).mean() / (d**2).mean() ** 2
    assert math.isclose(r.jarque_bera, len(e) / 6 * (s * s + (k - 3) ** 2 / 4), rel_tol=1e-6)
    X = np.column_stack([np.ones(len(e)), a[:, 0]])
    ev = np.linalg.eigvalsh(X.T @ X)
    assert math.isclose(r.condition_number, math.sqrt(ev.max() / ev.min()), rel_tol=1e-6)
    assert 0 <= r.omnibus_p_value <= 1


def test_default_risk_classifier_laws(spark, sf01, tmp_path):
    got = loans.default_risk_classifier(spark, sf01, str(tmp_path / "clf"))
    _, rows = duckdb_rows("SELECT SK_ID_CURR, TARGET FROM loan_applications", sf01)
    target = dict(rows)
    scores = {r.sk_id_curr: r.probability for r in got.collect()}
    assert len(scores) == len(target) and all(0 <= p <= 1 for p in scores.values())
    held = [(scores[i], target[i]) for i in target if i % 5 == 0]
    pos = np.array([p for p, t in held if t == 1])
    neg = np.array([p for p, t in held if t == 0])
    train_rate = np.mean([t for i, t in target.items() if i % 5 != 0])
    mean_p = np.mean([p for p, _ in held])
    assert abs(mean_p - train_rate) <= 0.02
    if len(pos) >= 100 and len(neg) >= 100:
        auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
        assert auc >= 0.64


def test_information_value_matches_sql(spark, sf01):
    assert_matches_sql(loans.default_information_value(spark, sf01), loans.DEFAULT_INFORMATION_VALUE_SQL, sf01)
