import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.plans import flights as fl
from tests.oracle import assert_matches_sql, duckdb_rows

SQL_CASES = [
    ("flight_fares_ingest", fl.FLIGHT_FARES_INGEST_SQL),
    ("fare_stats_by_airline", fl.FARE_STATS_BY_AIRLINE_SQL),
    ("fare_mean_by_group", fl.FARE_MEAN_BY_GROUP_SQL),
    ("flight_share_by_city_and_airline", fl.FLIGHT_SHARE_BY_CITY_AND_AIRLINE_SQL),
    ("duration_per_flight", fl.DURATION_PER_FLIGHT_SQL),
    ("fare_histogram_by_days_left", fl.FARE_HISTOGRAM_BY_DAYS_LEFT_SQL),
    ("fare_trend_by_class", fl.FARE_TREND_BY_CLASS_SQL),
    ("fare_correlation_matrix", fl.FARE_CORRELATION_MATRIX_SQL),
    ("hub_traffic", fl.HUB_TRAFFIC_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES)
def test_matches_sql(spark, sf01, name, sql):
    assert_matches_sql(getattr(fl, name)(spark, sf01), sql, sf01)


@pytest.fixture(scope="module")
def prices(sf01):
    _, rows = duckdb_rows(fl.CLEAN_FARES_CTE + "SELECT price, airline, departure_time, arrival_time, duration, days_left, stops FROM fares", sf01)
    return rows


def test_ols_with_stops(spark, sf01, prices):
    y = np.array([r[0] for r in prices])
    X = np.column_stack([np.ones(len(y)), [r[4] for r in prices], [r[5] for r in prices],
                         [1.0 if r[6] == "zero" else 0.0 for r in prices], [1.0 if r[6] == "one" else 0.0 for r in prices]])
    b = np.linalg.lstsq(X, y, rcond=None)[0]
    e = y - X @ b
    s2 = e @ e / (len(y) - 5)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
    got = fl.fare_ols_with_stops(spark, sf01).collect()
    assert [r.term for r in got] == ["(Intercept)", "duration", "days_left", "stop_zero", "stop_one"]
    for r, bj, sj in zip(got, b, se):
        assert math.isclose(r.estimate, bj, rel_tol=1e-7, abs_tol=1e-6)
        assert math.isclose(r.std_error, sj, rel_tol=1e-6)
    r2 = 1 - (e @ e) / ((y - y.mean()) @ (y - y.mean()))
    assert math.isclose(got[0].r2, r2, rel_tol=1e-8)


def test_budget_days_reach_the_budget(spark, sf01, prices):
    design, y = np.array([[1.0, r[4], r[5]] for r in prices]), np.array([r[0] for r in prices])
    b = np.linalg.lstsq(design, y, rcond=None)[0]
    cases = spark.createDataFrame([(4500.0, 2.0), (9000.0, 11.5)], "budget double, duration double")
    for r in fl.fare_budget_days(spark, sf01, cases).collect():
        assert np.allclose([r.b0, r.b_duration, r.b_days_left], b, rtol=1e-7)
        assert math.isclose(r.predicted_at_30, b @ [1, r.duration, 30], rel_tol=1e-7)
        assert abs(b @ [1, r.duration, r.days_left_needed] - r.budget) <= 0.0051 * abs(b[2])


def test_discriminant_matches_numpy(spark, sf001):
    got = {r.fare_id: r for r in fl.airline_discriminant(spark, sf001).collect()}
    f = fl.fares(spark, sf001).select("fare_id", "airline", "price", "duration", "days_left").collect()
    X = np.array([[r.price, r.duration, r.days_left] for r in f], dtype=float)
    lab = np.array([r.airline for r in f])
    classes = sorted(set(lab))
    n, k = len(lab), len(classes)
    S = sum(((X[lab == c] - X[lab == c].mean(0)).T @ (X[lab == c] - X[lab == c].mean(0))) for c in classes) / (n - k)
    Si = np.linalg.inv(S)
    D = np.column_stack([X @ Si @ X[lab == c].mean(0) - X[lab == c].mean(0) @ Si @ X[lab == c].mean(0) / 2 + math.log((lab == c).mean()) for c in classes])
    P = np.exp(D - D.max(1, keepdims=True))
    P /= P.sum(1, keepdims=True)
    for i, r in enumerate(f):
        g = got[r.fare_id]
        assert g.predicted_airline == classes[int(np.argmax(D[i]))]
        assert math.isclose(g.posterior, P[i].max(), rel_tol=1e-6)


def test_kmeans_laws(spark, sf001):
    got = fl.fare_kmeans_clusters(spark, sf001).orderBy("cluster").collect()
    pts = np.array([[r.duration, r.days_left, r.price] for r in fl.fares(spark, sf001).filter("duration is not null and price is not null").collect()], dtype=float)
    centers = np.array([[r.center_duration, r.center_days_left, r.center_price] for r in got])
    assert len(got) == 3 and all(r.n > 0 for r in got)
    assert sum(r.n for r in got) == len(pts)
    assert [r.center_price for r in got] == sorted(r.center_price for r in got)
    d = ((pts[:, None, :] - centers[None, :, :]) ** 2).sum(-1)
    a = d.argmin(1)
    for c in range(3):
        assert np.allclose(pts[a == c].mean(0), centers[c], rtol=1e-6)
        assert math.isclose(d[a == c, c].sum(), got[c].within_ss, rel_tol=1e-6)


def test_hub_traffic_coordinates(spark, sf001):
    places = spark.createDataFrame([("Ardent", 1.5, 2.5), ("Nowhere", 0.0, 0.0)], "city string, latitude double, longitude double")
    got = {r.city: r for r in fl.hub_traffic(spark, sf001, places).collect()}
    assert "Nowhere" not in got
    assert got["Ardent"].latitude == 1.5
    assert sum(r.departures for r in got.values()) == sum(r.arrivals for r in got.values())


def test_significance_tree_partitions_days_left(spark, sf001):
    nodes = fl.days_left_significance_tree(spark, sf001).collect()
    leaves = sorted((r.days_left_low, r.days_left_high) for r in nodes if r.is_leaf)
    assert leaves[0][0] == 1 and leaves[-1][1] == 49
    for (a, b), (c, d) in zip(leaves, leaves[1:]):
        assert c == b + 1


def test_city_trees_probabilities_sum_to_one(spark, sf001):
    got = fl.city_tree_classifiers(spark, sf001).groupBy("target", "case_id").agg(F.sum("probability").alias("s")).collect()
    assert got and all(math.isclose(r.s, 1.0, rel_tol=1e-9) for r in got)


def test_parts_of_a_study_share_its_clean_fares(spark, sf001, tmp_path, monkeypatch):
    def again(*_):
        raise AssertionError("fares were cleaned again")

    monkeypatch.setattr(fl.ingest, "clean_fares", again)
    monkeypatch.setattr(fl, "STUDY_PARTS", {"hub_traffic": fl.hub_traffic})
    rows = {r.table_name: r.n_rows for r in fl.flight_fare_study(spark, sf001, str(tmp_path)).collect()}
    assert rows["clean_fares"] > rows["hub_traffic"] > 0
