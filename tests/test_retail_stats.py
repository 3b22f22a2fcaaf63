import math

import numpy as np
from pyspark.sql import functions as F
from quarry.plans import retail, retail_stats as rs
from tests.oracle import duckdb_rows


def _pairs(sf):
    _, rows = duckdb_rows(retail.ENRICHED_SALES_CTE + "SELECT sell_price, sales FROM enriched WHERE sell_price IS NOT NULL AND sales IS NOT NULL", sf)
    return np.array(rows, dtype=float)


def _avg_rank(v):
    order = np.argsort(v, kind="stable")
    r = np.empty(len(v))
    r[order] = np.arange(1, len(v) + 1)
    _, inv = np.unique(v, return_inverse=True)
    sums = np.bincount(inv, r)
    cnt = np.bincount(inv)
    return (sums / cnt)[inv]


def test_spearman(spark, sf01):
    xy = _pairs(sf01)
    rho = np.corrcoef(_avg_rank(xy[:, 0]), _avg_rank(xy[:, 1]))[0, 1]
    n = len(xy)
    got = rs.price_sales_spearman_test(spark, sf01).collect()[0]
    assert got.n == n and math.isclose(got.rho, rho, rel_tol=1e-9)
    assert math.isclose(got.s_statistic, (n**3 - n) * (1 - rho) / 6, rel_tol=1e-9)


def test_density_against_numpy(spark, sf001):
    got = rs.sales_density_by_category(spark, sf001).collect()
    _, rows = duckdb_rows(retail.ENRICHED_SALES_CTE + "SELECT category_of_product, sell_price FROM enriched WHERE sell_price IS NOT NULL", sf001)
    by = {}
    for c, p in rows:
        by.setdefault(c, []).append(p)
    for c, vals in by.items():
        x = np.array(vals)
        n = len(x)
        s = x.std(ddof=1)
        q = np.quantile(x, 0.75) - np.quantile(x, 0.25)
        h = 0.9 * min(s, q / 1.34) * n ** -0.2
        if h <= 0:
            h = 0.9 * s * n ** -0.2 or 1.0
        grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 512)
        dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(1) / (n * h * math.sqrt(2 * math.pi))
        mine = sorted((r.point, r.x, r.density, r.count_density) for r in got if r.category_of_product == c)
        assert len(mine) == 512
        for (pt, gx, d, cd), ex, ed in zip(mine, grid, dens):
            assert math.isclose(gx, ex, rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(d, ed, rel_tol=1e-7, abs_tol=1e-12)
            assert math.isclose(cd, n * ed, rel_tol=1e-7, abs_tol=1e-9)


def test_royston_matches_known_value():
    # A right-skewed sample: W falls well below 1 and the p-value is small.
    x = np.array([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236], dtype=float)
    w, p = rs._royston_w(x)
    assert 0.75 < w < 0.83 and 0.0 < p < 0.02
    rng = np.random.default_rng(0)
    w2, p2 = rs._royston_w(rng.normal(size=500))
    assert w2 > 0.99 and p2 > 0.01


def test_normality_screen_segments(spark, sf001):
    got = rs.sales_normality_screen(spark, sf001, sample_size=50).collect()
    assert got and all(r.n <= 50 for r in got)


def test_sample_exact_and_repeatable(spark, sf001):
    a = rs.retail_sample_rows(spark, sf001, n=100).collect()
    b = rs.retail_sample_rows(spark.newSession(), sf001, n=100).collect()
    assert len(a) == 100 and sorted(map(tuple, a)) == sorted(map(tuple, b))
    g = rs.retail_sample_rows(spark, sf001, n=30, group="category_of_product").groupBy("group_value").count().collect()
    assert all(r["count"] == 30 for r in g)


def test_stratified_split_exact(spark, sf001):
    df = rs.sales_stratified_split(spark, sf001)
    per = df.groupBy("stratum").agg(F.count(F.lit(1)).alias("m"), F.count_if(F.col("split") == "train").alias("t")).collect()
    for r in per:
        assert r.t == math.ceil(0.75 * r.m)
    again = rs.sales_stratified_split(spark, sf001)
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, again.collect()))
