from pyspark.sql import functions as F

from quarry.plans import retail
from quarry.sources import common
from quarry.sources import retail as src
from tests.oracle import assert_matches_sql


def test_sales_band_summary_matches_sql(spark, sf01):
    assert_matches_sql(retail.sales_band_summary(spark, sf01), retail.SALES_BAND_SUMMARY_SQL, sf01)


def test_parse_day_is_strict(spark):
    rows = [("05-01-2020",), ("31-02-2020",), ("2020/01/05",), ("5-1-2020",), (None,), ("05-01-0000",), ("29-02-2021",)]
    got = [r[0] for r in spark.createDataFrame(rows, "d string").select(src.parse_day(F.col("d"))).collect()]
    assert str(got[0]) == "2020-01-05"
    assert got[1:] == [None, None, None, None, None, None]


def test_sales_band_edges(spark):
    rows = [(None,), (-1,), (0,), (1,), (10,), (11,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s int").select(src.sales_band(F.col("s"))).collect()]
    assert got == [None, None, 1, 2, 2, 3]


def test_enrich_job_counts_add_up(spark, sf001, tmp_path):
    report = src.run_enrich_job(spark, sf001, str(tmp_path / "out"))
    assert report["rows_read"] == report["rows_kept"] + report["rows_merged_as_repeats"] + report["rows_quarantined"]
    assert report["rows_quarantined"] > 0
    written = spark.read.parquet(f"{report['folder']}/enriched_sales")
    assert set(src.ENRICHED_COLUMNS) == set(written.columns)


import math

import numpy as np
import pytest

from tests.oracle import duckdb_rows

SQL_CASES = [
    "retail_missing_report", "sales_summary_profile", "sales_dispersion", "sales_histogram",
    "sales_box_stats_by_category", "sales_two_way_tables", "sales_weekday_profile", "top_products_by_revenue",
    "sales_state_geo_totals", "table_structure_report", "suspected_stockouts",
]


@pytest.mark.parametrize("name", SQL_CASES)
def test_profile_matches_sql(spark, sf01, name):
    assert_matches_sql(getattr(retail, name)(spark, sf01), getattr(retail, name.upper() + "_SQL"), sf01)


def test_describe_matches_numpy(spark, sf01):
    got = {r.measure: r for r in retail.sales_describe_profile(spark, sf01).collect()}
    _, rows = duckdb_rows(retail.ENRICHED_SALES_CTE + "SELECT sales, sell_price FROM enriched", sf01)
    for k, m in enumerate(["sales", "sell_price"]):
        x = np.sort(np.array([r[k] for r in rows if r[k] is not None], dtype=float))
        n = len(x)
        r = got[m]
        med = np.median(x)
        t = int(math.floor(0.1 * n))
        d = x - x.mean()
        m2, m3, m4 = (d**2).mean(), (d**3).mean(), (d**4).mean()
        assert r.n == n
        assert math.isclose(r.median, med, rel_tol=1e-12)
        assert math.isclose(r.trimmed, x[t:n - t].mean(), rel_tol=1e-9)
        assert math.isclose(r.mad, 1.4826 * np.median(np.abs(x - med)), rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r.skew, m3 / m2**1.5 * ((n - 1) / n) ** 1.5, rel_tol=1e-7)
        assert math.isclose(r.kurtosis, (m4 / m2**2) * (1 - 1 / n) ** 2 - 3, rel_tol=1e-7)
        assert math.isclose(r.se, x.std(ddof=1) / math.sqrt(n), rel_tol=1e-9)


def test_approx_outlet_profile_within_bounds(spark, sf01):
    got = {r.outlet: r for r in retail.retail_approx_outlet_profile(spark, sf01).collect()}
    _, rows = duckdb_rows("SELECT outlet, count(*), count(DISTINCT product_identifier), list(sales) FROM retail_sales GROUP BY 1", sf01)
    for outlet, n, distinct, sales in rows:
        r = got[outlet]
        assert r.n_rows == n
        assert abs(r.approx_products - distinct) <= 0.05 * distinct
        v = np.sort(np.array([s for s in sales if s is not None]))
        m = len(v)
        for q, val in [(0.5, r.approx_median), (0.9, r.approx_p90)]:
            target = math.ceil(q * m)
            ranks = np.nonzero(v == val)[0] + 1
            assert ranks.size and min(abs(ranks - target)) <= 0.01 * m + 1


def test_tasks_hold_a_bounded_number_of_sales(spark, sf001, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 200)
    n_tasks = -(-src.read_table(spark, sf001, "retail_sales").count() // 200)
    assert src.enriched_sales(spark, sf001).rdd.getNumPartitions() == n_tasks > 8
    assert retail.suspected_stockouts(spark, sf001).rdd.getNumPartitions() == n_tasks


def test_enriched_weeks_are_written_in_few_files(spark, sf001, tmp_path):
    retail.retail_enrich_sales(spark, sf001, str(tmp_path))
    weeks = list((tmp_path / "enriched_sales").glob("week_id=*"))
    assert weeks and all(len(list(w.glob("part-*"))) == 1 for w in weeks)


def test_describe_plans_start_from_stored_values(spark, sf001):
    files = retail.sales_describe_profile(spark, sf001).inputFiles()
    assert files and not any("retail_sales" in f for f in files)
