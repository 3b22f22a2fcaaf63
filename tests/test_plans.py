"""Physical-plan checks: no row-at-a-time Python, no Cartesian products, pruned scans."""

import pytest

from quarry.plans import documents, flights, healthcare, loans, retail

QUERIES = [
    (retail.sales_band_summary, "retail_sales"),
    (retail.top_products_by_revenue, "retail_sales"),
    (retail.sales_weekday_profile, "retail_sales"),
    (flights.fare_mean_by_group, "flight_fares"),
    (flights.airline_discriminant, "flight_fares"),
    (healthcare.accounts_receivable, "income"),
    (loans.defaulter_credit_breakdowns, "loan_applications"),
    (documents.document_tfidf, "documents"),
    (documents.resume_catalog_matches, "documents"),
]


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("fn,table", QUERIES, ids=[q[0].__name__ for q in QUERIES])
def test_plan_is_distributed_and_pruned(spark, sf001, fn, table):
    plan = _plan(fn(spark, sf001))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(flights.fare_mean_by_group(spark, sf001))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "price" in schema and "source_city" not in schema and "flight:" not in schema


def test_aggregations_combine_map_side(spark, sf001):
    plan = _plan(retail.sales_band_summary(spark, sf001))
    assert plan.count("HashAggregate") >= 2
