import pytest

from quarry.plans import healthcare as hc
from tests.oracle import assert_matches_sql

CASES = [
    ("all_time_open_hospitals", hc.ALL_TIME_OPEN_HOSPITALS_SQL),
    ("full_capacity_hospitals", hc.FULL_CAPACITY_HOSPITALS_SQL),
    ("users_by_subscription", hc.USERS_BY_SUBSCRIPTION_SQL),
    ("statewise_users", hc.STATEWISE_USERS_SQL),
    ("accounts_payable", hc.ACCOUNTS_PAYABLE_SQL),
    ("accounts_receivable", hc.ACCOUNTS_RECEIVABLE_SQL),
    ("excess_amount_received", hc.EXCESS_AMOUNT_RECEIVED_SQL),
    ("hospital_income", hc.HOSPITAL_INCOME_SQL),
    ("expenditure_report", hc.EXPENDITURE_REPORT_SQL),
    ("monthly_plan_users", hc.MONTHLY_PLAN_USERS_SQL),
    ("blood_donation_candidates", hc.BLOOD_DONATION_CANDIDATES_SQL),
    ("uninsured_with_condition", hc.UNINSURED_WITH_CONDITION_SQL),
    ("benefit_enrolled_staff", hc.BENEFIT_ENROLLED_STAFF_SQL),
    ("staff_many_leaves", hc.STAFF_MANY_LEAVES_SQL),
    ("staff_overtime", hc.STAFF_OVERTIME_SQL),
    ("female_staff_over_24", hc.FEMALE_STAFF_OVER_24_SQL),
    ("experienced_salary_by_department", hc.EXPERIENCED_SALARY_BY_DEPARTMENT_SQL),
    ("healthcare_key_audit", hc.HEALTHCARE_KEY_AUDIT_SQL),
    ("healthcare_column_audit", hc.HEALTHCARE_COLUMN_AUDIT_SQL),
    ("monthly_cash_statement", hc.MONTHLY_CASH_STATEMENT_SQL),
    ("income_payment_method_mix", hc.INCOME_PAYMENT_METHOD_MIX_SQL),
    ("payment_retention_cohorts", hc.PAYMENT_RETENTION_COHORTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_view_matches_sql(spark, sf01, name, sql):
    fn = hc.VIEWS.get(name) or getattr(hc, name)
    assert_matches_sql(fn(spark, sf01), sql, sf01)


@pytest.mark.parametrize("name,sql", [(n, s) for n, s in CASES if n in ("statewise_users", "hospital_income", "staff_overtime")])
def test_view_matches_sql_on_odd_rows(spark, name, sql):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches_sql(hc.VIEWS[name](spark, odd), sql, odd)


def test_tables_load_counts(spark, sf01, tmp_path):
    df = hc.healthcare_tables_load(spark, sf01, str(tmp_path / "load"))
    assert_matches_sql(df, hc.HEALTHCARE_TABLES_LOAD_SQL, sf01)
    for r in df.collect():
        assert r.n_read == r.n_loaded + r.n_repeats + r.n_quarantined


def test_apply_defaults(spark):
    df = spark.createDataFrame([("a", None), ("b", "Closed")], "ticket_id string, ticket_status string")
    filled = hc.apply_defaults(df, {"ticket_status": "Pending"}, fill_nulls=True)
    assert [r.ticket_status for r in filled.orderBy("ticket_id").collect()] == ["Pending", "Closed"]
    added = hc.apply_defaults(df.drop("ticket_status"), {"ticket_status": "Pending"})
    assert {r.ticket_status for r in added.collect()} == {"Pending"}


def test_all_reporting_views_are_defined(spark, sf001):
    sizes = {r.view_name: r.n_rows for r in hc.healthcare_reporting_views(spark, sf001).collect()}
    assert len(sizes) == 30
    assert sizes["referral_leaderboard"] == spark.table("referral_leaderboard").count() > 0
