"""Reports on the exported record tables."""

import os

import pytest

from quarry.plans import care_records
from quarry.sources.care_records import loaded_records
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

REPORTS = [
    "care_records_load", "inactive_clinics", "clinic_with_no_ambulance", "last_maintenance_date_six_months", "escalated_tickets",
    "recurring_appointments", "negative_feedback_users", "tips_campaign", "referral_leaderboard", "error_logs", "modified_logs",
    "users_with_edit_access", "inactive_users", "recent_login", "double_booked_appointments", "member_history",
    "nearest_hospital_by_speciality", "app_reference_audit", "clinic_free_times",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_sql(spark, report, scale):
    folder = os.path.join(data_root(), scale)
    assert_matches_sql(getattr(care_records, report)(spark, folder), getattr(care_records, f"{report.upper()}_SQL"), folder)


def test_invalid_records_are_not_loaded(spark):
    rows = [("a", "u", None), ("a", "u", None), ("b", "u", "Open"), ("b", "v", "Open"), ("c", None, "Open"), (None, "u", "Open")]
    export = spark.createDataFrame([(r,) for r in rows] + [(None,)], "activity_tracker struct<activity_ID:string,assigned_to:string,activity_status:string>")
    assert [tuple(r) for r in loaded_records(export, "activity_tracker").collect()] == [("a", "u", "Open")]
