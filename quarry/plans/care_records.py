"""Reports on the app's record export: clinics, ambulances, appointments, feedback,
tickets, referrals, activity logs, user roles, health conditions and tips."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.exprs import completed_years, fold
from quarry.operators.nearest import coordinates, nearest_of_each_kind
from quarry.session import job_folder
from quarry.sources import care_records as src
from quarry.sources.common import write_table
from quarry.sources.healthcare import loaded_table
from quarry.sources.readers import read_table
from quarry.sources.schemas import CARE_NOT_NULL, CARE_RECORDS, DEFAULTS, NOT_NULL, PRIMARY_KEYS, SCHEMAS

#: Appointments are matched for overlaps within slots of this many seconds.
SLOT_SECONDS = 3600


def _records(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return src.loaded_records(read_table(spark, data_dir, "care_records"), table)


def _with_person(records: DataFrame, column: str, people: DataFrame, columns: list[Column | str]) -> DataFrame:
    """Records joined to the person whose key ``column`` holds; records without one are left out."""
    key = "employeeID" if "employeeID" in people.columns else "user_ID"
    return records.join(people.select(F.col(key).alias("_person"), *columns), F.col(column) == F.col("_person"))


def _with_member(spark: SparkSession, data_dir: str, records: DataFrame, column: str, columns: list[Column | str]) -> DataFrame:
    return _with_person(records, column, loaded_table(spark, data_dir, "members"), columns)


def care_records_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the ten record tables, write loaded and quarantined records, report counts."""
    return src.run_load_job(spark, data_dir, output_dir)


def inactive_clinics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinics marked inactive, with contact and place."""
    return _records(spark, data_dir, "clinics").where(~F.col("active_status")).select("clinic_id", "clinic_name", "email", "city", "state", "zip_code")


def clinic_with_no_ambulance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinics whose ambulance is blank (an unknown one does not count), with the doctor to contact, by name."""
    clinics = _records(spark, data_dir, "clinics").where(F.rtrim("ambulance") == "")
    found = _with_member(spark, data_dir, clinics, "doctor", [F.col("full_name").alias("doctor_name"), "phoneNumber", "personal_emailID"])
    return found.select("clinic_id", "clinic_name", "address", "city", "state", "zip_code", "doctor_name", "phoneNumber", "personal_emailID").orderBy("clinic_name")


def last_maintenance_date_six_months(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2022, 10, 23)) -> DataFrame:
    """Owned ambulances last serviced before the cutoff, with their driver, longest unserviced first."""
    due = _records(spark, data_dir, "ambulance").where(F.col("self_owned") & (F.col("last_maintenance_date") < F.lit(cutoff)))
    found = _with_person(due, "driver", loaded_table(spark, data_dir, "staff"), ["full_name", "phoneNumber"])
    columns = ["ambulance_id", "full_name", "phoneNumber", "ambulance_number", "operation_start_time", "operation_end_time", "last_maintenance_date"]
    return found.select(*columns).orderBy("last_maintenance_date")


def escalated_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escalated support tickets with the user they concern."""
    tickets = _records(spark, data_dir, "ticket").where(fold(F.col("ticket_status")) == "escalated")
    found = _with_member(spark, data_dir, tickets, "user_id", ["full_name", "personal_emailID"])
    return found.select("ticket_id", "full_name", "personal_emailID", "issue_related_to", "ticket_description")


def recurring_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring appointments with their doctor, by date."""
    doctor = [F.col("full_name").alias("doctor_name"), "specialisation", "experience", "department"]
    found = _with_member(spark, data_dir, _records(spark, data_dir, "appointments").where("recurring"), "doctor", doctor)
    columns = ["AppointmentID", F.col("Appointment_Date").alias("last_appointment_date"), "start_time", "end_time", "doctor_name", "specialisation", "experience", "department"]
    return found.select(*columns).orderBy("last_appointment_date")


def negative_feedback_users(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Negative feedback with its author and the author's age in completed years, by feedback date."""
    negative = _records(spark, data_dir, "feedback").where(fold(F.col("feedback_type")) == "negative")
    age = completed_years(F.col("dateOfbirth"), F.lit(as_of)).alias("age")
    found = _with_member(spark, data_dir, negative, "given_by", ["full_name", "gender", "login_as", age, "personal_emailID"])
    columns = ["FeedbackID", "full_name", "gender", "login_as", "age", "personal_emailID", "feedback_subject", "feedback_description", "rating"]
    return found.orderBy("feedback_date").select(*columns)


def tips_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user and health tip for the user's condition."""
    tips = _records(spark, data_dir, "tips_n_info").select("tip_id", "title", "tip_description", F.col("health_condition").alias("health_condition_id"))
    advice = _records(spark, data_dir, "health_condition").join(tips, "health_condition_id")
    found = loaded_table(spark, data_dir, "members").join(advice, F.col("health_condition") == F.col("health_condition_id"))
    return found.select(
        "user_ID", "tip_id", "full_name", "gender", "blood_group", "Usual_Requirements", "personal_emailID",
        "health_condition_name", "health_condition_description", "title", "tip_description",
    )


def referral_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrers with the number and latest date of their referrals, most referrals first.

    Referrals are counted per code before the join, so that a popular code is one row in it.
    """
    per_code = _records(spark, data_dir, "referrals").groupBy(F.col("Referred_code").alias("Referral_code")).agg(
        F.count("*").alias("n_referrals"), F.max("referral_date").alias("last_referral_date"))
    found = loaded_table(spark, data_dir, "members").join(per_code, "Referral_code")
    return found.select("user_ID", "full_name", "personal_emailID", "n_referrals", "last_referral_date").orderBy(F.desc("n_referrals"))


def _with_assignee(spark: SparkSession, data_dir: str, activities: DataFrame) -> DataFrame:
    return _with_member(spark, data_dir, activities, "assigned_to", [F.col("login_as").alias("user_type"), F.col("full_name").alias("name_of_user")])


def error_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity records in error state with the user they are assigned to, by creation date."""
    failed = _records(spark, data_dir, "activity_tracker").where(fold(F.col("activity_status")) == "error")
    columns = ["activity_ID", "created_date", "title", "activity_description", "activity_type", "user_type", "name_of_user"]
    return _with_assignee(spark, data_dir, failed).select(*columns).orderBy("created_date")


def modified_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity records modified after creation, with the user they are assigned to, by creation date."""
    modified = _records(spark, data_dir, "activity_tracker").where("created_date <> last_modified_date")
    columns = ["activity_ID", "created_date", "last_modified_date", "title", "activity_description", "activity_type", "user_type", "name_of_user"]
    return _with_assignee(spark, data_dir, modified).select(*columns).orderBy("created_date")


def _roles(spark: SparkSession, data_dir: str, condition: Column) -> DataFrame:
    """Role records with their user, where the condition holds; ``user_active`` is the user's own flag."""
    roles = _records(spark, data_dir, "user_role")
    found = _with_member(spark, data_dir, roles, "user_id", ["full_name", "login_as", F.col("active_status").alias("user_active")])
    return found.where(condition).select("role_id", "full_name", "login_as", "username", "last_login")


def users_with_edit_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose role grants edit access, with their login name and last login."""
    return _roles(spark, data_dir, F.col("edit_access"))


def inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose own flag, not that of the role, is inactive."""
    return _roles(spark, data_dir, ~F.col("user_active"))


def recent_login(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Users whose last login falls in the given year."""
    return _roles(spark, data_dir, F.col("last_login").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))))


VIEWS = {
    "inactive_clinics": inactive_clinics,
    "clinic_with_no_ambulance": clinic_with_no_ambulance,
    "last_maintenance_date_six_months": last_maintenance_date_six_months,
    "escalated_tickets": escalated_tickets,
    "recurring_appointments": recurring_appointments,
    "negative_feedback_users": negative_feedback_users,
    "tips_campaign": tips_campaign,
    "referral_leaderboard": referral_leaderboard,
    "error_logs": error_logs,
    "modified_logs": modified_logs,
    "users_with_edit_access": users_with_edit_access,
    "inactive_users": inactive_users,
    "recent_login": recent_login,
}


def double_booked_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of appointments that put one doctor in two places at once, with the seconds they share.

    Each appointment is spread over the time slots it touches and meets only
    those that start during it in the same slot, so a busy doctor's day is not
    paired in full. Equal starts are told apart by id.
    """
    booked = _records(spark, data_dir, "appointments").where("end_time > start_time").select("AppointmentID", "doctor", "Appointment_Date", "start_time", "end_time")
    slot = F.floor(F.col("start_time") / SLOT_SECONDS)
    later = booked.withColumn("slot", slot)
    earlier = booked.select(
        F.col("AppointmentID").alias("other"), "doctor", "Appointment_Date", F.col("start_time").alias("other_start"), F.col("end_time").alias("other_end"),
        F.explode(F.sequence(slot, F.floor((F.col("end_time") - 1) / SLOT_SECONDS))).alias("slot"),
    )
    starts_first = F.struct("other_start", "other") < F.struct("start_time", "AppointmentID")
    pairs = later.join(earlier, ["doctor", "Appointment_Date", "slot"]).where(starts_first & (F.col("start_time") < F.col("other_end")))
    return pairs.select(
        F.least("AppointmentID", "other").alias("first_id"), F.greatest("AppointmentID", "other").alias("second_id"), "doctor",
        F.col("Appointment_Date").alias("appointment_date"), (F.least("end_time", "other_end") - F.col("start_time")).alias("overlap_seconds"),
    )


def member_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write and return each member's appointments, payments, feedback and referrals in time order.

    Events are numbered within their day and shifted by the member's events of
    earlier days, so that no task has to hold all events of a busy member.
    """
    def events(kind: str, records: DataFrame, user: str, date: str, event: str) -> DataFrame:
        return records.select(F.col(user).alias("user_ID"), F.col(date).alias("event_date"), F.lit(kind).alias("kind"), F.col(event).alias("event_id"))

    found = (
        events("appointment", _records(spark, data_dir, "appointments"), "patient", "Appointment_Date", "AppointmentID")
        .unionByName(events("payment", loaded_table(spark, data_dir, "income"), "user_id", "transaction_date", "income_id"))
        .unionByName(events("feedback", _records(spark, data_dir, "feedback"), "given_by", "feedback_date", "FeedbackID"))
        .unionByName(events("referral", _records(spark, data_dir, "referrals"), "Referree", "referral_date", "ReferralID"))
        .where("event_date IS NOT NULL")
        .join(loaded_table(spark, data_dir, "members").select("user_ID"), "user_ID", "left_semi")
    )
    by_day = Window.partitionBy("user_ID").orderBy("event_date")
    days = found.groupBy("user_ID", "event_date").agg(F.count("*").alias("n")).select(
        "user_ID", "event_date", (F.sum("n").over(by_day) - F.col("n")).alias("n_before"),
        F.date_diff("event_date", F.lag("event_date").over(by_day)).alias("gap"))
    in_day = F.row_number().over(Window.partitionBy("user_ID", "event_date").orderBy("kind", "event_id"))
    history = found.withColumn("in_day", in_day).join(days, ["user_ID", "event_date"]).select(
        "user_ID", (F.col("n_before") + F.col("in_day")).alias("event_no"), "event_date", "kind", "event_id",
        F.when(F.col("in_day") > 1, 0).otherwise(F.col("gap")).alias("days_since_previous"))
    folder = job_folder(spark, "member_history", output_dir)
    write_table(history, folder)
    return spark.read.parquet(folder)


def nearest_hospital_by_speciality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest active hospital of each speciality for every clinic, to refer patients to.

    Clinics and hospitals without a readable place are left out, and so are hospitals without a speciality.
    """
    place = coordinates(F.col("location")).alias("place")
    clinics = _records(spark, data_dir, "clinics").select("clinic_id", place).where("place IS NOT NULL").select("clinic_id", "place.*")
    hospitals = loaded_table(spark, data_dir, "hospitals").where("active_status AND speciality IS NOT NULL")
    places = hospitals.select(place, F.col("speciality").alias("kind"), F.col("hospital_ID").alias("id")).where("place IS NOT NULL")
    nearest = nearest_of_each_kind(clinics, places.select("place.*", "kind", "id")).withColumnsRenamed({"kind": "speciality", "id": "hospital_ID"})
    named = clinics.join(nearest, ["lat", "lon"]).join(hospitals.select("hospital_ID", "hospital_name"), "hospital_ID")
    return named.select("clinic_id", "speciality", "hospital_ID", "hospital_name", "distance_km")


# ---------------------------------------------------------------- the same results in SQL


def _records_cte(table: str) -> str:
    """The loaded records of one table in SQL."""
    key = CARE_RECORDS[table].names[0]
    complete = " AND ".join(f"{c} IS NOT NULL" for c in [key, *CARE_NOT_NULL.get(table, [])])
    filled = ", ".join(f"coalesce({c}, '{v}') AS {c}" for c, v in DEFAULTS.get(table, {}).items())
    return (
        f"{table}_d AS (SELECT DISTINCT {table}.* FROM care_records WHERE {table} IS NOT NULL),\n"
        f"{table}_u AS (SELECT * FROM {table}_d QUALIFY {key} IS NULL OR count(*) OVER (PARTITION BY {key}) = 1),\n"
        f"{table}_l AS (SELECT * {f'REPLACE ({filled})' if filled else ''} FROM {table}_u WHERE {complete})"
    )


def _people_cte(table: str) -> str:
    complete = " AND ".join(f"{c} IS NOT NULL" for c in NOT_NULL[table])
    return (
        f"{table}_l AS (SELECT * FROM (SELECT * FROM (SELECT DISTINCT * FROM {table}) QUALIFY count(*) OVER (PARTITION BY {PRIMARY_KEYS[table]}) = 1)"
        f" WHERE {complete})"
    )


def _with(*tables: str) -> str:
    return "WITH " + ",\n".join(_records_cte(t) if t in CARE_RECORDS else _people_cte(t) for t in tables) + "\n"


CARE_RECORDS_LOAD_SQL = _with(*CARE_RECORDS) + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count({t}) AS n_read, count({t}) - (SELECT count(*) FROM {t}_d) AS n_repeats,"
    f" (SELECT count(*) FROM {t}_d) - (SELECT count(*) FROM {t}_l) AS n_quarantined, (SELECT count(*) FROM {t}_l) AS n_loaded,"
    + (f" (SELECT count(*) FROM {t}_u JOIN {t}_l USING ({CARE_RECORDS[t].names[0]}) WHERE {t}_u.{next(iter(DEFAULTS[t]))} IS NULL)" if t in DEFAULTS else " 0")
    + " AS n_defaulted FROM care_records"
    for t in CARE_RECORDS
)

INACTIVE_CLINICS_SQL = _with("clinics") + """
SELECT clinic_id, clinic_name, email, city, state, zip_code FROM clinics_l WHERE NOT active_status
"""

CLINIC_WITH_NO_AMBULANCE_SQL = _with("clinics", "members") + """
SELECT clinic_id, clinic_name, c.address, c.city, c.state, zip_code, full_name AS doctor_name, phoneNumber, personal_emailID
FROM clinics_l c JOIN members_l ON doctor = user_ID WHERE rtrim(ambulance) = ''
"""

LAST_MAINTENANCE_DATE_SIX_MONTHS_SQL = _with("ambulance", "staff") + """
SELECT ambulance_id, full_name, phoneNumber, ambulance_number, operation_start_time, operation_end_time, last_maintenance_date
FROM ambulance_l JOIN staff_l ON driver = employeeID WHERE self_owned AND last_maintenance_date < DATE '2022-10-23'
"""

ESCALATED_TICKETS_SQL = _with("ticket", "members") + """
SELECT ticket_id, full_name, personal_emailID, issue_related_to, ticket_description
FROM ticket_l t JOIN members_l m ON t.user_id = m.user_ID WHERE lower(rtrim(ticket_status)) = 'escalated'
"""

RECURRING_APPOINTMENTS_SQL = _with("appointments", "members") + """
SELECT AppointmentID, Appointment_Date AS last_appointment_date, start_time, end_time, full_name AS doctor_name, specialisation, experience, department
FROM appointments_l JOIN members_l ON doctor = user_ID WHERE recurring
"""

NEGATIVE_FEEDBACK_USERS_SQL = _with("feedback", "members") + """
SELECT FeedbackID, full_name, gender, login_as, datesub('year', dateOfbirth, DATE '2024-12-31') AS age, personal_emailID,
       feedback_subject, feedback_description, rating
FROM feedback_l JOIN members_l ON given_by = user_ID WHERE lower(rtrim(feedback_type)) = 'negative'
"""

TIPS_CAMPAIGN_SQL = _with("tips_n_info", "health_condition", "members") + """
SELECT user_ID, tip_id, full_name, gender, blood_group, Usual_Requirements, personal_emailID,
       health_condition_name, health_condition_description, title, tip_description
FROM members_l m JOIN health_condition_l ON m.health_condition = health_condition_id JOIN tips_n_info_l t ON t.health_condition = health_condition_id
"""

REFERRAL_LEADERBOARD_SQL = _with("referrals", "members") + """
SELECT user_ID, any_value(full_name) AS full_name, any_value(personal_emailID) AS personal_emailID, count(*) AS n_referrals,
       max(referral_date) AS last_referral_date
FROM members_l JOIN referrals_l ON Referral_code = Referred_code GROUP BY user_ID
"""

ERROR_LOGS_SQL = _with("activity_tracker", "members") + """
SELECT activity_ID, created_date, title, activity_description, activity_type, login_as AS user_type, full_name AS name_of_user
FROM activity_tracker_l JOIN members_l ON assigned_to = user_ID WHERE lower(rtrim(activity_status)) = 'error'
"""

MODIFIED_LOGS_SQL = _with("activity_tracker", "members") + """
SELECT activity_ID, created_date, last_modified_date, title, activity_description, activity_type, login_as AS user_type, full_name AS name_of_user
FROM activity_tracker_l JOIN members_l ON assigned_to = user_ID WHERE created_date <> last_modified_date
"""

_ROLES_SQL = _with("user_role", "members") + """
SELECT r.role_id, full_name, login_as, username, last_login FROM user_role_l r JOIN members_l m ON r.user_id = m.user_ID WHERE """
USERS_WITH_EDIT_ACCESS_SQL = _ROLES_SQL + "r.edit_access"
INACTIVE_USERS_SQL = _ROLES_SQL + "NOT m.active_status"
RECENT_LOGIN_SQL = _ROLES_SQL + "year(last_login) = 2023"

DOUBLE_BOOKED_APPOINTMENTS_SQL = _with("appointments") + """
SELECT a.AppointmentID AS first_id, b.AppointmentID AS second_id, a.doctor, a.Appointment_Date AS appointment_date,
       least(a.end_time, b.end_time) - greatest(a.start_time, b.start_time) AS overlap_seconds
FROM appointments_l a JOIN appointments_l b ON a.doctor = b.doctor AND a.Appointment_Date = b.Appointment_Date AND a.AppointmentID < b.AppointmentID
WHERE a.end_time > a.start_time AND b.end_time > b.start_time AND a.start_time < b.end_time AND b.start_time < a.end_time
"""

MEMBER_HISTORY_SQL = _with("appointments", "feedback", "referrals", "members", "income") + """
, events AS (
    SELECT patient AS user_ID, Appointment_Date AS event_date, 'appointment' AS kind, AppointmentID AS event_id FROM appointments_l
    UNION ALL SELECT user_id, transaction_date, 'payment', income_id FROM income_l
    UNION ALL SELECT given_by, feedback_date, 'feedback', FeedbackID FROM feedback_l
    UNION ALL SELECT Referree, referral_date, 'referral', ReferralID FROM referrals_l)
SELECT user_ID, row_number() OVER w AS event_no, event_date, kind, event_id, event_date - lag(event_date) OVER w AS days_since_previous
FROM events WHERE event_date IS NOT NULL AND user_ID IN (SELECT user_ID FROM members_l)
WINDOW w AS (PARTITION BY user_ID ORDER BY event_date, kind, event_id)
"""

NEAREST_HOSPITAL_BY_SPECIALITY_SQL = _with("clinics", "hospitals").rstrip() + """,
places AS (
  SELECT 'clinic' AS type, clinic_id AS id, NULL AS name, NULL AS speciality, string_split(location, ',') AS p FROM clinics_l
  UNION ALL
  SELECT 'hospital', hospital_ID, hospital_name, speciality, string_split(location, ',') FROM hospitals_l WHERE active_status AND speciality IS NOT NULL
),
valid AS (
  SELECT * FROM (SELECT *, TRY_CAST(trim(p[1]) AS DOUBLE) AS lat, TRY_CAST(trim(p[2]) AS DOUBLE) AS lon FROM places WHERE len(p) = 2)
  WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)
SELECT c.id AS clinic_id, h.speciality, h.id AS hospital_ID, h.name AS hospital_name,
       2 * 6371 * asin(sqrt(least(1, pow(sin(radians(h.lat - c.lat) / 2), 2)
                                     + cos(radians(c.lat)) * cos(radians(h.lat)) * pow(sin(radians(h.lon - c.lon) / 2), 2)))) AS distance_km
FROM valid c JOIN valid h ON c.type = 'clinic' AND h.type = 'hospital'
QUALIFY row_number() OVER (PARTITION BY c.id, h.speciality ORDER BY distance_km, h.id) = 1
"""


# References between the app's tables by the table they refer to, beyond those of the six main tables' own audit.
REFERENCES: dict[str, list[tuple[str, str]]] = {
    "members": [
        ("clinics", "doctor"), ("diagnostic_cnt", "POC"), ("vets", "doctor"), ("appointments", "patient"), ("appointments", "doctor"),
        ("referrals", "Referree"), ("feedback", "given_by"), ("activity_tracker", "assigned_to"), ("user_role", "user_id"),
        ("ticket", "ticket_owner"), ("ticket", "user_id"),
    ],
    "ambulance": [("hospitals", "ambulance"), ("clinics", "ambulance"), ("diagnostic_cnt", "ambulance"), ("vets", "ambulance"), ("income", "ambulance_id"), ("expenses", "ambulance_id")],
    "vets": [("ambulance", "vet"), ("income", "vet_id"), ("expenses", "vet_id")],
    "clinics": [("ambulance", "clinic"), ("income", "clinic_id"), ("expenses", "clinic_id")],
    "diagnostic_cnt": [("ambulance", "diagnostic_cnt"), ("income", "cnt_id"), ("expenses", "cnt_id")],
    "health_condition": [("members", "health_condition"), ("tips_n_info", "health_condition")],
    "user_role": [("members", "role_ID")],
    "staff": [("ambulance", "driver")],
    "hospitals": [("ambulance", "hospital")],
}


def _values_sql(table: str, column: str, name: str = "r") -> str:
    return f"SELECT {table}.{column} AS {name} FROM " + ("care_records" if table in CARE_RECORDS else table)


def _keys_sql(table: str) -> str:
    return _values_sql(table, (CARE_RECORDS[table] if table in CARE_RECORDS else SCHEMAS[table]).names[0], "k")


def app_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """References of the app's tables to records that do not exist, counted per column.

    Each table is read once for all its columns. References are counted by value
    before they meet the parents' keys, so a record that most rows refer to is a
    single row there. Null and empty references are not checked.
    """
    edges = [(child, column, parent) for parent, children in REFERENCES.items() for child, column in children]

    def listed(columns: dict[str, list[tuple[str, ...]]], names: list[str]) -> DataFrame:
        """One row per value of the given columns, which are those of tables or of the structs in the record export."""
        found, export = [], []
        for table, wanted in columns.items():
            inside = table in CARE_RECORDS
            rows = [F.struct(*[F.lit(v).alias(n) for n, v in zip(names, labels)], F.col(f"{table}.{column}" if inside else column).alias("key")) for column, *labels in wanted]
            if inside:
                export += rows
            else:
                found.append(read_table(spark, data_dir, table).select(F.inline(F.array(*rows))))
        found.append(read_table(spark, data_dir, "care_records").select(F.inline(F.array(*export))))
        return reduce(DataFrame.unionAll, found).where("key <> ''")

    children: dict[str, list[tuple[str, ...]]] = {}
    for child, column, parent in edges:
        children.setdefault(child, []).append((column, child, column, parent))
    first = lambda table: (CARE_RECORDS[table] if table in CARE_RECORDS else SCHEMAS[table]).names[0]
    names = ["table_name", "column_name", "parent"]
    references = listed(children, names).groupBy(*names, "key").agg(F.count(F.lit(1)).alias("n"))
    keys = listed({p: [(first(p), p)] for p in REFERENCES}, ["parent"]).distinct().withColumn("known", F.lit(True))
    counts = references.join(keys, ["parent", "key"], "left").groupBy(*names).agg(F.sum("n").alias("n_checked"), F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).alias("n_violations"))
    every = spark.createDataFrame(edges, "table_name string, column_name string, parent string")
    return every.join(counts, names, "left").fillna(0, ["n_checked", "n_violations"])


APP_REFERENCE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS table_name, '{column}' AS column_name, '{parent}' AS parent, count(*) AS n_checked,"
    f" count(*) FILTER (WHERE r NOT IN (SELECT k FROM ({_keys_sql(parent)}) WHERE k IS NOT NULL)) AS n_violations"
    f" FROM ({_values_sql(child, column)}) WHERE r <> ''"
    for parent, children in REFERENCES.items() for child, column in children
)


def clinic_free_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the doctor of an active clinic is free within its opening hours, on each day on which the doctor has an appointment.

    Overlapping appointments are one busy period. Clinics and appointments need
    a doctor and an end after their start.
    """
    valid = (F.col("end_time") > F.col("start_time")) & F.col("doctor").isNotNull()
    clinics = _records(spark, data_dir, "clinics").where(valid & F.col("active_status")).select("clinic_id", "doctor", F.col("start_time").alias("opens"), F.col("end_time").alias("closes"))
    busy = _records(spark, data_dir, "appointments").where(valid & F.col("Appointment_Date").isNotNull()).select("doctor", F.col("Appointment_Date").alias("free_date"), "start_time", "end_time")
    days = clinics.join(busy, "doctor")
    # Closing time counts as one more appointment, so that the last gap ends there.
    closing = days.select(*clinics.columns, "free_date", F.col("closes").alias("start_time"), F.col("closes").alias("end_time")).distinct()
    earlier = Window.partitionBy("clinic_id", "free_date").orderBy("start_time", "end_time").rowsBetween(Window.unboundedPreceding, -1)
    free_from = F.greatest("opens", F.coalesce(F.max("end_time").over(earlier), F.col("opens")))
    gaps = days.select(closing.columns).unionAll(closing).withColumn("free_from", free_from).withColumn("free_until", F.least("start_time", "closes"))
    return gaps.where("free_from < free_until").select("clinic_id", "doctor", "free_date", "free_from", "free_until")


CLINIC_FREE_TIMES_SQL = _with("clinics", "appointments") + """
, days AS (SELECT c.clinic_id, c.doctor, a.Appointment_Date AS day, c.start_time AS opens, c.end_time AS closes, list(struct_pack(s := a.start_time, e := a.end_time)) AS busy
    FROM clinics_l c JOIN appointments_l a ON c.doctor = a.doctor
    WHERE c.active_status AND c.end_time > c.start_time AND a.end_time > a.start_time AND a.Appointment_Date IS NOT NULL GROUP BY ALL),
starts AS (SELECT *, unnest(list_distinct(list_append(list_transform(busy, lambda b: b.e), opens))) AS t FROM days),
free AS (SELECT * FROM starts WHERE t >= opens AND t < closes AND len(list_filter(busy, lambda b: b.s <= t AND t < b.e)) = 0)
SELECT clinic_id, doctor, day AS free_date, t AS free_from, coalesce(list_min(list_filter(list_transform(busy, lambda b: b.s), lambda s: s > t AND s < closes)), closes) AS free_until
FROM free
"""
