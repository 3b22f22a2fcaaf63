"""Healthcare app workload: load, audits and the executive reporting views.

Every view reads the loaded tables (see ``quarry.sources.healthcare``); text
comparisons follow the app database, which ignores case and trailing spaces.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.exprs import completed_years
from quarry.operators.ordering import global_rank
from quarry.plans import care_records
from quarry.sources import healthcare as src
from quarry.sources.readers import read_table
from quarry.sources.schemas import MAX_LENGTH, NOT_NULL, PRIMARY_KEYS

DEFAULT_AS_OF = dt.date(2024, 12, 31)


def _loaded(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return src.loaded_table(spark, data_dir, table)


def _folded(col: str):
    return F.lower(F.rtrim(F.col(col)))


def _loaded_cte(table: str) -> str:
    """The loaded rows of one app table in SQL."""
    key = PRIMARY_KEYS[table]
    complete = " AND ".join(f"{c} IS NOT NULL" for c in NOT_NULL[table])
    return (
        f"{table}_d AS (SELECT DISTINCT * FROM {table}),\n"
        f"{table}_bad AS (SELECT {key} FROM {table}_d GROUP BY {key} HAVING count(*) > 1),\n"
        f"{table}_l AS (SELECT * FROM {table}_d d WHERE d.{key} IS NOT NULL AND {complete}\n"
        f"  AND NOT EXISTS (SELECT 1 FROM {table}_bad b WHERE b.{key} = d.{key}))"
    )


def _with(*tables: str) -> str:
    return "WITH " + ",\n".join(_loaded_cte(t) for t in tables) + "\n"


# ---------------------------------------------------------------- load and audits


def healthcare_tables_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the six app tables, write loaded and quarantined rows, report counts."""
    return src.run_load_job(spark, data_dir, output_dir)


HEALTHCARE_TABLES_LOAD_SQL = _with(*src.APP_TABLES) + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_read,"
    f" (SELECT count(*) FROM {t}) - (SELECT count(*) FROM {t}_d) AS n_repeats,"
    f" (SELECT count(*) FROM {t}_d) - (SELECT count(*) FROM {t}_l) AS n_quarantined,"
    f" (SELECT count(*) FROM {t}_l) AS n_loaded"
    for t in src.APP_TABLES
)

# Foreign-key edges checked by the key audit: (child table, column, parent table, parent key).
FOREIGN_KEYS = [
    ("members", "hospital", "hospitals", "hospital_ID"),
    ("income", "hospital_id", "hospitals", "hospital_ID"),
    ("expenses", "hospital_id", "hospitals", "hospital_ID"),
    ("income", "user_id", "members", "user_ID"),
    ("expenses", "user_id", "members", "user_ID"),
    ("attendance", "employee_id", "staff", "employeeID"),
]


def healthcare_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate or null primary keys and orphan foreign keys over the raw rows."""
    raw = {t: read_table(spark, data_dir, t) for t in src.APP_TABLES}
    parts = []
    for table, key in PRIMARY_KEYS.items():
        per_key = raw[table].groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_key.agg(
                F.sum("n").alias("n_checked"),
                F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))), F.lit(0)).alias("n_violations"),
            ).select(
                F.lit("primary_key").alias("kind"), F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
                F.lit(None).cast("string").alias("parent"), F.col("n_checked").cast("bigint"), F.col("n_violations").cast("bigint"),
            )
        )
    for child, col, parent, pkey in FOREIGN_KEYS:
        refs = raw[child].select(F.col(col).alias("_ref")).filter(F.col("_ref").isNotNull())
        parent_keys = raw[parent].select(F.col(pkey).alias("_ref")).filter(F.col("_ref").isNotNull()).distinct()
        per_ref = refs.groupBy("_ref").agg(F.count(F.lit(1)).alias("n"))
        flagged = per_ref.join(parent_keys.withColumn("_hit", F.lit(True)), "_ref", "left")
        parts.append(
            flagged.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("n_checked"),
                F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("n"))), F.lit(0)).alias("n_violations"),
            ).select(
                F.lit("foreign_key").alias("kind"), F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                F.lit(f"{parent}.{pkey}").alias("parent"), F.col("n_checked").cast("bigint"), F.col("n_violations").cast("bigint"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


HEALTHCARE_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT 'primary_key' AS kind, '{t}' AS table_name, '{k}' AS column_name, CAST(NULL AS VARCHAR) AS parent,"
        f" count(*) AS n_checked,"
        f" count(*) FILTER (WHERE {k} IS NULL OR {k} IN (SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) > 1)) AS n_violations"
        f" FROM {t}"
        for t, k in PRIMARY_KEYS.items()
    ]
    + [
        f"SELECT 'foreign_key', '{c}', '{col}', '{p}.{pk}', count(*),"
        f" count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {p} WHERE {p}.{pk} = {c}.{col}))"
        f" FROM {c} WHERE {col} IS NOT NULL"
        for c, col, p, pk in FOREIGN_KEYS
    ]
)


def default_column_rules(spark: SparkSession) -> DataFrame:
    """Not-null and maximum-length rules of the app's database schema."""
    rows = []
    for table in src.APP_TABLES:
        cols = list(dict.fromkeys(NOT_NULL[table] + list(MAX_LENGTH[table])))
        for c in cols:
            rows.append((table, c, c in NOT_NULL[table], MAX_LENGTH[table].get(c)))
    return spark.createDataFrame(rows, "table_name string, column_name string, not_null boolean, max_length int")


def column_audit(spark: SparkSession, tables: dict[str, DataFrame], rules: DataFrame) -> DataFrame:
    """Count not-null and length violations per rule, one pass per table.

    The rules table is small metadata; it is read to build one aggregate per table.
    """
    by_table: dict[str, list] = {}
    for r in rules.collect():
        by_table.setdefault(r["table_name"], []).append(r)
    parts = []
    for table, table_rules in by_table.items():
        df = tables.get(table)
        if df is None:
            continue
        exprs = [F.count(F.lit(1)).alias("n_rows")]
        for i, r in enumerate(table_rules):
            c = r["column_name"]
            if c not in df.columns:
                exprs += [F.lit(None).cast("bigint").alias(f"_n{i}"), F.lit(None).cast("bigint").alias(f"_l{i}")]
                continue
            nulls = F.count_if(F.col(c).isNull()) if r["not_null"] else F.lit(0)
            if r["max_length"] is None:
                longer = F.lit(0)
            else:
                longer = F.count_if(F.col(c).isNotNull() & (F.char_length(F.col(c).cast("string")) > r["max_length"]))
            exprs += [nulls.cast("bigint").alias(f"_n{i}"), longer.cast("bigint").alias(f"_l{i}")]
        agg = df.agg(*exprs)
        stack = F.inline(
            F.array(
                *[
                    F.struct(F.lit(r["column_name"]).alias("column_name"), F.col(f"_n{i}").alias("n_null_violations"), F.col(f"_l{i}").alias("n_length_violations"))
                    for i, r in enumerate(table_rules)
                ]
            )
        )
        parts.append(
            agg.select(F.lit(table).alias("table_name"), "n_rows", stack).select(
                "table_name", "column_name", F.col("n_rows").cast("bigint"), "n_null_violations", "n_length_violations"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def healthcare_column_audit(spark: SparkSession, data_dir: str, rules: DataFrame | None = None) -> DataFrame:
    """Not-null and maximum-length audit of the raw app tables (repeats included)."""
    tables = {t: read_table(spark, data_dir, t) for t in src.APP_TABLES}
    return column_audit(spark, tables, rules if rules is not None else default_column_rules(spark))


def apply_defaults(df: DataFrame, defaults: dict[str, str], fill_nulls: bool = False) -> DataFrame:
    """Add declared default values for columns a delivery omits (optionally also for nulls)."""
    for col, value in defaults.items():
        if col not in df.columns:
            df = df.withColumn(col, F.lit(value))
        elif fill_nulls:
            df = df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))
    return df


def _column_audit_sql() -> str:
    parts = []
    for table in src.APP_TABLES:
        cols = list(dict.fromkeys(NOT_NULL[table] + list(MAX_LENGTH[table])))
        for c in cols:
            nn = f"count(*) FILTER (WHERE {c} IS NULL)" if c in NOT_NULL[table] else "0"
            ml = MAX_LENGTH[table].get(c)
            ln = f"count(*) FILTER (WHERE {c} IS NOT NULL AND length(CAST({c} AS VARCHAR)) > {ml})" if ml else "0"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows,"
                f" CAST({nn} AS BIGINT) AS n_null_violations, CAST({ln} AS BIGINT) AS n_length_violations FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


HEALTHCARE_COLUMN_AUDIT_SQL = _column_audit_sql()


# ---------------------------------------------------------------- operations


def all_time_open_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospitals open round the clock: opening time equals closing time."""
    h = _loaded(spark, data_dir, "hospitals")
    return h.filter(F.col("start_time") == F.col("end_time")).select("hospital_name", "contactNumber", "emailID")


ALL_TIME_OPEN_HOSPITALS_SQL = _with("hospitals") + """
SELECT hospital_name, contactNumber, emailID FROM hospitals_l WHERE start_time = end_time
"""


def full_capacity_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospitals whose available beds equal their capacity (the app's definition of full capacity)."""
    h = _loaded(spark, data_dir, "hospitals")
    return h.filter(F.col("beds_available") == F.col("bedcapacity")).select(
        "hospital_ID", "hospital_name", "speciality", "contactNumber", "emailID", "bedcapacity"
    )


FULL_CAPACITY_HOSPITALS_SQL = _with("hospitals") + """
SELECT hospital_ID, hospital_name, speciality, contactNumber, emailID, bedcapacity
FROM hospitals_l WHERE beds_available = bedcapacity
"""

# ---------------------------------------------------------------- chief executive


def users_by_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per subscription type, grouping values that differ only in case or trailing spaces."""
    m = _loaded(spark, data_dir, "members")
    return m.groupBy(_folded("subscription_type").alias("subscription_type")).agg(
        F.count("user_ID").alias("number_of_users")
    )


USERS_BY_SUBSCRIPTION_SQL = _with("members") + """
SELECT lower(rtrim(subscription_type)) AS subscription_type, count(user_ID) AS number_of_users
FROM members_l GROUP BY 1
"""


def statewise_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per state as stored; a null state is its own group."""
    m = _loaded(spark, data_dir, "members")
    return m.groupBy("state").agg(F.count("user_ID").alias("number_of_users"))


STATEWISE_USERS_SQL = _with("members") + """
SELECT state, count(user_ID) AS number_of_users FROM members_l GROUP BY state
"""

# ---------------------------------------------------------------- finance


def _income_like(df: DataFrame, id_col: str, predicate, amount, name: str) -> DataFrame:
    return df.filter(predicate).select(
        id_col, "transactionID", "payment_method", "transaction_type", "transaction_date", amount.alias(name)
    )


def accounts_payable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expenses paid below the amount due, with the amount still payable."""
    e = _loaded(spark, data_dir, "expenses")
    return _income_like(
        e, "expenses_id", F.col("transaction_amount") < F.col("actual_amount"),
        F.col("actual_amount") - F.col("transaction_amount"), "payable_amount",
    )


ACCOUNTS_PAYABLE_SQL = _with("expenses") + """
SELECT expenses_id, transactionID, payment_method, transaction_type, transaction_date,
       actual_amount - transaction_amount AS payable_amount
FROM expenses_l WHERE transaction_amount < actual_amount
"""


def accounts_receivable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income records paid below the amount due, with the amount still receivable."""
    i = _loaded(spark, data_dir, "income")
    return _income_like(
        i, "income_id", F.col("transaction_amount") < F.col("actual_amount"),
        F.col("actual_amount") - F.col("transaction_amount"), "receivable_amount",
    )


ACCOUNTS_RECEIVABLE_SQL = _with("income") + """
SELECT income_id, transactionID, payment_method, transaction_type, transaction_date,
       actual_amount - transaction_amount AS receivable_amount
FROM income_l WHERE transaction_amount < actual_amount
"""


def excess_amount_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income records paid above the amount due, with the amount to pay back."""
    i = _loaded(spark, data_dir, "income")
    return _income_like(
        i, "income_id", F.col("transaction_amount") > F.col("actual_amount"),
        F.col("transaction_amount") - F.col("actual_amount"), "amount_to_be_paid_back",
    )


EXCESS_AMOUNT_RECEIVED_SQL = _with("income") + """
SELECT income_id, transactionID, payment_method, transaction_type, transaction_date,
       transaction_amount - actual_amount AS amount_to_be_paid_back
FROM income_l WHERE transaction_amount > actual_amount
"""


def hospital_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income from hospitals with hospital details and signed balance, ranked by date."""
    i = _loaded(spark, data_dir, "income")
    h = _loaded(spark, data_dir, "hospitals").select(
        F.col("hospital_ID").alias("hospital_id"), "hospital_name", "GSTIN", "emailID"
    )
    joined = i.join(h, "hospital_id").select(
        "income_id", "transactionID", "payment_method", "transaction_type", "transaction_date",
        "hospital_name", "GSTIN", "emailID",
        (F.col("actual_amount") - F.col("transaction_amount")).alias("receivable_amount"),
    )
    return global_rank(joined, [F.col("transaction_date").asc_nulls_last(), F.col("income_id").asc()], "date_rank")


HOSPITAL_INCOME_SQL = _with("income", "hospitals") + """
SELECT i.income_id, i.transactionID, i.payment_method, i.transaction_type, i.transaction_date,
       h.hospital_name, h.GSTIN, h.emailID, i.actual_amount - i.transaction_amount AS receivable_amount,
       row_number() OVER (ORDER BY i.transaction_date ASC NULLS LAST, i.income_id) AS date_rank
FROM income_l i JOIN hospitals_l h ON i.hospital_id = h.hospital_ID
"""


def expenditure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total paid and net amount still payable per expense type (overpayments reduce it)."""
    e = _loaded(spark, data_dir, "expenses")
    return e.groupBy("transaction_type").agg(
        F.sum("transaction_amount").alias("total_expenditure"),
        F.sum(F.col("actual_amount") - F.col("transaction_amount")).alias("payable_amount"),
    )


EXPENDITURE_REPORT_SQL = _with("expenses") + """
SELECT transaction_type, CAST(sum(transaction_amount) AS BIGINT) AS total_expenditure,
       CAST(sum(actual_amount - transaction_amount) AS BIGINT) AS payable_amount
FROM expenses_l GROUP BY transaction_type
"""

# ---------------------------------------------------------------- marketing


def monthly_plan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients on a monthly plan, candidates for a yearly plan."""
    m = _loaded(spark, data_dir, "members")
    return m.filter((_folded("plan_type") == "monthly") & (_folded("subscription_type") == "patient plan")).select(
        "user_ID", "full_name", "gender", "personal_emailID"
    )


MONTHLY_PLAN_USERS_SQL = _with("members") + """
SELECT user_ID, full_name, gender, personal_emailID FROM members_l
WHERE lower(rtrim(plan_type)) = 'monthly' AND lower(rtrim(subscription_type)) = 'patient plan'
"""


def blood_donation_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with blood group O negative."""
    m = _loaded(spark, data_dir, "members")
    return m.filter(_folded("blood_group") == "o-").select(
        "user_ID", "full_name", "gender", "login_as", "dateOfbirth", "personal_emailID"
    )


BLOOD_DONATION_CANDIDATES_SQL = _with("members") + """
SELECT user_ID, full_name, gender, login_as, dateOfbirth, personal_emailID FROM members_l
WHERE lower(rtrim(blood_group)) = 'o-'
"""


def uninsured_with_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uninsured users with a recorded health condition."""
    m = _loaded(spark, data_dir, "members")
    return m.filter((F.col("Insurance") == F.lit(False)) & F.col("health_condition").isNotNull()).select(
        "user_ID", "full_name", "gender", "blood_group", "Usual_Requirements", "personal_emailID", "health_condition"
    )


UNINSURED_WITH_CONDITION_SQL = _with("members") + """
SELECT user_ID, full_name, gender, blood_group, Usual_Requirements, personal_emailID, health_condition
FROM members_l WHERE Insurance = false AND health_condition IS NOT NULL
"""

# ---------------------------------------------------------------- human resources


def _active(df: DataFrame) -> DataFrame:
    return df.filter(F.coalesce(F.col("active_status"), F.lit(False)))


def benefit_enrolled_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current employees enrolled in both provident fund and state insurance."""
    s = _active(_loaded(spark, data_dir, "staff"))
    return s.filter(F.coalesce(F.col("PF") & F.col("ESI"), F.lit(False))).select(
        "employeeID", "full_name", "work_emailID", "joiningDate", "department", "designation", "current_salary"
    )


BENEFIT_ENROLLED_STAFF_SQL = _with("staff") + """
SELECT employeeID, full_name, work_emailID, joiningDate, department, designation, current_salary
FROM staff_l WHERE active_status AND PF AND ESI
"""


def staff_many_leaves(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Attendance records of current employees with more than n leaves."""
    a = _loaded(spark, data_dir, "attendance")
    s = _active(_loaded(spark, data_dir, "staff")).select(
        F.col("employeeID").alias("employee_id"), "full_name", "work_emailID", "department", "designation"
    )
    return a.filter(F.col("no_of_leaves_taken") > n).join(s, "employee_id").select(
        F.col("id").alias("attendance_id"), "full_name", "work_emailID", "department", "designation", "no_of_leaves_taken"
    )


STAFF_MANY_LEAVES_SQL = _with("attendance", "staff") + """
SELECT a.id AS attendance_id, s.full_name, s.work_emailID, s.department, s.designation, a.no_of_leaves_taken
FROM attendance_l a JOIN staff_l s ON a.employee_id = s.employeeID
WHERE s.active_status AND a.no_of_leaves_taken > 10
"""


def staff_overtime(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Distinct current employees and overtime counts above n."""
    a = _loaded(spark, data_dir, "attendance")
    s = _active(_loaded(spark, data_dir, "staff")).select(
        F.col("employeeID").alias("employee_id"), "full_name", "work_emailID", "department", "designation"
    )
    return (
        a.filter(F.col("no_of_overtime") > n)
        .join(s, "employee_id")
        .select("full_name", "work_emailID", "department", "designation", "no_of_overtime")
        .distinct()
    )


STAFF_OVERTIME_SQL = _with("attendance", "staff") + """
SELECT DISTINCT s.full_name, s.work_emailID, s.department, s.designation, a.no_of_overtime
FROM attendance_l a JOIN staff_l s ON a.employee_id = s.employeeID
WHERE s.active_status AND a.no_of_overtime > 5
"""


def female_staff_over_24(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Current female employees older than 24 completed years at as_of."""
    s = _active(_loaded(spark, data_dir, "staff"))
    age = completed_years(F.col("dateOfbirth"), F.lit(as_of))
    return (
        s.filter(_folded("gender") == "f")
        .withColumn("age", age)
        .filter(F.col("age") > 24)
        .select("employeeID", "full_name", "work_emailID", "joiningDate", "department", "designation", "current_salary", "age")
    )


FEMALE_STAFF_OVER_24_SQL = _with("staff") + f"""
SELECT employeeID, full_name, work_emailID, joiningDate, department, designation, current_salary,
       CAST(date_sub('year', dateOfbirth, DATE '{DEFAULT_AS_OF.isoformat()}') AS INTEGER) AS age
FROM staff_l
WHERE active_status AND lower(rtrim(gender)) = 'f'
  AND date_sub('year', dateOfbirth, DATE '{DEFAULT_AS_OF.isoformat()}') > 24
"""


def experienced_salary_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary per department of staff with more than five years of experience, highest first."""
    s = _loaded(spark, data_dir, "staff").filter(F.col("work_exp_yrs") > 5)
    per_dept = s.groupBy("department").agg(
        F.count(F.lit(1)).alias("n_employees"), F.avg("current_salary").alias("average_salary")
    )
    # One row per department: a small table, so a global window is cheap here.
    w = Window.orderBy(F.col("average_salary").desc(), F.col("department").asc())
    return per_dept.withColumn("rank", F.row_number().over(w).cast("int"))


EXPERIENCED_SALARY_BY_DEPARTMENT_SQL = _with("staff") + """
SELECT department, count(*) AS n_employees, avg(current_salary) AS average_salary,
       CAST(row_number() OVER (ORDER BY avg(current_salary) DESC, department) AS INTEGER) AS rank
FROM staff_l WHERE work_exp_yrs > 5 GROUP BY department
"""

VIEWS = {
    "all_time_open_hospitals": all_time_open_hospitals,
    "full_capacity_hospitals": full_capacity_hospitals,
    "users_by_subscription": users_by_subscription,
    "statewise_users": statewise_users,
    "accounts_payable": accounts_payable,
    "accounts_receivable": accounts_receivable,
    "excess_amount_received": excess_amount_received,
    "hospital_income": hospital_income,
    "expenditure_report": expenditure_report,
    "monthly_plan_users": monthly_plan_users,
    "blood_donation_candidates": blood_donation_candidates,
    "uninsured_with_condition": uninsured_with_condition,
    "benefit_enrolled_staff": benefit_enrolled_staff,
    "staff_many_leaves": staff_many_leaves,
    "staff_overtime": staff_overtime,
    "female_staff_over_24": female_staff_over_24,
    "experienced_salary_by_department": experienced_salary_by_department,
}


def healthcare_reporting_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define all thirty reporting views as temporary views and report their sizes."""
    sizes = []
    for name, report in (VIEWS | care_records.VIEWS).items():
        view = report(spark, data_dir)
        view.createOrReplaceTempView(name)
        sizes.append(view.agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("view_name"), "n_rows"))
    return reduce(DataFrame.unionByName, sizes)


def monthly_cash_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money received and paid out by month, what is still receivable and payable, and the running balance.

    Months without records are listed with zeros; undated records form a row without month and balance.
    """
    sides = {"income": ("received", "receivable"), "expenses": ("paid_out", "payable")}
    unpaid = F.greatest(F.col("actual_amount") - F.col("transaction_amount"), F.lit(0))
    flows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        _loaded(spark, data_dir, table).groupBy(F.trunc("transaction_date", "month").alias("month")).agg(
            F.sum("transaction_amount").alias(moved), F.sum(unpaid).alias(owed))
        for table, (moved, owed) in sides.items()])
    amounts = ["received", "paid_out", "receivable", "payable"]
    monthly = flows.groupBy("month").agg(*[F.sum(c).alias(c) for c in amounts])
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    dated = months.join(monthly, "month", "left")
    net = F.col("received") - F.col("paid_out")
    # One row a month is left, so a single ordered window is small at any input size.
    listed = dated.fillna(0).withColumn("closing_balance", F.sum(net).over(Window.partitionBy(F.lit(0)).orderBy("month")))
    statement = listed.unionByName(monthly.where("month IS NULL").fillna(0, amounts), allowMissingColumns=True)
    return statement.select("month", "received", "paid_out", net.alias("net"), "receivable", "payable", "closing_balance")


MONTHLY_CASH_STATEMENT_SQL = _with("income", "expenses") + """
, flows AS (
    SELECT date_trunc('month', transaction_date) AS month, transaction_amount AS received, 0 AS paid_out,
           greatest(actual_amount - transaction_amount, 0) AS receivable, 0 AS payable FROM income_l
    UNION ALL SELECT date_trunc('month', transaction_date), 0, transaction_amount, 0, greatest(actual_amount - transaction_amount, 0) FROM expenses_l),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM flows
    UNION ALL SELECT DISTINCT month FROM flows WHERE month IS NULL)
SELECT CAST(m.month AS DATE) AS month, CAST(coalesce(sum(received), 0) AS BIGINT) AS received, CAST(coalesce(sum(paid_out), 0) AS BIGINT) AS paid_out,
       CAST(coalesce(sum(received - paid_out), 0) AS BIGINT) AS net, CAST(coalesce(sum(receivable), 0) AS BIGINT) AS receivable,
       CAST(coalesce(sum(payable), 0) AS BIGINT) AS payable,
       CASE WHEN m.month IS NOT NULL THEN CAST(sum(coalesce(sum(received - paid_out), 0)) OVER (ORDER BY m.month NULLS LAST) AS BIGINT) END AS closing_balance
FROM months m LEFT JOIN flows f ON m.month IS NOT DISTINCT FROM f.month GROUP BY m.month
"""


def income_payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income records, amount paid and share of records per payment method, grouping
    methods that differ only in case or trailing spaces (upper-cased in the report)."""
    i = _loaded(spark, data_dir, "income")
    g = i.groupBy(F.upper(F.rtrim("payment_method")).alias("payment_method")).agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("transaction_amount").alias("amount_paid"),
        F.countDistinct("payment_method").alias("n_spellings"),
    )
    return g.withColumn("share", F.col("n_records") / F.sum("n_records").over(Window.partitionBy(F.lit(0))))


INCOME_PAYMENT_METHOD_MIX_SQL = _with("income") + """
SELECT upper(rtrim(payment_method)) AS payment_method, count(*) AS n_records, CAST(sum(transaction_amount) AS BIGINT) AS amount_paid,
       count(DISTINCT payment_method) AS n_spellings, count(*) / sum(count(*)) OVER () AS share
FROM income_l GROUP BY 1
"""


def payment_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the users who first paid in a month pay again in each later month, and how much.

    Months without such payments are listed with zeros, up to the last month in
    which anyone paid.
    """
    month = F.trunc("transaction_date", "month").cast("date")
    paid = src.loaded_table(spark, data_dir, "income").where("user_id is not null and transaction_date is not null")
    monthly = paid.groupBy("user_id", month.alias("month")).agg(F.sum("transaction_amount").alias("amount"))
    first = F.min("month").over(Window.partitionBy("user_id")).alias("cohort")
    counts = monthly.select("month", "amount", first).groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("n_paying"), F.sum("amount").alias("amount_paid"))
    last = counts.agg(F.max("month").alias("last"))
    sizes = counts.where("cohort = month").select("cohort", F.col("n_paying").alias("n_users"))
    calendar = sizes.crossJoin(F.broadcast(last)).select("cohort", "n_users", F.posexplode(F.sequence("cohort", "last", F.expr("interval 1 month"))).alias("months_since", "month"))
    found = calendar.join(counts, ["cohort", "month"], "left").fillna(0, ["n_paying", "amount_paid"])
    return found.select("cohort", "months_since", "n_users", "n_paying", (F.col("n_paying") / F.col("n_users")).alias("retention"), "amount_paid")


PAYMENT_RETENTION_COHORTS_SQL = _with("income") + """
, p AS (SELECT user_id, date_trunc('month', transaction_date) AS month, transaction_amount AS amount FROM income_l WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort FROM p GROUP BY 1),
n AS (SELECT cohort, count(*) AS n_users FROM c GROUP BY 1),
m AS (SELECT cohort, n_users, unnest(generate_series(cohort, (SELECT max(month) FROM p), INTERVAL 1 MONTH)) AS month FROM n)
SELECT CAST(m.cohort AS DATE) AS cohort, CAST(date_diff('month', m.cohort, m.month) AS INTEGER) AS months_since, n_users, count(DISTINCT p.user_id) AS n_paying,
       count(DISTINCT p.user_id) / n_users AS retention, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount_paid
FROM m LEFT JOIN (c JOIN p USING (user_id)) ON m.cohort = c.cohort AND m.month = p.month GROUP BY m.cohort, m.month, n_users
"""
