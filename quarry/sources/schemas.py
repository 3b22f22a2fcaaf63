"""Explicit schemas of every input table, and the declared rules of the app tables.

Reading with a fixed schema makes a changed export fail loudly instead of
silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_T = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "boolean": BooleanType(),
    "floats": ArrayType(FloatType()),
}


def _schema(spec: str) -> StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _T[kind], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    "retail_sales": _schema(
        "date string, product_identifier bigint, department_identifier int, category_of_product string,"
        " outlet bigint, state string, sales int"
    ),
    "weekly_prices": _schema("outlet bigint, product_identifier bigint, week_id int, sell_price double"),
    "retail_calendar": _schema("date string, week_id int"),
    "flight_fares": _schema(
        "fare_id bigint, date date, airline string, flight string, source_city string, departure_time string,"
        " stops string, arrival_time string, destination_city string, class string, duration double,"
        " days_left int, price double"
    ),
    "loan_applications": _schema(
        "SK_ID_CURR bigint, TARGET int, NAME_CONTRACT_TYPE string, CODE_GENDER string, FLAG_OWN_CAR string,"
        " FLAG_OWN_REALTY string, CNT_CHILDREN int, AMT_INCOME_TOTAL double, AMT_CREDIT double,"
        " AMT_ANNUITY double, AMT_GOODS_PRICE double, NAME_TYPE_SUITE string, NAME_INCOME_TYPE string,"
        " NAME_EDUCATION_TYPE string, NAME_FAMILY_STATUS string, NAME_HOUSING_TYPE string,"
        " REGION_POPULATION_RELATIVE double, OWN_CAR_AGE double, CNT_FAM_MEMBERS double,"
        " REGION_RATING_CLIENT int, REGION_RATING_CLIENT_W_CITY int, WEEKDAY_APPR_PROCESS_START string,"
        " HOUR_APPR_PROCESS_START int, REG_CITY_NOT_LIVE_CITY int, REG_CITY_NOT_WORK_CITY int,"
        " LIVE_CITY_NOT_WORK_CITY int, OCCUPATION_TYPE string, ORGANIZATION_TYPE string"
    ),
    "shoppers": _schema(
        "ID bigint, Year_Birth int, Education string, Marital_Status string, Income double, Kidhome int,"
        " Teenhome int, Dt_Customer date, Recency int, MntWines int, MntFruits int, MntMeatProducts int,"
        " MntFishProducts int, MntSweetProducts int, MntGoldProds int, NumDealsPurchases int,"
        " NumWebPurchases int, NumCatalogPurchases int, NumStorePurchases int, NumWebVisitsMonth int,"
        " AcceptedCmp3 int, AcceptedCmp4 int, AcceptedCmp5 int, AcceptedCmp1 int, AcceptedCmp2 int,"
        " Complain int, Z_CostContact int, Z_Revenue int, Response int"
    ),
    "members": _schema(
        "user_ID string, active_status boolean, profile_photo string, role_ID string, login_as string,"
        " full_name string, gender string, dateOfbirth date, blood_group string, Usual_Requirements string,"
        " phoneNumber string, personal_emailID string, address string, city string, state string,"
        " zipcode string, Medical_history boolean, health_condition string, Insurance boolean,"
        " type_of_insurance string, specialisation string, experience string, department string,"
        " Referral_code string, subscription_type string, plan_type string, hospital string"
    ),
    "hospitals": _schema(
        "hospital_ID string, active_status boolean, hospital_name string, GSTIN string, speciality string,"
        " start_time int, end_time int, bedcapacity int, beds_available int, contactNumber string,"
        " emailID string, address string, city string, state string, zipcode string, location string,"
        " website string, Referral_code string, ambulance string"
    ),
    "staff": _schema(
        "employeeID string, active_status boolean, full_name string, gender string, dateOfbirth date,"
        " phoneNumber string, aadharNumber string, address string, PAN_card_number string, Bank_name string,"
        " Bank_ac_no string, IFSC_Code string, personal_emailID string, previous_org string,"
        " work_exp_yrs int, joiningDate date, work_emailID string, department string, designation string,"
        " current_salary int, PF boolean, ESI boolean, Profession_Tax boolean, TDS boolean,"
        " Referral_code string"
    ),
    "attendance": _schema(
        "id string, employee_id string, in_time int, out_time int, no_of_leaves_taken int,"
        " no_of_overtime int, no_of_breaks int"
    ),
    "income": _schema(
        "income_id string, user_id string, hospital_id string, vet_id string, clinic_id string, cnt_id string,"
        " ambulance_id string, payment_method string, transaction_type string, transactionID string,"
        " transaction_date date, transaction_amount bigint, referral_credits_used bigint,"
        " promotional_discount_applied double, actual_amount bigint"
    ),
    "expenses": _schema(
        "expenses_id string, user_id string, hospital_id string, vet_id string, clinic_id string,"
        " cnt_id string, ambulance_id string, payment_method string, transaction_type string,"
        " transactionID string, transaction_date date, transaction_amount bigint, actual_amount bigint"
    ),
    "documents": _schema("doc_id bigint, text string, lang string, source string, n_chars bigint"),
    "benchmark": _schema("item_id bigint, text string"),
    "conversations": _schema("conv_id bigint, turn bigint, role string, text string"),
    "embeddings": _schema("vec_id bigint, embedding floats, label int"),
    "labels": _schema("doc_id bigint, quality int, toxic int"),
    "pages": _schema("page_id bigint, url string, html string"),
    "diagnostic_cnt": _schema(
        "cnt_id string, active_status boolean, cnt_name string, phoneNumber string, emailID string, GSTIN string,"
        " address string, city string, state string, zipcode string, location string, start_time int, end_time int,"
        " ambulance string, POC string, Referral_code string"
    ),
    "vets": _schema(
        "vet_id string, active_status boolean, vet_name string, phoneNumber string, emailID string, GSTIN string,"
        " address string, city string, state string, zipcode string, location string, doctor string, ambulance string,"
        " Referral_code string"
    ),
    "token_tags": _schema("token_id bigint, text_id bigint, sent int, idx int, word string, pos string"),
}

# Record tables of the app's record export, which fills one nullable struct per row. The first column is the key.
CARE_RECORDS: dict[str, StructType] = {
    "clinics": _schema(
        "clinic_id string, active_status boolean, clinic_name string, GSTIN string, address string, city string,"
        " state string, zip_code string, phone_number string, email string, location string, start_time int,"
        " end_time int, doctor string, ambulance string, Referral_code string"
    ),
    "ambulance": _schema(
        "ambulance_id string, active_status boolean, ambulance_number string, purchase_date date,"
        " operation_start_time int, operation_end_time int, self_owned boolean, last_maintenance_date date,"
        " driver string, hospital string, vet string, diagnostic_cnt string, clinic string"
    ),
    "appointments": _schema(
        "AppointmentID string, Appointment_Date date, doctor string, patient string, start_time int, end_time int,"
        " recurring boolean, reason string"
    ),
    "feedback": _schema(
        "FeedbackID string, given_by string, feedback_date date, feedback_type string, feedback_subject string,"
        " feedback_description string, rating int, clinic_rating int"
    ),
    "ticket": _schema(
        "ticket_id string, ticket_owner string, user_id string, issue_related_to string, ticket_description string,"
        " ticket_status string"
    ),
    "referrals": _schema("ReferralID string, Referred_code string, Referree string, referral_date date"),
    "activity_tracker": _schema(
        "activity_ID string, assigned_to string, created_date date, title string, activity_description string,"
        " last_modified_date date, activity_type string, activity_status string"
    ),
    "user_role": _schema(
        "role_id string, user_id string, username string, last_login date, category string,"
        " not_accessible_admin boolean, master_view boolean, master_edit boolean, only_view boolean,"
        " edit_access boolean, active_status boolean"
    ),
    "health_condition": _schema("health_condition_id string, health_condition_name string, health_condition_description string"),
    "tips_n_info": _schema("tip_id string, title string, tip_description string, category string, health_condition string"),
}
SCHEMAS["care_records"] = StructType(
    [StructField("entry_id", LongType())] + [StructField(table, schema) for table, schema in CARE_RECORDS.items()]
)

# Columns besides the key without which a record is not loaded.
CARE_NOT_NULL: dict[str, list[str]] = {
    "clinics": ["clinic_name", "zip_code", "phone_number", "email", "location", "Referral_code"],
    "ambulance": ["ambulance_number"],
    "feedback": ["given_by", "feedback_type", "rating", "clinic_rating"],
    "ticket": ["ticket_owner", "user_id", "issue_related_to"],
    "referrals": ["Referred_code", "Referree"],
    "activity_tracker": ["assigned_to"],
    "user_role": ["user_id"],
    "health_condition": ["health_condition_name"],
}

# Primary key of each app table.
PRIMARY_KEYS: dict[str, str] = {
    "members": "user_ID",
    "hospitals": "hospital_ID",
    "staff": "employeeID",
    "attendance": "id",
    "income": "income_id",
    "expenses": "expenses_id",
}

# Columns declared NOT NULL in the app's database schema.
NOT_NULL: dict[str, list[str]] = {
    "members": [
        "user_ID", "role_ID", "login_as", "full_name", "gender", "blood_group", "Usual_Requirements",
        "phoneNumber", "address", "zipcode", "specialisation", "experience", "department", "subscription_type",
    ],
    "hospitals": [
        "hospital_ID", "hospital_name", "speciality", "bedcapacity", "beds_available", "contactNumber",
        "address", "zipcode", "location",
    ],
    "staff": [
        "employeeID", "full_name", "gender", "phoneNumber", "aadharNumber", "address", "work_emailID",
        "department", "designation", "current_salary",
    ],
    "attendance": ["id", "employee_id"],
    "income": ["income_id", "payment_method", "transaction_type", "transactionID", "transaction_amount", "actual_amount"],
    "expenses": ["expenses_id", "payment_method", "transaction_type", "transactionID", "transaction_amount", "actual_amount"],
}

# Declared maximum lengths (VARCHAR(n)) of the app's text columns; TEXT columns have none.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "members": {
        "profile_photo": 2083, "user_ID": 255, "role_ID": 255, "login_as": 255, "gender": 255,
        "blood_group": 255, "Usual_Requirements": 255, "phoneNumber": 10, "personal_emailID": 255,
        "address": 255, "city": 255, "state": 255, "zipcode": 6, "health_condition": 255,
        "type_of_insurance": 255, "specialisation": 255, "experience": 255, "department": 255,
        "Referral_code": 255, "subscription_type": 255, "plan_type": 255, "hospital": 255,
    },
    "hospitals": {
        "hospital_ID": 255, "hospital_name": 255, "GSTIN": 255, "speciality": 255, "contactNumber": 10,
        "emailID": 255, "address": 255, "city": 255, "state": 255, "zipcode": 6, "location": 2083,
        "website": 2083, "Referral_code": 255, "ambulance": 255,
    },
    "staff": {
        "employeeID": 255, "full_name": 255, "gender": 255, "phoneNumber": 10, "aadharNumber": 12,
        "address": 255, "PAN_card_number": 10, "Bank_name": 255, "Bank_ac_no": 255, "IFSC_Code": 255,
        "personal_emailID": 255, "previous_org": 255, "work_emailID": 255, "department": 255,
        "designation": 255, "Referral_code": 255,
    },
    "attendance": {"id": 255, "employee_id": 255},
    "income": {
        "income_id": 255, "user_id": 255, "hospital_id": 255, "vet_id": 255, "clinic_id": 255, "cnt_id": 255,
        "ambulance_id": 255, "payment_method": 255, "transaction_type": 255, "transactionID": 255,
    },
    "expenses": {
        "expenses_id": 255, "user_id": 255, "hospital_id": 255, "vet_id": 255, "clinic_id": 255,
        "cnt_id": 255, "ambulance_id": 255, "payment_method": 255, "transaction_type": 255,
        "transactionID": 255,
    },
}

# Columns with a declared default, filled when a delivery omits them.
DEFAULTS: dict[str, dict[str, str]] = {
    "activity_tracker": {"activity_status": "Open"},
    "ticket": {"ticket_status": "Pending"},
}
