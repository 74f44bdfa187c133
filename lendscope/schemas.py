"""Declared schemas of the raw inputs, in delivery column order.

Inputs are always read with these schemas, never inferred, so a changed file
fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CREDIT_SNAPSHOTS = _schema(
    ("loan_id", StringType()),
    ("date", DateType()),
    ("customer_age", IntegerType()),
    ("total_paid", MONEY),
    ("total_due_today", MONEY),
    ("balance", MONEY),
    ("days_past_due", IntegerType()),
    ("closing_balance", MONEY),
    ("arrears", MONEY),
    ("balance_due_status", StringType()),
    ("account_status_l1", StringType()),
    ("account_status_l2", StringType()),
    ("sale_date", DateType()),
    ("weekly_rate", MONEY),
    ("initial_pay", MONEY),
    ("extracted_at", TimestampNTZType()),
)

CUSTOMER_RECORDS = _schema(
    ("loan_id", StringType()),
    ("gender", StringType()),
    ("date_of_birth", StringType()),
    ("monthly_income", MONEY),
    ("updated_at", TimestampNTZType()),
)

DEVICE_SALES = _schema(
    ("sale_id", StringType()),
    ("sale_date", StringType()),
    ("returned", StringType()),
    ("return_date", StringType()),
    ("sale_type", StringType()),
    ("seller", StringType()),
    ("seller_type", StringType()),
    ("cash_price", MONEY),
    ("loan_price", MONEY),
    ("loan_term", StringType()),
    ("product_name", StringType()),
    ("model", StringType()),
    ("loan_id", StringType()),
)

# Survey answers as typed by the survey tool, in their true field order.
SURVEY_ANSWER_FIELDS = (
    "submission_id", "respondent_id", "loan_id", "submitted_at", "nps_score", "main_reason",
    "improvement_suggestion", "happy_with_device", "happy_with_service", "payment_delay",
    "support_difficulty", "battery_issue", "uses_moapp", "preferred_channel",
)

NPS_SUBMISSIONS = _schema(
    ("submission_id", StringType()),
    ("respondent_id", StringType()),
    ("loan_id", StringType()),
    ("submitted_at", StringType()),
    ("nps_score", IntegerType()),
    ("main_reason", StringType()),
    ("improvement_suggestion", StringType()),
    ("happy_with_device", StringType()),
    ("happy_with_service", StringType()),
    ("payment_delay", StringType()),
    ("support_difficulty", StringType()),
    ("battery_issue", StringType()),
    ("uses_moapp", StringType()),
    ("preferred_channel", StringType()),
    ("received_at", TimestampNTZType()),
)

SURVEY_EXPORT_LINES = _schema(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

RAW_TABLES: dict[str, StructType] = {
    "credit_snapshots": CREDIT_SNAPSHOTS,
    "customer_records": CUSTOMER_RECORDS,
    "device_sales": DEVICE_SALES,
    "nps_submissions": NPS_SUBMISSIONS,
    "survey_export_lines": SURVEY_EXPORT_LINES,
}
