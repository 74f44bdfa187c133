"""Fact tables: loans with their sale and customer, and surveys with their loan.

All joins are left equi-joins on the exact ``loan_id``. Every input grows with
the number of loans, so no side is broadcast by hint; adaptive execution turns
a join into a broadcast only when runtime statistics prove a side small, and
splits skewed partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions import rules as R
from lendscope.functions.numeric import pct

SALE_COLUMNS = ("sale_date", "cash_price", "loan_price", "financing_markup", "markup_percentage",
                "product_name", "product_brand", "price_tier", "seller_name", "seller_type",
                "is_returned", "loan_term")
CUSTOMER_COLUMNS = ("gender", "current_age", "age_group", "monthly_income", "income_bracket")

LOAN_PERFORMANCE_COLUMNS = (
    "loan_id", "origination_date", "sale_date", "outstanding_balance", "total_paid",
    "total_due_today", "arrears_amount", "days_past_due", "delinquency_bucket", "payment_status",
    "account_status_primary", "account_status_secondary", "is_delinquent", "loan_age_days",
    "cash_price", "loan_price", "financing_markup", "markup_percentage", "product_name",
    "product_brand", "price_tier", "seller_name", "seller_type", "is_returned", "gender",
    "current_age", "age_group", "monthly_income", "income_bracket", "payment_completion_rate",
    "arrears_percentage", "debt_to_income_ratio", "risk_category", "loan_status_summary",
    "snapshot_date",
)


def loan_performance_wide(loans: DataFrame, sales: DataFrame, customers: DataFrame) -> DataFrame:
    """The loan fact with every derived column plus the sale's loan_term.

    ``loans``, ``sales`` and ``customers`` are the cleaned tables. A loan with
    two sales appears twice; an unmatched side leaves its columns NULL (so an
    unmatched loan has a NULL price tier, not Luxury).
    """
    sale_side = sales.filter(F.col("loan_id").isNotNull()).select("loan_id", *SALE_COLUMNS)
    customer_side = customers.select("loan_id", *CUSTOMER_COLUMNS)
    joined = (loans.join(sale_side, "loan_id", "left")
              .join(customer_side, "loan_id", "left"))
    return joined.select(
        "*",
        F.col("loan_amount").alias("outstanding_balance"),
        pct("total_paid", "total_due_today").alias("payment_completion_rate"),
        pct("arrears_amount", "total_due_today").alias("arrears_percentage"),
        pct(F.col("weekly_rate") * 4, "monthly_income").alias("debt_to_income_ratio"),
        R.risk_category("days_past_due").alias("risk_category"),
        R.loan_status_summary("account_status_primary", "is_delinquent").alias("loan_status_summary"),
    )


def loan_performance(loans: DataFrame, sales: DataFrame, customers: DataFrame) -> DataFrame:
    """The loan fact table: one row per valid loan row and matching sale and customer."""
    return (loan_performance_wide(loans, sales, customers)
            .select(*LOAN_PERFORMANCE_COLUMNS))


SURVEY_COLUMNS = (
    "submission_id", "respondent_id", "loan_id", "submitted_at", "nps_score", "nps_category",
    "main_reason", "improvement_suggestion", "is_happy_with_device", "is_happy_with_service",
    "uses_app", "preferred_contact_channel", "experienced_payment_delay", "had_support_difficulty",
    "has_battery_issue", "total_issues_count",
)
LOAN_CONTEXT_COLUMNS = (
    "days_past_due", "delinquency_bucket", "is_delinquent", "payment_status", "risk_category",
    "loan_status_summary", "arrears_amount", "payment_completion_rate", "product_brand",
    "product_name", "price_tier", "gender", "age_group", "income_bracket", "debt_to_income_ratio",
)


def survey_analysis(surveys: DataFrame, loan_facts: DataFrame) -> DataFrame:
    """The survey fact table: each scored response with its loan's state and segment.

    Orphan responses stay, with NULL loan columns and the Standard segment.
    """
    loan_side = loan_facts.select("loan_id", F.col("sale_date").alias("_sale_date"),
                                  *LOAN_CONTEXT_COLUMNS)
    joined = surveys.select(*SURVEY_COLUMNS).join(loan_side, "loan_id", "left")
    return joined.select(
        *SURVEY_COLUMNS, *LOAN_CONTEXT_COLUMNS,
        R.days_since_purchase("_sale_date", "submitted_at").alias("days_since_purchase"),
        R.customer_segment("nps_category", "is_delinquent").alias("customer_segment"),
        R.issue_severity("total_issues_count", "nps_category", "is_delinquent")
        .alias("issue_severity_score"),
    )
