"""Staging: clean each raw input into a typed, normalised table.

None of these steps shuffles except the version selection of loans and
customers and the submission de-duplication of surveys, which aggregate
map-side before their exchange.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions import rules as R
from lendscope.functions.text import (
    looks_like_minute_timestamp,
    norm_text,
    strict_date,
    strict_minute_timestamp,
)
from lendscope.operators.versions import latest_version_rows, max_scalar
from lendscope.schemas import SURVEY_ANSWER_FIELDS

RATE_CHECKS = ("amount", "fraction")


def as_date_column(value, credit: DataFrame | None = None) -> Column:
    """A date parameter as a Column; None means the latest snapshot date of ``credit``."""
    if value is None:
        if credit is None:
            raise ValueError("a snapshot date or the credit table is required")
        return max_scalar(credit, "date")
    if isinstance(value, Column):
        return value
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.isoformat()[:10]
    return F.lit(value).cast("date")


# ------------------------------------------------------------------- credit

def credit_state_rows(credit: DataFrame) -> DataFrame:
    """Per (loan_id, date), the distinct rows with that pair's latest extracted_at.

    This is the loan's state at each month-end after late rows, restatements
    and exact repeats are resolved. No quality gate is applied.
    """
    return latest_version_rows(credit, ["loan_id", "date"], "extracted_at")


def current_credit_rows(credit: DataFrame, snapshot_date=None) -> DataFrame:
    """State rows of one snapshot date (default: the latest date present)."""
    at = credit.filter(F.col("date") == as_date_column(snapshot_date, credit))
    return latest_version_rows(at, ["loan_id"], "extracted_at")


def rejection_reason(rate_check: str = "amount") -> Column:
    """The first quality rule a credit row breaks, or NULL when it passes.

    A NULL number never breaks a rule. With ``rate_check='fraction'`` the
    weekly rate must also be at most 1, as the rule was first written; the
    default treats it as an instalment amount and rejects only negatives.
    """
    if rate_check not in RATE_CHECKS:
        raise ValueError(f"rate_check must be one of {RATE_CHECKS}")
    rate = F.col("weekly_rate")
    bad_rate = rate < 0
    if rate_check == "fraction":
        bad_rate = bad_rate | (rate > 1)
    return (F.when(F.col("balance") <= 0, "non_positive_balance")
            .when(bad_rate, "rate_out_of_range")
            .when(F.col("days_past_due") < 0, "negative_days_past_due")
            .when(F.col("account_status_l2").isNull(), "missing_status_l2"))


def gate_loans(current: DataFrame, rate_check: str = "amount") -> tuple[DataFrame, DataFrame]:
    """Split current credit rows into (accepted rows, rejected rows with a reason)."""
    flagged = current.withColumn("_reason", rejection_reason(rate_check))
    accepted = flagged.filter(F.col("_reason").isNull()).drop("_reason")
    rejected = flagged.filter(F.col("_reason").isNotNull()).select(
        "loan_id", F.col("date").alias("snapshot_date"), "extracted_at",
        F.col("_reason").alias("reason"))
    return accepted, rejected


def shape_loans(accepted: DataFrame) -> DataFrame:
    """Rename and derive the loan staging columns from accepted credit rows."""
    dpd = F.col("days_past_due")
    status = norm_text("balance_due_status")
    return accepted.select(
        "loan_id",
        F.col("balance").alias("loan_amount"),
        F.col("weekly_rate").alias("interest_rate"),
        "days_past_due",
        F.col("sale_date").alias("origination_date"),
        status.alias("loan_status"),
        "account_status_l2",
        F.col("date").alias("created_at"),
        F.col("date").alias("updated_at"),
        F.lit(False).alias("has_data_quality_issues"),
        "total_paid",
        "total_due_today",
        "weekly_rate",
        F.col("arrears").alias("arrears_amount"),
        F.col("account_status_l1").alias("account_status_primary"),
        F.col("account_status_l2").alias("account_status_secondary"),
        F.col("date").alias("snapshot_date"),
        F.datediff("date", "sale_date").cast("int").alias("loan_age_days"),
        status.alias("payment_status"),
        R.is_delinquent(dpd).alias("is_delinquent"),
        R.delinquency_bucket(dpd).alias("delinquency_bucket"),
    )


def clean_loans(credit: DataFrame, snapshot_date=None, rate_check: str = "amount") -> DataFrame:
    """Valid loans at one snapshot date, renamed, quality-gated, with delinquency fields."""
    accepted, _ = gate_loans(current_credit_rows(credit, snapshot_date), rate_check)
    return shape_loans(accepted)


def rejected_loans(credit: DataFrame, snapshot_date=None, rate_check: str = "amount") -> DataFrame:
    """Current credit rows that the quality gate rejects, with the first failing reason."""
    _, rejected = gate_loans(current_credit_rows(credit, snapshot_date), rate_check)
    return rejected


# ---------------------------------------------------------------- customers

def current_customer_versions(records: DataFrame) -> DataFrame:
    """Per loan, the distinct customer versions with the latest updated_at (raw text)."""
    return latest_version_rows(records, ["loan_id"], "updated_at")


def clean_customers(records: DataFrame, as_of=None) -> DataFrame:
    """Current demographics per loan with age group and income bracket.

    ``as_of`` (a date, a date Column or None for today) fixes the year used
    for ages, so a rebuild gives the same ages whatever day it runs.
    """
    as_of_col = F.current_date() if as_of is None else as_date_column(as_of)
    current = current_customer_versions(records)
    dob = strict_date("date_of_birth", records.schema["date_of_birth"].dataType)
    age = R.customer_age(F.col("date_of_birth"), as_of_col)
    return (current
            .select("loan_id", norm_text("gender").alias("gender"), dob.alias("date_of_birth"),
                    "monthly_income")
            .select("loan_id", "gender", "date_of_birth", age.alias("current_age"),
                    "monthly_income")
            .select("loan_id", "gender", "date_of_birth", "current_age",
                    R.age_group("current_age").alias("age_group"), "monthly_income",
                    R.income_bracket("monthly_income").alias("income_bracket")))


# -------------------------------------------------------------------- sales

def clean_sales(sales: DataFrame) -> DataFrame:
    """Sales with parsed dates, normalised text, financing markup, brand and price tier."""
    sale_type = sales.schema["sale_date"].dataType
    return_type = sales.schema["return_date"].dataType
    markup = R.financing_markup("cash_price", "loan_price")
    return (sales
            .select(
                "sale_id", "loan_id",
                strict_date("sale_date", sale_type).alias("sale_date"),
                strict_date("return_date", return_type).alias("return_date"),
                R.is_true_text("returned").alias("is_returned"),
                norm_text("sale_type").alias("sale_type"),
                "cash_price", "loan_price",
                markup.alias("financing_markup"),
                norm_text("product_name").alias("product_name"),
                norm_text("model").alias("product_model"),
                "loan_term",
                norm_text("seller").alias("seller_name"),
                norm_text("seller_type").alias("seller_type"),
                R.product_brand("product_name").alias("product_brand"),
                R.price_tier("cash_price").alias("price_tier"))
            .select(
                "sale_id", "loan_id", "sale_date", "return_date", "is_returned", "sale_type",
                "cash_price", "loan_price", "financing_markup",
                R.markup_percentage("financing_markup", "cash_price").alias("markup_percentage"),
                "product_name", "product_model", "loan_term", "seller_name", "seller_type",
                "product_brand", "price_tier"))


# ------------------------------------------------------------------ surveys

def repair_survey_fields(surveys: DataFrame) -> DataFrame:
    """Swap loan_id and submitted_at back where the loan key column holds the time."""
    swapped = looks_like_minute_timestamp("loan_id")
    return surveys.withColumns({
        "loan_id": F.when(swapped, F.col("submitted_at")).otherwise(F.col("loan_id")),
        "submitted_at": F.when(swapped, F.col("loan_id")).otherwise(F.col("submitted_at")),
    })


CLEAN_SURVEY_COLUMNS = (
    "submission_id", "respondent_id", "loan_id", "submitted_at", "nps_score", "nps_category",
    "main_reason", "improvement_suggestion", "is_happy_with_device", "is_happy_with_service",
    "experienced_payment_delay", "had_support_difficulty", "has_battery_issue", "uses_app",
    "preferred_contact_channel", "total_issues_count",
)


def clean_surveys(surveys: DataFrame, promoter_min: int = 9, passive_min: int = 7,
                  app_pattern: str = "%satisfied%") -> DataFrame:
    """Scored responses: repaired, one row per submission, categorised, with flags."""
    return shape_surveys(surveys.filter(F.col("nps_score").isNotNull()).dropDuplicates(["submission_id"]),
                         promoter_min, passive_min, app_pattern)


def shape_surveys(surveys: DataFrame, promoter_min: int = 9, passive_min: int = 7,
                  app_pattern: str = "%satisfied%") -> DataFrame:
    """Scored responses repaired, categorised and with flags; every row stays."""
    ts_type = surveys.schema["submitted_at"].dataType
    scored = repair_survey_fields(surveys)
    delay, support, battery = (R.is_yes("payment_delay"), R.is_yes("support_difficulty"),
                               R.is_yes("battery_issue"))
    return scored.select(
        "submission_id", "respondent_id", "loan_id",
        strict_minute_timestamp("submitted_at", ts_type).alias("submitted_at"),
        "nps_score",
        R.nps_category("nps_score", promoter_min, passive_min).alias("nps_category"),
        "main_reason", "improvement_suggestion",
        R.is_yes("happy_with_device").alias("is_happy_with_device"),
        R.is_yes("happy_with_service").alias("is_happy_with_service"),
        delay.alias("experienced_payment_delay"),
        support.alias("had_support_difficulty"),
        battery.alias("has_battery_issue"),
        R.uses_app("uses_moapp", app_pattern).alias("uses_app"),
        norm_text("preferred_channel").alias("preferred_contact_channel"),
        R.issue_count(delay, support, battery).alias("total_issues_count"),
    )


def survey_history(surveys: DataFrame, export: DataFrame) -> DataFrame:
    """Current surveys and the legacy export's as one table, cleaned alike; ``source`` tells them apart.

    A submission that the current surveys hold, scored or not, is taken from there. Export rows that agree
    in every answer count once, whatever file they stand in, so loading a file again adds nothing.
    """
    answers = export.select(*SURVEY_ANSWER_FIELDS).distinct()
    known = surveys.select(F.col("submission_id").alias("_known")).distinct()
    older = answers.filter("nps_score is not null").join(known, F.col("submission_id") == F.col("_known"), "left_anti")
    return (clean_surveys(surveys).withColumn("source", F.lit("current"))
            .unionByName(shape_surveys(older).withColumn("source", F.lit("export")))
            .select("source", *CLEAN_SURVEY_COLUMNS))


def classify_scores(table: DataFrame, score_col: str = "nps_score", promoter_min: int = 9,
                    passive_min: int = 7, out_col: str = "nps_category") -> DataFrame:
    """Add the NPS category of any score column with the caller's thresholds."""
    return table.withColumn(out_col, R.nps_category(score_col, promoter_min, passive_min))
