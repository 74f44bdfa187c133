"""Survey reports against figures worked out by hand for four made-up responses, one without a loan."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from lendscope.operators import reports as RP
from lendscope.operators import surveys as SV
from lendscope.schemas import NPS_SUBMISSIONS

FACTS = """nps_category string, customer_segment string, nps_score int, payment_completion_rate double,
    days_past_due int, arrears_amount decimal(18,2), is_delinquent boolean, total_issues_count int,
    experienced_payment_delay boolean, had_support_difficulty boolean, has_battery_issue boolean,
    is_happy_with_device boolean, is_happy_with_service boolean, product_brand string, price_tier string,
    age_group string, income_bracket string, uses_app boolean"""
YES, NO = True, False
ROWS = [
    ("Detractor", "At Risk", 2, 50.0, 40, D(30), YES, 2, YES, NO, YES, NO, NO, "Samsung", "Budget", "25-34", "Low", YES),
    ("Detractor", "At Risk", 5, 75.25, 0, D(0), NO, 1, NO, YES, NO, YES, NO, "Samsung", "Budget", "25-34", "Low", YES),
    ("Detractor", "Standard", 6, None, None, None, None, 0, NO, NO, None, YES, YES, None, None, None, None, NO),
    ("Promoter", "Happy", 10, 100.0, 0, D(0), NO, 0, NO, NO, NO, YES, YES, "Samsung", "Budget", "25-34", "High", NO)]


@pytest.fixture(scope="module")
def facts(spark):
    return spark.createDataFrame(ROWS, FACTS)


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_summaries(facts):
    assert found(RP.summary_by_nps_category(facts)) == [
        ("Detractor", 3, 4.33, 62.63, 20.0, 15.0, 33.33, 1.0, 33.33, 33.33, 33.33, 66.67, 33.33),
        ("Promoter", 1, 10.0, 100.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 100.0, 100.0)]
    assert found(RP.summary_by_segment(facts)) == [
        ("At Risk", 2, 3.5, 62.63, 50.0), ("Happy", 1, 10.0, 100.0, 0.0), ("Standard", 1, 6.0, None, 0.0)]
    assert found(RP.summary_by_product(facts, 3)) == [("Samsung", "Budget", 3, 5.67, 75.08, 33.33)]
    assert found(RP.summary_by_demographics(facts)) == [
        ("25-34", "High", 1, 10.0, 100.0, 0.0), ("25-34", "Low", 2, 3.5, 62.63, 50.0), (None, None, 1, 6.0, None, 0.0)]


def test_app_usage(facts):
    assert found(SV.app_usage_vs_repayment(facts)) == [
        (False, 0, 2, 8.0, 100.0, 0.0), (True, 1, 1, 5.0, 75.25, 0.0), (True, 2, 1, 2.0, 50.0, 100.0)]


def test_coverage_and_risk_count_loans_once(spark):
    loans = spark.createDataFrame(
        [("A", "Current", "25-34", "Low", False, 10.0, 90.0), ("A", "Current", "25-34", "Low", True, 20.0, 80.0),
         ("B", "1-30 Days", "25-34", "Low", None, None, 40.0)],
        "loan_id string, delinquency_bucket string, age_group string, income_bracket string, is_delinquent boolean, "
        "debt_to_income_ratio double, payment_completion_rate double")
    surveys = spark.createDataFrame([("B",), ("B",), (None,), ("Z",)], "loan_id string")
    assert found(SV.survey_coverage_by_bucket(loans, surveys)) == [("1-30 Days", 1, 1, 100.0), ("Current", 1, 0, 0.0)]
    assert found(SV.demographic_loan_risk(loans)) == [("25-34", "Low", 2, 1, 50.0, 15.0, 70.0)]


def test_answers_sent_twice(spark):
    def answer(key, minute, score=7):
        values = {"submission_id": key, "respondent_id": "r1", "loan_id": "A", "nps_score": score,
                  "received_at": dt.datetime(2025, 3, 1, 10, minute)}
        return tuple(values.get(name) for name in NPS_SUBMISSIONS.fieldNames())

    rows = [answer("s1", 0), answer("s1", 0), answer("s2", 3), answer("s3", 4, score=8)]
    assert found(SV.double_submissions(spark.createDataFrame(rows, NPS_SUBMISSIONS))) == [
        ("s2", "s1", "r1", "A", dt.datetime(2025, 3, 1, 10, 3), 180)]
