"""Staging models on small hand-made inputs, odd rows included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from lendscope.operators import staging as S
from lendscope.schemas import CREDIT_SNAPSHOTS, CUSTOMER_RECORDS, NPS_SUBMISSIONS

SNAP = dt.date(2025, 3, 31)


def credit_row(loan, date=SNAP, ext=dt.datetime(2025, 4, 1, 1), balance=D("100"), dpd=5,
               rate=D("700"), l2="Active", l1="Existing Active", paid=D("50"), due=D("60")):
    return (loan, date, 10, paid, due, balance, dpd, balance, D("10"), " Arrears ", l1, l2,
            dt.date(2025, 1, 1), rate, D("1000"), ext)


def test_latest_version_keeps_ties_and_drops_repeats(spark):
    late = dt.datetime(2025, 4, 9)
    rows = [credit_row("A"), credit_row("A", ext=late, dpd=9), credit_row("A", ext=late, dpd=9),
            credit_row("A", ext=late, dpd=12),
            credit_row("a"),  # keys are case-sensitive: another loan
            credit_row("B", date=dt.date(2025, 2, 28))]
    credit = spark.createDataFrame(rows, CREDIT_SNAPSHOTS)
    current = S.current_credit_rows(credit)
    got = sorted((r.loan_id, r.days_past_due) for r in current.collect())
    assert got == [("A", 9), ("A", 12), ("a", 5)]


def test_quality_gate_both_rate_modes(spark):
    rows = [credit_row("ok"), credit_row("zero", balance=D("0")), credit_row("neg", rate=D("-1")),
            credit_row("frac", rate=D("1000")), credit_row("late", dpd=-1),
            credit_row("nol2", l2=None),
            credit_row("nulls", balance=None, rate=None, dpd=None)]
    credit = spark.createDataFrame(rows, CREDIT_SNAPSHOTS)
    amount = {r.loan_id for r in S.clean_loans(credit, SNAP, "amount").collect()}
    assert amount == {"ok", "frac", "nulls"}
    fraction = {r.loan_id for r in S.clean_loans(credit, SNAP, "fraction").collect()}
    assert fraction == {"nulls"}
    reasons = {r.loan_id: r.reason for r in S.rejected_loans(credit, SNAP, "amount").collect()}
    assert reasons == {"zero": "non_positive_balance", "neg": "rate_out_of_range",
                       "late": "negative_days_past_due", "nol2": "missing_status_l2"}
    loans = S.clean_loans(credit, SNAP).filter(F.col("loan_id") == "nulls").first()
    assert loans.is_delinquent is None and loans.delinquency_bucket is None
    ok = S.clean_loans(credit, SNAP).filter(F.col("loan_id") == "ok").first()
    assert ok.loan_status == "arrears" and ok.loan_age_days == 89 and ok.created_at == SNAP


def test_customers_latest_version_and_parsing(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
    rows = [("L1", " Male", "1990-05-01", D("20000"), t1),
            ("L1", "FEMALE ", "12/05/1990", D("45000"), t2),
            ("L1", "FEMALE ", "12/05/1990", D("45000"), t2),
            ("L2", "", None, None, t1),
            ("L3", "m", "2000-02-30", D("70000"), t1)]
    df = spark.createDataFrame(rows, CUSTOMER_RECORDS)
    out = {r.loan_id: r for r in S.clean_customers(df, dt.date(2025, 3, 31)).collect()}
    assert len(out) == 3
    assert out["L1"].gender == "female" and out["L1"].date_of_birth is None
    assert out["L1"].age_group == "55+" and out["L1"].income_bracket == "Medium"
    assert out["L2"].gender == "" and out["L2"].income_bracket == "Very High"
    assert out["L3"].date_of_birth is None and out["L3"].income_bracket == "Very High"


def survey(sid, loan, ts, score, reason="ok", recv=dt.datetime(2025, 1, 1)):
    return (sid, "R1", loan, ts, score, reason, None, "Yes", " yes", "YES", "no", None,
            "Dissatisfied", " SMS ", recv)


def test_surveys_swap_filter_and_dedupe(spark):
    rows = [survey("s1", "L1", "2025-01-02 10:00", 9),
            survey("s1", "L1", "2025-01-02 10:00", 9),
            survey("s2", "2025-01-03 11:30", "L2", 3),
            survey("s3", "L3", "2025/01/03 11:30", 11),
            survey("s4", "L4", "2025-01-03 11:30", None)]
    df = spark.createDataFrame(rows, NPS_SUBMISSIONS)
    out = {r.submission_id: r for r in S.clean_surveys(df).collect()}
    assert set(out) == {"s1", "s2", "s3"}
    assert out["s2"].loan_id == "L2" and out["s2"].submitted_at == dt.datetime(2025, 1, 3, 11, 30)
    assert out["s3"].submitted_at is None and out["s3"].nps_category == "Promoter"
    s1 = out["s1"]
    assert (s1.is_happy_with_device, s1.is_happy_with_service, s1.experienced_payment_delay,
            s1.had_support_difficulty, s1.has_battery_issue) == (True, False, True, False, False)
    assert s1.uses_app is True and s1.preferred_contact_channel == "sms"
    assert s1.total_issues_count == 1


def test_sales_parsing(spark):
    from lendscope.schemas import DEVICE_SALES
    rows = [("S1", "2024-01-05", "True", "2024-01-20", " Financed ", "Ann ", None, D("160"),
             D("183"), "12M", " Apple-iPhone-13 ", "M1", "L1"),
            ("S2", "2024/01/05", None, None, "cash", None, "", D("0"), None, None, None, None,
             None)]
    out = {r.sale_id: r for r in S.clean_sales(spark.createDataFrame(rows, DEVICE_SALES)).collect()}
    assert out["S1"].is_returned and out["S1"].markup_percentage == 14.38
    assert out["S1"].product_brand == "Apple iPhone" and out["S1"].seller_name == "ann"
    assert out["S2"].sale_date is None and out["S2"].markup_percentage is None
    assert out["S2"].price_tier == "Budget" and out["S2"].product_brand == "Other"
