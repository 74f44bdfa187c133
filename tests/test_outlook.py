"""Reports that look back from later data, on a few made-up loans worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal as D

import pytest

from lendscope.operators import state as ST
from lendscope.operators.approx import monthly_respondent_sketches, respondents_in_any_period
from lendscope.operators.outlook import recovery_outlook_backtest, time_to_default_curve
from lendscope.operators.sales import seller_default_alarm
from lendscope.operators.staging import credit_state_rows
from lendscope.schemas import CREDIT_SNAPSHOTS

JAN, FEB, MAR, APR = (dt.date(2025, 1, 31), dt.date(2025, 2, 28), dt.date(2025, 3, 31), dt.date(2025, 4, 30))


def credit_row(loan, date, dpd, paid, l1="Existing Active", due=100, balance=500, sold=dt.date(2024, 12, 5), at=None,
               l2="Active"):
    return (loan, date, 1, D(paid), D(due), D(balance), dpd, D(0), D(0), "x", l1, l2, sold, D(5), D(1),
            at or dt.datetime.combine(date, dt.time(12)))


def test_recovery_outlook_against_the_next_month_end(spark):
    rows = [
        # A pays 90 of 100 due: High with a promoter's answer, which arrives on 10 February only.
        credit_row("A", JAN, 40, 90), credit_row("A", FEB, 20, 90), credit_row("A", MAR, 0, 95),
        # B is a detractor from January on and never High; its March row is missing, so the outcome is unknown.
        credit_row("B", JAN, 5, 85), credit_row("B", FEB, 35, 80),
        # C has two rows in February: a case in January with unknown outcome, none in February.
        credit_row("C", JAN, 95, 10), credit_row("C", FEB, 95, 10), credit_row("C", FEB, 96, 30),
        # D is closed, E isn't overdue, F fails the quality gate.
        credit_row("D", JAN, 9, 10, "Paid Off Loan"), credit_row("E", JAN, 0, 10), credit_row("F", JAN, 9, 10, balance=0)]
    surveys = spark.createDataFrame([
        ("A", dt.datetime(2025, 2, 10, 9), "s1", "Promoter"), ("A", dt.datetime(2025, 3, 1), "s2", "Detractor"),
        ("B", dt.datetime(2025, 1, 31, 23, 59), "s3", "Detractor"), ("B", None, "s9", "Promoter")],
        "loan_id string, submitted_at timestamp_ntz, submission_id string, nps_category string")
    credit = spark.createDataFrame(rows, CREDIT_SNAPSHOTS)
    got = {r[0]: tuple(r)[1:] for r in recovery_outlook_backtest(credit, credit_state_rows(credit), surveys).collect()}
    assert got == {
        "High": (1, 1, 1, 100.0, 100.0, D("5.00")),  # A in February
        "Medium": (3, 0, 0, 0.0, 0.0, D("-5.00")),  # A and B in January, B in February
        "Very Low": (1, 0, 0, 0.0, 0.0, D("0.00"))}  # C in January


def test_time_to_default(spark):
    rows = [
        credit_row("A", JAN, 0, 1), credit_row("A", FEB, 91, 1), credit_row("A", MAR, 0, 1),  # defaults in month 2
        credit_row("B", JAN, 0, 1), credit_row("B", MAR, 0, 1, "Write Off"),  # in month 3
        credit_row("C", JAN, 90, 1),  # leaves in month 1
        credit_row("D", APR, 0, 1), credit_row("E", APR, 0, 1, sold=APR),  # months 4 and 0 without default
        credit_row("F", JAN, 99, 1, sold=APR)]  # sold after its last row: left out
    curve = [tuple(r) for r in time_to_default_curve(spark.createDataFrame(rows, CREDIT_SNAPSHOTS)).collect()]
    expected = [(0, 5, 0, 1.0), (1, 4, 0, 1.0), (2, 3, 1, 2 / 3), (3, 2, 1, 1 / 3), (4, 1, 0, 1 / 3)]
    assert len(curve) == len(expected)
    for got, want in zip(sorted(curve), expected):
        assert got[:3] == want[:3] and math.isclose(got[3], want[3])
    assert time_to_default_curve(spark.createDataFrame([], CREDIT_SNAPSHOTS)).count() == 0


def test_what_was_known_at_a_moment_never_changes(spark):
    first, second, third = (dt.datetime(2025, 2, day) for day in (1, 9, 20))
    batches = [[credit_row("A", JAN, 10, 5, at=first), credit_row("B", JAN, 1, 1, at=first)],
               [credit_row("A", JAN, 0, 50, at=third)],
               [credit_row("A", JAN, 3, 20, at=second), credit_row("A", JAN, 10, 5, at=first)]]  # late, and a repeat
    versions, views = None, []
    for batch in [*batches, batches[0]]:
        versions = ST.credit_versions(spark.createDataFrame(batch, CREDIT_SNAPSHOTS), versions)
        history = ST.credit_state_as_known(versions)
        views.append({(r.loan_id, r.total_paid) for r in ST.credit_known_at(history, "2025-02-05").collect()})
    assert views == [{("A", D("5.00")), ("B", D("1.00"))}] * 4
    periods = {(r.loan_id, r.total_paid): (r.known_from, r.known_to) for r in history.collect()}
    assert periods == {("A", D("5.00")): (first, second), ("A", D("20.00")): (second, third),
                       ("A", D("50.00")): (third, None), ("B", D("1.00")): (first, None)}


def test_alarm_for_a_seller_whose_loans_begin_to_default(spark):
    sales, credit = [], []
    for month in range(1, 13):
        for seller in ("steady", "turning", None):
            for i in range(20):
                loan = f"{seller}-{month}-{i}"
                bad = i < 1 if seller != "turning" or month < 8 else i < 6
                sales.append((seller, dt.date(2024, month, 1 + i), loan))
                credit.append(credit_row(loan, JAN, 0, 1, l2="FPD" if bad else "Active"))
    got = seller_default_alarm(spark.createDataFrame(sales * 2, "seller_name string, sale_date date, loan_id string"),
                               spark.createDataFrame(credit, CREDIT_SNAPSHOTS)).collect()
    usual, score, expected = (31 + 30) / 720, 0.0, []
    for month in range(1, 13):
        defaults = 1 if month < 8 else 6
        score = max(0.0, (0.0 if score > 5 else score) + defaults - 1.5 * usual * 20)
        expected.append((month, 20, defaults, pytest.approx(score), score > 5))
    turning = sorted((r.month.month, r.loans, r.defaults, r.score, r.alarm) for r in got if r.seller_name == "turning")
    assert turning == expected and [m for m, *_, alarm in expected if alarm] == [9, 11]
    assert len(got) == 36 and not any(r.alarm for r in got if r.seller_name != "turning")


def test_respondents_of_any_span_of_months(spark):
    rows = [(f"r{i % 3000}", dt.datetime(2025, 1 + i % 4, 1 + i % 28)) for i in range(9000)] + [(None, None)]
    surveys = spark.createDataFrame(rows, "respondent_id string, submitted_at timestamp_ntz")
    got = respondents_in_any_period(monthly_respondent_sketches(surveys)).collect()
    assert len(got) == 10
    for r in got:
        inside = [who for who, at in rows if at and r.from_month.month <= at.month <= r.to_month.month]
        assert r.responses == len(inside)
        assert abs(r.distinct_respondents - len(set(inside))) <= 0.05 * len(set(inside))
