"""Credit and survey reports against figures worked out by hand for three made-up loans.

A falls behind and pays up; B's February row is corrected ten days later, and B then leaves; C is written off.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import numpy as np
import pandas as pd
import pytest

from lendscope.operators import movements as MV
from lendscope.operators import portfolio as PF
from lendscope.operators import state as ST
from lendscope.operators.distribution import CORRELATED, satisfaction_correlation
from lendscope.operators.sales import first_payment_default_by_seller, markup_by_term
from lendscope.operators.staging import credit_state_rows
from lendscope.operators.surveys import repeat_respondents
from lendscope.schemas import CREDIT_SNAPSHOTS

JAN, FEB, MAR = dt.date(2025, 1, 31), dt.date(2025, 2, 28), dt.date(2025, 3, 31)
CORRECTED = dt.datetime(2025, 3, 10, 12)


def noon(day):
    return dt.datetime.combine(day, dt.time(12))


def row(loan, date, dpd, paid, due, balance, status="Existing Active", at=None, l2="Active"):
    return (loan, date, 1, D(paid), D(due), D(balance), dpd, D(0), D(7), "x", status, l2, dt.date(2024, 12, 5), D(5),
            D(1), at or noon(date))


ROWS = [
    row("A", JAN, 10, 50, 100, 500), row("A", JAN, 10, 50, 100, 500), row("A", FEB, 40, 60, 130, 450),
    row("A", MAR, 0, 200, 160, 300),
    row("B", JAN, 0, 100, 100, 200), row("B", FEB, 35, 100, 150, 200), row("B", FEB, 5, 120, 150, 200, at=CORRECTED),
    row("C", JAN, 65, 10, 100, 900, l2="FPD"), row("C", FEB, 95, 10, 150, 900, "Write Off")]


@pytest.fixture(scope="module")
def credit(spark):
    return spark.createDataFrame(ROWS, CREDIT_SNAPSHOTS)


@pytest.fixture(scope="module")
def state(credit):
    return credit_state_rows(credit)


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_portfolio_and_vintages(state):
    assert found(PF.portfolio_by_snapshot(state)) == [
        (JAN, 3, 3, D("1600.00"), D("21.00"), 1, 56.25), (FEB, 3, 3, D("1550.00"), D("21.00"), 2, 87.1),
        (MAR, 1, 1, D("300.00"), D("7.00"), 0, 0.0)]
    assert found(PF.vintage_delinquency(state)) == [
        ("2024-12", 1, 3, 1, 33.33, 0), ("2024-12", 2, 3, 2, 66.67, 1), ("2024-12", 3, 1, 0, 0.0, 0)]
    assert found(PF.payment_curve_by_vintage(state)) == [
        ("2024-12", 1, 3, 3, 53.33), ("2024-12", 2, 3, 3, 44.27), ("2024-12", 3, 1, 1, 125.0)]


def test_crossings_and_cures(credit, state):
    assert found(PF.threshold_crossings(state)) == [
        ("A", 30, FEB, 40), ("C", 30, JAN, 65), ("C", 60, JAN, 65), ("C", 90, FEB, 95)]
    assert found(PF.cure_rate_by_bucket(PF.delinquency_roll_rates(credit, state))) == [
        (JAN, "1-30", 1, 0, 0.0), (JAN, "61-90", 1, 0, 0.0), (FEB, "1-30", 1, 0, 0.0), (FEB, "31-60", 1, 1, 100.0),
        (FEB, "91-120", 1, 0, 0.0)]


def test_deliveries_and_corrections(credit):
    assert found(PF.extract_timeliness(credit)) == [
        (JAN, 4, 3, 0, 1, 0, noon(JAN)), (FEB, 4, 4, 1, 0, 1, CORRECTED), (MAR, 1, 1, 0, 0, 0, noon(MAR))]
    assert found(PF.restated_snapshots(credit)) == [("B", FEB, 2, noon(FEB), CORRECTED, D("20.00"), -30)]


def test_payments_and_spells(credit, state):
    assert found(MV.collection_efficiency(credit, state)) == [
        (JAN, FEB, "1-30", 1, D("30.00"), D("10.00"), 33.33), (JAN, FEB, "61-90", 1, D("50.00"), D("0.00"), 0.0),
        (JAN, FEB, "Current", 1, D("50.00"), D("20.00"), 40.0), (FEB, MAR, "31-60", 1, D("30.00"), D("140.00"), 466.67)]
    assert found(MV.delinquency_episodes(credit, state)) == [
        ("A", 1, JAN, FEB, 2, 40, "Cured"), ("B", 1, FEB, FEB, 1, 5, "Exited"), ("C", 1, JAN, FEB, 2, 95, "Exited")]


def test_balances_and_losses(credit, state):
    bridge = {r[0]: [int(x) for x in r[1:]] for r in found(MV.portfolio_bridge(credit, state))}
    assert bridge == {JAN: [0, 1600, 0, 0, 0, 0, 0, 1600], FEB: [1600, 0, 0, 0, 50, 0, 0, 1550],
                      MAR: [1550, 0, 0, 0, 150, 900, 200, 300]}
    assert found(MV.loss_provision(state, dates=1)) == [
        ("1-30", 2, 0, 0.0, D("0.00"), 0.0), ("31-60", 1, 0, 0.0, D("0.00"), 0.0),
        ("61-90", 1, 1, 1.0, D("0.00"), 0.0), ("Current", 1, 0, 0.0, D("300.00"), 0.0)]


def test_losses_of_odd_rows(spark):
    # Months made up for the test: D has two rows in January, E unknown days, F is lost twice, G only in March.
    odd = [row("D", JAN, 40, 1, 1, 100), row("D", JAN, 5, 1, 1, 10), row("D", FEB, 5, 1, 1, 10, "WRITE OFF"),
           row("E", JAN, None, 1, 1, 5, None), (*row("E", MAR, None, 1, 1, 5, None)[:5], None, *row("E", MAR, None, 1, 1, 5)[6:]),
           row("F", JAN, 5, 1, 1, 70), row("F", FEB, 100, 1, 1, 70, "Write off"), row("F", MAR, 130, 1, 1, 70, "Write Off"),
           row("G", MAR, 65, 1, 1, 30), row("G", MAR, 65, 1, 1, 30), row("G", MAR, 35, 1, 1, 20),
           row("H", JAN, 20, 1, 1, 50), row("H", MAR, 130, 1, 1, 50, "Write Off")]
    state = credit_state_rows(spark.createDataFrame(odd, CREDIT_SNAPSHOTS))
    report = MV.loss_provision(state, dates=1)
    assert found(report) == [
        ("1-30", 2, 1, 0.5, D("0.00"), 0.0), ("31-60", 0, 0, None, D("20.00"), None),
        ("61-90", 0, 0, None, D("30.00"), None), ("Unknown", 1, 0, 0.0, D("0.00"), 0.0)]
    assert [r[:3] for r in found(MV.loss_provision(state, dates=2))][0] == ("1-30", 2, 2)
    assert found(MV.loss_provision(state.limit(0))) == []


def test_losses_deal_no_loans_out_by_date(state):
    plan = MV.loss_provision(state)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [date" in plan and "SortMergeJoin [date" not in plan


def test_sales_against_accounts(spark, credit):
    day = dt.date(2024, 12, 3)
    sales = spark.createDataFrame(
        [("A", "s1", day, D(500), "Ann", "6M", 10.0, D(50)), ("B", "s2", day, D(300), "Ann", "6M", 25.01, D(60)),
         ("Z", "s3", None, D(10), "Ann", None, None, None), ("C", "s5", day, None, None, "6M", 99.0, D(9)),
         (None, "s4", day, None, "Bob", None, None, None)],
        "loan_id string, sale_id string, sale_date date, loan_price decimal(18,2), seller_name string, loan_term string, "
        "markup_percentage double, financing_markup decimal(18,2)")
    assert found(MV.ledger_reconciliation(sales.filter("sale_id != 's5'"), ST.credit_state(credit))) == [
        ("A", "s1", D("500.00"), D("500.00"), D("0.00"), 2, "Agrees"),
        ("B", "s2", D("300.00"), D("320.00"), D("20.00"), 2, "Price Differs"),
        ("C", None, None, D("910.00"), None, None, "No Sale"), ("Z", "s3", D("10.00"), None, None, None, "No Account")]
    assert found(first_payment_default_by_seller(sales, credit)) == [("Ann", 2, 0, 0.0), (None, 1, 1, 100.0)]
    assert found(markup_by_term(sales)) == [
        ("6M", 2, 17.51, 10.0, 25.01, D("110.00")), (None, 1, None, None, None, None)]


def test_respondents_who_answer_again(spark):
    first, last = dt.datetime(2025, 1, 2), dt.datetime(2025, 3, 4)
    surveys = spark.createDataFrame(
        [("r1", "A", last, 3), ("r1", "B", first, 9), ("r1", None, None, 5), ("r2", "A", first, 1), (None, "A", first, 1),
         (None, "B", first, 1)], "respondent_id string, loan_id string, submitted_at timestamp_ntz, nps_score int")
    assert found(repeat_respondents(surveys)) == [("r1", 3, 2, first, last, 6)]


def test_correlation_equals_that_of_all_pairs(spark):
    rng = random.Random(8)
    rows = [(s := rng.randrange(11), rng.choice([None, 10 * (10 - s) + rng.randrange(60)]), float(rng.randrange(5)), 7.0)
            for _ in range(400)]
    facts = pd.DataFrame(rows, columns=["nps_score", *CORRELATED]).astype("float64")
    got = {r.measure: r for r in satisfaction_correlation(spark.createDataFrame(
        rows, f"nps_score int, {CORRELATED[0]} int, {CORRELATED[1]} double, {CORRELATED[2]} double")).collect()}
    for measure in CORRELATED[:2]:
        both = facts[["nps_score", measure]].dropna()
        assert got[measure].pairs == len(both)
        assert got[measure].pearson == pytest.approx(np.corrcoef(both.T)[0, 1])
        assert got[measure].spearman == pytest.approx(np.corrcoef(both.rank().T)[0, 1])
    assert got[CORRELATED[2]].pearson is None  # the measure never varies
