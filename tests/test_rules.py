"""Edge cases of every business rule: both sides of each threshold and every NULL path."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lendscope.functions import rules as R
from lendscope.functions.numeric import exact_round_ratio, mean2, pct, rate2


def values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("out")).collect()]


def test_age_from_calendar_years(spark):
    out = values(spark, [(dt.date(2000, 12, 31),), (None,)], "dob date",
                 R.customer_age("dob", F.lit(dt.date(2025, 1, 1))))
    assert out == [25, None]


def test_age_group_bands(spark):
    ages = [(17,), (24,), (25,), (35,), (45,), (55,), (None,)]
    assert values(spark, ages, "a int", R.age_group("a")) == [
        "18-24", "18-24", "25-34", "35-44", "45-54", "55+", "55+"]


def test_income_bracket(spark):
    rows = [(Decimal("29999"),), (Decimal("30000"),), (Decimal("50000"),), (Decimal("70000"),),
            (None,)]
    assert values(spark, rows, "i decimal(18,2)", R.income_bracket("i")) == [
        "Low", "Medium", "High", "Very High", "Very High"]


def test_markup_percentage_is_exact(spark):
    rows = [(Decimal("160"), Decimal("183")), (Decimal("0"), Decimal("10")), (None, Decimal("5"))]
    df = spark.createDataFrame(rows, "c decimal(18,2), l decimal(18,2)")
    out = df.select(R.markup_percentage(R.financing_markup("c", "l"), "c")).collect()
    assert [r[0] for r in out] == [14.38, None, None]


def test_brand_and_tier(spark):
    names = [("Samsung iPhone case",), ("SAMSUNG-Note",), ("Generic",), (None,)]
    assert values(spark, names, "n string", R.product_brand("n")) == [
        "Apple iPhone", "Samsung", "Other", "Other"]
    prices = [(Decimal("29999"),), (Decimal("30000"),), (Decimal("60000"),),
              (Decimal("100000"),), (None,)]
    assert values(spark, prices, "p decimal(18,2)", R.price_tier("p")) == [
        "Budget", "Mid-Range", "Premium", "Luxury", "Luxury"]


def test_text_flags(spark):
    assert values(spark, [("TRUE",), ("true ",), ("yes",), (None,)], "r string",
                  R.is_true_text("r")) == [True, False, False, False]
    assert values(spark, [("YES",), (" yes",), (None,), ("No",)], "a string",
                  R.is_yes("a")) == [True, False, False, False]
    assert values(spark, [("Yes",), ("Dissatisfied",), ("Very satisfied",), (None,)],
                  "a string", R.uses_app("a")) == [False, True, True, False]


def test_nps_category_with_thresholds(spark):
    scores = [(6,), (7,), (8,), (9,), (11,), (-1,), (None,)]
    assert values(spark, scores, "s int", R.nps_category("s")) == [
        "Detractor", "Passive", "Passive", "Promoter", "Promoter", "Detractor", "No Response"]
    assert values(spark, [(8,), (6,)], "s int", R.nps_category("s", 8, 6)) == [
        "Promoter", "Passive"]


def test_risk_and_bucket(spark):
    days = [(30,), (31,), (60,), (61,), (90,), (91,), (None,)]
    assert values(spark, days, "d int", R.risk_category("d")) == [
        "Current", "Low Risk", "Low Risk", "Medium Risk", "Medium Risk", "High Risk", "Current"]
    more = [(0,), (-1,), (1,), (30,), (31,), (120,), (121,), (None,)]
    assert values(spark, more, "d int", R.delinquency_bucket("d")) == [
        "Current", "Current", "1-30", "1-30", "31-60", "91-120", "121+", None]


def test_loan_status_summary(spark):
    rows = [("Default, then Write Off", True), ("Written Off", False), ("Paid Off Loan", True),
            ("First Payment Default", False), ("Existing Active", True),
            ("Existing Active", None), (None, True)]
    assert values(spark, rows, "s string, d boolean", R.loan_status_summary("s", "d")) == [
        "Closed - Written Off", "Active - Current", "Closed - Paid", "Defaulted",
        "Active - Delinquent", "Active - Current", "Active - Delinquent"]


def test_days_since_purchase_can_be_negative(spark):
    rows = [(dt.date(2025, 4, 23), dt.datetime(2025, 4, 22, 15, 0))]
    assert values(spark, rows, "s date, t timestamp_ntz", R.days_since_purchase("s", "t")) == [-1]


def test_segment_and_severity(spark):
    rows = [("Detractor", None, 3), ("Detractor", True, 3), ("Promoter", True, 0),
            ("Promoter", False, 0), ("Detractor", False, 1), ("Passive", True, 2)]
    schema = "c string, d boolean, n int"
    assert values(spark, rows, schema, R.customer_segment("c", "d")) == [
        "Standard", "At-Risk Customer", "Recovery Opportunity", "Healthy Customer",
        "Service Issue", "Standard"]
    assert values(spark, rows, schema, R.issue_severity("n", "c", "d")) == [9, 11, 2, 0, 5, 6]


def test_collections_rules(spark):
    schema = "d int, a decimal(18,2), c string, n int, r double"
    rows = [(121, Decimal("50001"), "Detractor", 3, 10.0),
            (1, None, "Promoter", 0, 81.0),
            (30, Decimal("10000"), "Detractor", 0, 50.0),
            (31, Decimal("30001"), "Detractor", None, 81.0),
            (60, Decimal("10001"), None, None, 81.0),
            (61, Decimal("0"), "Detractor", 1, 50.0),
            (89, Decimal("0"), "Passive", 0, 50.0),
            (90, Decimal("0"), "Passive", 0, 50.0)]
    assert values(spark, rows, schema, R.collections_priority("d", "a", "c", "n")) == [
        94, 5, 20, 50, 35, 53, 35, 35]
    assert values(spark, rows, schema, R.recommended_action("d", "c")) == [
        "Legal Action", "Monitor", "Monitor", "Customer Care Escalation",
        "Early Collections", "Standard Collections", "Standard Collections",
        "Standard Collections"]
    assert values(spark, rows, schema, R.recovery_probability("r", "c", "d")) == [
        "Very Low", "High", "Low", "Medium", "Medium", "Low", "Low", "Very Low"]


def test_issue_count_never_null(spark):
    rows = [(True, None, True), (None, None, None)]
    df = spark.createDataFrame(rows, "a boolean, b boolean, c boolean")
    out = df.select(R.issue_count(F.col("a"), F.col("b"), F.col("c"))).collect()
    assert [r[0] for r in out] == [2, 0]


def test_pct_rounds_half_away_from_zero_exactly(spark):
    rows = [(Decimal("23"), Decimal("160")), (Decimal("1"), Decimal("8")),
            (Decimal("-1"), Decimal("8")), (Decimal("5"), Decimal("0")), (Decimal("5"), None),
            (Decimal("100"), Decimal("20001"))]
    df = spark.createDataFrame(rows, "a decimal(18,2), b decimal(18,2)")
    assert [r[0] for r in df.select(pct("a", "b")).collect()] == [
        14.38, 12.5, -12.5, None, None, 0.5]
    ratio = spark.createDataFrame([(1, 200), (1, 20001), (-3, 8)], "a long, b long")
    assert [r[0] for r in ratio.select(exact_round_ratio("a", "b", 2)).collect()] == [
        0.01, 0.0, -0.38]


def test_mean_and_rate(spark):
    df = spark.createDataFrame([("x", 100, True), ("x", None, None), ("x", 0, False),
                                ("y", None, None)], "g string, v int, f boolean")
    out = {r["g"]: (r["m"], r["r"]) for r in
           df.groupBy("g").agg(mean2("v").alias("m"), rate2("f").alias("r")).collect()}
    assert out == {"x": (50.0, 33.33), "y": (None, 0.0)}
