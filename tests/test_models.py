"""Scoring models reach their quality bars on held-back dates or held-out rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from lendscope.operators import models as MD
from lendscope.operators import state as ST
from lendscope.plans.build import Build
from lendscope.schemas import CREDIT_SNAPSHOTS, CUSTOMER_RECORDS


def credit_row(loan, date, dpd, paid, at=None):
    return (loan, date, 1, D(paid), D(100), D(500), dpd, D(0), D(0), "x", "Existing Active", "Active",
            dt.date(2024, 12, 5), D(5), D(1), at or dt.datetime.combine(date, dt.time(12)))


def test_delinquency_model_beats_days_past_due(spark, sf001):
    b = Build.from_source(spark, sf001)
    model, scores = MD.delinquency_risk_model(b.raw.credit, b.sales, b.customer_periods, "2024-12-31")
    assert scores.filter((F.col("risk_score") < 0) | (F.col("risk_score") > 1)).count() == 0
    assert scores.count() == scores.select("loan_id").distinct().count()
    feats = MD.loan_month_features(b.raw.credit, b.sales, b.customer_periods)
    test = MD.delinquency_examples(feats).filter(F.col("date") == dt.date(2024, 12, 31))
    scored = MD._probability(model.transform(test), "risk_score")
    model_auc = MD.area_under_roc(scored, "risk_score")
    baseline = MD.area_under_roc(test.withColumn("dpd", F.col("f_dpd")), "dpd")
    assert model_auc >= baseline


def test_cure_model_beats_days_past_due(spark, sf001):
    b = Build.from_source(spark, sf001)
    model, scores = MD.cure_propensity_model(b.raw.credit, b.sales, b.customer_periods, b.surveys,
                                             "2024-12-31")
    assert scores.filter(F.col("cure_score").isNull()).count() == 0
    feats = MD.loan_month_features(b.raw.credit, b.sales, b.customer_periods)
    feats = feats.join(MD.survey_features_by_date(feats, b.surveys), ["loan_id", "date"], "left")
    feats = feats.fillna(0.0, subset=["f_surveys", "f_detractor"])
    test = MD.cure_examples(feats).filter(F.col("date") == dt.date(2025, 2, 28))
    scored = MD._probability(model.transform(test), "cure_score")
    model_auc = MD.area_under_roc(scored, "cure_score")
    baseline = MD.area_under_roc(test.withColumn("neg_dpd", -F.col("f_dpd")), "neg_dpd")
    assert model_auc >= baseline


def test_detractor_model_held_out_auc(spark, sf001):
    facts = Build.from_source(spark, sf001).survey_facts
    _, scores, held_out = MD.detractor_model(facts)
    assert MD.area_under_roc(held_out, "detractor_score") >= 0.65
    surveys = Build.from_source(spark, sf001).surveys
    assert scores.count() == surveys.count()


def test_clusters_cover_latest_loans(spark, sf001):
    b = Build.from_source(spark, sf001)
    clusters = MD.customer_clusters(b.raw.credit, b.sales, b.customer_periods, k=4)
    assert clusters.select("cluster").distinct().count() == 4
    assert clusters.count() == clusters.select("loan_id").distinct().count()


def test_later_news_leaves_earlier_features_alone(spark):
    jan, feb = dt.date(2025, 1, 31), dt.date(2025, 2, 28)
    credit = [credit_row("A", jan, 10, 5), credit_row("A", feb, 40, 6)]
    people = [("A", "F", "1990-05-01", D(30000), dt.datetime(2024, 1, 1))]
    sales = spark.createDataFrame([("A", 900.0, 10.0)], "loan_id string, cash_price double, markup_percentage double")

    def features(credit, people):
        periods = ST.customer_history(ST.customer_versions(spark.createDataFrame(people, CUSTOMER_RECORDS)))
        rows = MD.loan_month_features(spark.createDataFrame(credit, CREDIT_SNAPSHOTS), sales, periods)
        return {r.date: r.asDict() for r in rows.collect()}

    before = features(credit, people)
    after = features(credit + [credit_row("A", jan, 0, 99, at=dt.datetime(2025, 2, 20))],
                     people + [("A", "F", "1991-05-01", D(90000), dt.datetime(2025, 2, 3))])
    assert before[jan]["f_income"] == 30000 and before[jan]["f_age"] == 35
    assert {k: v for k, v in after[jan].items() if k != "days_past_due"} == {
        k: v for k, v in before[jan].items() if k != "days_past_due"}
    assert after[jan]["days_past_due"] == 0  # the label of earlier months is the corrected figure
    assert after[feb]["f_income"] == 90000 and after[feb]["f_dpd_lag1"] == 10


def test_one_state_row_per_month_and_the_figures_delivered_first(spark):
    jan, feb = dt.date(2025, 1, 31), dt.date(2025, 2, 28)
    later = dt.datetime(2025, 3, 5)
    credit = [credit_row("A", jan, 10, 5), credit_row("A", jan, 20, 6), credit_row("A", jan, 0, 9, at=later),
              credit_row("A", jan, 0, 9, at=later), credit_row("A", feb, 7, 8), credit_row("A", feb, 7, 9)]
    rows = MD.single_state_rows(spark.createDataFrame(credit, CREDIT_SNAPSHOTS)).collect()
    assert [(r.date, r.days_past_due, r.first_dpd, r.total_paid) for r in rows] == [(jan, 0, 20, 6)]


def test_the_extract_is_dealt_out_in_full_only_once(spark, sf001):
    rows = MD.single_state_rows(Build.from_source(spark, sf001).raw.credit.hint("merge"))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(loan_id") == 2  # the delivery times per loan and date, and the rows


def test_clusters_store_the_latest_month_only(spark, sf001, monkeypatch):
    b, keep, stored = Build.from_source(spark, sf001), MD.kept_once, []
    monkeypatch.setattr(MD, "kept_once", lambda rows: stored.append(keep(rows)) or stored[-1])
    MD.customer_clusters(b.raw.credit, b.sales, b.customer_periods, k=2)
    assert [rows.select("date").distinct().count() for rows in stored] == [1]


def test_labels_come_from_the_month_end_three_months_on(spark):
    # Made-up loans: A has no row for March, and B's row in February isn't at the month-end.
    days = {"A": [(dt.date(2024, 11, 30), 0), (dt.date(2024, 12, 31), 0), (dt.date(2025, 1, 15), 0),
                  (dt.date(2025, 1, 31), 0), (dt.date(2025, 2, 28), 31), (dt.date(2025, 4, 30), 30)],
            "B": [(dt.date(2024, 11, 30), 0), (dt.date(2025, 2, 27), 90)]}
    credit = spark.createDataFrame(
        [credit_row(loan, d, dpd, 5) for loan, rows in days.items() for d, dpd in rows], CREDIT_SNAPSHOTS)
    sales = spark.createDataFrame([], "loan_id string, cash_price double, markup_percentage double")
    periods = ST.customer_history(ST.customer_versions(spark.createDataFrame([], CUSTOMER_RECORDS)))
    want = [("A", dt.date(2024, 11, 30), 1.0), ("A", dt.date(2025, 1, 15), 0.0), ("A", dt.date(2025, 1, 31), 0.0)]
    feats = MD.loan_month_features(credit, sales, periods, late_months=3)
    assert sorted(tuple(r) for r in feats.filter("label is not null").select("loan_id", "date", "label").collect()) == want
    examples = MD.delinquency_examples(MD.loan_month_features(credit, sales, periods))
    assert sorted(tuple(r) for r in examples.select("loan_id", "date", "label").collect()) == want


def test_delinquency_examples_are_not_dealt_out_again(spark, sf001, monkeypatch):
    b, keep, planned = Build.from_source(spark, sf001), MD.kept_once, []
    monkeypatch.setattr(MD, "kept_once", lambda rows: planned.append(rows) or keep(rows))
    monkeypatch.setattr(MD, "_fit", lambda pipeline, train: planned.append(train) or pipeline.fit(train))
    MD.delinquency_risk_model(b.raw.credit, b.sales, b.customer_periods, "2024-12-31")
    stored, train = planned
    assert "Exchange" not in train._jdf.queryExecution().executedPlan().toString()
    assert stored.select(F.max(F.when(F.col("date") < dt.date(2025, 3, 31), F.col("date")))).first()[0] == dt.date(2024, 9, 30)
