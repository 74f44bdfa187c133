"""Orders, invariants and small join cases of the queue and the satisfaction report."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from lendscope.operators import collections as C
from lendscope.operators import reports as RP
from lendscope.operators import facts as FT
from lendscope.plans import history as H
from lendscope.plans import jobs
from lendscope.plans.build import Build
from lendscope.sources.tables import RawTables


def test_queue_order_and_score_range(spark, sf001):
    rows = jobs.collections_queue_job(spark, sf001).collect()
    keys = [(-r.collections_priority_score, r.loan_id) for r in rows]
    assert keys == sorted(keys)
    assert all(5 <= r.collections_priority_score <= 94 for r in rows)
    assert all(r.days_past_due > 0 for r in rows)


def test_report_order(spark, sf001):
    rows = jobs.satisfaction_report_job(spark, sf001).collect()

    def key(r):
        return (r.analysis_type, r.metric_1 is None, -(r.metric_1 or 0),
                r.category is not None, r.category or "")
    assert [key(r) for r in rows] == sorted(key(r) for r in rows)
    assert {r.analysis_type for r in rows} == {"NPS Category", "Customer Segment", "Product-Price"}


def test_summaries_add_up_and_queue_covers_delinquent_loans(spark, sf001):
    b = Build.from_source(spark, sf001)
    n = b.survey_facts.count()
    assert RP.summary_by_nps_category(b.survey_facts).agg(F.sum("total_responses")).first()[0] == n
    assert RP.summary_by_segment(b.survey_facts).agg(F.sum("segment_count")).first()[0] == n
    assert jobs.queue_coverage_job(spark, sf001).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    raw = RawTables.load(spark, sf001)
    one = RawTables(*(df.coalesce(1) for df in (raw.credit, raw.customers, raw.sales, raw.surveys)))
    many = RawTables(*(df.repartition(7) for df in (raw.credit, raw.customers, raw.sales, raw.surveys)))

    def rows(tables):
        facts = Build(tables).survey_facts
        return sorted(tuple(map(str, r)) for r in facts.collect())
    assert rows(one) == rows(many)


def test_refresh_counts_match_standalone_queries(spark, sf001, scratch):
    from lendscope.plans.refresh import nightly_refresh
    counts = {r.output_name: r.row_count for r in
              nightly_refresh(spark, sf001, f"{scratch}/run", fail_on_checks=False).collect()}
    for name in ("clean_loans", "loan_performance", "survey_analysis", "collections_queue",
                 "satisfaction_report", "quality_suite"):
        assert counts[name] == getattr(jobs, f"{name}_job")(spark, sf001).count()
    again = {r.output_name: r.row_count for r in
             nightly_refresh(spark, sf001, f"{scratch}/run", fail_on_checks=False).collect()}
    assert again == counts


def facts_row(loan, dpd, summary="Active - Delinquent", brand="Samsung", tier="Budget"):
    return (loan, dt.date(2025, 3, 31), None, None, None, D("100"), D("20000"), D("1"), D("2"),
            50.0, dpd, "31-60", "Low Risk", summary, brand, tier)


FACTS = ("loan_id string, snapshot_date date, gender string, age_group string, "
         "income_bracket string, outstanding_balance decimal(18,2), arrears_amount decimal(18,2), "
         "total_paid decimal(18,2), total_due_today decimal(18,2), payment_completion_rate double, "
         "days_past_due int, delinquency_bucket string, risk_category string, "
         "loan_status_summary string, product_brand string, price_tier string")
SURVEYS = ("loan_id string, submission_id string, submitted_at timestamp_ntz, nps_category string, "
           "nps_score int, customer_segment string, total_issues_count int")


def test_one_overdue_loan_with_two_surveys_gives_two_rows(spark):
    facts = spark.createDataFrame([facts_row("L1", 40), facts_row("L2", 0)], FACTS)
    surveys = spark.createDataFrame(
        [("L1", "s1", dt.datetime(2025, 1, 1), "Detractor", 3, "At-Risk Customer", 1),
         ("L1", "s2", dt.datetime(2025, 2, 1), "Promoter", 9, "Recovery Opportunity", 0),
         (None, "s3", None, "Passive", 7, "Standard", 0)], SURVEYS)
    queue = C.collections_queue(facts, surveys).collect()
    assert [(r.loan_id, r.nps_score) for r in queue] == [("L1", 3), ("L1", 9)]
    latest = C.collections_queue_latest_survey(facts, surveys).collect()
    assert [(r.loan_id, r.nps_score) for r in latest] == [("L1", 9)]


def test_product_groups_need_three_responses_and_null_groups_stay(spark):
    schema = ("nps_category string, customer_segment string, product_brand string, "
              "price_tier string, nps_score int, payment_completion_rate double, "
              "is_delinquent boolean, is_happy_with_device boolean, has_battery_issue boolean")
    rows = ([("Promoter", "Standard", "Samsung", "Budget", 9, 50.0, False, True, False)] * 2
            + [("Detractor", "Standard", "Other", "Premium", 2, None, None, None, True)] * 3
            + [("Passive", "Standard", None, None, 7, None, None, None, None)] * 3)
    report = RP.satisfaction_report(spark.createDataFrame(rows, schema)).collect()
    product = [(r.category, r["count"]) for r in report if r.analysis_type == "Product-Price"]
    assert sorted(product, key=str) == sorted([("Other - Premium", 3), (None, 3)], key=str)


def test_history_rebuilds_one_date_only(spark, sf001, scratch):
    import os

    b = Build.from_source(spark, sf001)
    path = f"{scratch}/history"
    stored = H.write_history(H.loan_performance_history(b), path,
                             dates=["2025-02-28", "2025-03-31"])
    assert sorted(H.stored_dates(spark, path)) == ["2025-02-28", "2025-03-31"]
    feb = f"{path}/snapshot_date=2025-02-28"
    before = {f: os.path.getmtime(os.path.join(feb, f)) for f in os.listdir(feb)}
    H.write_history(H.loan_performance_history(b), path, dates=["2025-03-31"])
    after = {f: os.path.getmtime(os.path.join(feb, f)) for f in os.listdir(feb)}
    assert before == after
    assert stored.columns == list(H.HISTORY_COLUMNS)
    march = (spark.read.parquet(path).select(*H.HISTORY_COLUMNS)
             .filter(F.col("snapshot_date") == dt.date(2025, 3, 31)))
    single = b.loan_facts.select(*H.HISTORY_COLUMNS)
    assert sorted(map(str, march.collect())) == sorted(map(str, single.collect()))
    resumed = H.write_history(H.loan_performance_history(b), path)
    assert resumed.select("snapshot_date").distinct().count() == \
        b.raw.credit.select("date").distinct().count()


def test_history_dates_come_from_the_extract_alone(spark, scratch, monkeypatch):
    extract = spark.sql("select explode(sequence(date'2025-01-31', date'2025-02-02')) as date")
    costly = extract.select(*(F.raise_error(F.lit("computed")).cast("date").alias(c) for c in H.HISTORY_COLUMNS))
    written = []
    monkeypatch.setattr(H, "write_by_date", lambda rows, path, column: written.append(path))
    H.write_history(costly, f"{scratch}/history", dates_per_job=2, extract=extract)
    assert len(written) == 2


def test_joins_of_a_loan_with_two_sales_and_three_responses(spark, sf001):
    b = Build.from_source(spark, sf001)
    one = b.loans.limit(1).checkpoint()
    loan = one.first()["loan_id"]
    sales = b.sales.limit(2).withColumn("loan_id", F.lit(loan)).checkpoint()
    surveys = b.surveys.limit(3).withColumn("loan_id", F.lit(loan)).checkpoint()
    facts = FT.loan_performance(one, sales, b.customers)
    assert facts.count() == 2
    assert sorted(r.cash_price for r in facts.collect()) == sorted(r.cash_price for r in sales.collect())
    answers = FT.survey_analysis(surveys, facts).groupBy("submission_id").count().collect()
    assert sorted(r["count"] for r in answers) == [2, 2, 2]
