"""Laws the outputs promise, checked on the sample tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from lendscope.operators import portfolio as PF
from lendscope.plans import jobs
from lendscope.plans.build import Build


def test_rejected_plus_clean_loans_are_the_current_rows(spark, sf001):
    b = Build.from_source(spark, sf001)
    assert b.rejected.count() + b.loans.count() == b.current_credit.count()


def test_roll_rates_add_up_to_each_bucket(spark, sf001):
    b = Build.from_source(spark, sf001)
    roll = PF.delinquency_roll_rates(b.raw.credit, b.state_rows)
    outflow = {(r.from_date, r.from_bucket): r.n for r in
               roll.groupBy("from_date", "from_bucket").agg(F.sum("loans").alias("n")).collect()}
    last = b.raw.credit.agg(F.max("date")).first()[0]
    single = PF.single_state_buckets(b.state_rows).filter(F.col("date") < last)
    counts = {(r.date, r.bucket): r["count"] for r in
              single.groupBy("date", "bucket").count().collect()}
    assert outflow == counts


def test_channel_shares_sum_to_one_hundred(spark, sf001):
    rows = jobs.channel_preference_by_segment_job(spark, sf001).collect()
    totals = {}
    for r in rows:
        totals[r.customer_segment] = totals.get(r.customer_segment, 0.0) + r.share_pct
    assert all(abs(t - 100.0) <= 0.01 * len(rows) for t in totals.values())


def test_customer_upsert_equals_the_version_selection(spark, sf001):
    from lendscope.operators.staging import current_customer_versions
    merged = jobs.customer_upsert_job(spark, sf001)
    picked = current_customer_versions(Build.from_source(spark, sf001).raw.customers)
    assert sorted(map(str, merged.collect())) == sorted(map(str, picked.collect()))
