"""Outputs without one exact answer, checked against exact computations or their laws."""

from __future__ import annotations

import math
import os
import random

from pyspark.sql import functions as F

from lendscope.operators import text as TX
from lendscope.plans import jobs
from lendscope.plans.build import Build


def test_approx_respondents_within_five_percent(spark, sf001):
    approx = {r.month: (r.distinct_respondents, r.responses)
              for r in jobs.approx_respondents_by_month_job(spark, sf001).collect()}
    surveys = Build.from_source(spark, sf001).surveys
    exact = {r.month: (r.d, r.n) for r in surveys.filter(
        F.col("submitted_at").isNotNull() & F.col("respondent_id").isNotNull())
        .groupBy(F.trunc(F.to_date("submitted_at"), "month").alias("month"))
        .agg(F.countDistinct("respondent_id").alias("d"), F.count(F.lit(1)).alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for month, (est, n) in approx.items():
        d, rows = exact[month]
        assert n == rows and abs(est - d) <= 0.05 * d


def test_approx_quantiles_rank_error(spark, sf001):
    facts = Build.from_source(spark, sf001).loan_facts
    values = {}
    for r in facts.filter(F.col("days_past_due").isNotNull()).select(
            "risk_category", "days_past_due").collect():
        values.setdefault(r.risk_category, []).append(r.days_past_due)
    for r in jobs.approx_dpd_quantiles_job(spark, sf001).collect():
        data = sorted(values[r.risk_category])
        n = len(data)
        assert r.rows == n and r.p50 <= r.p90 <= r.p99
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(data) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_approx_top_sellers_bounds(spark, sf001):
    sales = Build.from_source(spark, sf001).sales.filter(F.col("loan_id").isNotNull())
    n = sales.count()
    exact = {r.seller_name: r["count"] for r in sales.groupBy("seller_name").count().collect()}
    got = {r.seller_name: r.estimated_sales for r in jobs.approx_top_sellers_job(spark, sf001).collect()}
    for seller, c in exact.items():
        if c >= 0.01 * n:
            assert seller in got
        if c < 0.005 * n:
            assert seller not in got
    for seller, est in got.items():
        assert abs(est - exact[seller]) <= 0.001 * n


def test_review_sample_is_seeded_and_stratified(spark, sf001):
    surveys = Build.from_source(spark, sf001).surveys
    a = TX.survey_review_sample(surveys, 50, seed=1)
    b = TX.survey_review_sample(surveys.repartition(3), 50, seed=1)
    c = TX.survey_review_sample(surveys, 50, seed=2)
    def ids(df):
        return sorted(r.submission_id for r in df.collect())

    assert ids(a) == ids(b) and ids(a) != ids(c)
    per_cat = {r.nps_category: r["count"] for r in a.groupBy("nps_category").count().collect()}
    assert per_cat == {"Promoter": 50, "Passive": 50, "Detractor": 50}
    bad = a.filter(F.col("main_reason").isNull() | (F.trim("main_reason") == "")
                   | F.lower("main_reason").isin("none", "n/a"))
    assert bad.count() == 0


def test_word_counts_are_case_free_and_skip_symbols(spark):
    # Reasons made up for the test.
    df = spark.createDataFrame(
        [("a", "Promoter", "Battery BATTERY battery! 👍 ok-ok"), ("b", "Promoter", "battery"),
         ("c", "Detractor", None), ("d", "Detractor", "Café café, 2go")],
        "submission_id string, nps_category string, main_reason string")
    rows = {(r.nps_category, r.word): (r.rank, r.occurrences, r.responses)
            for r in TX.reason_word_counts(df, 2).collect()}
    assert rows == {("Promoter", "battery"): (1, 4, 2), ("Promoter", "ok"): (2, 2, 1),
                    ("Detractor", "café"): (1, 2, 1), ("Detractor", "2go"): (2, 1, 1)}


def test_roll_rate_forecast_keeps_totals(spark, sf001):
    rows = jobs.roll_rate_forecast_job(spark, sf001).collect()
    totals = {}
    for r in rows:
        totals[r.horizon] = totals.get(r.horizon, 0.0) + r.projected_loans
    assert sorted(totals) == [1, 2, 3, 4, 5, 6]
    first = totals[1]
    assert all(abs(t - first) < 1e-6 * max(1.0, first) for t in totals.values())


def test_survey_export_loads(spark, sf001):
    from lendscope.sources.survey_export import parse_export_lines
    from lendscope.sources.tables import read_raw
    lines = read_raw(spark, sf001, "survey_export_lines")
    parsed, rejected = parse_export_lines(lines)
    data_lines = lines.filter(F.col("line_no") != 1).count()
    assert parsed.count() + rejected.count() == data_lines
    assert parsed.filter(F.col("loan_id").rlike("^[0-9]{4}-")).count() == 0
    assert os.path.basename(sf001)


def test_roll_rate_forecast_matches_python_matrix_power(spark, sf001):
    from lendscope.operators import portfolio as PF
    from lendscope.operators.staging import credit_state_rows
    from lendscope.sources.tables import read_raw
    credit = read_raw(spark, sf001, "credit_snapshots")
    state = credit_state_rows(credit)
    roll = [tuple(r) for r in PF.delinquency_roll_rates(credit, state).select(
        "from_date", "from_bucket", "to_bucket", "loans").collect()]
    recent = sorted({r[0] for r in roll})[-6:]
    moved, leaving = {}, {}
    for d, i, j, n in roll:
        if d in recent:
            moved[(i, j)] = moved.get((i, j), 0) + n
            leaving[i] = leaving.get(i, 0) + n
    latest = credit.agg(F.max("date")).first()[0]
    start = {}
    for r in PF.single_state_buckets(state).filter(F.col("date") == latest).collect():
        start[r.bucket] = start.get(r.bucket, 0) + 1
    buckets = {i for i, _ in moved} | {j for _, j in moved} | set(start) | {"Exited"}
    v = {b: float(start.get(b, 0)) for b in buckets}
    want = {}
    for h in range(1, 7):
        nxt = {b: 0.0 for b in buckets}
        for b, x in v.items():
            if b in leaving:
                for (i, j), n in moved.items():
                    if i == b:
                        nxt[j] += x * n / leaving[i]
            else:
                nxt[b] += x
        v = nxt
        for b, x in v.items():
            want[(h, b)] = x
    got = {(r.horizon, r.bucket): r.projected_loans
           for r in jobs.roll_rate_forecast_job(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_reason_topic_mentions_match_python_keywords(spark, sf001):
    import re
    surveys = Build.from_source(spark, sf001).surveys
    rows = surveys.filter(F.col("main_reason").isNotNull()).select(
        "nps_category", "main_reason").collect()
    want = {}
    for r in rows:
        words = set(w for w in re.split(r"[^\w]+|_", r.main_reason.lower()) if w)
        for topic, kws in TX.TOPIC_KEYWORDS.items():
            key = (topic, r.nps_category)
            want.setdefault(key, 0)
            if words & set(kws):
                want[key] += 1
    got = {(r.topic, r.nps_category): r.responses for r in TX.reason_topic_mentions(surveys).collect()}
    assert got == want


def test_reason_topics_find_words_that_occur_together(spark):
    """Made-up answers on three subjects, with empty ones that say nothing."""
    subjects = (("battery", "drains", "charger", "overnight"), ("agent", "rude", "shop", "queue"),
                ("price", "fees", "weekly", "wallet"))
    draw = random.Random(4)
    rows = [(f"s{i}", "Detractor" if i % 3 == 0 else "Promoter", " ".join(draw.sample(subjects[i % 3], 3)) + " 24 the!")
            for i in range(600)]
    rows += [("e1", "Passive", None), ("e2", "Passive", " "), ("e3", "Passive", "None"), ("e4", "Passive", "!! 7")]
    surveys = spark.createDataFrame(rows, "submission_id string, nps_category string, main_reason string")
    found = TX.reason_topics(surveys, topics=3, top_words=4).collect()
    assert {frozenset(r.top_words) for r in found} == set(map(frozenset, subjects))
    assert {(r.nps_category, r.responses, r.share_pct) for r in found} == {
        ("Detractor", 200, 100.0), ("Promoter", 200, 50.0)}
    assert TX.reason_topics(surveys.filter("submission_id like 'e%'")).count() == 0
