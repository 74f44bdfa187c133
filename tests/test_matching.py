"""Pairs of loans with the nearest scores, and what they say about returned handsets."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from lendscope.operators import matching as MT
from lendscope.plans import jobs
from lendscope.plans.build import Build


def test_nearest_offered_equals_brute_force(spark):
    draw = random.Random(5)
    rows = [(draw.choice([0.0, 0.25, 1.0, round(draw.random(), 2)]), f"k{i}" if draw.random() < 0.3 else None)
            for i in range(400)] + [(None, "k-none"), (None, None)]
    found = {r.score: r.nearest for r in MT.nearest_offered(
        spark.createDataFrame(rows, "score double, offered string")).collect()}
    offered = [(s, k) for s, k in rows if k and s is not None]
    assert found == {s: min(offered, key=lambda o: (abs(o[0] - s), o))[1] for s, _ in rows if s is not None}


def test_many_scores_in_one_range(spark):
    n = 300_000
    scores = spark.range(n).select((F.col("id") / n).alias("score"),
                                   F.when(F.col("id") % 10 == 0, F.col("id").cast("string")).alias("offered"))
    start = time.monotonic()
    gap = F.abs(F.col("nearest").cast("double") / n - F.col("score"))
    wrong = MT.nearest_offered(scores).filter(F.col("nearest").isNull() | (gap > 9.5 / n) | (
        (gap > 5.5 / n) & (F.col("score") < (n - 10) / n))).count()  # only beyond the last key offered is it further
    assert wrong == 0 and time.monotonic() - start < 60  # seconds; with work per pair of scores it takes many minutes


def test_nothing_offered(spark):
    rows = spark.createDataFrame([(0.5, None), (0.7, None)], "score double, offered string")
    assert [r.nearest for r in MT.nearest_offered(rows).collect()] == [None, None]
    assert MT.nearest_offered(rows.limit(0)).count() == 0


def test_returned_loans_and_their_matches_are_alike(spark, data_root):
    source = f"{data_root}/sf0.1"
    pairs = jobs.return_effect_matched_job(spark, source).persist()
    returned = pairs.filter("is_returned")
    assert returned.count() >= 300
    assert pairs.count() == pairs.select("loan_id").distinct().count()
    assert pairs.filter("match_score is null or match_score < 0 or match_score > 1").count() == 0
    assert pairs.filter("not is_returned and (matched_loan_id is not null or completion_gap is not null)").count() == 0
    facts = (Build.from_source(spark, source).loan_facts.join(pairs.select("loan_id"), "loan_id")
             .select("loan_id", "loan_age_days", F.col("cash_price").cast("double").alias("cash_price")).persist())
    matches = returned.select(F.col("matched_loan_id").alias("loan_id"))
    for column in ("loan_age_days", "cash_price"):
        mean = [facts.join(side.select("loan_id"), "loan_id").agg(F.avg(column)).first()[0]
                for side in (returned, matches)]
        assert abs(mean[0] - mean[1]) <= 0.2 * facts.agg(F.stddev(column)).first()[0]


def test_no_loans(spark, odd):
    assert MT.return_effect_matched(Build.from_source(spark, odd).loan_facts.limit(0)).count() == 0
