"""Survey-side reports: NPS trends, segments, channels, respondents and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.numeric import count_true, exact_round_ratio, mean2, rate2, share2
from lendscope.schemas import NPS_SUBMISSIONS


def _nps(promoters, detractors, responses):
    return exact_round_ratio((F.col(promoters) - F.col(detractors)) * 100, F.col(responses), 2)


def nps_monthly_trend(surveys: DataFrame) -> DataFrame:
    """Net promoter score and its parts per calendar month of submission."""
    cat = F.col("nps_category")
    monthly = (surveys.filter(F.col("submitted_at").isNotNull())
               .groupBy(F.trunc(F.to_date("submitted_at"), "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("responses"),
                    count_true(cat == "Promoter").alias("promoters"),
                    count_true(cat == "Passive").alias("passives"),
                    count_true(cat == "Detractor").alias("detractors"),
                    mean2("nps_score").alias("avg_score")))
    return monthly.select("month", F.col("responses").cast("bigint").alias("responses"),
                          "promoters", "passives", "detractors",
                          _nps("promoters", "detractors", "responses").alias("nps"), "avg_score")


def nps_by_delinquency_bucket(survey_facts: DataFrame) -> DataFrame:
    """Net promoter score of respondents by how late their loan is."""
    cat = F.col("nps_category")
    out = survey_facts.groupBy("delinquency_bucket").agg(
        F.count(F.lit(1)).alias("responses"),
        count_true(cat == "Promoter").alias("_p"),
        count_true(cat == "Detractor").alias("_d"),
        mean2("nps_score").alias("avg_score"),
        rate2("experienced_payment_delay").alias("payment_delay_pct"))
    return out.select("delinquency_bucket", F.col("responses").cast("bigint").alias("responses"),
                      _nps("_p", "_d", "responses").alias("nps"), "avg_score", "payment_delay_pct")


def channel_preference_by_segment(survey_facts: DataFrame) -> DataFrame:
    """Share of each contact channel within each customer segment."""
    channel = F.lower(F.trim("preferred_contact_channel"))
    counts = (survey_facts.groupBy("customer_segment", channel.alias("preferred_contact_channel"))
              .agg(F.count(F.lit(1)).alias("responses")))
    # The window runs over (segment, channel) groups, a handful of rows per segment.
    seg_total = F.sum("responses").over(Window.partitionBy("customer_segment"))
    return counts.select("customer_segment", "preferred_contact_channel",
                         F.col("responses").cast("bigint").alias("responses"),
                         share2("responses", seg_total).alias("share_pct"))


def repeat_respondents(surveys: DataFrame) -> DataFrame:
    """Respondents who answered more than once, with the loans they answered for."""
    return (surveys.filter(F.col("respondent_id").isNotNull()).groupBy("respondent_id").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.countDistinct("loan_id").alias("loans"),
        F.min("submitted_at").alias("first_submitted_at"),
        F.max("submitted_at").alias("last_submitted_at"),
        (F.max("nps_score") - F.min("nps_score")).cast("int").alias("score_range"))
        .filter(F.col("submissions") >= 2)
        .select("respondent_id", F.col("submissions").cast("bigint").alias("submissions"),
                F.col("loans").cast("bigint").alias("loans"), "first_submitted_at",
                "last_submitted_at", "score_range"))


ANSWER_COLUMNS = tuple(c for c in NPS_SUBMISSIONS.fieldNames()
                       if c not in ("submission_id", "received_at"))


def double_submissions(raw_surveys: DataFrame) -> DataFrame:
    """Answers submitted again under a new submission id; the first stays, the rest are flagged.

    Rows are grouped on every answer column (NULL equal to NULL). The kept row
    of each group is found by an aggregation, not a window, and the group's
    rows are matched back by a fingerprint of the answers plus a NULL-safe
    comparison of every answer column.
    """
    rows = raw_surveys.select(*NPS_SUBMISSIONS.fieldNames()).distinct()
    fp = F.xxhash64(*[F.col(c) for c in ANSWER_COLUMNS])
    rows = rows.withColumn("_fp", fp)
    first = F.min(F.struct(F.col("received_at").alias("ts"), F.col("submission_id").alias("sid")))
    groups = (rows.groupBy("_fp", *ANSWER_COLUMNS)
              .agg(F.count(F.lit(1)).alias("_n"), first.alias("_kept"))
              .filter(F.col("_n") >= 2))
    g = groups.select(*[F.col(c).alias(f"_g_{c}") for c in ("_fp", *ANSWER_COLUMNS)], "_kept")
    cond = [F.col("_fp") == F.col("_g__fp")] + [F.col(c).eqNullSafe(F.col(f"_g_{c}"))
                                                for c in ANSWER_COLUMNS]
    matched = rows.join(g, cond, "inner")
    later = matched.filter(F.struct(F.col("received_at"), F.col("submission_id"))
                           > F.struct(F.col("_kept.ts"), F.col("_kept.sid")))
    return later.select(
        "submission_id", F.col("_kept.sid").alias("kept_submission_id"), "respondent_id",
        "loan_id", "received_at",
        F.expr("timestampdiff(SECOND, _kept.ts, received_at)").cast("bigint").alias("seconds_after"))


def survey_coverage_by_bucket(loan_facts: DataFrame, surveys: DataFrame) -> DataFrame:
    """Loans per delinquency bucket and how many of them have any survey."""
    loans = loan_facts.select("delinquency_bucket", "loan_id").distinct()
    surveyed = (surveys.filter(F.col("loan_id").isNotNull()).select("loan_id").distinct()
                .withColumn("_surveyed", F.lit(1)))
    out = (loans.join(surveyed, "loan_id", "left").groupBy("delinquency_bucket").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(F.coalesce("_surveyed", F.lit(0))).alias("surveyed_loans")))
    return out.select("delinquency_bucket", F.col("loans").cast("bigint").alias("loans"),
                      F.col("surveyed_loans").cast("bigint").alias("surveyed_loans"),
                      share2("surveyed_loans", "loans").alias("coverage_pct"))


def demographic_loan_risk(loan_facts: DataFrame) -> DataFrame:
    """Delinquency and affordability of loans (not responses) by age group and income."""
    exact = "decimal(38,6)"
    per_loan = loan_facts.groupBy("age_group", "income_bracket", "loan_id").agg(
        F.max(F.coalesce("is_delinquent", F.lit(False))).alias("_bad"),
        F.sum(F.col("debt_to_income_ratio").cast(exact)).alias("_dti_s"),
        F.count("debt_to_income_ratio").alias("_dti_n"),
        F.sum(F.col("payment_completion_rate").cast(exact)).alias("_pay_s"),
        F.count("payment_completion_rate").alias("_pay_n"))
    out = per_loan.groupBy("age_group", "income_bracket").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(F.when(F.col("_bad"), 1).otherwise(0)).alias("delinquent_loans"),
        F.sum("_dti_s").alias("_dti_s"), F.sum("_dti_n").alias("_dti_n"),
        F.sum("_pay_s").alias("_pay_s"), F.sum("_pay_n").alias("_pay_n"))
    return out.select("age_group", "income_bracket", F.col("loans").cast("bigint").alias("loans"),
                      F.col("delinquent_loans").cast("bigint").alias("delinquent_loans"),
                      share2("delinquent_loans", "loans").alias("delinquent_pct"),
                      exact_round_ratio("_dti_s", "_dti_n").alias("avg_debt_to_income"),
                      exact_round_ratio("_pay_s", "_pay_n").alias("avg_completion"))


def app_usage_vs_repayment(survey_facts: DataFrame) -> DataFrame:
    """Repayment and satisfaction by app-usage answer and number of reported issues."""
    return survey_facts.groupBy("uses_app", "total_issues_count").agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"),
        mean2("nps_score").alias("avg_score"),
        mean2("payment_completion_rate").alias("avg_completion"),
        rate2("is_delinquent").alias("delinquent_pct"))
