"""Satisfaction-versus-repayment summaries over the survey fact table.

Every summary counts survey responses, not loans. Means skip NULLs and rates
divide by all rows of the group; both are exact and rounded half away from
zero to two places. NULL keys form their own groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.numeric import count_true, exact_round_ratio, mean2, rate2


def summary_by_nps_category(survey_facts: DataFrame) -> DataFrame:
    """All twelve repayment and satisfaction measures per NPS category."""
    return survey_facts.groupBy("nps_category").agg(
        F.count(F.lit(1)).alias("total_responses"),
        mean2("nps_score").alias("avg_nps_score"),
        mean2("payment_completion_rate").alias("avg_payment_rate"),
        F.avg("days_past_due").cast("double").alias("avg_days_past_due"),
        mean2("arrears_amount").alias("avg_arrears"),
        rate2("is_delinquent").alias("delinquency_rate_pct"),
        mean2("total_issues_count").alias("avg_issues_per_customer"),
        rate2("experienced_payment_delay").alias("payment_delay_pct"),
        rate2("had_support_difficulty").alias("support_issue_pct"),
        rate2("has_battery_issue").alias("battery_issue_pct"),
        rate2("is_happy_with_device").alias("device_satisfaction_pct"),
        rate2("is_happy_with_service").alias("service_satisfaction_pct"),
    )


def summary_by_segment(survey_facts: DataFrame) -> DataFrame:
    """Responses, mean score, mean payment completion and delinquency rate per segment."""
    return survey_facts.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("segment_count"),
        mean2("nps_score").alias("avg_nps"),
        mean2("payment_completion_rate").alias("avg_payment_rate"),
        rate2("is_delinquent").alias("delinquency_rate"),
    )


def summary_by_product(survey_facts: DataFrame, min_responses: int = 3) -> DataFrame:
    """Per brand and price tier with at least ``min_responses`` responses."""
    return (survey_facts.groupBy("product_brand", "price_tier").agg(
        F.count(F.lit(1)).alias("response_count"),
        mean2("nps_score").alias("avg_nps"),
        mean2("payment_completion_rate").alias("avg_payment_rate"),
        rate2("has_battery_issue").alias("battery_issue_rate"),
    ).filter(F.col("response_count") >= min_responses))


def summary_by_demographics(survey_facts: DataFrame) -> DataFrame:
    """Per age group and income bracket: responses, mean score and completion, delinquency."""
    return survey_facts.groupBy("age_group", "income_bracket").agg(
        F.count(F.lit(1)).alias("response_count"),
        mean2("nps_score").alias("avg_nps"),
        mean2("payment_completion_rate").alias("avg_payment_rate"),
        rate2("is_delinquent").alias("delinquency_rate"),
    )


REPORT_COLUMNS = ("analysis_type", "category", "count", "metric_1", "metric_2", "metric_3")


def satisfaction_report(survey_facts: DataFrame, min_responses: int = 3) -> DataFrame:
    """Three summaries stacked in one table and ordered for reading.

    The three groupings are computed in one pass with grouping sets: each input
    row is expanded once per grouping and partially aggregated before the
    shuffle, instead of scanning the survey fact three times.
    """
    exact = "decimal(38,6)"
    parts = (survey_facts
             .select("nps_category", "customer_segment", "product_brand", "price_tier",
                     F.col("nps_score").cast(exact).alias("_score"),
                     F.col("payment_completion_rate").cast(exact).alias("_pay"),
                     "is_delinquent", "is_happy_with_device", "has_battery_issue")
             .groupingSets([["nps_category"], ["customer_segment"], ["product_brand", "price_tier"]],
                           "nps_category", "customer_segment", "product_brand", "price_tier")
             .agg(F.grouping_id().alias("_gid"),
                  F.count(F.lit(1)).alias("_rows"),
                  F.sum("_score").alias("_score_sum"), F.count("_score").alias("_score_n"),
                  F.sum("_pay").alias("_pay_sum"), F.count("_pay").alias("_pay_n"),
                  count_true("is_delinquent").alias("_delinquent"),
                  count_true("is_happy_with_device").alias("_happy_device"),
                  count_true("has_battery_issue").alias("_battery")))

    def rate(c):
        return exact_round_ratio(F.col(c) * 100, F.col("_rows"), 2)

    avg_score = exact_round_ratio(F.col("_score_sum"), F.col("_score_n"), 2)
    avg_pay = exact_round_ratio(F.col("_pay_sum"), F.col("_pay_n"), 2)
    # grouping_id bits follow the grouping columns: a set on one column
    # leaves the other three aggregated away.
    by_category = F.col("_gid") == 0b0111
    by_segment = F.col("_gid") == 0b1011
    by_product = F.col("_gid") == 0b1100
    report = (parts
              .filter(by_category | by_segment | (by_product & (F.col("_rows") >= min_responses)))
              .select(
                  F.when(by_category, "NPS Category").when(by_segment, "Customer Segment")
                  .otherwise("Product-Price").alias("analysis_type"),
                  F.when(by_category, F.col("nps_category"))
                  .when(by_segment, F.col("customer_segment"))
                  .otherwise(F.concat(F.col("product_brand"), F.lit(" - "), F.col("price_tier")))
                  .alias("category"),
                  F.col("_rows").cast("bigint").alias("count"),
                  avg_score.alias("metric_1"),
                  F.when(by_product, rate("_battery")).otherwise(rate("_delinquent"))
                  .alias("metric_2"),
                  F.when(by_category, rate("_happy_device")).otherwise(avg_pay).alias("metric_3")))
    return report.orderBy("analysis_type", F.desc("metric_1"), F.asc("category"))
