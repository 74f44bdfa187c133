"""Approximate aggregates for dashboards over very large tables.

Distinct respondents use HyperLogLog++ (``approx_count_distinct``), quantiles
use Greenwald-Khanna summaries (``percentile_approx``), and top sellers use a
frequent-item sketch (``approx_top_k``). All three
keep a bounded amount of state per group, whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard error of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the group's rows.
QUANTILE_ACCURACY = 10000
# Sellers the frequent-item sketch keeps track of: counts are off by less than 0.01% of the rows.
TRACKED_SELLERS = 50_000


#: Log2 of the places in a stored month's sketch: estimates are off by about 0.8%.
SKETCH_SIZE = 14


def monthly_respondent_sketches(surveys: DataFrame) -> DataFrame:
    """(month, sketch, responses): a mergeable summary of each month's respondents, at most 16 KB."""
    rows = surveys.filter("submitted_at is not null and respondent_id is not null")
    return rows.groupBy(F.trunc(F.to_date("submitted_at"), "month").alias("month")).agg(
        F.hll_sketch_agg("respondent_id", SKETCH_SIZE).alias("sketch"), F.count(F.lit(1)).alias("responses"))


def respondents_in_any_period(sketches: DataFrame) -> DataFrame:
    """Estimated distinct respondents, and exact responses, of every span of months.

    Reads the monthly summaries only: from each first month on, they are merged one by one.
    """
    # The windows run over months, a few hundred at most.
    so_far = sketches.withColumn("months", F.collect_list("month").over(Window.orderBy("month")))
    spans = so_far.select(F.explode("months").alias("from_month"), F.col("month").alias("to_month"), "sketch", "responses")
    span = Window.partitionBy("from_month").orderBy("to_month")
    return spans.select(
        "from_month", "to_month", F.hll_sketch_estimate(F.hll_union_agg("sketch").over(span)).alias("distinct_respondents"),
        F.sum("responses").over(span).alias("responses"))


def approx_respondents_by_month(surveys: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct respondents and exact responses per submission month."""
    rows = surveys.filter(F.col("submitted_at").isNotNull() & F.col("respondent_id").isNotNull())
    return (rows.groupBy(F.trunc(F.to_date("submitted_at"), "month").alias("month"))
            .agg(F.approx_count_distinct("respondent_id", rsd).cast("bigint")
                 .alias("distinct_respondents"),
                 F.count(F.lit(1)).cast("bigint").alias("responses")))


def approx_dpd_quantiles(loan_facts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days past due per risk category."""
    q = F.percentile_approx("days_past_due", [0.5, 0.9, 0.99], accuracy)
    out = (loan_facts.filter(F.col("days_past_due").isNotNull()).groupBy("risk_category")
           .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("_q")))
    return out.select("risk_category", "rows", F.col("_q")[0].cast("int").alias("p50"),
                      F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99"))


def approx_top_sellers(sales: DataFrame, min_share_pct: float = 1.0,
                       tracked: int = TRACKED_SELLERS) -> DataFrame:
    """Sellers holding at least ``min_share_pct`` of financed sales, without exact counts.

    A seller is reported from 0.75 of the threshold on. The sketch's error is far below the rest,
    so every seller at or above the threshold is found and none below half of it is reported. At
    most ``200 / min_share_pct`` sellers can hold half the threshold. NULL names count as one seller.
    """
    most = int(200 / min_share_pct) + 1
    financed = sales.filter(F.col("loan_id").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(seller_name, {most}, {tracked})").alias("top"))
    found = financed.select("n", F.explode("top").alias("s"))
    return found.filter(F.col("s.count") * 100 >= F.col("n") * (0.75 * min_share_pct)).select(
        F.col("s.item").alias("seller_name"), F.col("s.count").alias("estimated_sales"),
        (F.col("s.count") * 100 / F.col("n")).cast("double").alias("share_pct"))
