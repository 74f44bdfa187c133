"""The collections queue: open overdue loans ranked for follow-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions import rules as R
from lendscope.functions.numeric import exact_round_ratio

CLOSED_STATUSES = ("Closed - Paid", "Closed - Written Off")
QUEUE_SURVEY_COLUMNS = ("nps_category", "nps_score", "customer_segment", "total_issues_count")
QUEUE_COLUMNS = (
    "loan_id", "snapshot_date", "gender", "age_group", "income_bracket", "outstanding_balance",
    "arrears_amount", "total_paid", "total_due_today", "payment_completion_rate", "days_past_due",
    "delinquency_bucket", "risk_category", "loan_status_summary", "product_brand", "price_tier",
    "nps_category", "nps_score", "customer_segment", "total_issues_count",
    "collections_priority_score", "recommended_action", "recovery_probability",
)


def collectable_loans(loan_facts: DataFrame) -> DataFrame:
    """Loan rows that are overdue and not closed (a defaulted loan stays)."""
    return loan_facts.filter((F.col("days_past_due") > 0)
                             & ~F.col("loan_status_summary").isin(*CLOSED_STATUSES))


def score_queue(joined: DataFrame) -> DataFrame:
    """Add priority score, action and recovery outlook to loan rows with survey context."""
    dpd, cat = F.col("days_past_due"), F.col("nps_category")
    return joined.select(
        *QUEUE_COLUMNS[:-3],
        R.collections_priority(dpd, "arrears_amount", cat, "total_issues_count")
        .alias("collections_priority_score"),
        R.recommended_action(dpd, cat).alias("recommended_action"),
        R.recovery_probability("payment_completion_rate", cat, dpd).alias("recovery_probability"),
    )


def order_queue(queue: DataFrame) -> DataFrame:
    """Highest priority first, then loan_id; a total order up to identical rows."""
    return queue.orderBy(F.desc("collections_priority_score"), F.asc("loan_id"))


def collections_queue(loan_facts: DataFrame, survey_facts: DataFrame) -> DataFrame:
    """Open overdue loans joined to every matching survey row, scored and ordered.

    A loan with n matching survey rows appears n times, as the queue is
    defined; see ``collections_queue_latest_survey`` for one row per loan row.
    """
    surveys = survey_facts.filter(F.col("loan_id").isNotNull()).select(
        "loan_id", *QUEUE_SURVEY_COLUMNS)
    joined = collectable_loans(loan_facts).join(surveys, "loan_id", "left")
    return order_queue(score_queue(joined))


def latest_survey_per_loan(survey_facts: DataFrame) -> DataFrame:
    """Per loan_id, the survey row with the latest submitted_at (ties: greater submission_id).

    Rows without a submission time win only when a loan has no other. Chosen
    with a max over a struct, which Spark pre-aggregates map-side, so a loan
    with very many surveys never lands whole in one task.
    """
    ts = F.col("submitted_at")
    key = F.struct(ts.isNotNull().alias("has_ts"), ts.alias("ts"),
                   F.col("submission_id").alias("sid"),
                   *[F.col(c).alias(c) for c in QUEUE_SURVEY_COLUMNS])
    return (survey_facts.filter(F.col("loan_id").isNotNull())
            .groupBy("loan_id").agg(F.max(key).alias("_best"))
            .select("loan_id", *[F.col("_best")[c].alias(c) for c in QUEUE_SURVEY_COLUMNS]))


def collections_queue_latest_survey(loan_facts: DataFrame, survey_facts: DataFrame) -> DataFrame:
    """The collections queue using only each loan's most recent survey."""
    joined = collectable_loans(loan_facts).join(latest_survey_per_loan(survey_facts),
                                                "loan_id", "left")
    return order_queue(score_queue(joined))


def distinct_queue_loans(queue: DataFrame) -> DataFrame:
    """Distinct loan keys in a collections queue."""
    return queue.select("loan_id").distinct()


def top_priority_loans(queue: DataFrame, k: int = 100) -> DataFrame:
    """The k most urgent queue rows, ranked 1..k by a total order.

    A global top-k: Spark's TakeOrderedAndProject keeps only k rows per
    partition before the final merge, so no task ever holds the whole queue.
    """
    order = [F.desc_nulls_last("collections_priority_score"), F.desc_nulls_last("arrears_amount"),
             F.desc_nulls_last("days_past_due"), F.asc_nulls_last("loan_id"),
             F.asc_nulls_last("recommended_action"), F.asc_nulls_last("recovery_probability"),
             F.asc_nulls_last("nps_category")]
    cols = ["loan_id", "collections_priority_score", "arrears_amount", "days_past_due",
            "recommended_action", "recovery_probability", "nps_category"]
    top = queue.select(*cols).orderBy(*order).limit(k)
    # The window runs over at most k rows that already sit in one partition.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *cols)


def workload_by_action(queue: DataFrame) -> DataFrame:
    """Per recommended action: queue rows, distinct loans, arrears, mean priority, unsurveyed rows."""
    per_loan = queue.groupBy("recommended_action", "loan_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("arrears_amount").alias("_arrears"),
        F.sum("collections_priority_score").alias("_score"),
        F.sum(F.when(F.col("nps_category").isNull(), 1).otherwise(0)).alias("_no_survey"))
    out = per_loan.groupBy("recommended_action").agg(
        F.sum("_rows").alias("queue_rows"), F.count(F.lit(1)).alias("loans"),
        F.sum("_arrears").cast("decimal(38,2)").alias("total_arrears"),
        F.sum("_score").alias("_score"), F.sum("_no_survey").alias("no_survey_rows"))
    return out.select("recommended_action", F.col("queue_rows").cast("bigint").alias("queue_rows"),
                      F.col("loans").cast("bigint").alias("loans"), "total_arrears",
                      exact_round_ratio("_score", "queue_rows").alias("avg_priority"),
                      F.col("no_survey_rows").cast("bigint").alias("no_survey_rows"))
