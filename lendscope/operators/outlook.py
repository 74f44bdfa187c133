"""Did it come true? The queue's recovery outlook and the life of loans, against what happened later.

State rows are first reduced to one row per loan and date, and surveys to one per loan and day, so a
loan with very many rows combines before the shuffle and the windows along a loan's life stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions import rules as R
from lendscope.functions.numeric import pct, share2
from lendscope.operators.collections import CLOSED_STATUSES
from lendscope.operators.movements import numbered_dates
from lendscope.operators.staging import rejection_reason

_FIGURES = ("balance", "weekly_rate", "days_past_due", "account_status_l1", "account_status_l2", "total_paid",
            "total_due_today")


def with_latest_answer(loans: DataFrame, surveys: DataFrame) -> DataFrame:
    """``loans`` (loan_id, date, ...) with ``nps_category`` of the loan's latest response up to each date.

    One pass in time order over both tables: each response is carried forward until the next one,
    instead of pairing every response with all later dates. Undated responses take no part.
    """
    latest = F.max(F.struct("submitted_at", "submission_id", "nps_category"))
    answers = surveys.filter("submitted_at is not null").groupBy(
        "loan_id", F.to_date("submitted_at").alias("day")).agg(latest.alias("answer"))
    both = loans.withColumn("day", F.col("date")).unionByName(answers, allowMissingColumns=True)
    so_far = Window.partitionBy("loan_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (both.withColumn("answer", F.max("answer").over(so_far)).filter("date is not null")
            .withColumn("nps_category", F.col("answer.nps_category")).drop("answer", "day"))


def recovery_outlook_backtest(credit: DataFrame, state: DataFrame, surveys: DataFrame) -> DataFrame:
    """Per recovery outlook of the collections queue, what overdue loans paid by the next month-end.

    Every date but the last is judged with the responses known by then. A case is a queued loan with
    one state row at the date; its outcome is the one state row at the next date, else unknown.
    """
    life = Window.partitionBy("loan_id").orderBy("n")
    loans = state.groupBy("loan_id", "date").agg(
        F.count(F.lit(1)).alias("rows"), *(F.max(c).alias(c) for c in _FIGURES)).join(numbered_dates(credit), "date")
    outcome = F.when((F.lead("n").over(life) == F.col("n") + 1) & (F.lead("rows").over(life) == 1), F.struct(
        F.lead("total_paid").over(life).alias("paid"), F.lead("days_past_due").over(life).alias("days")))
    status = R.loan_status_summary("account_status_l1", R.is_delinquent("days_past_due"))
    cases = loans.withColumn("outcome", outcome).filter(
        (F.col("rows") == 1) & (F.col("after") > 0) & rejection_reason().isNull() & (F.col("days_past_due") > 0)
        & ~status.isin(*CLOSED_STATUSES))
    outlook = R.recovery_probability(pct("total_paid", "total_due_today"), "nps_category", "days_past_due")
    change = F.col("outcome.paid") - F.col("total_paid")
    sums = (with_latest_answer(cases, surveys).groupBy(outlook.alias("recovery_probability")).agg(
        F.count(F.lit(1)).alias("cases"), F.count_if(change > 0).alias("paying_cases"),
        F.count_if(F.col("outcome.days") <= 0).alias("cured_cases"),
        F.coalesce(F.sum(change), F.lit(0)).cast("decimal(38,2)").alias("received")))
    return sums.select("recovery_probability", "cases", "paying_cases", "cured_cases",
                       share2("paying_cases", "cases").alias("paying_pct"),
                       share2("cured_cases", "cases").alias("cured_pct"), "received")


def time_to_default_curve(state: DataFrame) -> DataFrame:
    """Share of loans still free of default after each month on book (the Kaplan-Meier estimate).

    A loan that is young, or left without default, counts as at risk up to its last month only.
    """
    status = F.coalesce(F.lower("account_status_l1"), F.lit(""))
    default = (F.coalesce(F.col("days_past_due") > 90, F.lit(False)) | status.contains("default")
               | status.contains("write off"))
    loans = state.groupBy("loan_id").agg(
        F.min("sale_date").alias("start"), F.min(F.when(default, F.col("date"))).alias("defaulted"),
        F.max("date").alias("last"))
    end = F.coalesce("defaulted", "last")
    months = (F.year(end) - F.year("start")) * 12 + F.month(end) - F.month("start")
    ends = loans.groupBy(months.cast("int").alias("months_on_book")).agg(
        F.count(F.lit(1)).alias("loans"), F.count("defaulted").alias("defaults")).filter("months_on_book >= 0")
    # One row a month from here on.
    every = ends.agg(F.max("months_on_book").alias("last")).filter("last is not null").select(
        F.explode(F.sequence(F.lit(0), "last")).alias("months_on_book"))
    rows = every.join(ends, "months_on_book", "left").fillna(0, ["loans", "defaults"])
    later = Window.orderBy(F.desc("months_on_book"))
    at_risk = rows.withColumn("at_risk", F.sum("loans").over(later))
    free = F.product(1 - F.col("defaults") / F.col("at_risk")).over(Window.orderBy("months_on_book"))
    return at_risk.select("months_on_book", "at_risk", "defaults", free.alias("survival"))
