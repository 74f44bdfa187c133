"""What returning the handset does to repayment, from pairs of loans that were as likely to be returned.

Nearest scores are found in sorted order: the nearest one is the last before or the first after. Only
different scores are sorted, so ties don't fill a task, and ranges of scores are read side by side; each
range learns from one row per other range what lies beyond its ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.operators.models import SALE_CATEGORIES, SALE_NUMBERS, SALE_TEXTS, return_scores
from lendscope.sources.store import ensure_checkpoint_dir


def nearest_offered(scores: DataFrame) -> DataFrame:
    """Per different score, (score, nearest): the key whose score is nearest among the keys offered.

    ``scores`` has score and offered (a key, or NULL where the row only asks). Of two equally near, the one
    with the lower score counts; of keys with equal scores, the least. NULL scores take no part.
    """
    ensure_checkpoint_dir(scores.sparkSession)
    points = (scores.filter("score is not null").groupBy("score").agg(F.min("offered").alias("offered"))
              .repartitionByRange("score").withColumn("range", F.spark_partition_id()))
    # Stored, because ranges are cut by a sample and must be the same in both uses below.
    points = points.withColumn("here", F.when(F.col("offered").isNotNull(), F.struct("score", "offered"))).checkpoint()

    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("range").rowsBetween(1, Window.unboundedFollowing)
    ends = points.groupBy("range").agg(F.min("here").alias("first"), F.max("here").alias("last")).select(
        "range", F.max("last").over(before).alias("earlier"), F.min("first").over(after).alias("later"))

    # Both sides are running values, each in its own order: a frame that ends with the range is read anew for every row.
    running = (Window.unboundedPreceding, Window.currentRow)
    below = F.max("here").over(Window.partitionBy("range").orderBy("score").rowsBetween(*running))
    above = F.min("here").over(Window.partitionBy("range").orderBy(F.desc("score")).rowsBetween(*running))
    sides = points.withColumns({"below": below, "above": above}).join(ends, "range").select(
        "score", F.coalesce("below", "earlier").alias("below"), F.coalesce("above", "later").alias("above"))
    lower = F.col("above").isNull() | (F.col("score") - F.col("below.score") <= F.col("above.score") - F.col("score"))
    return sides.select("score", F.when(lower, F.col("below.offered")).otherwise(F.col("above.offered")).alias("nearest"))


def return_effect_matched(loan_facts: DataFrame) -> DataFrame:
    """Each loan's chance of a return, and for returned ones a kept loan that was as likely to be returned.

    The mean of ``completion_gap`` estimates what a return does to payment completion, in percentage
    points. Loans with several rows, or without a known return flag, take no part.
    """
    ensure_checkpoint_dir(loan_facts.sparkSession)
    used = ("is_returned", "payment_completion_rate", "sale_date", *SALE_NUMBERS, *SALE_CATEGORIES, *SALE_TEXTS)
    single = loan_facts.groupBy("loan_id").agg(F.count(F.lit(1)).alias("rows"), *(F.max(c).alias(c) for c in used))
    loans = return_scores(single.filter("rows = 1 and is_returned is not null").drop("rows").checkpoint()).select(
        "loan_id", "is_returned", "match_score", "payment_completion_rate").checkpoint()
    nearest = nearest_offered(loans.select(
        F.col("match_score").alias("score"), F.when(~F.col("is_returned"), F.col("loan_id")).alias("offered")))
    found = loans.join(nearest, F.col("is_returned") & (F.col("match_score") == F.col("score")), "left")
    kept = loans.filter("not is_returned").select(
        F.col("loan_id").alias("nearest"), F.col("payment_completion_rate").alias("kept_rate"))
    return found.join(kept, "nearest", "left").select(
        "loan_id", "is_returned", "match_score", F.col("nearest").alias("matched_loan_id"),
        (F.col("payment_completion_rate") - F.col("kept_rate")).alias("completion_gap"))
