"""Ranks over all rows without a window over all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.numeric import pct
from lendscope.sources.store import kept_once

#: Ranges that each doubling of a value's size is cut into.
RANGES_PER_DOUBLING = 16


def rows_below(values: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``values`` (keys, v, c: a value and how many rows have it) with ``below``, the rows of lesser values.

    Values fall into ranges by their size alone, so every branch of a plan cuts them alike. One
    window runs over the ranges' totals, at most a few thousand rows, and one within each range.
    """
    size = F.floor(F.log2(F.abs(F.col("v").cast("double")) + 1) * RANGES_PER_DOUBLING)
    ranged = values.withColumn("range", (F.signum(F.col("v").cast("double")) * size).cast("int"))
    before = (Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("range").rowsBetween(*before)
    within = Window.partitionBy(*keys, "range").orderBy("v").rowsBetween(*before)
    starts = (ranged.groupBy(*keys, "range").agg(F.sum("c").alias("rows"))
              .select(*keys, "range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")))
    return ranged.join(starts, [*keys, "range"]).select(
        *keys, "v", "c", (F.col("start") + F.coalesce(F.sum("c").over(within), F.lit(0))).alias("below"))


def arrears_concentration(loans: DataFrame, shares=(1, 10)) -> DataFrame:
    """Share of arrears held by the worst 1% and 10% of loan rows.

    Every value adds as many of its rows as still belong to the top, so ties need no order.
    """
    values = (loans.filter("arrears_amount is not null").groupBy(F.col("arrears_amount").alias("v"))
              .agg(F.count(F.lit(1)).alias("c")))
    n = F.coalesce(values.select(F.sum("c")).scalar(), F.lit(0))
    ranked = rows_below(values).withColumn("above", n - F.col("below") - F.col("c"))

    def top_rows(share: int):
        return F.floor((n * share + 99) / 100).cast("bigint")

    taken = [F.sum(F.col("v") * F.greatest(F.lit(0), F.least("c", top_rows(p) - F.col("above")))).alias(f"top_{p}")
             for p in shares]
    sums = ranked.agg(F.sum(F.col("v") * F.col("c")).alias("total"), *taken)
    rows = F.explode(F.array(*[F.struct(F.lit(p).alias("top_percent"), top_rows(p).alias("top_rows"),
                                        F.coalesce(f"top_{p}", F.lit(0)).cast("decimal(38,2)").alias("top_arrears"))
                               for p in shares]))
    return sums.select("total", rows.alias("r")).select(
        "r.*", pct("r.top_arrears", "total").alias("top_share_pct"))


CORRELATED = ("days_past_due", "arrears_amount", "payment_completion_rate")


def satisfaction_correlation(survey_facts: DataFrame, measures: tuple[str, ...] = CORRELATED) -> DataFrame:
    """Linear and rank correlation of survey scores with each repayment measure.

    Works on how often each pair of values occurs, which is stored once; equal values share the mean of their ranks.
    """
    pair = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("y"))
                               for m in measures]))
    joint = (survey_facts.select(F.col("nps_score").cast("double").alias("x"), pair.alias("p"))
             .select("p.measure", "x", "p.y").filter("x is not null and y is not null")
             .groupBy("measure", "x", "y").agg(F.count(F.lit(1)).alias("c")))
    joint = kept_once(joint)  # read six times below

    def ranks(side: str) -> DataFrame:
        values = joint.groupBy("measure", F.col(side).alias("v")).agg(F.sum("c").alias("c"))
        return rows_below(values, ("measure",)).select(
            "measure", F.col("v").alias(side), (F.col("below") + (F.col("c") + 1) / 2).alias(f"{side}_rank"))

    means = joint.groupBy("measure").agg(
        F.sum("c").alias("pairs"), (F.sum(F.col("x") * F.col("c")) / F.sum("c")).alias("x_mean"),
        (F.sum(F.col("y") * F.col("c")) / F.sum("c")).alias("y_mean"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varied"))
    rows = joint.join(ranks("x"), ["measure", "x"]).join(ranks("y"), ["measure", "y"]).join(means, "measure")

    def correlation(x, y, name: str):
        xy, xx, yy = (F.sum(F.col("c") * a * b) for a, b in ((x, y), (x, x), (y, y)))
        r = F.try_divide(xy, F.sqrt(xx) * F.sqrt(yy))
        return F.when(F.first("varied"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias(name)

    middle = (F.col("pairs") + 1) / 2
    found = rows.groupBy("measure").agg(
        F.first("pairs").alias("pairs"),
        correlation(F.col("x") - F.col("x_mean"), F.col("y") - F.col("y_mean"), "pearson"),
        correlation(F.col("x_rank") - middle, F.col("y_rank") - middle, "spearman"))
    every = survey_facts.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, measures))).alias("measure"))
    return every.join(found, "measure", "left").fillna(0, ["pairs"])
