"""Sales-side reports: sellers, products, returns and financing markup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.numeric import mean2, rate2, share2


def _null_safe_join(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join on ``key`` treating NULL as a value, so a NULL group meets its partner."""
    r = right.withColumnRenamed(key, "_k")
    return left.join(r, left[key].eqNullSafe(r["_k"]), how).drop("_k")


def first_payment_defaults(credit: DataFrame) -> DataFrame:
    """(loan_id, fpd): whether each loan ever fell into first payment default."""
    fpd_row = (F.coalesce(F.lower("account_status_l1").contains("first payment default"),
                          F.lit(False))
               | F.coalesce(F.col("account_status_l2") == "FPD", F.lit(False)))
    return credit.groupBy("loan_id").agg(F.max(fpd_row).alias("fpd"))


def first_payment_default_by_seller(sales: DataFrame, credit: DataFrame) -> DataFrame:
    """Share of each seller's financed loans that fell into first payment default."""
    per_loan = first_payment_defaults(credit)
    sold = sales.filter(F.col("loan_id").isNotNull()).select("seller_name", "loan_id").distinct()
    loans = sold.join(per_loan, "loan_id")
    out = loans.groupBy("seller_name").agg(
        F.count(F.lit(1)).alias("financed_loans"),
        F.sum(F.when(F.col("fpd"), 1).otherwise(0)).cast("bigint").alias("fpd_loans"))
    return out.select("seller_name", F.col("financed_loans").cast("bigint").alias("financed_loans"),
                      "fpd_loans", share2("fpd_loans", "financed_loans").alias("fpd_pct"))


#: Multiple of the usual default rate above which a seller's score rises, and the score of an alarm.
TOLERATED, ALARM_SCORE = 1.5, 5.0


def seller_default_alarm(sales: DataFrame, credit: DataFrame) -> DataFrame:
    """Per seller and month of sale, a running score of excess first payment defaults, with alarms.

    The score is a cumulative sum (CUSUM) of defaults beyond 1.5 times the usual rate. It never falls
    below 0 and starts anew after an alarm, so each month depends on the one before: a seller's months, one
    short row each, are folded in order.
    """
    sold = (sales.filter("loan_id is not null and sale_date is not null")
            .select("seller_name", F.trunc("sale_date", "month").alias("month"), "loan_id").distinct())
    months = sold.join(first_payment_defaults(credit), "loan_id").groupBy("seller_name", "month").agg(
        F.count(F.lit(1)).alias("loans"), F.count_if("fpd").alias("defaults"))
    usual = months.agg(F.sum("defaults") / F.sum("loans")).scalar()
    excess = F.col("defaults") - F.lit(TOLERATED) * usual * F.col("loans")
    sellers = months.withColumn("excess", excess).groupBy("seller_name").agg(
        F.sort_array(F.collect_list(F.struct("month", "loans", "defaults", "excess"))).alias("months"))

    def step(done, month):
        last = F.element_at(done, -1)
        before = F.when((F.size(done) == 0) | last["alarm"], 0.0).otherwise(last["score"])
        score = F.greatest(before + month["excess"], F.lit(0.0))
        return F.concat(done, F.array(F.struct(
            month["month"].alias("month"), month["loans"].alias("loans"), month["defaults"].alias("defaults"),
            score.alias("score"), (score > ALARM_SCORE).alias("alarm"))))

    nothing = F.array().cast("array<struct<month: date, loans: bigint, defaults: bigint, score: double, alarm: boolean>>")
    return sellers.select("seller_name", F.explode(F.aggregate("months", nothing, step)).alias("m")).select(
        "seller_name", "m.*")


def seller_scorecard(sales: DataFrame, loan_facts: DataFrame) -> DataFrame:
    """Per seller: volume, returns, markup and current delinquency of the loans sold."""
    volume = sales.groupBy("seller_name").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count("loan_id").alias("financed_sales"),
        F.sum(F.when(F.col("is_returned"), 1).otherwise(0)).cast("bigint").alias("returned_sales"),
        mean2("markup_percentage").alias("avg_markup_pct"))
    per_loan = loan_facts.groupBy("loan_id").agg(
        F.max(F.coalesce("is_delinquent", F.lit(False))).alias("delinquent"))
    sold = sales.filter(F.col("loan_id").isNotNull()).select("seller_name", "loan_id").distinct()
    open_loans = (sold.join(per_loan, "loan_id").groupBy("seller_name").agg(
        F.count(F.lit(1)).alias("open_loans"),
        F.sum(F.when(F.col("delinquent"), 1).otherwise(0)).alias("delinquent_loans")))
    out = _null_safe_join(volume, open_loans, "seller_name")
    open_n = F.coalesce("open_loans", F.lit(0)).cast("bigint")
    bad_n = F.coalesce("delinquent_loans", F.lit(0)).cast("bigint")
    return out.select("seller_name", F.col("sales").cast("bigint").alias("sales"),
                      F.col("financed_sales").cast("bigint").alias("financed_sales"),
                      "returned_sales", "avg_markup_pct", open_n.alias("open_loans"),
                      bad_n.alias("delinquent_loans"),
                      share2(bad_n, open_n).alias("delinquent_pct"))


def product_risk_matrix(loan_facts_wide: DataFrame) -> DataFrame:
    """Loan performance by brand, price tier and loan term at one snapshot date."""
    return loan_facts_wide.groupBy("product_brand", "price_tier", "loan_term").agg(
        F.count(F.lit(1)).alias("loan_rows"),
        rate2("is_delinquent").alias("delinquent_pct"),
        rate2(F.col("loan_status_summary") == "Defaulted").alias("defaulted_pct"),
        mean2("payment_completion_rate").alias("avg_completion"),
        F.sum("arrears_amount").cast("decimal(38,2)").alias("total_arrears"))


def return_rates_by_model(sales: DataFrame) -> DataFrame:
    """How often each handset model is returned and how many days after sale."""
    days = F.when(F.col("is_returned"), F.datediff("return_date", "sale_date"))
    return (sales.groupBy("product_brand", "product_model").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(F.when(F.col("is_returned"), 1).otherwise(0)).cast("bigint").alias("returned"),
        mean2(days).alias("avg_days_to_return"))
        .select("product_brand", "product_model", F.col("sales").cast("bigint").alias("sales"),
                "returned", share2("returned", "sales").alias("return_pct"),
                "avg_days_to_return"))


def markup_by_term(sales: DataFrame) -> DataFrame:
    """Financing markup statistics per loan term for financed sales."""
    return (sales.filter(F.col("loan_price").isNotNull()).groupBy("loan_term").agg(
        F.count(F.lit(1)).cast("bigint").alias("sales"),
        mean2("markup_percentage").alias("avg_markup_pct"),
        F.min("markup_percentage").alias("min_markup_pct"),
        F.max("markup_percentage").alias("max_markup_pct"),
        F.sum("financing_markup").cast("decimal(38,2)").alias("total_markup")))
