"""Portfolio history: month-end state, delinquency movement and extract health.

Most reports here read the *state rows*: per (loan_id, date) the distinct
credit rows carrying that pair's latest extracted_at, without the quality
gate. Distinct-loan counts are computed in two aggregation levels, first per
(group, loan_id) and then per group, so no aggregation needs a distinct
buffer and a loan with very many rows is reduced map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions import rules as R
from lendscope.functions.numeric import exact_round_ratio, pct, share2
from lendscope.operators.staging import credit_state_rows

THRESHOLDS = (30, 60, 90)
UNKNOWN_BUCKET = "Unknown"
EXITED = "Exited"


def bucket_or_unknown(days_past_due="days_past_due"):
    """The delinquency bucket, with Unknown for NULL days past due."""
    return F.coalesce(R.delinquency_bucket(days_past_due), F.lit(UNKNOWN_BUCKET))


def portfolio_by_snapshot(state: DataFrame) -> DataFrame:
    """Size, balance, arrears and portfolio-at-risk (over 30 days) per snapshot date."""
    late = F.col("days_past_due") > 30
    per_loan = state.groupBy("date", "loan_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("balance").alias("balance"),
        F.sum("arrears").alias("arrears"),
        F.max(F.coalesce(late, F.lit(False))).alias("par30"),
        F.sum(F.when(late, F.col("balance"))).alias("par30_balance"))
    per_date = per_loan.groupBy("date").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("rows").alias("state_rows"),
        F.sum("balance").cast("decimal(38,2)").alias("total_balance"),
        F.sum("arrears").cast("decimal(38,2)").alias("total_arrears"),
        F.sum(F.when(F.col("par30"), 1).otherwise(0)).cast("bigint").alias("par30_loans"),
        F.coalesce(F.sum("par30_balance"), F.lit(0)).alias("_par30_balance"))
    return per_date.select(
        F.col("date").alias("snapshot_date"), F.col("loans").cast("bigint").alias("loans"),
        F.col("state_rows").cast("bigint").alias("state_rows"), "total_balance", "total_arrears",
        "par30_loans", pct("_par30_balance", "total_balance").alias("par30_balance_pct"))


def single_state_buckets(state: DataFrame) -> DataFrame:
    """(loan_id, date, bucket) for loans with exactly one state row at the date."""
    return (state.groupBy("loan_id", "date")
            .agg(F.count(F.lit(1)).alias("_rows"), F.max("days_past_due").alias("_dpd"))
            .filter(F.col("_rows") == 1)
            .select("loan_id", "date", bucket_or_unknown("_dpd").alias("bucket")))


def consecutive_dates(credit: DataFrame) -> DataFrame:
    """(date, next_date) for consecutive distinct snapshot dates.

    The window runs over the distinct month-end dates only, a few hundred
    rows at most, never over loans.
    """
    dates = credit.select("date").distinct()
    return (dates.withColumn("next_date", F.lead("date").over(Window.orderBy("date")))
            .filter(F.col("next_date").isNotNull()))


def delinquency_roll_rates(credit: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Loans moving between delinquency buckets from each snapshot to the next."""
    state = credit_state_rows(credit) if state is None else state
    single = single_state_buckets(state)
    pairs = consecutive_dates(credit)
    src = single.join(pairs, "date")
    dst = single.select("loan_id", F.col("date").alias("next_date"),
                        F.col("bucket").alias("to_bucket"))
    moved = src.join(dst, ["loan_id", "next_date"], "left")
    return (moved.groupBy(F.col("date").alias("from_date"), F.col("next_date").alias("to_date"),
                          F.col("bucket").alias("from_bucket"),
                          F.coalesce("to_bucket", F.lit(EXITED)).alias("to_bucket"))
            .agg(F.count(F.lit(1)).alias("loans")))


def vintage_delinquency(state: DataFrame) -> DataFrame:
    """Delinquency by sale-month cohort and months on book."""
    mob = ((F.year("date") * 12 + F.month("date"))
           - (F.year("sale_date") * 12 + F.month("sale_date"))).cast("int")
    per_loan = (state.select(F.date_format("sale_date", "yyyy-MM").alias("cohort"),
                             mob.alias("months_on_book"), "loan_id",
                             F.coalesce(F.col("days_past_due") > 30, F.lit(False)).alias("dpd30"),
                             F.coalesce(F.lower("account_status_l1").contains("write off"),
                                        F.lit(False)).alias("wo"))
                .groupBy("cohort", "months_on_book", "loan_id")
                .agg(F.max("dpd30").alias("dpd30"), F.max("wo").alias("wo")))
    out = per_loan.groupBy("cohort", "months_on_book").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(F.when(F.col("dpd30"), 1).otherwise(0)).cast("bigint").alias("dpd30_loans"),
        F.sum(F.when(F.col("wo"), 1).otherwise(0)).cast("bigint").alias("written_off_loans"))
    return out.select("cohort", "months_on_book", F.col("loans").cast("bigint").alias("loans"),
                      "dpd30_loans", share2("dpd30_loans", "loans").alias("dpd30_pct"),
                      "written_off_loans")


def threshold_crossings(state: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """First snapshot at which each loan passed each days-past-due threshold.

    The minimum of (date, -days) gives the earliest date and, at that date,
    the largest days past due, in one map-side-combined aggregation.
    """
    t = F.explode(F.array(*[F.lit(x) for x in thresholds])).alias("threshold")
    crossed = (state.select("loan_id", "date", "days_past_due", t)
               .filter(F.col("days_past_due") > F.col("threshold")))
    first = crossed.groupBy("loan_id", "threshold").agg(
        F.min(F.struct(F.col("date").alias("d"), (-F.col("days_past_due")).alias("neg"))).alias("_f"))
    return first.select("loan_id", F.col("threshold").cast("int").alias("threshold"),
                        F.col("_f.d").alias("first_date"),
                        (-F.col("_f.neg")).cast("int").alias("days_past_due_then"))


def extract_timeliness(credit: DataFrame) -> DataFrame:
    """Per snapshot date: rows delivered, distinct, late, repeated and restated loans."""
    copies = credit.groupBy(*credit.columns).agg(F.count(F.lit(1)).alias("_copies"))
    late = F.col("extracted_at") >= F.to_timestamp_ntz(F.date_add("date", 3))
    per_key = copies.groupBy("date", "loan_id").agg(
        F.sum("_copies").alias("all_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(late, 1).otherwise(0)).alias("late_rows"),
        F.countDistinct("extracted_at").alias("versions"),
        F.max("extracted_at").alias("last_extracted_at"))
    per_date = per_key.groupBy("date").agg(
        F.sum("all_rows").cast("bigint").alias("all_rows"),
        F.sum("distinct_rows").cast("bigint").alias("distinct_rows"),
        F.sum("late_rows").cast("bigint").alias("late_rows"),
        F.sum(F.when(F.col("versions") >= 2, 1).otherwise(0)).cast("bigint").alias("restated_keys"),
        F.max("last_extracted_at").alias("last_extracted_at"))
    return per_date.select(F.col("date").alias("snapshot_date"), "all_rows", "distinct_rows",
                           "late_rows",
                           (F.col("all_rows") - F.col("distinct_rows")).alias("repeated_rows"),
                           "restated_keys", "last_extracted_at")


def restated_snapshots(credit: DataFrame) -> DataFrame:
    """Positions delivered in two or more versions, with the change in payments and lateness."""
    per_version = (credit.groupBy("loan_id", "date", "extracted_at")
                   .agg(F.max("total_paid").alias("paid"), F.max("days_past_due").alias("dpd")))
    v = F.struct(F.col("extracted_at").alias("ts"), F.col("paid").alias("paid"),
                 F.col("dpd").alias("dpd"))
    per_key = (per_version.groupBy("loan_id", "date")
               .agg(F.count(F.lit(1)).alias("versions"), F.min(v).alias("_first"),
                    F.max(v).alias("_last"))
               .filter(F.col("versions") >= 2))
    return per_key.select(
        "loan_id", F.col("date").alias("snapshot_date"),
        F.col("versions").cast("bigint").alias("versions"),
        F.col("_first.ts").alias("first_extracted_at"), F.col("_last.ts").alias("last_extracted_at"),
        (F.col("_last.paid") - F.col("_first.paid")).cast("decimal(18,2)").alias("paid_change"),
        (F.col("_last.dpd") - F.col("_first.dpd")).cast("int").alias("dpd_change"))


DELINQUENT_BUCKETS = ("1-30", "31-60", "61-90", "91-120", "121+")


def cure_rate_by_bucket(roll_rates: DataFrame) -> DataFrame:
    """Per month and delinquent bucket: loans, those back to Current a month later, and the rate."""
    out = (roll_rates.filter(F.col("from_bucket").isin(*DELINQUENT_BUCKETS))
           .groupBy("from_date", "from_bucket").agg(
               F.sum("loans").alias("loans"),
               F.sum(F.when(F.col("to_bucket") == "Current", F.col("loans")).otherwise(0))
               .alias("cured_loans")))
    return out.select(F.col("from_date").alias("snapshot_date"), F.col("from_bucket").alias("bucket"),
                      F.col("loans").cast("bigint").alias("loans"),
                      F.col("cured_loans").cast("bigint").alias("cured_loans"),
                      share2("cured_loans", "loans").alias("cure_pct"))


def payment_curve_by_vintage(state: DataFrame) -> DataFrame:
    """Mean payment completion by sale-month cohort and months on book.

    Each state row contributes its own completion percentage (paid / due,
    rounded to two places, rows with nothing due skipped); the curve is their
    exact mean, so vintages can be compared month by month.
    """
    mob = ((F.year("date") * 12 + F.month("date"))
           - (F.year("sale_date") * 12 + F.month("sale_date"))).cast("int")
    rows = state.select(F.date_format("sale_date", "yyyy-MM").alias("cohort"),
                        mob.alias("months_on_book"), "loan_id",
                        pct("total_paid", "total_due_today").cast("decimal(38,6)").alias("_c"))
    per_loan = rows.groupBy("cohort", "months_on_book", "loan_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("_c").alias("_s"), F.count("_c").alias("_n"))
    out = per_loan.groupBy("cohort", "months_on_book").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("_rows").alias("state_rows"),
        F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
    return out.select("cohort", "months_on_book", F.col("loans").cast("bigint").alias("loans"),
                      F.col("state_rows").cast("bigint").alias("state_rows"),
                      exact_round_ratio("_s", "_n").alias("avg_completion_pct"))
