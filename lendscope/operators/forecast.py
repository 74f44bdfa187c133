"""Roll-rate forecast: project delinquency buckets forward with a Markov chain.

The transition matrix has one row per delinquency bucket (eight at most), so
the projection multiplies a bucket vector by a tiny matrix six times; the work
that grows with the data is the roll-rate aggregation that feeds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.operators.portfolio import EXITED, UNKNOWN_BUCKET, delinquency_roll_rates, single_state_buckets
from lendscope.operators.staging import credit_state_rows
from lendscope.sources.store import ensure_checkpoint_dir


def transition_matrix(roll_rates: DataFrame, recent_dates: int = 6) -> DataFrame:
    """(from_bucket, to_bucket, p) from the last ``recent_dates`` from_dates of roll rates."""
    ranked = roll_rates.select("from_date").distinct().withColumn(
        "_r", F.row_number().over(Window.orderBy(F.desc("from_date"))))
    recent = roll_rates.join(ranked.filter(F.col("_r") <= recent_dates), "from_date")
    moves = recent.groupBy("from_bucket", "to_bucket").agg(F.sum("loans").alias("moved"))
    leaving = F.sum("moved").over(Window.partitionBy("from_bucket"))
    return moves.select("from_bucket", "to_bucket",
                        (F.col("moved") / leaving).cast("double").alias("p"))


def roll_rate_forecast(credit: DataFrame, horizons: int = 6, recent_dates: int = 6) -> DataFrame:
    """Projected loans per bucket for each of the next ``horizons`` month-ends."""
    state = credit_state_rows(credit)
    # Both are a few rows per date or bucket; kept once, they spare every later
    # step another pass over the extract.
    ensure_checkpoint_dir(credit.sparkSession)
    roll = delinquency_roll_rates(credit, state).checkpoint()
    p = transition_matrix(roll, recent_dates)
    single = single_state_buckets(state)
    latest = single.filter(F.col("date") == credit.select(F.max("date")).scalar())
    start = latest.groupBy(F.col("bucket")).agg(F.count(F.lit(1)).cast("double").alias("loans")).checkpoint()
    buckets = (p.select(F.col("from_bucket").alias("bucket"))
               .union(p.select(F.col("to_bucket").alias("bucket")))
               .union(start.select("bucket")).union(p.sparkSession.range(1).select(
                   F.lit(EXITED).alias("bucket"))).distinct())
    # Buckets never seen as a source (Exited among them) stay where they are.
    sources = p.select(F.col("from_bucket").alias("bucket")).distinct()
    stay = (buckets.join(sources, "bucket", "left_anti")
            .select(F.col("bucket").alias("from_bucket"), F.col("bucket").alias("to_bucket"),
                    F.lit(1.0).alias("p")))
    # The chain and start vector have one row per bucket (pair); checkpointing
    # them cuts the lineage back to the roll-rate aggregation, so the six
    # projection steps reuse them instead of recomputing it.
    chain = p.unionByName(stay).checkpoint()
    buckets = buckets.checkpoint()
    v = buckets.join(start, "bucket", "left").select(
        "bucket", F.coalesce("loans", F.lit(0.0)).alias("loans")).checkpoint()
    out = []
    for h in range(1, horizons + 1):
        moved = (v.join(chain, v["bucket"] == chain["from_bucket"])
                 .groupBy("to_bucket").agg(F.sum(F.col("loans") * F.col("p")).alias("loans")))
        v = (buckets.join(moved, buckets["bucket"] == moved["to_bucket"], "left")
             .select("bucket", F.coalesce("loans", F.lit(0.0)).alias("loans")))
        out.append(v.select(F.lit(h).alias("horizon"), "bucket",
                            F.col("loans").alias("projected_loans")))
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result.select(F.col("horizon").cast("int").alias("horizon"), "bucket",
                         F.col("projected_loans").cast("double").alias("projected_loans"))


def cash_forecast(loans: DataFrame, efficiency: DataFrame, weeks: int = 52, recent_dates: int = 6) -> DataFrame:
    """Instalments due in each coming week per delinquency bucket, and what will probably be collected.

    A loan owes its weekly rate until its balance is used up, so what is owed after a week is the balance less
    all instalments up to it. Summing that once per week in one pass gives both what falls due and what
    is left. ``efficiency`` is the collection efficiency report.
    """
    status = F.coalesce(F.lower("account_status_primary"), F.lit(""))
    open_loans = loans.filter((F.col("loan_amount").isNotNull()) & (F.col("weekly_rate") > 0)
                              & ~status.contains("paid off") & ~status.contains("write off"))
    left = [F.sum(F.greatest(F.col("loan_amount") - F.col("weekly_rate") * week, F.lit(0)).cast("decimal(28,2)"))
            .cast("decimal(38,2)") for week in range(weeks + 1)]
    owed = open_loans.groupBy(F.coalesce("delinquency_bucket", F.lit(UNKNOWN_BUCKET)).alias("delinquency_bucket")).agg(
        F.max("snapshot_date").alias("today"), F.array(*left).alias("owed"))
    due = owed.select("delinquency_bucket", "today", "owed", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week"))

    recent = efficiency.select("from_date").distinct().orderBy(F.desc("from_date")).limit(recent_dates)
    sums = efficiency.join(recent, "from_date").groupBy(F.col("from_bucket").alias("delinquency_bucket")).agg(
        F.sum("received").cast("double").alias("received"), F.sum("fell_due").cast("double").alias("fell_due"))
    rates = sums.select("delinquency_bucket",
                        F.when(F.col("fell_due") > 0, F.col("received") / F.col("fell_due")).alias("collection_rate"))
    scheduled = (F.get("owed", F.col("week") - 1) - F.get("owed", "week")).cast("decimal(38,2)")
    return due.join(rates, "delinquency_bucket", "left").select(
        "week", "delinquency_bucket", F.date_add("today", F.col("week") * 7).alias("due_date"),
        scheduled.alias("scheduled"), F.get("owed", "week").alias("still_owed"), "collection_rate",
        (scheduled.cast("double") * F.col("collection_rate")).alias("expected"))
