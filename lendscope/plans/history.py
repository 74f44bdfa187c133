"""The loan fact table for every snapshot date, stored by date.

All dates are computed in one pass: the state rows of every date go through
the same quality gate and are joined once to the current sales and
customers, instead of running the single-date fact once per date. The result
is written partitioned by snapshot_date with dynamic partition overwrite, so
rebuilding one date rewrites only its folder, and a rerun after a stop skips
the dates already stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import facts as FT
from lendscope.operators import staging as S
from lendscope.plans.build import Build
from lendscope.sources.landing import write_by_date
from lendscope.sources.store import is_complete, kept_once, list_children, mark_complete

#: Snapshot dates written by one job, and so lost at most when a run stops.
DATES_PER_JOB = 12

HISTORY_COLUMNS = (
    "loan_id", "snapshot_date", "outstanding_balance", "total_paid", "total_due_today",
    "arrears_amount", "days_past_due", "delinquency_bucket", "is_delinquent",
    "payment_completion_rate", "arrears_percentage", "debt_to_income_ratio", "risk_category",
    "loan_status_summary", "product_brand", "price_tier", "seller_name", "age_group",
    "income_bracket",
)


def loan_performance_history(build: Build) -> DataFrame:
    """Loan facts of every snapshot date; rows of one date equal that date's loan fact."""
    accepted, _ = S.gate_loans(build.state_rows, build.rate_check)
    loans = S.shape_loans(accepted)
    # Every job that writes some of the dates reads the customers; their current versions are chosen once.
    wide = FT.loan_performance_wide(loans, build.sales, kept_once(build.customers))
    return wide.select(*HISTORY_COLUMNS)


def stored_dates(spark: SparkSession, path: str) -> list[str]:
    """Snapshot dates already stored under ``path`` (partition folder values)."""
    return [n.split("=", 1)[1] for n in list_children(spark, path)
            if n.startswith("snapshot_date=")]


def write_history(history: DataFrame, path: str, dates: list[str] | None = None,
                  resume: bool = True, dates_per_job: int = DATES_PER_JOB,
                  extract: DataFrame | None = None) -> DataFrame:
    """Store history partitioned by snapshot_date and return the stored table.

    A few dates are written at a time, oldest first. With ``resume``, a run that was stopped goes on with
    the first date it hasn't stored; after a complete run every date is written anew, so late
    restatements, sales and customer versions reach it. ``dates`` limits the write to those
    snapshot dates (a rebuild of one date touches no other). ``extract`` is the credit extract that the
    history is built from; its dates are read at once, while those of the history take most of its work.
    """
    spark = history.sparkSession
    todo = dates
    if todo is None:
        done = stored_dates(spark, path) if resume and not is_complete(spark, path) else []
        known = history.select("snapshot_date") if extract is None else extract.select("date")
        every = known.distinct().select(F.col(known.columns[0]).cast("string")).dropna().collect()  # month-ends
        todo = sorted(d for d, in every if d not in done)
        if not every:
            write_by_date(history, path, "snapshot_date")
    for i in range(0, len(todo), dates_per_job):
        some = [F.lit(d).cast("date") for d in todo[i:i + dates_per_job]]
        write_by_date(history.filter(F.col("snapshot_date").isin(some)), path, "snapshot_date")
    mark_complete(spark, path)
    return spark.read.schema(history.schema).parquet(path).select(*HISTORY_COLUMNS)
