"""Current state by merge, and loan state as of a past date.

A merge keeps, per key, the distinct rows with the greatest version. Because
"greatest" and "distinct" are both associative and idempotent, merging batches
in any grouping or order, or merging one batch twice, gives the same state as
one pass over all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions import rules as R
from lendscope.operators.versions import latest_version_rows
from lendscope.schemas import CREDIT_SNAPSHOTS, CUSTOMER_RECORDS
from lendscope.sources.store import VersionedTable

_VERSION = "__merge_version"


def merge_latest(current: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                 version: Sequence[str]) -> DataFrame:
    """State after merging ``batch`` into ``current``: per key, the distinct rows of
    the greatest ``version`` (compared as a tuple, left to right)."""
    rows = batch if current is None else current.unionByName(batch)
    cols = rows.columns
    stamped = rows.withColumn(_VERSION, F.struct(*[F.col(c) for c in version]))
    return latest_version_rows(stamped, keys, _VERSION).select(*cols)


def credit_state(credit: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Per loan: its latest date and, there, the distinct rows with the latest extracted_at."""
    return merge_latest(current, credit.select(*CREDIT_SNAPSHOTS.fieldNames()), ["loan_id"],
                        ["date", "extracted_at"])


def customer_state(records: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Per loan: the distinct customer versions with the latest updated_at (raw text)."""
    return merge_latest(current, records.select(*CUSTOMER_RECORDS.fieldNames()), ["loan_id"],
                        ["updated_at"])


def customer_versions(records: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """All distinct customer rows delivered so far, in any batches and order."""
    rows = records.select(*CUSTOMER_RECORDS.fieldNames())
    return (rows if current is None else current.unionByName(rows)).distinct()


def customer_history(versions: DataFrame) -> DataFrame:
    """Every customer version with the period in which it was the latest known.

    A version holds from its ``updated_at`` until the loan's next one; versions that tie share a
    period. The window runs over a loan's distinct version times.
    """
    following = F.lead("updated_at").over(Window.partitionBy("loan_id").orderBy("updated_at"))
    periods = versions.select("loan_id", "updated_at").distinct().select(
        F.col("loan_id").alias("_loan"), F.col("updated_at").alias("valid_from"), following.alias("valid_to"))
    same = F.col("loan_id").eqNullSafe(F.col("_loan")) & F.col("updated_at").eqNullSafe(F.col("valid_from"))
    return versions.join(periods, same).select(
        "loan_id", "gender", "date_of_birth", "monthly_income", "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


def credit_versions(credit: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """All distinct credit rows delivered so far, in any batches and order."""
    rows = credit.select(*CREDIT_SNAPSHOTS.fieldNames())
    return (rows if known is None else known.unionByName(rows)).distinct()


def credit_state_as_known(versions: DataFrame) -> DataFrame:
    """Every delivered version of each month-end position with the time in which it was the latest known.

    The window runs over the distinct delivery times of one loan and date, which are few even for a
    loan with very many rows. See ``credit_known_at`` for the rows of one moment.
    """
    times = versions.select("loan_id", "date", "extracted_at").distinct()
    following = F.lead("extracted_at").over(Window.partitionBy("loan_id", "date").orderBy("extracted_at"))
    return (versions.join(times.withColumn("known_to", following), ["loan_id", "date", "extracted_at"])
            .select(*CREDIT_SNAPSHOTS.fieldNames()[:-1], F.col("extracted_at").alias("known_from"), "known_to"))


def credit_known_at(history: DataFrame, moment) -> DataFrame:
    """The credit rows that were the latest known at ``moment``, as a column or text: no later correction shows."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.filter((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at)))


def merge_into(store: VersionedTable, batch: DataFrame, merge, version: int | None = None) -> int:
    """Merge one batch into a stored state table and commit the result.

    ``version`` pins the snapshot number a batch writes (for example a
    streaming batch id): a retried batch then rewrites its own snapshot from
    the one before it, so applying it twice changes nothing.
    """
    base = None
    if version is None:
        base = store.read()
    elif version > 1:
        base = store.read(version - 1)
    return store.commit(merge(batch, base), version)


def state_as_of(surveys: DataFrame, state: DataFrame) -> DataFrame:
    """Each response with its loan's state rows at the last snapshot on or before it.

    ``state`` holds per (loan_id, date) state rows. The as-of match pairs each
    response with the snapshot dates of its own loan only (a loan has one
    snapshot per month of its life), keeps the greatest date not after the
    response, then fetches that date's rows with an equi-join.
    """
    dates = state.select(F.col("loan_id").alias("_loan"), F.col("date").alias("_date")).distinct()
    responses = surveys.select("submission_id", "loan_id", "submitted_at", "nps_score",
                               "nps_category",
                               F.to_date("submitted_at").alias("_day"))
    matched = (responses.join(dates, (F.col("loan_id") == F.col("_loan"))
                              & (F.col("_date") <= F.col("_day")), "left")
               .groupBy("submission_id", "loan_id", "submitted_at", "nps_score", "nps_category")
               .agg(F.max("_date").alias("state_date")))
    rows = state.select(F.col("loan_id").alias("_loan"), F.col("date").alias("_date"),
                        "days_past_due", "arrears", "total_paid", "total_due_today")
    joined = matched.join(rows, (F.col("loan_id") == F.col("_loan"))
                          & (F.col("state_date") == F.col("_date")), "left")
    return joined.select(
        "submission_id", "loan_id", "submitted_at", "nps_score", "nps_category", "state_date",
        "days_past_due", "arrears", "total_paid", "total_due_today",
        R.is_delinquent("days_past_due").alias("is_delinquent"),
        R.delinquency_bucket("days_past_due").alias("delinquency_bucket"))
