"""Data-quality checks: each returns its violations, and an empty result passes.

The suite covers 29 checks over raw inputs and built models: uniqueness and
completeness of keys, the 0-10 score scale, loan references from sales and
surveys, and coverage of the collections queue. Checks of one table that only
count rows share a single aggregation pass; a uniqueness check is one
aggregation on its column; a reference check is a left-anti join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.collections import distinct_queue_loans

QUEUE_GAP_MESSAGE = "Delinquent loan missing from collections dashboard"
SCORE_SCALE = tuple(range(0, 11))  # the accepted survey scores 0..10


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    test: str

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}.{self.test}"


# The project's checks, in the order they are reported.
SUITE: tuple[Check, ...] = (
    Check("credit_snapshots", "loan_id", "unique"),
    Check("credit_snapshots", "loan_id", "not_null"),
    Check("customer_records", "loan_id", "not_null"),
    Check("device_sales", "sale_id", "unique"),
    Check("device_sales", "sale_id", "not_null"),
    Check("nps_submissions", "submission_id", "unique"),
    Check("nps_submissions", "submission_id", "not_null"),
    Check("nps_submissions", "nps_score", "accepted"),
    Check("clean_customers", "loan_id", "unique"),
    Check("clean_customers", "loan_id", "not_null"),
    Check("clean_customers", "monthly_income", "not_null"),
    Check("clean_loans", "loan_id", "unique"),
    Check("clean_loans", "loan_id", "not_null"),
    Check("clean_loans", "loan_amount", "not_null"),
    Check("clean_sales", "sale_id", "unique"),
    Check("clean_sales", "sale_id", "not_null"),
    Check("clean_sales", "loan_id", "not_null"),
    Check("clean_sales", "loan_id", "related"),
    Check("clean_surveys", "submission_id", "unique"),
    Check("clean_surveys", "submission_id", "not_null"),
    Check("clean_surveys", "loan_id", "not_null"),
    Check("clean_surveys", "loan_id", "related"),
    Check("clean_surveys", "nps_score", "not_null"),
    Check("clean_surveys", "nps_score", "accepted"),
    Check("loan_performance", "loan_id", "unique"),
    Check("loan_performance", "loan_id", "not_null"),
    Check("survey_analysis", "submission_id", "unique"),
    Check("survey_analysis", "submission_id", "not_null"),
    Check("collections_queue", "loan_id", "covered"),
)


def checks_of(test: str) -> list[Check]:
    return [c for c in SUITE if c.test == test]


# ------------------------------------------------------------ single checks

def repeated_values(table: DataFrame, column: str) -> DataFrame:
    """(value, occurrences) for each non-NULL value held by more than one row."""
    return (table.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def null_rows(table: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL (empty text is not NULL)."""
    return table.filter(F.col(column).isNull())


def out_of_scale_scores(table: DataFrame, column: str = "nps_score") -> DataFrame:
    """(score, occurrences) of non-NULL scores outside the 0-10 scale."""
    c = F.col(column)
    return (table.filter(c.isNotNull() & ~c.isin(*SCORE_SCALE))
            .groupBy(c.alias("nps_score")).agg(F.count(F.lit(1)).alias("occurrences")))


def orphan_refs(child: DataFrame, parent: DataFrame, column: str = "loan_id") -> DataFrame:
    """(key, child_rows) for non-NULL child keys absent from the parent's keys."""
    keys = parent.select(F.col(column).alias("_parent_key")).distinct()
    counted = (child.filter(F.col(column).isNotNull())
               .groupBy(column).agg(F.count(F.lit(1)).alias("child_rows")))
    return counted.join(keys, counted[column] == keys["_parent_key"], "left_anti")


def queue_coverage(loan_facts: DataFrame, queue: DataFrame) -> DataFrame:
    """Open delinquent loan rows whose loan is missing from the collections queue."""
    expected = loan_facts.filter(
        F.col("is_delinquent") & ~F.col("loan_status_summary").startswith("Closed"))
    return (expected.join(distinct_queue_loans(queue), "loan_id", "left_anti")
            .select("loan_id", F.lit(QUEUE_GAP_MESSAGE).alias("error_message")))


# ----------------------------------------------------------------- reports

def _long(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _by_table(checks: list[Check]) -> dict[str, list[Check]]:
    grouped: dict[str, list[Check]] = {}
    for c in checks:
        grouped.setdefault(c.table, []).append(c)
    return grouped


def null_required_values(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per required column: (check_table, check_column, null_rows)."""
    parts = [_table_checks(tables[t], cs) for t, cs in _by_table(checks_of("not_null")).items()]
    names = F.split(F.col("check_name"), r"\.")
    return _long(parts).select(names[0].alias("check_table"), names[1].alias("check_column"),
                               F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
                               .alias("null_rows"))


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Every repeated non-NULL key value of the tables declared unique."""
    parts = []
    for c in checks_of("unique"):
        parts.append(repeated_values(tables[c.table], c.column).select(
            F.lit(c.table).alias("check_table"), F.lit(c.column).alias("check_column"),
            F.col("value").cast("string").alias("value"), "occurrences"))
    return _long(parts)


def _table_checks(table: DataFrame, checks: list[Check]) -> DataFrame:
    """(check_name, failures) for all unique, not_null and accepted checks of one table.

    One pass: when the table has a uniqueness check on column k, rows are
    first aggregated per value of k (combined map-side), carrying the other
    checks' failing-row counts, and a second aggregation totals them; a
    NULL k forms one group whose row count is the not_null failure count.
    """
    unique = [c for c in checks if c.test == "unique"]
    others = [c for c in checks if c.test != "unique"]

    def bad(c: Check):
        col = F.col(c.column)
        return col.isNull() if c.test == "not_null" else col.isNotNull() & ~col.isin(*SCORE_SCALE)

    if unique:
        key = unique[0].column
        level1 = table.groupBy(F.col(key).alias("_k")).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.sum(F.when(bad(c), 1).otherwise(0)).alias(f"_b{i}") for i, c in enumerate(others)])
        totals = level1.agg(
            F.sum(F.when(F.col("_k").isNotNull() & (F.col("_n") > 1), 1).otherwise(0)).alias("_u"),
            *[F.sum(f"_b{i}").alias(f"_b{i}") for i in range(len(others))])
        pairs = [(unique[0].name, F.col("_u"))]
    else:
        totals = table.agg(*[F.sum(F.when(bad(c), 1).otherwise(0)).alias(f"_b{i}")
                             for i, c in enumerate(others)])
        pairs = []
    pairs += [(c.name, F.col(f"_b{i}")) for i, c in enumerate(others)]
    stacked = F.stack(F.lit(len(pairs)),
                      *[x for name, value in pairs for x in (F.lit(name), value.cast("bigint"))])
    return totals.select(stacked.alias("check_name", "failures"))


def quality_suite(tables: dict[str, DataFrame], clean_loans: DataFrame, loan_facts: DataFrame,
                  queue: DataFrame) -> DataFrame:
    """29 rows (check_name, failures, passed) in the suite's order.

    ``tables`` maps each checked table name to its DataFrame; the credit
    checks run over the current rows of the loan model before its gate. Each
    table is scanned once for all of its unique, not_null and accepted
    checks; reference checks are anti joins and coverage uses the queue.
    """
    counted = [c for c in SUITE if c.test in ("unique", "not_null", "accepted")]
    parts = [_table_checks(tables[t], checks) for t, checks in _by_table(counted).items()]
    for c in checks_of("related"):
        orphans = tables[c.table].filter(F.col(c.column).isNotNull()).join(
            clean_loans.select(F.col("loan_id").alias("_k")).distinct(),
            F.col(c.column) == F.col("_k"), "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("failures"))
                     .select(F.lit(c.name).alias("check_name"), "failures"))
    gaps = queue_coverage(loan_facts, queue).agg(F.count(F.lit(1)).alias("failures"))
    parts.append(gaps.select(F.lit(checks_of("covered")[0].name).alias("check_name"), "failures"))
    order = F.create_map(*[x for i, c in enumerate(SUITE) for x in (F.lit(c.name), F.lit(i))])
    result = _long(parts).select(
        "check_name", F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"))
    return (result.withColumn("passed", F.col("failures") == 0)
            .orderBy(order[F.col("check_name")]))


def score_out_of_range(raw_surveys: DataFrame, clean_surveys: DataFrame) -> DataFrame:
    """Out-of-scale scores as delivered and after staging, with their row counts."""
    return out_of_scale_scores(raw_surveys).select(
        F.lit("nps_submissions").alias("check_table"), "nps_score", "occurrences").unionByName(
        out_of_scale_scores(clean_surveys).select(
            F.lit("clean_surveys").alias("check_table"), "nps_score", "occurrences"))


def orphan_loan_refs(clean_sales: DataFrame, clean_surveys: DataFrame,
                     clean_loans: DataFrame) -> DataFrame:
    """Sales and survey loan keys that match no valid loan, with their row counts."""
    return _long([
        orphan_refs(child, clean_loans).select(F.lit(name).alias("child_table"), "loan_id",
                                               "child_rows")
        for name, child in (("clean_sales", clean_sales), ("clean_surveys", clean_surveys))])


class QualityFailure(RuntimeError):
    """Raised after the full report is written when any check failed."""


def raise_on_failures(report: DataFrame) -> None:
    """Fail the run if any check failed; the report has one small row per check."""
    failed = [r["check_name"] for r in report.filter(~F.col("passed")).select("check_name").collect()]
    if failed:
        raise QualityFailure(f"{len(failed)} data checks failed: {', '.join(failed)}")
