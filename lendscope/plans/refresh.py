"""The nightly refresh: rebuild every model from the raw tables, then check them.

Each output is stored under one run folder in dependency order: the landed
extract and parsed survey export, the four staging models, the two fact
tables, the collections queue, the satisfaction report and last the quality
report; rejected credit rows go to a quarantine table and double survey
submissions to a review table beside them. A step whose output is already
complete (Spark's _SUCCESS marker) is not run again, so a refresh restarted
after a stop resumes where it stopped and finishes with the same outputs. Downstream steps read the stored upstream
tables, which also cuts each step's lineage at the step before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lendscope.operators import quality as Q
from lendscope.operators.surveys import double_submissions
from lendscope.plans.build import Build
from lendscope.sources.landing import land_credit_extract, read_credit_table
from lendscope.sources.store import is_complete
from lendscope.sources.survey_export import PARSED_COLUMNS, load_survey_export
from lendscope.sources.tables import RawTables, read_raw

OUTPUT_ORDER = (
    "load_credit_extract", "load_survey_export", "clean_customers", "clean_loans", "clean_sales",
    "clean_surveys", "loan_performance", "survey_analysis", "collections_queue",
    "satisfaction_report", "quality_suite",
)
COUNTS_SCHEMA = StructType([StructField("output_name", StringType(), False),
                            StructField("row_count", LongType(), False)])


def _stored(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, building and writing it first unless already complete."""
    if not is_complete(spark, path):
        df = build()
        df.write.mode("overwrite").parquet(path)
        columns = df.columns
    else:
        columns = None
    stored = spark.read.parquet(path)
    return stored.select(*columns) if columns else stored


def nightly_refresh(spark: SparkSession, source_dir: str, run_dir: str, snapshot_date=None,
                    fail_on_checks: bool = True) -> DataFrame:
    """Rebuild all outputs under ``run_dir`` and return (output_name, row_count) per output.

    With ``fail_on_checks`` a failed data check raises ``QualityFailure``
    after every output, the quality report included, has been stored.
    """
    run = run_dir.rstrip("/")
    out: dict[str, DataFrame] = {}

    credit_path = f"{run}/load_credit_extract"
    if not is_complete(spark, credit_path):
        land_credit_extract(spark, read_raw(spark, source_dir, "credit_snapshots"), credit_path,
                            f"{run}/quarantine/credit_snapshots")
    out["load_credit_extract"] = read_credit_table(spark, credit_path)

    export_path = f"{run}/load_survey_export"
    if not is_complete(spark, export_path):
        load_survey_export(read_raw(spark, source_dir, "survey_export_lines"), export_path,
                           f"{run}/quarantine/survey_export_lines")
    out["load_survey_export"] = spark.read.parquet(export_path).select(*PARSED_COLUMNS)

    raw = RawTables.load(spark, source_dir)
    b = Build(RawTables(out["load_credit_extract"], raw.customers, raw.sales, raw.surveys),
              snapshot_date=snapshot_date)
    # Each model below is stored, then replaces its plan in the build, so the
    # models after it read the stored table.
    for name, attr in (("clean_customers", "customers"), ("clean_loans", "loans"),
                       ("clean_sales", "sales"), ("clean_surveys", "surveys"),
                       ("loan_performance", "loan_facts"), ("survey_analysis", "survey_facts"),
                       ("collections_queue", "queue"), ("satisfaction_report", "report"),
                       ("quality_suite", "quality")):
        stored = _stored(spark, f"{run}/{name}", lambda a=attr: getattr(b, a))
        setattr(b, attr, stored)
        out[name] = stored

    # Side outputs for review: rejected credit rows and double survey submissions.
    _stored(spark, f"{run}/quarantine/rejected_loans", lambda: b.rejected)
    _stored(spark, f"{run}/review/double_submissions",
            lambda: double_submissions(read_raw(spark, source_dir, "nps_submissions")))

    counts = [(name, int(out[name].count())) for name in OUTPUT_ORDER]
    if fail_on_checks:
        Q.raise_on_failures(out["quality_suite"])
    return spark.createDataFrame(counts, COUNTS_SCHEMA)
