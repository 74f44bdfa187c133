"""Landing raw deliveries as typed tables.

``land_credit_extract`` stores the month-end credit extract partitioned by
snapshot date, one copy of each delivered row, with rows lacking a loan key
or a date set aside in a quarantine table. Landing is a merge: each date the
batch touches is rewritten as the distinct union of what was stored and what
arrived, through a staging copy and dynamic partition overwrite. Landing the
same rows again, or rerunning after a stop, therefore gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.schemas import CREDIT_SNAPSHOTS
from lendscope.sources.store import is_complete, mark_complete, remove_own


def split_credit_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable distinct rows, quarantined rows with a NULL loan_id or date)."""
    typed = batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                           for f in CREDIT_SNAPSHOTS.fields])
    missing = F.col("loan_id").isNull() | F.col("date").isNull()
    good = typed.filter(~missing).distinct()
    bad = typed.filter(missing).withColumn(
        "reason", F.when(F.col("loan_id").isNull(), "missing_loan_id").otherwise("missing_date"))
    return good, bad


def write_by_date(rows: DataFrame, table_path: str, column: str = "date") -> None:
    """Write each date of ``rows`` anew; other dates stay.

    Rows are first dealt by date into files of even size: one task doesn't write a small file for
    every date, and a very large date is split over several.
    """
    (rows.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(table_path))


def _replace_dates(merged: DataFrame, table_path: str) -> None:
    """Write merged rows by date, through a copy if they come in part from the table itself."""
    spark = merged.sparkSession
    if is_complete(spark, table_path):
        staging = f"{table_path.rstrip('/')}/_staging_{uuid.uuid4().hex}"
        merged.write.mode("overwrite").parquet(staging)
        write_by_date(spark.read.parquet(staging), table_path)
        remove_own(spark, staging)
    else:
        write_by_date(merged, table_path)
    mark_complete(spark, table_path)


def land_credit_extract(spark: SparkSession, batch: DataFrame, table_path: str,
                        quarantine_path: str) -> DataFrame:
    """Merge one delivered batch into the stored extract and return the stored table."""
    good, bad = split_credit_batch(batch)
    if is_complete(spark, quarantine_path):  # a batch delivered again adds nothing
        bad = bad.subtract(spark.read.schema(bad.schema).parquet(quarantine_path))
    bad.distinct().write.mode("append").parquet(quarantine_path)
    merged = good
    if is_complete(spark, table_path):
        stored = spark.read.schema(CREDIT_SNAPSHOTS).parquet(table_path)
        touched = good.select("date").distinct()
        merged = stored.join(touched, "date", "left_semi").select(*good.columns).unionByName(good)
    _replace_dates(merged.distinct(), table_path)
    return read_credit_table(spark, table_path)


def merge_state_rows(spark: SparkSession, batch: DataFrame, table_path: str) -> DataFrame:
    """Merge credit rows into a date-partitioned table of state rows and return the table.

    State rows are, per (loan_id, date), the distinct rows with the latest
    extracted_at. Only the dates present in the batch are rewritten, each as
    the state rows of what was stored plus what arrived, so the cost of a
    batch follows the dates it touches, not the length of the history.
    Merging the same rows again changes nothing.
    """
    from lendscope.operators.versions import latest_version_rows

    rows = batch.select(*CREDIT_SNAPSHOTS.fieldNames()).filter(
        F.col("loan_id").isNotNull() & F.col("date").isNotNull())
    merged = rows
    if is_complete(spark, table_path):
        stored = spark.read.schema(CREDIT_SNAPSHOTS).parquet(table_path)
        touched = rows.select("date").distinct()
        merged = stored.join(touched, "date", "left_semi").select(*rows.columns).unionByName(rows)
    _replace_dates(latest_version_rows(merged, ["loan_id", "date"], "extracted_at"), table_path)
    return read_credit_table(spark, table_path)


def read_credit_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed extract with its columns in delivery order."""
    return spark.read.parquet(table_path).select(*CREDIT_SNAPSHOTS.fieldNames())


# -------------------------------------------------------------------- CSV

def read_survey_csv(spark: SparkSession, path: str) -> DataFrame:
    """A survey CSV export read in its true field order (submission time third, loan key fourth).

    The header's names are ignored in favour of the declared order; a line
    that stops after 13 fields gets a NULL preferred channel. Columns come out
    in the order of the survey input table, with no received time.
    """
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    from lendscope.sources.survey_export import EXPORT_FIELD_ORDER

    schema = StructType([StructField(n, IntegerType() if n == "nps_score" else StringType())
                         for n in EXPORT_FIELD_ORDER])
    raw = spark.read.csv(path, header=True, schema=schema, mode="PERMISSIVE", escape='"',
                         enforceSchema=True)
    from lendscope.schemas import SURVEY_ANSWER_FIELDS

    return raw.select(*SURVEY_ANSWER_FIELDS)
