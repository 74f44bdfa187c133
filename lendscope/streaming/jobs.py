"""Structured Streaming jobs over delivered credit rows and survey responses.

Every job keeps its progress in a checkpoint folder and writes to a stored
table, so a restart after a stop resumes without losing or repeating rows:

* survey ingest de-duplicates submission ids with Spark's streaming
  ``dropDuplicates`` state and appends to a file sink, whose commit log makes
  each batch land exactly once;
* the current credit state, the delinquency alerts and the running monthly
  NPS merge each micro-batch into a versioned table whose snapshot number is
  the batch id, so a batch replayed after a failure rewrites its own
  snapshot from the previous one and changes nothing twice; the alerts'
  state rows are a date-partitioned table where a batch rewrites only the
  dates it touches, and a replay merges to the same rows;
* the collections queue lands both streams and republishes the queue after
  every batch.

No watermark drops late rows: a row delivered late still changes the state
of its month or loan, as the reports require.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lendscope.operators import staging as S
from lendscope.operators import state as ST
from lendscope.operators.collections import collections_queue
from lendscope.operators.facts import loan_performance, survey_analysis
from lendscope.operators.portfolio import threshold_crossings
from lendscope.operators.surveys import nps_monthly_trend
from lendscope.schemas import CREDIT_SNAPSHOTS, NPS_SUBMISSIONS
from lendscope.sources.landing import land_credit_extract, merge_state_rows, read_credit_table
from lendscope.sources.store import VersionedTable, is_complete, list_children

STREAM_QUEUE_COLUMNS = ("loan_id", "snapshot_date", "collections_priority_score",
                        "recommended_action", "recovery_probability", "days_past_due",
                        "arrears_amount", "nps_category")


@dataclass(frozen=True)
class StreamRun:
    """Where one streaming job keeps its progress and its output."""

    checkpoint: str
    output: str


def read_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None):
    """A stream of Parquet files under ``path`` (a folder or a glob) with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(writer, once: bool):
    trigger = writer.trigger(availableNow=True) if once else writer
    query = trigger.start()
    if once:
        query.awaitTermination()
    return query


# ------------------------------------------------------------ survey ingest

def survey_ingest(surveys_stream: DataFrame, run: StreamRun, once: bool = True):
    """Clean and de-duplicate streaming responses into an append-only survey table."""
    cleaned = S.clean_surveys(surveys_stream)
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", run.checkpoint).option("path", run.output))
    return _run(writer, once)


# -------------------------------------------------------- credit state merge

def credit_state_stream(credit_stream: DataFrame, run: StreamRun, once: bool = True):
    """Keep the current state per loan up to date, batch by batch."""
    spark = credit_stream.sparkSession
    store = VersionedTable(spark, run.output, CREDIT_SNAPSHOTS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        ST.merge_into(store, batch, lambda b, cur: ST.credit_state(b, cur), version=batch_id + 1)

    writer = (credit_stream.writeStream.foreachBatch(merge)
              .option("checkpointLocation", run.checkpoint))
    return _run(writer, once)


# --------------------------------------------------------- delinquency alerts

def delinquency_alert_stream(credit_stream: DataFrame, run: StreamRun, once: bool = True):
    """Alert once per loan and threshold; late or restated rows correct earlier alerts.

    Each batch merges its rows into the stored state rows (latest version per
    loan and date, partitioned by date so only touched dates are rewritten),
    recomputes the crossings of the loans it touched from their state rows,
    and replaces those loans' alerts in a versioned alert table whose
    snapshot number is the batch id.
    """
    spark = credit_stream.sparkSession
    state_path = f"{run.output}/state_rows"
    alert_store = VersionedTable(spark, f"{run.output}/alerts")

    def merge(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        rows = batch.select(*CREDIT_SNAPSHOTS.fieldNames())
        state = merge_state_rows(spark, rows, state_path)
        touched = rows.select("loan_id").distinct()
        fresh = threshold_crossings(state.join(touched, "loan_id", "left_semi"))
        prev = alert_store.read(version - 1) if version > 1 else None
        kept = prev.join(touched, "loan_id", "left_anti") if prev is not None else None
        alerts = fresh if kept is None else kept.unionByName(fresh)
        alert_store.commit(alerts, version)

    writer = (credit_stream.writeStream.foreachBatch(merge)
              .option("checkpointLocation", run.checkpoint))
    return _run(writer, once)


# ----------------------------------------------------------- monthly NPS

def monthly_nps_stream(surveys_stream: DataFrame, run: StreamRun, once: bool = True):
    """Running monthly NPS: updated months replace their stored rows after each batch."""
    spark = surveys_stream.sparkSession
    store = VersionedTable(spark, run.output)
    monthly = nps_monthly_trend(S.clean_surveys(surveys_stream))

    def merge(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        prev = store.read(version - 1) if version > 1 else None
        merged = batch if prev is None else prev.join(batch.select("month"), "month",
                                                      "left_anti").unionByName(batch)
        store.commit(merged, version)

    writer = (monthly.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", run.checkpoint))
    return _run(writer, once)


# ------------------------------------------------------- collections queue

def collections_queue_stream(credit_stream: DataFrame, surveys_stream: DataFrame,
                             customers: DataFrame, sales: DataFrame, run: StreamRun,
                             once: bool = True):
    """Land both streams and republish the collections queue after every batch."""
    spark = credit_stream.sparkSession
    credit_path = f"{run.output}/credit"
    surveys_path = f"{run.output}/surveys"
    queue_store = VersionedTable(spark, f"{run.output}/queue")
    # Both streams' batch callbacks run in this process. One lands and publishes at a time, so that
    # no publish reads files that are being replaced and snapshot numbers don't collide.
    publishing = threading.Lock()

    def surveys_landed() -> bool:
        return any(n.startswith("batch=") for n in list_children(spark, surveys_path))

    def publish() -> None:
        if not is_complete(spark, credit_path):
            return
        credit = read_credit_table(spark, credit_path)
        if surveys_landed():
            raw_surveys = (spark.read.parquet(surveys_path)
                           .select(*NPS_SUBMISSIONS.fieldNames()))
        else:
            raw_surveys = spark.createDataFrame([], NPS_SUBMISSIONS)
        latest = S.as_date_column(None, credit)
        loans = S.clean_loans(credit, latest)
        facts = loan_performance(loans, S.clean_sales(sales), S.clean_customers(customers, latest))
        queue = collections_queue(facts, survey_analysis(S.clean_surveys(raw_surveys), facts))
        queue_store.commit(queue.select(*STREAM_QUEUE_COLUMNS))

    def on_credit(batch: DataFrame, batch_id: int) -> None:
        with publishing:
            land_credit_extract(spark, batch, credit_path, f"{run.output}/quarantine")
            publish()

    def on_surveys(batch: DataFrame, batch_id: int) -> None:
        with publishing:
            batch.write.mode("overwrite").parquet(f"{surveys_path}/batch={batch_id}")
            publish()

    q1 = _run(credit_stream.writeStream.foreachBatch(on_credit)
              .option("checkpointLocation", f"{run.checkpoint}/credit"), once)
    q2 = _run(surveys_stream.writeStream.foreachBatch(on_surveys)
              .option("checkpointLocation", f"{run.checkpoint}/surveys"), once)
    return q1, q2, queue_store
