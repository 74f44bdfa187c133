"""Streaming jobs reach the batch result over several micro-batches and survive restarts."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from lendscope.operators import staging as S
from lendscope.operators import state as ST
from lendscope.operators.portfolio import threshold_crossings
from lendscope.operators.surveys import nps_monthly_trend
from lendscope.plans.build import Build
from lendscope.schemas import CREDIT_SNAPSHOTS, NPS_SUBMISSIONS
from lendscope.sources.store import VersionedTable
from lendscope.sources.tables import RawTables, read_raw
from lendscope.streaming import jobs as SJ


def split_into_files(df, order_col, folder, parts=3):
    """Write ``df`` as ``parts`` Parquet files in arrival order, one folder per delivery."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        (ranked.filter(F.col("_part") == p).drop("_part").coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/delivery={p}"))
    return f"{folder}/delivery=*/*.parquet"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple(map(str, t)))


def test_survey_ingest_over_batches_and_restart(spark, sf001, scratch):
    raw = read_raw(spark, sf001, "nps_submissions")
    # Deliver every row twice: re-exports must not create duplicates.
    glob = split_into_files(raw.unionByName(raw), "received_at", f"{scratch}/in")
    run = SJ.StreamRun(f"{scratch}/ck", f"{scratch}/out")
    stream = SJ.read_stream(spark, glob, NPS_SUBMISSIONS, files_per_batch=1)
    SJ.survey_ingest(stream, run)
    SJ.survey_ingest(SJ.read_stream(spark, glob, NPS_SUBMISSIONS, files_per_batch=1), run)
    got = spark.read.parquet(run.output).select(*S.CLEAN_SURVEY_COLUMNS)
    assert got.count() == got.select("submission_id").distinct().count()
    assert rows(got) == rows(S.clean_surveys(raw))


def test_credit_state_and_alerts_streams(spark, sf001, scratch):
    raw = read_raw(spark, sf001, "credit_snapshots")
    glob = split_into_files(raw, "extracted_at", f"{scratch}/in")
    run = SJ.StreamRun(f"{scratch}/ck_state", f"{scratch}/state")
    SJ.credit_state_stream(SJ.read_stream(spark, glob, CREDIT_SNAPSHOTS, 1), run)
    got = VersionedTable(spark, run.output, CREDIT_SNAPSHOTS).read()
    assert rows(got) == rows(ST.credit_state(raw))
    alerts = SJ.StreamRun(f"{scratch}/ck_alerts", f"{scratch}/alerts")
    SJ.delinquency_alert_stream(SJ.read_stream(spark, glob, CREDIT_SNAPSHOTS, 1), alerts)
    got_alerts = VersionedTable(spark, f"{alerts.output}/alerts").read()
    want = threshold_crossings(S.credit_state_rows(raw))
    assert rows(got_alerts.select(*want.columns)) == rows(want)


def test_monthly_nps_stream(spark, sf001, scratch):
    raw = read_raw(spark, sf001, "nps_submissions")
    glob = split_into_files(raw, "received_at", f"{scratch}/in")
    run = SJ.StreamRun(f"{scratch}/ck", f"{scratch}/out")
    SJ.monthly_nps_stream(SJ.read_stream(spark, glob, NPS_SUBMISSIONS, 1), run)
    got = VersionedTable(spark, run.output).read()
    want = nps_monthly_trend(S.clean_surveys(raw))
    assert rows(got.select(*want.columns)) == rows(want)


def test_collections_queue_over_batches_and_restart(spark, sf001, scratch):
    raw = RawTables.load(spark, sf001)
    credit = split_into_files(raw.credit, "extracted_at", f"{scratch}/credit")
    surveys = split_into_files(raw.surveys, "received_at", f"{scratch}/surveys")
    run = SJ.StreamRun(f"{scratch}/ck", f"{scratch}/out")
    for _ in range(2):  # the second start finds nothing new and changes nothing
        *_, queue = SJ.collections_queue_stream(
            SJ.read_stream(spark, credit, CREDIT_SNAPSHOTS, 1), SJ.read_stream(spark, surveys, NPS_SUBMISSIONS, 1),
            raw.customers, raw.sales, run)
        assert queue.latest_version() == 6  # one publish per delivery
    want = Build(raw).queue
    assert rows(queue.read()) == rows(want.select(*queue.read().columns))
