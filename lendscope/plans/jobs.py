"""Jobs: one function per published output, each taking (spark, source_dir).

A job reads the raw tables under ``source_dir``, plans its output with the
operators of this package and returns the DataFrame. Jobs that store their
result take an output location and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import approx as AP
from lendscope.operators import collections as C
from lendscope.operators import distribution as DS
from lendscope.operators import forecast as FC
from lendscope.operators import graph as G
from lendscope.operators import matching as MT
from lendscope.operators import models as MD
from lendscope.operators import movements as MV
from lendscope.operators import outlook as OL
from lendscope.operators import patterns as PT
from lendscope.operators import portfolio as PF
from lendscope.operators import quality as Q
from lendscope.operators import reports as RP
from lendscope.operators import sales as SL
from lendscope.operators import staging as S
from lendscope.operators import state as ST
from lendscope.operators import surveys as SV
from lendscope.operators import text as TX
from lendscope.plans import history as H
from lendscope.plans import refresh as R
from lendscope.plans.build import Build
from lendscope.schemas import CREDIT_SNAPSHOTS, CUSTOMER_RECORDS, RAW_TABLES
from lendscope.sources.landing import land_credit_extract
from lendscope.sources.store import VersionedTable, fresh_location, kept_once, publish_table, publish_view
from lendscope.sources.survey_export import load_survey_export
from lendscope.sources.tables import read_raw
from lendscope.streaming import jobs as SJ


def _build(spark: SparkSession, source_dir: str, materialize: bool = False) -> Build:
    return Build.from_source(spark, source_dir, materialize=materialize)


def _shared_facts_build(spark: SparkSession, source_dir: str) -> Build:
    """A build whose loan fact is checkpointed, for outputs that read it twice
    (directly and through the survey fact)."""
    return _build(spark, source_dir, materialize=True)


def _store(df: DataFrame, name: str, output: str | None) -> DataFrame:
    """``df`` stored at ``output``, replaced in full, or in a new folder for this run."""
    return publish_table(df, output or fresh_location(df.sparkSession, name))


# ------------------------------------------------------------------ staging

def clean_customers_job(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """Current demographics per loan, ages counted to ``as_of`` or the latest snapshot date."""
    return Build.from_source(spark, source_dir, as_of=as_of).customers


def clean_loans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid loans at the latest snapshot date."""
    return _build(spark, source_dir).loans


def clean_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned sales with markup, brand and price tier."""
    return _build(spark, source_dir).sales


def clean_surveys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scored, repaired and de-duplicated survey responses."""
    return _build(spark, source_dir).surveys


def rejected_loans_job(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Current credit rows rejected by the loan quality gate, with the first reason, stored as a quarantine table."""
    return _store(_build(spark, source_dir).rejected, "rejected_loans", output)


def classify_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """NPS category of every delivered survey row, unscored rows included."""
    raw = read_raw(spark, source_dir, "nps_submissions")
    return S.classify_scores(raw.select("submission_id", "nps_score"))


# -------------------------------------------------------------------- facts

def loan_performance_job(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """The loan fact table at the latest snapshot date, stored."""
    return _store(_build(spark, source_dir).loan_facts, "loan_performance", output)


def survey_analysis_job(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """The survey fact table, stored."""
    return _store(_build(spark, source_dir).survey_facts, "survey_analysis", output)


# ------------------------------------------------------------------ reports

def collections_queue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open overdue loans ranked for collections, also published as the view collections_queue."""
    return publish_view(_shared_facts_build(spark, source_dir).queue, "collections_queue")


def collections_queue_latest_survey_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The collections queue with each loan's most recent survey only."""
    return _shared_facts_build(spark, source_dir).queue_latest_survey


def distinct_queue_loans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct loans in the collections queue."""
    return C.distinct_queue_loans(_shared_facts_build(spark, source_dir).queue)


def top_priority_loans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Today's call list: the 100 most urgent collections cases."""
    return C.top_priority_loans(_shared_facts_build(spark, source_dir).queue_latest_survey, 100)


def satisfaction_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Satisfaction versus repayment by NPS category, segment and product-price group, also
    published as the view satisfaction_report."""
    return publish_view(_build(spark, source_dir).report, "satisfaction_report")


def summary_by_nps_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All twelve measures per NPS category."""
    return RP.summary_by_nps_category(_build(spark, source_dir).survey_facts)


def summary_by_segment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures per customer segment."""
    return RP.summary_by_segment(_build(spark, source_dir).survey_facts)


def summary_by_product_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures per brand and price tier with at least three responses."""
    return RP.summary_by_product(_build(spark, source_dir).survey_facts, 3)


def summary_by_demographics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures per age group and income bracket."""
    return RP.summary_by_demographics(_build(spark, source_dir).survey_facts)


# ------------------------------------------------------------------ quality

def quality_suite_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 29 data checks with their failure counts."""
    return _shared_facts_build(spark, source_dir).quality


def duplicate_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every repeated key value of the tables declared unique."""
    return Q.duplicate_keys(_build(spark, source_dir).checked_tables)


def null_required_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every required column."""
    return Q.null_required_values(_build(spark, source_dir).checked_tables)


def score_out_of_range_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survey scores outside 0-10, as delivered and after staging."""
    b = _build(spark, source_dir)
    return Q.score_out_of_range(b.raw.surveys, b.surveys)


def orphan_loan_refs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and survey loan keys missing from the valid loans."""
    b = _build(spark, source_dir)
    return Q.orphan_loan_refs(b.sales, b.surveys, b.loans)


def queue_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open delinquent loans missing from the collections queue."""
    b = _shared_facts_build(spark, source_dir)
    return Q.queue_coverage(b.loan_facts, b.queue)


# ---------------------------------------------------------- credit history

def portfolio_by_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Portfolio size, balance, arrears and PAR30 per month-end."""
    return PF.portfolio_by_snapshot(_build(spark, source_dir).state_rows)


def delinquency_roll_rates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-to-month bucket transitions."""
    b = _build(spark, source_dir)
    return PF.delinquency_roll_rates(b.raw.credit, b.state_rows)


def vintage_delinquency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delinquency by sale-month cohort and months on book."""
    return PF.vintage_delinquency(_build(spark, source_dir).state_rows)


def delinquency_threshold_crossings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """First snapshot past 30, 60 and 90 days for each loan."""
    return PF.threshold_crossings(_build(spark, source_dir).state_rows)


def extract_timeliness_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late, restated and repeated credit rows per snapshot date."""
    return PF.extract_timeliness(read_raw(spark, source_dir, "credit_snapshots"))


def restated_snapshots_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit positions restated after first delivery."""
    return PF.restated_snapshots(read_raw(spark, source_dir, "credit_snapshots"))


def arrears_concentration_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of arrears held by the worst 1% and 10% of loan rows."""
    return DS.arrears_concentration(_build(spark, source_dir).loans)


def collection_efficiency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cash received against instalments that fell due, per month and bucket."""
    b = _build(spark, source_dir)
    return MV.collection_efficiency(b.raw.credit, b.state_rows)


def delinquency_episodes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each loan's separate spells of being overdue and how they ended."""
    b = _build(spark, source_dir)
    return MV.delinquency_episodes(b.raw.credit, b.state_rows)


def portfolio_bridge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's change in outstanding balance by cause."""
    b = _build(spark, source_dir)
    return MV.portfolio_bridge(b.raw.credit, b.state_rows)


def loss_provision_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provision for expected credit losses per delinquency bucket."""
    return MV.loss_provision(_build(spark, source_dir).state_rows)


def recovery_outlook_backtest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The queue's recovery outlook against what overdue loans paid by the next month-end."""
    b = _build(spark, source_dir)
    return OL.recovery_outlook_backtest(b.raw.credit, b.state_rows, b.surveys)


def delinquency_paths_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Courses through the delinquency buckets that at least 1% of the loans take."""
    return PT.delinquency_paths(_build(spark, source_dir).state_rows)


def cash_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Instalments due in each of the next 52 weeks and what will probably be collected."""
    b = _build(spark, source_dir)
    return FC.cash_forecast(b.loans, kept_once(MV.collection_efficiency(b.raw.credit, b.state_rows)))


def time_to_default_curve_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of loans still free of default after each month on book."""
    return OL.time_to_default_curve(_build(spark, source_dir).state_rows)


def ledger_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Financed sales without an account, accounts without a sale, and differing prices."""
    b = _build(spark, source_dir)
    return MV.ledger_reconciliation(b.sales, ST.credit_state(b.raw.credit))


def cure_rate_by_bucket_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of delinquent loans in each bucket that are current a month later."""
    b = _build(spark, source_dir)
    return PF.cure_rate_by_bucket(PF.delinquency_roll_rates(b.raw.credit, b.state_rows))


def payment_curve_by_vintage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean payment completion by sale-month cohort and months on book."""
    return PF.payment_curve_by_vintage(_build(spark, source_dir).state_rows)


def roll_rate_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six-month projection of loans per delinquency bucket."""
    return FC.roll_rate_forecast(read_raw(spark, source_dir, "credit_snapshots"))


def survey_loan_state_asof_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each response with its loan's state at the last snapshot before it."""
    b = _build(spark, source_dir)
    return ST.state_as_of(b.surveys, b.state_rows)


# ---------------------------------------------------------------- sales

def first_payment_default_by_seller_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-payment-default share of each seller's financed loans."""
    b = _build(spark, source_dir)
    return SL.first_payment_default_by_seller(b.sales, b.raw.credit)


def seller_default_alarm_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alarms for sellers whose new loans default more often than usual."""
    b = _build(spark, source_dir)
    return SL.seller_default_alarm(b.sales, b.raw.credit)


def seller_scorecard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-seller volume, returns, markup and delinquency."""
    b = _build(spark, source_dir)
    return SL.seller_scorecard(b.sales, b.loan_facts)


def product_risk_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan performance by brand, price tier and loan term."""
    return SL.product_risk_matrix(_build(spark, source_dir).loan_facts_wide)


def return_rates_by_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rate and days to return per handset model."""
    return SL.return_rates_by_model(_build(spark, source_dir).sales)


def markup_by_term_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Financing markup statistics per loan term."""
    return SL.markup_by_term(_build(spark, source_dir).sales)


def collections_workload_by_action_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Queue rows, loans, arrears and priority per recommended action."""
    return C.workload_by_action(_shared_facts_build(spark, source_dir).queue_latest_survey)


# -------------------------------------------------------------- surveys

def nps_monthly_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net promoter score per month of submission."""
    return SV.nps_monthly_trend(_build(spark, source_dir).surveys)


def nps_by_delinquency_bucket_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net promoter score by the lateness of the respondent's loan."""
    return SV.nps_by_delinquency_bucket(_build(spark, source_dir).survey_facts)


def channel_preference_by_segment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preferred contact channel shares per customer segment."""
    return SV.channel_preference_by_segment(_build(spark, source_dir).survey_facts)


def repeat_respondents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Respondents who answered more than once."""
    return SV.repeat_respondents(_build(spark, source_dir).surveys)


def double_submissions_job(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Answers submitted twice under different submission ids, stored for review."""
    return _store(SV.double_submissions(read_raw(spark, source_dir, "nps_submissions")),
                  "double_submissions", output)


def survey_coverage_by_bucket_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans per delinquency bucket with any survey feedback."""
    b = _build(spark, source_dir)
    return SV.survey_coverage_by_bucket(b.loan_facts, b.surveys)


def demographic_loan_risk_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan delinquency and affordability by age group and income bracket."""
    return SV.demographic_loan_risk(_build(spark, source_dir).loan_facts)


def app_usage_vs_repayment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repayment and satisfaction by app usage and issue count."""
    return SV.app_usage_vs_repayment(_build(spark, source_dir).survey_facts)


def satisfaction_correlation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How strongly survey scores go together with repayment."""
    return DS.satisfaction_correlation(_build(spark, source_dir).survey_facts)


def answer_combinations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survey answers that occur together in at least 5% of the responses."""
    return PT.answer_combinations(_build(spark, source_dir).surveys)


def survey_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current and legacy surveys as one stored table; unreadable export lines go to a quarantine."""
    run = fresh_location(spark, "survey_history")
    export = load_survey_export(read_raw(spark, source_dir, "survey_export_lines"), f"{run}/export", f"{run}/quarantine")
    return publish_table(S.survey_history(read_raw(spark, source_dir, "nps_submissions"), export), f"{run}/table")


def household_links_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans grouped into households through shared survey respondents."""
    return G.household_links(_build(spark, source_dir).surveys)


# ------------------------------------------------------------- free text

def reason_word_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 most frequent reason words per NPS category."""
    return TX.reason_word_counts(_build(spark, source_dir).surveys, 50)


def reason_topics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Topics learned from the free-text reasons, with their words and share per NPS category."""
    return TX.reason_topics(_build(spark, source_dir).surveys)


def reason_topic_mentions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often the words of each listed topic are mentioned per NPS category."""
    return TX.reason_topic_mentions(_build(spark, source_dir).surveys)


def survey_review_sample_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A seeded sample of 200 usable reasons per NPS category for review."""
    return TX.survey_review_sample(_build(spark, source_dir).surveys, 200, seed=7)


# ----------------------------------------------------------- approximate

def approx_respondents_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct respondents per month."""
    return AP.approx_respondents_by_month(_build(spark, source_dir).surveys)


def respondents_in_any_period_job(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Estimated distinct respondents of every span of months, from stored monthly summaries."""
    sketches = AP.monthly_respondent_sketches(_build(spark, source_dir).surveys)
    return AP.respondents_in_any_period(_store(sketches, "respondent_sketches", output))


def approx_dpd_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate days-past-due percentiles per risk category."""
    return AP.approx_dpd_quantiles(_build(spark, source_dir).loan_facts)


def approx_top_sellers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers with at least 1% of financed sales, from heavy-hitter summaries."""
    return AP.approx_top_sellers(_build(spark, source_dir).sales)


# ------------------------------------------------- stored and merged outputs

def load_credit_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the credit extract as a typed, de-duplicated table partitioned by date."""
    run = fresh_location(spark, "load_credit_extract")
    return land_credit_extract(spark, read_raw(spark, source_dir, "credit_snapshots"),
                               f"{run}/table", f"{run}/quarantine")


def load_survey_export_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the legacy survey CSV export into typed survey rows."""
    run = fresh_location(spark, "load_survey_export")
    return load_survey_export(read_raw(spark, source_dir, "survey_export_lines"),
                              f"{run}/table", f"{run}/quarantine")


def credit_state_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the credit extract into a stored current-state table and return it."""
    store = VersionedTable(spark, fresh_location(spark, "credit_state"), CREDIT_SNAPSHOTS)
    ST.merge_into(store, read_raw(spark, source_dir, "credit_snapshots"),
                  lambda batch, current: ST.credit_state(batch, current))
    return store.read()


def customer_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge customer record versions into a stored current-customer table and return it."""
    store = VersionedTable(spark, fresh_location(spark, "customer_state"), CUSTOMER_RECORDS)
    ST.merge_into(store, read_raw(spark, source_dir, "customer_records"),
                  lambda batch, current: ST.customer_state(batch, current))
    return store.read()


def customer_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge customer records into a stored history and return each version's period of validity."""
    store = VersionedTable(spark, fresh_location(spark, "customer_history"), CUSTOMER_RECORDS)
    ST.merge_into(store, read_raw(spark, source_dir, "customer_records"), ST.customer_versions)
    return ST.customer_history(store.read())


def credit_state_as_known_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the credit extract into a stored history and return when each version was the latest known."""
    store = VersionedTable(spark, fresh_location(spark, "credit_versions"), CREDIT_SNAPSHOTS)
    ST.merge_into(store, read_raw(spark, source_dir, "credit_snapshots"), ST.credit_versions)
    return ST.credit_state_as_known(store.read())


def loan_performance_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loan fact of every snapshot date, stored partitioned by date."""
    build = _build(spark, source_dir)
    return H.write_history(H.loan_performance_history(build), fresh_location(spark, "loan_performance_history"),
                           extract=build.raw.credit)


def nightly_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild every output in dependency order and report row counts.

    Failed data checks are reported in the stored quality table rather than
    raised, so the counts of a run over data with known defects still return.
    """
    return R.nightly_refresh(spark, source_dir, fresh_location(spark, "nightly_refresh"),
                             fail_on_checks=False)


# -------------------------------------------------------------- streaming

def _stream_run(spark: SparkSession, name: str) -> SJ.StreamRun:
    root = fresh_location(spark, name)
    return SJ.StreamRun(checkpoint=f"{root}/checkpoint", output=f"{root}/output")


def _table_stream(spark: SparkSession, source_dir: str, name: str):
    return SJ.read_stream(spark, f"{source_dir.rstrip('/')}/{name}*.parquet", RAW_TABLES[name])


def stream_survey_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream survey responses into a cleaned, de-duplicated survey table."""
    run = _stream_run(spark, "stream_survey_ingest")
    SJ.survey_ingest(_table_stream(spark, source_dir, "nps_submissions"), run)
    return spark.read.parquet(run.output).select(*S.CLEAN_SURVEY_COLUMNS)


def stream_credit_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the credit extract into the current credit state per loan."""
    run = _stream_run(spark, "stream_credit_state")
    SJ.credit_state_stream(_table_stream(spark, source_dir, "credit_snapshots"), run)
    return VersionedTable(spark, run.output, CREDIT_SNAPSHOTS).read()


def stream_delinquency_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the credit extract into one alert per loan and days-past-due threshold."""
    run = _stream_run(spark, "stream_delinquency_alerts")
    SJ.delinquency_alert_stream(_table_stream(spark, source_dir, "credit_snapshots"), run)
    return VersionedTable(spark, f"{run.output}/alerts").read().select(
        "loan_id", "threshold", "first_date", "days_past_due_then")


def stream_monthly_nps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream survey responses into a running monthly net promoter score."""
    run = _stream_run(spark, "stream_monthly_nps")
    SJ.monthly_nps_stream(_table_stream(spark, source_dir, "nps_submissions"), run)
    return VersionedTable(spark, run.output).read().select(
        "month", "responses", "promoters", "passives", "detractors", "nps", "avg_score")


def stream_collections_queue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream credit rows and survey responses and keep the collections queue published."""
    run = _stream_run(spark, "stream_collections_queue")
    _, _, queue = SJ.collections_queue_stream(
        _table_stream(spark, source_dir, "credit_snapshots"),
        _table_stream(spark, source_dir, "nps_submissions"),
        read_raw(spark, source_dir, "customer_records"),
        read_raw(spark, source_dir, "device_sales"), run)
    return queue.read().orderBy(F.desc("collections_priority_score"), F.asc("loan_id"))


# ---------------------------------------------------------------- models

def delinquency_risk_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score open loans for > 30 days past due three months on; model trained to 2024-12-31."""
    b = _build(spark, source_dir)
    root = fresh_location(spark, "delinquency_risk_model")
    _, scores = MD.delinquency_risk_model(b.raw.credit, b.sales, b.customer_periods,
                                          cutoff="2024-12-31", model_path=f"{root}/model")
    return publish_table(scores, f"{root}/scores")


def cure_propensity_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score overdue loans for being current at the next month-end."""
    b = _build(spark, source_dir)
    root = fresh_location(spark, "cure_propensity_model")
    _, scores = MD.cure_propensity_model(b.raw.credit, b.sales, b.customer_periods, b.surveys,
                                         cutoff="2024-12-31", model_path=f"{root}/model")
    return publish_table(scores, f"{root}/scores")


def return_effect_matched_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each returned loan beside a kept one that was as likely to be returned, and their gap in repayment."""
    return MT.return_effect_matched(_build(spark, source_dir).loan_facts)


def detractor_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every scored survey response for being a detractor."""
    _, scores, _ = MD.detractor_model(_build(spark, source_dir).survey_facts)
    return scores


def customer_clusters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment loans at the latest date by repayment behaviour, price and demographics."""
    b = _build(spark, source_dir)
    return MD.customer_clusters(b.raw.credit, b.sales, b.customer_periods)
