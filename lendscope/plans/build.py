"""Build the models from raw tables in dependency order.

``Build`` holds the lazily planned DataFrames of one run: staging models, the
two facts and the reports. Nothing is executed until a caller acts on one of
them, and each model is defined once, so every job that needs the loan fact
gets the same plan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import collections as C
from lendscope.operators import facts as FT
from lendscope.operators import quality as Q
from lendscope.operators import reports as RP
from lendscope.operators import staging as S
from lendscope.operators import state as ST
from lendscope.sources.store import kept_once
from lendscope.sources.tables import RawTables


@dataclass
class Build:
    """All models of one build over one set of raw tables.

    ``snapshot_date`` and ``as_of`` (the date ages are counted to) both default
    to the latest date in the credit extract, its reporting date, so a rebuild
    of the same data gives the same result on any day, and the loan fact of an
    older snapshot uses the same current customers as the latest one.
    """

    raw: RawTables
    snapshot_date: object = None
    as_of: object = None
    rate_check: str = "amount"
    promoter_min: int = 9
    passive_min: int = 7
    materialize: bool = False

    @classmethod
    def from_source(cls, spark: SparkSession, source_dir: str, **params) -> "Build":
        return cls(RawTables.load(spark, source_dir), **params)

    def _date(self, given):
        """The given date or the extract's latest one, which a build that stores its steps looks up once."""
        return S.as_date_column(given or self._latest, self.raw.credit)

    @cached_property
    def _latest(self):
        return self.raw.credit.select(F.max("date")).first()[0] if self.materialize else None

    @cached_property
    def snapshot(self):
        return self._date(self.snapshot_date)

    @cached_property
    def customers(self) -> DataFrame:
        return S.clean_customers(self.raw.customers, self._date(self.as_of))

    @cached_property
    def customer_periods(self) -> DataFrame:
        """Every customer version with the period in which it held."""
        return ST.customer_history(ST.customer_versions(self.raw.customers))

    @cached_property
    def current_credit(self) -> DataFrame:
        """Credit rows of the snapshot date, latest version per loan, before the gate."""
        rows = S.current_credit_rows(self.raw.credit, self.snapshot)
        return kept_once(rows) if self.materialize else rows

    @cached_property
    def _gated(self) -> tuple[DataFrame, DataFrame]:
        return S.gate_loans(self.current_credit, self.rate_check)

    @cached_property
    def loans(self) -> DataFrame:
        return S.shape_loans(self._gated[0])

    @cached_property
    def rejected(self) -> DataFrame:
        return self._gated[1]

    @cached_property
    def sales(self) -> DataFrame:
        return S.clean_sales(self.raw.sales)

    @cached_property
    def surveys(self) -> DataFrame:
        return S.clean_surveys(self.raw.surveys, self.promoter_min, self.passive_min)

    @cached_property
    def loan_facts_wide(self) -> DataFrame:
        """The loan fact with loan_term. With ``materialize`` it is computed once and
        checkpointed into the cluster's checkpoint folder, because the survey fact
        and the collections queue both read it and Spark would otherwise build it
        twice (each branch prunes it to other columns, so no shuffle is reused).
        Without a checkpoint folder in the session the plan is used as it is."""
        wide = FT.loan_performance_wide(self.loans, self.sales, self.customers)
        return kept_once(wide) if self.materialize else wide

    @cached_property
    def state_rows(self) -> DataFrame:
        """Per (loan_id, date) the distinct rows of the latest extraction, all dates."""
        return S.credit_state_rows(self.raw.credit)

    @cached_property
    def loan_facts(self) -> DataFrame:
        return self.loan_facts_wide.select(*FT.LOAN_PERFORMANCE_COLUMNS)

    @cached_property
    def survey_facts(self) -> DataFrame:
        return FT.survey_analysis(self.surveys, self.loan_facts)

    @cached_property
    def queue(self) -> DataFrame:
        return C.collections_queue(self.loan_facts, self.survey_facts)

    @cached_property
    def queue_latest_survey(self) -> DataFrame:
        return C.collections_queue_latest_survey(self.loan_facts, self.survey_facts)

    @cached_property
    def report(self) -> DataFrame:
        return RP.satisfaction_report(self.survey_facts)

    @cached_property
    def checked_tables(self) -> dict[str, DataFrame]:
        """Every table the quality suite checks, by the name the checks use."""
        return {
            "credit_snapshots": self.current_credit,
            "customer_records": self.raw.customers,
            "device_sales": self.raw.sales,
            "nps_submissions": self.raw.surveys,
            "clean_customers": self.customers,
            "clean_loans": self.loans,
            "clean_sales": self.sales,
            "clean_surveys": self.surveys,
            "loan_performance": self.loan_facts,
            "survey_analysis": self.survey_facts,
        }

    @cached_property
    def quality(self) -> DataFrame:
        return Q.quality_suite(self.checked_tables, self.loans, self.loan_facts, self.queue)


PUBLISHED_MODELS = {
    "clean_customers": "customers", "clean_loans": "loans", "clean_sales": "sales",
    "clean_surveys": "surveys", "loan_performance": "loan_facts",
    "survey_analysis": "survey_facts", "collections_queue": "queue",
    "satisfaction_report": "report",
}


def publish_views(build: Build) -> list[str]:
    """Expose the build's models as temporary views for SQL users; returns the view names."""
    for view, attr in PUBLISHED_MODELS.items():
        getattr(build, attr).createOrReplaceTempView(view)
    return list(PUBLISHED_MODELS)
