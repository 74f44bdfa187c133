"""Merges give the same state whatever the batches, and re-merging changes nothing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from lendscope.operators import state as ST
from lendscope.schemas import CREDIT_SNAPSHOTS
from lendscope.sources.store import VersionedTable


def row(loan, date, ext, paid):
    return (loan, date, 1, D(paid), D("10"), D("5"), 1, D("5"), D("1"), "Arrears", "x", "Active",
            dt.date(2024, 1, 1), D("7"), D("1"), ext)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_batches_in_any_order_match_one_pass(spark, scratch):
    d1, d2 = dt.date(2025, 1, 31), dt.date(2025, 2, 28)
    e1, e2, e3 = (dt.datetime(2025, 2, 1), dt.datetime(2025, 2, 5), dt.datetime(2025, 3, 1))
    all_rows = [row("A", d1, e1, "1"), row("A", d2, e3, "2"), row("A", d1, e2, "3"),
                row("B", d1, e1, "4"), row("B", d1, e1, "4"), row("B", d1, e1, "5")]
    credit = spark.createDataFrame(all_rows, CREDIT_SNAPSHOTS)
    once = rows_of(ST.credit_state(credit))
    assert [(r[0], r[1], r[3]) for r in once] == [("A", d2, D("2")), ("B", d1, D("4")),
                                                  ("B", d1, D("5"))]
    store = VersionedTable(spark, f"{scratch}/state", CREDIT_SNAPSHOTS)
    def merge(b, cur):
        return ST.credit_state(b, cur)

    for batch in (all_rows[3:], all_rows[1:2], all_rows[:1], all_rows[2:3]):
        ST.merge_into(store, spark.createDataFrame(batch, CREDIT_SNAPSHOTS), merge)
    assert rows_of(store.read()) == once
    ST.merge_into(store, spark.createDataFrame(all_rows[2:3], CREDIT_SNAPSHOTS), merge)
    assert rows_of(store.read()) == once


def test_as_of_join(spark):
    from lendscope.operators.staging import credit_state_rows
    d1, d2 = dt.date(2025, 1, 31), dt.date(2025, 2, 28)
    credit = spark.createDataFrame([row("A", d1, dt.datetime(2025, 2, 1), "1"),
                                    row("A", d2, dt.datetime(2025, 3, 1), "2")], CREDIT_SNAPSHOTS)
    surveys = spark.createDataFrame(
        [("s1", "A", dt.datetime(2025, 2, 27, 9), 9, "Promoter"),
         ("s2", "A", dt.datetime(2025, 2, 28, 23), 9, "Promoter"),
         ("s3", "A", dt.datetime(2025, 1, 2), 2, "Detractor"),
         ("s4", "Z", dt.datetime(2025, 3, 2), 2, "Detractor"),
         ("s5", "A", None, 5, "Detractor")],
        "submission_id string, loan_id string, submitted_at timestamp_ntz, nps_score int, "
        "nps_category string")
    out = {r.submission_id: r.state_date for r in
           ST.state_as_of(surveys, credit_state_rows(credit)).collect()}
    assert out == {"s1": d1, "s2": d2, "s3": None, "s4": None, "s5": None}
