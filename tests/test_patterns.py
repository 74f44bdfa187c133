"""Common combinations and courses, the cash forecast and the survey history, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal as D
from itertools import combinations
from math import prod

import pytest

from lendscope.operators.forecast import cash_forecast
from lendscope.operators.patterns import answer_combinations, delinquency_paths
from lendscope.operators.staging import clean_surveys, survey_history
from lendscope.schemas import CREDIT_SNAPSHOTS, NPS_SUBMISSIONS
from lendscope.sources.survey_export import PARSED_COLUMNS, parse_export_lines


def test_combinations_equal_a_count_of_all_subsets(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["Promoter", "Detractor", None]), rng.random() < 0.3, rng.choice([None, "app", "sms"]))
            for _ in range(300)] + [(None, None, None)] * 20
    columns = ("nps_category", "has_battery_issue", "preferred_contact_channel")
    seen = Counter()
    for row in rows:
        answers = sorted(f"{c}={str(v).lower() if isinstance(v, bool) else v}" for c, v in zip(columns, row) if v is not None)
        for size in range(1, 4):
            seen.update(combinations(answers, size))
    surveys = spark.createDataFrame(rows, "nps_category string, has_battery_issue boolean, preferred_contact_channel string")
    got = {r.combination: r for r in answer_combinations(surveys, columns, 10).collect()}
    expected = {" & ".join(a): n for a, n in seen.items() if len(a) > 1 and 10 * n >= len(rows)}
    assert {name: r.responses for name, r in got.items()} == expected and len(expected) > 5
    for name, r in got.items():
        answers = name.split(" & ")
        assert r.answers == len(answers)
        assert r.lift == pytest.approx(r.responses / 320 / prod(seen[(a,)] / 320 for a in answers))


def contains(path, pattern):
    rest = iter(path)
    return all(state in rest for state in pattern)


def test_paths_equal_a_count_of_all_subsequences(spark):
    rng, days = random.Random(6), {"Current": 0, "1-30": 5, "31-60": 40, "Unknown": None}
    rows, paths = [], []
    for loan in range(60):
        path = []
        for month in range(rng.randrange(1, 7)):
            state = rng.choice(["Current", "Current", "1-30", "31-60", "Unknown", "Written Off", "Paid Off"])
            status = {"Written Off": "Write Off", "Paid Off": "Paid Off Loan"}.get(state, "Existing Active")
            row = (f"L{loan}", dt.date(2024, 1 + month, 28), 1, D(1), D(1), D(1), days.get(state, 3), D(0), D(0), "x",
                   status, "Active", dt.date(2024, 1, 1), D(1), D(1), dt.datetime(2025, 1, 1))
            if rng.random() < 0.1:  # two rows at one date: left out there
                rows += [row, (*row[:3], D(9), *row[4:])]
                continue
            rows.append(row)
            if path[-1:] != [state]:
                path.append(state)
        if path:
            paths.append(path)
    parts = {p for path in paths for size in range(2, len(path) + 1) for p in combinations(path, size)}
    expected = {" > ".join(p): n for p in parts if 10 * (n := sum(contains(path, p) for path in paths)) >= len(paths)}
    got = delinquency_paths(spark.createDataFrame(rows, CREDIT_SNAPSHOTS), 10).collect()
    assert {r.pattern: r.loans for r in got} == expected and len(expected) > 5
    assert all(r.states == r.pattern.count(">") + 1 for r in got)


def test_cash_forecast_by_hand(spark):
    today = dt.date(2025, 3, 31)
    loans = spark.createDataFrame(
        [("Current", D("25.00"), D("10.00"), "Active", today), ("Current", D("600.00"), D("10.00"), None, today),
         (None, D("5.00"), D("10.00"), "Active", today), ("Current", D("99.00"), D("10.00"), "Paid Off Loan", today),
         ("Current", D("99.00"), D("0.00"), "Active", today)],
        "delinquency_bucket string, loan_amount decimal(18,2), weekly_rate decimal(18,2), account_status_primary string, "
        "snapshot_date date")
    efficiency = spark.createDataFrame(
        [(dt.date(2024, month, 28), "Current", D(1000 if month < 6 else 50), D(100)) for month in range(1, 12)],
        "from_date date, from_bucket string, received decimal(38,2), fell_due decimal(38,2)")
    got = {(r.delinquency_bucket, r.week): tuple(r)[2:] for r in cash_forecast(loans, efficiency).collect()}
    assert len(got) == 104
    assert got["Current", 1] == (dt.date(2025, 4, 7), D("20.00"), D("605.00"), 0.5, 10.0)
    assert got["Current", 3] == (dt.date(2025, 4, 21), D("15.00"), D("570.00"), 0.5, 7.5)
    assert got["Current", 52] == (dt.date(2026, 3, 30), D("10.00"), D("80.00"), 0.5, 5.0)
    assert got["Unknown", 1] == (dt.date(2025, 4, 7), D("5.00"), D("0.00"), None, None)
    assert got["Unknown", 2][1:3] == (D("0.00"), D("0.00"))


def test_survey_history(spark):
    # Survey rows made up for the test.
    def answer(sid, score, loan="L1"):
        return (sid, "R", loan, "2025-01-02 10:00", score, "x", None, "Yes", "No", "Yes", "No", "No", "Yes", "App",
                dt.datetime(2025, 1, 2))

    surveys = spark.createDataFrame([answer("S1", 7), answer("S1", 7), answer("S2", None)], NPS_SUBMISSIONS)
    lines = [("a.csv", n, f"{sid},R,2025-01-02 10:00,L9,{score},y,,Yes,No,Yes,No,No,Yes, SMS")
             for n, (sid, score) in enumerate([("S1", 1), ("S2", 2), ("S3", 3), ("S3", 4), ("", 5), ("S4", "")], 2)]
    lines += [("b.csv", n, line) for _, n, line in lines]  # the same file delivered again under another name
    export, _ = parse_export_lines(spark.createDataFrame(lines, "file_name string, line_no bigint, line string"))
    history = survey_history(surveys, export.select(*PARSED_COLUMNS))
    got = sorted((r.source, str(r.submission_id), r.nps_score, r.loan_id) for r in history.collect())
    assert got == [("current", "S1", 7, "L1"), ("export", "None", 5, "L9"), ("export", "S3", 3, "L9"),
                   ("export", "S3", 4, "L9")]
    current = history.filter("source = 'current'").drop("source")
    assert current.collect() == clean_surveys(surveys).collect()
    assert history.filter("source = 'export'").first().preferred_contact_channel == "sms"
