"""Parsing the legacy survey export and landing the credit extract."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from lendscope.schemas import CREDIT_SNAPSHOTS, CUSTOMER_RECORDS
from lendscope.sources.csv_inputs import column_profile, load_csv_inputs
from lendscope.sources.landing import land_credit_extract
from lendscope.sources.survey_export import parse_export_lines

HEADER = ("SUBMISSION_ID,RESPONDENT_ID,LOAN_ID,SUBMITTED_AT,NPS_SCORE,MAIN_REASON,"
          "IMPROVEMENT_SUGGESTION,HAPPY_WITH_DEVICE,HAPPY_WITH_SERVICE,PAYMENT_DELAY,"
          "SUPPORT_DIFFICULTY,BATTERY_ISSUE,USES_MOAPP,PREFERRED_CHANNEL")


def test_parse_export_lines(spark):
    # Survey lines made up for the test, covering quoting and damaged records.
    lines = [
        ("f.csv", 1, HEADER),
        ("f.csv", 2, 'S1,R1,2025-01-02 10:00,L1,7,"Slow, but ""ok""",,Yes,No,Yes,No,No,Yes,App'),
        ("f.csv", 3, "S2,R2,2025-01-02 11:00,L2,,None,N/A,Yes,No,Yes,No,No,Yes"),
        ("f.csv", 4, 'S3,R3,2025-01-02 12:00,L3,5,"never closed,Yes'),
        ("f.csv", 5, "S4,R4,2025-01-02 12:00,L4,5,short"),
        ("f.csv", 6, "S5,R5,2025-01-02 12:00,L5,seven,x,,Yes,No,Yes,No,No,Yes,SMS"),
        ("g.csv", 1, HEADER),
        ("g.csv", 2, "S6,R6,2025-01-03 09:00,L6,10,  spaced  ,,Yes,No,Yes,No,No,Yes, SMS"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    parsed, rejected = parse_export_lines(df)
    rows = {r.submission_id: r for r in parsed.collect()}
    assert set(rows) == {"S1", "S2", "S6"}
    assert rows["S1"].main_reason == 'Slow, but "ok"' and rows["S1"].loan_id == "L1"
    assert rows["S1"].submitted_at == "2025-01-02 10:00" and rows["S1"].nps_score == 7
    assert rows["S1"].improvement_suggestion is None
    assert rows["S2"].nps_score is None and rows["S2"].preferred_channel is None
    assert rows["S2"].main_reason == "None" and rows["S2"].improvement_suggestion == "N/A"
    assert rows["S6"].main_reason == "  spaced  " and rows["S6"].preferred_channel == " SMS"
    reasons = {(r.file_name, r.line_no): r.reason for r in rejected.collect()}
    assert reasons == {("f.csv", 4): "malformed_quotes", ("f.csv", 5): "field_count",
                       ("f.csv", 6): "non_integer_score"}


def test_scores_of_the_export(spark):
    # Survey lines made up for the test: scores in every permitted and some forbidden forms.
    scores = ["7", '"8"', '""', "", "-1", "1234567890", "99999999999", '"7.0"', " 7", '"sev""en"']
    lines = [("f.csv", i + 2, f"S{i},R,2025-01-02 10:00,L,{score},x,,Yes,No,Yes,No,No,Yes,App")
             for i, score in enumerate(scores)]
    parsed, rejected = parse_export_lines(spark.createDataFrame(lines, "file_name string, line_no bigint, line string"))
    assert {r.submission_id: r.nps_score for r in parsed.collect()} == {
        "S0": 7, "S1": 8, "S2": None, "S3": None, "S4": -1, "S5": 1234567890}
    assert {(r.line_no, r.reason) for r in rejected.collect()} == {(n, "non_integer_score") for n in (8, 9, 10, 11)}


def test_csv_inputs_keep_every_text_as_it_is(spark, scratch):
    # Customer records made up for the test, with texts that CSV readers like to change.
    header = "LOAN_ID,GENDER,DATE_OF_BIRTH,MONTHLY_INCOME,UPDATED_AT\n"
    files = {"a": header + 'L1,"","say ""hi"", ok",1200.50,2025-01-02 10:00:00.123456\n'
                           'L1,,NULL,,2025-01-02 10:00:00\n'
                           '"L 2"," Male ","two\nlines\r\nand\r more",0.00,2025-01-02 10:00:00\n',
             "b": header, "c": header + '\\N,#no comment,\\",-1.00,2025-01-02 10:00:00\n' * 2}
    folder = f"{scratch}/in/customer_records.csv"
    os.makedirs(folder)
    for name, text in files.items():
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    tables = load_csv_inputs(spark, f"{scratch}/in", f"{scratch}/out", ["customer_records"])
    noon = dt.datetime(2025, 1, 2, 10)
    assert os.path.exists(f"{scratch}/out/customer_records/_SUCCESS")
    assert sorted(map(tuple, tables["customer_records"].collect()), key=str) == sorted([
        ("L1", "", 'say "hi", ok', D("1200.50"), noon.replace(microsecond=123456)), ("L1", None, "NULL", None, noon),
        ("L 2", " Male ", "two\nlines\r\nand\r more", D("0.00"), noon),
        ("\\N", "#no comment", '\\"', D("-1.00"), noon), ("\\N", "#no comment", '\\"', D("-1.00"), noon)], key=str)
    profile = {r.column_name: tuple(r)[2:] for r in column_profile(tables).collect()}
    assert profile == {"loan_id": (5, 0, 3), "gender": (5, 1, 3), "date_of_birth": (5, 0, 4),
                       "monthly_income": (5, 1, 3), "updated_at": (5, 0, 2)}


def test_column_profile_counts_all_columns_together(spark):
    # Customer records made up for the test; the second table is empty.
    noon, later = dt.datetime(2025, 1, 2, 10), dt.datetime(2025, 1, 2, 10, 0, 0, 1)
    rows = [("L1", "F", None, D("1.50"), noon), ("L1", "F", None, D("1.50"), noon), ("l1", "", None, D("1.05"), later),
            ("L1 ", None, None, None, noon)]
    profile = column_profile({"some": spark.createDataFrame(rows, CUSTOMER_RECORDS),
                              "none": spark.createDataFrame([], CUSTOMER_RECORDS)})
    counts = {"loan_id": (4, 0, 3), "gender": (4, 1, 2), "date_of_birth": (4, 4, 0), "monthly_income": (4, 1, 2),
              "updated_at": (4, 0, 2)}
    assert sorted(map(tuple, profile.collect())) == sorted(
        [("some", c, *n) for c, n in counts.items()] + [("none", c, 0, 0, 0) for c in counts])
    plan = profile._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert "Expand" not in plan and plan.count("Exchange hashpartitioning") == 2


def test_a_csv_value_of_the_wrong_type_stops_the_load(spark, scratch):
    with open(f"{scratch}/customer_records.csv", "w", encoding="utf-8") as file:
        file.write("LOAN_ID,GENDER,DATE_OF_BIRTH,MONTHLY_INCOME,UPDATED_AT\nL1,F,x,much,2025-01-02 10:00:00\n")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        load_csv_inputs(spark, scratch, f"{scratch}/out", ["customer_records"])


def test_landing_is_idempotent(spark, scratch):
    def row(loan, date, paid):
        return (loan, date, 1, D(paid), D("1"), D("1"), 0, D("1"), D("0"), "x", "x", "Active",
                dt.date(2024, 1, 1), D("1"), D("1"), dt.datetime(2025, 1, 1))
    d1, d2 = dt.date(2025, 1, 31), dt.date(2025, 2, 28)
    batch1 = [row("A", d1, "1"), row("A", d1, "1"), row(None, d1, "2"), row("B", None, "3")]
    batch2 = [row("A", d1, "1"), row("C", d2, "4")]
    table, quarantine = f"{scratch}/credit", f"{scratch}/quarantine"
    land_credit_extract(spark, spark.createDataFrame(batch1, CREDIT_SNAPSHOTS), table, quarantine)
    land_credit_extract(spark, spark.createDataFrame(batch2, CREDIT_SNAPSHOTS), table, quarantine)
    stored = land_credit_extract(spark, spark.createDataFrame(batch2, CREDIT_SNAPSHOTS), table,
                                 quarantine)
    assert sorted((r.loan_id, r.date) for r in stored.collect()) == [("A", d1), ("C", d2)]
    assert stored.columns == CREDIT_SNAPSHOTS.fieldNames()
    assert spark.read.parquet(quarantine).count() == 2


def test_survey_csv_file_true_order_and_short_lines(spark, scratch):
    from lendscope.sources.landing import read_survey_csv
    # A survey file made up for the test: time third, loan key fourth, one short line.
    text = "\n".join([HEADER,
                      'S1,R1,2025-01-02 10:00,L1,7,"a, b",,Yes,No,Yes,No,No,Yes,App',
                      "S2,R2,2025-01-03 11:00,L2,9,None,N/A,Yes,No,Yes,No,No,Yes"]) + "\n"
    path = f"{scratch}/nps.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = {r.submission_id: r for r in read_survey_csv(spark, path).collect()}
    assert rows["S1"].loan_id == "L1" and rows["S1"].submitted_at == "2025-01-02 10:00"
    assert rows["S1"].main_reason == "a, b" and rows["S1"].nps_score == 7
    assert rows["S2"].preferred_channel is None and rows["S2"].improvement_suggestion == "N/A"


def test_sql_functions_and_views(spark, sf001):
    from lendscope.functions.sql import register_sql_functions
    from lendscope.plans.build import Build, publish_views
    register_sql_functions(spark)
    names = publish_views(Build.from_source(spark, sf001))
    assert "collections_queue" in names
    row = spark.sql("SELECT nps_category(8) AS a, nps_category(8, 8, 6) AS b, "
                    "nps_category(NULL) AS c, risk_category(61) AS d").first()
    assert (row.a, row.b, row.c, row.d) == ("Passive", "Promoter", "No Response", "Medium Risk")
    n = spark.sql("SELECT count(*) FROM survey_analysis WHERE nps_category = "
                  "nps_category(nps_score)").first()[0]
    assert n == spark.table("survey_analysis").count()


def test_state_row_merge_is_idempotent_and_touches_only_batch_dates(spark, scratch):
    import os

    from lendscope.sources.landing import merge_state_rows

    def row(loan, date, ext, dpd):
        return (loan, date, 1, D("1"), D("1"), D("1"), dpd, D("1"), D("0"), "x", "x", "Active",
                dt.date(2024, 1, 1), D("1"), D("1"), ext)
    d1, d2 = dt.date(2025, 1, 31), dt.date(2025, 2, 28)
    e1, e2 = dt.datetime(2025, 2, 1), dt.datetime(2025, 2, 9)
    path = f"{scratch}/state"
    merge_state_rows(spark, spark.createDataFrame([row("A", d1, e1, 5), row("A", d2, e1, 9)],
                                                  CREDIT_SNAPSHOTS), path)
    jan = f"{path}/date=2025-01-31"
    before = {f: os.path.getmtime(os.path.join(jan, f)) for f in os.listdir(jan)}
    late = spark.createDataFrame([row("A", d2, e2, 40), row("A", d2, e1, 9)], CREDIT_SNAPSHOTS)
    merge_state_rows(spark, late, path)
    state = merge_state_rows(spark, late, path)
    assert {f: os.path.getmtime(os.path.join(jan, f)) for f in os.listdir(jan)} == before
    assert sorted((r.date, r.days_past_due) for r in state.collect()) == [(d1, 5), (d2, 40)]


def test_export_lines_with_an_empty_first_field_and_line_breaks_in_quotes(spark):
    # Lines made up for the test.
    rest = "Yes,No,Yes,No,No,Yes,App"
    lines = [(2, f',R1,2025-01-02 10:00,L1,7,"a\nb",,{rest}'), (3, f'S3,R1,2025-01-02 10:00,L1,7,"x  ""y""",z,{rest}'),
             (4, "S4,R1,2025-01-02 10:00,L1,7,c,d,Yes,No,Yes,No,No,Yes"), (5, f'S5,R1,t,L1,7,"a"b,,{rest}')]
    parsed, rejected = parse_export_lines(spark.createDataFrame(
        [("f", n, x) for n, x in lines], "file_name string, line_no long, line string"))
    rows = {r.line_no: r for r in parsed.collect()}
    assert (rows[2].submission_id, rows[2].respondent_id, rows[2].main_reason) == (None, "R1", "a\nb")
    assert (rows[3].main_reason, rows[3].improvement_suggestion) == ('x  "y"', "z")
    assert rows[4].preferred_channel is None and rows[4].battery_issue == "No"
    assert [(r.line_no, r.reason) for r in rejected.collect()] == [(5, "malformed_quotes")]


def test_landing_a_batch_again_adds_nothing_to_the_quarantine(spark, scratch):
    row = (None, dt.date(2025, 1, 31), *[None] * (len(CREDIT_SNAPSHOTS) - 2))
    good = ("L1", *row[1:])
    batch = spark.createDataFrame([row, row, good], ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in CREDIT_SNAPSHOTS))
    for _ in range(2):
        land_credit_extract(spark, batch, f"{scratch}/table", f"{scratch}/quarantine")
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 1
