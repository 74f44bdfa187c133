"""Planted violations are found; households match a brute-force union-find."""

from __future__ import annotations

import random

from lendscope.operators import graph as G
from lendscope.operators import quality as Q


def test_planted_violations(spark):
    table = spark.createDataFrame(
        [("a", 5), ("a", 11), ("b", None), (None, -1), (None, 3), ("B", 7)],
        "loan_id string, nps_score int")
    dupes = {(r.value, r.occurrences) for r in Q.repeated_values(table, "loan_id").collect()}
    assert dupes == {("a", 2)}
    assert Q.null_rows(table, "loan_id").count() == 2
    scores = {(r.nps_score, r.occurrences) for r in Q.out_of_scale_scores(table).collect()}
    assert scores == {(11, 1), (-1, 1)}
    parent = spark.createDataFrame([("a",)], "loan_id string")
    orphans = {(r.loan_id, r.child_rows) for r in Q.orphan_refs(table, parent).collect()}
    assert orphans == {("b", 1), ("B", 1)}


def test_queue_coverage_finds_missing_loans(spark):
    facts = spark.createDataFrame(
        [("x", True, "Active - Delinquent"), ("y", True, "Closed - Paid"),
         ("z", True, "Defaulted"), ("w", False, "Active - Current"), ("v", None, "x")],
        "loan_id string, is_delinquent boolean, loan_status_summary string")
    queue = spark.createDataFrame([("z",)], "loan_id string")
    missing = [r.loan_id for r in Q.queue_coverage(facts, queue).collect()]
    assert missing == ["x"]


def union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for loan, resp in edges:
        a, b = find(("L", loan)), find(("R", resp))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        loans = sorted(n[1] for n in members if n[0] == "L")
        resps = {n[1] for n in members if n[0] == "R"}
        for loan in loans:
            out[loan] = (loans[0], len(loans), len(resps))
    return out


def test_households_match_union_find(spark):
    rng = random.Random(3)
    edges = [(f"L{rng.randrange(60)}", f"R{rng.randrange(45)}") for _ in range(80)]
    edges += [("L1", "R1"), ("L2", "R1"), ("L2", "R2"), ("L3", "R2"), ("L3", "R3"),
              ("L4", "R3"), ("L5", "R4")]  # a chain needing several rounds
    surveys = spark.createDataFrame(edges + [(None, "R9"), ("L99", None)],
                                    "loan_id string, respondent_id string")
    got = {r.loan_id: (r.household_id, r.household_loans, r.household_respondents)
           for r in G.household_links(surveys).collect()}
    assert got == union_find(set(edges))


def test_long_chain_household_converges(spark):
    # A chain of 64 loans linked through 63 respondents, in scrambled order.
    edges = [(f"L{i:03d}", f"R{i:03d}") for i in range(63)] + \
            [(f"L{i + 1:03d}", f"R{i:03d}") for i in range(63)]
    random.Random(5).shuffle(edges)
    surveys = spark.createDataFrame(edges, "loan_id string, respondent_id string")
    got = {(r.household_id, r.household_loans, r.household_respondents)
           for r in G.household_links(surveys).collect()}
    assert got == {("L000", 64, 63)}
