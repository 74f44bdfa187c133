"""Manifest and proofs against a plain tree built in memory."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lendscope.llm.manifest import folded, manifest

COLUMNS = ["doc_id", "lang", "text"]


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(leaves):
    """The root of a tree and, for each leaf, its siblings from the leaf up."""
    proofs, groups, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        merged = []
        for at in range(0, len(nodes), 8):
            run = nodes[at:at + 8]
            for i in range(len(run)):
                for leaf in groups[at + i]:
                    proofs[leaf] += run[:i] + run[i + 1:]
            merged.append(sum(groups[at:at + 8], []))
        nodes, groups = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)], merged
    return nodes[0], proofs


def expected(rows):
    leaves = {}
    for row in rows:
        record = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
        leaves.setdefault(row[1], []).append((row[0], digest(record)))
    order = sorted(leaves, key=lambda lang: b"" if lang is None else b"=" + lang.encode())
    trees = [tree([leaf for _, leaf in sorted(leaves[lang])]) for lang in order]
    root, above = tree([top for top, _ in trees])
    return {(doc, leaf): (top, root, "".join(proof + outer)) for lang, (top, proofs), outer in zip(order, trees, above)
            for (doc, leaf), proof in zip(sorted(leaves[lang]), proofs)}


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 9}, {"a": 4100, None: 513, "é": 1, "z": 8, "": 64, "B": 65},
                                   {f"l{i}": 2 for i in range(12)}])
def test_proofs(spark, sizes):
    rows = [(i * 7919 % 100003, lang, None if i % 50 == 3 else f"Text {i} é" * (i % 3))
            for lang, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(3)
    got = manifest(docs, COLUMNS, carry=("text",)).withColumn("folded", folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.leaf): (r.subroot, r.root, "".join(s.left + s.right for s in r.proof)) for r in got} == expected(rows)
    assert all(r.folded == r.root for r in got)


def test_altered_rows_fail_and_odd_rows_have_proofs(spark):
    rows = [(i, "en", f"Text {i}", 5) for i in range(30)] + [(3, "en", "Text 3", 5), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, at long")
    got = manifest(docs, COLUMNS, carry=("at",))
    assert got.count() == len(rows) and got.columns == ["doc_id", "at", "leaf", "subroot", "root", "proof"]
    forged = folded(F.sha2("leaf", 256), F.col("proof"))
    assert got.filter(forged == F.col("root")).count() == 0
    assert got.filter(folded(F.col("leaf"), F.col("proof")) == F.col("root")).count() == len(rows)
    assert manifest(docs.limit(0), COLUMNS).count() == 0
