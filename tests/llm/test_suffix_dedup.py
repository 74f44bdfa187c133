"""Removal of repeated byte strings against a brute-force count of all windows."""

from collections import Counter

import numpy as np
import pytest

from lendscope.llm.column_bwt import repeated_windows
from lendscope.llm.suffix_dedup import remove_repeated_bytes


def expected(texts, window):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + window] for d in data for i in range(len(d) - window + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - window + 1):
            if seen[d[i:i + window]] > 1:
                gone[i:i + window] = True
        out.append(bytes(np.frombuffer(d, np.uint8)[~gone]))
    return out


@pytest.mark.parametrize("seed", range(20))
def test_column_order_finds_windows_shared_at_one_column(seed):
    rng = np.random.default_rng(seed)
    codes = rng.integers(1, 3, (rng.integers(1, 12), 12)).astype(np.uint8)
    for row in codes:
        row[:rng.integers(4)] = 0
        row[12 - rng.integers(4):] = 0
    found = repeated_windows(codes, 4)
    for i, row in enumerate(codes):
        for at in range(12):
            part = row[at:at + 4]
            want = len(part) == 4 and part.all() and any(
                np.array_equal(part, other[at:at + 4]) for j, other in enumerate(codes) if j != i)
            assert found[i, at] == want


def made_up_texts():
    rng = np.random.default_rng(7)
    words = ["alpha", "béta", "gamma", "δelta", "eps", "zeta", "漢字", "eta"]

    def prose(n):
        return " ".join(rng.choice(words, n))

    passage, page = prose(60), prose(200)
    texts = [None, "", "short", "x" * 500, "ab" * 300, page, page, page[:400] + "!" + page[400:]]
    texts += [prose(rng.integers(1, 30)) + passage + prose(rng.integers(1, 30)) for _ in range(30)]
    texts += [prose(50) + page[a:a + 150] + prose(20) for a in range(0, 600, 40)]
    texts += [prose(100) + "\n" + (again := prose(40)) + "\n" + prose(3) + again]
    # Texts that go round in circles, often and just once more than a window.
    texts += [prose(30) + "over and " * n + prose(30) for n in (12, 13, 60, 61)] + ["0123456789abc" * 9]
    return texts + [prose(80) for _ in range(20)]


@pytest.mark.parametrize("collection", [4, 8192])
def test_every_repeated_byte_goes(spark, collection):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)],
                                 "doc_id long, text string, kept string").repartition(4)
    got = remove_repeated_bytes(docs, window=100, collection=collection).collect()
    want = expected(texts, 100)
    assert {r.doc_id: bytes(r.kept) for r in got} == dict(enumerate(want))
    for r in got:
        assert len(r.kept) + sum(s["to"] - s["from"] for s in r.removed) == len((r.text or "").encode())


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    text = " ".join(map(str, range(100)))
    schema = "doc_id long, text string"
    twice = spark.createDataFrame([(1, text), (1, text), (None, text + "x"), (None, "y")], schema)
    got = sorted(bytes(r.kept) for r in remove_repeated_bytes(twice, window=100).collect())
    assert got == [b"", b"", b"x", b"y"]
    assert remove_repeated_bytes(twice.limit(0)).count() == 0
