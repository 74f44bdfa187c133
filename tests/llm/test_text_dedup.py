"""Line and near-duplicate removal against brute force, on small made-up documents."""

import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash

from lendscope.llm.line_dedup import drop_repeated_lines
from lendscope.llm.simhash import drop_near_duplicates, near_duplicate_classes, simhash

DOCS = "doc_id long, text string, hash string"


def expected_lines(rows, window=3):
    seen, out = set(), {}
    for doc, text in sorted({(d, t or "") for d, t, *_ in rows}, key=lambda r: (r[0] is not None, r[0] or 0)):
        lines, gone = text.split("\n"), set()
        for i in range(len(lines) - window + 1):
            run = tuple(lines[i:i + window])
            if run in seen:
                gone |= set(range(i, i + window))
            seen.add(run)
        out[doc] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return out


def test_later_copies_of_repeated_windows_go(spark):
    rows = [(1, "a\nb\nc\nd", "x"), (2, "z\na\nb\nc\nd\ny", None), (3, "b\nc\nd", "x"), (4, "a\nb", "x"),
            (5, "q\nq\nq\nq\nq\nr", "x"), (6, "", "x"), (7, None, "x"), (None, "k\nl\nm\nn", "x"),
            (8, "0\nk\nl\nm", "x"), (9, "\n\n\n\n", "x"), (10, "e\n" * 3000 + "f", "x"),
            (3, "b\nc\nd", "x")]
    got = drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()
    want = expected_lines(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.text or "") == want[r.doc_id]
        assert r.n_lines - r.n_removed_lines == (0 if r.text in (None, "") and r.n_removed_lines == r.n_lines
                                                 else r.text.count("\n") + 1)
    assert [r.text for r in got if r.doc_id == 7] == [None]


def test_line_dedup_of_an_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def expected_classes(rows, max_bits):
    prints = {r[0]: simhash(r[1]) for r in rows}
    label = {i: i for i in prints}
    for _ in prints:
        for a, b in product(prints, prints):
            if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= max_bits:
                label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize("block", [4, 2048])
def test_near_duplicate_classes_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr("lendscope.llm.simhash.fingerprint_links.__defaults__", (3, block))
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(40):
        base = list(rng.choice(words, 150))
        for _ in range(4):
            rows.append((len(rows), " ".join(base), "h"))
            base[rng.integers(150)] = "changed"
    rows += [(len(rows), "", "h"), (len(rows) + 1, None, "h"), (len(rows) + 2, "One two", "h"),
             (len(rows) + 3, "one\ttwo ", "h")]
    got = near_duplicate_classes(spark.createDataFrame(rows, DOCS))
    assert {r.doc_id: r.component_id for r in got.collect()} == expected_classes(rows, 3)


def test_one_document_of_each_class_stays(spark):
    rows = [(5, "a b c d", "x"), (3, "A b c d", "y"), (3, "A b c d", "y"), (9, "e f g h i", "z"),
            (None, "m n o p q", "z")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.hash) for r in kept) == [(0, "z"), (3, "y"), (9, "z")]


def test_fingerprint_counts_repeated_shingles():
    assert simhash("a b c") & (2**64 - 1) == xxhash.xxh64_intdigest(b"a b c", 42)
    assert simhash("A  b\nc a b c a b c") == simhash("a b c a b c a b c")
    assert simhash(" \n") == 0


def test_fingerprint_equals_a_count_bit_by_bit():
    rng = random.Random(2)
    for n in [0, 1, 2, 3, 4, 40, 333]:
        text = "".join(rng.choice(["Ab", "ÄB", "c", "漢"]) + rng.choice([" ", "\t", "\n", " \r"]) for _ in range(n))
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        runs = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash(text) & (2**64 - 1) == bits
