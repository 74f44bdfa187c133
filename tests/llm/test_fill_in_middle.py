"""Rearranged texts against a plain computation, and restored from the output alone."""

from hashlib import sha256

import pytest

from lendscope.llm.fill_in_middle import fill_in_middle


def expected(doc_id, text):
    """(form, prefix, middle, output) by the rule for one document."""
    drawn = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    parts = f"<P>{text[:a]}", f"<S>{text[b:]}", f"<M>{text[a:b]}"
    form = "spm" if h[3] % 100 < 20 else "psm"
    return form, a, b - a, "".join(parts if form == "psm" else (parts[1], parts[0], parts[2]))


@pytest.mark.parametrize("piece_chars", [3, 1 << 16])
def test_outputs_and_restored_texts(spark, piece_chars):
    texts = ["", None, "a", "ab", "naïve 漢字 🙂 text\n with lines", "has <P> in it", "x < P > y", "<P", "S><M",
             "long " * 3000, "<M>", "\0 tab\t"]
    rows = [(i, texts[i % len(texts)], "x", 1) for i in range(400)] + [(7, "again", "x", 1), (7, "again", "x", 1)]
    rows += [(None, "no id", "x", 1), (None, "no id either", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, row long").repartition(5)
    got = fill_in_middle(docs, piece_chars=piece_chars).collect()
    assert len(got) == len(rows)
    wanted = sorted((str(i), len(t or ""), *map(str, expected(i, t or ""))) for i, t, *_ in rows)
    assert sorted((str(r.doc_id), r.n, r.form, str(r.prefix_chars), str(r.middle_chars), r.output) for r in got) == wanted
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    digest = {(i, sha256((t or "").encode()).hexdigest()) for i, t, *_ in rows}
    assert {(r.doc_id, r.restored_sha256) for r in got} == digest
    assert all(sha256(r.output.encode()).hexdigest() == r.output_sha256 for r in got)


def test_without_texts_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert "output" not in fill_in_middle(docs, texts=False).columns
    assert fill_in_middle(docs.limit(0)).count() == 0
