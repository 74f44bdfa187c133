"""Quality and language models: held-out accuracy, gradients and odd rows."""

import os
from itertools import product

import numpy as np
import pytest

from lendscope.llm.jobs import document_language_job, document_quality_job
from lendscope.llm.language import LanguageModel, identify_language, train_language_model
from lendscope.llm.quality import AttentionModel, encode_passages, score_quality, train_quality_model

ODD = [(1, None, "x"), (2, "", "x"), (3, "12 — 34 €", "x"), (None, "words " * 40_000, "x"), (3, "12 — 34 €", "x")]
SCHEMA = "doc_id long, text string, score string"


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return os.path.join(data_root, "sf0.1")


def test_quality_of_held_out_documents(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = document_quality_job(spark, tables).filter("held_out").join(labels, "doc_id").collect()
    for quality in (0, 1):
        of = [r.predicted == quality for r in rows if r.quality == quality]
        assert len(of) > 50 and np.mean(of) > 0.95


def test_language_of_held_out_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rows = document_language_job(spark, tables).filter("held_out").join(docs, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98


def test_words_of_mixed_text_are_labelled_one_by_one():
    # Invented sentences in two languages.
    en, de = "the house of the rising sun was there and that is the thing", "das haus und die sonne ist nicht für den zug"
    model = LanguageModel(["de", "en"]).fit([en, de] * 50, ["en", "de"] * 50)
    _, words = model.label_words([f"{en} {de}"])
    assert (words[:13, 1] > 0.5).all() and (words[13:, 0] > 0.5).all()
    assert words.sum(1) == pytest.approx(1)


def test_word_probabilities_equal_a_sum_over_all_labellings():
    rng, model = np.random.default_rng(3), LanguageModel(["a", "b", "c"])
    model.moves = rng.normal(size=(3, 3)).astype(np.float32)
    sizes = [5, 1, 4]
    scores = rng.normal(size=(sum(sizes), 3)).astype(np.float32)
    chain, at = np.repeat([0, 1, 2], sizes), np.concatenate([np.arange(n) for n in sizes])
    expected, moves, first = np.zeros_like(scores), np.zeros((3, 3)), 0
    for size in sizes:
        paths = list(product(range(3), repeat=size))
        weight = np.array([np.exp(sum(scores[first + i, x] for i, x in enumerate(path))
                                  + sum(model.moves[x, y] for x, y in zip(path, path[1:]))) for path in paths])
        for path, share in zip(paths, weight / weight.sum()):
            for i, x in enumerate(path):
                expected[first + i, x] += share
            for x, y in zip(path, path[1:]):
                moves[x, y] += share
        first += size
    words, found = model.marginals(scores, chain, at)
    assert words == pytest.approx(expected, abs=1e-4) and found == pytest.approx(moves, abs=1e-3)


def test_attention_gradient_matches_differences():
    rng = np.random.default_rng(0)
    x, starts, label = rng.normal(size=(9, 5)), np.array([0, 2, 3]), np.array([1, 0, 1])
    model = AttentionModel(5, hidden=4)
    model.p = {k: rng.normal(size=v.shape) for k, v in model.p.items()}

    def loss():
        s = model.forward(x, starts)[0]
        return -np.mean(np.where(label == 1, np.log(s), np.log(1 - s)))

    for name, gradient in model.gradient(x, starts, label).items():
        at = tuple(rng.integers(n) for n in gradient.shape)
        kept, change = model.p[name][at], []
        for step in (1e-5, -1e-5):
            model.p[name][at] = kept + step
            change.append(loss())
        model.p[name][at] = kept
        assert gradient[at] == pytest.approx((change[0] - change[1]) / 2e-5, abs=1e-6)


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    model = LanguageModel(["a", "b"])
    got = identify_language(docs, model).collect()
    assert [r.lang_pred for r in got] == ["und", "und", "und", "a", "und"]
    assert all(0 <= r.score <= 1 for r in got)
    quality = AttentionModel(encode_passages("").shape[1])
    got = score_quality(docs, quality).collect()
    assert got[0].score == got[1].score and all(0 <= r.score <= 1 for r in got)
    none = spark.createDataFrame([], "doc_id long, text string, lang string, quality int")
    assert train_language_model(none) is None and train_quality_model(none.drop("quality"), none) is None
    assert {r.lang_pred for r in identify_language(docs, None).collect()} == {"und"}
    assert {r.score for r in score_quality(docs, None).collect()} == {0.5}
    assert score_quality(docs.limit(0), quality).count() == 0
