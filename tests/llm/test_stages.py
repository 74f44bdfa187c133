"""The stages keep the documents' columns, drop what they should and leave clean documents alone."""

import os

from lendscope.llm.stages import STAGES, run


def test_stages_over_a_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    raw = docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == raw.columns
        if name == "quality classifier":
            of = {r.quality: r["count"] for r in labels.join(docs, "doc_id").groupBy("quality").count().collect()}
            assert of[1] > 0.99 * labels.filter("quality = 1").count() and of.get(0, 0) < 5
    assert docs.filter("n_chars != length(text)").count() == 0
    assert 700 < docs.count() < raw.count()
    pieces = run(spark, folder)
    assert pieces.select("doc_id").distinct().count() == docs.count()


def test_odd_documents_pass_every_stage(spark, data_root):
    """Own columns with the names of results keep their values; odd rows cause no failure."""
    folder = os.path.join(data_root, "sf0.01")
    story = [f"The story number {i} begins here, and it tells of {i * 7} days at the sea." for i in range(40)]
    rows = [(i, text, -5.0, 9, 99, 7, "k", "r", i) for i, text in enumerate(story)]
    rows += [(1, story[1], -5.0, 9, 99, 7, "k", "r", 1), (1, story[1], -5.0, 9, 99, 7, "k", "r", 2)]
    rows += [(None, None, -5.0, 9, 99, 7, "k", "r", 0), (70, None, -5.0, 9, 99, 7, "k", "r", 0),
             (71, "", -5.0, 9, 99, 7, "k", "r", 0), (None, story[3], -5.0, 9, 99, 7, "k", "r", 0)]
    schema = ("doc_id long, text string, score double, predicted int, n_lines int, n_removed_lines int, kept string, "
              "removed string, row long")
    raw = spark.createDataFrame(rows, schema)
    for name, stage in STAGES[:-1]:
        docs = stage(spark, raw, folder)
        assert docs.schema.simpleString() == raw.schema.simpleString(), name
        own = docs.select("score", "predicted", "n_lines", "n_removed_lines", "kept", "removed").distinct().collect()
        assert [tuple(r) for r in own] == [(-5.0, 9, 99, 7, "k", "r")], name
        assert stage(spark, raw.limit(0), folder).count() == 0, name
        if name == "simhash near-dedup":
            assert docs.filter("doc_id = 1").count() == 1
    assert STAGES[-1][1](spark, raw, folder).select("doc_id").distinct().count() == 43
