"""Stages that turn raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns what it keeps, which is stored and read again as
the next stage's documents. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.line_dedup import drop_repeated_lines
from lendscope.llm.packing import pack_documents
from lendscope.llm.quality import score_quality, train_quality_model
from lendscope.llm.shared import stored
from lendscope.llm.simhash import drop_near_duplicates
from lendscope.llm.suffix_dedup import readable, remove_repeated_bytes

#: Least bytes in fifty words of prose, at four letters and a space a word.
PASSAGE_BYTES = 250


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is one, as the length of the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def _unmixed(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but id and text renamed, so that none clashes with what an operator adds."""
    return docs.withColumnsRenamed({c: f"own {c}" for c in docs.columns if c not in ("doc_id", "text")})


def _restored(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that the documents had, under their own names."""
    return docs.select(*(F.col(c if c in ("doc_id", "text") else f"`own {c}`").alias(c) for c in columns))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier rejects go; it learns from the labelled ones."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    scored = score_quality(_unmixed(docs), train_quality_model(docs, labels))
    return _restored(scored.filter("predicted = 1"), docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Later copies of repeated three-line passages go; the documents stay."""
    return _measured(_restored(drop_repeated_lines(_unmixed(docs)), docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return drop_near_duplicates(docs)


def without_repeated_bytes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of fifty words or more that occur more than once go, all copies of them."""
    left = remove_repeated_bytes(_unmixed(docs), PASSAGE_BYTES)
    text = F.when(F.size("removed") > 0, readable("kept")).otherwise(F.col("text"))
    return _measured(_restored(left.withColumn("text", text), docs.columns))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences, with their token ids."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("simhash near-dedup", without_near_duplicates),
    ("suffix-array dedup", without_repeated_bytes),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
