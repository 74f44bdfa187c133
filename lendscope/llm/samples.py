"""Bounded samples of labelled rows, from which the text models learn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str = "doc_id", folds: int = 5):
    """The part a document falls in when ids are dealt into ``folds`` parts by CRC-32 of their text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Texts of at most ``most`` documents with their label; ``labels`` has doc_id and label.

    Ids are chosen first, in an order that doesn't depend on how the tables are stored, so only the
    chosen texts leave the scan: the broadcast side has at most ``most`` rows. Of a repeated id, the
    least label and one text count.
    """
    chosen = (labels.filter("doc_id is not null and label is not null")
              .groupBy("doc_id").agg(F.min("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return (docs.select("doc_id", "text").filter("text != ''")
            .join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
            .select("doc_id", "text", "label"))
