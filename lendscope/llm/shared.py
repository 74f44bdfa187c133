"""Helpers the text and vector operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.sources.store import ensure_checkpoint_dir, fresh_location


def text_of(column: str = "text") -> Column:
    """The text column with NULL read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's checkpoint folder (for narrow rows)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and kept as compressed Parquet in the cluster's shared folder."""
    path = fresh_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_document_facts(docs: DataFrame, facts: DataFrame, how: str) -> DataFrame:
    """``docs`` joined with ``facts`` on (doc_id, text_key), where a NULL doc_id matches itself."""
    facts = facts.withColumnsRenamed({"doc_id": "fact_id", "text_key": "fact_key"})
    same = F.col("doc_id").eqNullSafe(F.col("fact_id")) & (F.col("text_key") == F.col("fact_key"))
    return docs.join(facts, same, how).drop("fact_id", "fact_key")
