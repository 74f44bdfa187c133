"""Jobs over the text and vector tables: each takes (spark, source_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.fill_in_middle import fill_in_middle
from lendscope.llm.html_text import main_text
from lendscope.llm.impact_index import top_inner_products
from lendscope.llm.language import identify_language, train_language_model
from lendscope.llm.line_dedup import drop_repeated_lines
from lendscope.llm.manifest import folded, manifest, record_hash
from lendscope.llm.merge_dropout import segment
from lendscope.llm.packing import pack_documents
from lendscope.llm.quality import score_quality, train_quality_model
from lendscope.llm.samples import fold
from lendscope.llm.sharding import ROW_BYTES, SHARDS, shard_documents
from lendscope.llm.simhash import near_duplicate_classes
from lendscope.llm.suffix_dedup import readable, remove_repeated_bytes
from lendscope.llm.vp_tree import nearest_vectors


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def repeated_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the three-line passages that an earlier document already has."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)


def packed_sequences_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = pack_documents(_read(spark, source_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def nearest_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector."""
    return nearest_vectors(_read(spark, source_dir, "embeddings"), "vec_id % 100 = 0", k=10)


def top_inner_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 highest integer inner products of every fiftieth vector."""
    return top_inner_products(_read(spark, source_dir, "embeddings"), "vec_id % 50 = 0", k=5)


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and class of near duplicates."""
    classes = near_duplicate_classes(_read(spark, source_dir, "documents"))
    return classes.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                          "component_id")


def document_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's quality, learned from the labels of four fifths of the ids."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text")
    held_out = fold(folds=5) == 0
    model = train_quality_model(docs.filter(~held_out), _read(spark, source_dir, "labels"))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_language_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's language, learned from two thirds of the ids."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(folds=3) == 1
    model = train_language_model(docs.filter(~held_out))
    return (identify_language(docs.drop("lang"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def repeated_bytes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur more than once."""
    docs = remove_repeated_bytes(_read(spark, source_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", size.alias("n_bytes"), (size - F.length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                       readable("kept").alias("text"))


def page_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_text(_read(spark, source_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def merge_dropout_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's piece ids under merge dropout, and whether they decode to its text."""
    docs = segment(_read(spark, source_dir, "documents"))
    return docs.select("doc_id", F.size("ids").alias("n_pieces"), "ids", F.length("restored").alias("n_chars"),
                       F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"))


def dataset_manifest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's proof of membership, and whether it still holds for a partly altered table.

    In a third of the documents the text is lower-cased as a trial alteration, which proofs must expose.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0,
                     F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    docs = _read(spark, source_dir, "documents").select(*columns)
    docs = docs.withColumn("found", record_hash(*map(F.col, columns[:-1]), altered))
    proofs = manifest(docs, columns, by="lang", key="doc_id", carry=("found",))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.col("found"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def fill_in_middle_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each document is rearranged for fill-in-middle training, with digests of the outputs."""
    return fill_in_middle(_read(spark, source_dir, "documents"), texts=False)


def sharded_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard and the place there of every document, in 40 shards of near equal size."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    docs = docs.withColumns({"size": (F.octet_length(text) + ROW_BYTES).cast("long"),
                             "text_crc32": F.crc32(text.cast("binary"))})
    return shard_documents(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
