"""Removal of text repeated across documents, found by windows of three consecutive lines.

Every run of three lines is hashed. The first place of each hash in document order (``doc_id``,
then line) keeps its lines; every later place is covered, overlapping covered places merge, and
their lines go. Only hashes and positions are shuffled to find repeats, and "first place" is an
aggregation that combines before the shuffle, so a passage found in a third of all documents
sends one row per task. Spark can split the join back to the places when one hash is that common.

Defined cases: a NULL text stays NULL and an empty one empty; a text of fewer than three lines
has no window and is never changed; documents with a NULL ``doc_id`` come first; rows repeating
both ``doc_id`` and text count as one document and get the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.shared import join_document_facts, text_of

WINDOW_LINES = 3


def line_windows(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """(doc_id, text_key, line, hash, hash2): the hashes of every run of ``window`` lines."""
    lines = docs.select("doc_id", F.xxhash64(text_of()).alias("text_key"),
                        F.split(text_of(), "\n", -1).alias("lines"))
    hashes = lines.filter(F.size("lines") >= window).select(
        "doc_id", "text_key",
        F.transform("lines", lambda x: F.xxhash64(x)).alias("a"),
        F.transform("lines", lambda x: F.xxhash64(F.lit(window), x)).alias("b"))
    runs = F.transform(
        F.sequence(F.lit(1), F.size("a") - (window - 1)),
        lambda i: F.struct(F.xxhash64(*[F.element_at("a", i + k) for k in range(window)]).alias("hash"),
                           F.xxhash64(*[F.element_at("b", i + k) for k in range(window)]).alias("hash2")))
    return (hashes.select("doc_id", "text_key", F.posexplode(runs).alias("line", "run"))
            .select("doc_id", "text_key", "line", "run.hash", "run.hash2"))


def later_places(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """(doc_id, text_key, starts): first lines of the windows seen earlier in the collection."""
    windows = line_windows(docs, window)
    place = F.struct("doc_id", "text_key", "line")
    firsts = (windows.groupBy("hash", "hash2")
              .agg(F.min(place).alias("first"), F.max(place).alias("last"))
              .filter(~F.col("first").eqNullSafe(F.col("last"))).drop("last"))
    return (windows.join(firsts, ["hash", "hash2"]).filter(~place.eqNullSafe(F.col("first")))
            .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("line")).alias("starts")))


def drop_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """``docs`` with later copies of repeated line windows cut out of ``text``.

    Adds ``n_lines`` and ``n_removed_lines``, which replace input columns of those names; every
    other column is passed through.
    """
    rest = [c for c in docs.columns if c not in ("n_lines", "n_removed_lines")]
    whole = docs.select(F.struct(*rest).alias("doc"), F.col("doc_id"),
                        F.xxhash64(text_of()).alias("text_key"))
    repeats = later_places(docs, window)
    joined = (join_document_facts(whole, repeats, "left")
              .select("doc", "starts", F.split("doc.text", "\n", -1).alias("lines")))
    # What is kept lies between the end of one covered window and the start of the next.
    gaps = F.zip_with(
        F.concat(F.array(F.lit(0)), F.transform("starts", lambda s: s + window)),
        F.concat(F.col("starts"), F.array(F.size("lines"))),
        lambda begin, end: F.slice("lines", begin + 1, F.greatest(end - begin, F.lit(0))))
    kept = joined.select(
        "doc", F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"), "lines",
        F.when(F.col("starts").isNotNull(), F.flatten(gaps)).otherwise(F.col("lines")).alias("kept"))
    out = [F.array_join("kept", "\n").alias("text") if c == "text" else F.col("doc")[c].alias(c)
           for c in rest]
    return kept.select(
        *out, F.when(F.col("lines").isNull(), 0).otherwise(F.col("n_lines")).alias("n_lines"),
        F.when(F.col("lines").isNull(), 0)
        .otherwise(F.col("n_lines") - F.size("kept")).alias("n_removed_lines"))
