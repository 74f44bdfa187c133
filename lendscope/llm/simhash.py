"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint is embedded as the number of set bits in each of its 32 two-bit segments. The
Manhattan distance of two embeddings never exceeds the number of differing bits, so it filters
pairs before the exact comparison. The range join runs over a grid: the segments form
``max_bits + 2`` groups, and two fingerprints within ``max_bits`` agree in at least two groups, so
they share the cell that one pair of groups spans. Each fingerprint enters a fixed number of cells.

Equal fingerprints are one node, however many documents carry them. A cell's nodes are compared
in one task, in blocks when the cell is large, and a task emits a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lendscope.llm.components import component_labels
from lendscope.llm.shared import checkpointed, join_document_facts, text_of

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Nodes of one cell that a task compares with each other; larger cells are split into blocks.
CELL_BLOCK = 2048
_EVEN_BITS = 0x5555555555555555
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def simhash(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text's word shingles (0 for a text without words)."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(run), 42) for run in runs], dtype="<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(octets[:, k], minlength=256) @ _BITS_OF_BYTE
                             for k in range(8)])
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(shingle: int = SHINGLE_WORDS) -> Column:
    """Column expression: the SimHash of the text column."""
    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of(text_of())


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def grid_cells(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(cell, counts, fingerprint): every grid cell of each fingerprint's embedding."""
    low = F.col("fingerprint").bitwiseAND(F.lit(_EVEN_BITS))
    high = F.shiftrightunsigned("fingerprint", 1).bitwiseAND(F.lit(_EVEN_BITS))
    counts = F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))
    groups = [sum(3 << 2 * int(s) for s in part)
              for part in np.array_split(np.arange(32), min(32, max_bits + 2))]
    cells = [F.struct(F.lit(n).alias("pair"), counts.bitwiseAND(F.lit(_signed(a | b))).alias("at"))
             for n, (a, b) in enumerate(combinations(groups, 2))]
    return nodes.select("fingerprint", F.explode(F.array(*cells)).alias("cell"))


def _blocks(cells: DataFrame, block: int) -> DataFrame:
    """Cells with over ``block`` nodes dealt into pairs of blocks, so that every pair still meets."""
    large = (cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > block)
             .select("cell", F.ceil(F.col("n") / block).cast("int").alias("blocks")))
    mine = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    return (cells.join(large, "cell", "left")
            .withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("mine", mine)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(F.xxhash64("cell", F.least("mine", "other"), F.greatest("mine", "other")).alias("task"),
                    "fingerprint"))


def _join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the classes of a[i] and b[i]; ``label`` names each row's class by its first row."""
    while len(a):
        la, lb = label[a], label[b]
        apart = la != lb
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(label, label[label]):
            label[:] = label[label]


def _segment_counts(x: np.ndarray) -> np.ndarray:
    return x - ((x >> np.uint64(1)) & np.uint64(_EVEN_BITS))


def _manhattan(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Sum over two-bit segments of the difference of their bit counts (each 0 to 2)."""
    # A count of 1 or 2 is written in unary, so that differing bits are the difference.
    unary = [(c & np.uint64(_EVEN_BITS)) | (c >> np.uint64(1) & np.uint64(_EVEN_BITS)) * np.uint64(3)
             for c in (_segment_counts(x), _segment_counts(y))]
    return np.bitwise_count(unary[0] ^ unary[1])


def links_in_cells(cell: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Per row (sorted by cell) the first row of its class among linked rows of one cell."""
    label = np.arange(len(cell))
    i, step = np.arange(len(cell)), 1
    while len(i):
        i = i[i + step < len(cell)]
        i = i[cell[i] == cell[i + step]]
        near = i[_manhattan(prints[i], prints[i + step]) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= max_bits]
        _join_labels(label, near, near + step)
        step += 1
    return label


def fingerprint_links(nodes: DataFrame, max_bits: int = MAX_BITS, block: int = CELL_BLOCK) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints within ``max_bits`` of each other."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in _with_end(batches):
            if batch is not None:
                task = np.concatenate([task, batch.column(0).to_numpy()])
                prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
                cut = int(np.searchsorted(task, task[-1])) if len(task) else 0
            else:
                cut = len(task)
            label = links_in_cells(task[:cut], prints[:cut], max_bits)
            linked = np.flatnonzero(label != np.arange(cut))
            signed = prints[:cut].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(signed[label[linked]]), pa.array(signed[linked])],
                                             names=["a", "b"])
            task, prints = task[cut:], prints[cut:]

    return (_blocks(grid_cells(nodes, max_bits), block).repartition("task")
            .sortWithinPartitions("task", "fingerprint").mapInArrow(scan, "a long, b long").distinct())


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicate_classes(docs: DataFrame, shingle: int = SHINGLE_WORDS,
                           max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: fingerprint and the class of documents linked to it, also through others.

    Returns doc_id, text_key (hash of the text), fingerprint (long), component_id (the least
    ``doc_id`` of the class; NULL if all are NULL) and ``is_kept``, true for one document of each
    class: the one with the least ``doc_id``, then text key. Texts without words (NULL ones too)
    share fingerprint zero and link like any other; rows repeating ``doc_id`` and text are all kept
    or all not.
    """
    prints = checkpointed(docs.select("doc_id", F.xxhash64(text_of()).alias("text_key"),
                                      fingerprint(shingle).alias("fingerprint")))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    nodes = checkpointed(prints.groupBy("fingerprint").agg(F.min(order).alias("first")))
    labels = component_labels(fingerprint_links(nodes, max_bits))
    classed = (nodes.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("label", F.coalesce("label", "fingerprint")))
    heads = classed.groupBy("label").agg(F.min("first").alias("head"))
    heads = classed.select("fingerprint", "label").join(heads, "label").select("fingerprint", "head")
    return (prints.join(heads, "fingerprint", "left")
            .select("doc_id", "text_key", "fingerprint", F.col("head.doc_id").alias("component_id"),
                    order.eqNullSafe(F.col("head")).alias("is_kept")))


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document left of each class of near duplicates; all columns pass through.

    Of rows that share ``doc_id`` and text, the one whose columns have the least hash stays.
    """
    kept = near_duplicate_classes(docs, shingle, max_bits).filter("is_kept").select("doc_id", "text_key")
    whole = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id",
                        F.xxhash64(text_of()).alias("text_key"))
    return (join_document_facts(whole, kept, "left_semi")
            .groupBy("doc_id", "text_key").agg(F.min_by("doc", F.xxhash64("doc")).alias("doc")).select("doc.*"))
