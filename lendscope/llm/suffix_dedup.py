"""Removal of every byte that lies in a long string which starts more than once in the collection.

Comparing all suffixes of all texts at once would take as many rounds over the whole collection as
the longest text has bytes. Instead, equal strings are first brought together: every window of 400
bytes is filed under its anchor, the 100-byte gram in it with the least hash, so equal windows have
the same anchor at the same offset. Neighbouring windows with one anchor form a segment; the shorter
the gram, the fewer the segments, but the more often one repeats by chance. A text that goes round
in circles has the same segment over and over; such a run is one row with a count. A segment
whose whole text occurs twice needs no sorting. What is left of the anchors that occur more than
once is cut out of the texts, aligned at the anchor and ordered column by column, which gives the
common prefixes and so the repeated windows (see ``column_bwt``).

An anchor with more different segments than one collection takes, such as one in a passage that a
third of all documents quote, is resolved by counting its windows' hashes instead; that count
combines before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from lendscope.llm.column_bwt import repeated_windows
from lendscope.llm.shared import checkpointed, join_document_facts, stored, text_of

WINDOW_BYTES = 400
#: An anchor has one byte for so many of a window.
ANCHOR_PART = 4
#: Most segments ordered together by one task.
COLLECTION = 8192
_BASE = 0x9E3779B97F4A7C15
_PART = 1 << 20  # bytes of a text hashed at once


class WindowHashes:
    """Hashes of any stretch of a text in constant time, from running sums of weighted bytes."""

    def __init__(self, base: int = _BASE):
        self._base, self._powers, self._inverse = base, np.empty(0, np.uint64), np.empty(0, np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        if len(self._powers) <= len(data):
            n = 2 * len(data) + 1
            self._powers = np.cumprod(np.full(n, self._base, np.uint64))
            self._inverse = np.cumprod(np.full(n, pow(self._base, -1, 1 << 64), np.uint64))
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self._powers[:len(data)], out=out[1:])
        return out

    def of(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (sums[end] - sums[start]) * self._inverse[start] + (end - start).astype(np.uint64)
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def text_segments(data: np.ndarray, hashes: WindowHashes, window: int) -> tuple[np.ndarray, ...]:
    """(anchor hash, segment hash, start, bytes before the anchor, windows, times) of a text's segments.

    A segment that follows itself ``times`` times, each ``windows`` bytes on, is named once.
    """
    gram = window // ANCHOR_PART
    sums = hashes.sums(data)
    at = np.arange(len(data) - gram + 1)
    grams = hashes.of(sums, at, at + gram)
    # The least hash in each window, the first of equals: the place stands in the low bits.
    least = (grams & ~np.uint64(_PART * 2 - 1)) | at.astype(np.uint64)
    covered, reach = 1, window - gram + 1
    while covered < reach:
        step = min(covered, reach - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    anchor = (least & np.uint64(_PART * 2 - 1)).astype(np.int64)
    start = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    windows = np.diff(np.append(start, len(anchor)))
    place = anchor[start]
    found = grams[place], hashes.of(sums, start, start + windows + window - 1), place - start
    first = np.flatnonzero(np.append(True, np.any([x[1:] != x[:-1] for x in found], axis=0)))
    anchors, kinds, before = (x[first] for x in found)
    return anchors, kinds, start[first], before, windows[first], np.diff(np.append(first, len(start)))


def segments(docs: DataFrame, window: int) -> DataFrame:
    """One row per segment of every text, with the document it is in."""
    names = ["doc_id", "text_key", "anchor", "kind", "start", "before", "windows", "times"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WindowHashes()
        for batch in batches:
            found, rows = [], []
            for row, text in enumerate(batch.column(2)):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.empty(0)
                for begin in range(0, len(data) - window + 1, _PART):
                    part = text_segments(data[begin:begin + _PART + window - 1], hashes, window)
                    found.append((*part[:2], part[2] + begin, *part[3:]))
                    rows.append(np.full(len(part[0]), row))
            if found:
                columns = [np.concatenate(c) for c in zip(*found)]
                of = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(of), batch.column(1).take(of),
                     *(pa.array(c.view(np.int64)) for c in columns)], names=names)

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text_of()), text_of().cast("binary"))
    return texts.mapInArrow(scan, ", ".join(f"{n} long" for n in names))


def _cut_out(docs: DataFrame, kinds: DataFrame) -> DataFrame:
    """The bytes of one occurrence of each of ``kinds``."""
    wanted = kinds.groupBy("place.doc_id", "place.text_key").agg(F.collect_list(F.struct(
        "anchor", "kind", "n", "segments", "place.start", "place.before", "place.bytes")).alias("wanted"))
    texts = docs.select("doc_id", F.xxhash64(text_of()).alias("text_key"), text_of().cast("binary").alias("data"))
    return (join_document_facts(texts, wanted, "inner").select("data", F.explode("wanted").alias("w"))
            .select("w.anchor", "w.kind", "w.n", "w.segments", "w.before",
                    F.expr("substring(data, int(w.start) + 1, int(w.bytes))").alias("data")))


def _runs(flags: np.ndarray, window: int) -> list[dict]:
    """Spans of bytes that the windows starting at true ``flags`` cover."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"from": int(a), "to": int(b) + window - 1} for a, b in zip(edges[::2], edges[1::2])]


SPANS = "anchor long, kind long, spans array<struct<from: long, to: long>>"


def ordered_repeats(cut: DataFrame, window: int, collection: int = COLLECTION) -> DataFrame:
    """Repeated spans within segments, from the suffix order of collections of whole anchors."""
    reach = window - window // ANCHOR_PART

    def solve(rows: list[dict]) -> pa.RecordBatch:
        codes = np.zeros((len(rows), reach + window), np.uint8)
        for i, r in enumerate(rows):
            codes[i, reach - r["before"]:][:len(r["data"])] = np.frombuffer(r["data"], np.uint8) + 1
        found = repeated_windows(codes, window)
        out = [(r["anchor"], r["kind"], spans) for i, r in enumerate(rows) if r["n"] == 1
               and (spans := _runs(found[i, reach - r["before"]:], window))]
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 3, kinds)],
            names=["anchor", "kind", "spans"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, whole = [], 0  # whole: rows before the last anchor, which may go on
        for batch in batches:
            for r in batch.to_pylist():
                if rows and r["anchor"] != rows[-1]["anchor"]:
                    whole = len(rows)
                    if whole >= collection // 2:
                        yield solve(rows)
                        rows = []
                rows.append(r)
        if rows:
            yield solve(rows)

    return cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(scan, SPANS)


def counted_repeats(cut: DataFrame, window: int) -> DataFrame:
    """As ``ordered_repeats``, by counting the hashes of all windows: for anchors of any size."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WindowHashes(), WindowHashes(_BASE ^ 0xFF00FF00)
        for batch in batches:
            for r in batch.to_pylist():
                data = np.frombuffer(r["data"], np.uint8)
                at = np.arange(len(data) - window + 1)
                a, b = (h.of(h.sums(data), at, at + window).view(np.int64) for h in hashes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a), pa.array(b), *(pa.array(np.full(len(at), r[c])) for c in ("anchor", "kind", "n")),
                     pa.array(at), pa.array(np.full(len(at), len(at)))],
                    names=["a", "b", "anchor", "kind", "n", "at", "windows"])

    @pandas_udf("array<struct<from: long, to: long>>")
    def others(windows: pd.Series, single: pd.Series) -> pd.Series:
        return pd.Series([_runs(~np.isin(np.arange(n), s), window) for n, s in zip(windows, single)])

    rows = cut.mapInArrow(scan, "a long, b long, anchor long, kind long, n long, at long, windows long")
    # Windows seen once name their only place; all other windows of a segment are repeated.
    single = (rows.groupBy("a", "b").agg(F.sum("n").alias("n"), F.min(F.struct("anchor", "kind", "at")).alias("w"))
              .filter("n = 1").groupBy("w.anchor", "w.kind").agg(F.collect_list("w.at").alias("single")))
    sizes = cut.filter("n = 1").select("anchor", "kind", (F.length("data") - (window - 1)).alias("windows"))
    return (sizes.join(single, ["anchor", "kind"], "left")
            .select("anchor", "kind", others("windows", F.coalesce("single", F.array().cast("array<long>"))).alias("spans"))
            .filter(F.size("spans") > 0))


def repeated_spans(docs: DataFrame, window: int = WINDOW_BYTES, collection: int = COLLECTION) -> DataFrame:
    """(doc_id, text_key, spans): the merged byte ranges of each text that repeated windows cover."""
    every = stored(segments(docs, window), "text_segments")
    # Stored before the join, so that Spark can split the segments of a very common anchor.
    busy = stored(every.groupBy("anchor").agg(F.sum("times").alias("uses")).filter("uses > 1").select("anchor"),
                  "repeated_anchor_keys")
    parts = stored(every.join(busy, "anchor"), "repeated_anchors")  # all that can hold a repeated window
    kinds = checkpointed(parts.groupBy("anchor", "kind").agg(
        F.sum("times").alias("n"), F.min(F.struct(
            "doc_id", "text_key", "start", "before", (F.col("windows") + window - 1).alias("bytes"))).alias("place")))
    kinds = kinds.join(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("segments")), "anchor")
    cut = stored(_cut_out(docs, kinds.filter("segments > 1")), "repeated_segments")
    whole = kinds.filter("n > 1").select("anchor", "kind", F.array(F.struct(
        F.lit(0).cast("long").alias("from"), F.col("place.bytes").alias("to"))).alias("spans"))
    spans = (whole.unionByName(ordered_repeats(cut.filter(F.col("segments") <= collection), window, collection))
             .unionByName(counted_repeats(cut.filter(F.col("segments") > collection), window)))

    @pandas_udf("array<struct<from: long, to: long>>")
    def merged(spans: pd.Series) -> pd.Series:
        out = []
        for row in spans:
            joined = []
            for a, b in sorted((s["from"], s["to"]) for s in row):
                if joined and a <= joined[-1]["to"]:
                    joined[-1]["to"] = max(joined[-1]["to"], b)
                else:
                    joined.append({"from": a, "to": b})
            out.append(joined)
        return pd.Series(out)

    # A segment that follows itself is repeated as a whole, and so is the run of its places.
    last = F.col("start") + (F.col("times") - 1) * F.col("windows")
    return (parts.join(spans, ["anchor", "kind"])
            .select("doc_id", "text_key", "start", last.alias("last"), F.explode("spans").alias("s"))
            .groupBy("doc_id", "text_key").agg(F.collect_set(F.struct(
                (F.col("start") + F.col("s.from")).alias("from"), (F.col("last") + F.col("s.to")).alias("to"))).alias("s"))
            .select("doc_id", "text_key", merged("s").alias("spans")))


@pandas_udf(StringType())
def readable(kept: pd.Series) -> pd.Series:
    """Kept bytes as text; of a character that was cut in two, nothing stays."""
    return kept.map(lambda data: bytes(data).decode("utf-8", "ignore"))


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES, collection: int = COLLECTION) -> DataFrame:
    """``docs`` with ``kept`` (the bytes left of each text) and ``removed`` (the spans taken out).

    Texts count as UTF-8 bytes, a NULL text as empty, and matches never cross documents. All copies
    of a repeated string go, the first one too. Rows that repeat ``doc_id`` and text are two
    documents with equal strings. Input columns named ``kept`` or ``removed`` are replaced.
    """
    spans = repeated_spans(docs, window, collection)
    rest = [c for c in docs.columns if c not in ("kept", "removed")]
    whole = docs.select(F.struct(*rest).alias("doc"), "doc_id", F.xxhash64(text_of()).alias("text_key"),
                        text_of().cast("binary").alias("data"))
    cut = (join_document_facts(whole, spans, "left")
           .withColumn("spans", F.coalesce("spans", F.array().cast("array<struct<from: long, to: long>>"))))
    gaps = F.zip_with(F.concat(F.array(F.lit(0).cast("long")), F.col("spans.to")),
                      F.concat(F.col("spans.from"), F.array(F.length("data").cast("long"))),
                      lambda a, b: F.struct(a.alias("from"), b.alias("to")))
    kept = F.aggregate(gaps, F.lit(b""), lambda done, g: F.concat(done, F.substring(
        F.col("data"), (g["from"] + 1).cast("int"), (g["to"] - g["from"]).cast("int"))))
    return cut.select("doc.*", kept.alias("kept"), F.col("spans").alias("removed"))
