"""Fill-in-middle training texts: a document's middle moves to its end, behind markers.

Every document is cut in three at two places drawn from a hash of its id. It leaves its task in pieces of
bounded length that are keyed by document and place in the output. Each partition is sorted by these
keys and streams through incremental digests, so that no step needs a whole long document. To
restore the text, the pieces are named by the markers in the output and sorted once more, in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.shared import text_of

#: Marker of each part, in the order of the text.
MARKERS = {"prefix": "<P>", "middle": "<M>", "suffix": "<S>"}
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
PLAIN = "plain"
#: Percent of documents that stay as they are, and of the others that begin with the suffix.
PLAIN_PERCENT, SPM_PERCENT = 10, 20
#: Code points in a piece, without its marker.
PIECE_CHARS = 1 << 16
_PART_OF = {marker: i for i, marker in enumerate(MARKERS.values())}
_ABOUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long"
_PIECES = f"{_ABOUT}, pieces long, key long, row long, place long, text string"


def output_pieces(text: str, form: str, prefix: int | None, middle: int | None,
                  most: int = PIECE_CHARS) -> Iterator[str]:
    """The output of a text in order; each part starts a new piece with its marker."""
    if form == PLAIN:
        parts = [("", 0, len(text))]
    else:
        ends = 0, prefix, prefix + middle, len(text)
        spans = {name: (MARKERS[name], ends[i], ends[i + 1]) for i, name in enumerate(MARKERS)}
        parts = [spans[name] for name in FORMS[form]]
    for marker, start, end in parts:
        yield marker + text[start:min(start + most, end)]
        for at in range(start + most, end, most):
            yield text[at:min(at + most, end)]


def _cut(docs: DataFrame, seed: int, plain_percent: int, spm_percent: int) -> DataFrame:
    """Each document's form and cuts."""
    def draw(i: int) -> Column:
        return F.conv(F.substring("drawn", 8 * i + 1, 8), 16, 10).cast("long")

    marked = F.lit(False)
    for marker in MARKERS.values():
        marked |= F.contains("text", F.lit(marker))
    plain = (F.col("n") == 0) | marked | (draw(2) % 100 >= 100 - plain_percent)
    ends = [draw(i) % (F.col("n") + 1) for i in (0, 1)]
    cut = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"), F.length(text_of()).cast("long").alias("n"),
        F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256).alias("drawn"))
    form = F.when(plain, PLAIN).when(draw(3) % 100 < spm_percent, "spm").otherwise("psm")
    return cut.withColumn("form", form).select(
        "doc_id", "n", "form", F.when(F.col("form") != PLAIN, F.least(*ends)).alias("prefix_chars"),
        F.when(F.col("form") != PLAIN, F.greatest(*ends) - F.least(*ends)).alias("middle_chars"),
        F.xxhash64("doc_id", "text").alias("key"), F.monotonically_increasing_id().alias("row"), "text")


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = PLAIN_PERCENT,
                   spm_percent: int = SPM_PERCENT, texts: bool = True, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """One row per document: doc_id, n, form, prefix_chars, middle_chars, output, output_sha256, restored_sha256.

    ``n`` and the lengths of prefix and middle count code points; the two are NULL for the plain form,
    which texts that are empty or hold a marker always have. A NULL text counts as empty. Rows
    that repeat a ``doc_id`` are documents of their own, cut at places drawn alike. ``restored_sha256`` is
    the digest of the text as rebuilt from the output and the form alone. Without ``texts`` there is
    no ``output``, and memory doesn't depend on the length of texts after the first step.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: pa.RecordBatch, of: list, counts: list, places: list, pieces: list) -> pa.RecordBatch:
            about = rows.take(pa.array(of, pa.int64()))
            return pa.RecordBatch.from_arrays(
                [*about.columns[:5], pa.array(counts, pa.int64()), *about.columns[5:7], pa.array(places, pa.int64()),
                 pa.array(pieces, pa.string())], names=[c.split()[0] for c in _PIECES.split(", ")])

        for batch in batches:
            rows, held = batch.drop_columns(["text"]), ([], [], [], [])
            size = 0
            for i, (form, a, b, text) in enumerate(zip(*(batch[c].to_pylist() for c in (
                    "form", "prefix_chars", "middle_chars", "text")))):
                count = sum(1 for _ in output_pieces(text, form, a, b, piece_chars))
                for place, piece in enumerate(output_pieces(text, form, a, b, piece_chars)):
                    for column, value in zip(held, (i, count, place, piece)):
                        column.append(value)
                    size += len(piece)
                    if size > 64 * piece_chars:
                        yield batch_of(rows, *held)
                        held, size = ([], [], [], []), 0
            yield batch_of(rows, *held)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Digests of the outputs, on the last piece of each; pieces get the part of the text that they are in."""
        digest, written, part = sha256(), [], 0
        for batch in batches:
            parts, rest, outputs, digests = [], [], [], []
            for form, count, place, piece in zip(*(batch[c].to_pylist() for c in ("form", "pieces", "place", "text"))):
                digest.update(piece.encode("utf-8", "replace"))
                if texts:
                    written.append(piece)
                if form == PLAIN:
                    part = 0
                elif (marker := piece[:3]) in _PART_OF:
                    part, piece = _PART_OF[marker], piece[3:]
                parts.append(part)
                rest.append(piece)
                last = place == count - 1
                digests.append(digest.hexdigest() if last else None)
                outputs.append("".join(written) if last and texts else None)
                if last:
                    digest, written = sha256(), []
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(rest, pa.string()), pa.array(parts, pa.int64()),
                 pa.array(outputs, pa.string()), pa.array(digests, pa.string())],
                names=[*batch.schema.names, "part", "output", "output_sha256"])

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Digests of the texts, from their pieces in the order of the text: one row a document."""
        digest, seen, output, output_digest = sha256(), 0, None, None
        for batch in batches:
            ends, outputs, written, restored = [], [], [], []
            for i, (count, piece, text, known) in enumerate(zip(*(batch[c].to_pylist() for c in (
                    "pieces", "text", "output", "output_sha256")))):
                digest.update(piece.encode("utf-8", "replace"))
                seen += 1
                if known:
                    output, output_digest = text, known
                if seen == count:
                    ends.append(i)
                    outputs.append(output)
                    written.append(output_digest)
                    restored.append(digest.hexdigest())
                    digest, seen = sha256(), 0
            done = batch.take(pa.array(ends, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*done.columns[:5], *(pa.array(c, pa.string()) for c in (outputs, written, restored))],
                names=[*batch.schema.names[:5], "output", "output_sha256", "restored_sha256"])

    pieces = _cut(docs, seed, plain_percent, spm_percent).mapInArrow(emit, _PIECES)
    written = (pieces.repartition("key").sortWithinPartitions("key", "row", "place")
               .mapInArrow(write, f"{_PIECES}, part long, output string, output_sha256 string"))
    found = (written.sortWithinPartitions("key", "row", "part", "place")
             .mapInArrow(restore, f"{_ABOUT}, output string, output_sha256 string, restored_sha256 string"))
    return found if texts else found.drop("output")
