"""Packing tokenised documents into training sequences of a fixed length.

Each partition keeps a fixed number of open windows. A document's full windows are written at once;
its rest goes to the open window that it fills best. When it fits none and no more may be opened,
the fullest window is filled up with the head of the piece and emitted, and the remainder is placed
like a new piece. What is open at the end of a partition is merged into full windows, and the one
partial window per partition is merged again with those of other partitions, a bounded number at a
time, so padding is at most one partial window for a thousand partitions.
"""

from __future__ import annotations

import base64
import json
import os
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.shared import stored, text_of

SEQUENCE_TOKENS = 1024
OPEN_WINDOWS = 64
END_OF_DOCUMENT = 0
#: Partial windows merged by one task.
MERGED_TOGETHER = 1024
VOCABULARY = "byte_bpe_50k.tiktoken"
#: The same vocabulary with its added tokens, which stand for themselves wherever a text has them.
ADDED_TOKENS = "byte_bpe_50k.json"
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "ids binary, partial boolean")
_WIDTH = 4
# How this vocabulary splits text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Byte-level BPE ids as little-endian unsigned 32-bit integers, with a bounded word memory.

    This vocabulary never joins text across a single space that is followed by a word, so words
    are encoded one by one and common ones come from memory. Texts with an added token, such as
    <|endoftext|>, are encoded whole, as white space before it counts as the end of a text.
    """

    def __init__(self, tokenizer_dir: str, remembered: int = 300_000):
        import tiktoken

        with open(os.path.join(tokenizer_dir, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        with open(os.path.join(tokenizer_dir, ADDED_TOKENS), encoding="utf-8") as file:
            self._added = {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}
        self._encoding = tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks,
                                           special_tokens=self._added)
        self._words: dict[str, bytes] = {}
        self._remembered = remembered

    def _plain(self, text: str) -> bytes:
        return array("I", self._encoding.encode_ordinary(text)).tobytes()

    def _new_word(self, word: str) -> bytes:
        ids = self._plain(" " + word)
        if len(self._words) < self._remembered and len(word) < 40:
            self._words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self._added):
            return array("I", self._encoding.encode(text, allowed_special="all")).tobytes()
        if "  " in text or text.endswith(" "):
            return self._plain(text)
        known, new = self._words.get, self._new_word
        first, *words = text.split(" ")
        return self._plain(first) + b"".join([known(w) or new(w) for w in words])


class Packer:
    """Online best-fit packing with a bounded number of open windows."""

    def __init__(self, length: int, open_windows: int, first_id: int):
        self.length, self.most, self.next_id = length, open_windows, first_id
        self._free: list[tuple[int, int]] = []  # (free tokens, window), sorted
        self._held: dict[int, list[tuple]] = {}
        self._opened = 0

    def _emit(self, pieces: list[tuple], partial: bool = False) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, total in pieces:
            n = len(ids) // _WIDTH
            yield doc, start, n, total, self.next_id, offset, ids, partial
            offset += n
        self.next_id += 1

    def add(self, doc, start: int, ids: bytes, total: int) -> Iterator[tuple]:
        """Place the tokens ``ids`` of ``doc`` that begin at ``start``; yields emitted pieces."""
        full = self.length * _WIDTH
        while len(ids) >= full:
            yield from self._emit([(doc, start, ids[:full], total)])
            start, ids = start + self.length, ids[full:]
        while ids:
            n = len(ids) // _WIDTH
            at = bisect_left(self._free, (n, -1))
            if at < len(self._free):
                free, window = self._free.pop(at)
            elif len(self._free) < self.most:
                free, window = self.length, self._opened
                self._opened += 1
                self._held[window] = []
            else:
                free, window = self._free.pop(0)
            part = ids[:free * _WIDTH]
            self._held[window].append((doc, start, part, total))
            start, ids = start + len(part) // _WIDTH, ids[len(part):]
            if free > n:
                insort(self._free, (free - n, window))
            else:
                yield from self._emit(self._held.pop(window))

    def finish(self) -> Iterator[tuple]:
        """Merge the open windows into full ones and, at most, one partial window."""
        merged, room = [], self.length
        for window in sorted(self._held):
            for doc, start, ids, total in self._held[window]:
                while ids:
                    part = ids[:room * _WIDTH]
                    merged.append((doc, start, part, total))
                    start, ids = start + len(part) // _WIDTH, ids[len(part):]
                    room -= len(part) // _WIDTH
                    if not room:
                        yield from self._emit(merged)
                        merged, room = [], self.length
        if merged:
            yield from self._emit(merged, partial=True)
        self._free, self._held = [], {}


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [x.split()[0] for x in PIECES.split(", ")]
    kinds = [pa.int64()] * 6 + [pa.binary(), pa.bool_()]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, length: int = SEQUENCE_TOKENS,
                   open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, doc_tokens, sequence_id, offset, ids.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit integers; the pieces of a
    sequence, by ``offset``, have no gap. Every document ends with id 0, so a NULL or empty text is
    one token. Rows that repeat a ``doc_id``, or have none, are packed like any others.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(folder)
        packer = Packer(length, open_windows, TaskContext.get().partitionId() << 32)
        end = END_OF_DOCUMENT.to_bytes(_WIDTH, "little")
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                rows += packer.add(doc, 0, ids, len(ids) // _WIDTH)
                if len(rows) >= 10_000:
                    yield _batch(rows)
                    rows = []
            yield _batch(rows)
        yield _batch(list(packer.finish()))

    def merge(key: tuple, pieces: pa.Table) -> pa.Table:
        packer = Packer(length, open_windows, (1 << 62) + (key[0].as_py() << 32))
        rows = []
        for p in pieces.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist():
            rows += packer.add(p["doc_id"], p["start"], p["ids"], p["doc_tokens"])
        return pa.Table.from_batches([_batch([*rows, *packer.finish()])])

    packed = stored(docs.select(F.col("doc_id").cast("long"), text_of()).mapInArrow(pack, PIECES),
                    "packed_sequences")
    together = F.floor(F.shiftright("sequence_id", 32) / MERGED_TOGETHER)
    rest = packed.filter("partial").groupBy(together).applyInArrow(merge, PIECES)
    return packed.filter("not partial").unionByName(rest).drop("partial")
