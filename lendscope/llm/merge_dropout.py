"""SentencePiece encoding with seeded merge dropout, and its decoding.

Pieces of a merge-type vocabulary are built by joining neighbours, best merge first. Here each
merge that comes off the agenda is skipped when its own hash falls below the dropout rate. The hash is
keyed by the seed, the document, the word's place in it and the merge's turn on the word's agenda, so a
word is cut in different ways across a text and across texts. Every seed gives other segmentations, the
same seed gives the same ones again, and all of them decode to the text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.shared import text_of

VOCABULARY = "piece_bpe_32k.model"
DROPOUT = 0.1
_SPACE = "▁"
_APART = "\0"
_WORD = re.compile(r" *[^ ]+| +")
#: Longest word that is cut together with others; each longer one has an agenda of its own.
_TOGETHER = 24
#: Words cut together, at most.
_WORDS = 1 << 16
_NEVER = np.iinfo(np.int32).max
_PLACES = 5  # low bits of an agenda entry that hold its place in the word
_SLOTS = 20  # log2 of the size of the table of pairs
_STEP, _MIX_1, _MIX_2 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well mixed 64-bit hash of each number (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


class PairTable:
    """Which pieces join to which, and how early: a hash table for whole arrays of pairs."""

    def __init__(self, joined: dict[tuple[int, int], tuple[int, int]]):
        self._pair = np.full(1 << _SLOTS, -2, np.int64)
        self._order, self._piece = np.zeros((2, 1 << _SLOTS), np.int32)
        for (a, b), (order, piece) in joined.items():
            slot = int(self._slots(np.array([a << 32 | b]))[0])
            while self._pair[slot] >= 0:
                slot = (slot + 1) % (1 << _SLOTS)
            self._pair[slot], self._order[slot], self._piece[slot] = a << 32 | b, order, piece

    @staticmethod
    def _slots(pairs: np.ndarray) -> np.ndarray:
        return ((pairs.view(np.uint64) * _STEP) >> np.uint64(64 - _SLOTS)).view(np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(order, joined piece) of each pair; the order is negative where two pieces never join."""
        pairs = left.astype(np.int64) << 32 | right
        slots = self._slots(pairs)
        found = self._pair[slots]
        while len(other := np.flatnonzero((found != pairs) & (found >= 0))):  # taken by another pair
            slots[other] = (slots[other] + 1) % (1 << _SLOTS)
            found[other] = self._pair[slots[other]]
        return np.where(found == pairs, self._order[slots], -1), self._piece[slots]


class PieceCoder:
    """Encoder and decoder over a SentencePiece merge vocabulary with byte pieces."""

    def __init__(self, tokenizer_dir: str, dropout: float = DROPOUT, seed: int = 0):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, VOCABULARY))
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self._id = {model.id_to_piece(i): i for i in plain}
        scores = sorted({-model.get_score(i) for i in plain})
        turns = {score: n for n, score in enumerate(scores)}
        self._order = {model.id_to_piece(i): turns[-model.get_score(i)] for i in plain}
        self._byte = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        self._bytes_of = {i: model.id_to_piece(i).replace(_SPACE, " ").encode() for i in plain}
        self._bytes_of |= {i: bytes([b]) for b, i in self._byte.items()}
        self._below = np.uint64(round(dropout * 2**32))
        self._seed = seed
        # The piece of each character that is one; words with others, or a written U+2581, are cut alone.
        self._char = np.full(0x110000, -1, np.int32)
        self._char[:128] = [self._byte[b] for b in range(128)]
        for piece, i in self._id.items():
            if len(piece) == 1:
                self._char[ord(piece)] = i
        self._char[[ord(_SPACE), ord(" ")]] = -1, self._id[_SPACE]
        self._pairs = PairTable({
            (self._id[p[:k]], self._id[p[k:]]): (self._order[p], i) for p, i in self._id.items()
            for k in range(1, len(p)) if p[:k] in self._id and p[k:] in self._id})

    def _skips(self, places: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Whether these turns of the agenda, counted from 1, are skipped for words with these keys."""
        return _mixed(places + turns.astype(np.uint64) * _STEP) >> np.uint64(32) < self._below

    def _cut_together(self, chars: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(pieces, how many each word has) of words given by the pieces of their characters.

        All words take their turns at once. Each is a column of arrays whose rows are the characters
        and an end; ``after`` and ``before`` link the parts that are left.
        """
        n, width = len(sizes), int(sizes.max())
        inside = np.arange(width + 1)[:, None] < sizes
        parts = np.full((width + 1, n), -1, np.int32)
        parts.T[inside.T] = chars
        parts, column = parts.ravel(), np.arange(n)
        after, before = np.arange(n, len(parts) + n), np.arange(-n, len(parts) - n)
        before[:n] = len(parts) - n + column
        agenda, joined = np.full(len(parts), _NEVER, np.int32), np.zeros(len(parts), np.int32)

        def propose(at: np.ndarray, following: np.ndarray) -> None:
            order, joined[at] = self._pairs.of(parts[at], parts[following])
            agenda[at] = np.where(order < 0, _NEVER, order << _PLACES | at // n)

        first = np.flatnonzero(inside[1:].ravel())
        propose(first, first + n)
        turn, rows = np.zeros(1, np.int64), agenda.reshape(-1, n)
        while len(column):
            # Less is earlier, and of equals the first in the word.
            best = rows[:, column].min(0) if len(column) < n // 2 else rows.min(0)[column]
            column, best = column[best < _NEVER], best[best < _NEVER]
            at = (best & (1 << _PLACES) - 1) * n + column
            turn += 1
            skipped = self._skips(places[column], turn)
            agenda[at[skipped]] = _NEVER
            at = at[~skipped]
            gone = after[at]
            following, previous = after[gone], before[at]
            parts[at], parts[gone], agenda[gone] = joined[at], -1, _NEVER
            after[at], before[following] = following, at
            propose(at, following)
            propose(previous, at)
        left = parts.reshape(-1, n).T
        return left[left >= 0], (left >= 0).sum(1)

    def _cut_alone(self, word: str, place: np.uint64) -> list[int]:
        """The same for one word of any length and any characters, with a heap as agenda."""
        # A written U+2581 is kept from merging, so that it decodes as itself and not as a space.
        parts = [_SPACE if c == " " else _APART + c if c == _SPACE else c for c in word]
        after, before, agenda = [*range(1, len(parts) + 1)], [*range(-1, len(parts) - 1)], []
        # Each part and each merge puts at most one and two merges on the agenda.
        skipped = self._skips(place, np.arange(1, 3 * len(word) + 1)).tolist()
        turn = -1

        def propose(i: int, j: int) -> None:
            if i >= 0 and j < len(parts) and (order := self._order.get(joined := parts[i] + parts[j])) is not None:
                heappush(agenda, (order, i, j, joined))

        for i in range(len(parts) - 1):
            propose(i, i + 1)
        while agenda:
            _, i, j, joined = heappop(agenda)
            if not parts[i] or not parts[j] or parts[i] + parts[j] != joined:
                continue  # one of the two has been merged meanwhile
            turn += 1
            if skipped[turn]:
                continue
            parts[i], parts[j], after[i] = joined, "", after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            propose(before[i], i)
            propose(i, after[i])
        ids = []
        for piece in filter(None, parts):
            known = self._id.get(piece)
            ids += [self._byte[b] for b in piece[-1].encode("utf-8", "replace")] if known is None else [known]
        return ids

    def _cut(self, words: list[str], places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, how many each word has) of words with these keys."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes) - sizes
        chars = self._char[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)]
        alone = (sizes > _TOGETHER) | (np.minimum.reduceat(chars, starts) < 0)
        found, counts = [], np.zeros(len(words), np.int64)
        for least, most in ((0, 6), (6, 10), (10, _TOGETHER)):
            if len(group := np.flatnonzero((sizes > least) & (sizes <= most) & ~alone)):
                of = np.repeat(starts[group] - np.cumsum(sizes[group]) + sizes[group], sizes[group])
                ids, counts[group] = self._cut_together(chars[of + np.arange(len(of))], sizes[group], places[group])
                found.append((group, ids))
        for i in np.flatnonzero(alone):
            ids = np.array(self._cut_alone(words[i], places[i]), np.int32)
            counts[i] = len(ids)
            found.append((np.array([i]), ids))
        out, starts = np.empty(counts.sum(), np.int32), np.cumsum(counts) - counts
        for group, ids in found:
            n = counts[group]
            out[np.repeat(starts[group] - np.cumsum(n) + n, n) + np.arange(len(ids))] = ids
        return out, counts

    def encode_all(self, texts: list[str], documents: list[int | None]) -> list[np.ndarray]:
        """Piece ids of each document's text; the empty text has none."""
        from xxhash import xxh3_64_intdigest

        words, places, ends = [], [], [0]
        for text, document in zip(texts, documents):
            if text:
                new = _WORD.findall(" " + text) if "  " in text or text[0] == " " or text[-1] == " " or "\0" in text else (
                    " " + text.replace(" ", "\0 ")).split("\0")
                # The text is in the key as well, so that documents without an id differ too.
                key = np.uint64(xxh3_64_intdigest(f"{self._seed} {document} {text}".encode("utf-8", "replace")))
                places.append(_mixed(key + np.arange(1, len(new) + 1, dtype=np.uint64) * _STEP))
                words += new
            ends.append(len(words))
        if not words:
            return [np.empty(0, np.int32)] * len(texts)
        places = np.concatenate(places)
        parts = [self._cut(words[i:i + _WORDS], places[i:i + _WORDS]) for i in range(0, len(words), _WORDS)]
        ids = np.concatenate([ids for ids, _ in parts])
        sums = np.cumsum(np.concatenate([[0], *(counts for _, counts in parts)]))
        return np.split(ids, sums[ends[1:-1]])

    def encode(self, text: str, document: int | None = None) -> np.ndarray:
        """Piece ids of one document's text."""
        return self.encode_all([text], [document])[0]

    def decode(self, ids) -> str:
        """The text that was encoded."""
        return b"".join(map(self._bytes_of.__getitem__, ids))[1:].decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _coder(folder: str, dropout: float, seed: int) -> PieceCoder:
    """One coder for all tasks of a Python worker."""
    return PieceCoder(folder, dropout, seed)


def segment(docs: DataFrame, tokenizer_dir: str | None = None, dropout: float = DROPOUT,
            seed: int = 0) -> DataFrame:
    """(doc_id, ids, restored): each text's piece ids, and the text that they decode to.

    ``dropout`` 0 gives the vocabulary's usual segmentation, and another ``seed`` another set of
    segmentations. A NULL text counts as empty and has no ids. Rows are independent; only rows
    that agree in both id and text are sure to be cut alike.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(folder, dropout, seed)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                coded = coder.encode_all(part.column(1).to_pylist(), part.column(0).to_pylist())
                ends = np.cumsum([0, *map(len, coded)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(coded)))
                restored = pa.array([coder.decode(x.tolist()) for x in coded], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), ids, restored],
                                                 names=["doc_id", "ids", "restored"])

    return (docs.select(F.col("doc_id").cast("long"), text_of())
            .mapInArrow(scan, "doc_id long, ids array<int>, restored string"))
