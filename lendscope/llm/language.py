"""Language of texts from a linear-chain conditional random field over their words.

Every word gets scores for each language from its affixes, its character n-grams and a lexicon of
words seen in training; learned transitions say how readily a text switches language between words.
The forward-backward algorithm turns both into each word's probabilities, so code-switched text is
labelled word by word, and a text's language is the one with the largest share.

Chains hold up to 64 words, a long text is a row of chains, and many chains are solved together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lendscope.llm.samples import labelled_sample
from lendscope.llm.shared import text_of

CHAIN_WORDS = 64
SAMPLE_DOCUMENTS = 2000
UNKNOWN = "und"
_SLOTS = 1 << 17
_LETTER = re.compile(r"[^\W\d_]")
_IN_WORD = np.zeros(256, bool)
_IN_WORD[list(b"abcdefghijklmnopqrstuvwxyz")] = True
_IN_WORD[0x80:] = True


def word_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text of each word, features per word, n-gram features, first n-gram of each word)."""
    coded = [t.lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"    " + b"    ".join(coded) + b"    ", np.uint8).astype(np.uint32)
    inside = _IN_WORD[data]
    edge = np.flatnonzero(np.diff(inside.astype(np.int8)))
    start, end = edge[::2] + 1, edge[1::2] + 1
    text = np.searchsorted(np.cumsum([4 + len(c) for c in coded]), start, side="right")

    def slot(kind: int, value: np.ndarray) -> np.ndarray:
        x = (value + np.uint32(kind * 0x3C6EF372 & 0xFFFFFFFF)) * np.uint32(0x9E3779B1)
        return (x ^ x >> np.uint32(15)) % np.uint32(_SLOTS)

    # Running codes of the last one to four bytes, blank outside the word.
    letters = np.where(inside, data, 0)
    two = letters[1:] | letters[:-1] << np.uint32(8)
    grams = slot(1, two[1:] | letters[:-2] << np.uint32(16))
    size = end - start
    own = np.zeros(len(start), np.uint32)
    for k in range(int(min(size.max(initial=0), 12))):
        more = size > k
        own[more] = own[more] * np.uint32(31) + data[start[more] + k]
    third, third_last = np.where(size > 2, (letters[start + 2], letters[end - 3]), 0).astype(np.uint32)
    affixes = [slot(2, letters[start]), slot(3, two[start]),
               slot(4, two[start] << np.uint32(8) | third),
               slot(5, two[end - 2]), slot(6, two[end - 2] | third_last << np.uint32(16)),
               slot(7, own * np.uint32(13) + size.astype(np.uint32))]
    return text, np.stack(affixes, 1), grams, start - 1


class LanguageModel:
    """Word and transition weights of the random field."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.weights = np.zeros((_SLOTS, len(languages)), np.float32)
        self.moves = np.zeros((len(languages),) * 2, np.float32)

    def emissions(self, affixes: np.ndarray, grams: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Score of each language for each word."""
        out = self.weights[affixes].sum(1)
        return out + np.add.reduceat(self.weights[grams], first) if len(first) else out

    def marginals(self, scores: np.ndarray, chain: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probabilities, and the expected number of moves between languages."""
        n, k = (int(chain[-1]) + 1 if len(chain) else 0), len(self.languages)
        e, real = np.ones((CHAIN_WORDS, n, k), np.float32), np.zeros((CHAIN_WORDS, n, 1), bool)
        e[at, chain] = np.exp(np.maximum(scores - scores.max(1, keepdims=True), -30))
        real[at, chain] = True
        move = np.exp(self.moves - self.moves.max())
        forward, back = np.empty_like(e), np.ones_like(e)
        forward[0] = e[0] / e[0].sum(1, keepdims=True)
        for t in range(1, CHAIN_WORDS):
            x = (forward[t - 1] @ move) * e[t]
            forward[t] = x / x.sum(1, keepdims=True)
        for t in range(CHAIN_WORDS - 2, -1, -1):
            x = (e[t + 1] * back[t + 1]) @ move.T
            back[t] = np.where(real[t + 1], x / x.sum(1, keepdims=True), 1)
        both = forward * back
        both /= both.sum(2, keepdims=True)
        ahead = e[1:] * back[1:]
        total = np.einsum("tni,ij,tnj->tn", forward[:-1], move, ahead)
        share = np.where(real[1:, :, 0], 1 / np.maximum(total, 1e-30), 0)
        moves = np.einsum("tni,tnj,tn->ij", forward[:-1], ahead, share, optimize=True) * move
        return both[at, chain], moves

    def fit(self, texts: list[str], labels: list[str], epochs: int = 4, rate: float = 0.3) -> LanguageModel:
        """Adaptive gradient ascent of the chains' log likelihood.

        Texts are joined end to end, so that chains which run from one text into the next show
        changes of language.
        """
        label_of = np.array([self.languages.index(x) for x in labels])
        seen = np.full_like(self.weights, 1e-2)
        seen_moves = np.full_like(self.moves, 1e-2)
        eye = np.eye(len(self.languages), dtype=np.float32)
        parts = np.array_split(np.arange(len(texts)), max(1, len(texts) // 50))
        for part in [p for _ in range(epochs) for p in parts]:
            text, affixes, grams, first = word_features([texts[i] for i in part])
            if not len(text):
                continue
            word = np.arange(len(text))
            chain, at = word // CHAIN_WORDS, word % CHAIN_WORDS
            truth = label_of[part][text]
            got, moves = self.marginals(self.emissions(affixes, grams, first), chain, at)
            gap = eye[truth] - got
            of_gram = np.zeros(len(grams), np.int64)
            of_gram[first[1:]] = 1
            of_gram = np.cumsum(of_gram)
            step = np.stack([np.bincount(grams, gap[of_gram, k], _SLOTS)
                             + np.bincount(affixes.ravel(), np.repeat(gap[:, k], affixes.shape[1]), _SLOTS)
                             for k in range(gap.shape[1])], 1) / len(text)
            seen += step**2 * 1e4
            self.weights += (rate * step * 1e2 / np.sqrt(seen)).astype(np.float32)
            self.weights[grams[0]] = 0  # the blank between words says nothing
            true_moves = np.zeros_like(self.moves)
            inner = np.flatnonzero(at[1:] > 0)
            np.add.at(true_moves, (truth[inner], truth[inner + 1]), 1)
            step = (true_moves - moves) / len(text)
            seen_moves += step**2 * 1e4
            self.moves += rate * step * 1e2 / np.sqrt(seen_moves)
        return self

    def label_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(text of each word, probabilities of each language)."""
        text, affixes, grams, first = word_features(texts)
        begin = np.searchsorted(text, text)
        within = np.arange(len(text)) - begin
        at = within % CHAIN_WORDS
        chain = np.cumsum(at == 0) - 1
        return text, self.marginals(self.emissions(affixes, grams, first), chain, at)[0]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and its share of the words, for each text."""
        share = np.zeros((len(texts), len(self.languages)))
        text, words = self.label_words(texts)
        if len(text):
            for k in range(share.shape[1]):
                share[:, k] = np.bincount(text, words[:, k], len(texts))
        share /= np.maximum(share.sum(1, keepdims=True), 1e-9)
        best = share.argmax(1)
        known = [bool(_LETTER.search(t)) for t in texts]
        return ([self.languages[b] if k else UNKNOWN for b, k in zip(best, known)],
                np.where(known, np.minimum(share.max(1), 1), 0))


def train_language_model(docs: DataFrame, most: int = SAMPLE_DOCUMENTS) -> LanguageModel | None:
    """A model learned from at most ``most`` rows of text and lang; None without any."""
    sample = labelled_sample(docs, docs.selectExpr("doc_id", "lang as label"), most).collect()
    rows = [(r.text, r.label) for r in sorted(sample)]
    return LanguageModel(sorted({x for _, x in rows})).fit(*map(list, zip(*rows))) if rows else None


def _parts(texts: list[str], most: int = 500_000) -> Iterator[list[str]]:
    """Runs of whole texts of about ``most`` characters."""
    part, size = [], 0
    for t in texts:
        part.append(t)
        size += len(t)
        if size >= most:
            yield part
            part, size = [], 0
    if part:
        yield part


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (its share of the text's words), replacing such columns.

    A text that is NULL or has no letter, and every text when there is no model, is ``und`` with score 0.
    Rows are independent, so equal texts get equal results, in repeated rows too.
    """
    @pandas_udf("lang_pred string, score double")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [(UNKNOWN, 0.0)] * len(texts) if model is None else [
                row for part in _parts(list(texts)) for row in zip(*model.predict(part))]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    rest = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(F.struct(*rest).alias("doc"), language(text_of()).alias("found")).select("doc.*", "found.*")
