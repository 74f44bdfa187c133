"""Segmentations under merge dropout decode to the text and can be made again."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from xxhash import xxh3_64_intdigest

from lendscope.llm.merge_dropout import VOCABULARY, PieceCoder, segment

TEXTS = ["", "a", " ", "   ", " lead and  double ", "tab\tline\n\n end\r\n", "naïve 漢字 🙂 ﬁ \0 x", "no" * 400,
         "The weather is pleasant today, isn't it? " * 20, "x" * 3000 + " y"]


def test_without_dropout_it_is_the_usual_segmentation():
    folder = os.environ["TOKENIZER_DIR"]
    usual, coder = SentencePieceProcessor(model_file=os.path.join(folder, VOCABULARY)), PieceCoder(folder, dropout=0)
    for text in TEXTS:
        assert coder.encode(text).tolist() == usual.encode(text)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_every_segmentation_decodes_to_the_text(dropout):
    coder = PieceCoder(os.environ["TOKENIZER_DIR"], dropout)
    for text in [*TEXTS, "a ▁ b▁", "▁"]:
        assert coder.decode(coder.encode(text).tolist()) == text


class PlainCoder:
    """Merges one word by looking at all neighbours each time; turns are skipped as the caller says."""

    def __init__(self, folder):
        model = SentencePieceProcessor(model_file=os.path.join(folder, VOCABULARY))
        self.id = model.piece_to_id
        self.score = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
                      if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}

    def pieces(self, word, skip):
        parts, never, turn = list(word.replace(" ", "▁")), set(), 0
        marks = list(range(len(parts)))  # names each part, so that a skipped pair stays skipped
        while True:
            pairs = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                     if a + b in self.score and (marks[i], marks[i + 1]) not in never]
            if not pairs:
                return parts
            turn, (_, i) = turn + 1, min(pairs)
            if skip(turn):
                never.add((marks[i], marks[i + 1]))
            else:
                parts[i:i + 2], marks[i:i + 2] = [parts[i] + parts[i + 1]], [(marks[i], marks[i + 1])]


def drawn(key, rate):
    """Skips by the SplitMix64 sequence that starts at ``key``."""
    def skip(turn):
        return mixed(key + turn * 0x9E3779B97F4A7C15) >> 32 < round(rate * 2**32)
    return skip


def mixed(x):
    x %= 2**64
    x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    x = (x ^ x >> 27) * 0x94D049BB133111EB % 2**64
    return x ^ x >> 31


@pytest.mark.parametrize("rate", [0.1, 0.5])
def test_every_merge_is_drawn_by_its_own_hash(rate):
    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(4)
    plain, coder = PlainCoder(folder), PieceCoder(folder, rate, seed=9)
    stems = "weather pleasant information the internationalisation unbelievable of a nonononono".split()
    words = ["".join(rng.choices(stems, k=rng.choice([1, 1, 1, 2, 5]))) for _ in range(1500)]
    text = " ".join(words)
    key = xxh3_64_intdigest(f"9 5 {text}")
    expected = [plain.id(p) for n, word in enumerate(words, 1)
                for p in plain.pieces(" " + word, drawn(mixed(key + n * 0x9E3779B97F4A7C15), rate))]
    assert coder.encode(text, 5).tolist() == expected


def test_each_occurrence_of_a_word_is_cut_anew():
    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(1)
    coder, plain = PieceCoder(folder, 0.1), PlainCoder(folder)
    for word in "weather pleasant information the".split():
        whole, = PieceCoder(folder, 0).encode(word)
        texts = [coder.encode(" ".join([word] * 4000), document) for document in (1, 2)]
        assert texts[0].tolist() != texts[1].tolist()
        tries = [plain.pieces(" " + word, lambda _: rng.random() < 0.1) for _ in range(8000)]
        expected = sum(len(pieces) == 1 for pieces in tries) / 8000
        assert expected < 0.95 and abs(sum((ids == whole).sum() for ids in texts) / 8000 - expected) < 0.03


def test_a_text_without_spaces_has_dropout_throughout():
    folder, text = os.environ["TOKENIZER_DIR"], "theweatherispleasant" * 100
    usual = len(PieceCoder(folder, 0).encode(text))
    for seed in range(30):
        assert len(PieceCoder(folder, 0.1, seed).encode(text)) > usual * 1.05


def test_seeds_vary_and_repeat(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, None, 1), (0, "", 1)],
                                 "doc_id long, text string, ids int")
    runs = [{r.doc_id: (r.ids, r.restored) for r in segment(docs, dropout=0.3, seed=s).collect()} for s in (1, 1, 2)]
    assert runs[0] == runs[1] != runs[2]
    assert {i: t for i, (_, t) in runs[2].items()} == {**dict(enumerate(TEXTS)), None: ""}
    longest = max(range(len(TEXTS)), key=lambda i: len(TEXTS[i]) if i != 9 else 0)
    assert runs[0][longest][0] != runs[2][longest][0]
    assert segment(docs.limit(0)).count() == 0
