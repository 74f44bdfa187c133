"""Packed pieces cover every token once, whatever the documents look like."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from lendscope.llm.packing import Encoder, pack_documents


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


TEXTS = ["", None, "a", " leading", "trailing ", "two  spaces  and\t\ttabs \n mixed\n\n\n end", "x" * 5000,
         "don't 's 12 345 — “quotes” ß 漢字 🙂 <|endoftext|>", "word " * 3000 + "end", " \n ", "<|endoftext|>",
         "a\n <|endoftext|> b<|endoftext|><|endoftext|>\n\n c <|endoftext", "a b 　 c"]


def test_word_memory_gives_the_tokenizer_ids():
    encoder, reference = Encoder(os.environ["TOKENIZER_DIR"]), tokenizer()
    for text in [t or "" for t in TEXTS] * 2:
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == reference.encode(text, add_special_tokens=False).ids


def test_every_token_lies_in_one_piece_and_sequences_are_full(spark):
    rows = [(i, f"{t or ''} {i} " * (i % 7 + 1) if t is not None else None) for i, t in enumerate(TEXTS * 12)]
    rows.append((None, "no id"))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    pieces = pack_documents(docs, length=256, open_windows=4).collect()
    reference, by_doc, by_sequence = tokenizer(), defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        by_doc[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist(), p.doc_tokens))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for doc, text in rows:
        ids = [x for _, part, _ in sorted(by_doc[doc]) for x in part]
        assert ids == reference.encode(text or "", add_special_tokens=False).ids + [0]
        assert {n for *_, n in by_doc[doc]} == {len(ids)}
    sizes = []
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        sizes.append(end)
    assert max(sizes) == 256 and sum(s < 256 for s in sizes) <= 1


def test_packing_an_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
