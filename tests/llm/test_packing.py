"""Packing: every token lies in one piece, sequences have no gaps, ids equal the tokenizer's."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from churnkit.llm.packing import byte_bpe, pack
from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("size", [8, 64])
def test_pieces_rebuild_every_document_and_leave_no_padding(documents, vocabulary, size):
    texts = ["", None, "a", "Thé cat's  hat \n\n x", "word " * 200, "same text", "same text", "<|endoftext|> 日本語 1234567"]
    rows = [(i, t) for i, t in enumerate(texts * 5)]
    out = pack(documents(rows).repartition(3), vocabulary, size).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in out:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0
        pieces[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"], r["sequence_tokens"]))
    for doc_id, text in rows:
        joined = [i for _, ids, _ in sorted(pieces[doc_id]) for i in ids]
        assert joined == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert {n for _, _, n in pieces[doc_id]} == {len(joined)}
    for parts in sequences.values():
        at = 0
        for offset, length, total in sorted(parts):
            assert offset == at
            at += length
        assert at == total <= size and (at & (at - 1)) == 0


def test_special_tokens_and_long_whitespace_are_encoded_as_by_default(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    with open(vocabulary, encoding="utf-8") as f:
        encode = byte_bpe(f.read())
    assert 50256 in encode("one <|endoftext|>two")
    for text in ("one <|endoftext|>two", "<|endoftext|>" * 2, "a" + " " * 1_000_100 + "b", "a\n" + "\t" * 1_000_100):
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_empty_table_gives_no_rows(documents, vocabulary):
    assert pack(documents([]), vocabulary).count() == 0
