"""Encoding and decoding equal what the tokenizers library returns for whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from botlens.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Texts made up for the test: mixed scripts, control characters, special tokens, very long words.
ODD_TEXTS = [
    None,
    "",
    "   \n\t ",
    "Hello wörld's END, it'll be 12345!",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "x\x1cy\x1f z\x85w v u​t　s",
    "ΟΔΥΣΣΕΥΣ İstanbul ŉ é ́a 한글 ガ ½ ④ 🙂🏽",
    "ab" * 5000,
    "!" * 3000 + "é" * 700,
    "Dieüauß(der) thonre,thonre",
    "՘₏ q\U0003fc3bq",
]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(PATH)


def test_equals_the_library(documents, library):
    rng = random.Random(7)
    alphabet = "abcdefghijklmnopqrstuvwxyzABCÄÖÜéñß'.,;!? \n\t0129<|>$%\x1d "
    texts = ODD_TEXTS + ["".join(rng.choices(alphabet, k=rng.randrange(400))) for _ in range(300)]
    spec = bpe.read_tokenizer(PATH)
    rows = bpe.decode(bpe.encode(documents(*texts), spec), spec).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids, text[:80]
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_empty_table_and_repeated_rows(documents):
    spec = bpe.read_tokenizer(PATH)
    assert bpe.encode(documents(), spec).count() == 0
    rows = bpe.encode(documents((3, "same"), (3, "same"), (None, "same")), spec).collect()
    assert len(rows) == 3 and len({bytes(r.tokens) for r in rows}) == 1
