"""Ids and decoded texts are those of the sentencepiece library."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from riskframe.llm.pieces import PieceCodec, encode_documents

# Made-up fragments: control strings, runs of spaces, and characters outside the vocabulary.
FRAGMENTS = [
    "a", "the", "ing", " ", "  ", " " * 17, "▁", "é", "é", "中", "가", "😀", "\U000e0041", "\n", "\t", "\x00", "0", "==", "...",
    "<s>", "</s>", "<0x41>", "<unk>",
]


@pytest.fixture(scope="module")
def model_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def codec(model_path):
    with open(model_path, "rb") as file:
        return PieceCodec(file.read())


def test_encoding_equals_the_library(codec, library):
    rng = random.Random(4)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(3000)]
    texts += [sign * n + end for sign in (" ", "a", "=", "-", "0") for n in range(70) for end in ("", "a", "中")]
    texts += ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=2000)) for _ in range(5)]
    texts += [f"a{chr(i)}b" for i in range(0x3000)]
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert codec.decode(ids) == library.decode(ids.tolist())


def test_decoding_any_ids_equals_the_library(codec, library):
    rng = random.Random(5)
    for _ in range(3000):
        # Bytes of characters, whole or not, with pieces of every kind between them.
        ids = [rng.choice([0, 1, 2, 259, 3 + rng.randrange(256), 3 + 0xE2, rng.randrange(32000)]) for _ in range(rng.randrange(8))]
        assert codec.decode(np.array(ids, dtype=int)) == library.decode(ids)


def test_long_texts_without_spaces_are_encoded(codec):
    for text in ("ab" * 300_000, " " * 600_000, "x" * 600_000):
        assert codec.decode(codec.encode([text])[0]) == text


def test_documents_keep_their_ids(spark, library):
    rows = [(1, "Some text, twice."), (2, "Some text, twice."), (3, None), (4, ""), (None, " é "), (5, "word " * 3000)]
    table = spark.createDataFrame([(i, text, "clash") for i, text in rows], "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in encode_documents(table).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[doc_id].ids, dtype="<u4").tolist() == ids
        assert found[doc_id].decoded == (text or "")
    assert encode_documents(table.limit(0)).count() == 0
