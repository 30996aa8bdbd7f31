"""Token ids against the tokenizer itself, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import uuid
import zlib

import numpy as np
import pytest

from ledgerline.llm import byte_bpe, token_store
from ledgerline.llm.pieces import PieceEncoder, load_tokenizer
from ledgerline.session import storage_root

TEXTS = [
    None, "", " ", "a", " two  blanks ", "don't stop\n\nnow \t tab", "naïve 日本語 👩‍👩‍👧 text", "<|endoftext|> is text",
    "word " * 3000, "same", "same", "x" * 5000,
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i * 3, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "byte_bpe_50k.tiktoken"])
def test_encoding_and_round_trip(texts, name):
    outputs = ("n_tokens", "token_ids", "char_starts", "decoded", "ids_sha256", "decoded_sha256")
    tokenizer = load_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    found = byte_bpe.encode_texts(texts, tokenizer_path(name), outputs).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        text = TEXTS[row.doc_id // 3] or ""
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert row.token_ids == ids and row.n_tokens == len(ids) == len(row.char_starts)
        assert row.decoded == text and row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


class WithoutPattern:
    """A tokenizer of which only the merges can be used."""

    def __init__(self, tokenizer):
        self.model = tokenizer.model


def test_plain_text_is_split_without_the_tokenizer():
    """Words with digits, marks and line breaks; running the whole tokenizer for each of them costs most of the time."""
    tokenizer = load_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    encoder, draw = PieceEncoder(WithoutPattern(tokenizer)), np.random.default_rng(4)
    characters = np.array([*"abcXYZ019  \n\n\t\r.,'\"(#_-\x00\x0b\x1c\x7f", "'s", "'re", "don't ", " (v2.0)", "end.\n\nNext "])
    for length in draw.integers(1, 60, 2000):
        text = "".join(draw.choice(characters, length))
        assert np.frombuffer(encoder(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_store_reads_back_documents_and_single_tokens(spark, texts, monkeypatch):
    monkeypatch.setattr(token_store, "SEGMENT_TOKENS", 1000)  # long texts then span segments
    path, tokenizer = f"{storage_root(spark)}/tokens-{uuid.uuid4().hex}", load_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    token_store.write_tokens(texts, path, tokenizer_path("byte_bpe_50k.json"), 2)
    found, start, everything = {r.doc_id: r for r in token_store.read_documents(spark, path).collect()}, 0, []
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        row = found[i * 3]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        everything += ids
    wanted = [0, 5, 5, len(everything) // 2, len(everything) - 1, len(everything) + 7]
    tokens = token_store.read_tokens(spark, path, spark.createDataFrame([(p,) for p in wanted], "position long")).collect()
    assert {r.position: r.token_id for r in tokens} == {p: everything[p] for p in wanted if p < len(everything)}


def test_levels_address_every_id():
    ids = np.random.default_rng(0).integers(0, 2**32, 3000).astype("<u4") >> np.random.default_rng(1).integers(0, 32, 3000).astype("<u4")
    at = np.random.default_rng(2).permutation(3000)
    assert (token_store.ids_at(token_store.pack(ids), at) == ids[at]).all()
    assert (token_store.unpack(token_store.pack(ids)) == ids).all()


def test_empty_table(spark, texts):
    path = f"{storage_root(spark)}/tokens-{uuid.uuid4().hex}"
    token_store.write_tokens(texts.limit(0), path, tokenizer_path("byte_bpe_50k.json"), 2)
    assert token_store.read_documents(spark, path).count() == 0
