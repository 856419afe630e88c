"""Byte-level BPE against the reference encoder, and exact round trips, on made-up texts."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from marketlake.llm import byte_pairs

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["'", "'s", "'re", "'r", "'ll", "e", "s", " ", "  ", "\n", "\t", "a", "The", "é", "1", "²", "!", "-", " ", "\x1c", "日本", "👍🏽", "é", "\x00"]


@pytest.fixture(scope="module")
def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def plain(rank_file) -> tiktoken.Encoding:
    with open(rank_file, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def odd_texts() -> list[str | None]:
    choose = random.Random(7)
    texts = ["".join(choose.choices(PARTS, k=choose.randint(0, 25))) for _ in range(3000)]
    return [*texts, "", None, "a" * 50_000, " " * 50_000, "".join(choose.choices("abcdef01", k=50_000)), texts[5]]


def test_ids_match_the_reference_encoder_and_decode(spark, rank_file, plain):
    texts = odd_texts()
    rows = [(i, t, b"x") for i, t in enumerate(texts)] + [(None, "no id", b"x")]
    tokens = byte_pairs.encoded(spark.createDataFrame(rows, "doc_id long, text string, token_ids binary"), rank_file)
    found = {r.doc_id: r for r in byte_pairs.decoded(tokens, rank_file).collect()}
    digests = {r.doc_id: r for r in byte_pairs.token_digests(spark.createDataFrame(rows, "doc_id long, text string, n binary"), rank_file).collect()}
    for doc, text, _ in rows:
        assert digests[doc].ids_sha256 == hashlib.sha256(bytes(found[doc].token_ids)).hexdigest()
        assert digests[doc].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
        assert np.frombuffer(found[doc].token_ids, "<u4").tolist() == plain.encode_ordinary(text or "")
        assert bytes(found[doc].text_bytes) == (text or "").encode()


def test_a_range_of_tokens_decodes_alone(rank_file):
    with open(rank_file) as file:
        codec = byte_pairs.TokenCodec(file.read())
    text = "Größe don't  matter,\n日本!"
    (ids, ends), = codec.encode([text])
    for first in range(len(ids)):
        for last in range(first + 1, len(ids) + 1):
            start = ends[first - 1] if first else 0
            assert codec.decode(ids[first:last], ends[first:last]) == text.encode()[start : ends[last - 1]]


def test_pieces_are_the_same_in_any_company():
    texts = [t for t in odd_texts() if t is not None][:500]
    together, counts = byte_pairs.pieces(texts)
    alone = [byte_pairs.pieces([t])[0] for t in texts]
    assert together == [p for found in alone for p in found] and counts.tolist() == [len(found) for found in alone]


def test_nothing_encodes_to_nothing(spark, rank_file):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decoded(byte_pairs.encoded(nothing, rank_file), rank_file).count() == 0
