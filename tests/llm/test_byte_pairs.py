"""The relational encoder against the tokenizer library that the vocabulary was made for."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from takerflow.llm.byte_pairs import SPLIT_PATTERN, BytePairCoder, decode_tokens, encode_texts, ranks_of

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def coder():
    return BytePairCoder(ranks_of(RANKS))


@pytest.fixture(scope="module")
def ids_of(coder):
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    return lambda text: np.array(library.encode_ordinary(text or ""), "<u4").tobytes()


def odd_texts() -> list[str | None]:
    random.seed(1)
    pieces = [
        " ", "\n", "\t", "\r\n", "\0", "\x1c", "\xa0", "　", "a", "b", "'s", "'ll", "é", "½", "١", "!", "the",
        " the", "x" * 250, "=" * 300, "<|endoftext|>", "𝔘𝔫𝔦", "é", "語",
    ]
    texts: list[str | None] = ["".join(random.choices(pieces, k=random.randint(0, 30))) for _ in range(2000)]
    return [*texts, None, "", " ", " a b", "a\nb c\n\nd", "ab" * 100_000]


def test_ids_equal_those_of_the_library(coder, ids_of):
    texts = odd_texts()
    got = coder.encode(texts)
    assert got == [ids_of(text) for text in texts]
    assert coder.decode(got) == [(text or "").encode() for text in texts]


def test_letters_of_all_scripts_are_cut_alike(coder, ids_of):
    letters = [chr(i) for i in range(0x3000) if not 0xD800 <= i < 0xE000]
    texts = ["".join(f"a{c}b{c}1 " for c in letters[i : i + 200]) for i in range(0, len(letters), 200)]
    assert coder.encode(texts) == [ids_of(text) for text in texts]


def test_forgotten_words_are_encoded_again(coder, ids_of, monkeypatch):
    monkeypatch.setattr("takerflow.llm.byte_pairs.REMEMBERED", 0)
    for text in ("wordly words, wordly", "words wordly!", "words wordly!"):
        assert coder.encode([text]) == [ids_of(text)]


def test_frames_keep_rows_and_columns(spark, ids_of):
    rows = [(1, "Some text.", "kept"), (1, "Some text.", "kept"), (None, None, None), (2, "", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    got = decode_tokens(encode_texts(df, RANKS), RANKS)
    assert got.columns == ["doc_id", "text", "decoded", "token_ids"]
    assert sorted((r.doc_id or 0, bytes(r.token_ids), bytes(r.decoded)) for r in got.collect()) == sorted(
        (i or 0, ids_of(t), (t or "").encode()) for i, t, _ in rows
    )
    assert encode_texts(df.limit(0), RANKS).collect() == []
    nothing = spark.createDataFrame([(None,)], "token_ids binary")
    assert bytes(decode_tokens(nothing, RANKS).first().decoded) == b""
