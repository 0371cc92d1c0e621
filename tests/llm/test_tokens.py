"""Token encoding, Simple-8b coding, token files and packing."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from takerflow.llm import packing, simple8b, token_files, tokens
from takerflow.llm.tokens import TextEncoder, as_bytes, tokenizer_definition

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXTS = [None, "", "One two  three.\n\nFour", "again", "again", "mot déjà\tvu <|endoftext|> x ", "ab " * 9000]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_pieces_give_the_ids_of_the_whole_text(name):
    encoder = TextEncoder(tokenizer_definition(tokenizer_file(name)))
    parts = [" ", "  ", "\n", "\n\n", "   ", "\t", "a", "b's", "'ll", "é", "é", " ", "\x1c"]
    parts += ["12", "!!", "<|endoftext|>", "don't", "ß", "İ", "\r\n", "word", "."]
    pick = random.Random(5)
    for _ in range(4000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 9)))
        assert encoder.ids(text) == as_bytes(whole(encoder.tokenizer, text)), repr(text)


@pytest.mark.parametrize("length", [0, 1, 1023, 1024, 1025, 5000])
@pytest.mark.parametrize("top", [1, 2, 50_000, 2**31, 2**60])
def test_simple8b_round_trip(length, top):
    ids = np.random.default_rng(length).integers(0, top, length).astype(np.uint64)
    words, offsets = simple8b.encode(ids)
    assert (simple8b.decode(words, offsets, length) == ids).all()


def test_token_files_hold_every_document_in_order(spark, tables, monkeypatch):
    monkeypatch.setattr(token_files, "CHUNK_IDS", 4)
    tokenizer = Tokenizer.from_file(tokenizer_file(FILES[0]))
    rows = token_files.encoded_documents(spark, tables(TEXTS)).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = [*whole(tokenizer, text), 0]
        assert row[:] == (row["doc_id"], start, len(ids), zlib.crc32(as_bytes(ids)))
        start += len(ids)


def test_token_files_of_an_empty_table(spark, documents, tmp_path):
    token_files.write_token_files(documents([]), f"{tmp_path}/t", tokenizer_file(FILES[0]))
    assert token_files.read_token_files(spark, f"{tmp_path}/t").collect() == []


def test_fullest_combination_is_the_best_one():
    pick = random.Random(1)
    for _ in range(300):
        counts = {pick.randint(1, 30): pick.randint(1, 3) for _ in range(4)}
        room = pick.randint(0, 60)
        sums = {0}
        for length, n in counts.items():
            sums = {s + length * k for s in sums for k in range(n + 1)}
        chosen = packing.fullest(room, counts)
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= room)
        assert all(n <= counts[k] for k, n in chosen.items())


def test_plan_uses_all_pieces_and_wastes_little():
    lengths = np.random.default_rng(0).integers(1, 2049, 20_000)
    counts = Counter(lengths.tolist())
    plan = packing.plan_sequences(dict(counts), 2048)
    used = Counter()
    for combination, times in plan:
        assert sum(k * n for k, n in combination.items()) <= 2048
        used.update({k: n * times for k, n in combination.items()})
    assert used == counts
    assert sum(times for _, times in plan) <= 1.01 * lengths.sum() / 2048 + 1


def test_packed_sequences_are_gapless_and_whole(spark, documents):
    tokenizer = Tokenizer.from_file(tokenizer_file(FILES[1]))
    docs = documents(TEXTS).withColumnRenamed("source", "length")
    rows = packing.pack_documents(docs, tokenizer_file(FILES[1]), capacity=64).collect()
    sequences, texts = {}, {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        texts.setdefault(row["doc_id"], {})[row["start"]] = bytes(row["token_ids"])
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    for doc_id, text in enumerate(TEXTS):
        pieces = b"".join(ids for _, ids in sorted(texts[doc_id].items()))
        assert pieces == as_bytes([*whole(tokenizer, text), 0])
    assert packing.pack_documents(docs.limit(0), tokenizer_file(FILES[1])).collect() == []


@pytest.mark.parametrize("name", FILES)
def test_words_are_encoded_without_asking_for_the_parts_of_the_tokenizer(name):
    encoder = TextEncoder(tokenizer_definition(tokenizer_file(name)))
    expected = as_bytes(whole(encoder.tokenizer, "a Wordéling,")[len(whole(encoder.tokenizer, "a")) :])
    encoder.tokenizer = None
    assert encoder.plain_word("Wordéling,") == expected


@pytest.mark.parametrize("name", FILES)
def test_marks_after_a_known_word_cost_no_new_encoding(name):
    encoder = TextEncoder(tokenizer_definition(tokenizer_file(name)))
    text = "a Wordéling b!! Wordéling!!"
    expected = as_bytes(whole(encoder.tokenizer, text))
    encoder.ids("a Wordéling b!!")
    encoder.model = encoder.tokenizer = None
    assert encoder.plain_word("Wordéling!!") is not None
    encoder = TextEncoder(tokenizer_definition(tokenizer_file(name)))
    assert encoder.ids(text) == expected


@pytest.mark.parametrize("name", FILES)
def test_marks_line_breaks_and_odd_spaces_around_words(name):
    encoder = TextEncoder(tokenizer_definition(tokenizer_file(name)))
    parts = ["it's 'tis he'd.", "don't! y'' z's,", "A.\n\nB!!!!", "a_b c_ __ e...", "éa!! İx. ǅy,", "x́y. q&&&", "a\tb. c\t", "x\n\n y , z"]
    for text in [f"{a} {b}" for a in parts for b in parts]:
        assert encoder.ids(text) == as_bytes(whole(encoder.tokenizer, text)), text


def test_an_encoder_gives_memory_back_between_tasks(monkeypatch):
    calls = []
    monkeypatch.setattr(tokens, "release_memory", lambda: calls.append(1))
    encoder = TextEncoder(tokenizer_definition(tokenizer_file(FILES[0])))
    encoder.older = {"old": b""}
    encoder.rest()
    assert calls and not encoder.older
