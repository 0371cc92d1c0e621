"""Ranked search against scoring every document, over shards, blocks and windows of small size."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from takerflow.llm import ranked_search
from takerflow.llm.ranked_search import build_index, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [w.encode().lower().decode() for w in TERM.findall(text or "")]


def expected(docs, queries, k: int) -> list[tuple]:
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n = sum(bool(own) for _, own in counts)
    total = sum(sum(own.values()) for _, own in counts)
    wanted: dict = {}
    for query_id, text in queries:
        wanted.setdefault(query_id, set()).update(terms(text))
    found = []
    for query_id, own_terms in wanted.items():
        scores = []
        for doc_id, own in counts:
            m = 50 + 50 * sum(own.values()) * n // total
            score = 0
            for term in own_terms & own.keys():
                df = sum(term in other for _, other in counts)
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
                score += weight * (10**9 * own[term] // (1000 * own[term] + 20 * m))
            if score > 0:
                scores.append((-score, doc_id))
        found += [(query_id, i + 1, doc_id, -s) for i, (s, doc_id) in enumerate(sorted(scores)[:k])]
    return found


def frame(spark, rows, name):
    return spark.createDataFrame(rows, f"{name} long, text string")


def found(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("window, block", [(2048, 256), (64, 8)])
def test_search_equals_scoring_every_document(spark, monkeypatch, window, block):
    monkeypatch.setattr(ranked_search, "WINDOW_DOCS", window)
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", block)
    random.seed(5)
    words = [f"w{i}" for i in range(300)]
    usual = [1 / (i + 1) for i in range(300)]
    docs = [(i, " ".join(random.choices(words, usual, k=random.choice((1, 5, 40, 300))))) for i in range(900)]
    docs += [(2000 + i, docs[7][1]) for i in range(60)]  # ties
    docs += [(3000, None), (3001, ""), (3002, "?!"), (3003, "w0 " * 50_000), (3003, "W7 É w7")]
    queries = [(i, " ".join(random.choices(words, k=12))) for i in range(12)]
    queries += [(12, docs[7][1]), (13, None), (14, "unknown"), (None, "W7 é"), (15, "w7"), (15, "É w7")]
    index = build_index(frame(spark, docs, "doc_id").repartition(3), shard_words=20_000)
    assert index.select("shard").distinct().count() > 3
    got = found(search(index, frame(spark, queries, "query_id"), 10))
    assert got == sorted(expected(docs, queries, 10), key=repr)


def test_empty_tables_and_rows_without_ids(spark):
    docs = frame(spark, [(None, "word"), (1, "word other"), (2, "third")], "doc_id")
    queries = frame(spark, [(5, "word")], "query_id")
    assert [row[:3] for row in found(search(build_index(docs), queries, 3))] == [(5, 1, 1)]
    assert found(search(build_index(docs.limit(0)), queries, 3)) == []
    without_terms = frame(spark, [(1, None), (2, "...")], "doc_id")
    assert found(search(build_index(without_terms), queries, 3)) == []
    assert found(search(build_index(docs), queries.limit(0), 3)) == []


def test_only_promising_blocks_are_decompressed(monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 8)
    monkeypatch.setattr(ranked_search, "WINDOW_DOCS", 64)
    import numpy as np

    names = ranked_search.Numbers()
    texts = [[b"common", b"rare"] if i < 20 else [b"common"] for i in range(800)]
    found = [np.array([names[t] for t in text], np.int32) for text in texts]
    rows = ranked_search.index_shard(0, list(range(800)), found, names).to_pylist()[1:]
    norms = np.full(800, 100)
    lists = [
        ranked_search.TermList(weight, row["blocks"], row["postings"], norms, lambda n: n * 0 + 100)
        for weight, row in zip((10, 5000), rows, strict=True)
    ]
    ids, _ = ranked_search.search_shard(lists, np.arange(800), 10)
    assert ids.tolist() == list(range(10))
    assert len(lists[0].open) < len(lists[0].last) / 5
