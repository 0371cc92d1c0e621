"""Near duplicates and repeated passages, against brute force, and the pipeline over both."""

import random

import pytest

import corpus_pipeline
from takerflow.llm import jaccard, substrings


def corpus(seed=0):
    """Documents with copies, edited copies, shared passages, runs and odd ones."""
    pick = random.Random(seed)

    def word():
        return pick.choice("abcdefgh") + pick.choice("aeiou") + str(pick.randint(0, 40))

    texts = [" ".join(word() for _ in range(pick.randint(1, 150))) for _ in range(40)]
    passage = " ".join(word() for _ in range(35))
    for _ in range(80):
        words = pick.choice(texts).split()
        for _ in range(pick.randint(0, 1 + len(words) // 30)):
            words[pick.randrange(len(words))] = word()
        texts.append(" ".join(words) + (f"\n{passage}" if pick.random() < 0.3 else ""))
    texts += [None, "", " \n", "one", "ONE", "x " * 300, "x " * 90 + "y " * 40, "x " * 30 + "y " * 30]
    return texts


def plain_components(texts, size, percent):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    lead = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and lead[i] != lead[j]:
                low, high = sorted((lead[i], lead[j]))
                lead = [low if x == high else x for x in lead]
    return [(i, len(s), lead[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_components_as_brute_force_finds_them(spark, documents, monkeypatch, size, percent):
    monkeypatch.setattr(jaccard, "LISTED", 4)
    monkeypatch.setattr(jaccard, "BLOCK_NODES", 5)
    texts = corpus()
    found = jaccard.link_similar(documents(texts), size, percent).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == plain_components(texts, size, percent)


def test_no_task_compares_a_whole_crowd(spark, documents, monkeypatch):
    compare = jaccard.neighbours

    def bounded(sizes, *others):
        assert len(sizes) <= 40, "more than two blocks in one task"
        return compare(sizes, *others)

    monkeypatch.setattr(jaccard, "neighbours", bounded)
    monkeypatch.setattr(jaccard, "LISTED", 4)
    monkeypatch.setattr(jaccard, "BLOCK_NODES", 10)
    pick = random.Random(5)
    base, texts = [f"w{i}" for i in range(200)], []
    for i in range(120):  # most copies are similar to some others, but not to all
        words = list(base)
        for at in pick.sample(range(200), pick.randint(1, 9)):
            words[at] = f"edit{i}x{at}"
        texts.append(" ".join(words))
    found = jaccard.link_similar(documents(texts), 5, 80).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == plain_components(texts, 5, 80)


def test_passages_as_brute_force_finds_them(spark, documents):
    texts = corpus(1)
    rows = substrings.remove_repeated_passages(documents(texts)).orderBy("doc_id").collect()
    seen = set()
    for row, text in zip(rows, texts, strict=True):
        words, hit = (text or "").split(), set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                hit |= set(range(i, i + 20))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in hit)
        assert tuple(row) == (row["doc_id"], len(words), len(hit), kept)


def test_empty_tables_and_null_ids(spark, documents):
    assert jaccard.link_similar(documents([])).collect() == []
    assert substrings.remove_repeated_passages(documents([])).collect() == []
    docs = documents(["a b c", "a b c"]).selectExpr("nullif(doc_id, 0) doc_id", "text", "lang node")
    assert {tuple(r) for r in jaccard.link_similar(docs).collect()} == {(None, 1, None), (1, 1, None)}
    assert substrings.remove_repeated_passages(docs).count() == 2
    assert [r["doc_id"] for r in jaccard.keep_one_of_each_group(docs).collect()] == [None]


def test_pipeline_keeps_clean_documents(spark, tables):
    pick = random.Random(9)
    words = "river stone bridge house small garden window morning letter winter".split()
    texts = [" ".join(pick.choice(words) for _ in range(60)) for _ in range(20)]
    items = spark.createDataFrame([(1, texts[3])], "item_id long, text string")
    folder = tables([*texts, texts[5], "123", None, texts[7] + " token=abcdefgh"], benchmark=items)
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in rows} == set(range(20)) - {3}
    assert [name for name, _ in corpus_pipeline.STAGES][-1] == "packing"
