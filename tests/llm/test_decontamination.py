import hashlib
import re

from takerflow.llm import decontamination
from takerflow.llm.decontamination import find_benchmark_text, remove_benchmark_text

ITEM = "one two three four five six seven eight nine ten eleven"
ITEMS = [(7, ITEM), (8, "Short answer"), (9, None), (10, "..."), (12, ITEM + " twelve")]
TEXTS = [
    None,
    "",
    "nothing to see",
    "Before, ONE-two three four five six seven eight nine ten and after",
    f"{ITEM} twelve thirteen",
    "a short answer; a short answer",
    "one two three four five six seven eight nine",
    "x " * 200_000 + ITEM,
]


def items(spark, rows=ITEMS):
    return spark.createDataFrame(rows, "item_id long, text string")


def plain_hits(text):
    """Word positions inside any occurrence of an item's window, by comparing word lists."""

    def words(t):
        t = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t)

    own, hit, found = words(text), set(), set()
    for item, content in ITEMS:
        w = words(content)
        for window in [w[i : i + 10] for i in range(max(1, len(w) - 9))] if w else []:
            for at in range(len(own) - len(window) + 1):
                if own[at] == window[0] and own[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_same_as_comparing_word_lists(spark, tables):
    folder = tables(TEXTS, benchmark=items(spark))
    for row in decontamination.contamination_per_document(spark, folder).collect():
        n_words, n_hit, found = plain_hits(TEXTS[row["doc_id"]])
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (n_words, n_hit, len(found))
        assert row["items_sha256"] == hashlib.sha256(",".join(found).encode()).hexdigest()
        assert row["contaminated"] == (n_hit > 0)


def test_several_passes_agree_with_one(spark, documents, monkeypatch):
    docs = documents(TEXTS)
    once = find_benchmark_text(docs, items(spark)).orderBy("doc_id").collect()
    monkeypatch.setattr(decontamination, "PASS_CHARS", 40)
    assert find_benchmark_text(docs, items(spark)).orderBy("doc_id").collect() == once


def test_removal_keeps_clean_rows_and_the_rest_of_hit_ones(spark, documents):
    kept = remove_benchmark_text(documents(["fine text", None, ITEM, f"{ITEM}. {'w ' * 20}"]), items(spark))
    assert [(r["doc_id"], r["text"]) for r in kept.orderBy("doc_id").collect()] == [
        (0, "fine text"),
        (1, None),
        (3, ". " + "w " * 20),
    ]


def test_removal_counts_capitalised_words(spark, documents):
    shouted = f"A B C. Keep ÉTÉ This {ITEM.upper()} And {'More ' * 12}"
    kept = remove_benchmark_text(documents([shouted]), items(spark)).collect()
    assert [r["text"] for r in kept] == [f"A B C. Keep ÉTÉ This  And {'More ' * 12}"]


def test_empty_tables(spark, documents):
    assert find_benchmark_text(documents([]), items(spark)).collect() == []
    rows = find_benchmark_text(documents(["a b"]), items(spark, [])).collect()
    assert rows[0]["benchmark_hits"]["items"] == []


def test_items_without_an_id_are_found_but_not_named(spark, documents):
    items = spark.createDataFrame([(None, "one short item"), ("b", "another item")], "item_id string, text string")
    rows = find_benchmark_text(documents(["here is one short item", "another item", "clean"]), items).orderBy("doc_id").collect()
    assert [(len(r.benchmark_hits.spans), r.benchmark_hits["items"]) for r in rows] == [(1, []), (1, ["b"]), (0, [])]
