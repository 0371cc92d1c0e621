"""Spelling groups against a comparison of all words with all others."""

from __future__ import annotations

import random

from takerflow.llm.spelling import count_words, group_spellings


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int], letters: int, least: int, ratio: int) -> set[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= letters and n >= least}
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    best = {w: min(own, key=lambda o: (-words[o], o), default=None) for w, own in near.items()}
    form = {w: o if o and words[o] >= ratio * words[w] else None for w, o in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def rows(df) -> set[tuple]:
    return {tuple(row) for row in df.collect()}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    random.seed(3)
    words = {"".join(random.choices("abiqz", k=random.randint(3, 6))) for _ in range(600)}
    words |= {"straße", "strasse", "éclairé", "eclairé", "Éclairé", "x" * 300, "x" * 301}
    counts = {word: random.choice((1, 4, 5, 20, 20, 100, 600, 4000)) for word in sorted(words)}
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = rows(group_spellings(df, letters=4, n=5, ratio=5))
    assert got == expected(counts, 4, 5, 5)
    assert any(root != form is not None for _, form, root, *_ in got)  # chains of forms occur


def test_repeated_rows_other_columns_and_empty_tables(spark):
    df = spark.createDataFrame(
        [("letter", 3, "a"), ("letter", 3, "b"), ("lettre", 9, "c"), ("leter", 40, "d"), ("letters", 30, "e"), (None, 9, "f")],
        "word string, n long, form string",
    )
    assert rows(group_spellings(df)) == {
        ("letter", "letters", "letters", 6, 1, 30),
        ("lettre", None, "lettre", 9, 0, None),
        ("letters", None, "letters", 30, 1, None),
    }
    assert group_spellings(df.limit(0)).collect() == []


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Éa É-a ÉA a1b", "Ωmega ÿ÷ß naïve", "", None, "a" * 100_000]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert rows(count_words(df)) == {
        ("Éa", 2), ("É", 1), ("a", 2), ("b", 1), ("mega", 1), ("ÿ÷ß", 1), ("naïve", 1), ("a" * 100_000, 1),
    }
