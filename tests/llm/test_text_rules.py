"""Personal data, URL rules, quality rules and language prediction.

All addresses and numbers are made up for the tests.
"""

import random
import re

import pytest
from pyspark.sql import functions as F

from takerflow.llm import language, personal_data, quality, url_filter
from takerflow.llm.personal_data import KINDS, find_values, passes_luhn, sanitized

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_search(text):
    found = []
    for kind in KINDS:
        for match in re.finditer(FORMS[kind], text):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(part) <= 255 for part in match[0].split(".")))
                or (kind == "card" and 13 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                found.append((kind, *match.span()))
    return found


def test_values_as_plain_search_finds_them():
    parts = ["a", "@", ".", "b.c", "-", " ", "1", "22", "333", "+", "(", ")", "4111111111111111"]
    parts += ["x@y.z", "1.2.3.4", "255.", "0001", "é", "٣"]
    pick = random.Random(2)
    for _ in range(5000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 12)))
        assert find_values(text) == plain_search(text), text


def test_very_long_runs_take_linear_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1." * 1_000_000, "+1" * 1_000_000):
        assert all(kind == "ip" for kind, _, _ in find_values(text))


def test_words_that_reveal_a_value_are_removed(spark, documents):
    names = ["red", "blue", "green", "black"]
    texts = [f"{name} mail from zorblax at z@example.com today {name}" for name in names]
    texts += [f"plain {name} mail from today at noon" for name in names * 20] + [None, ""]
    rows = {r["doc_id"]: r for r in personal_data.find_personal_data(documents(texts)).collect()}
    assert len(rows) == len(texts)
    assert "[email]" in rows[0]["sanitized"] and "zorblax" not in rows[0]["sanitized"]
    assert "mail from" in rows[0]["sanitized"]
    assert all(rows[i]["spans"] == [] for i in range(4, len(texts)))
    assert personal_data.find_personal_data(documents([])).collect() == []


def test_a_name_beside_a_value_seen_once_is_hidden(spark, documents):
    texts = ["please write to zorblax at z@example.com about the house"]
    texts += [f"please write to them at noon about the house number {'i' * i}" for i in range(60)]
    row = personal_data.find_personal_data(documents(texts)).where("doc_id = 0").first()
    assert row["sanitized"] == "please write to [word] at [email] about the house"


def test_copies_do_not_hide_a_revealing_word(spark, documents):
    texts = [f"{name} mail from zorblax at z@example.com" for name in ("red", "blue", "green")]
    texts += texts[:1] * 300 + [f"mail from noon at {'i' * i}" for i in range(200)]
    rows = personal_data.find_personal_data(documents(texts)).where("doc_id < 303").collect()
    assert len(rows) == 303 and not any("zorblax" in row["sanitized"] for row in rows)


def test_overlapping_spans_are_replaced_once():
    assert sanitized("call 4111 now", [("card", 5, 9), ("phone", 6, 9)]) == "call [card] now"


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [
        (None, "", "", None, "allow"),
        ("no scheme/en/", "", "", None, "allow"),
        ("http://WWW.Example.com/en/x?q", "www.example.com", "/en/x", "www.example.com/en/", "allow"),
        ("http://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", "block"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://x.net/fr/1#t", "x.net", "/fr/1", "net/fr/", "block"),
        ("http://x.net/FR/1", "x.net", "/FR/1", None, "allow"),
        ("http://x.com", "x.com", "", None, "allow"),
        ("http://ads.x.org/a", "ads.x.org", "/a", None, "block"),
        ("http://loads.x.org/a", "loads.x.org", "/a", None, "allow"),
    ],
)
def test_url_rules(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "x")], "page_id long, url string, host string")
    row = url_filter.filter_urls(pages).first()
    assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, rule, verdict)


def plain_counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_counts(spark, documents):
    pick = random.Random(4)
    texts = [None, "", " ", "a", "a b", "a a a a", "é\n\né\n \n#", "x " * 500]
    texts += ["".join(pick.choice(["a ", "b ", "c\n", "$ ", "é"]) for _ in range(40)) for _ in range(30)]
    rows = quality.judge_quality(documents(texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        assert row[1:6] == plain_counts(text), repr(text)
        assert row["base_failed"] and not row["kept"]


def test_symbol_soup_is_dropped_and_prose_kept(spark, documents):
    pick = random.Random(1)
    words = "the house of a river and small town is near to old stone bridge that it has".split()
    prose = [" ".join(pick.choice(words) + str(pick.choice("abcdef")) * pick.randint(0, 1) for _ in range(120)) for _ in range(30)]
    soup = prose[0].replace(" ", "### ")
    rows = quality.judge_quality(documents([*prose, soup])).orderBy("doc_id").collect()
    assert [r["kept"] for r in rows] == [True] * 30 + [False]


def test_languages_held_out(spark, tables, data_root):
    rows = language.language_per_document(spark, f"{data_root}/sf0.01")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    held = rows.join(docs, "doc_id").where("held_out").collect()
    assert len(held) > 200
    assert sum(r["lang"] == r["lang_pred"] for r in held) >= 0.98 * len(held)
    assert all(0 <= r["score"] <= 1 for r in held)


def test_texts_without_letters_have_no_language(spark, documents):
    docs = documents([None, "", "123 !", "the cat and the dog", "a"])
    assert [r["doc_id"] for r in language.keep_known_languages(docs).collect()] == [3, 4]
    model = language.learn_languages(docs.limit(0))
    assert model.predict("text") == ("und", 0.0)


def test_every_language_is_learned_however_large_or_rare(spark):
    large = spark.range(1_200_000).selectExpr("id doc_id", "'the cat' text", "'en' lang")
    rare = spark.range(250).selectExpr("id doc_id", "'a text' text", "concat('x', id) lang")
    rows = language.training_rows(large.union(rare), 251).collect()
    assert sorted(r["lang"] for r in rows) == sorted(["en", *(f"x{i}" for i in range(250))])


def test_documents_stay_if_no_language_is_known(spark, documents):
    docs = documents(["the cat", "12", None]).selectExpr("doc_id", "text", "cast(null as string) lang")
    assert [tuple(r) for r in language.keep_known_languages(docs).collect()] == [(0, "the cat", None)]


def test_a_small_language_is_compared_with_its_own_prose(spark, monkeypatch):
    monkeypatch.setattr(quality, "MOST_LANGUAGES", 1)
    rng = random.Random(4)

    def prose(letters: str) -> str:
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(200))

    rows = [(i, prose("bcdfg"), "l0") for i in range(30)]
    rows += [(100 * n + i, prose("aeiou"), f"l{n}") for n in range(1, 60) for i in range(2)]
    judged = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert judged.where("kept").count() == len(rows)


def test_fractions_and_raised_digits_are_no_letters(documents):
    docs = documents(["the cat and the dog", "½ ² Ⅷ"])
    model = language.learn_languages(docs.where("doc_id = 0"))
    assert model.predict("½ ² Ⅷ") == ("und", 0.0)
    assert model.predict("a ½")[0] == "en"


def test_columns_with_clashing_names_survive(spark, documents):
    from takerflow.llm.decontamination import remove_benchmark_text
    from takerflow.llm.jaccard import keep_one_of_each_group

    docs = documents(["the cat and the dog"])
    for name in ("predicted", "benchmark_hits", "dropped"):
        docs = docs.withColumn(name, F.lit(7)).withColumn(f"_{name}", F.lit(8))
    items = spark.createDataFrame([(1, "unseen words")], "item_id long, text string")
    kept = remove_benchmark_text(keep_one_of_each_group(language.keep_known_languages(docs)), items)
    assert [tuple(row) for row in kept.collect()] == [tuple(row) for row in docs.collect()]
