"""Group the spellings of a word: rare variants and slips follow the frequent form they are next to.

Two words are near if one edit of one letter turns one into the other. To find such pairs without
comparing all words, letters are reduced to a few symbols. One edit of a word is at most one edit of
its reduced form, so the whole one-edit neighbourhood of every reduced word is joined with the
reduced vocabulary, and the original words decide. With few symbols a neighbourhood stays small.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerflow.llm.corpus import stored

#: Letters by their Latin-1 code: A-Z in lower case, the letters from À to ÿ; the rest are gaps.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))
ALPHABET = "".join(chr(b) for b in sorted(set(LETTERS)) if b != 32)
SYMBOLS = "01234567"
#: Distinct words that a task counts before it passes the counts on.
COUNTED = 500_000


def words_of(text: str | None) -> list[bytes]:
    """Runs of Latin letters in Latin-1, one byte a letter; only A-Z are lower-cased."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in the texts: word, n. Null texts have no words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(words_of(text))
            if len(counts) > COUNTED:
                yield rows(counts)
                counts = Counter()
        yield rows(counts)

    def rows(counts: Counter[bytes]) -> pa.RecordBatch:
        words = pa.array([word.decode("latin-1") for word in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def reduced(word: Column) -> Column:
    """The word with each letter replaced by one of a few symbols."""
    return F.translate(word, ALPHABET, "".join(SYMBOLS[ord(c) % len(SYMBOLS)] for c in ALPHABET))


def neighbourhood(form: Column) -> Column:
    """Hashes of a reduced word and of all words that one edit makes of it."""
    symbols = F.array(*map(F.lit, SYMBOLS))

    def edited(i: Column) -> Column:
        before, after = F.substring(form, F.lit(1), i), F.substring(form, i + 2, F.length(form))
        here = F.substring(form, i + 1, F.lit(1))
        return F.concat(
            F.array(F.xxhash64(F.concat(before, after))),  # the last i deletes nothing: the word itself
            F.transform(symbols, lambda s: F.xxhash64(F.concat(before, s, after))),
            F.transform(symbols, lambda s: F.xxhash64(F.concat(before, s, here, after))),
        )

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), F.length(form)), edited)))


def near_words(words: DataFrame) -> DataFrame:
    """For each word (word, n, form) with near ones: n_near, and the most frequent one as ``best``.

    ``best`` is a struct of minus its n and the word; of equally frequent ones the first in
    code-point order.
    """
    vocabulary = words.select(F.xxhash64("form").alias("form"), F.col("word").alias("other"), (-F.col("n")).alias("rank"))
    around = words.select("word", F.explode(neighbourhood(F.col("form"))).alias("form"))
    return (
        around.join(vocabulary.hint("shuffle_hash"), "form")
        .where((F.abs(F.length("word") - F.length("other")) <= 1) & (F.levenshtein("word", "other", 1) == 1))
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct("rank", "other")).alias("best"))
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow each word's form (word, form) to the last one: word, root.

    Every round doubles the steps taken, and each step leads to a more frequent word, so that a few
    rounds reach all ends.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(further, "root", "left"), "word-roots")
        if moved.where("further is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))


def group_spellings(counts: DataFrame, letters: int = 6, n: int = 5, ratio: int = 5) -> DataFrame:
    """Give each word the more frequent spelling it belongs to, from counts of words (word, n).

    Only words of at least ``letters`` letters and ``n`` occurrences take part. A word's ``form`` is
    its most frequent near word if that is at least ``ratio`` times as frequent, else null; ``root``
    is where the forms lead in the end, the word itself if it has none. Returns word, form, root, n,
    n_near (the number of near words) and form_n. Rows that repeat a word are added up; other columns
    are ignored.
    """
    words = counts.where(F.length("word") >= letters).groupBy("word").agg(F.sum("n").alias("n"))
    words = stored(words.where(F.col("n") >= n).withColumn("form", reduced(F.col("word"))), "vocabulary")
    form_n = -F.col("best.rank")
    near = words.drop("form").join(near_words(words), "word", "left").withColumn("leads", form_n >= ratio * F.col("n"))
    near = stored(
        near.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(F.col("leads"), F.col("best.other")).alias("form"), F.when(F.col("leads"), form_n).alias("form_n"),
        ),
        "near-words",
    )
    roots = last_forms(near.where("form is not null"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
