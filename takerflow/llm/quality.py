"""Judge whether documents read like the prose of their language.

Each document becomes two histograms: its characters by class, and its function words among all.
The corpus itself gives reference histograms for its languages. A document is dropped when it is
far from its own language and every large one by Jensen-Shannon distance, or when simple length and repetition rules
fail. Small counts say little, so short documents are not measured by distance. All of it is
built-in column functions, in one pass over the texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerflow.llm.corpus import stored, table

#: Frequent function words of English, French, German and Spanish.
COMMON_WORDS = (
    "the of and to in is that it le les des et la du que qui der die das und ist nicht ein zu "
    "el los las y en una por con"
).split()

LEAST_WORDS = 50
#: Histograms of texts with fewer characters or words than these are not compared.
LEAST_CHARS, LEAST_COMPARED_WORDS = 300, 80
#: Jensen-Shannon distances (0 to 1) beyond which a document is unlike a language: of the
#: characters alone, and of characters and words together.
MOST_CHAR_DISTANCE = 0.3
MOST_BOTH_DISTANCES = (0.16, 0.21)
#: A label may be wrong, so documents are also compared with the languages that have most documents.
MOST_LANGUAGES = 50


def long_size(array: Column) -> Column:
    return F.size(array).cast("long")


def occurrences(text: Column, part: str) -> Column:
    """How often a part occurs without overlaps."""
    rest = F.replace(text, F.lit(part), F.lit(""))
    return ((F.octet_length(text) - F.octet_length(rest)) / len(part.encode())).cast("long")


def matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def tail(array: Column) -> Column:
    return F.slice(array, 2, F.greatest(F.size(array) - 1, F.lit(0)))


def total(array: Column) -> Column:
    return F.aggregate(array, F.lit(0).cast("long"), lambda n, x: n + x)


def with_columns(df: DataFrame, *steps: dict[str, Callable[[], Column]]) -> DataFrame:
    """Add columns step by step, so that later steps read finished values of earlier ones."""
    for step in steps:
        df = df.withColumns({name: make() for name, make in step.items()})
    return df


def measure(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Counts and histograms of every text, beside the key columns.

    Three-word windows are compared by 64-bit hashes. Sorted by hash, equal windows are
    neighbours; every repeated window then covers three words, or fewer where the next repeated
    one begins earlier.
    """
    col = F.col
    steps = (
        {
            "_words": lambda: F.array_remove(F.split(col("_text"), r"[\x20\x09-\x0D]+"), ""),
            "_lines": lambda: F.filter(F.split(col("_text"), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        },
        {
            "_pairs": lambda: F.zip_with("_words", tail(col("_words")), lambda a, b: F.xxhash64(a, b)),
            "_common": lambda: F.concat(
                F.lit(" "),
                F.array_join(F.filter("_words", lambda w: w.isin(COMMON_WORDS)), "  "),
                F.lit(" "),
            ),
        },
        {
            "_windows": lambda: F.slice(
                F.zip_with("_pairs", tail(col("_pairs")), lambda a, b: F.xxhash64(a, b)),
                1,
                F.greatest(F.size("_words") - 2, F.lit(0)),
            )
        },
        {
            "_placed": lambda: F.when(
                F.size(F.array_distinct("_windows")) < F.size("_windows"),
                F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
            ).otherwise(F.array())
        },
        {
            "_repeated": lambda: F.sort_array(
                F.array_distinct(
                    F.flatten(
                        F.zip_with(
                            "_placed",
                            tail(col("_placed")),
                            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(
                                F.array().cast("array<int>")
                            ),
                        )
                    )
                )
            )
        },
    )
    base = docs.select(*keys, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    body, every = col("_text"), F.char_length("_text").cast("long")
    letters = F.char_length(F.array_join("_words", "")).cast("long")
    vowels = sum((occurrences(body, c) for c in "eiou"), occurrences(body, "a"))
    return with_columns(base, *steps).select(
        *keys,
        long_size(col("_words")).alias("n_words"),
        letters.alias("word_chars"),
        matches(body, "[#*$%&|<>]").alias("n_symbols"),
        (long_size(col("_lines")) - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        total(
            F.zip_with("_repeated", tail(col("_repeated")), lambda a, b: F.least(b - a, F.lit(3)))
        ).alias("n_repeat_words"),
        F.array(
            every - letters,
            vowels,
            matches(body, "[A-Z]"),
            matches(body, "[0-9]"),
            matches(body, r"[.,;:!?'\"()-]"),
            matches(body, "[#*$%&|<>]"),
        ).alias("_classes"),
        every.alias("_chars"),
        F.array(*(occurrences(col("_common"), f" {w} ") for w in COMMON_WORDS)).alias("_common"),
    )


def shares(counts: Column) -> Column:
    """Counts as shares of their sum; all zero if there are none."""
    return F.transform(counts, lambda n: n / F.greatest(total(counts), F.lit(1)))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares, from 0 (equal) to 1 (disjoint)."""

    def half(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    parts = F.zip_with(p, q, lambda x, y: half(x, y) + half(y, x))
    summed = F.aggregate(parts, F.lit(0.0), lambda n, x: n + x)
    return F.sqrt(F.greatest(summed / 2, F.lit(0.0)))


def references(measured: DataFrame) -> DataFrame:
    """Mean histograms of every language: lang, n, ref_classes and ref_common."""

    def mean(histogram: str, bins: int) -> Column:
        return F.array(*(F.avg(F.col(histogram)[i]) for i in range(bins)))

    def scaled(histogram: str) -> Column:
        whole = F.aggregate(histogram, F.lit(0.0), lambda total, x: total + x)
        return F.transform(histogram, lambda x: x / F.when(whole > 0, whole).otherwise(1.0))

    return (
        measured.where(F.col("lang").isNotNull() & (F.col("n_words") >= LEAST_WORDS))
        .groupBy("lang")
        .agg(
            F.count("*").alias("n"),
            mean("_classes", 7).alias("ref_classes"),
            mean("_common", len(COMMON_WORDS) + 1).alias("ref_common"),
        )
        .withColumns({"ref_classes": scaled("ref_classes"), "ref_common": scaled("ref_common")})
    )


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and verdict for every row of documents (key, text, lang), as one row each.

    A null or empty text has no words and fails. Repeated rows are judged alike. Without any
    language to refer to, only the counts decide. Other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("_key"), "lang", F.col(text).alias("_body"))
    measured = measure(rows, ["_key", "lang"], "_body")
    letters = F.col("_chars") - total(F.col("_classes"))
    others = F.col("n_words") - total(F.col("_common"))
    measured = measured.withColumns(
        {
            "_classes": shares(F.concat("_classes", F.array(F.greatest(letters, F.lit(0))))),
            "_common": shares(F.concat("_common", F.array(others))),
        }
    )
    measured = stored(measured, "document-measures")
    known = stored(references(measured), "language-references")
    largest = known.orderBy(F.desc("n"), "lang").limit(MOST_LANGUAGES).collect()
    measured = measured.join(known.drop("n"), "lang", "left")

    def nearest(histogram: str, reference: str) -> Column:
        own = F.col(reference)
        found = [F.when(own.isNotNull(), distance(F.col(histogram), own))]
        found += [distance(F.col(histogram), F.array(*map(F.lit, row[reference]))) for row in largest]
        return F.coalesce(F.array_min(F.array(*found)), F.lit(0.0))

    words, repeated = F.col("n_words"), F.col("n_repeat_words")
    failed = (words < LEAST_WORDS) | (100 * repeated > 50 * words)
    odd_chars = (F.col("_chars") >= LEAST_CHARS) & (F.col("char_distance") > MOST_CHAR_DISTANCE)
    odd_both = (
        (words >= LEAST_COMPARED_WORDS)
        & (F.col("char_distance") > MOST_BOTH_DISTANCES[0])
        & (F.col("word_distance") > MOST_BOTH_DISTANCES[1])
    )
    return (
        measured.withColumns(
            {
                "char_distance": nearest("_classes", "ref_classes"),
                "word_distance": nearest("_common", "ref_common"),
                "base_failed": failed,
            }
        )
        .withColumn("kept", ~F.col("base_failed") & ~odd_chars & ~odd_both)
        .select(
            F.col("_key").alias(key),
            *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
            *("base_failed", "kept", "char_distance", "word_distance"),
        )
    )


def quality_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distances and verdict of every document."""
    return judge_quality(table(spark, tables_dir, "documents"))
