"""Find personal data in documents, and the words around it that would give it away.

Addresses and numbers are found by their form. Removing them is not enough if a word appears
almost only beside one of them: whoever knows the word can guess the value. So the corpus is
asked how much each nearby word tells about a protected value, as the share of the value's
information that the word reveals (pointwise mutual information over self-information). Words
above a threshold are generalised or removed in the documents that hold the value. All counts are
of different texts, so copies neither add evidence nor hide it.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerflow.llm.corpus import stored, table

KINDS = ("email", "ip", "card", "phone")
#: Words looked at on each side of a protected value.
NEARBY_WORDS = 8
#: Texts added to those with a word, in which the value is as frequent as anywhere. They keep a
#: word seen once from counting as certain.
PRIOR_TEXTS = 1.0
#: Shares of a value's information: from the first on a word is generalised, from the second removed.
GENERALISED, REMOVED = 0.75, 0.95
#: Size of the filter that keeps words never seen beside a value out of the corpus counts.
FILTER_BUCKETS = 1 << 20

LOCAL_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DIGIT_RUN = re.compile(r"[0-9][0-9.]*+")
ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
NUMBER = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
WORD = re.compile(r"[^\W\d_]+")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ back over the local part and on over the domain."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_CHARS:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield start, free
        at = text.find("@", at + 1)


def addresses(text: str) -> Iterator[tuple[int, int]]:
    for run in DIGIT_RUN.finditer(text):
        if run[0].count(".") >= 3:
            for match in ADDRESS.finditer(text, run.start(), run.end()):
                if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match.groups()):
                    yield match.span()


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def cards(text: str) -> Iterator[tuple[int, int]]:
    for match in NUMBER.finditer(text):
        if match.end() - match.start() >= 13:
            digits = match[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                yield match.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    for match in PHONE.finditer(text):
        if 9 <= len(DIGIT.findall(match[0])) <= 15:
            yield match.span()


FINDERS = dict(zip(KINDS, (emails, addresses, cards, phones), strict=True))


def find_values(text: str | None) -> list[tuple[str, int, int]]:
    """All (kind, start, end) of personal data by kind, then start; offsets in code points."""
    return [(kind, *span) for kind, find in FINDERS.items() for span in find(text or "")]


def contexts(text: str, values: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, list[str]]]:
    """For each value its hash, a hash of the text, and the different words nearby."""
    whole = xxhash.xxh3_64_intdigest(text) >> 1 if values else 0
    for _, start, end in values:
        before = WORD.findall(text, max(0, start - 40 * NEARBY_WORDS), start)[-NEARBY_WORDS:]
        after = WORD.findall(text, end, end + 40 * NEARBY_WORDS)[:NEARBY_WORDS]
        nearby = {word.lower() for word in before + after}
        yield xxhash.xxh3_64_intdigest(text[start:end]) >> 1, whole, sorted(nearby)


FOUND_DDL = (
    "doc_id bigint, spans array<struct<kind:string,start:int,end:int>>, text string, "
    "contexts array<struct<value:bigint,source:bigint,words:array<string>>>"
)
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
CONTEXTS = pa.list_(
    pa.struct([("value", pa.int64()), ("source", pa.int64()), ("words", pa.list_(pa.string()))])
)


def as_spans(rows: list[list[tuple[str, int, int]]]) -> pa.Array:
    return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in rows], SPANS)


def values_found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Values of each text; the text and contexts only where there are any."""
    for batch in batches:
        texts = batch.column(1).to_pylist()
        spans = [find_values(text) for text in texts]
        near = [
            [dict(zip(("value", "source", "words"), c)) for c in contexts(text or "", own)]
            for text, own in zip(texts, spans, strict=True)
        ]
        kept = [text if own else None for text, own in zip(texts, spans, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), as_spans(spans), pa.array(kept, pa.string()), pa.array(near, CONTEXTS)],
            ["doc_id", "spans", "text", "contexts"],
        )


def bucket(word):
    return F.pmod(F.crc32(F.encode(word, "utf-8")), F.lit(FILTER_BUCKETS)).cast("int")


class WordFilter:
    """Tells of a word whether it may be one of the words of a table."""

    def __init__(self, words: DataFrame):
        buckets = words.select(bucket(F.col("word")).alias("b")).distinct().collect()
        self.wanted = np.zeros(FILTER_BUCKETS, bool)
        self.wanted[[row["b"] for row in buckets]] = True
        self.known: dict[str, bool] = {}

    def of(self, text: str) -> list[str]:
        """The different words of a text that may be in the table."""
        found = []
        for word in set(WORD.findall(text.lower())):
            if (wanted := self.known.get(word)) is None:
                wanted = bool(self.wanted[zlib.crc32(word.encode()) % FILTER_BUCKETS])
                if len(self.known) < 500_000:
                    self.known[word] = wanted
            if wanted:
                found.append(word)
        return found


def texts_with(docs: DataFrame, words: DataFrame) -> DataFrame:
    """In how many different texts each word occurs; the empty word stands for all texts."""
    shared = docs.sparkSession.sparkContext.broadcast(WordFilter(words))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter({"": batch.num_rows})
            for text in batch.column(0).to_pylist():
                counts.update(shared.value.of(text))
            yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())},
                pa.schema([("word", pa.string()), ("n", pa.int64())]))

    texts = docs.select("text").where("text is not null").distinct()
    found = texts.mapInArrow(counted, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n_word"))


def revealing_words(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs of protected value and word, with the share of the value's information revealed."""
    seen = found.select(F.explode("contexts").alias("c")).select("c.value", "c.source", "c.words")
    per_value = seen.select("value", "source").distinct().groupBy("value").agg(F.count("*").alias("n_value"))
    pairs = stored(
        seen.select("value", "source", F.explode("words").alias("word")).distinct()
        .groupBy("value", "word")
        .agg(F.count("*").alias("n_both")),
        "nearby-words",
    )
    counts = stored(texts_with(docs, pairs), "word-counts")
    all_texts = counts.where("word = ''").first()
    total = F.lit(float(all_texts["n_word"] if all_texts else 1))
    usual = F.col("n_value") / total
    beside = (F.col("n_both") + PRIOR_TEXTS * usual) / (F.col("n_word") + PRIOR_TEXTS)
    revealed = F.log2(beside / usual) / F.log2(F.greatest(1 / usual, F.lit(2.0)))
    return (
        pairs.join(per_value, "value")
        .join(counts, "word")
        .select("value", "word", F.least(revealed, F.lit(1.0)).alias("revealed"))
        .where(F.col("revealed") >= GENERALISED)
    )


def words_beside_values(found: DataFrame, words: DataFrame) -> DataFrame:
    """row, value and word for every value of a text and each of its words that may be in a table."""
    shared = found.sparkSession.sparkContext.broadcast(WordFilter(words))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [shared.value.of(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("values"), pa.array(own, pa.list_(pa.string()))],
                ["row", "values", "words"],
            )

    texts = found.where("text is not null").select(
        "row", F.array_distinct("contexts.value").alias("values"), "text"
    )
    lists = texts.mapInArrow(listed, "row bigint, values array<bigint>, words array<string>")
    each = lists.select("row", "words", F.explode("values").alias("value"))
    return each.select("row", "value", F.explode("words").alias("word"))


def sanitized(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with values and words replaced by their kind, and removed words left out."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], "" if kind == "removed" else f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def completed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the spans of revealing words and the sanitised text."""
    for batch in batches:
        spans, texts = [], []
        for row in batch.to_pylist():
            own = [(s["kind"], s["start"], s["end"]) for s in row["spans"]]
            signs = {w["word"]: w["revealed"] for w in row["signs"] or []}
            if signs:
                for match in WORD.finditer(row["text"]):
                    share = signs.get(match[0].lower())
                    inside = any(a < match.end() and match.start() < b for _, a, b in own[: len(row["spans"])])
                    if share is not None and not inside:
                        own.append(("removed" if share >= REMOVED else "word", *match.span()))
            spans.append(own)
            texts.append(sanitized(row["text"], own) if own else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), as_spans(spans), pa.array(texts, pa.string())],
            ["doc_id", "spans", "sanitized"],
        )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document (doc_id, text), with a sanitised text where there is any.

    Returns doc_id, spans (kind, start, end) and sanitized, which is null for texts that need no
    change. Null and empty texts have no spans. Repeated rows each give a row; copies of a text
    count once as evidence. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    found = stored(
        rows.mapInArrow(values_found, FOUND_DDL).withColumn("row", F.monotonically_increasing_id()),
        "personal-data",
    )
    words = stored(revealing_words(found, rows), "revealing-words")
    signs = (
        words_beside_values(found, words)
        .join(words, ["value", "word"])
        .groupBy("row", "word")
        .agg(F.max("revealed").alias("revealed"))
        .groupBy("row")
        .agg(F.collect_list(F.struct("word", "revealed")).alias("signs"))
    )
    return (
        found.join(signs, "row", "left")
        .select("doc_id", "spans", "text", "signs")
        .mapInArrow(
            completed,
            "doc_id bigint, spans array<struct<kind:string,start:int,end:int>>, sanitized string",
        )
    )


def span_text(spans):
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(
        ",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    )


def count_of(kind: str):
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def personal_data_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of the values."""
    found = find_personal_data(table(spark, tables_dir, "documents"))
    values = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    return found.select(
        "doc_id",
        *(count_of(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(span_text(values), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )
