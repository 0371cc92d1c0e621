"""Find and remove benchmark passages in training documents.

The windows of ten normalised words of all benchmark items form a hash set that goes to every
task. Each document's words slide over it; a hit is confirmed word by word before it counts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from takerflow.llm.corpus import stored, table, unused_name, window_hashes

WINDOW_WORDS = 10
#: Benchmark text that is broadcast at once, about 300 MB of windows in memory; more is matched in
#: several passes.
PASS_CHARS = 4_000_000
#: Bytes that separate words once A-Z are lower-case: ASCII other than letters and digits.
SEPARATORS = bytes(
    32 if i < 128 and not chr(i).isalnum() else i for i in range(256)
)
#: The same words in a text that still has its capitals.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

HITS_TYPE = (
    T.StructType()
    .add("n_words", "long")
    .add("spans", T.ArrayType(T.StructType().add("start", "integer").add("end", "integer")))
    .add("items", T.ArrayType(T.StringType()))
)
HITS = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("items", pa.list_(pa.string())),
    ]
)


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters and digits with A-Z lower-cased; every non-ASCII character is a letter."""
    return (text or "").encode().lower().translate(SEPARATORS).split()


class BenchmarkWindows:
    """The word windows of some benchmark items, with the items each belongs to.

    An item shorter than the window length is a single, shorter window.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], size: int = WINDOW_WORDS):
        self.vocabulary: dict[bytes, int] = {}
        self.items: dict[bytes, set[str]] = defaultdict(set)
        for item, text in items:
            words = words_of(text)
            ids = np.array(
                [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.uint64
            )
            for start in range(max(1, len(ids) - size + 1) if words else 0):
                self.items[ids[start : start + size].tobytes()] |= {item} - {None}
        windows = defaultdict(list)
        for key in self.items:
            windows[len(key) // 8].append(key)
        #: By window length, how far to shift a hash, and a table that says whether a window with
        #: such hash bits exists.
        self.filters: dict[int, tuple[np.uint64, np.ndarray]] = {}
        for length, keys in windows.items():
            bits = max(16, (len(keys) * 128).bit_length())
            shift, known = np.uint64(64 - bits), np.zeros(1 << bits, bool)
            for key in keys:
                known[window_hashes(np.frombuffer(key, np.uint64), length) >> shift] = True
            self.filters[length] = shift, known

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged word ranges that benchmark windows cover, and the items found."""
        lookup = self.vocabulary.get
        ids = np.fromiter((lookup(w, 0) for w in words), np.uint64, len(words))
        covered, items = [], set()
        for length, (shift, known) in self.filters.items():
            hashes = window_hashes(ids, length)
            for start in np.flatnonzero(known[hashes >> shift]).tolist():
                found = self.items.get(ids[start : start + length].tobytes())
                if found is not None:
                    covered.append((start, start + length))
                    items |= found
        return merged(covered), items


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges without overlaps; touching ranges are joined."""
    result: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if result and start <= result[-1][1]:
            result[-1] = (result[-1][0], max(end, result[-1][1]))
        else:
            result.append((start, end))
    return result


def benchmark_passes(benchmark: DataFrame) -> Iterator[list[tuple[str, str | None]]]:
    """The items in groups whose text fits one broadcast (one group for usual benchmarks)."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-total // PASS_CHARS) or 1
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number)
        yield [(row["item"], row["text"]) for row in part.collect()]


def hits_against(windows: Broadcast):
    """A column function of (text, earlier hits) that adds the hits of these windows."""

    def hits(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        for content, old in zip(texts.to_pylist(), before.to_pylist(), strict=True):
            words = words_of(content)
            spans, found = windows.value.hits(words)
            if old:
                spans = merged(spans + [(s["start"], s["end"]) for s in old["spans"]])
                found = found.union(old["items"])
            rows.append(
                {
                    "n_words": len(words),
                    "spans": [{"start": s, "end": e} for s, e in spans],
                    "items": sorted(found),
                }
            )
        return pa.array(rows, HITS)

    # Spark repeats a deterministic function below a filter on its result.
    return F.arrow_udf(hits, HITS_TYPE).asNondeterministic()


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", output: str = "benchmark_hits"
) -> DataFrame:
    """Add the benchmark hits of every row: its word count, covered word ranges and item ids.

    Null or empty texts have no words and no hits; null, empty or repeated items are allowed, and
    an empty benchmark hits nothing. An item without an id hits like any other but is not named. Other columns pass through; one named ``output`` is replaced.
    """
    context = docs.sparkSession.sparkContext
    last = None
    for number, items in enumerate(benchmark_passes(benchmark)):
        if last is not None:  # one pass at a time keeps a single window set in memory
            docs = stored(docs, "benchmark-pass")
            last.destroy()
        last = windows = context.broadcast(BenchmarkWindows(items))

        before = F.col(output) if number else F.lit(None).cast(HITS_TYPE)
        docs = docs.withColumn(output, hits_against(windows)(text, before))
    return docs


def without_word_ranges(text: str, ranges: list[tuple[int, int]]) -> str:
    """The text without the characters from each range's first word to its last."""
    words = [match.span() for match in WORD.finditer(text)]
    cuts = [(words[start][0], words[end - 1][1]) for start, end in ranges]
    edges = [0, *(edge for cut in cuts for edge in cut), len(text)]
    return "".join(text[a:b] for a, b in list(pairwise(edges))[::2])


@F.arrow_udf(T.StringType())
def without_hits(texts: pa.Array, hits: pa.Array) -> pa.Array:
    return pa.array(
        [
            without_word_ranges(text, [(s["start"], s["end"]) for s in hit["spans"]])
            if hit["spans"]
            else text
            for text, hit in zip(texts.to_pylist(), hits.to_pylist(), strict=True)
        ],
        pa.string(),
    )


def hit_words(hits):
    """Number of words inside benchmark windows."""
    return F.aggregate(
        hits["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]
    )


def remove_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", most_share: float = 0.5
) -> DataFrame:
    """Cut benchmark passages out of the texts; drop rows that consist mostly of them.

    A row goes when more than ``most_share`` of its words are hit. Clean rows, null texts and other
    columns are unchanged; repeated rows are treated alike.
    """
    name = unused_name(docs, "benchmark_hits")
    hits = F.col(name)
    found = find_benchmark_text(docs, benchmark, text, name)
    return (
        found.where(hit_words(hits) <= most_share * hits["n_words"])
        .withColumn(text, without_hits(text, name))
        .drop(name)
    )


def contamination_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much benchmark text every document holds, and a digest of the items found."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    hits = F.col("benchmark_hits")
    return find_benchmark_text(docs, table(spark, tables_dir, "benchmark")).select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        hit_words(hits).alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", hits["items"]), 256).alias("items_sha256"),
        (F.size(hits["spans"]) > 0).alias("contaminated"),
    )
