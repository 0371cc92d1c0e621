"""Remove long passages that already occur earlier in the corpus.

Rounds of recompression name pairs of neighbouring symbols, starting from words. Whether a pair is
joined depends on its two symbols alone, so equal passages get equal symbols except at their
edges. Every window of 20 words therefore has symbol borders that all its copies share. At some of
them an anchor is set: the words from the border on, named by a hash. Only windows around anchors
that occur twice are then compared in full, and all but the first of equal windows are removed.

Runs of one word are left as they are: a run's name would depend on how far it goes on outside the
window. Anchors and windows travel as blocks of numbers, one row per task and bucket. Equal ones
are merged within each task first, so a passage found in a third of all documents reaches a bucket
once per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerflow.llm.corpus import WordHashes, bucket_count, mixed, stored, table, window_hashes

WINDOW_WORDS = 20
#: Words that name an anchor.
ANCHOR_WORDS = 8
#: Rounds of joining pairs; a border depends on as many words to its left.
ROUNDS = 2
#: Entries a task gathers before it merges equal ones and passes them on.
GATHERED = 3_000_000

ENTRIES = pa.schema(
    [
        ("bucket", pa.int32()),
        ("settled", pa.bool_()),
        ("keys", pa.binary()),
        ("docs", pa.binary()),
        ("starts", pa.binary()),
        ("known", pa.binary()),
    ]
)
ENTRIES_DDL = (
    "bucket int, settled boolean, keys binary, docs binary, starts binary, known binary"
)
PLACES = pa.schema([("home", pa.int32()), ("docs", pa.binary()), ("starts", pa.binary())])
PLACES_DDL = "home int, docs binary, starts binary"

Entries = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]  # key, doc, start, known


def borders(hashes: np.ndarray) -> np.ndarray:
    """Positions where a symbol begins after all rounds of joining pairs."""
    symbols, starts = hashes, np.arange(len(hashes))
    for level in range(ROUNDS):
        sides = mixed(symbols + np.uint64(level + 1)) & np.uint64(1)
        joined = (sides[:-1] == 0) & (sides[1:] == 1)
        named = symbols.copy()
        named[:-1][joined] = mixed(symbols[:-1][joined] * np.uint64(31) + symbols[1:][joined])
        kept = np.concatenate([[True], ~joined])
        symbols, starts = named[kept], starts[kept]
    return starts


def sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[: len(values) - size + width], values[size - width :])


def anchors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names and positions of the anchors; every window holds one that all its copies have.

    Of the borders that a window's own words settle, the one with the least name is an anchor.
    """
    if len(hashes) < WINDOW_WORDS:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    names = window_hashes(hashes, ANCHOR_WORDS)
    ranks = np.full(len(names), np.iinfo(np.uint64).max)
    starts = borders(hashes)
    starts = starts[starts < len(names)]
    ranks[starts] = names[starts]
    settled = ranks[ROUNDS:]
    span = WINDOW_WORDS - ANCHOR_WORDS - ROUNDS + 1
    least = sliding(settled, span, np.minimum)
    edge = np.zeros(span - 1, np.uint64)
    chosen = sliding(np.concatenate([edge, least, edge]), span, np.maximum) == settled
    places = np.flatnonzero(chosen & (settled != np.iinfo(np.uint64).max)) + ROUNDS
    return names[places], places


def windows_around(hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of the windows for which one of the places can be the anchor."""
    names = window_hashes(hashes, WINDOW_WORDS)
    reach = np.arange(ROUNDS, WINDOW_WORDS - ANCHOR_WORDS + 1)
    wanted = np.zeros(len(names) + WINDOW_WORDS, bool)
    starts = (places[:, None] - reach).ravel()
    wanted[starts[starts >= 0]] = True
    starts = np.flatnonzero(wanted[: len(names)])
    return names[starts], starts


def settle(entries: Entries, first_stays: bool) -> tuple[Entries, Entries]:
    """Split entries into those known to be repeated and one of each key that goes on.

    With ``first_stays``, the first entry of a key is not a repeat. Otherwise all entries of a
    key with several are, and the one that goes on is marked as known.
    """
    keys, docs, starts, known = entries
    order = np.lexsort((starts, docs, keys))
    keys, docs, starts, known = keys[order], docs[order], starts[order], known[order]
    first = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
    if first_stays:
        # The same place may come from repeated rows with one id; it is not its own repeat.
        lead = np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))
        repeated = (docs != docs[lead]) | (starts != starts[lead])
        marked = known
    else:
        group = np.cumsum(first) - 1
        several = np.bincount(group, minlength=1)[group] > 1
        repeated = several & ~known
        marked = np.bincount(group, known, minlength=1)[group] > 0
        marked |= several
    return (
        (keys[repeated], docs[repeated], starts[repeated], known[repeated]),
        (keys[first], docs[first], starts[first], marked[first]),
    )


def by_bucket(buckets: np.ndarray, entries: Entries) -> Iterator[tuple[int, list[bytes]]]:
    """The entries' columns as bytes, for each bucket that has any."""
    if not len(buckets):
        return
    order = np.argsort(buckets, kind="stable")
    own, cuts = np.unique(buckets[order], return_index=True)
    columns = [column[order] for column in entries]
    for bucket, start, end in zip(own.tolist(), cuts, [*cuts[1:], len(order)], strict=True):
        yield bucket, [column[start:end].tobytes() for column in columns]


class Gatherer:
    """Collects one task's entries and turns them into rows for the buckets."""

    def __init__(self, count: int, first_stays: bool):
        self.count, self.first_stays = count, first_stays
        self.parts: list[Entries] = []
        self.size = 0

    def add(self, keys: np.ndarray, doc: int, starts: np.ndarray) -> None:
        if len(keys):
            docs, known = np.full(len(keys), doc), np.zeros(len(keys), bool)
            self.parts.append((keys, docs, starts.astype(np.int32), known))
            self.size += len(keys)

    def rows(self, least: int) -> Iterator[pa.RecordBatch]:
        """The gathered entries as rows, if there are more than ``least``."""
        if self.size <= least:
            return
        entries = tuple(np.concatenate(column) for column in zip(*self.parts, strict=True))
        self.parts, self.size = [], 0
        repeated, onward = settle(entries, self.first_stays)
        rows = [(b, True, *c) for b, c in by_bucket(np.mod(repeated[1], self.count), repeated)]
        buckets = (onward[0] % np.uint64(self.count)).astype(np.int64)
        rows += [(b, False, *c) for b, c in by_bucket(buckets, onward)]
        columns = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, ENTRIES, strict=True)], schema=ENTRIES
        )


def repeated_places(entries: DataFrame, count: int, first_stays: bool) -> DataFrame:
    """Where repeated entries are, in blocks by the documents' home buckets."""

    def merged(rows: pa.Table) -> pa.Table:
        parts: dict[bool, list[Entries]] = {True: [], False: []}
        for row in rows.to_pylist():
            parts[row["settled"]].append(
                (
                    np.frombuffer(row["keys"], np.uint64),
                    np.frombuffer(row["docs"], np.int64),
                    np.frombuffer(row["starts"], np.int32),
                    np.frombuffer(row["known"], bool),
                )
            )
        found = parts[True]
        if parts[False]:
            open_ones = tuple(np.concatenate(c) for c in zip(*parts[False], strict=True))
            found = [*found, settle(open_ones, first_stays)[0]]
        _, docs, starts, _ = (np.concatenate(c) for c in zip(*found, strict=True))
        blocks = list(by_bucket(np.mod(docs, count), (docs, starts)))
        return pa.table(
            [
                pa.array([home for home, _ in blocks], pa.int32()),
                pa.array([columns[0] for _, columns in blocks], pa.binary()),
                pa.array([columns[1] for _, columns in blocks], pa.binary()),
            ],
            schema=PLACES,
        )

    return entries.groupBy("bucket").applyInArrow(merged, PLACES_DDL)


def places_by_document(blocks: pa.Table) -> dict[int, np.ndarray]:
    """Sorted places of each document in some blocks."""
    if not blocks.num_rows:
        return {}
    docs = np.frombuffer(b"".join(blocks["docs"].to_pylist()), np.int64)
    starts = np.frombuffer(b"".join(blocks["starts"].to_pylist()), np.int32)
    order = np.lexsort((starts, docs))
    own, cuts = np.unique(docs[order], return_index=True)
    return dict(zip(own.tolist(), np.split(starts[order].astype(np.int64), cuts[1:]), strict=True))


def beside_texts(
    docs: DataFrame, places: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], ddl: str
) -> DataFrame:
    """Run ``work`` on each home bucket's documents together with their places."""
    return docs.groupBy("home").cogroup(places.groupBy("home")).applyInArrow(work, ddl)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Drop every word inside a 20-word window that also starts earlier in the corpus.

    Earlier means a smaller doc_id, or the same document and an earlier start. Returns doc_id,
    n_words, n_removed and text, the kept words joined by single spaces. Null and empty texts
    have no words. Null ids count as the smallest; rows that share an id do not repeat each other
    at equal positions. Other columns are ignored.
    """
    count = bucket_count(docs)
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    texts = docs.select(F.pmod(doc_id, F.lit(count)).cast("int").alias("home"), doc_id.alias("doc_id"), "text")

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, gathered = WordHashes(), Gatherer(count, first_stays=False)
        for batch in batches:
            for doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                names, places = anchors(hashes.of(words_of(text)))
                gathered.add(names, doc, places)
                yield from gathered.rows(GATHERED)
        yield from gathered.rows(0)

    def compared(documents: pa.Table, blocks: pa.Table) -> pa.Table:
        hashes, gathered = WordHashes(), Gatherer(count, first_stays=True)
        places = places_by_document(blocks)
        for doc, text in zip(
            documents["doc_id"].to_pylist(), documents["text"].to_pylist(), strict=True
        ):
            if doc in places:
                gathered.add(*around(hashes.of(words_of(text)), doc, places[doc]))
        return pa.Table.from_batches(gathered.rows(0), ENTRIES)

    def around(hashes: np.ndarray, doc: int, places: np.ndarray):
        names, starts = windows_around(hashes, places)
        return names, doc, starts

    def cut(documents: pa.Table, blocks: pa.Table) -> pa.Table:
        places, rows = places_by_document(blocks), []
        for doc, text in zip(
            documents["doc_id"].to_pylist(), documents["text"].to_pylist(), strict=True
        ):
            words = words_of(text)
            change = np.zeros(len(words) + WINDOW_WORDS + 1, np.int64)
            starts = places.get(doc, np.empty(0, np.int64))
            starts = starts[starts <= len(words) - WINDOW_WORDS]
            np.add.at(change, starts, 1)
            np.add.at(change, starts + WINDOW_WORDS, -1)
            kept = np.cumsum(change)[: len(words)] == 0
            left = [word for word, stays in zip(words, kept.tolist(), strict=True) if stays]
            rows.append((doc, len(words), len(words) - len(left), b" ".join(left).decode()))
        names = ["doc_id", "n_words", "n_removed", "text"]
        return pa.table(dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)) if rows else {n: [] for n in names},
            schema=pa.schema([(n, pa.int64()) for n in names[:3]] + [("text", pa.string())]))

    entries = texts.select("doc_id", "text").mapInArrow(anchored, ENTRIES_DDL)
    shared = stored(repeated_places(entries, count, first_stays=False), "shared-anchors")
    windows = beside_texts(texts, shared, compared, ENTRIES_DDL)
    later = stored(repeated_places(windows, count, first_stays=True), "repeated-windows")
    result = beside_texts(texts, later, cut, "doc_id bigint, n_words bigint, n_removed bigint, text string")
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(-(2**63))))


def passages_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat earlier text, and a digest of what is kept."""
    kept = remove_repeated_passages(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
