"""Ranked search over all texts: an inverted index in shards, searched by Block-Max MaxScore.

Each task indexes its texts as shards of bounded size. A term's list is cut into compressed blocks,
and a directory keeps each block's last document, greatest count and shortest document, which bound
the score of everything in the block. A search joins the queries' terms with the index and sends
every shard's lists to one task. There a query's lists are split by their bounds: those that cannot
lift a document into the best ones by themselves are only asked about documents found in the
others, and a block whose bound is too low is never decompressed. Spark merges the shards' results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from takerflow.llm.corpus import stored, table

#: Words that one shard holds at least, unless its task has fewer.
SHARD_WORDS = 4_000_000
#: Documents per block of a list, and documents that a search looks at together.
BLOCK_DOCS = 256
WINDOW_DOCS = 2048
#: Queries that one task runs over a shard.
QUERIES_AT_ONCE = 1000

#: ASCII letters in lower case, digits and all bytes of other characters; the rest are gaps.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)

# A row without a term describes the shard: "blocks" holds the lengths of its documents, "postings"
# their ids. In all other rows "blocks" is the directory.
INDEX = pa.schema(
    [
        ("shard", pa.int64()),
        ("term", pa.string()),
        ("n_docs", pa.int64()),
        ("n_terms", pa.int64()),
        ("blocks", pa.binary()),
        ("postings", pa.binary()),
    ]
)
INDEX_DDL = "shard bigint, term string, n_docs bigint, n_terms bigint, blocks binary, postings binary"
RESULT_DDL = "query_id bigint, doc_id bigint, score bigint"


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters; only A-Z are lower-cased."""
    return (text or "").encode().translate(TERM_BYTES).split()


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers in seven bits a byte, the last byte of each marked; and where each one ends."""
    sizes = np.ones(len(values), np.int64)
    for bits in (7, 14, 21, 28):
        sizes += values >> bits > 0
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(values)), sizes)
    place = np.arange(len(owner)) - (ends - sizes)[owner]
    code = ((values[owner] >> (7 * place)) & 127).astype(np.uint8)
    code[ends - 1] |= 128
    return code, ends


def unpacked(code: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(code & 128)
    starts = np.concatenate([[0], ends[:-1] + 1])
    place = np.arange(len(code)) - np.repeat(starts, ends - starts + 1)
    return np.add.reduceat((code & 127).astype(np.int64) << (7 * place), starts)


def slices(data: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow column whose values are consecutive slices of the data."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(kind, len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


class Numbers(dict):
    """Numbers terms in the order they are met."""

    def __missing__(self, term: bytes) -> int:
        self[term] = number = len(self)
        return number


def index_shard(shard: int, doc_ids: list[int], found: list[np.ndarray], names: Numbers) -> pa.RecordBatch:
    """The rows of one shard, from each document's term numbers in order of the text."""
    lengths = np.array([len(own) for own in found])
    keys = np.concatenate(found).astype(np.int64) << 32 | np.repeat(np.arange(len(found)), lengths)
    keys, counts = np.unique(keys, return_counts=True)
    term, doc = keys >> 32, keys & 0xFFFFFFFF
    first = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]])) if len(term) else term
    sizes = np.diff(np.append(first, len(term)))
    nth = np.arange(len(term)) - np.repeat(first, sizes)
    starts = np.flatnonzero(nth % BLOCK_DOCS == 0)  # of blocks
    gaps = np.diff(doc, prepend=0)
    gaps[first] = doc[first]
    code, ends = packed(np.stack([gaps, counts], axis=1).ravel())
    last = np.append(starts[1:], len(term)) - 1
    begins = np.concatenate([[0], ends])[2 * np.repeat(first, -(-sizes // BLOCK_DOCS))]
    if len(term):
        directory = np.stack(
            [doc[last], ends[2 * last + 1] - begins, np.maximum.reduceat(counts, starts), np.minimum.reduceat(lengths[doc], starts)],
            axis=1,
        ).astype("<u4")
    else:
        directory = np.empty((0, 4), "<u4")
    # Terms are numbered without gaps, so the n-th list belongs to the n-th name.
    text = np.frombuffer(b"".join(names), np.uint8)
    n_terms = np.add.reduceat(counts, first) if len(term) else counts
    rows = pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(sizes), shard)),
            slices(text, np.cumsum(np.fromiter(map(len, names), np.int64, len(names))), pa.string()),
            pa.array(sizes, pa.int64()),
            pa.array(n_terms, pa.int64()),
            slices(directory, 16 * np.cumsum(-(-sizes // BLOCK_DOCS)), pa.binary()),
            slices(code, ends[2 * np.append(first[1:], len(term)) - 1] if len(term) else ends, pa.binary()),
        ],
        schema=INDEX,
    )
    about = {
        "shard": shard,
        "term": None,
        "n_docs": int((lengths > 0).sum()),
        "n_terms": int(lengths.sum()),
        "blocks": lengths.astype("<u4").tobytes(),
        "postings": np.array(doc_ids, "<i8").tobytes(),
    }
    return pa.concat_batches([pa.RecordBatch.from_pylist([about], INDEX), rows])


def build_index(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Index the texts of all documents (doc_id, text), and store the index.

    Null and empty texts have no terms. Repeated rows are documents of their own; rows without an id
    are left out, since a result could not name them. Other columns are ignored.
    """

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard = TaskContext.get().partitionId() << 32
        names, doc_ids, found, size = Numbers(), [], [], 0
        for batch in batches:
            for doc_id, text in zip(*(column.to_pylist() for column in batch), strict=True):
                terms = terms_of(text)
                doc_ids.append(doc_id)
                found.append(np.fromiter(map(names.__getitem__, terms), np.int32, len(terms)))
                size += len(terms)
                if size >= shard_words:
                    yield from parts(index_shard(shard, doc_ids, found, names))
                    shard, names, doc_ids, found, size = shard + 1, Numbers(), [], [], 0
        if doc_ids:
            yield from parts(index_shard(shard, doc_ids, found, names))

    def parts(rows: pa.RecordBatch, size: int = 20_000) -> Iterator[pa.RecordBatch]:
        return (rows.slice(i, size) for i in range(0, len(rows), size))

    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return stored(texts.mapInArrow(indexed, INDEX_DDL), "search-index")


class TermList:
    """One term's list in a shard; its blocks are decompressed when they are first needed."""

    def __init__(self, weight: int, blocks: bytes, postings: bytes, norms: np.ndarray, norm_of):
        self.last, self.ends, counts, shortest = np.frombuffer(blocks, "<u4").reshape(-1, 4).T.astype(np.int64)
        self.weight, self.norms, self.code = weight, norms, np.frombuffer(postings, np.uint8)
        self.bounds = self.scores(counts, norm_of(shortest))
        self.bound = int(self.bounds.max())
        self.open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def scores(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return self.weight * (1_000_000_000 * counts // (1000 * counts + 20 * norms))

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a block and what the term adds to their scores."""
        if i not in self.open:
            values = unpacked(self.code[self.ends[i - 1] if i else 0 : self.ends[i]])
            docs = np.cumsum(values[::2]) + (self.last[i - 1] if i else 0)
            self.open[i] = docs, self.scores(values[1::2], self.norms[docs])
        return self.open[i]

    def add(self, total: np.ndarray, start: int, blocks: Iterator[int]) -> None:
        """Add the term's share to the totals of documents from ``start`` on."""
        for i in blocks:
            docs, scores = self.block(i)
            low, high = np.searchsorted(docs, (start, start + len(total)))
            total[docs[low:high] - start] += scores[low:high]


def search_shard(lists: list[TermList], doc_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best documents with a score above 0, equal scores by ascending id."""
    lists = sorted((one for one in lists if one.bound), key=lambda one: one.bound)
    reach = np.concatenate([[0], np.cumsum([one.bound for one in lists], dtype=np.int64)])
    best_ids, best_scores, least = doc_ids[:0], np.empty(0, np.int64), 1
    for start in range(0, len(doc_ids), WINDOW_DOCS):
        total = np.zeros(min(WINDOW_DOCS, len(doc_ids) - start), np.int64)
        # The first lists together reach less than the least good score: they find no document.
        optional = int(np.searchsorted(reach, least)) - 1
        for one in lists[optional:]:
            first, last = np.searchsorted(one.last, (start, start + len(total) - 1))
            one.add(total, start, range(first, min(last + 1, len(one.last))))
        found = np.flatnonzero(total)
        for i in range(optional - 1, -1, -1):
            found = found[total[found] + reach[i + 1] >= least]
            if not len(found):
                break
            one = lists[i]
            at = np.searchsorted(one.last, found + start)
            bounds = np.append(one.bounds, 0)[at]
            hopeful = total[found] + bounds + reach[i] >= least
            found, at = found[hopeful], at[hopeful]
            one.add(total, start, np.unique(at[at < len(one.last)]).tolist())
        found = found[total[found] >= least]
        if len(found):
            best_ids = np.concatenate([best_ids, doc_ids[found + start]])
            best_scores = np.concatenate([best_scores, total[found]])
            order = np.lexsort((best_ids, -best_scores))[:k]
            best_ids, best_scores = best_ids[order], best_scores[order]
            if len(order) == k:
                least = int(best_scores[-1])
    return best_ids, best_scores


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best documents of each query (query_id, text): query_id, rank, doc_id and score.

    Scores are whole numbers: the sum over the query's distinct terms of weight times saturated
    count, where long documents saturate later. Rows with one query_id form one query; null is an id
    like any other. A query without terms, or whose terms no document has, returns nothing.
    """
    spark = index.sparkSession
    n, total = index.where("term is null").agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n, total = n or 0, total or 1

    def norm_of(lengths: np.ndarray) -> np.ndarray:
        return 50 + 50 * lengths * n // total

    def texts_to_terms(texts: pa.Array) -> pa.Array:
        return pa.array([[t.decode() for t in set(terms_of(text))] for text in texts.to_pylist()], pa.list_(pa.string()))

    def searched(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        wanted: dict[int | None, list[TermList]] = {}
        about = rows.filter(pa.compute.is_null(rows["term"]))
        doc_ids = np.frombuffer(about["postings"][0].as_py(), "<i8")
        norms = norm_of(np.frombuffer(about["blocks"][0].as_py(), "<u4").astype(np.int64))
        own = rows.filter(pa.compute.is_valid(rows["term"]))
        columns = (own[c].to_pylist() for c in ("weight", "blocks", "postings", "query_ids"))
        for weight, blocks, postings, query_ids in zip(*columns, strict=True):
            one = TermList(weight, blocks, postings, norms, norm_of)
            for query_id in query_ids:
                wanted.setdefault(query_id, []).append(one)
        ids, docs, scores = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for query_id, lists in wanted.items():
            found, score = search_shard(lists, doc_ids, k)
            ids += [query_id] * len(found)
            docs.append(found)
            scores.append(score)
        return pa.table({"query_id": pa.array(ids, pa.int64()), "doc_id": np.concatenate(docs), "score": np.concatenate(scores)})

    asked = stored(
        queries.select(
            F.col("query_id").cast("long"), F.explode(F.arrow_udf(texts_to_terms, T.ArrayType(T.StringType()))("text")).alias("term")
        ).distinct(),
        "search-terms",
    )
    groups = asked.agg(F.count_distinct(F.struct("query_id"))).first()[0] // QUERIES_AT_ONCE + 1
    lists = index.where("term is not null")
    counts = lists.join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("n_docs").alias("df"))
    weight = F.floor(1000 * F.log((F.lit(2 * n + 2) / (2 * F.col("df") + 1)))).alias("weight")
    terms = (
        asked.join(counts.select("term", weight), "term")
        .groupBy(F.pmod(F.xxhash64("query_id"), F.lit(groups)).alias("group"), "term", "weight")
        .agg(F.collect_list(F.struct("query_id")).alias("queries"))
        .select("group", "term", "weight", F.col("queries.query_id").alias("query_ids"))
    )
    shards = index.where("term is null").select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<bigint>")).alias("group"), "shard", "term", "blocks", "postings"
    )
    found = (
        lists.join(terms, "term")
        .select("group", "shard", "term", "blocks", "postings", "weight", "query_ids")
        .unionByName(shards, allowMissingColumns=True)
        .groupBy("shard", "group")
        .applyInArrow(searched, RESULT_DDL)
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def best_documents_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    index = build_index(table(spark, tables_dir, "documents"))
    items = table(spark, tables_dir, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    return search(index, items, 50).withColumnRenamed("query_id", "item_id")
