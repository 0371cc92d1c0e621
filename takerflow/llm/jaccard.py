"""Link documents whose word shingles overlap, and name the groups that links connect.

The join is exact: it misses no pair at or above the wanted Jaccard similarity.

1. Documents with equal shingle sets become one node, named by a hash of the set.
2. Two similar sets differ in few shingles. When shingles are dealt into more parts than can differ,
   some part is equal in both. Nodes that share such a part may be similar.
3. A short parity sketch gives a lower bound of how many shingles differ. Pairs over the limit go.
   Where many nodes share a part, each is first compared with one of them. Only nodes that this
   leaves apart are compared with the others, in blocks. What is left falls into small
   neighbourhoods of similar documents.
4. Each neighbourhood is joined by a token-group matrix: similar documents form groups, each group
   keeps the union of its shingles, and a document is compared with a group's members only if it
   shares enough with that union.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from takerflow.llm.components import components
from takerflow.llm.corpus import (
    WordHashes,
    bucket_count,
    mixed,
    release_memory,
    stored,
    table,
    unused_name,
    window_hashes,
)
from takerflow.llm.substrings import by_bucket

#: Sizes of one class differ by this factor at most; it must exceed the factor between the sizes of
#: similar sets.
CLASS_RATIO = 1.4
#: Signatures that more nodes share are compared by sketches in blocks, not as listed pairs.
LISTED = 32
#: Nodes of a crowd or neighbourhood that one task compares with as many others.
BLOCK_NODES = 1000
#: Documents whose shingles form one union.
GROUP_NODES = 16
#: Signatures, and names of sets, that a task gathers in memory.
GATHERED = 500_000
NO_ID = -(2**63)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; of all words if there are fewer."""
    return np.unique(window_hashes(hashes, min(size, len(hashes)) or 1))


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased."""
    return (text or "").encode().lower().split()


def set_name(tokens: np.ndarray) -> int:
    """A 63-bit hash of a whole set."""
    total = np.bitwise_xor.reduce(mixed(tokens + np.uint64(7))) + np.sum(mixed(tokens))
    return int(mixed(np.array([total], np.uint64))[0] >> np.uint64(1))


def most_different(size: int, percent: int) -> int:
    """The most shingles by which a set of this size can differ from a similar one."""
    return (100 - percent) * size // percent


def size_class(size: int) -> tuple[int, int]:
    """Number of the class that holds a size, and the first size of the next class."""
    low, number = 1, 0
    while True:
        high = max(low + 1, int(low * CLASS_RATIO))
        if size < high:
            return number, high
        low, number = high, number + 1


def signatures(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of parts of a set, of which any two similar sets share at least one.

    A set whose shingles fill too few parts also gives single shingles: of two similar sets, the
    smallest shared shingle is among so many of the smallest ones of each.
    """
    size = len(tokens)
    if not size:
        return np.empty(0, np.uint64)
    differences = most_different(size, percent)
    number, high = size_class(size)
    classes = [(number, high)]
    if 100 * size >= percent * high:  # a similar larger set may be in the next class
        classes.append((number + 1, size_class(high)[1]))
    scrambled, found, thin = mixed(tokens), [], False
    for label, top in classes:
        parts = most_different(top - 1, percent) * 11 // 10 + 3
        part = ((tokens >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        thin |= len(starts) <= differences
        end = starts[differences + 1] if len(starts) > differences + 1 else size
        sums = np.add.reduceat(scrambled[:end], starts[: differences + 1])
        found.append(mixed(sums + np.uint64(2 * label + 1)))
    if thin:
        found.append(scrambled[: size - -(-percent * size // 100) + 1])
    return np.concatenate(found)


def parity_sketch(tokens: np.ndarray) -> np.ndarray:
    """Bits that say which cells hold an odd number of shingles; about one cell per shingle."""
    cells = 1 << max(6, (len(tokens) - 1).bit_length())
    counts = np.bincount((mixed(tokens) & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
    return np.packbits((counts & 1).astype(bool))


def folded(sketch: np.ndarray, size: int) -> np.ndarray:
    """The sketch with fewer cells, as if made with them from the start."""
    while len(sketch) > size:
        half = len(sketch) // 2
        sketch = sketch[:half] ^ sketch[half:]
    return sketch


def may_differ(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """The most shingles by which similar sets of these sizes can differ."""
    return (100 - percent) * (a + b) // (100 + percent)


def linked(shared: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (a + b - shared)


class Links:
    """Merges sets that are linked, and remembers which set leads each component."""

    def __init__(self, count: int):
        self.leads = np.arange(count)

    def join(self, members: np.ndarray) -> None:
        leads = np.unique(self.leads[members])
        if len(leads) > 1:
            self.leads[np.isin(self.leads, leads)] = leads[0]


def neighbours(sizes: np.ndarray, sketches: list[np.ndarray], percent: int, own: int) -> np.ndarray:
    """For each set the first set of its component, by the sketches' bounds.

    The first ``own`` sets are compared with the others, or among themselves if there are no others.
    """
    least = min(map(len, sketches))
    cells = np.array([folded(s, least) for s in sketches]).view(np.uint64)
    start = own if own < len(sizes) else 0
    links = Links(len(sizes))
    for i in range(own):
        differ = np.bitwise_count(cells[start:] ^ cells[i]).sum(axis=1)
        near = np.flatnonzero(differ <= may_differ(sizes[start:], sizes[i], percent))
        links.join(np.append(near + start, i))
    return links.leads


def join_by_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set of its component, by links between all the sets.

    Sets are ordered by their smallest shingle, which brings similar ones together.
    """
    order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i])))
    sizes = np.array([len(s) for s in sets])
    links = Links(len(sets))
    for first in range(0, len(order), GROUP_NODES):
        members = np.array(order[first : first + GROUP_NODES])
        union, where = np.unique(np.concatenate([sets[i] for i in members]), return_inverse=True)
        matrix = np.zeros((len(union) + 1, len(members)), np.int32)
        matrix[where, np.repeat(np.arange(len(members)), sizes[members])] = 1
        for query in order[first:]:
            if (links.leads[members] == links.leads[query]).all():
                continue
            tokens = sets[query]
            at = np.searchsorted(union, tokens)
            at = at[union[np.minimum(at, len(union) - 1)] == tokens]
            if 100 * len(at) < percent * len(tokens):  # no member can share enough
                continue
            similar = linked(matrix[at].sum(axis=0), sizes[members], len(tokens), percent)
            links.join(np.append(members[similar], query))
    return links.leads


SET_TYPE = T.StructType().add("node", "long").add("size", "long").add("sketch", "binary")
CANDIDATES_DDL = "signature bigint, a bigint, b bigint"
CANDIDATES = pa.schema([("signature", pa.int64()), ("a", pa.int64()), ("b", pa.int64())])
SIGNED = pa.schema([("bucket", pa.int32()), ("signatures", pa.binary()), ("nodes", pa.binary())])


def described_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, node, size and sketch of each document's shingle set; no node for an empty one."""
    hashes = WordHashes()

    def described(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            tokens = shingles(hashes.of(words_of(text)), words)
            name = set_name(tokens) if len(tokens) else None
            sketch = parity_sketch(tokens).tobytes() if len(tokens) else None
            rows.append((name, len(tokens), sketch))
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        return pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.binary())],
            ["node", "size", "sketch"],
        )

    return docs.withColumn("set", F.arrow_udf(described, SET_TYPE)("text")).select(
        "doc_id", "set.node", "set.size", "set.sketch"
    )


def candidates(docs: DataFrame, words: int, percent: int, count: int) -> DataFrame:
    """Pairs of nodes (a, b) that share a signature.

    A signature that many nodes share is named, and pairs its smallest node with each member.
    """

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, parts, seen, size = WordHashes(), [], set(), 0

        def rows() -> pa.RecordBatch:
            keys, nodes = (np.concatenate(c) for c in zip(*parts, strict=True))
            blocks = list(by_bucket((keys % np.uint64(count)).astype(np.int64), (keys, nodes)))
            columns = [[b for b, _ in blocks], *zip(*(c for _, c in blocks), strict=True)]
            arrays = [pa.array(c, f.type) for c, f in zip(columns, SIGNED, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, schema=SIGNED)

        for batch in batches:
            for text in batch.column(0).to_pylist():
                tokens = shingles(hashes.of(words_of(text)), words)
                if not len(tokens) or (node := set_name(tokens)) in seen:
                    continue
                if len(seen) < GATHERED:  # copies within a task add nothing
                    seen.add(node)
                found = signatures(tokens, percent)
                parts.append((found, np.full(len(found), node)))
                size += len(found)
                if size > GATHERED:
                    yield rows()
                    parts, size = [], 0
        if parts:
            yield rows()
        del hashes, parts, seen
        release_memory()

    def shared(rows: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(rows["signatures"].to_pylist()), np.uint64)
        nodes = np.frombuffer(b"".join(rows["nodes"].to_pylist()), np.int64)
        order = np.lexsort((nodes, keys))
        keys, nodes = keys[order], nodes[order]
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])])
        keys, nodes = keys[new], nodes[new]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        crowded = np.repeat(sizes > LISTED, sizes)
        lead = np.repeat(nodes[starts], sizes)[crowded]
        crowds = pa.table([(keys[crowded] >> np.uint64(1)).astype(np.int64), lead, nodes[crowded]], schema=CANDIDATES)
        keys, nodes, pairs = keys[~crowded], nodes[~crowded], []
        for step in range(1, LISTED):
            same = keys[step:] == keys[:-step]
            if not same.any():
                break
            pairs.append(np.stack([nodes[:-step][same], nodes[step:][same]], axis=1))
        a, b = np.unique(np.concatenate(pairs), axis=0).T if pairs else (nodes[:0], nodes[:0])
        listed = pa.table([pa.nulls(len(a), pa.int64()), a.copy(), b.copy()], schema=CANDIDATES)
        release_memory()
        return pa.concat_tables([crowds, listed])

    entries = docs.select("text").mapInArrow(signed, "bucket int, signatures binary, nodes binary")
    return entries.groupBy("bucket").applyInArrow(shared, CANDIDATES_DDL)


def neighbourhoods(found: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Neighbourhoods (node, root) that hold together all nodes whose sketches allow similarity."""

    def close(sizes_a: pa.Array, a: pa.Array, sizes_b: pa.Array, b: pa.Array) -> pa.Array:
        limits = may_differ(sizes_a.to_numpy(), sizes_b.to_numpy(), percent)
        rows = zip(a.to_pylist(), b.to_pylist(), limits.tolist(), strict=True)
        return pa.array([differing(x, y) <= limit for x, y, limit in rows], pa.bool_())

    def differing(a: bytes, b: bytes) -> int:
        x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
        least = min(len(x), len(y))
        return int(np.bitwise_count(folded(x, least) ^ folded(y, least)).sum())

    sides = [nodes.select(*(F.col(c).alias(c if c == side else f"{c}_{side}") for c in (side, "size", "sketch")))
             for nodes, side in ((nodes.withColumnRenamed("node", "a"), "a"), (nodes.withColumnRenamed("node", "b"), "b"))]
    pairs = (
        found.where("a <> b").select("a", "b").distinct()
        .join(sides[0], "a")
        .join(sides[1], "b")
        .where(F.arrow_udf(close, T.BooleanType())("size_a", "sketch_a", "size_b", "sketch_b"))
        .select("a", "b")
    )
    near = components(pairs)
    apart = crowds_apart(found, near)
    if apart.isEmpty():
        return near
    links = near.toDF("a", "b").union(links_in_crowds(apart, nodes, percent))
    return components(links)


def crowds_apart(found: DataFrame, near: DataFrame) -> DataFrame:
    """Members of the crowds, each a signature's, that are not yet in one neighbourhood.

    Of crowds with the same members one is returned. ``away`` marks nodes outside the neighbourhood
    of the crowd's smallest node; ``n_away`` and ``n_settled`` count both kinds.
    """
    root, main = F.coalesce("root", "node"), F.coalesce("main", "lead")
    crowds = stored(
        found.where("signature is not null").select("signature", F.col("a").alias("lead"), F.col("b").alias("node"))
        .join(near, "node", "left")
        .join(near.toDF("lead", "main"), "lead", "left")
        .select("signature", "node", (root != main).alias("away")),
        "shingle-crowds",
    )
    members = [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"members_{i}") for i in range(2)]
    counts = crowds.groupBy("signature").agg(
        F.count_if("away").alias("n_away"), F.count_if(~F.col("away")).alias("n_settled"), *members
    )
    kept = counts.where("n_away > 0").groupBy("n_away", "n_settled", "members_0", "members_1")
    return stored(crowds.join(kept.agg(F.min("signature").alias("signature")), "signature")
                  .select("signature", "node", "away", "n_away", "n_settled"), "shingle-crowds")


def links_in_crowds(apart: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) of nodes that are away with all others of their crowd, by pairs of blocks."""

    def connected(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        own, block = rows["node"].to_numpy(), rows["block"].to_numpy()
        sketches = [np.frombuffer(s, np.uint8) for s in rows["sketch"].to_pylist()]
        first = int((block == rows["i"][0].as_py()).sum())
        if first in (0, len(own)) and rows["i"][0] != rows["j"][0]:  # one of the blocks is empty
            return pa.table({"a": own[:0], "b": own[:0]})
        leads = own[neighbours(rows["size"].to_numpy(), sketches, percent, first)]
        return pa.table({"a": own, "b": leads}).filter(pa.array(own != leads))

    away, settled = (F.ceil(F.col(n) / BLOCK_NODES).cast("int") for n in ("n_away", "n_settled"))
    place = F.xxhash64("node")
    block = F.when(F.col("away"), F.pmod(place, away)).otherwise(away + F.pmod(place, settled))
    last = F.when(F.col("away"), away + settled - 1).otherwise(away - 1)
    dealt = apart.join(nodes, "node").select(
        "signature", "node", "size", "sketch", block.cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), last)).alias("other"),
    )
    return (
        dealt.withColumn("i", F.least("block", "other"))
        .withColumn("j", F.greatest("block", "other"))
        .groupBy("signature", "i", "j")
        .applyInArrow(connected, "a bigint, b bigint")
    )


def similar_nodes(near: DataFrame, docs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between similar nodes; every neighbourhood is joined in blocks."""
    hashes = WordHashes()

    def tokens(texts: pa.Array) -> pa.Array:
        sets = [shingles(hashes.of(words_of(t)), words).tobytes() for t in texts.to_pylist()]
        return pa.array(sets, pa.binary())

    def joined(rows: pa.Table) -> pa.Table:
        own = rows["node"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in rows["tokens"].to_pylist()]
        leads = own[join_by_groups(sets, percent)]
        return pa.table({"a": own, "b": leads}).filter(pa.array(own != leads))

    near = near.join(near.groupBy("root").agg(F.count("*").alias("n")), "root")
    blocks = F.ceil(F.col("n") / BLOCK_NODES).cast("int")
    block = F.pmod(F.xxhash64("node"), blocks).cast("int")
    placed = near.select("node", "root", blocks.alias("blocks"), block.alias("block"))
    owners = placed.join(nodes.select("node", F.col("first").alias("doc_id")), "node")
    sets = docs.join(owners, "doc_id").select(
        "node", "root", "blocks", "block", F.arrow_udf(tokens, T.BinaryType())("text").alias("tokens")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = sets.select("node", "root", "tokens", "block", other).select(
        "node", "root", "tokens", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    )
    return pairs.groupBy("root", "i", "j").applyInArrow(joined, "a bigint, b bigint")


def link_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents (doc_id, text) linked by similar word shingles.

    Two documents link when they share at least ``percent`` per cent of their distinct shingles of
    ``words`` words. Returns doc_id, n_shingles and component_id, the smallest doc_id reachable
    by links. A text with fewer words is one shingle; null and empty texts link with nothing.
    Repeated rows are each returned; null ids count as one id, below all others. Other columns are
    ignored.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    docs = docs.select(doc_id, "text")
    sets = stored(described_sets(docs, words), "shingle-sets")
    nodes = (
        sets.where("node is not null")
        .groupBy("node")
        .agg(F.min("doc_id").alias("first"), F.max("size").alias("size"), F.max("sketch").alias("sketch"))
    )
    found = stored(candidates(docs, words, percent, bucket_count(docs)), "shingle-candidates")
    near = neighbourhoods(found, nodes, percent)
    roots = components(similar_nodes(near, docs, nodes, words, percent))
    rooted = nodes.select("node", "first").join(roots, "node", "left")
    rooted = rooted.select("node", "first", F.coalesce("root", "node").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("node", "component_id")
    empty = sets.where("node is null").withColumn("component_id", F.col("doc_id"))
    columns = [
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.nullif("component_id", F.lit(NO_ID)).alias("component_id"),
    ]
    return sets.join(named, "node").select(*columns).union(empty.select(*columns))


def keep_one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Drop documents that are linked with one of smaller id; clean and unlinked ones all stay.

    Null and empty texts are linked with nothing and stay. Rows that share an id stay or go together.
    Other columns are unchanged.
    """
    groups = link_similar(docs, words, percent)
    name = unused_name(docs, "dropped")
    dropped = groups.where(~F.col("component_id").eqNullSafe(F.col("doc_id"))).select(
        F.col("doc_id").alias(name)
    )
    return docs.join(dropped.distinct(), docs["doc_id"].eqNullSafe(F.col(name)), "left_anti")


def components_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 85 per cent of their four-word shingles."""
    return link_similar(table(spark, tables_dir, "documents"), words=4, percent=85)
