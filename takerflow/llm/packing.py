"""Pack documents into token sequences of fixed capacity with as little padding as possible.

Only the number of pieces of each length matters for a good packing, and there are at most as
many lengths as a sequence has tokens. So the plan is made from that small histogram: take the
longest piece left, and find the fullest combination of other available lengths for the rest of
the sequence by subset sums held as bits of an integer. The same combination then serves as many
sequences as the counts allow. Each piece learns its place from its rank among pieces of its
length, so no task and no group ever holds more than its share of the corpus.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from takerflow.llm.corpus import bound_batches, table
from takerflow.llm.tokens import encoder_for, tokenizer_definition
from takerflow.session import new_work_dir

CAPACITY = 2048
END_OF_DOCUMENT = 0

PIECES_DDL = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, "
    "nth bigint, token_ids binary"
)
PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("part", pa.int32()),
        ("nth", pa.int64()),
        ("token_ids", pa.binary()),
    ]
)
PLACE_TYPE = T.StructType().add("sequence_id", "long").add("offset", "long")


def fullest(room: int, counts: dict[int, int]) -> Counter:
    """The multiset of available lengths with the greatest sum up to ``room``, longest first."""
    reachable, steps = 1, []
    limit = (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left = min(counts[length], room // length)
        taken = 1
        while left:  # doubling parcels cover every number of copies up to the available one
            taken = min(taken, left)
            grown = (reachable | (reachable << (length * taken))) & limit
            if grown != reachable:
                steps.append((length, taken, reachable))
                reachable = grown
            left -= taken
            taken *= 2
        if reachable >> room:
            break
    total, chosen = reachable.bit_length() - 1, Counter()
    for length, taken, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += taken
            total -= length * taken
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Combinations of lengths and how many sequences each fills; uses every piece once."""
    counts = {length: n for length, n in counts.items() if n}
    plan = []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        combination = fullest(capacity - longest, {k: n for k, n in counts.items() if n})
        counts[longest] += 1
        combination[longest] += 1
        times = min(counts[length] // n for length, n in combination.items())
        for length, n in combination.items():
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        plan.append((combination, times))
    return plan


class Placement:
    """Where the n-th piece of each length goes, as ranges of ranks in sorted arrays."""

    def __init__(self, plan: list[tuple[Counter, int]]):
        ranks: Counter = Counter()
        rows, first = [], 0
        for combination, times in plan:
            offset = 0
            for length, each in sorted(combination.items(), reverse=True):
                rows.append((length, ranks[length], each, first, offset))
                ranks[length] += each * times
                offset += length * each
            first += times
        rows.sort()
        self.lengths, self.ranks, self.each, self.first, self.offsets = (
            np.array(column, np.int64) for column in (zip(*rows, strict=True) if rows else [[]] * 5)
        )

    def of(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks."""
        sequences, offsets = np.empty_like(ranks), np.empty_like(ranks)
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            low, high = np.searchsorted(self.lengths, [length, length + 1])
            row = low - 1 + np.searchsorted(self.ranks[low:high], ranks[own], side="right")
            inside = ranks[own] - self.ranks[row]
            sequences[own] = self.first[row] + inside // self.each[row]
            offsets[own] = self.offsets[row] + inside % self.each[row] * length
        return sequences, offsets


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """Tokenize the documents into pieces of at most ``capacity`` ids, stored for later steps.

    ``nth`` numbers the pieces of one length within the partition ``part`` that made them.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    definition = spark.sparkContext.broadcast(tokenizer_definition(tokenizer_path))
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        encoder = encoder_for(definition.value)
        made: Counter = Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(column.to_pylist() for column in batch), strict=True):
                ids = encoder.ids(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    n = len(own) // 4
                    rows.append((doc_id, piece, at // 4, n, zlib.crc32(own), part, made[n], own))
                    made[n] += 1
            if rows:
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, PIECES, strict=True)],
                    schema=PIECES,
                )
        encoder.rest()

    path = new_work_dir(spark, "packing-pieces")
    columns = docs.select(F.col("doc_id").cast("long"), "text")
    columns.mapInArrow(pieces, PIECES_DDL).write.parquet(path)
    return spark.read.schema(PIECES_DDL).parquet(path)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack the documents (doc_id, text) into sequences of at most ``capacity`` token ids.

    Every document ends with an end-of-document id, so a null or empty text is one id long. Only
    documents longer than a sequence are cut. Repeated documents are all packed, an empty table
    gives no rows, and other columns are ignored. Returns one row per piece: doc_id, piece,
    start, length, ids_crc32, token_ids (little-endian unsigned 32-bit), sequence_id and offset.
    """
    pieces = cut_documents(docs, tokenizer_path, capacity)
    made = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    totals = made.groupBy("length").agg(F.sum("n").alias("n")).collect()  # one row per length
    plan = plan_sequences({row["length"]: row["n"] for row in totals}, capacity)
    placement = docs.sparkSession.sparkContext.broadcast(Placement(plan))

    earlier = (
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    )
    before = made.select(
        "part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )

    def places(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        columns = placement.value.of(lengths.to_numpy(), ranks.to_numpy())
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["sequence_id", "offset"])

    place = F.arrow_udf(places, PLACE_TYPE)("length", F.col("nth") + F.col("before"))
    return (
        pieces.join(before, ["part", "length"])
        .withColumn("place", place)
        .select(
            *("doc_id", "piece", "start", "length", "ids_crc32", "token_ids"),
            *("place.sequence_id", "place.offset"),
        )
    )


def packed_documents(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Place of every document piece in sequences of 2,048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = table(spark, tables_dir, "documents")
    return pack_documents(docs, f"{folder}/word_bpe_49k.json").drop("token_ids")
