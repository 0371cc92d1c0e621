"""Helpers shared by the corpus operators: table access, stored intermediates, word hashes."""

from __future__ import annotations

import contextlib
import ctypes

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerflow.session import new_work_dir

#: Most words whose hash a task remembers; further words are hashed again each time.
REMEMBERED_WORDS = 300_000
#: Rows and bytes that Spark hands to Python at once; texts differ too much in length for more rows.
BATCH_ROWS = 1000
BATCH_BYTES = 16 << 20


def bound_batches(spark: SparkSession) -> None:
    """Have the session pass texts to Python in batches that stay small in memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Open a table of texts."""
    bound_batches(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame under the shared checkpoint folder and read it back.

    The rows survive lost executors, and later steps do not compute them again.
    """
    spark = df.sparkSession
    bound_batches(spark)
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """The name, with as many underscores before it as make it new to the frame."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def release_memory() -> None:
    """Give freed memory back to the system, since the process waits for further tasks."""
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(AttributeError, OSError):  # not every C library can
        ctypes.CDLL(None).malloc_trim(0)


class WordHashes(dict):
    """64-bit hashes by word (bytes), kept for the words met first."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` consecutive words; empty if there are fewer."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count].copy()
    for i in range(1, size):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += hashes[i : i + count]
    return mixed(total)


#: Text bytes that one grouped task handles at a time.
BUCKET_BYTES = 16_000_000


def bucket_count(docs: DataFrame, text: str = "text") -> int:
    """Buckets that spread the texts, and what is derived from them, over tasks of even size.

    A prime, so that regular ids fill all buckets.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count = max(2, least, size // BUCKET_BYTES)
    while any(count % i == 0 for i in range(2, int(count**0.5) + 1)):
        count += 1
    return count
