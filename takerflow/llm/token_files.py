"""Write a corpus as compact files of token ids, and read it back.

Documents are sorted by id, encoded, and ended with an end-of-document id. Each file row is a
chunk of whole documents: their ids and lengths, and their tokens in Simple-8b words with a table
of block offsets. The files are Parquet, so Spark commits them atomically and reads them from any
store, and a chunk is decoded on its own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerflow.llm import simple8b
from takerflow.llm.corpus import table
from takerflow.llm.tokens import encoder_for, tokenizer_definition
from takerflow.session import new_work_dir

END_OF_DOCUMENT = 0
#: A chunk is closed once it holds this many ids; a longer document is a chunk by itself.
CHUNK_IDS = 1 << 20

CHUNKS = pa.schema(
    [
        ("part", pa.int32()),
        ("before", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("n_tokens", pa.int64()),
        ("words", pa.binary()),
        ("offsets", pa.binary()),
    ]
)
CHUNKS_DDL = (
    "part int, before bigint, doc_ids array<bigint>, lengths array<bigint>, n_tokens bigint, "
    "words binary, offsets binary"
)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, partitions: int | None = None
) -> None:
    """Encode the documents (doc_id, text) into token files in ascending doc_id order.

    A null or empty text is a lone end-of-document id. Repeated documents are all written; null
    ids come first. An empty table makes files without rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer_definition(tokenizer_path))
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        encoder = encoder_for(definition.value)
        doc_ids, tokens, size, before = [], [], 0, 0

        def chunk() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(tokens), "<u4")
            words, offsets = simple8b.encode(ids)
            row = {
                "part": part,
                "before": before,
                "doc_ids": doc_ids,
                "lengths": [len(t) // 4 for t in tokens],
                "n_tokens": len(ids),
                "words": words.astype("<u8").tobytes(),
                "offsets": offsets.astype("<u4").tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], CHUNKS)

        for batch in batches:
            for doc_id, text in zip(*(column.to_pylist() for column in batch), strict=True):
                doc_ids.append(doc_id)
                tokens.append(encoder.ids(text) + end)
                size += len(tokens[-1]) // 4
                if size >= CHUNK_IDS:
                    yield chunk()
                    before += size
                    doc_ids, tokens, size = [], [], 0
        if doc_ids:
            yield chunk()
        encoder.rest()

    columns = docs.select(F.col("doc_id").cast("long"), "text")
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        columns.repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(chunks, CHUNKS_DDL)
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files with its tokens and the number of tokens before it.

    Returns doc_id, start, n_tokens and token_ids (little-endian unsigned 32-bit integers).
    """
    files = spark.read.schema(CHUNKS_DDL).parquet(path)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()
    earlier, total = {}, 0  # tokens ahead of each written partition
    for row in sorted(sizes):
        earlier[row["part"]], total = total, total + row["n"]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = simple8b.decode(
                    np.frombuffer(row["words"], "<u8"),
                    np.frombuffer(row["offsets"], "<u4"),
                    row["n_tokens"],
                ).astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                first = earlier[row["part"]] + row["before"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + first, pa.int64()),
                        pa.array(row["lengths"], pa.int64()),
                        pa.array(
                            [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)],
                            pa.binary(),
                        ),
                    ],
                    ["doc_id", "start", "n_tokens", "token_ids"],
                )

    return files.mapInArrow(
        documents, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    )


def encoded_documents(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files, read them back, and describe what each file holds."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = new_work_dir(spark, "token-files")
    write_token_files(table(spark, tables_dir, "documents"), path, f"{folder}/byte_bpe_50k.json")
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
