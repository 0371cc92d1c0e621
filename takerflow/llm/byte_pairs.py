"""Byte-level BPE as relational queries: texts to token ids, and ids back to texts.

Spark deals out the texts; each task runs DuckDB over its own batches. A text's distinct words are
rows of a place and a token. They join the table of merges, the leftmost pair of least rank of
every word is contracted, and the query recurs until no word has a pair left. Decoding joins the
ids with the vocabulary and puts each text's bytes together in the order of their positions.
"""

from __future__ import annotations

import base64
import heapq
import os

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from takerflow.llm.corpus import table

#: Cuts a text into the words that are encoded separately.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Gaps that the pattern may divide otherwise than before a single space or line break: all other
#: white space, and gaps of several characters. The null character is used to cut.
WIDE_GAPS = (
    "\0", "  ", "\n\n", " \n", "\n ",
    *"\t\v\f\r\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000", *map(chr, range(0x2000, 0x200B)),
)
#: Chunks of text whose ids a process remembers: the ones met first, which are the frequent ones.
REMEMBERED = 1_200_000
#: Words of more bytes would recur too often; they are contracted one by one.
LONG_WORD = 200

# A place is the word's number, then eight bits for the position; longer words are not encoded here.
# The least of (merged token, position, next position), in one number, is a word's next contraction.
ENCODE = """
WITH RECURSIVE tokens AS (
  SELECT place, id, 0 AS round FROM letters
  UNION ALL
  (WITH pairs AS (
    SELECT t.*, merges.merged
    FROM (
      SELECT *, lead(id) OVER w AS next_id, lead(place) OVER w AS next_place
      FROM tokens WINDOW w AS (ORDER BY place)
    ) t
    LEFT JOIN merges ON merges.a = t.id AND merges.b = t.next_id AND (place >> 8) = (next_place >> 8)
  ),
  best AS (
    SELECT (place >> 8) AS word,
      min((merged::BIGINT << 16) | ((place & 255) << 8) | (next_place & 255)) AS pair
    FROM pairs WHERE merged IS NOT NULL GROUP BY ALL
  )
  SELECT place, CASE WHEN (place & 255) = ((pair >> 8) & 255) THEN (pair >> 16)::INTEGER ELSE id END, round + 1
  FROM pairs JOIN best ON word = (place >> 8) WHERE (place & 255) <> (pair & 255))
),
ends AS (SELECT (place >> 8) AS word, max(round) AS last FROM tokens GROUP BY ALL)
SELECT word, id FROM tokens JOIN ends ON word = (place >> 8) AND last = round ORDER BY place
"""

# One thread keeps the sorted order while it aggregates.
DECODE = """
SELECT text, string_agg(letters, '') AS letters
FROM (SELECT text, pos, letters FROM ids JOIN vocabulary USING (id) ORDER BY pos)
GROUP BY text ORDER BY text
"""


class BytePairCoder:
    """Encodes and decodes with the ranks of a vocabulary file: one base64 token and rank a line."""

    def __init__(self, ranks_file: bytes, split_pattern: str = SPLIT_PATTERN):
        lines = (line.split() for line in ranks_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.split = regex.compile(split_pattern).findall
        self.known: dict[str, bytes] = {}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        merges = [
            (self.ranks[token[:i]], self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        ]
        # A byte is written as the letter of its number: DuckDB aggregates text, not bytes.
        tokens = [(rank, token.decode("latin-1")) for token, rank in self.ranks.items()]
        self.db = duckdb.connect()
        self.db.execute("SET threads TO 1")
        for name, columns, rows in (("merges", ("a", "b", "merged"), merges), ("vocabulary", ("id", "letters"), tokens)):
            self.db.register("given", pa.table(dict(zip(columns, map(list, zip(*rows, strict=True)), strict=True))))
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
            self.db.unregister("given")

    def query(self, sql: str, name: str, rows: pa.Table) -> pa.Table:
        self.db.register(name, rows)
        try:
            return self.db.sql(sql).to_arrow_table()
        finally:
            self.db.unregister(name)

    def chunks(self, text: str) -> list[str]:
        """Pieces of a text at whose borders the split pattern always starts a new word."""
        edges = text[0] + text[-1]
        if not any(map(text.__contains__, WIDE_GAPS)) and " " not in edges and "\n" not in edges:
            return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        return self.split(text)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut = [self.chunks(text) if text else [] for text in texts]
        found = [list(map(self.known.get, chunks)) for chunks in cut]
        missing = [
            (own, i, chunk)
            for own, chunks in zip(found, cut, strict=True)
            if None in own
            for i, chunk in enumerate(chunks)
            if own[i] is None
        ]
        new = {chunk for _, _, chunk in missing}
        plain = {chunk for chunk in new if chunk[1:].isalpha() and (chunk[0] == " " or chunk[0].isalpha())}
        several = {chunk: self.split(chunk) for chunk in new - plain}
        words = plain.union(*several.values()) - self.known.keys()
        self.learn(list(words))
        for chunk, own in several.items():
            self.known[chunk] = b"".join(map(self.known.__getitem__, own))
        for own, i, chunk in missing:
            own[i] = self.known[chunk]
        if len(self.known) > REMEMBERED:
            for chunk in words | new:
                del self.known[chunk]
        return list(map(b"".join, found))

    def learn(self, words: list[str]) -> None:
        """Encode distinct words and remember their ids."""
        short = []
        for word in words:
            letters = word.encode()
            if letters in self.ranks:
                self.known[word] = np.array([self.ranks[letters]], "<u4").tobytes()
            elif len(letters) > LONG_WORD:
                self.known[word] = np.array(self.contracted(letters), "<u4").tobytes()
            else:
                short.append((word, letters))
        if not short:
            return
        lengths = np.array([len(letters) for _, letters in short])
        ids = self.byte_ids[np.frombuffer(b"".join(letters for _, letters in short), np.uint8)]
        word = np.repeat(np.arange(len(short)), lengths)
        position = np.arange(len(ids)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        rows = pa.table({"place": word << 8 | position, "id": ids})
        found = self.query(ENCODE, "letters", rows)
        tokens = found["id"].to_numpy().astype("<u4").tobytes()
        ends = (np.cumsum(np.bincount(found["word"].to_numpy())) * 4).tolist()
        for (name, _), start, end in zip(short, [0, *ends], ends, strict=False):
            self.known[name] = tokens[start:end]

    def contracted(self, letters: bytes) -> list[int]:
        """Contract one long word: always its leftmost pair of least rank, found by a heap."""
        parts = [letters[i : i + 1] for i in range(len(letters))]
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        heap: list[tuple[int, int, bytes]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                pair = parts[i] + parts[after[i]]
                if pair in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], i, pair))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, pair = heapq.heappop(heap)
            gone = after[i]
            if not parts[i] or gone >= len(parts) or parts[i] + parts[gone] != pair:
                continue  # one of its parts has been contracted since
            parts[i], parts[gone], after[i] = pair, b"", after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(i)
            offer(before[i])
        return [self.ranks[part] for part in parts if part]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        flat = np.frombuffer(b"".join(ids), "<u4").astype(np.int32)
        lengths = np.array([len(own) // 4 for own in ids], np.int64)
        text = np.repeat(np.arange(len(ids), dtype=np.int32), lengths)
        rows = pa.table({"text": text, "pos": np.arange(len(flat)), "id": flat})
        found = self.query(DECODE, "ids", rows)
        texts = dict(zip(found["text"].to_pylist(), found["letters"].to_pylist(), strict=True))
        return [texts.get(i, "").encode("latin-1") for i in range(len(ids))]


_coders: dict[tuple[int, str], BytePairCoder] = {}


def coder_for(ranks_file: bytes, split_pattern: str) -> BytePairCoder:
    """One coder per process, vocabulary and pattern."""
    key = hash(ranks_file), split_pattern
    if key not in _coders:
        _coders[key] = BytePairCoder(ranks_file, split_pattern)
    return _coders[key]


def ranks_of(path: str) -> bytes:
    """The content of a vocabulary file, read once where the job starts and sent to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks_path: str, split_pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``token_ids``: the ids of ``text`` as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids. All other columns and repeated rows stay as they are; a column
    already called ``token_ids`` is replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(ranks_of(ranks_path))

    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array(coder_for(ranks.value, split_pattern).encode(texts.to_pylist()), pa.binary())

    return docs.withColumn("token_ids", F.arrow_udf(encoded, T.BinaryType())("text"))


def decode_tokens(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``: the bytes of the text that ``token_ids`` stand for; none for null ids.

    Bytes, since ids cut out of a text may begin or end within a character. A column already called
    ``decoded`` is replaced.
    """
    ranks = tokens.sparkSession.sparkContext.broadcast(ranks_of(ranks_path))

    def decoded(ids: pa.Array) -> pa.Array:
        coder = coder_for(ranks.value, SPLIT_PATTERN)
        return pa.array(coder.decode([own or b"" for own in ids.to_pylist()]), pa.binary())

    return tokens.withColumn("decoded", F.arrow_udf(decoded, T.BinaryType())("token_ids"))


def round_trip_per_document(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode all documents; digests of the ids and of the decoded bytes."""
    ranks_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_texts(table(spark, tables_dir, "documents").select("doc_id", "text"), ranks_path)
    return decode_tokens(encoded.drop("text"), ranks_path).select(
        F.col("doc_id").cast("long"),
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
