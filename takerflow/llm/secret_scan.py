"""Find leaked credentials in documents.

One Aho-Corasick pass over a text finds short keywords: the names credentials are assigned to,
the fixed prefixes of key formats, and every four-digit hexadecimal group (a long hexadecimal
key starts with one). Regular expressions run only where a keyword was hit, anchored at it.
Formats that carry a checksum are reported only when the checksum holds.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import zlib
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from takerflow.llm.corpus import table

#: Kinds found by their form alone, in reporting order.
FORM_KINDS = ("assign", "access", "hex")
#: Kinds whose embedded checksum must hold: platform tokens and extended wallet keys.
CHECKED_KINDS = ("github", "npm", "xprv")
KINDS = FORM_KINDS + CHECKED_KINDS

ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
PREFIXES = {
    "akia": "access",
    "ghp_": "github",
    "gho_": "github",
    "ghu_": "github",
    "ghs_": "github",
    "ghr_": "github",
    "npm_": "npm",
    "xprv": "xprv",
}
PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE,
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
    "github": re.compile(r"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
    "npm": re.compile(r"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
    "xprv": re.compile(r"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![1-9A-HJ-NP-Za-km-z])"),
}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"

SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)
SPANS_TYPE = T.ArrayType(
    T.StructType().add("kind", "string").add("start", "integer").add("end", "integer")
)


@lru_cache(maxsize=1)
def keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for digits in itertools.product("0123456789abcdef", repeat=4):
        automaton.add_word("".join(digits), ("hex", 4))
    for name in ASSIGNED_NAMES:
        automaton.add_word(name, ("assign", len(name)))
    for prefix, kind in PREFIXES.items():
        automaton.add_word(prefix, (kind, len(prefix)))
    automaton.make_automaton()
    return automaton


def crc_suffix_holds(token: str) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of the thirty before them."""
    body, number = token[-36:-6], 0
    for digit in token[-6:]:
        number = number * 62 + BASE62.index(digit)
    return number == zlib.crc32(body.encode())


def base58_check_holds(key: str) -> bool:
    """Whether the last four bytes of a base-58 key begin the double SHA-256 of the rest."""
    number = 0
    for digit in key:
        number = number * 58 + BASE58.index(digit)
    if number.bit_length() > 82 * 8:
        return False
    data = number.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def is_secret(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 6
    if kind == "access":
        return len(match[0]) >= 20
    if kind == "hex":
        return len(match[0]) >= 24
    return base58_check_holds(match[0]) if kind == "xprv" else crc_suffix_holds(match[0])


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All (kind, start, end) spans of a text by start, then kind; offsets in code points.

    Within a kind, spans are leftmost and do not overlap. A match that fails its length or
    checksum still uses up its characters.
    """
    if not text:
        return []
    folded = text.lower() if text.isascii() else text.encode().lower().decode()
    free = dict.fromkeys(KINDS, 0)
    found = []
    for last, (kind, length) in keywords().iter(folded):
        start = last - length + 1
        if start < free[kind] or not (match := PATTERNS[kind].match(text, start)):
            continue
        free[kind] = match.end()
        if is_secret(kind, match):
            found.append((kind, start, match.end()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def without_secrets(text: str | None) -> str | None:
    """The text with each secret replaced by its kind in brackets; overlapping ones as one."""
    spans = find_secrets(text)
    if not spans:
        return text
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind} removed]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


@F.arrow_udf(SPANS_TYPE)
def secret_spans(texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            [{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(text)]
            for text in texts.to_pylist()
        ],
        SPANS,
    )


@F.arrow_udf(T.StringType())
def redacted(texts: pa.Array) -> pa.Array:
    return pa.array([without_secrets(text) for text in texts.to_pylist()], pa.string())


def scan_secrets(docs: DataFrame, text: str = "text", output: str = "secrets") -> DataFrame:
    """Add an array of secret spans to every row.

    A null or empty text has no spans. Repeated rows are scanned alike, other columns pass
    through, and a column already named ``output`` is replaced.
    """
    return docs.withColumn(output, secret_spans(text))


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every secret in the text column; rows without secrets keep their text."""
    return docs.withColumn(text, redacted(text))


def span_text(spans):
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(
        ",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    )


def count_of(kind: str, spans):
    """How many of the spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secrets_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of the form kinds."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    spans = F.col("secrets")
    by_form = F.filter(spans, lambda s: s["kind"].isin(*FORM_KINDS))
    return scan_secrets(docs).select(
        "doc_id",
        *(count_of(kind, spans).alias(f"n_{kind}") for kind in FORM_KINDS),
        F.sha2(span_text(by_form), 256).alias("base_sha256"),
        span_text(spans).alias("spans"),
    )
