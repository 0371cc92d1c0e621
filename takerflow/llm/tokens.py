"""Token ids of whole texts, from a tokenizer file, fast enough for a corpus.

Words repeat far more often than texts do. A text is cut where the tokenizer never joins across,
each distinct piece is encoded once and remembered, and the ids are strung together. Texts with
unusual white space, where a cut could change the result, are encoded as a whole.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from string import punctuation

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

from tokenizers import Tokenizer

from takerflow.llm.corpus import release_memory

#: Most pieces remembered in each of two generations; the older one is dropped when both are full.
REMEMBERED_PIECES = 300_000
LONG_SPACE = re.compile(r"\s\s\s")
#: White space at an edge of a piece that its neighbour may belong to.
EDGE_SPACE = re.compile(r"\A\n\s|\A[^\S\n]|\s\Z")

#: Byte-level vocabularies write each byte as a letter: visible ones as themselves, the others
#: as the letters from 256 on.
HIDDEN_BYTES = [*range(33), *range(127, 161), 173]
HIDDEN_LETTERS = {byte: chr(256 + i) for i, byte in enumerate(HIDDEN_BYTES)}
BYTE_LETTERS = "".join(HIDDEN_LETTERS.get(byte, chr(byte)) for byte in range(256))

#: Runs of at most so many marks after a word are remembered apart from the word.
SHORT_RUN = 3


def as_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class TextEncoder:
    """Encodes texts exactly as the tokenizer itself would, without special tokens.

    ``definition`` is the content of a tokenizer file whose pre-tokenizer ends a piece at every
    space that follows a word, as byte-level BPE vocabularies do, and that keeps letters and runs of marks apart.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        # Asking the tokenizer for its parts makes new objects each time, which costs more than a word.
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        self.added = [token["content"] for token in json.loads(definition)["added_tokens"]]
        self.marks = {mark: self.whole(mark) for mark in ".,"}
        self.line_break = self.whole("\n")
        self.lowers = self.normalizer is not None and self.normalizer.normalize_str("A") == "a"
        #: The letter a leading space becomes, if the vocabulary keeps spaces.
        self.space = BYTE_LETTERS[32] if self.whole(" ") else ""
        self.pieces: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def ids(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; none for a null or empty text."""
        if not text:
            return b""
        body = text.rstrip(" \n")
        first, *pieces = body.replace("\n", " \n").split(" ")
        if (
            first[-1:].isspace()
            or (("" in pieces or "\n" in pieces) and LONG_SPACE.search(body))
            or any(token in text for token in self.added)
        ):
            return self.whole(text)
        ids = list(map(self.pieces.get, pieces))
        if None in ids:
            missing = [i for i, known in enumerate(ids) if known is None]
            learnt = self.learn({pieces[i] for i in missing})
            if learnt is None:
                return self.whole(text)
            for i in missing:
                ids[i] = learnt[pieces[i]]
        tail = text[len(body) :]
        return (
            (self.whole(first) if first else b"")
            + b"".join(ids)
            + (self.whole(tail) if tail else b"")
        )

    def rest(self) -> None:
        """Forget the older generation between tasks, so that an idle process holds less."""
        self.older = {}
        release_memory()

    def whole(self, text: str) -> bytes:
        return as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def learn(self, new: set[str]) -> dict[str, bytes] | None:
        """Encode pieces that are not remembered, each as it stands after a space.

        None if white space at an edge of a piece may belong to its neighbour.
        """
        if len(self.pieces) + len(new) > REMEMBERED_PIECES:
            self.older, self.pieces = self.pieces, {}
        older, pieces, learnt, unseen = self.older, self.pieces, {}, []
        for piece in new:
            ids = older.get(piece)
            if ids is None:
                ids = self.word(piece, self.space) if piece.isalpha() else self.plain_word(piece)
            if ids is None:
                unseen.append(piece)
            else:
                learnt[piece] = ids
        if unseen:
            if any(piece != "\n" and EDGE_SPACE.search(piece) for piece in unseen):
                return None
            texts = [piece if piece[:1] == "\n" else f" {piece}" for piece in unseen]
            encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            for piece, encoding in zip(unseen, encodings, strict=True):
                learnt[piece] = as_bytes(encoding.ids)
        pieces.update(learnt)
        return learnt

    def word(self, word: str, space: str) -> bytes | None:
        """Ids of a word of letters, to which the vocabulary's merges apply directly."""
        if word.isascii():
            if self.lowers:  # all that the normalizer can change
                word = word.lower()
        else:
            if self.normalizer is not None:
                word = self.normalizer.normalize_str(word)
                if not word.isalpha():
                    return None
            word = word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return as_bytes([token.id for token in self.model.tokenize(space + word)])

    def plain_word(self, piece: str) -> bytes | None:
        """Ids of a word with a line break before or a few marks after it; None for any other piece."""
        word = piece.rstrip(punctuation)
        marks = piece[len(word) :]
        if len(marks) > SHORT_RUN:
            return None
        ids = None
        # A normalized letter may end in an accent, which joins the marks after it.
        if marks and (word[-1:].isascii() or self.normalizer is None):
            ids = self.pieces.get(word) or self.older.get(word)
        if ids is None:
            letters = word[1:] if word[:1] == "\n" else word
            if not letters.isalpha():
                return None
            ids = self.word(letters, self.space if letters is word else "")
            if ids is None:
                return None
            if letters is not word:
                ids = self.line_break + ids
        elif not word[-1:].isalpha():
            return None
        if not marks:
            return ids
        if marks not in self.marks:
            self.marks[marks] = self.whole(marks)
        return ids + self.marks[marks]


_encoders: dict[int, TextEncoder] = {}


def encoder_for(definition: str) -> TextEncoder:
    """One encoder per process and tokenizer, so that its remembered pieces serve all tasks."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = TextEncoder(definition)
    return _encoders[key]


def tokenizer_definition(path: str) -> str:
    """The content of a tokenizer file, read once where the job starts and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
