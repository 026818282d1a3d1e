"""Token ids of whole texts from a word-level BPE tokenizer file."""

from __future__ import annotations

import codecs
import string
import struct
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tezgah.llm.storage import expect_long_texts

KEPT = 300_000
"""New words after which a task forgets those that it did not meet meanwhile."""

# Byte-level vocabularies write a byte that is no visible character as one of 256, 257 and so on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_VISIBLE = "".join(chr(256 + _HIDDEN.index(b) if b in _HIDDEN else b) for b in range(256))
# An apostrophe can begin a part of a word, as in "it's"; these cannot.
_SYMBOLS = string.punctuation.replace("'", "").encode()


class _Words(dict):
    """Ids of each word met so far, as little-endian unsigned 32-bit numbers."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.older: dict[bytes, bytes] = {}

    def make_room(self) -> None:
        """Forget the words that were not met since the last call."""
        self.older = dict(self)
        self.clear()

    def __missing__(self, word: bytes) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = self._encode(word)
        if len(word) < 50:
            self[word] = found
        return found

    def _encode(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if self._plain(text):
            letters = text if text.isascii() else codecs.charmap_decode(text.lower().encode(), "strict", _VISIBLE)[0]
            ids = [token.id for token in self.model.tokenize(letters)]
            return struct.pack(f"<{len(ids)}I", *ids)
        stem = word.rstrip(_SYMBOLS)
        if len(stem) < len(word) and self._plain(stem.decode("utf-8", "replace")):
            return self[stem] + self[word[len(stem):]]
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    @staticmethod
    def _plain(text: str) -> bool:
        """Whether a word is letters only and its normal form is its lower case, letter by letter."""
        return text.isalpha() and (text.isascii() or (
            unicodedata.is_normalized("NFC", text) and "\u03a3" not in text and len(text.lower()) == len(text)))


class WordEncoder:
    """Encodes texts word by word, for lower-case tokenizers that drop white space.

    Such a tokenizer never joins what white space separates, and keeps letters
    apart from punctuation, so each distinct word needs encoding only once.
    Control strings inside a text are ordinary text.
    """

    def __init__(self, tokenizer_file: str):
        self.known = _Words(tokenizer_file)

    def encode(self, text: str) -> np.ndarray:
        """Ids as little-endian unsigned 32-bit numbers."""
        if len(self.known) > KEPT:
            self.known.make_room()
        words = text.encode("utf-8", "replace").lower().split()
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int,
                 with_ids: bool = False) -> DataFrame:
    """Cut each document's ids, and an end id after them, into pieces of `capacity` tokens.

    Returns doc_id, piece (from 0), start (ids before it), length and ids_crc32,
    the checksum of its little-endian unsigned 32-bit ids; with_ids adds those
    ids as `ids`. Null and empty texts give one piece with the end id alone.
    Extra columns are ignored; rows with repeated ids stay apart.
    """
    expect_long_texts(docs.sparkSession)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    end = np.array([end_id], "<u4")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.concatenate([encoder.encode(text or ""), end])
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    raw = part.tobytes()
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(raw), raw)[:len(names)])
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInPandas(cut, schema + ", ids binary" * with_ids))
