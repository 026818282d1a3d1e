"""Words of long texts as UTF-8 bytes, a slice at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 20
"""Bytes looked at together."""
SPACED = re.compile(rb"[^\x20\x09-\x0D]+")
"""Words that end at ASCII white space only."""
WHITE = b"\t\n\v\f\r "
LOWER = bytes(range(256)).lower()


def text_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; none for null."""
    return [raw or b"" for raw in texts.cast(pa.binary()).to_pylist()]


def word_lists(raw: bytes, word: re.Pattern = SPACED) -> Iterator[list[bytes]]:
    """All words of a text in order, in lists of bounded size; no word is cut."""
    start = 0
    while start < len(raw):
        stop = start + SLICE
        rest = word.match(raw, stop)
        stop = rest.end() if rest else stop
        yield raw[start:stop].split() if word is SPACED else word.findall(raw, start, stop)
        start = stop


def joined_words(raw: bytes) -> tuple[bytes, np.ndarray]:
    """All words with one space after each, and where each begins, the end included."""
    parts, lengths = [], [np.zeros(1, np.int64)]
    for words in word_lists(raw):
        parts += [b" ".join(words), b" "] if words else []
        lengths.append(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    return b"".join(parts), np.cumsum(np.concatenate(lengths))


def text_parts(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Some texts in order, about `size` bytes at a time; no text is cut."""
    total, first = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64), 0
    while first < len(texts):
        last = int(np.searchsorted(total, (total[first - 1] if first else 0) + size)) + 1
        yield texts.slice(first, last - first)
        first = last


def lower_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of some texts with A-Z in lower case, laid end to end, and how many each text has."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    edges = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)])
    raw = b"".join(texts.to_pylist())
    byte = np.frombuffer(raw, np.uint8)
    inside = (byte != 32) & (byte - np.uint8(9) > 4)
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    between = edges[(edges > 0) & (edges < len(raw))]
    begins[between], stops[between - 1] = inside[between], inside[between - 1]
    begin = np.flatnonzero(begins)
    ends = np.cumsum(np.flatnonzero(stops) + 1 - begin, dtype=np.int32)
    buffers = [None, pa.py_buffer(np.append(np.int32(0), ends)), pa.py_buffer(raw.translate(LOWER, WHITE))]
    return pa.Array.from_buffers(pa.binary(), len(begin), buffers), np.diff(np.searchsorted(begin, edges))
