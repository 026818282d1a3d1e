"""Distinct word shingles of a text as sorted 64-bit fingerprints."""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]
_BASE = 0x9E3779B97F4A7C15 // 8 * 8 + 3
_BLOCK = 1 << 20
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, size: int) -> np.ndarray:
    """_BASE to the power 0, 1, 2... modulo 2**64, or of its inverse."""
    have = _powers[kind]
    if len(have) < size:
        base = _BASE if kind == "up" else pow(_BASE, -1, 2**64)
        steps = np.full(max(size, 2 * len(have)), base, np.uint64)
        steps[0] = 1
        have = _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return have


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """A fingerprint of each word, A-Z lower-cased; words end at ASCII white space."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    found, start = [], 0
    while start < len(raw):
        stop = start + _BLOCK
        if stop < len(raw):
            gaps = np.flatnonzero(_SPACE[raw[start:stop]])
            if not len(gaps):
                later = np.flatnonzero(_SPACE[raw[stop:]])
                gaps = later[:1] + _BLOCK if len(later) else np.array([len(raw) - start - 1])
            stop = start + int(gaps[-1]) + 1
        part = raw[start:stop]
        inside = np.zeros(len(part) + 2, np.int8)
        inside[1:-1] = ~_SPACE[part]
        turns = np.flatnonzero(np.diff(inside))
        begin, end = turns[::2], turns[1::2]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTES[part] * _power("up", len(part))[:len(part)], out=total[1:])
        found.append(_mix((total[end] - total[begin]) * _power("down", len(part))[begin]))
        start = stop
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct fingerprints of all runs of `width` words.

    A shorter text counts as one run of all its words; one without words has none.
    """
    words = word_hashes(text or "")
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    runs = words[:count] + np.uint64(width)
    for i in range(1, width):
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25) + words[i:i + count]
    return np.unique(_mix(runs))
