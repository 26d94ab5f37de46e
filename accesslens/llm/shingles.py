"""Hashed word shingles of texts, computed on whole arrays inside a task."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly; one-to-one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


#: Bytes of text that are hashed together.
PIECE = 1 << 15
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_FORWARD, _BACK = _powers(_BASE, PIECE), _powers(_INVERSE, PIECE)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word, in order; A-Z count as a-z, ASCII white space separates.

    A word's hash is a difference of running sums over the text, shifted to
    the word's start.  Sums run over pieces of whole words, to stay small.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    values = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + PIECE, "right")))
        length = int(ends[last - 1] - low)
        forward, back = (_FORWARD, _BACK) if length <= PIECE else (_powers(_BASE, length), _powers(_INVERSE, length))
        sums = np.zeros(length + 1, np.uint64)
        np.cumsum(_BYTE[data[low: low + length]] * forward[:length], out=sums[1:])
        begin = starts[first:last] - low
        values[first:last] = (sums[ends[first:last] - low] - sums[begin]) * back[begin]
        first = last
    return mix(values)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted numbers without repeats."""
    fresh = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=fresh[1:])
    return values[fresh]


def shingle_set(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all ``width``-word shingles; fewer words count as one shingle, none give none."""
    words = word_hashes(text)
    width = min(width, len(words))
    if not width:
        return words
    factors = _powers(0xA0761D6478BD642F, width + 1)[1:]
    last = len(words) - width + 1
    total = np.full(last, width, np.uint64)
    for k in range(width):
        total += words[k: last + k] * factors[k]
    hashes = mix(total)
    hashes.sort()
    return distinct(hashes)
