"""Vectorised hashing of words and byte windows, used inside Arrow tasks.

A polynomial prefix hash over a text's bytes gives the hash of any byte range
in constant time, so words, word shingles and fixed-length windows are hashed
without a Python loop over them.
"""

from __future__ import annotations

import numpy as np

#: Odd multiplier of the polynomial hash; its inverse modulo 2**64 exists.
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)

#: Lower-cases A-Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: White space between words: space and the control characters 9 to 13.
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and ``BASE**-i`` modulo 2**64 for i below ``length``."""
    if len(_powers["up"]) < length:
        size = 1 << max(16, (length - 1).bit_length())
        for name, factor in (("up", BASE), ("down", BASE_INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:length], _powers["down"][:length]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Cumulative polynomial hash of bytes; one entry more than there are bytes."""
    up, _ = powers(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=out[1:])
    return out


def range_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes in each range, the same wherever the range stands."""
    _, down = powers(len(prefix))
    return mix((prefix[ends] - prefix[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of a text's words, in order: runs without white space, A-Z lower-cased."""
    if not text:
        return np.empty(0, np.uint64)
    data = LOWER[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
    gap = np.ones(len(data) + 2, np.int8)
    gap[1:-1] = SPACE[data]
    edges = np.diff(gap)
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    return range_hash(prefix_hash(data), starts, ends)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``size`` words.

    A text of fewer words is one shingle as a whole; one without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = mix(out + words[k : k + len(out)] + np.uint64(k + 1))
    return np.unique(out)
