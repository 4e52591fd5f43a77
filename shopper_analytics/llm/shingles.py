"""Hashed word shingles of whole texts, worked out on arrays."""

from __future__ import annotations

import functools
import re

import numpy as np

WHITE = re.compile(rb"[\x20\x09-\x0D]")
#: Bytes hashed at a time; a longer text is cut at white space.
SLICE = 1 << 17
#: Odd multipliers that mix hashes and tell the words of a shingle apart by place.
PLACES = np.random.default_rng(5).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
#: A random number for each byte, the same for A-Z and a-z; 0 for white space.
BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
BYTES[65:91] = BYTES[97:123]
BYTES[[32, *range(9, 14)]] = 0


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    both = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * PLACES[-1]
    return hashes ^ (hashes >> np.uint64(29))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash for each word between ASCII white space, with A-Z as a-z."""
    found, start = [], 0
    while start < len(text):
        gap = WHITE.search(text, start + SLICE)
        end = gap.end() if gap else len(text)
        values = BYTES.take(np.frombuffer(text, np.uint8, end - start, start))
        powers, inverse = _powers(1 << max(18, (end - start).bit_length()))
        inside = np.zeros(len(values) + 2, bool)
        np.not_equal(values, 0, out=inside[1:-1])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=sums[1:])
        found.append((sums[edges[1::2]] - sums[edges[::2]]) * inverse[edges[::2]])
        start = end
    return _mixed(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """The sorted 48-bit hashes of the text's distinct shingles of ``words`` words.

    A shorter text is one shingle; a text without words has none.
    """
    hashes = word_hashes(text or b"")
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    last = len(hashes) - width + 1
    shingles = np.sort(_mixed(sum(hashes[i : i + last] * PLACES[i] for i in range(width))) >> np.uint64(16))
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


def packed(shingles: np.ndarray) -> bytes:
    """A set in 6 bytes a shingle."""
    return np.ascontiguousarray(shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def unpacked(content: bytes) -> np.ndarray:
    wide = np.zeros((len(content) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(content, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel().astype(np.uint64, copy=False)
