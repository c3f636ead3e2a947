"""Word shingles of many texts at once, as 64-bit hashes, in NumPy.

A word is a run of letters and digits after lower-casing; ASCII punctuation and
white space separate words, every other character belongs to one. A shingle is
``SHINGLE_WORDS`` consecutive words. A text with fewer words has one shingle that
holds them all; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SHINGLE_WORDS = 5

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0x100000001B3)
_SHIFT = np.uint64(32)

# Bytes that belong to words: ASCII letters and digits, and all bytes of non-ASCII characters.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word of ``text``, in order."""
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), dtype=np.uint8)
    inside = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = ends - starts
    letters = data[inside].astype(np.uint64) + np.uint64(1)
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    powers = np.full(int(lengths.max()), _STEP, dtype=np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    return _mixed(np.add.reduceat(letters * powers[place], first))


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct hashes of the shingles of ``text`` (null: none)."""
    hashed = word_hashes(text or "")
    if not len(hashed):
        return hashed
    size = min(words, len(hashed))
    count = len(hashed) - size + 1
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total = total * _STEP + hashed[k : k + count]
    return np.unique(_mixed(total))


class MinHasher:
    """MinHash signatures of ``size`` 32-bit values from multiply-add hashing."""

    def __init__(self, size: int, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self._factors = (rng.integers(0, 2**32, size, dtype=np.uint32) | np.uint32(1))[:, None]
        self._offsets = rng.integers(0, 2**32, size, dtype=np.uint32)[:, None]
        self.size = size

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        """The signature of a non-empty set of shingle hashes."""
        best = np.full(self.size, 2**32 - 1, dtype=np.uint32)
        for at in range(0, len(shingles), 1024):
            part = shingles[at : at + 1024]
            low, high = part.astype(np.uint32), (part >> _SHIFT).astype(np.uint32)
            np.minimum(best, ((low * self._factors) ^ (high + self._offsets)).min(axis=1), out=best)
        return best


def signatures(texts: Sequence[str], hasher: MinHasher) -> Iterator[np.ndarray | None]:
    """The signature of each text; None for one without words."""
    for text in texts:
        shingles = shingle_hashes(text)
        yield hasher(shingles) if len(shingles) else None
