"""Word hashes of many texts at once, as numpy arrays.

Texts are joined into one byte array.  A prefix sum of per-byte codes times
powers of an odd base gives the 64-bit hash of any byte range by one
subtraction, so all words of a batch are hashed without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer text forms a chunk of its own.
CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Everything in ASCII that is no letter; bytes of longer UTF-8 sequences count as letters.
NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for positions up to ``n``."""
    global _powers
    if len(_powers[0]) < n + 1:
        size = max(n + 1, CHUNK_BYTES + CHUNK_BYTES // 4)
        _powers = tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, np.uint64(base))]), dtype=np.uint64)
                        for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    return _powers


@dataclass
class Words:
    """Words of a chunk of texts: word ``i`` covers ``data[start[i]:end[i]]`` and belongs to text ``doc[i]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    first: np.ndarray  # index of each text's first word, with the total at the end
    _sums: np.ndarray

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """64-bit hashes of the words, or of their first ``prefix`` bytes."""
        end = self.end if prefix is None else np.minimum(self.end, self.start + prefix)
        return mix((self._sums[end] - self._sums[self.start]) * _power_tables(len(self.data))[1][self.start])


def split_words(texts: Sequence[str], separators: np.ndarray = SPACE, lower: bool = True) -> Words:
    encoded = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    if lower:
        data = _LOWER[data]
    inside = ~separators[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    start, end = edges[::2], edges[1::2]
    limits = np.concatenate([[0], np.cumsum([len(e) + 1 for e in encoded])]).astype(np.int64)
    first = np.searchsorted(start, limits)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power_tables(len(data))[0][:len(data)], out=sums[1:])
    return Words(data, start, end, np.repeat(np.arange(len(texts)), np.diff(first)), first, sums)


def arrow_chunks(column: pa.Array) -> Iterator[list[str]]:
    """``chunks`` of an Arrow column; only the texts of one chunk are Python strings at a time."""
    return chunks(text.as_py() for text in column)


def chunks(texts: Iterable[str | None], limit: int = CHUNK_BYTES) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``limit`` characters; null counts as empty."""
    part: list[str] = []
    size = 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if part and size + len(text) > limit:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part
