"""Words of whole texts as arrays: positions and 64-bit hashes, many documents at once.

A word is a maximal run of bytes other than space and ``\\x09``-``\\x0D``.  Hashes
depend on the bytes of the word alone, so every task on every executor gives a
word the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
"""Text handled at once inside a task; a longer single text is a slice of its own."""

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_POSITIONS = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix finaliser)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(256, dtype=np.uint64))
_PLACE = mix(np.arange(1000, 1000 + _POSITIONS, dtype=np.uint64)) | np.uint64(1)


def texts_of(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of a string column, null as empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def slices(texts: list[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges of about ``limit`` bytes that cover all texts."""
    begin = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield begin, i
            begin, size = i, 0
        size += len(text) + 1
    if begin < len(texts):
        yield begin, len(texts)


@dataclass
class Words:
    """Words of several texts laid end to end; ``first[d]`` is the first word of text ``d``."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    @property
    def left(self) -> np.ndarray:
        """Words from each word to the end of its text, itself included."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.start))


def hash_words(texts: list[bytes]) -> Words:
    data = b"\n".join([*texts, b""])
    raw = np.frombuffer(data, np.uint8)
    inner = ~_IS_SPACE[raw]
    edges = np.flatnonzero(np.diff(inner, prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    lengths = end - start
    place = np.flatnonzero(inner)
    place -= np.repeat(start, lengths)
    terms = _BYTE[raw[inner]] * _PLACE[place & (_POSITIONS - 1)]
    if len(place) and place.max() >= _POSITIONS:
        terms = terms * (np.uint64(1) + np.uint64(2) * (place >> 16).astype(np.uint64))
    begins = np.cumsum(lengths) - lengths
    sums = np.add.reduceat(terms, begins) if len(start) else np.zeros(0, np.uint64)
    texts_at = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Words(data, start, end, mix(sums + lengths.astype(np.uint64)), np.searchsorted(start, texts_at))


def window_hashes(values: np.ndarray, length: int, factor: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """Hash of ``values[i : i + length]`` for every ``i`` that has so many values."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, done, part, size = np.zeros(n, np.uint64), 0, values, 1
    power = lambda k: np.uint64(pow(factor, k, 1 << 64))
    while True:
        if length & size:
            total = total * power(size) + part[done : done + n]
            done += size
        if size * 2 > length:
            return mix(total)
        part, size = part[:-size] * power(size) + part[size:], size * 2


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of ``values[i : i + width]`` for every ``i`` that has so many values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[:n], values[width - size : width - size + n])
