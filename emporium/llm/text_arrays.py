"""Texts of many documents as one byte array, with vectorised hashing.

Tasks work on a *buffer*: the UTF-8 bytes of several texts with one space
after each, so that no run of non-space bytes crosses a document.  Hashes are
polynomials modulo 2**64 over random values per byte, taken from prefix sums:
the hash of any range costs two look-ups, however long the range is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

#: Bytes that end a word: space, tab, line feed, vertical tab, form feed, return.
WHITESPACE = b" \t\n\x0b\x0c\r"

#: Bytes that a task hashes at once; temporary arrays take about 60 times this.
CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class Buffer:
    """Bytes of texts ``first`` to ``first + len(starts) - 1``; each ends before its ``ends`` byte."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: int


@dataclass(frozen=True)
class Words:
    """Runs of word bytes: byte range, text number within the buffer, hash."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray


def buffers(texts: Sequence[bytes], chunk_bytes: int = CHUNK_BYTES) -> Iterator[Buffer]:
    """Pack texts into buffers of about ``chunk_bytes``; a longer text has a buffer of its own."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text) + 1
        if size >= chunk_bytes or i == len(texts) - 1:
            part = texts[first : i + 1]
            lengths = np.fromiter(map(len, part), np.int64, len(part))
            ends = np.cumsum(lengths + 1) - 1
            data = np.frombuffer(b" ".join(part) + b" ", np.uint8)
            yield Buffer(data, ends - lengths, ends, first)
            first, size = i + 1, 0


def utf8(column) -> list[bytes]:
    """Texts of an Arrow string column as UTF-8; NULL is empty."""
    import pyarrow as pa

    return [text or b"" for text in column.cast(pa.large_string()).cast(pa.large_binary()).to_pylist()]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=8)
def byte_values(seed: int) -> np.ndarray:
    """A random odd 64-bit value for each byte value."""
    return np.random.default_rng(seed).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class PrefixHashes:
    """Prefix sums from which the hash of any range of ``values`` follows."""

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, values: np.ndarray, seed: int = 1):
        size = len(values) + 1
        up, self._down = self._tables(size, seed)
        self._sums = np.zeros(size, np.uint64)
        np.cumsum(values * up[: size - 1], out=self._sums[1:])

    @classmethod
    def _tables(cls, size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Powers of the base and of its inverse; kept for sizes in common use."""
        known = cls._powers.get(seed)
        if known is None or len(known[0]) < size:
            base = int(np.random.default_rng(seed).integers(1 << 61, 1 << 62)) * 8 + 3 & (1 << 64) - 1
            room = max(size, 2 * CHUNK_BYTES)
            tables = []
            for factor in (base, pow(base, -1, 1 << 64)):
                powers = np.full(room, factor, np.uint64)
                powers[0] = 1
                tables.append(np.cumprod(powers, dtype=np.uint64))
            known = (tables[0], tables[1])
            if room <= 4 * CHUNK_BYTES:
                cls._powers[seed] = known
        return known

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ``values[start:end]``; equal ranges have equal hashes wherever they start."""
        return (self._sums[ends] - self._sums[starts]) * self._down[starts]

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all windows of ``width`` values, by start."""
        count = max(0, len(self._sums) - width)
        return (self._sums[width:] - self._sums[:count]) * self._down[:count]


@lru_cache(maxsize=8)
def byte_class(members: bytes, inverse: bool = False) -> np.ndarray:
    """Boolean table over byte values: those in ``members``, or all others."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return ~table if inverse else table


def words(buffer: Buffer, is_word: np.ndarray | None = None, fold: np.ndarray | None = None, seed: int = 1) -> Words:
    """Maximal runs of word bytes, by default of everything but white space.

    ``is_word`` is a table over byte values; the space must not be in it.
    ``fold`` maps byte values before hashing, for example to lower case.
    """
    inside = (byte_class(WHITESPACE, inverse=True) if is_word is None else is_word)[buffer.data]
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=np.int8(0)))
    starts, ends = edges[::2], edges[1::2]
    values = byte_values(seed) if fold is None else byte_values(seed)[fold]
    hashes = mix(PrefixHashes(values[buffer.data], seed).ranges(starts, ends))
    return Words(starts, ends, np.searchsorted(buffer.ends, starts, side="right"), hashes)


def tokens(buffer: Buffer, classes: np.ndarray, seed: int = 1) -> Words:
    """Maximal runs of bytes of one class; ``classes`` maps byte values to small numbers, 0 being no token."""
    kind = classes[buffer.data]
    starts = np.flatnonzero(np.diff(kind, prepend=-1))
    ends = np.r_[starts[1:], len(kind)]
    inside = kind[starts] > 0
    starts, ends = starts[inside], ends[inside]
    hashes = mix(PrefixHashes(byte_values(seed)[buffer.data], seed).ranges(starts, ends))
    return Words(starts, ends, np.searchsorted(buffer.ends, starts, side="right"), hashes)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours, by doubling."""
    if len(values) < width:
        return values[:0]
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:])


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a window of ``width`` that begins at one of ``starts``."""
    steps = np.zeros(size + 1, np.int32)
    steps[starts] += 1
    np.subtract.at(steps, np.minimum(starts + width, size), 1)
    return np.cumsum(steps[:-1]) > 0
