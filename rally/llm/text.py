"""The words of a text column as numpy arrays, read straight from Arrow buffers.

A word is a longest run of bytes other than the six ASCII white-space characters
(0x20 and 0x09 to 0x0D).  UTF-8 never uses those bytes inside a character, so words
can be found without decoding the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# One fixed random odd 64-bit value for each byte, and an odd multiplier with its inverse modulo 2**64.
BYTE_VALUE = np.random.Generator(np.random.PCG64(20)).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)

SLICE_BYTES = 2 << 20


def slices(batches: Iterable[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text; a longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        low = 0
        while low < batch.num_rows:
            before = total[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(low, high - low)
            low = high


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a non-empty column end to end, and where each row begins; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.dtype(np.int64 if pa.types.is_large_string(column.type) else np.int32)
    _, index, data = column.buffers()
    offsets = np.frombuffer(index, kind, len(column) + 1, column.offset * kind.itemsize).astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, np.uint64(base))
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class SpanHasher:
    """64-bit hashes of any spans of a sequence of 64-bit values, equal for equal spans wherever they lie."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(BASE, len(values)), out=self.sums[1:])
        self.back = _powers(INVERSE, len(values) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        span = (self.sums[ends] - self.sums[starts]) * self.back[starts]
        return mix(span + (ends - starts).astype(np.uint64))


class Words:
    """Where the words of a text column lie.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of row ``r``
    are numbers ``first[r]`` to ``first[r + 1]``.
    """

    def __init__(self, column: pa.Array):
        self.data, self.offsets = text_bytes(column)
        space = np.ones(len(self.data) + 2, bool)
        space[1:-1] = SPACE[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        inside = ~space[1:-1]
        self.starts = np.flatnonzero(inside & (space[:-2] | edge[:-1]))
        self.ends = np.flatnonzero(inside & (space[2:] | edge[1:])) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def hashes(self) -> np.ndarray:
        return SpanHasher(BYTE_VALUE[self.data])(self.starts, self.ends)

    def rows(self) -> np.ndarray:
        """The row of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> np.ndarray:
        """The number of the first word of every run of ``size`` words within one row."""
        index = np.arange(max(0, len(self.starts) - size + 1))
        last_row = np.repeat(self.first[1:], np.diff(self.first))[: len(index)]
        return index[index + size <= last_row]


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a run of ``size`` that begins at one of ``starts``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change[:-1]) > 0


def spread(low: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers ``low[i]``, ``low[i] + 1``, ... (``count[i]`` of them) for each ``i``, end to end."""
    before = np.cumsum(count) - count
    return np.repeat(low - before, count) + np.arange(int(count.sum()))


# Capital ASCII letters become small, and every other ASCII character but letters and digits becomes a space.
TERM_BYTES = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text: longest runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or b"").translate(TERM_BYTES).split()
