"""Words, n-grams and hashes of many texts at once, as numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Texts are handled as the UTF-8 bytes of an
Arrow column, one after another in a single array, so no Python object is made
for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = " \t\n\x0b\f\r"

# Texts are worked on in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 1 << 21

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES.encode())] = True

# Each byte value stands for a random 64-bit number in the polynomial hash.
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240607)).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (the splitmix64 finalizer)."""
    v = values ^ (values >> np.uint64(30))
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def powers(base: int, count: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or known.size < count:
        known = np.full(max(count, SLICE_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if count <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known[:count]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of ``column`` as one byte array, and where each begins in it; nulls are empty."""
    column = column.cast(pa.large_binary())
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of about ``limit`` bytes of ``column``; a longer text is a piece of its own."""
    if not batch.num_rows:
        return
    _, offsets = utf8(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash: entry i covers the first i bytes."""
    out = np.zeros(data.size + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(_BASE, data.size), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """64-bit hashes of the byte spans from ``start`` to ``end``, wherever they stand."""
    return mix((prefix[end] - prefix[start]) * powers(_BASE_INVERSE, prefix.size)[start])


class Words:
    """The words of a slice of texts.

    ``text``: number of the text that holds the word; ``start`` and ``end``:
    its bytes in ``data``; ``first``: the number of each text's first word,
    with the number of all words at its end.
    """

    def __init__(self, column: pa.Array, gaps: np.ndarray = _IS_SPACE):
        """``gaps`` tells for each byte value whether it separates words."""
        self.data, self.offsets = utf8(column)
        solid = ~gaps[self.data]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        heads = self.offsets[:-1][self.offsets[:-1] < self.data.size]
        begins[heads] = solid[heads]
        self.start = np.flatnonzero(begins)
        stops = np.ones(self.data.size + 1, bool)
        stops[:-1] = ~solid
        stops[heads] = True
        gaps = np.flatnonzero(stops)
        self.end = gaps[np.searchsorted(gaps, self.start, side="right")]
        self.first = np.searchsorted(self.start, self.offsets)
        self.text = np.repeat(np.arange(self.offsets.size - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        return span_hash(prefix_hash(self.data), self.start, self.end)


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all windows of ``size`` consecutive entries, also those that run into the next text."""
    count = max(hashes.size - size + 1, 0)
    out = np.zeros(count, np.uint64)
    for step in range(size):
        out *= np.uint64(_BASE)
        out += hashes[step : step + count]
    return mix(out)
