"""Words of text columns as numpy arrays, for the operators that work on word sequences.

A word is a longest run of characters other than the space and the controls 9 to 13. All
functions work on the UTF-8 bytes of an Arrow column at once, never on single rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.Generator(np.random.PCG64(7)).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[str, np.ndarray] = {}


def _power_table(name: str, base: int, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        table = np.full(max(size, PIECE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[name] = table = np.cumprod(table, dtype=np.uint64)
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits of the input."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def pieces(table: pa.Table | pa.RecordBatch, text: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.Table | pa.RecordBatch]:
    """Cut rows into slices of about ``limit`` bytes of text, so memory follows the limit and the longest text."""
    sizes = pc.fill_null(pc.binary_length(table.column(text)), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    edges = [0, *cuts.tolist(), table.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield table.slice(a, b - a)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows, end to end, and the offsets of the rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, equal for equal bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power_table("up", _BASE, len(data) + 1)[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table("down", _INVERSE, len(data) + 1)[starts])


class Words:
    """The words of some rows: where they start and end, their hashes, and each row's first word."""

    def __init__(self, column: pa.Array | pa.ChunkedArray, lower: bool = False):
        data, rows = text_bytes(column)
        self.data = _LOWER[data] if lower else data
        space = _SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[rows] = True
        self.starts = np.flatnonzero(~space & (edge[:-1] | np.roll(space, 1)))
        last = edge[1:] | np.roll(space, -1)
        self.ends = np.flatnonzero(~space & last) + 1
        self.rows = np.searchsorted(self.starts, rows)
        self.hashes = span_hashes(self.data, self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def row_of(self) -> np.ndarray:
        """The row number of each word."""
        return np.repeat(np.arange(len(self.rows) - 1), self.counts())


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes, rows disregarded."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    factor = 1
    for k in range(size):
        out += hashes[k : k + n] * np.uint64(factor)
        factor = factor * 0xC2B2AE3D27D4EB4F % 2**64
    return mix(out)
