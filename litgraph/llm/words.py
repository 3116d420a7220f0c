"""Words of whole Arrow text columns as 64-bit hashes, without Python strings.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  None of these bytes occurs inside a
multi-byte UTF-8 character, so working on bytes finds the same words as
working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE_CODES[_SPACE] = 0
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))


_powers = _Powers()


def utf8_slices(column, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows of about ``limit`` bytes.

    Yields (first row, the rows' UTF-8 bytes, row boundaries within them).
    Null counts as empty.  A row longer than ``limit`` is a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    n = len(column)
    if not n:
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), n)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, bounds: np.ndarray, fold: bool = False
                ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice, and where each row's words begin.

    ``fold`` lower-cases A-Z first.  The second array has one more entry than
    there are rows: row ``i`` owns words ``first[i]`` to ``first[i + 1]``.
    """
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[rows] = inside[rows]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, bounds)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    _powers.reach(len(data))
    codes = (_FOLDED_CODES if fold else _BYTE_CODES)[data]
    codes *= _powers.up[:len(data)]
    return mix(np.add.reduceat(codes, starts) * _powers.down[starts]), first


def shingles(words: np.ndarray, first: np.ndarray, width: int) -> list[np.ndarray]:
    """Per row, the sorted distinct hashes of its runs of ``width`` words.

    A row with fewer words, but at least one, has its whole sequence as its
    only shingle; a row without words has none.
    """
    turn = [np.uint64(pow(_BASE, i + 1, 2**64)) for i in range(width)]
    n = len(words) - width + 1
    runs = np.zeros(max(n, 0), np.uint64)
    for i in range(width if n > 0 else 0):
        runs += words[i:i + n] * turn[i]
    runs = mix(runs)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= width:
            out.append(np.unique(runs[a:b - width + 1]))
        else:
            whole = sum((int(w) * int(t) for w, t in zip(words[a:b], turn)), b - a) % 2**64
            out.append(mix(np.array([whole] * (b > a), np.uint64)))
    return out
