"""Numpy helpers that read Arrow string columns as bytes: word bounds, range hashes, windows.

The functions work on slices of a record batch of about ``SLICE_BYTES`` of
text, so that their temporary arrays stay small whatever the batch holds.
Only one text longer than that makes a longer slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX_1 = np.uint64(0xFF51AFD7ED558CCD)
_MIX_2 = np.uint64(0xC4CEB9FE1A85EC53)
_SHIFT = np.uint64(32)

#: White space that parts words: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: The same and all other ASCII characters but letters and digits.
IS_MARK = np.zeros(256, bool)
IS_MARK[:128] = [not chr(b).isalnum() for b in range(128)]

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every input bit reaches every output bit."""
    h = (h ^ (h >> _SHIFT)) * _MIX_1
    h = (h ^ (h >> _SHIFT)) * _MIX_2
    return h ^ (h >> _SHIFT)


#: One random-looking 64-bit value per byte, and the same with A-Z taking the values of a-z.
BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
LOWER_VALUE = BYTE_VALUE.copy()
LOWER_VALUE[65:91] = BYTE_VALUE[97:123]


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), _BASE if kind == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps)
    return _powers[kind][:n]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, row bounds) for runs of rows of about ``limit`` bytes.

    ``row bounds`` has one more entry than there are rows; row i holds
    ``bytes[bounds[i]:bounds[i + 1]]``. A null text is read as an empty one.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    n = len(column)
    if n == 0:
        return
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        end = min(n, max(end, first + 1))
        yield first, end, raw[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        first = end


def word_bounds(data: np.ndarray, rows: np.ndarray, parting: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in ``data`` and, per row, the index of its first word.

    A word is a run of bytes inside one row, none of them ``parting``. The
    third array has one more entry than there are rows.
    """
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(parting[data], out=inside[:-1])
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = ~inside
    ends[1:] &= inside[:-1]
    ends[0] = False
    cuts = rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < len(data))]
    starts[cuts] = inside[cuts]
    ends[cuts] = inside[cuts - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, rows)


def hash_spans(items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans ``items[starts:ends]`` of 64-bit items, equal for equal contents."""
    total = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(items * _power("up", len(items)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power("down", len(items) + 1)[starts] + (ends - starts).astype(np.uint64))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUE) -> np.ndarray:
    """64-bit hashes of the byte ranges ``data[starts:ends]``."""
    return hash_spans(values[data], starts, ends)


def hash_runs(items: np.ndarray, k: int) -> np.ndarray:
    """Hashes of every run of ``k`` consecutive items; entry i covers ``items[i:i + k]``."""
    n = len(items) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h, width, out, at = items * np.uint64(_BASE), 1, None, 0
    factor = _BASE
    rest = k
    while True:
        if rest & 1:
            part = h[at : at + n]
            out = part.copy() if out is None else out * np.uint64(factor) + part
            at += width
        rest >>= 1
        if not rest:
            return mix(out)
        h = h[:-width] * np.uint64(factor) + h[width:]
        width *= 2
        factor = factor * factor % (1 << 64)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` consecutive values."""
    out, done = values, 1
    while done * 2 <= width:
        out, done = np.minimum(out[:-done], out[done:]), done * 2
    rest = width - done
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def winnow(items: np.ndarray, rows: np.ndarray, k: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Winnowed anchors of all windows of ``window`` items that lie inside one row.

    A window's anchor is its run of ``k`` items with the smallest hash, so
    equal windows have equal anchors at the same place. Returns, per stretch of
    neighbouring windows with one anchor: the anchor's hash, its position, the
    first window's start and the number of windows.
    """
    n = len(items) - window + 1
    if n <= 0:
        empty = np.zeros(0, np.int64)
        return empty.astype(np.uint64), empty, empty, empty
    grams = hash_runs(items, k)
    low = np.uint64(0xFFFFFFFF)
    ranked = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    at = (sliding_min(ranked, window - k + 1) & low).astype(np.int64)
    inside = np.zeros(len(items) + 1, np.int64)
    long = np.diff(rows) >= window
    np.add.at(inside, rows[:-1][long], 1)
    np.add.at(inside, rows[1:][long] - window + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside)[:n] > 0)
    if not len(starts):
        return grams[:0], starts, starts, starts
    anchor = at[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    return grams[anchor[first]], anchor[first], starts[first], np.diff(np.append(first, len(starts)))
