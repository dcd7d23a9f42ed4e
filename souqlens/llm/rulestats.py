"""Rule statistics of texts: the counts that quality rules are made of, for slices of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from souqlens.llm.textarrays import IS_SPACE, hash_ranges, hash_runs, mix, slices, word_bounds

#: Columns of ``with_stats``, all long.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_letters", "n_marks", "n_bars", "n_same_words")


def _table(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


SYMBOLS = _table(b"#*$%&|<>")
UPPER = _table(bytes(range(65, 91)))
LETTERS = UPPER | _table(bytes(range(97, 123)))
MARKS = _table(b"!?")
BARS = _table(b"|")
IS_START = ~_table(bytes(range(0x80, 0xC0)))


def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many ``flags`` are set between consecutive ``bounds``."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(total[bounds])


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which have occurred before."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys), bool)
    same[1:] = keys[order][1:] == keys[order][:-1]
    before = np.zeros(len(keys), bool)
    before[order] = same
    any_other = same.copy()
    any_other[:-1] |= same[1:]
    more = np.zeros(len(keys), bool)
    more[order] = any_other
    return more, before


def slice_stats(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """One row of ``COUNTS`` per text.

    Lines are parted by line feeds; a line counts as duplicate when it has a
    word and equals an earlier line of its text. ``n_repeat_words`` counts the
    words inside 5-word windows that occur twice or more in the text.
    """
    n = len(rows) - 1
    if not len(data):
        return np.zeros((n, len(COUNTS)), np.int64)
    starts, ends, words = word_bounds(data, rows)
    row_of = np.repeat(np.arange(n), np.diff(words))
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))
    hashes = hash_ranges(data, starts, ends)

    runs = hash_runs(hashes, 5)
    inside = row_of[: len(runs)] == row_of[4 : 4 + len(runs)]
    at = np.flatnonzero(inside)
    more, _ = _repeated(runs[at] + salt[row_of[at]])
    edge = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edge, at[more], 1)
    np.add.at(edge, at[more] + 5, -1)

    breaks = data == 10
    line_start = np.unique(np.concatenate([rows[:-1], np.flatnonzero(breaks) + 1]))
    line_start = line_start[line_start < len(data)]
    stop = np.append(line_start[1:], len(data))
    stop = stop - (breaks[np.maximum(stop - 1, 0)] & (stop > line_start))
    line_row = np.searchsorted(rows, line_start, side="right") - 1
    filled = np.searchsorted(starts, stop) > np.searchsorted(starts, line_start)
    line_row, line_start, stop = line_row[filled], line_start[filled], stop[filled]
    _, before = _repeated(hash_ranges(data, line_start, stop) + salt[line_row])

    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (row_of[1:] == row_of[:-1])
    return np.stack([
        np.diff(words),
        per_row(IS_START[data] & ~IS_SPACE[data], rows),
        per_row(SYMBOLS[data], rows),
        np.bincount(line_row[before], minlength=n),
        per_row(np.cumsum(edge)[:-1] > 0, words),
        per_row(UPPER[data], rows),
        per_row(LETTERS[data], rows),
        per_row(MARKS[data], rows),
        per_row(BARS[data], rows),
        per_row(same, words),
    ], axis=1).astype(np.int64)


def with_stats(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``COUNTS`` of every document; a null text counts as empty."""
    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [slice_stats(data, rows) for _, _, data, rows in slices(batch.column("text"))]
            table = np.concatenate(stats) if stats else np.zeros((0, len(COUNTS)), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(table[:, i]) for i in range(len(COUNTS))]], ["doc_id", *COUNTS]
            )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, schema)
