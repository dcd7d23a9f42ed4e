"""Exact removal of repeated byte strings with suffix arrays over shards of the corpus.

Every window of ``window`` bytes has a winnowed anchor, so equal windows carry
equal anchors, and the stretches of text around one anchor form a shard's
input. Anchors that occur once hold no repeat and are left out. Where the
whole stretch repeats, its first occurrence settles it by the stretch's hash;
these copies leave before the shuffle as far as one slice of texts shows them,
so that a passage in very many documents sends few rows. Only stretches that
differ around a shared anchor send their bytes. They go into the shard's suffix
array, built by induced sorting: neighbours with a common prefix of a window's
length are equal windows, and all but the first in document order are repeats.

A short phrase in very many documents, each with other text around it, would
make one huge shard. The stretches around such an anchor are cut into single
windows instead, each dealt and compared by its own hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqlens.llm.corpus import NULL_ID, documents, keyed, sifted
from souqlens.llm.passage_dedup import anchor_sieves, stretches
from souqlens.llm.suffix_arrays import permuted_common_prefixes, suffix_array
from souqlens.llm.textarrays import BYTE_VALUE, hash_spans, slices

ANCHOR_BYTES = 32
#: Stretches that a task sorts at once, unless a single anchor has more.
CHUNK_ROWS = 50_000
#: An anchor with more stretches than this is dealt by single windows.
MAX_STRETCHES = 10_000

FIELDS = ["_anchor", "_id", "_place", "_count", "_stretch", "_bytes"]
_LOW = 0xFFFFFFFF


def _first_of_equals(key: np.ndarray, ids: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which rows come first, by id and place in the text, among those with one key.

    A repeated row of a document has the same id and place and comes first too.
    """
    order = np.lexsort((place, place & _LOW, ids, key))
    key, ids, place = key[order], ids[order], place[order]
    head = np.arange(len(key))
    head[1:][key[1:] == key[:-1]] = 0
    head = np.maximum.accumulate(head)
    first = np.zeros(len(key), bool)
    first[order] = (ids == ids[head]) & (place == place[head])
    return first


def _without_copies(table: pa.Table) -> pa.Table:
    """One row per anchor, id and place: repeated rows of a document are one document."""
    anchor, ids, place = (table.column(c).to_numpy() for c in FIELDS[:3])
    order = np.lexsort((place, ids, anchor))
    same = (anchor[order][1:] == anchor[order][:-1]) & (ids[order][1:] == ids[order][:-1]) & (place[order][1:] == place[order][:-1])
    return table.take(pa.array(np.delete(order, np.flatnonzero(same) + 1))) if same.any() else table


def shard_rows(texts: DataFrame, window: int) -> DataFrame:
    """Stretches around repeated anchors, dealt by ``_anchor``.

    Those without a hash in ``_stretch`` are known repeats of an earlier one;
    only those of anchors whose stretches differ have ``_bytes``. Of anchors
    with more than ``MAX_STRETCHES``, every window is a row, dealt by its hash.
    """
    find = lambda data, rows: stretches(BYTE_VALUE[data], rows, ANCHOR_BYTES, window)
    repeated, differ, crowded = anchor_sieves(texts, lambda data, rows: find(data, rows)[:2], MAX_STRETCHES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column("_id").to_numpy(), batch.column("_key").to_numpy()
            for top, _, data, rows in slices(batch.column("_text")):
                found = find(data, rows)
                seed = sifted(repeated, found[0])
                anchor, content, start, count = (x[seed] for x in found)
                single = sifted(crowded, anchor)
                if single.any():
                    parts = count[single]
                    at = np.repeat(start[single] - np.cumsum(parts) + parts, parts) + np.arange(parts.sum())
                    alone = hash_spans(BYTE_VALUE[data], at, at + window)
                    more = (alone, alone, at, np.ones_like(at))
                    anchor, content, start, count = (np.concatenate([x[~single], y]) for x, y in zip((anchor, content, start, count), more))
                single = np.arange(len(anchor)) >= np.count_nonzero(~single)
                row = np.searchsorted(rows, start, side="right") - 1
                own, place = ids[top + row], (keys[top + row] << 32) | (start - rows[row])
                first = _first_of_equals(content, own, place)
                told = first & ~single & sifted(differ, anchor)
                raw = data.tobytes()
                text = [raw[s : s + c + window - 1] if t else None for s, c, t in zip(start.tolist(), count.tolist(), told.tolist())]
                content = content.view(np.int64)
                # Known repeats are dealt evenly; their shard has nothing to decide.
                deal = np.where(first, anchor.view(np.int64), content ^ place)
                yield pa.RecordBatch.from_arrays(
                    [*[pa.array(x) for x in (deal, own, place, count)], pa.array(content, mask=~first), pa.array(text, pa.binary())], FIELDS
                )

    return texts.mapInArrow(run, "_anchor long, _id long, _place long, _count long, _stretch long, _bytes binary")


def _repeats(table: pa.Table, window: int) -> pa.RecordBatch:
    """Runs of repeated windows in the stretches of whole anchors: where each starts and how many windows it has."""
    table = _without_copies(table)
    anchor, ids, place, count = (table.column(c).to_numpy() for c in FIELDS[:4])
    open_ = table.column("_stretch").is_valid().to_numpy()
    out = [(ids[~open_], place[~open_], count[~open_])]
    anchor, ids, place, count = anchor[open_], ids[open_], place[open_], count[open_]
    if len(anchor):
        content, texts = (table.column(c).filter(pa.array(open_)) for c in ("_stretch", "_bytes"))
        first = _first_of_equals(content.to_numpy(), ids, place)
        out.append((ids[~first], place[~first], count[~first]))
        # An anchor with one stretch is settled; the others are compared byte by byte.
        at = np.flatnonzero(first & texts.is_valid().to_numpy())
        _, which, n = np.unique(anchor[at], return_inverse=True, return_counts=True)
        at = at[n[which] > 1]
        at = at[np.lexsort((place[at], place[at] & _LOW, ids[at]))]
        if len(at):
            text = np.frombuffer(b"".join(texts.take(pa.array(at)).to_pylist()), np.uint8)
            size = count[at] + window - 1
            begin = np.cumsum(size) - size
            order = suffix_array(text)
            # Compared afresh once per window length, the values tell right up to a window's length everywhere.
            prefix = permuted_common_prefixes(text, order, np.arange(0, len(text), window), 2 * window)
            group = np.cumsum(prefix[order] < window)
            inside = np.zeros(len(text) + 1, np.int64)
            np.add.at(inside, begin, 1)
            np.add.at(inside, begin + count[at], -1)
            real = (np.cumsum(inside)[:-1] > 0)[order]
            order, group = order[real], group[real]
            # Texts stand in document order, so the smallest position is the first occurrence.
            heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            owner = np.repeat(np.minimum.reduceat(order, heads), np.diff(np.append(heads, len(order))))
            again = np.sort(order[order != owner])
            row = np.searchsorted(begin, again, side="right") - 1
            new = np.flatnonzero(np.append(True, (np.diff(again) > 1) | (np.diff(row) > 0))) if len(again) else again
            row = row[new]
            out.append((ids[at][row], place[at][row] + again[new] - begin[row], np.diff(np.append(new, len(again)))))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["_id", "_place", "_count"])


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """``_id``, ``_short`` (low bits of the text's hash) and ``_runs`` of windows that also start earlier."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < CHUNK_ROWS:
                continue
            table = pa.Table.from_batches(held)
            anchor = table.column("_anchor").to_numpy()
            last = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
            held = table.slice(last).combine_chunks().to_batches()
            if last:
                yield _repeats(table.slice(0, last), window)
        if held:
            yield _repeats(pa.Table.from_batches(held), window)

    found = shard_rows(texts, window).repartition("_anchor").sortWithinPartitions("_anchor").mapInArrow(run, "_id long, _place long, _count long")
    return found.groupBy("_id", F.shiftrightunsigned("_place", 32).alias("_short")).agg(
        F.collect_list(F.struct(F.col("_place").bitwiseAND(_LOW).alias("start"), F.col("_count").alias("count"))).alias("_runs")
    )


def dedup_substrings(docs: DataFrame, window: int = 100) -> DataFrame:
    """Remove every byte covered by a string of ``window`` bytes that also starts earlier.

    Earlier means in a document with a smaller ``doc_id`` or before it in the
    same one. Texts are taken as UTF-8 and judged as given. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept_sha256``.
    Null texts are empty. Rows that agree in id and text are one document and
    never remove text from each other.
    """
    texts = keyed(docs)
    gone = repeated_windows(texts, window)
    rows = texts.withColumn("_short", F.shiftrightunsigned(F.shiftleft("_key", 32), 32)).join(gone, ["_id", "_short"], "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("_runs")
            out: list[list] = [[], [], [], []]
            for top, end, data, rows in slices(batch.column("_text")):
                for i in range(top, end):
                    own = data[rows[i - top] : rows[i - top + 1]]
                    keep, spans = own, 0
                    if runs[i].is_valid:
                        start, count = (runs[i].values.field(c).to_numpy() for c in ("start", "count"))
                        edge = np.zeros(len(own) + 1, np.int64)
                        np.add.at(edge, start, 1)
                        np.add.at(edge, start + count + window - 1, -1)
                        covered = np.cumsum(edge)[:-1] > 0
                        keep, spans = own[~covered], int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum())
                    for column, value in zip(out, (len(own), len(own) - len(keep), spans, hashlib.sha256(keep.tobytes()).hexdigest())):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), *[pa.array(c, pa.int64()) for c in out[:3]], pa.array(out[3], pa.string())],
                ["_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    done = rows.select("_id", "_text", "_runs").mapInArrow(remove, "_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return done.select(F.when(F.col("_id") != NULL_ID, F.col("_id")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")


def run_substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without strings of 100 bytes and more that occur earlier."""
    return dedup_substrings(documents(spark, tables_dir))
