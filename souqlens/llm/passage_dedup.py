"""Removal of long passages that an earlier document already has, by seed and extend.

Every window of ``window`` words has a winnowed anchor, a shorter run of words
chosen by hash; equal windows share it. Anchors seen once seed nothing and
leave early. From each other anchor the match is extended to both sides as far
as its windows reach. Where all occurrences of an anchor read the same words
there, that stretch is one row under one hash; where they differ, each window
is. The smallest ``doc_id`` under a hash owns the passage, and windows that
follow each other join into maximal repeats. Occurrences of an anchor are never
paired with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqlens.llm.corpus import NULL_ID, documents, keyed, sieve, sifted, stored
from souqlens.llm.textarrays import hash_ranges, hash_spans, slices, winnow, word_bounds

ANCHOR_WORDS = 10


def stretches(items: np.ndarray, rows: np.ndarray, k: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all windows, hashes of the stretches that their windows cover, first windows and numbers of windows."""
    anchors, _, start, count = winnow(items, rows, k, window)
    return anchors, hash_spans(items, start, start + count + window - 1), start, count


def anchor_sieves(docs: DataFrame, find, most: int | None = None) -> tuple[np.ndarray, ...]:
    """Sieves of the anchors that occur at least twice, of those whose stretches differ and, given ``most``, of those with more.

    ``find`` maps a slice of texts to its anchors and the hashes of their stretches.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, rows in slices(batch.column("_text")):
                anchors, content = find(data, rows)
                order = np.lexsort((content, anchors))
                anchors, content = anchors[order], content[order]
                at = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (content[1:] != content[:-1]))[: len(anchors)])
                more = np.diff(np.append(at, len(anchors))) > 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[at].view(np.int64)), pa.array(content[at].view(np.int64)), pa.array(more)], ["_anchor", "_stretch", "_more"]
                )

    seen = docs.select("_text").mapInArrow(run, "_anchor long, _stretch long, _more boolean")
    counts = seen.groupBy("_anchor").agg(
        F.count("*").alias("_n"), F.max("_more").alias("_more"), F.min("_stretch").alias("_low"), F.max("_stretch").alias("_high")
    )
    repeated = stored(counts.filter("_n > 1 or _more").select("_anchor", F.expr("_low < _high").alias("_differ"), "_n"))
    several = sieve(repeated, "_anchor"), sieve(repeated.filter("_differ"), "_anchor")
    return several if most is None else (*several, sieve(repeated.filter(F.col("_differ") & (F.col("_n") > most)), "_anchor"))


def _words(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = word_bounds(data, rows)
    return hash_ranges(data, starts, ends), first


def shared_windows(docs: DataFrame, window: int) -> DataFrame:
    """``_id``, ``_key`` and ``_runs`` of the windows of each text that also start in a document with a smaller id."""
    repeated, differ = anchor_sieves(docs, lambda data, rows: stretches(*_words(data, rows), ANCHOR_WORDS, window)[:2])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column("_id").to_numpy(), batch.column("_key").to_numpy()
            for top, _, data, rows in slices(batch.column("_text")):
                words, first = _words(data, rows)
                anchors, _, start, count = winnow(words, first, ANCHOR_WORDS, window)
                seed = sifted(repeated, anchors)
                anchors, start, count = anchors[seed], start[seed], count[seed]
                parts = np.where(sifted(differ, anchors), count, 1)
                total = np.cumsum(parts)
                at = np.repeat(start - total + parts, parts) + np.arange(total[-1] if len(total) else 0)
                count = np.repeat(count // parts, parts)
                row = np.searchsorted(first, at, side="right") - 1
                passage = hash_spans(words, at, at + count + window - 1)
                place = (keys[top + row] << 32) | (at - first[row])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(passage.view(np.int64)), pa.array(ids[top + row]), pa.array(place), pa.array(count.astype(np.int32))],
                    ["_passage", "_id", "_place", "_count"],
                )

    found = stored(docs.mapInArrow(extend, "_passage long, _id long, _place long, _count int"))
    # Stored, so that a passage that very many documents share is a split join, not one task.
    owners = stored(found.groupBy("_passage").agg(F.min("_id").alias("_owner"), F.max("_id").alias("_last")).filter("_owner < _last").drop("_last"))
    return (
        found.join(owners, "_passage")
        .filter("_owner < _id")
        .groupBy("_id", F.shiftrightunsigned("_place", 32).alias("_short"))
        .agg(F.collect_list(F.struct(F.col("_place").bitwiseAND(0xFFFFFFFF).cast("int").alias("start"), F.col("_count").alias("count"))).alias("_runs"))
    )


def dedup_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that a smaller ``doc_id`` also has.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``, the hash
    of the words that stay, joined by spaces. Texts are judged as given, not as
    left by other removals. Null and empty texts have no words. Rows with one
    ``doc_id`` never remove words from each other.
    """
    texts = keyed(docs)
    gone = shared_windows(texts, window)
    rows = texts.withColumn("_short", F.shiftrightunsigned(F.shiftleft("_key", 32), 32)).join(gone, ["_id", "_short"], "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("_runs")
            out: list[list] = [[], [], []]
            for top, end, data, rows in slices(batch.column("_text")):
                starts, ends, first = word_bounds(data, rows)
                raw = data.tobytes()
                for i in range(top, end):
                    a, b = first[i - top], first[i - top + 1]
                    keep = np.ones(b - a, bool)
                    if runs[i].is_valid:
                        edge = np.zeros(b - a + 1, np.int64)
                        at, count = (runs[i].values.field(c).to_numpy() for c in ("start", "count"))
                        np.add.at(edge, at, 1)
                        np.add.at(edge, at + count + window - 1, -1)
                        keep = np.cumsum(edge)[:-1] == 0
                    kept = b" ".join([raw[s:e] for s, e in zip(starts[a:b][keep], ends[a:b][keep])])
                    for column, value in zip(out, (b - a, b - a - keep.sum(), hashlib.sha256(kept).hexdigest())):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.string())],
                ["_id", "n_words", "n_removed", "kept_sha256"],
            )

    done = rows.select("_id", "_text", "_runs").mapInArrow(remove, "_id long, n_words long, n_removed long, kept_sha256 string")
    return done.select(F.when(F.col("_id") != NULL_ID, F.col("_id")).alias("doc_id"), "n_words", "n_removed", "kept_sha256")


def run_passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without passages of 50 words and more that an earlier document has."""
    return dedup_passages(documents(spark, tables_dir))
