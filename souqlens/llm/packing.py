"""Best-two-fit packing of tokenized documents into training sequences.

Documents of one length are interchangeable, so bins are planned over the
number of pieces of each length: at most ``size`` counts, whatever the corpus
holds. A bin is filled greedily with the longest pieces that fit; then its
smallest piece is replaced by two unpacked ones if they fill the widened gap
more tightly. The same bin is made as often as the counts allow. Spark numbers
the pieces of each length and every piece looks up its place by that number.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqlens.llm.corpus import documents, stored
from souqlens.llm.textarrays import slices
from souqlens.llm.tokens import Encoder
from souqlens.operators.ranking import global_row_number

END_ID = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

_encoders: dict[str, Encoder] = {}


def tokenized_pieces(docs: DataFrame, tokenizer: str, size: int) -> DataFrame:
    """Cut each document's ids, ended by ``END_ID``, into pieces of at most ``size``.

    Only longer documents are cut, so that all pieces but the first are full.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, Encoder(tokenizer))
        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for first, end, data, rows in slices(batch.column("text")):
                ids, bounds = encoder.encode_slice(data, rows)
                out: list[tuple] = []
                for name, a, b in zip(names[first:end], bounds[:-1].tolist(), bounds[1:].tolist()):
                    own = np.append(ids[a:b], END_ID).astype("<u4")
                    head = len(own) % size or size
                    edges = [0, *range(head, len(own) + 1, size)]
                    for k, (s, e) in enumerate(zip(edges, edges[1:])):
                        out.append((name, k, s, e - s, zlib.crc32(own[s:e])))
                columns = list(zip(*out))
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"]
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)


def plan_bins(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Bins as (lengths, how many bins alike) that hold ``counts`` pieces of each length."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    bins = []
    while left.any():
        present = np.flatnonzero(left)
        free = left.copy()
        content: list[int] = []
        gap = size
        while gap and len(fit := present[: np.searchsorted(present, gap, side="right")]):
            fit = fit[free[fit] > 0]
            if not len(fit):
                break
            best = int(fit[-1])
            take = min(int(free[best]), gap // best)
            content += [best] * take
            free[best] -= take
            gap -= best * take
        if gap and len(content) > 1:
            wide = gap + content[-1]
            pair = _best_pair(free, wide)
            if pair and sum(pair) > content[-1]:
                content[-1:] = pair
        uses = Counter(content)
        times = min(int(left[x]) // n for x, n in uses.items())
        for x, n in uses.items():
            left[x] -= n * times
        bins.append((tuple(content), times))
    return bins


def _best_pair(free: np.ndarray, room: int) -> tuple[int, int] | None:
    """The two free lengths with the largest sum up to ``room``."""
    have = np.flatnonzero(free[: room + 1])
    if not len(have):
        return None
    at = np.searchsorted(have, room - have, side="right") - 1
    # A length may be taken twice only if two pieces have it.
    alone = (at >= 0) & (have[at] == have) & (free[have] < 2)
    at = at - alone
    sums = np.where(at >= 0, have + have[at], 0)
    i = int(np.argmax(sums))
    return (int(max(have[i], have[at[i]])), int(min(have[i], have[at[i]]))) if sums[i] else None


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id``, ``piece``, ``length``, ``ids_crc32``).

    Every sequence holds at most ``size`` tokens without gaps. An empty table
    gives an empty result; repeated rows are packed each for itself.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    ranges = []
    used: Counter[int] = Counter()
    sequence = 0
    for content, times in plan_bins(counts, size):
        offset = 0
        for length in content:
            ranges.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    ranges.sort()
    table = np.array(ranges, np.int64).reshape(-1, 4)
    keys = (table[:, 0] << 48) + table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("_rank").to_numpy() - 1
            at = np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + rank, side="right") - 1
            where = [pa.array(table[at, 2] + rank - table[at, 1]), pa.array(table[at, 3])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *where], [*batch.schema.names[:-1], "sequence_id", "offset"])

    order = [F.col(c).asc_nulls_first() for c in ("doc_id", "piece", "ids_crc32")]
    ranked = global_row_number(pieces, order, ["length"], name="_rank", materialize_input=False)
    ranked = ranked.select(*pieces.columns, "_rank")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048) -> DataFrame:
    """Tokenize and pack all ``docs``; a null text is an empty one and takes one token."""
    return pack(stored(tokenized_pieces(docs, tokenizer, size)), size)


def run_packing(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens; the tokenizer folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(documents(spark, tables_dir), os.path.join(folder, "byte_bpe_50k.json"))
