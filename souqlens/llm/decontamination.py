"""Finding benchmark items in documents: n-gram seeds and Smith-Waterman alignment.

The seeds of a test item are the rarest half of its word n-grams, by how many
items and then documents hold them, and all others that few items share: nobody
knows which of them an edited copy still has, but a phrase of many items would
pair each of them with every document that uses it. Passages of documents around seeds are joined
with the items that own them. Pairs with too few words in common leave; a local
alignment of the words scores all others, so that replaced, inserted and
dropped words only lower the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souqlens.llm.corpus import NULL_ID, documents, keyed, sieve, sifted, stored
from souqlens.llm.textarrays import IS_MARK, LOWER_VALUE, hash_ranges, hash_runs, slices, word_bounds

NGRAM = 3
#: An n-gram that more items hold is a common phrase: it is a seed only where it is among the rarest of an item.
MAX_OWNERS = 10
#: Costs of the alignment, where an equal word gains 1.
MISMATCH, GAP = 0.5, 0.5


def _words(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of letter-and-digit words in lower case (ASCII and Latin-1), and the first word of each row."""
    lead = np.flatnonzero(data[:-1] == 0xC3) + 1
    capital = lead[(data[lead] < 0x9F) & (data[lead] != 0x97)]
    if len(capital):
        data = data.copy()
        data[capital] += 0x20
    starts, ends, first = word_bounds(data, rows, IS_MARK)
    return hash_ranges(data, starts, ends, LOWER_VALUE), first


def _item_words(items: DataFrame) -> DataFrame:
    """``_item``, ``_words`` and ``_grams`` of each item with at least ``NGRAM`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], []]
            for top, end, data, rows in slices(batch.column("text")):
                words, first = _words(data, rows)
                for i in range(top, end):
                    own = words[first[i - top] : first[i - top + 1]]
                    if len(own) >= NGRAM:
                        out[0].append(batch.column("_item")[i].as_py())
                        out[1].append(own.view(np.int64))
                        out[2].append(np.unique(hash_runs(own, NGRAM)).view(np.int64))
            kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, kinds)], ["_item", "_words", "_grams"])

    return items.select("_item", "text").mapInArrow(run, "_item long, _words array<long>, _grams array<long>")


def passages(docs: DataFrame, seeds: DataFrame, reach: int) -> DataFrame:
    """Word hashes within ``reach`` words of seeds, one row per passage, with the seeds in it."""
    bits = sieve(seeds, "_gram")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("_id").to_numpy()
            out: list[list] = [[], [], [], []]
            for top, _, data, rows in slices(batch.column("_text")):
                words, first = _words(data, rows)
                grams = hash_runs(words, NGRAM)
                at = np.flatnonzero(sifted(bits, grams))
                row = np.searchsorted(first, at, side="right") - 1
                inside = at + NGRAM <= first[row + 1]
                at, row = at[inside], row[inside]
                new = np.flatnonzero(np.append(True, (np.diff(at) > 2 * reach) | (np.diff(row) > 0))) if len(at) else at
                for a, b in zip(new, np.append(new[1:], len(at))):
                    start = max(at[a] - reach, first[row[a]])
                    out[0].append(ids[top + row[a]])
                    out[1].append(start - first[row[a]])
                    out[2].append(words[start : min(at[b - 1] + NGRAM + reach, first[row[a] + 1])].view(np.int64))
                    out[3].append(np.unique(grams[at[a:b]]).view(np.int64))
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, kinds)], ["_id", "_start", "_passage", "_grams"])

    return docs.mapInArrow(cut, "_id long, _start long, _passage array<long>, _grams array<long>")


def rare_seeds(grams: DataFrame, found: DataFrame) -> DataFrame:
    """The n-grams of each item (``_item``, ``_gram``) that pair it with passages of ``found``."""
    held = found.select(F.explode("_grams").alias("_gram")).groupBy("_gram").agg(F.count("*").alias("_passages"))
    owners = grams.groupBy("_gram").agg(F.count("*").alias("_owners"))
    place = F.percent_rank().over(Window.partitionBy("_item").orderBy("_owners", "_passages", "_gram"))
    ranked = grams.join(held, "_gram", "left").join(owners, "_gram").withColumn("_place", place)
    return ranked.filter((F.col("_place") <= 0.5) | (F.col("_owners") <= MAX_OWNERS)).select("_item", "_gram")


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment score (Smith-Waterman, linear gaps) and the passage position where it ends."""
    slope = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1)
    best, end = 0.0, 0
    for word in item:
        step = np.maximum(row - GAP, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(passage == word, 1.0, -MISMATCH))
        row = np.maximum.accumulate(step + slope) - slope
        top = int(np.argmax(row))
        if row[top] > best:
            best, end = float(row[top]), top
    return best, end


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents that contain a benchmark item or an edited copy of one.

    Returns ``doc_id``, ``item_id``, ``score`` (alignment score over the item's
    words, 1 for a verbatim copy) and ``end_word`` (where the copy ends), one
    row per pair that scores ``least`` or more. A copy is found as long as three
    words in a row are left of the item. Null texts and items with fewer than
    three words match nothing; repeated rows give one result. An item without
    an id is found like any other, and of several texts with one id the best
    score counts.
    """
    texts = keyed(docs).select("_id", "_text")
    names = stored(benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text", F.xxhash64("item_id", "text").alias("_item")).distinct())
    items = stored(_item_words(names))
    reach = items.agg(F.max(F.size("_words"))).first()[0]
    grams = stored(items.select("_item", F.explode("_grams").alias("_gram")))
    found = stored(passages(texts, grams, reach or 0))
    seeds = stored(rare_seeds(grams, found))
    pairs = (
        found.select("_id", "_start", F.explode("_grams").alias("_gram"))
        .join(seeds, "_gram")
        .select("_id", "_start", "_item")
        .distinct()
        .join(found.select("_id", "_start", "_passage"), ["_id", "_start"])
        .join(items.select("_item", "_words"), "_item")
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, ends = [], []
            for words, passage, start in zip(batch.column("_words"), batch.column("_passage"), batch.column("_start").to_pylist()):
                item, near = words.values.to_numpy(), passage.values.to_numpy()
                # Only equal words gain, so the score is at most their share of the item.
                best, end = align(item, near) if np.isin(item, near).sum() >= least * len(item) else (0.0, 0)
                scores.append(best / len(item))
                ends.append(start + end)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), batch.column("_item"), pa.array(scores, pa.float64()), pa.array(ends, pa.int64())],
                ["_id", "_item", "score", "end_word"],
            )

    scored = pairs.select("_id", "_item", "_start", "_words", "_passage").mapInArrow(score, "_id long, _item long, score double, end_word long")
    best = scored.filter(F.col("score") >= least).join(names.select("_item", "item_id"), "_item").groupBy("_id", "item_id").agg(F.max(F.struct("score", "end_word")).alias("_best"))
    return best.select(F.when(F.col("_id") != NULL_ID, F.col("_id")).alias("doc_id"), "item_id", "_best.score", "_best.end_word")


def run_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents that leak a benchmark item, with the item and the alignment score."""
    return find_leaks(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
