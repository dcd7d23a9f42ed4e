"""Ranked lexical search by sequential reads of impact-sorted lists (NRA).

Documents are indexed once: per document its length and how often it holds
each word that some query asks for. A task then takes a batch of documents,
sorts every word's list by impact and answers all queries on it. It only ever
reads the lists from the top. A document's score lies between what was read of
it and that plus the greatest unread impact of each list where it has not
turned up yet. Reading goes on until no document that can still reach the
best ``k``, or tie with the last of them, has an open interval, so membership,
order and scores are exact. The best of all batches are merged by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souqlens.llm.corpus import doc_id, documents, keyed, sieve, sifted, stored
from souqlens.llm.textarrays import IS_MARK, LOWER_VALUE, hash_ranges, slices, word_bounds

#: Queries are answered in blocks of about this many different words, which every task holds.
BLOCK_WORDS = 200_000
#: Entries read from each list in the first round; every later round reads four times as many.
FIRST_READ = 64


def word_counts(texts: DataFrame, key: str, text: str, among: np.ndarray | None = None) -> DataFrame:
    """Per row: ``key``, ``_n`` (words of the text), ``_words`` (hashes of its different words) and ``_counts``.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII; only A-Z are lower-cased. With a sieve in ``among``, only words in
    it are listed; ``_n`` counts all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for top, end, data, rows in slices(batch.column(1)):
                starts, ends, first = word_bounds(data, rows, IS_MARK)
                words = hash_ranges(data, starts, ends, LOWER_VALUE)
                row = np.repeat(np.arange(end - top), np.diff(first))
                if among is not None:
                    asked = sifted(among, words)
                    words, row = words[asked], row[asked]
                order = np.lexsort((words, row))
                words, row = words[order], row[order]
                new = np.ones(len(words), bool)
                new[1:] = (words[1:] != words[:-1]) | (row[1:] != row[:-1])
                new = np.flatnonzero(new)
                bounds = pa.array(np.searchsorted(row[new], np.arange(end - top + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(top, end - top),
                        pa.array(np.diff(first), pa.int64()),
                        pa.ListArray.from_arrays(bounds, pa.array(words[new].view(np.int64))),
                        pa.ListArray.from_arrays(bounds, pa.array(np.diff(np.append(new, len(words))), pa.int64())),
                    ],
                    [key, "_n", "_words", "_counts"],
                )

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, text).mapInArrow(run, f"{key} {kind}, _n long, _words array<long>, _counts array<long>")


@dataclass(frozen=True)
class Queries:
    """A block of queries: ``terms[bounds[i]:bounds[i + 1]]`` and ``weights`` belong to ``names[i]``."""

    names: list[int | None]
    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    words: np.ndarray


def _block(rows: DataFrame) -> Queries:
    table = rows.toArrow()
    lists = [table.column(c).combine_chunks() for c in ("_words", "_weights")]
    words, terms = np.unique(lists[0].flatten().to_numpy(), return_inverse=True)
    sizes = np.array([len(x) for x in lists[0]], np.int64)
    return Queries(table.column("item_id").to_pylist(), np.concatenate([[0], np.cumsum(sizes)]), terms, lists[1].flatten().to_numpy(), words)


def resolve(docs: np.ndarray, gains: np.ndarray, begin: np.ndarray, end: np.ndarray, weights: np.ndarray, n: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Exact scores of all documents that can be among the best ``k`` and reach ``least``.

    List j holds the documents ``docs[begin[j]:end[j]]`` with impacts
    ``weights[j] * gains``, greatest first. Returns document numbers (below
    ``n``) and scores; more than ``k`` when some tie.
    """
    score = np.zeros(n, np.int64)
    seen = np.zeros((n, len(begin)), bool)
    alive, at, depth = np.arange(n), begin.copy(), FIRST_READ
    while True:
        for j in np.flatnonzero(at < end):
            part = slice(at[j], min(at[j] + depth, end[j]))
            score[docs[part]] += weights[j] * gains[part]
            seen[docs[part], j] = True
            at[j] = part.stop
        unread = np.where(at < end, weights * gains[np.minimum(at, len(gains) - 1)], 0)
        missing = unread.sum() - seen[alive] @ unread
        lower = score[alive]
        bar = max(least, int(np.partition(lower, -k)[-k]) if len(lower) > k else 1)
        stays = lower + missing >= bar
        alive, missing = alive[stays], missing[stays]
        if not missing.any():
            return alive, score[alive]
        depth *= 4


def best_documents(index: DataFrame, queries: Queries, n_docs: int, n_words: int, k: int) -> DataFrame:
    """The ``k`` best documents of every query in each partition of ``index``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.names]
        for batch in batches:
            ids, lengths = batch.column("_id").to_numpy(), batch.column("_n").to_numpy()
            words, counts = batch.column("_words"), batch.column("_counts")
            doc = np.repeat(np.arange(len(ids)), np.diff(words.offsets.to_numpy()))
            words, tf = words.flatten().to_numpy(), counts.flatten().to_numpy()
            term = np.minimum(np.searchsorted(queries.words, words), len(queries.words) - 1)
            asked = queries.words[term] == words
            doc, tf, term = doc[asked], tf[asked], term[asked]
            if not len(doc):
                continue
            m = 100 - 75 + (75 * lengths * n_docs) // n_words
            gains = (1_000_000_000 * tf) // (1000 * tf + 8 * m[doc])
            order = np.lexsort((-gains, term))
            doc, gains = doc[order], gains[order]
            bounds = np.searchsorted(term[order], np.arange(len(queries.words) + 1))
            for q, (scores, names) in enumerate(found):
                own = slice(queries.bounds[q], queries.bounds[q + 1])
                terms = queries.terms[own]
                least = int(scores[-1]) if len(scores) == k else 1
                new, points = resolve(doc, gains, bounds[terms], bounds[terms + 1], queries.weights[own], len(ids), k, least)
                scores, names = np.append(scores, points), np.append(names, ids[new])
                best = np.lexsort((names, -scores))[:k]
                found[q] = scores[best], names[best]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([name for name, (s, _) in zip(queries.names, found) for _ in s], pa.int64()),
                pa.array(np.concatenate([d for _, d in found])),
                pa.array(np.concatenate([s for s, _ in found])),
            ],
            ["item_id", "_id", "score"],
        )

    return index.mapInArrow(run, "item_id long, _id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that fit each item's text best: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    A word counts more the fewer documents hold it, and less for each further
    time in a long document (BM25 in whole numbers). Only scores above 0 are
    returned; equal scores rank by ``doc_id``, null first. A null text has no
    words. Each row of ``docs`` is a document, repeated rows too. Repeated rows
    of ``items`` count once; different texts with one ``item_id`` are one query
    with the words of all. No documents or no items give no rows.
    """
    asked = word_counts(items.selectExpr("cast(item_id as long) item_id", "text").distinct(), "item_id", "text")
    asked = stored(
        asked.select("item_id", F.explode(F.arrays_zip("_words", "_counts")).alias("_w"))
        .groupBy("item_id", F.col("_w._words").alias("_word"))
        .agg(F.sum("_w._counts").alias("_repeats"))
    )
    index = stored(word_counts(keyed(docs), "_id", "_text", sieve(asked, "_word")))
    n_docs, n_words = index.agg(F.count_if(F.col("_n") > 0), F.coalesce(F.sum("_n"), F.lit(0))).first()
    held = index.select(F.explode("_words").alias("_word")).groupBy("_word").agg(F.count("*").alias("_df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("_df") + 1)))
    queries = stored(
        asked.join(held, "_word")
        .withColumn("_weight", weight * F.col("_repeats"))
        .filter("_weight > 0")
        .groupBy("item_id")
        .agg(F.collect_list(F.struct("_word", "_weight")).alias("_terms"))
        .select("item_id", F.col("_terms._word").alias("_words"), F.col("_terms._weight").alias("_weights"))
    )
    blocks = -(-(queries.agg(F.sum(F.size("_words"))).first()[0] or 0) // BLOCK_WORDS)
    parts = []
    for i in range(blocks):
        block = _block(queries.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i))
        if block.names:
            parts.append(stored(best_documents(index, block, n_docs, n_words, k)))
    found = reduce(DataFrame.unionAll, parts) if parts else docs.sparkSession.createDataFrame([], "item_id long, _id long, score long")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("item_id", "rank", doc_id(), "score")


def run_ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return search(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
