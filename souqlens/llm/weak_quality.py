"""A quality classifier without labels: heuristic labellers, their estimated accuracies, a hashed linear scorer.

Overlapping heuristics vote on every document. Expectation-maximisation over
the counts of vote patterns estimates how often each heuristic fires on each kind
of document, and with that how likely each pattern is to be bad.
These posteriors are the labels of a linear scorer over hashed word features,
which then scores all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqlens.llm.corpus import documents, stored, with_text_scores
from souqlens.llm.rulestats import with_stats
from souqlens.llm.textarrays import LOWER_VALUE, hash_ranges, mix, slices, word_bounds

#: A vote is cast against a document where the expression holds.
LABELLERS = {
    "shouting": "n_upper > 0.4 * n_letters and n_letters >= 10",
    "exclaiming": "n_marks > 0.3 * n_words and n_words >= 5",
    "symbols": "n_symbols > 0.2 * n_words and n_words >= 5",
    "table": "n_bars > 0.15 * n_words and n_words >= 5",
    "few_letters": "n_letters < 0.72 * word_chars and n_words >= 5",
    "stuttering": "n_same_words > 0.3 * n_words and n_words >= 5",
    "looping": "n_repeat_words > 0.4 * n_words and n_words >= 30",
    "same_lines": "n_dup_lines >= 5 and n_dup_lines > 0.03 * n_words",
}

#: Documents that the linear scorer is trained on, at most.
MAX_TRAINING = 5_000
FEATURE_BITS = 16
FAMILIES = 3


def pattern_posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that documents with each row of ``votes`` (0 or 1 per labeller) are bad.

    Bad documents come in kinds that set off different labellers, so the model
    has one class without votes and one class started from each labeller. The
    rounds estimate how often every labeller votes in every class. A class is
    bad if two labellers or more agree there (1.5 votes a document): what one
    labeller says alone is taken for its error.
    """
    n = votes.shape[1]
    rates = np.vstack([np.full(n, 0.02), np.full((n, n), 0.1) + 0.8 * np.eye(n)])
    shares = np.append(0.9, np.full(n, 0.1 / n))
    for _ in range(rounds):
        log = np.log(shares) + votes @ np.log(rates.T) + (1 - votes) @ np.log(1 - rates.T)
        own = np.exp(log - log.max(axis=1, keepdims=True))
        own /= own.sum(axis=1, keepdims=True)
        weight = own * counts[:, None]
        shares = (weight.sum(axis=0) + 0.01) / (weight.sum() + 0.01 * (n + 1))
        rates = (weight.T @ votes + 0.01) / (weight.sum(axis=0)[:, None] + 0.02)
    return own[:, rates.sum(axis=1) >= 1.5].sum(axis=1)


_CLASS = np.full(256, 5, np.int64)
_CLASS[65:91], _CLASS[97:123], _CLASS[48:58], _CLASS[128:] = 1, 2, 3, 2
_CLASS[list(b".,;:'\"()-")] = 4
_STEP = mix(np.arange(1, 65, dtype=np.uint64)).reshape(8, 8)


def word_features(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of every word, one column per family, and the index of each row's first word.

    The families are the word in lower case, the kinds of character that
    follow each other in it, and whether it repeats the word before.
    """
    starts, ends, words = word_bounds(data, rows)
    kind = _CLASS[data]
    step = np.zeros(len(data) + 1, np.uint64)
    step[1:-1] = np.where(kind[1:] != kind[:-1], _STEP[kind[:-1], kind[1:]], np.uint64(0))
    total = np.cumsum(step)
    shape = total[ends - 1] - total[starts] + _STEP[0, kind[starts]] if len(starts) else np.zeros(0, np.uint64)
    word = hash_ranges(data, starts, ends, LOWER_VALUE)
    same = np.zeros(len(word), np.uint64)
    same[1:] = word[1:] == word[:-1]
    same[words[:-1][words[:-1] < len(word)]] = 0
    shift = np.uint64(64 - FEATURE_BITS)
    columns = [(mix(h + np.uint64(i)) >> shift).astype(np.int64) + (i << FEATURE_BITS) for i, h in enumerate((word, shape, same), 1)]
    return np.stack(columns, axis=1) - (1 << FEATURE_BITS), words


def fit_linear(docs: np.ndarray, features: np.ndarray, shares: np.ndarray, target: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Logistic regression by adaptive gradient steps; the last weight is the bias."""
    weights = np.zeros((FAMILIES << FEATURE_BITS) + 1)
    if not len(target):
        return weights
    speed = np.full(len(weights), 1e-6)
    for _ in range(rounds):
        margin = np.bincount(docs, weights[features] * shares, len(target)) + weights[-1]
        error = (1 / (1 + np.exp(-margin)) - target) / len(target)
        slope = np.bincount(features, error[docs] * shares, len(weights)) + 1e-6 * weights
        slope[-1] = error.sum()
        speed += slope**2
        weights -= 0.5 * slope / np.sqrt(speed)
    return weights


def train_scorer(docs: DataFrame, max_training: int = MAX_TRAINING) -> np.ndarray | None:
    """Weights of the quality scorer for ``docs``; None if there are no documents.

    Vote patterns are counted over all documents. At most ``max_training``
    documents, taken by a hash of their ids, train the scorer.
    """
    voted = stored(
        with_stats(docs).select("doc_id", F.concat(*[F.expr(f"if({rule}, '1', '0')") for rule in LABELLERS.values()]).alias("_votes"))
    )
    patterns = voted.groupBy("_votes").agg(F.count("*").alias("n")).orderBy("_votes").collect()
    if not patterns:
        return None
    votes = np.array([[int(c) for c in r["_votes"]] for r in patterns])
    bad = pattern_posteriors(votes, np.array([r["n"] for r in patterns], float))
    posterior = {r["_votes"]: 1 - float(p) for r, p in zip(patterns, bad)}
    share = min(1.0, 1.2 * max_training / sum(r["n"] for r in patterns))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1

    def hashed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for first, end, data, rows in slices(batch.column("text")):
                hashed, words = word_features(data, rows)
                for i, (a, b) in enumerate(zip(words[:-1], words[1:])):
                    found, n = np.unique(hashed[a:b], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([names[first + i]], pa.int64()), pa.array([found], pa.list_(pa.int64())), pa.array([n / max(b - a, 1)], pa.list_(pa.float64()))],
                        ["doc_id", "features", "shares"],
                    )

    sample = (
        docs.selectExpr("cast(doc_id as long) doc_id", "text").filter(chosen)
        .mapInArrow(hashed_words, "doc_id long, features array<long>, shares array<double>")
        .join(voted.filter(chosen).dropDuplicates(["doc_id"]), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "features")
        .limit(max_training)
        .toArrow()
    )
    features, shares = (sample.column(c).combine_chunks() for c in ("features", "shares"))
    sizes = pc.list_value_length(features).to_numpy()
    return fit_linear(
        np.repeat(np.arange(len(sizes)), sizes), features.flatten().to_numpy(), shares.flatten().to_numpy(),
        np.array([posterior[v] for v in sample.column("_votes").to_pylist()]),
    )


def score_quality(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """Add ``quality_score``, the probability that the text is good; texts without words get 0."""

    def compute(data: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
        hashed, words = word_features(data, rows)
        total = np.concatenate([[0], np.cumsum(weights[hashed].sum(axis=1))])
        n = np.diff(words)
        margin = np.diff(total[words]) / np.maximum(n, 1) + weights[-1]
        return [np.where(n > 0, 1 / (1 + np.exp(-margin)), 0.0)]

    if weights is None:
        return docs.withColumn("quality_score", F.lit(0.0))
    return with_text_scores(docs, ["quality_score"], compute)


def classify_quality(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` and add ``kept``, true from a ``quality_score`` of 0.5 on.

    Null and texts without words score 0. Repeated rows score alike.
    """
    return score_quality(docs, train_scorer(docs)).withColumn("kept", F.col("quality_score") >= 0.5)


def run_quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict for all documents."""
    return classify_quality(documents(spark, tables_dir).select("doc_id", "text")).select("doc_id", "quality_score", "kept")
