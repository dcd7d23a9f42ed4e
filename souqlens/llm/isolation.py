"""Quality rules with an isolation forest over rule statistics.

Two fixed rules reject a document outright. All others are judged by an
isolation forest: trees of random splits in which unusual documents are parted
from the rest after few steps. As the method has it, each tree grows from a few
random documents of its own, drawn from all that are labelled good. The
threshold on the mean path length is the one that separates all labelled
documents best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqlens.llm.corpus import documents, stored
from souqlens.llm.rulestats import COUNTS, with_stats

TREES = 100
#: Documents that a tree grows from. More would hide unusual ones among the rest.
SAMPLE = 256


def ratios(counts: np.ndarray) -> np.ndarray:
    """Size-free features of rows of ``COUNTS``."""
    words, chars, symbols, dup, repeat, upper, letters, marks, bars, same = counts.T.astype(float)
    some = np.maximum(words, 1)
    return np.stack([
        chars / some, symbols / some, dup / np.sqrt(some), repeat / some,
        upper / np.maximum(letters, 1), marks / some, bars / some, same / some,
    ], axis=1)


def _expected_path(n: np.ndarray) -> np.ndarray:
    """Mean number of further splits that would part ``n`` rows."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, n - 1)


class IsolationForest:
    """Trees stored level by level: node k has the children 2k + 1 and 2k + 2."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, sample: int = SAMPLE, seed: int = 7):
        """``rows`` are in random order. Each tree takes the next ``sample`` of them, from the start again after the last."""
        rng = np.random.default_rng(seed)
        self.depth = int(np.ceil(np.log2(max(sample, 2))))
        shape = (trees, (2 << self.depth) - 1)
        self.feature = np.full(shape, -1)
        self.cut, self.low, self.high, self.rest = (np.zeros(shape) for _ in range(4))
        for t in range(trees):
            own = (t * sample + np.arange(min(sample, len(rows)))) % len(rows)
            self._grow(t, 0, 0, rows[own], rng)

    def _grow(self, t: int, node: int, level: int, rows: np.ndarray, rng: np.random.Generator) -> None:
        self.rest[t, node] = _expected_path(len(rows))
        if level == self.depth or len(rows) < 2:
            return
        f = int(rng.integers(rows.shape[1]))
        low, high = rows[:, f].min(), rows[:, f].max()
        cut = rng.uniform(low, high)
        self.feature[t, node], self.cut[t, node], self.low[t, node], self.high[t, node] = f, cut, low, high
        left = rows[:, f] <= cut
        self._grow(t, 2 * node + 1, level + 1, rows[left], rng)
        self._grow(t, 2 * node + 2, level + 1, rows[~left], rng)

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row; a row beyond the values seen at a node is parted there."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for t in range(len(self.feature)):
            node, live, length = np.zeros(len(rows), np.int64), every, np.zeros(len(rows))
            for _ in range(self.depth + 1):
                at = node[live]
                f = self.feature[t, at]
                length[live[f < 0]] += self.rest[t, at[f < 0]]
                live, at, f = live[f >= 0], at[f >= 0], f[f >= 0]
                value = rows[live, f]
                seen = (value >= self.low[t, at]) & (value <= self.high[t, at])
                length[live] += 1
                node[live] = 2 * at + 1 + (value > self.cut[t, at])
                live = live[seen]
            total += length
        return total / len(self.feature)


def best_threshold(scores: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The score below which rows are rejected that gives the best mean recall of good and bad rows.

    ``good`` and ``bad`` are the numbers of rows with each of the distinct ``scores``.
    """
    if not good.any() or not bad.any():
        return -np.inf
    order = np.argsort(scores)
    s = scores[order]
    caught = np.concatenate([[0], np.cumsum(bad[order])]) / bad.sum()
    lost = np.concatenate([[0], np.cumsum(good[order])]) / good.sum()
    i = int(np.argmax(caught - lost))
    return -np.inf if i == 0 else np.inf if i == len(s) else float((s[i - 1] + s[i]) / 2)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rule statistics of every document, ``base_failed``, ``path_length`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null ignored).
    All labelled documents that pass the fixed rules set the threshold; without
    good ones only the fixed rules reject. Path lengths have three decimals, so
    that the labelled documents can be counted by them however many there are.
    Null and empty texts have no words and fail the rules.
    """
    stats = stored(with_stats(docs)).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    )
    labels = labels.filter("quality is not null").select("doc_id", "quality").distinct()
    good = stats.filter(~F.col("base_failed")).join(labels.filter("quality > 0"), "doc_id")
    # A share of all ids by hash, so that the tasks together send about as many rows as the trees take.
    share = min(1.0, 1.2 * TREES * SAMPLE / max(good.count(), 1))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1
    drawn = good.filter(chosen).orderBy(F.xxhash64("doc_id"), "doc_id", *COUNTS).limit(TREES * SAMPLE).toPandas()
    if drawn.empty:
        return stats.withColumns({"path_length": F.lit(0.0), "kept": ~F.col("base_failed")})
    forest = IsolationForest(ratios(drawn[list(COUNTS)].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.stack([batch.column(c).to_numpy() for c in COUNTS], axis=1)
            path = np.round(forest.path_lengths(ratios(counts)), 3)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(path)], [*batch.schema.names, "path_length"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stats.schema)
    scored = stored(stats.mapInArrow(score, f"{fields}, path_length double"))
    known = (
        scored.filter(~F.col("base_failed"))
        .join(labels, "doc_id")
        .groupBy("path_length")
        .agg(F.count_if(F.col("quality") > 0).alias("good"), F.count_if(F.col("quality") <= 0).alias("bad"))
        .toPandas()
    )
    threshold = best_threshold(*(known[c].to_numpy() for c in ("path_length", "good", "bad")))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("path_length") >= F.lit(threshold)))


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics and verdict for all documents."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return judge_quality(documents(spark, tables_dir), labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "path_length",
    )
