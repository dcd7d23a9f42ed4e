"""Toxicity scores from a subsequence string kernel, Nyström landmarks and a linear support vector machine.

The kernel compares two words by their common subsequences of four letters;
a subsequence counts less the more letters lie between its own. Other
characters count for nothing, and letters that stand alone one after another
are one word. Words spelt out, with inserted characters or with other endings
therefore stay similar to the insults they hide. A support vector machine learns, in the space spanned by a
few landmarks, to part the units typical of toxic sentences from others. A unit
is a word, or two words in a row where ordinary words only insult together.
Its decision is linear in the subsequences, so scoring a text needs one table
lookup per subsequence and no comparison with landmarks. A sentence, and so a
text, is as toxic as its most toxic unit.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souqlens.llm.corpus import documents, stored, with_text_scores
from souqlens.llm.textarrays import word_bounds

#: Labelled documents that words, machine and threshold are fitted on, at most.
MAX_LABELLED = 20_000
#: Words, and as many pairs of words, to learn from at most.
MAX_TOXIC_WORDS = 1_000
MAX_OTHER_WORDS = 6_000
LANDMARKS = 400

#: Letters are 0 to 29: a-z, and four classes for bytes beyond ASCII. All else is passed over.
GAP, START = 31, 30
CODE = np.full(256, GAP, np.int32)
CODE[97:123] = CODE[65:91] = np.arange(26)
CODE[128:] = 26 + np.arange(128) % 4
#: Letters of a subsequence, letters of the word that it may span, and its weight per further letter.
LETTERS = 4
SPAN = 6
DECAY = 0.6
STEPS = [(0, *rest) for rest in combinations(range(1, SPAN), LETTERS - 1)]
#: The start of a word counts as a letter before its first one.
FIRST = [(0, *rest) for rest in combinations(range(1, SPAN - 1), LETTERS - 2)]
CODES = 1 << (5 * LETTERS)

#: Norm of a word by its number of letters, as if all its subsequences differed.
_NORM = np.sqrt([
    max(sum(DECAY ** (2 * (s[-1] + 1 - LETTERS)) * max(n - s[-1], 0) for s in STEPS) + sum(DECAY ** (2 * (s[-1] + 2 - LETTERS)) * (n > s[-1]) for s in FIRST), 1.0)
    for n in range(65)
])


def _found(code: np.ndarray, at: np.ndarray | slice, steps: tuple[int, ...], size: int, head: int = 0) -> np.ndarray:
    """Codes of the subsequences that start at ``at`` and go on by ``steps``."""
    out = np.full(size, head, np.int64)
    for s in steps:
        out = (out << 5) + (code[at + s] if isinstance(at, np.ndarray) else code[s : s + size])
    return out


def subsequences(word: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and weights of the subsequences of one word."""
    code = CODE[np.frombuffer(word.encode(), np.uint8)]
    code = code[code != GAP]
    codes, weights = [np.zeros(0, np.int64)], [np.zeros(0)]
    for head, several in ((0, STEPS), (START, FIRST)):
        for steps in several:
            n = max(len(code) - steps[-1], 0)
            found = _found(code, slice(None), steps, min(n, 1) if head else n, head)
            codes.append(found)
            weights.append(np.full(len(found), DECAY ** (steps[-1] + 1 + (head > 0) - LETTERS)))
    return np.concatenate(codes), np.concatenate(weights) / _NORM[min(len(code), 64)]


def spelt_words(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words and each row's first word, where neighbours of one letter at most are one word.

    Words without any letter are left out.
    """
    starts, ends, first = word_bounds(data, rows)
    # Bytes that go on a character do not start a letter.
    letters = np.concatenate([[0], np.cumsum((CODE[data] != GAP) & (data & 0xC0 != 0x80))])
    single = letters[ends] - letters[starts] <= 1
    new = np.ones(len(starts) + 1, bool)
    new[1:-1] = ~(single[1:] & single[:-1])
    new[first] = True
    at = np.flatnonzero(new)
    starts, ends, first = starts[at[:-1]], ends[at[1:] - 1], np.searchsorted(at, first)
    spelt = letters[ends] > letters[starts]
    return starts[spelt], ends[spelt], np.concatenate([[0], np.cumsum(spelt)])[first]


def unit_scores(table: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, last: np.ndarray | None = None) -> np.ndarray:
    """Inner product of every word's subsequences with ``table``.

    With ``last``, which marks the last word of each text, a word gets the
    higher value of itself and of the pair that it makes with the next word.
    """
    code = CODE[data]
    letters = np.concatenate([[0], np.cumsum(code != GAP)])
    code, starts, ends = code[code != GAP], letters[starts], letters[ends]
    stops = [ends] if last is None else [ends, np.where(last, ends, np.append(ends[1:], 0))]
    left = [np.repeat(stop, ends - starts) - np.arange(len(code)) for stop in stops]
    totals = np.zeros((len(stops), len(code) + 1))
    for steps in STEPS:
        size = len(code) - steps[-1]
        if size > 0:
            value = table[_found(code, slice(None), steps, size)] * DECAY ** (steps[-1] + 1 - LETTERS)
            for total, room in zip(totals, left):
                total[1 : size + 1] += value * (room[:size] > steps[-1])
    totals = np.cumsum(totals, axis=1)
    inner = totals[:, ends] - totals[:, starts]
    if last is not None:
        # The subsequences inside the second word belong to the pair too.
        inner[1, :-1] += np.where(last[:-1], 0, inner[0, 1:])
    for out, stop in zip(inner, stops):
        for steps in FIRST:
            some = np.flatnonzero(stop - starts > steps[-1])
            out[some] += table[_found(code, starts[some], steps, len(some), START)] * DECAY ** (steps[-1] + 2 - LETTERS)
        out /= _NORM[np.minimum(stop - starts, 64)]
    return inner.max(axis=0)


def fit_machine(words: list[str], toxic: np.ndarray, weight: np.ndarray, landmarks: int = LANDMARKS) -> tuple[np.ndarray, float]:
    """Train on words, toxic ones first and by falling weight; returns the decision as a table over subsequences and its bias."""
    parts = [subsequences(w) for w in words]
    # Half of the landmarks mark toxic texts, as far as there are so many; half of these come first in ``words``.
    few = lambda at, n: at[np.unique(np.linspace(0, len(at) - 1, min(n, len(at))).astype(int))]
    marks = np.flatnonzero(toxic)
    marks = np.concatenate([marks[: landmarks // 4], few(marks[landmarks // 4 :], landmarks // 4)]) if len(marks) > landmarks // 2 else marks
    chosen = np.concatenate([marks, few(np.flatnonzero(~toxic), landmarks - len(marks))])
    known = np.unique(np.concatenate([parts[i][0] for i in chosen] + [np.array([CODES])]))
    spread = np.zeros((len(chosen), len(known)))
    for row, i in enumerate(chosen):
        np.add.at(spread[row], np.searchsorted(known, parts[i][0]), parts[i][1])
    kernel = np.zeros((len(words), len(chosen)))
    for row, (codes, weights) in enumerate(parts):
        at = np.searchsorted(known, codes)
        same = known[at] == codes
        kernel[row] = spread[:, at[same]] @ weights[same]
    values, vectors = np.linalg.eigh(kernel[chosen])
    root = vectors[:, values > 1e-4] / np.sqrt(values[values > 1e-4])
    x = np.column_stack([kernel @ root, np.ones(len(words))])
    y = np.where(toxic, 1.0, -1.0)
    weight = weight / np.where(toxic, weight[toxic].sum(), weight[~toxic].sum())
    w = np.zeros(x.shape[1])
    for _ in range(20):  # Newton steps for the squared hinge loss
        active = y * (x @ w) < 1
        a = x[active] * weight[active, None]
        new = np.linalg.solve(a.T @ x[active] + 1e-5 * np.eye(x.shape[1]), a.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    table = np.zeros(CODES, np.float32)
    table[known[:-1]] = (root @ w[:-1]) @ spread[:, :-1]
    return table, float(w[-1])


def unit_counts(labelled: DataFrame) -> DataFrame:
    """Words, and pairs of words in a row, of ``labelled`` (``text``, ``toxic``) with the toxic and other texts that hold them.

    Pairs that a single text holds are left out: they tell nothing.
    """
    bare = F.regexp_replace(F.lower("text"), "[\\x21-\\x60\\x7b-\\x7f]", "")
    words = F.array_remove(F.split(bare, "[\\x00-\\x20]+"), "")
    # The last word has no next one; its pair is null and goes with the filter on lengths.
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), lambda a, b: F.concat(a, F.lit(" "), b))
    return (
        labelled.select("toxic", words.alias("words"))
        .select("toxic", F.explode(F.array_distinct(F.concat("words", pairs))).alias("text"))
        .withColumn("pair", F.col("text").contains(" "))
        .filter(F.length("text").between(3, F.when(F.col("pair"), 80).otherwise(40)))
        .groupBy("text", "pair")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
        .filter("not pair or bad + good > 1")
    )


def train_machine(labelled: DataFrame) -> tuple[np.ndarray, float, bool] | None:
    """A machine for ``labelled`` (``text``, ``toxic`` 1 or 0), or None without toxic or other texts.

    Its last value says whether it knows pairs of words. A unit marks toxic
    texts if others hold it at least eight times more rarely and so many toxic
    texts hold it that no unit would by chance; a pair only counts if neither
    of its words does so alone. The machine is trained twice; the second time
    it also sees the units of other texts that it took for insults.
    """
    counts = stored(unit_counts(labelled))
    n_bad, n_good = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not n_bad or not n_good:
        return None
    lift = (F.col("bad") / n_bad) / ((F.col("good") + 0.5) / n_good)

    def marks(units: DataFrame) -> list:
        chance = (math.log(max(units.count(), 1)) + 4) / math.log((n_bad + n_good) / n_bad)
        typical = units.filter((F.col("bad") >= max(2, min(chance, n_bad / 4))) & (lift >= 8))
        return typical.orderBy(F.desc("bad"), "text").limit(MAX_TOXIC_WORDS).collect()

    top = marks(counts.filter("not pair"))
    alone = [r["text"] for r in top]
    part = F.split("text", " ")
    pairs = marks(counts.filter("pair").filter(~part[0].isin(alone) & ~part[1].isin(alone)))
    top = sorted(top + pairs, key=lambda r: (-r["bad"], r["text"]))
    if not top:
        return None
    rest = counts.filter((F.col("good") > 0) & (lift < 8))
    kinds = [rest.filter("not pair")] + ([rest.filter("pair").filter(~part[0].isin(alone) & ~part[1].isin(alone))] if pairs else [])
    take = lambda df, *order: {r["text"] for r in df.orderBy(*order, "text").limit(MAX_OTHER_WORDS // 3).collect()}
    others = set().union(*[take(kind, F.desc("good")) | take(kind, F.xxhash64("text")) for kind in kinds])
    bad = np.array([float(r["bad"]) for r in top])
    for again in (False, True):
        units = [r["text"] for r in top] + sorted(others)
        toxic = np.arange(len(units)) < len(top)
        table, bias = fit_machine(units, toxic, np.append(bad, np.ones(len(others))))
        if again:
            return table, bias, bool(pairs)

        def score(data: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
            return [unit_scores(table, data, rows[:-1], rows[1:])]

        for kind in kinds:
            others |= take(with_text_scores(kind, ["like"], score), F.desc("like"))


def score_toxicity(docs: DataFrame, labels: DataFrame, train: Column | None = None) -> DataFrame:
    """Add ``score`` from 0 to 1 to every row of ``docs``; 0.5 and more means toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (1, 0 or null, which is ignored);
    ``train`` says which rows may be learned from. At most ``MAX_LABELLED`` of
    them, taken by a hash of their ids, are used. Null and empty texts score 0,
    as does everything when no toxic row can be learned from.
    """
    known = labels.filter("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    if train is not None:
        known = known.filter(train)
    known = known.distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(MAX_LABELLED)
    # At most MAX_LABELLED ids are broadcast, so that texts are not shuffled.
    labelled = stored(docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(known), "doc_id"))
    machine = train_machine(labelled)
    if machine is None:
        return docs.withColumn("score", F.lit(0.0))
    table, bias, pairs = machine

    def highest(data: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
        starts, ends, first = spelt_words(data, rows)
        out = np.full(len(rows) - 1, -10.0)
        some = np.flatnonzero(np.diff(first))
        if len(some):
            last = np.zeros(len(starts), bool)
            last[first[some + 1] - 1] = True
            out[some] = np.maximum.reduceat(unit_scores(table, data, starts, ends, last if pairs else None) + bias, first[some])
        return [out]

    seen = with_text_scores(labelled.select("toxic", "text"), ["margin"], highest).select("toxic", "margin").toPandas()
    cut = _best_cut(seen["margin"].to_numpy(), seen["toxic"].to_numpy() > 0)

    def score(data: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
        return [1 / (1 + np.exp(-np.clip(4 * (highest(data, rows)[0] - cut), -50, 50)))]

    return with_text_scores(docs, ["score"], score)


def _best_cut(margin: np.ndarray, toxic: np.ndarray) -> float:
    """The margin, midway between two texts, from which calling texts toxic is right most often."""
    order = np.argsort(margin)
    m, t = margin[order], toxic[order]
    right = np.concatenate([[0], np.cumsum(~t)]) + np.concatenate([np.cumsum(t[::-1])[::-1], [0]])
    right[1:-1][m[1:] == m[:-1]] = -1
    i = int(np.argmax(right))
    return float((m[max(i - 1, 0)] + m[min(i, len(m) - 1)]) / 2)


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents, learned from four fifths of the labels; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return score_toxicity(documents(spark, tables_dir).select("doc_id", "text"), labels, ~held_out).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
