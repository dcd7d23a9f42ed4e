"""Removal of lines that recur across documents, with levelled sorted runs of line hashes.

A run is a table of line hashes, sorted by hash, with the number of documents
that hold the line and the largest id among them. Documents arrive in batches;
each batch is merge-anti-joined with the runs, so that lines already settled
add nothing, and writes the rest as a run of its own. When a level has
``fanout`` runs, they are merged into one run of the next level. All of it is
DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souqlens.llm.corpus import doc_id, documents, keyed, stored

#: Characters stripped from both ends of a line.
BLANKS = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

HASH = ["_h1", "_h2"]


def line_key(line: Column) -> Column:
    """The line without white space at both ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, UPPER.lower()))


def _lines(text: str) -> Column:
    return F.split(F.col(text), "\n", -1)


class LineRuns:
    """Levelled runs of (line hash, documents that hold it, largest id of them)."""

    def __init__(self, min_docs: int, fanout: int = 4):
        self.min_docs = min_docs
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = [[]]

    def table(self) -> DataFrame | None:
        """All runs merged."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (``_h1``, ``_h2``, ``_id``) rows; no document may be in two batches."""
        own = lines.distinct().groupBy(*HASH).agg(F.count("*").alias("_docs"), F.max("_id").alias("_top"))
        known = self.table()
        if known is not None:
            # Settled: enough documents hold the line and a larger id than any of this batch keeps it.
            k = known.filter(F.col("_docs") >= self.min_docs).select(*[F.col(c).alias(f"{c}k") for c in (*HASH, "_top")])
            own = own.join(k, (F.col("_h1") == F.col("_h1k")) & (F.col("_h2") == F.col("_h2k")) & (F.col("_topk") >= F.col("_top")), "left_anti")
        self._put(0, own)

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        if len(runs) == 1:
            return runs[0]
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.unionAll(run)
        return rows.groupBy(*HASH).agg(F.sum("_docs").alias("_docs"), F.max("_top").alias("_top"))

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.repartition(*HASH).sortWithinPartitions(*HASH)))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._put(level + 1, self._merged(full))


def dedup_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 4) -> DataFrame:
    """Drop lines of at least ``min_chars`` characters that ``min_docs`` or more documents hold.

    The document with the largest ``doc_id`` keeps its lines. A line is
    compared without white space at its ends and with A-Z in lower case. Adds
    to each row of ``docs`` the columns ``n_lines``, ``n_dropped`` and
    ``kept_text``. A null or empty text is one empty line; rows with one
    ``doc_id`` count as one document; an empty table gives an empty result.
    """
    keys = stored(
        keyed(docs)
        .select("_id", "_key", F.posexplode(_lines("_text")).alias("_at", "_line"))
        .select("_id", "_key", "_at", line_key(F.col("_line")).alias("_line"))
        .filter(F.char_length("_line") >= min_chars)
        .select("_id", "_key", "_at", F.xxhash64("_line").alias("_h1"), F.xxhash64(F.lit(1), F.col("_line")).alias("_h2"))
    )
    runs = LineRuns(min_docs)
    for batch in range(batches):
        runs.add(keys.filter(F.pmod(F.xxhash64("_id"), F.lit(batches)) == batch).select(*HASH, "_id"))
    # Stored, so that a line found in a large part of all documents is a split join, not one task.
    known = stored(runs.table().filter(F.col("_docs") >= min_docs).select(*HASH, "_top"))
    dropped = (
        keys.join(known, HASH)
        .filter(F.col("_top") != F.col("_id"))
        .select("_id", "_key", "_at")
        .distinct()
        .groupBy("_id", "_key")
        .agg(F.sort_array(F.collect_list("_at")).alias("_gone"))
    )
    out = (
        docs.select(F.struct("*").alias("_doc"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("_id"), F.xxhash64("text").alias("_key"))
        .join(dropped, ["_id", "_key"], "left")
        .withColumn("_all", F.split(F.coalesce("_doc.text", F.lit("")), "\n", -1))
        .withColumn("_gone", F.coalesce("_gone", F.array().cast("array<int>")))
    )
    # Between two dropped lines lies a slice that stays.
    edges = F.concat(F.array(F.lit(-1)), F.col("_gone"), F.array(F.size("_all")))
    kept = F.when(F.size("_gone") == 0, F.col("_all")).otherwise(
        F.flatten(F.transform(
            F.sequence(F.lit(1), F.size("_gone") + 1),
            lambda i: F.slice("_all", F.element_at("_edges", i) + 2, F.element_at("_edges", i + 1) - F.element_at("_edges", i) - 1),
        ))
    )
    return out.withColumn("_edges", edges).select(
        *[F.col(f"_doc.`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped", "kept_text")],
        F.size("_all").cast("long").alias("n_lines"),
        F.size("_gone").cast("long").alias("n_dropped"),
        F.array_join(kept, "\n").alias("kept_text"),
    )


def run_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its lines recur elsewhere and the hash of the text that stays."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
