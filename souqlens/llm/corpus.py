"""What the corpus operators share: document keys, stored intermediate tables, fixed-size sieves.

Documents are tables with ``doc_id`` and ``text``; other columns are ignored
or passed through. Rows with the same ``doc_id`` and the same text are one
document and get the same result; a null ``doc_id`` sorts before all others.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souqlens.llm.textarrays import slices
from souqlens.session import checkpoint_root

NULL_ID = -(1 << 63)

#: A sieve has ``1 << SIEVE_BITS`` bits, 16 MB, whatever the number of values put in.
SIEVE_BITS = 27


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def keyed(docs: DataFrame) -> DataFrame:
    """``_id`` (doc_id, null as the smallest long), ``_key`` (hash of the text) and ``_text`` (null as empty)."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("_id"),
        F.xxhash64("text").alias("_key"),
        F.coalesce("text", F.lit("")).alias("_text"),
    )


def doc_id() -> Column:
    """The original ``doc_id`` of a keyed row."""
    return F.when(F.col("_id") != NULL_ID, F.col("_id")).alias("doc_id")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    Later stages then read files that outlive any executor instead of
    computing the rows again.
    """
    path = f"{checkpoint_root(df.sparkSession)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sieve(hashes: DataFrame, column: str) -> np.ndarray:
    """A bit per hash in a table of fixed size: a hash that was put in always passes ``sifted``.

    Spark ORs the bits together; the driver receives at most ``1 << (SIEVE_BITS - 6)``
    words. Others pass rarely, so callers use it to leave work out early and
    decide exactly later.
    """
    high = F.shiftrightunsigned(F.col(column), 64 - SIEVE_BITS)
    words = (
        hashes.groupBy(F.shiftright(high, 6).cast("int").alias("word"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - SIEVE_BITS}) & 63 as int))")).alias("bits"))
        .toArrow()
    )
    out = np.zeros(1 << (SIEVE_BITS - 6), np.uint64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return out


def sifted(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which 64-bit ``hashes`` may be in the sieve ``bits``."""
    high = hashes >> np.uint64(64 - SIEVE_BITS)
    return (bits[(high >> np.uint64(6)).astype(np.int64)] >> (high & np.uint64(63))) & np.uint64(1) == 1


def with_text_scores(docs: DataFrame, names: list[str], compute: Callable[[np.ndarray, np.ndarray], list[np.ndarray]]) -> DataFrame:
    """Add double columns ``names`` computed from the texts; ``compute`` gets the bytes and row bounds of a slice.

    Columns of ``docs`` with these names are replaced; all others pass through.
    """
    docs = docs.drop(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [compute(data, rows) for _, _, data, rows in slices(batch.column("text"))]
            new = [pa.array(np.concatenate([p[i] for p in parts]) if parts else [], pa.float64()) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *names])

    schema = T.StructType([*docs.schema.fields, *[T.StructField(n, T.DoubleType()) for n in names]])
    return docs.mapInArrow(run, schema)
