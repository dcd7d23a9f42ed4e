"""Exactly-once keyed merges of arriving batches into a current table.

Batches arrive as Parquet files and are read with Structured Streaming, whose
checkpoint records which files each micro-batch took. The target is kept
merge-on-read, so a micro-batch costs its own size, not the table's:

* ``delta/batch=<id>``: the micro-batch's rows, one per key.
* ``base/upto=<id>``: a compacted table holding every batch up to ``id``;
  written when ``compact_every`` deltas have piled up since the last base.
* ``log/batch=<id>``: one row per finished batch, written after its data.

The current table is, per key, the newest row among the latest logged base
and the logged deltas after it. A batch only reads logged batches with
smaller ids, so a replayed batch recomputes the same folders and overwrites
them: replays change nothing, and output of a batch that stopped half way is
never read because its log row is missing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souqlens.sources import SCHEMAS, table_path
from souqlens.sources.published import job_dir
from souqlens.streaming.monitors import read_stream

BATCH = "_batch"


def latest_by_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the row greatest in ``order`` (ties: any of the equal rows)."""
    cols = [c for c in df.columns if c != key]
    best = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_row"))
    return best.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def logged_batches(spark: SparkSession, target: str, before: int | None = None) -> list[tuple[int, bool]]:
    """(batch id, wrote a base) of every finished batch below ``before``, in id order.

    The log holds one small row per batch, so this is metadata, not table data.
    """
    try:
        log = spark.read.parquet(f"{target}/log")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return []
        raise
    if before is not None:
        log = log.where(F.col("batch") < before)
    return [(r.batch, r.has_base) for r in log.select("batch", "has_base").orderBy("batch").collect()]


def _delta_path(target: str, batch_id: int) -> str:
    return f"{target}/delta/batch={batch_id}"


def _base_path(target: str, batch_id: int) -> str:
    return f"{target}/base/upto={batch_id}"


def _pending(entries: list[tuple[int, bool]]) -> tuple[int | None, list[int]]:
    """The latest base's batch id and the delta batches logged after it."""
    bases = [b for b, has_base in entries if has_base]
    upto = bases[-1] if bases else None
    return upto, [b for b, _ in entries if upto is None or b > upto]


def _state_rows(spark: SparkSession, target: str, columns: list[str], upto: int | None, deltas: list[int]) -> DataFrame | None:
    """Rows of the latest base and the given deltas, each tagged with the batch that wrote it."""
    parts = []
    if upto is not None:
        parts.append(spark.read.parquet(_base_path(target, upto)).select(*columns, F.lit(upto).alias(BATCH)))
    if deltas:
        d = spark.read.option("basePath", f"{target}/delta").parquet(*[_delta_path(target, b) for b in deltas])
        parts.append(d.select(*columns, F.col("batch").cast("long").alias(BATCH)))
    if not parts:
        return None
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows


def _newest(rows: DataFrame, key: str, recency: Sequence[str], columns: list[str]) -> DataFrame:
    order = [F.col(c) for c in recency] + [F.col(BATCH)]
    return latest_by_key(rows, key, order).select(*columns)


def _merger(target: str, key: str, recency: Sequence[str], compact_every: int) -> Callable[[DataFrame, int], None]:
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        columns = batch.columns
        tagged = batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
        _newest(tagged, key, recency, columns).write.mode("overwrite").parquet(_delta_path(target, batch_id))
        upto, deltas = _pending(logged_batches(spark, target, before=batch_id))
        has_base = len(deltas) + 1 >= compact_every
        if has_base:
            rows = _state_rows(spark, target, columns, upto, [*deltas, batch_id])
            _newest(rows, key, recency, columns).write.mode("overwrite").parquet(_base_path(target, batch_id))
        entry = spark.range(1).select(F.lit(has_base).alias("has_base"))
        entry.write.mode("overwrite").parquet(f"{target}/log/batch={batch_id}")

    return merge


def merge_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    table: str,
    recency: Sequence[str] = (),
    max_files_per_trigger: int | None = None,
    compact_every: int = 8,
) -> None:
    """Merge every arrived batch of ``table`` rows into ``target`` by the table's key, then stop.

    ``recency`` names columns whose greater value wins between versions of a
    key; otherwise the arriving row replaces the present one. A base is
    compacted once ``compact_every`` deltas have arrived since the last one.
    """
    schema = SCHEMAS[table]
    key = schema.fields[0].name
    stream = read_stream(spark, source, schema, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(_merger(target, key, recency, compact_every))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_current(spark: SparkSession, target: str, table: str, recency: Sequence[str] = ()) -> DataFrame:
    """The current merged table: per key, the newest row of the latest base and the later deltas."""
    schema = SCHEMAS[table]
    columns = schema.fieldNames()
    upto, deltas = _pending(logged_batches(spark, target))
    rows = _state_rows(spark, target, columns, upto, deltas)
    if rows is None:
        return spark.createDataFrame([], schema)
    return _newest(rows, schema.fields[0].name, recency, columns)


def upsert_order_lines(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Merge order line batches by item_id (arriving row replaces the present one); return the table."""
    merge_stream(spark, source, target, checkpoint, "order_lines", max_files_per_trigger=max_files)
    return read_current(spark, target, "order_lines")


def upsert_order_headers(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Merge order header batches by order_id (later loaded_at wins); return the table."""
    merge_stream(spark, source, target, checkpoint, "order_headers", ["loaded_at"], max_files)
    return read_current(spark, target, "order_headers", ["loaded_at"])


def run_upsert_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "upsert_order_lines", tables_dir)
    return upsert_order_lines(spark, table_path(tables_dir, "order_lines"), f"{out}/table", f"{out}/checkpoint").orderBy(
        "item_id"
    )


def run_upsert_order_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "upsert_order_headers", tables_dir)
    return upsert_order_headers(
        spark, table_path(tables_dir, "order_headers"), f"{out}/table", f"{out}/checkpoint"
    ).orderBy("order_id")
