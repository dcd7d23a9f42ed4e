"""Quarantine order headers that arrive later than the watermark allows.

Arrival order is file order: files by path, rows by position inside the file
(Parquet's ``_metadata.row_index``). A row is late when its order day is more
than ``delay_days`` before the greatest order day among all rows that arrived
before it. The running maximum is exact and parallel: rows are cut into
fixed-size blocks of consecutive positions; each block's maximum goes into a
small table (one row per block) whose running maximum gives every block the
maximum of all earlier blocks, and a window inside each block adds the rows
before it in the same block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souqlens.functions import money
from souqlens.sources import SCHEMAS, table_path
from souqlens.streaming.monitors import source_glob

BLOCK_ROWS = 1 << 16


def arrival_positions(spark: SparkSession, source: str) -> DataFrame:
    """Order headers with their arrival position: ``_file`` and ``_row`` (0-based row in file)."""
    df = spark.read.schema(SCHEMAS["order_headers"]).parquet(source_glob(source))
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def flag_late_rows(positioned: DataFrame, delay_days: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``prior_max_date`` (greatest earlier order day) and ``lateness_days``; keep all rows."""
    df = positioned.withColumn("_block", F.floor(F.col("_row") / block_rows))
    blocks = df.groupBy("_file", "_block").agg(F.max("order_date").alias("_block_max"))
    # One row per block of consecutive rows: its size is the data size divided by block_rows.
    earlier_blocks = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_file", "_block", F.max("_block_max").over(earlier_blocks).alias("_before_block"))
    within = Window.partitionBy("_file", "_block").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    j = df.join(F.broadcast(blocks), ["_file", "_block"]).withColumn("_before_row", F.max("order_date").over(within))
    prior = F.greatest("_before_block", "_before_row")
    return (
        j.withColumn("prior_max_date", prior)
        .withColumn("lateness_days", F.datediff(F.col("prior_max_date"), F.col("order_date")))
        .drop("_block", "_before_block", "_before_row")
    )


def late_rows(spark: SparkSession, source: str, quarantine_dir: str, delay_days: int = 2) -> DataFrame:
    """Write late header rows, with all their columns, to ``quarantine_dir`` and count them per order day."""
    flagged = flag_late_rows(arrival_positions(spark, source), delay_days)
    late = flagged.where(F.col("lateness_days") > delay_days)
    late.select(*SCHEMAS["order_headers"].fieldNames(), "lateness_days").write.mode("overwrite").parquet(quarantine_dir)
    q = spark.read.parquet(quarantine_dir)
    return (
        q.groupBy("order_date")
        .agg(
            F.count(F.lit(1)).cast("long").alias("late_rows"),
            money(F.sum("total_amount_sar")).alias("late_revenue"),
            F.max("lateness_days").cast("int").alias("max_lateness_days"),
        )
        .orderBy("order_date")
    )


def run_stream_late_rows(spark: SparkSession, tables_dir: str, delay_days: int = 2) -> DataFrame:
    from souqlens.plans.quality import fresh_output_dir

    out = fresh_output_dir(spark, "late_order_headers")
    return late_rows(spark, table_path(tables_dir, "order_headers"), f"{out}/quarantine", delay_days)
