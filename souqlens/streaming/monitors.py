"""Live daily monitors over order headers and order lines read as file streams.

Each monitor reads newly arrived Parquet files with a fixed schema, uses the
order day (00:00 UTC) as event time, drops repeated keys within the
watermark delay, and keeps a tumbling one-day window aggregate in
Structured Streaming state. Results leave in update mode through
``foreachBatch``: every micro-batch writes its updated windows to its own
folder ``batch_id=<n>`` under the sink, overwriting that folder if the batch
is replayed after a failure, so the sink is idempotent. The final value of a
window is the row from the highest batch that wrote it.

Stopping and restarting resumes from the checkpoint: offsets and state are
recovered, and at most the last uncommitted batch is replayed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from souqlens.functions import money, pct
from souqlens.plans.common import exactly
from souqlens.sources import SCHEMAS, load_tables, table_path
from souqlens.sources.published import job_dir

DAY = 86400


def source_glob(path: str) -> str:
    """A file-source path for either a folder of arriving files or one existing file.

    A single file is turned into a one-file glob (its first letter in
    brackets), which a file stream source accepts.
    """
    folder, _, name = path.rstrip("/").rpartition("/")
    if name.endswith(".parquet") and not re.search(r"[*?\[\]{}]", name):
        return f"{folder}/[{name[0]}]{name[1:]}"
    return path


def read_stream(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_glob(source))


def order_day_time(column: str = "order_date") -> Column:
    """The order day at 00:00 UTC as a timestamp, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(F.col(column)).cast("long") * DAY)


def _write_batches(sink: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


def run_to_sink(agg: DataFrame, sink: str, checkpoint: str, available_now: bool = True, name: str | None = None):
    """Start ``agg`` in update mode into the batch-folder sink; wait for it when ``available_now``."""
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_write_batches(sink))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def latest_per_key(spark: SparkSession, sink: str, keys: Sequence[str]) -> DataFrame:
    """The last value written for each key: the row from the highest batch that wrote it."""
    written = spark.read.parquet(sink)
    values = [c for c in written.columns if c not in (*keys, "batch_id")]
    latest = written.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def _daily(df: DataFrame) -> DataFrame:
    return df.withColumn("window_start", F.col("window.start")).withColumn("window_end", F.col("window.end"))


def _header_events(spark: SparkSession, source: str, delay_days: int, max_files: int | None) -> DataFrame:
    orders = read_stream(spark, source, SCHEMAS["order_headers"], max_files)
    ev = orders.withColumn("event_time", order_day_time())
    return ev.withWatermark("event_time", f"{delay_days} days").dropDuplicatesWithinWatermark(["order_id"])


def _line_events(
    spark: SparkSession, source: str, orders: DataFrame, delay_days: int, max_files: int | None
) -> DataFrame:
    lines = read_stream(spark, source, SCHEMAS["order_lines"], max_files)
    timed = lines.join(orders.select("order_id", "order_date"), "order_id", "inner").withColumn(
        "event_time", order_day_time()
    )
    return timed.withWatermark("event_time", f"{delay_days} days").dropDuplicatesWithinWatermark(["item_id"])


def order_financials_stream(spark: SparkSession, source: str, delay_days: int = 90, max_files: int | None = None) -> DataFrame:
    """Streaming daily totals of order headers: orders, subtotal, tax, shipping and revenue."""
    ev = _header_events(spark, source, delay_days, max_files)
    return _daily(
        ev.groupBy(F.window("event_time", "1 day")).agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("subtotal_sar").alias("subtotal"),
            F.sum("tax_sar").alias("total_tax"),
            F.sum("shipping_cost_sar").alias("total_shipping"),
            F.sum("total_amount_sar").alias("total_revenue"),
        )
    ).drop("window")


def order_status_stream(spark: SparkSession, source: str, delay_days: int = 90, max_files: int | None = None) -> DataFrame:
    """Streaming daily orders and revenue per order status as stored."""
    ev = _header_events(spark, source, delay_days, max_files)
    return _daily(
        ev.groupBy(F.window("event_time", "1 day"), "order_status").agg(
            F.count(F.lit(1)).alias("total_orders"), F.sum("total_amount_sar").alias("total_revenue")
        )
    ).drop("window", "window_end")


def region_revenue_stream(spark: SparkSession, source: str, delay_days: int = 90, max_files: int | None = None) -> DataFrame:
    """Streaming daily orders, revenue and mobile orders per delivery region as stored."""
    ev = _header_events(spark, source, delay_days, max_files)
    return _daily(
        ev.groupBy(F.window("event_time", "1 day"), "region").agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("total_amount_sar").alias("total_revenue"),
            F.count_if(F.coalesce(exactly("device_type", "Mobile"), F.lit(False))).alias("mobile_orders"),
        )
    ).drop("window", "window_end")


def profit_margin_stream(
    spark: SparkSession,
    source: str,
    orders: DataFrame,
    products: DataFrame,
    delay_days: int = 90,
    max_files: int | None = None,
) -> DataFrame:
    """Streaming daily line revenue and net profit of lines with a known order and product.

    Lines join static order headers for their event time and static products
    for the current unit cost; lines missing quantity, total or cost are left
    out.
    """
    ev = _line_events(spark, source, orders, delay_days, max_files)
    costed = ev.join(
        products.where(F.col("cost_price_sar").isNotNull()).select("product_id", "cost_price_sar"), "product_id"
    ).where(F.col("quantity").isNotNull() & F.col("item_total_sar").isNotNull())
    return _daily(
        costed.groupBy(F.window("event_time", "1 day")).agg(
            F.count(F.lit(1)).alias("profit_lines"),
            F.sum("item_total_sar").alias("line_revenue"),
            F.sum(F.col("item_total_sar") - F.col("quantity") * F.col("cost_price_sar")).alias("net_profit"),
        )
    ).drop("window")


def return_monitor_stream(
    spark: SparkSession, source: str, orders: DataFrame, delay_days: int = 90, max_files: int | None = None
) -> DataFrame:
    """Streaming daily returned lines, units and refunds per return reason as stored."""
    ev = _line_events(spark, source, orders, delay_days, max_files).where(exactly("return_status", "Returned"))
    return _daily(
        ev.groupBy(F.window("event_time", "1 day"), "return_reason").agg(
            F.count(F.lit(1)).alias("returned_lines"),
            F.sum("quantity").alias("returned_units"),
            F.sum("item_total_sar").alias("refund_amount"),
        )
    ).drop("window", "window_end")


def _work(spark: SparkSession, job: str, tables_dir: str) -> tuple[str, str]:
    """Sink and checkpoint of a monitor, the same for every run, so that a restart resumes."""
    base = job_dir(spark, f"stream_{job}", tables_dir)
    return f"{base}/sink", f"{base}/checkpoint"


def run_stream_order_financials(spark: SparkSession, tables_dir: str, delay_days: int = 90) -> DataFrame:
    """Run the order financials monitor over the header file(s) and return the final daily rows."""
    sink, ckpt = _work(spark, "order_financials", tables_dir)
    run_to_sink(order_financials_stream(spark, table_path(tables_dir, "order_headers"), delay_days), sink, ckpt)
    r = latest_per_key(spark, sink, ["window_start"])
    return r.select(
        "window_start",
        "window_end",
        F.col("total_orders").cast("long"),
        money(F.col("subtotal")).alias("subtotal"),
        money(F.col("total_tax")).alias("total_tax"),
        money(F.col("total_shipping")).alias("total_shipping"),
        money(F.col("total_revenue")).alias("total_revenue"),
    ).orderBy("window_start")


def run_stream_order_status_counts(spark: SparkSession, tables_dir: str, delay_days: int = 90) -> DataFrame:
    sink, ckpt = _work(spark, "order_status_counts", tables_dir)
    run_to_sink(order_status_stream(spark, table_path(tables_dir, "order_headers"), delay_days), sink, ckpt)
    r = latest_per_key(spark, sink, ["window_start", "order_status"])
    return r.select(
        "window_start",
        "order_status",
        F.col("total_orders").cast("long"),
        money(F.col("total_revenue")).alias("total_revenue"),
    ).orderBy("window_start", "order_status")


def run_stream_region_revenue(spark: SparkSession, tables_dir: str, delay_days: int = 90) -> DataFrame:
    sink, ckpt = _work(spark, "region_revenue", tables_dir)
    run_to_sink(region_revenue_stream(spark, table_path(tables_dir, "order_headers"), delay_days), sink, ckpt)
    r = latest_per_key(spark, sink, ["window_start", "region"])
    return r.select(
        "window_start",
        "region",
        F.col("total_orders").cast("long"),
        money(F.col("total_revenue")).alias("total_revenue"),
        F.col("mobile_orders").cast("long"),
    ).orderBy("window_start", "region")


def run_stream_profit_margin(spark: SparkSession, tables_dir: str, delay_days: int = 90) -> DataFrame:
    t = load_tables(spark, tables_dir)
    sink, ckpt = _work(spark, "profit_margin", tables_dir)
    stream = profit_margin_stream(spark, table_path(tables_dir, "order_lines"), t.orders, t.products, delay_days)
    run_to_sink(stream, sink, ckpt)
    r = latest_per_key(spark, sink, ["window_start"])
    return r.select(
        "window_start",
        "window_end",
        F.col("profit_lines").cast("long"),
        money(F.col("line_revenue")).alias("line_revenue"),
        money(F.col("net_profit")).alias("net_profit"),
        pct(F.col("net_profit"), F.col("line_revenue")).alias("profit_margin_percent"),
    ).orderBy("window_start")


def run_stream_return_monitor(spark: SparkSession, tables_dir: str, delay_days: int = 90) -> DataFrame:
    t = load_tables(spark, tables_dir)
    sink, ckpt = _work(spark, "return_monitor", tables_dir)
    run_to_sink(return_monitor_stream(spark, table_path(tables_dir, "order_lines"), t.orders, delay_days), sink, ckpt)
    r = latest_per_key(spark, sink, ["window_start", "return_reason"])
    return r.select(
        "window_start",
        "return_reason",
        F.col("returned_lines").cast("long"),
        F.col("returned_units").cast("long"),
        money(F.col("refund_amount")).alias("refund_amount"),
    ).orderBy("window_start", "return_reason")
