"""Streaming monitors: final results equal the batch aggregate; restarts neither lose nor repeat rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from souqlens.streaming import monitors, monitors_sql
from tests.oracle import assert_same_rows, duck

CASES = [
    (monitors.run_stream_order_financials, monitors_sql.STREAM_ORDER_FINANCIALS_SQL),
    (monitors.run_stream_order_status_counts, monitors_sql.STREAM_ORDER_STATUS_COUNTS_SQL),
    (monitors.run_stream_region_revenue, monitors_sql.STREAM_REGION_REVENUE_SQL),
    (monitors.run_stream_profit_margin, monitors_sql.STREAM_PROFIT_MARGIN_SQL),
    (monitors.run_stream_return_monitor, monitors_sql.STREAM_RETURN_MONITOR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_batch(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_order_financials_restart_resumes_without_double_counting(spark, sf0001, scratch):
    src = f"{scratch}/arrivals"
    df = spark.read.parquet(f"{sf0001}/order_headers.parquet")
    # Split the real headers into three arrival files in loaded_at order.
    parts = df.withColumn("_k", F.ntile(3).over(Window.orderBy("loaded_at")))
    for i in (1, 2):
        parts.where(F.col("_k") == i).drop("_k").coalesce(1).write.parquet(f"{src}/part{i}")
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    stream = monitors.order_financials_stream(spark, f"{src}/*", max_files=1)
    monitors.run_to_sink(stream, sink, ckpt)
    # A repeated order id arriving again later must count once.
    parts.where(F.col("_k") == 3).drop("_k").unionByName(df.limit(5)).coalesce(1).write.parquet(f"{src}/part3")
    stream = monitors.order_financials_stream(spark, f"{src}/*", max_files=1)
    monitors.run_to_sink(stream, sink, ckpt)
    got = monitors.latest_per_key(spark, sink, ["window_start"])
    want = df.groupBy(F.timestamp_seconds(F.unix_date("order_date").cast("long") * 86400).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount_sar").alias("rev")
    )
    diff = got.join(want, "window_start", "full").where(
        ~(F.col("n") == F.col("total_orders")) | ~(F.col("rev") == F.col("total_revenue")) | F.col("n").isNull()
        | F.col("total_orders").isNull()
    )
    assert diff.count() == 0


def test_profit_margin_job_resumes_where_it_stopped(spark, sf0001, scratch):
    # Lines loaded before 2023 arrive before the job stops, the others after; the other tables stay as they are.
    for name in ("shoppers", "products", "order_headers"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    lines = spark.read.parquet(f"{sf0001}/order_lines.parquet")
    early = F.col("loaded_at") < "2023-01-01"
    lines.where(early).write.parquet(f"{scratch}/order_lines.parquet")
    first = monitors.run_stream_profit_margin(spark, scratch).agg(F.sum("profit_lines")).first()[0]
    lines.where(~early).write.mode("append").parquet(f"{scratch}/order_lines.parquet")
    got = monitors.run_stream_profit_margin(spark, scratch)
    assert 0 < first < got.agg(F.sum("profit_lines")).first()[0]
    assert_same_rows(got, duck(sf0001), monitors_sql.STREAM_PROFIT_MARGIN_SQL)
