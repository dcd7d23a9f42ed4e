"""Time from delivery to return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souqlens.functions import mean
from souqlens.sources import load_tables, read_history


def return_timing(returns: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Days from delivery to a line's first returned parcel, per category and return reason.

    Lines that came back before their delivery only count in before_delivery.
    Median and 90th percentile are exact: they are read off running counts of
    lines per number of days, so no task holds the lines of a category.
    """
    first = returns.groupBy("item_id").agg(F.min("return_date").alias("return_date"))
    delivered = orders.where(F.col("delivery_date").isNotNull()).select("order_id", "delivery_date")
    per_day = (
        lines.select("item_id", "order_id", "category", "return_reason")
        .join(first, "item_id")
        .join(delivered, "order_id")
        .groupBy("category", "return_reason", F.datediff("return_date", "delivery_date").alias("days"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    kept = F.when(F.col("days") >= 0, F.col("n")).otherwise(0)
    group = Window.partitionBy("category", "return_reason")
    counted = per_day.withColumns({"upto": F.sum(kept).over(group.orderBy("days")), "total": F.sum(kept).over(group)})
    first_day = lambda reached: F.min(F.when((F.col("days") >= 0) & reached, F.col("days")))
    upto, total = F.col("upto"), F.col("total")
    return (
        counted.groupBy("category", "return_reason")
        .agg(
            F.sum("n").alias("returned_lines"),
            F.sum(F.when(F.col("days") < 0, F.col("n")).otherwise(0)).alias("before_delivery"),
            mean(F.sum(F.when(F.col("days") >= 0, F.col("days") * F.col("n"))), F.sum(kept)).alias("mean_days"),
            ((first_day(upto * 2 >= total) + first_day(upto * 2 > total)) / 2).alias("median_days"),
            first_day(upto * 10 >= total * 9).cast("int").alias("p90_days"),
        )
        .orderBy("category", "return_reason")
    )


def run_return_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return return_timing(read_history(spark, tables_dir, "line_returns"), t.lines, t.orders)
