"""Which open orders can ship from the stock on hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souqlens.sources import load_tables


def allocate_open_orders(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Give each product's stock to the lines of orders in processing, oldest order first.

    A line gets the units it needs, or those that are left. What earlier days
    take is summed per product and day first, so a product that is on most open
    orders is not handled line by line in one task. Missing or negative stock
    and unknown products count as 0. ``order_complete`` tells whether all open
    lines of the order get all their units.
    """
    in_processing = F.lower(F.btrim("order_status", F.lit(" \t\r\n"))) == "processing"
    needs = (
        lines.where(F.col("quantity") > 0)
        .select("item_id", "order_id", "product_id", "quantity")
        .join(orders.where(in_processing).select("order_id", "order_date"), "order_id")
    )
    earlier = Window.partitionBy("product_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    stock = products.select("product_id", F.greatest("stock_quantity", F.lit(0)).alias("stock"))
    days = (
        needs.groupBy("product_id", "order_date")
        .agg(F.sum("quantity").alias("units"))
        .withColumn("taken", F.coalesce(F.sum("units").over(earlier), F.lit(0)))
        .join(stock, "product_id", "left")
        .select("product_id", "order_date", (F.coalesce("stock", F.lit(0)) - F.col("taken")).alias("left_that_day"))
    )
    same_day = Window.partitionBy("product_id", "order_date").orderBy("order_id", "item_id")
    before = F.sum("quantity").over(same_day) - F.col("quantity")
    given = F.greatest(F.least(F.col("quantity"), F.col("left_that_day") - before), F.lit(0)).cast("long")
    return (
        needs.join(days, ["product_id", "order_date"])
        .withColumn("allocated_units", given)
        .withColumn("missing_units", F.col("quantity") - F.col("allocated_units"))
        .withColumn("order_complete", F.max("missing_units").over(Window.partitionBy("order_id")) == 0)
        .select("item_id", "order_id", "product_id", "quantity", "allocated_units", "missing_units", "order_complete")
    )


def run_allocate_open_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return allocate_open_orders(t.lines, t.orders, t.products)
