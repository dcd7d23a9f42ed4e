"""Headline dashboard tables that combine order headers and order lines.

Header and line measures are aggregated separately and meet as scalar
subqueries, so header amounts never repeat once per line and no join
multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqlens.functions import money, pct
from souqlens.sources import load_tables


def profit_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: revenue and net profit of lines whose order and product exist and whose
    quantity, line total and catalog cost are all present."""
    usable = lines.where(F.col("quantity").isNotNull() & F.col("item_total_sar").isNotNull()).join(
        orders.select("order_id"), "order_id", "left_semi"
    )
    per_product = usable.groupBy("product_id").agg(
        F.sum("item_total_sar").alias("revenue"), F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("n")
    )
    costed = per_product.join(
        products.where(F.col("cost_price_sar").isNotNull()).select("product_id", "cost_price_sar"), "product_id"
    )
    return costed.select(
        "product_id", "n", "revenue", (F.col("revenue") - F.col("units") * F.col("cost_price_sar")).alias("profit")
    )


def financial_kpis(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row: orders, revenue, subtotal, tax, shipping, line revenue, net profit and margin."""
    pl = profit_lines(lines, orders, products).agg(F.sum("revenue").alias("r"), F.sum("profit").alias("p"))
    line_revenue = pl.select("r").scalar()
    net_profit = pl.select("p").scalar()
    return orders.agg(
        F.count(F.lit(1)).cast("long").alias("total_orders"),
        money(F.sum("total_amount_sar")).alias("total_revenue"),
        money(F.sum("subtotal_sar")).alias("subtotal"),
        money(F.sum("tax_sar")).alias("total_tax"),
        money(F.sum("shipping_cost_sar")).alias("total_shipping"),
    ).select(
        "*",
        money(line_revenue).alias("line_revenue"),
        money(net_profit).alias("net_profit"),
        pct(net_profit, line_revenue).alias("profit_margin_percent"),
    )


def run_financial_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return financial_kpis(t.orders, t.lines, t.products)
