"""Fulfillment and returns: per-order delivery and basket view, return analyses, reconciliation.

Line-level facts are reduced to one row per order (basket summary) or per
report group before they are joined to other tables; the only line-grain
join is lines to order headers on order_id, a key without hot values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souqlens.functions import delivery_speed, mean, money, order_tier, pct
from souqlens.operators.ranking import global_rank_desc, rank_counts_within
from souqlens.plans.common import count_where, delivery_days, exactly
from souqlens.sources import load_tables


def _returned() -> Column:
    return exactly("return_status", "Returned")


def basket_summary(lines: DataFrame) -> DataFrame:
    """Per order: line count, returned lines and its distinct categories in code-point order."""
    cats = F.array_sort(F.collect_set("category"))
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_items"),
        count_where(_returned()).alias("returned_items"),
        F.when(F.size(cats) > 0, F.array_join(cats, ", ")).alias("categories_purchased"),
    )


FULFILLMENT_COLUMNS = [
    "order_id",
    "customer_id",
    "full_name",
    "customer_segment",
    "order_date",
    "order_time",
    "delivery_date",
    "delivery_days",
    "delivery_speed",
    "order_status",
    "payment_method",
    "shipping_provider",
    "subtotal_sar",
    "shipping_cost_sar",
    "tax_sar",
    "total_amount_sar",
    "num_items",
    "line_items",
    "avg_price_per_item",
    "coupon_code",
    "device_type",
    "order_city",
    "order_region",
    "returned_items",
    "categories_purchased",
    "order_tier",
]


def order_fulfillment(orders: DataFrame, shoppers: DataFrame, lines: DataFrame, as_written: bool = False) -> DataFrame:
    """Per order of a known shopper: delivery days and speed, basket summary and value tier.

    ``as_written`` reads a missing delivery as delayed and a negative lead
    time as same day, instead of 'Unknown'. Sorted by order date, then total,
    descending.
    """
    known = orders.join(shoppers.select("customer_id", "full_name", "customer_segment"), "customer_id", "inner")
    j = known.join(basket_summary(lines), "order_id", "left")
    days = delivery_days()
    out = j.select(
        "order_id",
        "customer_id",
        "full_name",
        "customer_segment",
        "order_date",
        "order_time",
        "delivery_date",
        days.alias("delivery_days"),
        delivery_speed(days, as_written=as_written).alias("delivery_speed"),
        "order_status",
        "payment_method",
        "shipping_provider",
        "subtotal_sar",
        "shipping_cost_sar",
        "tax_sar",
        "total_amount_sar",
        "num_items",
        F.coalesce("line_items", F.lit(0)).cast("long").alias("line_items"),
        mean(F.col("total_amount_sar"), F.col("num_items")).alias("avg_price_per_item"),
        "coupon_code",
        "device_type",
        F.col("city").alias("order_city"),
        F.col("region").alias("order_region"),
        F.coalesce("returned_items", F.lit(0)).cast("long").alias("returned_items"),
        "categories_purchased",
        order_tier(F.col("total_amount_sar")).alias("order_tier"),
    )
    return out.orderBy(F.col("order_date").desc(), F.col("total_amount_sar").desc(), "order_id")


def returned_lines(lines: DataFrame, orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Returned lines whose order exists and whose order's customer is a known shopper.

    Adds the order's customer_id and city. Jobs pass lines already filtered
    with ``RetailTables.lines_where`` so the status filter runs before the
    de-duplication shuffle.
    """
    r = lines.where(_returned()).join(orders.select("order_id", "customer_id", "city"), "order_id", "inner")
    return r.join(shoppers.select("customer_id"), "customer_id", "left_semi")


RETURN_KEYS = ["product_id", "product_name", "category", "subcategory", "brand", "return_reason"]

RETURN_COLUMNS = [
    "product_id",
    "product_name",
    "category",
    "subcategory",
    "brand",
    "total_returns",
    "total_returned_units",
    "total_refund_amount",
    "unique_customers_returned",
    "return_reason",
    "returns_by_reason",
    "reason_share_percent",
    "reason_rank_per_product",
    "overall_refund_rank",
]


def return_analysis(lines: DataFrame, orders: DataFrame, shoppers: DataFrame, as_written: bool = False) -> DataFrame:
    """Returns per line product and reason: counts, units, refunds, buyers, reason share and ranks.

    The reason share divides a group's lines by all returned lines of the
    product; ``as_written`` divides the group's count by itself, giving 100.
    The overall refund rank runs over all groups with the parallel ranking.
    """
    g = returned_lines(lines, orders, shoppers).groupBy(*RETURN_KEYS).agg(
        F.count(F.lit(1)).alias("returns"),
        F.sum("quantity").alias("units"),
        F.sum("item_total_sar").alias("refund"),
        F.count_distinct("customer_id").alias("customers"),
    )
    g = rank_counts_within(g, "returns", "product_id", "reason_rank_per_product", "product_returns")
    whole = F.col("returns" if as_written else "product_returns")
    g = g.withColumn("reason_share_percent", pct(F.col("returns"), whole)).drop("product_returns")
    ranked = global_rank_desc(g, "refund", RETURN_KEYS, "overall_refund_rank")
    out = ranked.select(
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "brand",
        F.col("returns").cast("long").alias("total_returns"),
        F.col("units").cast("long").alias("total_returned_units"),
        money(F.col("refund")).alias("total_refund_amount"),
        F.col("customers").cast("long").alias("unique_customers_returned"),
        "return_reason",
        F.col("returns").cast("long").alias("returns_by_reason"),
        "reason_share_percent",
        "reason_rank_per_product",
        "overall_refund_rank",
        "refund",
    )
    return out.orderBy(F.col("refund").desc(), "reason_rank_per_product", *RETURN_KEYS).select(*RETURN_COLUMNS)


def return_reason_summary(lines: DataFrame, orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Returned lines, units and refunds per reason, with each reason's share of all returned lines.

    Free-text reasons make the number of groups grow with the data, so the
    grand total is a scalar subquery rather than a window over all groups.
    """
    kept = returned_lines(lines, orders, shoppers)
    g = kept.groupBy("return_reason").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("quantity").alias("units"),
        F.sum("item_total_sar").alias("refund"),
        F.count_distinct("customer_id").alias("customers"),
    )
    # The total comes from the per-reason rows, so the subquery can reuse their exchange.
    total = g.select(F.sum("n")).scalar()
    return g.select(
        "return_reason",
        F.col("n").cast("long").alias("returned_lines"),
        F.col("units").cast("long").alias("returned_units"),
        money(F.col("refund")).alias("refund_amount"),
        pct(F.col("n"), total).alias("line_share_percent"),
        F.col("customers").cast("long").alias("unique_customers"),
    ).orderBy(F.col("returned_lines").desc(), "return_reason")


def city_return_drivers(lines: DataFrame, orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Return reasons ranked by returned lines within each order city, with the city share."""
    g = returned_lines(lines, orders, shoppers).groupBy("city", "return_reason").agg(
        F.count(F.lit(1)).alias("n"), F.sum("item_total_sar").alias("refund")
    )
    g = rank_counts_within(g, "n", "city", "reason_rank_in_city", "city_returns")
    return g.select(
        "city",
        "return_reason",
        F.col("n").cast("long").alias("returned_lines"),
        money(F.col("refund")).alias("refund_amount"),
        pct(F.col("n"), F.col("city_returns")).alias("city_share_percent"),
        "reason_rank_in_city",
    ).orderBy("city", "reason_rank_in_city", "return_reason")


def return_rate_by_provider_category(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Line return rates per carrier and line category, with the share blamed on late delivery."""
    j = lines.join(orders.select("order_id", "shipping_provider"), "order_id", "inner")
    late = _returned() & exactly("return_reason", "Late Delivery")
    g = j.groupBy("shipping_provider", "category").agg(
        F.count(F.lit(1)).alias("n"), count_where(_returned()).alias("returned"), count_where(late).alias("late")
    )
    return g.select(
        "shipping_provider",
        "category",
        F.col("n").cast("long").alias("total_lines"),
        F.col("returned").cast("long").alias("returned_lines"),
        pct(F.col("returned"), F.col("n")).alias("return_rate_percent"),
        F.col("late").cast("long").alias("late_delivery_returns"),
        pct(F.col("late"), F.col("returned")).alias("late_delivery_share_percent"),
    ).orderBy("shipping_provider", "category")


# Lead-time bands in the order they are reported.
DELIVERY_BANDS = ["Same/Next Day", "Fast (2-3 Days)", "Standard (4-7 Days)", "Delayed (>7 Days)", "Unknown"]


def delivery_delay_returns(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Line return rates per delivery lead-time band, to measure how slow delivery drives returns.

    Lines are first summed per order, so a very large order is one row
    before it meets the headers; lines of unknown orders are dropped. Orders
    without a delivery date, or delivered before they were placed, fall in
    the 'Unknown' band.
    """
    late = _returned() & exactly("return_reason", "Late Delivery")
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"),
        count_where(_returned()).alias("returned"),
        F.sum(F.when(_returned(), F.col("quantity"))).alias("returned_units"),
        count_where(late).alias("late"),
    )
    band = delivery_speed(delivery_days()).alias("delivery_speed")
    banded = per_order.join(orders.select("order_id", band), "order_id", "inner")
    g = banded.groupBy("delivery_speed").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("n").alias("n"),
        F.sum("returned").alias("returned"),
        F.sum("returned_units").alias("returned_units"),
        F.sum("late").alias("late"),
    )
    band_order = F.array_position(F.array(*[F.lit(b) for b in DELIVERY_BANDS]), F.col("delivery_speed"))
    return g.select(
        "delivery_speed",
        F.col("orders").cast("long").alias("orders"),
        F.col("n").cast("long").alias("total_lines"),
        F.col("returned").cast("long").alias("returned_lines"),
        pct(F.col("returned"), F.col("n")).alias("return_rate_percent"),
        F.coalesce("returned_units", F.lit(0)).cast("long").alias("returned_units"),
        F.col("late").cast("long").alias("late_delivery_returns"),
        pct(F.col("late"), F.col("returned")).alias("late_delivery_share_percent"),
    ).orderBy(band_order)


def header_line_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose header subtotal or item count disagrees with the sums of their lines."""
    per_order = lines.groupBy("order_id").agg(
        F.sum("item_total_sar").alias("line_subtotal"),
        F.sum("quantity").alias("line_units"),
        F.count(F.lit(1)).alias("lines"),
    )
    j = orders.select("order_id", "subtotal_sar", "num_items").join(per_order, "order_id", "inner")
    differs = ~F.col("subtotal_sar").eqNullSafe(F.col("line_subtotal")) | ~F.col("num_items").cast("long").eqNullSafe(
        F.col("line_units")
    )
    return (
        j.where(differs)
        .select(
            "order_id",
            "subtotal_sar",
            money(F.col("line_subtotal")).alias("line_subtotal"),
            money(F.col("subtotal_sar") - F.col("line_subtotal")).alias("subtotal_gap"),
            "num_items",
            F.col("line_units").cast("long").alias("line_units"),
            F.col("lines").cast("long").alias("lines"),
        )
        .orderBy("order_id")
    )


def run_order_fulfillment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return order_fulfillment(t.orders, t.shoppers, t.lines)


def run_order_fulfillment_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return order_fulfillment(t.orders, t.shoppers, t.lines, as_written=True)


def run_return_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return return_analysis(t.lines_where(_returned()), t.orders, t.shoppers)


def run_return_analysis_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return return_analysis(t.lines_where(_returned()), t.orders, t.shoppers, as_written=True)


def run_return_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return return_reason_summary(t.lines_where(_returned()), t.orders, t.shoppers)


def run_city_return_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return city_return_drivers(t.lines_where(_returned()), t.orders, t.shoppers)


def run_return_rate_by_provider_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return return_rate_by_provider_category(t.lines, t.orders)


def run_header_line_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return header_line_reconciliation(t.orders, t.lines)


def run_delivery_delay_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return delivery_delay_returns(t.lines, t.orders)
