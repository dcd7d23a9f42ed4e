"""The reusable parts of the reports, each runnable on its own over the retail tables.

These are the intermediate results the reports are composed of: customer
activity and RFM scores, product profit and returns, monthly order measures
and growth, basket summaries, line and order KPIs for any grouping, shares of
a parent group, lifespan, cadence and lifetime value, returned lines and
reason statistics, basket pairs and association measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souqlens.functions import (
    association_strength,
    clv_tier,
    delivery_speed,
    engagement_status,
    growth_pct,
    mean,
    money,
    order_tier,
    pct,
    product_status,
    rfm_category,
    stock_status,
)
from souqlens.operators.baskets import baskets, pair_counts, pair_metrics
from souqlens.plans import customers, fulfillment, products, sales
from souqlens.plans.common import AsOf, as_of_column, delivery_days, exactly
from souqlens.sources import load_tables


def yoy_growth(df: DataFrame, year: str, period: str | None, measures: Sequence[str]) -> DataFrame:
    """Add ``<measure>_growth_percent`` against the same period of the previous year."""
    keyed = df.withColumn("_period", F.col(period) if period else F.lit(1))
    w = Window.partitionBy("_period").orderBy(year)
    prev_year = F.lag(year).over(w)
    for m in measures:
        prev = F.when(prev_year == F.col(year) - 1, F.lag(m).over(w))
        keyed = keyed.withColumn(f"{m}_growth_percent", growth_pct(F.col(m), prev))
    return keyed.drop("_period")


def share_of_parent(df: DataFrame, parent: Sequence[str], measure: str, name: str | None = None) -> DataFrame:
    """Add the percentage of ``measure`` in the total of its ``parent`` group (rows with a NULL parent dropped)."""
    kept = df.where(F.col(parent[0]).isNotNull()) if parent else df
    total = F.sum(measure).over(Window.partitionBy(*parent))
    return kept.withColumn(name or f"{measure}_share_percent", pct(F.col(measure), total))


def line_kpis(lines: DataFrame, orders: DataFrame, by: Sequence[str]) -> DataFrame:
    """Line-level KPIs for any line or order columns: orders, units, revenue, means and returns."""
    j = lines.join(orders.select("order_id", "customer_id", "device_type", "coupon_code"), "order_id", "inner")
    g = j.groupBy(*by).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum("item_total_sar").alias("revenue"),
        F.sum("unit_price_sar").alias("price_sum"),
        F.count("unit_price_sar").alias("price_n"),
        F.sum("discount_pct").alias("discount_sum"),
        F.count("discount_pct").alias("discount_n"),
        F.sum(F.when(exactly("return_status", "Returned"), F.col("quantity")).otherwise(0)).alias("returned_units"),
        F.count_distinct("customer_id").alias("buyers"),
    )
    return g.select(
        *by,
        F.col("orders").cast("long"),
        F.col("units").cast("long"),
        money(F.col("revenue")).alias("revenue"),
        mean(F.col("price_sum"), F.col("price_n")).alias("avg_unit_price"),
        mean(F.col("discount_sum"), F.col("discount_n")).alias("avg_discount"),
        F.col("returned_units").cast("long"),
        pct(F.col("returned_units"), F.col("units")).alias("return_rate_percent"),
        F.col("buyers").cast("long"),
    )


def return_reason_stats(returned: DataFrame, by: Sequence[str]) -> DataFrame:
    """Returned lines, units, refund and distinct customers per group of returned lines."""
    g = returned.groupBy(*by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("item_total_sar").alias("refund"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return g.select(
        *by,
        F.col("lines").cast("long"),
        F.col("units").cast("long"),
        money(F.col("refund")).alias("refund_amount"),
        F.col("customers").cast("long"),
    )


def _tables(spark: SparkSession, tables_dir: str):
    return load_tables(spark, tables_dir)


def run_customer_activity(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    t = _tables(spark, tables_dir)
    act = customers.customer_activity(t.shoppers, t.orders, as_of_column(t.orders, as_of))
    return act.drop("last_order_date", "registration_date", "first_order_date", "priced_orders", "total_items")


def run_rfm_scores(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    t = _tables(spark, tables_dir)
    act = customers.customer_activity(t.shoppers, t.orders, as_of_column(t.orders, as_of))
    return customers.rfm_scores(act).select("customer_id", "r_score", "f_score", "m_score", "rfm_score")


def run_rfm_category(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    scores = run_rfm_scores(spark, tables_dir, as_of)
    return scores.select(
        "customer_id", "r_score", "f_score", "m_score",
        rfm_category(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("customer_category"),
    )


def run_product_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _tables(spark, tables_dir).products
    return p.select(
        "product_id", "unit_price_sar", "cost_price_sar",
        pct(F.col("unit_price_sar") - F.col("cost_price_sar"), F.col("cost_price_sar")).alias("margin_percent"),
    )


def run_stock_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _tables(spark, tables_dir).products
    return p.select(
        "product_id", "stock_quantity", "reorder_level",
        stock_status(F.col("stock_quantity"), F.col("reorder_level")).alias("stock_status"),
    )


def run_product_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    pp = products.run_product_performance(spark, tables_dir)
    return pp.select("product_id", "times_ordered", "total_units_sold", "total_revenue", "total_cost", "total_profit",
                     "avg_discount_given")


def run_product_return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    pp = products.run_product_performance(spark, tables_dir)
    return pp.select("product_id", "total_units_sold", "returned_units", "return_orders", "return_rate_percent")


def run_product_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    s = products.product_sales(t.lines)
    j = t.products.select("product_id", "cost_price_sar").join(s, "product_id", "left")
    profit = F.col("revenue") - F.col("cost_price_sar") * F.col("units")
    times = F.coalesce("times_ordered", F.lit(0))
    return j.select("product_id", money(profit).alias("total_profit"), times.cast("long").alias("times_ordered"),
                    product_status(profit, times).alias("product_status"))


def run_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = sales.run_monthly_sales_yoy(spark, tables_dir)
    return m.drop("yoy_revenue_growth_percent", "yoy_orders_growth_percent")


def run_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _tables(spark, tables_dir).orders
    k = o.groupBy(F.year("order_date").alias("sales_year"), F.month("order_date").alias("sales_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount_sar").alias("revenue")
    )
    g = yoy_growth(k, "sales_year", "sales_month", ["orders", "revenue"])
    return g.select("sales_year", "sales_month", F.col("orders").cast("long"), money(F.col("revenue")).alias("revenue"),
                    "orders_growth_percent", "revenue_growth_percent")


def run_basket_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fulfillment.basket_summary(_tables(spark, tables_dir).lines).select(
        "order_id", F.col("line_items").cast("long"), F.col("returned_items").cast("long"), "categories_purchased"
    )


def run_delivery_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _tables(spark, tables_dir).orders
    d = delivery_days()
    return o.select("order_id", d.alias("delivery_days"), delivery_speed(d).alias("delivery_speed"))


def run_order_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _tables(spark, tables_dir).orders
    return o.select("order_id", "total_amount_sar", order_tier(F.col("total_amount_sar")).alias("order_tier"))


def run_line_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return line_kpis(t.lines, t.orders, ["category"])


def run_share_of_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _tables(spark, tables_dir).orders
    k = o.groupBy("region", "city").agg(F.sum("total_amount_sar").alias("revenue"))
    s = share_of_parent(k, ["region"], "revenue", "city_share_in_region_percent")
    return s.select("region", "city", money(F.col("revenue")).alias("revenue"), "city_share_in_region_percent")


def run_customer_lifespan(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    life = customers.customer_lifespan(t.shoppers, t.orders)
    return life.select(
        "customer_id", "first_order_date", "last_order_date", F.col("frequency").cast("long").alias("total_orders"),
        money(F.col("monetary")).alias("total_spent"), "customer_lifespan_days",
        F.datediff("last_order_date", "registration_date").alias("days_since_registration"),
    )


def run_purchase_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    c = customers.purchase_cadence(customers.customer_lifespan(t.shoppers, t.orders))
    return c.select("customer_id", "customer_lifespan_days", "purchase_frequency_per_month", "avg_days_between_orders")


def run_annual_clv(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    c = customers.purchase_cadence(customers.customer_lifespan(t.shoppers, t.orders))
    return c.select("customer_id", "estimated_annual_clv")


def run_clv_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    life = customers.customer_lifespan(t.shoppers, t.orders)
    return life.select("customer_id", money(F.col("monetary")).alias("total_spent"),
                       F.col("frequency").cast("long").alias("total_orders"),
                       clv_tier(F.col("monetary"), F.col("frequency")).alias("clv_tier"))


def run_engagement_status(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    t = _tables(spark, tables_dir)
    life = customers.customer_lifespan(t.shoppers, t.orders)
    idle = F.datediff(as_of_column(t.orders, as_of), F.col("last_order_date"))
    return life.select("customer_id", "last_order_date", idle.alias("days_idle"),
                       engagement_status(idle).alias("engagement_status"))


def run_order_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    k = sales.order_kpis(_tables(spark, tables_dir).orders, ["region"])
    return k.select(
        "region", F.col("orders").cast("long"), F.col("buyers").cast("long"), money(F.col("revenue")).alias("revenue"),
        mean(F.col("revenue"), F.col("priced")).alias("avg_order_value"), money(F.col("shipping")).alias("shipping"),
        money(F.col("tax")).alias("tax"), F.col("items").cast("long"),
        mean(F.col("days_sum"), F.col("days_n"), 1).alias("avg_delivery_days"),
        F.col("delivered").cast("long"), F.col("cancelled").cast("long"), F.col("returned").cast("long"),
    )


def run_returned_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    r = fulfillment.returned_lines(t.lines_where(exactly("return_status", "Returned")), t.orders, t.shoppers)
    return r.select("item_id", "order_id", "customer_id", "city", "product_id", "category", "quantity",
                    "item_total_sar", "return_reason")


def run_return_reason_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    r = fulfillment.returned_lines(t.lines_where(exactly("return_status", "Returned")), t.orders, t.shoppers)
    return return_reason_stats(r, ["return_reason"])


def run_basket_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = pair_counts(baskets(_tables(spark, tables_dir).raw_lines, "category"))
    return p.select(F.col("a").alias("category_a"), F.col("b").alias("category_b"),
                    F.col("both").cast("long").alias("orders_with_both"))


def run_association_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = pair_metrics(_tables(spark, tables_dir).raw_lines, "category")
    return m.select(
        F.col("a").alias("category_a"), F.col("b").alias("category_b"), F.col("both").cast("long").alias("orders_with_both"),
        "confidence_a_to_b_percent", "confidence_b_to_a_percent", "jaccard_percent", "lift",
        association_strength(F.col("both"), F.col("confidence_a_to_b_percent")).alias("association_strength"),
    )


__all__ = ["line_kpis", "return_reason_stats", "share_of_parent", "yoy_growth"]
