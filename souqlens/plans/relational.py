"""Small questions over the retail tables that pin the semantics of each relational construct
the reports rely on: scans, projections, filters, joins, aggregates, windows, sorts and scalar
functions. Each reads whole tables; their SQL restatements live in ``relational_sql``.

Windows here run per customer-free key or over aggregated rows of fixed domains; group sizes
on every row are computed as an aggregate joined back, which keeps a large group out of a
single task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souqlens.functions import int_div, mean, money, order_tier, pct, truncated_mean
from souqlens.operators.baskets import baskets, pair_counts
from souqlens.operators.ranking import global_ntile, global_rank_desc
from souqlens.plans.common import AsOf, as_of_column, count_where, delivery_days, exactly
from souqlens.plans.quality import fresh_output_dir
from souqlens.plans.sales import monthly_sales_yoy, order_kpis
from souqlens.sources import load_tables, read_table, table_path
from souqlens.sources.sinks import publish_report


def _t(spark: SparkSession, tables_dir: str):
    return load_tables(spark, tables_dir)


# Scans and sinks


def run_scan_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "shoppers"), "shoppers")


def run_scan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "order_headers"), "order_headers")


def run_scan_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "order_lines"), "order_lines")


def run_scan_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "products"), "products")


def run_publish_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly sales written partitioned by year and read back."""
    path = f"{out_dir or fresh_output_dir(spark, 'publish_report')}/monthly_sales_yoy"
    back = publish_report(monthly_sales_yoy(_t(spark, tables_dir).orders), path, ["sales_year"])
    return back.select(*[c for c in back.columns if c != "sales_year"], "sales_year")


# Projections, filters and predicates


def run_project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir).orders
    return o.select(
        "order_id",
        F.col("city").alias("order_city"),
        F.col("region").alias("order_region"),
        delivery_days().alias("delivery_days"),
        (F.col("total_amount_sar") - F.col("tax_sar")).alias("total_before_tax"),
    )


def run_filter_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return t.lines_where(exactly("return_status", "Returned")).select("item_id", "order_id", "product_id", "quantity")


def run_case_when(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir).orders
    premium_only = F.when(F.col("total_amount_sar") >= 1000, "Premium")
    return o.select("order_id", order_tier(F.col("total_amount_sar")).alias("order_tier"), premium_only.alias("premium_flag"))


def run_compare_and(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir).orders
    return o.where((F.col("total_amount_sar") >= 500) & (F.col("num_items") >= 5)).select(
        "order_id", "total_amount_sar", "num_items"
    )


def run_is_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir).orders
    return o.where(F.col("coupon_code").isNotNull()).select("order_id", "coupon_code")


# Joins


def run_join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return t.orders.select("order_id", "customer_id").join(t.shoppers.select("customer_id", "full_name"), "customer_id")


def run_join_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    per = t.orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    return t.shoppers.select("customer_id").join(per, "customer_id", "left").select(
        "customer_id", F.coalesce("n", F.lit(0)).cast("long").alias("orders")
    )


def run_join_three_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    o = t.orders.select("order_id", "customer_id")
    j = t.lines.select("item_id", "order_id").join(o, "order_id").join(
        t.shoppers.select("customer_id", "customer_segment"), "customer_id"
    )
    return j.select("item_id", "order_id", "customer_id", "customer_segment")


def run_join_group_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir).orders.where(F.col("region").isNotNull())
    city = o.groupBy("region", "city").agg(F.sum("total_amount_sar").alias("revenue"))
    return city.select(
        "region", "city", money(F.col("revenue")).alias("revenue"),
        money(F.sum("revenue").over(Window.partitionBy("region"))).alias("region_revenue"),
    )


def run_join_many_to_many(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a join of orders to shoppers on city would produce per city, without building them."""
    t = _t(spark, tables_dir)
    per_city = t.orders.groupBy("city").agg(F.count(F.lit(1)).alias("orders"))
    residents = t.shoppers.where(F.col("city").isNotNull()).groupBy(F.col("city").alias("rc")).agg(
        F.count(F.lit(1)).alias("residents")
    )
    j = per_city.join(residents, per_city["city"] == residents["rc"], "left")
    r = F.coalesce("residents", F.lit(0))
    return j.select(
        "city", F.col("orders").cast("long"), r.cast("long").alias("residents"),
        (F.col("orders") * F.greatest(r, F.lit(1))).cast("long").alias("joined_rows"),
    )


def run_join_self_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = pair_counts(baskets(_t(spark, tables_dir).raw_lines, "category"))
    return p.select(F.col("a").alias("category_a"), F.col("b").alias("category_b"), F.col("both").cast("long").alias("orders"))


# Aggregates


def run_group_by_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir).orders
    return o.groupBy("region", "city", "order_status").agg(F.count(F.lit(1)).cast("long").alias("orders"))


def run_group_by_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir).orders
    return o.groupBy(F.year("order_date").alias("sales_year"), F.month("order_date").alias("sales_month")).agg(
        F.count(F.lit(1)).cast("long").alias("orders")
    )


def run_agg_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return t.lines.groupBy("product_id").agg(
        money(F.sum("item_total_sar")).alias("revenue"), F.sum("quantity").cast("long").alias("units")
    )


def run_agg_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir).orders
    return o.groupBy("region").agg(mean(F.sum("total_amount_sar"), F.count("total_amount_sar")).alias("avg_order_value"))


def run_agg_avg_integer(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir).orders
    d = delivery_days()
    return o.groupBy("region").agg(
        truncated_mean(F.sum(d), F.count(d)).alias("avg_delivery_days_truncated"),
        mean(F.sum(d), F.count(d), 1).alias("avg_delivery_days"),
    )


def run_agg_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir).orders
    return o.groupBy("region").agg(
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
        F.min("num_items").alias("min_items"), F.max("num_items").alias("max_items"),
    )


def run_agg_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir).orders
    return o.groupBy("region").agg(
        F.count(F.lit(1)).cast("long").alias("orders"), F.count("delivery_date").cast("long").alias("delivered_dates")
    )


def run_agg_count_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir).orders
    return o.groupBy("region").agg(
        F.count_distinct("customer_id").cast("long").alias("buyers"),
        F.count_distinct("coupon_code").cast("long").alias("coupon_codes"),
    )


def run_agg_sum_if(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir).orders
    cc = F.sum(F.when(exactly("payment_method", "Credit Card"), F.col("total_amount_sar")).otherwise(0))
    return o.groupBy("region").agg(money(cc).alias("credit_card_revenue"))


def run_agg_count_if(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return t.lines.groupBy("product_id").agg(
        count_where(exactly("return_status", "Returned")).cast("long").alias("returned_lines")
    )


def run_agg_count_distinct_if(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    j = t.lines.select("order_id", "category").join(t.orders.select("order_id", "device_type"), "order_id")
    return j.groupBy("category").agg(
        F.count_distinct(F.when(exactly("device_type", "Mobile"), F.col("order_id"))).cast("long").alias("mobile_orders")
    )


def run_agg_string_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    cats = F.array_sort(F.collect_set("category"))
    return t.raw_lines.groupBy("order_id").agg(F.when(F.size(cats) > 0, F.array_join(cats, ", ")).alias("categories"))


def run_agg_two_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir).orders
    city = o.groupBy("region", "city").agg(F.sum("total_amount_sar").alias("revenue"), F.count(F.lit(1)).alias("n"))
    return city.groupBy("region").agg(
        money(F.sum("revenue")).alias("region_revenue"), F.sum("n").cast("long").alias("region_orders")
    )


# Windows


def run_window_ntile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    spend = t.orders.groupBy("customer_id").agg(F.sum("total_amount_sar").alias("monetary"))
    s = t.shoppers.select("customer_id").join(spend, "customer_id", "left")
    order = [F.col("monetary").asc_nulls_first(), F.col("customer_id")]
    return global_ntile(s, 5, order, "m_score").select("customer_id", money(F.col("monetary")).alias("monetary"), "m_score")


def run_window_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir).orders
    m = o.groupBy(F.year("order_date").alias("y"), F.month("order_date").alias("m")).agg(
        F.sum("total_amount_sar").alias("revenue")
    )
    w = Window.partitionBy("m").orderBy("y")
    return m.select(
        F.col("y").alias("sales_year"), F.col("m").alias("sales_month"), money(F.col("revenue")).alias("revenue"),
        money(F.lag("revenue").over(w)).alias("previous_year_revenue"),
    )


def run_window_rank_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    g = t.lines.where(F.col("category").isNotNull()).groupBy("category", "subcategory").agg(
        F.sum("item_total_sar").alias("revenue")
    )
    return g.select(
        "category", "subcategory", money(F.col("revenue")).alias("revenue"),
        F.rank().over(Window.partitionBy("category").orderBy(F.col("revenue").desc())).cast("int").alias("rank"),
    )


def run_window_rank_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    g = t.lines.groupBy("product_id").agg(F.sum("item_total_sar").alias("revenue"))
    r = global_rank_desc(g, "revenue", ["product_id"], "revenue_rank")
    return r.select("product_id", money(F.col("revenue")).alias("revenue"), "revenue_rank")


def run_window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    oc = t.raw_lines.where(F.col("category").isNotNull()).select("order_id", "category").distinct()
    sizes = oc.groupBy("category").agg(F.count(F.lit(1)).alias("orders_with_category"))
    return oc.join(sizes, "category").select(
        "order_id", "category", F.col("orders_with_category").cast("long")
    )


# Sorts


def run_sort_single_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir).orders
    spend = o.groupBy("customer_id").agg(F.sum("total_amount_sar").alias("spent"))
    return spend.orderBy(F.col("spent").desc(), "customer_id").select("customer_id", money(F.col("spent")).alias("spent"))


def run_sort_multi_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir).orders
    return o.select("order_id", "order_date", "total_amount_sar").orderBy(
        F.col("order_date").desc(), F.col("total_amount_sar").desc(), "order_id"
    )


def run_sort_hidden_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir).orders
    k = order_kpis(o, [F.year("order_date").alias("y"), F.month("order_date").alias("m")])
    named = k.select(
        F.col("y").alias("sales_year"),
        F.date_format(F.make_date("y", "m", F.lit(1)), "MMMM").alias("month_name"),
        F.col("orders").cast("long").alias("orders"),
        "m",
    )
    return named.orderBy("sales_year", "m").drop("m")


# Scalar functions


def run_date_diff_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir).orders
    return o.select("order_id", F.datediff("delivery_date", "order_date").alias("delivery_days"))


def run_date_as_of(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    o = _t(spark, tables_dir).orders
    d = as_of_column(o, as_of)
    return o.select("order_id", d.alias("as_of"), F.datediff(d, F.col("order_date")).alias("days_since_order"))


def run_date_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir).orders
    return o.select("order_id", F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))


def run_date_month_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir).orders
    return o.select("order_id", F.date_format("order_date", "MMMM").alias("month_name"))


def run_math_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir).orders
    return o.select(
        "order_id",
        mean(F.col("total_amount_sar"), F.col("num_items"), 2).alias("price_per_item_2"),
        mean(F.col("total_amount_sar"), F.col("num_items"), 1).alias("price_per_item_1"),
    )


def run_math_safe_divide(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir).orders
    return o.select("order_id", pct(F.col("tax_sar"), F.col("subtotal_sar")).alias("tax_percent"))


def run_math_arithmetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir).orders
    parts = F.col("subtotal_sar") + F.col("shipping_cost_sar") + F.col("tax_sar")
    return o.select(
        "order_id", parts.alias("parts_total"), (F.col("total_amount_sar") - parts).alias("total_gap"),
        (F.col("num_items") * F.lit(Decimal("1.5"))).alias("items_times_1_5"),
    )


def run_math_integer_divide(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir).orders
    return o.select("order_id", int_div(F.col("num_items") - 10, F.lit(4)).alias("items_minus_10_div_4"))
