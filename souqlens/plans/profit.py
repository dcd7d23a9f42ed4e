"""Line-level profit: the fact table behind the dashboards, profit at the cost of the day, and list prices.

Lines are reduced to the grain at which a price or cost is looked up before
they meet it, so a product that is on a large part of all lines joins with one
row per day or month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souqlens.functions import int_div, money, pct, round_ratio
from souqlens.sources import load_tables, read_history
from souqlens.sources.published import current_set, job_dir, new_set

CENTS = "decimal(38,0)"


def split_by_weight(rows: DataFrame, amount: str, weight: str, group: str, key: str, name: str) -> DataFrame:
    """Add ``name``: the part of ``amount``, one value per ``group``, that falls to each row by ``weight``.

    Parts are exact to the cent and add up to the amount (largest remainder):
    each is rounded down, and the missing cents go one each to the rows with the
    largest cut-off parts, ties to the smallest ``key``. Null weights count as 0;
    if the weights sum to 0, all rows weigh the same.
    """
    whole = Window.partitionBy(group)
    cents = lambda c: (F.coalesce(F.col(c), F.lit(0)) * 100).cast(CENTS)
    total = F.sum(cents(weight)).over(whole)
    rows = rows.withColumn("_total", F.when(total == 0, F.count(F.lit(1)).over(whole)).otherwise(total).cast(CENTS))
    own = F.when(total == 0, F.lit(1)).otherwise(cents(weight))
    # Both signs turn together, so that the divisor is positive and the rest never negative.
    sign = F.when(F.col("_total") < 0, -1).otherwise(1)
    product = (cents(amount) * (own * sign).cast("decimal(19,0)")).cast(CENTS)
    rows = rows.withColumns({"_product": product, "_total": F.abs("_total")})
    rows = rows.withColumn("_rest", F.pmod("_product", "_total").cast(CENTS))
    rows = rows.withColumn("_part", int_div(F.col("_product") - F.col("_rest"), F.col("_total")).cast(CENTS))
    place = F.row_number().over(whole.orderBy(F.desc("_rest"), key))
    extra = F.when(place <= cents(amount) - F.sum("_part").over(whole), 1).otherwise(0)
    part = ((F.col("_part") + extra).cast("decimal(20,0)") * F.lit(0.01).cast("decimal(3,2)")).cast("decimal(18,2)")
    return rows.withColumn(name, part).drop("_total", "_product", "_rest", "_part")


def sales_fact_lines(lines: DataFrame, orders: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order line of a known order, with its customer, net profit and share of shipping and tax.

    The shares of an order's lines add up exactly to the header's amounts.
    """
    headers = orders.select("order_id", "order_date", "customer_id", "shipping_cost_sar", "tax_sar")
    rows = lines.select("item_id", "order_id", "product_id", "category", "quantity", "item_total_sar").join(headers, "order_id")
    rows = split_by_weight(rows, "shipping_cost_sar", "item_total_sar", "order_id", "item_id", "shipping_share")
    rows = split_by_weight(rows, "tax_sar", "item_total_sar", "order_id", "item_id", "tax_share")
    return (
        rows.join(products.select("product_id", "cost_price_sar"), "product_id", "left")
        .join(shoppers.select("customer_id", "customer_segment"), "customer_id", "left")
        .select(
            "item_id",
            "order_id",
            "order_date",
            "customer_id",
            "customer_segment",
            "product_id",
            "category",
            "quantity",
            "item_total_sar",
            "shipping_share",
            "tax_share",
            money(F.col("item_total_sar") - F.col("quantity") * F.col("cost_price_sar")).alias("net_profit"),
        )
    )


def _costs_in_force(costs: DataFrame) -> DataFrame:
    """Per product: its costs by first day as a sorted list; the latest entry of a day counts."""
    latest = costs.groupBy("product_id", "valid_from").agg(F.max_by("cost_price_sar", "cost_id").alias("cost"))
    return latest.groupBy("product_id").agg(F.array_sort(F.collect_list(F.struct("valid_from", "cost"))).alias("_costs"))


def with_sale_cost(sold: DataFrame, costs: DataFrame) -> DataFrame:
    """Add ``cost``, the unit cost of ``product_id`` in force on ``order_date``; null if none was known."""
    before = F.filter("_costs", lambda c: c["valid_from"] <= F.col("order_date"))
    priced = sold.join(_costs_in_force(costs), "product_id", "left")
    return priced.withColumn("cost", F.try_element_at(before, F.lit(-1))["cost"]).drop("_costs")


def _by_month(rows: DataFrame, *measures: Column) -> DataFrame:
    by = [F.year("order_date").alias("sales_year"), F.month("order_date").alias("sales_month"), "category"]
    return rows.groupBy(*by).agg(*measures)


def profit_at_sale_cost(lines: DataFrame, orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Monthly net profit and margin per category from the unit cost in force on the order date.

    A line without an entry on or before its date, or whose entry has no cost,
    has no sale cost: it counts in total_lines only.
    """
    full = F.col("quantity").isNotNull() & F.col("item_total_sar").isNotNull()
    sold = (
        lines.join(orders.select("order_id", "order_date"), "order_id")
        .groupBy("product_id", "order_date", "category")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(full).alias("full_lines"),
            F.sum(F.when(full, F.col("item_total_sar"))).alias("revenue"),
            F.sum(F.when(full, F.col("quantity"))).alias("units"),
        )
    )
    sold = with_sale_cost(sold, costs)
    costed = lambda c: F.when(F.col("cost").isNotNull(), c)
    result = _by_month(
        sold,
        F.sum("lines").alias("total_lines"),
        F.sum(F.coalesce(costed(F.col("full_lines")), F.lit(0))).alias("costed_lines"),
        money(F.sum(costed(F.col("revenue")))).alias("line_revenue"),
        money(F.sum(costed(F.col("revenue") - F.col("units") * F.col("cost")))).alias("net_profit"),
    )
    return result.withColumn("profit_margin_percent", pct(F.col("net_profit"), F.col("line_revenue"))).orderBy("sales_year", "sales_month", "category")


def _counted_sales(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines with a quantity and a total, of orders that were not cancelled, with their order date."""
    status = F.lower(F.btrim("order_status", F.lit(" \t\r\n")))
    placed = orders.where(F.coalesce(status != "cancelled", F.lit(True))).select("order_id", "order_date")
    return lines.where(F.col("quantity").isNotNull() & F.col("item_total_sar").isNotNull()).join(placed, "order_id")


def _unit_cost() -> Column:
    """The unit cost on the order date, else today's catalog cost, else nothing."""
    return F.coalesce("cost", "cost_price_sar", F.lit(0))


def monthly_income_statement(lines: DataFrame, orders: DataFrame, products: DataFrame, costs: DataFrame, returns: DataFrame) -> DataFrame:
    """Sales in the month they were ordered, refunds in the month the goods came back, and the profit left.

    Cancelled orders do not count. A line costs its unit cost on the order date,
    else today's catalog cost, else nothing. A returned line is reversed as a
    whole in the month of its first parcel.
    """
    back = returns.groupBy("item_id").agg(F.trunc(F.min("return_date"), "month").alias("back"))
    sold = (
        _counted_sales(lines, orders)
        .join(back, "item_id", "left")
        .groupBy("product_id", "order_date", "back")
        .agg(F.sum(F.col("quantity") * F.col("unit_price_sar")).alias("gross"), F.sum("item_total_sar").alias("paid"), F.sum("quantity").alias("units"))
    )
    sold = with_sale_cost(sold, costs).join(products.select("product_id", "cost_price_sar"), "product_id", "left")
    cost = F.col("units") * _unit_cost()
    sale = F.struct(F.trunc("order_date", "month").alias("month"), F.lit(1).alias("sale"), F.lit(0).alias("reversal"))
    reversal = F.struct(F.col("back").alias("month"), F.lit(0).alias("sale"), F.lit(1).alias("reversal"))
    booked = sold.withColumn("cost", cost).select("gross", "paid", "cost", F.explode(F.array(sale, reversal)).alias("b")).where(F.col("b.month").isNotNull())
    total = lambda measure, side: money(F.sum(F.col(measure) * F.col(f"b.{side}")))
    months = booked.groupBy(F.col("b.month").alias("month")).agg(
        total("gross", "sale").alias("gross_sales"),
        total("paid", "sale").alias("paid"),
        total("paid", "reversal").alias("refunds"),
        total("cost", "sale").alias("cost_of_sales"),
        total("cost", "reversal").alias("returned_cost"),
    )
    net_sales = F.col("paid") - F.col("refunds")
    return months.select(
        "month",
        "gross_sales",
        money(F.col("gross_sales") - F.col("paid")).alias("discounts"),
        "refunds",
        money(net_sales).alias("net_sales"),
        "cost_of_sales",
        "returned_cost",
        money(net_sales - F.col("cost_of_sales") + F.col("returned_cost")).alias("net_profit"),
    ).orderBy("month")


def profit_change_drivers(lines: DataFrame, orders: DataFrame, products: DataFrame, costs: DataFrame) -> DataFrame:
    """Why each category's net profit differs from the year before: volume, prices, discounts, costs and range.

    Sales and costs are those of the income statement, without refunds. For a
    product sold in both years, the price, discount and cost effects are what
    this year's units brought more or less than at last year's averages, and the
    volume effect is the rest. Products sold in one of the years only count as
    new or dropped.
    """
    sold = _counted_sales(lines, orders).groupBy("product_id", "order_date").agg(
        F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("unit_price_sar")).alias("gross"), F.sum("item_total_sar").alias("paid")
    )
    sold = with_sale_cost(sold, costs).join(products.select("product_id", "category", "cost_price_sar"), "product_id", "left")
    years = sold.groupBy("product_id", "category", F.year("order_date").alias("year")).agg(
        F.sum("units").alias("q"), money(F.sum("gross")).alias("l"), money(F.sum("paid")).alias("r"), money(F.sum(F.col("units") * _unit_cost())).alias("c")
    )
    # Each year's sales are compared twice: with the year before and with the year after.
    sides = F.explode(F.array(F.struct(F.col("year").alias("sales_year"), F.lit(1).alias("side")), F.struct((F.col("year") + 1).alias("sales_year"), F.lit(0).alias("side"))))
    side = lambda c, n: F.coalesce(F.sum(F.when(F.col("_s.side") == n, F.col(c))), F.lit(0)).alias(f"{c}{n}")
    both = years.withColumn("_s", sides).groupBy("product_id", "category", "_s.sales_year").agg(*[side(c, n) for c in "qlrc" for n in (0, 1)])
    span = years.agg(F.min("year").alias("_first"), F.max("year").alias("_last"))
    # One row: the first and the last year with sales.
    both = both.join(F.broadcast(span)).where((F.col("sales_year") > F.col("_first")) & (F.col("sales_year") <= F.col("_last")))

    q0, q1, l0, l1, r0, r1, c0, c1 = (F.col(f"{c}{n}") for c in "qlrc" for n in (0, 1))
    kept = (q0 != 0) & (q1 != 0)
    change = (r1 - c1) - (r0 - c0)
    effect = lambda numerator: F.when(kept, round_ratio(numerator, q0)).otherwise(0)
    effects = both.withColumns({
        "price_effect": effect(l1 * q0 - l0 * q1),
        "discount_effect": effect((r1 - l1) * q0 - (r0 - l0) * q1),
        "cost_effect": effect(c0 * q1 - c1 * q0),
        "new_products": F.when(q0 == 0, change).otherwise(0),
        "dropped_products": F.when((q0 != 0) & (q1 == 0), change).otherwise(0),
        "profit_before": r0 - c0,
        "profit_after": r1 - c1,
    })
    effects = effects.withColumn("volume_effect", F.when(kept, change - F.col("price_effect") - F.col("discount_effect") - F.col("cost_effect")).otherwise(0))
    parts = ["profit_before", "profit_after", "volume_effect", "price_effect", "discount_effect", "cost_effect", "new_products", "dropped_products"]
    return effects.groupBy("sales_year", "category").agg(*[money(F.sum(p)).alias(p) for p in parts]).orderBy("sales_year", "category")


def price_realisation(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sold unit prices and net revenue against today's list prices, per month and category.

    Uses lines of known orders and products with a quantity, a total and a list price.
    """
    usable = lines.where(F.col("quantity").isNotNull() & F.col("item_total_sar").isNotNull())
    sold = _by_month(
        usable.join(orders.select("order_id", "order_date"), "order_id").withColumn("category", F.struct("category", "product_id")),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("unit_price_sar")).alias("sale_value"),
        F.sum("item_total_sar").alias("net_revenue"),
    ).select("sales_year", "sales_month", "category.*", "lines", "units", "sale_value", "net_revenue")
    listed = products.where(F.col("unit_price_sar").isNotNull()).select("product_id", F.col("unit_price_sar").alias("list_price"))
    result = (
        sold.join(listed, "product_id")
        .groupBy("sales_year", "sales_month", "category")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("units").alias("units"),
            money(F.sum(F.col("units") * F.col("list_price"))).alias("list_value"),
            money(F.sum("sale_value")).alias("sale_value"),
            money(F.sum("net_revenue")).alias("net_revenue"),
        )
    )
    listed_value = F.col("list_value")
    return result.select(
        "*",
        pct(F.col("sale_value"), listed_value).alias("price_ratio_percent"),
        pct(F.col("net_revenue"), listed_value).alias("realisation_percent"),
        pct(listed_value - F.col("net_revenue"), listed_value).alias("discount_depth_percent"),
    ).orderBy("sales_year", "sales_month", "category")


def run_sales_fact_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fact table in place of the previous one and return it."""
    t = load_tables(spark, tables_dir)
    root = job_dir(spark, "sales_fact_lines", tables_dir)
    with new_set(spark, root) as folder:
        sales_fact_lines(t.lines, t.orders, t.shoppers, t.products).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(current_set(spark, root))


def run_profit_at_sale_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return profit_at_sale_cost(t.lines, t.orders, read_history(spark, tables_dir, "product_costs"))


def run_monthly_income_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    history = [read_history(spark, tables_dir, name) for name in ("product_costs", "line_returns")]
    return monthly_income_statement(t.lines, t.orders, t.products, *history)


def run_profit_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return profit_change_drivers(t.lines, t.orders, t.products, read_history(spark, tables_dir, "product_costs"))


def run_price_realisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return price_realisation(t.lines, t.orders, t.products)
