"""Order-level sales reports: trends, regional, payment, status, tax, carrier and coupon views.

Every report here aggregates order headers, which are unique per order_id, so
distinct order counts are plain counts and only buyer counts need a distinct
aggregate. ``order_kpis`` computes the shared raw measures once per grouping;
each report then derives its rounded columns. Windows used for shares and
ranks run over the aggregated rows, whose number is bounded by the fixed
value domains (regions, cities, carriers, payment methods, months).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souqlens.functions import growth_pct, mean, money, pct, truncated_growth_pct, truncated_mean
from souqlens.plans.common import count_where, delivery_days, exactly
from souqlens.sources import load_tables


def order_kpis(orders: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Raw order measures per group: counts, buyers, money sums, lead times and status splits."""
    days = delivery_days()
    return orders.groupBy(*by).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("buyers"),
        F.sum("total_amount_sar").alias("revenue"),
        F.count("total_amount_sar").alias("priced"),
        F.sum("subtotal_sar").alias("subtotal"),
        F.sum("shipping_cost_sar").alias("shipping"),
        F.sum("tax_sar").alias("tax"),
        F.sum("num_items").alias("items"),
        F.sum(days).alias("days_sum"),
        F.count(days).alias("days_n"),
        count_where(exactly("order_status", "Delivered")).alias("delivered"),
        count_where(exactly("order_status", "Cancelled")).alias("cancelled"),
        count_where(exactly("order_status", "Returned")).alias("returned"),
        count_where(exactly("order_status", "Shipped")).alias("shipped"),
        count_where(exactly("order_status", "Processing")).alias("processing"),
        count_where(exactly("device_type", "Mobile")).alias("mobile"),
        count_where(exactly("device_type", "Desktop")).alias("desktop"),
        count_where(exactly("payment_method", "Credit Card")).alias("credit_card"),
        count_where(F.col("coupon_code").isNotNull()).alias("coupon"),
        count_where(F.col("shipping_cost_sar") == 0).alias("free_shipping"),
        F.sum(F.when(exactly("payment_method", "Credit Card"), F.col("total_amount_sar")).otherwise(0)).alias(
            "credit_card_revenue"
        ),
        F.sum(F.when(exactly("payment_method", "Cash"), F.col("total_amount_sar")).otherwise(0)).alias("cash_revenue"),
        F.sum(F.when(F.col("coupon_code").isNotNull(), F.col("total_amount_sar")).otherwise(0)).alias(
            "coupon_revenue"
        ),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


def _long(name: str, alias: str | None = None) -> Column:
    return F.col(name).cast("long").alias(alias or name)


def _prior_period(df: DataFrame, period: str, measures: Sequence[str], any_distance: bool) -> DataFrame:
    """Add ``prev_<measure>`` from the same period of an earlier year.

    By default only the immediately preceding year counts; ``any_distance``
    takes the latest earlier year that has the period. Each window holds one
    row per year of one period.
    """
    w = Window.partitionBy(period).orderBy("sales_year")
    prev_year = F.lag("sales_year").over(w)
    for m in measures:
        prev = F.lag(m).over(w)
        if not any_distance:
            prev = F.when(prev_year == F.col("sales_year") - 1, prev)
        df = df.withColumn(f"prev_{m}", prev)
    return df


MONTHLY_COLUMNS = [
    "sales_year",
    "month_name",
    "total_orders",
    "unique_customers",
    "total_items_sold",
    "subtotal",
    "total_shipping",
    "total_tax",
    "total_revenue",
    "avg_order_value",
    "credit_card_revenue",
    "cash_revenue",
    "discounted_revenue",
    "delivered_orders",
    "cancelled_orders",
    "returned_orders",
    "mobile_orders",
    "desktop_orders",
    "yoy_revenue_growth_percent",
    "yoy_orders_growth_percent",
]


def monthly_sales_yoy(orders: DataFrame, as_written: bool = False) -> DataFrame:
    """Monthly order totals with payment, coupon, status and device splits and year-over-year growth.

    Growth compares with the same month of the previous year. ``as_written``
    compares with the latest earlier year that has the month, however far
    back, and truncates order growth to a whole multiple of 100.
    """
    k = order_kpis(orders, [F.year("order_date").alias("sales_year"), F.month("order_date").alias("sales_month")])
    k = _prior_period(k, "sales_month", ["revenue", "orders"], any_distance=as_written)
    orders_growth = (
        truncated_growth_pct(F.col("orders"), F.col("prev_orders"))
        if as_written
        else growth_pct(F.col("orders"), F.col("prev_orders"))
    )
    out = k.select(
        F.col("sales_year").cast("int").alias("sales_year"),
        F.date_format(F.make_date("sales_year", "sales_month", F.lit(1)), "MMMM").alias("month_name"),
        _long("orders", "total_orders"),
        _long("buyers", "unique_customers"),
        _long("items", "total_items_sold"),
        money(F.col("subtotal")).alias("subtotal"),
        money(F.col("shipping")).alias("total_shipping"),
        money(F.col("tax")).alias("total_tax"),
        money(F.col("revenue")).alias("total_revenue"),
        mean(F.col("revenue"), F.col("priced")).alias("avg_order_value"),
        money(F.col("credit_card_revenue")).alias("credit_card_revenue"),
        money(F.col("cash_revenue")).alias("cash_revenue"),
        money(F.col("coupon_revenue")).alias("discounted_revenue"),
        _long("delivered", "delivered_orders"),
        _long("cancelled", "cancelled_orders"),
        _long("returned", "returned_orders"),
        _long("mobile", "mobile_orders"),
        _long("desktop", "desktop_orders"),
        growth_pct(F.col("revenue"), F.col("prev_revenue")).alias("yoy_revenue_growth_percent"),
        orders_growth.alias("yoy_orders_growth_percent"),
        "sales_month",
    )
    return out.orderBy("sales_year", "sales_month").select(*MONTHLY_COLUMNS)


def annual_trend(orders: DataFrame) -> DataFrame:
    """Orders, buyers, revenue and mean order value per year, with growth on the previous year."""
    k = order_kpis(orders, [F.year("order_date").alias("sales_year")]).withColumn("period", F.lit(1))
    k = _prior_period(k, "period", ["revenue", "orders"], any_distance=False)
    return k.select(
        F.col("sales_year").cast("int").alias("sales_year"),
        _long("orders", "total_orders"),
        _long("buyers", "unique_customers"),
        money(F.col("revenue")).alias("total_revenue"),
        mean(F.col("revenue"), F.col("priced")).alias("avg_order_value"),
        growth_pct(F.col("revenue"), F.col("prev_revenue")).alias("revenue_growth_percent"),
        growth_pct(F.col("orders"), F.col("prev_orders")).alias("orders_growth_percent"),
    ).orderBy("sales_year")


def quarterly_sales_yoy(orders: DataFrame) -> DataFrame:
    """Quarterly orders, buyers and revenue with growth on the same quarter a year earlier."""
    k = order_kpis(orders, [F.year("order_date").alias("sales_year"), F.quarter("order_date").alias("sales_quarter")])
    k = _prior_period(k, "sales_quarter", ["revenue", "orders"], any_distance=False)
    return k.select(
        F.col("sales_year").cast("int").alias("sales_year"),
        F.col("sales_quarter").cast("int").alias("sales_quarter"),
        _long("orders", "total_orders"),
        _long("buyers", "unique_customers"),
        money(F.col("revenue")).alias("total_revenue"),
        mean(F.col("revenue"), F.col("priced")).alias("avg_order_value"),
        growth_pct(F.col("revenue"), F.col("prev_revenue")).alias("yoy_revenue_growth_percent"),
        growth_pct(F.col("orders"), F.col("prev_orders")).alias("yoy_orders_growth_percent"),
    ).orderBy("sales_year", "sales_quarter")


def daily_sales(orders: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Daily orders, buyers, items and revenue with a trailing ``trailing_days`` revenue sum.

    The trailing sum is formed by sending each day's revenue to itself and the
    following days and summing per target day, which stays parallel instead
    of running one window over the whole calendar.
    """
    daily = order_kpis(orders, ["order_date"])
    spread = daily.select(
        "order_date", "revenue", F.explode(F.sequence(F.lit(0), F.lit(trailing_days - 1))).alias("lag_days")
    ).select(F.date_add("order_date", F.col("lag_days")).alias("target_date"), "revenue")
    trailing = spread.groupBy("target_date").agg(F.sum("revenue").alias("revenue_7d"))
    joined = daily.join(trailing, daily["order_date"] == trailing["target_date"], "left")
    return joined.select(
        "order_date",
        _long("orders", "total_orders"),
        _long("buyers", "unique_customers"),
        _long("items", "total_items"),
        money(F.col("revenue")).alias("total_revenue"),
        money(F.col("revenue_7d")).alias("revenue_7d"),
    ).orderBy("order_date")


def resident_counts(shoppers: DataFrame) -> DataFrame:
    """Shoppers per home city, matched exactly as stored."""
    return shoppers.where(F.col("city").isNotNull()).groupBy(F.col("city").alias("resident_city")).agg(
        F.count(F.lit(1)).alias("residents")
    )


REGIONAL_COLUMNS = [
    "region",
    "city",
    "total_orders",
    "unique_customers",
    "total_customers_in_city",
    "total_revenue",
    "city_share_in_region_percent",
    "avg_order_value",
    "total_shipping_cost",
    "total_tax",
    "total_items",
    "avg_delivery_days",
    "mobile_orders",
    "mobile_percent",
    "credit_card_orders",
    "credit_card_percent",
    "delivered_orders",
    "returned_orders",
    "return_rate_percent",
    "revenue_per_customer",
    "city_rank_in_region",
    "overall_city_rank",
]


def regional_performance(orders: DataFrame, shoppers: DataFrame, as_written: bool = False) -> DataFrame:
    """Per order region and city: order KPIs, resident count, share of regional revenue, rates and ranks.

    Orders without a region are dropped. Residents are shoppers whose home
    city equals the order city exactly. ``as_written`` reproduces a join on
    city that repeats each order once per resident: revenue, shipping, tax
    and items are multiplied by max(1, residents), and mean delivery days is
    truncated to a whole number. Since the multiplier is constant per city,
    orders are aggregated first and the city totals multiplied afterwards.
    """
    k = order_kpis(orders.where(F.col("region").isNotNull()), ["region", "city"])
    k = k.join(resident_counts(shoppers), k["city"] == F.col("resident_city"), "left").drop("resident_city")
    residents = F.coalesce(F.col("residents"), F.lit(0))
    k = k.withColumn("order_revenue", F.col("revenue"))
    if as_written:
        factor = F.greatest(residents, F.lit(1))
        for m in ("revenue", "shipping", "tax", "items"):
            k = k.withColumn(m, F.col(m) * factor)
        avg_days = truncated_mean(F.col("days_sum"), F.col("days_n"))
    else:
        avg_days = mean(F.col("days_sum"), F.col("days_n"), 1)
    region_total = F.sum("revenue").over(Window.partitionBy("region"))
    out = k.select(
        "region",
        "city",
        _long("orders", "total_orders"),
        _long("buyers", "unique_customers"),
        residents.cast("long").alias("total_customers_in_city"),
        money(F.col("revenue")).alias("total_revenue"),
        pct(F.col("revenue"), region_total).alias("city_share_in_region_percent"),
        mean(F.col("order_revenue"), F.col("priced")).alias("avg_order_value"),
        money(F.col("shipping")).alias("total_shipping_cost"),
        money(F.col("tax")).alias("total_tax"),
        _long("items", "total_items"),
        avg_days.alias("avg_delivery_days"),
        _long("mobile", "mobile_orders"),
        pct(F.col("mobile"), F.col("orders")).alias("mobile_percent"),
        _long("credit_card", "credit_card_orders"),
        pct(F.col("credit_card"), F.col("orders")).alias("credit_card_percent"),
        _long("delivered", "delivered_orders"),
        _long("returned", "returned_orders"),
        pct(F.col("returned"), F.col("orders")).alias("return_rate_percent"),
        mean(F.col("revenue"), F.col("buyers")).alias("revenue_per_customer"),
        F.rank().over(Window.partitionBy("region").orderBy(F.col("revenue").desc())).cast("int").alias(
            "city_rank_in_region"
        ),
        # One row per region and city: a bounded domain, so one task ranks them all.
        F.rank().over(Window.orderBy(F.col("revenue").desc())).cast("int").alias("overall_city_rank"),
        F.col("revenue").alias("_revenue"),
    )
    return out.orderBy("region", F.col("_revenue").desc(), "city").select(*REGIONAL_COLUMNS)


PAYMENT_COLUMNS = [
    "payment_method",
    "device_type",
    "region",
    "total_orders",
    "unique_customers",
    "total_revenue",
    "avg_order_value",
    "subtotal",
    "shipping_cost",
    "tax",
    "total_items",
    "avg_delivery_days",
    "coupon_orders",
    "coupon_usage_percent",
    "delivered_orders",
    "cancelled_orders",
    "cancellation_rate_percent",
    "returned_orders",
    "return_rate_percent",
    "revenue_per_customer",
    "device_rank_by_payment",
    "payment_rank_by_region",
]


def payment_device_analysis(orders: DataFrame, as_written: bool = False) -> DataFrame:
    """Order KPIs per payment method, device and region, with cancellation and return rates and ranks.

    ``as_written`` truncates the mean delivery days to a whole number.
    """
    k = order_kpis(orders, ["payment_method", "device_type", "region"])
    avg_days = (
        truncated_mean(F.col("days_sum"), F.col("days_n")) if as_written else mean(F.col("days_sum"), F.col("days_n"), 1)
    )
    out = k.select(
        "payment_method",
        "device_type",
        "region",
        _long("orders", "total_orders"),
        _long("buyers", "unique_customers"),
        money(F.col("revenue")).alias("total_revenue"),
        mean(F.col("revenue"), F.col("priced")).alias("avg_order_value"),
        money(F.col("subtotal")).alias("subtotal"),
        money(F.col("shipping")).alias("shipping_cost"),
        money(F.col("tax")).alias("tax"),
        _long("items", "total_items"),
        avg_days.alias("avg_delivery_days"),
        _long("coupon", "coupon_orders"),
        pct(F.col("coupon"), F.col("orders")).alias("coupon_usage_percent"),
        _long("delivered", "delivered_orders"),
        _long("cancelled", "cancelled_orders"),
        pct(F.col("cancelled"), F.col("orders")).alias("cancellation_rate_percent"),
        _long("returned", "returned_orders"),
        pct(F.col("returned"), F.col("orders")).alias("return_rate_percent"),
        mean(F.col("revenue"), F.col("buyers")).alias("revenue_per_customer"),
        F.rank().over(Window.partitionBy("payment_method").orderBy(F.col("revenue").desc())).cast("int").alias(
            "device_rank_by_payment"
        ),
        F.rank().over(Window.partitionBy("region").orderBy(F.col("revenue").desc())).cast("int").alias(
            "payment_rank_by_region"
        ),
        F.col("revenue").alias("_revenue"),
    )
    return out.orderBy(F.col("_revenue").desc(), "payment_method", "device_type", "region").select(*PAYMENT_COLUMNS)


def _share_breakdown(orders: DataFrame, key: str, with_mean: bool) -> DataFrame:
    k = order_kpis(orders, [key])
    everything = Window.partitionBy()  # one row per stored value: a bounded domain
    cols = [
        key,
        _long("orders", "total_orders"),
        money(F.col("revenue")).alias("total_revenue"),
    ]
    if with_mean:
        cols.append(mean(F.col("revenue"), F.col("priced")).alias("avg_order_value"))
    cols += [
        pct(F.col("orders"), F.sum("orders").over(everything)).alias("order_share_percent"),
        pct(F.col("revenue"), F.sum("revenue").over(everything)).alias("revenue_share_percent"),
    ]
    return k.select(*cols).orderBy(F.col("total_orders").desc(), key)


def payment_distribution(orders: DataFrame) -> DataFrame:
    """Orders and revenue per payment method as stored, with shares of all orders and revenue."""
    return _share_breakdown(orders, "payment_method", with_mean=True)


def order_status_breakdown(orders: DataFrame) -> DataFrame:
    """Orders and revenue per order status as stored, with shares of all orders and revenue."""
    return _share_breakdown(orders, "order_status", with_mean=False)


def order_clock_hour(order_time: Column) -> Column:
    """Hour 0-23 from an ``HH:MM:SS`` or ``H:MM`` clock string; NULL when missing or malformed."""
    hour = F.regexp_extract(order_time, r"^([0-9]{1,2}):[0-9]{2}", 1)
    value = F.when(hour != "", hour.cast("int"))
    return F.when(value.between(0, 23), value)


def weekday_hour_sales(orders: DataFrame) -> DataFrame:
    """Orders and revenue per ISO weekday (Monday = 1) and hour of the order clock time.

    Shows when shoppers buy, for staffing and campaign timing. Orders with no
    date or an unreadable time keep their own NULL weekday or hour group, so
    the shares add up to all orders. At most 8 x 25 groups exist, so the
    partial aggregation leaves almost nothing to shuffle.
    """
    timed = orders.withColumns(
        {
            "weekday": F.weekday("order_date") + 1,
            "weekday_name": F.date_format("order_date", "EEEE"),
            "order_hour": order_clock_hour(F.col("order_time")),
        }
    )
    k = order_kpis(timed, ["weekday", "weekday_name", "order_hour"])
    everything = Window.partitionBy()  # at most 200 grouped rows
    return k.select(
        "weekday",
        "weekday_name",
        "order_hour",
        _long("orders", "total_orders"),
        money(F.col("revenue")).alias("total_revenue"),
        mean(F.col("revenue"), F.col("priced")).alias("avg_order_value"),
        pct(F.col("orders"), F.sum("orders").over(everything)).alias("order_share_percent"),
        pct(F.col("revenue"), F.sum("revenue").over(everything)).alias("revenue_share_percent"),
    ).orderBy(F.col("weekday").asc_nulls_first(), F.col("order_hour").asc_nulls_first())


def tax_shipping_summary(orders: DataFrame) -> DataFrame:
    """Tax and shipping per region and carrier, as percentages of subtotal, with free-shipping orders."""
    k = order_kpis(orders, ["region", "shipping_provider"])
    return k.select(
        "region",
        "shipping_provider",
        _long("orders", "total_orders"),
        money(F.col("subtotal")).alias("subtotal"),
        money(F.col("tax")).alias("total_tax"),
        money(F.col("shipping")).alias("total_shipping"),
        pct(F.col("tax"), F.col("subtotal")).alias("tax_percent_of_subtotal"),
        pct(F.col("shipping"), F.col("subtotal")).alias("shipping_percent_of_subtotal"),
        _long("free_shipping", "free_shipping_orders"),
        mean(F.col("shipping"), F.col("orders")).alias("avg_shipping_per_order"),
    ).orderBy("region", "shipping_provider")


def regional_fulfillment(orders: DataFrame) -> DataFrame:
    """Per order region and city: counts by status, delivered rate and mean delivery days."""
    k = order_kpis(orders, ["region", "city"])
    known = F.col("delivered") + F.col("shipped") + F.col("processing") + F.col("cancelled") + F.col("returned")
    return k.select(
        "region",
        "city",
        _long("orders", "total_orders"),
        _long("delivered", "delivered_orders"),
        _long("shipped", "shipped_orders"),
        _long("processing", "processing_orders"),
        _long("cancelled", "cancelled_orders"),
        _long("returned", "returned_orders"),
        (F.col("orders") - known).cast("long").alias("other_status_orders"),
        pct(F.col("delivered"), F.col("orders")).alias("delivered_rate_percent"),
        mean(F.col("days_sum"), F.col("days_n"), 1).alias("avg_delivery_days"),
    ).orderBy("region", "city")


def shipping_provider_performance(orders: DataFrame) -> DataFrame:
    """Per carrier: orders, delivery speed bands, mean delivery days, delayed share and return rates."""
    days = delivery_days()
    bands = orders.groupBy("shipping_provider").agg(
        count_where((days >= 0) & (days <= 1)).alias("same_next"),
        count_where((days >= 2) & (days <= 3)).alias("fast"),
        count_where((days >= 4) & (days <= 7)).alias("standard"),
        count_where(days > 7).alias("delayed"),
        count_where(days.isNull() | (days < 0)).alias("unknown"),
        F.count(F.lit(1)).alias("orders"),
        F.count(days).alias("measured"),
        F.sum(days).alias("days_sum"),
        count_where(exactly("order_status", "Returned")).alias("returned"),
        count_where(exactly("order_status", "Cancelled")).alias("cancelled"),
    )
    return bands.select(
        "shipping_provider",
        _long("orders", "total_orders"),
        _long("measured", "measured_orders"),
        mean(F.col("days_sum"), F.col("measured"), 1).alias("avg_delivery_days"),
        _long("same_next", "same_next_day_orders"),
        _long("fast", "fast_orders"),
        _long("standard", "standard_orders"),
        _long("delayed", "delayed_orders"),
        _long("unknown", "unknown_orders"),
        pct(F.col("delayed"), F.col("measured")).alias("delayed_percent"),
        pct(F.col("returned"), F.col("orders")).alias("return_rate_percent"),
        pct(F.col("cancelled"), F.col("orders")).alias("cancellation_rate_percent"),
    ).orderBy("shipping_provider")


def coupon_performance(orders: DataFrame) -> DataFrame:
    """Per coupon code as stored (NULL for no coupon): orders, buyers, revenue, means, returns and dates."""
    sub = orders.groupBy(F.col("coupon_code").alias("_code")).agg(
        F.sum("subtotal_sar").alias("sub_sum"), F.count("subtotal_sar").alias("sub_n")
    )
    k = order_kpis(orders, ["coupon_code"])
    k = k.join(sub, k["coupon_code"].eqNullSafe(sub["_code"]), "inner").drop("_code")
    return k.select(
        "coupon_code",
        _long("orders", "total_orders"),
        _long("buyers", "unique_customers"),
        money(F.col("revenue")).alias("total_revenue"),
        mean(F.col("revenue"), F.col("priced")).alias("avg_order_value"),
        mean(F.col("sub_sum"), F.col("sub_n")).alias("avg_subtotal"),
        _long("returned", "returned_orders"),
        pct(F.col("returned"), F.col("orders")).alias("return_rate_percent"),
        F.col("first_date").alias("first_used"),
        F.col("last_date").alias("last_used"),
    ).orderBy(F.col("total_orders").desc(), "coupon_code")


def first_orders(orders: DataFrame) -> DataFrame:
    """Each ordering customer_id with the date of its earliest order."""
    return orders.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))


def new_vs_returning_monthly(orders: DataFrame) -> DataFrame:
    """Per month: first-time against returning buyers, with the orders and revenue of each.

    Each order is joined to its customer's first order date, an aggregate with
    one row per customer, so a customer with very many orders is a skewed key
    only on the large side, which adaptive execution splits.
    """
    o = orders.select("customer_id", "order_date", "total_amount_sar").join(first_orders(orders), "customer_id")
    month = F.trunc("order_date", "month")
    is_new = month == F.trunc("first_order_date", "month")
    g = o.groupBy(F.year("order_date").alias("sales_year"), F.month("order_date").alias("sales_month")).agg(
        F.count_distinct(F.when(is_new, F.col("customer_id"))).alias("new_customers"),
        F.count_distinct(F.when(~is_new, F.col("customer_id"))).alias("returning_customers"),
        count_where(is_new).alias("new_orders"),
        count_where(~is_new).alias("returning_orders"),
        F.sum(F.when(is_new, F.col("total_amount_sar")).otherwise(0)).alias("new_revenue"),
        F.sum(F.when(~is_new, F.col("total_amount_sar")).otherwise(0)).alias("returning_revenue"),
    )
    return g.select(
        F.col("sales_year").cast("int").alias("sales_year"),
        F.col("sales_month").cast("int").alias("sales_month"),
        _long("new_customers"),
        _long("returning_customers"),
        _long("new_orders"),
        _long("returning_orders"),
        money(F.col("new_revenue")).alias("new_revenue"),
        money(F.col("returning_revenue")).alias("returning_revenue"),
    ).orderBy("sales_year", "sales_month")


def first_order_cohorts(orders: DataFrame) -> DataFrame:
    """Retention and revenue of customers grouped by the month of their first order."""
    cohorts = first_orders(orders).withColumn("cohort_month", F.trunc("first_order_date", "month"))
    o = orders.select("customer_id", "order_date", "total_amount_sar").join(
        cohorts.select("customer_id", "cohort_month"), "customer_id"
    )
    months = (
        (F.year("order_date") - F.year("cohort_month")) * 12 + F.month("order_date") - F.month("cohort_month")
    ).cast("int")
    g = o.groupBy("cohort_month", months.alias("months_since")).agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount_sar").alias("revenue"),
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    j = g.join(sizes, "cohort_month")
    return j.select(
        "cohort_month",
        "months_since",
        _long("cohort_size"),
        _long("active_customers"),
        _long("orders"),
        money(F.col("revenue")).alias("revenue"),
        pct(F.col("active_customers"), F.col("cohort_size")).alias("retention_percent"),
    ).orderBy("cohort_month", "months_since")


def _job(report, *table_names: str, **fixed):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        t = load_tables(spark, tables_dir)
        frames = {"orders": t.orders, "shoppers": t.shoppers}
        return report(*[frames[n] for n in table_names], **fixed)

    run.__name__ = f"run_{report.__name__}"
    run.__doc__ = f"Load the retail tables from ``tables_dir`` and build ``{report.__name__}``."
    return run


run_monthly_sales_yoy = _job(monthly_sales_yoy, "orders")
run_monthly_sales_yoy_as_written = _job(monthly_sales_yoy, "orders", as_written=True)
run_annual_trend = _job(annual_trend, "orders")
run_quarterly_sales_yoy = _job(quarterly_sales_yoy, "orders")
run_daily_sales = _job(daily_sales, "orders")
run_regional_performance = _job(regional_performance, "orders", "shoppers")
run_regional_performance_as_written = _job(regional_performance, "orders", "shoppers", as_written=True)
run_payment_device_analysis = _job(payment_device_analysis, "orders")
run_payment_device_analysis_as_written = _job(payment_device_analysis, "orders", as_written=True)
run_payment_distribution = _job(payment_distribution, "orders")
run_order_status_breakdown = _job(order_status_breakdown, "orders")
run_weekday_hour_sales = _job(weekday_hour_sales, "orders")
run_tax_shipping_summary = _job(tax_shipping_summary, "orders")
run_regional_fulfillment = _job(regional_fulfillment, "orders")
run_shipping_provider_performance = _job(shipping_provider_performance, "orders")
run_coupon_performance = _job(coupon_performance, "orders")
run_new_vs_returning_monthly = _job(new_vs_returning_monthly, "orders")
run_first_order_cohorts = _job(first_order_cohorts, "orders")

