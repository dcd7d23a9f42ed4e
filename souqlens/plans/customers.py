"""Customer reports: RFM segmentation, lifetime value and the views built on them.

Orders are aggregated per customer before they meet the shopper table, so the
join is one-to-one and a customer with many orders (a company account) is
reduced by partial aggregation before any shuffle. RFM tiles span every
shopper and are computed with the parallel global ordering in
``souqlens.operators.ranking`` rather than a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souqlens.functions import (
    clv_tier,
    engagement_status,
    mean,
    money,
    money_type,
    pct,
    rfm_category,
    round_ratio,
)
from souqlens.functions.numeric import WORK
from souqlens.operators.ranking import global_ntile, global_row_number
from souqlens.plans.common import AsOf, as_of_column, count_where, exactly
from souqlens.sources import load_tables

SHOPPER_COLUMNS = ["customer_id", "full_name", "customer_segment", "city", "region", "gender", "age"]


def order_activity(orders: DataFrame) -> DataFrame:
    """Per customer_id of the orders: last order, counts, spend, coupons and returns."""
    return orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.min("order_date").alias("first_order_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount_sar").alias("monetary"),
        F.count("total_amount_sar").alias("priced_orders"),
        F.count_distinct("coupon_code").alias("coupons_used"),
        count_where(exactly("order_status", "Returned")).alias("returns_count"),
        F.sum("num_items").alias("total_items"),
    )


def customer_activity(shoppers: DataFrame, orders: DataFrame, as_of: Column) -> DataFrame:
    """One row per shopper with recency, frequency, spend, coupons and returns.

    Shoppers without orders keep NULL recency, spend and mean, and zero counts.
    """
    act = order_activity(orders)
    joined = shoppers.join(act, "customer_id", "left")
    return joined.select(
        *[F.col(c) for c in shoppers.columns],
        F.datediff(as_of, F.col("last_order_date")).alias("recency"),
        F.coalesce("frequency", F.lit(0)).cast("long").alias("frequency"),
        F.col("monetary").cast(money_type(2)).alias("monetary"),
        (F.col("monetary").cast("double") / F.col("priced_orders")).alias("avg_order_value"),
        F.coalesce("coupons_used", F.lit(0)).cast("long").alias("coupons_used"),
        F.coalesce("returns_count", F.lit(0)).cast("long").alias("returns_count"),
        "last_order_date",
        "first_order_date",
        "priced_orders",
        "total_items",
    )


def rfm_scores(activity: DataFrame, tiles: int = 5, as_written: bool = False) -> DataFrame:
    """Add r_score, f_score, m_score (1..tiles, higher is better) and rfm_score.

    Ties go to the lower customer_id first. Shoppers without orders are worst
    on every measure; ``as_written`` instead lets their NULL recency sort
    lowest, which places them last in the descending recency order and so in
    the best recency tiles.
    """
    recency_order = F.col("recency").desc_nulls_last() if as_written else F.col("recency").desc_nulls_first()
    # The per-customer aggregate over all orders is written once and read by every pass below.
    activity = activity.checkpoint(eager=True)
    narrow = activity.select("customer_id", "recency", "frequency", "monetary")
    by_id = F.col("customer_id").asc()
    scored = global_ntile(narrow, tiles, [recency_order, by_id], "r_score", materialize_input=False)
    scored = global_ntile(scored, tiles, [F.col("frequency").asc_nulls_first(), by_id], "f_score", materialize_input=False)
    scored = global_ntile(scored, tiles, [F.col("monetary").asc_nulls_first(), by_id], "m_score", materialize_input=False)
    scores = scored.select("customer_id", "r_score", "f_score", "m_score")
    return activity.join(scores, "customer_id", "inner").withColumn(
        "rfm_score", (F.col("r_score") + F.col("f_score") + F.col("m_score")) / F.lit(3.0)
    )


RFM_COLUMNS = [
    *SHOPPER_COLUMNS,
    "recency",
    "frequency",
    "monetary",
    "avg_order_value",
    "coupons_used",
    "returns_count",
    "r_score",
    "f_score",
    "m_score",
    "rfm_score",
    "customer_category",
]


def rfm_segmentation(shoppers: DataFrame, orders: DataFrame, as_of: AsOf = None, as_written: bool = False) -> DataFrame:
    """Per shopper: recency, frequency, monetary, quintile scores and an eight-way category.

    Recency is days from the last order to ``as_of``; frequency counts orders;
    monetary sums order totals. Categories follow the first matching rule of
    ``souqlens.functions.rfm_category``. Sorted by rfm_score descending, then
    customer_id.
    """
    activity = customer_activity(shoppers, orders, as_of_column(orders, as_of))
    scored = rfm_scores(activity, as_written=as_written)
    out = scored.withColumn("customer_category", rfm_category(F.col("r_score"), F.col("f_score"), F.col("m_score")))
    return out.select(*RFM_COLUMNS).orderBy(F.col("rfm_score").desc(), "customer_id")


def customer_lifespan(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per shopper with orders: first and last order, counts, spend and lifespan in days."""
    act = order_activity(orders)
    return shoppers.join(act, "customer_id", "inner").withColumn(
        "customer_lifespan_days", F.datediff("last_order_date", "first_order_date")
    )


def purchase_cadence(lifespan: DataFrame) -> DataFrame:
    """Add orders per month, mean gap between orders and projected annual value.

    Frequency is orders·30/lifespan, or the order count for a single-day
    lifespan; the projection is mean order value × frequency × 12, formed as
    one exact fraction before rounding.
    """
    orders_n = F.col("frequency")
    span = F.col("customer_lifespan_days")
    spent = F.col("monetary").cast(WORK)
    priced = F.col("priced_orders")
    freq = F.when(span > 0, round_ratio(orders_n * 30, span, 2)).otherwise(orders_n.cast(money_type(2)))
    gap = F.when(orders_n > 1, round_ratio(span, orders_n - 1, 1))
    clv = F.when(span > 0, round_ratio(spent * orders_n * 360, priced * span, 2)).otherwise(
        round_ratio(spent * orders_n * 12, priced, 2)
    )
    return (
        lifespan.withColumn("purchase_frequency_per_month", freq)
        .withColumn("avg_days_between_orders", gap)
        .withColumn("estimated_annual_clv", clv)
    )


CLV_COLUMNS = [
    "customer_id",
    "full_name",
    "gender",
    "age",
    "city",
    "region",
    "customer_segment",
    "registration_date",
    "first_order_date",
    "last_order_date",
    "total_orders",
    "total_spent",
    "avg_order_value",
    "total_items",
    "customer_lifespan_days",
    "purchase_frequency_per_month",
    "avg_days_between_orders",
    "estimated_annual_clv",
    "clv_tier",
    "engagement_status",
]


def lifetime_values(shoppers: DataFrame, orders: DataFrame, as_of: Column) -> DataFrame:
    """Unsorted lifetime-value rows, keeping the unrounded spend as ``monetary``."""
    return lifetime_values_from_activity(customer_activity(shoppers, orders, as_of), as_of)


def lifetime_values_from_activity(activity: DataFrame, as_of: Column) -> DataFrame:
    """Lifetime-value rows from per-shopper activity (shoppers without orders are dropped)."""
    lifespan = activity.drop("avg_order_value").where(F.col("frequency") > 0).withColumn(
        "customer_lifespan_days", F.datediff("last_order_date", "first_order_date")
    )
    cadence = purchase_cadence(lifespan)
    return cadence.select(
        "*",
        F.col("frequency").cast("long").alias("total_orders"),
        money(F.col("monetary")).alias("total_spent"),
        mean(F.col("monetary"), F.col("priced_orders")).alias("avg_order_value"),
        F.col("total_items").cast("long").alias("total_items_n"),
        clv_tier(F.col("monetary"), F.col("frequency")).alias("clv_tier"),
        engagement_status(F.datediff(as_of, F.col("last_order_date"))).alias("engagement_status"),
    ).drop("total_items").withColumnRenamed("total_items_n", "total_items")


def customer_lifetime_value(shoppers: DataFrame, orders: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Per shopper with orders: lifespan, cadence, projected annual value, value tier and engagement.

    Sorted by unrounded spend descending, then customer_id.
    """
    rows = lifetime_values(shoppers, orders, as_of_column(orders, as_of))
    return rows.orderBy(F.col("monetary").desc(), "customer_id").select(*CLV_COLUMNS)


def top_customers(shoppers: DataFrame, orders: DataFrame, k: int = 10, as_of: AsOf = None) -> DataFrame:
    """The ``k`` shoppers with the highest spend, ties to the lower customer_id.

    ``orderBy(...).limit(k)`` plans as a distributed top-k: each task keeps
    its best ``k`` rows and one task merges them.
    """
    rows = lifetime_values(shoppers, orders, as_of_column(orders, as_of))
    top = rows.orderBy(F.col("monetary").desc(), F.col("customer_id").asc()).limit(k)
    # A window over the k kept rows only.
    rank = F.row_number().over(Window.orderBy(F.col("monetary").desc(), F.col("customer_id")))
    return top.select(
        rank.cast("int").alias("spend_rank"),
        "customer_id",
        "full_name",
        "customer_segment",
        "total_orders",
        "total_spent",
        "estimated_annual_clv",
        "clv_tier",
    ).orderBy("spend_rank")


def run_rfm_segmentation(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return rfm_segmentation(t.shoppers, t.orders, as_of)


def run_rfm_segmentation_as_written(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return rfm_segmentation(t.shoppers, t.orders, as_of, as_written=True)


def run_customer_lifetime_value(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return customer_lifetime_value(t.shoppers, t.orders, as_of)


def run_top_customers(spark: SparkSession, tables_dir: str, k: int = 10, as_of: AsOf = None) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return top_customers(t.shoppers, t.orders, k, as_of)


__all__ = [
    "customer_activity",
    "customer_lifespan",
    "customer_lifetime_value",
    "lifetime_values",
    "order_activity",
    "purchase_cadence",
    "rfm_scores",
    "rfm_segmentation",
    "top_customers",
]


def segment_summary(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per stored customer segment: customers, buyers, orders, revenue and revenue per customer and buyer."""
    act = order_activity(orders)
    j = shoppers.select("customer_id", "customer_segment").join(act, "customer_id", "left")
    g = j.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("frequency").alias("buyers"),
        F.coalesce(F.sum("frequency"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("monetary"), F.lit(0)).alias("revenue"),
        F.sum("monetary").alias("priced_revenue"),
        F.sum("priced_orders").alias("priced"),
    )
    return g.select(
        "customer_segment",
        F.col("customers").cast("long").alias("customers"),
        F.col("buyers").cast("long").alias("buyers"),
        F.col("orders").cast("long").alias("total_orders"),
        money(F.col("revenue")).alias("total_revenue"),
        mean(F.col("revenue"), F.col("customers")).alias("revenue_per_customer"),
        mean(F.col("revenue"), F.col("buyers")).alias("revenue_per_buyer"),
        mean(F.col("priced_revenue"), F.col("priced")).alias("avg_order_value"),
    ).orderBy("customer_segment")


def coupon_uplift_by_segment(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per stored customer segment: order value and items with and without a coupon, and the uplift.

    An order uses a coupon when ``coupon_code`` is present. ``uplift_percent``
    is the change of the mean order value with a coupon against the mean
    without one, as one exact fraction. Orders are summed per customer and
    coupon use before the shopper join, so accounts with very many orders are
    two rows; orders of unknown customers are dropped.
    """
    has = F.col("coupon_code").isNotNull()
    per_customer = orders.groupBy("customer_id", has.alias("coupon")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_amount_sar").alias("total"),
        F.count("total_amount_sar").alias("priced"),
        F.sum("num_items").alias("items"),
        F.count("num_items").alias("counted"),
    )
    j = per_customer.join(shoppers.select("customer_id", "customer_segment"), "customer_id", "inner")

    def side(flag: bool, name: str) -> Column:
        return F.sum(F.when(F.col("coupon") == F.lit(flag), F.col(name)))

    measures = ("n", "total", "priced", "items", "counted")
    g = j.groupBy("customer_segment").agg(
        *[side(True, m).alias(f"c_{m}") for m in measures],
        *[side(False, m).alias(f"p_{m}") for m in measures],
    )
    c_n, p_n = F.coalesce("c_n", F.lit(0)), F.coalesce("p_n", F.lit(0))
    c_mean_num = F.col("c_total").cast(WORK) * F.col("p_priced")
    p_mean_num = F.col("p_total").cast(WORK) * F.col("c_priced")
    return g.select(
        "customer_segment",
        c_n.cast("long").alias("coupon_orders"),
        p_n.cast("long").alias("plain_orders"),
        pct(c_n, c_n + p_n).alias("coupon_share_percent"),
        mean(F.col("c_total"), F.col("c_priced")).alias("coupon_avg_order_value"),
        mean(F.col("p_total"), F.col("p_priced")).alias("plain_avg_order_value"),
        mean(F.col("c_items"), F.col("c_counted")).alias("coupon_avg_items"),
        mean(F.col("p_items"), F.col("p_counted")).alias("plain_avg_items"),
        pct(c_mean_num - p_mean_num, p_mean_num).alias("uplift_percent"),
    ).orderBy("customer_segment")


def city_penetration(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per home city: residents, residents who ordered, penetration and orders delivered to the city."""
    act = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    res = (
        shoppers.select("customer_id", "city")
        .join(act, "customer_id", "left")
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("residents"),
            F.count("n").alias("buying"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("resident_orders"),
        )
    )
    dest = orders.where(F.col("city").isNotNull()).groupBy(F.col("city").alias("dest_city")).agg(
        F.count(F.lit(1)).alias("to_city")
    )
    j = res.join(dest, res["city"] == dest["dest_city"], "left")
    return j.select(
        "city",
        F.col("residents").cast("long").alias("residents"),
        F.col("buying").cast("long").alias("buying_residents"),
        pct(F.col("buying"), F.col("residents")).alias("penetration_percent"),
        F.coalesce("to_city", F.lit(0)).cast("long").alias("orders_to_city"),
        F.col("resident_orders").cast("long").alias("resident_orders"),
    ).orderBy("city")


def rfm_categories(shoppers: DataFrame, orders: DataFrame, as_of: Column, as_written: bool = False) -> DataFrame:
    """Per shopper: RFM measures, scores and category as of ``as_of`` (unsorted)."""
    scored = rfm_scores(customer_activity(shoppers, orders, as_of), as_written=as_written)
    return scored.withColumn("customer_category", rfm_category(F.col("r_score"), F.col("f_score"), F.col("m_score")))


def customer_360(shoppers: DataFrame, orders: DataFrame, lines: DataFrame, as_of: AsOf = None) -> DataFrame:
    """One wide row per shopper: RFM category, lifetime value, engagement, favourite category and returns.

    The favourite category is the non-null line category with most lines,
    ties to the smallest; it is found with one aggregate (the minimum of
    (-lines, category)) instead of a per-customer sort.
    """
    report_date = as_of_column(orders, as_of)
    # One per-shopper activity (checkpointed inside rfm_scores) feeds both RFM and lifetime value.
    scored = rfm_scores(customer_activity(shoppers, orders, report_date))
    rfm = scored.select(
        "customer_id",
        "customer_segment",
        rfm_category(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("customer_category"),
        "r_score",
        "f_score",
        "m_score",
    )
    clv = lifetime_values_from_activity(scored, report_date).select(
        "customer_id", "total_orders", "total_spent", "estimated_annual_clv", "clv_tier", "engagement_status"
    )
    owned = lines.select("order_id", "category", "return_status").join(
        orders.select("order_id", "customer_id"), "order_id", "inner"
    )
    per_cat = owned.groupBy("customer_id", "category").agg(
        F.count(F.lit(1)).alias("n"), count_where(exactly("return_status", "Returned")).alias("ret")
    )
    per_customer = per_cat.groupBy("customer_id").agg(
        F.sum("n").alias("total_lines"),
        F.sum("ret").alias("returned_lines"),
        F.min(F.when(F.col("category").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("category")))).alias(
            "fav"
        ),
    )
    j = rfm.join(clv, "customer_id", "left").join(per_customer, "customer_id", "left")
    return j.select(
        "customer_id",
        "customer_segment",
        "customer_category",
        "r_score",
        "f_score",
        "m_score",
        F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        "total_spent",
        "estimated_annual_clv",
        "clv_tier",
        "engagement_status",
        F.coalesce("total_lines", F.lit(0)).cast("long").alias("total_lines"),
        F.coalesce("returned_lines", F.lit(0)).cast("long").alias("returned_lines"),
        F.col("fav.category").alias("favourite_category"),
    ).orderBy("customer_id")


def segment_vs_rfm(shoppers: DataFrame, orders: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Cross-tab of stored segment against computed RFM category, with shares and mean spend."""
    rfm = rfm_categories(shoppers, orders, as_of_column(orders, as_of))
    g = rfm.groupBy("customer_segment", "customer_category").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").alias("spent"),
        F.count("monetary").alias("buyers"),
    )
    segment_total = F.sum("customers").over(Window.partitionBy("customer_segment"))
    return g.select(
        "customer_segment",
        "customer_category",
        F.col("customers").cast("long").alias("customers"),
        pct(F.col("customers"), segment_total).alias("share_of_segment_percent"),
        mean(F.col("spent"), F.col("buyers")).alias("avg_monetary"),
    ).orderBy("customer_segment", "customer_category")


def categories_at(shoppers: DataFrame, orders: DataFrame, day) -> DataFrame:
    """Each shopper's RFM category computed at ``day`` from the orders dated before it."""
    d = as_of_column(orders, day)
    return rfm_categories(shoppers, orders.where(F.col("order_date") < d), d).select("customer_id", "customer_category")


def rfm_segment_migration(shoppers: DataFrame, orders: DataFrame, from_date="2024-01-01", to_date=None) -> DataFrame:
    """How shoppers move between RFM categories from ``from_date`` to ``to_date``.

    ``to_date`` defaults to the day after the latest order.
    """
    before = categories_at(shoppers, orders, from_date).withColumnRenamed("customer_category", "from_category")
    after = categories_at(shoppers, orders, to_date).withColumnRenamed("customer_category", "to_category")
    g = before.join(after, "customer_id").groupBy("from_category", "to_category").agg(
        F.count(F.lit(1)).alias("customers")
    )
    return g.select(
        "from_category",
        "to_category",
        F.col("customers").cast("long").alias("customers"),
        pct(F.col("customers"), F.sum("customers").over(Window.partitionBy("from_category"))).alias(
            "share_of_from_percent"
        ),
    ).orderBy("from_category", "to_category")


#: Shoppers whose snapshots one task carries forward; each has up to two rows a month.
SHOPPERS_PER_TASK = 10_000


def monthly_rfm_snapshots(shoppers: DataFrame, orders: DataFrame, first=None, last=None) -> DataFrame:
    """RFM category counts at every month start, each from the orders known before that day.

    Snapshots run from the month after the first order through the month
    after the last one unless ``first``/``last`` are given. What a shopper has
    spent and how often changes only with an order, so a shopper has one row
    per change, valid ``since`` one snapshot ``until`` another, not one per
    snapshot. Changes are put in order once per measure, for all snapshots;
    tiles over all shoppers are then found per snapshot without moving rows.
    The number of tasks follows the number of shoppers: their rows compress so
    well that tasks sized by their bytes would hold far too many.
    """
    spark = shoppers.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, -(-shoppers.count() // SHOPPERS_PER_TASK))
    partitions = max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    lo = as_of_column(orders, first) if first is not None else F.add_months(F.trunc(F.min("order_date"), "month"), 1)
    hi = as_of_column(orders, last) if last is not None else F.add_months(F.trunc(F.max("order_date"), "month"), 1)
    days = orders.agg(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).first()[0] or []
    start = F.lit(days[0] if days else None).cast("date")

    # Snapshots are numbered from 0. Months count as a whole, from the first snapshot after their first day.
    month_number = lambda day: F.year(day) * 12 + F.month(day)
    since = F.greatest(month_number("order_date") - month_number(F.date_sub(start, 1)), F.lit(0))
    months = (
        orders.where(F.col("customer_id").isNotNull() & (since < len(days)))
        .groupBy("customer_id", since.alias("since"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount_sar").alias("spent"), F.max("order_date").alias("last_day"))
    )
    without_orders = shoppers.select("customer_id", F.lit(0).alias("since"), F.lit(1).alias("shopper"))
    rows = without_orders.unionByName(months, allowMissingColumns=True).repartition(tasks, "customer_id")
    shopper = Window.partitionBy("customer_id")
    in_time = shopper.orderBy("since", F.col("shopper").desc_nulls_last())
    upto = in_time.rowsBetween(Window.unboundedPreceding, 0)
    changes = rows.select(
        "customer_id",
        "since",
        (F.lead("since", 1, len(days)).over(in_time) - 1).alias("until"),
        F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("frequency"),
        F.sum("spent").over(upto).cast(money_type(2)).alias("monetary"),
        F.max("last_day").over(upto).alias("last_day"),
        F.sum("shopper").over(shopper).alias("copies"),
    ).where((F.col("since") <= F.col("until")) & (F.col("copies") > 0))
    # A shopper listed several times counts as often; orders of unknown customers do not count.
    placed = changes.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("copies", "copy")
    # The earlier the last order, the greater the recency at any snapshot.
    for value, place in (("last_day", "r_place"), ("frequency", "f_place"), ("monetary", "m_place")):
        order = [F.col(value).asc_nulls_first(), F.col("customer_id"), F.col("since")]
        placed = global_row_number(placed, order, name=place, partitions=partitions, materialize_input=False)

    by = ["snapshot"]
    scored = placed.select(
        F.explode(F.sequence("since", "until")).alias("snapshot"), "frequency", "monetary", "r_place", "f_place", "m_place"
    )
    scored = global_ntile(scored, 5, "r_place", "r_score", group_by=by, partitions=partitions)
    scored = global_ntile(scored, 5, "f_place", "f_score", group_by=by, partitions=partitions)
    scored = global_ntile(scored, 5, "m_place", "m_score", group_by=by, partitions=partitions)
    cat = scored.withColumn("customer_category", rfm_category(F.col("r_score"), F.col("f_score"), F.col("m_score")))
    g = cat.groupBy("snapshot", "customer_category").agg(
        F.count(F.lit(1)).alias("customers"),
        count_where(F.col("frequency") > 0).alias("buyers"),
        F.sum("monetary").alias("monetary"),
    )
    return g.select(
        F.add_months(start, F.col("snapshot")).alias("snapshot_date"),
        "customer_category",
        F.col("customers").cast("long").alias("customers"),
        F.col("buyers").cast("long").alias("buyers"),
        money(F.col("monetary")).alias("monetary"),
    ).orderBy("snapshot_date", "customer_category")


def repeat_purchase_gaps(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """Days between a buyer's consecutive orders, summarised per stored customer segment.

    Guides win-back timing: a segment whose median gap is 30 days needs a
    nudge sooner than one at 90. Every order after a buyer's first gives one
    gap, measured from the buyer's previous order date; several orders on one
    day give gaps of 0. Orders without a date or buyer, and buyers unknown to
    the shopper table, are left out.

    Orders first collapse to one row per buyer and day, so the per-buyer
    window sorts at most one row per calendar day even for an account holding
    a large share of all orders. Gaps are then counted per buyer and value
    before the shopper join, and the exact percentiles take those counts as
    frequencies, which keeps their state to the distinct gap values.
    """
    days = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    by_buyer = Window.partitionBy("customer_id").orderBy("order_date")
    stepped = days.select("customer_id", "n", F.datediff("order_date", F.lag("order_date").over(by_buyer)).alias("gap"))
    # Each day row yields its gap from the buyer's previous order day (none on
    # the first day) and n - 1 same-day gaps of 0, as (gap, count) pieces.
    pieces = F.filter(
        F.array(
            F.struct(F.col("gap").alias("gap"), F.lit(1).cast("long").alias("w")),
            F.struct(F.lit(0).alias("gap"), (F.col("n") - 1).alias("w")),
        ),
        lambda p: p["gap"].isNotNull() & (p["w"] > 0),
    )
    per_buyer = stepped.select("customer_id", F.inline(pieces)).groupBy("customer_id", "gap").agg(F.sum("w").alias("w"))
    j = per_buyer.join(shoppers.select("customer_id", "customer_segment"), "customer_id", "inner")
    g = j.groupBy("customer_segment").agg(
        F.count_distinct("customer_id").alias("repeat_buyers"),
        F.sum("w").alias("gaps"),
        F.percentile("gap", 0.5, F.col("w")).alias("median_gap_days"),
        F.percentile("gap", 0.9, F.col("w")).alias("p90_gap_days"),
        F.sum(F.col("gap") * F.col("w")).alias("gap_days"),
        F.sum(F.when(F.col("gap") == 0, F.col("w"))).alias("same_day"),
    )
    return g.select(
        "customer_segment",
        "repeat_buyers",
        "gaps",
        "median_gap_days",
        "p90_gap_days",
        mean(F.col("gap_days"), F.col("gaps")).alias("avg_gap_days"),
        pct(F.coalesce("same_day", F.lit(0)), F.col("gaps")).alias("same_day_share_percent"),
    ).orderBy("customer_segment")


def _shopper_job(report, with_lines: bool = False, **fixed):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        t = load_tables(spark, tables_dir)
        args = [t.shoppers, t.orders] + ([t.lines] if with_lines else [])
        return report(*args, **fixed)

    run.__name__ = f"run_{report.__name__}"
    run.__doc__ = f"Load the retail tables from ``tables_dir`` and build ``{report.__name__}``."
    return run


run_segment_summary = _shopper_job(segment_summary)
run_coupon_uplift_by_segment = _shopper_job(coupon_uplift_by_segment)
run_repeat_purchase_gaps = _shopper_job(repeat_purchase_gaps)
run_city_penetration = _shopper_job(city_penetration)
run_customer_360 = _shopper_job(customer_360, with_lines=True)
run_segment_vs_rfm = _shopper_job(segment_vs_rfm)
run_rfm_segment_migration = _shopper_job(rfm_segment_migration)
run_monthly_rfm_snapshots = _shopper_job(monthly_rfm_snapshots)
