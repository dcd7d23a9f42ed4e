"""Looking ahead one quarter: units to reorder per product, who will order again, and revenue per region.

All only read orders dated before the report date, so removing later orders
changes nothing, and all can be tested against what happened afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souqlens.sources import load_tables

YEAR = 365
#: Days of sales that tell a product's share of demand; most products sell too rarely for less.
SHARE_DAYS = 2 * YEAR


def _date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def _within(start: dt.date, days: int) -> Column:
    return (F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(start + dt.timedelta(days)))


def demand_forecast(lines: DataFrame, orders: DataFrame, as_of: dt.date, horizon: int = 90) -> DataFrame:
    """Expected units per product (``forecast_units``) in the ``horizon`` days from ``as_of`` on.

    The shop's total is that of the last ``horizon`` days, changed as it changed
    at this time of the last year; without sales then, it stays. Products share it
    as they shared the sales of the last two years.
    """
    past = orders.where(F.col("order_date") < F.lit(as_of)).select("order_id", "order_date")
    sold = lines.where(F.col("quantity").isNotNull()).join(past, "order_id")
    back = lambda days: as_of - dt.timedelta(days)
    periods = {
        "recent": _within(back(horizon), horizon),
        "then": _within(back(YEAR), horizon),
        "before_then": _within(back(YEAR + horizon), horizon),
        "long": _within(back(SHARE_DAYS), SHARE_DAYS),
    }
    units = [F.sum(F.when(inside, F.col("quantity")).otherwise(0)).alias(name) for name, inside in periods.items()]
    per_product = sold.groupBy("product_id").agg(*units)
    whole = per_product.agg(*[F.sum(name).alias(f"all_{name}") for name in periods])
    change = F.when((F.col("all_then") > 0) & (F.col("all_before_then") > 0), F.col("all_then") / F.col("all_before_then")).otherwise(1.0)
    # One row of totals.
    share = F.col("long") / F.when(F.col("all_long") > 0, F.col("all_long"))
    forecast = F.greatest(F.coalesce(share * F.col("all_recent") * change, F.lit(0.0)), F.lit(0.0))
    return per_product.join(F.broadcast(whole)).select("product_id", forecast.alias("forecast_units"))


def reorder_plan(products: DataFrame, lines: DataFrame, orders: DataFrame, as_of: dt.date | str, horizon: int = 90) -> DataFrame:
    """Expected sales of each active product and the units to order to end at its reorder level.

    A product without sales in the last two years is expected to sell none.
    ``order_units`` is null if stock or reorder level is.
    """
    forecast = demand_forecast(lines, orders, _date(as_of), horizon)
    short = F.col("forecast_units") + F.col("reorder_level") - F.col("stock_quantity")
    return (
        products.where(F.col("is_active"))
        .select("product_id", "stock_quantity", "reorder_level")
        .join(forecast, "product_id", "left")
        .fillna(0.0, ["forecast_units"])
        .withColumn("order_units", F.when(short.isNotNull(), F.greatest(F.ceil(short), F.lit(0))).cast("long"))
    )


def buying_habits(orders: DataFrame, day: dt.date) -> DataFrame:
    """Per customer with orders before ``day``: days since the last and first order, and orders by period."""
    age = F.datediff(F.lit(day), F.col("order_date"))
    habits = orders.where(F.col("order_date") < F.lit(day)).groupBy("customer_id").agg(
        F.min(age).alias("recency"), F.max(age).alias("tenure"), F.count(F.lit(1)).alias("orders"),
        *[F.count_if(age <= n).alias(f"orders_{n}") for n in (90, 180, YEAR)],
    )
    logs = [F.log1p(F.col(c).cast("double")).alias(c) for c in habits.columns if c != "customer_id"]
    pace = F.log1p(F.col("orders") * 90.0 / (F.col("tenure") + 90)).alias("pace")
    return habits.select("customer_id", *logs, pace)


def purchase_propensity(orders: DataFrame, as_of: dt.date | str, horizon: int = 90) -> DataFrame:
    """The chance of each past buyer to order in the ``horizon`` days from ``as_of`` on.

    A logistic regression learns from the same days of the last year, so that the
    season is alike: habits up to their start, and who ordered in them. Without
    orders before then it learns from the last ``horizon`` days; without any older
    buyers everyone gets 0.5.
    """
    as_of = _date(as_of)
    orders = orders.where(F.col("order_date") < F.lit(as_of)).select("customer_id", "order_date")
    now = buying_habits(orders, as_of)
    first = orders.agg(F.min("order_date")).first()[0]
    start = next((d for d in (as_of - dt.timedelta(YEAR), as_of - dt.timedelta(horizon)) if first and first < d), None)
    if start is None:
        return now.select("customer_id", F.lit(0.5).alias("purchase_probability"))
    came_back = orders.where(_within(start, horizon)).select("customer_id").distinct().withColumn("label", F.lit(1.0))
    training = buying_habits(orders, start).join(came_back, "customer_id", "left").fillna(0.0, ["label"])
    model = Pipeline(stages=[
        VectorAssembler(inputCols=[c for c in now.columns if c != "customer_id"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.001),
    ]).fit(training)
    return model.transform(now).select("customer_id", vector_to_array("probability")[1].alias("purchase_probability"))


def regional_revenue_forecast(orders: DataFrame, as_of: dt.date | str, months: int = 3) -> DataFrame:
    """Expected revenue of each region in each of the ``months`` (12 at most) from ``as_of``, the first day of one.

    The shop is expected to take what it took in the same month of the last year,
    changed as its last twelve months changed against the twelve before. Younger
    shops are not assumed to grow, and a month that was not yet open last year
    is expected to be like the average of the last three. Regions share the
    shop's revenue as they shared that of the last twelve months.
    """
    as_of = _date(as_of)
    if as_of.day != 1:
        raise ValueError(f"as_of must be the first day of a month, not {as_of}")
    ago = (as_of.year - F.year("order_date")) * 12 + as_of.month - F.month("order_date")
    past = orders.where(F.col("order_date") < F.lit(as_of)).withColumn("ago", ago)
    revenue = lambda inside, name: F.coalesce(F.sum(F.when(inside, F.col("total_amount_sar"))), F.lit(0)).cast("double").alias(name)
    per_region = past.groupBy("region").agg(
        revenue(F.col("ago") <= 12, "year"),
        revenue(F.col("ago").between(13, 24), "year_before"),
        revenue(F.col("ago") <= 3, "recent"),
        *[revenue(F.col("ago") == 12 - ahead, f"same_{ahead}") for ahead in range(months)],
        F.max("ago").alias("age"),
    )
    sums = ["year", "year_before", "recent", *[f"same_{ahead}" for ahead in range(months)]]
    shop = per_region.agg(*[F.sum(c).alias(f"all_{c}") for c in sums], F.max("age").alias("shop_age"))
    growth = F.when((F.col("shop_age") >= 24) & (F.col("all_year_before") > 0), F.col("all_year") / F.col("all_year_before")).otherwise(1.0)
    share = F.col("year") / F.when(F.col("all_year") > 0, F.col("all_year"))
    month = lambda ahead: F.struct(
        F.add_months(F.lit(as_of), ahead).alias("forecast_month"),
        F.when(F.col(f"all_same_{ahead}") > 0, F.col(f"all_same_{ahead}") * growth).otherwise(F.col("all_recent") / 3).alias("expected"),
    )
    # One row of totals.
    ahead = per_region.join(F.broadcast(shop)).select("region", share.alias("share"), F.inline(F.array(*[month(i) for i in range(months)])))
    forecast = F.greatest(F.coalesce(F.col("share") * F.col("expected"), F.lit(0.0)), F.lit(0.0))
    return ahead.select("region", "forecast_month", forecast.alias("forecast_revenue")).orderBy("region", "forecast_month")


def run_reorder_plan(spark: SparkSession, tables_dir: str, as_of: dt.date | str = "2024-10-01") -> DataFrame:
    t = load_tables(spark, tables_dir)
    return reorder_plan(t.products, t.lines, t.orders, as_of)


def run_purchase_propensity(spark: SparkSession, tables_dir: str, as_of: dt.date | str = "2024-10-01") -> DataFrame:
    return purchase_propensity(load_tables(spark, tables_dir).orders, as_of)


def run_regional_revenue_forecast(spark: SparkSession, tables_dir: str, as_of: dt.date | str = "2024-10-01") -> DataFrame:
    return regional_revenue_forecast(load_tables(spark, tables_dir).orders, as_of)
