"""Forecasts against what happened after the report date, and without any later orders."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from souqlens.plans import forecasts
from souqlens.sources import load_tables
from tests.conftest import data_root

DATES = ["2024-10-01", "2024-04-01", "2023-10-01"]


@pytest.fixture(scope="module")
def tables(spark):
    return load_tables(spark, f"{data_root()}/sf0.1")


@pytest.mark.parametrize("day", DATES)
def test_forecast_beats_last_quarter(tables, day):
    plan = {r["product_id"]: r["forecast_units"] for r in forecasts.reorder_plan(tables.products, tables.lines, tables.orders, day).collect()}
    sql = f"""
      SELECT product_id, coalesce(sum(quantity) FILTER (order_date >= DATE '{day}'), 0), coalesce(sum(quantity) FILTER (order_date < DATE '{day}'), 0)
      FROM (SELECT DISTINCT ON (item_id) * FROM '{data_root()}/sf0.1/order_lines.parquet') JOIN '{data_root()}/sf0.1/order_headers.parquet' USING (order_id)
      WHERE order_date >= DATE '{day}' - 90 AND order_date < DATE '{day}' + 90 GROUP BY 1"""
    sold = {p: (int(after), int(before)) for p, after, before in duckdb.sql(sql).fetchall()}
    pairs = [(forecast, *sold.get(p, (0, 0))) for p, forecast in plan.items()]
    assert sum(after for _, after, _ in pairs) >= 20_000
    assert sum(abs(f - after) for f, after, _ in pairs) <= 0.9 * sum(abs(before - after) for _, after, before in pairs)


@pytest.mark.parametrize("day", DATES)
def test_likely_buyers_do_buy(tables, day):
    start = dt.date.fromisoformat(day)
    came = tables.orders.where((F.col("order_date") >= start) & (F.col("order_date") < start + dt.timedelta(90))).select("customer_id").distinct()
    scores = forecasts.purchase_propensity(tables.orders, day)
    rows = scores.join(came.withColumn("came", F.lit(1)), "customer_id", "left").fillna(0, ["came"]).toPandas()
    ranks = rows["purchase_probability"].rank()
    n = int(rows["came"].sum())
    area = (ranks[rows["came"] == 1].sum() - n * (n + 1) / 2) / (n * (len(rows) - n))
    assert len(rows) >= 5000 and area >= 0.68
    assert abs(rows["purchase_probability"].mean() - n / len(rows)) <= 0.1


@pytest.mark.parametrize("day", ["2024-10-01", "2023-10-01"])
def test_regional_forecast_knows_the_season(tables, day):
    start = dt.date.fromisoformat(day)
    rows = forecasts.regional_revenue_forecast(tables.orders, day).collect()
    sql = f"""
      SELECT region, date_trunc('month', order_date)::date, sum(total_amount_sar)::double
      FROM '{data_root()}/sf0.1/order_headers.parquet' WHERE order_date >= DATE '{day}' - 90 GROUP BY 1, 2"""
    sold = {(region, month): revenue for region, month, revenue in duckdb.sql(sql).fetchall()}
    recent = dict(duckdb.sql(f"""
      SELECT region, sum(total_amount_sar)::double / 90 FROM '{data_root()}/sf0.1/order_headers.parquet'
      WHERE order_date >= DATE '{day}' - 90 AND order_date < DATE '{day}' GROUP BY 1""").fetchall())
    months = {start.replace(month=start.month + i): days for i, days in enumerate((31, 30, 31))}
    assert {(r["region"], r["forecast_month"]) for r in rows} == {(region, month) for region in recent for month in months}
    error = sum(abs(r["forecast_revenue"] - sold.get((r["region"], r["forecast_month"]), 0)) for r in rows)
    plain = sum(abs(recent[region] * days - sold.get((region, month), 0)) for region in recent for month, days in months.items())
    assert error <= 0.5 * plain


def test_young_shop_is_not_expected_to_grow(spark):
    # Made-up orders: 30 a month in the north and 10 in the south for half a year.
    rows = [(region, dt.date(2024, month, 5), amount) for month in range(1, 7) for region, amount in (("North", 30), ("South", 10))]
    orders = spark.createDataFrame(rows, "region string, order_date date, total_amount_sar int")
    got = {(r[0], r[1].month): r[2] for r in forecasts.regional_revenue_forecast(orders, "2024-07-01").collect()}
    assert got == pytest.approx({(region, month): amount for month in (7, 8, 9) for region, amount in (("North", 30), ("South", 10))})
    with pytest.raises(ValueError):
        forecasts.regional_revenue_forecast(orders, "2024-07-02")


def test_later_orders_change_nothing(spark, sf0001):
    t = load_tables(spark, sf0001)
    past = t.orders.where("order_date < '2023-07-01'")
    for build in (
        lambda orders: forecasts.reorder_plan(t.products, t.lines, orders, "2023-07-01"),
        lambda orders: forecasts.purchase_propensity(orders, "2023-07-01"),
        lambda orders: forecasts.regional_revenue_forecast(orders.na.fill("", ["region"]), "2023-07-01"),
    ):
        assert sorted(map(tuple, build(t.orders).collect())) == sorted(map(tuple, build(past).collect()))


def test_units_to_order(spark):
    # A made-up product that sold 9 units in each of the last two quarters.
    products = spark.createDataFrame([(1, 10, 5, True), (2, None, 5, True), (3, 0, 7, True), (4, 0, 0, False)], "product_id long, stock_quantity int, reorder_level int, is_active boolean")
    orders = spark.createDataFrame([(i, 1, dt.date(2024, 9, 1) - dt.timedelta(90 * i)) for i in range(8)], "order_id long, customer_id long, order_date date")
    lines = spark.createDataFrame([(f"{i}-1", i, 1, 9) for i in range(8)], "item_id string, order_id long, product_id long, quantity int")
    plan = {r["product_id"]: (r["forecast_units"], r["order_units"]) for r in forecasts.reorder_plan(products, lines, orders, "2024-10-01").collect()}
    assert plan == {1: (9.0, 4), 2: (0.0, None), 3: (0.0, 7)}


def test_without_history(spark, sf0001):
    t = load_tables(spark, sf0001)
    assert forecasts.purchase_propensity(t.orders, "2010-01-01").count() == 0
    first = t.orders.agg(F.min("order_date")).first()[0]
    new = forecasts.purchase_propensity(t.orders, first + dt.timedelta(1)).collect()
    assert new and {r["purchase_probability"] for r in new} == {0.5}
    plan = forecasts.reorder_plan(t.products, t.lines, t.orders, "2010-01-01").collect()
    assert plan and {r["forecast_units"] for r in plan} == {0.0}
