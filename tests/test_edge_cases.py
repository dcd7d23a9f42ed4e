"""Hand-built cases for the tricky rules: NULL ordering, growth, bands, fan-out, shares, pairs and rounding.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from souqlens.functions import delivery_speed, order_tier, product_status, round_ratio, stock_status
from souqlens.plans import customers, fulfillment, sales
from souqlens.sources import SCHEMAS

D = Decimal


def _frame(spark, table, rows):
    schema = SCHEMAS[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def _order(i, customer, day, total, **extra):
    row = dict(order_id=i, customer_id=customer, order_date=day, total_amount_sar=D(total),
               subtotal_sar=D(total), shipping_cost_sar=D("0.00"), tax_sar=D("0.00"), num_items=1,
               loaded_at=dt.datetime(2024, 1, 1))
    row.update(extra)
    return row


def test_rfm_nulls_are_worst_by_default_and_best_as_written(spark):
    shoppers = _frame(spark, "shoppers", [dict(customer_id=c) for c in range(1, 6)])
    as_of = dt.date(2024, 3, 1)
    orders = []
    oid = 100
    for c, n, recency in [(2, 1, 40), (3, 2, 30), (4, 3, 20), (5, 4, 10)]:
        for _ in range(n):
            oid += 1
            orders.append(_order(oid, c, as_of - dt.timedelta(days=recency), "100.00"))
    orders = _frame(spark, "order_headers", orders)
    fixed = {r.customer_id: (r.r_score, r.f_score, r.m_score, r.customer_category)
             for r in customers.rfm_segmentation(shoppers, orders, as_of).collect()}
    assert fixed == {1: (1, 1, 1, "Lost"), 2: (2, 2, 2, "Lost"), 3: (3, 3, 3, "Loyal Customers"),
                     4: (4, 4, 4, "Champions"), 5: (5, 5, 5, "Champions")}
    quirky = {r.customer_id: (r.r_score, r.f_score, r.m_score, r.customer_category)
              for r in customers.rfm_segmentation(shoppers, orders, as_of, as_written=True).collect()}
    assert quirky[1] == (5, 1, 1, "New Customers")
    assert quirky[2] == (1, 2, 2, "Lost")


def test_ntile_sizes_with_ties(spark):
    shoppers = _frame(spark, "shoppers", [dict(customer_id=c) for c in range(1, 8)])
    orders = _frame(spark, "order_headers", [_order(c, c, dt.date(2024, 1, 1), "10.00") for c in range(1, 8)])
    got = [r.f_score for r in customers.rfm_segmentation(shoppers, orders, dt.date(2024, 2, 1)).orderBy("customer_id").collect()]
    assert got == [1, 1, 2, 2, 3, 4, 5]


def test_growth_modes(spark):
    rows, oid = [], 0
    for year, n in [(2021, 10), (2022, 15), (2024, 33)]:
        for _ in range(n):
            oid += 1
            rows.append(_order(oid, 1, dt.date(year, 1, 5), "10.00"))
    orders = _frame(spark, "order_headers", rows)
    fixed = [r.yoy_orders_growth_percent for r in sales.monthly_sales_yoy(orders).collect()]
    quirky = [r.yoy_orders_growth_percent for r in sales.monthly_sales_yoy(orders, as_written=True).collect()]
    assert fixed == [None, D("50.00"), None]
    assert quirky == [None, D("0.00"), D("100.00")]


def test_regional_fan_out(spark):
    shoppers = _frame(spark, "shoppers", [dict(customer_id=1, city="X"), dict(customer_id=2, city="X"),
                                          dict(customer_id=3, city="X"), dict(customer_id=4, city="Y")])
    orders = _frame(spark, "order_headers", [
        _order(1, 1, dt.date(2024, 1, 1), "100.00", region="R", city="X"),
        _order(2, 2, dt.date(2024, 1, 1), "50.00", region="R", city="X"),
        _order(3, 4, dt.date(2024, 1, 1), "200.00", region="R", city="Y"),
        _order(4, 4, dt.date(2024, 1, 1), "80.00", region="R", city="Z"),
    ])
    fixed = {r.city: r for r in sales.regional_performance(orders, shoppers).collect()}
    quirky = {r.city: r for r in sales.regional_performance(orders, shoppers, as_written=True).collect()}
    assert (fixed["X"].total_revenue, fixed["X"].city_rank_in_region, fixed["X"].avg_order_value) == (
        D("150.00"), 2, D("75.00"))
    assert (quirky["X"].total_revenue, quirky["X"].city_rank_in_region, quirky["X"].avg_order_value) == (
        D("450.00"), 1, D("75.00"))
    assert (fixed["Z"].total_revenue, fixed["Z"].total_customers_in_city) == (D("80.00"), 0)


def test_reason_share_modes(spark):
    lines = _frame(spark, "order_lines", [
        dict(item_id=f"1-{i}", order_id=1, product_id=9, quantity=1, unit_price_sar=D("1.00"),
             item_total_sar=D("1.00"), return_status="Returned", return_reason=reason, loaded_at=dt.datetime(2024, 1, 1))
        for i, reason in enumerate(["Defective", "Defective", "Defective", "Wrong Item"])
    ])
    orders = _frame(spark, "order_headers", [_order(1, 1, dt.date(2024, 1, 1), "4.00")])
    shoppers = _frame(spark, "shoppers", [dict(customer_id=1)])
    fixed = {r.return_reason: r.reason_share_percent for r in fulfillment.return_analysis(lines, orders, shoppers).collect()}
    quirky = {r.return_reason: r.reason_share_percent
              for r in fulfillment.return_analysis(lines, orders, shoppers, as_written=True).collect()}
    assert fixed == {"Defective": D("75.00"), "Wrong Item": D("25.00")}
    assert quirky == {"Defective": D("100.00"), "Wrong Item": D("100.00")}


def test_category_list_and_empty_orders(spark):
    lines = _frame(spark, "order_lines", [
        dict(item_id=f"1-{i}", order_id=1, product_id=i, category=c, unit_price_sar=D("1.00"),
             loaded_at=dt.datetime(2024, 1, 1)) for i, c in enumerate(["B", "A", "B", None])
    ])
    orders = _frame(spark, "order_headers", [_order(1, 1, dt.date(2024, 1, 1), "4.00"),
                                             _order(2, 1, dt.date(2024, 1, 2), "4.00")])
    shoppers = _frame(spark, "shoppers", [dict(customer_id=1)])
    got = {r.order_id: (r.categories_purchased, r.line_items) for r in
           fulfillment.order_fulfillment(orders, shoppers, lines).collect()}
    assert got == {1: ("A, B", 4), 2: (None, 0)}


@pytest.mark.parametrize("num,den,scale,want", [
    (D("1.005"), 1, 2, D("1.01")), (D("-1.005"), 1, 2, D("-1.01")), (2, 3, 2, D("0.67")), (1, 0, 2, None),
    (1, -8, 2, D("-0.13")), (150, 100, 1, D("1.5")), (D("0.125"), 1, 2, D("0.13")),
])
def test_round_ratio_half_away_from_zero(spark, num, den, scale, want):
    row = spark.range(1).select(round_ratio(F.lit(num), F.lit(den), scale).alias("v")).first()
    assert row.v == want


def test_band_boundaries(spark):
    df = spark.createDataFrame(
        [(10, 10, 1, 50, 1, "1000.00"), (15, 10, 1, 20, 2, "999.99"), (16, 10, 0, 50, 3, "200.00"),
         (None, 10, 1, 4, 4, "199.99"), (5, 10, None, 0, 7, "10.00"), (5, 10, 1, 5, 8, "10.00")],
        "stock int, reorder int, profit int, times int, days int, total string",
    ).withColumn("total", F.col("total").cast("decimal(18,2)"))
    rows = df.select(
        stock_status(F.col("stock"), F.col("reorder")).alias("s"),
        product_status(F.col("profit"), F.col("times")).alias("p"),
        delivery_speed(F.col("days")).alias("d"),
        order_tier(F.col("total")).alias("t"),
    ).collect()
    assert [r.s for r in rows] == ["Reorder Now", "Low Stock", "Adequate", "Adequate", "Reorder Now", "Reorder Now"]
    assert [r.p for r in rows] == ["Star Product", "Profitable", "Loss Maker", "Low Mover", "Low Mover", "Average"]
    assert [r.d for r in rows] == ["Same/Next Day", "Fast (2-3 Days)", "Fast (2-3 Days)", "Standard (4-7 Days)",
                                   "Standard (4-7 Days)", "Delayed (>7 Days)"]
    assert [r.t for r in rows] == ["Premium", "High Value", "Medium Value", "Low Value", "Low Value", "Low Value"]


def test_clv_cases(spark):
    shoppers = _frame(spark, "shoppers", [dict(customer_id=c) for c in (1, 2, 3)])
    base = dt.date(2024, 1, 1)
    orders = _frame(spark, "order_headers", [
        _order(1, 1, base, "100.00"), _order(2, 1, base + dt.timedelta(days=60), "200.00"),
        _order(3, 2, base, "100.00"),
        _order(4, 3, base, "100.00"), _order(5, 3, base + dt.timedelta(days=1), "100.00"),
    ])
    got = {r.customer_id: (r.purchase_frequency_per_month, r.avg_days_between_orders, r.estimated_annual_clv)
           for r in customers.customer_lifetime_value(shoppers, orders, dt.date(2024, 6, 1)).collect()}
    assert got == {1: (D("1.00"), D("60.0"), D("1800.00")), 2: (D("1.00"), None, D("1200.00")),
                   3: (D("60.00"), D("1.0"), D("72000.00"))}


def test_delivery_delay_returns_bands_and_drops_unknown_orders(spark):
    day = dt.date(2024, 1, 10)
    orders = _frame(spark, "order_headers", [
        _order(1, 1, day, "10.00", delivery_date=day + dt.timedelta(days=1)),
        _order(2, 1, day, "10.00", delivery_date=day + dt.timedelta(days=9)),
        _order(3, 1, day, "10.00", delivery_date=None),
        _order(4, 1, day, "10.00", delivery_date=day - dt.timedelta(days=2)),
    ])

    def line(item, order, status, reason=None, quantity=1):
        return dict(item_id=item, order_id=order, product_id=1, quantity=quantity, unit_price_sar=D("10.00"),
                    item_total_sar=D("10.00"), return_status=status, return_reason=reason,
                    loaded_at=dt.datetime(2024, 1, 11))

    lines = _frame(spark, "order_lines", [
        line("1-1", 1, "Not Returned"),
        line("2-1", 2, "Returned", "Late Delivery", quantity=3),
        line("2-2", 2, "Not Returned"),
        line("3-1", 3, "Returned", "Damaged", quantity=None),
        line("4-1", 4, "Not Returned"),
        line("9-1", 9, "Returned", "Late Delivery"),
    ])
    got = [tuple(r) for r in fulfillment.delivery_delay_returns(lines, orders).collect()]
    assert got == [
        ("Same/Next Day", 1, 1, 0, D("0.00"), 0, 0, None),
        ("Delayed (>7 Days)", 1, 2, 1, D("50.00"), 3, 1, D("100.00")),
        ("Unknown", 2, 2, 1, D("50.00"), 0, 0, D("0.00")),
    ]


def test_coupon_uplift_is_the_change_of_mean_order_value(spark):
    shoppers = _frame(spark, "shoppers", [dict(customer_id=1, customer_segment="A"),
                                          dict(customer_id=2, customer_segment="B")])
    day = dt.date(2024, 1, 1)
    orders = _frame(spark, "order_headers", [
        _order(1, 1, day, "100.00"),
        _order(2, 1, day, "200.00"),
        _order(3, 1, day, "200.00", coupon_code="SAVE", num_items=3),
        _order(4, 2, day, "50.00"),
        _order(5, 7, day, "999.00", coupon_code="SAVE"),
    ])
    got = {r.customer_segment: r for r in customers.coupon_uplift_by_segment(shoppers, orders).collect()}
    a = got["A"]
    assert (a.coupon_orders, a.plain_orders, a.coupon_share_percent) == (1, 2, D("33.33"))
    assert (a.coupon_avg_order_value, a.plain_avg_order_value, a.uplift_percent) == (D("200.00"), D("150.00"), D("33.33"))
    assert (a.coupon_avg_items, a.plain_avg_items) == (D("3.00"), D("1.00"))
    b = got["B"]
    assert (b.coupon_orders, b.plain_orders, b.coupon_avg_order_value, b.uplift_percent) == (0, 1, None, None)


def test_weekday_hour_groups_and_malformed_times(spark):
    # 2024-01-01 is a Monday (ISO weekday 1); 2024-01-07 is a Sunday (7).
    mon, sun = dt.date(2024, 1, 1), dt.date(2024, 1, 7)
    rows = [
        _order(1, 1, mon, "10.00", order_time="09:15:00"),
        _order(2, 1, mon, "30.00", order_time="9:40"),
        _order(3, 2, sun, "20.00", order_time="23:59:59"),
        _order(4, 2, sun, "40.00", order_time="25:00:00"),
        _order(5, 3, sun, "0.00", order_time="7:6"),
        _order(6, 3, None, "0.00", order_time=None),
    ]
    got = sales.weekday_hour_sales(_frame(spark, "order_headers", rows)).collect()
    assert [tuple(r[:5]) for r in got] == [
        (None, None, None, 1, D("0.00")),
        (1, "Monday", 9, 2, D("40.00")),
        (7, "Sunday", None, 2, D("40.00")),
        (7, "Sunday", 23, 1, D("20.00")),
    ]
    assert sum(r["order_share_percent"] for r in got) == D("100.00")
    assert got[1]["avg_order_value"] == D("20.00")


def test_repeat_purchase_gaps_same_day_and_unknown_buyers(spark):
    d = dt.date(2024, 3, 1)
    shoppers = _frame(spark, "shoppers", [
        dict(customer_id=1, customer_segment="Regular"),
        dict(customer_id=2, customer_segment="Regular"),
    ])
    orders = _frame(spark, "order_headers", [
        _order(1, 1, d, "1.00"),
        _order(2, 1, d, "1.00"),
        _order(3, 1, d + dt.timedelta(days=4), "1.00"),
        _order(4, 2, d, "1.00"),
        _order(5, 9, d, "1.00"),
        _order(6, 9, d + dt.timedelta(days=1), "1.00"),
        _order(7, 1, None, "1.00"),
    ])
    (row,) = customers.repeat_purchase_gaps(shoppers, orders).collect()
    assert row["customer_segment"] == "Regular"
    assert (row["repeat_buyers"], row["gaps"]) == (1, 2)
    assert row["median_gap_days"] == pytest.approx(2.0)
    assert row["p90_gap_days"] == pytest.approx(3.6)
    assert (row["avg_gap_days"], row["same_day_share_percent"]) == (D("2.00"), D("50.00"))
