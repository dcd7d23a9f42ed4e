"""Line-level profit, return timing, recommendations and standard spellings against SQL, and laws on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from souqlens.plans import allocation, allocation_sql, profit, profit_sql, recommendations, recommendations_sql, repair, repair_sql, returns, returns_sql, standards, standards_sql
from souqlens.sources import load_tables
from tests.oracle import assert_same_rows, duck

CASES = [
    (profit.run_sales_fact_lines, profit_sql.SALES_FACT_LINES_SQL),
    (profit.run_profit_at_sale_cost, profit_sql.PROFIT_AT_SALE_COST_SQL),
    (profit.run_monthly_income_statement, profit_sql.MONTHLY_INCOME_STATEMENT_SQL),
    (allocation.run_allocate_open_orders, allocation_sql.ALLOCATE_OPEN_ORDERS_SQL),
    (profit.run_profit_change_drivers, profit_sql.PROFIT_CHANGE_DRIVERS_SQL),
    (profit.run_price_realisation, profit_sql.PRICE_REALISATION_SQL),
    (returns.run_return_timing, returns_sql.RETURN_TIMING_SQL),
    (recommendations.run_product_recommendations, recommendations_sql.PRODUCT_RECOMMENDATIONS_SQL),
    (standards.run_standardise_text_values, standards_sql.STANDARD_VALUES_SQL),
    (repair.run_repair_missing_values, repair_sql.FILLED_VALUES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_equals_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_shares_add_up_to_header_amounts(spark, sf001):
    facts = profit.run_sales_fact_lines(spark, sf001).groupBy("order_id").agg(F.sum("shipping_share").alias("s"), F.sum("tax_share").alias("t"))
    headers = load_tables(spark, sf001).orders
    assert facts.join(headers, "order_id").where("s <> shipping_cost_sar or t <> tax_sar").count() == 0


def test_missing_cents_go_to_the_largest_remainders(spark):
    rows = [("a", 1, "10.00", "1.00"), ("b", 1, "10.00", "1.00"), ("c", 1, "10.00", "1.00"), ("d", 2, "0.05", None), ("e", 2, "0.05", "0.00"),
            ("f", 3, "1.00", "2.00"), ("g", 3, "1.00", "1.00"), ("h", 4, "0.03", "-1.00"), ("i", 4, "0.03", "-1.00")]
    table = spark.createDataFrame(rows, "k string, g int, a string, w string").selectExpr("k", "g", "cast(a as decimal(18,2)) a", "cast(w as decimal(18,2)) w")
    got = {r["k"]: str(r["part"]) for r in profit.split_by_weight(table, "a", "w", "g", "k", "part").collect()}
    assert got == {"a": "3.34", "b": "3.33", "c": "3.33", "d": "0.03", "e": "0.02", "f": "0.67", "g": "0.33", "h": "0.02", "i": "0.01"}


def test_stock_goes_to_the_oldest_orders(spark):
    orders = [(i, dt.date(2024, 5, d), s) for i, d, s in ((1, 3, "Processing"), (2, 1, " processing "), (3, 1, "PROCESSING"), (4, 1, "Shipped"), (5, 9, None))]
    orders = spark.createDataFrame(orders, "order_id long, order_date date, order_status string")
    lines = [("1a", 1, 7, 4), ("2a", 2, 7, 3), ("2b", 2, 8, 1), ("3a", 3, 7, 5), ("4a", 4, 7, 9), ("3b", 3, 7, 0), ("1b", 1, 9, None)]
    lines = spark.createDataFrame(lines, "item_id string, order_id long, product_id long, quantity int")
    products = spark.createDataFrame([(7, 10), (8, -2)], "product_id long, stock_quantity int")
    got = {r["item_id"]: (r["allocated_units"], r["missing_units"], r["order_complete"]) for r in allocation.allocate_open_orders(lines, orders, products).collect()}
    assert got == {"2a": (3, 0, False), "2b": (0, 1, False), "3a": (5, 0, True), "1a": (2, 2, False)}


def test_cost_changes_on_the_order_date(spark):
    day = lambda d: dt.date(2024, 5, d)
    money = lambda v: None if v is None else Decimal(v)
    orders = spark.createDataFrame([(d, day(d)) for d in (1, 9, 10, 20, 30)], "order_id long, order_date date")
    lines = spark.createDataFrame([(str(d), d, 7, f"c{d}", 2, Decimal(100)) for d in (1, 9, 10, 20, 30)],
                                  "item_id string, order_id long, product_id long, category string, quantity int, item_total_sar decimal(18,2)")
    costs = [(1, 7, day(5), "10"), (2, 7, day(10), "99"), (3, 7, day(10), "20"), (4, 7, day(25), None)]
    costs = spark.createDataFrame([(i, p, d, money(c)) for i, p, d, c in costs], "cost_id long, product_id long, valid_from date, cost_price_sar decimal(18,2)")
    got = {r["category"]: r["net_profit"] for r in profit.profit_at_sale_cost(lines, orders, costs).collect()}
    assert got == {"c1": None, "c9": Decimal(80), "c10": Decimal(60), "c20": Decimal(60), "c30": None}


def test_the_usual_value_wins_and_ties_go_to_the_smallest(spark):
    rows = [("Riyadh", "B"), ("riyadh ", "A"), ("RIYADH", "B"), ("Abha", "D"), ("Abha", "C"), (None, "E"), ("Taif", None)]
    table = spark.createDataFrame(rows, "city string, region string")
    usual = repair.most_common(table, F.lower(standards.tidy(F.col("city"))), "region")
    assert {tuple(r) for r in usual.collect()} == {("riyadh", "B"), ("abha", "C")}


def test_profit_change_is_explained_in_full(spark):
    """Made-up sales of one unit cost: 10 units at 5 become 20 at 6 with 10 off, another product is new, a third is gone."""
    orders = spark.createDataFrame([(1, dt.date(2023, 5, 1), None), (2, dt.date(2024, 5, 1), "Delivered"), (3, dt.date(2024, 5, 1), " cancelled")],
                                   "order_id long, order_date date, order_status string")
    rows = [("a", 1, 7, 10, "5", "50"), ("b", 2, 7, 20, "6", "110"), ("c", 2, 8, 1, "9", "9"), ("d", 1, 9, 2, "4", "8"), ("e", 3, 7, 99, "1", "99")]
    lines = spark.createDataFrame([(i, o, p, q, Decimal(u), Decimal(v)) for i, o, p, q, u, v in rows],
                                  "item_id string, order_id long, product_id long, quantity int, unit_price_sar decimal(18,2), item_total_sar decimal(18,2)")
    products = spark.createDataFrame([(p, "Toys", Decimal(3)) for p in (7, 8, 9)], "product_id long, category string, cost_price_sar decimal(18,2)")
    costs = spark.createDataFrame([(1, 7, dt.date(2024, 1, 1), Decimal(4))], "cost_id long, product_id long, valid_from date, cost_price_sar decimal(18,2)")
    [row] = profit.profit_change_drivers(lines, orders, products, costs).collect()
    assert [int(v) if k != "category" else v for k, v in row.asDict().items()] == [2024, "Toys", 22, 36, 20, 20, -10, -20, 6, -2]
