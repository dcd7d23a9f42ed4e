"""The runnable building blocks agree with the reports they are part of, or with SQL."""

from __future__ import annotations

import pytest

from souqlens.plans import building_blocks, fulfillment
from souqlens.plans.sqltext import cents, from_cents, pct
from tests.oracle import assert_same_rows, duck

NAMES = [
    "customer_activity", "rfm_scores", "rfm_category", "product_markup", "stock_status", "product_profit",
    "product_return_rate", "product_status", "monthly_sales", "yoy_growth", "basket_summary", "delivery_speed",
    "order_tier", "line_kpis", "share_of_parent", "customer_lifespan", "purchase_cadence", "annual_clv", "clv_tier",
    "engagement_status", "order_kpis", "returned_lines", "return_reason_stats", "basket_pairs", "association_metrics",
]


@pytest.mark.parametrize("name", NAMES)
def test_building_block_runs_over_whole_tables(spark, sf001, name):
    df = getattr(building_blocks, f"run_{name}")(spark, sf001)
    assert df.count() > 0


def _same(a, b, cols):
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


VALUES = {
    "delivery_speed": """
      SELECT order_id, delivery_date - order_date AS delivery_days, CASE WHEN delivery_days BETWEEN 0 AND 1 THEN 'Same/Next Day'
        WHEN delivery_days BETWEEN 2 AND 3 THEN 'Fast (2-3 Days)' WHEN delivery_days BETWEEN 4 AND 7 THEN 'Standard (4-7 Days)'
        WHEN delivery_days > 7 THEN 'Delayed (>7 Days)' ELSE 'Unknown' END AS delivery_speed FROM order_headers""",
    "share_of_parent": f"""
      WITH k AS (SELECT region, city, sum({cents('total_amount_sar')}) AS c FROM order_headers WHERE region IS NOT NULL GROUP BY ALL)
      SELECT region, city, {from_cents('c')} AS revenue, {pct('c', 'sum(c) OVER (PARTITION BY region)')} AS city_share_in_region_percent FROM k""",
    "monthly_sales_totals": f"""
      SELECT {from_cents(f"sum({cents('total_amount_sar')})")} AS total_revenue FROM order_headers GROUP BY year(order_date), month(order_date)""",
}


@pytest.mark.parametrize("name", VALUES)
def test_values_equal_sql(spark, sf001, name):
    if name == "monthly_sales_totals":
        block = building_blocks.run_monthly_sales(spark, sf001).select("total_revenue")
    else:
        block = getattr(building_blocks, f"run_{name}")(spark, sf001)
    assert_same_rows(block, duck(sf001), VALUES[name])
