"""Order-level sales reports against their DuckDB references."""

from __future__ import annotations

import pytest

from souqlens.plans import sales, sales_sql
from tests.oracle import assert_same_rows, duck

CASES = [
    (sales.run_monthly_sales_yoy, sales_sql.MONTHLY_SALES_YOY_SQL),
    (sales.run_monthly_sales_yoy_as_written, sales_sql.MONTHLY_SALES_YOY_AS_WRITTEN_SQL),
    (sales.run_annual_trend, sales_sql.ANNUAL_TREND_SQL),
    (sales.run_quarterly_sales_yoy, sales_sql.QUARTERLY_SALES_YOY_SQL),
    (sales.run_daily_sales, sales_sql.DAILY_SALES_SQL),
    (sales.run_regional_performance, sales_sql.REGIONAL_PERFORMANCE_SQL),
    (sales.run_regional_performance_as_written, sales_sql.REGIONAL_PERFORMANCE_AS_WRITTEN_SQL),
    (sales.run_payment_device_analysis, sales_sql.PAYMENT_DEVICE_ANALYSIS_SQL),
    (sales.run_payment_device_analysis_as_written, sales_sql.PAYMENT_DEVICE_ANALYSIS_AS_WRITTEN_SQL),
    (sales.run_payment_distribution, sales_sql.PAYMENT_DISTRIBUTION_SQL),
    (sales.run_order_status_breakdown, sales_sql.ORDER_STATUS_BREAKDOWN_SQL),
    (sales.run_weekday_hour_sales, sales_sql.WEEKDAY_HOUR_SALES_SQL),
    (sales.run_tax_shipping_summary, sales_sql.TAX_SHIPPING_SUMMARY_SQL),
    (sales.run_regional_fulfillment, sales_sql.REGIONAL_FULFILLMENT_SQL),
    (sales.run_shipping_provider_performance, sales_sql.SHIPPING_PROVIDER_PERFORMANCE_SQL),
    (sales.run_coupon_performance, sales_sql.COUPON_PERFORMANCE_SQL),
    (sales.run_new_vs_returning_monthly, sales_sql.NEW_VS_RETURNING_MONTHLY_SQL),
    (sales.run_first_order_cohorts, sales_sql.FIRST_ORDER_COHORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sales_reports_match_reference(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sales_reports_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)
