"""Fulfillment and returns reports against their DuckDB references."""

from __future__ import annotations

import pytest

from souqlens.plans import fulfillment, fulfillment_sql
from tests.oracle import assert_same_rows, duck

CASES = [
    (fulfillment.run_order_fulfillment, fulfillment_sql.ORDER_FULFILLMENT_SQL),
    (fulfillment.run_order_fulfillment_as_written, fulfillment_sql.ORDER_FULFILLMENT_AS_WRITTEN_SQL),
    (fulfillment.run_return_analysis, fulfillment_sql.RETURN_ANALYSIS_SQL),
    (fulfillment.run_return_analysis_as_written, fulfillment_sql.RETURN_ANALYSIS_AS_WRITTEN_SQL),
    (fulfillment.run_return_reason_summary, fulfillment_sql.RETURN_REASON_SUMMARY_SQL),
    (fulfillment.run_city_return_drivers, fulfillment_sql.CITY_RETURN_DRIVERS_SQL),
    (fulfillment.run_return_rate_by_provider_category, fulfillment_sql.RETURN_RATE_BY_PROVIDER_CATEGORY_SQL),
    (fulfillment.run_header_line_reconciliation, fulfillment_sql.HEADER_LINE_RECONCILIATION_SQL),
    (fulfillment.run_delivery_delay_returns, fulfillment_sql.DELIVERY_DELAY_RETURNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_fulfillment_reports_match_reference(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_fulfillment_reports_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)


def test_order_fulfillment_keeps_sort_order(spark, sf001):
    assert_same_rows(
        fulfillment.run_order_fulfillment(spark, sf001), duck(sf001), fulfillment_sql.ORDER_FULFILLMENT_SQL, ordered=True
    )
