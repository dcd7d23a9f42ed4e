"""Customer reports against their DuckDB references, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from souqlens.operators.ranking import global_ntile, global_row_number
from souqlens.plans import customers, customers_sql, dashboards, products_sql
from souqlens.sources import load_tables
from tests.oracle import assert_same_rows, duck


def test_rfm_segmentation_matches_reference(spark, sf001):
    df = customers.run_rfm_segmentation(spark, sf001)
    assert_same_rows(df, duck(sf001), customers_sql.RFM_SEGMENTATION_SQL, ordered=True)


def test_rfm_segmentation_as_written_matches_reference(spark, sf001):
    df = customers.run_rfm_segmentation_as_written(spark, sf001)
    assert_same_rows(df, duck(sf001), customers_sql.RFM_SEGMENTATION_AS_WRITTEN_SQL, ordered=True)


def test_customer_lifetime_value_matches_reference(spark, sf001):
    df = customers.run_customer_lifetime_value(spark, sf001)
    assert_same_rows(df, duck(sf001), customers_sql.CUSTOMER_LIFETIME_VALUE_SQL, ordered=True)


def test_top_customers_matches_reference(spark, sf001):
    df = customers.run_top_customers(spark, sf001)
    assert_same_rows(df, duck(sf001), customers_sql.TOP_CUSTOMERS_SQL, ordered=True)






MORE = [
    (customers.run_segment_summary, customers_sql.SEGMENT_SUMMARY_SQL),
    (customers.run_coupon_uplift_by_segment, customers_sql.COUPON_UPLIFT_BY_SEGMENT_SQL),
    (customers.run_repeat_purchase_gaps, customers_sql.REPEAT_PURCHASE_GAPS_SQL),
    (customers.run_city_penetration, customers_sql.CITY_PENETRATION_SQL),
    (customers.run_segment_vs_rfm, customers_sql.SEGMENT_VS_RFM_SQL),
    (customers.run_customer_360, customers_sql.CUSTOMER_360_SQL),
    (customers.run_rfm_segment_migration, customers_sql.RFM_SEGMENT_MIGRATION_SQL),
    (customers.run_monthly_rfm_snapshots, customers_sql.MONTHLY_RFM_SNAPSHOTS_SQL),
    (dashboards.run_financial_kpis, products_sql.FINANCIAL_KPIS_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_customer_views_match_reference(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_snapshots_of_more_shoppers_make_more_tasks(spark, sf0001, monkeypatch):
    parts = []
    monkeypatch.setattr(customers, "SHOPPERS_PER_TASK", 10)

    def noted(df, *args, partitions=None, **named):
        parts.append((partitions, df))
        return global_ntile(df, *args, partitions=partitions, **named)

    monkeypatch.setattr(customers, "global_ntile", noted)
    t = load_tables(spark, sf0001)
    customers.monthly_rfm_snapshots(t.shoppers, t.orders, "2024-12-01", "2025-01-01")
    wanted = -(-t.shoppers.count() // 10)
    assert wanted > 8
    assert [p for p, _ in parts] == [wanted] * 3
    assert parts[0][1].select(F.spark_partition_id()).distinct().count() > 8


def test_snapshots_of_repeated_and_unknown_shoppers(spark):
    """Shopper 3 is listed twice, 9 not at all; orders lie before, between and after the snapshots."""
    day = dt.date.fromisoformat
    orders = [(1, "2023-05-09", 5), (1, "2024-01-31", 7), (2, "2024-02-01", 1), (3, "2024-02-15", 2), (9, "2024-01-01", 8), (3, "2024-09-01", 4)]
    bought = spark.createDataFrame([(c, day(d), a) for c, d, a in orders], "customer_id long, order_date date, amount int")
    bought = bought.withColumn("total_amount_sar", F.col("amount").cast("decimal(18,2)"))
    shoppers = spark.createDataFrame([(1,), (2,), (3,), (3,), (4,)], "customer_id long")
    got = defaultdict(lambda: [0, 0, 0])
    for r in customers.monthly_rfm_snapshots(shoppers, bought, "2024-01-01", "2024-04-01").collect():
        for i, name in enumerate(("customers", "buyers", "monetary")):
            got[str(r["snapshot_date"])][i] += r[name] or 0
    assert got == {"2024-01-01": [5, 1, 5], "2024-02-01": [5, 1, 12], "2024-03-01": [5, 4, 17], "2024-04-01": [5, 4, 17]}
    assert customers.monthly_rfm_snapshots(shoppers, bought.limit(0)).collect() == []


def test_snapshots_order_one_row_per_change(spark, sf0001, monkeypatch):
    ordered = []

    def noted(df, *args, **named):
        ordered.append(df.count())
        return global_row_number(df, *args, **named)

    monkeypatch.setattr(customers, "global_row_number", noted)
    t = load_tables(spark, sf0001)
    customers.monthly_rfm_snapshots(t.shoppers, t.orders)
    assert len(ordered) == 3
    assert max(ordered) <= t.shoppers.count() + t.orders.count()
