"""Approximate reports within their error bounds; learned views beat simple baselines on held-out rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from souqlens.plans import approximate, customers
from souqlens.sources import load_tables


@pytest.fixture(scope="module")
def sf01(sf001):
    return sf001.replace("sf0.01", "sf0.1")


def test_approx_unique_buyers_within_bounds(spark, sf01):
    t = load_tables(spark, sf01)
    got = approximate.approx_unique_buyers(t.orders)
    exact = t.orders.groupBy("order_date", "region").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("exact")
    )
    j = got.join(exact, [got["order_date"] == exact["order_date"], got["region"].eqNullSafe(exact["region"])], "full")
    rows = j.select("total_orders", "n", "approx_buyers", "exact").collect()
    assert all(r.total_orders == r.n for r in rows)
    err = [abs(r.approx_buyers - r.exact) / r.exact for r in rows]
    assert all(e <= 0.15 for e in err)
    assert sum(e <= 0.05 for e in err) >= 0.95 * len(err)
    assert all(r.approx_buyers == r.exact for r in rows if r.exact <= 20)


def test_approx_percentiles_within_rank_error(spark, sf001):
    t = load_tables(spark, sf001)
    got = approximate.approx_order_value_percentiles(t.orders).collect()
    for r in got:
        totals = sorted(
            float(x[0])
            for x in t.orders.where(F.col("region").eqNullSafe(F.lit(r.region))).select("total_amount_sar").collect()
        )
        n = len(totals)
        assert r.total_orders == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            assert v in totals
            assert sum(x <= v for x in totals) / n >= q - 0.01
            assert sum(x < v for x in totals) / n <= q + 0.01


def test_approx_rfm_scores_close_to_exact(spark, sf01):
    t = load_tables(spark, sf01)
    approx = approximate.approx_rfm_scores(t.shoppers, t.orders).alias("a")
    exact = customers.rfm_segmentation(t.shoppers, t.orders).alias("e")
    j = approx.join(exact, "customer_id")
    for s in ("r_score", "m_score"):
        assert j.where(F.abs(F.col(f"a.{s}") - F.col(f"e.{s}")) > 1).count() == 0
    # Equal measures always get equal scores.
    assert approx.groupBy("frequency").agg(F.count_distinct("f_score").alias("k")).where("k > 1").count() == 0


def test_heavy_hitters_against_exact_counts(spark, sf001):
    lines = load_tables(spark, sf001).lines
    total = lines.count()
    exact = {r.product_id: r["count"] for r in lines.groupBy("product_id").count().collect()}
    got = {r.product_id: r.approx_lines for r in approximate.heavy_hitter_products(lines, 0.005).collect()}
    for p, n in exact.items():
        if n >= 0.005 * total:
            assert p in got
    for p, n in got.items():
        assert exact[p] >= (0.005 - 0.001) * total
        assert abs(n - exact[p]) <= 0.0005 * total
