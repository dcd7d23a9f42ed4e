"""Approximate reports for very large histories: sketches and quantile summaries.

* Distinct buyers use Apache DataSketches HLL sketches (``hll_sketch_agg``),
  which stay exact while a group is small and are mergeable, so daily
  sketches can be stored and unioned for any period later.
* Percentiles use Spark's Greenwald-Khanna summary (``percentile_approx``),
  which returns observed values within a rank error of 1/accuracy.
* Approximate RFM replaces the global tile ordering by four quantile
  thresholds per measure, one aggregate pass with no sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souqlens.functions import rfm_category
from souqlens.plans.common import AsOf, as_of_column
from souqlens.plans.customers import customer_activity
from souqlens.sources import load_tables


def approx_unique_buyers(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per order day and region: exact order count and a sketch estimate of distinct buyers."""
    return (
        orders.groupBy("order_date", "region")
        .agg(
            F.count(F.lit(1)).cast("long").alias("total_orders"),
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast("long").alias("approx_buyers"),
        )
        .orderBy("order_date", "region")
    )


def daily_buyer_sketches(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per order day and region: a mergeable buyer sketch, for storing and unioning over any period."""
    return orders.groupBy("order_date", "region").agg(F.hll_sketch_agg("customer_id", lg_config_k).alias("buyers_sketch"))


def approx_order_value_percentiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per order region: order count and approximate 25th, 50th, 75th and 95th percentile totals."""
    q = F.percentile_approx(F.col("total_amount_sar").cast("double"), [0.25, 0.5, 0.75, 0.95], accuracy)
    g = orders.groupBy("region").agg(F.count(F.lit(1)).cast("long").alias("total_orders"), q.alias("q"))
    return g.select(
        "region", "total_orders", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])]
    ).orderBy("region")


def _quantile_score(key: Column, cuts: Column, tiles: int) -> Column:
    """1 + number of tile thresholds a key exceeds; equal keys get equal scores."""
    return (F.lit(1) + sum(F.when(key > cuts[i], 1).otherwise(0) for i in range(tiles - 1))).cast("int")


def approx_rfm_scores(shoppers: DataFrame, orders: DataFrame, as_of: AsOf = None, tiles: int = 5, accuracy: int = 10000) -> DataFrame:
    """RFM scores from approximate quantile thresholds instead of an exact global ordering.

    Each measure becomes a key where larger is better and a missing value is
    worst (negative infinity); the k/tiles quantiles of the key over all
    shoppers are found in one aggregate, and a shopper's score is one plus
    the number of thresholds its key exceeds.
    """
    act = customer_activity(shoppers, orders, as_of_column(orders, as_of))
    worst = F.lit(float("-inf"))
    keyed = act.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        F.coalesce(-F.col("recency").cast("double"), worst).alias("r_key"),
        F.col("frequency").cast("double").alias("f_key"),
        F.coalesce(F.col("monetary").cast("double"), worst).alias("m_key"),
    )
    probs = [k / tiles for k in range(1, tiles)]
    cuts = keyed.agg(
        *[F.percentile_approx(c, probs, accuracy).alias(c) for c in ("r_key", "f_key", "m_key")]
    )
    # tiles - 1 thresholds per measure: a fixed-size row, read once as literals.
    row = cuts.collect()[0]
    r_cut, f_cut, m_cut = (F.array(*[F.lit(float(v)) for v in row[c]]) for c in ("r_key", "f_key", "m_key"))
    scored = keyed.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        _quantile_score(F.col("r_key"), r_cut, tiles).alias("r_score"),
        _quantile_score(F.col("f_key"), f_cut, tiles).alias("f_score"),
        _quantile_score(F.col("m_key"), m_cut, tiles).alias("m_score"),
    )
    return scored.withColumn(
        "customer_category", rfm_category(F.col("r_score"), F.col("f_score"), F.col("m_score"))
    ).orderBy("customer_id")


def heavy_hitter_products(lines: DataFrame, share: float = 0.005) -> DataFrame:
    """Products holding at least ``share`` of all distinct order lines, with their line counts.

    Counts are exact: distinct (product, item) pairs are counted per product
    with partial aggregation, which is as cheap as a sketch here and splits a
    hot product across tasks.
    """
    per_product = lines.select("product_id", "item_id").distinct().groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    total = per_product.select(F.sum("n")).scalar()
    return (
        per_product.where(F.col("n") >= F.lit(share) * total)
        .select(
            "product_id",
            F.col("n").cast("long").alias("approx_lines"),
            (F.col("n") * 100.0 / total).cast("double").alias("approx_share_percent"),
        )
        .orderBy(F.col("approx_lines").desc(), "product_id")
    )


def run_approx_unique_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_unique_buyers(load_tables(spark, tables_dir).orders)


def run_approx_order_value_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_order_value_percentiles(load_tables(spark, tables_dir).orders)


def run_approx_rfm_scores(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return approx_rfm_scores(t.shoppers, t.orders, as_of)


def run_heavy_hitter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Distinct (product, item) pairs already collapse line copies; read the raw lines.
    return heavy_hitter_products(load_tables(spark, tables_dir).raw_lines)
