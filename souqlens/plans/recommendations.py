"""Products to offer each buyer, from what is ordered together."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souqlens.functions import round_ratio
from souqlens.operators.baskets import baskets, item_supports, pair_counts
from souqlens.operators.skew import join_spread
from souqlens.session import ensure_checkpoint_dir
from souqlens.sources import line_tasks, load_tables

#: Tasks for the candidates per task for the lines: a purchase brings up to ``n_companions`` candidates.
CANDIDATE_TASKS = 6

#: All pairs of so many products fit into one task, so each task counts its own before they are shuffled.
FEW_PRODUCTS = 1_000


def _best(df: DataFrame, k: int, by: str, score: Column, name: str) -> DataFrame:
    """The ``k`` rows per ``by`` with the greatest score, ties to the smaller product, numbered from 1."""
    place = F.row_number().over(Window.partitionBy(by).orderBy(score.desc(), "product_id"))
    return df.withColumn(name, place).where(F.col(name) <= k)


def companions(basket_df: DataFrame, supports: DataFrame, k: int, tasks: int) -> DataFrame:
    """Per product (``bought``) the ``k`` others (``product_id``) that share most of its orders.

    ``overlap`` is the number of orders with both over the number with at
    least one of them, rounded to six places. Pairs of many products are dealt
    to ``tasks`` tasks: they compress so well that tasks sized by their bytes
    would hold too many.
    """
    held = lambda item, name: supports.select(F.col("item").alias(item), F.col("support").alias(name)).repartition(tasks, item)
    pairs = (
        pair_counts(basket_df, tasks if supports.count() > FEW_PRODUCTS else None)
        .join(held("a", "in_a"), "a")
        .join(held("b", "in_b"), "b")
        .select("a", "b", round_ratio(F.col("both"), F.col("in_a") + F.col("in_b") - F.col("both"), 6).cast("decimal(7,6)").alias("overlap"))
        .where(F.col("overlap") > 0)
    )
    both_ways = F.explode(F.array(
        F.struct(F.col("a").alias("bought"), F.col("b").alias("product_id")),
        F.struct(F.col("b").alias("bought"), F.col("a").alias("product_id")),
    ))
    return _best(pairs.select(both_ways.alias("p"), "overlap").select("p.*", "overlap"), k, "bought", F.col("overlap"), "place").drop("place")


def product_recommendations(lines: DataFrame, orders: DataFrame, products: DataFrame, n_companions: int = 20, k: int = 5) -> DataFrame:
    """The ``k`` best products per buyer among the companions of what the buyer has bought.

    A product's score is the sum of its overlaps with the buyer's products that
    have it as a companion. Only active products that the buyer never bought
    are offered. Copies of a line, and a product repeated in an order, change
    nothing. A product on a large part of all orders meets its companions in
    several tasks.
    """
    tasks = line_tasks(lines)
    known = lines.select("order_id", "product_id").repartition(tasks, "order_id").join(orders.select("order_id", "customer_id"), "order_id")
    active = products.where(F.col("is_active")).select("product_id")
    ensure_checkpoint_dir(lines.sparkSession)
    basket_df = baskets(known, "product_id")
    # One row per product, read several times.
    supports = item_supports(basket_df).checkpoint(eager=True)
    offer = F.struct("product_id", (F.col("overlap") * 1_000_000).cast("int").alias("millionths"))
    offers = (
        companions(basket_df, supports, n_companions, tasks)
        .join(active, "product_id", "left_semi")
        .groupBy(F.col("bought").alias("product_id"))
        .agg(F.collect_list(offer).alias("offers"))
        .select("product_id", F.col("offers.product_id").alias("offered"), F.col("offers.millionths").alias("millionths"))
    )
    bought = known.select("customer_id", "product_id").repartition(tasks, "customer_id", "product_id").distinct()
    # Products in many orders have many buyers.
    frequent = supports.select(F.col("item").alias("product_id"), F.col("support").alias("_n"))
    # Offers move to their buyers as short lists; each becomes a row of its own only there.
    met = join_spread(bought, offers, "product_id", "customer_id", frequent, tasks).repartition(CANDIDATE_TASKS * tasks, "customer_id")
    # A buyer's own products join the candidates without an overlap and rule themselves out below.
    own = F.array(F.struct("product_id", F.lit(None).cast("int").alias("millionths")))
    offered = F.coalesce(F.arrays_zip(F.col("offered").alias("product_id"), "millionths"), F.array().cast("array<struct<product_id:bigint,millionths:int>>"))
    candidates = met.select("customer_id", F.explode(F.concat(own, offered)).alias("c"))
    scored = (
        candidates.groupBy("customer_id", "c.product_id")
        .agg(F.sum("c.millionths").alias("score"), F.bool_or(F.col("c.millionths").isNull()).alias("has_it"))
        .where(~F.col("has_it"))
    )
    best = _best(scored, k, "customer_id", F.col("score"), "recommendation_rank")
    score = (F.col("score").cast("decimal(19,0)") * F.lit(Decimal("0.000001"))).cast("decimal(38,6)")
    return best.select("customer_id", "recommendation_rank", "product_id", score.alias("score"))


def run_product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return product_recommendations(t.raw_lines, t.orders, t.products)
