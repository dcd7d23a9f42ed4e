"""How order lines are dealt to tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from souqlens.operators.skew import join_spread
from souqlens.plans import recommendations, refresh
from souqlens.plans.recommendations import product_recommendations
from souqlens.sources import SCHEMAS, load_tables, tables


def test_more_lines_make_more_tasks_not_larger_ones(spark, scratch):
    rows = 2_500_000
    lines = spark.range(rows).select(
        F.concat_ws("-", "id").alias("item_id"), F.floor(F.col("id") / 4).alias("order_id"), (F.col("id") % 100).alias("product_id")
    )
    for name, schema in SCHEMAS.items():
        table = lines.unionByName(lines.limit(10)) if name == "order_lines" else spark.createDataFrame([], schema)
        table.write.parquet(f"{scratch}/{name}.parquet")
    # Nothing but the keys is stored; the other columns read as null.
    per_task = load_tables(spark, scratch).lines.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert per_task[0] < 300_000
    assert per_task[1] == rows


def test_candidates_of_more_lines_meet_their_buyers_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(tables, "LINES_PER_TASK", 100)
    # Orders 2n and 2n+1 share product n; each has one more of its own.
    lines = spark.range(2_000).select(
        F.floor(F.col("id") / 2).alias("order_id"), F.when(F.col("id") % 2 == 0, F.floor(F.col("id") / 4)).otherwise(10_000 + F.col("id")).alias("product_id")
    )
    orders = lines.select("order_id", F.col("order_id").alias("customer_id")).distinct()
    products = lines.select("product_id", F.lit(True).alias("is_active")).distinct()
    best = product_recommendations(lines, orders, products)
    per_task = best.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert per_task[0] < 60
    # Each buyer is offered what the other order of the shared product held.
    assert per_task[1] == 1_000


def test_purchases_and_pairs_of_more_lines_are_sorted_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(tables, "LINES_PER_TASK", 100)
    monkeypatch.setattr(recommendations, "FEW_PRODUCTS", 100)
    dealt = []

    def noted(left, right, *args):
        joined = join_spread(left, right, *args)
        dealt.extend((left, joined))
        return joined

    monkeypatch.setattr(recommendations, "join_spread", noted)
    # Every buyer orders product 0 twice, once with a product of their own.
    rows = [(3 * c + i, c, p) for c in range(700) for i, p in ((0, 0), (0, c + 1), (1, 0))]
    lines = spark.createDataFrame([(o, p) for o, _, p in rows], "order_id long, product_id long")
    orders = spark.createDataFrame({(o, c) for o, c, _ in rows}, "order_id long, customer_id long")
    products = lines.select("product_id", F.lit(True).alias("is_active")).distinct()
    best = product_recommendations(lines, orders, products)
    for df in dealt:
        assert df.count() == 1_400
        assert df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 300
    exchanges = [x for x in best._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning(a#" in x and ", b#" in x]
    assert exchanges and all("REPARTITION_BY_NUM" in x for x in exchanges)
    # The 20 closest companions of product 0 are offered to all but those who have them.
    assert best.groupBy("customer_id").count().where("count = 5").count() == 700


def test_refresh_moves_only_returned_lines_for_the_return_analysis(spark, sf0001, monkeypatch):
    given = {}
    monkeypatch.setattr(refresh.fulfillment, "return_analysis", lambda lines, *_: given.setdefault("lines", lines))
    refresh.build_reports(spark, sf0001)
    kept = [r[0] for r in given["lines"].select("return_status").distinct().collect()]
    assert kept == ["Returned"]
