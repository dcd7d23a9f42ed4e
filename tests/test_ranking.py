"""Ranking operators on small rows made up for the tests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from souqlens.operators.ranking import global_ntile, rank_counts_within


def test_ranks_and_totals_within_groups(spark):
    rows = [("a", 3), ("a", 3), ("a", 1), ("a", 7), ("b", 2), (None, 5), (None, 1), (None, 1)] + [("hot", 1 + i % 4) for i in range(500)]
    out = rank_counts_within(spark.createDataFrame(rows, "g string, n long"), "n", "g", "rank", "total").collect()
    want = Counter(
        (g, n, 1 + sum(h == g and m > n for h, m in rows), sum(m for h, m in rows if h == g)) for g, n in rows
    )
    assert Counter((r["g"], r["n"], r["rank"], r["total"]) for r in out) == want


def test_no_rows(spark):
    assert rank_counts_within(spark.createDataFrame([], "g string, n long"), "n", "g", "rank", "total").collect() == []


def test_tiles_of_placed_rows_leave_the_rows_where_they_are(spark):
    sizes = {0: 1, 1: 3, 2: 4, 3: 5, 4: 6, 5: 3001}
    rows = [(g, (i * 7919) % 3001 * 11 + g) for g, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "g int, place long")
    out = global_ntile(df, 5, "place", "tile", group_by=["g"])
    want = df.withColumn("tile", F.ntile(5).over(Window.partitionBy("g").orderBy("place")))
    assert Counter(out.collect()) == Counter(want.collect())
    assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString().replace("BroadcastExchange", "")
    one = global_ntile(df, 5, "place", "tile")
    assert Counter(one.collect()) == Counter(df.withColumn("tile", F.ntile(5).over(Window.orderBy("place"))).collect())


def test_tiles_of_no_placed_rows(spark):
    none = spark.createDataFrame([], "g int, place long")
    assert global_ntile(none, 5, "place", "tile", group_by=["g"]).collect() == []
