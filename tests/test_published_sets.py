"""Jobs that keep tables for their readers: stops, restarts and reruns."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from souqlens.plans import incremental, incremental_sql
from souqlens.sources import RetailTables, load_tables
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module")
def late_lines(spark, sf0001):
    """The tables with everything of 2022 and before in one load, and each third line a year later than its order."""
    t = load_tables(spark, sf0001)
    early = lambda df: df.withColumn("loaded_at", F.greatest("loaded_at", F.timestamp_seconds(F.lit(1_672_000_000))))
    later = F.when(F.pmod(F.xxhash64("item_id"), F.lit(3)) == 0, F.col("loaded_at") + F.expr("interval 370 days")).otherwise(F.col("loaded_at"))
    ahead = F.when(F.pmod("order_id", F.lit(4)) == 0, F.col("loaded_at") + F.expr("interval 200 days")).otherwise(F.col("loaded_at"))
    lines = early(t.raw_lines).withColumn("loaded_at", later)
    return RetailTables(t.shoppers, t.products, early(t.orders).withColumn("loaded_at", ahead), lines, lines)


def _want(tables, scratch):
    for name, df in (("products", tables.products), ("order_headers", tables.orders), ("order_lines", tables.raw_lines)):
        df.coalesce(1).write.parquet(f"{scratch}/all/{name}")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("products", "order_headers", "order_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{scratch}/all/{name}/*.parquet')")
    return con


def test_daily_profit_survives_stops_and_repeated_loads(late_lines, scratch, monkeypatch):
    target = f"{scratch}/daily"
    loads = incremental.open_loads(late_lines, target)
    assert len(loads) > 20 and loads == sorted(loads)
    for month in loads[:3]:
        incremental.book_load(late_lines, target, month)
    assert incremental.open_loads(late_lines, target) == loads[3:]
    before = sorted(map(str, incremental.daily_profit(late_lines.spark, target).collect()))
    incremental.book_load(late_lines, target, loads[2])
    assert sorted(map(str, incremental.daily_profit(late_lines.spark, target).collect())) == before
    # Stop the next load after its lines are written and before its days are.
    with monkeypatch.context() as stop:
        stop.setattr(incremental, "daily_profit", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.book_load(late_lines, target, loads[3])
    assert incremental.open_loads(late_lines, target) == loads[3:]
    got = incremental.incremental_daily_profit(late_lines, target)
    assert_same_rows(got, _want(late_lines, scratch), incremental_sql.DAILY_PROFIT_SQL)
    assert incremental.open_loads(late_lines, target) == []


def test_a_load_writes_only_the_days_it_touched(late_lines, scratch):
    target = f"{scratch}/daily"
    first, second = incremental.open_loads(late_lines, target)[:2]
    for month in (first, second):
        incremental.book_load(late_lines, target, month)
    written = late_lines.spark.read.parquet(f"{target}/days/load={second}").where("order_date is not null")
    arrived = F.date_format("loaded_at", "yyyy-MM") == second
    known = late_lines.orders.where(F.date_format("loaded_at", "yyyy-MM") <= second)
    touched = late_lines.orders.where(arrived).select("order_date").union(
        late_lines.raw_lines.where(F.date_format("loaded_at", "yyyy-MM") <= second).alias("l")
        .join(known.alias("o"), "order_id").where((F.date_format("l.loaded_at", "yyyy-MM") == second) | (F.date_format("o.loaded_at", "yyyy-MM") == second))
        .select("order_date")
    ).distinct()
    assert sorted(written.select("order_date").collect()) == sorted(touched.collect())
