"""A daily revenue and profit table kept current from monthly loads.

A load is everything that reached the export in one calendar month (UTC).
Each run books the next load and writes only the days that received rows:

* ``lines/load=<month>``: the load's order lines and those that were waiting,
  each with the date of its order, or none while the order has not arrived.
* ``days/load=<month>``: new values of the touched days. A row without a date
  marks the load as done; it is in the same single file, so a load is either
  booked as a whole or not at all.

The current value of a day is that of the latest load that touched it. A load
reads only what earlier loads wrote, so booking it again gives the same files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souqlens.functions import money
from souqlens.sources import RetailTables, load_tables
from souqlens.sources.published import job_dir, read_written

DAY_MICROS = 86_400_000_000
LINES = "item_id string, order_id long, profit decimal(38,2), line_load string, order_date date"
DAYS = "order_date date, total_orders long, total_revenue decimal(38,2), net_profit decimal(38,2), load_months array<string>, load string"


def _month(column: str) -> Column:
    """The UTC month of a timestamp as ``yyyy-MM``, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(column) / DAY_MICROS).cast("int"))
    return F.substring(day.cast("string"), 1, 7)


def _start(month: str, later: int = 0) -> dt.datetime:
    year, number = map(int, month.split("-"))
    number += later - 1
    return dt.datetime(year + number // 12, number % 12 + 1, 1, tzinfo=dt.timezone.utc)


def last_load(spark: SparkSession, target: str, before: str = "9999") -> str | None:
    """The latest load booked in ``target`` that is earlier than ``before``."""
    done = read_written(spark, f"{target}/days", DAYS).where(F.col("order_date").isNull() & (F.col("load") < before))
    return done.agg(F.max("load")).first()[0]


def open_loads(tables: RetailTables, target: str) -> list[str]:
    """Months with rows that are not booked yet, in order."""
    done = last_load(tables.spark, target)
    stamps = tables.orders.select("loaded_at").unionAll(tables.raw_lines.select("loaded_at"))
    if done:
        stamps = stamps.where(F.col("loaded_at") >= F.lit(_start(done, 1)))
    return sorted(r[0] for r in stamps.select(_month("loaded_at")).distinct().collect())


def daily_profit(spark: SparkSession, target: str, before: str = "9999") -> DataFrame:
    """Current days: order_date, total_orders, total_revenue, net_profit and the months of their loads.

    ``before`` leaves out this load and later ones.
    """
    days = read_written(spark, f"{target}/days", DAYS).where(F.col("order_date").isNotNull() & (F.col("load") < before))
    values = [c for c in days.columns if c not in ("order_date", "load")]
    latest = days.groupBy("order_date").agg(F.max_by(F.struct(*values), "load").alias("_v"))
    return latest.select("order_date", "_v.*")


def book_load(tables: RetailTables, target: str, month: str) -> None:
    """Add the rows that arrived in ``month`` to their days in ``target``; all earlier loads must be booked."""
    spark = tables.spark
    start, end = F.lit(_start(month)), F.lit(_start(month, 1))
    arrived = (F.col("loaded_at") >= start) & (F.col("loaded_at") < end)
    costs = tables.products.select("product_id", "cost_price_sar")
    lines = (
        tables.lines_where(arrived)
        .join(costs, "product_id", "left")
        .select(
            "item_id",
            "order_id",
            (F.col("item_total_sar") - F.col("quantity") * F.col("cost_price_sar")).cast("decimal(38,2)").alias("profit"),
            F.lit(month).alias("line_load"),
        )
    )
    earlier = last_load(spark, target, before=month)
    if earlier:
        waiting = read_written(spark, f"{target}/lines/load={earlier}", LINES).where(F.col("order_date").isNull())
        lines = lines.unionByName(waiting.drop("order_date"))
    known = tables.orders.where(F.col("loaded_at") < end).select("order_id", "order_date")
    booked = f"{target}/lines/load={month}"
    lines.join(known, "order_id", "left").write.mode("overwrite").parquet(booked)

    none = F.lit(None).cast("decimal(38,2)")
    order_rows = tables.orders.where(arrived).select(
        "order_date", F.lit(1).alias("n"), F.col("total_amount_sar").cast("decimal(38,2)").alias("revenue"), none.alias("profit"), F.lit(month).alias("from_load")
    )
    line_rows = read_written(spark, booked, LINES).where(F.col("order_date").isNotNull()).select(
        "order_date", F.lit(0).alias("n"), none.alias("revenue"), "profit", F.col("line_load").alias("from_load")
    )
    changes = order_rows.unionAll(line_rows).groupBy("order_date").agg(
        F.sum("n").alias("n"), F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"), F.collect_set("from_load").alias("loads")
    )
    both = lambda old, new: F.coalesce(F.col(old) + F.col(new), F.col(old), F.col(new))
    days = changes.join(daily_profit(spark, target, before=month), "order_date", "left").select(
        "order_date",
        both("total_orders", "n").cast("long").alias("total_orders"),
        money(both("total_revenue", "revenue")).alias("total_revenue"),
        money(both("net_profit", "profit")).alias("net_profit"),
        F.array_union("loads", F.coalesce("load_months", F.array().cast("array<string>"))).alias("load_months"),
    )
    done = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in days.schema])
    days.unionAll(done).coalesce(1).write.mode("overwrite").parquet(f"{target}/days/load={month}")


def incremental_daily_profit(tables: RetailTables, target: str) -> DataFrame:
    """Book all open loads in ``target``, one after another, and return the daily table.

    Returns order_date, total_orders, total_revenue, net_profit (lines with
    quantity, total and catalog cost; null without any) and ``loads``, the
    number of months in which the day's orders and their lines arrived. Lines
    whose order never arrives count nowhere. Copies of a line share their
    arrival time, so all are in one load and count once.
    """
    for month in open_loads(tables, target):
        book_load(tables, target, month)
    days = daily_profit(tables.spark, target)
    return days.select("order_date", "total_orders", "total_revenue", "net_profit", F.size("load_months").cast("long").alias("loads")).orderBy("order_date")


def run_incremental_daily_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental_daily_profit(load_tables(spark, tables_dir), job_dir(spark, "daily_profit", tables_dir))
