"""Missing categories, brands and regions, filled from the catalog or from orders to the same city."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souqlens.plans.standards import tidy
from souqlens.sources import KEYS, RetailTables, load_tables
from souqlens.sources.published import job_dir, new_set


def most_common(rows: DataFrame, key: Column, value: str) -> DataFrame:
    """Per ``key``, as ``_key``: the ``value`` that most rows have, ties to the smallest. Nulls don't count."""
    votes = rows.select(key.alias("_key"), value).dropna().groupBy("_key", value).agg(F.count(F.lit(1)).alias("n"))
    return votes.groupBy("_key").agg(F.min(F.struct(-F.col("n"), value)).getField(value).alias(value))


def fill(rows: DataFrame, key: Column, known: DataFrame) -> DataFrame:
    """``rows`` with each null in a column of ``known`` replaced by the value known for the row's ``key``."""
    columns = [c for c in known.columns if c != "_key"]
    found = rows.withColumn("_key", key).join(known.withColumnsRenamed({c: f"_known_{c}" for c in columns}), "_key", "left")
    return found.select(*[F.coalesce(c, f"_known_{c}").alias(c) if c in columns else F.col(c) for c in rows.columns])


def filled_values(name: str, rows: DataFrame, key: Column, known: DataFrame) -> DataFrame:
    """One row per null of the table ``name`` that ``fill`` replaces. Only rows with such a null are looked up."""
    columns = [c for c in known.columns if c != "_key"]
    gaps = rows.where(reduce(Column.__or__, [F.col(c).isNull() for c in columns]))
    gaps = gaps.withColumn("_gaps", F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])))
    value = F.create_map(*[part for c in columns for part in (F.lit(c), F.col(c))])
    return (
        fill(gaps, key, known)
        .select(F.col(KEYS[name]).cast("string").alias("row_key"), value.alias("_value"), F.explode("_gaps").alias("column_name"))
        .select(F.lit(name).alias("table_name"), "row_key", "column_name", F.col("_value")[F.col("column_name")].alias("filled_value"))
        .where(F.col("filled_value").isNotNull())
    )


def repair_missing_values(t: RetailTables, folder: str) -> DataFrame:
    """Write the four tables with missing values filled, and the list of these values, to ``folder``; return the list.

    A product gets the usual category of its subcategory, a line the
    classification of its product, an order or shopper the region that most
    orders to the same city have. Cities are equal whatever their case and
    white space. Nothing else changes, and what has no evidence stays null, so
    a run over its own output fills nothing.
    """
    by_subcategory = most_common(t.products, F.col("subcategory"), "category")
    products = fill(t.products, F.col("subcategory"), by_subcategory)
    by_product = products.groupBy(F.col("product_id").alias("_key")).agg(*[F.min(c).alias(c) for c in ("category", "subcategory", "brand")])
    city = F.lower(tidy(F.col("city")))
    by_city = most_common(t.orders, city, "region")
    repairs = {
        "shoppers": (t.shoppers, city, by_city),
        "products": (t.products, F.col("subcategory"), by_subcategory),
        "order_headers": (t.orders, city, by_city),
        "order_lines": (t.lines, F.col("product_id"), by_product),
    }
    for name, repair in repairs.items():
        fill(*repair).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    reduce(DataFrame.unionAll, [filled_values(name, *repair) for name, repair in repairs.items()]).write.mode("overwrite").parquet(f"{folder}/filled_values")
    return t.spark.read.parquet(f"{folder}/filled_values")


def run_repair_missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    with new_set(spark, job_dir(spark, "repaired_tables", tables_dir)) as folder:
        return repair_missing_values(load_tables(spark, tables_dir), folder)
