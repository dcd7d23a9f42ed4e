"""One standard spelling for every variant of a city, status, payment method, coupon or brand."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souqlens.sources import SCHEMAS, RetailTables, load_tables
from souqlens.sources.published import job_dir, new_set

#: Columns whose values share their standards.
GROUPS = {
    "city": [("shoppers", "city"), ("order_headers", "city")],
    "order_status": [("order_headers", "order_status")],
    "payment_method": [("order_headers", "payment_method")],
    "coupon_code": [("order_headers", "coupon_code")],
    "brand": [("products", "brand"), ("order_lines", "brand")],
}


def tidy(value: Column) -> Column:
    """``value`` without white space at its ends and with single spaces inside."""
    return F.btrim(F.regexp_replace(value, r"[ \t\r\n]+", " "))


def standard_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Every stored value of the grouped columns with its standard and its rows.

    Variants are equal once tidied and in lower case. Their standard is the
    tidied spelling that most rows of the group have, ties to the smallest. A
    standard is its own standard, so applying them twice changes nothing more.
    """
    counts = reduce(DataFrame.unionAll, [
        tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("stored_value")).agg(F.count(F.lit(1)).alias("value_rows"))
        .select(F.lit(group).alias("group"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "stored_value", "value_rows")
        for group, columns in GROUPS.items() for table, column in columns
    ])
    spelt = counts.withColumns({"spelling": tidy(F.col("stored_value")), "variant": F.lower(tidy(F.col("stored_value")))})
    held = spelt.groupBy("group", "variant", "spelling").agg(F.sum("value_rows").alias("n"))
    chosen = held.groupBy("group", "variant").agg(F.min(F.struct(-F.col("n"), "spelling")).getField("spelling").alias("standard_value"))
    return spelt.join(chosen, ["group", "variant"]).select("table_name", "column_name", "stored_value", "standard_value", "value_rows")


def standardised(name: str, table: DataFrame, standards: DataFrame) -> DataFrame:
    """``table`` with standards in its grouped columns; nulls and all else as they are."""
    out = table
    for column in [c for columns in GROUPS.values() for t, c in columns if t == name]:
        own = standards.where((F.col("table_name") == name) & (F.col("column_name") == column))
        out = out.join(own.select(F.col("stored_value").alias(column), F.col("standard_value").alias("_standard")), column, "left")
        out = out.withColumn(column, F.col("_standard")).drop("_standard")
    return out.select(*table.columns)


def standardise_text_values(t: RetailTables, folder: str) -> DataFrame:
    """Write the four tables with standard values, and the list of values, to ``folder``; return the list.

    The list is written first, so Spark knows its size when it plans the joins:
    it is sent to all tasks only while it is small.
    """
    tables = {"shoppers": t.shoppers, "products": t.products, "order_headers": t.orders, "order_lines": t.lines}
    standard_values(tables).write.mode("overwrite").parquet(f"{folder}/standard_values")
    standards = t.spark.read.parquet(f"{folder}/standard_values")
    for name in SCHEMAS:
        standardised(name, tables[name], standards).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return standards


def run_standardise_text_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    with new_set(spark, job_dir(spark, "standard_values", tables_dir)) as folder:
        return standardise_text_values(load_tables(spark, tables_dir), folder)
