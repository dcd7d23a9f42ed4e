"""Data-quality and loading jobs: clean tables, quarantine, referential integrity and column profiles.

Writing jobs take an output folder. Each table is written with Spark's
overwrite mode through the file commit protocol, so readers never see a
partially written table: files become visible only when the job commits.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from souqlens.session import checkpoint_root
from souqlens.sources import KEYS, SCHEMAS, check_schema, clean_lines, line_tasks, load_tables, read_table, table_path
from souqlens.sources.published import job_dir, new_set


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/souqlens-output/{job}/{uuid.uuid4().hex}"


def load_retail_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Read the four raw tables with fixed schemas, drop repeated line copies and write clean tables.

    Every stored schema is checked before anything is written. Returns one
    row per table: rows read, rows in the written clean table and distinct
    keys.
    """
    for name, schema in SCHEMAS.items():
        check_schema(spark, table_path(tables_dir, name), schema)
    raw = {name: read_table(spark, table_path(tables_dir, name), name, strict=False) for name in SCHEMAS}
    clean = dict(raw)
    clean["order_lines"] = clean_lines(raw["order_lines"], line_tasks(raw["order_lines"]))
    for name, df in clean.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    rows = []
    for name in SCHEMAS:
        written = spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("rows_written"))
        read = raw[name].agg(
            F.count(F.lit(1)).alias("rows_read"), F.count_distinct(KEYS[name]).alias("distinct_keys")
        )
        rows.append(
            read.select(
                F.lit(name).alias("table_name"),
                "rows_read",
                written.select("rows_written").scalar().alias("rows_written"),
                "distinct_keys",
            )
        )
    return reduce(DataFrame.unionByName, rows).select(
        "table_name",
        F.col("rows_read").cast("long"),
        F.col("rows_written").cast("long"),
        F.col("distinct_keys").cast("long"),
    )


def flag_bad_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``reason``: the first failing check of unknown order, unknown product or unusable quantity."""
    known_orders = orders.select("order_id").distinct().withColumn("_order_known", F.lit(True))
    known_products = products.select("product_id").distinct().withColumn("_product_known", F.lit(True))
    j = lines.join(known_orders, "order_id", "left").join(known_products, "product_id", "left")
    reason = (
        F.when(F.col("_order_known").isNull(), "unknown_order")
        .when(F.col("_product_known").isNull(), "unknown_product")
        .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), "bad_quantity")
    )
    return j.withColumn("reason", reason).drop("_order_known", "_product_known")


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Split lines into a clean table and a quarantine table with a reason, each line once.

    Returns the quarantined lines (item_id, order_id, product_id, quantity,
    reason) as read back from the written quarantine table.
    """
    t = load_tables(spark, tables_dir)
    flagged = flag_bad_lines(t.lines, t.orders, t.products).select(*t.lines.columns, "reason")
    flagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantined_lines")
    flagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{out_dir}/clean_lines")
    q = spark.read.parquet(f"{out_dir}/quarantined_lines")
    return q.select("item_id", "order_id", "product_id", "quantity", "reason").orderBy("item_id")


def _relation(name: str, child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    keys = parent.select(F.col(parent_key).alias("_k"))
    orphans = child.join(keys, child[child_key] == keys["_k"], "left_anti")
    used = child.select(F.col(child_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    childless = parent.join(used, parent[parent_key] == used["_k"], "left_anti")
    o = orphans.agg(F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct(child_key).alias("orphan_keys"))
    return o.select(
        F.lit(name).alias("relation"),
        child.select(F.count(F.lit(1))).scalar().cast("long").alias("child_rows"),
        F.col("orphan_rows").cast("long"),
        F.col("orphan_keys").cast("long"),
        parent.select(F.count(F.lit(1))).scalar().cast("long").alias("parents"),
        childless.select(F.count(F.lit(1))).scalar().cast("long").alias("childless_parents"),
    )


def referential_integrity_report(shoppers: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Dangling references and childless parents for the three relations between the tables."""
    return reduce(
        DataFrame.unionByName,
        [
            _relation("order_headers.customer_id->shoppers", orders, "customer_id", shoppers, "customer_id"),
            _relation("order_lines.order_id->order_headers", lines, "order_id", orders, "order_id"),
            _relation("order_lines.product_id->products", lines, "product_id", products, "product_id"),
        ],
    )


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Rows, nulls, exact distinct values and string lengths for every column of one table.

    Each column's values are first counted among about ``LINES_PER_TASK`` rows,
    so more rows make more tasks, not larger ones.
    """
    dealt = df.repartition(line_tasks(df), *df.columns)
    # A time's text can name two instants when clocks go back; its microseconds cannot.
    text = lambda f: (F.unix_micros(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)).cast("string")
    cells = dealt.select(F.posexplode(F.array(*[text(f) for f in df.schema.fields])).alias("_place", "_value"))
    values = cells.groupBy("_place", "_value").agg(F.count(F.lit(1)).alias("_n"))
    counted = values.groupBy("_place").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("_value").isNull(), F.col("_n"))).alias("nulls"),
        F.count("_value").alias("distinct"),
        F.min(F.length("_value")).alias("least"),
        F.max(F.length("_value")).alias("most"),
    )
    # A table without rows still has its columns.
    names = [F.struct(F.lit(f.name).alias("column_name"), F.lit(isinstance(f.dataType, StringType)).alias("is_string")) for f in df.schema.fields]
    columns = df.sparkSession.range(1).select(F.posexplode(F.array(*names)).alias("_place", "c"))
    total = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return columns.join(counted, "_place", "left").select(
        F.lit(name).alias("table_name"),
        "c.column_name",
        total("rows").alias("row_count"),
        total("nulls").alias("null_count"),
        total("distinct").alias("distinct_count"),
        F.when(F.col("c.is_string"), F.col("least")).alias("min_length"),
        F.when(F.col("c.is_string"), F.col("most")).alias("max_length"),
    )


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile every column of the four raw tables, copies included."""
    parts = [profile_table(name, read_table(spark, table_path(tables_dir, name), name)) for name in SCHEMAS]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name", "column_name")


def run_load_retail_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    if out_dir:
        return load_retail_tables(spark, tables_dir, out_dir)
    with new_set(spark, job_dir(spark, "load_retail_tables", tables_dir)) as folder:
        return load_retail_tables(spark, tables_dir, folder)


def run_quarantine_bad_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return quarantine_bad_lines(spark, tables_dir, out_dir or fresh_output_dir(spark, "quarantine_bad_lines"))


def run_referential_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return referential_integrity_report(t.shoppers, t.products, t.orders, t.lines)


def run_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_profile(spark, tables_dir)
