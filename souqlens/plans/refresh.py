"""Refresh jobs: the ten corrected reports, and the tables behind the three dashboards.

Each report is written with overwrite mode through the file commit protocol,
so a rerun replaces the earlier table and a stopped run leaves no partially
visible table. Monthly sales are partitioned by year so that readers of one
year prune the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqlens.plans import baskets, customers, dashboards, fulfillment, products, sales
from souqlens.plans.common import AsOf, exactly
from souqlens.plans.quality import load_retail_tables
from souqlens.sources import SCHEMAS, RetailTables, load_tables, read_table
from souqlens.sources.published import job_dir, new_set

PARTITIONING = {"monthly_sales_yoy": ["sales_year"]}


def build_reports(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> dict[str, DataFrame]:
    """The ten corrected reports as lazy DataFrames, keyed by report name."""
    t = load_tables(spark, tables_dir)
    return {
        "rfm_segmentation": customers.rfm_segmentation(t.shoppers, t.orders, as_of),
        "product_performance": products.product_performance(t.products, t.lines),
        "monthly_sales_yoy": sales.monthly_sales_yoy(t.orders),
        "order_fulfillment": fulfillment.order_fulfillment(t.orders, t.shoppers, t.lines),
        "category_performance": products.category_performance(t.lines, t.orders),
        "customer_lifetime_value": customers.customer_lifetime_value(t.shoppers, t.orders, as_of),
        "regional_performance": sales.regional_performance(t.orders, t.shoppers),
        "return_analysis": fulfillment.return_analysis(t.lines_where(exactly("return_status", "Returned")), t.orders, t.shoppers),
        "payment_device_analysis": sales.payment_device_analysis(t.orders),
        "category_affinity": baskets.category_affinity(t.raw_lines),
    }


def refresh_all_reports(spark: SparkSession, tables_dir: str, out_dir: str, as_of: AsOf = None) -> DataFrame:
    """Write every report to ``out_dir/<report>`` and return the row count of each written table."""
    counts = []
    for name, df in build_reports(spark, tables_dir, as_of).items():
        writer = df.write.mode("overwrite")
        if name in PARTITIONING:
            writer = writer.partitionBy(*PARTITIONING[name])
        writer.parquet(f"{out_dir}/{name}")
        counts.append(
            spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).cast("long").alias("rows_written"))
            .select(F.lit(name).alias("report_name"), "rows_written")
        )
    return reduce(DataFrame.unionByName, counts)


def run_refresh_all_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: AsOf = None) -> DataFrame:
    if out_dir:
        return refresh_all_reports(spark, tables_dir, out_dir, as_of)
    with new_set(spark, job_dir(spark, "refresh_all_reports", tables_dir)) as folder:
        return refresh_all_reports(spark, tables_dir, folder, as_of)


def dashboard_tables(t: RetailTables, as_of: AsOf = None) -> dict[str, dict[str, DataFrame]]:
    """The tables of each dashboard as lazy DataFrames."""
    return {
        "executive": {
            "financial_kpis": dashboards.financial_kpis(t.orders, t.lines, t.products),
            "annual_trend": sales.annual_trend(t.orders),
            "brand_performance": products.brand_performance(t.products, t.lines),
            "payment_distribution": sales.payment_distribution(t.orders),
        },
        "customers": {
            "customer_lifetime_value": customers.customer_lifetime_value(t.shoppers, t.orders, as_of),
            "segment_summary": customers.segment_summary(t.shoppers, t.orders),
            "order_status_breakdown": sales.order_status_breakdown(t.orders),
            "top_customers": customers.top_customers(t.shoppers, t.orders, as_of=as_of),
        },
        "operations": {
            "tax_shipping_summary": sales.tax_shipping_summary(t.orders),
            "regional_fulfillment": sales.regional_fulfillment(t.orders),
            "return_reason_summary": fulfillment.return_reason_summary(t.lines, t.orders, t.shoppers),
            "city_return_drivers": fulfillment.city_return_drivers(t.lines, t.orders, t.shoppers),
            "product_performance": products.product_performance(t.products, t.lines),
        },
    }


def refresh_dashboards(spark: SparkSession, tables_dir: str, root: str, as_of: AsOf = None) -> DataFrame:
    """Clean the raw tables once, build all dashboard tables from the clean ones and publish them together.

    Readers take the tables from ``current_set(spark, root)``; they see the
    previous set until all 13 tables of the new one are complete. Returns
    dashboard, table_name and rows_written.
    """
    counts = []
    with new_set(spark, root) as folder:
        load_retail_tables(spark, tables_dir, f"{folder}/clean")
        clean = {name: read_table(spark, f"{folder}/clean/{name}", name, strict=False) for name in SCHEMAS}
        lines = clean["order_lines"]
        tables = RetailTables(clean["shoppers"], clean["products"], clean["order_headers"], lines, lines)
        for dashboard, parts in dashboard_tables(tables, as_of).items():
            for name, df in parts.items():
                df.write.mode("overwrite").parquet(f"{folder}/{name}")
                counts.append((dashboard, name, spark.read.parquet(f"{folder}/{name}").count()))
    return spark.createDataFrame(counts, "dashboard string, table_name string, rows_written long")


def run_refresh_dashboards(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return refresh_dashboards(spark, tables_dir, job_dir(spark, "refresh_dashboards", tables_dir), as_of)
