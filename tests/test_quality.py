"""Data-quality jobs against DuckDB references, plus schema and rerun behaviour."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from souqlens.plans import quality, quality_sql
from souqlens.sources import SchemaMismatch
from tests.oracle import assert_same_rows, duck


def test_load_retail_tables_matches_reference(spark, odd_dir, scratch):
    out = f"{scratch}/clean"
    got = quality.load_retail_tables(spark, odd_dir, out)
    assert_same_rows(got, duck(odd_dir), quality_sql.LOAD_RETAIL_TABLES_SQL)
    again = quality.load_retail_tables(spark, odd_dir, out)
    assert sorted(again.collect()) == sorted(got.collect())
    lines = spark.read.parquet(f"{out}/order_lines")
    assert lines.count() == lines.select("item_id").distinct().count()


def test_load_retail_tables_rejects_schema_change(spark, sf0001, scratch):
    # A made-up table whose price column has the wrong type.
    src = f"{scratch}/src"
    for name in ("shoppers", "products", "order_headers", "order_lines"):
        df = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "products":
            df = df.withColumn("unit_price_sar", df["unit_price_sar"].cast("double"))
        df.write.parquet(f"{src}/{name}.parquet")
    with pytest.raises(SchemaMismatch):
        quality.load_retail_tables(spark, src, f"{scratch}/out")
    import os

    assert not os.path.exists(f"{scratch}/out")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_quarantine_bad_lines_matches_reference(spark, sf001, odd_dir, scratch, tables):
    d = sf001 if tables == "sf0.01" else odd_dir
    got = quality.quarantine_bad_lines(spark, d, scratch)
    assert_same_rows(got, duck(d), quality_sql.QUARANTINE_BAD_LINES_SQL)
    clean = spark.read.parquet(f"{scratch}/clean_lines")
    bad = spark.read.parquet(f"{scratch}/quarantined_lines")
    total = spark.read.parquet(f"{d}/order_lines.parquet").select("item_id").distinct().count()
    assert clean.count() + bad.count() == total
    assert clean.join(bad, "item_id").count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_referential_integrity_matches_reference(spark, sf001, odd_dir, tables):
    d = sf001 if tables == "sf0.01" else odd_dir
    got = quality.run_referential_integrity_report(spark, d)
    assert_same_rows(got, duck(d), quality_sql.REFERENTIAL_INTEGRITY_REPORT_SQL)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_column_profile_matches_reference(spark, sf001, odd_dir, tables):
    d = sf001 if tables == "sf0.01" else odd_dir
    assert_same_rows(quality.run_column_profile(spark, d), duck(d), quality_sql.COLUMN_PROFILE_SQL, ordered=True)


def test_column_profile_of_more_rows_takes_more_tasks(spark):
    rows = 2_500_000
    table = spark.range(rows).select("id", (F.col("id") % 7).cast("string").alias("day"), F.lit(None).cast("string").alias("note"))
    spark.sparkContext.setJobGroup("column-profile", "")
    got = {r["column_name"]: tuple(r)[2:] for r in quality.profile_table("visits", table).collect()}
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert got == {"id": (rows, 0, rows, None, None), "day": (rows, 0, 7, 1, 1), "note": (rows, rows, 0, None, None)}
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("column-profile") for s in tracker.getJobInfo(job).stageIds]
    assert max(s.numTasks for s in stages if s) >= rows / 250_000


def test_column_profile_of_an_empty_table(spark):
    got = quality.profile_table("visits", spark.createDataFrame([], "id long, note string")).orderBy("column_name").collect()
    assert [tuple(r) for r in got] == [("visits", "id", 0, 0, 0, None, None), ("visits", "note", 0, 0, 0, None, None)]
