"""Keyed merges, late-row quarantine and the report refresh job."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import Window
from pyspark.sql import functions as F

from souqlens.plans import refresh
from souqlens.sources import SCHEMAS
from souqlens.streaming import late, merge


def _arrivals(spark, path, out, parts):
    """Write the rows of ``path`` as ``parts`` files in loaded_at order, like successive exports."""
    df = spark.read.parquet(path)
    k = df.withColumn("_k", F.ntile(parts).over(Window.orderBy("loaded_at", df.columns[0])))
    for i in range(1, parts + 1):
        k.where(F.col("_k") == i).drop("_k").coalesce(1).write.parquet(f"{out}/part{i:02d}")


def test_upsert_order_lines_survives_restart_and_replay(spark, sf0001, scratch):
    src, target, ckpt = f"{scratch}/src", f"{scratch}/target", f"{scratch}/ckpt"
    _arrivals(spark, f"{sf0001}/order_lines.parquet", src, 4)
    os.rename(f"{src}/part04", f"{scratch}/held")
    merge.upsert_order_lines(spark, f"{src}/*", target, ckpt, max_files=1)
    os.rename(f"{scratch}/held", f"{src}/part04")
    # Forget that the last batch was committed, as if the job stopped before recording it.
    commits = sorted(os.listdir(f"{ckpt}/commits"), key=lambda n: int(n) if n.isdigit() else -1)
    last = commits[-1]
    os.remove(f"{ckpt}/commits/{last}")
    if os.path.exists(f"{ckpt}/commits/.{last}.crc"):
        os.remove(f"{ckpt}/commits/.{last}.crc")
    got = merge.upsert_order_lines(spark, f"{src}/*", target, ckpt, max_files=1)
    raw = spark.read.parquet(f"{sf0001}/order_lines.parquet")
    assert got.count() == raw.select("item_id").distinct().count()
    assert got.exceptAll(raw.distinct()).count() == 0
    assert got.columns == SCHEMAS["order_lines"].fieldNames()


def test_upsert_order_headers_keeps_latest_load(spark, sf0001, scratch):
    src, target, ckpt = f"{scratch}/src", f"{scratch}/target", f"{scratch}/ckpt"
    _arrivals(spark, f"{sf0001}/order_headers.parquet", src, 3)
    raw = spark.read.parquet(f"{sf0001}/order_headers.parquet")
    # A made-up correction of five orders, loaded later with a new status.
    fix = raw.limit(5).withColumn("order_status", F.lit("Returned")).withColumn(
        "loaded_at", F.col("loaded_at") + F.expr("INTERVAL 400 DAYS")
    )
    fix.coalesce(1).write.parquet(f"{src}/part99")
    got = merge.upsert_order_headers(spark, f"{src}/*", target, ckpt, max_files=1)
    want = raw.join(fix.select("order_id"), "order_id", "left_anti").unionByName(fix)
    assert got.count() == raw.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_upsert_compacts_and_replays_to_the_same_table(spark, sf0001, scratch):
    src, target, ckpt = f"{scratch}/src", f"{scratch}/target", f"{scratch}/ckpt"
    _arrivals(spark, f"{sf0001}/order_lines.parquet", src, 5)
    raw = spark.read.parquet(f"{sf0001}/order_lines.parquet").distinct()
    # A made-up later correction of three lines, arriving after the rest.
    fix = raw.orderBy("item_id").limit(3).withColumn("return_status", F.lit("Returned"))
    fix.coalesce(1).write.parquet(f"{src}/part99")
    merge.merge_stream(spark, f"{src}/*", target, ckpt, "order_lines", max_files_per_trigger=1, compact_every=2)
    logged = merge.logged_batches(spark, target)
    assert [b for b, _ in logged] == list(range(6))
    assert any(has_base for _, has_base in logged)
    want = raw.join(fix.select("item_id"), "item_id", "left_anti").unionByName(fix)
    got = merge.read_current(spark, target, "order_lines")
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    # Replay the last two batches, as if their commits were lost: the table stays the same.
    for name in sorted((n for n in os.listdir(f"{ckpt}/commits") if n.isdigit()), key=int)[-2:]:
        os.remove(f"{ckpt}/commits/{name}")
        if os.path.exists(f"{ckpt}/commits/.{name}.crc"):
            os.remove(f"{ckpt}/commits/.{name}.crc")
    merge.merge_stream(spark, f"{src}/*", target, ckpt, "order_lines", max_files_per_trigger=1, compact_every=2)
    again = merge.read_current(spark, target, "order_lines")
    assert again.count() == want.count()
    assert again.exceptAll(want.select(*again.columns)).count() == 0


def test_late_rows_match_file_order_brute_force(spark, sf001, scratch):
    path = f"{sf001}/order_headers.parquet"
    got = {r.order_date: (r.late_rows, r.max_lateness_days) for r in late.late_rows(spark, path, f"{scratch}/q", 2).collect()}
    rows = duckdb.connect().execute(
        f"SELECT order_date FROM read_parquet('{path}', file_row_number=true) ORDER BY file_row_number"
    ).fetchall()
    want: dict = {}
    best = None
    for (d,) in rows:
        if best is not None and (best - d).days > 2:
            n, m = want.get(d, (0, 0))
            want[d] = (n + 1, max(m, (best - d).days))
        best = d if best is None or d > best else best
    assert got == want
    assert spark.read.parquet(f"{scratch}/q").count() == sum(n for n, _ in want.values())


def test_late_rows_across_blocks(spark, sf001):
    positioned = late.arrival_positions(spark, f"{sf001}/order_headers.parquet")
    small = late.flag_late_rows(positioned, 2, block_rows=97).select("_row", "lateness_days")
    big = late.flag_late_rows(positioned, 2).select("_row", "lateness_days")
    assert small.exceptAll(big).count() == 0


def test_refresh_all_reports_writes_each_report(spark, sf0001, scratch):
    out = f"{scratch}/reports"
    first = {r.report_name: r.rows_written for r in refresh.refresh_all_reports(spark, sf0001, out).collect()}
    assert len(first) == 10
    again = {r.report_name: r.rows_written for r in refresh.refresh_all_reports(spark, sf0001, out).collect()}
    assert again == first
    built = refresh.build_reports(spark, sf0001)
    for name, n in first.items():
        assert built[name].count() == n
    assert any(p.startswith("sales_year=") for p in os.listdir(f"{out}/monthly_sales_yoy"))
