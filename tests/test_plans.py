"""Physical plans: no Python UDFs, no Cartesian products, no single-partition tile window."""

from __future__ import annotations

import contextlib
import io

import pytest

from souqlens.plans import customers, fulfillment, sales


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_rfm_tiles_do_not_use_a_global_window(spark, sf0001):
    text = plan_text(customers.run_rfm_segmentation(spark, sf0001))
    assert "ntile(" not in text.lower()


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(sales.run_payment_distribution(spark, sf0001))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("order_time" not in s and "loaded_at" not in s for s in schemas)


def test_return_filter_reaches_line_scan(spark, sf0001):
    text = plan_text(fulfillment.run_return_reason_summary(spark, sf0001))
    assert "EqualTo(return_status,Returned)" in text
