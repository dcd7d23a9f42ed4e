"""Relational-construct queries against their DuckDB restatements."""

from __future__ import annotations

import pytest

from souqlens.plans import relational
from souqlens.plans.relational_sql import RELATIONAL_SQL
from tests.oracle import assert_same_rows, duck

ORDERED = {"sort_single_key", "sort_multi_key", "sort_hidden_key"}


@pytest.mark.parametrize("name", sorted(RELATIONAL_SQL))
def test_construct_matches_reference(spark, sf001, name):
    df = getattr(relational, f"run_{name}")(spark, sf001)
    assert_same_rows(df, duck(sf001), RELATIONAL_SQL[name], ordered=name in ORDERED)


@pytest.mark.parametrize("name", ["join_many_to_many", "agg_string_distinct", "window_count", "agg_avg_integer"])
def test_construct_on_odd_rows(spark, odd_dir, name):
    df = getattr(relational, f"run_{name}")(spark, odd_dir)
    assert_same_rows(df, duck(odd_dir), RELATIONAL_SQL[name])
