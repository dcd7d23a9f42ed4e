"""Purchase sequences against a brute-force count, and on small made-up histories."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import duckdb

from souqlens.plans import sequences


def follows(history: list[set[str]], sequence: tuple[str, ...]) -> bool:
    """Whether the subcategories occur in this order on ever later days; taking each as early as possible decides it."""
    days = iter(history)
    return all(any(item in day for day in days) for item in sequence)


def followed(histories: list[list[set[str]]], least: float) -> dict[tuple[str, ...], int]:
    """All sequences with at least ``least`` followers, by extending each by every subcategory."""
    items = sorted({item for history in histories for day in history for item in day})
    found, last = {}, {(): histories}
    while last:
        longer = {}
        for sequence, buyers in last.items():
            for item in items:
                held = [history for history in buyers if follows(history, (*sequence, item))]
                if len(held) >= least:
                    longer[(*sequence, item)] = held
        found |= {sequence: len(held) for sequence, held in longer.items()}
        last = longer
    return found


def test_equals_brute_force(spark, sf0001):
    by_buyer = defaultdict(lambda: defaultdict(set))
    sql = f"""SELECT customer_id, order_date, subcategory FROM '{sf0001}/order_lines.parquet' JOIN '{sf0001}/order_headers.parquet' USING (order_id)
      WHERE subcategory IS NOT NULL"""
    for buyer, day, item in duckdb.sql(sql).fetchall():
        by_buyer[buyer][day].add(item)
    histories = [[days[day] for day in sorted(days)] for days in by_buyer.values()]
    want = followed(histories, 0.2 * len(histories))
    got = {tuple(r["sequence"]): (r["buyers"], float(r["confidence_percent"])) for r in sequences.run_purchase_sequences(spark, sf0001, "0.2").collect()}
    assert len(got) > 10
    assert {sequence: buyers for sequence, (buyers, _) in got.items()} == {s: n for s, n in want.items() if len(s) >= 2}
    assert all(abs(confidence - 100 * buyers / want[s[:-1]]) <= 0.0051 for s, (buyers, confidence) in got.items())


ORDERS = "order_id long, customer_id long, order_date date"
LINES = "order_id long, subcategory string"


def test_only_later_days_count(spark):
    day = lambda d: dt.date(2024, 1, d)
    orders = spark.createDataFrame([(1, 1, day(1)), (2, 1, day(1)), (3, 1, day(2)), (4, 2, day(3)), (5, 2, day(9))], ORDERS)
    lines = [(1, "a"), (1, "a"), (2, "b"), (3, "a"), (3, None), (4, "b"), (4, "a"), (5, "a"), (99, "b")]
    got = {tuple(r["sequence"]): (r["buyers"], str(r["confidence_percent"])) for r in sequences.purchase_sequences(spark.createDataFrame(lines, LINES), orders, "1").collect()}
    assert got == {("a", "a"): (2, "100.00"), ("b", "a"): (2, "100.00")}


def test_no_orders(spark):
    assert sequences.purchase_sequences(spark.createDataFrame([], LINES), spark.createDataFrame([], ORDERS)).count() == 0


def test_many_subcategories_on_one_day(spark):
    # Any of the 2**30 sets of these subcategories was bought on one day by every buyer; only sequences over days count.
    day = lambda d: dt.date(2024, 1, d)
    orders = spark.createDataFrame([(1, 1, day(1)), (2, 2, day(1)), (3, 1, day(2)), (4, 2, day(5))], ORDERS)
    lines = [(order, f"s{n:02}") for order in (1, 2) for n in range(30)] + [(3, "s00"), (4, "s00")]
    got = sequences.purchase_sequences(spark.createDataFrame(lines, LINES), orders, "1").collect()
    assert sorted(tuple(r["sequence"]) for r in got) == [(f"s{n:02}", "s00") for n in range(30)]
    assert {r["buyers"] for r in got} == {2}
