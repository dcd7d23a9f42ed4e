"""Shared pieces of the report plans: the report date and order-level aggregates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AsOf = dt.date | str | None


def as_of_column(orders: DataFrame, as_of: AsOf) -> Column:
    """The report date as a Column.

    An explicit date is a literal. ``None`` means the day after the latest
    order, evaluated once as a scalar subquery inside the plan, so reports
    reproduce when rerun over the same data.
    """
    if as_of is None:
        return F.date_add(orders.select(F.max("order_date")).scalar(), 1)
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def exactly(column: str, value: str) -> Column:
    """True when a string column equals ``value`` exactly (case and spaces matter)."""
    return F.col(column) == F.lit(value)


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` holds (NULL counts as false)."""
    return F.count_if(F.coalesce(condition, F.lit(False)))


def delivery_days(order_date: str = "order_date", delivery_date: str = "delivery_date") -> Column:
    """Signed days from order to delivery; NULL when either date is missing."""
    return F.datediff(F.col(delivery_date), F.col(order_date))


def known_orders(lines: DataFrame, orders: DataFrame, order_columns: list[str]) -> DataFrame:
    """Lines whose order exists, with the listed order columns attached."""
    return lines.join(orders.select("order_id", *order_columns), "order_id", "inner")
