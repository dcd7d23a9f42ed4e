"""Label columns: first-match banding rules used across the reports.

Each function returns a Column. Comparisons against NULL fall through to the
next rule, as in a SQL ``CASE``. Thresholds are parameters whose defaults are
the shop's standard bands.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def rfm_category(r: Column, f: Column, m: Column) -> Column:
    """Eight-way RFM segment from three 1..5 scores (5 is best)."""
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r >= 3) & (f >= 3) & (m >= 3), "Loyal Customers")
        .when((r >= 4) & (f <= 2), "New Customers")
        .when((r <= 2) & (f >= 3) & (m >= 3), "At Risk")
        .when((r <= 2) & (f <= 2) & (m <= 2), "Lost")
        .when((m >= 4) & (f <= 2), "Big Spenders")
        .when((f >= 4) & (m <= 2), "Frequent Buyers")
        .otherwise("Others")
    )


def stock_status(stock: Column, reorder: Column, low_factor: str = "1.5") -> Column:
    """Reorder alert: at or below the reorder level, or within ``low_factor`` times it."""
    return (
        F.when(stock <= reorder, "Reorder Now")
        .when(stock <= reorder * F.lit(Decimal(low_factor)), "Low Stock")
        .otherwise("Adequate")
    )


def product_status(profit: Column, times_ordered: Column, star: int = 50, profitable: int = 20, low: int = 5) -> Column:
    """Five-way product class from total profit and the number of orders."""
    return (
        F.when((profit > 0) & (times_ordered >= star), "Star Product")
        .when((profit > 0) & (times_ordered >= profitable), "Profitable")
        .when(profit <= 0, "Loss Maker")
        .when(times_ordered < low, "Low Mover")
        .otherwise("Average")
    )


def delivery_speed(days: Column, as_written: bool = False) -> Column:
    """Lead-time band from delivery days.

    By default a missing or negative lead time is 'Unknown'. ``as_written``
    keeps the original report's reading: negative days count as same day and
    missing days as delayed.
    """
    bands = (
        F.when(days <= 1, "Same/Next Day")
        .when(days <= 3, "Fast (2-3 Days)")
        .when(days <= 7, "Standard (4-7 Days)")
        .otherwise("Delayed (>7 Days)")
    )
    if as_written:
        return bands
    return F.when(days.isNull() | (days < 0), "Unknown").otherwise(bands)


def order_tier(total: Column) -> Column:
    """Order value band from the order total."""
    return (
        F.when(total >= 1000, "Premium")
        .when(total >= 500, "High Value")
        .when(total >= 200, "Medium Value")
        .otherwise("Low Value")
    )


def clv_tier(spent: Column, orders: Column) -> Column:
    """Five-way customer value tier from total spend and order count."""
    return (
        F.when((spent >= 10000) & (orders >= 20), "VIP")
        .when((spent >= 5000) & (orders >= 10), "Gold")
        .when((spent >= 2000) & (orders >= 5), "Silver")
        .when(orders >= 2, "Bronze")
        .otherwise("New")
    )


def engagement_status(days_idle: Column) -> Column:
    """Inactivity band from days since the last order."""
    return (
        F.when(days_idle <= 30, "Active")
        .when(days_idle <= 90, "Warm")
        .when(days_idle <= 180, "Cooling")
        .otherwise("Inactive")
    )


def association_strength(both: Column, confidence_pct: Column) -> Column:
    """Strength band of a pair from its co-occurrence count and rounded A-to-B confidence."""
    return (
        F.when((both >= 100) & (confidence_pct >= 30), "Strong Association")
        .when((both >= 50) & (confidence_pct >= 20), "Moderate Association")
        .when(both >= 20, "Weak Association")
        .otherwise("No Significant Association")
    )
