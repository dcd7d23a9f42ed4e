"""Column-level building blocks: exact rounding, ratios and label bands."""

from souqlens.functions.bands import (
    association_strength,
    clv_tier,
    delivery_speed,
    engagement_status,
    order_tier,
    product_status,
    rfm_category,
    stock_status,
)
from souqlens.functions.numeric import (
    growth_pct,
    int_div,
    mean,
    money,
    money_type,
    pct,
    round_ratio,
    truncated_growth_pct,
    truncated_mean,
)

__all__ = [
    "association_strength",
    "clv_tier",
    "delivery_speed",
    "engagement_status",
    "growth_pct",
    "int_div",
    "mean",
    "money",
    "money_type",
    "order_tier",
    "pct",
    "product_status",
    "rfm_category",
    "round_ratio",
    "stock_status",
    "truncated_growth_pct",
    "truncated_mean",
]
