"""DuckDB reference queries for the fulfillment and returns reports, used by the tests."""

from __future__ import annotations

from souqlens.plans.products_sql import LINES
from souqlens.plans.sqltext import cents, from_cents, pct, ratio


def _fulfillment(as_written: bool) -> str:
    unknown = "" if as_written else "WHEN days IS NULL OR days < 0 THEN 'Unknown'"
    return f"""
WITH l AS {LINES},
b AS (
    SELECT order_id, count(*) AS line_items,
        count(*) FILTER (WHERE return_status = 'Returned') AS returned_items,
        string_agg(DISTINCT category, ', ' ORDER BY category) AS cats
    FROM l GROUP BY order_id),
o AS (SELECT *, CAST(date_diff('day', order_date, delivery_date) AS INTEGER) AS days FROM order_headers)
SELECT o.order_id, o.customer_id, s.full_name, s.customer_segment, o.order_date, o.order_time,
    o.delivery_date, o.days AS delivery_days,
    CASE {unknown}
         WHEN days <= 1 THEN 'Same/Next Day' WHEN days <= 3 THEN 'Fast (2-3 Days)'
         WHEN days <= 7 THEN 'Standard (4-7 Days)' ELSE 'Delayed (>7 Days)' END AS delivery_speed,
    o.order_status, o.payment_method, o.shipping_provider, o.subtotal_sar, o.shipping_cost_sar, o.tax_sar,
    o.total_amount_sar, o.num_items, CAST(coalesce(b.line_items, 0) AS BIGINT) AS line_items,
    {ratio(cents('o.total_amount_sar'), 'o.num_items * 100')} AS avg_price_per_item,
    o.coupon_code, o.device_type, o.city AS order_city, o.region AS order_region,
    CAST(coalesce(b.returned_items, 0) AS BIGINT) AS returned_items,
    b.cats AS categories_purchased,
    CASE WHEN o.total_amount_sar >= 1000 THEN 'Premium' WHEN o.total_amount_sar >= 500 THEN 'High Value'
         WHEN o.total_amount_sar >= 200 THEN 'Medium Value' ELSE 'Low Value' END AS order_tier
FROM o JOIN shoppers s ON o.customer_id = s.customer_id
LEFT JOIN b ON o.order_id = b.order_id
ORDER BY o.order_date DESC, o.total_amount_sar DESC, o.order_id
"""


ORDER_FULFILLMENT_SQL = _fulfillment(False)
ORDER_FULFILLMENT_AS_WRITTEN_SQL = _fulfillment(True)

_RETURNED = f"""
WITH l AS {LINES},
r AS (
    SELECT l.*, o.customer_id, o.city AS order_city
    FROM l JOIN order_headers o ON l.order_id = o.order_id
    WHERE l.return_status = 'Returned'
      AND o.customer_id IN (SELECT customer_id FROM shoppers))"""


def _returns(as_written: bool) -> str:
    share = pct("n", "n") if as_written else pct("n", "sum(n) OVER (PARTITION BY product_id)")
    return (
        _RETURNED
        + f""",
g AS (
    SELECT product_id, product_name, category, subcategory, brand, return_reason,
        count(*) AS n, sum(quantity) AS units, sum({cents('item_total_sar')}) AS ref_c,
        count(DISTINCT customer_id) AS buyers
    FROM r GROUP BY ALL)
SELECT product_id, product_name, category, subcategory, brand,
    CAST(n AS BIGINT) AS total_returns, CAST(units AS BIGINT) AS total_returned_units,
    {from_cents('ref_c')} AS total_refund_amount, CAST(buyers AS BIGINT) AS unique_customers_returned,
    return_reason, CAST(n AS BIGINT) AS returns_by_reason,
    {share} AS reason_share_percent,
    CAST(rank() OVER (PARTITION BY product_id ORDER BY n DESC) AS INTEGER) AS reason_rank_per_product,
    CAST(rank() OVER (ORDER BY ref_c DESC NULLS LAST) AS INTEGER) AS overall_refund_rank
FROM g
"""
    )


RETURN_ANALYSIS_SQL = _returns(False)
RETURN_ANALYSIS_AS_WRITTEN_SQL = _returns(True)

RETURN_REASON_SUMMARY_SQL = (
    _RETURNED
    + f""",
g AS (
    SELECT return_reason, count(*) AS n, sum(quantity) AS units, sum({cents('item_total_sar')}) AS ref_c,
        count(DISTINCT customer_id) AS buyers
    FROM r GROUP BY return_reason)
SELECT return_reason, CAST(n AS BIGINT) AS returned_lines, CAST(units AS BIGINT) AS returned_units,
    {from_cents('ref_c')} AS refund_amount, {pct('n', 'sum(n) OVER ()')} AS line_share_percent,
    CAST(buyers AS BIGINT) AS unique_customers
FROM g
"""
)

CITY_RETURN_DRIVERS_SQL = (
    _RETURNED
    + f""",
g AS (
    SELECT order_city AS city, return_reason, count(*) AS n, sum({cents('item_total_sar')}) AS ref_c
    FROM r GROUP BY ALL)
SELECT city, return_reason, CAST(n AS BIGINT) AS returned_lines, {from_cents('ref_c')} AS refund_amount,
    {pct('n', 'sum(n) OVER (PARTITION BY city)')} AS city_share_percent,
    CAST(rank() OVER (PARTITION BY city ORDER BY n DESC) AS INTEGER) AS reason_rank_in_city
FROM g
"""
)

RETURN_RATE_BY_PROVIDER_CATEGORY_SQL = f"""
WITH l AS {LINES},
g AS (
    SELECT o.shipping_provider, l.category, count(*) AS n,
        count(*) FILTER (WHERE l.return_status = 'Returned') AS ret,
        count(*) FILTER (WHERE l.return_status = 'Returned' AND l.return_reason = 'Late Delivery') AS late
    FROM l JOIN order_headers o ON l.order_id = o.order_id
    GROUP BY ALL)
SELECT shipping_provider, category, CAST(n AS BIGINT) AS total_lines, CAST(ret AS BIGINT) AS returned_lines,
    {pct('ret', 'n')} AS return_rate_percent, CAST(late AS BIGINT) AS late_delivery_returns,
    {pct('late', 'ret')} AS late_delivery_share_percent
FROM g
"""

HEADER_LINE_RECONCILIATION_SQL = f"""
WITH l AS {LINES},
p AS (SELECT order_id, sum(item_total_sar) AS line_subtotal, sum(quantity) AS line_units, count(*) AS n
      FROM l GROUP BY order_id)
SELECT o.order_id, o.subtotal_sar, CAST(p.line_subtotal AS DECIMAL(38,2)) AS line_subtotal,
    CAST(o.subtotal_sar - p.line_subtotal AS DECIMAL(38,2)) AS subtotal_gap,
    o.num_items, CAST(p.line_units AS BIGINT) AS line_units, CAST(p.n AS BIGINT) AS lines
FROM order_headers o JOIN p ON o.order_id = p.order_id
WHERE o.subtotal_sar IS DISTINCT FROM p.line_subtotal OR o.num_items IS DISTINCT FROM p.line_units
ORDER BY o.order_id
"""

DELIVERY_DELAY_RETURNS_SQL = f"""
WITH l AS {LINES},
p AS (
    SELECT order_id, count(*) AS n,
        count(*) FILTER (WHERE return_status = 'Returned') AS ret,
        sum(quantity) FILTER (WHERE return_status = 'Returned') AS ret_units,
        count(*) FILTER (WHERE return_status = 'Returned' AND return_reason = 'Late Delivery') AS late
    FROM l GROUP BY order_id),
o AS (SELECT order_id, date_diff('day', order_date, delivery_date) AS days FROM order_headers),
b AS (
    SELECT CASE WHEN o.days IS NULL OR o.days < 0 THEN 'Unknown'
                WHEN o.days <= 1 THEN 'Same/Next Day' WHEN o.days <= 3 THEN 'Fast (2-3 Days)'
                WHEN o.days <= 7 THEN 'Standard (4-7 Days)' ELSE 'Delayed (>7 Days)' END AS delivery_speed,
        p.*
    FROM p JOIN o ON p.order_id = o.order_id),
g AS (
    SELECT delivery_speed, count(*) AS orders, sum(n) AS n, sum(ret) AS ret, sum(ret_units) AS ret_units,
        sum(late) AS late
    FROM b GROUP BY delivery_speed)
SELECT delivery_speed, CAST(orders AS BIGINT) AS orders, CAST(n AS BIGINT) AS total_lines,
    CAST(ret AS BIGINT) AS returned_lines, {pct('ret', 'n')} AS return_rate_percent,
    CAST(coalesce(ret_units, 0) AS BIGINT) AS returned_units, CAST(late AS BIGINT) AS late_delivery_returns,
    {pct('late', 'ret')} AS late_delivery_share_percent
FROM g
"""
