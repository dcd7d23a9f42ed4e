"""DuckDB batch aggregates that the streaming monitors must equal once all input is processed."""

from __future__ import annotations

from souqlens.plans.sqltext import cents, from_cents, pct

_DAY = "CAST(order_date AS TIMESTAMP)"
_LINES = "(SELECT DISTINCT * FROM order_lines)"

STREAM_ORDER_FINANCIALS_SQL = f"""
SELECT {_DAY} AS window_start, {_DAY} + INTERVAL 1 DAY AS window_end,
    CAST(count(*) AS BIGINT) AS total_orders,
    {from_cents(f"sum({cents('subtotal_sar')})")} AS subtotal,
    {from_cents(f"sum({cents('tax_sar')})")} AS total_tax,
    {from_cents(f"sum({cents('shipping_cost_sar')})")} AS total_shipping,
    {from_cents(f"sum({cents('total_amount_sar')})")} AS total_revenue
FROM order_headers GROUP BY order_date ORDER BY 1
"""

STREAM_ORDER_STATUS_COUNTS_SQL = f"""
SELECT {_DAY} AS window_start, order_status, CAST(count(*) AS BIGINT) AS total_orders,
    {from_cents(f"sum({cents('total_amount_sar')})")} AS total_revenue
FROM order_headers GROUP BY order_date, order_status ORDER BY 1, 2
"""

STREAM_REGION_REVENUE_SQL = f"""
SELECT {_DAY} AS window_start, region, CAST(count(*) AS BIGINT) AS total_orders,
    {from_cents(f"sum({cents('total_amount_sar')})")} AS total_revenue,
    CAST(count(*) FILTER (WHERE device_type = 'Mobile') AS BIGINT) AS mobile_orders
FROM order_headers GROUP BY order_date, region ORDER BY 1, 2
"""

STREAM_PROFIT_MARGIN_SQL = f"""
WITH pl AS (
    SELECT o.order_date, l.item_total_sar, l.quantity, p.cost_price_sar
    FROM {_LINES} l JOIN order_headers o ON l.order_id = o.order_id
    JOIN products p ON l.product_id = p.product_id
    WHERE l.quantity IS NOT NULL AND l.item_total_sar IS NOT NULL AND p.cost_price_sar IS NOT NULL),
g AS (
    SELECT order_date, count(*) AS n, sum({cents('item_total_sar')}) AS rev_c,
        sum({cents('item_total_sar')} - quantity * {cents('cost_price_sar')}) AS prof_c
    FROM pl GROUP BY order_date)
SELECT {_DAY} AS window_start, {_DAY} + INTERVAL 1 DAY AS window_end, CAST(n AS BIGINT) AS profit_lines,
    {from_cents('rev_c')} AS line_revenue, {from_cents('prof_c')} AS net_profit,
    {pct('prof_c', 'rev_c')} AS profit_margin_percent
FROM g ORDER BY 1
"""

STREAM_RETURN_MONITOR_SQL = f"""
SELECT CAST(o.order_date AS TIMESTAMP) AS window_start, l.return_reason,
    CAST(count(*) AS BIGINT) AS returned_lines, CAST(sum(l.quantity) AS BIGINT) AS returned_units,
    {from_cents(f"sum({cents('l.item_total_sar')})")} AS refund_amount
FROM {_LINES} l JOIN order_headers o ON l.order_id = o.order_id
WHERE l.return_status = 'Returned'
GROUP BY o.order_date, l.return_reason ORDER BY 1, 2
"""
