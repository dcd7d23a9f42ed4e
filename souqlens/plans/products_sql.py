"""DuckDB reference queries for the product reports, used by the tests.

Lines are de-duplicated with ``SELECT DISTINCT``, since copies are identical
in every column; each reference joins at line grain as the report defines it.
"""

from __future__ import annotations

from souqlens.plans.customers_sql import AS_OF
from souqlens.plans.sqltext import cents, from_cents, pct, ratio

LINES = "(SELECT DISTINCT * FROM order_lines)"

PRODUCT_PERFORMANCE_SQL = f"""
WITH l AS {LINES},
ps AS (
    SELECT p.product_id, p.product_name, p.category, p.subcategory, p.brand,
        p.unit_price_sar, p.cost_price_sar,
        {pct(cents('p.unit_price_sar - p.cost_price_sar'), cents('p.cost_price_sar'))} AS margin_percent,
        p.stock_quantity, p.reorder_level,
        CASE WHEN p.stock_quantity <= p.reorder_level THEN 'Reorder Now'
             WHEN p.stock_quantity <= p.reorder_level * 1.5 THEN 'Low Stock'
             ELSE 'Adequate' END AS stock_status,
        p.warranty_months, p.rating, p.is_active,
        count(DISTINCT l.order_id) AS times_ordered,
        sum(l.quantity) AS units,
        sum({cents('l.item_total_sar')}) AS rev_c,
        sum(l.quantity * {cents('p.cost_price_sar')}) AS cost_c,
        sum({cents('l.discount_pct')}) AS disc_c, count(l.discount_pct) AS disc_n,
        sum(CASE WHEN l.return_status = 'Returned' THEN l.quantity ELSE 0 END) AS ret_units,
        count(CASE WHEN l.return_status = 'Returned' THEN 1 END) AS ret_lines
    FROM products p LEFT JOIN l ON p.product_id = l.product_id
    GROUP BY ALL)
SELECT product_id, product_name, category, subcategory, brand, unit_price_sar, cost_price_sar,
    margin_percent, stock_quantity, reorder_level, stock_status, warranty_months, rating, is_active,
    CAST(times_ordered AS BIGINT) AS times_ordered,
    CAST(units AS BIGINT) AS total_units_sold,
    {from_cents('rev_c')} AS total_revenue,
    {from_cents('cost_c')} AS total_cost,
    {from_cents('rev_c - cost_c')} AS total_profit,
    {ratio('disc_c', 'disc_n * 100')} AS avg_discount_given,
    CAST(ret_units AS BIGINT) AS returned_units,
    CAST(ret_lines AS BIGINT) AS return_orders,
    CASE WHEN units > 0 THEN {pct('ret_units', 'units')} ELSE CAST(0 AS DECIMAL(38,2)) END AS return_rate_percent,
    CASE WHEN rev_c - cost_c > 0 AND times_ordered >= 50 THEN 'Star Product'
         WHEN rev_c - cost_c > 0 AND times_ordered >= 20 THEN 'Profitable'
         WHEN rev_c - cost_c <= 0 THEN 'Loss Maker'
         WHEN times_ordered < 5 THEN 'Low Mover'
         ELSE 'Average' END AS product_status
FROM ps
ORDER BY rev_c - cost_c DESC NULLS LAST, rev_c DESC NULLS LAST, product_id
"""

CATEGORY_PERFORMANCE_SQL = f"""
WITH l AS {LINES},
j AS (
    SELECT l.*, o.customer_id, o.device_type, o.coupon_code
    FROM l JOIN order_headers o ON l.order_id = o.order_id
    WHERE l.category IS NOT NULL),
g AS (
    SELECT category, subcategory,
        count(DISTINCT product_id) AS up, count(DISTINCT order_id) AS oc,
        sum(quantity) AS units, sum({cents('item_total_sar')}) AS rev_c,
        sum({cents('unit_price_sar')}) AS price_c, count(unit_price_sar) AS price_n,
        sum({cents('discount_pct')}) AS disc_c, count(discount_pct) AS disc_n,
        sum(CASE WHEN return_status = 'Returned' THEN quantity ELSE 0 END) AS ret,
        count(DISTINCT customer_id) AS buyers,
        count(DISTINCT CASE WHEN device_type = 'Mobile' THEN order_id END) AS mob,
        count(DISTINCT CASE WHEN coupon_code IS NOT NULL THEN order_id END) AS coup
    FROM j GROUP BY category, subcategory)
SELECT category, subcategory,
    CAST(up AS BIGINT) AS unique_products, CAST(oc AS BIGINT) AS orders_count,
    CAST(units AS BIGINT) AS total_units, {from_cents('rev_c')} AS total_revenue,
    {pct('rev_c', 'sum(rev_c) OVER (PARTITION BY category)')} AS subcategory_share_percent,
    {ratio('price_c', 'price_n * 100')} AS avg_unit_price,
    {ratio('disc_c', 'disc_n * 100')} AS avg_discount,
    CAST(ret AS BIGINT) AS returned_units, {pct('ret', 'units')} AS return_rate_percent,
    CAST(buyers AS BIGINT) AS unique_buyers,
    CAST(mob AS BIGINT) AS mobile_orders, {pct('mob', 'oc')} AS mobile_share_percent,
    CAST(coup AS BIGINT) AS coupon_orders, {pct('coup', 'oc')} AS coupon_usage_percent,
    {ratio('rev_c', 'oc * 100')} AS revenue_per_order,
    {ratio('rev_c', 'buyers * 100')} AS revenue_per_buyer,
    CAST(rank() OVER (PARTITION BY category ORDER BY rev_c DESC NULLS LAST) AS INTEGER) AS subcategory_rank
FROM g
ORDER BY category, rev_c DESC NULLS LAST, subcategory
"""

MONTHLY_CATEGORY_TREND_SQL = f"""
WITH l AS {LINES},
g AS (
    SELECT year(o.order_date) AS sales_year, month(o.order_date) AS sales_month, l.category,
        count(DISTINCT l.order_id) AS oc, sum(l.quantity) AS units,
        sum({cents('l.item_total_sar')}) AS rev_c,
        sum(CASE WHEN l.return_status = 'Returned' THEN l.quantity ELSE 0 END) AS ret
    FROM l JOIN order_headers o ON l.order_id = o.order_id
    GROUP BY ALL)
SELECT CAST(sales_year AS INTEGER) AS sales_year, CAST(sales_month AS INTEGER) AS sales_month, category,
    CAST(oc AS BIGINT) AS orders_count, CAST(units AS BIGINT) AS total_units,
    {from_cents('rev_c')} AS total_revenue,
    {pct('rev_c', 'sum(rev_c) OVER (PARTITION BY sales_year, sales_month)')} AS month_share_percent,
    CAST(ret AS BIGINT) AS returned_units
FROM g
ORDER BY sales_year, sales_month, category NULLS FIRST
"""

BRAND_PERFORMANCE_SQL = f"""
WITH l AS {LINES},
j AS (
    SELECT l.product_id, l.quantity, l.item_total_sar, p.brand AS c_brand, p.cost_price_sar AS cost
    FROM l JOIN products p ON l.product_id = p.product_id),
b AS (
    SELECT c_brand AS brand, count(DISTINCT product_id) AS ps, sum(quantity) AS units,
        sum({cents('item_total_sar')}) AS rev_c,
        sum(CASE WHEN quantity IS NOT NULL AND item_total_sar IS NOT NULL AND cost IS NOT NULL
                 THEN {cents('item_total_sar')} - quantity * {cents('cost')} END) AS prof_c
    FROM j GROUP BY c_brand)
SELECT brand, CAST(ps AS BIGINT) AS products_sold, CAST(units AS BIGINT) AS total_units,
    {from_cents('rev_c')} AS total_revenue, {from_cents('prof_c')} AS total_profit,
    {pct('prof_c', 'rev_c')} AS margin_percent,
    CAST(rank() OVER (ORDER BY rev_c DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM b
ORDER BY revenue_rank, brand NULLS FIRST
"""

STOCK_ALERTS_SQL = f"""
WITH l AS {LINES},
recent AS (
    SELECT l.product_id, sum(l.quantity) AS u
    FROM l JOIN order_headers o ON l.order_id = o.order_id
    WHERE o.order_date >= {AS_OF} - 30 AND o.order_date < {AS_OF}
    GROUP BY l.product_id)
SELECT p.product_id, p.product_name, p.category, p.brand, p.stock_quantity, p.reorder_level,
    CASE WHEN p.stock_quantity <= p.reorder_level THEN 'Reorder Now' ELSE 'Low Stock' END AS stock_status,
    CAST(coalesce(r.u, 0) AS BIGINT) AS units_last_30_days
FROM products p LEFT JOIN recent r ON p.product_id = r.product_id
WHERE p.is_active AND p.stock_quantity <= p.reorder_level * 1.5
"""

CATALOG_DRIFT_SQL = f"""
WITH l AS {LINES}
SELECT l.product_id, CAST(count(*) AS BIGINT) AS lines,
    CAST(count(*) FILTER (WHERE l.product_name IS DISTINCT FROM p.product_name) AS BIGINT) AS name_mismatches,
    CAST(count(*) FILTER (WHERE l.category IS DISTINCT FROM p.category) AS BIGINT) AS category_mismatches,
    CAST(count(*) FILTER (WHERE l.brand IS DISTINCT FROM p.brand) AS BIGINT) AS brand_mismatches,
    CAST(count(*) FILTER (WHERE l.unit_price_sar IS DISTINCT FROM p.unit_price_sar) AS BIGINT) AS price_mismatches,
    avg(CASE WHEN p.unit_price_sar > 0
             THEN CAST(l.unit_price_sar AS DOUBLE) / CAST(p.unit_price_sar AS DOUBLE) END) AS avg_price_ratio
FROM l JOIN products p ON l.product_id = p.product_id
GROUP BY l.product_id
ORDER BY l.product_id
"""

FINANCIAL_KPIS_SQL = f"""
WITH l AS {LINES},
pl AS (
    SELECT l.item_total_sar, l.quantity, p.cost_price_sar
    FROM l JOIN products p ON l.product_id = p.product_id
    WHERE l.order_id IN (SELECT order_id FROM order_headers)
      AND l.quantity IS NOT NULL AND l.item_total_sar IS NOT NULL AND p.cost_price_sar IS NOT NULL),
lt AS (SELECT sum({cents('item_total_sar')}) AS rev_c,
              sum({cents('item_total_sar')} - quantity * {cents('cost_price_sar')}) AS prof_c FROM pl),
h AS (SELECT count(*) AS n, sum({cents('total_amount_sar')}) AS rev_c, sum({cents('subtotal_sar')}) AS sub_c,
             sum({cents('tax_sar')}) AS tax_c, sum({cents('shipping_cost_sar')}) AS ship_c FROM order_headers)
SELECT CAST(h.n AS BIGINT) AS total_orders, {from_cents('h.rev_c')} AS total_revenue,
    {from_cents('h.sub_c')} AS subtotal, {from_cents('h.tax_c')} AS total_tax,
    {from_cents('h.ship_c')} AS total_shipping, {from_cents('lt.rev_c')} AS line_revenue,
    {from_cents('lt.prof_c')} AS net_profit, {pct('lt.prof_c', 'lt.rev_c')} AS profit_margin_percent
FROM h, lt
"""

BRAND_RETURN_RATES_SQL = f"""
WITH l AS {LINES},
j AS (
    SELECT l.*, p.brand AS c_brand
    FROM l JOIN products p ON l.product_id = p.product_id),
b AS (
    SELECT c_brand AS brand, count(DISTINCT product_id) AS ps, count(*) AS n, sum(quantity) AS units,
        sum({cents('item_total_sar')}) AS rev_c,
        count(*) FILTER (WHERE return_status = 'Returned') AS ret,
        coalesce(sum(quantity) FILTER (WHERE return_status = 'Returned'), 0) AS ret_units,
        coalesce(sum({cents('item_total_sar')}) FILTER (WHERE return_status = 'Returned'), 0) AS ref_c
    FROM j GROUP BY c_brand)
SELECT brand, CAST(ps AS BIGINT) AS products_sold, CAST(n AS BIGINT) AS total_lines,
    CAST(units AS BIGINT) AS total_units, CAST(ret AS BIGINT) AS returned_lines,
    CAST(ret_units AS BIGINT) AS returned_units, {pct('ret', 'n')} AS line_return_rate_percent,
    {pct('ret_units', 'units')} AS return_rate_percent, {from_cents('ref_c')} AS refund_amount,
    {pct('ref_c', 'rev_c')} AS refund_share_percent
FROM b
"""
