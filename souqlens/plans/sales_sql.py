"""DuckDB reference queries for the order-level sales reports, used by the tests."""

from __future__ import annotations

from souqlens.plans.sqltext import cents, from_cents, growth, pct, ratio


def _kpis(keys: str, source: str = "order_headers") -> str:
    """Raw per-group order measures in integer cents, grouped by the SQL expressions in ``keys``."""
    return f"""
    SELECT {keys},
        count(*) AS orders, count(DISTINCT customer_id) AS buyers,
        sum({cents('total_amount_sar')}) AS rev_c, count(total_amount_sar) AS priced,
        sum({cents('subtotal_sar')}) AS sub_c, count(subtotal_sar) AS sub_n,
        sum({cents('shipping_cost_sar')}) AS ship_c, sum({cents('tax_sar')}) AS tax_c,
        sum(num_items) AS items,
        sum(date_diff('day', order_date, delivery_date)) AS days_sum,
        count(date_diff('day', order_date, delivery_date)) AS days_n,
        count(*) FILTER (WHERE order_status = 'Delivered') AS delivered,
        count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled,
        count(*) FILTER (WHERE order_status = 'Returned') AS returned,
        count(*) FILTER (WHERE order_status = 'Shipped') AS shipped,
        count(*) FILTER (WHERE order_status = 'Processing') AS processing,
        count(*) FILTER (WHERE device_type = 'Mobile') AS mobile,
        count(*) FILTER (WHERE device_type = 'Desktop') AS desktop,
        count(*) FILTER (WHERE payment_method = 'Credit Card') AS credit_card,
        count(*) FILTER (WHERE coupon_code IS NOT NULL) AS coupon,
        count(*) FILTER (WHERE shipping_cost_sar = 0) AS free_shipping,
        sum(CASE WHEN payment_method = 'Credit Card' THEN {cents('total_amount_sar')} ELSE 0 END) AS cc_c,
        sum(CASE WHEN payment_method = 'Cash' THEN {cents('total_amount_sar')} ELSE 0 END) AS cash_c,
        sum(CASE WHEN coupon_code IS NOT NULL THEN {cents('total_amount_sar')} ELSE 0 END) AS coupon_c,
        min(order_date) AS first_date, max(order_date) AS last_date
    FROM {source} GROUP BY ALL"""


def _monthly(as_written: bool) -> str:
    if as_written:
        prev = """LAG(rev_c) OVER w AS prev_rev, LAG(orders) OVER w AS prev_orders"""
        orders_growth = "CASE WHEN prev_orders > 0 THEN CAST(((orders - prev_orders) // prev_orders) * 100 AS DECIMAL(38,2)) END"
    else:
        prev = """CASE WHEN LAG(y) OVER w = y - 1 THEN LAG(rev_c) OVER w END AS prev_rev,
                  CASE WHEN LAG(y) OVER w = y - 1 THEN LAG(orders) OVER w END AS prev_orders"""
        orders_growth = growth("orders", "prev_orders")
    return f"""
WITH k AS ({_kpis("year(order_date) AS y, month(order_date) AS m")}),
p AS (SELECT *, {prev} FROM k WINDOW w AS (PARTITION BY m ORDER BY y))
SELECT CAST(y AS INTEGER) AS sales_year, monthname(make_date(y, m, 1)) AS month_name,
    CAST(orders AS BIGINT) AS total_orders, CAST(buyers AS BIGINT) AS unique_customers,
    CAST(items AS BIGINT) AS total_items_sold,
    {from_cents('sub_c')} AS subtotal, {from_cents('ship_c')} AS total_shipping,
    {from_cents('tax_c')} AS total_tax, {from_cents('rev_c')} AS total_revenue,
    {ratio('rev_c', 'priced * 100')} AS avg_order_value,
    {from_cents('cc_c')} AS credit_card_revenue, {from_cents('cash_c')} AS cash_revenue,
    {from_cents('coupon_c')} AS discounted_revenue,
    CAST(delivered AS BIGINT) AS delivered_orders, CAST(cancelled AS BIGINT) AS cancelled_orders,
    CAST(returned AS BIGINT) AS returned_orders, CAST(mobile AS BIGINT) AS mobile_orders,
    CAST(desktop AS BIGINT) AS desktop_orders,
    {growth('rev_c', 'prev_rev')} AS yoy_revenue_growth_percent,
    {orders_growth} AS yoy_orders_growth_percent
FROM p ORDER BY y, m
"""


MONTHLY_SALES_YOY_SQL = _monthly(False)
MONTHLY_SALES_YOY_AS_WRITTEN_SQL = _monthly(True)

ANNUAL_TREND_SQL = f"""
WITH k AS ({_kpis("year(order_date) AS y")}),
p AS (SELECT *, CASE WHEN LAG(y) OVER w = y - 1 THEN LAG(rev_c) OVER w END AS prev_rev,
                CASE WHEN LAG(y) OVER w = y - 1 THEN LAG(orders) OVER w END AS prev_orders
      FROM k WINDOW w AS (ORDER BY y))
SELECT CAST(y AS INTEGER) AS sales_year, CAST(orders AS BIGINT) AS total_orders,
    CAST(buyers AS BIGINT) AS unique_customers, {from_cents('rev_c')} AS total_revenue,
    {ratio('rev_c', 'priced * 100')} AS avg_order_value,
    {growth('rev_c', 'prev_rev')} AS revenue_growth_percent,
    {growth('orders', 'prev_orders')} AS orders_growth_percent
FROM p ORDER BY y
"""

QUARTERLY_SALES_YOY_SQL = f"""
WITH k AS ({_kpis("year(order_date) AS y, quarter(order_date) AS q")}),
p AS (SELECT *, CASE WHEN LAG(y) OVER w = y - 1 THEN LAG(rev_c) OVER w END AS prev_rev,
                CASE WHEN LAG(y) OVER w = y - 1 THEN LAG(orders) OVER w END AS prev_orders
      FROM k WINDOW w AS (PARTITION BY q ORDER BY y))
SELECT CAST(y AS INTEGER) AS sales_year, CAST(q AS INTEGER) AS sales_quarter,
    CAST(orders AS BIGINT) AS total_orders, CAST(buyers AS BIGINT) AS unique_customers,
    {from_cents('rev_c')} AS total_revenue, {ratio('rev_c', 'priced * 100')} AS avg_order_value,
    {growth('rev_c', 'prev_rev')} AS yoy_revenue_growth_percent,
    {growth('orders', 'prev_orders')} AS yoy_orders_growth_percent
FROM p ORDER BY y, q
"""

DAILY_SALES_SQL = f"""
WITH k AS ({_kpis("order_date")})
SELECT a.order_date, CAST(a.orders AS BIGINT) AS total_orders, CAST(a.buyers AS BIGINT) AS unique_customers,
    CAST(a.items AS BIGINT) AS total_items, {from_cents('a.rev_c')} AS total_revenue,
    {from_cents('(SELECT sum(b.rev_c) FROM k b WHERE b.order_date BETWEEN a.order_date - 6 AND a.order_date)')}
        AS revenue_7d
FROM k a ORDER BY a.order_date
"""


def _regional(as_written: bool) -> str:
    factor = "greatest(coalesce(r.residents, 0), 1)" if as_written else "1"
    days = (
        "CASE WHEN days_n > 0 THEN CAST(days_sum // days_n AS DECIMAL(38,1)) END"
        if as_written
        else ratio("days_sum", "days_n", 1)
    )
    return f"""
WITH k AS ({_kpis("region, city", "(SELECT * FROM order_headers WHERE region IS NOT NULL)")}),
r AS (SELECT city, count(*) AS residents FROM shoppers WHERE city IS NOT NULL GROUP BY city),
m AS (SELECT k.*, coalesce(r.residents, 0) AS residents, {factor} AS f FROM k LEFT JOIN r ON k.city = r.city),
x AS (SELECT *, rev_c * f AS rev_m FROM m)
SELECT region, city, CAST(orders AS BIGINT) AS total_orders, CAST(buyers AS BIGINT) AS unique_customers,
    CAST(residents AS BIGINT) AS total_customers_in_city,
    {from_cents('rev_m')} AS total_revenue,
    {pct('rev_m', 'sum(rev_m) OVER (PARTITION BY region)')} AS city_share_in_region_percent,
    {ratio('rev_c', 'priced * 100')} AS avg_order_value,
    {from_cents('ship_c * f')} AS total_shipping_cost, {from_cents('tax_c * f')} AS total_tax,
    CAST(items * f AS BIGINT) AS total_items,
    {days} AS avg_delivery_days,
    CAST(mobile AS BIGINT) AS mobile_orders, {pct('mobile', 'orders')} AS mobile_percent,
    CAST(credit_card AS BIGINT) AS credit_card_orders, {pct('credit_card', 'orders')} AS credit_card_percent,
    CAST(delivered AS BIGINT) AS delivered_orders, CAST(returned AS BIGINT) AS returned_orders,
    {pct('returned', 'orders')} AS return_rate_percent,
    {ratio('rev_m', 'buyers * 100')} AS revenue_per_customer,
    CAST(rank() OVER (PARTITION BY region ORDER BY rev_m DESC NULLS LAST) AS INTEGER) AS city_rank_in_region,
    CAST(rank() OVER (ORDER BY rev_m DESC NULLS LAST) AS INTEGER) AS overall_city_rank
FROM x ORDER BY region, rev_m DESC NULLS LAST, city
"""


REGIONAL_PERFORMANCE_SQL = _regional(False)
REGIONAL_PERFORMANCE_AS_WRITTEN_SQL = _regional(True)


def _payment(as_written: bool) -> str:
    days = (
        "CASE WHEN days_n > 0 THEN CAST(days_sum // days_n AS DECIMAL(38,1)) END"
        if as_written
        else ratio("days_sum", "days_n", 1)
    )
    return f"""
WITH k AS ({_kpis("payment_method, device_type, region")})
SELECT payment_method, device_type, region, CAST(orders AS BIGINT) AS total_orders,
    CAST(buyers AS BIGINT) AS unique_customers, {from_cents('rev_c')} AS total_revenue,
    {ratio('rev_c', 'priced * 100')} AS avg_order_value, {from_cents('sub_c')} AS subtotal,
    {from_cents('ship_c')} AS shipping_cost, {from_cents('tax_c')} AS tax,
    CAST(items AS BIGINT) AS total_items, {days} AS avg_delivery_days,
    CAST(coupon AS BIGINT) AS coupon_orders, {pct('coupon', 'orders')} AS coupon_usage_percent,
    CAST(delivered AS BIGINT) AS delivered_orders, CAST(cancelled AS BIGINT) AS cancelled_orders,
    {pct('cancelled', 'orders')} AS cancellation_rate_percent,
    CAST(returned AS BIGINT) AS returned_orders, {pct('returned', 'orders')} AS return_rate_percent,
    {ratio('rev_c', 'buyers * 100')} AS revenue_per_customer,
    CAST(rank() OVER (PARTITION BY payment_method ORDER BY rev_c DESC NULLS LAST) AS INTEGER) AS device_rank_by_payment,
    CAST(rank() OVER (PARTITION BY region ORDER BY rev_c DESC NULLS LAST) AS INTEGER) AS payment_rank_by_region
FROM k
"""


PAYMENT_DEVICE_ANALYSIS_SQL = _payment(False)
PAYMENT_DEVICE_ANALYSIS_AS_WRITTEN_SQL = _payment(True)

PAYMENT_DISTRIBUTION_SQL = f"""
WITH k AS ({_kpis("payment_method")})
SELECT payment_method, CAST(orders AS BIGINT) AS total_orders, {from_cents('rev_c')} AS total_revenue,
    {ratio('rev_c', 'priced * 100')} AS avg_order_value,
    {pct('orders', 'sum(orders) OVER ()')} AS order_share_percent,
    {pct('rev_c', 'sum(rev_c) OVER ()')} AS revenue_share_percent
FROM k
"""

ORDER_STATUS_BREAKDOWN_SQL = f"""
WITH k AS ({_kpis("order_status")})
SELECT order_status, CAST(orders AS BIGINT) AS total_orders, {from_cents('rev_c')} AS total_revenue,
    {pct('orders', 'sum(orders) OVER ()')} AS order_share_percent,
    {pct('rev_c', 'sum(rev_c) OVER ()')} AS revenue_share_percent
FROM k
"""

WEEKDAY_HOUR_SALES_SQL = f"""
WITH t AS (
    SELECT *, isodow(order_date) AS weekday, dayname(order_date) AS weekday_name,
        CAST(nullif(regexp_extract(order_time, '^([0-9]{{1,2}}):[0-9]{{2}}', 1), '') AS INTEGER) AS raw_hour
    FROM order_headers),
h AS (SELECT * EXCLUDE (raw_hour), CASE WHEN raw_hour BETWEEN 0 AND 23 THEN raw_hour END AS order_hour FROM t),
k AS ({_kpis("weekday, weekday_name, order_hour", source="h")})
SELECT CAST(weekday AS INTEGER) AS weekday, weekday_name, order_hour, CAST(orders AS BIGINT) AS total_orders,
    {from_cents('rev_c')} AS total_revenue, {ratio('rev_c', 'priced * 100')} AS avg_order_value,
    {pct('orders', 'sum(orders) OVER ()')} AS order_share_percent,
    {pct('rev_c', 'sum(rev_c) OVER ()')} AS revenue_share_percent
FROM k
"""

TAX_SHIPPING_SUMMARY_SQL = f"""
WITH k AS ({_kpis("region, shipping_provider")})
SELECT region, shipping_provider, CAST(orders AS BIGINT) AS total_orders,
    {from_cents('sub_c')} AS subtotal, {from_cents('tax_c')} AS total_tax, {from_cents('ship_c')} AS total_shipping,
    {pct('tax_c', 'sub_c')} AS tax_percent_of_subtotal,
    {pct('ship_c', 'sub_c')} AS shipping_percent_of_subtotal,
    CAST(free_shipping AS BIGINT) AS free_shipping_orders,
    {ratio('ship_c', 'orders * 100')} AS avg_shipping_per_order
FROM k
"""

REGIONAL_FULFILLMENT_SQL = f"""
WITH k AS ({_kpis("region, city")})
SELECT region, city, CAST(orders AS BIGINT) AS total_orders,
    CAST(delivered AS BIGINT) AS delivered_orders, CAST(shipped AS BIGINT) AS shipped_orders,
    CAST(processing AS BIGINT) AS processing_orders, CAST(cancelled AS BIGINT) AS cancelled_orders,
    CAST(returned AS BIGINT) AS returned_orders,
    CAST(orders - delivered - shipped - processing - cancelled - returned AS BIGINT) AS other_status_orders,
    {pct('delivered', 'orders')} AS delivered_rate_percent,
    {ratio('days_sum', 'days_n', 1)} AS avg_delivery_days
FROM k
"""

SHIPPING_PROVIDER_PERFORMANCE_SQL = f"""
WITH d AS (SELECT *, date_diff('day', order_date, delivery_date) AS days FROM order_headers),
k AS (
    SELECT shipping_provider, count(*) AS orders, count(days) AS measured, sum(days) AS days_sum,
        count(*) FILTER (WHERE days BETWEEN 0 AND 1) AS same_next,
        count(*) FILTER (WHERE days BETWEEN 2 AND 3) AS fast,
        count(*) FILTER (WHERE days BETWEEN 4 AND 7) AS standard,
        count(*) FILTER (WHERE days > 7) AS delayed,
        count(*) FILTER (WHERE days IS NULL OR days < 0) AS unknown,
        count(*) FILTER (WHERE order_status = 'Returned') AS returned,
        count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled
    FROM d GROUP BY shipping_provider)
SELECT shipping_provider, CAST(orders AS BIGINT) AS total_orders, CAST(measured AS BIGINT) AS measured_orders,
    {ratio('days_sum', 'measured', 1)} AS avg_delivery_days,
    CAST(same_next AS BIGINT) AS same_next_day_orders, CAST(fast AS BIGINT) AS fast_orders,
    CAST(standard AS BIGINT) AS standard_orders, CAST(delayed AS BIGINT) AS delayed_orders,
    CAST(unknown AS BIGINT) AS unknown_orders,
    {pct('delayed', 'measured')} AS delayed_percent,
    {pct('returned', 'orders')} AS return_rate_percent,
    {pct('cancelled', 'orders')} AS cancellation_rate_percent
FROM k
"""

COUPON_PERFORMANCE_SQL = f"""
WITH k AS ({_kpis("coupon_code")})
SELECT coupon_code, CAST(orders AS BIGINT) AS total_orders, CAST(buyers AS BIGINT) AS unique_customers,
    {from_cents('rev_c')} AS total_revenue, {ratio('rev_c', 'priced * 100')} AS avg_order_value,
    {ratio('sub_c', 'sub_n * 100')} AS avg_subtotal,
    CAST(returned AS BIGINT) AS returned_orders, {pct('returned', 'orders')} AS return_rate_percent,
    first_date AS first_used, last_date AS last_used
FROM k
"""

NEW_VS_RETURNING_MONTHLY_SQL = f"""
WITH f AS (SELECT customer_id, min(order_date) AS first_date FROM order_headers GROUP BY customer_id),
o AS (
    SELECT o.*, date_trunc('month', o.order_date) = date_trunc('month', f.first_date) AS is_new
    FROM order_headers o JOIN f ON o.customer_id = f.customer_id)
SELECT CAST(year(order_date) AS INTEGER) AS sales_year, CAST(month(order_date) AS INTEGER) AS sales_month,
    CAST(count(DISTINCT CASE WHEN is_new THEN customer_id END) AS BIGINT) AS new_customers,
    CAST(count(DISTINCT CASE WHEN NOT is_new THEN customer_id END) AS BIGINT) AS returning_customers,
    CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS new_orders,
    CAST(count(*) FILTER (WHERE NOT is_new) AS BIGINT) AS returning_orders,
    {from_cents(f"sum(CASE WHEN is_new THEN {cents('total_amount_sar')} ELSE 0 END)")} AS new_revenue,
    {from_cents(f"sum(CASE WHEN NOT is_new THEN {cents('total_amount_sar')} ELSE 0 END)")} AS returning_revenue
FROM o GROUP BY 1, 2 ORDER BY 1, 2
"""

FIRST_ORDER_COHORTS_SQL = f"""
WITH f AS (
    SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
    FROM order_headers GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month),
o AS (
    SELECT f.cohort_month, o.customer_id, o.total_amount_sar,
        CAST((year(o.order_date) - year(f.cohort_month)) * 12 + month(o.order_date) - month(f.cohort_month) AS INTEGER)
            AS months_since
    FROM order_headers o JOIN f ON o.customer_id = f.customer_id),
g AS (
    SELECT cohort_month, months_since, count(DISTINCT customer_id) AS active, count(*) AS n,
        sum({cents('total_amount_sar')}) AS rev_c
    FROM o GROUP BY cohort_month, months_since)
SELECT g.cohort_month, g.months_since, CAST(s.cohort_size AS BIGINT) AS cohort_size,
    CAST(g.active AS BIGINT) AS active_customers, CAST(g.n AS BIGINT) AS orders,
    {from_cents('g.rev_c')} AS revenue, {pct('g.active', 's.cohort_size')} AS retention_percent
FROM g JOIN s ON g.cohort_month = s.cohort_month
ORDER BY 1, 2
"""
