"""DuckDB restatements of the relational-construct queries, used by the tests."""

from __future__ import annotations

from souqlens.plans.customers_sql import AS_OF
from souqlens.plans.sales_sql import MONTHLY_SALES_YOY_SQL
from souqlens.plans.sqltext import cents, from_cents, pct, ratio

L = "(SELECT DISTINCT * FROM order_lines)"

_MONTHLY_COLUMNS = (
    "month_name, total_orders, unique_customers, total_items_sold, subtotal, total_shipping, total_tax, "
    "total_revenue, avg_order_value, credit_card_revenue, cash_revenue, discounted_revenue, delivered_orders, "
    "cancelled_orders, returned_orders, mobile_orders, desktop_orders, yoy_revenue_growth_percent, "
    "yoy_orders_growth_percent, sales_year"
)

RELATIONAL_SQL = {
    "scan_customers": "SELECT * FROM shoppers",
    "scan_orders": "SELECT * FROM order_headers",
    "scan_order_items": "SELECT * FROM order_lines",
    "scan_products": "SELECT * FROM products",
    "publish_report": f"SELECT {_MONTHLY_COLUMNS} FROM ({MONTHLY_SALES_YOY_SQL})",
    "project_columns": """SELECT order_id, city AS order_city, region AS order_region,
        CAST(date_diff('day', order_date, delivery_date) AS INTEGER) AS delivery_days,
        total_amount_sar - tax_sar AS total_before_tax FROM order_headers""",
    "filter_equals": f"SELECT item_id, order_id, product_id, quantity FROM {L} WHERE return_status = 'Returned'",
    "case_when": """SELECT order_id,
        CASE WHEN total_amount_sar >= 1000 THEN 'Premium' WHEN total_amount_sar >= 500 THEN 'High Value'
             WHEN total_amount_sar >= 200 THEN 'Medium Value' ELSE 'Low Value' END AS order_tier,
        CASE WHEN total_amount_sar >= 1000 THEN 'Premium' END AS premium_flag FROM order_headers""",
    "compare_and": """SELECT order_id, total_amount_sar, num_items FROM order_headers
        WHERE total_amount_sar >= 500 AND num_items >= 5""",
    "is_not_null": "SELECT order_id, coupon_code FROM order_headers WHERE coupon_code IS NOT NULL",
    "join_inner": """SELECT o.customer_id, o.order_id, s.full_name
        FROM order_headers o JOIN shoppers s ON o.customer_id = s.customer_id""",
    "join_left": """SELECT s.customer_id, CAST(count(o.order_id) AS BIGINT) AS orders
        FROM shoppers s LEFT JOIN order_headers o ON s.customer_id = o.customer_id GROUP BY s.customer_id""",
    "join_three_way": f"""SELECT l.item_id, l.order_id, o.customer_id, s.customer_segment
        FROM {L} l JOIN order_headers o ON l.order_id = o.order_id JOIN shoppers s ON o.customer_id = s.customer_id""",
    "join_group_totals": f"""WITH c AS (SELECT region, city, sum({cents('total_amount_sar')}) AS r
            FROM order_headers WHERE region IS NOT NULL GROUP BY region, city)
        SELECT region, city, {from_cents('r')} AS revenue, {from_cents('sum(r) OVER (PARTITION BY region)')}
            AS region_revenue FROM c""",
    "join_many_to_many": """SELECT o.city, CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
        CAST(count(DISTINCT s.customer_id) AS BIGINT) AS residents, CAST(count(*) AS BIGINT) AS joined_rows
        FROM order_headers o LEFT JOIN shoppers s ON o.city = s.city GROUP BY o.city""",
    "join_self_pairs": """WITH oc AS (SELECT DISTINCT order_id, category FROM order_lines WHERE category IS NOT NULL)
        SELECT a.category AS category_a, b.category AS category_b, CAST(count(*) AS BIGINT) AS orders
        FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.category < b.category GROUP BY 1, 2""",
    "group_by_columns": """SELECT region, city, order_status, CAST(count(*) AS BIGINT) AS orders
        FROM order_headers GROUP BY ALL""",
    "group_by_expression": """SELECT year(order_date) AS sales_year, month(order_date) AS sales_month,
        CAST(count(*) AS BIGINT) AS orders FROM order_headers GROUP BY 1, 2""",
    "agg_sum": f"""SELECT product_id, CAST(sum(item_total_sar) AS DECIMAL(38,2)) AS revenue,
        CAST(sum(quantity) AS BIGINT) AS units FROM {L} GROUP BY product_id""",
    "agg_avg": f"""SELECT region, {ratio(f"sum({cents('total_amount_sar')})", 'count(total_amount_sar) * 100')}
        AS avg_order_value FROM order_headers GROUP BY region""",
    "agg_avg_integer": f"""WITH d AS (SELECT region, date_diff('day', order_date, delivery_date) AS days FROM order_headers)
        SELECT region, CASE WHEN count(days) > 0 THEN CAST(sum(days) // count(days) AS DECIMAL(38,1)) END
            AS avg_delivery_days_truncated, {ratio('sum(days)', 'count(days)', 1)} AS avg_delivery_days
        FROM d GROUP BY region""",
    "agg_min_max": """SELECT region, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
        min(num_items) AS min_items, max(num_items) AS max_items FROM order_headers GROUP BY region""",
    "agg_count": """SELECT region, CAST(count(*) AS BIGINT) AS orders, CAST(count(delivery_date) AS BIGINT)
        AS delivered_dates FROM order_headers GROUP BY region""",
    "agg_count_distinct": """SELECT region, CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers,
        CAST(count(DISTINCT coupon_code) AS BIGINT) AS coupon_codes FROM order_headers GROUP BY region""",
    "agg_sum_if": f"""SELECT region,
        {from_cents(f"sum(CASE WHEN payment_method = 'Credit Card' THEN {cents('total_amount_sar')} ELSE 0 END)")}
        AS credit_card_revenue FROM order_headers GROUP BY region""",
    "agg_count_if": f"""SELECT product_id, CAST(count(*) FILTER (WHERE return_status = 'Returned') AS BIGINT)
        AS returned_lines FROM {L} GROUP BY product_id""",
    "agg_count_distinct_if": f"""SELECT l.category,
        CAST(count(DISTINCT CASE WHEN o.device_type = 'Mobile' THEN o.order_id END) AS BIGINT) AS mobile_orders
        FROM {L} l JOIN order_headers o ON l.order_id = o.order_id GROUP BY l.category""",
    "agg_string_distinct": """SELECT order_id, string_agg(DISTINCT category, ', ' ORDER BY category) AS categories
        FROM order_lines GROUP BY order_id""",
    "agg_two_level": f"""WITH c AS (SELECT region, city, sum({cents('total_amount_sar')}) AS r, count(*) AS n
            FROM order_headers GROUP BY region, city)
        SELECT region, {from_cents('sum(r)')} AS region_revenue, CAST(sum(n) AS BIGINT) AS region_orders
        FROM c GROUP BY region""",
    "window_ntile": f"""WITH s AS (SELECT sh.customer_id, sum({cents('o.total_amount_sar')}) AS m
            FROM shoppers sh LEFT JOIN order_headers o ON sh.customer_id = o.customer_id GROUP BY sh.customer_id)
        SELECT customer_id, {from_cents('m')} AS monetary,
            CAST(ntile(5) OVER (ORDER BY m ASC NULLS FIRST, customer_id) AS INTEGER) AS m_score FROM s""",
    "window_lag": f"""WITH m AS (SELECT year(order_date) AS y, month(order_date) AS mo,
            sum({cents('total_amount_sar')}) AS r FROM order_headers GROUP BY 1, 2)
        SELECT CAST(y AS INTEGER) AS sales_year, CAST(mo AS INTEGER) AS sales_month, {from_cents('r')} AS revenue,
            {from_cents('LAG(r) OVER (PARTITION BY mo ORDER BY y)')} AS previous_year_revenue FROM m""",
    "window_rank_partitioned": f"""WITH g AS (SELECT category, subcategory, sum({cents('item_total_sar')}) AS r
            FROM {L} WHERE category IS NOT NULL GROUP BY 1, 2)
        SELECT category, subcategory, {from_cents('r')} AS revenue,
            CAST(rank() OVER (PARTITION BY category ORDER BY r DESC NULLS LAST) AS INTEGER) AS rank FROM g""",
    "window_rank_global": f"""WITH g AS (SELECT product_id, sum({cents('item_total_sar')}) AS r FROM {L} GROUP BY 1)
        SELECT product_id, {from_cents('r')} AS revenue,
            CAST(rank() OVER (ORDER BY r DESC NULLS LAST) AS INTEGER) AS revenue_rank FROM g""",
    "window_count": """WITH oc AS (SELECT DISTINCT order_id, category FROM order_lines WHERE category IS NOT NULL)
        SELECT order_id, category, CAST(count(*) OVER (PARTITION BY category) AS BIGINT) AS orders_with_category
        FROM oc""",
    "sort_single_key": f"""SELECT customer_id, {from_cents(f"sum({cents('total_amount_sar')})")} AS spent
        FROM order_headers GROUP BY customer_id ORDER BY spent DESC, customer_id""",
    "sort_multi_key": """SELECT order_id, order_date, total_amount_sar FROM order_headers
        ORDER BY order_date DESC, total_amount_sar DESC, order_id""",
    "sort_hidden_key": """SELECT CAST(year(order_date) AS INTEGER) AS sales_year,
        monthname(make_date(year(order_date), month(order_date), 1)) AS month_name, CAST(count(*) AS BIGINT) AS orders
        FROM order_headers GROUP BY year(order_date), month(order_date) ORDER BY year(order_date), month(order_date)""",
    "date_diff_days": """SELECT order_id, CAST(date_diff('day', order_date, delivery_date) AS INTEGER) AS delivery_days
        FROM order_headers""",
    "date_as_of": f"""SELECT order_id, CAST({AS_OF} AS DATE) AS as_of,
        CAST(date_diff('day', order_date, {AS_OF}) AS INTEGER) AS days_since_order FROM order_headers""",
    "date_year_month": """SELECT order_id, CAST(year(order_date) AS INTEGER) AS order_year,
        CAST(month(order_date) AS INTEGER) AS order_month FROM order_headers""",
    "date_month_name": "SELECT order_id, monthname(order_date) AS month_name FROM order_headers",
    "math_round": f"""SELECT order_id, {ratio(cents('total_amount_sar'), 'num_items * 100', 2)} AS price_per_item_2,
        {ratio(cents('total_amount_sar'), 'num_items * 100', 1)} AS price_per_item_1 FROM order_headers""",
    "math_safe_divide": f"""SELECT order_id, {pct(cents('tax_sar'), cents('subtotal_sar'))} AS tax_percent
        FROM order_headers""",
    "math_arithmetic": """SELECT order_id, subtotal_sar + shipping_cost_sar + tax_sar AS parts_total,
        total_amount_sar - (subtotal_sar + shipping_cost_sar + tax_sar) AS total_gap,
        num_items * 1.5 AS items_times_1_5 FROM order_headers""",
    "math_integer_divide": "SELECT order_id, (num_items - 10) // 4 AS items_minus_10_div_4 FROM order_headers",
}
