"""DuckDB reference queries for the customer reports, used by the tests.

Each restates a report in plain SQL with real window functions, so the
parallel ranking and the aggregate-then-join rewrites are checked
independently. The report date is the day after the latest order.
"""

from __future__ import annotations

from souqlens.plans.sqltext import cents, from_cents, pct, ratio

AS_OF = "((SELECT max(order_date) FROM order_headers) + 1)"

RFM_CATEGORY = """CASE
    WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
    WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Loyal Customers'
    WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customers'
    WHEN r_score <= 2 AND f_score >= 3 AND m_score >= 3 THEN 'At Risk'
    WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'Lost'
    WHEN m_score >= 4 AND f_score <= 2 THEN 'Big Spenders'
    WHEN f_score >= 4 AND m_score <= 2 THEN 'Frequent Buyers'
    ELSE 'Others' END"""


def _rfm_sql(recency_nulls: str) -> str:
    return f"""
WITH act AS (
    SELECT customer_id, max(order_date) AS last_order, count(*) AS n,
           sum(total_amount_sar) AS spent, count(total_amount_sar) AS priced,
           count(DISTINCT coupon_code) AS coupons,
           count(*) FILTER (WHERE order_status = 'Returned') AS returns
    FROM order_headers GROUP BY customer_id),
base AS (
    SELECT s.customer_id, s.full_name, s.customer_segment, s.city, s.region, s.gender, s.age,
           CAST(date_diff('day', a.last_order, {AS_OF}) AS INTEGER) AS recency,
           CAST(coalesce(a.n, 0) AS BIGINT) AS frequency,
           CAST(a.spent AS DECIMAL(38,2)) AS monetary,
           CAST(a.spent AS DOUBLE) / a.priced AS avg_order_value,
           CAST(coalesce(a.coupons, 0) AS BIGINT) AS coupons_used,
           CAST(coalesce(a.returns, 0) AS BIGINT) AS returns_count
    FROM shoppers s LEFT JOIN act a USING (customer_id)),
scored AS (
    SELECT *,
        CAST(ntile(5) OVER (ORDER BY recency DESC {recency_nulls}, customer_id) AS INTEGER) AS r_score,
        CAST(ntile(5) OVER (ORDER BY frequency ASC NULLS FIRST, customer_id) AS INTEGER) AS f_score,
        CAST(ntile(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_id) AS INTEGER) AS m_score
    FROM base)
SELECT *, CAST(r_score + f_score + m_score AS DOUBLE) / 3.0 AS rfm_score,
       {RFM_CATEGORY} AS customer_category
FROM scored
ORDER BY rfm_score DESC, customer_id
"""


RFM_SEGMENTATION_SQL = _rfm_sql("NULLS FIRST")
RFM_SEGMENTATION_AS_WRITTEN_SQL = _rfm_sql("NULLS LAST")

_CLV_BASE = f"""
WITH act AS (
    SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           count(*) AS n, sum({cents('total_amount_sar')}) AS spent_c,
           count(total_amount_sar) AS priced, sum(num_items) AS items
    FROM order_headers GROUP BY customer_id),
life AS (
    SELECT s.*, a.*, CAST(date_diff('day', a.first_order_date, a.last_order_date) AS INTEGER) AS span,
           date_diff('day', a.last_order_date, {AS_OF}) AS idle
    FROM shoppers s JOIN act a ON s.customer_id = a.customer_id),
clv AS (
    SELECT customer_id, full_name, gender, age, city, region, customer_segment, registration_date,
        first_order_date, last_order_date, CAST(n AS BIGINT) AS total_orders,
        {from_cents('spent_c')} AS total_spent,
        {ratio('spent_c', 'priced * 100', 2)} AS avg_order_value,
        CAST(items AS BIGINT) AS total_items,
        span AS customer_lifespan_days,
        CASE WHEN span > 0 THEN {ratio('n * 30', 'span', 2)} ELSE CAST(n AS DECIMAL(38,2)) END
            AS purchase_frequency_per_month,
        CASE WHEN n > 1 THEN {ratio('span', 'n - 1', 1)} END AS avg_days_between_orders,
        CASE WHEN span > 0 THEN {ratio('spent_c * n * 360', 'priced * span * 100', 2)}
             ELSE {ratio('spent_c * n * 12', 'priced * 100', 2)} END AS estimated_annual_clv,
        CASE WHEN spent_c >= 1000000 AND n >= 20 THEN 'VIP'
             WHEN spent_c >= 500000 AND n >= 10 THEN 'Gold'
             WHEN spent_c >= 200000 AND n >= 5 THEN 'Silver'
             WHEN n >= 2 THEN 'Bronze' ELSE 'New' END AS clv_tier,
        CASE WHEN idle <= 30 THEN 'Active' WHEN idle <= 90 THEN 'Warm'
             WHEN idle <= 180 THEN 'Cooling' ELSE 'Inactive' END AS engagement_status,
        spent_c
    FROM life)"""

CUSTOMER_LIFETIME_VALUE_SQL = (
    _CLV_BASE
    + """
SELECT * EXCLUDE (spent_c) FROM clv ORDER BY spent_c DESC, customer_id
"""
)

TOP_CUSTOMERS_SQL = (
    _CLV_BASE
    + """
SELECT CAST(row_number() OVER (ORDER BY spent_c DESC, customer_id) AS INTEGER) AS spend_rank,
       customer_id, full_name, customer_segment, total_orders, total_spent, estimated_annual_clv, clv_tier
FROM clv ORDER BY spend_rank LIMIT 10
"""
)

SEGMENT_SUMMARY_SQL = f"""
WITH act AS (
    SELECT customer_id, count(*) AS n, sum({cents('total_amount_sar')}) AS spent_c
    FROM order_headers GROUP BY customer_id)
SELECT s.customer_segment,
       CAST(count(*) AS BIGINT) AS customers,
       CAST(count(a.customer_id) AS BIGINT) AS buyers,
       CAST(coalesce(sum(a.n), 0) AS BIGINT) AS total_orders,
       {from_cents('coalesce(sum(a.spent_c), 0)')} AS total_revenue,
       {ratio('coalesce(sum(a.spent_c), 0)', 'count(*) * 100')} AS revenue_per_customer,
       {ratio('coalesce(sum(a.spent_c), 0)', 'count(a.customer_id) * 100')} AS revenue_per_buyer,
       {ratio('sum(a.spent_c)', 'sum(a.n) * 100')} AS avg_order_value
FROM shoppers s LEFT JOIN act a ON s.customer_id = a.customer_id
GROUP BY s.customer_segment
"""

CITY_PENETRATION_SQL = f"""
WITH buyers AS (SELECT customer_id, count(*) AS n FROM order_headers GROUP BY customer_id),
res AS (
    SELECT s.city, count(*) AS residents, count(b.customer_id) AS buying,
           coalesce(sum(b.n), 0) AS resident_orders
    FROM shoppers s LEFT JOIN buyers b ON s.customer_id = b.customer_id GROUP BY s.city),
dest AS (SELECT city, count(*) AS n FROM order_headers WHERE city IS NOT NULL GROUP BY city)
SELECT r.city, CAST(r.residents AS BIGINT) AS residents, CAST(r.buying AS BIGINT) AS buying_residents,
       {pct('r.buying', 'r.residents')} AS penetration_percent,
       CAST(coalesce(d.n, 0) AS BIGINT) AS orders_to_city,
       CAST(r.resident_orders AS BIGINT) AS resident_orders
FROM res r LEFT JOIN dest d ON r.city = d.city
"""

_RFM_CATEGORIES = """
WITH act AS (
    SELECT customer_id, max(order_date) AS last_order, count(*) AS n, sum(total_amount_sar) AS spent
    FROM {orders} GROUP BY customer_id),
base AS (
    SELECT s.customer_id, s.customer_segment,
        date_diff('day', a.last_order, {as_of}) AS recency, coalesce(a.n, 0) AS frequency, a.spent AS monetary
    FROM shoppers s LEFT JOIN act a USING (customer_id)),
scored AS (
    SELECT *,
        ntile(5) OVER (ORDER BY recency DESC NULLS FIRST, customer_id) AS r_score,
        ntile(5) OVER (ORDER BY frequency ASC NULLS FIRST, customer_id) AS f_score,
        ntile(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_id) AS m_score
    FROM base),
rfm AS (SELECT *, """ + RFM_CATEGORY.replace("{", "{{").replace("}", "}}") + """ AS customer_category FROM scored)"""


def rfm_categories_sql(as_of: str = AS_OF, orders: str = "order_headers") -> str:
    """A CTE prefix ending in ``rfm``: each shopper's measures, scores and category."""
    return _RFM_CATEGORIES.format(as_of=as_of, orders=orders)


SEGMENT_VS_RFM_SQL = (
    rfm_categories_sql()
    + f"""
SELECT customer_segment, customer_category, CAST(count(*) AS BIGINT) AS customers,
    {pct('count(*)', 'sum(count(*)) OVER (PARTITION BY customer_segment)')} AS share_of_segment_percent,
    {ratio(f"sum({cents('monetary')})", 'count(monetary) * 100')} AS avg_monetary
FROM rfm GROUP BY customer_segment, customer_category
"""
)

CUSTOMER_360_SQL = (
    rfm_categories_sql()
    + f""",
clv AS ({_CLV_BASE} SELECT * FROM clv),
l AS (SELECT DISTINCT * FROM order_lines),
owned AS (SELECT o.customer_id, l.category, l.return_status FROM l JOIN order_headers o ON l.order_id = o.order_id),
tot AS (SELECT customer_id, count(*) AS total_lines,
               count(*) FILTER (WHERE return_status = 'Returned') AS returned_lines
        FROM owned GROUP BY customer_id),
fav AS (
    SELECT customer_id, category AS favourite_category FROM (
        SELECT customer_id, category, row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) AS k
        FROM owned WHERE category IS NOT NULL GROUP BY customer_id, category) WHERE k = 1)
SELECT r.customer_id, r.customer_segment, r.customer_category,
    CAST(r.r_score AS INTEGER) AS r_score, CAST(r.f_score AS INTEGER) AS f_score, CAST(r.m_score AS INTEGER) AS m_score,
    CAST(coalesce(c.total_orders, 0) AS BIGINT) AS total_orders, c.total_spent, c.estimated_annual_clv,
    c.clv_tier, c.engagement_status,
    CAST(coalesce(t.total_lines, 0) AS BIGINT) AS total_lines,
    CAST(coalesce(t.returned_lines, 0) AS BIGINT) AS returned_lines,
    f.favourite_category
FROM rfm r LEFT JOIN clv c ON r.customer_id = c.customer_id
LEFT JOIN tot t ON r.customer_id = t.customer_id
LEFT JOIN fav f ON r.customer_id = f.customer_id
ORDER BY r.customer_id
"""
)


def _categories_before(day: str, name: str) -> str:
    body = rfm_categories_sql(as_of=day, orders=f"(SELECT * FROM order_headers WHERE order_date < {day})")
    return f"{name} AS (SELECT customer_id, customer_category FROM ({body.strip()} SELECT * FROM rfm))"


RFM_SEGMENT_MIGRATION_SQL = f"""
WITH {_categories_before("DATE '2024-01-01'", "a")},
{_categories_before(AS_OF, "b")}
SELECT a.customer_category AS from_category, b.customer_category AS to_category,
    CAST(count(*) AS BIGINT) AS customers,
    {pct('count(*)', 'sum(count(*)) OVER (PARTITION BY a.customer_category)')} AS share_of_from_percent
FROM a JOIN b ON a.customer_id = b.customer_id
GROUP BY 1, 2
"""

MONTHLY_RFM_SNAPSHOTS_SQL = f"""
WITH bounds AS (
    SELECT CAST(date_trunc('month', min(order_date)) + INTERVAL 1 MONTH AS DATE) AS lo,
           CAST(date_trunc('month', max(order_date)) + INTERVAL 1 MONTH AS DATE) AS hi
    FROM order_headers),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS d FROM bounds),
st AS (
    SELECT d.d, s.customer_id,
        (SELECT max(order_date) FROM order_headers o WHERE o.customer_id = s.customer_id AND o.order_date < d.d) AS last_o,
        (SELECT count(*) FROM order_headers o WHERE o.customer_id = s.customer_id AND o.order_date < d.d) AS frequency,
        (SELECT sum({cents('total_amount_sar')}) FROM order_headers o
          WHERE o.customer_id = s.customer_id AND o.order_date < d.d) AS spent_c
    FROM days d, shoppers s),
sc AS (
    SELECT *,
        ntile(5) OVER (PARTITION BY d ORDER BY date_diff('day', last_o, d) DESC NULLS FIRST, customer_id) AS r_score,
        ntile(5) OVER (PARTITION BY d ORDER BY frequency ASC NULLS FIRST, customer_id) AS f_score,
        ntile(5) OVER (PARTITION BY d ORDER BY spent_c ASC NULLS FIRST, customer_id) AS m_score
    FROM st),
cat AS (SELECT *, {RFM_CATEGORY} AS customer_category FROM sc)
SELECT d AS snapshot_date, customer_category, CAST(count(*) AS BIGINT) AS customers,
    CAST(count(*) FILTER (WHERE frequency > 0) AS BIGINT) AS buyers,
    {from_cents('sum(spent_c)')} AS monetary
FROM cat GROUP BY 1, 2
"""

COUPON_UPLIFT_BY_SEGMENT_SQL = f"""
WITH o AS (
    SELECT s.customer_segment, o.coupon_code IS NOT NULL AS c, {cents('o.total_amount_sar')} AS t_c, o.num_items
    FROM order_headers o JOIN shoppers s ON o.customer_id = s.customer_id),
g AS (
    SELECT customer_segment,
        count(*) FILTER (WHERE c) AS c_n, count(*) FILTER (WHERE NOT c) AS p_n,
        sum(t_c) FILTER (WHERE c) AS c_t, count(t_c) FILTER (WHERE c) AS c_k,
        sum(t_c) FILTER (WHERE NOT c) AS p_t, count(t_c) FILTER (WHERE NOT c) AS p_k,
        sum(num_items) FILTER (WHERE c) AS c_i, count(num_items) FILTER (WHERE c) AS c_ik,
        sum(num_items) FILTER (WHERE NOT c) AS p_i, count(num_items) FILTER (WHERE NOT c) AS p_ik
    FROM o GROUP BY customer_segment)
SELECT customer_segment, CAST(c_n AS BIGINT) AS coupon_orders, CAST(p_n AS BIGINT) AS plain_orders,
    {pct('c_n', 'c_n + p_n')} AS coupon_share_percent,
    {ratio('c_t', '100 * c_k')} AS coupon_avg_order_value, {ratio('p_t', '100 * p_k')} AS plain_avg_order_value,
    {ratio('c_i', 'c_ik')} AS coupon_avg_items, {ratio('p_i', 'p_ik')} AS plain_avg_items,
    {pct('c_t * p_k - p_t * c_k', 'p_t * c_k')} AS uplift_percent
FROM g
ORDER BY customer_segment
"""

REPEAT_PURCHASE_GAPS_SQL = f"""
WITH o AS (
    SELECT customer_id, order_date FROM order_headers WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
g AS (
    SELECT customer_id,
        date_diff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), order_date) AS gap
    FROM o),
j AS (
    SELECT s.customer_segment, g.customer_id, g.gap
    FROM g JOIN shoppers s ON g.customer_id = s.customer_id WHERE g.gap IS NOT NULL)
SELECT customer_segment, CAST(count(DISTINCT customer_id) AS BIGINT) AS repeat_buyers, CAST(count(*) AS BIGINT) AS gaps,
    quantile_cont(gap, 0.5) AS median_gap_days, quantile_cont(gap, 0.9) AS p90_gap_days,
    {ratio('sum(gap)', 'count(*)')} AS avg_gap_days,
    {pct('count(*) FILTER (WHERE gap = 0)', 'count(*)')} AS same_day_share_percent
FROM j GROUP BY customer_segment
ORDER BY customer_segment
"""
