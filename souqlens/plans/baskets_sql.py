"""DuckDB reference queries for the basket reports, used by the tests.

These use a plain self-join of distinct (order, item) rows, so they check the
in-basket pair generation independently.
"""

from __future__ import annotations

from souqlens.plans.sqltext import pct, ratio

STRENGTH = """CASE WHEN both_n >= 100 AND conf_ab >= 30 THEN 'Strong Association'
         WHEN both_n >= 50 AND conf_ab >= 20 THEN 'Moderate Association'
         WHEN both_n >= 20 THEN 'Weak Association'
         ELSE 'No Significant Association' END"""


def _pairs(item: str, min_orders: int = 1) -> str:
    return f"""
WITH oi AS (SELECT DISTINCT order_id, {item} AS item FROM order_lines WHERE {item} IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM oi),
s AS (SELECT item, count(*) AS support FROM oi GROUP BY item),
p AS (
    SELECT a.item AS a, b.item AS b, count(*) AS both_n
    FROM oi a JOIN oi b ON a.order_id = b.order_id AND a.item < b.item
    GROUP BY 1, 2 HAVING count(*) >= {min_orders}),
m AS (
    SELECT p.a, p.b, p.both_n, sa.support AS sa, sb.support AS sb, n.n,
        {pct('p.both_n', 'sa.support')} AS conf_ab
    FROM p JOIN s sa ON p.a = sa.item JOIN s sb ON p.b = sb.item, n)"""


def _affinity(item: str, prefix: str) -> str:
    return (
        _pairs(item)
        + f"""
SELECT a AS {prefix}_a, b AS {prefix}_b, CAST(both_n AS BIGINT) AS orders_with_both,
    CAST(sa AS BIGINT) AS total_orders_a, CAST(sb AS BIGINT) AS total_orders_b,
    conf_ab AS confidence_a_to_b_percent, {pct('both_n', 'sb')} AS confidence_b_to_a_percent,
    {pct('both_n', 'sa + sb - both_n')} AS jaccard_percent,
    {ratio('both_n * n', 'sa * sb')} AS lift,
    {STRENGTH} AS association_strength
FROM m
ORDER BY orders_with_both DESC, confidence_a_to_b_percent DESC, 1, 2
"""
    )


CATEGORY_AFFINITY_SQL = _affinity("category", "category")
SUBCATEGORY_AFFINITY_SQL = _affinity("subcategory", "subcategory")

PRODUCT_PAIR_AFFINITY_SQL = (
    _pairs("product_id", 5)
    + f"""
SELECT a AS product_a, b AS product_b, CAST(both_n AS BIGINT) AS orders_with_both,
    CAST(sa AS BIGINT) AS total_orders_a, CAST(sb AS BIGINT) AS total_orders_b,
    conf_ab AS confidence_a_to_b_percent, {pct('both_n', 'sb')} AS confidence_b_to_a_percent,
    {pct('both_n', 'sa + sb - both_n')} AS jaccard_percent,
    {ratio('both_n * n', 'sa * sb')} AS lift
FROM m
"""
)

CATEGORY_AFFINITY_AS_WRITTEN_SQL = f"""
WITH held AS (SELECT order_id, list_sort(list(DISTINCT category)) AS cats FROM order_lines WHERE category IS NOT NULL GROUP BY order_id),
firsts AS (SELECT cats, unnest(cats) AS category_a FROM held),
pairs AS (SELECT category_a, unnest(list_filter(cats, lambda c: c > category_a)) AS category_b FROM firsts),
counts AS (SELECT category_a, category_b, count(*) AS both_n FROM pairs GROUP BY ALL),
totals_a AS (SELECT category_a, sum(both_n) AS ta FROM counts GROUP BY category_a),
totals_b AS (SELECT category_b, sum(both_n) AS tb FROM counts GROUP BY category_b),
m AS (
    SELECT *, {pct('both_n', 'ta')} AS conf_ab
    FROM counts JOIN totals_a USING (category_a) JOIN totals_b USING (category_b))
SELECT category_a, category_b, CAST(both_n AS BIGINT) AS orders_with_both,
    CAST(ta AS BIGINT) AS total_orders_a, CAST(tb AS BIGINT) AS total_orders_b,
    conf_ab AS confidence_a_to_b_percent, {pct('both_n', 'tb')} AS confidence_b_to_a_percent,
    {pct('both_n', 'ta + tb - both_n')} AS lift_percent,
    {STRENGTH} AS association_strength
FROM m
ORDER BY orders_with_both DESC, confidence_a_to_b_percent DESC, 1, 2
"""
