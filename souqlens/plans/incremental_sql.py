"""The daily profit table built from all rows at once, in DuckDB SQL."""

DAILY_PROFIT_SQL = """
WITH lines AS (SELECT DISTINCT ON (item_id) * FROM order_lines),
parts AS (
  SELECT order_date, 1 AS n, total_amount_sar AS revenue, NULL AS profit, strftime(loaded_at, '%Y-%m') AS load
  FROM order_headers
  UNION ALL
  SELECT o.order_date, 0, NULL, l.item_total_sar - l.quantity * p.cost_price_sar, strftime(l.loaded_at, '%Y-%m')
  FROM lines l JOIN order_headers o USING (order_id) LEFT JOIN products p ON p.product_id = l.product_id
)
SELECT order_date, CAST(sum(n) AS BIGINT) AS total_orders, CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue,
  CAST(sum(profit) AS DECIMAL(38,2)) AS net_profit, count(DISTINCT load) AS loads
FROM parts GROUP BY order_date ORDER BY order_date
"""
