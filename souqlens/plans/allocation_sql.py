"""DuckDB SQL restatement of the stock allocation."""

ALLOCATE_OPEN_ORDERS_SQL = """
WITH needs AS (
  SELECT l.item_id, l.order_id, l.product_id, l.quantity, greatest(coalesce(p.stock_quantity, 0), 0) AS stock,
    sum(l.quantity) OVER (PARTITION BY l.product_id ORDER BY o.order_date, l.order_id, l.item_id ROWS UNBOUNDED PRECEDING) AS upto
  FROM (SELECT DISTINCT ON (item_id) * FROM order_lines) l JOIN order_headers o USING (order_id) LEFT JOIN products p ON p.product_id = l.product_id
  WHERE lower(trim(o.order_status)) = 'processing' AND l.quantity > 0
), given AS (
  SELECT *, CAST(greatest(least(quantity, stock - (upto - quantity)), 0) AS BIGINT) AS allocated_units FROM needs
)
SELECT item_id, order_id, product_id, quantity, allocated_units, quantity - allocated_units AS missing_units,
  bool_and(allocated_units = quantity) OVER (PARTITION BY order_id) AS order_complete
FROM given
"""
