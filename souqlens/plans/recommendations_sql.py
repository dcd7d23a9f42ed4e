"""DuckDB SQL restatement of the product recommendations."""

PRODUCT_RECOMMENDATIONS_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IN (SELECT order_id FROM order_headers)),
n AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
together AS (
  SELECT x.product_id AS p, y.product_id AS q, count(*) AS n FROM held x JOIN held y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY ALL
), shared AS (
  SELECT p, q, (2 * 1000000 * t.n + (a.n + b.n - t.n)) // (2 * (a.n + b.n - t.n)) AS millionths
  FROM together t JOIN n a ON a.product_id = p JOIN n b ON b.product_id = q
), companion AS (
  SELECT * FROM shared WHERE millionths > 0 QUALIFY row_number() OVER (PARTITION BY p ORDER BY millionths DESC, q) <= 20
), bought AS (SELECT DISTINCT customer_id, product_id FROM held JOIN order_headers USING (order_id)),
scored AS (
  SELECT customer_id, q AS product_id, sum(millionths) AS millionths
  FROM bought JOIN companion ON p = product_id WHERE q IN (SELECT product_id FROM products WHERE is_active) GROUP BY ALL
)
SELECT customer_id, CAST(row_number() OVER w AS INT) AS recommendation_rank, product_id, CAST(CAST(millionths AS DECIMAL(30,0)) * 0.000001 AS DECIMAL(38,6)) AS score
FROM scored ANTI JOIN bought USING (customer_id, product_id)
WINDOW w AS (PARTITION BY customer_id ORDER BY millionths DESC, product_id)
QUALIFY row_number() OVER w <= 5
"""
