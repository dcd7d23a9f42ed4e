"""DuckDB SQL restatement of the filled values."""

_CITY = "lower(trim(regexp_replace({}, '[ \\t\\r\\n]+', ' ', 'g')))"
_REGION = "SELECT '{0}', CAST({1} AS VARCHAR), 'region', r.region FROM {0} t JOIN region_of r ON r.city = " + _CITY.format("t.city") + " WHERE t.region IS NULL"
_OF_PRODUCT = "SELECT 'order_lines', item_id, '{0}', p.{0} FROM lines l JOIN known p USING (product_id) WHERE l.{0} IS NULL AND p.{0} IS NOT NULL"

FILLED_VALUES_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (item_id) * FROM order_lines),
category_of AS (
  SELECT subcategory, category FROM products WHERE subcategory IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY subcategory ORDER BY count(*) DESC, category) = 1
), region_of AS (
  SELECT {_CITY.format('city')} AS city, region FROM order_headers WHERE city IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY {_CITY.format('city')} ORDER BY count(*) DESC, region) = 1
), known AS (
  SELECT product_id, min(coalesce(p.category, c.category)) AS category, min(subcategory) AS subcategory, min(brand) AS brand
  FROM products p LEFT JOIN category_of c USING (subcategory) GROUP BY product_id
)
SELECT 'products' AS table_name, CAST(product_id AS VARCHAR) AS row_key, 'category' AS column_name, c.category AS filled_value
FROM products p JOIN category_of c USING (subcategory) WHERE p.category IS NULL
UNION ALL {_REGION.format('order_headers', 'order_id')}
UNION ALL {_REGION.format('shoppers', 'customer_id')}
UNION ALL {_OF_PRODUCT.format('category')}
UNION ALL {_OF_PRODUCT.format('subcategory')}
UNION ALL {_OF_PRODUCT.format('brand')}
"""
