"""DuckDB SQL restatement of the standard spellings."""

_COLUMNS = [("city", "shoppers", "city"), ("city", "order_headers", "city"), ("order_status", "order_headers", "order_status"),
            ("payment_method", "order_headers", "payment_method"), ("coupon_code", "order_headers", "coupon_code"),
            ("brand", "products", "brand"), ("brand", "lines", "brand")]
_VALUES = " UNION ALL ".join(
    f"SELECT '{g}' AS g, '{t.replace('lines', 'order_lines')}' AS table_name, '{c}' AS column_name, {c} AS stored_value FROM {t} WHERE {c} IS NOT NULL"
    for g, t, c in _COLUMNS
)

STANDARD_VALUES_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (item_id) * FROM order_lines),
v AS (SELECT *, trim(regexp_replace(stored_value, '[ \\t\\r\\n]+', ' ', 'g')) AS tidy FROM ({_VALUES})),
n AS (SELECT g, lower(tidy) AS variant, tidy, count(*) AS n FROM v GROUP BY ALL),
s AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY g, variant ORDER BY n DESC, tidy) = 1)
SELECT table_name, column_name, stored_value, s.tidy AS standard_value, count(*) AS value_rows
FROM v JOIN s ON v.g = s.g AND lower(v.tidy) = s.variant GROUP BY ALL
"""
