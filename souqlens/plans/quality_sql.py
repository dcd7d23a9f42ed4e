"""DuckDB reference queries for the data-quality jobs, used by the tests."""

from __future__ import annotations

from pyspark.sql.types import StringType

from souqlens.sources.tables import KEYS, SCHEMAS

LOAD_RETAIL_TABLES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
    CAST({"count(DISTINCT item_id)" if name == "order_lines" else "count(*)"} AS BIGINT) AS rows_written,
    CAST(count(DISTINCT {KEYS[name]}) AS BIGINT) AS distinct_keys FROM {name}"""
    for name in SCHEMAS
)

QUARANTINE_BAD_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
f AS (
    SELECT l.item_id, l.order_id, l.product_id, l.quantity,
        CASE WHEN l.order_id NOT IN (SELECT order_id FROM order_headers) THEN 'unknown_order'
             WHEN l.product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
             WHEN l.quantity IS NULL OR l.quantity <= 0 THEN 'bad_quantity' END AS reason
    FROM l)
SELECT * FROM f WHERE reason IS NOT NULL ORDER BY item_id
"""


def _relation(name: str, child: str, child_key: str, parent: str, parent_key: str) -> str:
    return f"""SELECT '{name}' AS relation,
    CAST((SELECT count(*) FROM {child}) AS BIGINT) AS child_rows,
    CAST((SELECT count(*) FROM {child} c WHERE c.{child_key} NOT IN (SELECT {parent_key} FROM {parent})
          OR c.{child_key} IS NULL) AS BIGINT) AS orphan_rows,
    CAST((SELECT count(DISTINCT c.{child_key}) FROM {child} c
          WHERE c.{child_key} NOT IN (SELECT {parent_key} FROM {parent})) AS BIGINT) AS orphan_keys,
    CAST((SELECT count(*) FROM {parent}) AS BIGINT) AS parents,
    CAST((SELECT count(*) FROM {parent} p
          WHERE p.{parent_key} NOT IN (SELECT {child_key} FROM {child} WHERE {child_key} IS NOT NULL)
             OR p.{parent_key} IS NULL) AS BIGINT) AS childless_parents"""


_LINES = "(SELECT DISTINCT * FROM order_lines)"

REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _relation("order_headers.customer_id->shoppers", "order_headers", "customer_id", "shoppers", "customer_id"),
        _relation("order_lines.order_id->order_headers", _LINES, "order_id", "order_headers", "order_id"),
        _relation("order_lines.product_id->products", _LINES, "product_id", "products", "product_id"),
    ]
)


def _profile(name: str) -> str:
    parts = []
    for f in SCHEMAS[name].fields:
        lengths = (
            f"CAST(min(length({f.name})) AS INTEGER), CAST(max(length({f.name})) AS INTEGER)"
            if isinstance(f.dataType, StringType)
            else "CAST(NULL AS INTEGER), CAST(NULL AS INTEGER)"
        )
        parts.append(
            f"SELECT '{name}', '{f.name}', CAST(count(*) AS BIGINT), CAST(count(*) - count({f.name}) AS BIGINT), "
            f"CAST(count(DISTINCT {f.name}) AS BIGINT), {lengths} FROM {name}"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = (
    "SELECT * FROM (\n"
    + "\nUNION ALL\n".join(_profile(n) for n in SCHEMAS)
    + "\n) AS t(table_name, column_name, row_count, null_count, distinct_count, min_length, max_length)"
    + "\nORDER BY table_name, column_name"
)
