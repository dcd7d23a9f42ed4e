"""Readers and schemas for the retail tables."""

from souqlens.sources.tables import (
    KEYS,
    SCHEMAS,
    RetailTables,
    SchemaMismatch,
    check_schema,
    clean_lines,
    line_tasks,
    load_tables,
    read_history,
    read_table,
    table_path,
)

__all__ = [
    "KEYS",
    "SCHEMAS",
    "RetailTables",
    "SchemaMismatch",
    "check_schema",
    "clean_lines",
    "line_tasks",
    "load_tables",
    "read_history",
    "read_table",
    "table_path",
]
