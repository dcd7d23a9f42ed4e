"""The four retail tables: fixed schemas, strict readers and line de-duplication.

The shop exports one Parquet dataset per table. Readers check the stored
schema against the fixed one before any work starts, then read with the
fixed schema so that Catalyst can prune columns and push filters into the
scan. Order lines may be delivered more than once with identical values;
``clean_lines`` keeps one row per ``item_id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


MONEY = DecimalType(18, 2)

SHOPPERS = _schema(
    ("customer_id", LongType()),
    ("full_name", StringType()),
    ("customer_segment", StringType()),
    ("city", StringType()),
    ("region", StringType()),
    ("gender", StringType()),
    ("age", IntegerType()),
    ("registration_date", DateType()),
)

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("subcategory", StringType()),
    ("brand", StringType()),
    ("unit_price_sar", MONEY),
    ("cost_price_sar", MONEY),
    ("stock_quantity", IntegerType()),
    ("reorder_level", IntegerType()),
    ("warranty_months", IntegerType()),
    ("rating", DecimalType(2, 1)),
    ("is_active", BooleanType()),
)

ORDER_HEADERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("order_date", DateType()),
    ("order_time", StringType()),
    ("delivery_date", DateType()),
    ("order_status", StringType()),
    ("payment_method", StringType()),
    ("shipping_provider", StringType()),
    ("subtotal_sar", MONEY),
    ("shipping_cost_sar", MONEY),
    ("tax_sar", MONEY),
    ("total_amount_sar", MONEY),
    ("num_items", IntegerType()),
    ("coupon_code", StringType()),
    ("device_type", StringType()),
    ("city", StringType()),
    ("region", StringType()),
    ("loaded_at", TimestampType()),
)

ORDER_LINES = _schema(
    ("item_id", StringType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("subcategory", StringType()),
    ("brand", StringType()),
    ("quantity", IntegerType()),
    ("unit_price_sar", MONEY),
    ("discount_pct", DecimalType(5, 2)),
    ("item_total_sar", MONEY),
    ("return_status", StringType()),
    ("return_reason", StringType()),
    ("loaded_at", TimestampType()),
)

PRODUCT_COSTS = _schema(
    ("cost_id", LongType()),
    ("product_id", LongType()),
    ("valid_from", DateType()),
    ("cost_price_sar", MONEY),
)

LINE_RETURNS = _schema(
    ("return_id", LongType()),
    ("item_id", StringType()),
    ("order_id", LongType()),
    ("return_date", DateType()),
)

SCHEMAS: dict[str, StructType] = {
    "shoppers": SHOPPERS,
    "products": PRODUCTS,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
}

# The first column of each table is its key.
KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}


# Kept beside the four tables: unit costs over time and parcels that came back.
HISTORY_SCHEMAS: dict[str, StructType] = {"product_costs": PRODUCT_COSTS, "line_returns": LINE_RETURNS}


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from the fixed schema."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(spark: SparkSession, path: str, expected: StructType) -> None:
    """Compare the stored column names and types with ``expected``; raise on any difference.

    Only the Parquet footers are read.
    """
    stored = spark.read.parquet(path).schema
    got = [(f.name, f.dataType) for f in stored.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if got != want:
        raise SchemaMismatch(f"{path}: expected {want}, found {got}")


def read_table(spark: SparkSession, path: str, name: str, strict: bool = True) -> DataFrame:
    """Read one retail table with its fixed schema, optionally checking the stored schema first."""
    schema = SCHEMAS[name]
    if strict:
        check_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def read_history(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``product_costs`` or ``line_returns`` with its fixed schema."""
    return spark.read.schema(HISTORY_SCHEMAS[name]).parquet(table_path(tables_dir, name))


#: Order lines that one task de-duplicates and joins, about.
LINES_PER_TASK = 250_000


def line_tasks(stored_lines: DataFrame) -> int:
    """Tasks to deal a stored line table to. Its rows are counted from the Parquet footers."""
    return max(stored_lines.sparkSession.sparkContext.defaultParallelism, -(-stored_lines.count() // LINES_PER_TASK))


def clean_lines(raw_lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per ``item_id``. Copies are identical, so any copy is kept.

    Copies share their order, so lines are shuffled by ``order_id``: joins and
    sums per order then use the same partitioning. Column pruning reaches
    through the de-duplication, so only the columns a report uses are shuffled.
    Whole tables get a fixed number of ``tasks``, since adaptive execution would
    merge partitions by their compressed size, and lines of few columns take many
    times that in memory. It chooses the number for selected lines, often few.
    """
    dealt = raw_lines.repartition(tasks, "order_id") if tasks else raw_lines.repartition("order_id")
    return dealt.dropDuplicates(["order_id", "item_id"])


@dataclass(frozen=True)
class RetailTables:
    """The four tables as lazy DataFrames; ``lines`` holds one row per item_id."""

    shoppers: DataFrame
    products: DataFrame
    orders: DataFrame
    lines: DataFrame
    raw_lines: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.orders.sparkSession

    def lines_where(self, condition) -> DataFrame:
        """Lines meeting ``condition``, one row per item_id.

        Copies are identical, so filtering before de-duplication is
        equivalent; it lets the filter reach the scan and shrinks the
        de-duplication shuffle.
        """
        return clean_lines(self.raw_lines.where(condition))


def load_tables(spark: SparkSession, tables_dir: str, strict: bool = False, lines_are_clean: bool = False) -> RetailTables:
    """Load the four tables from ``tables_dir`` (one ``<name>.parquet`` each) with their fixed schemas.

    ``strict`` first compares every stored schema with the fixed one (the
    loading job always does). ``lines_are_clean`` skips de-duplication for
    line tables already written once per item_id, such as the loading job's
    output.
    """
    frames = {name: read_table(spark, table_path(tables_dir, name), name, strict) for name in SCHEMAS}
    raw = frames["order_lines"]
    return RetailTables(
        shoppers=frames["shoppers"],
        products=frames["products"],
        orders=frames["order_headers"],
        lines=raw if lines_are_clean else clean_lines(raw, line_tasks(raw)),
        raw_lines=raw,
    )
