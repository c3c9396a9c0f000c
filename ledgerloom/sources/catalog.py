"""SQL access: catalog tables for sources and marts, schema-only clones, and ad hoc queries."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.postings import (
    EXTREMES_FUNCTIONS,
    register_extremes_functions,
)
from ledgerloom.schemas import INPUT_TABLES, INT, LEDGER_TABLES, TEXT, build_schema
from ledgerloom.session import create_small_dataframe
from ledgerloom.sources.folders import qualify_path
from ledgerloom.sources.ledger import Ledger, table_path
from ledgerloom.sources.warehouse import Warehouse

COLUMN_METADATA_SCHEMA = build_schema(
    table_name=TEXT, ordinal_position=INT, column_name=TEXT, data_type=TEXT
)


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a namespace if it does not exist, with its managed tables under ``location``."""
    statement = "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:namespace) LOCATION :location"
    spark.sql(
        statement,
        args={"namespace": namespace, "location": qualify_path(spark, location)},
    )


def register_source(
    spark: SparkSession, data_dir: str, namespace: str, table_name: str
) -> str:
    """Register an input as an external table if it does not exist, inferring its schema."""
    _register_table(
        spark,
        f"{namespace}.{table_name}",
        table_path(data_dir, table_name),
        "USING parquet",
    )
    return f"{namespace}.{table_name}"


def register_sources(spark: SparkSession, data_dir: str, namespace: str) -> list[str]:
    """Register the six ledger tables and return their qualified names."""
    return [register_source(spark, data_dir, namespace, name) for name in LEDGER_TABLES]


def publish_marts(warehouse: Warehouse, namespace: str) -> None:
    """Create any missing core tables, then register and refresh all of them in the catalog."""
    spark = warehouse.spark
    create_namespace(spark, namespace, warehouse.path("catalog"))
    for table in warehouse.create().core_tables():
        qualified_name = f"{namespace}.{table.name}"
        partitioning = table.partitioning
        partition_clause = (
            f"PARTITIONED BY ({partitioning.column})" if partitioning else ""
        )
        _register_table(
            spark,
            qualified_name,
            table.path,
            f"({table.schema.toDDL()}) USING parquet {partition_clause}",
        )
        if partitioning:
            spark.catalog.recoverPartitions(qualified_name)
        spark.catalog.refreshTable(qualified_name)


def clone_table(spark: SparkSession, source: str, target: str | None = None) -> str:
    """Create a schema-only clone of ``source`` if it does not exist, and return its name."""
    target = target or f"{source}_v2"
    if not spark.catalog.tableExists(target):
        spark.catalog.createTable(
            target, source="parquet", schema=spark.table(source).schema
        )
    return target


def list_columns(spark: SparkSession, tables: Iterable[str]) -> DataFrame:
    """Return the column names and types of the given catalog tables, in schema order."""
    rows = [
        (
            table.rpartition(".")[2].lower(),
            position,
            field.name.lower(),
            field.dataType.simpleString(),
        )
        for table in tables
        for position, field in enumerate(spark.table(table).schema, 1)
    ]
    return create_small_dataframe(spark, rows, COLUMN_METADATA_SCHEMA)


def run_query(
    spark: SparkSession,
    ledger: Ledger,
    text: str,
    warehouse: Warehouse | None = None,
    **values,
) -> DataFrame:
    """Run a parameterized query, binding ``values`` to its ``:name`` markers.

    The query can reference the ledger's tables, the extremes functions, and the current marts and
    logs of ``warehouse``. Those logs shadow input tables with the same names. Referenced tables
    are registered as session-scoped temporary views. Values are never interpolated into the query
    text, which prevents SQL injection.
    """
    tokens = set(re.findall(r"\w+", text.lower()))
    warehouse_tables = (
        {table.name: table for table in warehouse.tables()} if warehouse else {}
    )
    for name in tokens & (warehouse_tables.keys() | INPUT_TABLES.keys()):
        (
            warehouse_tables[name].read()
            if name in warehouse_tables
            else ledger.table(name)
        ).createOrReplaceTempView(name)
    if not tokens.isdisjoint(EXTREMES_FUNCTIONS):
        register_extremes_functions(ledger.stored("ft_posting_f"))
    return spark.sql(text, args=values)


def _register_table(
    spark: SparkSession, table_name: str, path: str, definition: str
) -> None:
    statement = (
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) {definition} LOCATION :location"
    )
    spark.sql(
        statement, args={"name": table_name, "location": qualify_path(spark, path)}
    )
