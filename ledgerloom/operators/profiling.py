"""Data quality checks and profiling to run on the source tables before a load."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField

from ledgerloom.operators.versions import END, START, validate_intervals
from ledgerloom.schemas import BIGINT, TEXT, quoted, build_schema
from ledgerloom.session import create_small_dataframe
from ledgerloom.sources.ledger import Ledger


def audit_version_intervals(ledger: Ledger) -> DataFrame:
    """Find overlaps, gaps and invalid intervals in the four versioned tables in a single pass."""
    tables = {
        "md_account_d": (ledger.accounts, "account_rk"),
        "md_currency_d": (ledger.currencies, "currency_rk"),
        "md_exchange_rate_d": (ledger.rates, "currency_rk"),
        "md_ledger_account_s": (ledger.chart, "ledger_account"),
    }
    intervals = (
        versions.selectExpr(
            f"'{name}' AS table_name", f"bigint({key}) AS version_key", START, END
        )
        for name, (versions, key) in tables.items()
    )
    return validate_intervals(
        reduce(DataFrame.union, intervals), ["table_name", "version_key"]
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row count, null count, exact distinct count and top value frequency.

    Each table is scanned once and unpivoted into one value column per data type, so values keep
    their original types. Value counts are partially aggregated before the shuffle.
    """
    columns = [(name, field) for name, df in tables.items() for field in df.schema]
    dtypes = sorted({field.dataType.simpleString() for _, field in columns})
    value_columns = [f"slot_{index}" for index in range(len(dtypes))]

    def build_stack_row(column_no: int, field: StructField) -> str:
        field_type = field.dataType.simpleString()
        values = (
            quoted(field.name) if dtype == field_type else f"CAST(NULL AS {dtype})"
            for dtype in dtypes
        )
        return f"{column_no}L, {', '.join(values)}"

    def unpivot_table(table: str) -> DataFrame:
        stack_rows = [
            build_stack_row(column_no, field)
            for column_no, (name, field) in enumerate(columns)
            if name == table
        ]
        stack_sql = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_no, {', '.join(value_columns)})"
        return tables[table].selectExpr(stack_sql)

    column_stats = (
        reduce(DataFrame.union, map(unpivot_table, tables))
        .groupBy("column_no", *value_columns)
        .count()
        .withColumn(
            "is_null",
            expr(" AND ".join(f"{column} IS NULL" for column in value_columns)),
        )
        .groupBy("column_no")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(count) FILTER (WHERE is_null) AS null_count"),
            expr("count_if(NOT is_null) AS distinct_count"),
            expr("max(count) FILTER (WHERE NOT is_null) AS top_value_rows"),
        )
    )
    column_metadata = create_small_dataframe(
        column_stats.sparkSession,
        [
            (column_no, name, field.name.lower())
            for column_no, (name, field) in enumerate(columns)
        ],
        build_schema(column_no=BIGINT, table_name=TEXT, column_name=TEXT),
    )
    return (
        column_metadata.join(column_stats, "column_no", "left")
        .fillna(0)
        .drop("column_no")
    )
