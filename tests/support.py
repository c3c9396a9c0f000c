"""Helpers for building small test tables and comparing results."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from ledgerloom import Ledger
from ledgerloom.schemas import DATE, INPUT_TABLES, TIME
from ledgerloom.session import create_small_dataframe

OPEN_END_DATE = "2050-12-31"


def day(iso_date):
    return date.fromisoformat(iso_date)


def cast_rows(rows, schema):
    """Cast date, timestamp and decimal literals to schema types, padding short rows with nulls."""

    def cast_value(value, data_type):
        if value is None:
            return None
        if isinstance(data_type, DecimalType):
            return Decimal(str(value))
        parsers = {DATE: date.fromisoformat, TIME: datetime.fromisoformat}
        return parsers[data_type](str(value)) if data_type in parsers else value

    padded = ((*row, *[None] * (len(schema) - len(row))) for row in rows)
    return [
        tuple(cast_value(v, f.dataType) for v, f in zip(row, schema, strict=True))
        for row in padded
    ]


def make_dataframe(spark, schema, rows):
    return create_small_dataframe(spark, cast_rows(rows, schema), schema)


def make_ledger(spark, **tables):
    """Build a ledger from rows keyed by table name; omitted tables are empty."""
    return Ledger(
        lambda name: make_dataframe(spark, INPUT_TABLES[name], tables.get(name, []))
    )


def write_rows(path, schema, rows):
    records = [
        dict(zip(schema.names, row, strict=True)) for row in cast_rows(rows, schema)
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(folder, tables):
    """Write all input tables to ``folder`` as Parquet; omitted tables are empty."""
    for name, schema in INPUT_TABLES.items():
        write_rows(f"{folder}/{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def collect_multiset(df):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def assert_rows(df, expected):
    assert collect_multiset(df) == Counter(cast_rows(expected, df.schema))


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for every input table."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(result: pa.Table, data_dir, sql):
    """Assert that the schema and rows match the DuckDB query, rounding doubles to nine places."""

    def get_schema_and_rows(relation):
        rows = Counter(
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in relation.fetchall()
        )
        return list(zip(relation.columns, map(str, relation.types), strict=True)), rows

    with connect_duckdb(data_dir) as connection:
        schema, rows = get_schema_and_rows(connection.from_arrow(result))
        expected_schema, expected_rows = get_schema_and_rows(connection.sql(sql))
    assert schema == expected_schema
    assert (list(rows - expected_rows)[:3], list(expected_rows - rows)[:3]) == ([], [])


def files_of(table, partition=""):
    """Return a table's data file paths. Names are unique, so a rewrite always changes them."""
    return set(Path(table.path, partition).rglob("*.parquet"))


def get_log_messages(log):
    """Return the messages in a log table, ordered by ID."""
    return [row.message for row in log.read().orderBy(log.schema.names[0]).collect()]


def collect_distinct_rows(df):
    return list(set(df.collect()))
