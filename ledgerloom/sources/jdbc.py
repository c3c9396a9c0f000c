"""Parallel reads from and atomic appends to a relational database over JDBC."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from decimal import Decimal
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database: its URL, connection ``properties`` such as user, and a connection limit."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an in-memory Derby database for testing jobs in local mode.

        It runs in-process and opens no port, so executors on a cluster cannot reach it.
        """
        null_stream_method = "java.io.OutputStream.nullOutputStream"
        spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
        return cls(spark, f"jdbc:derby:memory:ledger_{uuid4().hex};create=true")

    def query(self, sql: str, split_on: str | None = None) -> DataFrame:
        """Return the result of a query, preserving its column names and types.

        Set ``split_on`` to a numeric, date or timestamp column to read range partitions in
        parallel. The outer ranges are unbounded and nulls go to the first, so each row is read once.
        """
        partition_options = {}
        if split_on:
            column = self._quoted(split_on)
            bounds_sql = f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM ({sql}) q"
            bounds = self.query(bounds_sql).first()
            lower, upper = (
                int(bound) if isinstance(bound, Decimal) else bound for bound in bounds
            )
            if lower is not None:
                partition_options = {
                    "partitionColumn": split_on,
                    "lowerBound": lower,
                    "upperBound": upper,
                }
        options = self._options(
            f"({sql}) q", fetchsize=10_000, preferTimestampNTZ=True, **partition_options
        )
        return self.spark.read.format("jdbc").options(**options).load()

    def create_table(self, table: str, df: DataFrame) -> None:
        """Create ``table`` and load ``df`` into it, failing if the table already exists."""
        self._insert(df.limit(0), table, "errorifexists")
        self.append(table, df)

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` by column name, creating ``table`` if it does not exist.

        If an executor is lost after a task commits, the retried task would insert duplicates. Tasks
        therefore write to a staging table, whose row count is validated before a single statement
        copies all rows to the target. ``df`` is evaluated more than once and must be deterministic.
        """
        self._insert(df.limit(0), table, "ignore")
        expected_count = df.count()
        columns = self._quoted(*df.columns)
        for _ in range(_STAGING_ATTEMPTS):
            with self._staging_table(table, df) as staging_table:
                self._insert(df, staging_table, "append")
                if (
                    self.query(
                        f"SELECT COUNT(*) AS staged FROM {staging_table}"
                    ).first()[0]
                    == expected_count
                ):
                    self._execute(
                        f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
                    )
                    return
        raise RuntimeError(f"could not stage exactly {expected_count} rows for {table}")

    @contextmanager
    def _staging_table(
        self, target_table: str, template_df: DataFrame
    ) -> Iterator[str]:
        namespace, dot, _ = target_table.rpartition(".")
        staging_table = f"{namespace}{dot}staging_{uuid4().hex[:20]}"
        self._insert(template_df.limit(0), staging_table, "errorifexists")
        try:
            yield staging_table
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _options(self, table: str, **extra_options) -> dict:
        base_options = {
            "url": self.url,
            "dbtable": table,
            "numPartitions": self.connections,
        }
        return {**extra_options, **self.properties, **base_options}

    def _insert(self, df: DataFrame, table: str, mode: str) -> None:
        options = self._options(table, batchsize=10_000)
        df.write.format("jdbc").options(**options).mode(mode).save()

    def _execute(self, statement: str) -> None:
        with self._connection() as connection:
            connection.createStatement().executeUpdate(statement)

    def _quoted(self, *identifiers: str) -> str:
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return ", ".join(
            dialect.quoteIdentifier(identifier) for identifier in identifiers
        )

    @contextmanager
    def _connection(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()
