"""Parquet tables that support appends and partition overwrites.

Plain Parquet has no transactions, so a table supports only one writer at a time.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from ledgerloom.schemas import DATE, INT, conform_to_schema
from ledgerloom.session import (
    ADVISORY_SIZE,
    get_advisory_partition_bytes,
    setting,
    create_small_dataframe,
)
from ledgerloom.sources.folders import list_data_entries, create_directory

# Spark's name for the partition of rows whose partition value is null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Row counts are exact up to this many distinct values, enough for over 2,000 years of dates.
_TALLIED_VALUES = 1_000_000

# Approximate maximum shuffle bytes per write task. Sorting them takes ten times as much memory.
WRITE_TASK_BYTES = 16 * 2**20


@dataclass(frozen=True)
class Partitioning:
    """A table's partition spec: an existing column, or one derived from a SQL ``expression``.

    A ``rebalanced`` write produces one file per small partition and spreads a large partition over
    many tasks. A table whose few partitions are rewritten from their own files can skip that
    shuffle.
    """

    column: str
    data_type: DataType = DATE
    expression: str | None = None
    rebalanced: bool = True

    @classmethod
    def by_day(cls, column: str, rebalanced: bool = True) -> "Partitioning":
        """Partition by the calendar day of a timestamp column."""
        return cls("day", DATE, f"CAST({column} AS DATE)", rebalanced)

    @classmethod
    def by_week(cls, column: str, rebalanced: bool = True) -> "Partitioning":
        """Partition by the week start (Monday) of a date or timestamp column."""
        return cls("week", DATE, f"trunc({column}, 'week')", rebalanced)

    @classmethod
    def by_month(cls, column: str) -> "Partitioning":
        """Partition by the month of a date column."""
        return cls("month", DATE, f"trunc({column}, 'month')")

    @classmethod
    def whole(cls) -> "Partitioning":
        """Use a single partition, for small tables that are always fully overwritten."""
        return cls("part", INT, "int(0)")

    def add_to(self, rows: DataFrame) -> DataFrame:
        """Add the partition column to ``rows`` if it is derived."""
        return (
            rows.withColumn(self.column, F.expr(self.expression))
            if self.expression
            else rows
        )

    def laid_out(self, rows: DataFrame) -> DataFrame:
        """Like ``add_to``, but also rebalance by the partition column if enabled."""
        rows = self.add_to(rows)
        return rows.hint("rebalance", self.column) if self.rebalanced else rows

    def values_in(self, rows: DataFrame) -> list:
        """Return the distinct partition values in ``rows``."""
        return [
            value
            for (value,) in self.add_to(rows).select(self.column).distinct().collect()
        ]

    def folder(self, value) -> str:
        """Return the directory name for a partition value."""
        return f"{self.column}={_NULL_PARTITION if value is None else value}"


def write_partitions(
    rows: DataFrame, path: str, partition_cols: list[str], mode: str, tallied: list[str]
) -> list[dict[str | None, int]]:
    """Write partitioned ``rows`` and return row counts by value for each expression in ``tallied``.

    Counts are collected during the write. In overwrite mode only partitions that receive rows are
    replaced, and only after every task has succeeded, so a failed job leaves the table unchanged.
    """
    observation = Observation()
    limits = f"{_TALLIED_VALUES}, {_TALLIED_VALUES}"
    count_exprs = ", ".join(
        f"approx_top_k(nvl(string({expr}), ''), {limits})" for expr in tallied
    )
    observed_df = rows.observe(observation, F.expr(f"array({count_exprs}) tallies"))
    writer = observed_df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    task_bytes = min(get_advisory_partition_bytes(rows.sparkSession), WRITE_TASK_BYTES)
    with setting(rows.sparkSession, ADVISORY_SIZE, str(task_bytes)):
        writer.partitionBy(*partition_cols).parquet(path)
    return [
        {value or None: count for value, count in counts}
        for counts in observation.get["tallies"]
    ]


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files with a declared schema. A missing table reads as empty."""

    spark: SparkSession
    path: str
    schema: StructType
    partitioning: Partitioning | None = None

    @property
    def name(self) -> str:
        """The last component of the table's path."""
        return self.path.rpartition("/")[2]

    def create(self) -> "Table":
        """Create the table if it does not exist, preserving any existing rows."""
        create_directory(self.spark, self.path)
        return self

    def is_new(self) -> bool:
        """Return True if nothing has been written to the table yet."""
        return not list_data_entries(self.spark, self.path)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read all rows, or only the given partitions without listing files in the others."""
        existing = set(list_data_entries(self.spark, self.path))
        selected = (
            existing if partitions is None else existing & self._folders(partitions)
        )
        if not selected:
            return create_small_dataframe(self.spark, [], self.schema)
        paths = (
            [self.path]
            if selected == existing
            else [f"{self.path}/{name}" for name in selected]
        )
        reader = self.spark.read.schema(self.schema)
        if self.partitioning and not self.partitioning.expression:
            reader = reader.option("basePath", self.path)
        else:
            reader = reader.option("recursiveFileLookup", True)
        return reader.parquet(*paths).selectExpr(*self.schema.names)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` without deduplicating, matching columns by name."""
        if self.partitioning is None:
            conform_to_schema(rows, self.schema).write.mode("append").parquet(self.path)
        else:
            self._write(rows, "append")

    def replace(self, rows: DataFrame, partitions: Collection = ()) -> dict:
        """Overwrite the partitions present in ``rows``, and truncate the rest of ``partitions``.

        ``rows`` may be derived from the table itself. If computing them fails, nothing changes.
        Returns the number of rows written to each of ``partitions``.
        """
        row_counts = self._replace(rows, self._folders(partitions))
        return {
            value: row_counts.get(self.partitioning.folder(value), 0)
            for value in partitions
        }

    def replace_all(self, rows: DataFrame) -> None:
        """Like ``replace``, applied to every existing partition."""
        self._replace(rows, set(list_data_entries(self.spark, self.path)))

    def _folders(self, partitions: Iterable) -> set[str]:
        return {self.partitioning.folder(value) for value in partitions}

    def _write(self, rows: DataFrame, mode: str) -> dict[str, int]:
        output_df = self.partitioning.laid_out(conform_to_schema(rows, self.schema))
        partition_cols = [self.partitioning.column]
        (counts,) = write_partitions(
            output_df, self.path, partition_cols, mode, tallied=partition_cols
        )
        return {
            self.partitioning.folder(value): count for value, count in counts.items()
        }

    def _replace(self, rows: DataFrame, partition_dirs: set[str]) -> dict[str, int]:
        if self.partitioning is None:
            raise ValueError(
                f"{self.path} has no partitions, so it can only be appended to"
            )
        stale_dirs = partition_dirs.intersection(
            list_data_entries(self.spark, self.path)
        )
        row_counts = self._write(rows, "overwrite")
        for directory in stale_dirs.difference(row_counts):
            empty_df = create_small_dataframe(self.spark, [], self.schema).drop(
                self.partitioning.column
            )
            empty_df.write.mode("overwrite").parquet(f"{self.path}/{directory}")
        return row_counts
