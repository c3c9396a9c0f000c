"""The source layer: postings, balance snapshots, versioned dimensions and incoming feeds."""

import re
from collections.abc import Callable, Collection
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from ledgerloom.functions.days import days_between, in_dates
from ledgerloom.schemas import DATE, DAY_PARTITION_COLUMN, INPUT_TABLES
from ledgerloom.session import setting
from ledgerloom.sources.folders import digest, get_file_statuses
from ledgerloom.sources.jdbc import Database

_SPLIT_COLUMNS = {
    "ft_posting_f": "debet_account_rk",
    "ft_balance_f": "account_rk",
    "md_account_d": "account_rk",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which is a Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return _read_with_partition_columns(spark, data_dir, table_name).selectExpr(
        *INPUT_TABLES[table_name].names
    )


def _read_with_partition_columns(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def apply_declared_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Conform an external copy of an input table to the declared column names and types.

    Extra columns are dropped, and missing ones fail only the jobs that need them: turnover and
    the trial balance work without posting IDs. Floating-point amounts are cast to decimal via
    their string representation, so that 99840.28 does not become 99840.28125.
    """
    source_types = {column.lower(): dtype for column, dtype in df.dtypes}

    def build_cast_sql(field: StructField) -> str:
        source_sql = (
            f"string({field.name})"
            if source_types[field.name] in ("float", "double")
            else field.name
        )
        return f"CAST({source_sql} AS {field.dataType.simpleString()}) AS {field.name}"

    target_fields = [*INPUT_TABLES[table_name], StructField(DAY_PARTITION_COLUMN, DATE)]
    return df.selectExpr(
        *(
            build_cast_sql(field)
            for field in target_fields
            if field.name in source_types
        )
    )


class Ledger:
    """The input tables of one bank. ``read_fn`` lazily loads a table by name on first use."""

    def __init__(self, read_fn: Callable[[str], DataFrame]):
        self._read = read_fn
        self.stored = cache(read_fn)

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> "Ledger":
        """Tables stored as ``<data_dir>/<name>.parquet``; postings may lie in folders by day."""
        return cls(lambda name: _read_with_partition_columns(spark, data_dir, name))

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> "Ledger":
        """Read tables from a catalog namespace; ``apply_declared_schema`` handles schema drift."""
        return cls(
            lambda name: apply_declared_schema(spark.table(f"{namespace}.{name}"), name)
        )

    @classmethod
    def from_database(cls, database: Database, namespace: str) -> "Ledger":
        """Read tables from a database schema, fetching large ones in parallel by account range."""

        def read_jdbc_table(table_name: str) -> DataFrame:
            df = database.query(
                f"SELECT * FROM {namespace}.{table_name}",
                _SPLIT_COLUMNS.get(table_name),
            )
            return apply_declared_schema(df, table_name)

        return cls(read_jdbc_table)

    def table(self, table_name: str) -> DataFrame:
        """Return a table's declared columns, dropping those used only for partitioning."""
        df = self.stored(table_name)
        extra_columns = set(df.columns).difference(INPUT_TABLES[table_name].names)
        return df.drop(*extra_columns) if extra_columns else df

    def postings_on(self, dates: Collection[date]) -> DataFrame:
        """The postings of ``days``. If they lie in folders by day, no other folder is read."""
        df = self.stored("ft_posting_f").where(in_dates("oper_date", dates))
        if DAY_PARTITION_COLUMN in df.columns:
            df = df.where(in_dates(DAY_PARTITION_COLUMN, dates))
        return self.with_postings(df).postings

    def postings_between(self, start_date: date, end_date: date) -> DataFrame:
        """Return the postings from ``start_date`` to ``end_date``; see ``postings_on``."""
        return self.postings_on(days_between(start_date, end_date))

    def reopened(self) -> "Ledger":
        """Return a ledger that reloads its tables; a loaded table keeps its initial file listing."""
        return Ledger(self._read)

    def stamp(self, table_name: str) -> str | None:
        """Return a table fingerprint that is stable across processes, without scanning the data.

        It hashes the table's query plan and the paths, sizes and modification times of its files.
        Returns None if the table is not backed by a single file scan (a JDBC table, for example)
        or if it passes through Python code, which the plan identifies only by name.
        """
        df = self.stored(table_name)
        plan = df._jdf.queryExecution().optimizedPlan()
        files = sorted(df.inputFiles())
        if not files or plan.collectLeaves().size() + plan.subqueriesAll().size() > 1:
            return None
        with setting(
            df.sparkSession, "spark.sql.debug.maxToStringFields", str(2**31 - 1)
        ):
            normalized_plan = re.sub(r"#\d+", "", plan.toString())
        if re.search("Python|Pandas|Arrow|more fields", normalized_plan):
            return None
        return digest(
            normalized_plan, df.schema.json(), get_file_statuses(df.sparkSession, files)
        )

    def with_table(self, table_name: str, df: DataFrame) -> "Ledger":
        """Return a copy of this ledger with one table replaced by ``df``."""
        return Ledger(lambda name: df if name == table_name else self.stored(name))

    def with_postings(self, postings_df: DataFrame) -> "Ledger":
        """Return a copy of this ledger with the postings replaced."""
        return self.with_table("ft_posting_f", postings_df)

    def with_accounts(self, accounts_df: DataFrame) -> "Ledger":
        """Return a copy of this ledger with the account versions replaced."""
        return self.with_table("md_account_d", accounts_df)

    def with_rates(self, rates_df: DataFrame) -> "Ledger":
        """Return a copy with the rate versions replaced; accepts the source or ``rates`` schema."""
        renamed_df = rates_df.withColumnRenamed("rate", "reduced_cource")
        return self.with_table("md_exchange_rate_d", renamed_df)

    @property
    def postings(self) -> DataFrame:
        """Double-entry postings; a row holds a credit leg and a debit leg."""
        return self.table("ft_posting_f")

    @property
    def balances(self) -> DataFrame:
        """End-of-day balance snapshots, in account currency."""
        return self.table("ft_balance_f")

    @property
    def accounts(self) -> DataFrame:
        """Account versions."""
        return self.table("md_account_d")

    @property
    def currencies(self) -> DataFrame:
        """Currency versions."""
        return self.table("md_currency_d")

    @property
    def rates(self) -> DataFrame:
        """Exchange rate versions, with roubles per unit as ``rate``."""
        return self.table("md_exchange_rate_d").withColumnRenamed(
            "reduced_cource", "rate"
        )

    @property
    def chart(self) -> DataFrame:
        """Chart of accounts, with string codes and validity columns named as in other dimensions."""
        return self.table("md_ledger_account_s").selectExpr(
            "CAST(ledger_account AS STRING) AS ledger_account",
            "chapter",
            "start_date AS data_actual_date",
            "end_date AS data_actual_end_date",
        )
