"""The mart layer: all job output tables, under one root directory."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ledgerloom import schemas
from ledgerloom.scratch import new_scratch_path
from ledgerloom.sources.layers import LayeredTable, Resolver
from ledgerloom.sources.log_tables import LogTable
from ledgerloom.sources.tables import Partitioning, Table


class Warehouse:
    """Marts, clones and logs under ``root``, which must be accessible to every executor."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        by_day = Partitioning("on_date")
        by_month = Partitioning("from_date")
        self.turnover = self.table(schemas.TURNOVER_MART, schemas.TURNOVER, by_day)
        self.report = self.table("dm_f101_round_f", schemas.REPORT, by_month)
        self.report_clone = self.table("dm_f101_round_f_v2", schemas.REPORT, by_month)
        self.daily_balances = self.table(
            "dm_account_balance_f", schemas.DAILY_BALANCES, by_day
        )
        self.imported_reports = self.table("imported_reports", schemas.IMPORTED_REPORT)
        self.refused_files = self.table("refused_files", schemas.REJECTED_FILES)
        self.load_log = LogTable(spark, self.path("lg_messages"), schemas.LOAD_LOG)
        transfer_log_schema = schemas.build_schema(
            schemas.TRANSFER_LOG, file_id=schemas.BIGINT
        )
        self.transfer_log = LogTable(
            spark, self.path("import_export_logs"), transfer_log_schema
        )

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return a new, empty warehouse in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the warehouse root."""
        return f"{self.root}/{name}"

    def table(
        self, name: str, schema: StructType, partitioning: Partitioning | None = None
    ) -> Table:
        """Return a handle to a warehouse table, which need not exist yet."""
        return Table(self.spark, self.path(name), schema, partitioning)

    def layered(
        self,
        name: str,
        schema: StructType,
        resolver: Resolver | None = None,
        partitioning: Partitioning | None = None,
    ) -> LayeredTable:
        """Return a handle to a warehouse table that supports small incremental updates."""
        return LayeredTable(self.spark, self.path(name), schema, resolver, partitioning)

    def core_tables(self) -> list[Table]:
        """Return the two marts, the report clone and the two logs."""
        return [
            self.turnover,
            self.report,
            self.report_clone,
            self.load_log,
            self.transfer_log,
        ]

    def tables(self) -> list[Table]:
        """Return the core tables and all others that queries can reference."""
        import_tables = [self.imported_reports, self.refused_files]
        archive_tables = [self.load_log.archive, self.transfer_log.archive]
        return [
            *self.core_tables(),
            self.daily_balances,
            *import_tables,
            *archive_tables,
        ]

    def create(self) -> "Warehouse":
        """Create any missing core tables."""
        for table in self.core_tables():
            table.create()
        return self
