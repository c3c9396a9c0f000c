"""Audit log retention: move old load and transfer log entries to monthly archives.

Entries are copied before they are deleted, and each step inserts only ids missing from its target.
An interrupted run is therefore completed by the next one, without losing or duplicating rows.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date, trunc

from ledgerloom.operators.logs import with_session_end
from ledgerloom.sources.log_tables import LogTable
from ledgerloom.sources.tables import Table
from ledgerloom.sources.warehouse import Warehouse


def archive_logs(warehouse: Warehouse, cutoff: datetime) -> None:
    """Archive the transfers logged before ``cutoff``, and the load sessions that ended before it.

    Each session is archived as a unit, under the month of its last entry. Entries with no timestamp
    to date them are retained. The remaining entries are compacted, and new ids still continue after
    the archived ones.
    """
    _archive(warehouse.load_log, with_session_end, cutoff)
    _archive(
        warehouse.transfer_log,
        lambda df: df.withColumn("ended_at", df.log_time),
        cutoff,
    )


def _archive(
    log: LogTable, with_end_time: Callable[[DataFrame], DataFrame], cutoff: datetime
) -> None:
    def exclude_existing(df: DataFrame, table: Table) -> DataFrame:
        return df.join(table.read().select(log.id_column), log.id_column, "left_anti")

    # The staging table holds the retained entries while the log directory is being overwritten.
    staging = Table(log.spark, f"{log.path}_spare", log.schema)
    if not staging.read().isEmpty():
        log.append(exclude_existing(staging.read(), log))
    log.last_id()

    expired = with_end_time(log.read()).filter(f"ended_at < TIMESTAMP_NTZ'{cutoff}'")
    to_archive = expired.withColumn(
        "archive_month", trunc(to_date("ended_at"), "month")
    )
    log.archive.append(exclude_existing(to_archive.drop("ended_at"), log.archive))

    exclude_existing(log.read(), log.archive).hint("rebalance").write.parquet(
        staging.path, "overwrite"
    )
    staging.read().write.parquet(log.path, "overwrite")
    log.read().limit(0).write.parquet(staging.path, "overwrite")
