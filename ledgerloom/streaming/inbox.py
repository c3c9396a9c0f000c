"""Tables with idempotent appends: a replayed micro-batch overwrites its own output."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from ledgerloom.functions.days import in_dates, week_start
from ledgerloom.schemas import BIGINT, build_schema
from ledgerloom.sources.tables import Partitioning, Table
from ledgerloom.sources.warehouse import Warehouse


def get_batch_table(warehouse: Warehouse, name: str, schema: StructType) -> Table:
    """Return a table partitioned by ``batch_id``, for use with ``append_idempotent``."""
    by_batch = Partitioning("batch_id", BIGINT)
    return warehouse.table(name, build_schema(schema, batch_id=BIGINT), by_batch)


def append_idempotent(table: Table, batch_df: DataFrame, batch_id: int) -> None:
    """Append a batch to a table from ``get_batch_table``; a replay overwrites its own partition."""
    table.replace(batch_df.withColumn("batch_id", lit(batch_id)), [batch_id])


class Inbox:
    """A landing table for a stream, partitioned by the period of ``time`` and then by batch.

    The period is a week unless ``daily`` is set. Late postings go back about forty days, so one
    file per day per batch would soon produce too many files. Unless the inbox is ``rebalanced``,
    a batch is written without a shuffle, and each task writes its own files.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        time: str,
        daily: bool = False,
        rebalanced: bool = True,
    ):
        self._time = time
        self._daily = daily
        partition_by = Partitioning.by_day if daily else Partitioning.by_week
        self.table = warehouse.layered(
            name, schema, partitioning=partition_by(time, rebalanced)
        )

    def land(self, batch_df: DataFrame, batch_id: int) -> list[date | None]:
        """Write a batch and return its distinct days. A replay overwrites its own output."""
        days = self.table.add(batch_df, batch_id, watched=f"date({self._time})")
        return [day and date.fromisoformat(day) for day in days]

    def land_unseen(
        self, batch_df: DataFrame, batch_id: int, key: str
    ) -> list[date | None]:
        """Like ``land``, but deduplicate by ``key`` within the batch and against earlier batches.

        Duplicates fall on the same day, so only the days present in the batch are checked.
        """
        days = Partitioning.by_day(self._time).values_in(batch_df)
        existing_keys = self.read(days).filter(f"batch_id < {batch_id}").select(key)
        return self.land(
            batch_df.dropDuplicates([key]).join(existing_keys, key, "left_anti"),
            batch_id,
        )

    def read(self, days: Collection[date | None] | None = None) -> DataFrame:
        """Read the rows for the given days (all by default), including their ``batch_id``."""
        if days is None:
            return self.table.read(with_batch_id=True)
        date_filter = col(self._time).isNull() | in_dates(
            self._time, filter(None, days)
        )
        return self.table.read(self._periods(days), with_batch_id=True).filter(
            date_filter
        )

    def landed(self, batch_id: int, days: Collection[date]) -> DataFrame:
        """Read the rows that the latest batch wrote for the given days."""
        return self.table.batch(batch_id, self._periods(days)).filter(
            in_dates(self._time, days)
        )

    def _periods(self, days: Collection[date | None]) -> Collection[date | None]:
        return days if self._daily else {day and week_start(day) for day in days}
