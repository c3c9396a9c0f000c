"""Streaming file sources and the base class for streaming jobs.

A posting may arrive weeks late and must still be counted, so no job sets a watermark. State that
would therefore grow unbounded is kept in date-partitioned tables instead of the state store, and a
batch reads only the days it affects. Every batch handler is idempotent, which gives exactly-once
results when restarting from a checkpoint.
"""

import math
from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerloom.schemas import INPUT_TABLES
from ledgerloom.scratch import new_scratch_path, scratch_scope
from ledgerloom.sources.folders import list_data_entries, is_file
from ledgerloom.sources.layers import LayeredTable
from ledgerloom.sources.ledger import table_path
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.inbox import Inbox

REFRESH_INTERVAL = timedelta(seconds=60)

_FILES_PER_BATCH = 4


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory or any of its subdirectories."""
    # By default Spark skips files whose timestamp is over a week older than the newest file's.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("recursiveFileLookup", True).parquet(path)


def split_file(
    spark: SparkSession, path: str, schema: StructType, num_files: int
) -> str:
    """Split a Parquet file into about ``num_files`` scratch files, as batches read whole files."""
    df = spark.read.schema(schema).parquet(path)
    output_dir = new_scratch_path(spark, "feed")
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files)).parquet(
        output_dir
    )
    return output_dir


def replay_directory(
    spark: SparkSession, path: str, schema: StructType, max_batches: int
) -> DataFrame:
    """Stream a directory's files in place, in at most ``max_batches`` micro-batches."""
    files = (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
        .inputFiles()
    )
    return read_feed(spark, path, schema, math.ceil(len(files) / max_batches))


def replay(
    spark: SparkSession, data_dir: str, name: str, max_batches: int = 3
) -> DataFrame:
    """Stream a stored input table. A directory is read in place; a single file is split first."""
    path = table_path(data_dir, name)
    schema = INPUT_TABLES[name]
    if is_file(spark, path):
        path = split_file(spark, path, schema, max_batches * _FILES_PER_BATCH)
    return replay_directory(spark, path, schema, max_batches)


class StreamingJob(ABC):
    """Base class for jobs that update a warehouse in micro-batches.

    The checkpoint is stored in the warehouse under ``name``, so a restarted job resumes from it.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self._checkpoint = warehouse.path(f"checkpoints/{name}")
        self._layered: list[LayeredTable] = []

    def maintain(self, table: LayeredTable) -> LayeredTable:
        """Register ``table`` for periodic compaction by this job."""
        self._layered.append(table)
        return table

    def inbox(
        self, name: str, schema: StructType, time: str, **partition_options: bool
    ) -> Inbox:
        """Open an inbox in the warehouse and register it for compaction."""
        inbox = Inbox(self.warehouse, name, schema, time, **partition_options)
        self.maintain(inbox.table)
        return inbox

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def has_started(self) -> bool:
        """Return True if the job has a checkpoint in this warehouse."""
        return bool(list_data_entries(self.warehouse.spark, self._checkpoint))

    def start(
        self, stream_df: DataFrame, interval: timedelta = REFRESH_INTERVAL
    ) -> StreamingQuery:
        """Start a long-running query that processes new data at the given trigger ``interval``."""
        return self._start(
            stream_df, processingTime=f"{interval.total_seconds()} seconds"
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self._start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def _start(
        self, stream_df: DataFrame, mode: str = "append", **trigger
    ) -> StreamingQuery:
        writer = (
            stream_df.writeStream.foreachBatch(self._take)
            .outputMode(mode)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", self._checkpoint).start()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        for table in self._layered:
            table.compact_if_due(batch_id)
        with scratch_scope(self.warehouse.spark):
            self.handle(batch_df, batch_id)
