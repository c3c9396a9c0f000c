"""Load and transfer audit logging. Ids continue from the stored maximum; assumes a single writer."""

import os
import socket
import time
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, localtimestamp

from ledgerloom.operators import logs
from ledgerloom.operators.ordered import add_running_aggregates, running_sum
from ledgerloom.schemas import LOAD_LOG
from ledgerloom.scratch import Scratch, materialize
from ledgerloom.sources.tables import Table
from ledgerloom.sources.warehouse import Warehouse

_ROWS_PER_LOAD = 4


def append_log_messages(
    warehouse: Warehouse, requests: DataFrame, keep_levels: bool = False
) -> DataFrame:
    """Append any number of messages of any length to the load log, ordered by ``request_id``.

    Messages are chunked to the log's message width and given consecutive ids. Everything is logged
    as a notice unless ``keep_levels`` is set. Returns the ``record_id`` of each request's chunks.
    """
    last_id = warehouse.load_log.last_id()
    record_id = expr(f"{last_id} + pieces_before + piece_no")
    level = (
        expr(f"coalesce(message_type, {logs.NOTICE})")
        if keep_levels
        else lit(logs.NOTICE)
    )

    offsets = materialize(logs.pieces_before(requests))
    chunks = logs.chunk_messages(requests.join(offsets, "request_id"))
    metadata = {
        name: lit(str(value)) for name, value in _get_load_metadata(warehouse).items()
    }
    entries = chunks.withColumns(
        {"record_id": record_id, "message_type": level, **metadata}
    )
    warehouse.load_log.append(entries.select(LOAD_LOG.names))
    numbered_chunks = offsets.withColumn(
        "piece_no", expr("explode(sequence(1, pieces))")
    )
    return numbered_chunks.select(
        record_id.alias("record_id"), "request_id", "piece_no"
    )


def log_message(warehouse: Warehouse, message: str, level: int = logs.NOTICE) -> None:
    """Append one message to the load log, chunked to the log's message width."""
    chunks = map("".join, batched(message, logs.MESSAGE_WIDTH))
    _append_load_entries(
        warehouse, enumerate(chunks, warehouse.load_log.last_id() + 1), level
    )


@contextmanager
def logged_loads(
    warehouse: Warehouse, mart: Table, days: Sequence[date]
) -> Iterator[dict[date, int]]:
    """Log one load of ``mart`` per day. The block must add each day's row count to the yielded dict.

    Each load gets four consecutive ids, as if it had run alone. Its first three entries are written
    before the block and its end entry only after the block succeeds. All marts use the same
    messages, so the mart's name is appended to ``application_name``.
    """
    last_id = warehouse.load_log.last_id()
    start_ids = {
        day: last_id + 1 + _ROWS_PER_LOAD * index for index, day in enumerate(days)
    }
    start_entries = (
        row
        for day in days
        for row in enumerate(logs.build_load_start_messages(day), start_ids[day])
    )
    _append_load_entries(warehouse, start_entries, mart=mart)
    row_counts: dict[date, int] = {}
    yield row_counts
    end_ids = (start_ids[day] + _ROWS_PER_LOAD - 1 for day in days)
    end_messages = (logs.LOAD_END.format(rows=row_counts[day]) for day in days)
    _append_load_entries(warehouse, zip(end_ids, end_messages, strict=True), mart=mart)


@contextmanager
def logged_transfer(warehouse: Warehouse, direction: str) -> Iterator[None]:
    """Log the start of an 'export' or 'import', and its completion if the block succeeds."""

    def append_entry(message: str) -> None:
        log = warehouse.transfer_log
        now = _to_session_time(warehouse.spark, time.time())
        log.append_few(
            [{"log_id": log.last_id() + 1, "log_time": now, "message": message}]
        )

    start_message, end_message = logs.TRANSFER_MESSAGES[direction]
    append_entry(start_message)
    yield
    append_entry(end_message)


@contextmanager
def logged_imports(warehouse: Warehouse, verdicts: DataFrame) -> Iterator[None]:
    """Log a batch of imports like ``logged_transfer``. Rejected files get only a start entry.

    Ids are assigned in ``file_id`` order, with each completion entry directly after its start.
    """
    start_message, end_message = logs.TRANSFER_MESSAGES["import"]
    last_id = warehouse.transfer_log.last_id()
    with Scratch(warehouse.spark) as scratch:
        entry_counts = verdicts.selectExpr(
            "file_id", "if(status = 'ok', 2, 1) AS entries"
        )
        running_counts = add_running_aggregates(
            entry_counts, [], ["file_id"], so_far=running_sum(col("entries"))
        )
        id_ranges = scratch.save(
            running_counts.withColumn("last_id", col("so_far") + last_id)
        )
        start_entries = id_ranges.selectExpr(
            "file_id", "last_id - entries + 1 AS log_id"
        )
        _append_transfer_entries(
            warehouse, start_entries.withColumn("message", lit(start_message))
        )
        yield
        end_entries = id_ranges.filter("entries = 2").selectExpr(
            "file_id", "last_id AS log_id"
        )
        _append_transfer_entries(
            warehouse, end_entries.withColumn("message", lit(end_message))
        )


def _append_load_entries(
    warehouse: Warehouse,
    messages: Iterable[tuple[int, str]],
    level: int = logs.NOTICE,
    mart: Table | None = None,
) -> None:
    metadata = {"message_type": level, **_get_load_metadata(warehouse)}
    if mart:
        metadata["application_name"] += logs.MART_MARKER + mart.name
    if entries := [
        {"record_id": record_id, "message": text, **metadata}
        for record_id, text in messages
    ]:
        warehouse.load_log.append_few(entries)


def _get_load_metadata(warehouse: Warehouse) -> dict:
    """Return the current time and the log fields that identify this Spark application."""
    sc = warehouse.spark.sparkContext
    return {
        "date_time": _to_session_time(warehouse.spark, time.time()),
        "pid": os.getpid(),
        "usename": sc.sparkUser(),
        "datname": warehouse.root,
        "client_addr": socket.gethostname(),
        "application_name": sc.appName,
        "backend_start": _to_session_time(warehouse.spark, sc.startTime / 1000),
    }


def _to_session_time(spark: SparkSession, epoch_seconds: float) -> datetime:
    """Convert a Unix timestamp to a naive datetime in the session time zone."""
    zone_id_class = getattr(spark._jvm, "java.time.ZoneId")
    zone_id = zone_id_class.of(
        spark.conf.get("spark.sql.session.timeZone"), zone_id_class.SHORT_IDS
    )
    time_zone = getattr(spark._jvm, "java.util.TimeZone").getTimeZone(zone_id)
    utc_offset_ms = time_zone.getOffset(int(1000 * epoch_seconds))
    return datetime(1970, 1, 1) + timedelta(
        seconds=epoch_seconds, milliseconds=utc_offset_ms
    )


def _append_transfer_entries(warehouse: Warehouse, entries: DataFrame) -> None:
    warehouse.transfer_log.append(entries.withColumn("log_time", localtimestamp()))
