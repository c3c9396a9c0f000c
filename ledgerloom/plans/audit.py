"""Plans that write and read the load log and the transfer log."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import loads, transfers
from ledgerloom.jobs.audit import append_log_messages
from ledgerloom.jobs.log_archive import archive_logs
from ledgerloom.operators import logs
from ledgerloom.plans.defaults import (
    ARCHIVE_CUTOFF,
    REPORT_DATE,
    create_scratch_environment,
)
from ledgerloom.sources.ledger import read_table
from ledgerloom.sources.report_files import is_quoted_dialect


def log_chunk_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the pending messages into chunks that fit the log's message length limit."""
    return logs.chunk_messages(
        read_table(spark, data_dir, "lg_pending").drop("message_type")
    )


def log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending messages to a copy of the load log, and return the new rows as stored."""
    warehouse, ledger = create_scratch_environment(spark, data_dir)
    warehouse.load_log.append(ledger.table("lg_messages"))
    last_existing_id = warehouse.load_log.last_id()
    chunks = append_log_messages(warehouse, ledger.table("lg_pending"))
    appended = warehouse.load_log.read().filter(f"record_id > {last_existing_id}")
    return chunks.join(
        appended.select("record_id", "message", "message_type"), "record_id"
    )


def load_audit_trail(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Load a month's turnover and report, and return the four log rows of each load."""
    warehouse, ledger = create_scratch_environment(spark, data_dir)
    loads.load_months(warehouse, ledger, [report_date])
    return warehouse.load_log.read().select("record_id", "message", "message_type")


def transfer_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the unquoted report files, export the result, and return the new transfer log rows."""
    warehouse, ledger = create_scratch_environment(spark, data_dir)
    warehouse.transfer_log.append(ledger.table("import_export_logs"))
    last_existing_id = warehouse.transfer_log.last_id()
    transfers.import_report_files(
        warehouse, ledger.table("f101_files").filter(~is_quoted_dialect())
    )
    path = warehouse.path("exports/imported_reports")
    transfers.export_csv(warehouse, warehouse.imported_reports.read(), path)
    appended = warehouse.transfer_log.read().filter(f"log_id > {last_existing_id}")
    return appended.select("log_id", "file_id", "message")


def log_archive(
    spark: SparkSession, data_dir: str, cutoff: date = ARCHIVE_CUTOFF
) -> DataFrame:
    """Archive rows older than ``cutoff`` in copies of both logs, and return all rows as stored."""
    warehouse, ledger = create_scratch_environment(spark, data_dir)
    timestamp_columns = {
        warehouse.load_log: "date_time",
        warehouse.transfer_log: "log_time",
    }
    for log in timestamp_columns:
        log.append(ledger.table(log.name))
    archive_logs(warehouse, datetime.combine(cutoff, time.min))
    load_rows, transfer_rows = (
        log.history().selectExpr(
            f"'{log.name}' AS log_name",
            f"{log.id_column} AS entry_id",
            f"{timestamp_column} AS logged_at",
            "message",
            "archive_month",
        )
        for log, timestamp_column in timestamp_columns.items()
    )
    return load_rows.union(transfer_rows)


def load_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per logged load, with its date, duration, row count and outcome."""
    steps = logs.parse_load_steps(read_table(spark, data_dir, "lg_messages"))
    return logs.summarise_load_runs(steps).drop("backend_start")


def stale_turnover_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days that have no logged load or received postings after their last logged load."""
    postings = read_table(spark, data_dir, "ft_posting_f")
    return logs.find_stale_days(read_table(spark, data_dir, "lg_messages"), postings)


def log_message_reassembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored log with chunked messages reassembled."""
    return logs.reassemble_messages(read_table(spark, data_dir, "lg_messages"))


def transfer_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count started and completed transfers per day, with a running count of incomplete ones."""
    return logs.count_daily_transfers(read_table(spark, data_dir, "import_export_logs"))


def transfer_log_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfer log's timestamps and messages in insertion order."""
    log = read_table(spark, data_dir, "import_export_logs")
    return log.orderBy("log_id").select("log_time", "message")
