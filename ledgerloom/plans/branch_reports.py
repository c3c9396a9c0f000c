"""Validation, import, comparison and consolidation of branch report files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import transfers
from ledgerloom.jobs.maintenance import recompute_closing_balances
from ledgerloom.operators import editions
from ledgerloom.operators.joins import broadcast_if_small, except_distinct
from ledgerloom.operators.report_controls import validate_report_lines
from ledgerloom.operators.trial_balance import CLOSING_COLUMNS, covers_month
from ledgerloom.plans.defaults import BRANCH_MONTH
from ledgerloom.schemas import (
    IMPORTED_REPORT,
    REPORT,
    TEXT,
    conform_to_schema,
    build_schema,
)
from ledgerloom.scratch import materialize
from ledgerloom.sources.ledger import Ledger, read_table
from ledgerloom.sources.report_files import CheckedFiles, check_files, is_quoted_dialect
from ledgerloom.sources.tables import Partitioning
from ledgerloom.sources.warehouse import Warehouse

_NAMED_REPORT_SCHEMA = build_schema(build_schema(file_name=TEXT), REPORT)


def report_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each received file's validation status and quarantine rejected files with a reason."""
    results = transfers.validate_report_files(
        Warehouse.in_scratch(spark), _read_report_files(spark, data_dir)
    )
    return results.select("file_id", "status", "first_bad_line", "data_lines")


def report_line_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line-level validation findings for accepted branch files, across all editions."""
    chart = Ledger.from_parquet(spark, data_dir).chart
    return validate_report_lines(
        _validate_report_files(spark, data_dir).accepted, chart
    )


def report_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each plain-dialect CSV file atomically and return the resulting table."""
    warehouse = Warehouse.in_scratch(spark)
    transfers.import_report_files(
        warehouse, _read_report_files(spark, data_dir).filter(~is_quoted_dialect())
    )
    return warehouse.imported_reports.read()


def csv_quoted_null_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of valid files in the quoted CSV dialect (quoted values, unquoted NULL)."""
    files = _read_report_files(spark, data_dir).filter(is_quoted_dialect())
    return check_files(files).accepted.selectExpr(*IMPORTED_REPORT.names)


def csv_roundtrip_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip first editions through CSV, append later editions, and return new distinct rows."""
    warehouse = Warehouse.in_scratch(spark)
    source_table = warehouse.table("original_reports", _NAMED_REPORT_SCHEMA)
    target_table = warehouse.table("original_reports_v2", _NAMED_REPORT_SCHEMA)
    path = warehouse.path("exports/original_reports")
    lines = _read_lines_with_edition_flags(spark, data_dir)

    source_table.append(
        lines.filter("is_first").selectExpr(*_NAMED_REPORT_SCHEMA.names)
    )
    transfers.export_csv(warehouse, source_table.read(), path)
    transfers.import_csv(warehouse, path, target_table)
    later_editions = lines.filter("NOT is_first").selectExpr(
        *_NAMED_REPORT_SCHEMA.names
    )
    transfers.import_rows(warehouse, later_editions, target_table)
    # Source file names are never null, so any null is an empty string lost in the CSV round trip.
    return except_distinct(
        target_table.read().fillna("", "file_name"), source_table.read()
    )


def lines_new_in_last_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct lines that are in each report's last edition but not in its first."""
    lines = _read_lines_with_edition_flags(spark, data_dir)
    last_edition = lines.filter("is_last").selectExpr(*_NAMED_REPORT_SCHEMA.names)
    return except_distinct(last_edition, lines.filter("is_first"))


def report_edit_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cell-level diff between the first and last editions of each report."""
    return editions.diff_editions(
        _validate_report_files(spark, data_dir).accepted_with_headers
    )


def report_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the latest accepted branch reports into one trial balance per month."""
    return editions.consolidate(
        _validate_report_files(spark, data_dir).accepted_with_headers
    )


def consolidated_report_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform consolidated reports to the 29-column exchange schema; ``r_*`` columns are null."""
    return conform_to_schema(
        report_consolidation(spark, data_dir).drop("files"), REPORT
    )


def branch_lines_of_month(
    spark: SparkSession, data_dir: str, month: date = BRANCH_MONTH
) -> DataFrame:
    """Return the accepted branch lines whose reporting period is exactly the given month."""
    lines = _validate_report_files(spark, data_dir).accepted
    return lines.filter(covers_month(month)).selectExpr(*IMPORTED_REPORT.names)


def recompute_stored_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all accepted lines, recompute closing balances in place, and flag changed lines."""
    reports = Warehouse.in_scratch(spark).table(
        "branch_reports", IMPORTED_REPORT, Partitioning.by_month("from_date")
    )
    lines = _validate_report_files(spark, data_dir).accepted
    reports.append(lines.selectExpr(*IMPORTED_REPORT.names))
    recompute_closing_balances(reports)

    join_keys = ["file_id", "line_no"]
    closing_struct = f"struct({', '.join(CLOSING_COLUMNS)})"
    joined = reports.read().join(
        lines.selectExpr(*join_keys, f"{closing_struct} AS as_sent"), join_keys
    )
    return joined.selectExpr(
        *join_keys,
        "characteristic",
        *CLOSING_COLUMNS,
        f"NOT as_sent <=> {closing_struct} AS changed",
    )


def _read_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "f101_files")


def _validate_report_files(spark: SparkSession, data_dir: str) -> CheckedFiles:
    return check_files(_read_report_files(spark, data_dir))


def _read_lines_with_edition_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _validate_report_files(spark, data_dir).accepted_with_headers
    edition_bounds = broadcast_if_small(materialize(editions.get_edition_bounds(lines)))
    return editions.add_edition_flags(lines, edition_bounds).filter("line_no > 1")
