"""CSV exports and imports, each recorded in the transfer log."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerloom.functions.days import parse_day
from ledgerloom.jobs.audit import logged_imports, logged_transfer
from ledgerloom.operators.joins import except_distinct
from ledgerloom.operators.postings import compute_extremes_for_days
from ledgerloom.schemas import IMPORTED_REPORT, REPORT_LINE_KEYS
from ledgerloom.scratch import Scratch, materialize
from ledgerloom.sources.catalog import run_query
from ledgerloom.sources.csv_files import read_csv, write_csv, write_csv_file
from ledgerloom.sources.ledger import Ledger
from ledgerloom.sources.report_files import (
    check_files,
    file_verdicts,
    parse_lines,
    refusals,
)
from ledgerloom.sources.tables import Table
from ledgerloom.sources.warehouse import Warehouse


class TransferMismatchError(Exception):
    """Raised when a copy contains rows that are not in the original."""


def export_csv(
    warehouse: Warehouse, df: DataFrame, path: str, one_file: bool = False
) -> StructType:
    """Export ``df`` to the directory ``path``, or to a single file if ``one_file`` is set.

    An existing export is replaced only after the new one completes. If evaluating ``df`` fails,
    the error propagates, the existing export is preserved, and only the start event is logged.
    Returns the schema needed to read the export back.
    """
    return _export(warehouse, lambda: df, path, one_file)


def export_report(
    warehouse: Warehouse, path: str, one_file: bool = False
) -> StructType:
    """Export stored reports as one sorted partition; the chart of accounts bounds their size."""
    sorted_df = (
        warehouse.report.read()
        .coalesce(1)
        .sortWithinPartitions("from_date", *REPORT_LINE_KEYS)
    )
    return export_csv(warehouse, sorted_df, path, one_file)


def export_extremes(
    warehouse: Warehouse,
    ledger: Ledger,
    day_text: str,
    path: str,
    one_file: bool = False,
) -> StructType:
    """Export the minimum and maximum credit and debit for a day given as YYYY-MM-DD."""
    days = [parse_day(day_text)]
    return export_csv(
        warehouse,
        compute_extremes_for_days(ledger.postings_on(days), days),
        path,
        one_file,
    )


def export_query(
    warehouse: Warehouse,
    ledger: Ledger,
    text: str,
    path: str,
    one_file: bool = False,
    **params,
) -> StructType:
    """Export the result of a query over the ledger, the marts and the logs; see ``run_query``.

    The start event is logged before the query runs, so a query on the transfer log includes it.
    """
    query = partial(run_query, warehouse.spark, ledger, text, warehouse, **params)
    return _export(warehouse, query, path, one_file)


def import_csv(
    warehouse: Warehouse,
    path: str,
    target: Table,
    replace: bool = False,
    multiline: bool | None = None,
) -> None:
    """Append the CSV files at ``path`` to ``target``, creating the table if needed.

    Columns are matched by header name. Re-importing duplicates the rows unless ``replace`` is set,
    which overwrites the whole table. A failed import writes nothing. ``multiline`` is passed
    through to ``read_csv``.
    """
    target.create()
    with logged_transfer(warehouse, "import"):
        write = target.replace_all if replace else target.append
        write(read_csv(warehouse.spark, path, target.schema, multiline))


def import_rows(warehouse: Warehouse, df: DataFrame, target: Table) -> None:
    """Append ``df`` to ``target`` as a single logged import."""
    with logged_transfer(warehouse, "import"):
        target.append(df)


def import_report_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Append the lines of all valid report files, and record rejected files with the reason."""
    target = warehouse.imported_reports.create()
    with Scratch(warehouse.spark) as scratch:
        validation = check_files(files, scratch)
        results = scratch.save(validation.verdicts)
        with logged_imports(warehouse, results):
            warehouse.refused_files.append(refusals(results))
            target.append(validation.accepted.selectExpr(*IMPORTED_REPORT.names))


def validate_report_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Validate report files without importing them; record rejections and return all results."""
    results = materialize(file_verdicts(parse_lines(files)))
    warehouse.refused_files.append(refusals(results))
    return results


def verify_copy(copy: DataFrame, original: DataFrame) -> None:
    """Raise ``TransferMismatchError`` if ``copy`` contains rows that are not in ``original``."""
    unmatched_count = except_distinct(copy, original).count()
    if unmatched_count:
        raise TransferMismatchError(
            f"the copy holds {unmatched_count} rows that the original lacks"
        )


def _export(
    warehouse: Warehouse, query: Callable[[], DataFrame], path: str, one_file: bool
) -> StructType:
    with logged_transfer(warehouse, "export"):
        return (write_csv_file if one_file else write_csv)(query(), path)
