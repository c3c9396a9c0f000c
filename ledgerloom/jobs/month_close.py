"""Month-end close: build a trial balance from postings, then store, export and verify it."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from ledgerloom.functions.days import days_of_month
from ledgerloom.functions.money import sum_or_zero
from ledgerloom.jobs.audit import log_message
from ledgerloom.jobs.loads import load_reports, load_turnover
from ledgerloom.jobs.transfers import verify_copy, export_report, import_csv
from ledgerloom.operators.logs import ERROR
from ledgerloom.rules import STANDARD, Rules
from ledgerloom.sources.ledger import Ledger
from ledgerloom.sources.tables import Table
from ledgerloom.sources.warehouse import Warehouse


class StepFailedError(Exception):
    """Raised when the month-end close fails at ``step``. The original exception is chained."""

    def __init__(self, step: str):
        super().__init__(f"the month close stopped at step '{step}'")
        self.step = step


def close_month(
    warehouse: Warehouse, ledger: Ledger, report_date: date, rules: Rules = STANDARD
) -> DataFrame:
    """Load both marts, export the report, verify the CSV round trip and return control totals.

    A failed step is logged and raised as ``StepFailedError``; later steps do not run. Each step
    overwrites the output of any earlier attempt, so the close is safe to rerun.
    """
    export_path = warehouse.path(f"exports/{warehouse.report.name}")
    with _month_close_step(warehouse, "create tables"):
        warehouse.create()
    with _month_close_step(warehouse, "load turnover"):
        load_turnover(warehouse, ledger, days_of_month(report_date), rules)
    with _month_close_step(warehouse, "load report"):
        load_reports(warehouse, ledger, [report_date], rules)
    with _month_close_step(warehouse, "export report"):
        export_report(warehouse, export_path)
    with _month_close_step(warehouse, "import report"):
        import_csv(warehouse, export_path, warehouse.report_clone, replace=True)
    with _month_close_step(warehouse, "compare"):
        verify_copy(warehouse.report_clone.read(), warehouse.report.read())
    return compute_control_totals(warehouse)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return row counts and rouble totals for the stored report, its clone and the turnover mart."""
    report_measures = {
        "opening_rub": "balance_in_total",
        "debit_rub": "turn_deb_total",
        "credit_rub": "turn_cre_total",
        "closing_rub": "balance_out_total",
    }
    turnover_measures = {
        "debit_rub": "debet_amount_rub",
        "credit_rub": "credit_amount_rub",
    }
    return (
        _compute_table_totals(warehouse.report, report_measures)
        .union(_compute_table_totals(warehouse.report_clone, report_measures))
        .unionByName(
            _compute_table_totals(warehouse.turnover, turnover_measures),
            allowMissingColumns=True,
        )
    )


def _compute_table_totals(table: Table, measures: dict[str, str]) -> DataFrame:
    return table.read().agg(
        lit(table.name).alias("table_name"),
        count("*").alias("row_count"),
        *(sum_or_zero(column).alias(name) for name, column in measures.items()),
    )


@contextmanager
def _month_close_step(warehouse: Warehouse, name: str) -> Iterator[None]:
    try:
        yield
    except Exception as exc:
        step_error = StepFailedError(name)
        try:
            log_message(warehouse, f"{step_error}: {exc}", ERROR)
        except Exception as logging_error:
            step_error.add_note(f"the failure could not be logged: {logging_error}")
        raise step_error from exc
