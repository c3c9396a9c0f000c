"""Idempotent mart loads. Every load overwrites whole periods, so it is safe to rerun.

Any number of days or months is computed in one pass. A period whose new result is empty is
cleared, other periods are left unchanged, and a failed load preserves the existing rows.
"""

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame

from ledgerloom.functions.days import days_of_month, month_end, month_start
from ledgerloom.jobs.audit import logged_loads
from ledgerloom.operators.balances import daily_balances
from ledgerloom.operators.joins import repartition_by_size
from ledgerloom.operators.postings import collect_posting_days
from ledgerloom.operators.trial_balance import trial_balance
from ledgerloom.operators.turnover import compute_account_turnover
from ledgerloom.rules import STANDARD, Rules
from ledgerloom.schemas import BIGINT, DATE, INT, build_schema
from ledgerloom.session import create_small_dataframe
from ledgerloom.sources.ledger import Ledger
from ledgerloom.sources.tables import Table
from ledgerloom.sources.warehouse import Warehouse

FINISHED_DAYS = build_schema(on_date=DATE, run_no=INT, row_count=BIGINT)


def store_turnover(
    warehouse: Warehouse, turnover: DataFrame, days: Sequence[date]
) -> dict[date, int]:
    """Overwrite ``days`` in the turnover mart and return the row count per day."""
    if not days:
        return {}
    with logged_loads(warehouse, warehouse.turnover, sorted(set(days))) as row_counts:
        row_counts.update(warehouse.turnover.create().replace(turnover, days))
    return row_counts


def load_turnover(
    warehouse: Warehouse, ledger: Ledger, days: Sequence[date], rules: Rules = STANDARD
) -> dict[date, int]:
    """Compute and write the turnover for ``days`` and return the row count per day."""
    return store_turnover(
        warehouse, compute_account_turnover(ledger, days, rules), days
    )


def store_reports(
    warehouse: Warehouse, reports: DataFrame, report_dates: Sequence[date]
) -> dict[date, int]:
    """Overwrite each report date's month in the report mart and return the row count per date."""
    report_date_by_month = {month_start(day): day for day in report_dates}
    with logged_loads(warehouse, warehouse.report, sorted(report_dates)) as row_counts:
        month_counts = warehouse.report.create().replace(reports, report_date_by_month)
        row_counts.update(
            {day: month_counts[month] for month, day in report_date_by_month.items()}
        )
    return row_counts


def load_reports(
    warehouse: Warehouse,
    ledger: Ledger,
    report_dates: Sequence[date],
    rules: Rules = STANDARD,
) -> dict[date, int]:
    """Rebuild each date's trial balance from the stored turnover, without reading postings."""
    if not report_dates:
        return {}
    turnover = warehouse.turnover.read(
        day for report_date in report_dates for day in days_of_month(report_date)
    )
    # Repartition first: each account appears only once per day, so map-side aggregation would keep
    # every scanned row in memory.
    reports = trial_balance(
        ledger, repartition_by_size(turnover, "account_rk"), report_dates, rules
    )
    return store_reports(warehouse, reports, report_dates)


def load_months(
    warehouse: Warehouse,
    ledger: Ledger,
    report_dates: Sequence[date],
    rules: Rules = STANDARD,
) -> dict[date, int]:
    """Load the turnover of each report date's month, then its trial balance."""
    days = [day for report_date in report_dates for day in days_of_month(report_date)]
    load_turnover(warehouse, ledger, days, rules)
    return load_reports(warehouse, ledger, report_dates, rules)


def load_history(
    warehouse: Warehouse, ledger: Ledger, rules: Rules = STANDARD
) -> dict[date, int]:
    """Load every month that has postings, using the month end as the report date."""
    month_ends = sorted(
        {month_end(day) for day in collect_posting_days(ledger.postings)}
    )
    return load_months(warehouse, ledger, month_ends, rules)


def reload_affected_days(
    warehouse: Warehouse,
    ledger: Ledger,
    new_postings: DataFrame,
    rules: Rules = STANDARD,
) -> dict[date, int]:
    """Reload only the days affected by ``new_postings``. ``ledger`` must include those postings."""
    return load_turnover(warehouse, ledger, collect_posting_days(new_postings), rules)


def get_backfill_checkpoint_table(warehouse: Warehouse) -> Table:
    """Return the checkpoint table of completed backfill days and their run numbers."""
    return warehouse.table("turnover_finished_days", FINISHED_DAYS)


def backfill_turnover(
    warehouse: Warehouse,
    ledger: Ledger,
    rules: Rules = STANDARD,
    stop_after: date | None = None,
    days_per_step: int = 62,
) -> list[date]:
    """Load each posting day that has not been backfilled yet, and return those days.

    Days are checkpointed only after their rows are written, so an interrupted run loses at most one
    batch. ``stop_after`` ends the run early, for example to fit a batch window.
    """
    checkpoint = get_backfill_checkpoint_table(warehouse).create()
    run_by_day = {row.on_date: row.run_no for row in checkpoint.read().collect()}
    run_no = max(run_by_day.values(), default=0) + 1
    cutoff = stop_after or date.max
    pending_days = [
        day
        for day in collect_posting_days(ledger.postings)
        if day not in run_by_day and day <= cutoff
    ]
    for batch in batched(pending_days, days_per_step):
        row_counts = load_turnover(warehouse, ledger, batch, rules)
        checkpoint_rows = [(day, run_no, row_counts[day]) for day in batch]
        checkpoint.append(
            create_small_dataframe(
                warehouse.spark, checkpoint_rows, FINISHED_DAYS
            ).coalesce(1)
        )
    return pending_days


def load_daily_balances(warehouse: Warehouse, ledger: Ledger, month: date) -> None:
    """Compute and write every account's balance for each day of a month."""
    warehouse.daily_balances.create().replace(
        daily_balances(ledger, month), days_of_month(month)
    )
