"""Plans for the trial balance, the month-end close and derived reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.days import ONE_DAY, days_of_month, month_end
from ledgerloom.jobs import loads
from ledgerloom.jobs.month_close import close_month
from ledgerloom.operators import corrections, report_analysis
from ledgerloom.operators import trial_balance as form
from ledgerloom.operators.postings import entered_before
from ledgerloom.operators.turnover import compute_account_turnover
from ledgerloom.plans.defaults import REPORT_DATE, create_scratch_environment
from ledgerloom.rules import CORRECTED, STANDARD, Rules
from ledgerloom.schemas import MEASURES, REPORT_LINE_KEYS
from ledgerloom.scratch import materialize
from ledgerloom.sources.ledger import Ledger
from ledgerloom.sources.warehouse import Warehouse


def unstored_report(
    ledger: Ledger, report_date: date, rules: Rules = STANDARD
) -> DataFrame:
    """Compute a trial balance directly from the postings, bypassing the data marts."""
    turnover = compute_account_turnover(ledger, days_of_month(report_date), rules)
    return form.trial_balance(ledger, turnover, [report_date], rules)


def trial_balance(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Load a month's turnover, build the trial balance from it, and return the stored report."""
    warehouse, ledger = create_scratch_environment(spark, data_dir)
    loads.load_months(warehouse, ledger, [report_date])
    return warehouse.report.read()


def trial_balance_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the trial balance for every month with postings in a single run."""
    warehouse, ledger = create_scratch_environment(spark, data_dir)
    loads.load_history(warehouse, ledger)
    return warehouse.report.read()


def month_close_run(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Close a month in the warehouse at ``output`` (scratch by default) and return the totals."""
    warehouse = Warehouse(spark, output) if output else Warehouse.in_scratch(spark)
    return close_month(warehouse, Ledger.from_parquet(spark, data_dir), report_date)


def trial_balance_corrected(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    rules: Rules = CORRECTED,
) -> DataFrame:
    """Return the corrected trial balance with closing balance differences from the standard one."""
    ledger = Ledger.from_parquet(spark, data_dir)
    return report_analysis.with_closing_difference(
        unstored_report(ledger, report_date, rules),
        unstored_report(ledger, report_date),
    )


def trial_balance_by_account(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Break down each trial balance line by account."""
    ledger = Ledger.from_parquet(spark, data_dir)
    turnover = compute_account_turnover(ledger, days_of_month(report_date))
    return form.compute_trial_balance_by_account(ledger, turnover, report_date)


def trial_balance_rollup(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Roll up the trial balance to account group, characteristic, chapter and grand totals."""
    report = unstored_report(Ledger.from_parquet(spark, data_dir), report_date)
    return report_analysis.compute_subtotals(materialize(report))


def trial_balance_continuity(
    spark: SparkSession, data_dir: str, month: date = REPORT_DATE
) -> DataFrame:
    """Compare each line's corrected closing balance with the next month's opening balance."""
    ledger = Ledger.from_parquet(spark, data_dir)
    period_end = month_end(month)
    # Corrected opening balances do not depend on turnover, so next month's postings are not read.
    next_report = form.trial_balance(
        ledger, compute_account_turnover(ledger, []), [period_end + ONE_DAY], CORRECTED
    )
    return report_analysis.check_balance_continuity(
        unstored_report(ledger, period_end, CORRECTED), next_report
    )


def trial_balance_restatement(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the filed report lines changed by late-arriving postings entered after month end."""
    ledger = Ledger.from_parquet(spark, data_dir)
    on_time_postings = ledger.postings.filter(
        entered_before(month_end(report_date) + ONE_DAY)
    )
    filed_report = unstored_report(ledger.with_postings(on_time_postings), report_date)
    return report_analysis.find_restated_lines(
        filed_report, unstored_report(ledger, report_date)
    )


def trial_balance_reclassification(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the filed report lines that would change if pending account changes were merged."""
    ledger = Ledger.from_parquet(spark, data_dir)
    changes = corrections.validate_account_changes(ledger.table("stg_account_changes"))
    merged_accounts = corrections.merge_account_history(
        ledger.accounts, changes.filter("reason IS NULL")
    )
    restated_report = unstored_report(
        ledger.with_table("md_account_d", materialize(merged_accounts)), report_date
    )
    return report_analysis.find_restated_lines(
        unstored_report(ledger, report_date), restated_report
    )


def trial_balance_in_thousands(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the trial balance for filing, with each measure also in whole thousands of roubles."""
    report = unstored_report(Ledger.from_parquet(spark, data_dir), report_date)
    return report_analysis.round_to_thousands(report)


def opening_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the domestic, foreign and total prior month-end balances of each report line."""
    return _select_report_measures(spark, data_dir, "balance_in")


def period_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly debit and credit turnover of each report line."""
    return _select_report_measures(spark, data_dir, "turn")


def closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closing balance of each report line."""
    return _select_report_measures(spark, data_dir, "balance_out")


def _select_report_measures(
    spark: SparkSession, data_dir: str, prefix: str
) -> DataFrame:
    report = unstored_report(Ledger.from_parquet(spark, data_dir), REPORT_DATE)
    return report.select(
        *REPORT_LINE_KEYS, *(name for name in MEASURES if name.startswith(prefix))
    )
