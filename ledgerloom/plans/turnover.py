"""Plans for daily turnover and daily minimum and maximum posting amounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerloom.functions.days import (
    ONE_DAY,
    days_of_month,
    month_end,
    month_start,
    in_dates,
)
from ledgerloom.jobs import loads, revaluation
from ledgerloom.operators import corrections, postings
from ledgerloom.operators.turnover import (
    compute_account_turnover,
    classify_turnover_changes,
    compute_turnover_corrections,
    valued_legs,
)
from ledgerloom.operators.valuation import repair_rate_intervals
from ledgerloom.plans.defaults import (
    INSPECTION_DAY,
    REPORT_DATE,
    create_scratch_environment,
)
from ledgerloom.rules import CORRECTED, Rules
from ledgerloom.schemas import TURNOVER
from ledgerloom.scratch import materialize
from ledgerloom.sources.catalog import run_query
from ledgerloom.sources.ledger import Ledger


def account_turnover_daily(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATE
) -> DataFrame:
    """Load one day's turnover into the mart and return that partition."""
    warehouse, ledger = create_scratch_environment(spark, data_dir)
    loads.load_turnover(warehouse, ledger, [day])
    return warehouse.turnover.read([day])


def account_turnover_range(
    spark: SparkSession, data_dir: str, month: date = REPORT_DATE
) -> DataFrame:
    """Load a month's turnover in one pass, using the account versions and rates valid each day."""
    warehouse, ledger = create_scratch_environment(spark, data_dir)
    loads.load_turnover(warehouse, ledger, days_of_month(month))
    return warehouse.turnover.read()


def account_turnover_corrected(
    spark: SparkSession, data_dir: str, rules: Rules = CORRECTED
) -> DataFrame:
    """Compute turnover for the full history.

    The default rules convert debits the same way as credits and include all valid account versions.
    """
    return compute_account_turnover(Ledger.from_parquet(spark, data_dir), rules=rules)


def turnover_backfill_restart(
    spark: SparkSession, data_dir: str, stop_after: date = REPORT_DATE
) -> DataFrame:
    """Run a partial backfill, then resume it; ``run_no`` identifies the run that wrote each row."""
    warehouse, ledger = create_scratch_environment(spark, data_dir)
    loads.backfill_turnover(warehouse, ledger, stop_after=stop_after)
    loads.backfill_turnover(warehouse, ledger)
    checkpoints = loads.get_backfill_checkpoint_table(warehouse).read()
    return (
        warehouse.turnover.read()
        .join(checkpoints, "on_date")
        .select(*TURNOVER.names, "run_no")
    )


def turnover_late_reload(
    spark: SparkSession, data_dir: str, closed_month: date = REPORT_DATE
) -> DataFrame:
    """Load postings entered by month end, then reload the days affected by late-arriving postings.

    ``row_status`` is 'kept' on unaffected days, and 'new', 'changed' or 'same' on reloaded days.
    """
    warehouse, ledger = create_scratch_environment(spark, data_dir)
    is_on_time = postings.entered_before(month_end(closed_month) + ONE_DAY)
    on_time_ledger = ledger.with_postings(ledger.postings.filter(is_on_time))
    loads.reload_affected_days(warehouse, on_time_ledger, on_time_ledger.postings)

    affected_days = postings.collect_posting_days(ledger.postings.filter(~is_on_time))
    previous_df = materialize(warehouse.turnover.read(affected_days))
    loads.load_turnover(warehouse, ledger, affected_days)

    mart = warehouse.turnover.read()
    is_affected = in_dates("on_date", affected_days)
    unaffected_df = mart.filter(~is_affected).withColumn("row_status", lit("kept"))
    return classify_turnover_changes(previous_df, mart.filter(is_affected)).unionByName(
        unaffected_df
    )


def turnover_dimension_correction(
    spark: SparkSession, data_dir: str, month: date = REPORT_DATE
) -> DataFrame:
    """Load all turnover, then restate it with pending account changes and a month's repaired rates.

    Returns every row present before or after the correction, with its status and rouble deltas.
    """
    warehouse, ledger = create_scratch_environment(spark, data_dir)
    revaluation.load_correctable_turnover(
        warehouse, ledger, postings.collect_posting_days(ledger.postings)
    )
    previous_df = materialize(warehouse.turnover.read())

    changes = corrections.validate_account_changes(ledger.table("stg_account_changes"))
    accounts = corrections.merge_account_history(
        ledger.accounts, changes.filter("reason IS NULL")
    )
    rates = repair_rate_intervals(ledger, month_start(month), month_end(month))
    revaluation.correct_turnover(
        warehouse, ledger.with_accounts(accounts).with_rates(rates)
    )
    return compute_turnover_corrections(previous_df, warehouse.turnover.read())


def fx_convert_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert credit and debit legs to roubles, using all valid account versions."""
    return valued_legs(
        Ledger.from_parquet(spark, data_dir), Rules(any_account_version=True)
    )


def posting_min_max(
    spark: SparkSession, data_dir: str, day: date = INSPECTION_DAY
) -> DataFrame:
    """Return one day's min/max credit and debit amounts, always as exactly one row."""
    return postings.compute_extremes_for_days(
        Ledger.from_parquet(spark, data_dir).postings_on([day]), [day]
    )


def posting_min_max_from_sql(
    spark: SparkSession, data_dir: str, day: date = INSPECTION_DAY
) -> DataFrame:
    """Return one day's min/max amounts using the ``min_max_info`` SQL table function."""
    query = "SELECT * FROM min_max_info(:day)"
    return run_query(spark, Ledger.from_parquet(spark, data_dir), query, day=day)


def posting_min_max_function(
    spark: SparkSession, data_dir: str, month: date = REPORT_DATE
) -> DataFrame:
    """Return a month's daily min/max amounts using the ``min_max_between`` SQL table function."""
    query = "SELECT * FROM min_max_between(:first, :last)"
    ledger = Ledger.from_parquet(spark, data_dir)
    return run_query(
        spark, ledger, query, first=month_start(month), last=month_end(month)
    )


def distinct_posting_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct posting timestamps at microsecond precision."""
    return Ledger.from_parquet(spark, data_dir).postings.select("oper_date").distinct()
