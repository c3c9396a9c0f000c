"""Plans that create, describe, append to, overwrite and upsert into stored tables."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.days import ONE_DAY, days_of_month, month_end
from ledgerloom.jobs import loads, maintenance
from ledgerloom.operators import corrections
from ledgerloom.operators.postings import entered_before
from ledgerloom.operators.versions import compact
from ledgerloom.plans.defaults import REPORT_DATE, create_scratch_environment
from ledgerloom.rules import CORRECTED
from ledgerloom.schemas import (
    ACCOUNT_ATTRIBUTES,
    BALANCES,
    BIGINT,
    TURNOVER,
    conform_to_schema,
    build_schema,
)
from ledgerloom.scratch import new_scratch_path
from ledgerloom.sources import catalog
from ledgerloom.sources.ledger import read_table


def all_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full posting table with its declared schema."""
    return read_table(spark, data_dir, "ft_posting_f")


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the six ledger tables, clone each, and list the columns of all twelve."""
    sources = catalog.register_sources(spark, data_dir, _scratch_namespace(spark))
    clones = [catalog.clone_table(spark, source) for source in sources]
    return catalog.list_columns(spark, sources + clones)


def cloned_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clone the account table's schema, insert its rows by column name, and return the clone."""
    source = catalog.register_source(
        spark, data_dir, _scratch_namespace(spark), "md_account_d"
    )
    clone = catalog.clone_table(spark, source)
    conform_to_schema(spark.table(source), spark.table(clone).schema).write.insertInto(
        clone
    )
    return spark.table(clone)


def published_turnover(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATE
) -> DataFrame:
    """Load one day's turnover, publish the marts to the catalog, and read the turnover back."""
    warehouse, ledger = create_scratch_environment(spark, data_dir)
    loads.load_turnover(warehouse, ledger, [day])
    namespace = _scratch_namespace(spark)
    catalog.publish_marts(warehouse, namespace)
    return spark.table(f"{namespace}.{warehouse.turnover.name}").select(TURNOVER.names)


def balances_with_fixes_appended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the balance snapshots and the latest valid fixes to one table by column name."""
    warehouse, ledger = create_scratch_environment(spark, data_dir)
    table = warehouse.table(
        "balance_entries", build_schema(build_schema(fix_id=BIGINT), BALANCES)
    )
    table.append(ledger.balances)
    validated_fixes = corrections.validate_balance_fixes(
        ledger.table("stg_balance_fixes")
    )
    table.append(corrections.get_latest_valid_fixes(validated_fixes))
    return table.read()


def turnover_with_one_day_corrected(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATE
) -> DataFrame:
    """Load a month's standard turnover, then overwrite one day using the corrected rules."""
    warehouse, ledger = create_scratch_environment(spark, data_dir)
    loads.load_turnover(warehouse, ledger, days_of_month(day))
    loads.load_turnover(warehouse, ledger, [day], CORRECTED)
    return warehouse.turnover.read()


def reports_with_one_month_redated(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Load all month-end reports, then overwrite one month's report as of ``report_date``."""
    warehouse, ledger = create_scratch_environment(spark, data_dir)
    loads.load_history(warehouse, ledger)
    loads.load_reports(warehouse, ledger, [report_date])
    return warehouse.report.read()


def report_only_rebuild(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Load both marts as of month end, then rebuild that month's report from corrected balances.

    The turnover mart is not reloaded, so late-arriving postings are excluded.
    """
    warehouse, ledger = create_scratch_environment(spark, data_dir)
    on_time_postings = ledger.postings.filter(
        entered_before(month_end(report_date) + ONE_DAY)
    )
    loads.load_history(warehouse, ledger.with_postings(on_time_postings))
    fixes = corrections.get_latest_valid_fixes(
        corrections.validate_balance_fixes(ledger.table("stg_balance_fixes"))
    )
    corrected_ledger = ledger.with_table(
        "ft_balance_f", corrections.upsert_balance_fixes(ledger.balances, fixes)
    )
    loads.load_reports(warehouse, corrected_ledger, [report_date])
    return warehouse.report.read()


def account_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the account change feed into a stored copy of the account versions, and return it."""
    warehouse, ledger = create_scratch_environment(spark, data_dir)
    history = maintenance.get_account_history_table(warehouse)
    history.add(ledger.accounts, history.next_batch_id())
    maintenance.merge_account_changes(warehouse, ledger.table("stg_account_changes"))
    return history.read()


def account_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent or overlapping account versions that have identical attributes."""
    accounts = read_table(spark, data_dir, "md_account_d")
    return compact(accounts, "account_rk", list(ACCOUNT_ATTRIBUTES))


def balance_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the manual balance fixes into a stored copy of the snapshots, and return it."""
    warehouse, ledger = create_scratch_environment(spark, data_dir)
    snapshots = maintenance.get_balance_snapshots_table(warehouse)
    snapshots.append(ledger.balances)
    maintenance.apply_balance_fixes(warehouse, ledger.table("stg_balance_fixes"))
    return snapshots.read().fillna("kept", "row_status")


def _scratch_namespace(spark: SparkSession) -> str:
    namespace = f"ledger_{uuid4().hex}"
    catalog.create_namespace(spark, namespace, new_scratch_path(spark, "catalog"))
    return namespace
