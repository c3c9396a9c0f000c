"""Table maintenance jobs. Each update is fully computed before it overwrites existing data."""

from pyspark.sql import DataFrame

from ledgerloom import schemas
from ledgerloom.operators import corrections
from ledgerloom.operators.joins import broadcast_if_small
from ledgerloom.operators.trial_balance import with_closing_balances
from ledgerloom.schemas import BIGINT, TEXT, build_schema
from ledgerloom.scratch import Scratch
from ledgerloom.sources.layers import LayeredTable, latest_batch_resolver
from ledgerloom.sources.tables import Partitioning, Table
from ledgerloom.sources.warehouse import Warehouse


def get_account_history_table(warehouse: Warehouse) -> LayeredTable:
    """Return the warehouse table of account versions, each with its originating change id."""
    schema = build_schema(schemas.ACCOUNTS, change_id=BIGINT)
    return warehouse.layered(
        "md_account_d", schema, latest_batch_resolver(["account_rk"])
    )


def get_balance_snapshots_table(warehouse: Warehouse) -> Table:
    """Return the warehouse table of balance snapshots, each with its fix id and row status."""
    schema = build_schema(schemas.BALANCES, fix_id=BIGINT, row_status=TEXT)
    return warehouse.table("ft_balance_f", schema, Partitioning.by_month("on_date"))


def refused_changes(warehouse: Warehouse) -> Table:
    """Return the quarantine table of account changes and their rejection reasons."""
    return warehouse.table(
        "refused_changes", build_schema(schemas.ACCOUNT_CHANGES, reason=TEXT)
    )


def refused_fixes(warehouse: Warehouse) -> Table:
    """Return the quarantine table of balance fixes and their rejection reasons."""
    return warehouse.table(
        "refused_fixes", build_schema(schemas.BALANCE_FIXES, reason=TEXT)
    )


def merge_account_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Merge a change feed into the account history table, writing only the affected accounts.

    The merge is idempotent: replaying the same feed leaves all versions unchanged.
    """
    table = get_account_history_table(warehouse)
    validated = corrections.validate_account_changes(changes)
    valid_changes = validated.filter("reason IS NULL")
    batch_id = table.next_batch_id()
    table.compact_if_due(batch_id)
    affected_keys = valid_changes.select("account_rk").distinct()
    existing_versions = table.rows_of(broadcast_if_small(affected_keys, changes))
    table.add(
        corrections.merge_account_history(existing_versions, valid_changes),
        batch_id,
        removed=affected_keys,
    )
    _quarantine_invalid_rows(validated, refused_changes(warehouse), "change_id")


def apply_balance_fixes(warehouse: Warehouse, fixes: DataFrame) -> None:
    """Upsert manual fixes into the balance snapshots, rewriting only affected month partitions."""
    table = get_balance_snapshots_table(warehouse)
    validated = corrections.validate_balance_fixes(fixes)
    with Scratch(warehouse.spark) as scratch:
        latest_fixes = scratch.save(corrections.get_latest_valid_fixes(validated))
        months = table.partitioning.values_in(latest_fixes)
        table.replace(
            corrections.upsert_balance_fixes(table.read(months), latest_fixes)
        )
    _quarantine_invalid_rows(validated, refused_fixes(warehouse), "fix_id")


def recompute_closing_balances(report_table: Table) -> None:
    """Recompute the three closing balances on every row of a stored report table."""
    report_table.replace_all(with_closing_balances(report_table.read()))


def _quarantine_invalid_rows(validated: DataFrame, table: Table, key: str) -> None:
    """Append invalid rows to ``table``, skipping duplicates and keys already quarantined."""
    invalid_rows = (
        validated.filter("reason IS NOT NULL").select(table.schema.names).distinct()
    )
    table.append(invalid_rows.join(table.read(), key, "left_anti"))
