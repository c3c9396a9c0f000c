"""Apply change feeds to account versions and balance snapshots."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, expr, lead, lit, max_by

from ledgerloom.functions.text import parse_date_sql, parse_money_sql
from ledgerloom.operators.joins import repartition_by_size, join_skewed
from ledgerloom.operators.versions import END, OPEN_END, START, get_values_as_of
from ledgerloom.schemas import ACCOUNT_ATTRIBUTES, ACCOUNT_CHANGES, conform_to_schema

# Change types: 'U' opens or updates an account, 'C' closes it.
UPDATE, CLOSE = "U", "C"


def validate_account_changes(
    changes: DataFrame, latest: date | None = OPEN_END
) -> DataFrame:
    """Add a rejection ``reason`` to each account change, or null if the change is valid."""
    is_too_late = f"effective_date > DATE'{latest}'" if latest else "false"
    reason_sql = f"""CASE WHEN account_rk IS NULL THEN 'no_account'
                      WHEN effective_date IS NULL THEN 'no_date'
                      WHEN {is_too_late} THEN 'date_too_late'
                      WHEN (change_type IN ('{UPDATE}', '{CLOSE}')) IS NOT TRUE THEN 'bad_type'
                 END"""
    return changes.withColumn("reason", expr(reason_sql))


def merge_account_history(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge valid ``changes`` into the SCD Type 2 history; new versions carry their ``change_id``.

    Only the latest change per account and date is kept. From an account's earliest change onwards
    the feed replaces the stored history, and each update is valid until the next change.
    """
    struct_fields = ", ".join(("change_id", "change_type", *ACCOUNT_ATTRIBUTES))
    next_change_date = lead(START).over(Window.partitionBy("account_rk").orderBy(START))
    new_versions = (
        changes.groupBy("account_rk", col("effective_date").alias(START))
        .agg(expr(f"max(struct({struct_fields})) AS winner"))
        .select("account_rk", START, "winner.*")
        .withColumn(END, coalesce(date_sub(next_change_date, 1), lit(OPEN_END)))
        .filter(col("change_type") == UPDATE)
        .drop("change_type")
    )
    cutover_dates = changes.groupBy("account_rk").agg(
        F.min("effective_date").alias("takeover")
    )
    spans_cutover = f"{START} < takeover AND {END} >= takeover"
    retained_versions = (
        join_skewed(versions, cutover_dates, ["account_rk"], "left")
        .filter(f"({START} >= takeover) IS NOT TRUE")
        .withColumn(END, expr(f"if({spans_cutover}, takeover - 1, {END})"))
        .drop("takeover")
    )
    return retained_versions.unionByName(new_versions, allowMissingColumns=True)


def open_accounts_as_updates(accounts: DataFrame, as_of: date) -> DataFrame:
    """Return the accounts open on ``as_of`` as undated updates that any real change overrides."""
    open_accounts = get_values_as_of(
        accounts, "account_rk", list(ACCOUNT_ATTRIBUTES), as_of
    )
    return conform_to_schema(
        open_accounts.withColumn("change_type", lit(UPDATE)), ACCOUNT_CHANGES
    )


def deciding_changes(changes: DataFrame) -> DataFrame:
    """Return each account's latest change by effective date, breaking ties by highest id."""
    struct_fields = ", ".join(
        ("effective_date", "change_id", "change_type", *ACCOUNT_ATTRIBUTES)
    )
    latest = changes.groupBy("account_rk").agg(
        expr(f"max(struct({struct_fields})) AS winner")
    )
    return latest.select("account_rk", "winner.*")


def validate_balance_fixes(fixes: DataFrame) -> DataFrame:
    """Parse manual fixes into ``fix_date`` and ``fix_amount``; invalid rows get a ``reason``."""
    reason_sql = """CASE WHEN account_rk IS NULL THEN 'no_account'
                     WHEN fix_date IS NULL THEN 'bad_date'
                     WHEN fix_amount IS NULL THEN 'bad_amount' END"""
    parsed = fixes.selectExpr(
        "*",
        f"{parse_date_sql('on_date')} AS fix_date",
        f"{parse_money_sql('balance_out')} AS fix_amount",
    )
    return parsed.withColumn("reason", expr(reason_sql))


def get_latest_valid_fixes(validated_fixes: DataFrame) -> DataFrame:
    """Return the latest valid fix for each account and date, using the snapshot column names."""
    return (
        validated_fixes.filter("reason IS NULL")
        .groupBy(col("fix_date").alias("on_date"), "account_rk")
        .agg(
            max_by("fix_amount", "fix_id").alias("balance_out"),
            F.max("fix_id").alias("fix_id"),
        )
    )


def upsert_balance_fixes(balances: DataFrame, fixes: DataFrame) -> DataFrame:
    """Upsert ``get_latest_valid_fixes`` rows; each replaces all snapshots for its account and date.

    Rows from fixes have a ``fix_id`` and a ``row_status`` of 'updated' or 'inserted'.
    """
    join_keys = ["on_date", "account_rk"]
    snapshot_keys = repartition_by_size(
        balances.select(*join_keys).dropna(), *join_keys
    )
    existing_keys = snapshot_keys.distinct().withColumn("row_status", lit("updated"))
    upserts = fixes.join(existing_keys, join_keys, "left").fillna(
        "inserted", "row_status"
    )
    return balances.join(fixes, join_keys, "left_anti").unionByName(
        upserts, allowMissingColumns=True
    )
