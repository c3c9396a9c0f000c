"""Deduplicate postings, split them into debit and credit legs, and compute daily aggregates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from ledgerloom.functions.days import to_calendar_date, in_dates
from ledgerloom.functions.money import MONEY_SQL
from ledgerloom.operators.joins import (
    repartition_by_size,
    is_large,
    split_by_bloom_filter,
)
from ledgerloom.schemas import DATE, DAY_PARTITION_COLUMN, build_schema
from ledgerloom.session import create_small_dataframe

ACCOUNT_PAIR = ("debet_account_rk", "credit_account_rk")
TRANSFER = (*ACCOUNT_PAIR, "debet_amount", "credit_amount")

# Hot key threshold: an account with more legs than this never has them all shuffled to one task.
BUSY_LEGS = 100_000

_LEGS = """
    inline(array(
        struct('credit' AS side, credit_account_rk AS account_rk,
               debet_account_rk AS other_account_rk, credit_amount AS amount),
        struct('debit' AS side, debet_account_rk AS account_rk,
               credit_account_rk AS other_account_rk, debet_amount AS amount)))
"""

# Null amounts are treated as 0, so they can lower a day's minimum.
EXTREMES = {
    "min_credit_amount": "min(coalesce(credit_amount, 0))",
    "max_credit_amount": "max(coalesce(credit_amount, 0))",
    "min_debit_amount": "min(coalesce(debet_amount, 0))",
    "max_debit_amount": "max(coalesce(debet_amount, 0))",
}
EXTREMES_FUNCTIONS = ("min_max_info", "min_max_between")


def deduplicate_postings(postings: DataFrame, *columns: str) -> DataFrame:
    """Select distinct ``posting_id`` and ``columns``. Rows sharing an ID are assumed identical."""
    return postings.selectExpr("posting_id", *columns).distinct()


def completeness_status() -> Column:
    """Return 'accepted' or the first failed check: 'no_date', 'no_account' or 'no_amount'."""
    return expr("""
        CASE WHEN oper_date IS NULL THEN 'no_date'
             WHEN credit_account_rk IS NULL OR debet_account_rk IS NULL THEN 'no_account'
             WHEN credit_amount IS NULL OR debet_amount IS NULL THEN 'no_amount'
             ELSE 'accepted' END
    """)


def entered_before(day: date) -> Column:
    """Return a predicate for postings entered before ``day`` or with a null entry time."""
    return expr(f"entered_at IS NULL OR entered_at < TIMESTAMP_NTZ'{day}'")


def legs(postings: DataFrame) -> DataFrame:
    """Explode each posting into a credit leg and a debit leg in a single scan.

    Each leg has ``side``, ``account_rk``, ``other_account_rk`` and ``amount``. Other columns are
    preserved. If the input has no amount columns, ``amount`` is null.
    """
    null_columns = [
        f"CAST(NULL AS {MONEY_SQL}) AS {c}"
        for c in TRANSFER
        if c not in postings.columns
    ]
    passthrough_columns = [name for name in postings.columns if name not in TRANSFER]
    return postings.selectExpr("*", *null_columns).selectExpr(
        *passthrough_columns, _LEGS
    )


def get_dated_legs(postings: DataFrame) -> DataFrame:
    """Return ``legs`` with the posting date added as ``on_date``."""
    return legs(postings.withColumn("on_date", to_calendar_date("oper_date")))


def split_hot_account_legs(all_legs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split legs into those of hot accounts (plus Bloom filter false positives) and the rest."""
    leg_counts = all_legs.groupBy("account_rk").count()
    return split_by_bloom_filter(
        all_legs, leg_counts.filter(f"count > {BUSY_LEGS}").select("account_rk")
    )


def aggregate_daily_amounts(postings: DataFrame) -> DataFrame:
    """Sum ``credit_amount`` and ``debet_amount`` and count ``legs`` per day and account.

    Sums are in account currency and null if there are no amounts to add. Aggregating before any
    join reduces even the hottest account to one row per day.

    Most accounts have only one or two legs a day, so map-side aggregation would hold nearly all of
    a task's input in memory. For large tables, only hot accounts are aggregated before the shuffle.
    """
    leg_amounts = get_dated_legs(postings).selectExpr(
        "on_date",
        "account_rk",
        "if(side = 'credit', amount, NULL) AS credit_amount",
        "if(side = 'debit', amount, NULL) AS debet_amount",
        "1 AS legs",
    )
    if is_large(postings):
        hot_legs, other_legs = split_hot_account_legs(leg_amounts)
        leg_amounts = repartition_by_size(
            other_legs.union(_sum_by_account_day(hot_legs)), "account_rk"
        )
    return _sum_by_account_day(leg_amounts)


def _sum_by_account_day(terms: DataFrame) -> DataFrame:
    return terms.groupBy("on_date", "account_rk").agg(
        expr("CAST(sum(credit_amount) AS decimal(33,8)) AS credit_amount"),
        expr("CAST(sum(debet_amount) AS decimal(33,8)) AS debet_amount"),
        expr("sum(legs) AS legs"),
    )


def collect_posting_days(postings: DataFrame) -> list[date]:
    """Collect the distinct posting dates in ascending order."""
    days = (
        postings.filter("oper_date IS NOT NULL")
        .select(to_calendar_date("oper_date"))
        .distinct()
    )
    return sorted(day for (day,) in days.collect())


def compute_daily_extremes(postings: DataFrame) -> DataFrame:
    """Compute min/max credit and debit amounts and ``posting_rows`` for each day with postings."""
    return (
        postings.filter("oper_date IS NOT NULL")
        .groupBy(to_calendar_date("oper_date").alias("transaction_date"))
        .agg(*min_max_aggregates(), count("*").alias("posting_rows"))
    )


def compute_extremes_for_days(postings: DataFrame, days: Sequence[date]) -> DataFrame:
    """Compute min/max amounts for each of ``days``, with null amounts for days without postings."""
    requested_days = create_small_dataframe(
        postings.sparkSession,
        [(day,) for day in days],
        build_schema(transaction_date=DATE),
    )
    daily_extremes = compute_daily_extremes(
        postings.filter(in_dates("oper_date", days))
    )
    return requested_days.join(
        daily_extremes.drop("posting_rows"), "transaction_date", "left"
    )


def min_max_aggregates() -> list[Column]:
    """Return aggregate expressions for the minimum and maximum credit and debit amounts."""
    return [expr(f"{aggregate} AS {name}") for name, aggregate in EXTREMES.items()]


def register_extremes_functions(postings: DataFrame) -> None:
    """Register SQL table functions that return daily min/max amounts over all ``postings``.

    ``min_max_info(day)`` returns one row. ``min_max_between(first, last)`` returns one row per day,
    or none if the range ends before it starts. Constant dates are pushed down to the scan. Dates
    from a lateral join cannot be, so use the range function to query many days.
    """
    spark, (day_function, range_function) = postings.sparkSession, EXTREMES_FUNCTIONS
    postings.createOrReplaceTempView("min_max_postings")
    columns_ddl = ", ".join(f"{column} {MONEY_SQL}" for column in EXTREMES)
    aggregates = ", ".join(
        f"{aggregate} AS {column}" for column, aggregate in EXTREMES.items()
    )

    def build_source_sql(condition: str) -> str:
        date_columns = (
            name
            for name in ("oper_date", DAY_PARTITION_COLUMN)
            if name in postings.columns
        )
        return "min_max_postings WHERE " + " AND ".join(
            f"date({n}) {condition}" for n in date_columns
        )

    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {day_function}(wanted_day DATE)
        RETURNS TABLE (transaction_date DATE, {columns_ddl})
        RETURN SELECT wanted_day, * FROM (SELECT {aggregates} FROM {build_source_sql("= wanted_day")})
    """)
    # Joining to a calendar would prevent date predicate pushdown, so days are looked up in a map.
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {range_function}(first_day DATE, last_day DATE)
        RETURNS TABLE (transaction_date DATE, {columns_ddl})
        RETURN SELECT each_day, {", ".join(f"by_day[each_day].{column}" for column in EXTREMES)}
        FROM (
            SELECT by_day, explode(sequence(first_day, last_day)) AS each_day
            FROM (
                SELECT map_from_entries(collect_list(struct(on_date, struct(*)))) AS by_day
                FROM (SELECT date(oper_date) AS on_date, {aggregates}
                      FROM {build_source_sql("BETWEEN first_day AND last_day")} GROUP BY ALL)
            )
        )
        WHERE first_day <= last_day
    """)
