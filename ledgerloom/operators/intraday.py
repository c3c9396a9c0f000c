"""Intraday account activity: running positions and debit bursts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, struct, window

from ledgerloom.functions.days import time_bucket
from ledgerloom.functions.money import to_money, coalesce_zero, total, sum_or_zero
from ledgerloom.operators.postings import deduplicate_postings, split_hot_account_legs

_QUARTER_HOUR = timedelta(minutes=15)
_ACCOUNT_DAY_KEYS = ("account_rk", "on_date")
_LEG_COLUMNS = ("oper_date", "posting_id", "is_credit", "inflow")


def intraday_positions(dated_legs: DataFrame) -> DataFrame:
    """Return the lowest, highest and closing running sum of credits less debits per account-day.

    Duplicates count once, and legs with the same timestamp apply together. Regular accounts need
    one shuffle. Hot accounts are partitioned by minute to avoid skew.
    """
    legs = dated_legs.dropna(subset=["account_rk", "oper_date"]).withColumns(
        {
            "is_credit": expr("side = 'credit'"),
            "inflow": coalesce_zero(expr("if(side = 'credit', amount, -amount)")),
        }
    )
    hot_legs, regular_legs = split_hot_account_legs(
        legs.select(*_ACCOUNT_DAY_KEYS, *_LEG_COLUMNS)
    )
    return (
        _summarise_by_day(regular_legs)
        .union(_summarise_via_minutes(hot_legs))
        .select(
            *_ACCOUNT_DAY_KEYS,
            to_money("low.position").alias("lowest_position"),
            col("low.oper_date").alias("lowest_at"),
            "highest_position",
            "closing_position",
        )
    )


def _summarise_by_day(legs: DataFrame) -> DataFrame:
    """Deduplicate legs, compute the running sum and summarise each day, using a single sort."""
    day_window = Window.partitionBy(*_ACCOUNT_DAY_KEYS)
    leg = struct(*_LEG_COLUMNS)
    return (
        legs.withColumn(
            "is_copy", lag(leg).over(day_window.orderBy(*_LEG_COLUMNS)).eqNullSafe(leg)
        )
        .filter("NOT is_copy")
        .withColumn("position", F.sum("inflow").over(day_window.orderBy("oper_date")))
        .groupBy(*_ACCOUNT_DAY_KEYS)
        .agg(
            expr("min(struct(position, oper_date)) AS low"),
            to_money(F.max("position")).alias("highest_position"),
            total("inflow").alias("closing_position"),
        )
    )


def _summarise_via_minutes(legs: DataFrame) -> DataFrame:
    """Like ``_summarise_by_day``, but pre-aggregate by minute and then roll up to the day."""
    minute_window = Window.partitionBy(*_ACCOUNT_DAY_KEYS, "minute").orderBy(
        "oper_date"
    )
    minute_stats = (
        legs.distinct()
        .groupBy(*_ACCOUNT_DAY_KEYS, "oper_date")
        .agg(total("inflow").alias("inflow"))
        .withColumn("minute", time_bucket("oper_date", timedelta(minutes=1)))
        .withColumn("so_far", to_money(F.sum("inflow").over(minute_window)))
        .groupBy(*_ACCOUNT_DAY_KEYS, "minute")
        .agg(
            expr("min(struct(so_far, oper_date)) AS low"),
            F.max("so_far").alias("high"),
            total("inflow").alias("inflow"),
        )
    )
    cumulative_inflow = F.sum("inflow").over(
        Window.partitionBy(*_ACCOUNT_DAY_KEYS).orderBy("minute")
    )
    return (
        minute_stats.withColumn("before", cumulative_inflow - col("inflow"))
        .groupBy(*_ACCOUNT_DAY_KEYS)
        .agg(
            expr("min(struct(before + low.so_far AS position, low.oper_date)) AS low"),
            to_money(expr("max(before + high)")).alias("highest_position"),
            total("inflow").alias("closing_position"),
        )
    )


def debit_bursts(postings: DataFrame, min_postings: int = 4) -> DataFrame:
    """Find sliding one-hour windows where an account has at least ``min_postings`` distinct debits.

    Debits are pre-aggregated into 15-minute buckets, at most 96 per account and day. Only buckets
    with enough debits around them are then expanded into their four windows.
    """
    valid_postings = postings.dropna(subset=["oper_date", "debet_account_rk"])
    nearby_window = (
        Window.partitionBy("account_rk").orderBy("quarter").rangeBetween(-3, 3)
    )
    sliding_window = window("at", "1 hour", "15 minutes")
    return (
        deduplicate_postings(
            valid_postings,
            "oper_date",
            "debet_account_rk AS account_rk",
            "debet_amount",
        )
        .groupBy("account_rk", time_bucket("oper_date", _QUARTER_HOUR).alias("quarter"))
        .agg(
            count("*").alias("debits"),
            expr("sum(debet_amount) AS amount"),
            F.min("oper_date").alias("at"),
        )
        .withColumn("nearby", F.sum("debits").over(nearby_window))
        .filter(f"nearby >= {min_postings}")
        .select(
            "account_rk",
            sliding_window["start"].alias("window_start"),
            "debits",
            "amount",
        )
        .groupBy("account_rk", "window_start")
        .agg(
            F.sum("debits").alias("postings"),
            sum_or_zero("amount").alias("debet_amount"),
        )
        .filter(f"postings >= {min_postings}")
    )
