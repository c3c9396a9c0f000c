"""Compute account balances over time by rolling snapshots forward with postings.

These operators cover accounts that are an asset in every version or a liability in every version.
They deduplicate postings, treat a missing amount or opening balance as 0, and use account currency.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    expr,
    first,
    greatest,
    lag,
    lead,
    lit,
    struct,
)

from ledgerloom.functions.days import (
    ONE_DAY,
    to_calendar_date,
    each_day,
    month_end,
    month_start,
    in_dates,
)
from ledgerloom.functions.money import (
    to_roubles,
    mean_to_kopecks,
    to_money,
    coalesce_zero,
    total,
)
from ledgerloom.operators.ordered import (
    running_max,
    add_running_aggregates,
    running_sum,
)
from ledgerloom.operators.postings import (
    TRANSFER,
    aggregate_daily_amounts,
    get_dated_legs,
    deduplicate_postings,
    legs,
)
from ledgerloom.operators.valuation import InForce, build_rate_calendar
from ledgerloom.operators.versions import valid_on
from ledgerloom.rules import ASSET, LIABILITY
from ledgerloom.schemas import RATE
from ledgerloom.sources.ledger import Ledger

# Sign of a debit's effect on the balance: +1 for assets, -1 for liabilities.
_DEBIT_SIGN = f"CAST(if(char_type = '{ASSET}', 1, -1) AS decimal(1,0))"
_NET_DEBIT = "coalesce(debet_amount, 0) - coalesce(credit_amount, 0)"


def get_account_types(accounts: DataFrame) -> DataFrame:
    """Return ``char_type`` for accounts whose versions are all assets or all liabilities."""
    char_type_sql = f"""CASE WHEN bool_and(char_type <=> '{ASSET}') THEN '{ASSET}'
                         WHEN bool_and(char_type <=> '{LIABILITY}') THEN '{LIABILITY}' END"""
    return (
        accounts.groupBy("account_rk")
        .agg(expr(char_type_sql).alias("char_type"))
        .dropna()
    )


def deduplicate_snapshots(balances: DataFrame) -> DataFrame:
    """Deduplicate snapshots by account and date, keeping the maximum ``balance_out``."""
    valid_snapshots = balances.dropna()
    return valid_snapshots.groupBy("account_rk", "on_date").agg(
        F.max("balance_out").alias("balance_out")
    )


def get_opening_balances(ledger: Ledger, start_date: date) -> DataFrame:
    """Return the ``get_account_types`` rows with their ``opening`` balance on ``start_date``."""
    prev_day_snapshots = deduplicate_snapshots(
        ledger.balances.filter(in_dates("on_date", [start_date - ONE_DAY]))
    )
    joined = get_account_types(ledger.accounts).join(
        prev_day_snapshots, "account_rk", "left"
    )
    return joined.select(
        "account_rk", "char_type", coalesce_zero("balance_out").alias("opening")
    )


def compute_balance_intervals(ledger: Ledger, month: date) -> DataFrame:
    """Return a month's balances as intervals starting on its first day and each day with postings.

    A row's ``balance_out`` is valid from ``from_date`` to ``to_date``. Legs are pre-aggregated by
    day, so each account's window partition has at most 31 daily rows.
    """
    start_date = month_start(month)
    end_date = month_end(month)
    postings = ledger.postings_between(start_date, end_date)
    movements = aggregate_daily_amounts(
        deduplicate_postings(postings, "oper_date", *TRANSFER)
    )
    opening_balances = get_opening_balances(ledger, start_date).withColumn(
        "on_date", lit(start_date - ONE_DAY)
    )
    account_window = Window.partitionBy("account_rk").orderBy("on_date")
    return (
        opening_balances.unionByName(movements, allowMissingColumns=True)
        .select(
            "account_rk",
            greatest("on_date", lit(start_date)).alias("from_date"),
            coalesce(
                date_sub(lead("on_date").over(account_window), 1), lit(end_date)
            ).alias("to_date"),
            first("char_type").over(account_window).alias("char_type"),
            first("opening").over(account_window).alias("opening"),
            F.sum(expr(_NET_DEBIT)).over(account_window).alias("net_debit"),
            to_money(coalesce_zero("debet_amount")).alias("debet_amount"),
            to_money(coalesce_zero("credit_amount")).alias("credit_amount"),
        )
        .filter("char_type IS NOT NULL AND from_date <= to_date")
        .withColumn("balance_out", _apply_net_debit("opening", "net_debit"))
        .drop("opening", "net_debit")
    )


def daily_balances(ledger: Ledger, month: date) -> DataFrame:
    """Return a month's opening balance, debits, credits and closing balance per account and day."""
    daily_rows = compute_balance_intervals(ledger, month).withColumn(
        "on_date", each_day("from_date", "to_date")
    )
    movements = daily_rows.withColumns(
        {
            amount_col: expr(f"if(on_date = from_date, {amount_col}, 0)")
            for amount_col in ("debet_amount", "credit_amount")
        }
    )
    return movements.select(
        "on_date",
        "account_rk",
        "char_type",
        _apply_net_debit("balance_out", "credit_amount - debet_amount").alias(
            "balance_in"
        ),
        "debet_amount",
        "credit_amount",
        "balance_out",
    )


def compute_average_balances(ledger: Ledger, month: date) -> DataFrame:
    """Compute each account's average, minimum and maximum end-of-day balance for a month.

    ``average_balance_rub`` converts each balance at that day's exchange rate, defaulting to 1.
    """
    num_days = month_end(month).day
    with_rates = _get_account_currencies(ledger, month).attributes_and_rate(
        daily_balances(ledger, month)
    )
    min_date_sql = "min(struct(balance_out, on_date)).on_date AS min_date"
    return with_rates.groupBy("account_rk").agg(
        mean_to_kopecks(F.sum("balance_out"), num_days)
        .cast("decimal(17,2)")
        .alias("average_balance"),
        mean_to_kopecks(F.sum(to_roubles("balance_out")), num_days)
        .cast("decimal(19,2)")
        .alias("average_balance_rub"),
        F.min("balance_out").alias("min_balance"),
        expr(min_date_sql),
        F.max("balance_out").alias("max_balance"),
    )


def find_negative_balance_periods(ledger: Ledger, month: date) -> DataFrame:
    """Find each account's periods of consecutive negative closing balances within a month."""
    account_window = Window.partitionBy("account_rk").orderBy("from_date")
    return (
        compute_balance_intervals(ledger, month)
        .withColumn("spell", count_if(col("balance_out") >= 0).over(account_window))
        .filter("balance_out < 0")
        .groupBy("account_rk", "spell")
        .agg(
            F.min("from_date").alias("from_date"),
            F.max("to_date").alias("to_date"),
            F.min(struct("balance_out", "from_date")).alias("lowest"),
        )
        .selectExpr(
            "account_rk",
            "from_date",
            "to_date",
            "datediff(to_date, from_date) + 1 AS spell_days",
            "lowest.balance_out AS lowest_balance",
            "lowest.from_date AS lowest_date",
            "to_date = last_day(to_date) AS still_open",
        )
    )


def compute_currency_positions(ledger: Ledger, month: date) -> DataFrame:
    """Compute the net position, its rouble value and its revaluation per day and currency.

    The net position is assets minus liabilities. ``revaluation_rub`` is the overnight FX gain.
    """
    calendar = build_rate_calendar(
        ledger, month_start(month) - ONE_DAY, month_end(month)
    )
    prev_rate = lag("rate").over(Window.partitionBy("currency_rk").orderBy("on_date"))
    rates = calendar.withColumn("rise", (col("rate") - prev_rate).cast(RATE))
    return (
        _get_account_currencies(ledger, month)
        .attributes(daily_balances(ledger, month))
        .filter("currency_rk IS NOT NULL")
        .groupBy("on_date", "currency_rk")
        .agg(
            total(expr(f"{_DEBIT_SIGN} * balance_out")).alias("net_position"),
            total(expr(f"{_DEBIT_SIGN} * balance_in")).alias("overnight"),
        )
        .join(rates, ["on_date", "currency_rk"], "left")
        .select(
            "on_date",
            "currency_rk",
            "net_position",
            "rate",
            to_money(to_roubles("net_position")).alias("position_rub"),
            to_money(coalesce_zero(col("overnight") * col("rise"))).alias(
                "revaluation_rub"
            ),
        )
    )


def build_account_statements(ledger: Ledger, start_date: date) -> DataFrame:
    """Return every leg from ``start_date`` onwards, numbered per account, with a running balance.

    Legs are ordered by booking time, then id, with credit before debit. Each opening balance is
    unioned in as a separate row that sorts first, which avoids joining it to every leg.
    """
    postings = ledger.postings.filter(to_calendar_date("oper_date") >= lit(start_date))
    entries = get_opening_balances(ledger, start_date).unionByName(
        legs(deduplicate_postings(postings, "oper_date", *TRANSFER)).filter(
            "account_rk IS NOT NULL"
        ),
        allowMissingColumns=True,
    )
    running_totals = add_running_aggregates(
        entries,
        ["account_rk"],
        ["oper_date", "posting_id", "side"],
        char_type=running_max(col("char_type")),
        opening=running_max(col("opening")),
        line_no=running_sum(expr("if(side IS NULL, 0, 1)")),
        net_debit=running_sum(expr("coalesce(if(side = 'debit', amount, -amount), 0)")),
    )
    return running_totals.filter("char_type IS NOT NULL AND side IS NOT NULL").select(
        "account_rk",
        "line_no",
        "posting_id",
        "oper_date",
        "side",
        "other_account_rk",
        coalesce_zero("amount").alias("amount"),
        _apply_net_debit("opening", "net_debit").alias("balance_after"),
    )


def find_unreconciled_snapshots(ledger: Ledger) -> DataFrame:
    """Find snapshots that do not reconcile with the previous snapshot and the legs in between.

    Each account's window partition has at most two rows per calendar day.
    """
    dated = deduplicate_postings(
        ledger.postings.dropna(subset="oper_date"), "oper_date", *TRANSFER
    )
    events = deduplicate_snapshots(ledger.balances).unionByName(
        aggregate_daily_amounts(dated), allowMissingColumns=True
    )
    account_window = Window.partitionBy("account_rk").orderBy("on_date")
    expected_balance = _apply_net_debit(
        "previous.balance_out", "net_debit - previous.net_debit"
    )
    return (
        events.select(
            "account_rk",
            "on_date",
            "balance_out",
            F.sum(coalesce_zero("legs")).over(account_window).alias("legs"),
            F.sum(expr(_NET_DEBIT))
            .over(account_window)
            .cast("decimal(36,8)")
            .alias("net_debit"),
        )
        .filter("balance_out IS NOT NULL")
        .withColumn("previous", lag(struct("*")).over(account_window))
        .join(get_account_types(ledger.accounts), "account_rk")
        .select(
            "account_rk",
            "on_date",
            col("previous.on_date").alias("previous_date"),
            expr("legs - previous.legs AS legs"),
            expected_balance.alias("expected_balance"),
            "balance_out",
            to_money(col("balance_out") - expected_balance).alias("difference"),
        )
        .filter("difference <> 0")
    )


def find_unsettled_debits(ledger: Ledger, start_date: date, as_of: date) -> DataFrame:
    """Return unsettled debits posted to asset accounts since ``start_date``, with their age.

    An account's credits and negative debits are applied to its opening balance first. The
    remainder (``cover``) settles debits in FIFO order.
    """
    postings = ledger.postings_between(start_date, as_of)
    all_legs = legs(deduplicate_postings(postings, "oper_date", *TRANSFER))
    is_positive_debit = "side = 'debit' AND amount > 0"
    repayments = (
        all_legs.filter(f"NOT ({is_positive_debit})")
        .groupBy("account_rk")
        .agg(expr("sum(if(side = 'credit', amount, -amount)) AS repaid"))
    )
    remaining_repayments = (
        get_opening_balances(ledger, start_date)
        .filter(col("char_type") == ASSET)
        .join(repayments, "account_rk", "left")
        .selectExpr("account_rk", "greatest(coalesce(repaid, 0) - opening, 0) AS cover")
    )
    debits = all_legs.filter(f"{is_positive_debit} AND account_rk IS NOT NULL").drop(
        "side", "other_account_rk"
    )
    running_totals = add_running_aggregates(
        remaining_repayments.unionByName(debits, allowMissingColumns=True),
        ["account_rk"],
        ["oper_date", "posting_id"],
        cover=running_max(col("cover")),
        owed=running_sum(col("amount")),
    )
    return running_totals.filter("owed > cover").select(
        "posting_id",
        "account_rk",
        "amount",
        to_money(expr("least(amount, owed - cover)")).alias("open_amount"),
        datediff(lit(as_of), to_calendar_date("oper_date")).alias("age_days"),
    )


def find_dormant_accounts(
    ledger: Ledger, as_of: date, min_inactivity: timedelta = timedelta(days=30)
) -> DataFrame:
    """Find accounts open on ``as_of`` with no postings ever or for at least ``min_inactivity``."""
    as_of_filter = col("on_date") <= lit(as_of)
    last_activity = (
        get_dated_legs(ledger.postings)
        .filter(as_of_filter)
        .groupBy("account_rk")
        .agg(F.max("on_date").alias("last_active_date"))
    )
    latest_balances = (
        ledger.balances.dropna()
        .filter(as_of_filter)
        .groupBy("account_rk")
        .agg(expr("max(struct(on_date, balance_out)).balance_out AS last_balance"))
    )
    return (
        ledger.accounts.filter(valid_on(as_of))
        .select("account_rk")
        .dropna()
        .distinct()
        .join(last_activity, "account_rk", "left")
        .withColumn("idle_days", datediff(lit(as_of), "last_active_date"))
        .filter(f"idle_days IS NULL OR idle_days >= {min_inactivity.days}")
        .join(latest_balances, "account_rk", "left")
    )


def _get_account_currencies(ledger: Ledger, month: date) -> InForce:
    return InForce.during(ledger, month_start(month), month_end(month), "currency_rk")


def _apply_net_debit(balance: str, net_debit: str) -> Column:
    """Add ``net_debit`` to an asset balance or subtract it from a liability, per ``char_type``."""
    delta_sql = f"CAST({net_debit} AS decimal(30,8))"
    return to_money(
        expr(f"{balance} + if(char_type = '{ASSET}', {delta_sql}, -{delta_sql})")
    )
