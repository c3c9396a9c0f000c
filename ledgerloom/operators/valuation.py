"""Point-in-time exchange rate lookups and a forward-filled rate calendar."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
)

from ledgerloom.functions.days import ONE_DAY, each_day
from ledgerloom.operators.joins import (
    HotKeySalter,
    broadcast_if_small,
    is_small,
    join_skewed,
)
from ledgerloom.operators.postings import ACCOUNT_PAIR
from ledgerloom.operators.versions import (
    END,
    START,
    compact,
    join_valid,
    join_valid_daily,
    build_timeline,
    valid_during,
)
from ledgerloom.schemas import RATES
from ledgerloom.scratch import materialize
from ledgerloom.sources.ledger import Ledger


def with_valid_rates(
    rows: DataFrame, rates: DataFrame, day: str = "on_date"
) -> DataFrame:
    """Join every ``rate`` valid for the row's currency and day; unmatched rows get a null rate."""
    return join_valid_daily(rows, broadcast_if_small(rates), "currency_rk", day)


class AccountVersionJoiner:
    """Joins individual postings or legs to account versions, avoiding skew from hot accounts.

    Small version tables are broadcast. Otherwise the ledger's hot accounts are identified once,
    their rows are salted, and their versions are replicated for each salt value.
    """

    def __init__(self, ledger: Ledger):
        self._ledger = ledger

    def valid(
        self,
        rows: DataFrame,
        versions: DataFrame,
        key: str = "account_rk",
        how: str = "inner",
    ) -> DataFrame:
        """Apply a skew-safe ``join_valid`` on the rows' ``on_date``."""
        if is_small(versions):
            return join_valid(rows, versions.hint("broadcast"), key, how=how)
        salted_key = struct(col(key).alias("account_rk"), "_lane")
        salted_rows = self._lanes.dealt(rows, key).withColumn("_lane", salted_key)
        replicated_versions = self._lanes.copied(
            versions.dropna(subset=key), key
        ).withColumn("_lane", salted_key)
        return join_valid(
            salted_rows, replicated_versions.drop(key), "_lane", how=how
        ).drop("_lane")

    @cached_property
    def _lanes(self) -> HotKeySalter:
        return HotKeySalter(self._ledger.postings.select(explode(array(*ACCOUNT_PAIR))))


class InForce:
    """Looks up an account's effective attributes as of a row's ``on_date``, without fan-out.

    The account timeline is materialized once, and its actual size decides whether it is broadcast.
    Set ``per_posting`` if the rows are not already aggregated by account and day. Shuffling such
    rows is expensive, so the timeline is first compacted by merging adjacent equal versions.

    With ``foreign_only``, an account has no match while its currency is one that never has a rate
    other than 1. This is sufficient for rouble conversion, where a missing rate defaults to 1.
    """

    def __init__(
        self,
        ledger: Ledger,
        *attributes: str,
        per_posting: bool = False,
        foreign_only: bool = False,
    ):
        self._join = AccountVersionJoiner(ledger).valid if per_posting else join_valid
        self._attributes = attributes
        accounts = build_timeline(ledger.accounts, "account_rk", attributes)
        if foreign_only:
            foreign_currencies = (
                ledger.rates.filter("rate <> 1").select("currency_rk").distinct()
            )
            foreign_currencies = broadcast_if_small(foreign_currencies)
            accounts = join_skewed(
                accounts, foreign_currencies, ["currency_rk"], "left_semi"
            )
        if per_posting:
            accounts = compact(accounts, "account_rk", attributes).drop("versions")
        self._accounts = broadcast_if_small(materialize(accounts))
        self._rates = None
        if "currency_rk" in attributes:
            rates = build_timeline(ledger.rates, "currency_rk", ["rate"])
            self._rates = broadcast_if_small(rates, bounded_by=ledger.rates)

    @classmethod
    def during(
        cls, ledger: Ledger, first: date, last: date, *attributes: str
    ) -> "InForce":
        """Build a cheaper lookup that is valid only for dates from ``first`` to ``last``."""
        period_versions = ledger.accounts.filter(valid_during(first, last))
        return cls(ledger.with_table("md_account_d", period_versions), *attributes)

    def attributes(self, rows: DataFrame, prefix: str = "") -> DataFrame:
        """Add the attributes of the account in ``<prefix>account_rk``, using the same prefix."""
        renames = {name: prefix + name for name in ("account_rk", *self._attributes)}
        accounts = self._accounts.withColumnsRenamed(renames)
        return self._join(rows, accounts, f"{prefix}account_rk", how="left")

    def attributes_and_rate(self, rows: DataFrame, prefix: str = "") -> DataFrame:
        """Like ``attributes``, but also add the account currency's rate as ``<prefix>rate``."""
        rates = self._rates.withColumnsRenamed(
            {n: prefix + n for n in ("currency_rk", "rate")}
        )
        enriched = self.attributes(rows, prefix)
        return join_valid_daily(enriched, rates, f"{prefix}currency_rk", "on_date")


def build_rate_calendar(ledger: Ledger, first: date, last: date) -> DataFrame:
    """Return exactly one ``rate`` per currency and day, forward-filling gaps.

    ``rate_date`` is the day the rate is taken from, which may be earlier than ``first``.
    ``valid_rows`` counts the rate rows valid on the day itself.
    """
    period = lit(first), lit(last)
    currencies = ledger.currencies.select("currency_rk").union(
        ledger.rates.select("currency_rk")
    )
    date_spine = currencies.dropna().distinct().withColumn("on_date", each_day(*period))

    # For a version that ended before the period, only its last day is needed for the forward fill.
    last_day = least(END, period[1])
    first_day = least(greatest(START, period[0]), last_day)
    daily_rates = (
        ledger.rates.dropna()
        .filter(col(START) <= last_day)
        .withColumn("on_date", each_day(first_day, last_day))
    )
    observed_rate = expr(
        "CASE WHEN rate IS NOT NULL THEN struct(rate, on_date AS rate_date) END"
    )
    fill_window = Window.partitionBy("currency_rk").orderBy("on_date")
    return (
        daily_rates.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("currency_rk", "on_date")
        .agg(
            expr(f"max(struct({START}, rate)).rate AS rate"),
            expr("CAST(count(rate) AS INT) AS valid_rows"),
        )
        .withColumn("latest", F.last(observed_rate, ignorenulls=True).over(fill_window))
        .filter(col("on_date") >= period[0])
        .select(
            "currency_rk", "on_date", "latest.rate", "latest.rate_date", "valid_rows"
        )
    )


def repair_rate_intervals(ledger: Ledger, first: date, last: date) -> DataFrame:
    """Return the rate table with no gaps or overlaps in the period; other dates are unchanged.

    Within the period, each currency has one row per day, with its ``build_rate_calendar`` rate.
    """
    rates = ledger.rates.select("currency_rk", "rate", START, END)
    in_period = (valid_during(first, last) & (col(START) <= col(END))).eqNullSafe(True)
    before_period = rates.filter(in_period & (col(START) < first)).withColumn(
        END, lit(first - ONE_DAY)
    )
    after_period = rates.filter(in_period & (col(END) > last)).withColumn(
        START, lit(last + ONE_DAY)
    )
    daily_rates = build_rate_calendar(ledger, first, last).select(
        "currency_rk", "rate", "on_date", "on_date"
    )
    return (
        rates.filter(~in_period)
        .union(before_period)
        .union(after_period)
        .union(daily_rates)
        .toDF(*RATES.names)
    )
