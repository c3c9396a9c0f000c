"""Exact decimal arithmetic for monetary amounts.

Spark silently reduces the scale once a result's precision exceeds 38 digits. These helpers keep
every product at ``decimal(38,16)``, so that rounding happens only where ``to_money`` is applied.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr, floor, lit, nullif, when

from ledgerloom.schemas import MONEY, RATE

MONEY_SQL = MONEY.simpleString()
_PAR_RATE_SQL = f"CAST(1 AS {RATE.simpleString()})"


def to_money(amount: Column | str) -> Column:
    """Cast to ``MONEY``, rounding half up to eight decimal places."""
    return (col(amount) if isinstance(amount, str) else amount).cast(MONEY_SQL)


def coalesce_zero(amount: Column | str) -> Column:
    """Return the amount, or 0 if it is null."""
    return coalesce(amount, lit(0))


def total(amount: Column | str) -> Column:
    """Sum the amounts as ``MONEY``, returning null if there are no non-null values."""
    return to_money(F.sum(amount))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts as ``MONEY``, returning 0 if there are no non-null values."""
    return to_money(coalesce_zero(F.sum(amount)))


def multiply_money(amount: str, count: str) -> Column:
    """Return ``amount * count`` as ``MONEY``, skipping multiplication for the common count of 1."""
    amount_sql = f"CAST({amount} AS {MONEY_SQL})"
    product_sql = f"CAST({amount_sql} * CAST({count} AS decimal(14,0)) AS {MONEY_SQL})"
    return expr(f"if({count} = 1, {amount_sql}, {product_sql})")


def to_roubles(amount: Column | str, rate: Column | str = "rate") -> Column:
    """Convert an amount to roubles without rounding the result. A null rate defaults to 1."""
    return to_money(amount) * coalesce(rate, expr(_PAR_RATE_SQL))


def to_roubles_if_foreign(amount: Column | str, rate: Column | str = "rate") -> Column:
    """Convert an amount to roubles without rounding the result; null if the rate is null or 1."""
    return to_money(amount) * nullif(rate, expr(_PAR_RATE_SQL))


def mean_to_kopecks(amount: Column, count: int) -> Column:
    """Return ``amount / count``, rounded half up to two decimal places without double rounding.

    Decimal division rounds its own result, which could push a value just below half a kopeck over
    the threshold. Any integer multiple of half a kopeck fits in three decimal places, so truncating
    the sum to three places first preserves the result and leaves enough precision for the division.
    """
    truncated = when(amount < 0, ceil(amount, lit(3))).otherwise(floor(amount, lit(3)))
    return F.round(truncated.cast("decimal(25,3)") / lit(count).cast("decimal(9,0)"), 2)
