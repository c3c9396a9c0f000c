"""DuckDB SQL for the plans in ``turnover``."""

from ledgerloom.plans.shared_sql import (
    MIN_MAX_AGGREGATES,
    MERGED_ACCOUNTS,
    MONEY,
    RATE_CALENDAR,
    format_columns,
    legs,
    null_safe_equals_sql,
    valid,
)
from ledgerloom.rules import CORRECTED, STANDARD, Rules
from ledgerloom.schemas import TURNOVER_AMOUNTS

ON_TIME_POSTINGS = (
    "(FROM ft_posting_f WHERE entered_at IS NULL OR entered_at < '2018-02-01')"
)


def journal_sql(
    rules: Rules,
    postings: str = "ft_posting_f",
    accounts: str = "md_account_d",
    rates: str = "md_exchange_rate_d",
) -> str:
    """Build a subquery joining legs to account versions and rates, with unrounded ``roubles``."""
    at_par_condition = "true" if rules.symmetric_fx else "side = 'credit'"
    same_month_condition = (
        "date_trunc('month', a.data_actual_date) = date_trunc('month', on_date)"
    )
    return f"""(
        SELECT l.*, a.currency_rk, r.reduced_cource AS rate,
               CASE WHEN rate <> 1 THEN amount * rate WHEN {at_par_condition} THEN amount END AS roubles
        FROM {legs(postings)} l
        JOIN {accounts} a ON a.account_rk = l.account_rk AND {valid("a", "on_date")}
        LEFT JOIN {rates} r ON r.currency_rk = a.currency_rk AND {valid("r", "on_date")}
        WHERE {"true" if rules.any_account_version else same_month_condition}
    )"""


def turnover(
    rules: Rules = STANDARD, postings: str = "ft_posting_f", **dimensions: str
) -> str:
    """Build a subquery for full-history turnover, passing ``dimensions`` to ``journal_sql``."""
    return f"""(
        SELECT on_date, account_rk,
               (sum(amount) FILTER (side = 'credit'))::{MONEY} AS credit_amount,
               (sum(roubles) FILTER (side = 'credit'))::{MONEY} AS credit_amount_rub,
               (sum(amount) FILTER (side = 'debit'))::{MONEY} AS debet_amount,
               (sum(roubles) FILTER (side = 'debit'))::{MONEY} AS debet_amount_rub
        FROM {journal_sql(rules, postings, **dimensions)}
        GROUP BY on_date, account_rk
    )"""


ACCOUNT_TURNOVER_DAILY = f"SELECT * FROM {turnover()} WHERE on_date = '2018-01-15'"

ACCOUNT_TURNOVER_RANGE = f"""
    SELECT * FROM {turnover()} WHERE on_date BETWEEN '2018-01-01' AND '2018-01-31'
"""

ACCOUNT_TURNOVER_CORRECTED = f"SELECT * FROM {turnover(CORRECTED)}"

TURNOVER_BACKFILL_RESTART = f"""
    SELECT *, CASE WHEN on_date <= '2018-01-15' THEN 1 ELSE 2 END AS run_no FROM {turnover()}
"""

TURNOVER_LATE_RELOAD = f"""
    SELECT n.*,
           CASE WHEN NOT EXISTS (
                    FROM ft_posting_f
                    WHERE entered_at >= '2018-02-01' AND oper_date::DATE = n.on_date
                ) THEN 'kept'
                WHEN o.on_date IS NULL THEN 'new'
                WHEN {null_safe_equals_sql("n", "o", TURNOVER_AMOUNTS)} THEN 'same'
                ELSE 'changed' END AS row_status
    FROM {turnover()} n
    LEFT JOIN {turnover(postings=ON_TIME_POSTINGS)} o
           ON o.on_date = n.on_date AND o.account_rk = n.account_rk
"""

TURNOVER_DIMENSION_CORRECTION = f"""
    WITH merged AS ({MERGED_ACCOUNTS}), mended AS (
        SELECT currency_rk, rate AS reduced_cource, on_date AS data_actual_date,
               on_date AS data_actual_end_date
        FROM ({RATE_CALENDAR}) WHERE on_date BETWEEN '2018-01-01' AND '2018-01-31'
        UNION ALL
        SELECT currency_rk, reduced_cource, on_date, on_date
        FROM md_exchange_rate_d r
        JOIN (SELECT DISTINCT oper_date::DATE AS on_date FROM ft_posting_f)
          ON {valid("r", "on_date")}
        WHERE on_date NOT BETWEEN '2018-01-01' AND '2018-01-31'
    )
    SELECT on_date, account_rk, {format_columns("n.{}", TURNOVER_AMOUNTS)},
           CASE WHEN o.on_date IS NULL THEN 'new'
                WHEN n.on_date IS NULL THEN 'removed'
                WHEN {null_safe_equals_sql("n", "o", TURNOVER_AMOUNTS)} THEN 'same'
                ELSE 'changed' END AS row_status,
           (coalesce(n.credit_amount_rub, 0) - coalesce(o.credit_amount_rub, 0))::{MONEY}
               AS credit_rub_change,
           (coalesce(n.debet_amount_rub, 0) - coalesce(o.debet_amount_rub, 0))::{MONEY}
               AS debit_rub_change
    FROM {turnover(accounts="merged", rates="mended")} n
    FULL JOIN {turnover()} o USING (on_date, account_rk)
"""

FX_CONVERT_LEGS = f"""
    SELECT posting_id, side, on_date, account_rk, currency_rk, rate, amount,
           roubles::{MONEY} AS amount_rub
    FROM {journal_sql(Rules(any_account_version=True))}
"""

POSTING_MIN_MAX = f"""
    SELECT DATE '2018-01-16' AS transaction_date, {MIN_MAX_AGGREGATES}
    FROM ft_posting_f WHERE oper_date::DATE = '2018-01-16'
"""

POSTING_MIN_MAX_FROM_SQL = POSTING_MIN_MAX

POSTING_MIN_MAX_FUNCTION = f"""
    SELECT * FROM (SELECT DATE '2018-01-01' + range::INT AS transaction_date FROM range(31))
    LEFT JOIN (SELECT oper_date::DATE AS transaction_date, {MIN_MAX_AGGREGATES} FROM ft_posting_f GROUP BY 1)
    USING (transaction_date)
"""

DISTINCT_POSTING_DATES = "SELECT oper_date FROM ft_posting_f GROUP BY oper_date"
