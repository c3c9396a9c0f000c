"""DuckDB SQL for the plans in ``steps``."""

from ledgerloom.plans.shared_sql import MIN_MAX_AGGREGATES, MONEY, legs, valid
from ledgerloom.plans.turnover_sql import ACCOUNT_TURNOVER_RANGE
from ledgerloom.rules import DOMESTIC_CODES

_ACCOUNTS = f"""(
    SELECT account_rk, account_number, char_type, currency_rk, DATE '2018-01-15' AS on_date
    FROM md_account_d a WHERE {valid("a", "on_date")}
)"""
_PRIOR_BALANCES = (
    "(SELECT account_rk, balance_out FROM ft_balance_f WHERE on_date = '2017-12-31')"
)


def _with_rate(relation: str) -> str:
    return f"""
        SELECT x.*, reduced_cource AS rate FROM {relation} x
        LEFT JOIN md_exchange_rate_d r ON r.currency_rk = x.currency_rk AND {valid("r", "on_date")}
    """


def _with_currency(relation: str) -> str:
    return f"""
        SELECT x.*, currency_code FROM {relation} x
        JOIN md_currency_d c ON c.currency_rk = x.currency_rk AND {valid("c", "on_date")}
    """


POSTING_LEGS = f"""
    SELECT posting_id, account_rk, if(side = 'credit', amount, NULL) AS credit_amount,
           if(side = 'debit', amount, NULL) AS debet_amount
    FROM {legs()}
"""

CREDITS_THEN_DEBITS = POSTING_LEGS

POSTINGS_OF_DAY = "SELECT * FROM ft_posting_f WHERE oper_date::DATE = '2018-01-15'"

VALID_ACCOUNT_VERSIONS = (
    f"""SELECT * FROM md_account_d a WHERE {valid("a", "DATE '2018-01-15'")}"""
)

VERSIONS_STARTED_IN_MONTH = """
    SELECT * FROM md_account_d WHERE data_actual_date BETWEEN '2018-01-01' AND '2018-01-31'
"""

ACCOUNTS_WITH_REPORT_PERIOD = """
    SELECT DATE '2018-01-01' AS from_date, DATE '2018-01-31' AS to_date, account_rk,
           account_number[:5] AS ledger_account, char_type AS characteristic
    FROM md_account_d
"""

LEGS_WITH_ACCOUNT_VERSION = f"""
    SELECT posting_id, side, on_date, account_rk, char_type, currency_rk
    FROM {legs()} JOIN md_account_d a USING (account_rk) WHERE {valid("a", "on_date")}
"""

LEGS_WITH_DAILY_RATE = _with_rate(f"({LEGS_WITH_ACCOUNT_VERSION})")

ACCOUNTS_WITH_RATE = _with_rate(_ACCOUNTS)

ACCOUNTS_WITH_CHAPTER = f"""
    SELECT a.*, account_number[:5] AS ledger_account, chapter
    FROM {_ACCOUNTS} a JOIN md_ledger_account_s s ON s.ledger_account::VARCHAR = account_number[:5]
    WHERE on_date BETWEEN start_date AND end_date
"""

ACCOUNTS_WITH_CURRENCY = _with_currency(_ACCOUNTS)

ACCOUNTS_BY_CURRENCY_BUCKET = f"""
    SELECT account_rk, currency_code,
           CASE currency_code IN {DOMESTIC_CODES}
                WHEN true THEN 'rub' WHEN false THEN 'val' END bucket
    FROM ({ACCOUNTS_WITH_CURRENCY})
"""

ACCOUNTS_WITH_PRIOR_BALANCE = f"""
    SELECT * FROM {_ACCOUNTS} LEFT JOIN {_PRIOR_BALANCES} USING (account_rk)
"""

ACCOUNTS_WITH_MONTH_TURNOVER = f"""
    SELECT account_rk, account_number, coalesce(days, 0) AS turnover_days,
           debits::{MONEY} AS debet_amount_rub, credits::{MONEY} AS credit_amount_rub
    FROM {_ACCOUNTS} LEFT JOIN (
        SELECT account_rk, count(*) AS days,
               sum(debet_amount_rub) AS debits, sum(credit_amount_rub) AS credits
        FROM ({ACCOUNT_TURNOVER_RANGE}) GROUP BY account_rk
    ) USING (account_rk)
"""

UNCONVERTED_DAILY_SUMS = f"""
    SELECT on_date, account_rk, (sum(amount) FILTER (side = 'credit'))::{MONEY} AS credit_amount,
           (sum(amount) FILTER (side = 'debit'))::{MONEY} AS debet_amount, count(*) AS legs
    FROM {legs()} GROUP BY on_date, account_rk
"""

_REPORT_ACCOUNTS = _with_rate(f"({_with_currency(f'({ACCOUNTS_WITH_CHAPTER})')})")

ACCOUNTS_PER_REPORT_LINE = f"""
    SELECT chapter, ledger_account, char_type AS characteristic,
           count(DISTINCT account_rk) AS accounts, count(*) AS combinations
    FROM ({_REPORT_ACCOUNTS}) GROUP BY ALL
"""

UNCONVERTED_OPENINGS_BY_BUCKET = f"""
    SELECT chapter, ledger_account, char_type AS characteristic,
           sum(if(currency_code IN {DOMESTIC_CODES}, balance_out, 0))::{MONEY} AS domestic_opening,
           sum(if(currency_code NOT IN {DOMESTIC_CODES}, balance_out, 0))::{MONEY}
               AS foreign_opening
    FROM ({_REPORT_ACCOUNTS}) LEFT JOIN {_PRIOR_BALANCES} USING (account_rk) GROUP BY ALL
"""

TURNOVER_TOTALS_BY_LEDGER = f"""
    SELECT account_number[:5] AS ledger_account,
           sum(coalesce(debet_amount_rub, 0))::{MONEY} AS turn_deb_total,
           sum(coalesce(credit_amount_rub, 0))::{MONEY} AS turn_cre_total
    FROM {_ACCOUNTS} LEFT JOIN ({ACCOUNT_TURNOVER_RANGE}) USING (account_rk) GROUP BY 1
"""

ALL_TIME_EXTREMES = f"SELECT {MIN_MAX_AGGREGATES} FROM ft_posting_f"
