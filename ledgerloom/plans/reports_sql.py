"""DuckDB SQL for the plans in ``reports``."""

from ledgerloom.plans.shared_sql import (
    MERGED_ACCOUNTS,
    MONEY,
    format_columns,
    null_safe_equals_sql,
    valid,
)
from ledgerloom.plans.turnover_sql import (
    ACCOUNT_TURNOVER_RANGE,
    ON_TIME_POSTINGS,
    turnover,
)
from ledgerloom.rules import CORRECTED, DOMESTIC_CODES, STANDARD, Rules
from ledgerloom.schemas import MEASURES, REPORT_LINE_KEYS

REPORT_LINE_SQL = format_columns("{}", REPORT_LINE_KEYS)
MID_JANUARY_QUERY = "SELECT DATE '2018-01-15'"
MONTH_ENDS_QUERY = (
    "SELECT DISTINCT last_day(oper_date) FROM ft_posting_f WHERE oper_date IS NOT NULL"
)

_BUCKET_SUMS = f"""
    sum(if(domestic, {{0}}, 0))::{MONEY} AS {{0}}_rub,
    sum(if(NOT domestic, {{0}}, 0))::{MONEY} AS {{0}}_val
"""
_CLOSING_BALANCE = f"""
    (coalesce(balance_in_{{0}}, 0)
     + debit_sign * (coalesce(turn_deb_{{0}}, 0) - coalesce(turn_cre_{{0}}, 0)))::{MONEY}
    AS balance_out_{{0}}
"""


def report(
    dates_query: str = MID_JANUARY_QUERY,
    rules: Rules = STANDARD,
    postings: str = "ft_posting_f",
    line: str = REPORT_LINE_SQL,
) -> str:
    """Build a subquery for the twelve measures per ``line`` and date, using fan-out joins."""
    turnover_query = f"""
        SELECT account_rk, last_day(on_date) AS to_date,
               sum(debet_amount_rub) AS turn_deb, sum(credit_amount_rub) AS turn_cre
        FROM {turnover(rules, postings)}
        GROUP BY account_rk, to_date {"" if rules.opening_once else ", on_date"}
    """
    return f"""(
        WITH periods AS (
            SELECT day, date_trunc('month', day)::DATE AS from_date, last_day(day) AS to_date
            FROM ({dates_query}) dates(day)
        ), combinations AS (
            SELECT p.from_date, p.to_date, a.account_rk, chapter, turn_deb, turn_cre,
                   chart.ledger_account::VARCHAR AS ledger_account, char_type AS characteristic,
                   currency_code IN {DOMESTIC_CODES} AS domestic,
                   balance_out * if(domestic OR reduced_cource IS NULL, 1, reduced_cource)
                       ::DECIMAL(14, 8) AS balance_in
            FROM periods p
            JOIN md_account_d a ON {valid("a", "day")}
            JOIN md_currency_d c ON c.currency_rk = a.currency_rk AND {valid("c", "day")}
            JOIN md_ledger_account_s chart ON chart.ledger_account::VARCHAR = account_number[:5]
                 AND day BETWEEN start_date AND end_date
            LEFT JOIN md_exchange_rate_d r ON r.currency_rk = a.currency_rk AND {valid("r", "day")}
            LEFT JOIN ft_balance_f b ON b.account_rk = a.account_rk AND b.on_date = p.from_date - 1
            LEFT JOIN ({turnover_query}) m ON m.account_rk = a.account_rk AND m.to_date = p.to_date
        ), sums AS (
            SELECT from_date, to_date, {line}, count(*) AS combinations,
                   CASE characteristic WHEN 'A' THEN 1 WHEN 'P' THEN -1 END AS debit_sign,
                   {format_columns(_BUCKET_SUMS, ["balance_in", "turn_deb", "turn_cre"])},
                   sum(balance_in)::{MONEY} AS balance_in_total,
                   coalesce(sum(turn_deb), 0)::{MONEY} AS turn_deb_total,
                   coalesce(sum(turn_cre), 0)::{MONEY} AS turn_cre_total
            FROM combinations GROUP BY from_date, to_date, {line}
        )
        SELECT *, {format_columns(_CLOSING_BALANCE, ["rub", "val"])},
               coalesce(balance_out_rub + balance_out_val, 0)::{MONEY} AS balance_out_total
        FROM sums
    )"""


def stored_report_sql(dates_query: str) -> str:
    """Build a report query for the dates in ``dates_query``, using the report table's schema."""
    measures = format_columns(f"{{0}}, NULL::{MONEY} AS r_{{0}}", MEASURES)
    return f"SELECT from_date, to_date, {REPORT_LINE_SQL}, {measures} FROM {report(dates_query)}"


def _difference_sql(left: str, right: str) -> str:
    return f"(coalesce({left}, 0) - coalesce({right}, 0))::{MONEY}"


def _restatement_sql(filed_report: str, current_report: str) -> str:
    return f"""
        SELECT {format_columns("coalesce(c.{0}, f.{0}) AS {0}", REPORT_LINE_KEYS)},
               f.balance_out_total AS filed_closing,
               {_difference_sql("c.balance_in_total", "f.balance_in_total")} AS opening_change,
               {_difference_sql("c.turn_deb_total", "f.turn_deb_total")} AS debit_change,
               {_difference_sql("c.turn_cre_total", "f.turn_cre_total")} AS credit_change,
               {_difference_sql("c.balance_out_total", "f.balance_out_total")} AS closing_change
        FROM {current_report} c FULL JOIN {filed_report} f ON {null_safe_equals_sql("c", "f", REPORT_LINE_KEYS)}
        WHERE opening_change <> 0 OR debit_change <> 0 OR credit_change <> 0 OR closing_change <> 0
    """


TRIAL_BALANCE = stored_report_sql(MID_JANUARY_QUERY)

TRIAL_BALANCE_ALL_MONTHS = stored_report_sql(MONTH_ENDS_QUERY)

MONTH_CLOSE_RUN = f"""
    SELECT unnest(['dm_f101_round_f', 'dm_f101_round_f_v2']) AS table_name, count(*) AS row_count,
           coalesce(sum(balance_in_total), 0)::{MONEY} AS opening_rub,
           coalesce(sum(turn_deb_total), 0)::{MONEY} AS debit_rub,
           coalesce(sum(turn_cre_total), 0)::{MONEY} AS credit_rub,
           coalesce(sum(balance_out_total), 0)::{MONEY} AS closing_rub
    FROM {report()}
    UNION ALL
    SELECT 'dm_account_turnover_f', count(*), NULL, coalesce(sum(debet_amount_rub), 0)::{MONEY},
           coalesce(sum(credit_amount_rub), 0)::{MONEY}, NULL
    FROM ({ACCOUNT_TURNOVER_RANGE})
"""

TRIAL_BALANCE_CORRECTED = f"""
    SELECT {format_columns("c.{}", ["from_date", "to_date", *REPORT_LINE_KEYS, *MEASURES])},
           {_difference_sql("c.balance_out_total", "s.balance_out_total")} AS closing_difference
    FROM {report(rules=CORRECTED)} c JOIN {report()} s ON {null_safe_equals_sql("c", "s", REPORT_LINE_KEYS)}
"""

TRIAL_BALANCE_BY_ACCOUNT = f"""
    SELECT account_rk, {REPORT_LINE_SQL}, combinations, coalesce(days, 0)::INT AS turnover_days,
           {format_columns("{}", MEASURES)}
    FROM {report(line=f"account_rk, {REPORT_LINE_SQL}")}
    LEFT JOIN (SELECT account_rk, count(*) AS days FROM ({ACCOUNT_TURNOVER_RANGE}) GROUP BY 1)
    USING (account_rk)
"""

_TOTALS = "count(*) AS report_lines, " + format_columns(
    f"coalesce(sum({{0}}), 0)::{MONEY} AS {{0}}", MEASURES
)

TRIAL_BALANCE_ROLLUP = f"""
    WITH lines AS {report()}
    SELECT 'group' AS total_level, chapter, characteristic, ledger_account[:3] AS account_group,
           {_TOTALS} FROM lines GROUP BY 2, 3, 4
    UNION ALL SELECT 'characteristic', chapter, characteristic, NULL, {_TOTALS}
              FROM lines GROUP BY 2, 3
    UNION ALL SELECT 'chapter', chapter, NULL, NULL, {_TOTALS} FROM lines GROUP BY 2
    UNION ALL SELECT 'all', NULL, NULL, NULL, {_TOTALS} FROM lines
"""

_CARRY_OVER = f"""
    c.balance_out_{{0}} AS closing_{{0}}, o.balance_in_{{0}} AS opening_{{0}},
    {_difference_sql("o.balance_in_{0}", "c.balance_out_{0}")} AS difference_{{0}}
"""

TRIAL_BALANCE_CONTINUITY = f"""
    SELECT {format_columns("coalesce(c.{0}, o.{0}) AS {0}", REPORT_LINE_KEYS)},
           CASE WHEN o.from_date IS NULL THEN 'closing'
                WHEN c.from_date IS NULL THEN 'opening' ELSE 'both' END AS found_in,
           {format_columns(_CARRY_OVER, ["rub", "val"])}
    FROM {report("SELECT DATE '2018-01-31'", CORRECTED)} c
    FULL JOIN {report("SELECT DATE '2018-02-01'", CORRECTED)} o ON {null_safe_equals_sql("c", "o", REPORT_LINE_KEYS)}
"""

TRIAL_BALANCE_RESTATEMENT = _restatement_sql(
    report(postings=ON_TIME_POSTINGS), report()
)

TRIAL_BALANCE_RECLASSIFICATION = (
    f"WITH merged AS ({MERGED_ACCOUNTS})"
    + _restatement_sql(
        report(), f"(WITH md_account_d AS (FROM merged) FROM {report()})"
    )
)

OPENING_BALANCES = (
    f"SELECT {REPORT_LINE_SQL}, {format_columns('{}', MEASURES[:3])} FROM {report()}"
)

PERIOD_TURNOVER = (
    f"SELECT {REPORT_LINE_SQL}, {format_columns('{}', MEASURES[3:9])} FROM {report()}"
)

CLOSING_BALANCES = (
    f"SELECT {REPORT_LINE_SQL}, {format_columns('{}', MEASURES[9:])} FROM {report()}"
)
