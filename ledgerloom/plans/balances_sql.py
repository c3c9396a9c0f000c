"""DuckDB SQL for the plans in ``balances``."""

from ledgerloom.plans.shared_sql import (
    DISTINCT_POSTINGS,
    MONEY,
    RATE_CALENDAR,
    account_attribute_sql,
    legs,
    rate_or_default_sql,
    valid,
)
from ledgerloom.plans.turnover_sql import turnover
from ledgerloom.rules import CORRECTED

_LEGS = f"""(
    SELECT * REPLACE (coalesce(amount, 0) AS amount),
           if(side = 'debit', 1, -1) * coalesce(amount, 0) AS net_debit
    FROM {legs(DISTINCT_POSTINGS)}
)"""

_TYPED_ACCOUNTS = """(
    SELECT account_rk, min(char_type) AS char_type, if(min(char_type) = 'A', 1, -1) AS debit_sign
    FROM md_account_d WHERE account_rk IS NOT NULL GROUP BY account_rk
    HAVING count(*) IN (count(*) FILTER (char_type = 'A'), count(*) FILTER (char_type = 'P'))
)"""

_LEDGER_TURNOVER = f"""(
    SELECT *, left({account_attribute_sql("account_number", "t.account_rk", "t.on_date")}, 5)
                  AS ledger_account
    FROM {turnover(CORRECTED)} t
)"""


def _opening_balances_sql(snapshot_date: str) -> str:
    return f"""(
        SELECT *, (SELECT coalesce(max(balance_out), 0) FROM ft_balance_f b
                   WHERE b.account_rk = t.account_rk AND on_date = '{snapshot_date}') AS opening
        FROM {_TYPED_ACCOUNTS} t
    )"""


def _mean_over_31_days_sql(amount: str) -> str:
    thousandths = f"trunc(abs({amount}) * 1000)::HUGEINT"
    return f"(sign({amount}) * (({thousandths} + 155) // 310))::BIGINT * 0.01"


ACCOUNT_DAILY_BALANCES = f"""
    WITH days AS (
        SELECT account_rk, on_date, char_type, debit_sign, opening,
               coalesce(sum(amount) FILTER (side = 'debit'), 0)::{MONEY} AS debet_amount,
               coalesce(sum(amount) FILTER (side = 'credit'), 0)::{MONEY} AS credit_amount,
               debit_sign * (debet_amount - credit_amount) AS change
        FROM (SELECT *, DATE '2018-01-01' + unnest(range(31))::INT AS on_date
              FROM {_opening_balances_sql("2017-12-31")})
        LEFT JOIN {_LEGS} USING (account_rk, on_date)
        GROUP BY account_rk, on_date, char_type, debit_sign, opening
    )
    SELECT on_date, account_rk, char_type,
           (opening + sum(change) OVER so_far - change)::{MONEY} AS balance_in,
           debet_amount, credit_amount, (opening + sum(change) OVER so_far)::{MONEY} AS balance_out
    FROM days WINDOW so_far AS (PARTITION BY account_rk ORDER BY on_date)
"""

_BALANCES_WITH_CURRENCY = f"""(
    SELECT *, {account_attribute_sql("currency_rk", "d.account_rk", "d.on_date")} AS currency_rk
    FROM ({ACCOUNT_DAILY_BALANCES}) d
)"""

ACCOUNT_STATEMENT = f"""
    SELECT account_rk, row_number() OVER so_far AS line_no, posting_id, oper_date, side,
           other_account_rk, amount,
           (opening + sum(debit_sign * net_debit) OVER so_far)::{MONEY} AS balance_after
    FROM {_LEGS} JOIN {_opening_balances_sql("2017-11-30")} USING (account_rk) WHERE on_date >= '2017-12-01'
    WINDOW so_far AS (PARTITION BY account_rk ORDER BY oper_date, posting_id, side)
"""

AVERAGE_DAILY_BALANCES = f"""
    SELECT account_rk, ({_mean_over_31_days_sql("sum(balance_out)")})::DECIMAL(17, 2) AS average_balance,
           ({_mean_over_31_days_sql("sum(balance_out * rate)")})::DECIMAL(19, 2) AS average_balance_rub,
           min(balance_out) AS min_balance,
           first(on_date ORDER BY balance_out, on_date) AS min_date,
           max(balance_out) AS max_balance
    FROM (SELECT *, {rate_or_default_sql("b.currency_rk", "b.on_date")} AS rate
          FROM {_BALANCES_WITH_CURRENCY} b)
    GROUP BY account_rk
"""

BALANCE_RECONCILIATION = f"""
    WITH snapshots AS (
        SELECT account_rk, on_date, max(balance_out) AS stated,
               lag(on_date) OVER earlier AS previous_date, lag(stated) OVER earlier AS previous
        FROM ft_balance_f WHERE on_date IS NOT NULL AND balance_out IS NOT NULL
        GROUP BY account_rk, on_date WINDOW earlier AS (PARTITION BY account_rk ORDER BY on_date)
    )
    SELECT s.account_rk, s.on_date, previous_date, count(side) AS legs,
           (previous + coalesce(sum(debit_sign * net_debit), 0))::{MONEY} AS expected_balance,
           stated AS balance_out, (stated - expected_balance)::{MONEY} AS difference
    FROM snapshots s JOIN {_TYPED_ACCOUNTS} t ON t.account_rk = s.account_rk
    LEFT JOIN {_LEGS} l
           ON l.account_rk = s.account_rk AND l.on_date > previous_date AND l.on_date <= s.on_date
    GROUP BY s.account_rk, s.on_date, previous_date, previous, stated HAVING difference <> 0
"""

NEGATIVE_BALANCE_SPELLS = f"""
    SELECT account_rk, min(on_date) AS from_date, max(on_date) AS to_date,
           count(*)::INT AS spell_days, min(balance_out) AS lowest_balance,
           first(on_date ORDER BY balance_out, on_date) AS lowest_date,
           to_date = '2018-01-31' AS still_open
    FROM (SELECT *, day(on_date) - row_number()
                        OVER (PARTITION BY account_rk ORDER BY on_date) spell
          FROM ({ACCOUNT_DAILY_BALANCES}) WHERE balance_out < 0)
    GROUP BY account_rk, spell
"""

OPEN_DEBIT_AGEING = f"""
    WITH own AS (
        FROM {_LEGS} JOIN {_opening_balances_sql("2017-11-30")} USING (account_rk)
        WHERE char_type = 'A' AND on_date BETWEEN '2017-12-01' AND '2018-02-28'
    ), covers AS (
        SELECT account_rk,
               greatest(sum(if(side = 'credit', amount, -least(amount, 0))) - opening, 0) AS cover
        FROM own GROUP BY account_rk, opening
    )
    SELECT posting_id, account_rk, amount,
           least(amount, sum(amount) OVER so_far - cover)::{MONEY} AS open_amount,
           (DATE '2018-02-28' - on_date)::INT AS age_days
    FROM own JOIN covers USING (account_rk) WHERE side = 'debit' AND amount > 0
    WINDOW so_far AS (PARTITION BY account_rk ORDER BY oper_date, posting_id)
    QUALIFY open_amount > 0
"""

DORMANT_ACCOUNTS = f"""
    SELECT account_rk, max(on_date) AS last_active_date,
           (DATE '2018-02-28' - last_active_date)::INT AS idle_days,
           (SELECT balance_out FROM ft_balance_f b
            WHERE b.account_rk = a.account_rk AND b.on_date <= '2018-02-28'
              AND balance_out IS NOT NULL
            ORDER BY b.on_date DESC, balance_out DESC LIMIT 1) AS last_balance
    FROM md_account_d a LEFT JOIN (FROM {legs()} WHERE on_date <= '2018-02-28') USING (account_rk)
    WHERE account_rk IS NOT NULL AND {valid("a", "DATE '2018-02-28'")}
    GROUP BY a.account_rk HAVING count(*) FILTER (on_date >= '2018-01-30') = 0
"""

EXCHANGE_RATE_CALENDAR = RATE_CALENDAR

CURRENCY_POSITION_REVALUATION = f"""
    WITH calendar AS ({EXCHANGE_RATE_CALENDAR}), positions AS (
        SELECT on_date, currency_rk,
               sum(if(char_type = 'A', balance_out, -balance_out))::{MONEY} AS net_position,
               sum(if(char_type = 'A', balance_in, -balance_in))::{MONEY} AS overnight
        FROM {_BALANCES_WITH_CURRENCY} WHERE currency_rk IS NOT NULL GROUP BY ALL
    )
    SELECT p.on_date, p.currency_rk, net_position, c.rate,
           coalesce(net_position * c.rate, net_position)::{MONEY} AS position_rub,
           coalesce(overnight * (c.rate - y.rate), 0)::{MONEY} AS revaluation_rub
    FROM positions p
    LEFT JOIN calendar c ON c.currency_rk = p.currency_rk AND c.on_date = p.on_date
    LEFT JOIN calendar y ON y.currency_rk = p.currency_rk AND y.on_date = p.on_date - 1
"""

LEDGER_CORRESPONDENCE_MATRIX = f"""
    WITH described AS (
        SELECT oper_date::DATE AS day, credit_amount,
               {account_attribute_sql("account_number", "debet_account_rk", "oper_date::DATE")} AS debited,
               {account_attribute_sql("account_number", "credit_account_rk", "oper_date::DATE")}
                   AS credited,
               {account_attribute_sql("currency_rk", "credit_account_rk", "oper_date::DATE")} AS currency
        FROM {DISTINCT_POSTINGS} WHERE oper_date IS NOT NULL
    )
    SELECT date_trunc('month', day)::DATE AS from_date,
           debited[:5] AS debit_ledger, credited[:5] AS credit_ledger, count(*) AS postings,
           coalesce(sum(credit_amount * {rate_or_default_sql("currency", "day")}), 0)::{MONEY} AS amount_rub
    FROM described GROUP BY 1, 2, 3
"""

LEDGER_DAILY_TURNOVER = f"""
    WITH own AS (
        FROM {_LEDGER_TURNOVER}
        WHERE ledger_account IS NOT NULL AND on_date BETWEEN '2017-12-01' AND '2018-02-28'
    ), days AS (
        SELECT ledger_account, DATE '2017-12-01' + unnest(range(90))::INT AS on_date
        FROM (SELECT DISTINCT ledger_account FROM own)
    )
    SELECT ledger_account, on_date, count(account_rk) AS active_accounts,
           coalesce(sum(debet_amount_rub), 0)::{MONEY} AS debit_rub,
           coalesce(sum(credit_amount_rub), 0)::{MONEY} AS credit_rub,
           (sum(debit_rub) OVER so_far)::{MONEY} AS debit_rub_mtd,
           (sum(credit_rub) OVER so_far)::{MONEY} AS credit_rub_mtd
    FROM days LEFT JOIN own USING (ledger_account, on_date) GROUP BY ledger_account, on_date
    WINDOW so_far AS (PARTITION BY ledger_account, last_day(on_date) ORDER BY on_date)
"""

TOP_ACCOUNTS_BY_LEDGER = f"""
    WITH accounts AS (
        SELECT date_trunc('month', on_date)::DATE AS from_date, ledger_account, account_rk,
               sum(coalesce(credit_amount_rub, 0) + coalesce(debet_amount_rub, 0))::{MONEY}
                   AS turnover_rub
        FROM {_LEDGER_TURNOVER} WHERE ledger_account IS NOT NULL GROUP BY ALL
    )
    SELECT from_date, ledger_account,
           (row_number() OVER (ledger ORDER BY turnover_rub DESC, account_rk))::INT AS place,
           account_rk, turnover_rub,
           turnover_rub::DOUBLE / nullif(sum(turnover_rub) OVER ledger, 0)::DOUBLE AS turnover_share
    FROM accounts WINDOW ledger AS (PARTITION BY from_date, ledger_account) QUALIFY place <= 10
"""
