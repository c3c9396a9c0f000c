"""DuckDB SQL for the plans in ``controls``.

One-to-one reversal matching is omitted because it has no plain SQL equivalent.
"""

from ledgerloom.plans.shared_sql import (
    COMPLETE_POSTINGS,
    DISTINCT_POSTINGS,
    MONEY,
    account_attribute_sql,
    legs,
    rate_or_default_sql,
    valid,
)
from ledgerloom.schemas import LEDGER_TABLES

_VALUED_LEGS = f"""(
    SELECT *, (amount * {rate_or_default_sql("currency", "on_date")})::{MONEY} AS roubles
    FROM (SELECT *, {account_attribute_sql("currency_rk", "l.account_rk", "l.on_date")} AS currency
          FROM {legs(DISTINCT_POSTINGS)} l)
)"""

_ACCOUNT_JOIN_CONDITION = "a.account_rk = l.account_rk"
_VALID_VERSION_CONDITION = f"{_ACCOUNT_JOIN_CONDITION} AND {valid('a', 'l.on_date')}"
_ELIGIBLE_VERSION_CONDITION = (
    f"{_VALID_VERSION_CONDITION} AND last_day(a.data_actual_date) = last_day(l.on_date)"
)

DROPPED_LEGS_AUDIT = f"""
    FROM (
        SELECT posting_id, side, on_date, account_rk, amount,
               CASE WHEN on_date IS NULL THEN 'no_date'
                    WHEN account_rk IS NULL THEN 'no_account'
                    WHEN NOT EXISTS (FROM md_account_d a WHERE {_ACCOUNT_JOIN_CONDITION}) THEN 'unknown_account'
                    WHEN NOT EXISTS (FROM md_account_d a WHERE {_VALID_VERSION_CONDITION}) THEN 'no_valid_version'
                    WHEN NOT EXISTS (FROM md_account_d a WHERE {_ELIGIBLE_VERSION_CONDITION}) THEN 'old_version'
                    WHEN amount IS NULL THEN 'no_amount'
                    WHEN side = 'debit' AND NOT EXISTS (
                        FROM md_account_d a JOIN md_exchange_rate_d r USING (currency_rk)
                        WHERE {_ELIGIBLE_VERSION_CONDITION} AND {valid("r", "l.on_date")} AND reduced_cource <> 1
                    ) THEN 'debit_not_converted' END AS reason
        FROM {legs(DISTINCT_POSTINGS)} l
    ) WHERE reason IS NOT NULL
"""

UNREPORTED_ACCOUNTS = f"""
    WITH current_accounts AS (
        FROM md_account_d a WHERE {valid("a", "DATE '2018-01-15'")}
    ), in_chart AS (
        FROM current_accounts
        JOIN md_ledger_account_s ON ledger_account::VARCHAR = account_number[:5]
        WHERE DATE '2018-01-15' BETWEEN start_date AND end_date
    ), reported AS (
        SELECT account_rk FROM in_chart JOIN md_currency_d c USING (currency_rk)
        WHERE {valid("c", "DATE '2018-01-15'")}
    ), used AS (
        FROM (SELECT account_rk, max(balance_out) AS opening_balance FROM ft_balance_f
              WHERE on_date = '2017-12-31' GROUP BY 1)
        FULL JOIN (SELECT account_rk, count(*) AS legs FROM {legs(DISTINCT_POSTINGS)}
                   WHERE last_day(on_date) = '2018-01-31' GROUP BY 1) USING (account_rk)
    )
    SELECT account_rk,
           CASE WHEN account_rk IN (SELECT account_rk FROM in_chart) THEN 'no_currency'
                WHEN account_rk IN (SELECT account_rk FROM current_accounts) THEN 'no_ledger'
                WHEN account_rk IN (SELECT account_rk FROM md_account_d) THEN 'no_valid_version'
                ELSE 'unknown_account' END AS reason,
           opening_balance, coalesce(legs, 0) AS legs
    FROM used ANTI JOIN reported USING (account_rk) WHERE account_rk IS NOT NULL
"""

DOUBLE_ENTRY_CHECK = f"""
    SELECT posting_id, max(roubles) FILTER (side = 'credit') AS credit_rub,
           max(roubles) FILTER (side = 'debit') AS debit_rub,
           (coalesce(credit_rub, 0) - coalesce(debit_rub, 0))::{MONEY} AS difference,
           if(count(amount) < 2, 'missing_amount', 'unbalanced') AS finding
    FROM {_VALUED_LEGS} GROUP BY posting_id HAVING count(amount) < 2 OR abs(difference) > 1
"""

DOUBLE_KEYED_POSTINGS = f"""
    WITH gaps AS (
        SELECT *, (credit_account_rk, debet_account_rk, credit_amount, debet_amount) AS content,
               epoch_us(oper_date) - epoch_us(lag(oper_date) OVER w) AS gap_micros
        FROM {COMPLETE_POSTINGS}
        WINDOW w AS (PARTITION BY credit_account_rk, debet_account_rk, credit_amount, debet_amount
                     ORDER BY oper_date, posting_id)
    ), chains AS (
        SELECT *, count(*) FILTER (gap_micros > 60000000)
                      OVER (PARTITION BY content ORDER BY oper_date, posting_id) AS chain
        FROM gaps
    )
    SELECT posting_id, first(posting_id) OVER w AS first_posting_id,
           (row_number() OVER w - 1)::INT AS copy_no, gap_micros
    FROM chains WINDOW w AS (PARTITION BY content, chain ORDER BY oper_date, posting_id)
    QUALIFY copy_no > 0
"""

CIRCULAR_TRANSFERS = f"""
    WITH p AS (FROM {COMPLETE_POSTINGS} WHERE debet_account_rk <> credit_account_rk)
    SELECT a.posting_id AS first_id, b.posting_id AS second_id, c.posting_id AS third_id,
           a.debet_account_rk AS account_rk, a.debet_amount AS amount_sent,
           c.credit_amount AS amount_returned
    FROM p a
    JOIN p b ON b.debet_account_rk = a.credit_account_rk AND b.debet_amount = a.credit_amount
    JOIN p c ON c.debet_account_rk = b.credit_account_rk AND c.debet_amount = b.credit_amount
    WHERE c.credit_account_rk = a.debet_account_rk AND a.oper_date < b.oper_date
      AND b.oper_date < c.oper_date AND c.oper_date <= a.oper_date + INTERVAL 72 HOUR
"""

UNUSUAL_DEBIT_AMOUNTS = f"""
    WITH debits AS (
        SELECT posting_id, debet_account_rk AS account_rk, debet_amount
        FROM {DISTINCT_POSTINGS} WHERE debet_amount > 0
    ), usual AS (
        SELECT account_rk, list_sort(list(debet_amount))[(count(*) + 1) // 2] AS median_amount
        FROM debits GROUP BY 1 HAVING count(*) >= 10
    ), spreads AS (
        SELECT account_rk, median_amount,
               list_sort(list(abs(debet_amount - median_amount)))[(count(*) + 1) // 2]::{MONEY}
                   AS median_deviation
        FROM debits JOIN usual USING (account_rk) GROUP BY 1, 2
    )
    SELECT * FROM debits JOIN spreads USING (account_rk)
    WHERE debet_amount > median_amount + 10 * median_deviation
"""

MONETARY_UNIT_SAMPLE = f"""
    WITH running AS (
        SELECT posting_id, abs(coalesce(roubles, 0)) AS value_rub,
               (sum(value_rub) OVER (ORDER BY posting_id))::DECIMAL(28, 8) AS running_rub
        FROM {_VALUED_LEGS} WHERE side = 'credit'
    )
    SELECT *, floor(running_rub)::BIGINT // 1000000
              - floor(running_rub - value_rub)::BIGINT // 1000000 AS hits
    FROM running WHERE hits > 0
"""

VERSION_INTERVAL_AUDIT = """
    WITH versions(table_name, version_key, from_date, to_date) AS (
        SELECT 'md_account_d', account_rk, COLUMNS('data_actual') FROM md_account_d
        UNION ALL SELECT 'md_currency_d', currency_rk, COLUMNS('data_actual') FROM md_currency_d
        UNION ALL
        SELECT 'md_exchange_rate_d', currency_rk, COLUMNS('data_actual') FROM md_exchange_rate_d
        UNION ALL
        SELECT 'md_ledger_account_s', ledger_account, start_date, end_date FROM md_ledger_account_s
    ), usable AS (
        FROM versions WHERE version_key IS NOT NULL AND from_date <= to_date
    ), stretches AS (
        SELECT *, lead(day) OVER (PARTITION BY table_name, version_key ORDER BY day) - 1 AS last
        FROM (SELECT DISTINCT table_name, version_key, unnest([from_date, to_date + 1]) AS day
              FROM usable)
        QUALIFY last IS NOT NULL
    ), covered AS (
        SELECT table_name, version_key, day, last,
               least(count(*) FILTER (day BETWEEN from_date AND to_date), 2) AS cover
        FROM stretches JOIN usable USING (table_name, version_key) GROUP BY ALL
    ), runs AS (
        SELECT *, row_number() OVER (PARTITION BY table_name, version_key ORDER BY day)
                - row_number() OVER (PARTITION BY table_name, version_key, cover ORDER BY day)
                  AS run
        FROM covered
    )
    SELECT table_name, version_key, if(cover = 0, 'gap', 'overlap') AS finding,
           min(day) AS from_date, max(last) AS to_date
    FROM runs WHERE cover <> 1 GROUP BY table_name, version_key, cover, run
    UNION ALL
    SELECT table_name, version_key, 'invalid', from_date, to_date
    FROM (FROM versions EXCEPT FROM usable)
"""

SOURCE_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           (SELECT coalesce(max(n), 0)
            FROM (SELECT count({column}) n FROM {table} GROUP BY {column}))
               AS top_value_rows
    FROM {table}
    """ for table, schema in LEDGER_TABLES.items() for column in schema.names)
