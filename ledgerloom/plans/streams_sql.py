"""DuckDB SQL for the final output of the plans in ``streams``, after all input is processed."""

from ledgerloom.plans.audit_sql import LOADS
from ledgerloom.plans.branch_reports_sql import COLUMNS, PARSED_FILES
from ledgerloom.plans.reports_sql import MONTH_ENDS_QUERY, stored_report_sql
from ledgerloom.plans.shared_sql import (
    COMPLETE_POSTINGS,
    DISTINCT_POSTINGS,
    MIN_MAX_AGGREGATES,
    MERGED_ACCOUNTS,
    MONEY,
    account_attribute_sql,
    legs,
    valid,
)
from ledgerloom.plans.storage_sql import BALANCE_SNAPSHOT_UPSERT
from ledgerloom.plans.turnover_sql import turnover

_QUARTER_END = "DATE '2018-02-28'"

STREAM_ACCOUNT_TURNOVER = f"SELECT * FROM {turnover()}"

TRIAL_BALANCE_REFRESH = stored_report_sql(
    f"SELECT if(last = '2018-01-31', DATE '2018-01-15', last) FROM ({MONTH_ENDS_QUERY}) ends(last)"
)

TRIAL_BALANCE_SOURCE_CHANGES = f"""
    WITH merged AS ({MERGED_ACCOUNTS}), fixed AS ({BALANCE_SNAPSHOT_UPSERT})
    FROM ({TRIAL_BALANCE_REFRESH}) WHERE from_date < '2018-01-01'
    UNION ALL
    FROM (
        WITH md_account_d AS (FROM merged), ft_balance_f AS (FROM fixed)
        FROM ({TRIAL_BALANCE_REFRESH}) WHERE from_date >= '2018-01-01'
    )
"""

STREAM_POSTING_INGEST = f"""
    SELECT *, CASE WHEN oper_date IS NULL THEN 'no_date'
                   WHEN (credit_account_rk = debet_account_rk) IS NULL THEN 'no_account'
                   WHEN (credit_amount = debet_amount) IS NULL THEN 'no_amount'
                   ELSE 'accepted' END AS status,
           (entered_at::DATE - oper_date::DATE)::INT AS days_late
    FROM {DISTINCT_POSTINGS}
"""

STREAM_REPORT_FILE_IMPORT = f"""
    {PARSED_FILES} SELECT file_name, file_id, line_no, {COLUMNS} FROM accepted WHERE is_last
"""

STREAM_ACCOUNT_UPSERT = f"""
    WITH deciding AS (
        SELECT DISTINCT ON (account_rk) * FROM stg_account_changes
        WHERE account_rk IS NOT NULL AND effective_date IS NOT NULL AND change_type IN ('U', 'C')
        ORDER BY effective_date DESC, change_id DESC
    )
    SELECT account_rk, account_number, char_type, currency_rk, change_id
    FROM deciding WHERE change_type = 'U'
    UNION
    SELECT account_rk, {account_attribute_sql("account_number", "a.account_rk", _QUARTER_END)},
           {account_attribute_sql("char_type", "a.account_rk", _QUARTER_END)},
           {account_attribute_sql("currency_rk", "a.account_rk", _QUARTER_END)}, NULL
    FROM md_account_d a ANTI JOIN deciding USING (account_rk)
    WHERE account_rk IS NOT NULL AND {valid("a", _QUARTER_END)}
"""

STREAM_POSTING_MIN_MAX = f"""
    SELECT oper_date::DATE AS transaction_date, {MIN_MAX_AGGREGATES}, count(*) AS posting_rows
    FROM ft_posting_f WHERE oper_date IS NOT NULL GROUP BY 1
"""

STREAM_INTRADAY_POSITION = f"""
    WITH positions AS (
        SELECT *, (sum(if(side = 'credit', 1, -1) * coalesce(amount, 0))
                       OVER (PARTITION BY account_rk, on_date ORDER BY oper_date))::{MONEY} AS net
        FROM {legs(DISTINCT_POSTINGS)} WHERE account_rk IS NOT NULL AND oper_date IS NOT NULL
    )
    SELECT account_rk, on_date, min(net) AS lowest_position,
           first(oper_date ORDER BY net, oper_date) AS lowest_at, max(net) AS highest_position,
           last(net ORDER BY oper_date) AS closing_position
    FROM positions GROUP BY account_rk, on_date
"""

STREAM_DEBIT_VELOCITY = f"""
    SELECT debet_account_rk AS account_rk, window_start, count(*) AS postings,
           coalesce(sum(debet_amount), 0)::{MONEY} AS debet_amount
    FROM (
        SELECT *, time_bucket(INTERVAL 15 MINUTE, oper_date) - to_minutes(unnest([0, 15, 30, 45]))
                      AS window_start
        FROM {DISTINCT_POSTINGS} WHERE oper_date IS NOT NULL AND debet_account_rk IS NOT NULL
    ) GROUP BY 1, 2 HAVING count(*) >= 4
"""

STREAM_REVERSAL_PAIRS = f"""
    WITH p AS (FROM {COMPLETE_POSTINGS} WHERE debet_account_rk <> credit_account_rk)
    SELECT o.posting_id AS original_id, r.posting_id AS reversal_id,
           epoch_us(r.oper_date) - epoch_us(o.oper_date) AS delay_micros
    FROM p o JOIN p r
      ON r.credit_account_rk = o.debet_account_rk AND r.credit_amount = o.debet_amount
     AND r.debet_account_rk = o.credit_account_rk AND r.debet_amount = o.credit_amount
    WHERE r.oper_date > o.oper_date AND r.oper_date <= o.oper_date + INTERVAL 168 HOUR
"""

STREAM_UNFINISHED_LOADS = f"""
    SELECT record_id, pid, started_at, if(end_message IS NULL, 'no_end', 'slow') AS alert
    FROM {LOADS}
    WHERE started_at + INTERVAL 300 SECOND
          < if(end_message IS NULL, (SELECT max(date_time) FROM lg_messages), ended_at)
"""
