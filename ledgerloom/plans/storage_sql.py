"""DuckDB SQL for the plans in ``storage``."""

from ledgerloom.plans.reports_sql import (
    MID_JANUARY_QUERY,
    MONTH_ENDS_QUERY,
    stored_report_sql,
)
from ledgerloom.plans.shared_sql import (
    MERGED_ACCOUNTS,
    date_text,
    format_columns,
    parse_amount_sql,
    null_safe_equals_sql,
    valid,
)
from ledgerloom.plans.turnover_sql import (
    ACCOUNT_TURNOVER_DAILY,
    ACCOUNT_TURNOVER_RANGE,
    ON_TIME_POSTINGS,
    turnover,
)
from ledgerloom.rules import CORRECTED
from ledgerloom.schemas import ACCOUNT_ATTRIBUTES, LEDGER_TABLES

_STATE_COLUMNS = ("account_rk", *ACCOUNT_ATTRIBUTES)

_LATEST_FIXES = f"""(
    SELECT DISTINCT ON (on_date, account_rk) * FROM (
        SELECT fix_id, {date_text("f.on_date")} AS on_date, account_rk,
               {parse_amount_sql("f.balance_out")} AS balance_out
        FROM stg_balance_fixes f
    ) WHERE COLUMNS(*) IS NOT NULL ORDER BY fix_id DESC
)"""

ALL_POSTINGS = "SELECT * FROM ft_posting_f"

DESCRIBE_COLUMNS = f"""
    SELECT table_name || unnest(['', '_v2']) AS table_name, ordinal_position, column_name,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type
    FROM information_schema.columns WHERE table_name IN {tuple(LEDGER_TABLES)}
"""

CLONED_ACCOUNTS = "SELECT * FROM md_account_d"

PUBLISHED_TURNOVER = ACCOUNT_TURNOVER_DAILY

BALANCES_WITH_FIXES_APPENDED = f"""
    SELECT * FROM {_LATEST_FIXES} UNION ALL BY NAME SELECT * FROM ft_balance_f
"""

TURNOVER_WITH_ONE_DAY_CORRECTED = f"""
    SELECT * FROM ({ACCOUNT_TURNOVER_RANGE}) WHERE on_date <> '2018-01-15'
    UNION ALL SELECT * FROM {turnover(CORRECTED)} WHERE on_date = '2018-01-15'
"""

REPORTS_WITH_ONE_MONTH_REDATED = stored_report_sql(
    f"{MONTH_ENDS_QUERY} EXCEPT SELECT DATE '2018-01-31' UNION ALL {MID_JANUARY_QUERY}"
)

ACCOUNT_HISTORY_MERGE = MERGED_ACCOUNTS

ACCOUNT_HISTORY_COMPACTION = f"""
    WITH usable AS (
        FROM md_account_d
        WHERE account_rk IS NOT NULL AND data_actual_date <= data_actual_end_date
    ), starts AS (
        SELECT DISTINCT {format_columns("{}", _STATE_COLUMNS)}, data_actual_date AS start FROM usable v
        WHERE NOT EXISTS (
            FROM usable o WHERE {null_safe_equals_sql("o", "v", _STATE_COLUMNS)} AND {valid("o", "v.data_actual_date - 1")}
        )
    )
    SELECT {format_columns("{}", _STATE_COLUMNS)}, start AS data_actual_date,
           max(data_actual_end_date) AS data_actual_end_date, count(*) AS versions
    FROM (SELECT *, (SELECT max(start) FROM starts s
                     WHERE {null_safe_equals_sql("s", "v", _STATE_COLUMNS)} AND start <= v.data_actual_date) AS start
          FROM usable v)
    GROUP BY ALL
"""

BALANCE_SNAPSHOT_UPSERT = f"""
    WITH fixes AS {_LATEST_FIXES}
    SELECT on_date, account_rk, balance_out, fix_id,
           if(EXISTS (FROM ft_balance_f b
                      WHERE b.on_date = f.on_date AND b.account_rk = f.account_rk),
              'updated', 'inserted') AS row_status
    FROM fixes f
    UNION ALL
    SELECT *, NULL, 'kept' FROM ft_balance_f ANTI JOIN fixes USING (on_date, account_rk)
"""

REPORT_ONLY_REBUILD = f"""
    WITH known AS {ON_TIME_POSTINGS}, fixed AS ({BALANCE_SNAPSHOT_UPSERT})
    FROM (
        WITH ft_posting_f AS (FROM known)
        FROM ({stored_report_sql(MONTH_ENDS_QUERY)}) WHERE from_date <> '2018-01-01'
        UNION ALL (WITH ft_balance_f AS (FROM fixed) {stored_report_sql(MID_JANUARY_QUERY)})
    )
"""
