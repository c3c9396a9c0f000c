"""DuckDB SQL for the plans in ``columns``, except the one that depends on the current time."""

from ledgerloom.plans.shared_sql import MONEY, date_text
from ledgerloom.plans.turnover_sql import journal_sql
from ledgerloom.rules import CORRECTED

ACCOUNT_NUMBER_PARTS = """
    SELECT account_number, account_number[:5] AS ledger_account, account_number[6:] AS personal_part
    FROM md_account_d
"""

MESSAGE_LENGTHS = """
    SELECT request_id, length(message)::INT AS characters, characters > 4000 AS is_cut
    FROM lg_pending
"""

RELOAD_MESSAGES = """
    SELECT posting_id, 'delete on_date = ' || oper_date::DATE AS message FROM ft_posting_f
"""

POSTING_DAY_TEXTS = (
    "SELECT posting_id, strftime(oper_date, '%Y-%m-%d') day_text FROM ft_posting_f"
)

ACCOUNT_KEY_TEXTS = (
    "SELECT account_rk, account_rk::VARCHAR AS key_text FROM md_account_d"
)

POSTING_MONTH_STARTS = """
    SELECT posting_id, date_trunc('month', oper_date)::DATE AS from_date FROM ft_posting_f
"""

POSTING_MONTH_ENDS = (
    "SELECT posting_id, last_day(oper_date) AS to_date FROM ft_posting_f"
)

DAYS_AROUND_VERSIONS = """
    SELECT account_rk, data_actual_date - 1 AS day_before, data_actual_end_date + 1 AS day_after
    FROM md_account_d
"""

FIX_DATES = f"""
    SELECT fix_id, on_date AS date_text, {date_text("on_date")} AS fix_date FROM stg_balance_fixes
"""

AMOUNTS_OR_ZERO = """
    SELECT posting_id, coalesce(credit_amount, 0) AS credit_amount,
           coalesce(debet_amount, 0) AS debet_amount
    FROM ft_posting_f
"""

FIXES_WITHOUT_EMPTY_TEXT = """
    SELECT fix_id, nullif(on_date, '') AS on_date, nullif(balance_out, '') AS balance_out
    FROM stg_balance_fixes
"""

POSTING_COMPLETENESS = """
    SELECT posting_id, CASE WHEN oper_date IS NULL THEN 'no_date'
                            WHEN (credit_account_rk = debet_account_rk) IS NULL THEN 'no_account'
                            WHEN (credit_amount = debet_amount) IS NULL THEN 'no_amount'
                            ELSE 'accepted' END AS status
    FROM ft_posting_f
"""

CREDIT_ROWS = f"""
    SELECT credit_account_rk AS account_rk, credit_amount, NULL::{MONEY} AS debet_amount
    FROM ft_posting_f
"""

ROUNDING_PER_LEG = f"""
    SELECT posting_id, side, roubles::DECIMAL(38, 16) AS exact_rub, roubles::{MONEY} AS amount_rub,
           (amount_rub - roubles)::DECIMAL(17, 16) AS rounding
    FROM {journal_sql(CORRECTED)}
"""
