"""DuckDB SQL for the plans in ``network``.

Community detection is omitted because it has no single expected result.
"""

from ledgerloom.plans.shared_sql import DISTINCT_POSTINGS

ACCOUNT_GROUPS = """
    WITH RECURSIVE links(here, there) AS (
        SELECT debet_account_rk, credit_account_rk FROM ft_posting_f
        WHERE debet_account_rk <> credit_account_rk
        INTERSECT SELECT credit_account_rk, debet_account_rk FROM ft_posting_f
    ), reach(origin, account_rk) AS (
        SELECT here, here FROM links
        UNION SELECT origin, there FROM reach JOIN links ON here = account_rk WHERE origin < there
    )
    SELECT account_rk, min(origin) AS group_rk, count(*) OVER (PARTITION BY group_rk) AS group_size
    FROM reach GROUP BY account_rk
"""

ACCOUNT_FLOW_RANK = f"""
    WITH RECURSIVE edges AS (
        SELECT debet_account_rk AS account_rk, credit_account_rk AS payee,
               count(*) OVER (PARTITION BY debet_account_rk) AS sent
        FROM {DISTINCT_POSTINGS} WHERE debet_account_rk <> credit_account_rk
    ), accounts AS (
        SELECT account_rk, count(*) OVER () AS n
        FROM (SELECT account_rk FROM edges UNION SELECT payee FROM edges)
    ), scores(iteration, account_rk, score) AS (
        SELECT 0, account_rk, 1 / n FROM accounts
        UNION ALL
        SELECT iteration + 1, account_rk,
               0.15 / n + 0.85 * (coalesce(received, 0) + (
                   SELECT coalesce(sum(score), 0) FROM scores ANTI JOIN edges USING (account_rk)
               ) / n)
        FROM scores JOIN accounts USING (account_rk)
        LEFT JOIN (SELECT payee, sum(score / sent) AS received
                   FROM scores JOIN edges USING (account_rk) GROUP BY payee) ON payee = account_rk
        WHERE iteration < 20
    )
    SELECT account_rk, score FROM scores WHERE iteration = 20
"""

FUNDS_TRACE = f"""
    WITH RECURSIVE usable AS (
        FROM {DISTINCT_POSTINGS} WHERE oper_date IS NOT NULL AND credit_account_rk IS NOT NULL
    ), arrivals(account_rk, arrived_at, hops) AS (
        (SELECT credit_account_rk, oper_date, 1 FROM usable
         WHERE oper_date::DATE = '2018-01-16' AND credit_amount IS NOT NULL
         ORDER BY credit_amount DESC, posting_id LIMIT 10)
        UNION ALL
        SELECT credit_account_rk, min(oper_date), hops + 1
        FROM arrivals JOIN usable ON debet_account_rk = account_rk AND oper_date > arrived_at
        GROUP BY credit_account_rk, hops
    )
    SELECT account_rk, min(arrived_at) AS reached_at, min(hops) AS hops FROM arrivals GROUP BY 1
"""
