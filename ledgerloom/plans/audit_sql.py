"""DuckDB SQL for the plans in ``audit``."""

from ledgerloom.plans.branch_reports_sql import PARSED_FILES
from ledgerloom.plans.reports_sql import report
from ledgerloom.plans.shared_sql import date_text
from ledgerloom.plans.turnover_sql import turnover

LOG_CHUNK_MESSAGES = """
    SELECT request_id, (skipped // 4000 + 1)::INT AS piece_no,
           substr(message, skipped + 1, 4000) AS message
    FROM (SELECT *, unnest(range(0, length(message), 4000)) AS skipped FROM lg_pending)
"""

LOG_APPEND = f"""
    SELECT (SELECT coalesce(max(record_id), 0) FROM lg_messages)
               + row_number() OVER (ORDER BY request_id, piece_no) AS record_id,
           *, 1 AS message_type
    FROM ({LOG_CHUNK_MESSAGES})
"""

LOAD_AUDIT_TRAIL = f"""
    WITH loads AS (
        SELECT range AS earlier_loads, DATE '2018-01-01' + range::INT AS day, count(account_rk) AS n
        FROM range(31) LEFT JOIN {turnover()} ON on_date = DATE '2018-01-01' + range::INT
        GROUP BY range
        UNION ALL SELECT 31, DATE '2018-01-15', count(*) FROM {report()}
    )
    SELECT 4 * earlier_loads + unnest([1, 2, 3, 4]) AS record_id,
           unnest([format('[BEGIN] fill(i_OnDate => date ''{{}}'');', day),
                   format('delete on_date = {{}}', day),
                   'insert',
                   format('[END] inserted {{}} rows.', n)]) AS message,
           1 AS message_type
    FROM loads
"""

TRANSFER_AUDIT_TRAIL = f"""
    {PARSED_FILES}, plain AS (
        FROM verdicts JOIN f101_files USING (file_id) WHERE csv_dialect IS DISTINCT FROM 'quoted'
    ), events(file_id, step, message) AS (
        SELECT file_id, 1, 'Starting import operation' FROM plain
        UNION ALL SELECT file_id, 2, 'Import operation completed' FROM plain WHERE status = 'ok'
        UNION ALL SELECT NULL, 1, 'Starting export operation'
        UNION ALL SELECT NULL, 2, 'Export operation completed'
    )
    SELECT (SELECT coalesce(max(log_id), 0) FROM import_export_logs)
               + row_number() OVER (ORDER BY file_id NULLS LAST, step) AS log_id,
           file_id, message
    FROM events
"""

LOG_ARCHIVE = """
    SELECT log_name, entry_id, logged_at, message,
           if(ended_at < '2018-02-01', date_trunc('month', ended_at)::DATE, NULL) AS archive_month
    FROM (
        SELECT 'lg_messages', record_id, date_time, message,
               max(date_time) OVER (PARTITION BY pid, backend_start)
        FROM lg_messages
        UNION ALL
        SELECT 'import_export_logs', log_id, log_time, message, log_time FROM import_export_logs
    ) entries(log_name, entry_id, logged_at, message, ended_at)
"""

# One row per load: its [BEGIN] record, its first [END] record, and whether it logged the insert.
LOADS = """(
    WITH steps AS (
        SELECT *, max(record_id) FILTER (starts_with(message, '[BEGIN]'))
                      OVER (PARTITION BY pid, backend_start ORDER BY record_id) AS load_id
        FROM lg_messages
    ), ends AS (
        SELECT DISTINCT ON (load_id) load_id, date_time AS ended_at, message AS end_message
        FROM steps WHERE starts_with(message, '[END]') ORDER BY load_id, record_id
    )
    SELECT record_id, pid, date_time AS started_at, message, ended_at, end_message,
           EXISTS (FROM steps i WHERE i.load_id = s.load_id AND i.message = 'insert') AS inserted
    FROM steps s LEFT JOIN ends USING (load_id) WHERE record_id = load_id
)"""

LOAD_RUN_HISTORY = rf"""
    SELECT record_id, pid, started_at,
           {date_text("regexp_extract(message, '[0-9]{4}-[0-9]{2}-[0-9]{2}')")} AS load_date,
           epoch_us(ended_at) - epoch_us(started_at) AS duration_micros,
           CASE WHEN regexp_full_match(end_message, '\[END\] inserted [0-9]{{1,18}} rows\.')
                THEN split_part(end_message, ' ', 3)::BIGINT END AS rows_inserted,
           CASE WHEN end_message IS NOT NULL THEN 'completed'
                WHEN inserted THEN 'emptied' ELSE 'aborted' END AS status
    FROM {LOADS}
"""

STALE_TURNOVER_DAYS = f"""
    WITH completed AS (
        FROM ({LOAD_RUN_HISTORY})
        ANTI JOIN (FROM lg_messages WHERE application_name LIKE '% loading dm_f101_round_f')
        USING (record_id) WHERE status = 'completed'
    ), judged AS (
        SELECT oper_date::DATE AS on_date, entered_at,
               if(EXISTS (FROM completed WHERE load_date = oper_date::DATE),
                  'outdated', 'never_loaded') AS finding,
               (SELECT max(started_at) FROM completed WHERE load_date = oper_date::DATE)
                   AS last_loaded_at
        FROM ft_posting_f WHERE oper_date IS NOT NULL
    )
    SELECT on_date, finding, last_loaded_at, count(*) AS missed_rows
    FROM judged WHERE finding = 'never_loaded' OR entered_at > last_loaded_at GROUP BY ALL
"""

LOG_MESSAGE_REASSEMBLY = """
    WITH marked AS (
        SELECT *, lag(length(message)) OVER w = 4000
                  AND lag(date_time) OVER w = date_time AS goes_on
        FROM lg_messages WINDOW w AS (PARTITION BY pid, backend_start ORDER BY record_id)
    ), grouped AS (
        SELECT *, max(record_id) FILTER (goes_on IS NOT TRUE)
                      OVER (PARTITION BY pid, backend_start ORDER BY record_id) AS first_id
        FROM marked
    )
    SELECT first_id AS record_id, date_time, count(*)::INT AS pieces,
           string_agg(coalesce(message, ''), '' ORDER BY grouped.record_id) AS message
    FROM grouped GROUP BY first_id, date_time
"""

TRANSFER_LOG_SUMMARY = """
    WITH wording(message, direction, is_start) AS (
        VALUES ('Starting export operation', 'export', true),
               ('Export operation completed', 'export', false),
               ('Starting import operation', 'import', true),
               ('Import operation completed', 'import', false)
    )
    SELECT log_time::DATE AS log_date, direction,
           count(*) FILTER (is_start) AS started, count(*) FILTER (NOT is_start) AS completed,
           (sum(started - completed) OVER (PARTITION BY direction ORDER BY log_date))::BIGINT
               AS unfinished
    FROM import_export_logs JOIN wording USING (message)
    WHERE log_time IS NOT NULL GROUP BY log_date, direction
"""

TRANSFER_LOG_IN_ORDER = (
    "SELECT log_time, message FROM import_export_logs ORDER BY log_id"
)
