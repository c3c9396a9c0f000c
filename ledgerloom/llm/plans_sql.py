"""Simple DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

EXACT_DEDUP_SQL = f"""
    WITH compared AS (
        SELECT doc_id,
               translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS text
        FROM documents
    )
    SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
           doc_id = keep_id AS kept, sha256(text) AS text_sha256
    FROM compared WINDOW equal AS (PARTITION BY text)
"""
