"""DuckDB reference SQL for the queries in `quoteloom.queries.ingest`."""

from quoteloom.queries.shared_sql import (
    DISTINCT_PAGES,
    DISTINCT_QUOTES,
    PAGE_OUTCOMES,
    PAGE_TICKS,
    PARSED_QUOTES,
    extract_between_sql,
)

PAGE_SCAN = f"""
SELECT fetch_id, code, local_time, in_session, at_minute_edge, strlen(html) AS html_bytes FROM {DISTINCT_PAGES}
"""

SESSION_FILTER = f"""
SELECT fetch_id, code, local_time FROM {DISTINCT_QUOTES}
WHERE strftime(local_time, '%H:%M') BETWEEN '09:00' AND '17:00'
"""

MINUTE_EDGE_FILTER = f"""
SELECT fetch_id, code, local_time FROM {DISTINCT_QUOTES} WHERE second(local_time) NOT BETWEEN 3 AND 58
"""

EXTRACT_BETWEEN = f"""
SELECT page_id, {extract_between_sql("html", "<title>", "</title>")} AS extracted,
    CASE WHEN extracted IS NOT NULL THEN 'ok' WHEN html LIKE '%<title>%' THEN 'no_end' ELSE 'no_start' END AS status
FROM pages
"""

QUOTE_EXTRACT = f"""
SELECT fetch_id, code, price_text, time_label, coalesce(missing, 'ok') AS status FROM {DISTINCT_PAGES}
"""

TOKEN_EXTRACT = f"""
SELECT fetch_id, code, token,
    CASE WHEN token IS NOT NULL THEN 'ok' WHEN html LIKE '%"stocksJwtToken":"%' THEN 'no_end'
        ELSE 'no_start' END AS status,
    CASE WHEN token IS NOT NULL THEN json_object('token', token)::VARCHAR END AS token_json
FROM {DISTINCT_PAGES}
"""

PRICE_NORMALIZE = f"""
SELECT fetch_id, value,
    CASE WHEN value IS NOT NULL THEN 'ok' WHEN price_text IS NULL THEN 'no_price' ELSE 'bad_price' END AS status
FROM {PARSED_QUOTES}
"""

QUOTE_TIME_RESOLVE = f"""
SELECT fetch_id,
    CASE WHEN time_label IS NULL THEN 'no_time' WHEN datetime IS NULL THEN 'bad_time'
        WHEN is_date THEN 'date' ELSE 'time' END AS label_kind,
    datetime, year_fixed
FROM {PARSED_QUOTES}
"""

INGEST_TICKS = f"SELECT * FROM {PAGE_TICKS}"

REJECT_SPLIT = f"""
SELECT fetch_id, code, reason FROM {PAGE_OUTCOMES} WHERE in_session AND at_minute_edge AND reason IS NOT NULL
"""

TICK_APPEND = f"""
SELECT * FROM tick_log
UNION ALL
SELECT fetch_id, code, value, datetime FROM {PARSED_QUOTES}
WHERE value IS NOT NULL AND datetime IS NOT NULL AND fetch_id NOT IN (SELECT id FROM tick_log)
"""

REPROCESS_CAPTURES = f"""
WITH candidates AS (
    SELECT fetch_id AS id, code, value, year_fixed AS datetime
    FROM (
        SELECT 1 AS preference, fetch_id, code, value, year_fixed FROM {PAGE_OUTCOMES}
        UNION ALL
        SELECT 2, fetch_id, code, value, year_fixed FROM {PARSED_QUOTES}
    )
    WHERE value IS NOT NULL AND year_fixed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY preference) = 1
)
SELECT *, CASE WHEN id IN (SELECT id FROM tick_log) THEN 'correct' ELSE 'add' END AS action
FROM (SELECT * FROM candidates EXCEPT SELECT * FROM tick_log)
"""
