"""DuckDB batch queries that reproduce the final results of `quoteloom.queries.streams`."""

from quoteloom.queries.ingest_sql import INGEST_TICKS
from quoteloom.queries.shared_sql import (
    BUCKET,
    DISTINCT_PAGES,
    DISTINCT_QUOTES,
    NON_NULL_KEY_TICKS,
    RETENTION_PREDICATE,
    USABLE_TICKS,
    union_with_label_sql,
    latest_per_key_sql,
)
from quoteloom.queries.upkeep_sql import COLLECT_QUOTES

STREAM_INGEST = INGEST_TICKS

STREAM_COLLECTOR = COLLECT_QUOTES

STREAM_ROLLUP = union_with_label_sql(
    one_minute=latest_per_key_sql("tick_log"),
    five_minute=latest_per_key_sql("tick_log", BUCKET),
)

STREAM_DEFERRED_ROLLUP = STREAM_ROLLUP

STREAM_WITH_RETENTION = f"""
SELECT * FROM ({union_with_label_sql(ticks="tick_log")} UNION ALL {STREAM_ROLLUP}) WHERE {RETENTION_PREDICATE}
"""

STREAM_LATEST_QUOTES = """
SELECT code, id, value, datetime, count(*) OVER (PARTITION BY code) AS tick_count
FROM tick_log QUALIFY id = max(id) OVER (PARTITION BY code)
"""

STREAM_PRICE_ALERTS = f"""
SELECT *, lag(id) OVER arrivals AS previous_id, lag(value) OVER arrivals AS previous_value
FROM {USABLE_TICKS}
WINDOW arrivals AS (PARTITION BY code ORDER BY id)
QUALIFY 50 * abs(value - previous_value) > previous_value
"""

STREAM_BAR_PUBLICATIONS = f"""
SELECT *, row_number() OVER (PARTITION BY code, bar_time ORDER BY id) - 1 AS revision
FROM (
    SELECT id, code, {BUCKET} AS bar_time, value, lead(id) OVER arrivals AS closed_by_id
    FROM {NON_NULL_KEY_TICKS}
    WINDOW arrivals AS (PARTITION BY code ORDER BY id)
    QUALIFY lead(bar_time) OVER arrivals <> bar_time
)
"""

STREAM_POLLING_SESSIONS = f"""
SELECT code, min(local_time) AS session_start, max(local_time) AS session_end, count(*) AS fetch_count
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY code ORDER BY local_time) AS session
    FROM (
        SELECT *, local_time > lag(local_time) OVER polls + INTERVAL 10 MINUTE AS opens
        FROM {DISTINCT_QUOTES}
        WINDOW polls AS (PARTITION BY code ORDER BY local_time)
    )
)
GROUP BY code, session
"""

STREAM_FAILURE_RATES = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, local_time) - to_minutes(back) AS window_start, count(*) AS page_count,
    count(missing) AS failed_count, failed_count / page_count AS failure_rate
FROM (SELECT local_time, missing, unnest([0, 5, 10]) AS back FROM {DISTINCT_PAGES})
GROUP BY window_start
"""
