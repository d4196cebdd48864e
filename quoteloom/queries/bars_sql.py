"""DuckDB reference SQL for the queries in `quoteloom.queries.bars`."""

from quoteloom.queries.shared_sql import (
    BUCKET,
    union_with_label_sql,
    latest_per_key_sql,
)

SERIES_SCAN = union_with_label_sql(
    ticks="tick_log", one_minute="minute_bar_store", five_minute="five_minute_bar_store"
)

LATEST_ID_PER_KEY = (
    f"SELECT code, datetime, id AS latest_id FROM {latest_per_key_sql('tick_log')}"
)

LATEST_ROW_LOOKUP = f"""
SELECT *, {BUCKET} AS bar_time FROM tick_log QUALIFY id = max(id) OVER (PARTITION BY code, bar_time)
"""

ONE_MINUTE_BARS = f"SELECT * FROM {latest_per_key_sql('tick_log')}"

FIVE_MINUTE_BARS = f"SELECT * FROM {latest_per_key_sql('tick_log', BUCKET)}"

MULTI_WIDTH_BARS = """
SELECT width_minutes, id, code, value, bucket AS datetime, count(*) OVER bar AS tick_count
FROM (
    SELECT *, time_bucket(to_minutes(width_minutes), datetime) AS bucket
    FROM (SELECT *, unnest([1, 5, 15, 30, 60]) AS width_minutes FROM tick_log)
)
WINDOW bar AS (PARTITION BY width_minutes, code, bucket)
QUALIFY id = max(id) OVER bar
"""

ORDERED_BARS = f"""
SELECT row_number() OVER (ORDER BY datetime NULLS LAST, code NULLS LAST) AS seq, * FROM ({FIVE_MINUTE_BARS})
"""

COMPACT_TICK_LOG = """
SELECT max(id) AS id, code, value, datetime, min(id) AS first_id, count(*) AS polls
FROM (
    SELECT *, row_number() OVER (PARTITION BY code, datetime ORDER BY id)
        - row_number() OVER (PARTITION BY code, datetime, value ORDER BY id) AS island
    FROM tick_log
)
GROUP BY code, datetime, value, island
"""

SUPERSEDED_TICKS = f"""
SELECT t.*, w.id AS winner_id, w.value AS winner_value, t.value IS DISTINCT FROM w.value AS revised
FROM tick_log t JOIN ({ONE_MINUTE_BARS}) w
    ON t.code IS NOT DISTINCT FROM w.code AND t.datetime IS NOT DISTINCT FROM w.datetime AND t.id <> w.id
"""

BAR_VERSION_HISTORY = f"""
SELECT code, bucket AS datetime, row_number() OVER bar AS version, value, id AS from_id, lead(id) OVER bar AS to_id
FROM (
    SELECT *, {BUCKET} AS bucket FROM tick_log
    WINDOW arrivals AS (PARTITION BY code, bucket ORDER BY id)
    QUALIFY row_number() OVER arrivals = 1 OR value IS DISTINCT FROM lag(value) OVER arrivals
)
WINDOW bar AS (PARTITION BY code, bucket ORDER BY id)
"""

LATE_WINNER_BUCKETS = f"""
SELECT code, {BUCKET} AS bar_time, id AS arrived_id, value AS arrived_value,
    first_value(id) OVER newest AS latest_id, first_value(value) OVER newest AS latest_value
FROM tick_log WHERE datetime IS NOT NULL
WINDOW newest AS (PARTITION BY code, bar_time ORDER BY datetime DESC, id DESC)
QUALIFY id = max(id) OVER (PARTITION BY code, bar_time) AND id <> latest_id
"""
