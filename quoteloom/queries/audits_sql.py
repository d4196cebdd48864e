"""DuckDB reference SQL for the exact (non-approximate) queries in `quoteloom.queries.audits`."""

from quoteloom.queries.shared_sql import (
    BUCKET,
    DISTINCT_PAGES,
    DISTINCT_QUOTES,
    NON_NULL_KEY_TICKS,
    PAGE_OUTCOMES,
    PARSED_QUOTES,
    PRICE_BARS,
    LATEST_USABLE_TICKS,
    USABLE_TICKS,
    union_with_label_sql,
    latest_per_key_sql,
)

BAR_RECONCILIATION = f"""
SELECT coalesce(t.code, s.code) AS code, coalesce(t.datetime, s.datetime)::DATE AS quote_day,
    count(*) FILTER (t.id IS NOT NULL AND s.id IS NOT NULL AND t.value IS NOT DISTINCT FROM s.value) AS matching,
    count(*) FILTER (t.id IS NOT NULL AND s.id IS NOT NULL AND t.value IS DISTINCT FROM s.value) AS differing,
    count(*) FILTER (s.id IS NULL) AS missing,
    count(*) FILTER (t.id IS NULL) AS orphaned
FROM {latest_per_key_sql("tick_log")} t FULL JOIN {latest_per_key_sql("minute_bar_store")} s
    ON t.code IS NOT DISTINCT FROM s.code AND t.datetime IS NOT DISTINCT FROM s.datetime
GROUP BY 1, 2
"""

CASCADE_CONSISTENCY = f"""
SELECT coalesce(e.code, s.code) AS code, coalesce(e.datetime, s.datetime) AS datetime,
    CASE WHEN s.id IS NULL THEN 'missing' WHEN e.id IS NULL THEN 'orphaned' ELSE 'differing' END AS problem,
    e.id AS expected_id, e.value AS expected_value, s.id AS stored_id, s.value AS stored_value
FROM {latest_per_key_sql("minute_bar_store", BUCKET)} e FULL JOIN {latest_per_key_sql("five_minute_bar_store")} s
    ON e.code IS NOT DISTINCT FROM s.code AND e.datetime IS NOT DISTINCT FROM s.datetime
WHERE e.id IS NULL OR s.id IS NULL OR e.value IS DISTINCT FROM s.value
"""

STORE_HEALTH = f"""
SELECT table_name, datetime::DATE AS quote_day, count(*) AS row_count, count(DISTINCT id) AS id_count,
    count(DISTINCT row(code, datetime)) AS key_count, count(DISTINCT code) AS code_count,
    count(*) FILTER (code IS NULL) AS null_codes,
    count(*) FILTER (value IS NULL OR NOT isfinite(value) OR value <= 0) AS bad_values, max(id) AS last_id
FROM ({union_with_label_sql(ticks="tick_log", one_minute="minute_bar_store", five_minute="five_minute_bar_store")})
GROUP BY 1, 2
"""

INGEST_FUNNEL = f"""
SELECT code, local_time::DATE AS fetch_day, sum(copies)::BIGINT AS delivered, delivered - count(*) AS redelivered,
    count(*) FILTER (NOT at_minute_edge) AS off_edge,
    count(*) FILTER (at_minute_edge AND NOT in_session) AS off_session,
    count(*) FILTER (at_minute_edge AND in_session AND reason LIKE 'no%') AS unreadable,
    count(*) FILTER (at_minute_edge AND in_session AND reason LIKE 'bad%') AS invalid,
    count(*) FILTER (at_minute_edge AND in_session AND reason IS NULL) AS accepted
FROM {PAGE_OUTCOMES}
GROUP BY 1, 2
"""

BOARD_FIELD_DRIFT = f"""
WITH boards AS (
    SELECT fetch_id, local_time::DATE AS fetch_day, board, count(*) OVER (PARTITION BY fetch_day) AS total
    FROM {DISTINCT_PAGES} WHERE board IS NOT NULL
)
SELECT fetch_day, field_name, count(DISTINCT fetch_id) AS page_count, page_count / total AS share,
    min(fetch_day) OVER (PARTITION BY field_name) AS first_day,
    max(fetch_day) OVER (PARTITION BY field_name) AS last_day
FROM (SELECT *, unnest(regexp_extract_all(board, '"([A-Za-z0-9_]+)":', 1)) AS field_name FROM boards)
GROUP BY fetch_day, field_name, total
"""

TOKEN_LIFETIMES = f"""
SELECT code, sha256(token) AS token_digest, min(local_time) AS first_seen, max(local_time) AS last_seen,
    count(*) AS page_count, row_number() OVER (PARTITION BY code ORDER BY max(fetch_id) DESC) = 1 AS is_current
FROM {DISTINCT_PAGES} WHERE token <> ''
GROUP BY code, token
"""

POLLING_COVERAGE = f"""
WITH fetches AS (SELECT code, local_time, local_time::DATE AS fetch_day FROM {DISTINCT_QUOTES}),
covered AS (
    SELECT DISTINCT code, fetch_day, hour(local_time) * 60 + minute(local_time) AS slot, true AS hit
    FROM fetches WHERE second(local_time) IN (59, 0, 1, 2)
),
grid AS (
    SELECT *, unnest(range(540, 1021)) AS slot
    FROM (SELECT code, unnest((SELECT list(DISTINCT fetch_day) FROM fetches)) AS fetch_day FROM fetches GROUP BY code)
),
islands AS (
    SELECT code, fetch_day, count(hit) AS hits, count(*) - count(hit) AS misses
    FROM (
        SELECT *, count(hit) OVER (PARTITION BY code, fetch_day ORDER BY slot) AS island
        FROM grid LEFT JOIN covered USING (code, fetch_day, slot)
    )
    GROUP BY code, fetch_day, island
)
SELECT code, fetch_day, sum(hits)::BIGINT AS covered_minutes, count(*) FILTER (misses > 0) AS holes,
    max(misses) AS longest_hole
FROM islands GROUP BY code, fetch_day
"""

QUOTE_STALENESS = f"""
SELECT code, fetch_day, quote_count, future_count, ages[(len(ages) + 1) // 2] AS median_age,
    ages[(19 * len(ages) + 19) // 20] AS p95_age, ages[-1] AS max_age
FROM (
    SELECT code, local_time::DATE AS fetch_day, count(*) AS quote_count, count(*) FILTER (age < 0) AS future_count,
        list(age ORDER BY age) FILTER (age >= 0) AS ages
    FROM (SELECT *, date_diff('second', datetime, local_time) AS age FROM {PARSED_QUOTES})
    WHERE datetime IS NOT NULL
    GROUP BY 1, 2
)
"""

POLLING_YIELD = f"""
SELECT second::INT AS second, count(*) AS fetches, count(*) FILTER (is_valid) AS valid,
    count(*) FILTER (is_valid AND is_first) AS first_seen,
    count(*) FILTER (is_valid AND is_first AND seconds = 1) AS only_seen,
    count(*) FILTER (is_valid AND is_last AND value <> opening) AS revised
FROM (
    SELECT *, fetch_id = min(fetch_id) OVER bar AS is_first, fetch_id = max(fetch_id) OVER bar AS is_last,
        count(DISTINCT second) OVER bar AS seconds, arg_min(value, fetch_id) OVER bar AS opening
    FROM (
        SELECT *, second(local_time) AS second, value IS NOT NULL AND datetime IS NOT NULL AS is_valid
        FROM {PARSED_QUOTES}
    )
    WINDOW bar AS (PARTITION BY is_valid, code, datetime)
)
GROUP BY 1
"""

FETCH_CONFLICTS = f"""
SELECT code, date_trunc('second', local_time) AS fetch_second, count(*) AS fetches,
    min(value) AS lowest_value, max(value) AS highest_value,
    min(datetime) AS oldest_quote, max(datetime) AS newest_quote,
    if(count(DISTINCT (value, {BUCKET})) > count(DISTINCT {BUCKET}), 'contested_bar', 'stale_page') AS kind
FROM {PARSED_QUOTES} WHERE value IS NOT NULL AND datetime IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT (value, datetime)) > 1
"""

CLOSE_CONFIRMATION = f"""
WITH latest AS (
    SELECT code, year_fixed::DATE AS quote_day, is_date, year_fixed, value
    FROM {PARSED_QUOTES} WHERE value IS NOT NULL AND year_fixed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code, quote_day, is_date ORDER BY year_fixed DESC, fetch_id DESC) = 1
)
SELECT code, quote_day, max(year_fixed) FILTER (NOT is_date) AS live_time,
    max(value) FILTER (NOT is_date) AS live_value, max(value) FILTER (is_date) AS close_value,
    CASE WHEN bool_and(is_date) THEN 'missed' WHEN NOT bool_or(is_date) THEN 'unconfirmed'
        WHEN min(value) = max(value) THEN 'confirmed' ELSE 'differs' END AS status
FROM latest GROUP BY code, quote_day
"""

TRADING_CALENDAR = f"""
WITH quoted AS (SELECT bar_time::DATE AS quote_day, bar_time, count(*) AS instruments FROM {PRICE_BARS} GROUP BY ALL),
openings AS (
    FROM quoted b ANTI JOIN quoted a
        ON a.quote_day = b.quote_day AND a.bar_time < b.bar_time AND a.bar_time >= b.bar_time - INTERVAL 30 MINUTE
)
SELECT b.quote_day, o.bar_time AS first_bar, max(b.bar_time) AS last_bar, max(b.instruments) AS peak_instruments
FROM quoted b ASOF JOIN openings o ON b.bar_time >= o.bar_time
GROUP BY 1, 2 HAVING count(*) >= 3
"""

CODE_VARIANTS = """
SELECT code, tick_count, first_value(code) OVER usual AS usual_code,
    first_value(tick_count) OVER usual AS usual_tick_count
FROM (
    SELECT code, count(*) AS tick_count,
        [
            upper(if(regexp_matches(c, '[０-９Ａ-Ｚａ-ｚ]'), chr(unicode(c) - 65248), c))
            FOR c IN string_split(regexp_extract(code, '(?s)^[\\s\\pZ\\pC]*(.*?)[\\s\\pZ\\pC]*$', 1), '')
        ] AS letters
    FROM tick_log WHERE code IS NOT NULL GROUP BY code
)
WINDOW usual AS (PARTITION BY letters ORDER BY tick_count DESC, code = array_to_string(letters, '') DESC, code DESC)
QUALIFY code <> usual_code
"""

OUT_OF_ORDER_TICKS = f"""
SELECT id, code, datetime, lag(id) OVER arrivals AS previous_id, lag(datetime) OVER arrivals AS previous_datetime,
    (epoch_us(previous_datetime) - epoch_us(datetime)) / 1e6 AS seconds_back
FROM {NON_NULL_KEY_TICKS}
WINDOW arrivals AS (PARTITION BY code ORDER BY id)
QUALIFY datetime < previous_datetime
"""

FROZEN_PRICE_RUNS = f"""
SELECT code, min(datetime) AS run_start, max(datetime) AS run_end, value, count(*) AS quote_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY datetime)
        - row_number() OVER (PARTITION BY code, value ORDER BY datetime) AS island
    FROM {LATEST_USABLE_TICKS}
)
GROUP BY code, datetime::DATE, value, island
HAVING quote_count >= 5 AND run_end >= run_start + INTERVAL 15 MINUTE
"""

PRICE_SPIKES = f"""
SELECT id, code, value, datetime, around[(len(around) + 1) // 2] AS local_median
FROM (
    SELECT *, list_sort(list(value) OVER near) AS around FROM {USABLE_TICKS}
    WINDOW near AS (PARTITION BY code ORDER BY datetime, id ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
)
WHERE len(around) >= 5 AND 10 * abs(value - local_median) > local_median
"""
