"""DuckDB SQL fragments shared by the `..._sql` modules.

The SQL is an independent reference implementation of each query. It favours simplicity over scalability, using
regular expressions, unbounded windows and self-joins.
"""

LOCAL_TIME = "(make_timestamp(epoch_us(fetched_at)) + INTERVAL 9 HOUR)"
BUCKET = "time_bucket(INTERVAL 5 MINUTE, datetime)"


def extract_between_sql(text_expr: str, start_marker: str, end_marker: str) -> str:
    """Build SQL that extracts the text between two markers, or NULL if either is missing.

    The markers are not escaped, so they must not contain special characters.
    """
    return (
        f"regexp_extract_all({text_expr}, '(?s){start_marker}(.*?){end_marker}', 1)[1]"
    )


def latest_per_key_sql(
    relation: str, time_expr: str = "datetime", tie_break: str = ""
) -> str:
    """Build SQL that selects the highest-id row per code and `time_expr`, with `time_expr` as its `datetime`."""
    return f"""(
        SELECT id, code, value, key_time AS datetime
        FROM (SELECT *, {time_expr} AS key_time FROM {relation})
        QUALIFY row_number() OVER (PARTITION BY code, key_time ORDER BY id DESC {tie_break}) = 1
    )"""


def union_with_label_sql(label_col: str = "table_name", **tables: str) -> str:
    """Build a UNION ALL of `tables`, with each table's name in a leading `label_col` column."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS {label_col}, * FROM {relation}"
        for name, relation in tables.items()
    )


def parse_quotes_sql(relation: str) -> str:
    """Build SQL that adds parsed `value`, `datetime` and `year_fixed` columns, each NULL if its text is invalid."""
    return f"""(
        SELECT *,
            CASE WHEN regexp_full_match(replace(price_text, ',', ''), '[+-]?[0-9]+([.][0-9]+)?')
                THEN try_cast(replace(price_text, ',', '') AS DOUBLE) END AS value,
            list_transform(regexp_split_to_array(time_label, '[:/]'), lambda n: try_cast(n AS INT)) AS parts,
            regexp_full_match(time_label, '[0-9][0-9]?/[0-9][0-9]?') AS is_date,
            CASE
                WHEN is_date THEN try(make_timestamp(year(local_time), parts[1], parts[2], 15, 30, 0))
                WHEN regexp_full_match(time_label, '[0-9][0-9]?:[0-9][0-9](:[0-9][0-9])?')
                    AND parts[1] < 24 AND parts[2] < 60 AND coalesce(parts[3], 0) < 60
                THEN local_time::DATE + to_seconds(parts[1] * 3600 + parts[2] * 60 + coalesce(parts[3], 0))
            END AS datetime,
            CASE WHEN is_date AND datetime::DATE > local_time::DATE
                THEN try(make_timestamp(year(local_time) - 1, parts[1], parts[2], 15, 30, 0))
                ELSE datetime END AS year_fixed
        FROM {relation}
    )"""


DISTINCT_PAGES = f"""(
    SELECT fetch_id, html, copies,
        nullif(regexp_extract(url, '/quote/([^/]+)[.]T$', 1), '') AS code,
        {LOCAL_TIME} AS local_time,
        local_time::TIME >= TIME '09:00:00' AND local_time::TIME < TIME '17:01:00' AS in_session,
        second(local_time) NOT BETWEEN 3 AND 58 AS at_minute_edge,
        {extract_between_sql("html", '"mainStocksPriceBoard":', "otherExchanges")} AS board,
        {extract_between_sql("board", '"price":"', '",')} AS price_text,
        {extract_between_sql("board", '"priceDateTime":"', '",')} AS time_label,
        {extract_between_sql("html", '"stocksJwtToken":"', '",')} AS token,
        CASE WHEN board IS NULL THEN 'no_board' WHEN price_text IS NULL THEN 'no_price'
            WHEN time_label IS NULL THEN 'no_time' END AS missing
    FROM (SELECT *, count(*) AS copies FROM page_captures GROUP BY ALL)
)"""

PAGE_OUTCOMES = f"""(
    SELECT *, coalesce(
        missing, CASE WHEN value IS NULL THEN 'bad_price' WHEN datetime IS NULL THEN 'bad_time' END
    ) AS reason
    FROM {parse_quotes_sql(DISTINCT_PAGES)}
)"""

PAGE_TICKS = f"""(
    SELECT fetch_id AS id, code, value, datetime FROM {PAGE_OUTCOMES}
    WHERE in_session AND at_minute_edge AND reason IS NULL
)"""

DISTINCT_QUOTES = f"""(
    SELECT DISTINCT fetch_id, code, price_text, time_label, {LOCAL_TIME} AS local_time FROM raw_quotes
)"""
PARSED_QUOTES = parse_quotes_sql(DISTINCT_QUOTES)

NON_NULL_KEY_TICKS = (
    "(SELECT * FROM tick_log WHERE code IS NOT NULL AND datetime IS NOT NULL)"
)
USABLE_TICKS = (
    f"(SELECT * FROM {NON_NULL_KEY_TICKS} WHERE isfinite(value) AND value > 0)"
)
LATEST_USABLE_TICKS = latest_per_key_sql(USABLE_TICKS)
PRICE_BARS = f"(SELECT code, datetime AS bar_time, value FROM {latest_per_key_sql(USABLE_TICKS, BUCKET)})"

RETURNS = f"""(
    SELECT b.code, b.bar_time, b.bar_time::DATE AS quote_day, ln(b.value / a.value) AS log_return
    FROM {PRICE_BARS} a JOIN {PRICE_BARS} b ON b.code = a.code AND b.bar_time = a.bar_time + INTERVAL 5 MINUTE
)"""

RETENTION_PREDICATE = "(datetime IS NULL OR datetime >= TIMESTAMP '2024-01-05')"
