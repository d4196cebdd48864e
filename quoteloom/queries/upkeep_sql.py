"""DuckDB queries that reproduce the results of `quoteloom.queries.upkeep`."""

from collections.abc import Callable

from quoteloom.queries.ingest_sql import REPROCESS_CAPTURES
from quoteloom.queries.shared_sql import (
    BUCKET,
    PAGE_TICKS,
    RETENTION_PREDICATE,
    union_with_label_sql,
    latest_per_key_sql,
)


def _upsert_one_minute_sql(ticks: str, stored: str) -> str:
    """Build SQL for the result of upserting `ticks` into the `stored` one-minute bars."""
    return latest_per_key_sql(
        f"(SELECT *, 1 AS fresh FROM {ticks} UNION ALL SELECT *, 0 FROM {stored})",
        tie_break=", fresh DESC",
    )


def _upsert_five_minute_sql(one_minute: str, stored: str) -> str:
    """Build SQL for the result of upserting `one_minute` into the `stored` five-minute bars."""
    union_sql = f"""(
        SELECT *, 1 AS fresh, datetime AS origin, {BUCKET} AS bucket FROM {one_minute}
        UNION ALL
        SELECT *, 0, datetime, datetime FROM {stored}
    )"""
    return latest_per_key_sql(union_sql, "bucket", ", fresh DESC, origin DESC")


def _refresh_bars_sql(ticks: str) -> str:
    """Build SQL for the result of refreshing both stored bar tables from `ticks`."""
    one_minute = _upsert_one_minute_sql(ticks, "minute_bar_store")
    return union_with_label_sql(
        one_minute=one_minute,
        five_minute=_upsert_five_minute_sql(one_minute, "five_minute_bar_store"),
    )


def _repair_bars_sql(
    stored: str, source: str, build_upsert_sql: Callable[[str, str], str]
) -> str:
    """Build SQL that excludes bars with ids in `corrections` and refreshes their old and new days from `source`."""
    affected_days_predicate = f"""coalesce(datetime::DATE::TEXT, 'none') IN (
        SELECT coalesce(datetime::DATE::TEXT, 'none')
        FROM (FROM corrections UNION ALL FROM {stored} SEMI JOIN corrections USING (id))
    )"""
    retained_sql = f"(FROM {stored} WHERE {affected_days_predicate} AND id NOT IN (SELECT id FROM corrections))"
    refreshed_sql = build_upsert_sql(
        f"(FROM {source} WHERE {affected_days_predicate})", retained_sql
    )
    return f"(FROM {stored} WHERE NOT {affected_days_predicate} UNION ALL FROM {refreshed_sql})"


def _upsert_with_new_ids_sql(updates: str, stored: str, order_by: str) -> str:
    """Build SQL for the result of upserting `updates` into the `stored` bars with the next sequential ids."""
    return f"""(
        SELECT coalesce(f.id, o.id) AS id, coalesce(f.code, o.code) AS code,
            if(f.id IS NULL, o.value, f.value) AS value, coalesce(f.datetime, o.datetime) AS datetime,
            f.id IS NOT NULL AS is_fresh, o.id AS old_id
        FROM (
            SELECT code, value, datetime,
                row_number() OVER (ORDER BY b.{order_by}) + (SELECT coalesce(max(id), 0) FROM {stored}) AS id
            FROM {updates} b
        ) f FULL JOIN {latest_per_key_sql(stored)} o
            ON f.code IS NOT DISTINCT FROM o.code AND f.datetime IS NOT DISTINCT FROM o.datetime
    )"""


COLLECT_QUOTES = f"""
WITH ticks AS {PAGE_TICKS}
{union_with_label_sql(ticks="ticks", one_minute=latest_per_key_sql("ticks"), five_minute=latest_per_key_sql("ticks", BUCKET))}
"""

ROLLUP_CASCADE = _refresh_bars_sql("tick_log")

DATABASE_REFRESH = ROLLUP_CASCADE

SELF_NUMBERED_REFRESH = f"""
WITH one_minute AS {_upsert_with_new_ids_sql(latest_per_key_sql("tick_log"), "minute_bar_store", "id")},
    five_minute AS {_upsert_with_new_ids_sql(latest_per_key_sql("one_minute", BUCKET), "five_minute_bar_store", "datetime, code NULLS FIRST")}
{union_with_label_sql(one_minute="one_minute", five_minute="five_minute")}
"""

RETENTION_FILTER = f"SELECT * FROM tick_log WHERE {RETENTION_PREDICATE}"

RETENTION_SWEEP = f"""
SELECT * FROM ({union_with_label_sql(ticks="tick_log", one_minute="minute_bar_store", five_minute="five_minute_bar_store")})
WHERE {RETENTION_PREDICATE}
"""

DAILY_CYCLE = f"""
WITH ticks AS (
    SELECT * FROM tick_log UNION ALL SELECT * FROM {PAGE_TICKS} WHERE id NOT IN (SELECT id FROM tick_log)
)
SELECT * FROM ({union_with_label_sql(ticks="ticks")} UNION ALL {_refresh_bars_sql("ticks")}) WHERE {RETENTION_PREDICATE}
"""

BAR_UPSERT = f"""
SELECT greatest(f.id, o.id) AS id, coalesce(f.code, o.code) AS code,
    CASE WHEN o.id IS NULL OR f.id >= o.id THEN f.value ELSE o.value END AS value,
    coalesce(f.datetime, o.datetime) AS datetime, o.id AS old_id,
    CASE WHEN o.id IS NULL THEN 'inserted' WHEN f.id IS NULL THEN 'retained'
        WHEN f.id > o.id THEN 'updated' ELSE 'unchanged' END AS action
FROM {latest_per_key_sql("tick_log")} f FULL JOIN {latest_per_key_sql("minute_bar_store")} o
    ON f.code IS NOT DISTINCT FROM o.code AND f.datetime IS NOT DISTINCT FROM o.datetime
"""

DEDUP_KEEP_LATEST = f"""
SELECT *, count(*) OVER (PARTITION BY table_name, code, datetime) - 1 AS removed
FROM ({union_with_label_sql(one_minute="minute_bar_store", five_minute="five_minute_bar_store")})
QUALIFY row_number() OVER (PARTITION BY table_name, code, datetime ORDER BY id DESC) = 1
"""

REBUILD_BAR_DAYS = f"""
SELECT * FROM five_minute_bar_store WHERE (datetime::DATE BETWEEN '2023-12-22' AND '2024-01-04') IS NOT TRUE
UNION ALL
SELECT * FROM {latest_per_key_sql("tick_log", BUCKET)} WHERE datetime::DATE BETWEEN '2023-12-22' AND '2024-01-04'
"""

DOWNSAMPLE_THEN_EXPIRE = union_with_label_sql(
    "tier",
    ticks="(SELECT * FROM tick_log WHERE datetime IS NULL OR datetime >= '2024-01-11')",
    one_minute=latest_per_key_sql(
        "(SELECT * FROM tick_log WHERE datetime >= '2024-01-05' AND datetime < '2024-01-11')"
    ),
    five_minute=latest_per_key_sql(
        "(SELECT * FROM tick_log WHERE datetime < '2024-01-05')", BUCKET
    ),
)

REPAIR_FROM_ARCHIVE = f"""
WITH corrections AS (SELECT * EXCLUDE (action) FROM ({REPROCESS_CAPTURES})),
    ticks AS (FROM corrections UNION ALL FROM tick_log ANTI JOIN corrections USING (id)),
    one_minute AS {_repair_bars_sql("minute_bar_store", "ticks", _upsert_one_minute_sql)},
    five_minute AS {_repair_bars_sql("five_minute_bar_store", "one_minute", _upsert_five_minute_sql)}
{union_with_label_sql(ticks="ticks", one_minute="one_minute", five_minute="five_minute")}
"""
