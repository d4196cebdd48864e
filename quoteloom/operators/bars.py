"""Last-value bar aggregations.

"Last" means the highest id, that is the latest arrival, not the latest quote time. A bar keeps the id of
its source tick, which makes every aggregation here associative and idempotent: bars can be built from ticks
or from finer bars, in a single batch or incrementally, with the same result.

Each reduction is a single aggregate with a map-side combine, so a key that is polled millions of times reaches
the shuffle as one row per task. Null codes and null timestamps are grouped like any other value.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    when,
    zeroifnull,
)

from quoteloom.functions.clock import (
    BAR_MINUTES,
    bucket_number,
    bucket_start,
    bucket_time,
    validate_bucket_width,
    micros_between,
    midnight,
)
from quoteloom.schemas import SERIES_COLUMNS, SERIES_KEY

CHART_WIDTHS = (1, 5, 15, 30, 60)
# Must exceed the number of microseconds in the widest bucket.
RANKS_PER_ID = 10**10
# Target number of ticks per task when building bars of all widths, regardless of the size of the tick log.
TICKS_PER_TASK = 500_000


def _latest_arrival_aggs() -> list[Column]:
    return [F.max("id").alias("id"), max_by("value", "id").alias("value")]


def filter_unexpired(series_df: DataFrame, cutoff: date) -> DataFrame:
    """Return the ticks or bars within retention: those dated on or after `cutoff`, or with a null timestamp."""
    return series_df.filter(
        col("datetime").isNull() | (col("datetime") >= midnight(cutoff))
    )


def get_latest_ids(series_df: DataFrame) -> DataFrame:
    """Return the highest id per instrument and timestamp."""
    return series_df.groupBy(*SERIES_KEY).agg(F.max("id").alias("latest_id"))


def get_latest_with_duplicate_count(series_df: DataFrame) -> DataFrame:
    """Return the latest arrival per instrument and timestamp, with the number of dropped duplicates in `removed`."""
    return (
        series_df.groupBy(*SERIES_KEY)
        .agg(*_latest_arrival_aggs(), (count("*") - 1).alias("removed"))
        .select(*SERIES_COLUMNS, "removed")
    )


def keep_latest(series_df: DataFrame) -> DataFrame:
    """Deduplicate by instrument and timestamp, keeping the latest arrival. For ticks, this yields one-minute bars."""
    return get_latest_with_duplicate_count(series_df).drop("removed")


def roll_up_with_bucket_index(
    series_df: DataFrame, width: int = BAR_MINUTES
) -> DataFrame:
    """Return the result of `roll_up` plus a `bucket` index that increases by one between consecutive buckets."""
    return (
        series_df.groupBy("code", bucket_number(col("datetime"), width).alias("bucket"))
        .agg(*_latest_arrival_aggs())
        .withColumn("datetime", bucket_time(col("bucket"), width))
    )


def roll_up(series_df: DataFrame, width: int = BAR_MINUTES) -> DataFrame:
    """Return the latest arrival per instrument and `width`-minute bucket, timestamped at the bucket start."""
    return roll_up_with_bucket_index(series_df, width).select(*SERIES_COLUMNS)


def get_source_ticks(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return each bar's full source tick with its `bar_time`. Ids are unique, so the join is not skewed."""
    return ticks.join(bars.select("id", col("datetime").alias("bar_time")), "id")


def roll_up_widths(ticks: DataFrame, widths: Sequence[int] = CHART_WIDTHS) -> DataFrame:
    """Build bars of several widths, each with its tick count, in one pass over the ticks.

    Minute bars are repartitioned by instrument and hour, at most 60 rows per key. No bucket crosses an hour boundary,
    so all widths are then aggregated without another shuffle. That takes far more memory than the shuffle size that
    adaptive query execution would use to size tasks, so the partition count is derived from the tick count instead.
    """
    if not widths:
        raise ValueError("at least one bucket width is needed")
    valid_widths = sorted({validate_bucket_width(width) for width in widths})
    num_partitions = max(
        ticks.sparkSession.sparkContext.defaultParallelism,
        math.ceil(ticks.count() / TICKS_PER_TASK),
    )
    return (
        ticks.groupBy("code", bucket_number(col("datetime"), 1).alias("minute"))
        .agg(*_latest_arrival_aggs(), count("*").alias("tick_count"))
        .withColumn("hour", expr("minute div 60"))
        .repartition(num_partitions, "code", "hour")
        .withColumn("width_minutes", explode(lit(valid_widths)))
        .groupBy(
            "code",
            "hour",
            "width_minutes",
            expr("minute div width_minutes").alias("bucket"),
        )
        .agg(*_latest_arrival_aggs(), F.sum("tick_count").alias("tick_count"))
        .withColumn("datetime", bucket_time(col("bucket"), col("width_minutes")))
        .select("width_minutes", *SERIES_COLUMNS, "tick_count")
    )


def join_latest_by_key(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each side's latest arrival per key as `fresh_id`, `fresh_value`, `stored_id` and `stored_value`.

    `stored_rows` counts the stored rows for the key. Equivalent to two aggregates and a null-safe full outer join, but
    needs only one shuffle.
    """
    combined_df = fresh.select(
        *SERIES_KEY, "value", col("id").alias("fresh_id")
    ).unionByName(
        stored.select(*SERIES_KEY, "value", col("id").alias("stored_id")),
        allowMissingColumns=True,
    )
    return combined_df.groupBy(*SERIES_KEY).agg(
        F.max("fresh_id").alias("fresh_id"),
        max_by("value", "fresh_id").alias("fresh_value"),
        F.max("stored_id").alias("stored_id"),
        max_by("value", "stored_id").alias("stored_value"),
        count("stored_id").alias("stored_rows"),
    )


def merge_with_actions(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Upsert ticks or bars into stored bars and label each key with its `action`. Fresh rows win ties on id.

    `is_changed` is false only if the key had exactly one stored row and it equals the merged row.
    """
    fresh_id = col("fresh_id")
    stored_id = col("stored_id")
    latest_id = greatest(fresh_id, stored_id)
    action = (
        when(stored_id.isNull(), "inserted")
        .when(fresh_id.isNull(), "retained")
        .when(fresh_id > stored_id, "updated")
        .otherwise("unchanged")
    )
    value = when(fresh_id == latest_id, col("fresh_value")).otherwise(
        col("stored_value")
    )
    is_unchanged = (
        (col("stored_rows") == 1)
        & (stored_id == latest_id)
        & value.eqNullSafe(col("stored_value"))
    )
    return join_latest_by_key(fresh, stored).select(
        latest_id.alias("id"),
        "code",
        value.alias("value"),
        "datetime",
        stored_id.alias("old_id"),
        action.alias("action"),
        (~is_unchanged).alias("is_changed"),
    )


def merge(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Upsert `fresh` into the stored bars, returning one row for every exact key in either input."""
    return merge_with_actions(fresh, stored).select(*SERIES_COLUMNS)


def merge_rolled_up(
    finer: DataFrame, stored: DataFrame, width: int = BAR_MINUTES
) -> DataFrame:
    """Roll up ticks or finer bars and upsert them into the stored `width`-minute bars."""
    return merge_with_changes(finer, stored, width).drop("is_changed")


def merge_with_changes(
    fresh: DataFrame, stored: DataFrame, width: int | None = None
) -> DataFrame:
    """Return the result of `merge`, or of `merge_rolled_up` if `width` is given, with an `is_changed` flag per bar.

    Ties on id prefer fresh rows over stored rows, then the later timestamp. This ordering is encoded in a single
    decimal, because ranking by a struct would make Spark use a sort aggregate instead of a hash aggregate.
    """
    if width is None:
        return merge_with_actions(fresh, stored).select(*SERIES_COLUMNS, "is_changed")
    timestamp = col("datetime")
    is_stored = col("offset") < 0
    bar_start = bucket_start(timestamp, width)
    fresh_with_offset = fresh.select(
        *SERIES_COLUMNS,
        zeroifnull(micros_between(bar_start, timestamp)).alias("offset"),
    )
    latest_id = F.max("id")
    value = max_by(
        "value", col("id").cast("decimal(19)") * RANKS_PER_ID + col("offset")
    )
    stored_id, stored_value = (
        F.max(when(is_stored, col(name))) for name in ("id", "value")
    )
    is_unchanged = (
        (count_if(is_stored) == 1)
        & (stored_id == latest_id)
        & value.eqNullSafe(stored_value)
    )
    return (
        fresh_with_offset.withColumn("datetime", bar_start)
        .unionByName(stored.select(*SERIES_COLUMNS, lit(-1).alias("offset")))
        .groupBy(*SERIES_KEY)
        .agg(
            latest_id.alias("id"),
            value.alias("value"),
            (~is_unchanged).alias("is_changed"),
        )
        .select(*SERIES_COLUMNS, "is_changed")
    )
