"""Metrics for tuning the polling schedule: fetch yield and observed trading sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    first,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    second,
    when,
)

from quoteloom.analytics.series import build_price_bars, quote_day
from quoteloom.functions.clock import minutes
from quoteloom.schemas import SERIES_KEY


def compute_fetch_yield_by_second(outcomes: DataFrame) -> DataFrame:
    """Measure how validated fetches contribute to the one-minute bars, grouped by second of the minute.

    `first_seen` counts the bars first fetched in that second, and `only_seen` those fetched in no other second.
    `revised` counts the bars whose final value was fetched in that second and differs from their first value.
    Each bar is pre-aggregated to one row per second, so a window partition holds at most 60 rows.
    """
    is_valid = col("is_valid")
    bar_window = Window.partitionBy(is_valid, *SERIES_KEY)
    earliest_first = bar_window.orderBy("first_id")
    latest_first = bar_window.orderBy(desc("last_id"))
    is_first = row_number().over(earliest_first) == 1
    value_changed = col("last_value") != first("first_value").over(earliest_first)
    contribution_flags = {
        "first_seen": is_first,
        "only_seen": is_first & lead("second").over(earliest_first).isNull(),
        "revised": (row_number().over(latest_first) == 1) & value_changed,
    }
    return (
        outcomes.withColumns(
            {"is_valid": col("reason").isNull(), "second": second("local_time")}
        )
        .groupBy(is_valid, *SERIES_KEY, "second")
        .agg(
            count("*").alias("fetches"),
            F.min("fetch_id").alias("first_id"),
            min_by("value", "fetch_id").alias("first_value"),
            F.max("fetch_id").alias("last_id"),
            max_by("value", "fetch_id").alias("last_value"),
        )
        .withColumns(contribution_flags)
        .groupBy("second")
        .agg(
            F.sum("fetches").alias("fetches"),
            F.sum(when(is_valid, col("fetches")).otherwise(0)).alias("valid"),
            *[
                count_if(is_valid & col(name)).alias(name)
                for name in contribution_flags
            ],
        )
    )


def infer_trading_sessions(
    ticks: DataFrame, max_gap_minutes: int = 30, min_buckets: int = 3
) -> DataFrame:
    """Infer each day's trading sessions from quote times, at five-minute resolution.

    A closed market repeats its last quote, so new quote times appear only while it is open. A quote from any
    instrument counts as activity, and a gap longer than `max_gap_minutes` starts a new session. Sessions with
    fewer than `min_buckets` buckets are treated as isolated closing quotes and dropped.
    """
    day_window = Window.partitionBy("quote_day").orderBy("bar_time")
    is_new_session = col("bar_time") > lag("bar_time").over(day_window) + minutes(
        max_gap_minutes
    )
    return (
        build_price_bars(ticks)
        .groupBy(quote_day("bar_time"), "bar_time")
        .agg(count("*").alias("instruments"))
        .withColumn("stretch", count_if(is_new_session).over(day_window))
        .groupBy("quote_day", "stretch")
        .agg(
            F.min("bar_time").alias("first_bar"),
            F.max("bar_time").alias("last_bar"),
            F.max("instruments").alias("peak_instruments"),
            count("*").alias("buckets"),
        )
        .filter(col("buckets") >= min_buckets)
        .drop("stretch", "buckets")
    )
