"""Feed quality checks on the tick log: out-of-order ticks, stale prices and price spikes."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, struct

from quoteloom.analytics.series import (
    filter_keyed_ticks,
    get_latest_valid_ticks,
    filter_valid_ticks,
)
from quoteloom.functions.clock import minutes, seconds_between
from quoteloom.functions.quotes import normalize_code
from quoteloom.operators.ordered import OrderedGroups
from quoteloom.operators.ranking import with_local_median
from quoteloom.operators.runs import find_value_runs
from quoteloom.schemas import SERIES_COLUMNS
from quoteloom.session import materialize


def find_out_of_order_ticks(ticks: DataFrame) -> DataFrame:
    """Find ticks timestamped earlier than the same instrument's previous tick in arrival order."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_id": lag("id").over(window),
            "previous_datetime": lag("datetime").over(window),
        }

    time = col("datetime")
    previous_time = col("previous_datetime")
    with_previous = OrderedGroups.sliding(
        filter_keyed_ticks(ticks).drop("value"), ["code"], ["id"], build_lag_columns
    )
    return with_previous.rows.filter(time < previous_time).withColumn(
        "seconds_back", seconds_between(time, previous_time)
    )


def find_stale_price_runs(
    ticks: DataFrame, min_quotes: int = 5, min_minutes: int = 15
) -> DataFrame:
    """Find intraday runs of an unchanged price that span at least `min_quotes` quotes and `min_minutes` minutes."""
    return (
        find_value_runs(
            get_latest_valid_ticks(ticks), ["code", "quote_day"], "datetime"
        )
        .filter(
            (col("length") >= min_quotes)
            & (col("last") >= col("first") + minutes(min_minutes))
        )
        .withColumnsRenamed(
            {"first": "run_start", "last": "run_end", "length": "quote_count"}
        )
        .select("code", "run_start", "run_end", "value", "quote_count")
    )


def find_price_spikes(
    ticks: DataFrame,
    threshold_pct: float = 10,
    half_window: int = 5,
    min_ticks: int = 5,
) -> DataFrame:
    """Find ticks that deviate from the rolling median by more than `threshold_pct` percent.

    The window covers the tick itself and `half_window` ticks on either side in time order.
    """
    median = col("local_median")
    return (
        with_local_median(
            filter_valid_ticks(ticks),
            ["code"],
            ["datetime", "id"],
            "value",
            half_window,
        )
        .filter(
            (col("local_count") >= min_ticks)
            & (100 / threshold_pct * F.abs(col("value") - median) > median)
        )
        .select(*SERIES_COLUMNS, median)
    )


def find_code_variants(ticks: DataFrame) -> DataFrame:
    """Find codes that differ from a more frequent one only in case, character width or surrounding whitespace.

    All jobs match codes exactly, so these ticks are missing from the bars of their canonical `usual_code`. If variants
    are equally frequent, the normalized upper-case one is canonical.
    """
    code_counts = (
        ticks.filter("code IS NOT NULL")
        .groupBy("code")
        .agg(count("*").alias("tick_count"))
    )
    code_counts = materialize(
        code_counts.withColumn("normalized", normalize_code(col("code")))
    )
    return (
        OrderedGroups.of(code_counts, ["normalized"], ["code"])
        .with_group_max(
            "usual", struct("tick_count", col("code") == col("normalized"), "code")
        )
        .rows.filter("code <> usual.code")
        .selectExpr(
            "code",
            "tick_count",
            "usual.code AS usual_code",
            "usual.tick_count AS usual_tick_count",
        )
    )
