"""Cleaned price series used by all analytics.

Aggregating ticks into five-minute bars also removes data skew: however often an instrument is polled, it has at most
288 bars a day.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, date_add, explode, floor

from quoteloom.functions.clock import BAR_MINUTES, day_of, midnight
from quoteloom.functions.quotes import is_valid_price, log_ratio
from quoteloom.operators.bars import keep_latest, roll_up_with_bucket_index
from quoteloom.rules import MINUTES_PER_DAY

BARS_PER_DAY = MINUTES_PER_DAY // BAR_MINUTES
# Minimum number of returns required to report statistics for an instrument or a pair.
MIN_RETURNS = 30


def quote_day(time_col: str) -> Column:
    """Return the date of `time_col`, aliased as `quote_day`."""
    return day_of(col(time_col)).alias("quote_day")


def filter_keyed_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a non-null instrument code and timestamp."""
    return ticks.filter("code IS NOT NULL AND datetime IS NOT NULL")


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a non-null code and timestamp and a finite, positive price."""
    return filter_keyed_ticks(ticks).filter(is_valid_price(col("value")))


def get_latest_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return the valid ticks not superseded by a later valid tick, with a `quote_day` column added."""
    return keep_latest(filter_valid_ticks(ticks)).select("*", quote_day("datetime"))


def build_price_bars(ticks: DataFrame) -> DataFrame:
    """Aggregate valid ticks into five-minute bars with `code`, `bucket` index, `bar_time` and `value`."""
    return roll_up_with_bucket_index(filter_valid_ticks(ticks)).selectExpr(
        "code", "bucket", "datetime AS bar_time", "value"
    )


def _day_of_bucket(bucket: Column) -> Column:
    return date_add(
        day_of(midnight(date.min)), floor(bucket / BARS_PER_DAY).cast("int")
    )


def with_offset_values(bars: DataFrame, offsets: Mapping[str, int]) -> DataFrame:
    """Add `quote_day` and a column per named offset: the value exactly that many buckets later (earlier if negative).

    The window is partitioned by instrument and day. Bars near midnight are replicated to the adjacent day's partition.
    """
    bucket = col("bucket")
    target_days = [
        _day_of_bucket(bucket - offset)
        for offset in (max(0, *offsets.values()), min(0, *offsets.values()))
    ]
    window = Window.partitionBy("code", "quote_day").orderBy(bucket)
    offset_cols = {
        name: F.max("value").over(window.rangeBetween(offset, offset))
        for name, offset in offsets.items()
    }
    return (
        bars.withColumn("quote_day", explode(array_distinct(array(*target_days))))
        .withColumns(offset_cols)
        .filter(col("quote_day") == _day_of_bucket(bucket))
    )


def compute_bar_returns(ticks: DataFrame) -> DataFrame:
    """Compute each bar's `log_return` relative to the bar exactly five minutes earlier. Returns never span gaps."""
    log_return = log_ratio(col("value"), col("previous"))
    return (
        with_offset_values(build_price_bars(ticks), {"previous": -1})
        .filter("previous IS NOT NULL")
        .select(
            "code", "quote_day", "bucket", "bar_time", log_return.alias("log_return")
        )
    )
