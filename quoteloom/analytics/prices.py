"""Price aggregations and lookups for charts and reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    lead,
    max_by,
    min_by,
    sequence,
    when,
)

from quoteloom.analytics.series import (
    build_price_bars,
    quote_day,
    get_latest_valid_ticks,
    filter_valid_ticks,
)
from quoteloom.functions.clock import (
    BAR_MINUTES,
    bucket_start,
    day_of,
    minutes,
    seconds_between,
    time_id_sort_key,
)
from quoteloom.operators.joins import join_as_of
from quoteloom.operators.ordered import OrderedGroups
from quoteloom.operators.ranking import top_per_group


def build_candles(ticks: DataFrame, bucket_minutes: int = BAR_MINUTES) -> DataFrame:
    """Build an OHLC candle per time bucket, in quote-time order. Superseded prices are excluded."""
    return (
        get_latest_valid_ticks(ticks)
        .groupBy(
            "code", bucket_start(col("datetime"), bucket_minutes).alias("bar_time")
        )
        .agg(
            min_by("value", "datetime").alias("open_value"),
            F.max("value").alias("high_value"),
            F.min("value").alias("low_value"),
            max_by("value", "datetime").alias("close_value"),
            F.count("*").alias("quote_count"),
        )
    )


def get_daily_closes(ticks: DataFrame) -> DataFrame:
    """Return each instrument's daily close (the price at its latest quote time) along with its previous close.

    The window runs over one row per day, so its size depends only on the number of days.
    """
    window = Window.partitionBy("code").orderBy("quote_day")
    sort_key = time_id_sort_key(col("datetime"), col("id"))
    return (
        filter_valid_ticks(ticks)
        .groupBy("code", quote_day("datetime"))
        .agg(
            F.max("datetime").alias("close_time"),
            max_by("value", sort_key).alias("close_value"),
        )
        .withColumn("previous_day", lag("quote_day").over(window))
        .withColumn("previous_close", lag("close_value").over(window))
        .withColumn("change_rate", col("close_value") / col("previous_close") - 1)
    )


def find_top_movers(ticks: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's top `count` gainers and losers by close-to-close return."""
    ratio = col("ratio")
    daily_changes = (
        get_daily_closes(ticks)
        .withColumn("ratio", col("close_value") / col("previous_close"))
        .filter(ratio != 1)
        .withColumn("direction", when(ratio > 1, "up").otherwise("down"))
    )
    largest_change_first = when(ratio > 1, -ratio).otherwise(ratio)
    return top_per_group(
        daily_changes, ["quote_day", "direction"], [largest_change_first, "code"], count
    ).select("quote_day", "direction", "place", "code", "close_value", "ratio")


def forward_fill_bars(ticks: DataFrame) -> DataFrame:
    """Forward-fill prices onto a regular five-minute grid from each day's first bar to its last."""
    time = col("source_time")
    step = minutes(BAR_MINUTES)
    day_window = Window.partitionBy("code", day_of(time)).orderBy(time)
    return (
        build_price_bars(ticks)
        .withColumnRenamed("bar_time", "source_time")
        .withColumn("stands_until", coalesce(lead(time).over(day_window) - step, time))
        .select(
            "code",
            explode(sequence(time, "stands_until", step)).alias("bar_time"),
            "value",
            time,
        )
        .withColumn("is_filled", col("bar_time") != time)
    )


def join_prices_as_of(fetches: DataFrame, ticks: DataFrame) -> DataFrame:
    """As-of join distinct fetches to the latest logged quote at or before their `local_time`, with no age limit."""
    quotes = get_latest_valid_ticks(ticks).drop("quote_day")
    matched = join_as_of(
        fetches,
        quotes,
        ["code"],
        "fetch_id",
        event_time="local_time",
        state_time="datetime",
    )
    return matched.selectExpr(
        *fetches.columns,
        "state.id AS tick_id",
        "state.datetime AS tick_time",
        "state.value"
    )


def compute_twap(ticks: DataFrame) -> DataFrame:
    """Compute the time-weighted average price per instrument and day, weighting each quote by the time to the next."""
    time = col("datetime")
    with_durations = OrderedGroups.sliding(
        get_latest_valid_ticks(ticks),
        ["code", "quote_day"],
        ["datetime"],
        lambda window: {"stood": seconds_between(time, lead(time).over(window))},
    )
    weighted_mean = F.sum(col("value") * col("stood")) / F.sum("stood")
    return with_durations.rows.groupBy("code", "quote_day").agg(
        F.count("*").alias("quote_count"),
        seconds_between(F.min(time), F.max(time)).alias("covered_seconds"),
        coalesce(weighted_mean, F.max("value")).alias("average_price"),
    )
