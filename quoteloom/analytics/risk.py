"""Risk metrics: volatility, drawdowns and tail quantiles of returns."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
)

from quoteloom.analytics.series import (
    MIN_RETURNS,
    compute_bar_returns,
    build_price_bars,
)
from quoteloom.operators.ordered import OrderedGroups
from quoteloom.session import materialize

TAIL_PERCENTS = (1, 5, 50, 95, 99)


def compute_daily_volatility(ticks: DataFrame) -> DataFrame:
    """Compute realized volatility (root sum of squared returns) and the max absolute return per instrument and day."""
    log_return = col("log_return")
    return (
        compute_bar_returns(ticks)
        .groupBy("code", "quote_day")
        .agg(
            count("*").alias("return_count"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def compute_max_drawdowns(ticks: DataFrame) -> DataFrame:
    """Compute each instrument's maximum drawdown. Ties go to the earliest peak and trough."""
    time = col("bar_time")
    bars = OrderedGroups.of(build_price_bars(ticks), ["code"], ["bucket"])
    with_peaks = bars.with_running_max(
        "peak", struct("value", (-col("bucket")).alias("earliness"), time)
    ).rows
    ratio = (col("value") / col("peak.value")).alias("ratio")
    return (
        with_peaks.groupBy("code")
        .agg(F.min(struct(ratio, time, "value", "peak")).alias("trough"))
        .selectExpr(
            "code",
            "trough.peak.bar_time AS peak_time",
            "trough.peak.value AS peak_value",
            "trough.bar_time AS trough_time",
            "trough.value AS trough_value",
            "1 - trough.ratio AS drawdown",
        )
    )


def compute_sigma_clipped_stddev(
    ticks: DataFrame, max_stddevs: float = 4.0, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute each instrument's standard deviation of returns, iteratively removing outliers until none remain.

    An outlier is more than `max_stddevs` standard deviations from the mean of the remaining returns. The remaining
    returns always form an interval, so the only state is one row of statistics per instrument. Each iteration runs
    one aggregation over the instruments that still have an outlier.
    """
    if max_stddevs < 1:
        raise ValueError("a limit below one deviation could discard every return")
    log_return = col("log_return")
    agg_exprs = [
        count("*").alias("kept"),
        avg(log_return).alias("mean"),
        stddev_pop(log_return).alias("deviation"),
        F.min(log_return).alias("lowest"),
        F.max(log_return).alias("highest"),
    ]

    def is_inlier(value: Column) -> Column:
        return F.abs(value - col("mean")) <= max_stddevs * col("deviation")

    lowest = col("lowest")
    highest = col("highest")
    is_converged = (lowest == highest) | (is_inlier(lowest) & is_inlier(highest))

    returns_by_day = materialize(
        compute_bar_returns(ticks)
        .groupBy("code", "quote_day")
        .agg(collect_list(log_return).alias("moves"))
    )
    exploded_returns = explode("moves").alias("log_return")
    state = materialize(
        returns_by_day.select("code", exploded_returns)
        .groupBy("code")
        .agg(count("*").alias("return_count"), *agg_exprs)
        .filter(col("return_count") >= min_returns)
    )
    states = [state]
    while not state.filter(~is_converged).isEmpty():
        state = materialize(
            returns_by_day.join(state.filter(~is_converged), "code")
            .select(*state.columns, exploded_returns)
            .filter(log_return.between(lowest, highest) & is_inlier(log_return))
            .groupBy("code", "return_count")
            .agg(*agg_exprs)
        )
        states.append(state)

    converged_states = [
        state.filter(is_converged).withColumn("rounds", lit(i))
        for i, state in enumerate(states)
    ]
    return reduce(DataFrame.unionByName, converged_states).selectExpr(
        "code",
        "return_count",
        "rounds",
        "return_count - kept AS discarded",
        "deviation",
    )


def compute_return_quantiles(
    ticks: DataFrame, percentiles: Sequence[int] = TAIL_PERCENTS, accuracy: int = 2000
) -> DataFrame:
    """Estimate percentiles of each day's returns across all instruments, with a rank error of at most `1 / accuracy`."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        compute_bar_returns(ticks)
        .groupBy("quote_day")
        .agg(
            count("*").alias("return_count"),
            percentile_approx("log_return", probabilities, accuracy).alias("estimate"),
        )
        .withColumn("percent", lit(list(percentiles)))
        .select("quote_day", "return_count", inline(arrays_zip("percent", "estimate")))
        .select("quote_day", "percent", "return_count", "estimate")
    )
