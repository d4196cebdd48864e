"""Technical indicators over each instrument's full history of five-minute bars."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lag,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from quoteloom.analytics.series import build_price_bars
from quoteloom.operators.ordered import OrderedGroups
from quoteloom.operators.recurrence import compute_decayed_sums

# Standard smoothing factors: MACD with spans of 12, 26 and 9 bars, and Wilder's RSI over 14.
FAST_EMA_ALPHA = 2 / 13
SLOW_EMA_ALPHA = 2 / 27
SIGNAL_EMA_ALPHA = 1 / 5
RSI_ALPHA = 1 / 14


def compute_bollinger_bands(
    ticks: DataFrame, window_size: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute the moving average over `window_size` bars, with bands `num_stddevs` standard deviations either side."""

    def build_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - window_size, 0)
        is_full = count("*").over(frame) == window_size
        return {
            "mean": when(is_full, avg("value").over(frame)),
            "spread": when(is_full, stddev_pop("value").over(frame) * num_stddevs),
        }

    bars = OrderedGroups.sliding(
        build_price_bars(ticks),
        ["code"],
        ["bucket"],
        build_rolling_stats,
        reach=window_size,
    ).rows
    band_offset = col("spread")
    # Summing equal values can introduce rounding error, so use the value itself when the window is constant.
    average = when(band_offset == 0, col("value")).otherwise(col("mean"))
    return bars.select(
        "code",
        "bar_time",
        "value",
        average.alias("average"),
        (average + band_offset).alias("upper_band"),
        (average - band_offset).alias("lower_band"),
    )


def compute_macd_and_rsi(ticks: DataFrame) -> DataFrame:
    """Compute the fast and slow exponential moving averages (EMAs), the MACD signal line and the RSI.

    History is not truncated: every bar's result depends on all earlier bars of its instrument.
    """
    bars = OrderedGroups.sliding(
        build_price_bars(ticks),
        ["code"],
        ["bucket"],
        lambda window: {
            "one_back": lag("value").over(window),
            "two_back": lag("value", 2).over(window),
        },
        reach=2,
    ).rows
    value = col("value")
    change = col("value") - col("one_back")
    is_first_value = col("one_back").isNull()
    is_first_change = col("two_back").isNull()
    # Per EMA: its input, its smoothing factor, and the condition for the seed row, whose input is not weighted.
    ema_specs = {
        "ema_fast": (value, FAST_EMA_ALPHA, is_first_value),
        "ema_slow": (value, SLOW_EMA_ALPHA, is_first_value),
        "ema_signal": (value, SIGNAL_EMA_ALPHA, is_first_value),
        "gain": (greatest(change, lit(0.0)), RSI_ALPHA, is_first_change),
        "loss": (greatest(-change, lit(0.0)), RSI_ALPHA, is_first_change),
    }
    terms = [
        when(is_seed, input_col).otherwise(input_col * alpha).alias(name)
        for name, (input_col, alpha, is_seed) in ema_specs.items()
    ]
    decays = {name: 1 - alpha for name, (_, alpha, _) in ema_specs.items()}
    return compute_decayed_sums(
        bars.select("code", "bar_time", *terms), ["code"], "bar_time", decays
    ).select(
        "code",
        "bar_time",
        "ema_fast",
        "ema_slow",
        (
            _apply_signal_ema("ema_fast", FAST_EMA_ALPHA)
            - _apply_signal_ema("ema_slow", SLOW_EMA_ALPHA)
        ).alias("signal_line"),
        (100 * try_divide("gain", col("gain") + col("loss"))).alias("rsi"),
    )


def _apply_signal_ema(ema_col: str, alpha: float) -> Column:
    """Smooth an EMA column again with the signal line's smoothing factor.

    By partial fractions, the result is a fixed linear combination of the two single EMAs, so no second pass is needed.
    """
    coefficient = SIGNAL_EMA_ALPHA * (1 - alpha) / (SIGNAL_EMA_ALPHA - alpha)
    return col("ema_signal") + coefficient * (col(ema_col) - col("ema_signal"))
