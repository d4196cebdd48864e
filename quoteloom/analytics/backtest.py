"""Backtests of trading strategies over each instrument's full history of five-minute bars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lag, lead, lit, struct, when

from quoteloom.analytics.series import build_price_bars
from quoteloom.operators.ordered import OrderedGroups
from quoteloom.session import materialize

LOOKBACKS = (12, 24, 48)


def backtest_breakout_strategy(
    ticks: DataFrame, lookbacks: Sequence[int] = LOOKBACKS
) -> DataFrame:
    """Return breakout trades per lookback: buy above the high of the last `lookback` bars and sell below their low.

    Orders are filled at the next bar, even across gaps and days. A trade that is never closed has a null exit.

    The position depends only on the latest signal, so no sequential scan is needed: a signal becomes an order only if
    it differs from the previous signal.
    """
    lookbacks = sorted(set(lookbacks))
    if not lookbacks or lookbacks[0] < 1:
        raise ValueError(
            "at least one lookback is needed, and each must be a bar or more"
        )

    def build_signal_columns(window: WindowSpec) -> dict[str, Column]:
        def build_signal(lookback: int) -> Column:
            value = col("value")
            frame = window.rowsBetween(-lookback, -1)
            is_buy = when(value > F.max(value).over(frame), True).when(
                value < F.min(value).over(frame), False
            )
            has_history = lag(value, lookback).over(window).isNotNull()
            return struct(
                lit(lookback).alias("lookback"),
                when(has_history, is_buy).alias("is_buy"),
            )

        return {
            "signals": array(*map(build_signal, lookbacks)),
            "fill": lead(struct("bar_time", "value")).over(window),
        }

    def with_window_column(df: DataFrame, name: str, window_expr: Column) -> DataFrame:
        df = materialize(df)
        group_keys = ["code", "lookback"]
        return OrderedGroups.sliding(
            df, group_keys, ["bucket"], lambda window: {name: window_expr.over(window)}
        ).rows

    bars = OrderedGroups.sliding(
        build_price_bars(ticks),
        ["code"],
        ["bucket"],
        build_signal_columns,
        reach=lookbacks[-1],
    ).rows
    signals = bars.select("code", "bucket", "fill", inline("signals")).filter(
        "is_buy IS NOT NULL AND fill IS NOT NULL"
    )
    orders = with_window_column(
        signals, "was_open", lag("is_buy", default=False)
    ).filter("is_buy <> was_open")
    return (
        with_window_column(orders, "sale", lead("fill"))
        .filter("is_buy")
        .selectExpr(
            "code",
            "lookback",
            "fill.bar_time AS entry_time",
            "fill.value AS entry_value",
            "sale.bar_time AS exit_time",
            "sale.value AS exit_value",
            "sale.value / fill.value AS ratio",
        )
    )
