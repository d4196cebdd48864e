"""Tests for analytics on short series with hand-computed expected results."""

import math
from datetime import date, timedelta

import pytest

from quoteloom.analytics import backtest, correlation, indicators, market, prices, risk
from tests.support import assert_same_rows, at, frame, collect_tuples

MARKET_OPEN = at("2024-01-05 09:00")


def bar_time(step):
    return MARKET_OPEN + timedelta(minutes=5 * step)


def make_ticks(spark, start=MARKET_OPEN, **prices_by_code):
    """Create one tick per price at five-minute intervals. A price of None leaves a gap."""
    quotes = [
        (code, float(value), start + timedelta(minutes=5 * step))
        for code, values in prices_by_code.items()
        for step, value in enumerate(values)
        if value is not None
    ]
    return frame(spark, [(tick_id, *quote) for tick_id, quote in enumerate(quotes)])


def test_returns_span_midnight_but_not_gaps(spark):
    ticks = make_ticks(
        spark, start=at("2024-01-04 23:55"), A=[100, 200, None, 50, -1, 70]
    )
    assert_same_rows(
        collect_tuples(risk.compute_daily_volatility(ticks)),
        [("A", date(2024, 1, 5), 1, math.log(2), math.log(2))],
    )


def test_log_return_is_finite_when_price_ratio_overflows(spark):
    largest_move = (
        risk.compute_daily_volatility(make_ticks(spark, A=[1e-300, 1e300]))
        .first()
        .largest_move
    )
    assert largest_move == pytest.approx(600 * math.log(10))


def test_forward_fill_does_not_cross_day_boundary(spark):
    ticks = make_ticks(
        spark, start=at("2024-01-04 23:40"), A=[1, None, 2, None, None, 3]
    )
    assert [
        (row[2], row[4])
        for row in sorted(collect_tuples(prices.forward_fill_bars(ticks)))
    ] == [
        (1.0, False),
        (1.0, True),
        (2.0, False),
        (3.0, False),
    ]


def test_twap_weights_quotes_by_duration(spark):
    twap = prices.compute_twap(make_ticks(spark, A=[10, None, None, 20, 999], B=[7]))
    assert_same_rows(
        collect_tuples(twap.drop("quote_day")),
        [("A", 3, 1200.0, 12.5), ("B", 1, 0.0, 7.0)],
    )


def test_drawdown_ties_resolve_to_earliest_peak_and_trough(spark):
    drawdowns = risk.compute_max_drawdowns(
        make_ticks(spark, A=[8, 8, 4, 16, 8], B=[1, 2, 2])
    )
    expected = [
        ("A", bar_time(0), 8.0, bar_time(2), 4.0, 0.5),
        ("B", bar_time(0), 1.0, bar_time(0), 1.0, 0.0),
    ]
    assert_same_rows(collect_tuples(drawdowns), expected)


def test_constant_price_has_zero_width_bollinger_bands_and_null_rsi(spark):
    ticks = make_ticks(spark, A=[0.1] * 20)
    bands = [
        row[3:]
        for row in sorted(collect_tuples(indicators.compute_bollinger_bands(ticks)))
    ]
    assert bands == [(None, None, None)] * 19 + [(0.1, 0.1, 0.1)]
    assert indicators.compute_macd_and_rsi(ticks).filter("rsi IS NOT NULL").isEmpty()


def test_top_movers_break_ties_by_code_and_exclude_unchanged_prices(spark):
    ticks = make_ticks(
        spark,
        start=at("2024-01-04 23:55"),
        b=[1, 2],
        B=[2, 4],
        C=[1, 3],
        D=[2, 1],
        E=[5, 5],
    )
    rankings = collect_tuples(
        prices.find_top_movers(ticks, count=2).select("direction", "place", "code")
    )
    assert sorted(rankings) == [("down", 1, "D"), ("up", 1, "C"), ("up", 2, "B")]


def test_correlation_excludes_constant_returns_and_short_overlaps(spark):
    base_prices = [100 + step * step % 7 for step in range(31)]
    ticks = make_ticks(
        spark,
        A=base_prices,
        B=[2 * value for value in base_prices],
        C=[4 * value for value in base_prices],
        DOUBLING=[2**step for step in range(31)] + [5],
        FLAT=[9] * 31,
        SHORT=base_prices[:30],
    )
    peers = correlation.find_top_correlated_peers(ticks).select(
        "code", "place", "peer_code"
    )
    expected = [
        ("A", 1, "B"),
        ("A", 2, "C"),
        ("B", 1, "A"),
        ("B", 2, "C"),
        ("C", 1, "A"),
        ("C", 2, "B"),
    ]
    assert sorted(collect_tuples(peers)) == expected
    singletons = [(code, code, 1) for code in ("DOUBLING", "FLAT", "SHORT")]
    assert sorted(collect_tuples(correlation.find_correlated_groups(ticks))) == [
        *((code, "A", 3) for code in "ABC"),
        *singletons,
    ]


def test_beta_is_null_when_market_variance_is_zero(spark):
    ticks = make_ticks(
        spark, A=[100 + step % 3 for step in range(31)], B=[5] * 31, C=[6] * 31
    )
    assert sorted(collect_tuples(market.compute_betas(ticks))) == [
        (code, 30, None, None) for code in "ABC"
    ]


def test_breakouts_fill_at_next_bar_and_signal_on_last_bar_is_not_filled(spark):
    ticks = make_ticks(
        spark, A=[5, 4, 3, 6, None, 8, 9, 7, 4, 7, 8, 10], B=[1, 1, 1, 2]
    )
    assert sorted(collect_tuples(backtest.backtest_breakout_strategy(ticks, [2]))) == [
        ("A", 2, bar_time(5), 8.0, bar_time(8), 4.0, 0.5),
        ("A", 2, bar_time(11), 10.0, None, None, None),
    ]
