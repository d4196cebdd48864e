"""Market analytics over the tick log.

All queries use only ticks with an instrument, a timestamp and a finite, positive price. Returns are log returns
between two bars exactly five minutes apart.
"""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.analytics import (
    backtest,
    correlation,
    indicators,
    market,
    prices,
    risk,
    shapes,
)
from quoteloom.operators.quotes import get_distinct_fetches
from quoteloom.sources.dataset import Dataset


def ohlc_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Build five-minute OHLC candles. Open and close are determined by quote time, not arrival order."""
    return prices.build_candles(Dataset(spark, folder).ticks)


def daily_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each instrument's daily closes, with the change from its previous available close."""
    return prices.get_daily_closes(Dataset(spark, folder).ticks)


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each day's top ten gainers (`up`) and losers (`down`) by the ratio of consecutive closes."""
    return prices.find_top_movers(Dataset(spark, folder).ticks)


def gap_filled_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill missing bars to produce an evenly spaced series for models and charts.

    `source_time` identifies the bar that a value comes from. Values are never filled across days.
    """
    return prices.forward_fill_bars(Dataset(spark, folder).ticks)


def price_as_of_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each raw quote to the tick log to get its instrument's price at fetch time.

    Unparseable fetches are priced too. The tick columns are null if the log has no tick as of that time.
    """
    dataset = Dataset(spark, folder)
    return prices.join_prices_as_of(
        get_distinct_fetches(dataset.raw_quotes), dataset.ticks
    )


def time_weighted_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP). Weighting by duration avoids polling frequency bias."""
    return prices.compute_twap(Dataset(spark, folder).ticks)


def moving_average_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Bollinger bands over 20 five-minute bars. The bands are null until an instrument has 20 bars."""
    return indicators.compute_bollinger_bands(Dataset(spark, folder).ticks)


def smoothed_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the MACD components and the RSI for every five-minute bar."""
    return indicators.compute_macd_and_rsi(Dataset(spark, folder).ticks)


def breakout_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest buying at a new high and selling at a new low over 12, 24 or 48 bars, and return every trade."""
    return backtest.backtest_breakout_strategy(Dataset(spark, folder).ticks)


def realized_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily realized volatility per instrument from returns between adjacent bars only. Not annualized."""
    return risk.compute_daily_volatility(Dataset(spark, folder).ticks)


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each instrument's maximum drawdown, with its peak and trough bars."""
    return risk.compute_max_drawdowns(Dataset(spark, folder).ticks)


def clipped_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute volatility that is robust to bad ticks by sigma-clipping returns at four standard deviations.

    Also reports the number of `discarded` returns and the number of clipping iterations.
    """
    return risk.compute_sigma_clipped_stddev(Dataset(spark, folder).ticks)


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 1st, 5th, 50th, 95th and 99th percentiles of market-wide returns for each day."""
    return risk.compute_return_quantiles(Dataset(spark, folder).ticks)


def market_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a chain-linked benchmark index (base 100) from the median return of the collected instruments.

    Each five-minute step also counts the advancing, declining and unchanged instruments.
    """
    return market.compute_chained_index(Dataset(spark, folder).ticks)


def market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each instrument's beta and R-squared against the median return of all instruments."""
    return market.compute_betas(Dataset(spark, folder).ticks)


def market_factor_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the first principal component of all instruments' returns, as one `loading` per instrument."""
    return market.compute_factor_loadings(Dataset(spark, folder).ticks)


def correlated_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each instrument's five most correlated peers, as candidates for hedges and pair trades."""
    return correlation.find_top_correlated_peers(Dataset(spark, folder).ticks)


def correlation_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Infer sectors as the connected components of instruments linked by correlations of 0.6 or more.

    Each group is identified by its first code.
    """
    return correlation.find_correlated_groups(Dataset(spark, folder).ticks)


def similar_days(spark: SparkSession, folder: str) -> DataFrame:
    """For each instrument and day, find the five days, of any instrument, with the most similar price path.

    The nearest-neighbour search is approximate: a few percent of the results may not be in the true top five.
    """
    return shapes.find_similar_days(Dataset(spark, folder).ticks)
