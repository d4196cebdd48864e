"""Market-wide returns and each instrument's exposure to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    lit,
    regr_r2,
    regr_slope,
    sqrt,
    var_pop,
    when,
)

from quoteloom.analytics.series import MIN_RETURNS, compute_bar_returns
from quoteloom.operators.factors import compute_leading_factor
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.ranking import with_median_flag
from quoteloom.operators.recurrence import compute_decayed_sums
from quoteloom.session import materialize


def aggregate_market_returns(returns: DataFrame) -> DataFrame:
    """Compute the exact median `market_return` and advance/decline counts per bar time from materialized returns."""
    log_return = col("log_return")
    return (
        with_median_flag(returns, ["bar_time"], ["log_return", "code"])
        .groupBy("bar_time")
        .agg(
            count_if(log_return > 0).alias("advancing"),
            count_if(log_return < 0).alias("declining"),
            count_if(log_return == 0).alias("unchanged"),
            avg(when(col("is_middle"), log_return)).alias("market_return"),
        )
    )


def compute_chained_index(ticks: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compute five-minute market breadth and an index that compounds the median return across days."""
    market_returns = materialize(
        aggregate_market_returns(materialize(compute_bar_returns(ticks)))
    )
    cumulative_returns = compute_decayed_sums(
        market_returns, [], "bar_time", {"market_return": 1.0}
    )
    return cumulative_returns.withColumn(
        "index_level", base_level * exp("market_return")
    ).drop("market_return")


def _is_non_constant(column: str) -> Column:
    return F.min(column) < F.max(column)


def compute_betas(ticks: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Compute each instrument's beta and R-squared by least-squares regression of its returns on the market's."""
    returns = materialize(compute_bar_returns(ticks))
    market_returns = materialize(
        aggregate_market_returns(returns).select("bar_time", "market_return")
    )
    regr_cols = ("log_return", "market_return")
    return (
        join_lookup(returns, market_returns, "bar_time", spread_by="code")
        .groupBy("code")
        .agg(
            count("*").alias("return_count"),
            when(_is_non_constant("market_return"), regr_slope(*regr_cols)).alias(
                "beta"
            ),
            when(
                _is_non_constant("market_return") & _is_non_constant("log_return"),
                regr_r2(*regr_cols),
            ).alias("r_squared"),
        )
        .filter(col("return_count") >= min_returns)
    )


def compute_factor_loadings(
    ticks: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute each instrument's loading on the first principal component of the standardized returns."""
    log_return = col("log_return")
    returns = materialize(compute_bar_returns(ticks))
    stats = materialize(
        returns.groupBy("code")
        .agg(
            count("*").alias("return_count"),
            avg(log_return).alias("mean"),
            sqrt(var_pop(log_return) * count("*")).alias("length"),
            _is_non_constant("log_return").alias("varies"),
        )
        .filter(col("varies") & (col("return_count") >= min_returns))
    )
    standardized = (log_return - col("mean")) / col("length")
    eigenvalue, loadings = compute_leading_factor(
        returns.join(stats, "code").withColumn("entry", standardized), "code", "bucket"
    )
    explained_variance_ratio = eigenvalue / max(1, stats.count())
    return stats.join(loadings, "code").select(
        "code",
        "return_count",
        "loading",
        lit(explained_variance_ratio).alias("explained_share"),
    )
