"""Logistic regression that predicts whether an instrument's next five-minute bar will be higher."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import atan, avg, col, exp, when, zeroifnull

from quoteloom.analytics.series import build_price_bars, with_offset_values
from quoteloom.functions.clock import BAR_MINUTES, midnight, minutes
from quoteloom.functions.quotes import log_ratio
from quoteloom.models.linear import LinearModel
from quoteloom.operators.joins import join_lookup
from quoteloom.session import materialize

FEATURES = ("own_move", "earlier_move", "market_move")
# Returns are soft-clipped from about this magnitude, so that bad ticks cannot dominate the fit.
LARGE_RETURN = 0.005
# Fallback when there is too little training data: treat the last return as a weak momentum signal.
MOMENTUM_BASELINE = LinearModel(0.0, dict.fromkeys(FEATURES, 0.0) | {"own_move": 0.5})


def _bounded_return(end_column: str, start_column: str) -> Column:
    return atan(log_ratio(col(end_column), col(start_column)) / LARGE_RETURN)


def direction_examples(ticks: DataFrame) -> DataFrame:
    """Build one example per bar that has a return, with features as of the bar's close and the label `went_up`."""
    value = col("value")
    next_value = col("one_ahead")
    bars = materialize(
        with_offset_values(
            build_price_bars(ticks), {"two_back": -2, "one_back": -1, "one_ahead": 1}
        )
        .filter("one_back IS NOT NULL")
        .select(
            "code",
            "bar_time",
            _bounded_return("value", "one_back").alias("own_move"),
            zeroifnull(_bounded_return("one_back", "two_back")).alias("earlier_move"),
            when(next_value != value, next_value > value).alias("went_up"),
        )
    )
    market_returns = materialize(
        bars.groupBy("bar_time").agg(avg("own_move").alias("market_move"))
    )
    return join_lookup(bars, market_returns, "bar_time", spread_by="code")


def train_direction(examples: DataFrame, before: date) -> LinearModel:
    """Train on the examples whose label was known before the start of the day `before`."""
    label_time = col("bar_time") + minutes(BAR_MINUTES)
    training_set = examples.filter(
        col("went_up").isNotNull() & (label_time < midnight(before))
    )
    labelled = training_set.withColumn("label", col("went_up").cast("double"))
    return LinearModel.fit(LogisticRegression(tol=1e-5), labelled, MOMENTUM_BASELINE)


def score_direction(examples: DataFrame, model: LinearModel, since: date) -> DataFrame:
    """Predict the probability `p_up` for each example on or after `since`."""
    return examples.filter(col("bar_time") >= midnight(since)).select(
        "code", "bar_time", (1 / (1 + exp(-model.score()))).alias("p_up"), "went_up"
    )
