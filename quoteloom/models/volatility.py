"""Forecast an instrument's daily mean absolute return from its previous days.

The model works in log space and corrects the persistence forecast, which repeats the previous day. It learns
the strength of mean reversion towards the instrument's baseline, and how much to discount a day inflated by
one large move. A robust (Huber) loss limits the influence of days with bad ticks.
"""

from dataclasses import replace
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    exp,
    lag,
    least,
    lit,
    log,
    median,
    size,
    when,
)

from quoteloom.analytics.series import compute_bar_returns
from quoteloom.models.linear import LinearModel
from quoteloom.session import materialize

FEATURES = ("outlier_excess", "above_usual")
MIN_DAY_RETURNS = 6
BASELINE_WINDOW_DAYS = 10
# For the `calm` column, absolute returns are capped at this multiple of the day's median non-zero absolute return.
OUTLIER_CAP = 8
PERSISTENCE_BASELINE = LinearModel(0.0, dict.fromkeys(FEATURES, 0.0))


def volatility_examples(ticks: DataFrame) -> DataFrame:
    """Build the target `actual` and lagged features for each day with enough returns, except an instrument's first."""
    abs_return = F.abs("log_return")
    cap = col("typical") * OUTLIER_CAP
    capped_sum = aggregate("sizes", lit(0.0), lambda acc, x: acc + least(x, cap))
    daily_stats = (
        compute_bar_returns(ticks)
        .groupBy("code", "quote_day")
        .agg(
            avg(abs_return).alias("actual"),
            collect_list(abs_return).alias("sizes"),
            median(when(abs_return > 0, abs_return)).alias("typical"),
        )
        .filter((size("sizes") >= MIN_DAY_RETURNS) & (col("actual") > 0))
        .withColumn("calm", log(capped_sum / size("sizes")))
    )
    day_window = Window.partitionBy("code").orderBy("quote_day")
    previous = lag(log("actual")).over(day_window)
    previous_capped = lag("calm").over(day_window)
    baseline = avg("calm").over(day_window.rowsBetween(-BASELINE_WINDOW_DAYS, -1))
    examples = daily_stats.select(
        "code",
        "quote_day",
        "actual",
        previous.alias("previous"),
        (previous - previous_capped).alias("outlier_excess"),
        (previous_capped - baseline).alias("above_usual"),
    )
    return materialize(examples.filter("previous IS NOT NULL"))


def train_volatility(examples: DataFrame, before: date) -> LinearModel:
    """Train on the days earlier than `before`."""
    training_set = examples.filter(col("quote_day") < before).withColumn(
        "label", log("actual") - col("previous")
    )
    model = LinearModel.fit(
        LinearRegression(loss="huber", fitIntercept=False, tol=1e-4),
        training_set,
        PERSISTENCE_BASELINE,
    )
    # Each weight is the negated fraction of an excess expected to revert, so values outside [-1, 0] are noise.
    return replace(
        model,
        weights={
            name: min(0.0, max(-1.0, weight)) for name, weight in model.weights.items()
        },
    )


def forecast_volatility(
    examples: DataFrame, model: LinearModel, since: date
) -> DataFrame:
    """Return the `forecast` and `actual` volatility for each example on or after `since`."""
    return examples.filter(col("quote_day") >= since).select(
        "code",
        "quote_day",
        exp(col("previous") + model.score()).alias("forecast"),
        "actual",
    )
