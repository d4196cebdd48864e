"""Anomaly detection that scores each tick by how likely it is to be a feed error.

There are no labels, so each tick is compared with others of the same instrument: its price with its neighbours
in quote-time order, and its quote time with its neighbours in arrival order. The normal scale of both deviations
is estimated per instrument, using quantiles that are robust to the errors themselves.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    exp,
    greatest,
    lag,
    lit,
    log,
    max_by,
    percentile_approx,
    when,
)

from quoteloom.analytics.series import quote_day, filter_valid_ticks
from quoteloom.functions.clock import seconds_between
from quoteloom.functions.quotes import is_valid_price, log_ratio
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.ranking import with_local_median
from quoteloom.schemas import SERIES_COLUMNS
from quoteloom.session import materialize

NEIGHBOURS = 5
# Per deviation: the quantile used as its scale, and the minimum scale. Late ticks are common and
# legitimate, so the time quantile is high enough to cover typical delays.
DEVIATION_SCALE_PARAMS = {"price": (0.9, 0.001), "time": (0.98, 300.0)}
# Tick count at which an instrument's own scales and the market prior have equal weight.
PRIOR_TICKS = 50
# A deviation of this many times the normal scale scores 0.5.
ANOMALY_THRESHOLD = 10.0
# No market is closed for longer than this.
MAX_CLOSED_DAYS = 14


def compute_tick_deviations(ticks: DataFrame) -> DataFrame:
    """Return the valid ticks with their `price_deviation` (a log ratio) and `time_deviation` (in seconds)."""
    median = col("local_median")
    by_time = with_local_median(
        filter_valid_ticks(ticks), ["code"], ["datetime", "id"], "value", NEIGHBOURS
    )
    price_deviations = by_time.select(
        *SERIES_COLUMNS, F.abs(log_ratio(col("value"), median)).alias("price_deviation")
    )
    by_arrival = with_local_median(
        materialize(price_deviations), ["code"], ["id"], "datetime", NEIGHBOURS
    )
    return materialize(
        by_arrival.select(
            *price_deviations.columns,
            median.alias("feed_time"),
            F.abs(seconds_between(median, col("datetime"))).alias("time_deviation"),
        )
    )


def _high_water_marks(deviations: DataFrame) -> DataFrame:
    """Return each instrument's feed time at its last arrivals (`ended_at`) and latest live time (`live_until`).

    Late ticks can lower `ended_at`, but not `live_until`. A feed is live on a day if its time advances within that day,
    which excludes a repeated closing quote. A day is ignored as a clock error if it is more than `MAX_CLOSED_DAYS`
    after the previous live day and the feed later reverted to that earlier day.
    """
    day_window = Window.partitionBy("code", "is_live").orderBy("quote_day")
    exceeds_max_gap = (
        datediff("quote_day", lag("quote_day").over(day_window)) > MAX_CLOSED_DAYS
    )
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    has_reverted = col("last_id").between(
        F.min("first_id").over(preceding_window), lag("last_id").over(day_window)
    )
    return (
        deviations.groupBy("code", quote_day("feed_time"))
        .agg(
            F.max("feed_time").alias("latest"),
            (F.min("feed_time") < F.max("feed_time")).alias("is_live"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .withColumn(
            "is_trusted",
            col("is_live") & ~(exceeds_max_gap & has_reverted).eqNullSafe(True),
        )
        .groupBy("code")
        .agg(
            max_by("latest", "last_id").alias("ended_at"),
            F.max(when(col("is_trusted"), col("latest"))).alias("live_until"),
        )
    )


def learn_profiles(deviations: DataFrame) -> DataFrame:
    """Estimate each instrument's deviation scales and its feed's quote-time high-water mark, `reached`.

    The scales of instruments with few ticks are shrunk towards the market median.
    """
    log_quantiles = [
        log(
            greatest(
                percentile_approx(f"{name}_deviation", quantile, 1000), lit(min_scale)
            )
        ).alias(name)
        for name, (quantile, min_scale) in DEVIATION_SCALE_PARAMS.items()
    ]
    log_scales = deviations.groupBy("code").agg(
        count("*").alias("ticks"), *log_quantiles
    )
    instrument_stats = materialize(
        log_scales.join(_high_water_marks(deviations), "code")
    )
    market_high_water_mark = instrument_stats.agg(
        percentile_approx("live_until", 0.5)
    ).scalar()
    high_water_mark = greatest("ended_at", "live_until", market_high_water_mark).alias(
        "reached"
    )
    weight = col("ticks") / (col("ticks") + PRIOR_TICKS)

    def shrink_to_market(name: str) -> Column:
        market_median = instrument_stats.agg(percentile_approx(name, 0.5)).scalar()
        return exp(weight * col(name) + (1 - weight) * market_median).alias(
            f"normal_{name}"
        )

    return instrument_stats.select(
        "code", "ticks", high_water_mark, *map(shrink_to_market, DEVIATION_SCALE_PARAMS)
    )


def score_ticks(
    ticks: DataFrame, deviations: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return every tick with an anomaly `score` from 0 to 1, its components, and a `reason` if it is at least 0.5.

    The components `price_surprise` and `time_surprise` are deviations divided by their scale. Invalid ticks score 1.
    """
    price = col("price_surprise")
    time = col("time_surprise")
    score = col("score")
    # Future-dated ticks can arrive in long, self-consistent runs before the feed reverts, so check the high-water mark.
    seconds_ahead = seconds_between(col("reached"), col("datetime"))
    scored = (
        join_lookup(deviations, profiles, "code", spread_by="id")
        .select(
            *SERIES_COLUMNS,
            (col("price_deviation") / col("normal_price")).alias("price_surprise"),
            (greatest("time_deviation", seconds_ahead) / col("normal_time")).alias(
                "time_surprise"
            ),
        )
        .withColumn(
            "score", 1 - 1 / (1 + (price * price + time * time) / ANOMALY_THRESHOLD**2)
        )
        .withColumn(
            "reason",
            when(score >= 0.5, when(price >= time, "odd_price").otherwise("odd_time")),
        )
    )
    invalid_reason = (
        when(col("code").isNull(), "no_code")
        .when(col("datetime").isNull(), "no_time")
        .when(~is_valid_price(col("value")), "impossible_price")
    )
    invalid_ticks = ticks.withColumns(
        {"score": lit(1.0), "reason": invalid_reason}
    ).filter("reason IS NOT NULL")
    return scored.unionByName(invalid_ticks, allowMissingColumns=True)
