"""Intraday price paths as feature vectors for similarity search across instruments and days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, max_by, min_by, when, zeroifnull

from quoteloom.analytics.series import build_price_bars, quote_day
from quoteloom.functions.clock import minute_of_day
from quoteloom.functions.quotes import log_ratio
from quoteloom.operators.neighbours import find_nearest_neighbours

# Minutes of the day at which a price path is sampled: every half hour from 09:30 to 15:30.
SHAPE_MINUTES = range(9 * 60 + 30, 15 * 60 + 31, 30)
MIN_SHAPE_BARS = 12
# With this many visits per query day, the nearest-neighbour search reaches about 99% recall on random walks.
MAX_VISITS = 8


def compute_day_shapes(ticks: DataFrame) -> DataFrame:
    """Compute a `shape` vector per instrument and day with enough bars: log prices relative to the day's first bar."""
    minute = col("minute")
    sampled_prices = [
        max_by("value", when(minute <= sample_minute, minute))
        for sample_minute in SHAPE_MINUTES
    ]
    shape = array(
        *[
            zeroifnull(log_ratio(price, min_by("value", minute)))
            for price in sampled_prices
        ]
    )
    return (
        build_price_bars(ticks)
        .withColumn("minute", minute_of_day(col("bar_time")))
        .groupBy("code", quote_day("bar_time"))
        .agg(shape.alias("shape"), F.count("*").alias("bars"))
        .filter(col("bars") >= MIN_SHAPE_BARS)
        .drop("bars")
    )


def find_similar_days(
    ticks: DataFrame, count: int = 5, max_visits: int | None = MAX_VISITS
) -> DataFrame:
    """Find the `count` nearest neighbours by shape for each instrument and day, across all instruments.

    The search is approximate unless `max_visits` is None.
    """
    return find_nearest_neighbours(
        compute_day_shapes(ticks), ["code", "quote_day"], "shape", count, max_visits
    ).selectExpr(
        "point.code",
        "point.quote_day",
        "place",
        "other.code AS other_code",
        "other.quote_day AS other_day",
        "distance",
    )
