"""Gaps-and-islands operators: runs of equal values and sessionization of time intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, max_by, when

from quoteloom.operators.ordered import OrderedGroups


def find_value_runs(
    series: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Split each group, sorted by the unique non-null column `order_col`, into maximal runs of equal `value`.

    Null equals null and NaN equals NaN. Returns the keys and, per run, its 1-based number `run`, its `value`
    and `length`, the `first` and `last` value of `order_col`, and that of the `following` row, if any.
    """
    groups = OrderedGroups.sliding(
        series,
        keys,
        [order_col],
        lambda window: {
            "opens": lag(order_col).over(window).isNull()
            | ~lag("value").over(window).eqNullSafe(col("value")),
            "following": lead(order_col).over(window),
        },
    )
    return (
        groups.with_running_sum("run", col("opens").cast("long"))
        .rows.groupBy(*keys, "run")
        .agg(
            max_by("value", order_col).alias("value"),
            count("*").alias("length"),
            F.min(order_col).alias("first"),
            F.max(order_col).alias("last"),
            max_by("following", order_col).alias("following"),
        )
    )


def sessionize_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    end_col: str,
    max_gap: Column,
) -> DataFrame:
    """Assign the same session number, `stretch`, to intervals that overlap or are at most `max_gap` apart.

    The first of `order_cols` is the interval start; the others are tie-breakers that make the order unique.
    """
    start = col(order_cols[0])
    max_previous_end = col("reached")
    return (
        OrderedGroups.sliding(
            intervals,
            keys,
            order_cols,
            lambda window: {"previous_end": lag(end_col).over(window)},
        )
        .with_running_max("reached", col("previous_end"))
        .with_running_sum(
            "stretch", when(start <= max_previous_end + max_gap, 0).otherwise(1)
        )
        .rows.drop("previous_end", "reached")
    )
