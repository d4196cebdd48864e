"""Linear recurrences over five-minute series of any length, evaluated for all days in parallel."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    floor,
    inline,
    lit,
    max_by,
    row_number,
    struct,
    unix_date,
)

from quoteloom.functions.clock import day_of

# Terms are scaled by decay ** -step within a day. This lower bound keeps 288 steps well clear of overflow.
MIN_DECAY = 0.25
# Daily summaries are combined in spans of this many days, which is also roughly the number of spans in a decade.
SPAN_DAYS = 64


def compute_decayed_sums(
    df: DataFrame, keys: Sequence[str], time_col: str, decays: Mapping[str, float]
) -> DataFrame:
    """Replace each column named in `decays` with `y[i] = x[i] + decay * y[i - 1]`, ordered by `time_col`.

    There must be at most one row per key and five-minute bucket. Keys, timestamps and terms must be non-null.
    A decay of 1 gives a running total.

    Each day is first summed independently, in a window of at most 288 rows. Because the recurrence is
    linear, earlier days contribute a single carryover value per column, which is computed by a prefix
    scan over the one-row daily summaries.
    """
    if not all(MIN_DECAY <= decay <= 1 for decay in decays.values()):
        raise ValueError(f"decays must lie between {MIN_DECAY} and 1")
    day_keys, step = [*keys, "_day"], col("_step")
    window = (
        Window.partitionBy(*day_keys)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    weights = {name: F.pow(lit(decay), step) for name, decay in decays.items()}

    intraday_sums = (
        df.withColumn("_day", day_of(col(time_col)))
        .withColumn("_step", row_number().over(window))
        .withColumns(
            {
                name: F.sum(col(name) / weights[name]).over(window) * weights[name]
                for name in decays
            }
        )
    )
    day_summaries = intraday_sums.groupBy(*day_keys).agg(
        F.max(step).alias("_steps"),
        *[max_by(name, step).alias(name) for name in decays],
    )
    return (
        intraday_sums.join(
            _compute_daily_carryover(day_summaries, keys, decays), day_keys
        )
        .withColumns(
            {name: col(name) + col("_carried")[name] * weights[name] for name in decays}
        )
        .select(*df.columns)
    )


def _compute_daily_carryover(
    day_summaries: DataFrame, keys: Sequence[str], decays: Mapping[str, float]
) -> DataFrame:
    """Return, per key and day, the struct `_carried` of the sums accumulated before the day's first row.

    Each day combines the earlier days of its span with one summary per earlier span, so that a key's full
    history is never collected into one array.
    """

    def combine(acc: Column, summary: Column) -> Column:
        steps = summary["_steps"]
        sums = [
            (summary[name] + acc[name] * F.pow(decay, steps)).alias(name)
            for name, decay in decays.items()
        ]
        return struct((acc["_steps"] + steps).alias("_steps"), *sums)

    zero_value = struct(
        lit(0).cast("long").alias("_steps"), *[lit(0.0).alias(name) for name in decays]
    )

    def aggregate_preceding(
        summary: Column, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return aggregate(collect_list(summary).over(window), zero_value, combine)

    span_keys = [*keys, "_span"]
    day_summary = struct("_steps", *decays)
    days = day_summaries.withColumn("_span", floor(unix_date("_day") / SPAN_DAYS))
    days = days.withColumn(
        "_within", aggregate_preceding(day_summary, span_keys, "_day")
    )
    spans = days.groupBy(*span_keys).agg(
        max_by(combine(col("_within"), day_summary), "_day").alias("_end"),
        collect_list(struct("_day", "_within")).alias("_days"),
    )
    return (
        spans.withColumn("_start", aggregate_preceding(col("_end"), keys, "_span"))
        .select(*keys, "_start", inline("_days"))
        .select(*keys, "_day", combine(col("_start"), col("_within")).alias("_carried"))
    )
