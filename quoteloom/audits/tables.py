"""Reconciliation and data profiling for the stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from quoteloom.analytics.series import quote_day
from quoteloom.functions.clock import bucket_start
from quoteloom.functions.quotes import is_valid_price
from quoteloom.operators.bars import join_latest_by_key
from quoteloom.schemas import SERIES_KEY

OUTCOMES = ("matching", "differing", "missing", "orphaned")


def _reconciliation_outcome() -> Column:
    return (
        when(col("stored_id").isNull(), "missing")
        .when(col("fresh_id").isNull(), "orphaned")
        .when(col("fresh_value").eqNullSafe(col("stored_value")), "matching")
        .otherwise("differing")
    )


def reconcile_with_log(ticks: DataFrame, one_minute_bars: DataFrame) -> DataFrame:
    """Reconcile the stored one-minute bars against the tick log, counting each outcome per instrument and day."""
    return (
        join_latest_by_key(ticks, one_minute_bars)
        .withColumn("outcome", _reconciliation_outcome())
        .groupBy("code", quote_day("datetime"))
        .agg(
            *[
                count_if(col("outcome") == outcome).alias(outcome)
                for outcome in OUTCOMES
            ]
        )
    )


def find_rollup_mismatches(
    one_minute_bars: DataFrame, five_minute_bars: DataFrame
) -> DataFrame:
    """Return the five-minute bars that are missing, orphaned, or differ from the rollup of the one-minute bars."""
    bucketed_bars = one_minute_bars.withColumn(
        "datetime", bucket_start(col("datetime"))
    )
    return (
        join_latest_by_key(bucketed_bars, five_minute_bars)
        .withColumn("problem", _reconciliation_outcome())
        .filter("problem <> 'matching'")
        .withColumnsRenamed(
            {"fresh_id": "expected_id", "fresh_value": "expected_value"}
        )
        .select(
            *SERIES_KEY,
            "problem",
            "expected_id",
            "expected_value",
            "stored_id",
            "stored_value",
        )
    )


def profile_days(series: DataFrame, unique_ids: bool = False) -> DataFrame:
    """Profile a tick or bar table by day: row count, distinct counts, invalid rows and latest id.

    Ids are nested within keys and keys within instruments, so successive aggregations give the distinct counts
    without expanding the table once per count. Set `unique_ids` when ids are already unique, as in a tick log,
    to skip the first and largest aggregation.
    """
    agg_exprs = [
        F.sum("row_count").alias("row_count"),
        F.sum("bad_values").alias("bad_values"),
    ]
    per_id = series.withColumns(
        {"row_count": lit(1), "bad_values": (~is_valid_price(col("value"))).cast("int")}
    )
    if not unique_ids:
        per_id = per_id.groupBy(*SERIES_KEY, "id").agg(*agg_exprs)
    per_key = per_id.groupBy(*SERIES_KEY).agg(
        *agg_exprs, count("*").alias("id_count"), F.max("id").alias("last_id")
    )

    agg_exprs += [
        F.sum("id_count").alias("id_count"),
        F.max("last_id").alias("last_id"),
    ]
    return (
        per_key.groupBy("code", quote_day("datetime"))
        .agg(*agg_exprs, count("*").alias("key_count"))
        .groupBy("quote_day")
        .agg(
            *agg_exprs,
            F.sum("key_count").alias("key_count"),
            count("code").alias("code_count"),
            F.sum(when(col("code").isNull(), col("row_count")).otherwise(0)).alias(
                "null_codes"
            ),
        )
        .select(
            "quote_day",
            "row_count",
            "id_count",
            "key_count",
            "code_count",
            "null_codes",
            "bad_values",
            "last_id",
        )
    )
