"""Quote revisions: superseded ticks, bar version history, and deduplication of repeated polls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from quoteloom.functions.clock import (
    BAR_MINUTES,
    bucket_number,
    bucket_time,
    time_id_sort_key,
)
from quoteloom.operators.ordered import OrderedGroups
from quoteloom.operators.runs import find_value_runs
from quoteloom.schemas import SERIES_COLUMNS, SERIES_KEY


def superseded_ticks(ticks: DataFrame) -> DataFrame:
    """Return each tick superseded by a later arrival with the same key, with the latest tick's id and value."""
    per_key = OrderedGroups.of(ticks, SERIES_KEY, ["id"]).with_group_max(
        "winner", struct("id", "value")
    )
    return per_key.rows.filter("id < winner.id").select(
        *SERIES_COLUMNS,
        col("winner.id").alias("winner_id"),
        col("winner.value").alias("winner_value"),
        (~col("value").eqNullSafe(col("winner.value"))).alias("revised"),
    )


def collapse_repeated_polls(ticks: DataFrame) -> DataFrame:
    """Deduplicate consecutive polls of an unchanged quote, keeping the last tick. Bars are unaffected."""
    return find_value_runs(ticks, SERIES_KEY, "id").select(
        col("last").alias("id"),
        "code",
        "value",
        "datetime",
        col("first").alias("first_id"),
        col("length").alias("polls"),
    )


def build_bar_versions(ticks: DataFrame, width: int = BAR_MINUTES) -> DataFrame:
    """Build each bar's version history. A version is valid from `from_id` (inclusive) to `to_id` (exclusive)."""
    bucketed = ticks.withColumn("bucket", bucket_number(col("datetime"), width))
    return find_value_runs(bucketed, ["code", "bucket"], "id").select(
        "code",
        bucket_time(col("bucket"), width).alias("datetime"),
        col("run").alias("version"),
        "value",
        col("first").alias("from_id"),
        col("following").alias("to_id"),
    )


def get_bars_as_of(versions: DataFrame, as_of_id: int) -> DataFrame:
    """Return a point-in-time snapshot of the bar values, covering all ticks up to and including `as_of_id`."""
    is_current = (col("from_id") <= as_of_id) & (
        col("to_id").isNull() | (col("to_id") > as_of_id)
    )
    return versions.filter(is_current).select(*SERIES_KEY, "value")


def find_out_of_order_bars(ticks: DataFrame, width: int = BAR_MINUTES) -> DataFrame:
    """Return the buckets whose last-arrived tick is not the one with the latest quote time."""
    return (
        ticks.filter("datetime IS NOT NULL")
        .withColumn("rank", time_id_sort_key(col("datetime"), col("id")))
        .groupBy("code", bucket_number(col("datetime"), width).alias("bucket"))
        .agg(
            F.max("id").alias("arrived_id"),
            max_by("value", "id").alias("arrived_value"),
            max_by("id", "rank").alias("latest_id"),
            max_by("value", "rank").alias("latest_value"),
        )
        .filter("arrived_id <> latest_id")
        .withColumn("bucket", bucket_time(col("bucket"), width))
        .withColumnRenamed("bucket", "bar_time")
    )
