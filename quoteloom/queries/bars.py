"""Queries that aggregate ticks into bars and report bar revision history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quoteloom.operators import revisions
from quoteloom.operators.bars import (
    CHART_WIDTHS,
    keep_latest,
    get_latest_ids,
    roll_up,
    get_source_ticks,
)
from quoteloom.plans.exports import export_chart_bars, export_ordered_bars, export_table
from quoteloom.session import new_workspace
from quoteloom.sources.dataset import Dataset
from quoteloom.sources.store import union_with_label


def series_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rows of the tick log and both stored bar tables, using their shared schema."""
    return union_with_label(Dataset(spark, folder).series)


def latest_id_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the id of the last tick to arrive per instrument and exact quote time."""
    return get_latest_ids(Dataset(spark, folder).ticks)


def latest_row_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source tick of each five-minute bar, with the tick's original quote time."""
    ticks = Dataset(spark, folder).ticks
    return get_source_ticks(roll_up(ticks), ticks)


def one_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate ticks, keeping the latest per instrument and quote time.

    Time labels normally omit seconds, so the result is one-minute bars. Times with seconds remain separate keys.
    """
    return keep_latest(Dataset(spark, folder).ticks)


def five_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Build five-minute chart bars from the last tick to arrive per instrument and bucket.

    Bars are timestamped at the start of their bucket. Empty buckets produce no bar.
    """
    return roll_up(Dataset(spark, folder).ticks)


def multi_width_bars(
    spark: SparkSession, folder: str, widths: Sequence[int] = CHART_WIDTHS
) -> DataFrame:
    """Export bars for every chart zoom level, partitioned by `width_minutes`.

    `tick_count` is the number of ticks aggregated into each bar.
    """
    return export_chart_bars(
        Dataset(spark, folder).ticks, new_workspace(spark, "chart-bars"), widths
    )


def ordered_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Export sorted five-minute bars for consumers that read the files sequentially.

    `seq` is the 1-based row number, ordered by time and then code, with nulls last.
    """
    return export_ordered_bars(
        Dataset(spark, folder).ticks, new_workspace(spark, "ordered-bars")
    )


def compact_tick_log(spark: SparkSession, folder: str) -> DataFrame:
    """Export a compacted tick log from which the same bars and revisions can be derived.

    Consecutive polls of the same quote are collapsed into their last tick, with `first_id` and a poll count.
    """
    compacted = revisions.collapse_repeated_polls(Dataset(spark, folder).ticks)
    return export_table(compacted, new_workspace(spark, "compacted-log"))


def superseded_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ticks excluded from the one-minute bars, each joined to the tick that superseded it.

    `revised` distinguishes a price change from a duplicate quote.
    """
    return revisions.superseded_ticks(Dataset(spark, folder).ticks)


def bar_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the version history of the five-minute bars for time travel queries.

    A bar gets a new `version` whenever its value changes. Each version is valid from tick id `from_id` (inclusive)
    to `to_id` (exclusive).
    """
    return revisions.build_bar_versions(Dataset(spark, folder).ticks)


def late_winner_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Find bars where last-write-wins lets a late-arriving tick supersede one with a newer quote time.

    Each row has the id and value of both ticks.
    """
    return revisions.find_out_of_order_bars(Dataset(spark, folder).ticks)
