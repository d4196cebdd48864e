"""Data quality reports for the fetches, the tick feed and the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.audits import agreement, feed, fetches, schedule, sketches, tables
from quoteloom.operators import tokens
from quoteloom.operators.quotes import validate_raw_quotes
from quoteloom.plans.exports import export_table
from quoteloom.session import new_workspace
from quoteloom.sources.dataset import Dataset
from quoteloom.sources.store import union_with_label


def bar_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile stored one-minute bars with the tick log per instrument and day, showing where a refresh is needed.

    A key is `matching` or `differing` by value, `missing` from the store, or `orphaned` (absent from the log).
    """
    dataset = Dataset(spark, folder)
    return tables.reconcile_with_log(dataset.ticks, dataset.one_minute)


def cascade_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Find five-minute bars that don't match a rollup of the one-minute table, a sign of incomplete maintenance.

    Each row contains the `problem` type and both the expected and the stored bar.
    """
    dataset = Dataset(spark, folder)
    return tables.find_rollup_mismatches(dataset.one_minute, dataset.five_minute)


def store_health(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the tick log and both bar tables by day.

    Differences between the row, id and key counts indicate replayed and superseded rows.
    """
    series = Dataset(spark, folder).series
    return union_with_label(
        {
            name: tables.profile_days(df, unique_ids=name == "ticks")
            for name, df in series.items()
        }
    )


def ingest_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the pages dropped at each ingest stage and those accepted, per instrument and fetch date.

    The count columns after `delivered` sum to `delivered`.
    """
    return fetches.compute_ingest_funnel(Dataset(spark, folder).pages)


def board_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Track the price board's JSON field names by day to detect schema drift from site redesigns early.

    `share` is the fraction of that day's boards that contain the field.
    """
    return fetches.detect_field_drift(Dataset(spark, folder).pages)


def token_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Report the site's token rotation as first-seen and last-seen times per instrument and token digest."""
    return tokens.compute_token_lifetimes(Dataset(spark, folder).pages)


def polling_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report polling coverage for every instrument and day, including days when the instrument had no fetches.

    Each row has the number of polling minutes with a fetch, the number of gaps (`holes`) and the longest gap.
    """
    return fetches.compute_polling_coverage(Dataset(spark, folder).raw_quotes)


def quote_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Report the lag from quote time to fetch time, in seconds, per instrument and fetch date.

    Quotes timestamped after their fetch are counted separately and excluded from the percentiles.
    """
    return fetches.compute_quote_staleness(Dataset(spark, folder).raw_quotes)


def polling_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bars first seen, only seen or revised at each polling second, to evaluate four polls a minute."""
    return schedule.compute_fetch_yield_by_second(
        validate_raw_quotes(Dataset(spark, folder).raw_quotes)
    )


def fetch_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find conflicting quotes fetched by redundant collectors for the same instrument and second."""
    return agreement.find_conflicting_fetches(
        validate_raw_quotes(Dataset(spark, folder).raw_quotes)
    )


def close_confirmation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each day's last live quote with the closing price that the site reported on later days."""
    return agreement.reconcile_closes(Dataset(spark, folder).raw_quotes)


def trading_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Infer trading sessions from the tick log. Holidays and lunch breaks appear as gaps."""
    return schedule.infer_trading_sessions(Dataset(spark, folder).ticks)


def code_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find variant spellings of instrument codes, with the most common spelling and tick counts for both."""
    return feed.find_code_variants(Dataset(spark, folder).ticks)


def out_of_order_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Find ticks timestamped before the instrument's previous tick (a sign of stale caches), with the time gap."""
    return feed.find_out_of_order_ticks(Dataset(spark, folder).ticks)


def frozen_price_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find possible halts or stale feeds: runs of at least five quotes at one price, spanning 15 minutes or more."""
    return feed.find_stale_price_runs(Dataset(spark, folder).ticks)


def price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find possible extraction errors: ticks that deviate more than 10% from the centered rolling median."""
    return feed.find_price_spikes(Dataset(spark, folder).ticks)


def approx_distinct_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct instrument and bar counts, per day and overall, for capacity planning.

    The estimates come from stored daily sketches, which can be merged for any other date range.
    """
    daily_sketches = sketches.summarize_days(Dataset(spark, folder).ticks)
    return sketches.estimate_days_and_total(
        export_table(daily_sketches, new_workspace(spark, "day-sketches"))
    )


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys that cause skew: (instrument, quote time) pairs with more than 0.1% of all ticks."""
    return sketches.find_hot_keys(Dataset(spark, folder).ticks)
