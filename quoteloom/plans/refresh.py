"""Keep the stored bar tables in sync with the ticks."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quoteloom.functions.clock import BAR_MINUTES, within_days
from quoteloom.operators import bars
from quoteloom.plans.steps import step
from quoteloom.session import cached, materialize
from quoteloom.sources.bar_tables import BarTable
from quoteloom.sources.store import QuoteStore
from quoteloom.sources.tables import Day, DayTable


def refresh_bars(store: QuoteStore, days: Collection[Day] | None = None) -> None:
    """Upsert the store's ticks into the one-minute table, then that table into the five-minute table.

    Both end with one row per key, and bars whose ticks are no longer in the log are retained. No bucket crosses
    midnight, so a refresh can be limited to the `days` that received ticks. Only changed partitions are written.
    """
    _refresh_bar_tables(store.ticks.read(days), store, days)


def refresh_bars_from(ticks: DataFrame, store: QuoteStore) -> None:
    """Refresh all days as `refresh_bars` does, but from an external, read-only tick log."""
    _refresh_bar_tables(ticks, store, days=None)


def _refresh_bar_tables(
    ticks: DataFrame, store: QuoteStore, days: Collection[Day] | None
) -> None:
    with step("refresh one-minute bars"):
        store.one_minute.merge(ticks, days)
        store.one_minute.compact(days)
    with step("refresh five-minute bars"):
        store.five_minute.merge(store.one_minute.read(days), days, BAR_MINUTES)
        store.five_minute.compact(days)


def upsert_bars(ticks: DataFrame, store: QuoteStore) -> None:
    """Upsert a batch of ticks into both bar tables without reading the log. Write volume scales with batch size."""
    with cached(bars.keep_latest(ticks)) as one_minute_bars:
        with step("upsert one-minute bars"):
            store.one_minute.upsert(one_minute_bars)
        with step("upsert five-minute bars"), cached(
            bars.roll_up(one_minute_bars)
        ) as five_minute_bars:
            store.five_minute.upsert(five_minute_bars)


def append_bars(ticks: DataFrame, store: QuoteStore) -> None:
    """Append a batch's bars to both bar tables without reading the existing rows.

    The cost depends only on the batch. Until `deduplicate` has run, readers must apply `bars.keep_latest`,
    which also makes it safe to replay a batch.
    """
    with step("append bars"), cached(bars.keep_latest(ticks)) as one_minute_bars:
        store.one_minute.append(one_minute_bars)
        store.five_minute.append(bars.roll_up(one_minute_bars))


def upsert_with_report(updates: DataFrame, table: BarTable) -> DataFrame:
    """Upsert ticks or bars into a table by exact key, and return every resulting bar with its `action`.

    Only changed partitions are written.
    """
    with step("upsert bars"):
        table.recover()
        report = materialize(bars.merge_with_actions(updates, table.read()))
        table.store_days(report, table.days_of(report.filter("is_changed")))
    return report.drop("is_changed")


def deduplicate(table: BarTable, days: Collection[Day] | None = None) -> DataFrame:
    """Keep the row with the highest id per key, and return the retained bars with the number of rows `removed`.

    Only the partitions for `days` (default: all) are read, and only those with duplicates or deltas are rewritten.
    """
    with step(f"deduplicate {table.path}"):
        table.compact(days)
        report = materialize(bars.get_latest_with_duplicate_count(table.read(days)))
        table.store_days(report, table.days_of(report.filter("removed > 0")))
    return report


def rebuild_days(
    ticks: DataFrame, table: DayTable, first_day: date, last_day: date
) -> None:
    """Recompute and overwrite the five-minute bars for a date range. Other partitions aren't modified."""
    with step(f"rebuild {first_day} to {last_day}"):
        table.recover()
        days = table.days_between(first_day, last_day)
        rebuilt_bars = bars.roll_up(
            ticks.filter(within_days(col("datetime"), first_day, last_day))
        )
        table.rewrite(days, lambda _: rebuilt_bars)
