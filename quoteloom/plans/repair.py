"""Repair stored data: backfill missing ticks, correct misparsed ones, and release quarantined fetches."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from quoteloom.operators import bars
from quoteloom.plans.refresh import refresh_bars
from quoteloom.plans.steps import step
from quoteloom.schemas import SERIES_COLUMNS
from quoteloom.session import materialize
from quoteloom.sources.store import QuoteStore
from quoteloom.sources.tables import Day, DayTable


def apply_corrections(corrections: DataFrame, store: QuoteStore) -> None:
    """Upsert `corrections` into the tick log by id, and repair both bar tables.

    A refresh isn't enough, since it never retracts a bar. When a tick's instrument or time changes, the bars
    derived from it are retracted, and their keys fall back to the tick that it had superseded.
    In each table, only the partitions that contain or receive one of the ids are rewritten.

    Pass a stored table, so that a rerun after an interruption reads the same corrections.
    """
    ticks = corrections.select(*SERIES_COLUMNS)
    if not ticks.groupBy("id").count().filter("id IS NULL OR count > 1").isEmpty():
        raise ValueError("every correction needs an id of its own")
    with step("correct ticks"):
        _replace_ids(store.ticks, ticks, lambda df, _: df.unionByName(ticks))
    with step("mend one-minute bars"):
        _replace_ids(
            store.one_minute,
            ticks,
            lambda df, days: bars.merge(store.ticks.read(days), df),
        )
    with step("mend five-minute bars"):
        one_minute_table = store.one_minute
        _replace_ids(
            store.five_minute,
            ticks,
            lambda df, days: bars.merge_rolled_up(one_minute_table.read(days), df),
        )


def _replace_ids(
    table: DayTable,
    ticks: DataFrame,
    merge_fn: Callable[[DataFrame, set[Day]], DataFrame],
) -> None:
    """Rewrite the old and new partitions of `ticks` with `merge_fn(rows with other ids, affected days)`."""
    table.recover()
    ids = ticks.select("id")
    affected_days = table.days_of(
        table.read().join(ids, "id", "left_semi").unionByName(ticks)
    )
    if affected_days:
        table.rewrite(
            affected_days,
            lambda df: merge_fn(df.join(ids, "id", "left_anti"), affected_days),
        )


def release_quarantine(recovered_ticks: DataFrame, store: QuoteStore) -> DataFrame:
    """Add the `recovered_ticks` whose fetch is quarantined to the log and the bar tables, and return them.

    Other ticks are ignored, so off-schedule fetches stay excluded. Quarantine rows are deleted last, so that a
    rerun after an interruption can still find them. The result includes the original rejection `reason`.
    Re-ingesting a page under the old rules would quarantine its fetch again, without removing its tick.
    """
    quarantine = store.rejects
    with step("log released ticks"):
        quarantine.recover()
        quarantined = quarantine.read().selectExpr(
            "fetch_id AS id", "reason", "local_time"
        )
        released = materialize(
            recovered_ticks.select(*SERIES_COLUMNS).join(quarantined, "id")
        )
        affected_days = store.ticks.append_new(released)
    if affected_days:
        refresh_bars(store, affected_days)
        with step("clear the quarantine"):
            released_ids = released.selectExpr("id AS fetch_id")
            fetch_days = quarantine.days_of(released)
            quarantine.rewrite(
                fetch_days, lambda df: df.join(released_ids, "fetch_id", "left_anti")
            )
    return released.drop("local_time")
