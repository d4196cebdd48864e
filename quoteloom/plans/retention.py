"""Data retention. Rows dated at the cutoff or in the future, or with a null timestamp, are always retained."""

from datetime import date

from quoteloom.functions.clock import BAR_MINUTES
from quoteloom.plans.steps import StepFailedError, step
from quoteloom.sources.database import DatabaseStore
from quoteloom.sources.store import QuoteStore


def purge_expired(store: QuoteStore | DatabaseStore, cutoff: date) -> None:
    """Delete all ticks and bars dated before `cutoff`, without reading any of them into Spark.

    Every table is attempted, and any failures are then raised together. Ticks are purged first, so that a
    refresh after an interrupted purge cannot recreate expired bars.
    """
    failures = []
    for name, table in store.series.items():
        try:
            with step(f"sweep {name}"):
                table.drop_before(cutoff)
        except StepFailedError as failure:
            failures.append(failure)
    if failures:
        raise ExceptionGroup(
            f"{len(failures)} of {len(store.series)} tables could not be swept",
            failures,
        )


def downsample(store: QuoteStore, one_minute_cutoff: date, tick_cutoff: date) -> None:
    """Downsample history instead of deleting it, so that each day ends up in exactly one table.

    Days from `tick_cutoff` on stay as ticks, days from `one_minute_cutoff` on become one-minute bars, and earlier
    days become five-minute bars. Source rows are dropped only after the bars that replace them are stored.
    """
    if one_minute_cutoff > tick_cutoff:
        raise ValueError("one-minute bars must start no later than ticks")
    five_minute_days = {day for day in store.days() if day and day < one_minute_cutoff}
    five_minute_days &= store.ticks.days() | store.one_minute.days()
    one_minute_days = store.ticks.days_before(tick_cutoff) - five_minute_days

    with step("store five-minute bars"):
        source_rows = store.ticks.read(five_minute_days).unionByName(
            store.one_minute.read(five_minute_days)
        )
        store.five_minute.merge(source_rows, five_minute_days, BAR_MINUTES)
    with step("store one-minute bars"):
        store.one_minute.merge(store.ticks.read(one_minute_days), one_minute_days)
    with step("drop thinned rows"):
        store.ticks.drop_before(tick_cutoff)
        store.one_minute.drop_before(one_minute_cutoff)
