"""Streaming collectors that ingest pages or ticks and keep the stored tables up to date.

`write_bars` sets the write strategy for the bar tables: `upsert_bars` keeps one row per key at all times,
while `append_bars` is cheaper and leaves superseded rows for later deduplication.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quoteloom.operators.bars import filter_unexpired
from quoteloom.operators.quotes import get_valid_ticks, get_rejects, validate_pages
from quoteloom.plans.refresh import upsert_bars
from quoteloom.plans.retention import purge_expired
from quoteloom.rules import DEFAULT_RULES, IngestRules
from quoteloom.schemas import PAGES_SCHEMA, SERIES_SCHEMA
from quoteloom.session import cached, run_concurrently
from quoteloom.sources.store import QuoteStore
from quoteloom.streaming.inbox import Inbox

BarWriter = Callable[[DataFrame, QuoteStore], None]


def start_page_collector(
    inbox: Inbox,
    store: QuoteStore,
    rules: IngestRules = DEFAULT_RULES,
    write_bars: BarWriter | None = upsert_bars,
) -> StreamingQuery:
    """Ingest pages into the tick log or the quarantine table, and update both bar tables if `write_bars` is set.

    Bars are updated from every tick in a batch, including those already in the log. A batch replayed after
    a failure between the append and the upsert therefore still completes its bars.
    """

    def write_ticks(ticks: DataFrame) -> None:
        store.ticks.append_new(ticks, same_day=True)
        if write_bars:
            write_bars(ticks, store)

    def process_batch(pages: DataFrame, _: int) -> None:
        with cached(validate_pages(pages, rules)) as validated_df:
            jobs = [
                lambda: write_ticks(get_valid_ticks(validated_df)),
                lambda: store.rejects.append_new(
                    get_rejects(validated_df), same_day=True
                ),
            ]
            run_concurrently(store.spark, jobs)

    return inbox.start(inbox.read(store.spark, PAGES_SCHEMA), process_batch)


def start_rollup(
    inbox: Inbox, store: QuoteStore, write_bars: BarWriter = upsert_bars
) -> StreamingQuery:
    """Aggregate incoming ticks into both bar tables. Incomplete buckets are written and updated later."""
    return inbox.start(
        inbox.read(store.spark, SERIES_SCHEMA),
        lambda ticks, _: write_bars(ticks, store),
    )


def start_tick_collector(
    inbox: Inbox,
    store: QuoteStore,
    cutoff: Callable[[], date] | None = None,
    write_bars: BarWriter = upsert_bars,
) -> StreamingQuery:
    """Append incoming ticks to the log and update both bar tables, retaining only data from `cutoff()` onward.

    The cutoff is re-evaluated for every batch to support a rolling retention window. The purge runs last in
    each batch, so it never overlaps a refresh. Ticks that are already expired on arrival are never written.
    """

    def process_batch(ticks: DataFrame, _: int) -> None:
        cutoff_date = cutoff() if cutoff else date.min
        unexpired_ticks = filter_unexpired(ticks, cutoff_date)
        store.ticks.append_new(unexpired_ticks, same_day=True)
        write_bars(unexpired_ticks, store)
        purge_expired(store, cutoff_date)

    return inbox.start(inbox.read(store.spark, SERIES_SCHEMA), process_batch)
