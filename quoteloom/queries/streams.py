"""Streaming jobs that replay a table in batches.

Each stream stops after every batch and restarts from its checkpoint for the next. The stored result
is returned after the last batch.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quoteloom.plans.refresh import append_bars, deduplicate
from quoteloom.plans.retention import purge_expired
from quoteloom.queries.upkeep import CUTOFF
from quoteloom.queries.workspace import create_empty_store
from quoteloom.session import new_workspace
from quoteloom.sources.dataset import Dataset
from quoteloom.sources.replay import Replay
from quoteloom.sources.store import BAR_TABLES
from quoteloom.streaming.collector import (
    start_page_collector,
    start_rollup,
    start_tick_collector,
)
from quoteloom.streaming.feeds import BarPublications, PriceAlerts, QuoteBoard
from quoteloom.streaming.inbox import Inbox
from quoteloom.streaming.monitors import FailureRates, PollingSessions


def _inbox(spark: SparkSession, replay: Replay) -> Inbox:
    return Inbox(replay.inbox, new_workspace(spark, "progress"), drain=True)


def _run_replay(
    spark: SparkSession, replay: Replay, start: Callable[[Inbox], StreamingQuery]
) -> None:
    inbox = _inbox(spark, replay)
    for _ in replay.deliveries():
        start(inbox).awaitTermination()


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Build the tick log from a page stream. The result matches a batch run, even with redelivered pages."""
    store = create_empty_store(spark)
    replay = Replay.shuffled(Dataset(spark, folder).pages)
    _run_replay(
        spark, replay, lambda inbox: start_page_collector(inbox, store, write_bars=None)
    )
    return store.ticks.read()


def stream_collector(spark: SparkSession, folder: str) -> DataFrame:
    """Build the tick log and both bar tables by running the streaming collector on replayed pages."""
    store = create_empty_store(spark)
    _run_replay(
        spark,
        Replay.shuffled(Dataset(spark, folder).pages),
        lambda inbox: start_page_collector(inbox, store),
    )
    return store.read()


def stream_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Build both bar tables by upserting batches of out-of-order ticks."""
    store = create_empty_store(spark)
    _run_replay(
        spark,
        Replay.shuffled(Dataset(spark, folder).ticks),
        lambda inbox: start_rollup(inbox, store),
    )
    return store.read(*BAR_TABLES)


def stream_deferred_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Build the same tables as `stream_rollup` at lower cost by appending each batch and deduplicating once."""
    store = create_empty_store(spark)
    replay = Replay.shuffled(Dataset(spark, folder).ticks)
    _run_replay(
        spark, replay, lambda inbox: start_rollup(inbox, store, write_bars=append_bars)
    )
    for table_name in BAR_TABLES:
        deduplicate(store.series[table_name])
    return store.read(*BAR_TABLES)


def stream_with_retention(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Build the tick and bar tables from a tick stream, enabling retention after expired days are already stored.

    Expired data is purged after every batch except the first, and once more after the stream stops.
    """
    store = create_empty_store(spark)
    replay = Replay.shuffled(Dataset(spark, folder).ticks)
    inbox = _inbox(spark, replay)
    for batch_index in replay.deliveries():
        start_tick_collector(
            inbox, store, (lambda: cutoff) if batch_index else None
        ).awaitTermination()
    purge_expired(store, cutoff)
    return store.read()


def stream_latest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final quote board: one row per instrument, with its latest tick by arrival and `tick_count`."""
    board = QuoteBoard(spark, new_workspace(spark, "board"))
    _run_replay(spark, Replay.shuffled(Dataset(spark, folder).ticks), board.start)
    return board.read()


def stream_price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return ticks whose price differs by more than 2% from the instrument's previous tick in arrival order."""
    alerts = PriceAlerts(spark, new_workspace(spark, "alerts"))
    _run_replay(
        spark, Replay.in_order(Dataset(spark, folder).ticks, "id"), alerts.start
    )
    return alerts.read()


def stream_bar_publications(spark: SparkSession, folder: str) -> DataFrame:
    """Return an append-only feed of closed five-minute bars for consumers that cannot handle in-place updates.

    `closed_by_id` identifies the next tick outside the bucket. A republished bar has a higher `revision`.
    """
    publications = BarPublications(spark, new_workspace(spark, "publications"))
    _run_replay(
        spark, Replay.in_order(Dataset(spark, folder).ticks, "id"), publications.start
    )
    return publications.read()


def stream_polling_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return collector uptime per instrument as sessions of fetches with no gap longer than ten minutes."""
    sessions = PollingSessions(spark, new_workspace(spark, "sessions"))
    _run_replay(
        spark, Replay.shuffled(Dataset(spark, folder).raw_quotes), sessions.start
    )
    return sessions.read()


def stream_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return page counts and extraction failure rates over 15-minute windows that slide every five minutes."""
    failure_rates = FailureRates(spark, new_workspace(spark, "failure-rates"))
    _run_replay(
        spark, Replay.shuffled(Dataset(spark, folder).pages), failure_rates.start
    )
    return failure_rates.read()
