"""Tests for streaming jobs, including failure recovery and micro-batch replay."""

import os
import time
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from quoteloom.queries import ingest_sql, streams_sql
from quoteloom.schemas import PAGES_SCHEMA, RAW_QUOTES_SCHEMA, SERIES_SCHEMA
from quoteloom.sources.dataset import Dataset
from quoteloom.sources.replay import Replay
from quoteloom.streaming.collector import (
    start_page_collector,
    start_rollup,
    start_tick_collector,
)
from quoteloom.streaming.feeds import BarPublications, PriceAlerts, QuoteBoard
from quoteloom.streaming.inbox import Inbox
from quoteloom.streaming.monitors import FailureRates, PollingSessions
from tests import scenario
from tests.stops import StoppingInbox, stop
from tests.support import (
    assert_same_rows,
    at,
    fetched,
    frame,
    ids,
    page_html,
    page_url,
    run_sql,
    collect_tuples,
    write_rows,
)


def replay_each_batch_twice(replay, checkpoint, start_query):
    for _ in replay.deliveries():
        with pytest.raises(StreamingQueryException, match="made-up stop"):
            start_query(
                StoppingInbox(replay.inbox, str(checkpoint), drain=True)
            ).awaitTermination()
        start_query(Inbox(replay.inbox, str(checkpoint), drain=True)).awaitTermination()


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return Inbox(str(tmp_path / "inbox"), str(tmp_path / "progress"), drain=True)


@pytest.mark.parametrize(
    "view, table, by_id, statement",
    [
        (QuoteBoard, "ticks", False, streams_sql.STREAM_LATEST_QUOTES),
        (PriceAlerts, "ticks", True, streams_sql.STREAM_PRICE_ALERTS),
        (BarPublications, "ticks", True, streams_sql.STREAM_BAR_PUBLICATIONS),
        (PollingSessions, "raw_quotes", False, streams_sql.STREAM_POLLING_SESSIONS),
        (FailureRates, "pages", False, streams_sql.STREAM_FAILURE_RATES),
    ],
    ids=["board", "alerts", "publications", "sessions", "failure rates"],
)
def test_live_views_are_idempotent_on_batch_replay(
    spark, awkward_folder, tmp_path, view, table, by_id, statement
):
    source_df = getattr(Dataset(spark, awkward_folder), table)
    job = view(spark, str(tmp_path / "view"))
    replay = (
        Replay.in_order(source_df, "id", batches=4)
        if by_id
        else Replay.shuffled(source_df, batches=2)
    )
    replay_each_batch_twice(replay, tmp_path / "progress", job.start)
    assert_same_rows(
        collect_tuples(job.read()), collect_tuples(run_sql(awkward_folder, statement))
    )


def test_ordered_replay_delivers_each_row_once_in_ascending_id_ranges(
    spark, awkward_folder
):
    ticks_df = Dataset(spark, awkward_folder).ticks
    replay = Replay.in_order(ticks_df, "id")
    all_ids = ids(ticks_df)
    counts = []
    for _ in replay.deliveries():
        delivered_ids = ids(
            spark.read.option("recursiveFileLookup", "true").parquet(replay.inbox)
        )
        assert delivered_ids == all_ids[: len(delivered_ids)]
        counts.append(len(delivered_ids))
    assert 0 < counts[0] < counts[1] < counts[2] == len(all_ids)


def test_collector_recovers_from_failure_between_append_and_refresh(
    spark, awkward_folder, store, tmp_path, monkeypatch
):
    replay = Replay.shuffled(Dataset(spark, awkward_folder).pages, batches=2)
    inbox = Inbox(replay.inbox, str(tmp_path / "progress"), drain=True)
    for _, failing_table in zip(
        replay.deliveries(), (store.one_minute, store.five_minute)
    ):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(failing_table, "upsert", stop)
            start_page_collector(inbox, store).awaitTermination()
        start_page_collector(inbox, store).awaitTermination()
    assert_same_rows(
        collect_tuples(store.read()),
        collect_tuples(run_sql(awkward_folder, streams_sql.STREAM_COLLECTOR)),
    )
    rejects_df = store.rejects.read().drop("local_time")
    assert_same_rows(
        collect_tuples(rejects_df),
        collect_tuples(run_sql(awkward_folder, ingest_sql.REJECT_SPLIT)),
    )


def test_streaming_rollup_writes_and_updates_partial_buckets(store, inbox):
    assert Inbox(inbox.folder, inbox.checkpoint).interval == "1 minute"
    query = start_rollup(
        Inbox(inbox.folder, inbox.checkpoint, interval="200 milliseconds"), store
    )
    steps = [
        (scenario.FIRST_BATCH, scenario.FIRST_FIVE_MINUTE_IDS),
        (scenario.SECOND_BATCH, scenario.FIVE_MINUTE_IDS),
    ]
    try:
        for batch_index, (batch, expected_ids) in enumerate(
            [*steps, (scenario.FIRST_BATCH, scenario.FIVE_MINUTE_IDS)]
        ):
            staging_path = Path(inbox.folder) / ".arriving"
            write_rows(staging_path, batch)
            staging_path.rename(staging_path.with_name(f"{batch_index}.parquet"))
            query.processAllAvailable()
            assert ids(store.five_minute.read()) == expected_ids
    finally:
        query.stop()


@pytest.mark.parametrize("start", [start_page_collector, start_tick_collector])
def test_backfilled_file_with_old_mtime_is_not_skipped(store, inbox, start):
    for row_id, age_days in ((1, 0), (2, 30)):
        path = Path(inbox.folder) / f"{row_id}.parquet"
        mtime = time.time() - age_days * 86_400
        if start is start_page_collector:
            write_rows(
                path,
                [(row_id, page_url("7203"), fetched("2024-01-05 10:00"), page_html())],
                PAGES_SCHEMA,
            )
        else:
            write_rows(
                path, [(row_id, "7203", 1.0, at("2024-01-05 10:00"))], SERIES_SCHEMA
            )
        os.utime(path, (mtime, mtime))
        start(inbox, store).awaitTermination()
    assert [ids(table.read()) for table in store.series.values()] == [[1, 2], [2], [2]]


def test_advancing_retention_cutoff_purges_expired_data(store, inbox):
    cutoffs = iter([date(2024, 1, 4), date(2024, 1, 5)])
    expired_tick = (10, "7203", 1.0, at("2024-01-04 10:00"))
    steps = [
        (scenario.FIRST_BATCH, range(1, 7)),
        ([*scenario.SECOND_BATCH, expired_tick], range(2, 10)),
    ]
    for batch_index, (batch, expected_ids) in enumerate(steps):
        write_rows(Path(inbox.folder) / f"{batch_index}.parquet", batch)
        start_tick_collector(inbox, store, lambda: next(cutoffs)).awaitTermination()
        assert ids(store.ticks.read()) == list(expected_ids)
    assert store.days() == {date(2024, 1, 5)}


def make_fetches(*times):
    return [
        (int(fetched_at.timestamp()), "7203", fetched_at, None, None)
        for fetched_at in map(fetched, times)
    ]


def test_late_fetch_merges_sessions_across_midnight_after_failure(
    spark, tmp_path, monkeypatch
):
    sessions = PollingSessions(spark, str(tmp_path))
    sessions.handle(
        frame(
            spark,
            make_fetches("2024-01-04 23:55", "2024-01-05 00:15"),
            RAW_QUOTES_SCHEMA,
        ),
        "first",
    )
    assert sessions.read().count() == 2

    late_df = frame(
        spark,
        make_fetches("2024-01-05 00:05", "2024-01-05 00:25:00.000001"),
        RAW_QUOTES_SCHEMA,
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        patch.setattr(sessions.table, "_empty_day", stop)
        sessions.handle(late_df, "second")
    sessions.handle(late_df, "second")
    just_past_session_gap = at("2024-01-05 00:25:00.000001")
    assert sorted(collect_tuples(sessions.read())) == [
        ("7203", at("2024-01-04 23:55"), at("2024-01-05 00:15"), 3),
        ("7203", just_past_session_gap, just_past_session_gap, 1),
    ]


def test_checkpoint_loss_does_not_double_count_fetches(spark, inbox, tmp_path):
    sessions = PollingSessions(spark, str(tmp_path / "view"))
    for run_index in range(2):
        write_rows(
            Path(inbox.folder) / f"{run_index}.parquet",
            make_fetches(f"2024-01-05 10:0{run_index}"),
            RAW_QUOTES_SCHEMA,
        )
        sessions.start(
            Inbox(inbox.folder, str(tmp_path / f"progress-{run_index}"), drain=True)
        ).awaitTermination()
    assert collect_tuples(sessions.read()) == [
        ("7203", at("2024-01-05 10:00"), at("2024-01-05 10:01"), 2)
    ]
