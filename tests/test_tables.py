"""Tests for stored tables and the jobs that write to them, including recovery from failed or interrupted runs."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from quoteloom.operators.bars import keep_latest
from quoteloom.plans import collector, refresh, retention
from quoteloom.plans.ingest import ingest_pages, ingest_raw_quotes
from quoteloom.plans.steps import StepFailedError
from quoteloom.queries import upkeep_sql
from quoteloom.schemas import RAW_QUOTES_SCHEMA
from quoteloom.sources.dataset import Dataset
from quoteloom.sources.folders import Folder
from quoteloom.sources.tables import DayTable, NotATableError
from tests import scenario
from tests.stops import stop
from tests.support import (
    assert_same_rows,
    at,
    get_data_file_mtimes,
    fetched,
    frame,
    ids,
    run_sql,
    collect_tuples,
    write_rows,
)

CUTOFF = date(2024, 1, 5)


def test_refresh_bars_is_incremental_and_idempotent(spark, store):
    store.ticks.append(frame(spark, scenario.FIRST_BATCH))
    refresh.refresh_bars(store)
    assert ids(store.one_minute.read()) == scenario.FIRST_ONE_MINUTE_IDS
    assert ids(store.five_minute.read()) == scenario.FIRST_FIVE_MINUTE_IDS

    store.ticks.append(frame(spark, scenario.SECOND_BATCH))
    mtime_snapshots = []
    for _ in range(2):
        mtime_snapshots.append(
            get_data_file_mtimes(store.one_minute)
            | get_data_file_mtimes(store.five_minute)
        )
        refresh.refresh_bars(store)
        assert ids(store.one_minute.read()) == scenario.ONE_MINUTE_IDS
        assert ids(store.five_minute.read()) == scenario.FIVE_MINUTE_IDS
    assert {
        path.parent.name
        for path, _ in mtime_snapshots[0].items() & mtime_snapshots[1].items()
    } == {"day=2024-01-04"}

    for stale_or_replayed_batch in (scenario.FIRST_BATCH, scenario.SECOND_BATCH):
        refresh.upsert_bars(frame(spark, stale_or_replayed_batch), store)
    refresh.upsert_with_report(store.ticks.read(), store.one_minute)
    assert (
        get_data_file_mtimes(store.one_minute) | get_data_file_mtimes(store.five_minute)
        == mtime_snapshots[1]
    )


def test_upsert_does_not_rewrite_unaffected_partitions(spark, store):
    store.load({"one_minute": frame(spark, scenario.FIRST_BATCH)})
    mtimes_before = get_data_file_mtimes(store.one_minute)
    refresh.upsert_bars(frame(spark, scenario.SECOND_BATCH), store)
    unchanged_files = (
        mtimes_before.items() & get_data_file_mtimes(store.one_minute).items()
    )
    assert {path.parent.name for path, _ in unchanged_files} == {"day=2024-01-04"}


def test_upsert_and_deduplicate_are_idempotent(spark, store):
    store.load({"one_minute": frame(spark, scenario.FIRST_BATCH * 2)})
    removed_counts = [
        refresh.deduplicate(store.one_minute).agg(F.sum("removed")).first()[0]
        for _ in range(2)
    ]
    assert removed_counts == [7, 0]
    assert ids(store.one_minute.read()) == scenario.FIRST_ONE_MINUTE_IDS

    updates_df = frame(spark, scenario.SECOND_BATCH)
    for expected_actions in (
        {"inserted", "updated", "retained"},
        {"unchanged", "retained"},
    ):
        assert {
            row.action
            for row in refresh.upsert_with_report(
                updates_df, store.one_minute
            ).collect()
        } == expected_actions
        assert ids(store.one_minute.read()) == scenario.ONE_MINUTE_IDS


def test_deduplicate_only_affects_selected_partitions(spark, store):
    store.load({"one_minute": frame(spark, scenario.FIRST_BATCH * 2)})
    refresh.deduplicate(store.one_minute, [CUTOFF])
    assert ids(store.one_minute.read()) == [1, *scenario.FIRST_ONE_MINUTE_IDS]


def test_appended_bars_match_upserted_bars_after_deduplication(spark, store):
    for batch in (scenario.SECOND_BATCH, scenario.FIRST_BATCH, scenario.FIRST_BATCH):
        refresh.append_bars(frame(spark, batch), store)
    for table, expected_ids in (
        (store.one_minute, scenario.ONE_MINUTE_IDS),
        (store.five_minute, scenario.FIVE_MINUTE_IDS),
    ):
        assert ids(keep_latest(table.read())) == expected_ids
        refresh.deduplicate(table)
        assert ids(table.read()) == expected_ids


def test_failed_rewrite_leaves_table_unchanged(spark, store):
    store.ticks.append(frame(spark, scenario.TICKS))
    mtimes_before = get_data_file_mtimes(store.ticks)
    with pytest.raises(Exception, match="made-up failure"):
        store.ticks.rewrite(
            {CUTOFF},
            lambda df: df.filter("assert_true(id <> 7, 'made-up failure') IS NULL"),
        )
    assert get_data_file_mtimes(store.ticks) == mtimes_before


@pytest.mark.parametrize(
    "stopped_step",
    [(DayTable, "_empty_day"), (Folder, "remove_empty"), (Folder, "move_to")],
)
def test_interrupted_swap_keeps_bars_readable_and_leaves_no_orphan_files(
    spark, store, monkeypatch, stopped_step
):
    store.load(
        {
            "one_minute": frame(spark, scenario.FIRST_BATCH),
            "ticks": frame(spark, scenario.SECOND_BATCH),
        }
    )
    write_rows(
        Path(store.one_minute.path)
        / "_staging/_temporary/0/half-written/part-0.parquet",
        scenario.TICKS,
    )
    with monkeypatch.context() as patch, pytest.raises(
        StepFailedError, match="one-minute"
    ):
        patch.setattr(*stopped_step, stop)
        refresh.refresh_bars(store)
    assert ids(store.one_minute.read()) == scenario.ONE_MINUTE_IDS
    staged_files = {
        path.name
        for path in get_data_file_mtimes(store.one_minute)
        if "_staging" in path.parts
    }

    refresh.refresh_bars(store)
    assert ids(store.one_minute.read()) == scenario.ONE_MINUTE_IDS
    assert ids(store.five_minute.read()) == scenario.FIVE_MINUTE_IDS
    assert {
        path.name
        for path in get_data_file_mtimes(store.one_minute)
        if path.parent.name == "day=2024-01-05"
    } == staged_files

    retention.purge_expired(store, date(2025, 1, 1))
    assert store.one_minute.days() == set()
    assert get_data_file_mtimes(store.one_minute) == {}


def test_task_output_from_interrupted_append_is_never_committed(spark, store):
    store.ticks.append(frame(spark, scenario.FIRST_BATCH))
    orphan_file = (
        Path(store.ticks.path)
        / "_temporary/0/task_20240105_0001_m_000000/day=2024-01-05/part-0.parquet"
    )
    write_rows(orphan_file, scenario.SECOND_BATCH)
    store.ticks.append_new(frame(spark, scenario.TICKS))
    assert ids(store.ticks.read()) == list(range(1, 10))


def test_ingest_skips_existing_ids_across_partitions(spark, store):
    store.ticks.append(frame(spark, [(1, "7203", 5.0, None)]))
    quotes = [
        (n, "7203", fetched("2024-01-05 10:00"), price, "9:00")
        for n, price in ((1, "1"), (2, "1"), (3, "x"))
    ]
    for _ in range(2):
        ingest_raw_quotes(frame(spark, quotes, RAW_QUOTES_SCHEMA), store)
        assert sorted(collect_tuples(store.ticks.read())) == [
            (1, "7203", 5.0, None),
            (2, "7203", 1.0, at("2024-01-05 09:00")),
        ]
        assert collect_tuples(store.rejects.read()) == [
            (3, "7203", "bad_price", at("2024-01-05 10:00"))
        ]


def test_non_table_directory_rejects_reads_and_writes(spark, tmp_path):
    unmanaged_file = tmp_path / "foreign" / "day=2020-01-01" / "part-0.parquet"
    write_rows(unmanaged_file, scenario.TICKS)
    table = DayTable(spark, str(tmp_path / "foreign"))
    for operation in (
        table.read,
        lambda: table.drop_before(CUTOFF),
        lambda: table.append(frame(spark, [])),
    ):
        with pytest.raises(NotATableError):
            operation()
    assert list(get_data_file_mtimes(table)) == [unmanaged_file]


@pytest.mark.parametrize("overwrite_mode", ["static", "dynamic"])
def test_purge_deletes_expired_partitions_from_storage(
    spark, configure, store, overwrite_mode
):
    configure("spark.sql.sources.partitionOverwriteMode", overwrite_mode)
    null_timestamp_tick = (10, "7203", 1.0, None)
    store.load(
        {
            "ticks": frame(spark, [*scenario.TICKS, null_timestamp_tick]),
            "one_minute": frame(spark, scenario.TICKS[:1]),
        }
    )
    for _ in range(2):
        retention.purge_expired(store, CUTOFF)
        assert ids(spark.read.parquet(store.ticks.path)) == list(range(2, 11))
        assert get_data_file_mtimes(store.one_minute) == {}
        assert store.one_minute.read().isEmpty()


def test_purge_attempts_all_tables_before_reporting_failures(spark, store):
    store.load(
        {name: frame(spark, scenario.TICKS) for name in ("one_minute", "five_minute")}
    )
    write_rows(Path(store.ticks.path) / "stray.parquet", [])
    with pytest.raises(ExceptionGroup) as exc_info:
        retention.purge_expired(store, CUTOFF)
    assert [failure.name for failure in exc_info.value.exceptions] == ["sweep ticks"]
    assert store.one_minute.days() == store.five_minute.days() == {CUTOFF}


def test_rebuild_clears_partitions_without_ticks_and_skips_those_out_of_range(
    spark, store
):
    existing_bars = [
        (90 + day, "7203", 1.0, at(f"2024-01-0{day} 15:30")) for day in (3, 4, 5, 5)
    ]
    store.load({"five_minute": frame(spark, existing_bars)})
    mtimes_before = get_data_file_mtimes(store.five_minute)
    for _ in range(2):
        refresh.rebuild_days(
            frame(spark, scenario.TICKS),
            store.five_minute,
            date(2024, 1, 2),
            date(2024, 1, 4),
        )
        assert ids(store.five_minute.read()) == [1, 95, 95]
    unchanged_files = (
        mtimes_before.items() & get_data_file_mtimes(store.five_minute).items()
    )
    assert {path.parent.name for path, _ in unchanged_files} == {"day=2024-01-05"}


def test_downsample_drops_ticks_only_after_bars_are_written(spark, store, monkeypatch):
    store.ticks.append(frame(spark, scenario.TICKS))
    with monkeypatch.context() as patch, pytest.raises(StepFailedError):
        patch.setattr(store.one_minute, "merge", stop)
        retention.downsample(store, CUTOFF, date(2024, 1, 6))
    assert ids(store.ticks.read()) == list(range(1, 10))

    retention.downsample(store, CUTOFF, date(2024, 1, 6))
    assert [ids(table.read()) for table in store.series.values()] == [
        [],
        scenario.ONE_MINUTE_IDS[1:],
        [1],
    ]
    retention.downsample(store, date(2024, 1, 6), date(2024, 1, 6))
    assert [ids(table.read()) for table in store.series.values()] == [
        [],
        [],
        scenario.FIVE_MINUTE_IDS,
    ]


def test_collector_rerun_recovers_from_interruption_after_ingest(
    spark, store, awkward_folder
):
    pages_df = Dataset(spark, awkward_folder).pages
    ingest_pages(pages_df, store)
    expected_rejects = collect_tuples(store.rejects.read())
    collector.collect(pages_df, store)
    assert_same_rows(
        collect_tuples(store.read()),
        collect_tuples(run_sql(awkward_folder, upkeep_sql.COLLECT_QUOTES)),
    )
    assert_same_rows(collect_tuples(store.rejects.read()), expected_rejects)


def test_daily_cycle_recovers_from_failure_and_can_be_rerun(
    spark, store, awkward_folder, monkeypatch, tmp_path
):
    dataset = Dataset(spark, awkward_folder)
    store.load(dataset.series)
    with monkeypatch.context() as patch, pytest.raises(
        StepFailedError, match="five-minute"
    ):
        patch.setattr(store.five_minute, "rewrite", stop)
        collector.run_daily_cycle(dataset.pages, store, CUTOFF)
    collector.run_daily_cycle(dataset.pages, store, CUTOFF)
    assert_same_rows(
        collect_tuples(store.read()),
        collect_tuples(run_sql(awkward_folder, upkeep_sql.DAILY_CYCLE)),
    )

    # Some pages conflict with a logged tick that has since expired, so a second cycle is expected to ingest them.
    for name, table in zip(
        ("tick_log", "minute_bar_store", "five_minute_bar_store"), store.series.values()
    ):
        write_rows(tmp_path / f"{name}.parquet", collect_tuples(table.read()))
    shutil.copy(f"{awkward_folder}/page_captures.parquet", tmp_path)
    collector.run_daily_cycle(dataset.pages, store, CUTOFF)
    assert_same_rows(
        collect_tuples(store.read()),
        collect_tuples(run_sql(tmp_path, upkeep_sql.DAILY_CYCLE)),
    )


def test_load_rejects_non_empty_tables(spark, store):
    store.load({"ticks": frame(spark, scenario.TICKS)})
    with pytest.raises(ValueError, match="ticks"):
        store.load({"ticks": frame(spark, scenario.TICKS)})


def test_rewrite_retries_conflicting_partition_swaps(spark, store, monkeypatch):
    store.ticks.append(
        frame(
            spark,
            [(n, "7203", 1.0, at(f"2024-01-0{4 + n % 2} 10:00")) for n in range(4)],
        )
    )
    # Simulate a transient file listing error.
    errors = [
        Py4JJavaError(
            "listing failed", spark._jvm.java.io.IOException("a day vanished")
        )
    ]
    original_empty_day = store.ticks._empty_day

    def fail_once(day):
        if day.day == 4 and errors:
            raise errors.pop()
        original_empty_day(day)

    monkeypatch.setattr(store.ticks, "_empty_day", fail_once)
    store.ticks.rewrite(None, lambda df: df.filter("id >= 2"))
    assert not errors
    assert ids(store.ticks.read()) == [2, 3]
