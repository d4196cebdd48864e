"""Tests for delta files on large partitions, small-file consolidation, and bar tables with generated row IDs."""

import math
from datetime import date
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quoteloom.operators.bars import keep_latest
from quoteloom.operators.ordered import MIN_SLICE_ROWS_SETTING
from quoteloom.plans import refresh, retention
from quoteloom.plans.consolidate import consolidate
from quoteloom.plans.steps import StepFailedError
from quoteloom.queries.upkeep import consolidate_tick_files
from quoteloom.sources import bar_tables
from quoteloom.sources.dataset import Dataset
from quoteloom.sources.folders import Folder
from tests import scenario
from tests.stops import stop
from tests.support import (
    assert_same_rows,
    at,
    get_data_file_mtimes,
    frame,
    ids,
    collect_tuples,
)

MARKET_OPEN = at("2024-01-05 09:00")
BAR_COUNT = 30_000
SMALL_BATCH = [
    (10**6, "7", 1.5, MARKET_OPEN),
    (10**6 + 1, None, None, MARKET_OPEN),
    (-1, "8", 2.5, MARKET_OPEN),
]


@pytest.fixture
def large_day(spark, store):
    columns = (
        "id",
        "string(id) AS code",
        "sqrt(id) AS value",
        f"timestamp_ntz'{MARKET_OPEN}' AS datetime",
    )
    bars_df = spark.range(BAR_COUNT).selectExpr(*columns)
    store.load({"one_minute": bars_df, "five_minute": bars_df})
    return bars_df


def test_small_upsert_writes_only_changed_rows_and_is_idempotent(
    spark, store, large_day
):
    batch_df = frame(spark, SMALL_BATCH)
    mtimes_before = get_data_file_mtimes(store.one_minute)
    expected_rows = collect_tuples(keep_latest(large_day.union(batch_df)))
    refresh.upsert_bars(batch_df, store)
    mtimes_after = get_data_file_mtimes(store.one_minute)
    assert mtimes_before.items() < mtimes_after.items()
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in mtimes_after.keys() - mtimes_before
        )
        == 2
    )

    refresh.upsert_bars(batch_df, store)
    assert get_data_file_mtimes(store.one_minute) == mtimes_after
    assert_same_rows(collect_tuples(store.five_minute.read()), expected_rows)
    assert_same_rows(
        collect_tuples(Dataset(spark, str(Path(store.ticks.path).parent)).one_minute),
        expected_rows,
    )
    store.one_minute.compact()
    assert get_data_file_mtimes(store.one_minute.deltas) == {}
    assert_same_rows(
        collect_tuples(spark.read.parquet(store.one_minute.path).drop("day")),
        expected_rows,
    )


def test_deltas_are_compacted_when_file_limit_is_exceeded(
    spark, store, large_day, monkeypatch
):
    monkeypatch.setattr(bar_tables, "MAX_DELTA_FILES", 1)
    for tick, expected_delta_days in zip(SMALL_BATCH, ({MARKET_OPEN.date()}, set())):
        store.one_minute.upsert(frame(spark, [tick]))
        assert store.one_minute.deltas.days() == expected_delta_days
    assert ids(store.one_minute.read())[-3:] == [BAR_COUNT - 1, 10**6, 10**6 + 1]


def test_interrupted_rebuild_and_purge_both_discard_deltas(
    spark, store, large_day, monkeypatch
):
    refresh.upsert_bars(frame(spark, SMALL_BATCH), store)
    with monkeypatch.context() as patch, pytest.raises(StepFailedError):
        patch.setattr(store.five_minute, "_empty_day", stop)
        refresh.rebuild_days(
            frame(spark, [(5, "7", 1.0, MARKET_OPEN)]),
            store.five_minute,
            MARKET_OPEN.date(),
            MARKET_OPEN.date(),
        )
    assert ids(store.five_minute.read()) == [5]
    retention.purge_expired(store, date(2024, 1, 6))
    assert (
        get_data_file_mtimes(store.one_minute)
        == get_data_file_mtimes(store.five_minute)
        == {}
    )


@pytest.mark.parametrize("max_rows", [97, 1_000_000])
def test_consolidation_writes_fewest_files_with_contiguous_key_ranges(
    spark, configure, awkward_folder, max_rows
):
    def sort_key(row):
        tick_id, code, _, timestamp, _ = row
        return (
            str(timestamp and timestamp.date()),
            code is None,
            (code or "").encode(),
            timestamp,
            tick_id,
        )

    configure(MIN_SLICE_ROWS_SETTING, 50)
    rows = sorted(
        collect_tuples(consolidate_tick_files(spark, awkward_folder, max_rows)),
        key=sort_key,
    )
    assert_same_rows(
        [row[:4] for row in rows], collect_tuples(Dataset(spark, awkward_folder).ticks)
    )
    all_range_sizes = []
    for _, day_rows in groupby(rows, lambda row: sort_key(row)[0]):
        range_sizes = [
            len(list(file_rows))
            for _, file_rows in groupby(day_rows, lambda row: row[4])
        ]
        assert max(range_sizes) <= max_rows and len(range_sizes) == math.ceil(
            sum(range_sizes) / max_rows
        )
        all_range_sizes += range_sizes
    assert len(all_range_sizes) == len({row[4] for row in rows})


def test_consolidation_recovers_from_failure_and_skips_consolidated_partitions(
    spark, store, monkeypatch
):
    for batch in (scenario.FIRST_BATCH, scenario.SECOND_BATCH):
        store.ticks.append(frame(spark, batch))
    with monkeypatch.context() as patch, pytest.raises(StepFailedError):
        patch.setattr(Folder, "move_to", stop)
        consolidate(store.ticks, max_rows=5)
    assert ids(store.ticks.read()) == list(range(1, 10))

    consolidate(store.ticks, max_rows=5)
    file_mtimes = get_data_file_mtimes(store.ticks)
    assert sorted(pq.read_metadata(path).num_rows for path in file_mtimes) == [1, 3, 5]
    consolidate(store.ticks, max_rows=5)
    assert get_data_file_mtimes(store.ticks) == file_mtimes

    store.ticks.append(frame(spark, [(10, "1", 1.0, MARKET_OPEN)]))
    consolidate(store.ticks, max_rows=5)
    assert sorted(
        pq.read_metadata(path).num_rows for path in get_data_file_mtimes(store.ticks)
    ) == [1, 4, 5]
