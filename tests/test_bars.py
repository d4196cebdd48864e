"""Tests for bar aggregation: hand-computed cases and the algebraic properties that incremental refreshes rely on."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from quoteloom.operators import bars, revisions
from quoteloom.plans.exports import export_chart_bars, export_ordered_bars
from quoteloom.sources.dataset import Dataset
from tests import scenario
from tests.awkward import FIRST_ID
from tests.support import assert_same_rows, at, frame, ids, collect_tuples


@pytest.fixture
def ticks(spark, awkward_folder):
    return Dataset(spark, awkward_folder).ticks


def test_keeps_latest_arrival_per_key_and_bucket(spark):
    ticks = frame(spark, scenario.TICKS)
    assert ids(bars.keep_latest(ticks)) == scenario.ONE_MINUTE_IDS
    assert ids(bars.roll_up(ticks)) == scenario.FIVE_MINUTE_IDS
    assert ids(revisions.superseded_ticks(ticks)) == [2, 6]
    assert collect_tuples(revisions.find_out_of_order_bars(ticks)) == [
        ("7203", at("2024-01-05 09:00"), 8, 2759.0, 5, 2765.0)
    ]


def test_rollup_groups_null_keys_and_keeps_latest_value_even_if_null(spark):
    ticks = frame(spark, [(1, None, 5.0, None), (2, None, None, None)])
    assert collect_tuples(bars.roll_up(ticks)) == [(2, None, None, None)]


def test_bucketing_ignores_session_dst_gap_and_floors_pre_epoch_timestamps(spark):
    buckets = {
        "2024-03-10 02:34:59.999999": "2024-03-10 02:30",
        "1969-12-31 23:59:59.5": "1969-12-31 23:55",
    }
    ticks = frame(spark, [(n, "A", 1.0, at(time)) for n, time in enumerate(buckets)])
    assert [row[3] for row in sorted(collect_tuples(bars.roll_up(ticks)))] == [
        at(start) for start in buckets.values()
    ]


def test_staged_aggregation_matches_single_pass(ticks):
    minute_bars = bars.keep_latest(ticks)
    assert_same_rows(
        collect_tuples(bars.keep_latest(minute_bars)), collect_tuples(minute_bars)
    )
    assert_same_rows(
        collect_tuples(bars.roll_up(minute_bars)),
        collect_tuples(bars.roll_up(ticks.repartition(5))),
    )


def test_merging_overlapping_batches_matches_full_recompute(ticks):
    incoming = ticks.filter("id % 7 < 5")
    existing = ticks.filter("id % 7 > 2")
    assert_same_rows(
        collect_tuples(bars.merge(incoming, bars.keep_latest(existing))),
        collect_tuples(bars.keep_latest(ticks)),
    )
    assert_same_rows(
        collect_tuples(bars.merge_rolled_up(incoming, bars.roll_up(existing))),
        collect_tuples(bars.roll_up(ticks)),
    )


def test_merge_breaks_id_ties_by_incoming_row_then_later_timestamp(spark):
    existing = frame(spark, [(1, "A", 9.0, at("2024-01-05 09:00"))])
    incoming = frame(
        spark,
        [(1, "A", 2.0, at("2024-01-05 09:00")), (1, "A", 1.0, at("2024-01-05 09:03"))],
    )
    assert sorted(collect_tuples(bars.merge(incoming, existing).select("value"))) == [
        (1.0,),
        (2.0,),
    ]
    assert collect_tuples(bars.merge_rolled_up(incoming, existing)) == [
        (1, "A", 1.0, at("2024-01-05 09:00"))
    ]


def test_log_compaction_preserves_bars(ticks):
    compacted = revisions.collapse_repeated_polls(ticks)
    assert (
        sum(polls for (polls,) in collect_tuples(compacted.select("polls")))
        == ticks.count()
    )
    assert_same_rows(
        collect_tuples(bars.keep_latest(compacted)),
        collect_tuples(bars.keep_latest(ticks)),
    )


def test_version_history_reconstructs_bars_as_of_any_tick_id(ticks):
    versions = revisions.build_bar_versions(ticks)
    for as_of_id in (FIRST_ID, FIRST_ID + 3000, FIRST_ID + 3001, FIRST_ID + 10**6):
        expected = bars.roll_up(ticks.filter(ticks.id <= as_of_id)).select(
            "code", "datetime", "value"
        )
        assert_same_rows(
            collect_tuples(revisions.get_bars_as_of(versions, as_of_id)),
            collect_tuples(expected),
        )


@pytest.mark.parametrize("widths", [[7], [0], [-5], [120], [2.5], []])
def test_rejects_widths_that_do_not_divide_an_hour(ticks, widths):
    with pytest.raises(ValueError):
        bars.roll_up_widths(ticks, widths)


def test_exported_width_partition_can_be_read_independently(spark, ticks, tmp_path):
    export_chart_bars(ticks, str(tmp_path / "chart"), [2, 20])
    partition = spark.read.parquet(str(tmp_path / "chart" / "width_minutes=20")).drop(
        "tick_count"
    )
    assert_same_rows(collect_tuples(partition), collect_tuples(bars.roll_up(ticks, 20)))


def test_exported_files_are_globally_sorted_and_never_overwritten(ticks, tmp_path):
    count = export_ordered_bars(ticks, str(tmp_path / "ordered")).count()
    files = sorted((tmp_path / "ordered").glob("part-*"))
    assert len(files) > 1
    assert [
        seq for path in files for seq in pq.read_table(path)["seq"].to_pylist()
    ] == list(range(1, count + 1))
    with pytest.raises(AnalysisException):
        export_ordered_bars(ticks, str(tmp_path / "ordered"))
