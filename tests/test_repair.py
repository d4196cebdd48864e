"""Test tick corrections and the release of quarantined fetches, including retries after partial failures."""

from datetime import date, timedelta

import pytest

from quoteloom.cli import main
from quoteloom.operators.bars import keep_latest, roll_up
from quoteloom.plans.collector import collect
from quoteloom.plans.refresh import refresh_bars
from quoteloom.plans.repair import apply_corrections, release_quarantine
from quoteloom.plans.steps import StepFailedError
from quoteloom.queries import ingest_sql, models, upkeep
from quoteloom.schemas import PAGES_SCHEMA
from tests import scenario
from tests.stops import stop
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

CORRECTIONS = [
    # Changes the date, leaving the original day partition empty.
    (1, "7203", 2750.0, at("2023-01-04 15:30")),
    # Changes the instrument, so tick 2 is no longer superseded.
    (3, "9984", 2761.5, at("2024-01-05 09:00")),
    # Updates the price without changing the key.
    (7, "7203", 2769.0, at("2024-01-05 09:05")),
    # Inserts a missing tick that supersedes tick 4 in its bucket.
    (10, "6758", 13105.0, at("2024-01-05 09:02")),
]


def assert_bars_match_tick_log(store):
    assert_same_rows(
        collect_tuples(store.one_minute.read()),
        collect_tuples(keep_latest(store.ticks.read())),
    )
    assert_same_rows(
        collect_tuples(store.five_minute.read()),
        collect_tuples(roll_up(store.ticks.read())),
    )


@pytest.mark.parametrize("stopped_table", ["ticks", "five_minute"])
def test_corrections_remove_stale_bars_on_retry_after_failure(
    spark, store, monkeypatch, stopped_table
):
    store.ticks.append(frame(spark, scenario.TICKS))
    refresh_bars(store)
    with monkeypatch.context() as patch, pytest.raises(StepFailedError):
        patch.setattr(store.series[stopped_table], "_empty_day", stop)
        apply_corrections(frame(spark, CORRECTIONS), store)

    apply_corrections(frame(spark, CORRECTIONS), store)
    assert_same_rows(
        collect_tuples(store.ticks.read()),
        {tick[0]: tick for tick in scenario.TICKS + CORRECTIONS}.values(),
    )
    assert ids(store.one_minute.read()) == [1, 2, 3, 4, 5, 7, 8, 9, 10]
    assert_bars_match_tick_log(store)
    assert store.days() == {date(2023, 1, 4), date(2024, 1, 5)}


@pytest.mark.parametrize("odd_id", [1, None])
def test_corrections_with_duplicate_or_null_ids_are_rejected_before_writing(
    spark, store, odd_id
):
    with pytest.raises(ValueError, match="id of its own"):
        apply_corrections(
            frame(spark, [*CORRECTIONS, (odd_id, "7203", 1.0, None)]), store
        )
    assert store.days() == set()


def test_releases_only_quarantined_fetches_after_bars_are_written(
    spark, store, monkeypatch
):
    times = {
        1: "2024-01-04 10:00",
        2: "2024-01-05 10:00",
        3: "2024-01-05 10:01",
        4: "2024-01-05 22:00",
    }
    collect(
        frame(
            spark,
            [(n, page_url("7203"), fetched(time), None) for n, time in times.items()],
            PAGES_SCHEMA,
        ),
        store,
    )
    recovered = frame(spark, [(n, "7203", 100.0, at(times[n])) for n in (1, 2, 4)])
    with monkeypatch.context() as patch, pytest.raises(StepFailedError):
        patch.setattr(store.five_minute, "merge", stop)
        release_quarantine(recovered, store)
    assert store.rejects.read().count() == 3

    for expected in ([1, 2], []):
        assert ids(release_quarantine(recovered, store)) == expected
        assert [ids(table.read()) for table in store.series.values()] == [[1, 2]] * 3
        assert [row.fetch_id for row in store.rejects.read().collect()] == [3]


def test_cli_recovers_quotes_after_page_redesign(spark, store, tmp_path):
    expected = [
        (n, "7203", 1200.0 + n, at("2024-01-05 10:00") + timedelta(minutes=n))
        for n in range(12)
    ]
    pages = [
        [
            fetch_id,
            page_url(code),
            fetched(time),
            page_html(f"{price:,}", f"{time:%H:%M}"),
        ]
        for fetch_id, code, price, time in expected
    ]
    # Simulate a page redesign.
    for page in pages[4:]:
        page[3] = page[3].replace("mainStocksPriceBoard", "quotePanel")
    write_rows(tmp_path / "pages.parquet", pages, PAGES_SCHEMA)
    path_args = [
        "--pages",
        str(tmp_path / "pages.parquet"),
        "--store",
        str(tmp_path / "store"),
    ]

    main(["collect", *path_args])
    assert store.rejects.read().count() == 8
    main(["recover", *path_args, "--model", str(tmp_path / "markers")])
    assert_same_rows(collect_tuples(store.ticks.read()), expected)
    assert_bars_match_tick_log(store)
    assert store.rejects.days() == set()


def test_quarantine_recovery_releases_exactly_the_recovered_rejects(spark, any_folder):
    recovered = {
        row.id: (True, row.value, row.datetime)
        for row in models.relearn_markers(spark, any_folder).collect()
    }
    rejects = collect_tuples(run_sql(any_folder, ingest_sql.REJECT_SPLIT))
    expected = [
        (*reject, *recovered.get(reject[0], (False, None, None))) for reject in rejects
    ]
    assert_same_rows(
        collect_tuples(upkeep.quarantine_recovery(spark, any_folder)), expected
    )


def test_quarantine_recovery_releases_only_some_pages_on_realistic_data(
    spark, sample_folder
):
    result = upkeep.quarantine_recovery(spark, sample_folder).collect()
    assert {
        (row.is_released, row.value is None, row.datetime is None) for row in result
    } == {
        (True, False, False),
        (False, True, True),
    }
