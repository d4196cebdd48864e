"""End-to-end tests that chain CLI commands in typical operational workflows."""

from datetime import datetime, timedelta, timezone

import pytest

from quoteloom.cli import main
from quoteloom.queries import bars_sql, ingest_sql, streams_sql, upkeep_sql
from quoteloom.queries.catalog import all_queries
from quoteloom.sources.store import BAR_TABLES, QuoteStore
from quoteloom.streaming.feeds import QuoteBoard
from tests import scenario
from tests.support import (
    assert_same_rows,
    at,
    get_data_file_mtimes,
    frame,
    ids,
    run_sql,
    collect_tuples,
)


@pytest.fixture
def run(spark, awkward_folder, tmp_path):
    """Return a CLI runner that replaces DATA with the dataset path and HERE with a temporary directory."""
    return lambda command: main(
        command.replace("DATA", awkward_folder).replace("HERE", str(tmp_path)).split()
    )


@pytest.fixture
def expect(awkward_folder):
    return lambda df, sql: assert_same_rows(
        collect_tuples(df), collect_tuples(run_sql(awkward_folder, sql))
    )


def test_collect_then_daily_cycle(run, expect, store):
    run("collect --pages DATA/page_captures.parquet --store HERE/store")
    expect(store.read(), upkeep_sql.COLLECT_QUOTES)
    run(
        "daily-cycle --pages DATA/page_captures.parquet --cutoff 2024-01-05 --store HERE/store"
    )
    expect(
        store.read(),
        f"SELECT * FROM ({upkeep_sql.COLLECT_QUOTES}) WHERE datetime >= '2024-01-05'",
    )


def test_individual_commands_match_daily_cycle(spark, run, expect, tmp_path):
    store_args = "--store HERE/store --ticks HERE/elsewhere"
    store = QuoteStore.at(
        spark, str(tmp_path / "store"), {"ticks": str(tmp_path / "elsewhere")}
    )
    run(f"load ticks --source DATA/tick_log.parquet {store_args}")
    run(f"load one_minute --source DATA/minute_bar_store.parquet {store_args}")
    run(f"load five_minute --source DATA/five_minute_bar_store.parquet {store_args}")
    run(f"deduplicate {store_args}")
    run(f"ingest --pages DATA/page_captures.parquet {store_args}")
    run(f"refresh {store_args}")
    run(f"sweep --cutoff 2024-01-05 {store_args}")
    expect(store.read(), upkeep_sql.DAILY_CYCLE)


def test_sweep_cutoff_defaults_to_today_in_market_time_zone(spark, run, store):
    midnight = at(f"{datetime.now(timezone(timedelta(hours=9))):%Y-%m-%d}")
    store.ticks.append(
        frame(
            spark,
            [(1, "A", 1.0, midnight - timedelta(seconds=1)), (2, "A", 1.0, midnight)],
        )
    )
    store.ticks.append(frame(spark, [(3, "A", 2.0, midnight)]))
    for command in ("sweep", "consolidate", "refresh-numbered"):
        run(f"{command} --store HERE/store")
    assert [ids(table.read()) for table in store.series.values()] == [[2, 3], [1], [1]]
    assert len(get_data_file_mtimes(store.ticks)) == 1


def test_refreshes_bars_from_external_tick_log(run, expect, store):
    run("refresh-from --source DATA/tick_log.parquet --store HERE/store")
    expect(store.read(), streams_sql.STREAM_ROLLUP)


def test_export_rebuild_and_downsample(spark, run, expect, store, tmp_path):
    run("load ticks --source DATA/tick_log.parquet --store HERE/store")
    run("export-bars --store HERE/store --output HERE/ordered")
    expect(spark.read.parquet(str(tmp_path / "ordered")), bars_sql.ORDERED_BARS)
    run("rebuild --first-day 2023-12-22 --last-day 2024-01-04 --store HERE/store")
    assert len(store.five_minute.days()) == 2
    run(
        "downsample --minutes-from 2024-01-05 --ticks-from 2024-01-11 --store HERE/store"
    )
    expect(store.read(), upkeep_sql.DOWNSAMPLE_THEN_EXPIRE)


def test_append_with_custom_parsing_rules(run, store):
    run(
        "append --raw-quotes DATA/raw_quotes.parquet --store HERE/store --fix-year --close 15:00"
    )
    assert not store.ticks.read().filter("datetime = '2023-12-30 15:00'").isEmpty()


def test_streams_can_be_drained(spark, run, expect, store, awkward_folder, tmp_path):
    for table in ("page_captures", "tick_log"):
        spark.read.parquet(f"{awkward_folder}/{table}.parquet").repartition(
            2
        ).write.parquet(str(tmp_path / table))
    trigger_args = "--drain --max-files 1"
    run(
        f"stream-pages --inbox HERE/page_captures --checkpoint HERE/a {trigger_args} --no-bars --store HERE/store"
    )
    expect(store.ticks.read(), ingest_sql.INGEST_TICKS)
    run(
        f"stream-bars --inbox HERE/tick_log --checkpoint HERE/b {trigger_args} --bars append --store HERE/store"
    )
    run("deduplicate --store HERE/store")
    expect(store.read(*BAR_TABLES), streams_sql.STREAM_ROLLUP)
    run(
        "watch board --inbox HERE/tick_log --checkpoint HERE/c --drain --output HERE/live"
    )
    expect(
        QuoteBoard(spark, str(tmp_path / "live")).read(),
        streams_sql.STREAM_LATEST_QUOTES,
    )
    run(
        "stream-ticks --inbox HERE/tick_log --checkpoint HERE/d --drain --keep-days 0 --store HERE/store"
    )
    assert store.days() == {None}


def test_reprocess_finds_no_corrections_after_they_are_applied(
    spark, run, expect, tmp_path
):
    reprocess_args = "--pages DATA/page_captures.parquet --raw-quotes DATA/raw_quotes.parquet --store HERE/store"
    run("load ticks --source DATA/tick_log.parquet --store HERE/store")
    run(f"reprocess {reprocess_args} --output HERE/before")
    expect(spark.read.parquet(str(tmp_path / "before")), ingest_sql.REPROCESS_CAPTURES)
    run("correct --corrections HERE/before --store HERE/store")
    run(f"reprocess {reprocess_args} --output HERE/after")
    assert spark.read.parquet(str(tmp_path / "after")).isEmpty()


def test_query_reads_store_and_writes_result(spark, run, store, tmp_path):
    store.ticks.append(frame(spark, scenario.TICKS))
    run("query five_minute_bars --data HERE/store --output HERE/bars")
    assert ids(spark.read.parquet(str(tmp_path / "bars"))) == scenario.FIVE_MINUTE_IDS


def test_lists_every_query_with_its_description(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["query", "--list"])
    output = capsys.readouterr().out
    assert all(
        f"{name}\n    {query.__doc__.splitlines()[0]}" in output
        for name, query in all_queries().items()
    )


def test_saved_model_scores_match_backtest(spark, run, tmp_path):
    run("load ticks --source DATA/tick_log.parquet --store HERE/store")
    run("train direction --store HERE/store --before 2024-01-09 --model HERE/model")
    run(
        "score direction --store HERE/store --since 2024-01-09 --model HERE/model --output HERE/scores"
    )
    run(
        "query next_bar_direction --data DATA --model HERE/other-model --output HERE/backtest"
    )
    assert_same_rows(
        *(
            collect_tuples(spark.read.parquet(str(tmp_path / name)))
            for name in ("scores", "backtest")
        )
    )
    assert (tmp_path / "other-model").exists()


def test_tokens_are_exported_but_never_printed(run, tmp_path, capfd):
    run("query token_extract --data DATA")
    run("export-tokens --pages DATA/page_captures.parquet --output HERE/tokens")
    output = "".join(capfd.readouterr())
    assert "status" in output and "fake" not in output
    assert any(
        "fake-a" in path.read_text() for path in (tmp_path / "tokens").glob("part-*")
    )
