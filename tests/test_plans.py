"""Test physical plan structure and the storage location of intermediate results."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from quoteloom import session
from quoteloom.operators import bars
from quoteloom.operators.quotes import (
    get_valid_ticks,
    find_corrections,
    get_rejects,
    validate_pages,
)
from quoteloom.queries.catalog import all_queries
from quoteloom.schemas import PAGES_SCHEMA, RAW_QUOTES_SCHEMA
from quoteloom.sources.dataset import Dataset
from tests.support import fetched, frame, page_html, page_url, write_rows

EXPECTED_SHUFFLES = {
    "extract_between": 0,
    "page_scan": 1,
    "quote_extract": 1,
    "price_normalize": 1,
    "one_minute_bars": 1,
    "five_minute_bars": 1,
    "superseded_ticks": 1,
    "bar_version_history": 1,
    "late_winner_buckets": 1,
    "cascade_consistency": 1,
    "out_of_order_ticks": 1,
    "price_spikes": 1,
    "bar_reconciliation": 2,
    "ohlc_candles": 2,
    "daily_closes": 2,
    "gap_filled_bars": 2,
    "realized_volatility": 2,
    "max_drawdown": 2,
    "top_movers": 3,
}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plans_are_jvm_only_with_expected_shuffle_count(spark, sample_folder, name):
    plan = get_physical_plan(all_queries()[name](spark, sample_folder))
    assert plan.count("Exchange ") == EXPECTED_SHUFFLES[name]
    assert not re.search("Python|Arrow|SinglePartition|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name",
    ["quote_extract", "daily_closes", "late_winner_buckets", "close_confirmation"],
)
def test_large_aggregations_scan_once_and_avoid_sort_aggregate(
    spark, sample_folder, name
):
    plan = get_physical_plan(all_queries()[name](spark, sample_folder))
    assert plan.count("FileScan") == 1
    assert "SortAggregate" not in plan


@pytest.mark.parametrize("merge", [bars.merge, bars.merge_rolled_up])
def test_upsert_uses_one_shuffle_and_no_sort(spark, sample_folder, merge):
    dataset = Dataset(spark, sample_folder)
    plan = get_physical_plan(merge(dataset.ticks, dataset.five_minute))
    assert plan.count("Exchange ") == 1
    assert "Sort" not in plan


def test_pages_are_filtered_before_parsing_and_html_is_not_shuffled(
    spark, sample_folder
):
    post_shuffle, pre_shuffle = get_physical_plan(
        validate_pages(Dataset(spark, sample_folder).pages)
    ).split("Exchange ")
    assert "html" not in post_shuffle
    assert "Sort" not in post_shuffle + pre_shuffle
    assert "mainStocksPriceBoard" not in pre_shuffle[pre_shuffle.index("Filter") :]


def test_filtering_validation_results_does_not_reparse_pages(spark, tmp_path):
    page = (1, page_url("7203"), fetched("2024-01-05 10:00"), page_html())
    write_rows(tmp_path / "page_captures.parquet", [page], PAGES_SCHEMA)
    pages = Dataset(spark, str(tmp_path)).pages
    validated_df = validate_pages(pages)
    search_count = get_physical_plan(validated_df).count("mainStocksPriceBoard")
    assert search_count > 0
    corrections = find_corrections(
        pages, frame(spark, [], RAW_QUOTES_SCHEMA), frame(spark, [])
    )
    for filtered_df in (
        corrections,
        get_valid_ticks(validated_df),
        get_rejects(validated_df),
    ):
        assert (
            get_physical_plan(filtered_df).count("mainStocksPriceBoard") == search_count
        )


def test_chart_bar_partition_size_stays_bounded_as_log_grows(spark, monkeypatch):
    monkeypatch.setattr(bars, "TICKS_PER_TASK", 500, raising=False)

    def get_max_partition_size(tick_count):
        time_expr = (
            "TIMESTAMP_NTZ '2024-01-05 09:00:00' + INTERVAL 1 SECOND * id AS datetime"
        )
        chart_bars = bars.roll_up_widths(
            spark.range(tick_count).selectExpr(
                "id", "string(id) AS code", "1D AS value", time_expr
            )
        )
        partition_sizes = [
            size
            for _, size in chart_bars.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == tick_count * len(bars.CHART_WIDTHS)
        return max(partition_sizes)

    base_count = 500 * spark.sparkContext.defaultParallelism
    assert get_max_partition_size(10 * base_count) < 1.5 * get_max_partition_size(
        base_count
    )


def test_workspaces_use_configured_shared_directory(spark):
    shared_dir = spark.conf.get(session.SHARED_FOLDER_SETTING)
    assert session.new_workspace(spark, "test").startswith(f"{shared_dir}/test-")
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_new_workspace_raises_on_cluster_without_shared_directory(spark, monkeypatch):
    monkeypatch.setattr(session, "SHARED_FOLDER_SETTING", "spark.quoteloom.unset")
    monkeypatch.setattr(session, "is_local", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        session.new_workspace(spark, "test")
