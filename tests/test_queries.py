"""Validate each query against its reference SQL."""

import pytest

from quoteloom.operators.joins import MAX_BROADCAST_BYTES_SETTING
from quoteloom.operators.ordered import MIN_SLICE_ROWS_SETTING
from quoteloom.queries import (
    analytics_sql,
    audits_sql,
    bars_sql,
    ingest_sql,
    streams_sql,
    upkeep_sql,
)
from quoteloom.queries.catalog import all_queries
from tests import scenario
from tests.awkward import write_empty_dataset
from tests.support import assert_same_rows, run_sql, collect_tuples, write_rows

QUERIES = all_queries()
SQL_BY_QUERY = {
    name: getattr(module, name.upper())
    for module in (
        ingest_sql,
        bars_sql,
        upkeep_sql,
        streams_sql,
        audits_sql,
        analytics_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}


def assert_matches_sql(spark, data_dir, query_name):
    result = QUERIES[query_name](spark, data_dir)
    expected = run_sql(data_dir, SQL_BY_QUERY[query_name])
    assert result.columns == expected.column_names
    assert len(expected) > 0
    assert_same_rows(collect_tuples(result), collect_tuples(expected))


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_sql_on_realistic_data(spark, sample_folder, name):
    assert_matches_sql(spark, sample_folder, name)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_sql_on_edge_cases_with_skewed_groups_split_and_salted(
    spark, configure, awkward_folder, name
):
    configure(MIN_SLICE_ROWS_SETTING, 4)
    configure(MAX_BROADCAST_BYTES_SETTING, 0)
    assert_matches_sql(spark, awkward_folder, name)


def test_query_does_not_require_unused_tables(spark, tmp_path):
    write_rows(tmp_path / "tick_log.parquet", scenario.TICKS)
    assert_matches_sql(spark, str(tmp_path), "downsample_then_expire")


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return write_empty_dataset(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_folder, name):
    expected = [("all", 0, 0, 0, 0)] if name == "approx_distinct_bars" else []
    assert collect_tuples(QUERIES[name](spark, empty_folder)) == expected
