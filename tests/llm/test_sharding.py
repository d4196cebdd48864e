"""Tests for stratified interleaved sharding."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from quoteloom.llm import sharding
from quoteloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture
def mixture(spark):
    """A skewed dataset: one source has half of the rows, one is null, and 200 have one row each."""
    source_expr = "CASE WHEN id < 200 THEN string(id) WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN chr(65 + id % 5) END"
    return spark.range(6007).selectExpr(
        "id AS doc_id", "string(id) AS text", f"{source_expr} AS source"
    )


def assert_contiguous_and_balanced(assignments, num_shards):
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1


def test_row_order_matches_window_query_partitioned_by_source(mixture):
    mixture.createOrReplaceTempView("mixture")
    expected_df = mixture.sparkSession.sql("""
        SELECT doc_id FROM (
            SELECT *, (row_number() OVER (PARTITION BY source ORDER BY xxhash64(3, doc_id)) - 1
                + (shiftright(xxhash64(3, source), 24) / pow(2, 40) + 0.5)) / count(*) OVER (PARTITION BY source) AS at
            FROM mixture
        ) ORDER BY at, source
    """)
    sharded_df = assign_shards(mixture.repartition(5), 12, seed=3)
    assert collect_tuples(
        sharded_df.orderBy("shard", "slot").select("doc_id")
    ) == collect_tuples(expected_df)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(sharded_df)
    )


def test_written_shards_preserve_source_distribution_and_slot_order(mixture, tmp_path):
    large_sources_df = mixture.filter("doc_id >= 200")
    write_shards(assign_shards(large_sources_df, 12), str(tmp_path / "shards"))
    source_totals = Counter(
        source for (source,) in collect_tuples(large_sources_df.select("source"))
    )
    assignments = []
    for shard in range(12):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        source_counts = Counter(row["source"] for row in rows)
        assert all(
            abs(source_counts[source] - total / 12) <= 3
            for source, total in source_totals.items()
        )
        assignments += [(shard, row["slot"]) for row in rows]
    assert_contiguous_and_balanced(assignments, 12)
    assert len(assignments) == source_totals.total()


@pytest.mark.parametrize("shards", [3, 40])
def test_assigns_unique_slots_to_edge_case_and_duplicate_rows(spark, shards):
    df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS * 2)).withColumn(
        "source", expr("doc_id % 2")
    )
    sharded_df = assign_shards(df, shards)
    assert sharded_df.columns == df.columns
    table = sharded_df.toArrow()
    assert_contiguous_and_balanced(
        collect_tuples(table.select(["shard", "slot"])), shards
    )
    assert_same_rows(
        collect_tuples(table.drop(["shard", "slot"])),
        collect_tuples(df.drop("shard", "slot")),
    )


def test_distributes_heavily_duplicated_row_across_shards_regardless_of_partitioning(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(sharding, "STRETCH_ROWS", 100)
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "'same' AS text", "'web' AS source"
    )
    assignments = [
        collect_tuples(
            assign_shards(df.repartition(n), 5).select("doc_id", "shard", "slot")
        )
        for n in (1, 7)
    ]
    assert_same_rows(*assignments)
    assert_contiguous_and_balanced(
        [(shard, slot) for _, shard, slot in assignments[0]], 5
    )
    duplicates_per_shard = Counter(
        shard for doc_id, shard, _ in assignments[0] if doc_id is None
    )
    assert all(150 <= duplicates_per_shard[shard] <= 250 for shard in range(5))
