"""Tests for binary fuse filters and exact deduplication against snapshots."""

import numpy as np
import pytest
from pyspark.sql.functions import left, lit

from quoteloom.llm import exact_dedup
from quoteloom.llm.exact_dedup import DedupIndex, Snapshot, drop_exact_duplicates
from quoteloom.llm.fuse_filter import FuseFilter
from quoteloom.operators.joins import MAX_BROADCAST_BYTES_SETTING
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    with_clashing_values,
    with_clashing_columns,
)
from tests.stops import stop
from tests.support import assert_same_rows, collect_tuples


@pytest.mark.parametrize("size", [0, 1, 2, 3, 17, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63, size + 200_000)
    members, non_members = keys[:size], keys[size:]
    fuse_filter = FuseFilter.of(np.concatenate([members, members[:5]]))
    assert fuse_filter.may_contain(members).all()
    assert fuse_filter.may_contain(non_members).sum() <= 15
    assert fuse_filter.slots.nbytes * 8 <= 19 * size + 4000


def collect_dedup_results(index):
    return collect_tuples(
        index.groups().select("doc_id", "keep_id", "group_size", "kept")
    )


def test_deduplicates_batches_against_all_snapshots_without_modifying_them(
    spark, tmp_path, monkeypatch
):
    index = DedupIndex(spark, str(tmp_path))
    index.add(documents(spark, [(9, "Apple"), (2, "apple"), (3, "Ä")]))
    original_mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        patch.setattr(Snapshot, "screen", stop)
        index.add(documents(spark, [(4, "pear")]))
    assert set(tmp_path.rglob("*")) == set(original_mtimes)

    index.add(documents(spark, [(4, "pear"), (5, "ä"), (6, "APPLE")]))
    seen_df = DedupIndex(spark, str(tmp_path)).add(
        documents(spark, [(7, "apple"), (8, "Pear"), (10, "fig"), (11, "FIG")])
    )
    assert dict(collect_tuples(seen_df)) == {7: True, 8: True, 10: False, 11: False}
    groups = [(2, 6, 7, 9), (3,), (5,), (4, 8), (10, 11)]
    assert_same_rows(
        collect_dedup_results(index),
        [(n, max(ids), len(ids), n == max(ids)) for ids in groups for n in ids],
    )
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }


def test_resolves_hash_collisions_by_comparing_bytes(spark, configure, tmp_path):
    configure(MAX_BROADCAST_BYTES_SETTING, 0)
    index = DedupIndex(
        spark,
        str(tmp_path),
        digest=lambda content: left(content, lit(1)).cast("binary"),
    )
    index.add(documents(spark, [(1, "ab"), (2, "ac"), (3, "ab")]))
    index.add(documents(spark, [(4, "ac"), (5, "ad")]))
    expected = [
        (1, 3, 2, False),
        (3, 3, 2, True),
        (2, 4, 2, False),
        (4, 4, 2, True),
        (5, 5, 1, True),
    ]
    assert_same_rows(collect_dedup_results(index), expected)


def test_filters_reject_unseen_keys_when_large_batch_is_split(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "KEYS_PER_FILTER", 100)
    index = DedupIndex(spark, str(tmp_path))
    index.add(
        spark.range(3000).selectExpr(
            "id AS doc_id", "string(if(id % 3 = 0, 0, id % 5)) AS text"
        )
    )
    (snapshot,) = index.snapshots()
    stored_keys_df = snapshot.texts().select("key")
    assert_same_rows(
        collect_tuples(snapshot.screen(stored_keys_df.union(spark.range(3000)), 3005)),
        collect_tuples(stored_keys_df),
    )
    assert stored_keys_df.count() == 5


def test_keeps_one_edge_case_row_per_text_and_preserves_columns(spark):
    extra_rows = [(None, "ONE"), (7, "two texts"), (7, "one id"), (8, "One ID")]
    deduplicated_df = drop_exact_duplicates(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS + extra_rows))
    )
    dropped_rows = {(1, None), (None, None), (None, "ONE"), (7, "one id")}
    assert_same_rows(
        collect_tuples(deduplicated_df),
        with_clashing_values({*EDGE_CASE_ROWS, *extra_rows} - dropped_rows),
    )
