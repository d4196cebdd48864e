"""Tests that compare the distributed operators with simple single-machine reference implementations."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, row_number, when

from quoteloom.operators import factors, neighbours
from quoteloom.operators.components import connected_components
from quoteloom.operators.joins import (
    MAX_BROADCAST_BYTES_SETTING,
    join_as_of,
    join_lookup,
    exclude_known_ids,
)
from quoteloom.operators.ordered import MIN_SLICE_ROWS_SETTING, OrderedGroups
from quoteloom.operators.recurrence import compute_decayed_sums
from quoteloom.operators.runs import sessionize_intervals
from tests.support import assert_same_rows, at, frame, collect_tuples


@pytest.fixture
def skewed(spark):
    """Create rows with a third on one hot key and a sixth on the null key. Positions are also heavily skewed."""
    return spark.range(30_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 = 1 THEN NULL ELSE string(id % 500) END AS key",
        "if(id % 100 = 0, -id * 100000000000, id) AS position",
        "nullif(pmod(hash(id), 1000), 7) AS x",
    )


def test_sliced_windows_match_unsliced_windows(configure, skewed):
    def build_window_columns(window):
        return {
            "back": lag("x", 3).over(window),
            "near": F.sum("x").over(window.rowsBetween(-3, 3)),
        }

    configure(MIN_SLICE_ROWS_SETTING, 100)
    groups = OrderedGroups.sliding(
        skewed, ["key"], ["position"], build_window_columns, reach=3
    )
    result = (
        groups.with_position("number")
        .with_running_max("peak", when(col("x") > 997, col("position")))
        .with_group_max("top", col("x"))
        .with_group_size("size")
    )
    group_window = Window.partitionBy("key")
    ordered_window = group_window.orderBy("position")
    expected = skewed.withColumns(build_window_columns(ordered_window)).select(
        "*",
        row_number().over(ordered_window),
        F.max(when(col("x") > 997, col("position"))).over(ordered_window),
        F.max("x").over(group_window),
        F.count("*").over(group_window),
    )
    assert groups.is_sliced
    assert_same_rows(collect_tuples(result.rows), collect_tuples(expected))


def test_only_hot_keys_are_sliced_and_slice_size_is_bounded(configure, skewed):
    assert not OrderedGroups.of(skewed, ["key"], ["position"]).is_sliced
    configure(MIN_SLICE_ROWS_SETTING, 1000)
    slices = collect_tuples(
        OrderedGroups.of(skewed, ["key"], ["position"])
        .frame.groupBy("key", "_slice")
        .count()
    )
    assert {key for key, slice_id, _ in slices if slice_id > 0} == {"hot", None}
    assert max(size for _, _, size in slices) < 30_000 / 8


def test_query_plan_stays_small_with_many_shuffle_partitions(configure, skewed):
    configure(MIN_SLICE_ROWS_SETTING, 1000)
    configure("spark.sql.shuffle.partitions", 20_000)
    numbered = (
        OrderedGroups.of(skewed, ["key"], ["position"]).with_position("number").rows
    )
    assert len(numbered._jdf.queryExecution().optimizedPlan().toString()) < 30_000
    assert numbered.agg(F.max("number")).first()[0] == 10_000


def test_long_interval_extends_session_across_slices(spark, configure):
    configure(MIN_SLICE_ROWS_SETTING, 50)
    intervals = spark.range(2000).selectExpr(
        "'A' AS key", "10 * id AS start", "if(id = 100, 15000, 10 * id + 1) AS stop"
    )
    sessionized = sessionize_intervals(
        intervals, ["key"], ["start"], "stop", max_gap=lit(5)
    )
    expected = [*range(1, 101), *[101] * 1401, *range(102, 601)]
    assert [row.stretch for row in sessionized.orderBy("start").collect()] == expected


def test_as_of_join_propagates_state_across_event_only_slices(spark, configure):
    configure(MIN_SLICE_ROWS_SETTING, 50)
    events = spark.range(3000).selectExpr("id", "'A' AS key", "id div 1000 AS time")
    states = spark.createDataFrame(
        [("A", 1, "x"), ("A", 3, "y"), ("B", 0, "z")],
        "key string, since long, name string",
    )
    joined = join_as_of(
        events, states, ["key"], "id", event_time="time", state_time="since"
    )
    counts = joined.groupBy("time", "state.name").count()
    assert_same_rows(
        collect_tuples(counts), [(0, None, 1000), (1, "x", 1000), (2, "x", 1000)]
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, configure, skewed):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup = spark.createDataFrame([("hot", 1), ("2", 2)], "key string, extra int")
    for max_bytes, is_broadcast in ((1000, True), (10, False)):
        configure(MAX_BROADCAST_BYTES_SETTING, max_bytes)
        joined = join_lookup(skewed, lookup, "key", spread_by="position")
        assert (
            "SortMergeJoin"
            not in joined._jdf.queryExecution().executedPlan().toString()
        ) == is_broadcast
        assert_same_rows(
            collect_tuples(joined), collect_tuples(skewed.join(lookup, "key"))
        )


def test_known_ids_are_filtered_before_shuffle_only_for_small_batches(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    batch = spark.range(9_990, 10_005)
    known_ids = spark.range(10_000)
    for max_bytes, is_broadcast in ((1000, True), (100, False)):
        configure(MAX_BROADCAST_BYTES_SETTING, max_bytes)
        new_rows = exclude_known_ids(batch, known_ids, "id", row_count=15)
        assert (
            "BroadcastHashJoin"
            in new_rows._jdf.queryExecution().executedPlan().toString()
        ) == is_broadcast
        assert_same_rows(
            collect_tuples(new_rows), collect_tuples(spark.range(10_000, 10_005))
        )


@pytest.mark.parametrize("decay", [0.25, 0.8, 0.999, 1.0])
def test_decayed_sums_match_recurrence_across_full_and_missing_days(spark, decay):
    rng = random.Random(3)
    steps = [*range(700), 1500, *range(3000, 3400, 7)]
    rows, expected = [], []
    for code in ("A", "B"):
        total = 0.0
        for step in steps:
            term = rng.uniform(-1000, 1000)
            total = term + decay * total
            rows.append(
                (step, code, term, at("2024-01-01") + timedelta(minutes=5 * step))
            )
            expected.append((step, code, total, rows[-1][3]))
    assert_same_rows(
        collect_tuples(
            compute_decayed_sums(
                frame(spark, rows), ["code"], "datetime", {"value": decay}
            )
        ),
        expected,
    )


@pytest.mark.parametrize("keys", [["code"], []], ids=["per code", "overall"])
def test_decayed_sums_accumulate_across_years_and_long_gaps(spark, keys):
    rng = random.Random(4)
    total = 0.0
    rows = []
    expected = []
    for step in [*range(3000), 5000, *range(9000, 9400)]:
        term = rng.uniform(0, 1000)
        total = term + 0.999 * total
        rows.append((step, "A", term, at("1968-01-01") + timedelta(hours=13 * step)))
        expected.append((step, "A", total, rows[-1][3]))
    assert_same_rows(
        collect_tuples(
            compute_decayed_sums(frame(spark, rows), keys, "datetime", {"value": 0.999})
        ),
        expected,
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    expected = [
        *((node, 0) for node in range(1, 200)),
        *((node, 300) for node in [*range(301, 400), 999]),
        (601, 600),
    ]
    assert_same_rows(
        collect_tuples(
            connected_components(spark.createDataFrame(edges, "node int, other int"))
        ),
        expected,
    )


def find_neighbours(spark, points, count, max_visits=None):
    df = spark.createDataFrame(
        list(enumerate(points.tolist())), "id int, vector array<double>"
    )
    result = neighbours.find_nearest_neighbours(
        df, ["id"], "vector", count, max_visits, points_per_cell=20
    )
    return collect_tuples(
        result.selectExpr(
            "point.id AS a", "place", "other.id AS b", "distance"
        ).orderBy("a", "place")
    )


def test_nearest_neighbours_are_exact_with_clusters_duplicates_and_outliers(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "VISITS_PER_LANE", 100)
    rng = np.random.default_rng(2)
    walks = rng.normal(size=(500, 6)).cumsum(axis=1)
    points = np.vstack(
        [
            walks,
            50 + 1e-4 * walks[:100],
            np.zeros((300, 6)),
            walks[:20],
            1e4 * walks[:3],
        ]
    )
    distances = np.linalg.norm(points[:, None] - points, axis=2) + np.diag(
        np.full(len(points), np.inf)
    )

    actual = find_neighbours(spark, points, 5)
    assert len({(a, b) for a, _, b, _ in actual}) == 5 * len(points)
    np.testing.assert_allclose(
        [row[3] for row in actual], np.sort(distances)[:, :5].ravel()
    )
    np.testing.assert_allclose(
        [row[3] for row in actual], [distances[a, b] for a, _, b, _ in actual]
    )


def test_approximate_search_has_high_recall_and_returns_k_neighbours_per_point(spark):
    """Cells hold 20 points, 1% of the default size, so each point's neighbours span more cells than usual."""
    walks = np.random.default_rng(6).normal(size=(6000, 13)).cumsum(axis=1)
    points = np.vstack([walks, np.zeros((500, 13)), 1e4 * walks[:3]])
    distances = np.array(
        [row[3] for row in find_neighbours(spark, points, 5, max_visits=12)]
    ).reshape(len(points), 5)
    exact_kth_distance = np.sort(np.linalg.norm(points[:300, None] - points, axis=2))[
        :, [5]
    ]
    assert (distances[:300] <= exact_kth_distance + 1e-9).mean() > 0.93


def test_returns_all_other_points_when_fewer_than_k_neighbours_exist(spark):
    assert find_neighbours(spark, np.array([[0.0], [3.0]]), 5) == [
        (0, 1, 1, 3.0),
        (1, 1, 0, 3.0),
    ]
    assert find_neighbours(spark, np.array([[1.0]]), 5) == []


@pytest.mark.parametrize(
    "shape, block_vectors", [((1, 3), 32), ((60, 45), 32), ((40, 300), 3)]
)
def test_leading_factor_matches_numpy_on_random_matrix(
    spark, monkeypatch, shape, block_vectors
):
    monkeypatch.setattr(factors, "BLOCK_VECTORS", block_vectors)
    matrix = np.random.default_rng(4).normal(size=shape)
    entries = [
        (row, 7 * column, entry)
        for (row, column), entry in np.ndenumerate(matrix.astype(object))
    ]
    eigenvalue, loadings = factors.compute_leading_factor(
        spark.createDataFrame(entries, "a int, b long, entry double"), "a", "b"
    )

    eigenvalues, eigenvectors = np.linalg.eigh(matrix @ matrix.T)
    assert eigenvalue == pytest.approx(eigenvalues[-1], rel=1e-9)
    expected = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
    np.testing.assert_allclose(
        [loading for _, loading in sorted(collect_tuples(loadings))],
        expected,
        atol=1e-5,
    )
