"""Validate iterative and approximate queries against brute-force reference results."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from quoteloom.analytics.correlation import (
    BYTES_PER_PAIR,
    TASK_MEMORY_SETTING,
    find_top_correlated_peers,
    find_correlated_groups,
)
from quoteloom.analytics.shapes import MAX_VISITS, find_similar_days
from quoteloom.audits import sketches
from quoteloom.queries import analytics, analytics_sql, audits
from quoteloom.queries.shared_sql import BUCKET, NON_NULL_KEY_TICKS, RETURNS
from quoteloom.sources.dataset import Dataset
from tests.brute_force import compute_day_shapes
from tests.support import assert_same_rows, run_sql, collect_tuples


@pytest.fixture
def returns(any_folder):
    return run_sql(any_folder, f"SELECT * FROM {RETURNS}").to_pandas()


def test_sigma_clipping_iterates_until_no_outliers_remain(spark, any_folder, returns):
    expected = []
    for code, log_returns in returns.groupby("code")["log_return"]:
        inliers, iterations = log_returns.to_numpy(), 0
        while (
            np.ptp(inliers) > 0
            and (is_outlier := abs(inliers - inliers.mean()) > 4 * inliers.std()).any()
        ):
            inliers, iterations = inliers[~is_outlier], iterations + 1
        if len(log_returns) >= 30:
            expected.append(
                (
                    code,
                    len(log_returns),
                    iterations,
                    len(log_returns) - len(inliers),
                    float(inliers.std()),
                )
            )
    assert any(iterations for _, _, iterations, _, _ in expected)
    assert_same_rows(
        collect_tuples(analytics.clipped_volatility(spark, any_folder)), expected
    )


def test_factor_loadings_match_leading_eigenvector(spark, any_folder, returns):
    return_matrix = returns.pivot(index="bar_time", columns="code", values="log_return")
    return_matrix = return_matrix.loc[
        :, (return_matrix.count() >= 30) & (return_matrix.nunique() > 1)
    ]
    centered = (return_matrix - return_matrix.mean()).fillna(0).to_numpy()
    normalized = centered / np.linalg.norm(centered, axis=0)
    eigvals, eigvecs = np.linalg.eigh(normalized.T @ normalized)

    result = (
        analytics.market_factor_loadings(spark, any_folder).toPandas().set_index("code")
    )
    assert sorted(result.index) == sorted(return_matrix.columns)
    result = result.loc[return_matrix.columns]
    np.testing.assert_array_equal(result.return_count, return_matrix.count())
    np.testing.assert_allclose(
        result.loading, eigvecs[:, -1] * np.sign(eigvecs[:, -1].sum()), atol=1e-5
    )
    np.testing.assert_allclose(result.explained_share, eigvals[-1] / len(eigvals))


@pytest.mark.parametrize("max_visits, least_recall", [(None, 1), (MAX_VISITS, 0.95)])
def test_similar_days_meet_nearest_neighbor_recall(
    spark, any_folder, max_visits, least_recall
):
    shapes, hits = compute_day_shapes(any_folder), []
    result = find_similar_days(Dataset(spark, any_folder).ticks, max_visits=max_visits)
    neighbors_by_day = (
        result.toPandas().sort_values("place").groupby(["code", "quote_day"])
    )
    assert set(neighbors_by_day.groups) == set(shapes)
    for day, neighbors in neighbors_by_day:
        distances = {
            other: np.linalg.norm(shape - shapes[day])
            for other, shape in shapes.items()
            if other != day
        }
        assert list(neighbors.place) == [1, 2, 3, 4, 5]
        assert neighbors.distance.is_monotonic_increasing
        hits.extend(neighbors.distance <= sorted(distances.values())[4] + 1e-12)
        expected_distances = [
            distances.pop(other)
            for other in zip(neighbors.other_code, neighbors.other_day)
        ]
        np.testing.assert_allclose(neighbors.distance, expected_distances, atol=1e-12)
    assert np.mean(hits) >= least_recall


def test_correlations_are_independent_of_block_size(spark, configure, any_folder):
    configure(TASK_MEMORY_SETTING, 2 * 2 * BYTES_PER_PAIR)
    ticks = Dataset(spark, any_folder).ticks
    peers = find_top_correlated_peers(ticks)
    groups = find_correlated_groups(ticks)
    assert_same_rows(
        collect_tuples(peers),
        collect_tuples(run_sql(any_folder, analytics_sql.CORRELATED_PEERS)),
    )
    assert_same_rows(
        collect_tuples(groups),
        collect_tuples(run_sql(any_folder, analytics_sql.CORRELATION_GROUPS)),
    )


def test_return_quantiles_are_within_rank_error(spark, any_folder, returns):
    returns_by_day = {
        day: np.sort(log_returns)
        for day, log_returns in returns.groupby("quote_day")["log_return"]
    }
    result = collect_tuples(analytics.approx_return_quantiles(spark, any_folder))
    assert sorted(row[:2] for row in result) == [
        (day, percentile) for day in returns_by_day for percentile in (1, 5, 50, 95, 99)
    ]
    for day, percentile, count, estimate in result:
        assert count == len(returns_by_day[day])
        low = math.floor((percentile / 100 - 0.001) * count)
        high = math.ceil((percentile / 100 + 0.001) * count)
        assert (
            returns_by_day[day][max(low, 1) - 1] - 1e-12
            <= estimate
            <= returns_by_day[day][min(high, count) - 1] + 1e-12
        )


def get_exact_counts(data_dir, predicate):
    count_exprs = f"count(*), count(DISTINCT code), count(DISTINCT (code, datetime)), count(DISTINCT (code, {BUCKET}))"
    return collect_tuples(
        run_sql(
            data_dir,
            f"SELECT {count_exprs} FROM {NON_NULL_KEY_TICKS} WHERE {predicate}",
        )
    )[0]


def assert_estimates(estimates, exact_counts):
    assert estimates[0] == exact_counts[0]
    assert tuple(estimates[1:]) == pytest.approx(exact_counts[1:], rel=0.03, abs=1)


def test_distinct_bars_are_estimated_per_day_and_overall(spark, any_folder):
    result = {
        period: counts
        for period, *counts in collect_tuples(
            audits.approx_distinct_bars(spark, any_folder)
        )
    }
    overall = result.pop("all")
    assert_estimates(overall, get_exact_counts(any_folder, "true"))
    assert sum(counts[0] for counts in result.values()) == overall[0]
    for day, counts in result.items():
        assert_estimates(
            counts, get_exact_counts(any_folder, f"datetime::DATE = '{day}'")
        )


def test_date_range_counts_are_estimated_from_daily_sketches(spark, any_folder):
    daily_sketches = sketches.summarize_days(Dataset(spark, any_folder).ticks)
    estimates = sketches.estimate_range(
        daily_sketches, date(2023, 12, 29), date(2024, 1, 5)
    ).first()
    assert_estimates(
        estimates,
        get_exact_counts(
            any_folder, "datetime::DATE BETWEEN '2023-12-29' AND '2024-01-05'"
        ),
    )


@pytest.mark.parametrize(
    "one_in, partitions", [(1000, 1), (1000, 20), (500, 2), (20, 3)]
)
def test_reports_all_hot_keys_and_excludes_infrequent_keys(
    spark, any_folder, one_in, partitions
):
    key_counts = run_sql(
        any_folder,
        f"SELECT code, datetime, count(*) FROM {NON_NULL_KEY_TICKS} GROUP BY ALL",
    )
    counts = pd.Series(
        {(code, time): count for code, time, count in collect_tuples(key_counts)}
    )
    threshold = counts.sum() / one_in
    result = collect_tuples(
        sketches.find_hot_keys(
            Dataset(spark, any_folder).ticks.repartition(partitions), one_in
        )
    )
    assert set(counts[counts > threshold].index) <= {row[:2] for row in result}
    for code, time, estimate, total in result:
        assert total == counts.sum()
        assert counts[code, time] >= threshold / 2 >= abs(estimate - counts[code, time])
