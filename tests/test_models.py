"""Test the models for holdout accuracy and look-ahead bias."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, when

from quoteloom.models import direction, markers, shape_clusters, tick_errors, volatility
from quoteloom.models.linear import LinearModel
from quoteloom.queries import models
from quoteloom.queries.shared_sql import RETURNS
from quoteloom.schemas import PAGES_SCHEMA
from quoteloom.sources.dataset import Dataset
from tests.brute_force import compute_day_shapes
from tests.support import (
    assert_same_rows,
    at,
    fetched,
    frame,
    page_html,
    page_url,
    run_sql,
    collect_tuples,
)

SPLIT = models.FIRST_SCORED_DAY

OUTCOMES_SQL = f"""
SELECT a.code, a.bar_time, nullif(b.log_return, 0) > 0 AS went_up, a.log_return
FROM {RETURNS} a LEFT JOIN {RETURNS} b ON a.code = b.code AND b.bar_time = a.bar_time + INTERVAL 5 MINUTE
WHERE a.quote_day >= '{SPLIT}'
"""

DAILY_VOLATILITY_SQL = f"""
SELECT code, quote_day, avg(abs(log_return)) AS actual,
    lag(actual) OVER (PARTITION BY code ORDER BY quote_day) AS naive
FROM {RETURNS} GROUP BY 1, 2 HAVING count(*) >= 6 AND actual > 0
QUALIFY naive IS NOT NULL AND quote_day >= '{SPLIT}'
"""


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def perturb_prices_from(ticks, cutoff):
    noise = 1 + pmod(F.hash("id"), lit(50)) / 100
    return ticks.withColumn(
        "value",
        when(expr(f"datetime >= '{cutoff}'"), noise).otherwise(1) * col("value"),
    )


def test_direction_model_scores_every_holdout_bar_with_a_return(spark, any_folder):
    result = collect_tuples(models.next_bar_direction(spark, any_folder))
    expected = collect_tuples(run_sql(any_folder, OUTCOMES_SQL))
    assert_same_rows(
        [(code, time, went_up) for code, time, _, went_up in result],
        [row[:3] for row in expected],
    )
    assert all(0 < p_up < 1 for _, _, p_up, _ in result)


def test_direction_model_auc_meets_last_return_baseline(spark, sample_folder, tmp_path):
    result = (
        models.next_bar_direction(spark, sample_folder, str(tmp_path / "model"))
        .toArrow()
        .to_pandas()
    )
    scored = (
        result.drop(columns="went_up")
        .merge(run_sql(sample_folder, OUTCOMES_SQL).to_pandas())
        .dropna()
    )
    labels = scored.went_up.astype(bool)
    assert (
        area_under_curve(scored.p_up, labels)
        > area_under_curve(scored.log_return, labels) - 0.005
    )
    assert set(LinearModel.load(spark, str(tmp_path / "model")).weights) == set(
        direction.FEATURES
    )


def test_fits_small_training_set_and_saves_single_class_model_as_unfitted(
    spark, tmp_path, caplog
):
    examples = spark.range(15).selectExpr(
        "timestamp_ntz'2024-01-05 09:00' AS bar_time",
        "id - 7.5d AS own_move",
        "0d AS earlier_move",
        "0d AS market_move",
        "id < 8 AS went_up",
    )
    fitted_model = direction.train_direction(examples, SPLIT)
    assert (fitted_model.is_fitted, fitted_model.examples) == (True, 15)
    assert fitted_model.weights["own_move"] < 0

    direction.train_direction(examples.where("went_up"), SPLIT).save(
        spark, str(tmp_path / "model")
    )
    saved_model = LinearModel.load(spark, str(tmp_path / "model"))
    assert (saved_model.is_fitted, saved_model.examples) == (False, 8)
    assert "No model can be fitted" in caplog.text


def test_direction_model_has_no_look_ahead_bias(spark, sample_folder):
    def score_before_cutoff(ticks):
        examples = direction.direction_examples(ticks)
        scores = direction.score_direction(
            examples, direction.train_direction(examples, SPLIT), SPLIT
        )
        return collect_tuples(
            scores.where("bar_time < '2024-01-09 10:00'").select(
                "code", "bar_time", "p_up"
            )
        )

    ticks = Dataset(spark, sample_folder).ticks
    assert_same_rows(
        score_before_cutoff(perturb_prices_from(ticks, "2024-01-09 10:00")),
        score_before_cutoff(ticks),
    )


def test_volatility_model_forecasts_every_holdout_day_with_history(spark, any_folder):
    result = collect_tuples(models.volatility_forecast(spark, any_folder))
    expected = collect_tuples(run_sql(any_folder, DAILY_VOLATILITY_SQL))
    assert_same_rows(
        [(code, day, actual) for code, day, _, actual in result],
        [row[:3] for row in expected],
    )
    assert all(0 < forecast < math.inf for _, _, forecast, _ in result)


def test_volatility_forecast_outperforms_previous_day_baseline(spark, sample_folder):
    result = (
        models.volatility_forecast(spark, sample_folder)
        .toPandas()
        .drop(columns="actual")
    )
    scored = result.merge(run_sql(sample_folder, DAILY_VOLATILITY_SQL).to_pandas())
    assert (
        np.log(scored.forecast / scored.actual).abs().mean()
        < np.log(scored.naive / scored.actual).abs().mean()
    )


def test_volatility_forecast_has_no_look_ahead_bias(spark, sample_folder):
    def forecast_first_day(ticks):
        examples = volatility.volatility_examples(ticks)
        forecasts = volatility.forecast_volatility(
            examples, volatility.train_volatility(examples, SPLIT), SPLIT
        )
        return collect_tuples(
            forecasts.where(forecasts.quote_day == SPLIT).select("code", "forecast")
        )

    ticks = Dataset(spark, sample_folder).ticks
    assert_same_rows(
        forecast_first_day(perturb_prices_from(ticks, SPLIT)), forecast_first_day(ticks)
    )


def compute_best_inertia(points, num_restarts=30):
    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(num_restarts):
        centroids = rng.choice(points, 8, replace=False)
        for _ in range(30):
            squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        best_inertia = min(best_inertia, squared_distances.min(axis=1).sum())
    return best_inertia


def test_day_shape_clusters_have_low_inertia_and_match_saved_centroids(
    spark, any_folder, tmp_path
):
    shapes = {
        day: shape / np.linalg.norm(shape)
        for day, shape in compute_day_shapes(any_folder).items()
        if shape.any()
    }
    result = models.day_shape_clusters(
        spark, any_folder, str(tmp_path / "means")
    ).toPandas()
    assert sorted(zip(result.code, result.quote_day)) == sorted(shapes)
    assert set(result.cluster) == set(range(8))

    points = np.array([shapes[day] for day in zip(result.code, result.quote_day)])
    centroids = np.array(
        [points[result.cluster == cluster].mean(axis=0) for cluster in range(8)]
    )
    saved_centroids = (
        spark.read.parquet(str(tmp_path / "means")).orderBy("cluster").collect()
    )
    np.testing.assert_allclose(
        [row.mean_shape for row in saved_centroids], centroids, atol=1e-12
    )
    np.testing.assert_allclose(
        result.distance,
        np.linalg.norm(points - centroids[result.cluster], axis=1),
        atol=1e-12,
    )
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        == result.cluster
    ).mean() >= 0.99
    assert np.square(result.distance).sum() <= 1.1 * compute_best_inertia(points)


@pytest.mark.parametrize("kinds", [1, 3])
def test_assigns_one_cluster_per_distinct_shape_when_fewer_than_k(spark, kinds):
    session_start = at("2024-01-05 09:00")
    rows = [
        (
            100 * index + step,
            f"C{index}",
            100.0 + step ** (1 + index % kinds),
            session_start + timedelta(hours=step),
        )
        for index in range(2 * kinds - 1)
        for step in range(12)
    ]
    clustered = shape_clusters.cluster_shapes(frame(spark, rows))
    result = shape_clusters.compute_centroid_distances(
        clustered, shape_clusters.compute_centroids(clustered)
    ).toPandas()
    assert (len(result), result.cluster.nunique()) == (2 * kinds - 1, kinds)
    assert result.distance.max() < 1e-12


def test_injected_feed_errors_score_above_all_valid_ticks(spark):
    rng, rows = random.Random(11), []
    for code, sigma in (("CALM", 0.0003), ("WILD", 0.03)):
        price = 1000.0
        for minute in range(400):
            price *= math.exp(rng.gauss(0, sigma))
            rows.append(
                [
                    len(rows),
                    code,
                    price,
                    at("2024-01-05 09:00") + timedelta(minutes=minute),
                ]
            )
    # Inject synthetic errors. A 5% move is anomalous only for the low-volatility instrument.
    rows[100][2] *= 1.05
    rows[500][2] *= 10
    rows[200][3] = at("2024-12-29 15:30")
    rows[300][2], rows[600][1], rows[700][3] = -1.0, None, None
    injected_errors = {100: "odd_price", 500: "odd_price", 200: "odd_time"}
    injected_errors |= {300: "impossible_price", 600: "no_code", 700: "no_time"}

    ticks = frame(spark, rows)
    deviations = tick_errors.compute_tick_deviations(ticks)
    scores = tick_errors.score_ticks(
        ticks, deviations, tick_errors.learn_profiles(deviations)
    ).collect()
    assert {row.id: row.reason for row in scores if row.reason} == injected_errors
    assert max(row.score for row in scores if row.id not in injected_errors) < 0.2


@pytest.mark.parametrize("late_ticks", [3, 30])
def test_late_ticks_at_end_of_log_cause_no_false_positives(spark, late_ticks):
    valid_times = [
        at("2024-01-04 09:00") + timedelta(days=n // 400, minutes=n % 400)
        for n in range(2000)
    ]
    # Inject synthetic errors: a run of closes dated in the wrong year, and a run with clock skew.
    misdated_closes = [at("2024-12-29 15:30")] * 300
    skewed_times = [time.replace(year=2031) for time in valid_times[1000:1040]]
    times = (
        misdated_closes
        + valid_times[:1000]
        + skewed_times
        + valid_times[1000:]
        + valid_times[:late_ticks]
    )
    ticks = frame(spark, [(n, "A", 100.0, time) for n, time in enumerate(times)])
    deviations = tick_errors.compute_tick_deviations(ticks)
    scores = tick_errors.score_ticks(
        ticks, deviations, tick_errors.learn_profiles(deviations)
    )
    flagged = scores.where(
        f"reason IS NOT NULL AND id < {len(times) - late_ticks}"
    ).orderBy("id")
    assert [
        time for (time,) in collect_tuples(flagged.select("datetime"))
    ] == misdated_closes + skewed_times


def test_every_tick_gets_exactly_one_score(spark, any_folder):
    scores = models.bad_tick_scores(spark, any_folder)
    ticks = Dataset(spark, any_folder).ticks
    assert_same_rows(
        collect_tuples(scores.where("score BETWEEN 0 AND 1").select(*ticks.columns)),
        collect_tuples(ticks),
    )


# Synthetic redesigns of the quote page, each with decoy numbers around the target fields.
REDESIGNS = {
    "renamed board": lambda price, label: page_html(price, label).replace(
        "mainStocksPriceBoard", "quotePanel"
    ),
    "renamed fields": lambda price, label: (
        f'{{"ad":{{"last":"7"}},"quote": {{"lot":100,"last": {price.replace(",", "")}, "asOf": "{label}"}}}}'
    ),
    "plain html": lambda price, label: (
        f'<div id="index"><b class="px">38,000</b></div><div id="stock"><i>8:00</i><b class="px">{price}</b>'
        f"<time>{label}</time></div>"
    ),
    "nested object between": lambda price, label: (
        f'{{"quote":{{"last":"{price}","change":{{"abs":3}},"peers":[{{"last":"9"}},{{}}],"asOf":"{label}"}}}}'
    ),
    "separate sections": lambda price, label: (
        f'{{"ad":{{"last":"7"}},"quote":{{"price":{{"last":"{price}"}},"clock":{{"asOf":"{label}"}}}}}}'
    ),
    "blanks": lambda price, label: (
        f'<div id="stock"><div><div class="ad"> 7 </div></div><b class="px">\n  {price}&nbsp;</b>'
        f'<ul class="range"><li> 900 </ul><time> {label} </time></div>'
    ),
}


@pytest.mark.parametrize("redesign", REDESIGNS)
def test_recovers_quotes_after_redesign_including_unlogged_instruments(spark, redesign):
    expected, pages = [], []
    for fetch_id in range(60):
        code = "LOGGED" if fetch_id < 40 else "UNLOGGED"
        price, time = 1200.5 + fetch_id, at("2024-01-05 10:00") + timedelta(
            minutes=fetch_id
        )
        expected.append((fetch_id, code, price, time))
        pages.append(
            (
                fetch_id,
                page_url(code),
                fetched(time),
                REDESIGNS[redesign](f"{price:,}", f"{time:%H:%M}"),
            )
        )
    other_pages = [
        (100 + n, pages[0][1], pages[0][2], html)
        for n, html in enumerate([None, "Busy", page_html()])
    ]
    tick_log = frame(
        spark,
        [(1000 + n, code, price + 1, time) for n, code, price, time in expected[:40:4]],
    )

    candidates = markers.extract_candidate_fields(
        frame(spark, pages + pages[:5] + other_pages, PAGES_SCHEMA)
    )
    recovered = markers.recover_quotes(
        candidates, markers.learn_markers(candidates, tick_log)
    )
    assert_same_rows(
        collect_tuples(recovered.select("id", "code", "value", "datetime")), expected
    )


def test_relearned_markers_ignore_decoy_sections(spark, sample_folder):
    recovered = models.relearn_markers(spark, sample_folder).collect()
    assert len({row.id for row in recovered}) == len(recovered) > 0
    assert not any(
        "banner" in row.section_marker or "otherExchanges" in row.section_marker
        for row in recovered
    )
