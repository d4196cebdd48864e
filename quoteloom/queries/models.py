"""Jobs that train a model, save it, and score with the saved model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quoteloom.models import markers, shape_clusters, tick_errors
from quoteloom.models.forecasters import DIRECTION_FORECASTER, VOLATILITY_FORECASTER
from quoteloom.plans.exports import export_table
from quoteloom.session import new_workspace
from quoteloom.sources.dataset import Dataset

FIRST_SCORED_DAY = date(2024, 1, 9)


def next_bar_direction(
    spark: SparkSession,
    folder: str,
    model_folder: str | None = None,
    split: date = FIRST_SCORED_DAY,
) -> DataFrame:
    """Backtest the direction model from `split` onward, returning the probability `p_up` and the actual outcome."""
    model_folder = model_folder or new_workspace(spark, "direction-model")
    return DIRECTION_FORECASTER.backtest(
        Dataset(spark, folder).ticks, split, model_folder
    )


def volatility_forecast(
    spark: SparkSession,
    folder: str,
    model_folder: str | None = None,
    split: date = FIRST_SCORED_DAY,
) -> DataFrame:
    """Backtest the volatility model from `split` onward, returning the `forecast` and `actual` values."""
    model_folder = model_folder or new_workspace(spark, "volatility-model")
    return VOLATILITY_FORECASTER.backtest(
        Dataset(spark, folder).ticks, split, model_folder
    )


def day_shape_clusters(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Group intraday shapes into eight clusters, returning `cluster` and centroid distance per instrument and day."""
    clustered = shape_clusters.cluster_shapes(Dataset(spark, folder).ticks)
    centroids = export_table(
        shape_clusters.compute_centroids(clustered),
        model_folder or new_workspace(spark, "mean-shapes"),
    )
    return shape_clusters.compute_centroid_distances(clustered, centroids)


def bad_tick_scores(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Return the full tick log with an anomaly `score` from 0 to 1 per tick, and a `reason` for anomalous ticks.

    The per-instrument baseline profiles used for scoring are saved.
    """
    ticks = Dataset(spark, folder).ticks
    deviations = tick_errors.compute_tick_deviations(ticks)
    profiles = tick_errors.learn_profiles(deviations)
    saved_profiles = export_table(
        profiles, model_folder or new_workspace(spark, "tick-profiles")
    )
    return tick_errors.score_ticks(ticks, deviations, saved_profiles)


def relearn_markers(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Recover ticks from unparseable pages, returning each with the newly learned markers used to extract it.

    The markers are saved with their supporting evidence so they can be reviewed and adopted as ingest settings.
    """
    dataset = Dataset(spark, folder)
    candidates = markers.extract_candidate_fields(dataset.pages)
    learned_markers = markers.learn_markers(candidates, dataset.ticks)
    return markers.recover_quotes(
        candidates,
        export_table(learned_markers, model_folder or new_workspace(spark, "markers")),
    )
