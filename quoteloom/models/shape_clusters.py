"""K-means clustering of day shapes across all instruments to find typical intraday price paths."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, transform

from quoteloom.analytics.shapes import compute_day_shapes
from quoteloom.functions.vectors import distance, norm
from quoteloom.session import materialize, run_concurrently

# Unlike the block solver, the row solver handles fewer distinct points than clusters.
K_MEANS_SETTINGS = {"solver": "row", "initSteps": 3, "maxIter": 100, "tol": 2e-3}


def cluster_shapes(
    ticks: DataFrame, num_clusters: int = 8, num_runs: int = 3
) -> DataFrame:
    """Normalise each non-flat day shape to unit length and assign it a `cluster`.

    K-means can converge to a poor local optimum, so it runs with `num_runs` seeds and the lowest-cost model is kept.
    """
    shapes = materialize(
        compute_day_shapes(ticks)
        .withColumn("length", norm(col("shape")))
        .filter("length > 0")
        .select(
            "code",
            "quote_day",
            transform("shape", lambda x: x / col("length")).alias("shape"),
        )
        .withColumn("features", array_to_vector(col("shape")))
    )
    if shapes.isEmpty():
        return shapes.withColumn("cluster", lit(0))
    k_means = partial(
        KMeans,
        k=num_clusters,
        predictionCol="cluster",
        weightCol="count",
        **K_MEANS_SETTINGS
    )
    # Deduplicate shapes into weighted points, so that duplicates cannot dominate centroid initialisation.
    points = materialize(shapes.groupBy("features").count())
    fit_tasks = [partial(k_means(seed=seed).fit, points) for seed in range(num_runs)]
    best_model = min(
        run_concurrently(ticks.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(shapes)


def compute_centroids(clustered: DataFrame) -> DataFrame:
    """Return one row per cluster with its `mean_shape` and number of `days`."""
    centroid = vector_to_array(Summarizer.mean(col("features")))
    return clustered.groupBy("cluster").agg(
        centroid.alias("mean_shape"), count("*").alias("days")
    )


def compute_centroid_distances(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each day's distance to its centroid. `centroids` has one row per cluster, so it is broadcast."""
    return clustered.join(broadcast(centroids), "cluster").select(
        "code",
        "quote_day",
        "cluster",
        distance(col("shape"), col("mean_shape")).alias("distance"),
    )
