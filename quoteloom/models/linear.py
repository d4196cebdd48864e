"""Linear models fitted with MLlib and stored as plain coefficients."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, map_from_arrays

from quoteloom.session import cached

log = logging.getLogger(__name__)

MODEL_SCHEMA = (
    "intercept double, weights map<string, double>, examples long, is_fitted boolean"
)


@dataclass(frozen=True)
class LinearModel:
    """An intercept, one weight per feature column, and the number of training `examples`.

    Plain coefficients allow scoring with a column expression, including on streams, and saving as readable JSON.
    """

    intercept: float
    weights: Mapping[str, float]
    examples: int = 0
    is_fitted: bool = False

    @classmethod
    def fit(
        cls, estimator: Estimator, examples: DataFrame, default: LinearModel
    ) -> LinearModel:
        """Fit a model that predicts `label` from the feature columns of `default`, on any number of `examples`.

        With fewer than two distinct labels, log a warning and return `default` with `is_fitted=False`.
        """
        feature_columns = list(default.weights)
        training_set = examples.select(
            "label", array_to_vector(array(*feature_columns)).alias("features")
        )
        with cached(training_set):
            count, has_distinct_labels = training_set.agg(
                F.count("*"), F.min("label") < F.max("label")
            ).first()
            if not has_distinct_labels:
                log.warning(
                    "No model can be fitted to %d examples without two different labels",
                    count,
                )
                return replace(default, examples=count, is_fitted=False)
            # Scale regularisation to the weight of one example, so it only matters for small training sets.
            model = estimator.fit(training_set, {estimator.regParam: 1 / count})
        return cls(
            model.intercept,
            dict(zip(feature_columns, model.coefficients.toArray().tolist())),
            count,
            True,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Read a model written by `save`."""
        return cls(*spark.read.schema(MODEL_SCHEMA).json(path).first())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as JSON to a new directory."""
        weights = map_from_arrays(
            lit(list(self.weights)), lit(list(self.weights.values()))
        ).alias("weights")
        scalar_columns = (
            lit(value).alias(name)
            for name, value in vars(self).items()
            if name != "weights"
        )
        spark.range(1, numPartitions=1).select(weights, *scalar_columns).write.json(
            path
        )

    def score(self) -> Column:
        """Return the model's linear predictor as a column expression."""
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
