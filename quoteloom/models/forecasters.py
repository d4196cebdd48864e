"""A common interface for models that train on earlier days and score later ones."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from quoteloom.models import direction, volatility
from quoteloom.models.linear import LinearModel


@dataclass(frozen=True)
class Forecaster:
    """Functions to build `examples` from ticks, `train` on those before a date, and `score` those on or after one."""

    examples: Callable[[DataFrame], DataFrame]
    train: Callable[[DataFrame, date], LinearModel]
    score: Callable[[DataFrame, LinearModel, date], DataFrame]

    def backtest(
        self, ticks: DataFrame, split_date: date, model_path: str
    ) -> DataFrame:
        """Train on the days before `split_date`, save the model, then reload it to score the remaining days."""
        spark = ticks.sparkSession
        examples = self.examples(ticks)
        self.train(examples, split_date).save(spark, model_path)
        return self.score(examples, LinearModel.load(spark, model_path), split_date)


DIRECTION_FORECASTER = Forecaster(
    direction.direction_examples, direction.train_direction, direction.score_direction
)
VOLATILITY_FORECASTER = Forecaster(
    volatility.volatility_examples,
    volatility.train_volatility,
    volatility.forecast_volatility,
)
FORECASTERS = {"direction": DIRECTION_FORECASTER, "volatility": VOLATILITY_FORECASTER}
