"""Linear models trained with MLlib, persisted as tables and scored with column expressions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, lit


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per named feature. Features must be non-null SQL expressions."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        df: DataFrame,
        features: Mapping[str, str],
        label: Column,
    ) -> LinearModel:
        vector = array_to_vector(
            array(*[expr(f"double({sql})") for sql in features.values()])
        )
        training_data = df.select(
            vector.alias("features"), label.cast("double").alias("label")
        )
        model = estimator.fit(training_data)
        return cls(
            float(model.intercept), dict(zip(features, map(float, model.coefficients)))
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> LinearModel:
        weights = df.first().asDict()
        return cls(weights.pop("intercept"), weights)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a single-row DataFrame with a column for the intercept and for each weight."""
        coefficients = {"intercept": self.intercept, **self.weights}
        columns = [lit(value).alias(name) for name, value in coefficients.items()]
        return spark.range(1, numPartitions=1).select(columns)

    def score(self, features: Mapping[str, str]) -> Column:
        terms = [expr(features[name]) * weight for name, weight in self.weights.items()]
        return sum(terms, lit(self.intercept))
