"""Least squares on any feature matrix with MLlib, and R² of a fitted model on any rows.

One model over all the rows given (for example every symbol's forest features pooled); MLlib solves
the normal equations from a distributed aggregate of X'X and X'y, so the fit scales with the rows.
Per-series fits live in ``forest.ols_five_features`` and ``linear``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_least_squares(rows: DataFrame, features: Sequence[str], label: str) -> LinearRegressionModel:
    """Ordinary least squares with intercept (no regularisation, exact normal-equation solve)."""
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(
        rows.select(*[F.col(c).cast("double") for c in features], F.col(label).cast("double").alias(label)))
    return LinearRegression(featuresCol="_features", labelCol=label, regParam=0.0, elasticNetParam=0.0,
                            solver="normal", standardization=False).fit(assembled)


def r2_score(model: LinearRegressionModel, rows: DataFrame, features: Sequence[str], label: str) -> float:
    """R² of the model's predictions on ``rows`` (which may be held out)."""
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(
        rows.select(*[F.col(c).cast("double") for c in features], F.col(label).cast("double").alias(label)))
    predicted = model.transform(assembled)
    return RegressionEvaluator(labelCol=label, predictionCol="prediction", metricName="r2").evaluate(predicted)
