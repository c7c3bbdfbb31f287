"""The per-series forest against MLlib's random forest on the same rows.

Both forests are random, so they agree only statistically: estimates within a slice of the series'
close range and in-sample R² within a margin.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from candlewick.operators.forest import FEATURES, fit_forest
from candlewick.operators.joint_forest import branch_estimate, joint_estimates
from candlewick.plans import price_jobs as P


def test_forest_agrees_with_mllib(spark, sf001):
    feats = P.forest_features(spark, sf001)
    symbols = [r["symbol"] for r in feats.groupBy("symbol").count().where("count >= 20")
               .orderBy("symbol").limit(4).collect()]
    assert symbols
    for sym in symbols:
        rows = feats.where(F.col("symbol") == sym).orderBy("date")
        data = rows.collect()
        x = np.array([[r[c] for c in FEATURES] for r in data], dtype=float)
        y = np.array([r["close"] for r in data])
        ours = fit_forest(x, y, 100, seed=1)
        our_r2 = 1 - ((y - ours) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="f").transform(
            rows.select(*[F.col(c).cast("double") for c in FEATURES], "close", "date"))
        model = RandomForestRegressor(featuresCol="f", labelCol="close", numTrees=100, maxDepth=30,
                                      featureSubsetStrategy="all", subsamplingRate=1.0, bootstrap=True,
                                      maxBins=64, minInstancesPerNode=1, seed=1).fit(assembled)
        predicted = model.transform(assembled).orderBy("date")
        theirs = np.array([r["prediction"] for r in predicted.select("prediction").collect()])
        their_r2 = RegressionEvaluator(labelCol="close", metricName="r2").evaluate(predicted)
        spread = y.max() - y.min()
        assert abs(ours[-1] - theirs[-1]) <= 0.15 * spread + 1e-9, (sym, ours[-1], theirs[-1])
        assert abs(our_r2 - their_r2) <= 0.1, (sym, our_r2, their_r2)


def test_second_forest_grows_in_one_pass(spark, sf001):
    features = P.forest_features(spark, sf001)
    spark.sparkContext.setJobGroup("second forest", "")
    try:
        estimates = joint_estimates(features, trees=10)
        assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("second forest")) == []  # no job for each level of the trees
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert estimates.count() == features.select("symbol").distinct().count()


def test_second_forest_finds_the_split_that_matters():
    rng = np.random.default_rng(3)
    x = rng.random((26, 5))
    x[:, 2] = np.arange(26) % 2  # the closes follow this feature alone
    y = np.where(x[:, 2] > 0, 9.0, 4.0)
    assert abs(branch_estimate(x, y, 100, seed=1) - y[-1]) < 1e-3
    assert branch_estimate(x[:1], y[:1], 100, seed=1) == y[0]
    assert branch_estimate(x, np.full(26, 7.1), 100, seed=1) == 7.1
    same = np.ones((26, 5))  # rows that can't be told apart: each tree gives the mean of what it drew
    assert 4.0 < branch_estimate(same, y, 100, seed=1) < 9.0
