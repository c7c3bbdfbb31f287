"""A second random forest, which estimates nothing but each symbol's newest training row.

It shares no code with the forest in ``forest.py``, so the two can check each other. To estimate one row only
the branch that the row falls into matters, so of each tree just that branch is grown. Spark deals the symbols
out; for each, a table of which rows lie below which cut turns the search of a level, in all trees at once,
into two matrix products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.forest import FEATURES, forest_estimates
from candlewick.operators.series import partition_series
from candlewick.workspace import ship_package, written


def branch_estimate(x: np.ndarray, y: np.ndarray, trees: int, seed: int) -> float:
    """The mean over ``trees`` regression trees of ``y`` for the last row of ``x``.

    A tree is grown on as many rows as there are, drawn with replacement, and splits on any feature by least
    squared error until its values are equal or its rows can't be told apart.
    """
    rng = np.random.default_rng(seed)
    (n, k), middle = x.shape, y.mean()
    y = y - middle
    below = x[:, :, None] <= x.T[None]  # row, feature, cut: is the row's value at most that of the cut's row
    sides = below.reshape(n, k * n).astype(float)
    open_rows = rng.multinomial(n, np.full(n, 1 / n), size=trees).astype(float)  # how often each tree drew each row
    leaves = []
    while len(open_rows):
        drawn, total, total_y = open_rows > 0, open_rows.sum(1), open_rows @ y
        varied = np.where(drawn, y, -np.inf).max(1) > np.where(drawn, y, np.inf).min(1)
        left, left_y = open_rows @ sides, (open_rows * y) @ sides
        right, right_y = total[:, None] - left, total_y[:, None] - left_y
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where((left > 0) & (right > 0), left_y ** 2 / left + right_y ** 2 / right, -np.inf).reshape(-1, k, n)
        best = gain.max(2)
        grows = varied & np.isfinite(best.max(1))
        leaves.append((total_y / total)[~grows])
        open_rows, drawn, gain, best = open_rows[grows], drawn[grows], gain[grows], best[grows]
        # Features that split equally well take turns by chance.
        feature = np.argmax((best == best.max(1, keepdims=True)) * (1 + rng.random(best.shape)), axis=1)
        row = np.argmax(gain[np.arange(len(gain)), feature], axis=1)
        is_left, values = below[:, feature, row].T, x.T[feature]
        low = np.where(drawn & is_left, values, -np.inf).max(1)
        high = np.where(drawn & ~is_left, values, np.inf).min(1)
        asked = values[:, -1]
        goes_left = (asked <= low) | ((asked < high) & (asked <= low / 2 + high / 2))
        open_rows = open_rows * (is_left == goes_left[:, None])
    return float(np.concatenate(leaves).mean() + middle)


def joint_estimates(features: DataFrame, trees: int = 100, seed: int = 1) -> DataFrame:
    """(symbol, estimate): a forest's estimate of the close for each symbol's newest training row (see ``branch_estimate``)."""
    def estimate(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        found = branch_estimate(rows[list(FEATURES)].to_numpy(float), rows["close"].to_numpy(float), trees, int(rows["seed"].iloc[0]))
        return pd.DataFrame({"symbol": rows["symbol"].iloc[:1], "estimate": [found]})

    ship_package(features.sparkSession)
    seeded = features.withColumn("seed", F.abs(F.xxhash64("symbol", F.lit(seed)) % (1 << 62)))
    return partition_series(seeded, ["symbol"]).groupBy("symbol").applyInPandas(estimate, "symbol string, estimate double")


def compare_forests(features: DataFrame, trees: int = 100) -> DataFrame:
    """Both forests' estimates of each symbol's newest training close, how far they lie apart, and the range of its closes."""
    features = written(features, "forest_features")
    ranges = features.groupBy("symbol").agg((F.max("close") - F.min("close")).alias("close_range"))
    both = forest_estimates(features, trees=trees).join(joint_estimates(features, trees), "symbol").join(ranges, "symbol")
    return both.select("symbol", F.col("raw_prediction").alias("estimate"), F.col("estimate").alias("other_estimate"),
                       F.abs(F.col("raw_prediction") - F.col("estimate")).alias("spread"), "last_close", "close_range", "n_train")
