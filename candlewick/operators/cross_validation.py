"""Whether more inputs than the last close improve a least-squares forecast of the next one."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.series import by_date, five_bar_mean, partition_series
from candlewick.workspace import ship_package

INPUTS = ("close", "open", "high", "low", "volume", "ma_5")


def held_out_r2(x: np.ndarray, y: np.ndarray, parts: int = 5) -> float | None:
    """R² of least-squares predictions, each part of the rows predicted from the others; None if the targets don't vary
    or some fit leaves a coefficient open."""
    if y.min() == y.max():
        return None
    part = parts * np.arange(len(y)) // len(y)
    errors = 0.0
    for k in range(parts):
        seen, unseen = part != k, part == k
        middle = x[seen].mean(axis=0)
        spread = np.abs(x[seen] - middle).max(axis=0)
        if (spread == 0).any():
            return None
        scaled = np.column_stack([np.ones(len(x)), (x - middle) / spread])
        coefficients, _, rank, _ = np.linalg.lstsq(scaled[seen], y[seen] - y[seen].mean(), rcond=None)
        if rank < scaled.shape[1]:
            return None
        errors += float(((y[unseen] - y[seen].mean() - scaled[unseen] @ coefficients) ** 2).sum())
    return 1 - errors / float(((y - y.mean()) ** 2).sum())


def cross_validated_fit(bars: DataFrame, min_bars: int = 10) -> DataFrame:
    """(symbol, bars, r2_close, r2_all): held-out R² of the next close fitted on the close alone, and on all inputs.

    A bar counts if its inputs and the next close are there and finite. A symbol's history is cut into five
    stretches of time, each predicted from the other four. One task fits one symbol, which has at most one
    bar a day.
    """
    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("date")
        x, y = frame[list(INPUTS)].to_numpy(float), frame["target"].to_numpy(float)
        return pd.DataFrame({"symbol": [frame["symbol"].iloc[0]], "bars": [len(y)], "r2_close": [held_out_r2(x[:, :1], y)], "r2_all": [held_out_r2(x, y)]})

    ship_package(bars.sparkSession)
    rows = partition_series(bars.select("symbol", "date", "open", "high", "low", "close", F.col("volume").cast("double").alias("volume")))
    rows = rows.withColumn("ma_5", five_bar_mean()).withColumn("target", F.lead("close").over(by_date()))
    for c in (*INPUTS, "target"):
        rows = rows.where(F.abs(F.col(c)) < float("inf"))  # false for NaN, which is greater than any number
    sizes = rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_bars).select("symbol")
    found = rows.join(sizes, "symbol", "left_semi").groupBy("symbol").applyInPandas(fit, "symbol string, bars long, r2_close double, r2_all double")
    return found.select("symbol", "bars", *[F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in ("r2_close", "r2_all")])
