"""Per-series random-forest estimate of the close and OLS on the same five features.

Spark's MLlib fits one model per call, which would mean one job sequence per symbol. Each series here
has at most 26 training rows, so the models are grown in NumPy inside ``applyInPandas``: Spark
shuffles by the series key and every task fits the series it received. The training rows and the
five-bar mean are computed JVM-side first; only the fit itself runs in Python.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.scalars import round2
from candlewick.operators.series import SYMBOL, Keys, by_date, five_bar_mean, newest_n, partition_series
from candlewick.workspace import ship_package

FEATURES = ("open", "high", "low", "volume", "ma_5")


def forest_features(bars: DataFrame, keys: Keys = SYMBOL, lookback: int = 30, min_bars: int = 10) -> DataFrame:
    """Training rows: newest ``lookback`` bars (series with fewer than ``min_bars`` give none) with ma_5.

    A row needs open, high, low, close, volume and ma_5, and is dropped when both its close and the
    previous close are 0 (a 0/0 return); a nonzero close after 0 stays.
    """
    ship_package(bars.sparkSession)
    rows = bars.select(*keys, "date", "open", "high", "low", "close", "volume", F.xxhash64(*keys).alias("_at"))
    # The cut happens on both sides of its own small shuffle, by a key that Spark can't take for the series'
    # own: the few rows left are then spread over all tasks.
    cut = partition_series(newest_n(rows, lookback, ("_at", *keys)).drop("_at"), keys)
    cut = cut.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys))).where(F.col("_n") >= min_bars)
    w = by_date(keys)
    staged = cut.withColumn("ma_5", five_bar_mean(keys)).withColumn("_prev", F.lag("close").over(w))
    complete = F.lit(True)
    for c in ("open", "high", "low", "close", "volume", "ma_5"):
        complete = complete & F.col(c).isNotNull()
    zero_after_zero = (F.col("close") == 0) & F.coalesce(F.col("_prev") == 0, F.lit(False))
    return staged.where(complete & ~zero_after_zero).select(*keys, "date", *FEATURES, "close")


# ---- regression forest in NumPy -------------------------------------------------------------------
#
# All trees of one series grow together, level by level. Bootstrap draws become per-tree row weights
# (a row drawn twice weighs 2), and every training row is routed down every tree, so the in-sample
# prediction of each tree falls out of the growth without a separate predict pass. At each level the
# best split of every open node of every tree is found in one vectorised pass per feature, over
# rows presorted once per feature.


def _best_splits(w: np.ndarray, wy: np.ndarray, y: np.ndarray, orders: np.ndarray, sorted_x: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best split of every node (row of ``w``, with its total ``wy`` of w*y) over all features at once.

    Minimising the children's weighted squared error equals maximising
    sum_left(w*y)^2 / w_left + sum_right(w*y)^2 / w_right, because the node's total of w*y^2 is fixed.
    Returns (gain, feature, position in that feature's sorted order); gain is -inf when no split
    separates two distinct values. Ties go to the first feature in ``orders``.
    """
    a, (k, n) = w.shape[0], orders.shape
    ws = w[:, orders]
    cw = np.cumsum(ws, axis=2)[:, :, :-1]
    cwy = np.cumsum(ws * y[orders], axis=2)[:, :, :-1]
    tw = w.sum(1)[:, None, None]
    twy = wy[:, None, None]
    rw, rwy = tw - cw, twy - cwy
    valid = (sorted_x[:, 1:] > sorted_x[:, :-1])[None] & (cw > 0) & (rw > 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(valid, cwy * cwy / cw + rwy * rwy / rw, -np.inf).reshape(a, k * (n - 1))
    flat = np.argmax(gain, axis=1)
    return gain[np.arange(a), flat], flat // (n - 1), flat % (n - 1)


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int, seed: int) -> np.ndarray:
    """Bootstrap regression forest (all features at every split, squared error, grown until leaves are
    pure or unsplittable); returns the forest's prediction for every training row."""
    rng = np.random.default_rng(seed)
    n, k = x.shape
    if n == 1:
        return y.copy()
    yc = y - y.mean()
    orders = np.stack([np.argsort(x[:, j], kind="stable") for j in range(k)])
    sorted_x = np.stack([x[orders[j], j] for j in range(k)])
    draws = rng.integers(0, n, size=(trees, n))
    weights = np.zeros((trees, n))
    np.add.at(weights, (np.repeat(np.arange(trees), n), draws.ravel()), 1.0)
    member = np.ones((trees, n), dtype=bool)
    tree_of = np.arange(trees)
    pred = np.zeros((trees, n))
    while len(tree_of):
        w = weights[tree_of] * member
        inbag = w > 0
        wy = w @ yc
        value = wy / w.sum(1)
        ymax = np.where(inbag, yc, -np.inf).max(1)
        ymin = np.where(inbag, yc, np.inf).min(1)
        perm = rng.permutation(k)
        leaf = (inbag.sum(1) < 2) | (ymax == ymin)
        searched = np.flatnonzero(~leaf)  # about half of all nodes are leaves and need no search
        pick, pos = np.zeros((2, len(leaf)), dtype=int)
        gain, pick[searched], pos[searched] = _best_splits(w[searched], wy[searched], yc, orders[perm], sorted_x[perm])
        leaf[searched] = ~np.isfinite(gain)
        done = np.flatnonzero(leaf)
        np.add.at(pred, tree_of[done], member[done] * value[done][:, None])
        split = np.flatnonzero(~leaf)
        if not len(split):
            break
        feature = perm[pick[split]]
        xj = x.T[feature]
        cut = sorted_x[feature, pos[split]][:, None]
        inb = inbag[split]
        left_max = np.where(inb & (xj <= cut), xj, -np.inf).max(1)
        right_min = np.where(inb & (xj > cut), xj, np.inf).min(1)
        threshold = (left_max + right_min) / 2.0
        threshold = np.where(threshold >= right_min, left_max, threshold)[:, None]
        goes_left = xj <= threshold
        parent = member[split]
        member = np.concatenate([parent & goes_left, parent & ~goes_left])
        tree_of = np.concatenate([tree_of[split], tree_of[split]])
    return pred.mean(0) + y.mean()


def _series_seed(key_values: tuple) -> int:
    return zlib.crc32(repr(key_values).encode("utf-8"))


def _r2(y: np.ndarray, p: np.ndarray) -> float:
    ss_res = float(((y - p) ** 2).sum())
    ss_tot = float(((y - y.mean()) ** 2).sum())
    if ss_tot == 0.0:
        return 1.0 if ss_res == 0.0 else 0.0
    return 1.0 - ss_res / ss_tot


def forest_forecast(features: DataFrame, keys: Keys = SYMBOL, trees: int = 100) -> DataFrame:
    """Per series: forest estimate for the newest training row, in-sample R², last close, change.

    This re-estimates a close the forest was trained on; it is not a forecast of a future bar.
    """
    fitted = forest_estimates(features, keys, trees)
    predicted = round2("raw_prediction")
    change = F.try_divide(predicted - F.col("last_close"), F.col("last_close")) * 100
    return fitted.select(*keys, predicted.alias("predicted_close"), round2("raw_accuracy").alias("accuracy"),
                         "last_close", change.alias("change_percent"), "n_train")


def forest_estimates(features: DataFrame, keys: Keys = SYMBOL, trees: int = 100) -> DataFrame:
    """The unrounded estimates behind ``forest_forecast``: (keys, raw_prediction, raw_accuracy, last_close, n_train)."""
    keys = list(keys)
    key_types = {f.name: f.dataType.simpleString() for f in features.schema.fields if f.name in keys}
    schema = ", ".join(f"{k} {key_types[k]}" for k in keys) + (
        ", raw_prediction double, raw_accuracy double, last_close double, n_train int")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="stable")
        x = pdf[list(FEATURES)].to_numpy(dtype=float)
        y = pdf["close"].to_numpy(dtype=float)
        key_values = tuple(pdf.iloc[0][k] for k in keys)
        preds = fit_forest(x, y, trees, _series_seed(key_values))
        row = {k: [v] for k, v in zip(keys, key_values)}
        row.update(raw_prediction=[float(preds[-1])], raw_accuracy=[_r2(y, preds)],
                   last_close=[float(y[-1])], n_train=[len(y)])
        return pd.DataFrame(row)

    ship_package(features.sparkSession)
    return partition_series(features, keys).groupBy(*keys).applyInPandas(fit, schema)


def ols_five_features(features: DataFrame, keys: Keys = SYMBOL) -> DataFrame:
    """Per series least squares with intercept of close on the five features, with in-sample R².

    Series whose design (intercept plus features) is rank-deficient give no row.
    """
    keys = list(keys)
    key_types = {f.name: f.dataType.simpleString() for f in features.schema.fields if f.name in keys}
    schema = ", ".join(f"{k} {key_types[k]}" for k in keys) + (
        ", intercept double, b_open double, b_high double, b_low double, b_volume double, b_ma_5 double,"
        " r2 double, n int")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf[list(FEATURES)].to_numpy(dtype=float)
        y = pdf["close"].to_numpy(dtype=float)
        n = len(y)
        design = np.column_stack([np.ones(n), x])
        scale = np.abs(design).max(axis=0)
        scale[scale == 0] = 1.0
        scaled = design / scale
        if n < design.shape[1] or np.linalg.matrix_rank(scaled) < design.shape[1]:
            return pd.DataFrame(columns=[*keys, "intercept", "b_open", "b_high", "b_low", "b_volume", "b_ma_5", "r2", "n"])
        coef, *_ = np.linalg.lstsq(scaled, y, rcond=None)
        coef = coef / scale
        resid = y - design @ coef
        ss_res = float(resid @ resid)
        ss_tot = float(((y - y.mean()) ** 2).sum())
        if ss_tot == 0.0:
            r2 = 1.0 if ss_res == 0.0 else 0.0
        else:
            r2 = 1.0 - ss_res / ss_tot
        row = {k: [pdf.iloc[0][k]] for k in keys}
        row.update(intercept=[coef[0]], b_open=[coef[1]], b_high=[coef[2]], b_low=[coef[3]],
                   b_volume=[coef[4]], b_ma_5=[coef[5]], r2=[r2], n=[n])
        return pd.DataFrame(row)

    ship_package(features.sparkSession)
    return partition_series(features, keys).groupBy(*keys).applyInPandas(fit, schema)


def sizes(features: DataFrame, keys: Sequence[str] = SYMBOL) -> DataFrame:
    return features.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("forest_rows"))
