"""Which symbols' daily price moves are most alike.

Every pair of symbols is compared, so the symbols are cut into blocks and every two blocks meet in a group of their own.
The number of blocks stays the same as the market grows, and with it the number of copies of a series that are moved.
Within a group, matrix products over the days that both sides know give the sums behind many correlations at once, and
only the best few peers of each symbol leave it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.series import by_date, partition_series
from candlewick.workspace import ship_package, written

BLOCK_SYMBOLS = 128
MOST_BLOCKS = 24  # more only where a block would hold over FULL_BLOCK symbols, to bound what a task holds
FULL_BLOCK = 16384
SYMBOLS_AT_ONCE = 256
DAYS_AT_ONCE = 2048
MIN_SHARED = 30


def price_moves(bars: DataFrame) -> DataFrame:
    """(symbol, span long, move double): the change of the close since the bar before, where both are finite and above 0.

    ``span`` numbers the two dates of a move, so that equal spans begin and end on the same days.
    """
    w = by_date()
    usable = F.when((F.col("close") > 0) & (F.col("close") < float("inf")), F.col("close"))
    gap = F.datediff("date", F.lag("date").over(w))
    staged = bars.select("symbol", (F.unix_date("date").cast("long") * (1 << 22) + gap).alias("span"),
                         (usable / F.lag(usable).over(w) - 1).alias("move"))
    return staged.where(F.col("move") < float("inf"))


def correlation(x: np.ndarray, y: np.ndarray) -> float:
    """Pearson's correlation of paired values, NaN if either side is all equal."""
    if x.min() == x.max() or y.min() == y.max():
        return np.nan
    x, y = (x - x.mean()) / np.ptp(x), (y - y.mean()) / np.ptp(y)
    return float(x @ y / np.sqrt((x @ x) * (y @ y)))


def correlations(left: list[tuple[np.ndarray, np.ndarray]], right: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Correlation (NaN if there is none) and number of shared spans of every series on the left with every one on the right.

    A series is (its spans, ascending; its moves).
    """
    days = np.intersect1d(np.concatenate([s for s, _ in left]), np.concatenate([s for s, _ in right]))
    sums = np.zeros((6, len(left), len(right)))
    for at in range(0, len(days), DAYS_AT_ONCE):
        (a, has_a), (b, has_b) = (_matrix(side, days[at:at + DAYS_AT_ONCE]) for side in (left, right))
        sums += [has_a @ has_b.T, a @ has_b.T, has_a @ b.T, a ** 2 @ has_b.T, has_a @ (b ** 2).T, a @ b.T]
    n, x, y, xx, yy, xy = sums
    with np.errstate(divide="ignore", invalid="ignore"):
        var_x, var_y = xx - x * x / n, yy - y * y / n
        found = (xy - x * y / n) / np.sqrt(var_x * var_y)
    found[n < MIN_SHARED] = np.nan
    # Where the moves hardly vary, the sums cancel out: those few pairs are computed from the moves themselves.
    for i, j in np.argwhere((n >= MIN_SHARED) & ((var_x <= 1e-5 * xx) | (var_y <= 1e-5 * yy))):
        _, at_i, at_j = np.intersect1d(left[i][0], right[j][0], assume_unique=True, return_indices=True)
        found[i, j] = correlation(left[i][1][at_i], right[j][1][at_j])
    return found, n.astype(np.int64)


def _matrix(series: list[tuple[np.ndarray, np.ndarray]], days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Moves by series and day, 0 where there is none, and 1 where there is one."""
    moves, known = np.zeros((2, len(series), len(days)))
    for row, (spans, values) in enumerate(series):
        at = np.searchsorted(days, spans)
        hit = (at < len(days)) & (days[np.minimum(at, len(days) - 1)] == spans)
        moves[row, at[hit]] = values[hit]
        known[row, at[hit]] = 1.0
    return moves, known


def with_candidates(best: tuple[np.ndarray, ...], found: np.ndarray, shared: np.ndarray, first: int, peers: int) -> tuple[np.ndarray, ...]:
    """The ``peers`` best of each row's earlier candidates and new ones: (correlations, shared spans, places).

    The new ones have the places from ``first`` on, which must be later than all earlier ones: of equals, the earlier place wins.
    """
    places = np.broadcast_to(np.arange(first, first + found.shape[1]), found.shape)
    every = [np.concatenate(pair, axis=1) for pair in zip(best, (found, shared, places))]
    order = np.argsort(-np.round(every[0], 6), axis=1, kind="stable")[:, :peers]  # NaN comes last
    return tuple(np.take_along_axis(part, order, axis=1) for part in every)


def block_peers(left: pd.DataFrame, right: pd.DataFrame | None, peers: int, at_once: int = SYMBOLS_AT_ONCE) -> pd.DataFrame:
    """The best ``peers`` of every symbol on the left among those on the right and the other way round; without a right side, among its own.

    Both sides are (symbol, spans, moves) in order of their symbols. ``at_once`` symbols of each are compared in one step.
    """
    sides = [left] if right is None else [left, right]
    series = [list(zip(side["spans"], side["moves"])) for side in sides]
    none = lambda rows: (np.zeros((rows, 0)), np.zeros((rows, 0), np.int64), np.zeros((rows, 0), np.int64))
    best = [{at: none(len(side[at:at + at_once])) for at in range(0, len(side), at_once)} for side in series]
    for i in best[0]:
        for j in best[-1]:
            if right is None and j < i:
                continue  # already compared the other way round
            found, shared = correlations(series[0][i:i + at_once], series[-1][j:j + at_once])
            if right is None and i == j:
                np.fill_diagonal(found, np.nan)
            else:
                best[-1][j] = with_candidates(best[-1][j], found.T, shared.T, i, peers)
            best[0][i] = with_candidates(best[0][i], found, shared, j, peers)
    out = []
    for of, among, chosen in zip(sides, sides[::-1], best):
        found, shared, places = (np.concatenate([rows[k].ravel() for rows in chosen.values()]) for k in range(3))
        symbols = np.concatenate([np.repeat(of["symbol"].to_numpy()[at:at + at_once], rows[0].shape[1]) for at, rows in chosen.items()])
        rows = pd.DataFrame({"symbol": symbols, "peer": among["symbol"].to_numpy()[places], "correlation": found, "shared": shared, "rounded": np.round(found, 6)})
        out.append(rows[~np.isnan(found)])
    return pd.concat(out)


def closest_peers(bars: DataFrame, peers: int = 5, block_symbols: int = BLOCK_SYMBOLS, most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """Per symbol the ``peers`` others with the highest correlation over the moves both share (30 at least).

    Columns: symbol, peer, rank (from 1), correlation, shared. Correlations are ranked by their first 6
    decimals, equal ones by the peer's name. Symbols whose moves are all equal have no peers.
    """
    ship_package(bars.sparkSession)
    pairs = F.array_sort(F.collect_list(F.struct("span", "move")))
    series = price_moves(bars).groupBy("symbol").agg(pairs.alias("moves"), F.min("move").alias("least"), F.max("move").alias("most"))
    series = written(series.where((F.size("moves") >= MIN_SHARED) & (F.col("least") < F.col("most")))
                     .select("symbol", F.col("moves.span").alias("spans"), F.col("moves.move").alias("moves")), "price_moves")
    symbols = series.count()
    blocks = max(min(-(-symbols // block_symbols), most_blocks), -(-symbols // FULL_BLOCK), 1)

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("symbol")
        first, second = block["first"].iloc[0], block["second"].iloc[0]
        if first == second:
            return block_peers(block, None, peers)
        return block_peers(block[block["own"] == first], block[block["own"] == second], peers)

    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    met = series.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    met = met.select("symbol", "spans", "moves", "own", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
    candidates = partition_series(met, ["first", "second"]).groupBy("first", "second").applyInPandas(compare, "symbol string, peer string, correlation double, shared long, rounded double")
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("rounded").desc(), "peer"))
    return candidates.withColumn("rank", rank).where(F.col("rank") <= peers).select("symbol", "peer", "rank", "correlation", "shared")
