"""Next-close forecasts from one model of the whole market, also for symbols too new for a model of their own.

The model learns relative moves, so cheap and dear symbols are alike to it. It predicts the next move from the
last ones, the distance to two running means and the day's range; what a young symbol lacks counts as no move.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators.series import by_date

INPUTS = ("move_1", "move_2", "above_mean_5", "above_mean_20", "day_range")
#: Moves beyond this are mostly splits and bad data; they count as this much.
LARGEST_MOVE = 0.2


def _bounded(move: Column) -> Column:
    return F.greatest(F.lit(-LARGEST_MOVE), F.least(F.lit(LARGEST_MOVE), F.coalesce(F.nanvl(move, F.lit(0.0)), F.lit(0.0))))


def market_rows(bars: DataFrame) -> DataFrame:
    """Every bar with the model's inputs (from it and earlier bars), the next bar's date and close, and whether it is the newest."""
    w = by_date()
    usable = F.when((F.col("close") > 0) & (F.col("close") < float("inf")), F.col("close"))
    staged = bars.select("symbol", "date", "high", "low", "close", usable.alias("price"))
    since = lambda price, earlier: _bounded(F.try_divide(price, earlier) - 1)
    price, before = F.col("price"), lambda k: F.lag("price", k).over(w)
    mean = lambda n: F.avg("price").over(w.rowsBetween(1 - n, 0))
    return staged.select(
        "symbol", "date", "price", since(price, before(1)).alias("move_1"), since(before(1), before(2)).alias("move_2"),
        since(price, mean(5)).alias("above_mean_5"), since(price, mean(20)).alias("above_mean_20"),
        _bounded(F.try_divide(F.col("high") - F.col("low"), price)).alias("day_range"),
        F.lead("date").over(w).alias("next_date"), F.lead("close").over(w).alias("actual"))


def held_out_from(rows: DataFrame) -> date | None:
    """The first of the newest fifth (rounded up) of all dates; None without any."""
    days = F.array_sort(F.collect_set("date"))  # one entry for each trading day of the market
    counted = rows.agg(days.alias("days"))
    return counted.select(F.try_element_at("days", (-F.ceil(F.size("days") / 5)).cast("int"))).first()[0] if rows.take(1) else None


def fit_market_model(rows: DataFrame, until: date) -> PipelineModel | None:
    """The model learned from all symbols' bars before ``until``; None if no symbol has two of them."""
    pairs = rows.where(F.col("next_date") < F.lit(until))
    if not pairs.take(1):
        return None
    next_move = _bounded(F.col("actual") / F.col("price") - 1)
    examples = pairs.where("price IS NOT NULL AND actual > 0").select(*INPUTS, next_move.alias("next_move"))
    # A price that stays where it is is always an example, so that bars without usable closes still give a model.
    still = rows.sparkSession.range(1).select(*[F.lit(0.0).alias(c) for c in (*INPUTS, "next_move")])
    assembler = VectorAssembler(inputCols=list(INPUTS), outputCol="inputs")
    regression = LinearRegression(featuresCol="inputs", labelCol="next_move", predictionCol="predicted_move", solver="normal", regParam=1e-4)
    return PipelineModel([assembler, regression.fit(assembler.transform(examples.union(still)))])


def forecast_market(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(symbol, date, prediction, last_close, actual) for every row with a finite close above 0."""
    known = rows.where("price IS NOT NULL")
    predicted = F.col("price") * (1 + _bounded(F.col("predicted_move")))
    return model.transform(known).select("symbol", "date", predicted.alias("prediction"), F.col("price").alias("last_close"), "actual")
