"""Edge cases with small hand-made rows: one training bar, texts that are not one object, numbers that are not text."""

from __future__ import annotations

import datetime as dt

import pytest

from candlewick.functions.messages import decode_basic, decode_demo, decode_full
from candlewick.functions.scalars import leading_date, money_label, percent_label, strict_date
from candlewick.operators.forest import FEATURES, forest_forecast
from candlewick.operators.reconcile import merge_sources
from candlewick.plans.price_jobs import latest_models, store_models

BAR = '{"Date": "2024-01-02", "Open": 1.5, "High": 2.0, "Low": 1.0, "Close": 1.5, "Adj Close": 1.4, "Volume": 10, "symbol": "AA"}'


@pytest.mark.parametrize("text, corrupt", [(BAR, False), (BAR + '{"a": 1}', True), (BAR + " junk}", True), (BAR + "\n" + BAR, True)])
def test_a_message_is_exactly_one_object(spark, text, corrupt):
    row = decode_full(spark.createDataFrame([(bytearray(text.encode()),)], "value binary")).first()
    assert row["is_corrupt"] == corrupt
    assert (row["symbol"] is None) == corrupt


@pytest.mark.parametrize("text, open_, corrupt", [
    ('{"Open":NaN,"n":{"Open":"NaN"}}', "nan", False), ('{"n":{"Open":NaN},"Open":"NaN"}', "None", True), ('{"Open":-Infinity,"n":["Open"]}', "-inf", False)])
def test_a_nested_field_never_changes_a_price(spark, text, open_, corrupt):
    row = decode_full(spark.createDataFrame([(text.encode(),)], "value binary")).first()
    assert (str(row["Open"]), row["is_corrupt"]) == (open_, corrupt)


@pytest.mark.parametrize("text, volume", [
    ('{"x":{"Volume": 1.5},"Volume": 2.50}', "2.50"), ('{"x":[[{"Volume": 1.5}, {"Volume":[1.7]}]],"Volume": 2.50}', "2.50"),
    ('{"x":"}{","Volume": 2.50,"y":{}}', "2.50"), ('{"x":' + "[" * 40 + "]" * 40 + ',"Volume":1.50}', "1.50")])
def test_the_basic_volume_is_that_of_the_top_level_as_written(spark, text, volume):
    assert decode_basic(spark.createDataFrame([(text.encode(),)], "value binary")).first()["Volume"] == volume


def test_a_date_may_not_end_in_a_line_break(spark):
    texts = spark.createDataFrame([("2024-01-02",), ("2024-01-02\n",), ("2024-01-02 \n",)], "t string")
    assert [tuple(map(bool, r)) for r in texts.select(leading_date("t"), strict_date("t")).collect()] == [(True, True), (False, False), (True, False)]


def test_demo_messages_may_mention_a_date_below_the_top_level(spark):
    texts = ['{"symbol": "AA", "price": 1.5, "more": {"Date": "x"}}', '{"symbol": "AA", "price": 1.5, "Date": null}']
    rows = decode_demo(spark.createDataFrame([(bytearray(t.encode()),) for t in texts], "value binary")).collect()
    assert [tuple(r) for r in rows] == [("AA", 1.5)]


def _body(value: str, after: str = "") -> str:
    day = f'{{"1. open": {value}, "2. high": "2", "3. low": "1", "4. close": "1", "5. volume": "3"}}'
    return f'{{"Time Series (Daily)": {{"2024-01-02": {day}}}}}{after}'


def test_forest_takes_a_single_training_bar(spark):
    names = [f for f in FEATURES if f != "close"]
    day = dt.date(2024, 1, 1)
    rows = [("ONE", day, 5.0, *[1.0] * len(names))] + [("MANY", day + dt.timedelta(k), 5.0 + k, *[float(k)] * len(names)) for k in range(8)]
    schema = ", ".join(["symbol string", "date date", "close double", *[f"{n} double" for n in names]])
    got = {r["symbol"]: r for r in forest_forecast(spark.createDataFrame(rows, schema), trees=10).collect()}
    assert set(got) == {"ONE", "MANY"}
    assert (got["ONE"]["predicted_close"], got["ONE"]["accuracy"]) == (5.0, 1.0)


def test_a_merged_bar_takes_what_it_lacks_from_the_next_source(spark):
    schema = "symbol string, date date, open double, high double, low double, close double, adj_close double, volume long"
    day = dt.date(2024, 1, 2)
    first = spark.createDataFrame([("AA", day, None, 2.0, 1.0, 1.5, 1.4, None)], schema)
    second = spark.createDataFrame([("AA", day, 1.1, 2.1, 1.1, 1.6, None, 7)], schema)
    row = merge_sources([("one", first), ("two", second)]).first()
    assert tuple(row) == ("AA", day, 1.1, 2.0, 1.0, 1.5, 1.4, 7, "one", 2)


def test_run_ids_stay_text(spark, sf001, scratch_dir):
    assert store_models(spark, sf001, f"{scratch_dir}/models", "007").select("run_id").distinct().first()[0] == "007"
    assert latest_models(spark, f"{scratch_dir}/models").first()["run_id"] == "007"


def test_labels(spark):
    row = spark.range(1).selectExpr("-1.25D a", "0.8734D b", "double('NaN') c").select(money_label("a"), percent_label("b", 1), money_label("c")).first()
    assert tuple(row) == ("$-1.25", "0.9%", None)
