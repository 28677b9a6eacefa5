"""Hand-worked cases for warm-up, ties, zero divisors, nulls and odd rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tidemark.functions.keywords import keyword_sentiment, route_to_ticker, sentiment_label
from tidemark.functions.rounding import round_half_even_exact
from tidemark.operators import evaluation as ev
from tidemark.operators.ewm import exponential_averages
from tidemark.operators.indicators import bollinger_columns, rsi_column, sma_columns
from tidemark.operators.joins import merge_price_sentiment
from tidemark.operators.labels import forward_target, sequence_windows
from tidemark.operators.sentiment import daily_social_sentiment
from tidemark.operators.splits import random_holdout, time_split
from tidemark.sources.prices import clean_price_bars

CLOSES = [3.0, 5.0, 4.0, 4.0, 8.0, 7.0]
DAY0 = dt.date(2024, 1, 1)


def _series(spark, closes, ticker="T"):
    rows = [(ticker, DAY0 + dt.timedelta(days=i), c) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "ticker string, date date, close double")


def _col(df, name):
    return [r[name] for r in df.orderBy("ticker", "date").collect()]


def _close(a, b, tol=1e-9):
    return all((x is None and y is None) or (x is not None and y is not None and abs(x - y) <= tol)
               for x, y in zip(a, b)) and len(a) == len(b)


def test_sma_partial_and_strict(spark):
    df = _series(spark, CLOSES)
    partial = df.select("ticker", "date", *sma_columns((3,), strict=False))
    strict = df.select("ticker", "date", *sma_columns((3,), strict=True))
    assert _close(_col(partial, "sma_3"), [3, 4, 4, 13 / 3, 16 / 3, 19 / 3])
    assert _close(_col(strict, "sma_3"), [None, None, 4, 13 / 3, 16 / 3, 19 / 3])


def test_ema_recurrence(spark):
    out = exponential_averages(_series(spark, CLOSES), spans=(3,), macd=None)
    assert _close(_col(out, "ema_3"), [3, 4, 4, 4, 6, 6.5])


def test_ema_keeps_value_over_null_and_decays_weight(spark):
    rows = [("T", DAY0 + dt.timedelta(days=i), c) for i, c in enumerate([2.0, None, 4.0])]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    out = _col(exponential_averages(df, spans=(3,), macd=None), "ema_3")
    a = 0.5
    w = (1 - a) ** 2
    assert _close(out, [2.0, 2.0, (w * 2.0 + a * 4.0) / (w + a)])


def test_rsi_variants(spark):
    df = _series(spark, CLOSES)
    lib = _col(df.select("ticker", "date", rsi_column(3, "library").alias("r")), "r")
    nb = _col(df.select("ticker", "date", rsi_column(3, "notebook").alias("r")), "r")
    assert _close(lib, [None, None, 200 / 3, 200 / 3, 80, 80])
    assert _close(nb, [None, None, None, 200 / 3, 80, 80])


def test_rsi_no_losses_and_flat(spark):
    rising = _col(_series(spark, [1.0, 2.0, 3.0, 4.0]).select("ticker", "date", rsi_column(3).alias("r")), "r")
    flat = _col(_series(spark, [5.0] * 4).select("ticker", "date", rsi_column(3).alias("r")), "r")
    assert rising[2:] == [100.0, 100.0]
    assert flat == [None] * 4


def test_bollinger_partial(spark):
    out = _series(spark, [3.0, 5.0, 4.0]).select("ticker", "date", *bollinger_columns(3, 2.0))
    rows = out.orderBy("date").collect()
    assert rows[0]["bb_middle"] == 3.0 and rows[0]["bb_upper"] is None
    assert _close([rows[2]["bb_middle"], rows[2]["bb_upper"], rows[2]["bb_lower"]], [4.0, 6.0, 2.0])


def test_forward_target_unknown_modes(spark):
    zero = forward_target(_series(spark, CLOSES), h=1, unknown="zero")
    null = forward_target(_series(spark, CLOSES), h=1, unknown="null")
    assert _col(zero, "target") == [1.0, 0.0, 0.0, 1.0, 0.0, 0.0]
    assert _col(null, "target") == [1.0, 0.0, 0.0, 1.0, 0.0, None]
    with pytest.raises(ValueError):
        forward_target(_series(spark, CLOSES), target_type="bogus")


def test_forward_target_zero_close(spark):
    out = forward_target(_series(spark, [0.0, 1.0]), h=1, unknown="null")
    assert _col(out, "forward_return") == [None, None]


def test_windows_never_cross_tickers(spark):
    a = _series(spark, [1.0, 2.0, 3.0], "A")
    b = _series(spark, [10.0, 20.0, 30.0], "B")
    out = a.unionByName(b).select("ticker", "date", *sma_columns((2,)))
    assert _col(out, "sma_2") == [1.0, 1.5, 2.5, 10.0, 15.0, 25.0]


def test_merge_fills_forward_then_back(spark):
    thu, fri, sun, mon = dt.date(2024, 1, 4), dt.date(2024, 1, 5), dt.date(2024, 1, 7), dt.date(2024, 1, 8)
    bars = spark.createDataFrame([("T", d, 1.0) for d in (thu, fri, mon)], "ticker string, date date, close double")
    sent = spark.createDataFrame([("T", fri, 0.2, 3), ("T", sun, 0.9, 5)],
                                 "ticker string, date date, sentiment_score double, news_count bigint")
    filled = merge_price_sentiment(bars, sent, backfill=True)
    assert _col(filled, "sentiment_score") == [0.2, 0.2, 0.2]
    unfilled = merge_price_sentiment(bars, sent, backfill=False)
    assert _col(unfilled, "sentiment_score") == [0.0, 0.2, 0.2]
    lonely = spark.createDataFrame([("U", thu, 1.0)], "ticker string, date date, close double")
    assert _col(merge_price_sentiment(lonely, sent), "news_count") == [0]


def test_social_weighting(spark):
    posts = spark.createDataFrame([("T", DAY0, 0.5, 3, 1), ("T", DAY0, -0.5, 1, 2)],
                                  "ticker string, date date, s double, votes bigint, num_comments bigint")
    assert daily_social_sentiment(posts, weighted=True).first()["sentiment_score"] == pytest.approx(0.25)
    assert daily_social_sentiment(posts, weighted=False).first()["sentiment_score"] == pytest.approx(0.0)
    silent = spark.createDataFrame([("T", DAY0, 0.5, 0, 0)], posts.schema)
    assert daily_social_sentiment(silent).first()["sentiment_score"] is None


def test_sequence_windows_count(spark):
    rows = [("T", DAY0 + dt.timedelta(days=i), float(i), float(i) * 2, 0.1) for i in range(25)]
    df = spark.createDataFrame(rows, "ticker string, date date, f1 double, f2 double, y double")
    kept = sequence_windows(df, ["f1", "f2"], ["y"], length=20, drop_last=True)
    assert kept.count() == 5
    assert sequence_windows(df, ["f1", "f2"], ["y"], length=20, drop_last=False).count() == 6
    first = kept.orderBy("end_date").first()["features"]
    assert first[0] == [0.0, 0.0] and first[-1] == [19.0, 38.0]


@pytest.mark.parametrize("text,expected", [
    ("record demand", (0.667, 0.767, 0.1, 0.133)),
    ("again", (0.6, 0.7, 0.1, 0.2)),
    ("", (0.0, 0.33, 0.33, 0.34)),
    (None, (0.0, 0.33, 0.33, 0.34)),
])
def test_keyword_sentiment_cases(spark, text, expected):
    df = spark.createDataFrame([(1, text)], "headline_id bigint, text string")
    row = keyword_sentiment(df).first()
    assert (row["score"], row["positive"], row["negative"], row["neutral"]) == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("text,fund", [("amazon", "QQQ"), ("bank loan", "XLF"), ("", "QQQ"), (None, "QQQ"),
                                       ("Boeing FACTORY\tshipping", "XLI"), ("tesla car", "XLY")])
def test_route_cases(spark, text, fund):
    df = spark.createDataFrame([(1, text)], "headline_id bigint, text string")
    assert route_to_ticker(df).first()["ticker"] == fund


def test_sentiment_label_bounds(spark):
    df = spark.createDataFrame([(1, 0.1), (2, -0.1), (3, 0.101), (4, -0.2)], "headline_id bigint, score double")
    labels = {r["headline_id"]: r["label"] for r in sentiment_label(df).collect()}
    assert labels == {1: "Neutral", 2: "Neutral", 3: "Positive", 4: "Negative"}


def test_exact_binary_rounding_matches_python(spark):
    rng = random.Random(7)
    values = [2.675, 0.0005, 1.0005, -2.675, 0.125, 0.375, 1.0, 0.0, 0.9995]
    values += [round(rng.uniform(-5, 5), 4) for _ in range(300)] + [rng.uniform(-1, 1) for _ in range(300)]
    values += [k / 8000 for k in range(-50, 50)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even_exact(F.col("x"), 3)).collect()]
    assert got == [round(v, 3) for v in values]


def test_backtest_example(spark):
    rows = [("m", "T", DAY0, 0.1, 1), ("m", "T", DAY0 + dt.timedelta(days=1), -0.1, 0)]
    df = spark.createDataFrame(rows, "model string, ticker string, date date, realized double, pred int")
    summary, curve = ev.backtest_long_cash(df, 10_000.0)
    row = summary.first()
    assert row["strategy_value"] == pytest.approx(11_000)
    assert row["buy_hold_value"] == pytest.approx(9_900)
    assert row["n_trades"] == 1 and row["outperformance"] == pytest.approx(0.11)
    assert [r["strategy_value"] for r in curve.orderBy("date").collect()] == pytest.approx([11_000, 11_000])


def test_classification_zero_denominators(spark):
    df = spark.createDataFrame([("m", "5d", 0, 0), ("m", "5d", 0, 0)],
                               "model string, horizon string, actual int, pred int")
    row = ev.classification_metrics(df).first()
    assert (row["accuracy"], row["precision"], row["recall"], row["f1"]) == (1.0, 0.0, 0.0, 0.0)


def test_clean_prices_quarantine_and_latest_load(spark):
    ts = dt.datetime(2024, 1, 1, 12)
    schema = ("date date, ticker string, open double, high double, low double, close double, volume bigint, "
              "source_file string, loaded_at timestamp")
    rows = [
        (DAY0, "QQQ", 1.0, 2.0, 0.5, 1.5, 10, "a.csv", ts),
        (DAY0, "QQQ", 1.0, 2.0, 0.5, 1.5, 10, "a.csv", ts),
        (DAY0, "QQQ", float("nan"), 2.0, 0.5, 1.7, 11, "corrections.csv", ts + dt.timedelta(days=30)),
        (DAY0, " qqq", 1.0, 2.0, 0.5, 9.0, 1, "a.csv", ts),
        (DAY0, "SPY", 1.0, 2.0, 0.5, float("nan"), 1, "a.csv", ts),
        (None, "SPY", 1.0, 2.0, 0.5, 3.0, 1, "a.csv", ts),
        (DAY0, "XLF", 1.0, 0.5, 2.0, 0.0, None, "a.csv", ts),
    ]
    out = clean_price_bars(spark.createDataFrame(rows, schema))
    clean = {r["ticker"]: r for r in out.clean.collect()}
    assert set(clean) == {"QQQ", " qqq", "XLF"}
    assert clean["QQQ"]["close"] == 1.7 and clean["QQQ"]["open"] is None
    assert clean["XLF"]["close"] == 0.0 and clean["XLF"]["volume"] is None
    reasons = sorted(r["reason"] for r in out.quarantine.collect())
    assert reasons == ["nan_close", "null_date"]


def test_time_split_pooled_order(spark):
    rows = [(t, DAY0 + dt.timedelta(days=d), 1.0) for d in range(5) for t in ("A", "B")]
    df = spark.createDataFrame(rows, "ticker string, date date, target double")
    out = {(r["ticker"], r["date"]): r["split"] for r in time_split(df, ratio=0.8).collect()}
    assert sum(v == "train" for v in out.values()) == 8
    assert out[("A", DAY0 + dt.timedelta(days=4))] == "test" and out[("B", DAY0 + dt.timedelta(days=3))] == "train"
    embargoed = time_split(df, ratio=0.8, embargo=2)
    assert embargoed.where("split = 'excluded'").count() == 2


def test_random_holdout_repeatable_and_sized(spark):
    rows = [("T", DAY0, f"text {i % 9000}", 0.1) for i in range(20_000)]
    df = spark.createDataFrame(rows, "ticker string, date date, text string, s double")
    a = random_holdout(df, 0.1, seed=5)
    share = a.where("split = 'validation'").count() / 20_000
    assert abs(share - 0.1) < 0.01
    same = a.groupBy("text").agg(F.countDistinct("split").alias("k")).where("k > 1").count()
    assert same == 0
    again = random_holdout(df, 0.1, seed=5).where("split = 'validation'").count()
    assert again == a.where("split = 'validation'").count()


def test_log_of_zero_is_null(spark):
    from tidemark.operators.indicators import log_return_column
    out = _series(spark, [1.0, 0.0, 2.0]).select("ticker", "date", log_return_column().alias("r"))
    assert _col(out, "r") == [None, None, None]
    assert math.isclose(_col(_series(spark, [1.0, math.e]).select("ticker", "date", log_return_column()
                                                                     .alias("r")), "r")[1], 1.0)


def test_time_split_moves_no_rows(spark):
    """Rows are compared with the row at the cut; rows with equal keys on both sides of it are still counted exactly."""
    rows = [(t, DAY0 + dt.timedelta(days=i)) for i in range(5) for t in (None, "A", "B")]
    df = spark.createDataFrame(rows, "ticker string, date date")
    split = time_split(df, ratio=0.5)
    assert "Exchange" not in split._jdf.queryExecution().executedPlan().toString()
    order = sorted(split.collect(), key=lambda r: (r["date"], r["ticker"] or ""))
    assert [r["split"] for r in order] == ["train"] * 7 + ["test"] * 8
    same = spark.createDataFrame([("A", DAY0)] * 10, "ticker string, date date")
    assert sorted(r["split"] for r in time_split(same, ratio=0.8).collect()) == ["test"] * 2 + ["train"] * 8
