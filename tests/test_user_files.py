"""User CSV files with reordered columns, repeated keys, missing optional columns and missing required ones."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest

from tidemark.sources.files import load_custom_features, load_user_prices, load_user_sentiment, scan_table
from tidemark.sources.tables import SchemaError


def _write(folder: Path, name: str, text: str) -> None:
    (folder / name).write_text(text)


# Made-up price rows for the test: the second file lists its columns in another order and restates a bar.
def _price_files(folder: Path) -> None:
    _write(folder, "user_prices_a.csv",
           "date,ticker,open,high,low,close,volume\n"
           "2024-01-02,AAA,10,11,9,10.5,100\n"
           "2024-01-03,AAA,10.5,12,10,11.5,200\n"
           "2024-01-02,BBB,20,21,19,20.5,300\n")
    _write(folder, "user_prices_b.csv",
           "Ticker, Close ,Date,Volume,Open,Low,High\n"
           "AAA,99.0,2024-01-03,999,98,97,100\n"
           "CCC,5.0,2024-01-02,50,5,4,6\n"
           "CCC,6.0,2024-01-02,60,6,5,7\n")


def test_prices_align_by_name_and_keep_the_last_row(spark):
    folder = Path(tempfile.mkdtemp(prefix="user-files-"))
    _price_files(folder)
    out = {(r.ticker, r.date): r for r in load_user_prices(spark, f"{folder}/user_prices*.csv").collect()}
    assert set(out) == {("AAA", dt.date(2024, 1, 2)), ("AAA", dt.date(2024, 1, 3)), ("BBB", dt.date(2024, 1, 2)),
                        ("CCC", dt.date(2024, 1, 2))}
    restated = out[("AAA", dt.date(2024, 1, 3))]
    assert (restated.open, restated.high, restated.low, restated.close, restated.volume) == (98, 100, 97, 99, 999)
    assert out[("CCC", dt.date(2024, 1, 2))].close == 6.0
    assert out[("AAA", dt.date(2024, 1, 2))].close == 10.5
    picked = scan_table(load_user_prices(spark, f"{folder}/user_prices*.csv"), ["AAA"], "2024-01-03", "2024-01-03")
    assert [r.close for r in picked.collect()] == [99.0]


def test_missing_required_column_and_no_files(spark):
    folder = Path(tempfile.mkdtemp(prefix="user-files-"))
    _write(folder, "user_prices_x.csv", "date,ticker,open,high,low,volume\n2024-01-02,AAA,1,2,0,5\n")
    with pytest.raises(SchemaError):
        load_user_prices(spark, f"{folder}/user_prices*.csv")
    with pytest.raises(FileNotFoundError):
        load_user_prices(spark, f"{folder}/nothing*.csv")
    assert load_custom_features(spark, f"{folder}/nothing*.csv") is None


# Made-up sentiment rows for the test: one file has no article count.
def test_sentiment_count_defaults_to_one(spark):
    folder = Path(tempfile.mkdtemp(prefix="user-files-"))
    _write(folder, "user_sentiment_a.csv", "date,ticker,sentiment_score,news_count\n2024-01-02,AAA,0.5,7\n")
    _write(folder, "user_sentiment_b.csv", "ticker,date,sentiment_score\nBBB,2024-01-02,-0.25\n")
    out = {r.ticker: r for r in load_user_sentiment(spark, f"{folder}/user_sentiment*.csv").collect()}
    assert out["AAA"].news_count == 7 and out["BBB"].news_count == 1 and out["BBB"].sentiment_score == -0.25


def test_custom_features_keep_extra_columns(spark):
    folder = Path(tempfile.mkdtemp(prefix="user-files-"))
    _write(folder, "features_a.csv", "date,ticker,pe_ratio,rating\n2024-01-05,AAA,12.5, Buy\n")
    _write(folder, "features_b.csv", "ticker,date,short_interest\nAAA,2024-01-05,0.1\n")
    rows = load_custom_features(spark, f"{folder}/features_*.csv").collect()
    assert len(rows) == 1 and rows[0].short_interest == "0.1" and rows[0].pe_ratio is None


def test_clean_bars_round_trip_through_two_csv_layouts(spark, data_dir):
    from pyspark.sql import functions as F

    from tidemark.plans.ingest_jobs import clean_bars
    from tidemark.sources.prices import BAR_COLUMNS

    bars = clean_bars(spark, f"{data_dir}/sf0.001").select(*BAR_COLUMNS)
    folder = tempfile.mkdtemp(prefix="user-files-")
    first = bars.where(F.col("ticker") < "R")
    second = bars.where(F.col("ticker") >= "R").select("volume", "close", "ticker", "low", "date", "high", "open")
    first.coalesce(1).write.option("header", True).csv(f"{folder}/a")
    second.coalesce(2).write.option("header", True).csv(f"{folder}/b")
    loaded = load_user_prices(spark, f"{folder}/*/part-*.csv").select(*BAR_COLUMNS)
    assert loaded.count() == bars.count()
    assert loaded.exceptAll(bars).count() == 0 and bars.exceptAll(loaded).count() == 0
