"""Tables stored as folders of part files, written side outputs, and values that invite wrong guesses."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tidemark.plans import ingest_jobs, publish_jobs, sentiment_jobs, stream_jobs
from tidemark.session import work_path
from tidemark.sources.news import parse_news_articles, payload_outcome


@pytest.mark.parametrize("table,stream,batch", [
    ("price_bars", stream_jobs.stream_price_ingest_job, ingest_jobs.ingest_user_prices_job),
    ("news_articles", stream_jobs.stream_news_daily_job, sentiment_jobs.daily_news_sentiment_job)])
def test_streams_read_a_folder_of_part_files(spark, data_dir, table, stream, batch):
    root = work_path(spark, "parts")
    spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").repartition(3).write.parquet(f"{root}/{table}.parquet")
    streamed, whole = stream(spark, root), batch(spark, root)
    keys = ["ticker", "date"]
    assert streamed.count() == whole.count() > 0
    assert streamed.select(keys).exceptAll(whole.select(keys)).count() == 0


def test_numeric_tickers_stay_text(spark):
    out = work_path(spark, "numeric")
    rows = spark.createDataFrame([("005930", datetime.date(2024, 1, 2), 1.0)], "ticker string, date date, close double")
    rows.write.partitionBy("ticker").parquet(out)
    assert publish_jobs.read_ticker_dataset(spark, out, "005930").count() == 1
    assert publish_jobs.published_listing(spark, out).first()["ticker"] == "005930"


def test_invalid_json_gives_no_articles(spark):
    # Made-up bodies: valid, single-quoted, followed by text, and two values.
    good = '{"articles": [{"title": "x"}]}'
    bodies = [good, good.replace('"', "'"), good + " tail", good + "," + good]
    rows = spark.createDataFrame([("A", None, b) for b in bodies], "ticker string, request_date date, body string")
    assert parse_news_articles(rows).count() == 1
    assert [r[0] for r in rows.select(payload_outcome()).collect()] == ["ok"] + ["invalid_json"] * 3


def test_ingest_writes_bars_by_ticker_and_sets_rows_aside(spark, data_dir):
    bars = ingest_jobs.ingest_user_prices_job(spark, f"{data_dir}/sf0.001")
    files = bars.select(F.input_file_name()).distinct().collect()
    assert files and all("/bars/ticker=" in f[0] for f in files)
    aside = spark.read.parquet(files[0][0].split("/bars/")[0] + "/quarantine")
    assert aside.where("reason IS NULL").count() == 0
