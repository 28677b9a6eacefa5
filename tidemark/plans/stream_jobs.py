"""Streaming jobs run over the stored tables as their file source.

Each job starts its query with an available-now trigger (every file present
is processed, in as many micro-batches as the source options give, and the
query stops), then reads the maintained table.  Run again with a new file in
the source folder, the same query resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.ingest_jobs import INGEST_USER_PRICES_SQL
from tidemark.plans.sentiment_jobs import DAILY_NEWS_SENTIMENT_SQL
from tidemark.session import work_path
from tidemark.streaming.news import DailyNewsLayout, read_daily_news, start_news_daily
from tidemark.streaming.prices import BarTableLayout, read_bar_table, start_price_ingest


def stream_price_ingest(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                        file_pattern: str | None = None) -> DataFrame:
    """Run the price upsert stream over the folder ``source`` until it has caught up, then read the bar table."""
    layout = BarTableLayout(root)
    query = start_price_ingest(spark, source, layout, max_files_per_trigger=max_files_per_trigger,
                               file_pattern=file_pattern)
    query.awaitTermination()
    return read_bar_table(spark, layout)


def stream_news_daily(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                      file_pattern: str | None = None) -> DataFrame:
    """Run the daily news stream over the folder ``source`` until it has caught up, then read the daily table."""
    layout = DailyNewsLayout(root)
    query = start_news_daily(spark, source, layout, max_files_per_trigger=max_files_per_trigger,
                             file_pattern=file_pattern)
    query.awaitTermination()
    return read_daily_news(spark, layout)


def _table(name: str) -> str:
    """A path pattern for a stored table: a stream then takes one file as well as a folder of part files."""
    return f"{name}.parque[t]"


def stream_price_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_price_ingest(spark, f"{root}/{_table('price_bars')}", work_path(spark, "bar-stream"))


def stream_news_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_news_daily(spark, f"{root}/{_table('news_articles')}", work_path(spark, "news-stream"))


STREAM_PRICE_INGEST_SQL = INGEST_USER_PRICES_SQL

STREAM_NEWS_DAILY_SQL = f"SELECT date, ticker, * EXCLUDE (date, ticker) FROM ({DAILY_NEWS_SENTIMENT_SQL})"
