"""Refresh jobs: bring a stored bar table up to date with newly loaded rows.

The stored table is the clean load of the rows loaded up to a cutoff time;
rows loaded after it arrive as the new batch.  ``refresh_recompute`` extends
each ticker past its stored history (stored rows win) and recomputes the
refresh indicator set for the tickers that took new bars.
``refresh_append`` takes every new row, late corrections included (new rows
win), and rebuilds the modeling table of the changed tickers from all their
retained bars and their real sentiment rows.  Both write a new version and
leave the stored one untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.refresh import Refreshed, loaded_after, loaded_until, only_tickers, refresh_bar_table
from tidemark.plans.indicator_jobs import extended_indicators
from tidemark.plans.ingest_jobs import clean_bars_cte, clean_sentiment
from tidemark.plans.modeling import build_modeling_table, daily_sentiment_rows
from tidemark.plans.sqltext import with_ctes
from tidemark.session import work_path
from tidemark.sources.prices import BAR_COLUMNS, clean_price_bars
from tidemark.sources.tables import read_table

# Load time that separates the stored table from the new batch in the stored-table jobs.
REFRESH_CUTOFF = "2024-10-01 00:00:00"


def stage_stored_table(raw: DataFrame, cutoff: str | dt.datetime, path: str) -> str:
    """Write the clean load of the rows loaded up to ``cutoff`` as the stored bar table.

    A refresh reads all of it, so it has no folder for each ticker.
    """
    clean_price_bars(loaded_until(raw, cutoff)).clean.select(*BAR_COLUMNS).write.mode("overwrite").parquet(path)
    return path


def refresh_recompute(spark: SparkSession, root: str, cutoff: str | dt.datetime = REFRESH_CUTOFF,
                      out_base: str | None = None) -> Refreshed:
    """Stored-wins refresh of the stored tables, with extended indicators for changed tickers."""
    raw = read_table(spark, root, "price_bars")
    base = out_base or work_path(spark, "refresh-recompute")
    stored = stage_stored_table(raw, cutoff, f"{base}/stored")
    return refresh_bar_table(spark, stored, loaded_after(raw, cutoff), f"{base}/bars", policy="stored_wins",
                             rebuild=extended_indicators)


def refresh_append(spark: SparkSession, root: str, cutoff: str | dt.datetime = REFRESH_CUTOFF,
                   out_base: str | None = None) -> Refreshed:
    """New-wins refresh of the stored tables, with the modeling table rebuilt for changed tickers."""
    raw = read_table(spark, root, "price_bars")
    base = out_base or work_path(spark, "refresh-append")
    stored = stage_stored_table(raw, cutoff, f"{base}/stored")
    articles = read_table(spark, root, "news_articles")
    user = clean_sentiment(spark, root)

    def rebuild(bars: DataFrame) -> DataFrame:
        # Only the changed tickers' own sentiment rows feed their features.
        sentiment = only_tickers(daily_sentiment_rows(articles, user), bars.select("ticker").distinct())
        return build_modeling_table(bars, sentiment)

    return refresh_bar_table(spark, stored, loaded_after(raw, cutoff), f"{base}/bars", policy="new_wins",
                             rebuild=rebuild)


def refresh_recompute_job(spark: SparkSession, root: str) -> DataFrame:
    return refresh_recompute(spark, root).bars.select(*BAR_COLUMNS)


def refresh_append_job(spark: SparkSession, root: str) -> DataFrame:
    return refresh_append(spark, root).bars.select(*BAR_COLUMNS)


_STORED = clean_bars_cte(
    "stored", f"(SELECT * FROM price_bars WHERE loaded_at <= TIMESTAMPTZ '{REFRESH_CUTOFF}+00') AS s")
_INCOMING = clean_bars_cte(
    "incoming", f"(SELECT * FROM price_bars WHERE loaded_at > TIMESTAMPTZ '{REFRESH_CUTOFF}+00') AS s")

REFRESH_RECOMPUTE_SQL = with_ctes(_STORED, _INCOMING, "until AS (SELECT ticker, max(date) AS d FROM stored "
                                                      "GROUP BY ticker)") + """
SELECT date, ticker, open, high, low, close, volume FROM stored
UNION ALL
SELECT i.date, i.ticker, i.open, i.high, i.low, i.close, i.volume
FROM incoming i LEFT JOIN until u ON i.ticker = u.ticker
WHERE u.d IS NULL OR i.date > u.d"""

REFRESH_APPEND_SQL = with_ctes(_STORED, _INCOMING) + """
SELECT s.date, s.ticker, s.open, s.high, s.low, s.close, s.volume
FROM stored s ANTI JOIN incoming i ON s.ticker = i.ticker AND s.date = i.date
UNION ALL
SELECT date, ticker, open, high, low, close, volume FROM incoming"""
