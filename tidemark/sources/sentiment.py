"""Cleaning user daily-sentiment files and user custom feature files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.prices import Cleaned
from tidemark.sources.tables import require_columns

RAW_SENTIMENT_COLUMNS = {"date": "date", "ticker": "string", "sentiment_score": "double", "source_file": "string"}


def sentiment_row_problem() -> Column:
    """Why a raw sentiment row is unusable, or NULL when it is usable."""
    return (
        F.when(F.col("date").isNull(), F.lit("null_date"))
        .when(F.col("ticker").isNull(), F.lit("null_ticker"))
        .when(F.col("sentiment_score").isNull(), F.lit("null_sentiment_score"))
    )


def _with_count(raw: DataFrame) -> DataFrame:
    """A file without a count column, or a NULL count, means one article."""
    if "news_count" not in raw.columns:
        return raw.withColumn("news_count", F.lit(1).cast("long"))
    return raw.withColumn("news_count", F.coalesce(F.col("news_count").cast("long"), F.lit(1).cast("long")))


def clean_daily_sentiment(raw: DataFrame) -> Cleaned:
    """One sentiment row per ``(ticker, date)``.

    Among valid rows of a key the one from the greatest ``source_file`` (binary
    order) wins, then the greatest score, then the greatest count.  Weekend
    dates are kept; scores are not rescaled.
    """
    require_columns(raw, RAW_SENTIMENT_COLUMNS, "sentiment rows")
    raw = _with_count(raw)
    quarantine = raw.withColumn("reason", sentiment_row_problem()).where(F.col("reason").isNotNull())
    valid = raw.where(F.col("date").isNotNull() & F.col("ticker").isNotNull()
                      & F.col("sentiment_score").isNotNull())
    clean = (
        valid.groupBy("ticker", "date")
        .agg(F.max(F.struct(F.col("source_file"), F.col("sentiment_score").cast("double").alias("s"),
                            F.col("news_count").alias("n"))).alias("row"))
        .select(F.col("date").cast("date").alias("date"), "ticker",
                F.col("row.s").alias("sentiment_score"), F.col("row.n").alias("news_count"))
    )
    return Cleaned(clean=clean, quarantine=quarantine)


def daily_sentiment(raw: DataFrame, min_articles: int = 1) -> DataFrame:
    """Roll raw sentiment rows up per ``(ticker, date)``: mean score and summed count.

    Every valid row counts, repeats and rows from several files included; a
    NULL count is one article.  Keys with fewer than ``min_articles`` go.
    """
    raw = _with_count(raw)
    return (
        raw.where(F.col("date").isNotNull() & F.col("ticker").isNotNull()
                  & F.col("sentiment_score").isNotNull())
        .groupBy("ticker", "date")
        .agg(F.avg("sentiment_score").alias("sentiment_score"), F.sum("news_count").alias("news_count"))
        .where(F.col("news_count") >= min_articles)
        .select("ticker", F.col("date").cast("date").alias("date"), "sentiment_score", "news_count")
    )


CUSTOM_KEYS = ["date", "ticker"]


def clean_custom_features(raw: DataFrame) -> DataFrame:
    """One custom feature row per ``(ticker, date)``, keeping every extra column.

    The row from the greatest ``source_file`` wins; ties go to the greatest
    value of each remaining column in table order (NULL lowest).
    """
    require_columns(raw, {"date": "date", "ticker": "string", "source_file": "string"}, "custom features")
    extras = [c for c in raw.columns if c not in ("date", "ticker", "source_file")]
    picked = (
        raw.where(F.col("date").isNotNull() & F.col("ticker").isNotNull())
        .groupBy("ticker", "date")
        .agg(F.max(F.struct("source_file", *extras)).alias("row"))
    )
    return picked.select(F.col("date").cast("date").alias("date"), "ticker",
                         *[F.col(f"row.{c}").alias(c) for c in extras])
