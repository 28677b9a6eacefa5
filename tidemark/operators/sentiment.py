"""Sentiment features and daily sentiment roll-ups.

Rolling sentiment features are computed over the sentiment rows themselves
(weekends included) before they are joined to bars, so the frames count
sentiment rows, not bars or calendar days.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.windows import by_key, trailing

SENTIMENT_MA_PERIODS = (3, 7, 14)


def sentiment_ma(df: DataFrame, periods: Iterable[int] = SENTIMENT_MA_PERIODS, score: str = "sentiment_score",
                 key: str = "ticker", order: str = "date") -> DataFrame:
    """Partial trailing means ``sentiment_ma_n`` of the score."""
    return df.select("*", *[F.avg(score).over(trailing(n, key, order)).alias(f"sentiment_ma_{n}") for n in periods])


def sentiment_change(df: DataFrame, score: str = "sentiment_score", key: str = "ticker",
                     order: str = "date") -> DataFrame:
    """Score minus the previous sentiment row's score."""
    return df.withColumn("sentiment_change", F.col(score) - F.lag(score, 1).over(by_key(key, order)))


def news_count_ma(df: DataFrame, period: int = 7, count: str = "news_count", key: str = "ticker",
                  order: str = "date") -> DataFrame:
    """Partial trailing mean of the article count."""
    return df.withColumn(f"news_count_ma_{period}", F.avg(count).over(trailing(period, key, order)))


def sentiment_volatility(df: DataFrame, period: int = 7, score: str = "sentiment_score", key: str = "ticker",
                         order: str = "date") -> DataFrame:
    """Partial trailing sample deviation of the score (NULL while one value is in the frame)."""
    return df.withColumn("sentiment_volatility", F.stddev_samp(score).over(trailing(period, key, order)))


def sentiment_features(df: DataFrame, key: str = "ticker", order: str = "date") -> DataFrame:
    """All six sentiment features in one projection (one exchange, one sort)."""
    w = by_key(key, order)
    return df.select(
        "*",
        *[F.avg("sentiment_score").over(trailing(n, key, order)).alias(f"sentiment_ma_{n}")
          for n in SENTIMENT_MA_PERIODS],
        (F.col("sentiment_score") - F.lag("sentiment_score", 1).over(w)).alias("sentiment_change"),
        F.avg("news_count").over(trailing(7, key, order)).alias("news_count_ma_7"),
        F.stddev_samp("sentiment_score").over(trailing(7, key, order)).alias("sentiment_volatility"),
    )


def daily_news_sentiment(articles: DataFrame) -> DataFrame:
    """Per ``(ticker, date)``: mean, sample deviation, extremes of the score, mean shares,
    and the number of articles with a title.  Every row counts, repeats included."""
    return articles.groupBy("ticker", "date").agg(
        F.avg("sentiment_score").alias("sentiment_score"),
        F.stddev_samp("sentiment_score").alias("sentiment_std"),
        F.min("sentiment_score").alias("sentiment_min"),
        F.max("sentiment_score").alias("sentiment_max"),
        F.avg("sentiment_positive").alias("sentiment_positive"),
        F.avg("sentiment_negative").alias("sentiment_negative"),
        F.avg("sentiment_neutral").alias("sentiment_neutral"),
        F.count("title").alias("news_count"),
    )


def post_stand_in_score(post_id: str = "post_id") -> F.Column:
    """Stand-in post sentiment ``((post_id mod 201) - 100) / 100`` for posts without a scored text."""
    return ((F.col(post_id) % 201) - 100) / F.lit(100.0)


def daily_social_sentiment(posts: DataFrame, weighted: bool = True, score: str = "s") -> DataFrame:
    """Per ``(ticker, date)`` forum summary.

    ``posts`` carries ``ticker``, ``date``, the post sentiment column named by
    ``score``, the post's ``votes`` and ``num_comments``.  The weighted score is
    ``sum(s * votes) / sum(votes)`` (NULL when votes sum to 0); unweighted it
    is the mean of ``s``.
    """
    s = F.col(score)
    value = (F.try_divide(F.sum(s * F.col("votes")), F.sum("votes")) if weighted else F.avg(s))
    return posts.groupBy("ticker", "date").agg(
        value.alias("sentiment_score"),
        F.stddev_samp(s).alias("sentiment_std"),
        F.count(F.lit(1)).alias("post_count"),
        F.sum("votes").alias("total_score"),
        F.sum("num_comments").alias("total_comments"),
    )
