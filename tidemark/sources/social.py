"""Forum post dumps shaped into dated post rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POST_COLUMNS = ["post_id", "ticker", "subreddit", "created_utc", "title", "selftext", "score", "num_comments", "url"]
MAX_TEXT_CHARS = 500


def utc_date(epoch_seconds: str = "created_utc") -> Column:
    """The UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(epoch_seconds) / F.lit(86400)).cast("int"))


def distinct_posts(posts: DataFrame) -> DataFrame:
    """Posts with rows identical in every column counted once (a partial aggregation)."""
    return posts.select(*POST_COLUMNS).distinct()


def parse_social_posts(posts: DataFrame, forums: Iterable[str] | None = None, start=None, end=None) -> DataFrame:
    """Posts of the chosen forums within ``[start, end]`` (UTC dates, end day included).

    ``text`` is title, a space and the body (NULL as empty), cut to 500
    characters; ``body`` is the body cut to 500 characters.  The same post
    under two tickers stays two rows.
    """
    dated = distinct_posts(posts).withColumn("date", utc_date())
    if forums is not None:
        dated = dated.where(F.col("subreddit").isin(list(forums)))
    if start is not None:
        dated = dated.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        dated = dated.where(F.col("date") <= F.lit(end).cast("date"))
    text = F.substring(F.concat(F.col("title"), F.lit(" "), F.coalesce(F.col("selftext"), F.lit(""))),
                       1, MAX_TEXT_CHARS)
    return dated.select("date", "ticker", "subreddit", "post_id", "title",
                        F.substring("selftext", 1, MAX_TEXT_CHARS).alias("body"), text.alias("text"),
                        "score", "num_comments", "url")
