"""Attaching sentiment and other tickers to the bar panel.

All joins are left equi-joins on ``(ticker, date)`` or ``date``; bars are
never dropped.  Gap filling runs per ticker in date order on the joined rows.
Back fill does not use a frame ending at ``unboundedFollowing`` (quadratic per
partition): a value that forward fill cannot supply lies before the ticker's
first known value, and back fill gives exactly that first known value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.windows import running, whole


def fill_forward(column: str, key: str = "ticker", order: str = "date") -> Column:
    """Nearest earlier non-NULL value of ``column`` (the value itself when present)."""
    return F.last(F.col(column), ignorenulls=True).over(running(key, order))


def first_known(column: str, key: str = "ticker", order: str = "date") -> Column:
    """The partition's first non-NULL value in order: what back fill gives the rows before it."""
    return F.first(F.col(column), ignorenulls=True).over(whole(key, order))


def fill_gaps(df: DataFrame, columns: Sequence[str], backfill: bool = True, constant: float | int | None = 0,
              key: str = "ticker", order: str = "date") -> DataFrame:
    """Per ticker and column: forward fill, then (optionally) back fill, then ``constant``.

    Non-NULL values never change.  Columns keep their types.
    """
    types = dict(df.dtypes)
    filled = []
    for c in columns:
        parts = [fill_forward(c, key, order)]
        if backfill:
            parts.append(first_known(c, key, order))
        if constant is not None:
            parts.append(F.lit(constant).cast(types[c]))
        filled.append(F.coalesce(*parts).cast(types[c]).alias(c))
    others = [F.col(c) for c in df.columns if c not in set(columns)]
    keep_order = {c: i for i, c in enumerate(df.columns)}
    out = df.select(*others, *filled)
    return out.select(*sorted(out.columns, key=lambda c: keep_order[c]))


def merge_price_sentiment(bars: DataFrame, sentiment: DataFrame, backfill: bool = True,
                          fill_columns: Sequence[str] | None = None) -> DataFrame:
    """Left join sentiment to bars on ``(ticker, date)``, then fill each sentiment column
    per ticker: forward, back (optional), then 0.

    Sentiment rows must be unique per key (the cleaned sentiment table is).
    Sentiment on days without a bar is dropped.
    """
    cols = list(fill_columns) if fill_columns is not None else [
        c for c in sentiment.columns if c not in ("ticker", "date")]
    joined = bars.join(sentiment.select("ticker", "date", *cols), ["ticker", "date"], "left")
    return fill_gaps(joined, cols, backfill=backfill, constant=0)


def merge_with_defaults(bars: DataFrame, sentiment: DataFrame, default_score: float = 0.05,
                        default_count: int = 10) -> DataFrame:
    """Left join, forward fill only, then fixed defaults; flag thin coverage.

    ``low_coverage`` is true on every row of a ticker when fewer than half of
    its bars found a same-day sentiment row.
    """
    s = sentiment.select("ticker", "date", "sentiment_score", "news_count",
                         F.lit(True).alias("_matched"))
    joined = bars.join(s, ["ticker", "date"], "left")
    all_rows = whole("ticker", "date")
    matched = F.count(F.col("_matched")).over(all_rows)
    total = F.count(F.lit(1)).over(all_rows)
    return joined.select(
        *[c for c in bars.columns],
        F.coalesce(fill_forward("sentiment_score"), F.lit(default_score)).alias("sentiment_score"),
        F.coalesce(fill_forward("news_count"), F.lit(default_count).cast("long")).alias("news_count"),
        (matched * 2 < total).alias("low_coverage"),
    )


def cross_ticker_ratio(bars: DataFrame, a: str = "QQQ", b: str = "SPY") -> DataFrame:
    """Attach tickers ``a`` and ``b``'s same-day closes and ``a_close / b_close``.

    One pass gathers both closes by date; the result has one row per date.
    """
    def close_of(ticker: str) -> Column:
        return F.max(F.when(F.col("ticker") == ticker, F.col("close")))

    pair = bars.where(F.col("ticker").isin(a, b)).groupBy("date").agg(close_of(a).alias("a_close"), close_of(b).alias("b_close"))
    out = bars.join(pair, "date", "left")
    return out.select("ticker", "date", "close", "a_close", "b_close",
                      F.try_divide(F.col("a_close"), F.col("b_close")).alias("ratio"))


def filter_ticker_dates(bars: DataFrame, tickers: Sequence[str] | None = None, start=None, end=None) -> DataFrame:
    """Bars of the listed tickers (exact match; None means all) within ``[start, end]``."""
    out = bars
    if tickers is not None:
        out = out.where(F.col("ticker").isin(list(tickers))) if len(tickers) else out.where(F.lit(False))
    if start is not None:
        out = out.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("date") <= F.lit(end).cast("date"))
    return out
