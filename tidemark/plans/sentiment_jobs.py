"""Sentiment roll-ups, sentiment features, and the jobs that attach sentiment
and other series to the bar panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import sentiment as sent
from tidemark.operators.indicators import rsi_column
from tidemark.operators.joins import cross_ticker_ratio, fill_gaps, merge_price_sentiment, merge_with_defaults
from tidemark.operators.windows import by_key
from tidemark.plans.ingest_jobs import CLEAN_BARS_CTE, CLEAN_SENTIMENT_CTE, clean_bars, clean_sentiment
from tidemark.plans.sqltext import div, over, with_ctes
from tidemark.sources.sentiment import clean_custom_features, daily_sentiment
from tidemark.sources.social import distinct_posts, utc_date
from tidemark.sources.tables import read_table

LAG_COLUMNS = ("close", "volume", "sentiment_score", "rsi")
LAGS = (1, 3, 5, 10)


def daily_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_sentiment(read_table(spark, root, "daily_sentiment"))


def daily_news_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    return sent.daily_news_sentiment(read_table(spark, root, "news_articles"))


def social_posts_for_rollup(posts: DataFrame) -> DataFrame:
    """Distinct posts with their UTC date, stand-in sentiment ``s`` and ``votes``."""
    return distinct_posts(posts).select(
        "ticker", utc_date().alias("date"), sent.post_stand_in_score().alias("s"), F.col("score").alias("votes"),
        "num_comments")


def daily_social_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    return sent.daily_social_sentiment(social_posts_for_rollup(read_table(spark, root, "forum_posts")))


def sentiment_ma_job(spark: SparkSession, root: str) -> DataFrame:
    return sent.sentiment_ma(clean_sentiment(spark, root)).select(
        "ticker", "date", "sentiment_ma_3", "sentiment_ma_7", "sentiment_ma_14")


def sentiment_change_job(spark: SparkSession, root: str) -> DataFrame:
    return sent.sentiment_change(clean_sentiment(spark, root)).select("ticker", "date", "sentiment_change")


def news_count_ma_job(spark: SparkSession, root: str) -> DataFrame:
    return sent.news_count_ma(clean_sentiment(spark, root)).select("ticker", "date", "news_count_ma_7")


def sentiment_volatility_job(spark: SparkSession, root: str) -> DataFrame:
    return sent.sentiment_volatility(clean_sentiment(spark, root)).select("ticker", "date", "sentiment_volatility")


def merge_price_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    merged = merge_price_sentiment(clean_bars(spark, root).select("ticker", "date", "close"),
                                   clean_sentiment(spark, root), backfill=True)
    return merged.select("ticker", "date", "close", "sentiment_score", "news_count")


def merge_with_defaults_job(spark: SparkSession, root: str) -> DataFrame:
    merged = merge_with_defaults(clean_bars(spark, root).select("ticker", "date", "close"),
                                 clean_sentiment(spark, root))
    return merged.select("ticker", "date", "close", "sentiment_score", "news_count", "low_coverage")


def cross_ticker_ratio_job(spark: SparkSession, root: str) -> DataFrame:
    return cross_ticker_ratio(clean_bars(spark, root), "QQQ", "SPY")


def lagged_features(rows: DataFrame, columns=LAG_COLUMNS, lags=LAGS) -> DataFrame:
    """``<column>_lag_<k>``: the value ``k`` bar rows earlier for every column and lag."""
    w = by_key()
    return rows.select("*", *[F.lag(c, k).over(w).alias(f"{c}_lag_{k}") for c in columns for k in lags])


def lagged_features_job(spark: SparkSession, root: str) -> DataFrame:
    bars = clean_bars(spark, root).select("ticker", "date", "close", "volume")
    merged = merge_price_sentiment(bars.withColumn("rsi", rsi_column()), clean_sentiment(spark, root),
                                   backfill=True)
    out = lagged_features(merged)
    return out.select("ticker", "date", *[f"{c}_lag_{k}" for c in LAG_COLUMNS for k in LAGS])


def fill_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    custom = clean_custom_features(read_table(spark, root, "custom_features"))
    return fill_gaps(custom.select("ticker", "date", "pe_ratio", "short_interest"),
                     ["pe_ratio", "short_interest"], backfill=True, constant=0.0)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_RUNNING = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_AHEAD = "ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
_WHOLE = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

DAILY_SENTIMENT_SQL = """
SELECT ticker, date, avg(sentiment_score) AS sentiment_score, CAST(sum(coalesce(news_count, 1)) AS BIGINT) AS news_count
FROM daily_sentiment
WHERE date IS NOT NULL AND ticker IS NOT NULL AND sentiment_score IS NOT NULL
GROUP BY ticker, date HAVING sum(coalesce(news_count, 1)) >= 1"""

DAILY_NEWS_SENTIMENT_SQL = """
SELECT ticker, date, avg(sentiment_score) AS sentiment_score, stddev_samp(sentiment_score) AS sentiment_std,
       min(sentiment_score) AS sentiment_min, max(sentiment_score) AS sentiment_max,
       avg(sentiment_positive) AS sentiment_positive, avg(sentiment_negative) AS sentiment_negative,
       avg(sentiment_neutral) AS sentiment_neutral, count(title) AS news_count
FROM news_articles GROUP BY ticker, date"""

DAILY_SOCIAL_SENTIMENT_SQL = """
WITH d AS (SELECT DISTINCT post_id, ticker, subreddit, created_utc, title, selftext, score, num_comments, url
           FROM forum_posts),
p AS (SELECT ticker, CAST(to_timestamp(created_utc) AT TIME ZONE 'UTC' AS DATE) AS date,
             ((post_id % 201) - 100) / 100.0 AS s, score AS votes, num_comments FROM d)
SELECT ticker, date, sum(s * votes) / NULLIF(sum(votes), 0) AS sentiment_score, stddev_samp(s) AS sentiment_std,
       count(*) AS post_count, CAST(sum(votes) AS BIGINT) AS total_score,
       CAST(sum(num_comments) AS BIGINT) AS total_comments
FROM p GROUP BY ticker, date"""

_SENT = with_ctes(CLEAN_SENTIMENT_CTE)

SENTIMENT_MA_SQL = _SENT + f"""
SELECT ticker, date, avg(sentiment_score) {over(3)} AS sentiment_ma_3, avg(sentiment_score) {over(7)} AS sentiment_ma_7,
       avg(sentiment_score) {over(14)} AS sentiment_ma_14
FROM clean_sentiment"""

SENTIMENT_CHANGE_SQL = _SENT + f"""
SELECT ticker, date, sentiment_score - lag(sentiment_score) {over()} AS sentiment_change FROM clean_sentiment"""

NEWS_COUNT_MA_SQL = _SENT + f"""
SELECT ticker, date, avg(news_count) {over(7)} AS news_count_ma_7 FROM clean_sentiment"""

SENTIMENT_VOLATILITY_SQL = _SENT + f"""
SELECT ticker, date, stddev_samp(sentiment_score) {over(7)} AS sentiment_volatility FROM clean_sentiment"""


def _filled(column: str, default: str, backfill: bool = True) -> str:
    parts = [f"last_value({column} IGNORE NULLS) {over(frame=_RUNNING)}"]
    if backfill:
        parts.append(f"first_value({column} IGNORE NULLS) {over(frame=_AHEAD)}")
    return f"coalesce({', '.join(parts)}, {default})"


_JOINED_CTE = """joined AS (
  SELECT b.ticker, b.date, b.close, b.volume, s.sentiment_score, s.news_count
  FROM clean_bars b LEFT JOIN clean_sentiment s ON b.ticker = s.ticker AND b.date = s.date
)"""

MERGE_PRICE_SENTIMENT_SQL = with_ctes(CLEAN_BARS_CTE, CLEAN_SENTIMENT_CTE, _JOINED_CTE) + f"""
SELECT ticker, date, close, {_filled('sentiment_score', '0.0')} AS sentiment_score,
       CAST({_filled('news_count', '0')} AS BIGINT) AS news_count
FROM joined"""

MERGE_WITH_DEFAULTS_SQL = with_ctes(CLEAN_BARS_CTE, CLEAN_SENTIMENT_CTE, """joined AS (
  SELECT b.ticker, b.date, b.close, s.sentiment_score, s.news_count, s.ticker IS NOT NULL AS matched
  FROM clean_bars b LEFT JOIN clean_sentiment s ON b.ticker = s.ticker AND b.date = s.date
)""") + f"""
SELECT ticker, date, close, {_filled('sentiment_score', '0.05', False)} AS sentiment_score,
       CAST({_filled('news_count', '10', False)} AS BIGINT) AS news_count,
       count(*) FILTER (WHERE matched) {over(frame=_WHOLE)} * 2 < count(*) {over(frame=_WHOLE)} AS low_coverage
FROM joined"""

CROSS_TICKER_RATIO_SQL = with_ctes(CLEAN_BARS_CTE) + f"""
SELECT b.ticker, b.date, b.close, a.close AS a_close, s.close AS b_close, {div('a.close', 's.close')} AS ratio
FROM clean_bars b
LEFT JOIN (SELECT date, close FROM clean_bars WHERE ticker = 'QQQ') a ON a.date = b.date
LEFT JOIN (SELECT date, close FROM clean_bars WHERE ticker = 'SPY') s ON s.date = b.date"""

_RSI_CTE = f"""rsi_rows AS (
  SELECT *, CASE WHEN count(chg) {over(14)} = 14 THEN
      CASE WHEN avg(greatest(-chg, 0)) {over(14)} = 0
           THEN CASE WHEN avg(greatest(chg, 0)) {over(14)} > 0 THEN 100.0 END
           ELSE 100 - 100 / (1 + avg(greatest(chg, 0)) {over(14)} / avg(greatest(-chg, 0)) {over(14)}) END
    END AS rsi
  FROM (SELECT *, coalesce(close - lag(close) {over()}, 0) AS chg FROM clean_bars)
)"""

LAGGED_FEATURES_SQL = with_ctes(CLEAN_BARS_CTE, CLEAN_SENTIMENT_CTE, _RSI_CTE, """joined AS (
  SELECT b.ticker, b.date, b.close, b.volume, b.rsi, s.sentiment_score
  FROM rsi_rows b LEFT JOIN clean_sentiment s ON b.ticker = s.ticker AND b.date = s.date
)""", f"""filled AS (SELECT ticker, date, close, volume, rsi, {_filled('sentiment_score', '0.0')} AS sentiment_score
  FROM joined)""") + "SELECT ticker, date, " + ", ".join(
    f"lag({c}, {k}) {over()} AS {c}_lag_{k}" for c in LAG_COLUMNS for k in LAGS) + " FROM filled"

FILL_GAPS_SQL = """
WITH custom AS (
  SELECT ticker, date, pe_ratio, short_interest FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY source_file DESC, pe_ratio DESC NULLS LAST,
             short_interest DESC NULLS LAST, analyst_rating DESC NULLS LAST) AS rn
    FROM custom_features WHERE date IS NOT NULL AND ticker IS NOT NULL
  ) WHERE rn = 1
)
SELECT ticker, date, """ + f"{_filled('pe_ratio', '0.0')} AS pe_ratio, {_filled('short_interest', '0.0')} AS short_interest" + """
FROM custom"""
