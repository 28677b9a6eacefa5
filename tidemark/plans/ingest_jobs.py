"""Jobs that load and clean the raw tables.

Each job takes the session and the folder holding the stored tables and
returns a lazy DataFrame.  The ``*_SQL`` constants state the same results in
DuckDB SQL over those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.sqltext import with_ctes
from tidemark.session import work_path
from tidemark.sources.news import parse_news_articles, parse_tone_timeline, payload_rejects
from tidemark.sources.prices import clean_price_bars, ingest_user_prices
from tidemark.sources.sentiment import clean_custom_features, clean_daily_sentiment
from tidemark.sources.social import parse_social_posts
from tidemark.sources.tables import read_table
from tidemark.sources.validate import validate_table
from tidemark.sources.vendor import normalize_vendor_bars


def clean_bars(spark: SparkSession, root: str, tickers: DataFrame | None = None) -> DataFrame:
    """The clean daily bar table built from the stored user price rows, of all tickers or of the few in ``tickers``."""
    raw = read_table(spark, root, "price_bars")
    if tickers is not None:
        raw = raw.join(F.broadcast(tickers), "ticker", "left_semi")
    return clean_price_bars(raw).clean


def clean_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """The clean daily sentiment table built from the stored user sentiment rows."""
    return clean_daily_sentiment(read_table(spark, root, "daily_sentiment")).clean


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ingest_user_prices_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean bar table, by ticker, and the rows set aside; return the bars."""
    out = work_path(spark, "user-prices")
    return ingest_user_prices(spark, read_table(spark, root, "price_bars"), f"{out}/bars", f"{out}/quarantine")


def ingest_user_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean sentiment table and the rows set aside; return the sentiment."""
    out = work_path(spark, "user-sentiment")
    cleaned = clean_daily_sentiment(read_table(spark, root, "daily_sentiment"))
    written(cleaned.quarantine, f"{out}/quarantine")
    return written(cleaned.clean.select("date", "ticker", "sentiment_score", "news_count"), f"{out}/sentiment")


def ingest_custom_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean feature table and return it."""
    clean = clean_custom_features(read_table(spark, root, "custom_features"))
    return written(clean.select("date", "ticker", "pe_ratio", "short_interest", "analyst_rating"),
                   work_path(spark, "custom-features"))


def normalize_vendor_bars_job(spark: SparkSession, root: str) -> DataFrame:
    return normalize_vendor_bars(read_table(spark, root, "vendor_exports"))


def parse_news_articles_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the article table and the number of payloads without articles by reason; return the articles."""
    payloads, out = read_table(spark, root, "news_payloads"), work_path(spark, "news-articles")
    written(payload_rejects(payloads), f"{out}/rejects")
    return written(parse_news_articles(payloads), f"{out}/articles")


def parse_tone_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_tone_timeline(read_table(spark, root, "tone_payloads"))


def parse_social_posts_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_social_posts(read_table(spark, root, "forum_posts"))


def validate_prices_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_table(read_table(spark, root, "price_bars"), "price")


def validate_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_table(read_table(spark, root, "daily_sentiment"), "sentiment")


def clean_bars_cte(name: str = "clean_bars", source: str = "price_bars") -> str:
    """The clean bar table as a CTE: valid rows, latest load per (ticker, date), NaN prices as NULL."""
    return f"""{name} AS (
  SELECT date, ticker,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         close, volume
  FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY loaded_at DESC, open DESC NULLS LAST,
             high DESC NULLS LAST, low DESC NULLS LAST, close DESC, volume DESC NULLS LAST) AS rn
    FROM {source}
    WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL AND NOT isnan(close)
  ) WHERE rn = 1
)"""


CLEAN_BARS_CTE = clean_bars_cte()

# The clean sentiment table: valid rows, count defaulted to 1, greatest file then score then count.
CLEAN_SENTIMENT_CTE = """clean_sentiment AS (
  SELECT date, ticker, sentiment_score, news_count FROM (
    SELECT date, ticker, sentiment_score, coalesce(news_count, 1) AS news_count,
           row_number() OVER (PARTITION BY ticker, date ORDER BY source_file DESC, sentiment_score DESC,
                              coalesce(news_count, 1) DESC) AS rn
    FROM daily_sentiment
    WHERE date IS NOT NULL AND ticker IS NOT NULL AND sentiment_score IS NOT NULL
  ) WHERE rn = 1
)"""

INGEST_USER_PRICES_SQL = with_ctes(CLEAN_BARS_CTE) + """
SELECT date, ticker, open, high, low, close, volume FROM clean_bars"""

INGEST_USER_SENTIMENT_SQL = with_ctes(CLEAN_SENTIMENT_CTE) + """
SELECT date, ticker, sentiment_score, news_count FROM clean_sentiment"""

INGEST_CUSTOM_FEATURES_SQL = """
SELECT date, ticker, pe_ratio, short_interest, analyst_rating FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY source_file DESC, pe_ratio DESC NULLS LAST,
           short_interest DESC NULLS LAST, analyst_rating DESC NULLS LAST) AS rn
  FROM custom_features WHERE date IS NOT NULL AND ticker IS NOT NULL
) WHERE rn = 1"""

NORMALIZE_VENDOR_BARS_SQL = """
SELECT date, ticker, open, high, low, close, volume FROM (
  SELECT CAST(substr(ts, 1, 10) AS DATE) AS date, symbol AS ticker, open, high, low, close, volume,
         row_number() OVER (PARTITION BY symbol, CAST(substr(ts, 1, 10) AS DATE)
                            ORDER BY close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST,
                                     high DESC NULLS LAST, low DESC NULLS LAST) AS rn
  FROM vendor_exports
) WHERE rn = 1"""

PARSE_NEWS_ARTICLES_SQL = """
WITH p AS (
  SELECT ticker, request_date, json_extract(body, '$.articles') AS arts
  FROM news_payloads
  WHERE length(body) >= 10 AND json_valid(body)
), e AS (
  SELECT ticker, request_date, unnest(json_extract(arts, '$[*]')) AS a
  FROM p WHERE json_type(arts) = 'ARRAY'
)
SELECT request_date AS date, ticker,
       coalesce(json_extract_string(a, '$.title'), '') AS title,
       coalesce(json_extract_string(a, '$.url'), '') AS url,
       coalesce(json_extract_string(a, '$.domain'), '') AS domain,
       coalesce(json_extract_string(a, '$.seendate'), '') AS seendate
FROM e"""

PARSE_TONE_TIMELINE_SQL = """
WITH p AS (
  SELECT ticker, request_date, json_extract(body, '$.timeline') AS tl
  FROM tone_payloads WHERE json_valid(body)
), e AS (
  SELECT ticker, request_date, unnest(json_extract(tl, '$[*]')) AS item
  FROM p WHERE json_type(tl) = 'ARRAY'
)
SELECT request_date AS date, ticker,
       avg(coalesce(CAST(json_extract_string(item, '$.tonemean') AS DOUBLE), 0) / 10) AS sentiment_score,
       CAST(sum(coalesce(CAST(json_extract_string(item, '$.count') AS BIGINT), 0)) AS BIGINT) AS news_count
FROM e GROUP BY ticker, request_date"""

PARSE_SOCIAL_POSTS_SQL = """
WITH d AS (SELECT DISTINCT post_id, ticker, subreddit, created_utc, title, selftext, score, num_comments, url
           FROM forum_posts)
SELECT CAST(to_timestamp(created_utc) AT TIME ZONE 'UTC' AS DATE) AS date, ticker, subreddit, post_id, title,
       substring(selftext, 1, 500) AS body,
       substring(title || ' ' || coalesce(selftext, ''), 1, 500) AS text,
       score, num_comments, url
FROM d"""


def _violations_sql(table: str, required: list[str], doubles: list[str]) -> str:
    nulls = [f"SELECT source_file, 'null_{c}' AS rule, count(*) FILTER (WHERE {c} IS NULL) AS violations "
             f"FROM {table} GROUP BY source_file" for c in required]
    nans = [f"SELECT source_file, 'nan_{c}' AS rule, count(*) FILTER (WHERE isnan({c})) AS violations "
            f"FROM {table} GROUP BY source_file" for c in doubles]
    dup = (f"SELECT source_file, 'duplicate_key' AS rule, sum(n - 1) AS violations FROM "
           f"(SELECT source_file, ticker, date, count(*) AS n FROM {table} GROUP BY source_file, ticker, date) "
           f"GROUP BY source_file")
    body = "\nUNION ALL\n".join(nulls + nans + [dup])
    return f"SELECT source_file, rule, CAST(violations AS BIGINT) AS violations FROM ({body}) WHERE violations > 0"


VALIDATE_PRICES_SQL = _violations_sql("price_bars", ["date", "ticker", "close"], ["close"])
VALIDATE_SENTIMENT_SQL = _violations_sql("daily_sentiment", ["date", "ticker", "sentiment_score"],
                                         ["sentiment_score"])
