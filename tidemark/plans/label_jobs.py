"""Label, sequence, split, imputation and scaling jobs over the bar panel,
and the article corpus prepared for text models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import labels
from tidemark.operators.indicators import daily_return_column, rsi_column, sma_columns
from tidemark.operators.splits import impute_train_mean, random_holdout, standardize, time_split, time_split_three_way
from tidemark.plans.ingest_jobs import CLEAN_BARS_CTE, clean_bars
from tidemark.plans.sqltext import growth, over, strict, with_ctes
from tidemark.sources.tables import read_table

SEQUENCE_FEATURES = ["close", "volume", "daily_return", "sma_5"]
SEQUENCE_TARGETS = ["target_5d", "target_1m"]
SCORE_COLUMNS = ["sentiment_score", "sentiment_positive", "sentiment_negative", "sentiment_neutral"]


def forward_target_job(spark: SparkSession, root: str) -> DataFrame:
    out = labels.forward_target(clean_bars(spark, root).select("ticker", "date", "close"))
    return out.select("ticker", "date", "close", "forward_return", "target")


def multi_horizon_targets_job(spark: SparkSession, root: str) -> DataFrame:
    out = labels.multi_horizon_targets(clean_bars(spark, root).select("ticker", "date", "close"))
    return out.select("ticker", "date", "target_5d", "target_1m")


def direction_labels_job(spark: SparkSession, root: str) -> DataFrame:
    out = labels.direction_labels(clean_bars(spark, root).select("ticker", "date", "close"))
    return out.select("ticker", "date", "return_5d", "return_1m", "target_5d", "target_1m")


def downturn_labels_job(spark: SparkSession, root: str) -> DataFrame:
    out = labels.downturn_labels(clean_bars(spark, root).select("ticker", "date", "close"))
    return out.select("ticker", "date", "return_5d", "return_1m", "drop_5d", "drop_1m")


def sequence_rows(bars: DataFrame) -> DataFrame:
    """Bars with ``daily_return``, partial ``sma_5`` and forward return targets."""
    rows = bars.select("ticker", "date", "close", "volume", daily_return_column().alias("daily_return"),
                       *sma_columns((5,)))
    return labels.multi_horizon_targets(rows)


def sequence_windows_job(spark: SparkSession, root: str) -> DataFrame:
    return labels.sequence_windows(sequence_rows(clean_bars(spark, root)), SEQUENCE_FEATURES, SEQUENCE_TARGETS)


def labelled_bars(bars: DataFrame) -> DataFrame:
    """Bars with the binary 5-bar target, rows with an unknown target dropped."""
    out = labels.forward_target(bars.select("ticker", "date", "close"), h=5, unknown="null")
    return out.where(F.col("target").isNotNull())


def time_split_job(spark: SparkSession, root: str) -> DataFrame:
    return time_split(labelled_bars(clean_bars(spark, root))).select("ticker", "date", "target", "split")


def time_split_three_way_job(spark: SparkSession, root: str) -> DataFrame:
    rows = labels.multi_horizon_targets(clean_bars(spark, root).select("ticker", "date", "close"))
    rows = rows.na.drop(subset=SEQUENCE_TARGETS)
    return time_split_three_way(rows).select("ticker", "date", "split")


def split_features(spark: SparkSession, root: str) -> DataFrame:
    """The pooled time split joined to the strict 50-bar average and RSI."""
    bars = clean_bars(spark, root)
    feats = bars.select("ticker", "date", *sma_columns((50,), strict=True), rsi_column().alias("rsi"))
    split = time_split(labelled_bars(bars)).select("ticker", "date", "split")
    return split.join(feats, ["ticker", "date"])


def impute_train_mean_job(spark: SparkSession, root: str) -> DataFrame:
    return impute_train_mean(split_features(spark, root), ["sma_50", "rsi"]).select(
        "ticker", "date", "split", "sma_50", "rsi")


def standardize_job(spark: SparkSession, root: str) -> DataFrame:
    imputed = impute_train_mean(split_features(spark, root), ["sma_50", "rsi"])
    return standardize(imputed, ["sma_50", "rsi"]).select("ticker", "date", "split", "sma_50_z", "rsi_z")


def ascii_only(column: str) -> Column:
    """True when every character of ``column`` lies in U+0000..U+007F."""
    return ~F.col(column).rlike("[^\\x{0000}-\\x{007F}]")


def clean_article_corpus(articles: DataFrame, start=None, ascii_titles: bool = False) -> DataFrame:
    """Labelled articles for text models: title and four scores present, optional date and
    ASCII filters, and model text ``ticker : title``.  Repeated rows stay."""
    kept = articles.na.drop(subset=["title", *SCORE_COLUMNS])
    if start is not None:
        kept = kept.where(F.col("date") >= F.lit(start).cast("date"))
    if ascii_titles:
        kept = kept.where(ascii_only("title"))
    return kept.select("ticker", "date", F.concat(F.col("ticker"), F.lit(" : "), F.col("title")).alias("text"),
                       *SCORE_COLUMNS)


def clean_article_corpus_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_article_corpus(read_table(spark, root, "news_articles"))


def random_holdout_job(spark: SparkSession, root: str) -> DataFrame:
    corpus = clean_article_corpus(read_table(spark, root, "news_articles"))
    return random_holdout(corpus, fraction=0.1, seed=42).select("ticker", "date", "text", "split")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_BARS = with_ctes(CLEAN_BARS_CTE)


def _fwd(h: int) -> str:
    return growth(f"lead(close, {h}) {over()}", "close")


FORWARD_TARGET_SQL = with_ctes(CLEAN_BARS_CTE, f"f AS (SELECT ticker, date, close, {_fwd(5)} AS forward_return FROM clean_bars)") + """
SELECT ticker, date, close, forward_return, CASE WHEN forward_return > 0 THEN 1.0 ELSE 0.0 END AS target FROM f"""

MULTI_HORIZON_TARGETS_SQL = _BARS + f"""
SELECT ticker, date, {_fwd(5)} AS target_5d, {_fwd(21)} AS target_1m FROM clean_bars"""

DIRECTION_LABELS_SQL = with_ctes(CLEAN_BARS_CTE, f"f AS (SELECT ticker, date, {_fwd(5)} AS return_5d, {_fwd(21)} AS return_1m FROM clean_bars)") + """
SELECT ticker, date, return_5d, return_1m, CAST(coalesce(return_5d > 0, false) AS INTEGER) AS target_5d,
       CAST(coalesce(return_1m > 0, false) AS INTEGER) AS target_1m FROM f"""

DOWNTURN_LABELS_SQL = with_ctes(CLEAN_BARS_CTE, f"f AS (SELECT ticker, date, {_fwd(5)} AS return_5d, {_fwd(21)} AS return_1m FROM clean_bars)") + """
SELECT ticker, date, return_5d, return_1m, CAST(coalesce(return_5d < -0.02, false) AS INTEGER) AS drop_5d,
       CAST(coalesce(return_1m < -0.05, false) AS INTEGER) AS drop_1m FROM f"""

SEQUENCE_WINDOWS_SQL = with_ctes(CLEAN_BARS_CTE, f"""r AS (
  SELECT ticker, date, close, volume, {growth('close', f'lag(close) {over()}')} AS daily_return,
         avg(close) {over(5)} AS sma_5, {_fwd(5)} AS target_5d, {_fwd(21)} AS target_1m FROM clean_bars)""",
    """c AS (SELECT * FROM r WHERE close IS NOT NULL AND volume IS NOT NULL AND daily_return IS NOT NULL
           AND sma_5 IS NOT NULL AND target_5d IS NOT NULL AND target_1m IS NOT NULL)""",
    f"""w AS (SELECT ticker, date, target_5d, target_1m, row_number() {over()} AS pos,
           count(*) OVER (PARTITION BY ticker) AS n,
           list([close, CAST(volume AS DOUBLE), daily_return, sma_5]) {over(20)} AS features FROM c)""") + """
SELECT ticker, date AS end_date, features, target_5d, target_1m FROM w WHERE pos >= 20 AND pos <= n - 1"""

_LABELLED_CTE = f"""labelled AS (
  SELECT ticker, date, CASE WHEN f > 0 THEN 1.0 ELSE 0.0 END AS target
  FROM (SELECT ticker, date, {_fwd(5)} AS f FROM clean_bars) WHERE f IS NOT NULL
)"""

_SPLIT_CTE = """split AS (
  SELECT ticker, date, target,
         CASE WHEN row_number() OVER (ORDER BY date, ticker) - 1 < floor(count(*) OVER () * CAST(0.8 AS DOUBLE))
              THEN 'train' ELSE 'test' END AS split
  FROM labelled
)"""

TIME_SPLIT_SQL = with_ctes(CLEAN_BARS_CTE, _LABELLED_CTE, _SPLIT_CTE) + "SELECT ticker, date, target, split FROM split"

TIME_SPLIT_THREE_WAY_SQL = with_ctes(CLEAN_BARS_CTE, f"""t AS (SELECT ticker, date FROM (
  SELECT ticker, date, {_fwd(5)} AS a, {_fwd(21)} AS b FROM clean_bars) WHERE a IS NOT NULL AND b IS NOT NULL)""",
    """p AS (SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS pos,
           CAST(count(*) OVER (PARTITION BY ticker) AS DOUBLE) AS n FROM t)""") + """
SELECT ticker, date, CASE WHEN pos < floor(n * CAST(0.85 AS DOUBLE) * CAST(0.85 AS DOUBLE)) THEN 'train'
                          WHEN pos < floor(n * CAST(0.85 AS DOUBLE)) THEN 'validation' ELSE 'test' END AS split
FROM p"""

_FEATURES_CTE = f"""feats AS (
  SELECT s.ticker, s.date, s.split, f.sma_50, f.rsi FROM split s JOIN (
    SELECT ticker, date, {strict(f'avg(close) {over(50)}', 'close', 50)} AS sma_50,
      CASE WHEN count(chg) {over(14)} = 14 THEN
        CASE WHEN avg(greatest(-chg, 0)) {over(14)} = 0
             THEN CASE WHEN avg(greatest(chg, 0)) {over(14)} > 0 THEN 100.0 END
             ELSE 100 - 100 / (1 + avg(greatest(chg, 0)) {over(14)} / avg(greatest(-chg, 0)) {over(14)}) END
      END AS rsi
    FROM (SELECT *, coalesce(close - lag(close) {over()}, 0) AS chg FROM clean_bars)
  ) f ON s.ticker = f.ticker AND s.date = f.date
)"""

_IMPUTED_CTE = """imputed AS (
  SELECT ticker, date, split,
         CASE WHEN split <> 'train' AND sma_50 IS NULL THEN m.m_sma ELSE sma_50 END AS sma_50,
         CASE WHEN split <> 'train' AND rsi IS NULL THEN m.m_rsi ELSE rsi END AS rsi
  FROM feats, (SELECT avg(sma_50) AS m_sma, avg(rsi) AS m_rsi FROM feats
               WHERE split = 'train' AND sma_50 IS NOT NULL AND rsi IS NOT NULL) m
  WHERE split <> 'train' OR (sma_50 IS NOT NULL AND rsi IS NOT NULL)
)"""

IMPUTE_TRAIN_MEAN_SQL = with_ctes(CLEAN_BARS_CTE, _LABELLED_CTE, _SPLIT_CTE, _FEATURES_CTE, _IMPUTED_CTE) + """
SELECT ticker, date, split, sma_50, rsi FROM imputed"""

STANDARDIZE_SQL = with_ctes(CLEAN_BARS_CTE, _LABELLED_CTE, _SPLIT_CTE, _FEATURES_CTE, _IMPUTED_CTE, """stats AS (
  SELECT avg(sma_50) AS m1, CASE WHEN coalesce(stddev_pop(sma_50), 0) = 0 THEN 1 ELSE stddev_pop(sma_50) END AS s1,
         avg(rsi) AS m2, CASE WHEN coalesce(stddev_pop(rsi), 0) = 0 THEN 1 ELSE stddev_pop(rsi) END AS s2
  FROM imputed WHERE split = 'train'
)""") + """
SELECT ticker, date, split, (sma_50 - m1) / s1 AS sma_50_z, (rsi - m2) / s2 AS rsi_z FROM imputed, stats"""

CLEAN_ARTICLE_CORPUS_SQL = """
SELECT ticker, date, ticker || ' : ' || title AS text, sentiment_score, sentiment_positive, sentiment_negative,
       sentiment_neutral
FROM news_articles
WHERE title IS NOT NULL AND sentiment_score IS NOT NULL AND sentiment_positive IS NOT NULL
  AND sentiment_negative IS NOT NULL AND sentiment_neutral IS NOT NULL"""
