"""Publishing the modeling table as per-ticker datasets, with its stage tables.

Three stages are written under one output folder, each overwriting its
earlier version: ``raw`` (clean bars and daily sentiment rows), ``interim``
(bars with their standard indicators, sentiment rows with their features) and
``processed`` (the 52-column modeling table, partitioned by ticker so that
reading one ticker touches only its folder).  The listing of published
tickers is computed from the written table, not from the plan that wrote it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.operators.sentiment import daily_news_sentiment, sentiment_features
from tidemark.plans.indicator_jobs import technical_indicators
from tidemark.plans.ingest_jobs import CLEAN_BARS_CTE, clean_bars, clean_sentiment
from tidemark.plans.modeling import build_modeling_table, daily_sentiment_rows, modeling_table
from tidemark.plans.sqltext import with_ctes
from tidemark.session import work_path
from tidemark.sources.csv_files import read_csv, write_csv
from tidemark.sources.tables import read_table

LISTING_COLUMNS = ["ticker", "rows", "first_date", "last_date", "columns"]


def write_stage_tables(bars: DataFrame, sentiment: DataFrame | None, out: str) -> str:
    """Write raw, interim and processed tables under ``out`` and return the processed path."""
    bars.write.mode("overwrite").parquet(f"{out}/raw/bars")
    technical_indicators(bars).write.mode("overwrite").parquet(f"{out}/interim/indicators")
    if sentiment is not None:
        sentiment.write.mode("overwrite").parquet(f"{out}/raw/sentiment")
        sentiment_features(sentiment).write.mode("overwrite").parquet(f"{out}/interim/sentiment_features")
    table = build_modeling_table(bars, sentiment)
    processed = f"{out}/processed"
    # One task per ticker folder: rows of a ticker are brought together before the partitioned write.
    table.repartition("ticker").write.mode("overwrite").partitionBy("ticker").parquet(processed)
    return processed


def stage_csv_tables(spark: SparkSession, root: str) -> dict[tuple[str, str], DataFrame]:
    """The tables exported for other tools, by stage and name."""
    bars, articles = clean_bars(spark, root), read_table(spark, root, "news_articles")
    return {
        ("raw", "prices"): bars,
        ("raw", "articles"): articles,
        ("interim", "prices_with_technicals"): technical_indicators(bars),
        ("interim", "sentiment_with_features"): sentiment_features(daily_news_sentiment(articles)),
        ("processed", "modeling_dataset"): modeling_table(spark, root),
    }


def export_stage_csv(tables: dict[tuple[str, str], DataFrame], out: str) -> DataFrame:
    """Write each table as CSV files under ``out`` and count rows and columns as read back.

    ``out`` is a new folder for each export, so readers of an earlier one are
    not disturbed.
    """
    counts = None
    for (stage, name), table in tables.items():
        path = f"{out}/{stage}/{name}"
        write_csv(table, path)
        back = read_csv(table.sparkSession, path, table.schema)
        count = back.agg(F.count("*").alias("rows")).select(
            F.lit(stage).alias("stage"), F.lit(name).alias("table_name"), "rows", F.lit(len(back.columns)).alias("columns"))
        counts = count if counts is None else counts.unionByName(count)
    return counts


def export_stage_csv_job(spark: SparkSession, root: str) -> DataFrame:
    return export_stage_csv(stage_csv_tables(spark, root), work_path(spark, "stage-csv"))


def read_processed(spark: SparkSession, processed: str) -> DataFrame:
    """The published table.  Tickers stay text, also if all of them look like numbers."""
    found = spark.read.parquet(processed).schema
    text = StructType([StructField("ticker", StringType()) if f.name == "ticker" else f for f in found])
    return spark.read.schema(text).parquet(processed)


def read_ticker_dataset(spark: SparkSession, processed: str, ticker: str | None = None) -> DataFrame:
    """The published table, or one ticker's rows (a partition-pruned read)."""
    df = read_processed(spark, processed)
    return df if ticker is None else df.where(F.col("ticker") == F.lit(ticker))


def published_listing(spark: SparkSession, processed: str) -> DataFrame:
    """One row per published ticker: bar count, first and last date, and the table's column count."""
    df = read_processed(spark, processed)
    return df.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
    ).select(F.col("ticker").cast("string"), "rows", "first_date", "last_date",
             F.lit(len(df.columns)).cast("int").alias("columns"))


def publish_ticker_datasets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or work_path(spark, "ticker-datasets")
    sentiment = daily_sentiment_rows(read_table(spark, root, "news_articles"), clean_sentiment(spark, root))
    processed = write_stage_tables(clean_bars(spark, root), sentiment, out)
    return published_listing(spark, processed)


def publish_ticker_datasets_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_ticker_datasets(spark, root)


PUBLISH_TICKER_DATASETS_SQL = with_ctes(CLEAN_BARS_CTE) + """
SELECT ticker, count(*) AS rows, min(date) AS first_date, max(date) AS last_date, CAST(52 AS INTEGER) AS columns
FROM clean_bars GROUP BY ticker"""
