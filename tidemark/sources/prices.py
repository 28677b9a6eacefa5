"""Cleaning user price files into the daily bar table.

Raw user rows may repeat, be restated by a later load, or be unusable (no
date, ticker or close).  The clean table keeps one bar per ``(ticker, date)``:
the valid row loaded last.  Unusable rows go to a quarantine table with the
reason they were set aside.

The choice of the last load is an aggregation, not a window: Spark folds
duplicates inside each input partition before the shuffle, so a key repeated
across a large share of the input does not land whole on one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import is_nan, nan_to_null, require_columns

BAR_COLUMNS = ["date", "ticker", "open", "high", "low", "close", "volume"]

BAR_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

RAW_PRICE_COLUMNS = {
    "date": "date", "ticker": "string", "open": "double", "high": "double", "low": "double",
    "close": "double", "volume": "integer", "loaded_at": "timestamp",
}


@dataclass
class Cleaned:
    """A cleaned table and the rows set aside, each with a ``reason``."""

    clean: DataFrame
    quarantine: DataFrame


def price_row_problem() -> Column:
    """Why a raw price row is unusable, or NULL when it is usable."""
    return (
        F.when(F.col("date").isNull(), F.lit("null_date"))
        .when(F.col("ticker").isNull(), F.lit("null_ticker"))
        .when(F.col("close").isNull(), F.lit("null_close"))
        .when(is_nan("close"), F.lit("nan_close"))
    )


def valid_price_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with a date, a ticker and a real (non-NULL, non-NaN) close."""
    return raw.where(
        F.col("date").isNotNull() & F.col("ticker").isNotNull()
        & F.col("close").isNotNull() & ~F.isnan("close"))


def latest_load_per_key(valid: DataFrame) -> DataFrame:
    """One bar per ``(ticker, date)``: the row with the greatest ``loaded_at``.

    Rows tied on ``loaded_at`` are identical in valid input; comparing the
    whole struct still makes the pick deterministic if they are not.
    NaN in open, high or low becomes NULL.
    """
    picked = (
        valid.select(
            "ticker", "date",
            F.struct(
                F.col("loaded_at"), F.col("open").cast("double").alias("open"),
                F.col("high").cast("double").alias("high"), F.col("low").cast("double").alias("low"),
                F.col("close").cast("double").alias("close"), F.col("volume").cast("long").alias("volume"),
            ).alias("row"))
        .groupBy("ticker", "date")
        .agg(F.max("row").alias("row"))
    )
    return picked.select(
        F.col("date").cast("date").alias("date"), "ticker",
        nan_to_null("row.open").alias("open"), nan_to_null("row.high").alias("high"),
        nan_to_null("row.low").alias("low"), F.col("row.close").alias("close"),
        F.col("row.volume").alias("volume"),
    )


def clean_price_bars(raw: DataFrame) -> Cleaned:
    """Validate raw user price rows and reduce them to the clean bar table."""
    require_columns(raw, RAW_PRICE_COLUMNS, "price rows")
    quarantine = raw.withColumn("reason", price_row_problem()).where(F.col("reason").isNotNull())
    clean = latest_load_per_key(valid_price_rows(raw))
    return Cleaned(clean=clean, quarantine=quarantine)


def write_bar_table(bars: DataFrame, path: str) -> None:
    """Write the bar table partitioned by ticker, replacing the previous version at ``path``.

    Rows are first brought together by ticker, so each ticker folder is
    written by one task (a ticker's bars are bounded by the calendar) instead
    of every task writing a small file into every ticker folder.
    """
    bars.select(*BAR_COLUMNS).repartition("ticker").write.mode("overwrite").partitionBy("ticker").parquet(path)


def read_bar_table(spark: SparkSession, path: str, tickers: list[str] | None = None) -> DataFrame:
    """Read a bar table written by :func:`write_bar_table`, pruning to ``tickers`` if given.

    The schema is given explicitly so that ticker directory names are never
    reinterpreted as numbers.
    """
    df = spark.read.schema(BAR_SCHEMA).parquet(path)
    if tickers is not None:
        df = df.where(F.col("ticker").isin(list(tickers)))
    return df.select(*BAR_COLUMNS)


def ingest_user_prices(spark: SparkSession, raw: DataFrame, target: str, quarantine_target: str) -> DataFrame:
    """Clean raw price rows, write the quarantine and the bar table, and read the bars back."""
    result = clean_price_bars(raw)
    result.quarantine.write.mode("overwrite").parquet(quarantine_target)
    write_bar_table(result.clean, target)
    return read_bar_table(spark, target)
