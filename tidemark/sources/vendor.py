"""Vendor price exports with zoned timestamp text, normalised to daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import require_columns


def normalize_vendor_bars(raw: DataFrame) -> DataFrame:
    """Standard daily bars from vendor exports.

    The bar date is the calendar date written in the first ten characters of
    ``ts`` (wall clock kept, zone ignored); ``symbol`` becomes ``ticker``;
    adjusted close, dividends and splits are dropped.  A ``(ticker, date)``
    with several rows keeps the greatest close, then the greatest volume.
    """
    require_columns(raw, {"symbol": "string", "ts": "string", "close": "double"}, "vendor exports")
    dated = raw.select(
        F.col("symbol").alias("ticker"),
        F.expr("try_to_date(substring(ts, 1, 10), 'yyyy-MM-dd')").alias("date"),
        F.struct(F.col("close").cast("double").alias("close"), F.col("volume").cast("long").alias("volume"),
                 F.col("open").cast("double").alias("open"), F.col("high").cast("double").alias("high"),
                 F.col("low").cast("double").alias("low")).alias("bar"))
    picked = dated.groupBy("ticker", "date").agg(F.max("bar").alias("bar"))
    return picked.select("date", "ticker", "bar.open", "bar.high", "bar.low", "bar.close", "bar.volume")
