"""Loading user CSV files whose columns may come in any order.

Spark maps the columns of a multi-file CSV read by position, so two files
with the same columns in a different order would silently swap values.  The
loader therefore reads only the first line of each file, groups the files by
header, reads each group with its own column order and unions the groups by
name (columns a group lacks become NULL).  Every row keeps its file and its
position in the scan, which give the "later file, later row wins" precedence
used to keep one row per key; that choice is an aggregation, so a key
repeated across many files is folded before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import SchemaError

PRICE_FILE_COLUMNS = {"date": T.DateType(), "ticker": T.StringType(), "open": T.DoubleType(),
                      "high": T.DoubleType(), "low": T.DoubleType(), "close": T.DoubleType(),
                      "volume": T.LongType()}
SENTIMENT_FILE_COLUMNS = {"date": T.DateType(), "ticker": T.StringType(), "sentiment_score": T.DoubleType(),
                          "news_count": T.LongType()}


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def matching_files(spark: SparkSession, pattern: str) -> list[str]:
    """Files matching a glob pattern, sorted by path (the listing is metadata only)."""
    hpath, fs = _hadoop_fs(spark, pattern)
    statuses = fs.globStatus(hpath) or []
    return sorted(str(s.getPath().toString()) for s in statuses if s.isFile())


def header_of(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The lower-cased, trimmed column names in a CSV file's first line (spaces become ``_``)."""
    hpath, fs = _hadoop_fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine() or ""
    finally:
        stream.close()
    return tuple(c.strip().strip('"').strip().lower().replace(" ", "_") for c in line.lstrip("﻿").split(","))


def read_user_files(spark: SparkSession, pattern: str, types: Mapping[str, T.DataType],
                    required: Sequence[str], defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Union of every CSV file matching ``pattern``, aligned by column name.

    ``types`` gives the type of known columns (others are read as strings and
    kept).  Each file must hold every ``required`` column; ``defaults`` fills
    a known column a file lacks.  Adds ``source_file`` and ``_order``, the
    row's precedence (file path, then position in the scan).  No matching
    file is an error.
    """
    files = matching_files(spark, pattern)
    if not files:
        raise FileNotFoundError(f"no files match {pattern}")
    layouts: dict[tuple[str, ...], list[str]] = {}
    for f in files:
        layouts.setdefault(header_of(spark, f), []).append(f)
    defaults = dict(defaults or {})
    parts = []
    for header, group in layouts.items():
        missing = [c for c in required if c not in header]
        if missing:
            raise SchemaError(f"{group[0]}: missing required columns {missing}")
        schema = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in header])
        df = (spark.read.option("header", True).option("mode", "PERMISSIVE").schema(schema).csv(group)
              .select("*", F.col("_metadata.file_path").alias("source_file"),
                      F.struct(F.col("_metadata.file_path").alias("file"),
                               F.col("_metadata.file_block_start").alias("block"),
                               F.monotonically_increasing_id().alias("row")).alias("_order")))
        for c, value in defaults.items():
            if c not in header:
                df = df.withColumn(c, F.lit(value).cast(types.get(c, T.StringType())))
        parts.append(df)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def keep_last_per_key(rows: DataFrame, keys: Sequence[str] = ("ticker", "date")) -> DataFrame:
    """One row per key: the one with the greatest ``_order`` (later file, later row)."""
    values = [c for c in rows.columns if c not in set(keys) and c != "_order"]
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_order")).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def load_user_prices(spark: SparkSession, pattern: str) -> DataFrame:
    """User price files: the seven bar columns required in each; the last row per ``(ticker, date)`` kept."""
    rows = read_user_files(spark, pattern, PRICE_FILE_COLUMNS, list(PRICE_FILE_COLUMNS))
    return keep_last_per_key(rows.where(F.col("date").isNotNull() & F.col("ticker").isNotNull()))


def load_user_sentiment(spark: SparkSession, pattern: str) -> DataFrame:
    """User sentiment files: date, ticker, score required; a file without ``news_count`` counts 1 per row."""
    rows = read_user_files(spark, pattern, SENTIMENT_FILE_COLUMNS, ["date", "ticker", "sentiment_score"],
                           defaults={"news_count": 1})
    return keep_last_per_key(rows.where(F.col("date").isNotNull() & F.col("ticker").isNotNull()))


def load_custom_features(spark: SparkSession, pattern: str) -> DataFrame | None:
    """User feature files keyed by date and ticker, other columns kept as text; None when no file matches."""
    if not matching_files(spark, pattern):
        return None
    rows = read_user_files(spark, pattern, {"date": T.DateType(), "ticker": T.StringType()}, ["date", "ticker"])
    return keep_last_per_key(rows.where(F.col("date").isNotNull() & F.col("ticker").isNotNull()))


def scan_table(df: DataFrame, tickers: Sequence[str] | None = None, start=None, end=None) -> DataFrame:
    """Rows of the given tickers within ``[start, end]`` (either bound optional)."""
    if tickers is not None:
        df = df.where(F.col("ticker").isin(list(tickers)))
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(end).cast("date"))
    return df
