"""Merging newly loaded price rows into a stored bar table.

Two policies exist.  *Stored wins* only extends each ticker past its
greatest stored date: a restated bar for a day already stored is ignored, so
stored history never changes and only the tail of each ticker needs new
indicators.  *New wins* takes every newly loaded row, late corrections
included, so that the refreshed table equals a clean load of all rows ever
seen.

Both are a few joins on ``ticker`` and ``(ticker, date)``.  The new rows are
usually a small slice of the table; adaptive execution broadcasts them at run
time when their measured size allows and otherwise shuffles both sides on the
join key, so no side is broadcast on a guess.

A refresh never overwrites the table it read: each run writes a new version
folder, with the bars of the tickers that took new ones and a small table that
names the folder of every ticker's current bars.  Unchanged tickers stay where
they are.  Once the bars are spread over ``MOST_FOLDERS`` folders, the next refresh
writes them all anew.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.prices import BAR_COLUMNS, BAR_SCHEMA, latest_load_per_key, read_bar_table, valid_price_rows, \
    write_bar_table

POLICIES = ("stored_wins", "new_wins")
#: Folders over which the current bars may be spread before a refresh brings them together.
MOST_FOLDERS = 20


def cutoff_literal(cutoff: str | dt.datetime) -> Column:
    """A timestamp literal; strings without a zone are read as UTC."""
    if isinstance(cutoff, dt.datetime):
        if cutoff.tzinfo is None:
            cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
        return F.lit(cutoff).cast("timestamp")
    text = cutoff.strip()
    if not (text.endswith("Z") or "+" in text[10:] or "-" in text[10:]):
        text += "+00:00"
    return F.lit(text).cast("timestamp")


def loaded_until(raw: DataFrame, cutoff: str | dt.datetime) -> DataFrame:
    """Raw rows loaded at or before ``cutoff``."""
    return raw.where(F.col("loaded_at") <= cutoff_literal(cutoff))


def loaded_after(raw: DataFrame, cutoff: str | dt.datetime) -> DataFrame:
    """Raw rows loaded after ``cutoff``."""
    return raw.where(F.col("loaded_at") > cutoff_literal(cutoff))


def new_bars(new_raw: DataFrame) -> DataFrame:
    """Valid newly loaded rows reduced to one bar per key, the latest load winning."""
    return latest_load_per_key(valid_price_rows(new_raw))


def bars_after_stored(stored: DataFrame, new_raw: DataFrame) -> DataFrame:
    """New bars dated after their ticker's greatest stored date (all of them for a new ticker).

    The stored side is reduced to one row per ticker before the join.
    """
    latest = stored.groupBy("ticker").agg(F.max("date").alias("_stored_until"))
    return (new_bars(new_raw).join(latest, "ticker", "left")
            .where(F.col("_stored_until").isNull() | (F.col("date") > F.col("_stored_until")))
            .select(*BAR_COLUMNS))


def with_bars(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """The fresh bars, plus the stored bars whose key has no fresh bar."""
    kept = stored.join(fresh.select("ticker", "date"), ["ticker", "date"], "left_anti")
    return kept.select(*BAR_COLUMNS).unionByName(fresh.select(*BAR_COLUMNS))


def applied_bars(stored: DataFrame, new_raw: DataFrame, policy: str) -> DataFrame:
    """The new bars a refresh takes under ``policy``."""
    if policy == "stored_wins":
        return bars_after_stored(stored, new_raw)
    return new_bars(new_raw).select(*BAR_COLUMNS)


def only_tickers(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ticker appears in ``tickers`` (a semi-join, no columns added)."""
    return df.join(tickers, "ticker", "left_semi")


def new_version_path(base: str) -> str:
    """A fresh version folder under ``base``; names sort by creation time."""
    return f"{base.rstrip('/')}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def read_current_bars(spark: SparkSession, folders_path: str, opened: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """The bars of a version, each ticker from the folder that the table at ``folders_path`` names for it.

    ``opened`` has tables that were read before by their folder, so that their files are not listed again.
    """
    held, opened = spark.read.parquet(folders_path), opened or {}
    parts = [only_tickers(opened[folder] if folder in opened else read_bar_table(spark, folder), held.where(F.col("folder") == folder))
             for folder in folder_names(held)]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], BAR_SCHEMA)).select(*BAR_COLUMNS)


def folder_names(held: DataFrame) -> list[str]:
    """The folders in use, at most ``MOST_FOLDERS`` and one."""
    return sorted(row["folder"] for row in held.select("folder").distinct().collect())


@dataclass
class Refreshed:
    """Where a refresh wrote its outputs, and the refreshed bar table read back.

    ``bars_path`` holds the bars of changed tickers only; ``folders_path`` names
    the folder of every ticker's bars and is what the next refresh starts from.
    """

    bars_path: str
    folders_path: str
    features_path: str
    changed_path: str
    bars: DataFrame


def refresh_bar_table(spark: SparkSession, stored_path: str, new_raw: DataFrame, out_base: str,
                      policy: str = "stored_wins", rebuild=None, refreshed_before: bool = False) -> Refreshed:
    """Merge ``new_raw`` into a stored bar table and write a new version.

    ``stored_path`` is a bar table or, with ``refreshed_before``, the
    ``folders_path`` of an earlier refresh.  ``rebuild`` maps the merged bars of
    the changed tickers to their derived table (indicators, features); it is
    written beside the new bars, as one table without a folder for each ticker.
    The stored version is only read.
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}, not {policy!r}")
    if refreshed_before:
        stored, held = read_current_bars(spark, stored_path), spark.read.parquet(stored_path)
    else:
        stored = read_bar_table(spark, stored_path)
        held = stored.select("ticker").distinct().withColumn("folder", F.lit(stored_path))
    version = new_version_path(out_base)
    bars_path, features_path, changed_path = f"{version}/bars", f"{version}/features", f"{version}/changed"
    fresh_path, folders_path = f"{version}/fresh", f"{version}/folders"
    applied_bars(stored, new_raw, policy).write.parquet(fresh_path)
    fresh = spark.read.parquet(fresh_path)
    # The tickers that took new bars: the only ones whose derived rows can change.
    fresh.select("ticker").distinct().write.parquet(changed_path)
    changed = spark.read.parquet(changed_path)
    written = changed
    if refreshed_before and len(folder_names(held)) >= MOST_FOLDERS:
        written = changed.union(held.select("ticker")).distinct()
    write_bar_table(with_bars(only_tickers(stored, written), fresh), bars_path)
    (held.join(written, "ticker", "left_anti").select("ticker", "folder")
     .union(written.select("ticker", F.lit(bars_path))).write.parquet(folders_path))
    bars = read_bar_table(spark, bars_path)
    if rebuild is not None:
        rebuild(only_tickers(bars, changed)).write.parquet(features_path)
    return Refreshed(bars_path=bars_path, folders_path=folders_path, features_path=features_path,
                     changed_path=changed_path,
                     bars=read_current_bars(spark, folders_path, {bars_path: bars} | ({} if refreshed_before else {stored_path: stored})))
