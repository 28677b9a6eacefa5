"""Refresh laws: new-wins equals a full clean load for any cutoff; stored-wins never changes stored rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tests.frames import differences
from tidemark.operators import refresh
from tidemark.plans import ingest_jobs
from tidemark.plans.refresh_jobs import refresh_append, refresh_recompute, stage_stored_table
from tidemark.sources.prices import read_bar_table, write_bar_table


@pytest.mark.parametrize("cutoff", ["2024-08-01 00:00:00", "2024-11-15 12:00:00", "2030-01-01 00:00:00"])
def test_new_wins_equals_full_load(spark, data_dir, cutoff):
    root = f"{data_dir}/sf0.001"
    out = tempfile.mkdtemp(prefix="refresh-")
    result = refresh_append(spark, root, cutoff=cutoff, out_base=out)
    assert differences(result.bars, root, ingest_jobs.INGEST_USER_PRICES_SQL) is None


def test_stored_wins_keeps_stored_rows_and_version(spark, data_dir):
    root = f"{data_dir}/odd"
    out = tempfile.mkdtemp(prefix="refresh-")
    result = refresh_recompute(spark, root, cutoff="2024-10-01 00:00:00", out_base=out)
    stored = read_bar_table(spark, f"{out}/stored")
    before = stored.count()
    # Every stored row is in the refreshed table unchanged, and the stored version was not rewritten.
    assert stored.exceptAll(result.bars).count() == 0
    assert read_bar_table(spark, f"{out}/stored").count() == before
    assert result.bars_path.startswith(f"{out}/bars/version=")
    # Keys stay unique.
    assert result.bars.groupBy("ticker", "date").count().where("count > 1").count() == 0
    # Indicators were rebuilt only for tickers that took new bars.
    changed = {r.ticker for r in spark.read.parquet(result.changed_path).collect()}
    built = {r.ticker for r in spark.read.parquet(result.features_path).select("ticker").distinct().collect()}
    assert built == changed


def test_recomputed_indicators_equal_a_full_rebuild(spark, data_dir):
    from tidemark.plans.indicator_jobs import extended_indicators

    root = f"{data_dir}/sf0.001"
    out = tempfile.mkdtemp(prefix="refresh-")
    result = refresh_recompute(spark, root, cutoff="2024-11-01 00:00:00", out_base=out)
    rebuilt = spark.read.parquet(result.features_path)
    changed = spark.read.parquet(result.changed_path)
    full = extended_indicators(result.bars).join(changed, "ticker", "left_semi").select(*rebuilt.columns)
    assert rebuilt.count() == full.count() > 0
    assert rebuilt.exceptAll(full).count() == 0


def test_no_new_rows_leaves_the_stored_table(spark, data_dir):
    root = f"{data_dir}/odd"
    out = tempfile.mkdtemp(prefix="refresh-")
    result = refresh_recompute(spark, root, cutoff="2030-01-01 00:00:00", out_base=out)
    stored = read_bar_table(spark, f"{out}/stored")
    assert result.bars.count() == stored.count()
    assert result.bars.exceptAll(stored).count() == 0
    assert spark.read.parquet(result.changed_path).count() == 0


def bars(spark, rows):
    return spark.createDataFrame([(dt.date(2024, 1, day), t, 1.0, 1.0, 1.0, close, 5, dt.datetime(2024, 2, 1)) for t, day, close in rows],
                                 "date date, ticker string, open double, high double, low double, close double, volume bigint, loaded_at timestamp")


def test_refreshes_write_changed_tickers_only(spark, monkeypatch):
    """Made-up bars of three tickers; each refresh brings a new bar of one."""
    monkeypatch.setattr(refresh, "MOST_FOLDERS", 3)
    out = tempfile.mkdtemp(prefix="refresh-")
    want = {("A", 1): 1.0, ("B", 1): 2.0, ("007", 1): 3.0}
    write_bar_table(bars(spark, [(*key, close) for key, close in want.items()]), f"{out}/stored")
    path, again = f"{out}/stored", False
    for ticker, day, close, written in (("A", 2, 4.0, {"A"}), ("007", 1, 5.0, {"007"}), ("NEW", 1, 6.0, {"A", "B", "007", "NEW"}),
                                        ("B", 3, 7.0, {"B"})):
        result = refresh.refresh_bar_table(spark, path, bars(spark, [(ticker, day, close)]), f"{out}/bars", "new_wins", refreshed_before=again)
        want[ticker, day] = close
        assert {(r["ticker"], r["date"].day): r["close"] for r in result.bars.collect()} == want
        assert result.bars.count() == len(want)
        assert {name.partition("=")[2] for name in os.listdir(result.bars_path) if name.startswith("ticker=")} == written
        path, again = result.folders_path, True


def test_a_refresh_makes_no_folder_per_ticker_for_what_is_read_whole(spark):
    """Made-up bars of two tickers that look like numbers; their derived rows keep the tickers as text."""
    out = tempfile.mkdtemp(prefix="refresh-")
    stage_stored_table(bars(spark, [("007", 1, 1.0), ("008", 1, 2.0)]), "2024-03-01 00:00:00", f"{out}/stored")
    result = refresh.refresh_bar_table(spark, f"{out}/stored", bars(spark, [("007", 2, 3.0)]), f"{out}/bars",
                                       rebuild=lambda new: new.select("ticker", "date", "close"))
    assert not [name for path in (f"{out}/stored", result.features_path) for name in os.listdir(path) if name.startswith("ticker=")]
    assert {(r["ticker"], r["close"]) for r in spark.read.parquet(result.features_path).collect()} == {("007", 1.0), ("007", 3.0)}
