"""Streams fed in waves, with restarts between them and a replayed batch, end at the batch result."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests.frames import differences
from tidemark.plans.stream_jobs import STREAM_NEWS_DAILY_SQL, STREAM_PRICE_INGEST_SQL, stream_news_daily, \
    stream_price_ingest
from tidemark.sources.prices import price_row_problem
from tidemark.streaming.news import DailyNewsLayout, read_daily_news, start_news_daily
from tidemark.streaming.news import latest_snapshot as news_snapshot
from tidemark.streaming.prices import BarTableLayout, latest_snapshot, read_bar_table, start_price_ingest
from tidemark.sources.tables import read_table


def _land_in_waves(spark, df, landing, waves=3, files=3):
    """Write ``df`` in shuffled order as ``waves`` groups of files; yield after each group lands."""
    tagged = df.withColumn("_wave", F.abs(F.hash(F.rand(7))) % waves)
    for w in range(waves):
        (tagged.where(F.col("_wave") == w).drop("_wave").orderBy(F.rand(w)).repartition(files)
         .write.parquet(f"{landing}/wave={w}"))
        yield w


def _forget_last_commit(checkpoint):
    """Remove the last commit marker so that the next start replays that batch."""
    commits = sorted(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    checksum = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(checksum):
        os.remove(checksum)


def test_price_stream_with_restarts_and_replay(spark, data_dir):
    root = f"{data_dir}/odd"
    raw = read_table(spark, root, "price_bars")
    work = tempfile.mkdtemp(prefix="bar-stream-")
    landing, table = f"{work}/landing", f"{work}/table"
    for _ in _land_in_waves(spark, raw, landing):
        result = stream_price_ingest(spark, f"{landing}/*", table, max_files_per_trigger=1)
    _forget_last_commit(f"{table}/_checkpoint")
    result = stream_price_ingest(spark, f"{landing}/*", table, max_files_per_trigger=1)
    assert differences(result, root, STREAM_PRICE_INGEST_SQL) is None
    quarantined = spark.read.parquet(f"{table}/quarantine").count()
    assert quarantined == raw.where(price_row_problem().isNotNull()).count()


def test_price_stream_compacts_without_changing_the_table(spark, data_dir):
    root = f"{data_dir}/odd"
    raw = read_table(spark, root, "price_bars")
    work = tempfile.mkdtemp(prefix="bar-stream-")
    landing, table = f"{work}/landing", f"{work}/table"
    for _ in _land_in_waves(spark, raw, landing, waves=2, files=4):
        pass
    layout = BarTableLayout(table)
    start_price_ingest(spark, f"{landing}/*", layout, max_files_per_trigger=1, compact_every=3).awaitTermination()
    assert latest_snapshot(spark, layout) == 5
    assert differences(read_bar_table(spark, layout), root, STREAM_PRICE_INGEST_SQL) is None


def test_news_stream_with_restarts_and_replay(spark, data_dir):
    root = f"{data_dir}/odd"
    articles = read_table(spark, root, "news_articles")
    work = tempfile.mkdtemp(prefix="news-stream-")
    landing, table = f"{work}/landing", f"{work}/table"
    for _ in _land_in_waves(spark, articles, landing):
        result = stream_news_daily(spark, f"{landing}/*", table, max_files_per_trigger=2)
    _forget_last_commit(f"{table}/_checkpoint")
    result = stream_news_daily(spark, f"{landing}/*", table, max_files_per_trigger=2)
    assert differences(result, root, STREAM_NEWS_DAILY_SQL) is None


def test_news_stream_compacts_without_changing_the_table(spark, data_dir):
    root = f"{data_dir}/odd"
    articles = read_table(spark, root, "news_articles")
    work = tempfile.mkdtemp(prefix="news-stream-")
    landing, table = f"{work}/landing", f"{work}/table"
    for _ in _land_in_waves(spark, articles, landing, waves=2, files=4):
        pass
    layout = DailyNewsLayout(table)
    start_news_daily(spark, f"{landing}/*", layout, max_files_per_trigger=1, compact_every=3).awaitTermination()
    assert news_snapshot(spark, layout) == 5
    assert differences(read_daily_news(spark, layout), root, STREAM_NEWS_DAILY_SQL) is None
