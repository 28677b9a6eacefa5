"""Each ticker's most closely moving peers.

Tickers are dealt into blocks, and every two blocks meet in one task, which
correlates all their tickers as matrix products and keeps the best peers of
each.  So the pairs never leave the task that makes them, and a task holds two
blocks of histories, however many tickers there are.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.windows import by_key, growth

#: Tickers of a block, on average.
BLOCK_TICKERS = 512
PEERS_SCHEMA = "ticker string, peer string, correlation double, shared_days bigint"


def correlations(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of each row of ``x`` with each row of ``y`` over the columns where neither is NaN, and the number of these.

    It is NaN where a row is constant over them.
    """
    def parts(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        there = ~np.isnan(rows)
        mean = np.where(there, rows, 0.0).sum(axis=1, keepdims=True) / np.maximum(there.sum(axis=1, keepdims=True), 1)
        return np.where(there, rows - mean, 0.0), there.astype(float)

    (a, in_a), (b, in_b) = parts(x), parts(y)
    n, sum_a, sum_b = in_a @ in_b.T, a @ in_b.T, in_a @ b.T
    squares_a, squares_b = n * (a * a @ in_b.T), n * (in_a @ (b * b).T)
    spread_a, spread_b = squares_a - sum_a ** 2, squares_b - sum_b ** 2
    varies = (spread_a > 1e-12 * squares_a) & (spread_b > 1e-12 * squares_b)
    together = n * (a @ b.T) - sum_a * sum_b
    found = np.divide(together, np.sqrt(np.where(varies, spread_a * spread_b, 1.0)), out=np.full(n.shape, np.nan), where=varies)
    return np.clip(found, -1.0, 1.0), n


def _best_peers(k: int, min_days: int):
    def best(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ticker", ignore_index=True)
        days = np.unique(np.concatenate(rows["days"].to_list()))
        returns = np.full((len(rows), len(days)), np.nan)
        for i, (on, values) in enumerate(zip(rows["days"], rows["returns"])):
            returns[i, np.searchsorted(days, on)] = values
        names, block = rows["ticker"].to_numpy(), rows["block"].to_numpy()
        left, right = np.flatnonzero(block == rows["low"][0]), np.flatnonzero(block == rows["high"][0])
        found, shared = correlations(returns[left], returns[right])
        found[shared < min_days] = np.nan
        sides = [(left, right, found, shared)]
        if rows["low"][0] == rows["high"][0]:
            np.fill_diagonal(found, np.nan)
        else:
            sides.append((right, left, found.T, shared.T))
        kept = []
        for of, peers, value, n in sides:
            order = np.argsort(-value, axis=1, kind="stable")[:, :k]  # names are in order, so ties are too; NaN comes last
            i = np.repeat(np.arange(len(of)), order.shape[1])
            j = order.ravel()
            kept.append(pd.DataFrame({"ticker": names[of[i]], "peer": names[peers[j]], "correlation": value[i, j], "shared_days": n[i, j].astype(np.int64)}))
        return pd.concat(kept).dropna(subset=["correlation"])
    return best


def correlated_peers(bars: DataFrame, k: int = 5, min_days: int = 60, block_tickers: int = BLOCK_TICKERS) -> DataFrame:
    """The ``k`` peers whose daily returns correlate most with each ticker's, over at least ``min_days`` shared dates."""
    change = growth(F.col("close"), F.lag("close").over(by_key()))
    returns = bars.select("ticker", F.unix_date("date").alias("day"), change.alias("r")).where(F.col("r").isNotNull() & ~F.isnan("r"))
    histories = returns.groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct("day", "r"))).alias("h")).select(
        "ticker", F.col("h.day").alias("days"), F.col("h.r").alias("returns"))
    blocks = max(1, math.ceil(bars.select("ticker").distinct().count() / block_tickers))
    dealt = histories.withColumn("block", F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    best = met.groupBy("low", "high").applyInPandas(_best_peers(k, min_days), PEERS_SCHEMA)
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.col("correlation").desc(), "peer"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("ticker", "rank", "peer", "correlation", "shared_days")
