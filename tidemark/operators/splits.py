"""Train/test splits by time, repeatable random holdouts, imputation and scaling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.positions import with_segment
from tidemark.operators.windows import by_key, whole


def _cut(n: Column, ratio: float) -> Column:
    return F.floor(n.cast("double") * F.lit(float(ratio)))


def time_split(rows: DataFrame, ratio: float = 0.8, per_ticker: bool = False, embargo: int = 0,
               key: str = "ticker", order: str = "date", name: str = "split") -> DataFrame:
    """Mark rows ``train``/``test`` by time: the first ``floor(n * ratio)`` rows train.

    Pooled, rows are ordered by ``(date, ticker)`` over the whole table and
    compared with the rows at the cuts, without moving any; per ticker, by date
    within each ticker.  The last
    ``embargo`` train rows become ``excluded`` so that training labels do not
    reach into the test period.
    """
    if not per_ticker:
        def cuts(n: int) -> list[int]:
            cut = math.floor(n * float(ratio))
            return [max(cut - embargo, 0), cut]

        placed = with_segment(rows, order, [key], cuts, name="_passed")
        label = F.when(F.col("_passed") == 0, "train").when(F.col("_passed") == 1, "excluded").otherwise("test")
        return placed.withColumn(name, label).drop("_passed")
    pos = F.row_number().over(by_key(key, order)) - 1
    n = F.count(F.lit(1)).over(whole(key, order))
    placed = rows.withColumn("_pos", pos).withColumn("_n", n)
    cut = _cut(F.col("_n"), ratio)
    label = (F.when(F.col("_pos") < cut - embargo, "train").when(F.col("_pos") < cut, "excluded")
             .otherwise("test"))
    return placed.withColumn(name, label).drop("_pos", "_n")


def time_split_three_way(rows: DataFrame, r: float = 0.85, v: float = 0.15, key: str = "ticker",
                         order: str = "date", name: str = "split") -> DataFrame:
    """Per ticker: positions below ``floor(n*r*(1-v))`` train, below ``floor(n*r)`` validation, rest test.

    The products are evaluated left to right in double precision.
    """
    pos = F.row_number().over(by_key(key, order)) - 1
    n = F.count(F.lit(1)).over(whole(key, order)).cast("double")
    train_cut = F.floor(n * F.lit(float(r)) * F.lit(1.0 - float(v)))
    val_cut = F.floor(n * F.lit(float(r)))
    label = F.when(pos < train_cut, "train").when(pos < val_cut, "validation").otherwise("test")
    return rows.withColumn(name, label)


def random_holdout(rows: DataFrame, fraction: float = 0.1, seed: int = 42, columns: Sequence[str] | None = None,
                   name: str = "split") -> DataFrame:
    """Mark about ``fraction`` of rows ``validation`` by a seeded hash of their content.

    The draw depends only on the seed and the row's values, so identical rows
    land together and reruns repeat the split without any shuffle.
    """
    cols = list(columns) if columns is not None else list(rows.columns)
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    u = F.col("_h").bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    return (rows.withColumn("_h", h).withColumn(name, F.when(u < fraction, "validation").otherwise("train"))
            .drop("_h"))


def column_means(train: DataFrame, features: Sequence[str]) -> dict[str, float | None]:
    """Training means of ``features`` (a one-row aggregate brought to the driver)."""
    row = train.agg(*[F.avg(c).alias(c) for c in features]).first()
    return {c: row[c] for c in features}


def has_all(features: Sequence[str]) -> Column:
    """Whether no feature is missing."""
    complete = F.lit(True)
    for c in features:
        complete = complete & F.col(c).isNotNull()
    return complete


def impute_train_mean(rows: DataFrame, features: Sequence[str], split: str = "split",
                      means: dict[str, float | None] | None = None) -> DataFrame:
    """Drop train rows missing a feature; fill test NULLs with the training mean.

    Means are over train rows having every feature; ``means`` gives them if they are known.
    """
    complete = has_all(features)
    is_train = F.col(split) == "train"
    means = means or column_means(rows.where(is_train & complete), features)
    kept = rows.where(~is_train | complete)
    return kept.select(*[
        F.when(~is_train & F.col(c).isNull(), F.lit(means[c])).otherwise(F.col(c)).cast("double").alias(c)
        if c in features else F.col(c) for c in rows.columns])


def scaling_stats(train: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Training mean and population deviation per feature; a zero deviation becomes 1."""
    row = train.agg(*[x for c in features for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]
                    ).first()
    out = {}
    for c in features:
        s = row[f"s_{c}"]
        out[c] = (row[f"m_{c}"], 1.0 if (s is None or s == 0) else s)
    return out


def standardize(rows: DataFrame, features: Sequence[str], split: str = "split", suffix: str = "_z",
                stats: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Z-score ``features`` with the train rows' mean and population deviation."""
    stats = stats or scaling_stats(rows.where(F.col(split) == "train"), features)
    return rows.select("*", *[((F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1])).alias(f"{c}{suffix}")
                              for c in features])
