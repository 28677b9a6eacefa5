"""Forward-looking labels and sequence windows.

Horizons count bar rows: ``5d`` is 5 rows ahead and ``1m`` 21 rows ahead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.windows import by_key, growth, trailing, whole

HORIZONS = {"5d": 5, "1m": 21}


def forward_return_column(h: int, price: str = "close", key: str = "ticker", order: str = "date") -> Column:
    """``close h rows later / close - 1``; NULL without such a row or with a zero close."""
    return growth(F.lead(price, h).over(by_key(key, order)), F.col(price))


def forward_target(bars: DataFrame, h: int = 5, target_type: str = "binary", unknown: str = "zero",
                   price: str = "close", key: str = "ticker", order: str = "date") -> DataFrame:
    """Append ``forward_return`` and ``target`` (double).

    ``binary``: 1 when the forward return is positive, else 0; where it is
    unknown, 0 with ``unknown="zero"`` and NULL with ``unknown="null"``.
    ``return``: the forward return itself (NULL where unknown).
    """
    if target_type not in ("binary", "return"):
        raise ValueError(f"target_type must be 'binary' or 'return', not {target_type!r}")
    if unknown not in ("zero", "null"):
        raise ValueError(f"unknown must be 'zero' or 'null', not {unknown!r}")
    with_return = bars.withColumn("forward_return", forward_return_column(h, price, key, order))
    fr = F.col("forward_return")
    if target_type == "return":
        target = fr
    elif unknown == "zero":
        target = F.when(fr > 0, 1.0).otherwise(0.0)
    else:
        target = F.when(fr.isNotNull(), F.when(fr > 0, 1.0).otherwise(0.0))
    return with_return.withColumn("target", target.cast("double"))


def multi_horizon_targets(bars: DataFrame, horizons: Mapping[str, int] = HORIZONS, target_type: str = "return",
                          price: str = "close", key: str = "ticker", order: str = "date",
                          prefix: str = "target") -> DataFrame:
    """``<prefix>_<name>`` per horizon: ``f / close - 1`` (``return``) or ``f - close`` (``price_change``)."""
    if target_type not in ("return", "price_change"):
        raise ValueError(f"target_type must be 'return' or 'price_change', not {target_type!r}")
    w = by_key(key, order)
    cols = []
    for name, h in horizons.items():
        ahead = F.lead(price, h).over(w)
        value = growth(ahead, F.col(price)) if target_type == "return" else ahead - F.col(price)
        cols.append(value.alias(f"{prefix}_{name}"))
    return bars.select("*", *cols)


def direction_labels(bars: DataFrame, horizons: Mapping[str, int] = HORIZONS, key: str = "ticker",
                     order: str = "date") -> DataFrame:
    """``return_<h>`` forward returns and ``target_<h>`` = 1 when positive, else 0 (also when unknown)."""
    out = multi_horizon_targets(bars, horizons, "return", key=key, order=order, prefix="return")
    return out.select("*", *[F.when(F.col(f"return_{n}") > 0, 1).otherwise(0).cast("int").alias(f"target_{n}")
                             for n in horizons])


DOWNTURN_THRESHOLDS = {"5d": -0.02, "1m": -0.05}


def downturn_labels(bars: DataFrame, horizons: Mapping[str, int] = HORIZONS,
                    thresholds: Mapping[str, float] = DOWNTURN_THRESHOLDS, key: str = "ticker",
                    order: str = "date") -> DataFrame:
    """``drop_<h>`` = 1 when the forward return is below the horizon's threshold, else 0."""
    out = multi_horizon_targets(bars, horizons, "return", key=key, order=order, prefix="return")
    return out.select("*", *[F.when(F.col(f"return_{n}") < thresholds[n], 1).otherwise(0).cast("int")
                             .alias(f"drop_{n}") for n in horizons])


def sequence_windows(rows: DataFrame, feature_cols: Sequence[str], target_cols: Sequence[str], length: int = 20,
                     drop_last: bool = True, key: str = "ticker", order: str = "date") -> DataFrame:
    """Fixed-length windows of complete feature rows, labelled with the last row's targets.

    Rows missing any feature or target are dropped first; the rest are
    numbered ``1..N`` per ticker.  A window ends at each position ``e`` from
    ``length`` to ``N`` (``N - 1`` with ``drop_last``).  ``features`` holds the
    rows ``e - length + 1 .. e`` in date order, each an array of the feature
    values as doubles.
    """
    needed = list(feature_cols) + list(target_cols)
    complete = rows.na.drop(subset=needed)
    w = by_key(key, order)
    frame = trailing(length, key, order)
    vec = F.array(*[F.col(c).cast("double") for c in feature_cols])
    numbered = complete.select(
        key, order, *[F.col(c).cast("double").alias(c) for c in target_cols],
        F.row_number().over(w).alias("_pos"),
        F.count(F.lit(1)).over(whole(key, order)).alias("_n"),
        F.collect_list(vec).over(frame).alias("features"),
    )
    last = F.col("_n") - (1 if drop_last else 0)
    kept = numbered.where((F.col("_pos") >= length) & (F.col("_pos") <= last))
    return kept.select(key, F.col(order).alias(f"end_{order}"), "features", *target_cols)
