"""Technical indicators over the bar panel.

Each function takes a DataFrame with ``ticker``, ``date`` and price columns
and returns it with indicator columns appended, computed per ticker in date
order with built-in window functions (JVM side, no Python).  Exponential
averages are recurrences and live in :mod:`tidemark.operators.ewm`.

Warm-up follows two conventions: *partial* frames emit from the first row
(like ``min_periods=1``), *strict* frames stay NULL until all ``n`` rows
exist with a value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.windows import by_key, full_frame, growth, safe_ratio, trailing

SMA_PERIODS = (5, 10, 20, 50)
MA_RATIO_PERIODS = (5, 10, 20, 50, 200)
MOMENTUM_PERIODS = (5, 10, 20)
RETURN_VOLATILITY_PERIODS = (10, 20, 30)


def _mean(source: str, n: int, strict: bool, key: str, order: str) -> Column:
    frame = trailing(n, key, order)
    value = F.avg(F.col(source)).over(frame)
    return full_frame(value, source, n, frame) if strict else value


def sma_columns(periods: Iterable[int] = SMA_PERIODS, strict: bool = False, price: str = "close",
                prefix: str = "sma", key: str = "ticker", order: str = "date") -> list[Column]:
    """``<prefix>_n`` = mean of the non-NULL prices among the current and ``n - 1`` previous rows."""
    return [_mean(price, n, strict, key, order).alias(f"{prefix}_{n}") for n in periods]


def sma(bars: DataFrame, periods: Iterable[int] = SMA_PERIODS, strict: bool = False, price: str = "close",
        key: str = "ticker", order: str = "date") -> DataFrame:
    return bars.select("*", *sma_columns(periods, strict, price, "sma", key, order))


def daily_return_column(price: str = "close", key: str = "ticker", order: str = "date") -> Column:
    """``close / previous close - 1``; NULL on the first bar or with a zero previous close."""
    return growth(F.col(price), F.lag(price, 1).over(by_key(key, order)))


def rsi_column(period: int = 14, variant: str = "library", price: str = "close",
               key: str = "ticker", order: str = "date") -> Column:
    """Relative strength index from simple trailing means of gains and losses.

    ``variant="library"`` counts a change involving a missing close as 0, so
    the first value is on row ``period``; ``variant="notebook"`` leaves such
    changes out and needs ``period`` real changes (first value on row
    ``period + 1``).  With no losses the index is 100 when there are gains,
    else NULL.
    """
    if variant not in ("library", "notebook"):
        raise ValueError(f"unknown RSI variant {variant!r}")
    change = F.col(price) - F.lag(price, 1).over(by_key(key, order))
    if variant == "library":
        change = F.coalesce(change, F.lit(0.0))
    gain = F.when(change.isNotNull(), F.greatest(change, F.lit(0.0)))
    loss = F.when(change.isNotNull(), F.greatest(-change, F.lit(0.0)))
    frame = trailing(period, key, order)
    g = F.avg(gain).over(frame)
    l_ = F.avg(loss).over(frame)
    full = F.count(gain).over(frame) == period
    value = F.when(l_ == 0, F.when(g > 0, F.lit(100.0))).otherwise(
        F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / l_))
    return F.when(full, value)


def rsi(bars: DataFrame, period: int = 14, variant: str = "library", price: str = "close",
        key: str = "ticker", order: str = "date", name: str = "rsi") -> DataFrame:
    return bars.withColumn(name, rsi_column(period, variant, price, key, order))


def bollinger_columns(period: int = 20, std_dev: float = 2.0, strict: bool = False, price: str = "close",
                      suffix: str = "", key: str = "ticker", order: str = "date") -> list[Column]:
    """``bb_middle``, ``bb_upper``, ``bb_lower``: trailing mean ± ``std_dev`` sample deviations.

    Partial frames give NULL bands while fewer than two prices exist; strict
    frames give NULL in all three until ``period`` prices exist.
    """
    frame = trailing(period, key, order)
    middle = F.avg(F.col(price)).over(frame)
    spread = F.stddev_samp(F.col(price)).over(frame)
    upper = middle + F.lit(std_dev) * spread
    lower = middle - F.lit(std_dev) * spread
    if strict:
        middle, upper, lower = (full_frame(c, price, period, frame) for c in (middle, upper, lower))
    return [middle.alias(f"bb_middle{suffix}"), upper.alias(f"bb_upper{suffix}"), lower.alias(f"bb_lower{suffix}")]


def bollinger_bands(bars: DataFrame, period: int = 20, std_dev: float = 2.0, strict: bool = False,
                    price: str = "close", key: str = "ticker", order: str = "date") -> DataFrame:
    return bars.select("*", *bollinger_columns(period, std_dev, strict, price, "", key, order))


def bollinger_width_column(upper: str = "bb_upper", lower: str = "bb_lower", middle: str = "bb_middle") -> Column:
    """``(upper - lower) / middle``, NULL when any is NULL or the middle is 0."""
    return safe_ratio(F.col(upper) - F.col(lower), F.col(middle))


def bollinger_width(bars: DataFrame, period: int = 20, std_dev: float = 2.0, price: str = "close",
                    key: str = "ticker", order: str = "date") -> DataFrame:
    """Relative width of the strict bands."""
    banded = bars.select("*", *bollinger_columns(period, std_dev, True, price, "_w", key, order))
    return (banded.withColumn("bb_width", bollinger_width_column("bb_upper_w", "bb_lower_w", "bb_middle_w"))
            .drop("bb_upper_w", "bb_lower_w", "bb_middle_w"))


def price_volatility_column(period: int = 20, price: str = "close", key: str = "ticker",
                            order: str = "date") -> Column:
    """Strict trailing sample deviation of the price itself (not of returns, not annualised)."""
    frame = trailing(period, key, order)
    return full_frame(F.stddev_samp(F.col(price)).over(frame), price, period, frame)


def volume_columns(period: int = 20, volume: str = "volume", key: str = "ticker",
                   order: str = "date") -> list[Column]:
    """``volume_sma`` (strict trailing mean) and ``volume_ratio = volume / volume_sma``."""
    v_sma = _mean(volume, period, True, key, order)
    return [v_sma.alias("volume_sma"), safe_ratio(F.col(volume), v_sma).alias("volume_ratio")]


def momentum_columns(periods: Iterable[int] = MOMENTUM_PERIODS, price: str = "close", key: str = "ticker",
                     order: str = "date", with_daily: bool = True) -> list[Column]:
    """``daily_return`` and ``momentum_n = close / close n rows earlier - 1``."""
    w = by_key(key, order)
    cols = [daily_return_column(price, key, order).alias("daily_return")] if with_daily else []
    cols += [growth(F.col(price), F.lag(price, n).over(w)).alias(f"momentum_{n}") for n in periods]
    return cols


def log_return_column(price: str = "close", key: str = "ticker", order: str = "date") -> Column:
    """``ln(close / previous close)``, NULL when the ratio is missing or not positive."""
    ratio = safe_ratio(F.col(price), F.lag(price, 1).over(by_key(key, order)))
    return F.when(ratio > 0, F.log(ratio))


def ma_ratio_columns(periods: Iterable[int] = MA_RATIO_PERIODS, price: str = "close", key: str = "ticker",
                     order: str = "date") -> list[Column]:
    """Strict ``ma_n`` and ``close_ma_n_ratio = close / ma_n``."""
    periods = list(periods)
    means = {n: _mean(price, n, True, key, order) for n in periods}
    return ([means[n].alias(f"ma_{n}") for n in periods]
            + [safe_ratio(F.col(price), means[n]).alias(f"close_ma_{n}_ratio") for n in periods])


def return_volatility_columns(periods: Iterable[int] = RETURN_VOLATILITY_PERIODS, returns: str = "daily_return",
                              key: str = "ticker", order: str = "date") -> list[Column]:
    """Strict trailing sample deviation of an existing daily-return column."""
    out = []
    for n in periods:
        frame = trailing(n, key, order)
        out.append(full_frame(F.stddev_samp(F.col(returns)).over(frame), returns, n, frame)
                   .alias(f"volatility_{n}"))
    return out


def true_range_column(high: str = "high", low: str = "low", price: str = "close", key: str = "ticker",
                      order: str = "date") -> Column:
    """Largest non-NULL of ``high - low``, ``|high - prev close|``, ``|low - prev close|``."""
    prev = F.lag(price, 1).over(by_key(key, order))
    return F.greatest(F.col(high) - F.col(low), F.abs(F.col(high) - prev), F.abs(F.col(low) - prev))


def atr(bars: DataFrame, period: int = 14, key: str = "ticker", order: str = "date") -> DataFrame:
    """``true_range`` and its strict ``period``-row mean ``atr_<period>``."""
    ranged = bars.withColumn("true_range", true_range_column(key=key, order=order))
    return ranged.withColumn(f"atr_{period}", _mean("true_range", period, True, key, order))
