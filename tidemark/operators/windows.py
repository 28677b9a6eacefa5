"""Per-ticker window building blocks.

All windows partition by the ticker and order by date, and every frame counts
rows, never calendar days.  After the bar table is reduced to one row per
``(ticker, date)`` a ticker holds at most one row per calendar day, so a
window partition is bounded by the length of the calendar, not by the size of
the data.  Windows sharing a partition and order share one exchange and sort.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def by_key(key: str | list[str] = "ticker", order: str | list[str] = "date") -> WindowSpec:
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, (str, Column)) else list(order)
    return Window.partitionBy(*keys).orderBy(*orders)


def trailing(n: int, key: str | list[str] = "ticker", order: str | list[str] = "date") -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return by_key(key, order).rowsBetween(-(n - 1), 0)


def running(key: str | list[str] = "ticker", order: str | list[str] = "date") -> WindowSpec:
    """From the first row of the partition up to the current row."""
    return by_key(key, order).rowsBetween(Window.unboundedPreceding, 0)


def whole(key: str | list[str] = "ticker", order: str | list[str] = "date") -> WindowSpec:
    """Every row of the partition, in order (evaluated once per partition)."""
    return by_key(key, order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def full_frame(value: Column, source: str, n: int, frame: WindowSpec) -> Column:
    """``value`` only where all ``n`` frame rows exist with a non-NULL ``source``."""
    return F.when(F.count(F.col(source)).over(frame) == n, value)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, NULL when either is NULL or ``den`` is 0."""
    return F.try_divide(num, den)


def growth(now: Column, before: Column) -> Column:
    """``now / before - 1``, NULL when either is NULL or ``before`` is 0."""
    return F.try_divide(now, before) - F.lit(1.0)
