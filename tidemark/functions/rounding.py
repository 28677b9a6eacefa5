"""Rounding a double by its exact binary value, ties to even, with Spark expressions.

Spark's ``round`` and ``bround`` first turn a double into its shortest
decimal text, so 2.675 (stored as 2.67499999999999982236431605997495353221893310546875)
rounds up to 2.68.  Rounding the exact binary value instead gives 2.67, as
Python's ``round`` does.  Scaling ``x * 10**d`` rounds once; the rounding error
of that product is recovered exactly with Dekker's two-product (Veltkamp
split), which settles every case that lands on a decimal half.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT = 134217729.0  # 2**27 + 1, the Veltkamp splitting constant for doubles


def round_half_even_exact(x: Column, digits: int = 3) -> Column:
    """``x`` rounded to ``digits`` decimals by its exact binary value, ties to even."""
    scale = float(10 ** digits)
    a = F.abs(x)
    y = a * F.lit(scale)
    k = F.floor(y).cast("double")
    r = y - k
    c = F.lit(_SPLIT) * a
    hi = c - (c - a)
    lo = a - hi
    err = (hi * F.lit(scale) - y) + lo * F.lit(scale)
    even = (k % 2) == 0
    up = (F.when(r > 0.5, True).when(r < 0.5, False)
          .when(err > 0, True).when(err < 0, False).otherwise(~even))
    rounded = F.when(up, k + 1.0).otherwise(k) / F.lit(scale)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.signum(x) * rounded)


def round_half_even_exact_sql(x: str, digits: int = 3) -> str:
    """The same rounding as a SQL expression over the expression text ``x``."""
    scale = f"{float(10 ** digits)!r}"
    a = f"abs({x})"
    y = f"({a} * {scale})"
    k = f"floor({y})"
    r = f"({y} - {k})"
    c = f"({_SPLIT!r} * {a})"
    hi = f"({c} - ({c} - {a}))"
    lo = f"({a} - {hi})"
    err = f"(({hi} * {scale} - {y}) + {lo} * {scale})"
    up = (f"CASE WHEN {r} > 0.5 THEN TRUE WHEN {r} < 0.5 THEN FALSE WHEN {err} > 0 THEN TRUE "
          f"WHEN {err} < 0 THEN FALSE ELSE (CAST({k} AS BIGINT) % 2) = 1 END")
    return f"(sign({x}) * (CASE WHEN {up} THEN {k} + 1 ELSE {k} END) / {scale})"
