"""Exponential moving averages and MACD.

An exponential average is a recurrence, ``e[t] = a*x[t] + (1 - a)*e[t-1]``,
which no window aggregate expresses exactly.  The panel is grouped by ticker
and each group runs one vectorised pandas pass that emits every exponential
column at once.  A ticker's group holds at most one row per calendar day once
bars are reduced to one per ``(ticker, date)``, so the group size is bounded
by the calendar, not by the data.  Only the key, the date and the price pass through
Python; the averages are joined back to the other columns.  A join on
``(ticker, date)`` moves rows that windows have gathered by ticker, so averages are
best appended to the plain bars, before any windows make them wide.

Null rule: the average is NULL until the first non-NULL input, where it
equals that input; a NULL input keeps the previous value; after ``k`` rows
without input the old value's weight decays as ``(1 - a)**k``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EMA_SPANS = (12, 26)
MACD_SPANS = (12, 26, 9)


def ewm_adjust_false(values: pd.Series, span: int) -> pd.Series:
    """Exponential average with ``a = 2 / (span + 1)`` by the null rule above."""
    return values.astype("float64").ewm(span=span, adjust=False, ignore_na=False).mean()


def exponential_averages(df: DataFrame, spans: Sequence[int] = EMA_SPANS, macd: Sequence[int] | None = MACD_SPANS,
                         price: str = "close", key: str = "ticker", order: str = "date",
                         ema_prefix: str = "ema") -> DataFrame:
    """Append ``<ema_prefix>_<span>`` for each span and, unless ``macd`` is None,
    ``macd``, ``macd_signal`` and ``macd_hist`` from ``(fast, slow, signal)`` spans.

    ``(key, order)`` must be unique.  Every input column passes through unchanged.
    """
    spans = list(spans)
    names = [f"{ema_prefix}_{s}" for s in spans]
    passed = list(names)
    if macd is not None:
        names += ["macd", "macd_signal", "macd_hist"]
        # What is a difference of two averages is computed after the join.
        line_known = set(macd[:2]) <= set(spans)
        passed += ["macd_signal"] if line_known else ["macd", "macd_signal"]
    fields = [df.schema[key], df.schema[order], *[T.StructField(n, T.DoubleType()) for n in passed]]
    macd_spans = tuple(macd) if macd is not None else None

    # Self-contained on purpose: executors only need pandas, not this package.
    def per_ticker(pdf: pd.DataFrame) -> pd.DataFrame:
        def ewm(values: pd.Series, span: int) -> pd.Series:
            return values.astype("float64").ewm(span=span, adjust=False, ignore_na=False).mean()

        pdf = pdf.sort_values(order, kind="stable").reset_index(drop=True)
        x = pdf.pop(price)
        for span, name in zip(spans, names):
            pdf[name] = ewm(x, span)
        if macd_spans is not None:
            fast, slow, signal = macd_spans
            pdf["macd"] = ewm(x, fast) - ewm(x, slow)
            pdf["macd_signal"] = ewm(pdf["macd"], signal)
        for name in passed:
            pdf[name] = pdf[name].astype("float64").replace([np.inf, -np.inf], np.nan)
        return pdf[[key, order, *passed]]

    averages = df.select(key, order, price).groupBy(key).applyInPandas(per_ticker, T.StructType(fields))
    out = df.join(averages, [key, order], "left")
    if macd is not None:
        if line_known:
            out = out.withColumn("macd", F.col(f"{ema_prefix}_{macd[0]}") - F.col(f"{ema_prefix}_{macd[1]}"))
        out = out.withColumn("macd_hist", F.col("macd") - F.col("macd_signal"))
    return out.select(*df.columns, *names)
