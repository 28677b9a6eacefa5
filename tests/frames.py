"""Comparing a Spark result with a DuckDB result over the same stored tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["price_bars", "vendor_exports", "daily_sentiment", "custom_features", "news_articles", "news_payloads",
          "tone_payloads", "forum_posts", "headlines", "forecasts", "sentiment_lexicon", "model_weights"]


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _flat(values) -> list:
    out = []
    for x in values:
        if isinstance(x, (list, tuple, np.ndarray)):
            out.extend(_flat(x))
        else:
            out.append(_cell(x))
    return out


def _cell(v):
    """A comparable form: doubles rounded (with a tiny offset against rounding ties), text as text."""
    if isinstance(v, (list, tuple, np.ndarray)):
        return str(_flat(v))
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (float, np.floating)):
        v = float(v) + 1e-9
        return round(v, 6) if abs(v) < 1000 else float(f"{v:.9g}")  # sums of large numbers differ in late digits
    if isinstance(v, (int, np.integer)):
        return str(int(v))
    if isinstance(v, pd.Timestamp):
        return str(v.date())
    return str(v)


def normalised(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        df[c] = df[c].map(_cell).astype(object)
    return df.sort_values(list(df.columns), key=lambda s: s.map(lambda v: (v is None, str(v)))).reset_index(drop=True)


def differences(spark_df, root: str, sql: str) -> str | None:
    """None when the Spark result equals the SQL result as a multiset of rows, else a description."""
    a = spark_df.toPandas()
    b = duckdb_frame(root, sql)
    if list(a.columns) != list(b.columns):
        return f"columns {list(a.columns)} != {list(b.columns)}"
    a, b = normalised(a), normalised(b)
    if len(a) != len(b):
        return f"{len(a)} rows != {len(b)} rows"
    bad = ((a != b) & ~(a.isna() & b.isna())).any(axis=1)
    if bad.any():
        i = bad.idxmax()
        return f"{int(bad.sum())} rows differ, first: {a.loc[i].to_dict()} vs {b.loc[i].to_dict()}"
    return None
