"""Model helpers: planted signal, exact linear solutions, window counts and grouped fits."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from tidemark.models.sequences import fit_ridge, fit_ridges, windows


def _planted(n, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 6))
    y = ((x[:, 2] - 0.5 * x[:, 4] + 0.2 * rng.normal(size=n)) > 0).astype(float)
    return x, y


def test_windows_and_ridge():
    x = np.arange(50, dtype=float).reshape(25, 2)
    y = np.arange(25, dtype=float).reshape(25, 1)
    xw, yw = windows(x, y, 20)
    # 25 complete rows give 5 windows; the first ends at row 20 and carries that row's target.
    assert xw.shape == (5, 40) and yw[0, 0] == 19.0
    assert np.array_equal(xw[0, :2], x[0]) and np.array_equal(xw[0, -2:], x[19])
    rng = np.random.default_rng(1)
    a = rng.normal(size=(40, 3))
    b = a @ np.array([[1.0], [-2.0], [0.5]]) + 3.0
    coef, icpt = fit_ridge(a, b, 1e-9)
    assert np.allclose(coef.ravel(), [1.0, -2.0, 0.5], atol=1e-6) and abs(icpt[0] - 3.0) < 1e-6


def _newton_logistic(x, y, c):
    """Minimise sum of log losses + |w|^2 / (2c), intercept unpenalised."""
    xa = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xa.shape[1])
    pen = np.eye(xa.shape[1]) / c
    pen[-1, -1] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-xa @ w))
        grad = xa.T @ (p - y) + pen @ w
        hess = xa.T @ (xa * (p * (1 - p))[:, None]) + pen
        w -= np.linalg.solve(hess, grad)
    return w


def _panel(spark):
    """Two tickers with a planted signal and one ticker with a single row (made up for the test)."""
    x, y = _planted(600, seed=5)
    rows = []
    for i in range(600):
        ticker = "AAA" if i % 2 == 0 else "BBB"
        rows.append((ticker, dt.date(2020, 1, 1) + dt.timedelta(days=i // 2), *map(float, x[i]), float(y[i])))
    rows.append(("CCC", dt.date(2020, 1, 1), *([0.0] * 6), 1.0))
    cols = [f"f{j}" for j in range(6)]
    schema = "ticker string, date date, " + ", ".join(f"{c} double" for c in cols) + ", target double"
    return spark.createDataFrame(rows, schema), cols


def test_sequence_models_report_failed_tickers_and_go_on(spark):
    from tidemark.models.sequences import train_sequence_models

    rng = np.random.default_rng(11)
    rows = []
    # Made-up panel for the test: one ticker with a long history, one with too few rows for any window.
    for ticker, n in (("LONG", 300), ("TINY", 12)):
        for i in range(n):
            a, b = rng.normal(size=2)
            rows.append((ticker, dt.date(2020, 1, 1) + dt.timedelta(days=i), float(a), float(b),
                         float(0.01 * a), float(0.02 * b)))
    df = spark.createDataFrame(rows, "ticker string, date date, f1 double, f2 double, y5 double, y21 double")
    out = train_sequence_models(df, ["f1", "f2"], ["y5", "y21"], ["5d", "1m"]).collect()
    by = {(r.ticker, r.horizon): r for r in out}
    assert by[("TINY", None)].status == "failed" and "too few windows" in by[("TINY", None)].error
    for h in ("5d", "1m"):
        r = by[("LONG", h)]
        assert r.status == "ok" and r.n > 0 and r.rmse >= r.mae >= 0 and 0 <= r.direction_accuracy <= 1


def test_ridges_of_all_strengths_equal_single_ones():
    rng = np.random.default_rng(2)
    x, y = rng.normal(size=(50, 4)), rng.normal(size=(50, 2))
    for alpha, (coef, intercept) in zip((0.1, 10.0), fit_ridges(x, y, (0.1, 10.0))):
        want = fit_ridge(x, y, alpha)
        assert np.array_equal(coef, want[0]) and np.array_equal(intercept, want[1])
