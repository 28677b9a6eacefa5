"""Per-ticker multi-horizon return models over fixed-length feature windows.

Each ticker's complete feature rows are cut into windows of ``length`` rows
(the last complete window is left out, so ``N`` rows give ``N - length``
windows), each labelled with its last row's forward returns.  Windows are
split by time into train, validation and test at ``floor(n * r * (1 - v))``
and ``floor(n * r)``.  One model predicts both horizons from the flattened,
standardised window: a ridge regression whose strength is chosen by the
lowest validation loss (the sum of the horizons' mean squared errors).

The windows are built inside the ticker's group from its rows rather than
shipped as arrays, so a window's rows cross the shuffle once, not ``length``
times.  A group is one ticker's history, bounded by the calendar.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ALPHAS = (0.1, 1.0, 10.0, 100.0, 1000.0)
RESULT_SCHEMA = ("ticker string, horizon string, status string, error string, n bigint, mae double, rmse double, "
                 "direction_accuracy double, model string")


def windows(x: np.ndarray, y: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Flattened windows of ``length`` rows ending at rows ``length .. N - 1`` (1-based) and their targets."""
    n = len(x) - length
    if n <= 0:
        return np.empty((0, length * x.shape[1])), np.empty((0, y.shape[1]))
    view = np.lib.stride_tricks.sliding_window_view(x, length, axis=0)[:n]
    flat = np.transpose(view, (0, 2, 1)).reshape(n, -1)
    return flat, y[length - 1:length - 1 + n]


def fit_ridges(x: np.ndarray, y: np.ndarray, alphas: Sequence[float]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ridge coefficients and intercepts for each strength, from one sum of products (intercept not penalised)."""
    xm, ym = x.mean(axis=0), y.mean(axis=0)
    xc, yc = x - xm, y - ym
    gram, products = xc.T @ xc, xc.T @ yc
    for alpha in alphas:
        coef = np.linalg.solve(gram + alpha * np.eye(x.shape[1]), products)
        yield coef, ym - xm @ coef


def fit_ridge(x: np.ndarray, y: np.ndarray, alpha: float) -> tuple[np.ndarray, np.ndarray]:
    return next(fit_ridges(x, y, [alpha]))


def _fit_ticker(features: Sequence[str], targets: Sequence[str], names: Sequence[str], length: int, r: float,
                v: float, min_windows: int):
    features, targets, names = list(features), list(targets), list(names)

    def failed(ticker: str, message: str) -> pd.DataFrame:
        return pd.DataFrame([{"ticker": ticker, "horizon": None, "status": "failed", "error": message, "n": None,
                              "mae": None, "rmse": None, "direction_accuracy": None, "model": None}])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        ticker = pdf["ticker"].iloc[0]
        try:
            pdf = pdf.sort_values("date")
            xw, yw = windows(pdf[features].to_numpy(dtype=float), pdf[targets].to_numpy(dtype=float), length)
            n = len(xw)
            train_cut, val_cut = int(np.floor(n * r * (1 - v))), int(np.floor(n * r))
            if n < min_windows or train_cut < 2 or val_cut <= train_cut or val_cut >= n:
                return failed(ticker, f"too few windows: {n}")
            mean, std = xw[:train_cut].mean(axis=0), xw[:train_cut].std(axis=0)
            std[std == 0] = 1.0
            z = (xw - mean) / std
            best = None
            for alpha, (coef, icpt) in zip(ALPHAS, fit_ridges(z[:train_cut], yw[:train_cut], ALPHAS)):
                val_loss = float(((z[train_cut:val_cut] @ coef + icpt - yw[train_cut:val_cut]) ** 2).mean(axis=0).sum())
                if best is None or val_loss < best[0]:
                    best = (val_loss, alpha, coef, icpt)
            _, alpha, coef, icpt = best
            pred, truth = z[val_cut:] @ coef + icpt, yw[val_cut:]
            model = json.dumps({"alpha": alpha, "mean": mean.tolist(), "std": std.tolist(), "coef": coef.tolist(),
                                "intercept": icpt.tolist(), "features": features, "length": length})
            rows = []
            for j, name in enumerate(names):
                err = pred[:, j] - truth[:, j]
                rows.append({"ticker": ticker, "horizon": name, "status": "ok", "error": None, "n": len(err),
                             "mae": float(np.abs(err).mean()), "rmse": float(np.sqrt((err ** 2).mean())),
                             "direction_accuracy": float((np.sign(pred[:, j]) == np.sign(truth[:, j])).mean()),
                             "model": model})
            return pd.DataFrame(rows)
        except Exception as exc:
            return failed(ticker, f"{type(exc).__name__}: {exc}")
    return fit


def train_sequence_models(rows: DataFrame, features: Sequence[str], targets: Sequence[str], names: Sequence[str],
                          length: int = 20, r: float = 0.85, v: float = 0.15, min_windows: int = 20) -> DataFrame:
    """Per ticker: windows of complete rows, time split, ridge per validation loss, test error per horizon."""
    needed = list(features) + list(targets)
    complete = rows.select("ticker", "date", *[F.col(c).cast("double") for c in needed]).na.drop(subset=needed)
    return complete.groupBy("ticker").applyInPandas(
        _fit_ticker(features, targets, names, length, r, v, min_windows), RESULT_SCHEMA)


def latest_windows(rows: DataFrame, features: Sequence[str], length: int) -> DataFrame:
    """Each ticker's last ``length`` complete rows as one array ``window`` in order of date; tickers with fewer are left out."""
    complete = rows.select("ticker", "date", F.array(*[F.col(c).cast("double") for c in features]).alias("x")).where(
        ~F.exists("x", lambda value: value.isNull() | F.isnan(value)))
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.col("date").desc()))
    last = complete.withColumn("rank", rank).where(F.col("rank") <= length)
    gathered = last.groupBy("ticker").agg(F.max("date").alias("date"), F.sort_array(F.collect_list(F.struct("date", "x"))).alias("days"))
    return gathered.where(F.size("days") == length).select("ticker", "date", F.flatten(F.transform("days", lambda d: d["x"])).alias("window"))


def predict_latest_windows(rows: DataFrame, models: DataFrame, names: Sequence[str]) -> DataFrame:
    """Forward returns that stored models ``(ticker, model)`` expect after each ticker's last window, one row per horizon."""
    first = models.select("model").first()
    if first is None:
        return rows.sparkSession.createDataFrame([], "ticker string, horizon string, date date, predicted_return double")
    inputs = json.loads(first["model"])
    names = list(names)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ticker, date, window, text in zip(batch["ticker"], batch["date"], batch["window"], batch["model"]):
                model = {name: np.array(value) for name, value in json.loads(text).items() if name in ("mean", "std", "coef", "intercept")}
                returns = (window - model["mean"]) / model["std"] @ model["coef"] + model["intercept"]
                yield pd.DataFrame({"ticker": ticker, "horizon": names, "date": date, "predicted_return": returns})

    windows_ = latest_windows(rows, inputs["features"], inputs["length"]).join(models.select("ticker", "model"), "ticker")
    return windows_.mapInPandas(predict, "ticker string, horizon string, date date, predicted_return double")
