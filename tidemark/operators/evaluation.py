"""Scoring stored forecasts against realised moves.

Each metric takes a prediction table and groups it; every ratio with a zero
denominator is 0 (classification) or NULL (where stated).  All metrics are
single partial aggregations over the scored rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.labels import HORIZONS
from tidemark.operators.windows import by_key, growth, running, whole


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """One forecast per ``(ticker, date, model, horizon)``: greatest ``issued_at``, then ``forecast_id``."""
    picked = forecasts.groupBy("ticker", "date", "model", "horizon").agg(
        F.max(F.struct("issued_at", "forecast_id", "predicted_return", "prob_up")).alias("f"))
    return picked.select("ticker", "date", "model", "horizon", F.col("f.issued_at").alias("issued_at"),
                         F.col("f.forecast_id").alias("forecast_id"),
                         F.col("f.predicted_return").alias("predicted_return"), F.col("f.prob_up").alias("prob_up"))


def realized_returns(bars: DataFrame, horizons: Mapping[str, int] = HORIZONS) -> DataFrame:
    """Long table ``(ticker, date, horizon, close, realized)``: the h-bar forward return of each bar."""
    w = by_key()
    wide = bars.select("ticker", "date", "close",
                       *[growth(F.lead("close", h).over(w), F.col("close")).alias(f"r_{n}")
                         for n, h in horizons.items()])
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("horizon"), F.col(f"r_{n}").alias("realized"))
                                  for n in horizons]))
    return wide.select("ticker", "date", "close", stacked.alias("x")).select(
        "ticker", "date", "close", "x.horizon", "x.realized")


def predicted_class() -> Column:
    """1 for a forecast rise, else 0; by probability where there is one, else by the predicted return."""
    return (F.when(F.col("prob_up").isNotNull(), F.when(F.col("prob_up") > 0.5, 1).otherwise(0))
            .when(F.col("predicted_return").isNotNull(), F.when(F.col("predicted_return") > 0, 1).otherwise(0)))


def scored_forecasts(forecasts: DataFrame, bars: DataFrame, horizons: Mapping[str, int] = HORIZONS) -> DataFrame:
    """Latest forecasts joined to their realised return, with ``actual`` and ``pred`` classes.

    ``pred`` is ``prob_up > 0.5``, or ``predicted_return > 0`` when there is
    no probability.  Rows without a realised return or any prediction go.
    """
    f = latest_forecasts(forecasts)
    joined = f.join(realized_returns(bars, horizons), ["ticker", "date", "horizon"])
    return (joined.where(F.col("realized").isNotNull())
            .withColumn("actual", F.when(F.col("realized") > 0, 1).otherwise(0))
            .withColumn("pred", predicted_class())
            .where(F.col("pred").isNotNull()))


def _rate(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _rate(F.lit(2.0) * p * r, p + r)


def confusion(scored: DataFrame, group: Sequence[str], actual: str = "actual", pred: str = "pred") -> DataFrame:
    a, p = F.col(actual), F.col(pred)
    return scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((a == 1) & (p == 1)).alias("tp"), F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 0) & (p == 0)).alias("tn"), F.count_if((a == 1) & (p == 0)).alias("fn"))


def classification_metrics(scored: DataFrame, group: Sequence[str] = ("model", "horizon"),
                           actual: str = "actual", pred: str = "pred", counts: bool = True) -> DataFrame:
    """n, confusion counts, accuracy, precision, recall and F1 of class 1 per group."""
    c = confusion(scored, list(group), actual, pred)
    precision = _rate(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _rate(F.col("tp"), F.col("tp") + F.col("fn"))
    cols = [*group, "n"] + (["tp", "fp", "tn", "fn"] if counts else [])
    out = c.select(*cols, _rate(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
                   precision.alias("precision"), recall.alias("recall"))
    return out.withColumn("f1", _f1(F.col("precision"), F.col("recall")))


def classification_report(scored: DataFrame, group: Sequence[str] = ("model", "horizon")) -> DataFrame:
    """Per-class precision, recall, F1 and support (Down = 0, Up = 1) with macro and weighted means."""
    c = confusion(scored, list(group))
    tp, fp, tn, fn, n = (F.col(x) for x in ("tp", "fp", "tn", "fn", "n"))
    p_up, r_up = _rate(tp, tp + fp), _rate(tp, tp + fn)
    p_dn, r_dn = _rate(tn, tn + fn), _rate(tn, tn + fp)
    s_up, s_dn = tp + fn, tn + fp
    base = c.select(*group, n.alias("n"), p_up.alias("p_up"), r_up.alias("r_up"), _f1(p_up, r_up).alias("f_up"),
                    p_dn.alias("p_dn"), r_dn.alias("r_dn"), _f1(p_dn, r_dn).alias("f_dn"),
                    s_up.alias("s_up"), s_dn.alias("s_dn"))

    def weighted(up: str, dn: str) -> Column:
        return _rate(F.col(up) * F.col("s_up") + F.col(dn) * F.col("s_dn"), F.col("n"))

    rows = F.array(
        F.struct(F.lit("Down").alias("label"), F.col("p_dn").alias("precision"), F.col("r_dn").alias("recall"),
                 F.col("f_dn").alias("f1"), F.col("s_dn").alias("support")),
        F.struct(F.lit("Up").alias("label"), F.col("p_up").alias("precision"), F.col("r_up").alias("recall"),
                 F.col("f_up").alias("f1"), F.col("s_up").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), ((F.col("p_dn") + F.col("p_up")) / 2).alias("precision"),
                 ((F.col("r_dn") + F.col("r_up")) / 2).alias("recall"),
                 ((F.col("f_dn") + F.col("f_up")) / 2).alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), weighted("p_up", "p_dn").alias("precision"),
                 weighted("r_up", "r_dn").alias("recall"), weighted("f_up", "f_dn").alias("f1"),
                 F.col("n").alias("support")),
    )
    return base.select(*group, F.explode(rows).alias("r")).select(
        *group, "r.label", "r.precision", "r.recall", "r.f1", F.col("r.support").cast("long").alias("support"))


def regression_metrics(scored: DataFrame, group: Sequence[str] = ("model", "horizon"),
                       prediction: str = "predicted_return", truth: str = "realized") -> DataFrame:
    """n, RMSE, MAE and R² = 1 - SSE/SST per group (R² NULL when SST is 0, may be negative)."""
    rows = scored.where(F.col(prediction).isNotNull() & F.col(truth).isNotNull())
    err = F.col(prediction) - F.col(truth)
    agg = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("sse"), (F.var_pop(truth) * F.count(F.lit(1))).alias("sst"))
    r2 = F.when(F.col("sst") > 0, F.lit(1.0) - F.col("sse") / F.col("sst"))
    return agg.select(*group, "n", F.sqrt("mse").alias("rmse"), "mae", r2.alias("r2"))


def _same_sign(a: str, b: str) -> Column:
    return (F.signum(F.col(a)) == F.signum(F.col(b))).cast("double")


def multi_horizon_metrics(scored: DataFrame, prediction: str = "predicted_return",
                          truth: str = "realized") -> DataFrame:
    """Per ``(model, horizon)`` error and directional accuracy, plus a ``mean`` row per model."""
    rows = scored.where(F.col(prediction).isNotNull() & F.col(truth).isNotNull())
    err = F.col(prediction) - F.col(truth)
    per = rows.groupBy("model", "horizon").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
        F.avg(_same_sign(prediction, truth)).alias("direction_accuracy"))
    per = per.select("model", "horizon", "n", "mae", "mse", F.sqrt("mse").alias("rmse"), "direction_accuracy")
    mean = per.groupBy("model").agg(
        F.lit("mean").alias("horizon"), F.sum("n").alias("n"), F.avg("mae").alias("mae"), F.avg("mse").alias("mse"),
        F.avg("rmse").alias("rmse"), F.avg("direction_accuracy").alias("direction_accuracy"))
    return per.unionByName(mean)


def multi_horizon_by_ticker(scored: DataFrame, horizons: Sequence[str] = ("5d", "1m"),
                            prediction: str = "predicted_return", truth: str = "realized") -> DataFrame:
    """Per ``(model, ticker)``: MAE and directional accuracy for each horizon as columns."""
    rows = scored.where(F.col(prediction).isNotNull() & F.col(truth).isNotNull())
    err = F.abs(F.col(prediction) - F.col(truth))
    same = _same_sign(prediction, truth)
    cols = []
    for h in horizons:
        on = F.col("horizon") == h
        cols += [F.avg(F.when(on, err)).alias(f"mae_{h}"), F.avg(F.when(on, same)).alias(f"dir_acc_{h}")]
    return rows.groupBy("model", "ticker").agg(*cols)


def multi_target_loss(scored: DataFrame, weights: Mapping[str, float] | None = None,
                      prediction: str = "predicted_return", truth: str = "realized") -> DataFrame:
    """Per model having both horizons: MSE per horizon, their weighted sum, mean MSE and mean MAE."""
    weights = dict(weights or {"5d": 1.0, "1m": 1.0})
    rows = scored.where(F.col(prediction).isNotNull() & F.col(truth).isNotNull())
    err = F.col(prediction) - F.col(truth)
    cols = []
    for h in weights:
        on = F.col("horizon") == h
        cols += [F.avg(F.when(on, err * err)).alias(f"mse_{h}"), F.avg(F.when(on, F.abs(err))).alias(f"mae_{h}")]
    agg = rows.groupBy("model").agg(*cols)
    loss = sum((F.lit(w) * F.col(f"mse_{h}") for h, w in weights.items()), F.lit(0.0))
    k = float(len(weights))
    mean_mse = sum((F.col(f"mse_{h}") for h in weights), F.lit(0.0)) / k
    mean_mae = sum((F.col(f"mae_{h}") for h in weights), F.lit(0.0)) / k
    complete = F.lit(True)
    for h in weights:
        complete = complete & F.col(f"mse_{h}").isNotNull()
    return agg.where(complete).select("model", *[f"mse_{h}" for h in weights], loss.alias("loss"),
                                      mean_mse.alias("mean_mse"), mean_mae.alias("mean_mae"))


def model_leaderboard(metrics: DataFrame, score: str = "rmse") -> DataFrame:
    """Rank models per horizon by ascending ``score`` (ties by name); ``is_best`` for rank 1."""
    rank = F.row_number().over(by_key("horizon", [F.col(score).asc(), F.col("model").asc()]))
    return metrics.select("horizon", "model", score, rank.cast("int").alias("rank")).withColumn(
        "is_best", F.col("rank") == 1)


def naive_baselines(rows: DataFrame, horizons: Mapping[str, int] = HORIZONS, test_share: float = 0.15,
                    price: str = "close") -> DataFrame:
    """Always-up, momentum and coin-flip accuracy on each ticker's last ``test_share`` of rows.

    ``rows`` carries ``target_<h>`` forward returns.  Momentum predicts the
    sign of the trailing h-row return computed inside the test slice; a
    missing earlier row counts as a miss.
    """
    targets = [f"target_{h}" for h in horizons]
    complete = rows.na.drop(subset=targets)
    w = by_key()
    n = F.count(F.lit(1)).over(whole())
    placed = complete.select("ticker", "date", price, *targets, (F.row_number().over(w) - 1).alias("_pos"),
                             n.alias("_n"))
    test = placed.where(F.col("_pos") >= F.floor(F.col("_n").cast("double") * F.lit(1.0 - test_share)))
    per = []
    for h, lag in horizons.items():
        t = F.col(f"target_{h}")
        trail = growth(F.col(price), F.lag(price, lag).over(w))
        hit = F.coalesce(F.signum(trail) == F.signum(t), F.lit(False)).cast("double")
        per.append(test.select("ticker", F.lit(h).alias("horizon"), (t > 0).cast("double").alias("_up"),
                               hit.alias("_hit")))
    long = per[0]
    for p in per[1:]:
        long = long.unionByName(p)
    agg = long.groupBy("ticker", "horizon").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg("_up").alias("always_up"), F.avg("_hit").alias("momentum"))
    return agg.select("ticker", "horizon", "n_test", "always_up", "momentum", F.lit(0.5).alias("random"),
                      F.greatest("always_up", "momentum", F.lit(0.5)).alias("best"))


def backtest_long_cash(scored: DataFrame, capital: float = 10_000.0, group: Sequence[str] = ("model", "ticker"),
                       returns: str = "realized", pred: str = "pred") -> tuple[DataFrame, DataFrame]:
    """Long-or-cash strategy against buy-and-hold per group.

    Returns ``(summary, equity_curve)``.  The curve has one row per input row
    with the running values of both strategies in date order.
    """
    r = F.col(returns)
    strat = F.when(F.col(pred) == 1, r).otherwise(F.lit(0.0))
    rows = scored.where(r.isNotNull()).select(*group, "date", r.alias("_r"), strat.alias("_s"), F.col(pred))
    summary = rows.groupBy(*group).agg(
        (F.lit(capital) * F.product(F.lit(1.0) + F.col("_s"))).alias("strategy_value"),
        (F.lit(capital) * F.product(F.lit(1.0) + F.col("_r"))).alias("buy_hold_value"),
        F.count_if(F.col(pred) == 1).alias("n_trades"))
    summary = summary.select(
        *group, "strategy_value", "buy_hold_value",
        (F.col("strategy_value") / F.lit(capital) - 1).alias("strategy_return"),
        (F.col("buy_hold_value") / F.lit(capital) - 1).alias("buy_hold_return"), "n_trades")
    summary = summary.withColumn("outperformance", F.col("strategy_return") - F.col("buy_hold_return"))
    frame = running(list(group), "date")
    curve = rows.select(*group, "date", "_r", "_s",
                        (F.lit(capital) * F.product(F.lit(1.0) + F.col("_s")).over(frame)).alias("strategy_value"),
                        (F.lit(capital) * F.product(F.lit(1.0) + F.col("_r")).over(frame)).alias("buy_hold_value"))
    return summary, curve.withColumnRenamed("_r", "return").withColumnRenamed("_s", "strategy_return")
