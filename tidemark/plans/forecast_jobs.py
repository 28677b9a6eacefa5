"""Evaluation jobs for stored model forecasts against the realised moves of
the clean bar table, and display projections of the forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import evaluation as ev
from tidemark.operators.labels import multi_horizon_targets
from tidemark.operators.portfolio import daily_portfolio, next_bar_returns, portfolio_summary
from tidemark.plans.ingest_jobs import CLEAN_BARS_CTE, clean_bars
from tidemark.plans.sqltext import growth, over, with_ctes
from tidemark.session import work_path
from tidemark.sources.tables import read_table


def scored(spark: SparkSession, root: str) -> DataFrame:
    """Latest forecasts with realised returns and predicted/actual classes."""
    return ev.scored_forecasts(read_table(spark, root, "forecasts"), clean_bars(spark, root))


def classification_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.classification_metrics(scored(spark, root))


def classification_report_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.classification_report(scored(spark, root))


def metrics_by_ticker_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.classification_metrics(scored(spark, root), ("model", "horizon", "ticker"), counts=False)


def regression_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.regression_metrics(scored(spark, root))


def multi_horizon_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.multi_horizon_metrics(scored(spark, root))


def multi_horizon_by_ticker_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.multi_horizon_by_ticker(scored(spark, root))


def multi_target_loss_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.multi_target_loss(scored(spark, root))


def model_leaderboard_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.model_leaderboard(ev.regression_metrics(scored(spark, root)))


def backtest_long_cash_job(spark: SparkSession, root: str) -> DataFrame:
    five_day = scored(spark, root).where(F.col("horizon") == "5d")
    summary, curve = ev.backtest_long_cash(five_day, capital=10_000.0)
    curve.write.parquet(work_path(spark, "equity-curve"))
    return summary


def backtest_equity_curve_job(spark: SparkSession, root: str) -> DataFrame:
    """The per-row equity curve side output of the long-or-cash backtest."""
    five_day = scored(spark, root).where(F.col("horizon") == "5d")
    return ev.backtest_long_cash(five_day, capital=10_000.0)[1]


def portfolio_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    """Return and risk of one portfolio per model that follows its five-day forecasts; the daily values are written too."""
    bars = clean_bars(spark, root)
    five_day = ev.latest_forecasts(read_table(spark, root, "forecasts")).where("horizon = '5d'").withColumn("pred", ev.predicted_class())
    held = five_day.join(next_bar_returns(bars), ["ticker", "date"]).where("pred IS NOT NULL AND next_return IS NOT NULL")
    path = work_path(spark, "portfolio-values")
    daily_portfolio(held).write.parquet(path)
    return portfolio_summary(spark.read.parquet(path))


def naive_baselines_job(spark: SparkSession, root: str) -> DataFrame:
    rows = multi_horizon_targets(clean_bars(spark, root).select("ticker", "date", "close"))
    return ev.naive_baselines(rows)


HORIZON_DAYS = {"5d": 7, "1m": 30}
HORIZON_SCALE = {"5d": 10.0, "1m": 20.0}
HORIZON_BAND = {"5d": 0.02, "1m": 0.05}


def forecast_projection(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Direction, expected move, same-day price, target date and projected price per forecast.

    Display heuristics: the expected move is ``(prob_up - 0.5) * 10`` (5d) or
    ``* 20`` (1m); the projection moves the price 2 % (5d) or 5 % (1m) in the
    forecast direction at 7 or 30 calendar days.
    """
    latest = ev.latest_forecasts(forecasts).where(F.col("prob_up").isNotNull())
    priced = latest.join(bars.select("ticker", "date", F.col("close").alias("price")), ["ticker", "date"], "left")
    up = F.col("prob_up") > 0.5
    h = F.col("horizon")

    def by_horizon(values: dict) -> F.Column:
        expr = None
        for name, value in values.items():
            expr = F.when(h == name, F.lit(value)) if expr is None else expr.when(h == name, F.lit(value))
        return expr

    band = by_horizon(HORIZON_BAND)
    return priced.select(
        "ticker", "date", "model", "horizon", F.when(up, "UP").otherwise("DOWN").alias("direction"),
        ((F.col("prob_up") - 0.5) * by_horizon(HORIZON_SCALE)).alias("expected_move_pct"), "price",
        F.date_add("date", by_horizon(HORIZON_DAYS).cast("int")).alias("target_date"),
        (F.col("price") * F.when(up, F.lit(1.0) + band).otherwise(F.lit(1.0) - band)).alias("projected_price"))


def forecast_projection_job(spark: SparkSession, root: str) -> DataFrame:
    return forecast_projection(read_table(spark, root, "forecasts"), clean_bars(spark, root))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_SCORED_CTES = [CLEAN_BARS_CTE, """latest AS (
  SELECT ticker, date, model, horizon, predicted_return, prob_up FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date, model, horizon
                                 ORDER BY issued_at DESC, forecast_id DESC) AS rn FROM forecasts) WHERE rn = 1
)""", f"""realized AS (
  SELECT ticker, date, '5d' AS horizon, {growth(f'lead(close, 5) {over()}', 'close')} AS realized FROM clean_bars
  UNION ALL
  SELECT ticker, date, '1m' AS horizon, {growth(f'lead(close, 21) {over()}', 'close')} AS realized FROM clean_bars
)""", """scored AS (
  SELECT l.*, r.realized, CASE WHEN r.realized > 0 THEN 1 ELSE 0 END AS actual,
         CASE WHEN prob_up IS NOT NULL THEN CASE WHEN prob_up > 0.5 THEN 1 ELSE 0 END
              WHEN predicted_return IS NOT NULL THEN CASE WHEN predicted_return > 0 THEN 1 ELSE 0 END END AS pred
  FROM latest l JOIN realized r ON l.ticker = r.ticker AND l.date = r.date AND l.horizon = r.horizon
  WHERE r.realized IS NOT NULL AND (prob_up IS NOT NULL OR predicted_return IS NOT NULL)
)"""]

_SCORED = with_ctes(*_SCORED_CTES)


def _rate(num: str, den: str) -> str:
    return f"coalesce(CAST({num} AS DOUBLE) / NULLIF({den}, 0), 0.0)"


_CONFUSION = """count(*) AS n, count(*) FILTER (WHERE actual = 1 AND pred = 1) AS tp,
  count(*) FILTER (WHERE actual = 0 AND pred = 1) AS fp, count(*) FILTER (WHERE actual = 0 AND pred = 0) AS tn,
  count(*) FILTER (WHERE actual = 1 AND pred = 0) AS fn"""

_METRIC_COLUMNS = (f"{_rate('tp + tn', 'n')} AS accuracy, {_rate('tp', 'tp + fp')} AS precision, "
                   f"{_rate('tp', 'tp + fn')} AS recall, "
                   f"{_rate(f'2 * {_rate('tp', 'tp + fp')} * {_rate('tp', 'tp + fn')}', f'{_rate('tp', 'tp + fp')} + {_rate('tp', 'tp + fn')}')} AS f1")

CLASSIFICATION_METRICS_SQL = with_ctes(*_SCORED_CTES, f"c AS (SELECT model, horizon, {_CONFUSION} FROM scored GROUP BY model, horizon)") + f"""
SELECT model, horizon, n, tp, fp, tn, fn, {_METRIC_COLUMNS} FROM c"""

METRICS_BY_TICKER_SQL = with_ctes(*_SCORED_CTES, f"c AS (SELECT model, horizon, ticker, {_CONFUSION} FROM scored GROUP BY model, horizon, ticker)") + f"""
SELECT model, horizon, ticker, n, {_METRIC_COLUMNS} FROM c"""


def _f1(p: str, r: str) -> str:
    return _rate(f"2 * {p} * {r}", f"{p} + {r}")


CLASSIFICATION_REPORT_SQL = with_ctes(*_SCORED_CTES, f"c AS (SELECT model, horizon, {_CONFUSION} FROM scored GROUP BY model, horizon)", f"""k AS (
  SELECT model, horizon, n, {_rate('tp', 'tp + fp')} AS p_up, {_rate('tp', 'tp + fn')} AS r_up,
         {_rate('tn', 'tn + fn')} AS p_dn, {_rate('tn', 'tn + fp')} AS r_dn, tp + fn AS s_up, tn + fp AS s_dn FROM c)""",
    f"""m AS (SELECT *, {_f1('p_up', 'r_up')} AS f_up, {_f1('p_dn', 'r_dn')} AS f_dn FROM k)""") + f"""
SELECT model, horizon, 'Down' AS label, p_dn AS precision, r_dn AS recall, f_dn AS f1, s_dn AS support FROM m
UNION ALL SELECT model, horizon, 'Up', p_up, r_up, f_up, s_up FROM m
UNION ALL SELECT model, horizon, 'macro avg', (p_dn + p_up) / 2, (r_dn + r_up) / 2, (f_dn + f_up) / 2, n FROM m
UNION ALL SELECT model, horizon, 'weighted avg', {_rate('p_up * s_up + p_dn * s_dn', 'n')},
  {_rate('r_up * s_up + r_dn * s_dn', 'n')}, {_rate('f_up * s_up + f_dn * s_dn', 'n')}, n FROM m"""

_REGRESSION_BODY = """
SELECT model, horizon, count(*) AS n, sqrt(avg((predicted_return - realized) ^ 2)) AS rmse,
       avg(abs(predicted_return - realized)) AS mae,
       CASE WHEN var_pop(realized) * count(*) > 0
            THEN 1 - sum((predicted_return - realized) ^ 2) / (var_pop(realized) * count(*)) END AS r2
FROM scored WHERE predicted_return IS NOT NULL GROUP BY model, horizon"""

REGRESSION_METRICS_SQL = _SCORED + _REGRESSION_BODY

MODEL_LEADERBOARD_SQL = with_ctes(*_SCORED_CTES, f"reg AS ({_REGRESSION_BODY})") + """
SELECT horizon, model, rmse, CAST(row_number() OVER (PARTITION BY horizon ORDER BY rmse, model) AS INTEGER) AS rank,
       row_number() OVER (PARTITION BY horizon ORDER BY rmse, model) = 1 AS is_best
FROM reg"""

MULTI_HORIZON_METRICS_SQL = with_ctes(*_SCORED_CTES, """per AS (
  SELECT model, horizon, count(*) AS n, avg(abs(predicted_return - realized)) AS mae,
         avg((predicted_return - realized) ^ 2) AS mse, sqrt(avg((predicted_return - realized) ^ 2)) AS rmse,
         avg(CASE WHEN sign(predicted_return) = sign(realized) THEN 1.0 ELSE 0.0 END) AS direction_accuracy
  FROM scored WHERE predicted_return IS NOT NULL GROUP BY model, horizon)""") + """
SELECT * FROM per
UNION ALL
SELECT model, 'mean', CAST(sum(n) AS BIGINT), avg(mae), avg(mse), avg(rmse), avg(direction_accuracy) FROM per GROUP BY model"""

MULTI_HORIZON_BY_TICKER_SQL = _SCORED + """
SELECT model, ticker,
       avg(abs(predicted_return - realized)) FILTER (WHERE horizon = '5d') AS mae_5d,
       avg(CASE WHEN sign(predicted_return) = sign(realized) THEN 1.0 ELSE 0.0 END) FILTER (WHERE horizon = '5d') AS dir_acc_5d,
       avg(abs(predicted_return - realized)) FILTER (WHERE horizon = '1m') AS mae_1m,
       avg(CASE WHEN sign(predicted_return) = sign(realized) THEN 1.0 ELSE 0.0 END) FILTER (WHERE horizon = '1m') AS dir_acc_1m
FROM scored WHERE predicted_return IS NOT NULL GROUP BY model, ticker"""

MULTI_TARGET_LOSS_SQL = with_ctes(*_SCORED_CTES, """m AS (
  SELECT model,
         avg((predicted_return - realized) ^ 2) FILTER (WHERE horizon = '5d') AS mse_5d,
         avg((predicted_return - realized) ^ 2) FILTER (WHERE horizon = '1m') AS mse_1m,
         avg(abs(predicted_return - realized)) FILTER (WHERE horizon = '5d') AS mae_5d,
         avg(abs(predicted_return - realized)) FILTER (WHERE horizon = '1m') AS mae_1m
  FROM scored WHERE predicted_return IS NOT NULL GROUP BY model)""") + """
SELECT model, mse_5d, mse_1m, 1.0 * mse_5d + 1.0 * mse_1m AS loss, (mse_5d + mse_1m) / 2 AS mean_mse,
       (mae_5d + mae_1m) / 2 AS mean_mae
FROM m WHERE mse_5d IS NOT NULL AND mse_1m IS NOT NULL"""

BACKTEST_LONG_CASH_SQL = with_ctes(*_SCORED_CTES, """b AS (
  SELECT model, ticker, 10000 * product(1 + CASE WHEN pred = 1 THEN realized ELSE 0 END) AS strategy_value,
         10000 * product(1 + realized) AS buy_hold_value, count(*) FILTER (WHERE pred = 1) AS n_trades
  FROM scored WHERE horizon = '5d' GROUP BY model, ticker)""") + """
SELECT model, ticker, strategy_value, buy_hold_value, strategy_value / 10000 - 1 AS strategy_return,
       buy_hold_value / 10000 - 1 AS buy_hold_return, n_trades,
       (strategy_value / 10000 - 1) - (buy_hold_value / 10000 - 1) AS outperformance
FROM b"""

NAIVE_BASELINES_SQL = with_ctes(CLEAN_BARS_CTE, f"""t AS (
  SELECT ticker, date, close, {growth(f'lead(close, 5) {over()}', 'close')} AS target_5d,
         {growth(f'lead(close, 21) {over()}', 'close')} AS target_1m FROM clean_bars)""",
    """c AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS pos,
           count(*) OVER (PARTITION BY ticker) AS n
           FROM t WHERE target_5d IS NOT NULL AND target_1m IS NOT NULL)""",
    """test AS (SELECT * FROM c WHERE pos >= floor(n * CAST(0.85 AS DOUBLE)))""",
    f"""m AS (SELECT ticker, target_5d, target_1m,
           {growth('close', f'lag(close, 5) {over()}')} AS trail_5d,
           {growth('close', f'lag(close, 21) {over()}')} AS trail_1m FROM test)""",
    """long AS (SELECT ticker, '5d' AS horizon, target_5d AS target, trail_5d AS trail FROM m
             UNION ALL SELECT ticker, '1m', target_1m, trail_1m FROM m)""",
    """a AS (SELECT ticker, horizon, count(*) AS n_test, avg(CASE WHEN target > 0 THEN 1.0 ELSE 0.0 END) AS always_up,
           avg(CASE WHEN coalesce(sign(trail) = sign(target), false) THEN 1.0 ELSE 0.0 END) AS momentum
           FROM long GROUP BY ticker, horizon)""") + """
SELECT ticker, horizon, n_test, always_up, momentum, 0.5 AS random, greatest(always_up, momentum, 0.5) AS best FROM a"""

FORECAST_PROJECTION_SQL = with_ctes(CLEAN_BARS_CTE, """latest AS (
  SELECT ticker, date, model, horizon, prob_up FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date, model, horizon
                                 ORDER BY issued_at DESC, forecast_id DESC) AS rn FROM forecasts) WHERE rn = 1
        AND prob_up IS NOT NULL)""") + """
SELECT l.ticker, l.date, l.model, l.horizon, CASE WHEN prob_up > 0.5 THEN 'UP' ELSE 'DOWN' END AS direction,
       (prob_up - 0.5) * CASE horizon WHEN '5d' THEN 10.0 WHEN '1m' THEN 20.0 END AS expected_move_pct,
       b.close AS price,
       CAST(l.date + CASE horizon WHEN '5d' THEN 7 WHEN '1m' THEN 30 END AS DATE) AS target_date,
       b.close * CASE WHEN prob_up > 0.5 THEN 1 + CASE horizon WHEN '5d' THEN 0.02 WHEN '1m' THEN 0.05 END
                      ELSE 1 - CASE horizon WHEN '5d' THEN 0.02 WHEN '1m' THEN 0.05 END END AS projected_price
FROM latest l LEFT JOIN clean_bars b ON b.ticker = l.ticker AND b.date = l.date"""
