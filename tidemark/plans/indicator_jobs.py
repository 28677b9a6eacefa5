"""Indicator jobs over the clean bar table, one per indicator family plus the
three composite indicator sets (standard, refresh and research)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ewm import exponential_averages
from tidemark.operators.indicators import (
    atr,
    bollinger_columns,
    bollinger_width,
    bollinger_width_column,
    daily_return_column,
    log_return_column,
    ma_ratio_columns,
    momentum_columns,
    price_volatility_column,
    return_volatility_columns,
    rsi_column,
    sma_columns,
    volume_columns,
)
from tidemark.operators.windows import by_key
from tidemark.plans.ingest_jobs import CLEAN_BARS_CTE, clean_bars
from tidemark.plans.sqltext import div, growth, over, strict, with_ctes

KEYS = ["ticker", "date"]
BAR_FIELDS = ["open", "high", "low", "close", "volume"]
STANDARD_INDICATORS = ["sma_5", "sma_10", "sma_20", "sma_50", "ema_12", "ema_26", "rsi", "macd", "macd_signal",
                       "macd_hist", "bb_middle", "bb_upper", "bb_lower"]
REFRESH_INDICATORS = ["sma_5", "sma_10", "sma_20", "ema_12", "ema_26", "macd", "macd_signal", "rsi", "bb_middle",
                      "bb_upper", "bb_lower", "bb_width", "volatility", "volume_sma", "volume_ratio", "momentum_5",
                      "momentum_10", "momentum_20", "daily_return"]
REFRESH_LAGS = (1, 2, 3, 5, 10)


def technical_indicators(bars: DataFrame) -> DataFrame:
    """The thirteen standard indicators with partial warm-up.

    The exponential averages of the closes, then one window pass (SMA, RSI and
    bands share one exchange and sort).
    """
    out = exponential_averages(bars).select("*", *sma_columns(), rsi_column().alias("rsi"), *bollinger_columns())
    return out.select(*KEYS, *BAR_FIELDS, *STANDARD_INDICATORS)


def extended_indicators(bars: DataFrame, lags=REFRESH_LAGS) -> DataFrame:
    """The refresh indicator set with strict warm-up, then close, volume and return lags."""
    w = by_key()
    windowed = exponential_averages(bars, macd=(12, 26, 9)).select(
        "*", *sma_columns((5, 10, 20), strict=True), rsi_column().alias("rsi"),
        *bollinger_columns(strict=True), price_volatility_column().alias("volatility"), *volume_columns(),
        *momentum_columns(with_daily=False), daily_return_column().alias("daily_return"))
    windowed = windowed.withColumn("bb_width", bollinger_width_column())
    out = windowed.select("*", *[F.lag(c, k).over(w).alias(f"{n}_lag_{k}") for k in lags
                                 for c, n in (("close", "close"), ("volume", "volume"), ("daily_return", "return"))])
    lag_cols = [f"{n}_lag_{k}" for k in lags for n in ("close", "volume", "return")]
    return out.select(*KEYS, *BAR_FIELDS, *REFRESH_INDICATORS, *lag_cols)


RESEARCH_COLUMNS = ["ret_1d", "log_ret_1d", "ma_5", "close_ma_5_ratio", "ma_10", "close_ma_10_ratio", "ma_20",
                    "close_ma_20_ratio", "ma_50", "close_ma_50_ratio", "ma_200", "close_ma_200_ratio", "vol_10d",
                    "vol_20d", "vol_30d", "atr_14", "bb_mid_20", "bb_std_20", "bb_upper_20", "bb_lower_20",
                    "bb_width_20", "rsi_14", "macd", "macd_signal", "macd_hist"]


def research_indicators(bars: DataFrame) -> DataFrame:
    """The research set (returns, MA ratios, return volatility, ATR, strict bands with
    deviation and width, notebook RSI, MACD), keeping only rows complete in every column."""
    from tidemark.operators.windows import trailing
    from tidemark.operators.windows import full_frame
    base = exponential_averages(bars, spans=(), macd=(12, 26, 9)).select(
        "*", daily_return_column().alias("ret_1d"), log_return_column().alias("log_ret_1d"),
        *ma_ratio_columns(), rsi_column(variant="notebook").alias("rsi_14"))
    frame = trailing(20)
    base = base.select("*", *[c.alias(c_name) for c, c_name in zip(
        [full_frame(F.avg("close").over(frame), "close", 20, frame),
         full_frame(F.stddev_samp("close").over(frame), "close", 20, frame)], ["bb_mid_20", "bb_std_20"])],
        *[c.alias(f"vol_{n}d") for c, n in zip(return_volatility_columns(returns="ret_1d"), (10, 20, 30))])
    base = base.select("*", (F.col("bb_mid_20") + 2 * F.col("bb_std_20")).alias("bb_upper_20"),
                       (F.col("bb_mid_20") - 2 * F.col("bb_std_20")).alias("bb_lower_20"))
    base = base.withColumn("bb_width_20", bollinger_width_column("bb_upper_20", "bb_lower_20", "bb_mid_20"))
    out = atr(base).drop("true_range")
    cols = [*KEYS, *BAR_FIELDS, *RESEARCH_COLUMNS]
    return out.select(*cols).na.drop()


def sma_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_bars(spark, root).select("ticker", "date", "close", *sma_columns())


def ema_job(spark: SparkSession, root: str) -> DataFrame:
    return exponential_averages(clean_bars(spark, root).select("ticker", "date", "close"), macd=None)


def rsi_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_bars(spark, root).select("ticker", "date", "close", rsi_column().alias("rsi"))


def macd_job(spark: SparkSession, root: str) -> DataFrame:
    out = exponential_averages(clean_bars(spark, root).select("ticker", "date", "close"), spans=())
    return out.select("ticker", "date", "macd", "macd_signal", "macd_hist")


def bollinger_bands_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_bars(spark, root).select("ticker", "date", "close", *bollinger_columns())


def bollinger_width_job(spark: SparkSession, root: str) -> DataFrame:
    return bollinger_width(clean_bars(spark, root).select("ticker", "date", "close")).select(
        "ticker", "date", "bb_width")


def price_volatility_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_bars(spark, root).select("ticker", "date", price_volatility_column().alias("volatility"))


def volume_ratio_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_bars(spark, root).select("ticker", "date", "volume", *volume_columns())


def momentum_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_bars(spark, root).select("ticker", "date", *momentum_columns())


def log_return_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_bars(spark, root).select("ticker", "date", log_return_column().alias("log_return"))


def ma_ratio_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_bars(spark, root).select("ticker", "date", *ma_ratio_columns())


def return_volatility_job(spark: SparkSession, root: str) -> DataFrame:
    bars = clean_bars(spark, root).select("ticker", "date", "close", daily_return_column().alias("daily_return"))
    return bars.select("ticker", "date", *return_volatility_columns())


def atr_job(spark: SparkSession, root: str) -> DataFrame:
    return atr(clean_bars(spark, root)).select("ticker", "date", "true_range", "atr_14")


def technical_indicators_job(spark: SparkSession, root: str) -> DataFrame:
    return technical_indicators(clean_bars(spark, root))


def extended_indicators_job(spark: SparkSession, root: str) -> DataFrame:
    return extended_indicators(clean_bars(spark, root))


def research_indicators_job(spark: SparkSession, root: str) -> DataFrame:
    return research_indicators(clean_bars(spark, root))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_BARS = with_ctes(CLEAN_BARS_CTE)
_RUNNING = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def _ema_sql(column: str, span: int) -> str:
    """Exponential average (first value = first input) folded over a running list."""
    a = 2.0 / (span + 1)
    return (f"list_reduce(list({column}) {over(frame=_RUNNING)}, "
            f"lambda acc, x: {a!r} * x + (1 - {a!r}) * acc)")


def _sma_sql(n: int, column: str = "close") -> str:
    return f"avg({column}) {over(n)}"


def _rsi_sql(variant: str = "library") -> str:
    return f"""CASE WHEN count(chg_{variant}) {over(14)} = 14 THEN
      CASE WHEN avg(greatest(-chg_{variant}, 0)) {over(14)} = 0
           THEN CASE WHEN avg(greatest(chg_{variant}, 0)) {over(14)} > 0 THEN 100.0 END
           ELSE 100 - 100 / (1 + avg(greatest(chg_{variant}, 0)) {over(14)} / avg(greatest(-chg_{variant}, 0)) {over(14)})
      END END"""


_CHANGES_CTE = f"""changes AS (
  SELECT *, coalesce(close - lag(close) {over()}, 0) AS chg_library, close - lag(close) {over()} AS chg_notebook
  FROM clean_bars
)"""

SMA_SQL = _BARS + f"""
SELECT ticker, date, close, {_sma_sql(5)} AS sma_5, {_sma_sql(10)} AS sma_10, {_sma_sql(20)} AS sma_20,
       {_sma_sql(50)} AS sma_50
FROM clean_bars"""

EMA_SQL = _BARS + f"""
SELECT ticker, date, close, {_ema_sql('close', 12)} AS ema_12, {_ema_sql('close', 26)} AS ema_26
FROM clean_bars"""

RSI_SQL = with_ctes(CLEAN_BARS_CTE, _CHANGES_CTE) + f"""
SELECT ticker, date, close, {_rsi_sql()} AS rsi FROM changes"""

_MACD_CTES = [
    f"""emas AS (SELECT *, {_ema_sql('close', 12)} AS ema_12, {_ema_sql('close', 26)} AS ema_26 FROM clean_bars)""",
    f"""lines AS (SELECT *, ema_12 - ema_26 AS macd FROM emas)""",
    f"""signals AS (SELECT *, {_ema_sql('macd', 9)} AS macd_signal FROM lines)""",
]

MACD_SQL = with_ctes(CLEAN_BARS_CTE, *_MACD_CTES) + """
SELECT ticker, date, macd, macd_signal, macd - macd_signal AS macd_hist FROM signals"""

BOLLINGER_BANDS_SQL = _BARS + f"""
SELECT ticker, date, close, avg(close) {over(20)} AS bb_middle,
       avg(close) {over(20)} + 2 * stddev_samp(close) {over(20)} AS bb_upper,
       avg(close) {over(20)} - 2 * stddev_samp(close) {over(20)} AS bb_lower
FROM clean_bars"""

_STRICT_BANDS = (f"{strict(f'avg(close) {over(20)}', 'close', 20)} AS bb_middle, "
                 f"{strict(f'avg(close) {over(20)} + 2 * stddev_samp(close) {over(20)}', 'close', 20)} AS bb_upper, "
                 f"{strict(f'avg(close) {over(20)} - 2 * stddev_samp(close) {over(20)}', 'close', 20)} AS bb_lower")

BOLLINGER_WIDTH_SQL = with_ctes(CLEAN_BARS_CTE, f"bands AS (SELECT ticker, date, {_STRICT_BANDS} FROM clean_bars)") + f"""
SELECT ticker, date, {div('bb_upper - bb_lower', 'bb_middle')} AS bb_width FROM bands"""

PRICE_VOLATILITY_SQL = _BARS + f"""
SELECT ticker, date, {strict(f'stddev_samp(close) {over(20)}', 'close', 20)} AS volatility FROM clean_bars"""

VOLUME_RATIO_SQL = with_ctes(CLEAN_BARS_CTE, f"""v AS (SELECT ticker, date, volume,
  {strict(f'avg(volume) {over(20)}', 'volume', 20)} AS volume_sma FROM clean_bars)""") + f"""
SELECT ticker, date, volume, volume_sma, {div('volume', 'volume_sma')} AS volume_ratio FROM v"""

MOMENTUM_SQL = _BARS + f"""
SELECT ticker, date, {growth('close', f'lag(close, 1) {over()}')} AS daily_return,
       {growth('close', f'lag(close, 5) {over()}')} AS momentum_5,
       {growth('close', f'lag(close, 10) {over()}')} AS momentum_10,
       {growth('close', f'lag(close, 20) {over()}')} AS momentum_20
FROM clean_bars"""

LOG_RETURN_SQL = with_ctes(CLEAN_BARS_CTE, f"""r AS (SELECT ticker, date,
  {div('close', f'lag(close) {over()}')} AS ratio FROM clean_bars)""") + """
SELECT ticker, date, CASE WHEN ratio > 0 THEN ln(ratio) END AS log_return FROM r"""

_MA_PERIODS = (5, 10, 20, 50, 200)

MA_RATIO_SQL = with_ctes(CLEAN_BARS_CTE, "m AS (SELECT ticker, date, close, " + ", ".join(
    f"{strict(f'avg(close) {over(n)}', 'close', n)} AS ma_{n}" for n in _MA_PERIODS) + " FROM clean_bars)") + (
    "SELECT ticker, date, " + ", ".join(f"ma_{n}" for n in _MA_PERIODS) + ", " + ", ".join(
        f"{div('close', f'ma_{n}')} AS close_ma_{n}_ratio" for n in _MA_PERIODS) + " FROM m")

_DAILY_RETURN_CTE = f"""dr AS (SELECT *, {growth('close', f'lag(close) {over()}')} AS daily_return FROM clean_bars)"""

RETURN_VOLATILITY_SQL = with_ctes(CLEAN_BARS_CTE, _DAILY_RETURN_CTE) + "SELECT ticker, date, " + ", ".join(
    f"{strict(f'stddev_samp(daily_return) {over(n)}', 'daily_return', n)} AS volatility_{n}" for n in (10, 20, 30)
) + " FROM dr"

_TRUE_RANGE = (f"greatest(high - low, abs(high - lag(close) {over()}), abs(low - lag(close) {over()}))")

ATR_SQL = with_ctes(CLEAN_BARS_CTE, f"tr AS (SELECT ticker, date, {_TRUE_RANGE} AS true_range FROM clean_bars)") + f"""
SELECT ticker, date, true_range, {strict(f'avg(true_range) {over(14)}', 'true_range', 14)} AS atr_14 FROM tr"""

TECHNICAL_INDICATORS_SQL = with_ctes(CLEAN_BARS_CTE, _CHANGES_CTE, f"""std AS (
  SELECT *, {_sma_sql(5)} AS sma_5, {_sma_sql(10)} AS sma_10, {_sma_sql(20)} AS sma_20, {_sma_sql(50)} AS sma_50,
         {_ema_sql('close', 12)} AS ema_12, {_ema_sql('close', 26)} AS ema_26, {_rsi_sql()} AS rsi,
         avg(close) {over(20)} AS bb_middle,
         avg(close) {over(20)} + 2 * stddev_samp(close) {over(20)} AS bb_upper,
         avg(close) {over(20)} - 2 * stddev_samp(close) {over(20)} AS bb_lower
  FROM changes)""", f"""sig AS (SELECT *, ema_12 - ema_26 AS macd FROM std)""",
    f"""sig2 AS (SELECT *, {_ema_sql('macd', 9)} AS macd_signal FROM sig)""") + """
SELECT ticker, date, open, high, low, close, volume, sma_5, sma_10, sma_20, sma_50, ema_12, ema_26, rsi, macd,
       macd_signal, macd - macd_signal AS macd_hist, bb_middle, bb_upper, bb_lower
FROM sig2"""

_LAG_SQL = ", ".join(f"lag({c}, {k}) {over()} AS {n}_lag_{k}" for k in REFRESH_LAGS
                     for c, n in (("close", "close"), ("volume", "volume"), ("daily_return", "return")))

EXTENDED_INDICATORS_SQL = with_ctes(CLEAN_BARS_CTE, _CHANGES_CTE, f"""ext AS (
  SELECT *, {strict(_sma_sql(5), 'close', 5)} AS sma_5, {strict(_sma_sql(10), 'close', 10)} AS sma_10,
         {strict(_sma_sql(20), 'close', 20)} AS sma_20,
         {_ema_sql('close', 12)} AS ema_12, {_ema_sql('close', 26)} AS ema_26, {_rsi_sql()} AS rsi,
         {_STRICT_BANDS},
         {strict(f'stddev_samp(close) {over(20)}', 'close', 20)} AS volatility,
         {strict(f'avg(volume) {over(20)}', 'volume', 20)} AS volume_sma,
         {growth('close', f'lag(close, 5) {over()}')} AS momentum_5,
         {growth('close', f'lag(close, 10) {over()}')} AS momentum_10,
         {growth('close', f'lag(close, 20) {over()}')} AS momentum_20,
         {growth('close', f'lag(close, 1) {over()}')} AS daily_return
  FROM changes)""", """ext2 AS (SELECT *, ema_12 - ema_26 AS macd FROM ext)""",
    f"""ext3 AS (SELECT *, {_ema_sql('macd', 9)} AS macd_signal, {_LAG_SQL} FROM ext2)""") + f"""
SELECT ticker, date, open, high, low, close, volume, sma_5, sma_10, sma_20, ema_12, ema_26, macd, macd_signal, rsi,
       bb_middle, bb_upper, bb_lower, {div('bb_upper - bb_lower', 'bb_middle')} AS bb_width, volatility, volume_sma,
       {div('volume', 'volume_sma')} AS volume_ratio, momentum_5, momentum_10, momentum_20, daily_return,
       """ + ", ".join(f"{n}_lag_{k}" for k in REFRESH_LAGS for n in ("close", "volume", "return")) + """
FROM ext3"""

RESEARCH_INDICATORS_SQL = with_ctes(
    CLEAN_BARS_CTE, _CHANGES_CTE,
    f"""r1 AS (SELECT *, {growth('close', f'lag(close) {over()}')} AS ret_1d,
        CASE WHEN {div('close', f'lag(close) {over()}')} > 0 THEN ln({div('close', f'lag(close) {over()}')}) END
          AS log_ret_1d, {_TRUE_RANGE} AS true_range,
        """ + ", ".join(f"{strict(f'avg(close) {over(n)}', 'close', n)} AS ma_{n}" for n in _MA_PERIODS) + f""",
        {strict(f'avg(close) {over(20)}', 'close', 20)} AS bb_mid_20,
        {strict(f'stddev_samp(close) {over(20)}', 'close', 20)} AS bb_std_20,
        {_rsi_sql('notebook')} AS rsi_14,
        {_ema_sql('close', 12)} AS ema_12, {_ema_sql('close', 26)} AS ema_26
      FROM changes)""",
    "r2 AS (SELECT *, " + ", ".join(
        f"{strict(f'stddev_samp(ret_1d) {over(n)}', 'ret_1d', n)} AS vol_{n}d" for n in (10, 20, 30)) +
    f", {strict(f'avg(true_range) {over(14)}', 'true_range', 14)} AS atr_14, ema_12 - ema_26 AS macd FROM r1)",
    f"r3 AS (SELECT *, {_ema_sql('macd', 9)} AS macd_signal FROM r2)",
    "r4 AS (SELECT ticker, date, open, high, low, close, volume, ret_1d, log_ret_1d, " + ", ".join(
        f"ma_{n}, {div('close', f'ma_{n}')} AS close_ma_{n}_ratio" for n in _MA_PERIODS) +
    f""", vol_10d, vol_20d, vol_30d, atr_14, bb_mid_20, bb_std_20, bb_mid_20 + 2 * bb_std_20 AS bb_upper_20,
        bb_mid_20 - 2 * bb_std_20 AS bb_lower_20,
        {div('(bb_mid_20 + 2 * bb_std_20) - (bb_mid_20 - 2 * bb_std_20)', 'bb_mid_20')} AS bb_width_20,
        rsi_14, macd, macd_signal, macd - macd_signal AS macd_hist FROM r3)""") + """
SELECT * FROM r4 WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in KEYS + BAR_FIELDS + RESEARCH_COLUMNS)
