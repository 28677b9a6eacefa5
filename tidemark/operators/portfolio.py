"""A daily rebalanced portfolio per forecasting model, with trading costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.windows import by_key, growth, running

TRADING_DAYS = 252


def next_bar_returns(bars: DataFrame) -> DataFrame:
    """The return from each bar's close to that of the ticker's next bar."""
    return bars.select("ticker", "date", growth(F.lead("close").over(by_key()), F.col("close")).alias("next_return"))


def daily_portfolio(held: DataFrame, cost: float = 0.001) -> DataFrame:
    """Return, turnover and running value of each model's portfolio per date.

    ``held`` has one row per ``(model, date, ticker)`` with ``pred`` and
    ``next_return``.  The rows with ``pred = 1`` share the money equally.
    Turnover compares a weight with that on the model's previous date: each
    weight is therefore counted on its own date and taken away on the next,
    which also covers tickers that leave.  The only windows run over a model's
    dates.
    """
    bought = F.col("pred") == 1
    dates = held.groupBy("model", "date").agg(F.count_if(bought).alias("k"), F.avg(F.when(bought, F.col("next_return"))).alias("gain"))
    dates = dates.withColumn("next_date", F.lead("date").over(by_key("model")))
    weights = held.where(bought).join(dates.where("k > 0"), ["model", "date"]).select("model", "date", "next_date", "ticker", (1 / F.col("k")).alias("weight"))
    gone = weights.where("next_date IS NOT NULL").select("model", F.col("next_date").alias("date"), "ticker", (-F.col("weight")).alias("weight"))
    changes = weights.drop("next_date").unionByName(gone).groupBy("model", "date", "ticker").agg(F.abs(F.sum("weight")).alias("change"))
    turnover = changes.groupBy("model", "date").agg(F.sum("change").alias("turnover"))
    days = dates.join(turnover, ["model", "date"], "left").select(
        "model", "date", F.coalesce("turnover", F.lit(0.0)).alias("turnover"),
        (F.coalesce("gain", F.lit(0.0)) - cost * F.coalesce("turnover", F.lit(0.0))).alias("day_return"))
    return days.withColumn("value", F.product(1 + F.col("day_return")).over(running("model")))


def portfolio_summary(days: DataFrame) -> DataFrame:
    """Return and risk of each model's portfolio; the peak before a fall is at least the starting value of 1."""
    peak = F.greatest(F.lit(1.0), F.max("value").over(running("model")))
    last = F.max_by("value", "date")
    volatility = F.stddev_samp("day_return") * F.sqrt(F.lit(float(TRADING_DAYS)))
    return days.withColumn("fall", 1 - F.col("value") / peak).groupBy("model").agg(
        F.count("*").alias("n_days"), (last - 1).alias("total_return"), volatility.alias("volatility"),
        F.when(volatility > 0, TRADING_DAYS * F.avg("day_return") / volatility).alias("sharpe"),
        F.max("fall").alias("max_drawdown"), F.avg("turnover").alias("mean_turnover"))
