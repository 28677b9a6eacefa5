"""Per-ticker and per-column summaries of the bar panel."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.labels import HORIZONS
from tidemark.operators.positions import exact_quantiles
from tidemark.operators.windows import by_key, growth

BAR_MEASURES = ("open", "high", "low", "close", "volume")


def dataset_profile(bars: DataFrame, articles: DataFrame) -> DataFrame:
    """Coverage per ticker found in bars or articles.

    Bar statistics are NULL (counts 0) for a ticker with articles only, and
    article statistics likewise for a ticker with bars only.
    """
    b = bars.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bar_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.min("close").alias("min_close"), F.max("close").alias("max_close"))
    a = articles.groupBy("ticker").agg(F.count(F.lit(1)).alias("articles"),
                                       F.avg("sentiment_score").alias("mean_sentiment"))
    both = b.join(a, "ticker", "full")
    return both.select(
        "ticker", F.coalesce("bar_rows", F.lit(0).cast("long")).alias("bar_rows"), "first_date", "last_date",
        "min_close", "max_close", F.coalesce("articles", F.lit(0).cast("long")).alias("articles"),
        "mean_sentiment")


def describe_columns(bars: DataFrame, columns: Sequence[str] = BAR_MEASURES) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact interpolated quartiles per column.

    Columns are unpivoted to ``(column_name, value)``; moments are one
    partial aggregation, quartiles come from a distributed sort.
    """
    long = bars.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value")
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quarts = exact_quantiles(long, "column_name", "value", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    out = moments.join(quarts, "column_name", "left")
    return out.select("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def total_return(bars: DataFrame) -> DataFrame:
    """First and last close per ticker and the percent change between them."""
    per = bars.groupBy("ticker").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.min_by("close", "date").alias("first_close"), F.max_by("close", "date").alias("last_close"))
    pct = F.try_divide(F.col("last_close") - F.col("first_close"), F.col("first_close")) * F.lit(100.0)
    return per.select("ticker", "first_date", "last_date", "first_close", "last_close",
                      pct.alias("total_return_pct"))


def class_balance(bars: DataFrame, horizons: Mapping[str, int] = HORIZONS) -> DataFrame:
    """Up, down and flat forward moves per horizon, pooled over tickers."""
    w = by_key()
    fwd = bars.select(*[growth(F.lead("close", h).over(w), F.col("close")).alias(f"r_{name}")
                        for name, h in horizons.items()])
    long = fwd.unpivot([], [f"r_{n}" for n in horizons], "horizon", "r").withColumn(
        "horizon", F.regexp_replace("horizon", "^r_", ""))
    counts = long.groupBy("horizon").agg(
        F.count_if(F.col("r") > 0).alias("up"), F.count_if(F.col("r") < 0).alias("down"),
        F.count_if(F.col("r") == 0).alias("flat"))
    n = F.col("up") + F.col("down") + F.col("flat")
    return counts.select("horizon", "up", "down", "flat", n.alias("n"),
                         F.try_divide(F.col("up").cast("double"), n).alias("up_share"))


def latest_quote(bars: DataFrame) -> DataFrame:
    """Each ticker's latest bar with the previous close and the percent change."""
    with_prev = bars.select("ticker", "date", "close", "volume",
                            F.lag("close", 1).over(by_key()).alias("prev_close"))
    last = with_prev.groupBy("ticker").agg(F.max_by(F.struct("date", "close", "volume", "prev_close"), "date")
                                           .alias("q"))
    change = F.try_divide(F.col("q.close") - F.col("q.prev_close"), F.col("q.prev_close")) * F.lit(100.0)
    return last.select("ticker", F.col("q.date").alias("date"), F.col("q.close").alias("price"),
                       F.col("q.prev_close").alias("prev_close"), change.alias("change_pct"),
                       F.col("q.volume").alias("volume"))


def approx_return_quantiles(bars: DataFrame, probs: Sequence[float] = (0.05, 0.5, 0.95),
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of daily returns per ticker from a bounded-size sketch.

    ``percentile_approx`` keeps a mergeable summary per group whose rank error
    is at most ``n / accuracy``; the count is exact.
    """
    r = growth(F.col("close"), F.lag("close", 1).over(by_key()))
    rets = bars.select("ticker", r.alias("r")).where(F.col("r").isNotNull())
    q = F.percentile_approx("r", list(probs), accuracy)
    agg = rets.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"), q.alias("qs"))
    names = [f"q{int(round(p * 100)):02d}" for p in probs]
    return agg.select("ticker", "n", *[F.col("qs")[i].alias(nm) for i, nm in enumerate(names)])


def latest_rows(bars: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` latest bars per ticker with ``rank`` 1 for the latest.

    A rank filter over a window lets Spark apply a per-group limit before the
    shuffle, so only ``n`` rows per ticker and partition travel.
    """
    ranked = bars.withColumn("rank", F.row_number().over(by_key("ticker", F.col("date").desc())))
    return ranked.where(F.col("rank") <= n).select(
        "ticker", "date", "open", "high", "low", "close", "volume", F.col("rank").cast("int").alias("rank"))
