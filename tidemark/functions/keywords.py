"""Rule-based headline scoring: keyword sentiment, fund routing and labels.

A keyword counts once when it occurs anywhere in the lower-cased text as a
substring, so ``gain`` matches "again" and ``ai`` matches "said".  All work
is built-in array and string expressions evaluated row by row in the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.rounding import round_half_even_exact

# Positive and negative keyword lists of the headline sentiment rule.
POSITIVE_WORDS = [
    "surge", "soar", "jump", "gain", "rise", "grow", "boost", "record", "high", "strong", "beat",
    "exceed", "bullish", "optimistic", "recovery", "boom", "profit", "success", "breakthrough",
    "innovation", "demand", "expansion",
]
NEGATIVE_WORDS = [
    "crash", "fall", "drop", "decline", "plunge", "sink", "lose", "loss", "weak", "miss", "fail",
    "bearish", "pessimistic", "recession", "crisis", "bankruptcy", "layoff", "cut", "warning", "concern",
    "fear", "risk",
]

# Sector funds and the keywords that route a headline to each; the order is the tie-break order.
FUND_KEYWORDS = {
    "QQQ": ["tech", "technology", "software", "ai", "artificial intelligence", "chip", "semiconductor",
            "nvidia", "apple", "microsoft", "google", "amazon", "meta", "facebook", "cloud", "saas",
            "internet", "digital", "cyber", "data", "computing", "nasdaq", "innovation", "startup"],
    "XLF": ["bank", "banking", "finance", "financial", "interest rate", "fed", "federal reserve",
            "loan", "credit", "mortgage", "insurance", "investment", "wall street", "jpmorgan",
            "goldman", "wells fargo", "citibank", "treasury", "bond", "yield", "inflation"],
    "XLI": ["industrial", "manufacturing", "factory", "infrastructure", "construction", "aerospace",
            "defense", "military", "boeing", "caterpillar", "transportation", "logistics", "shipping",
            "railroad", "machinery", "equipment", "engineering", "automation", "supply chain"],
    "XLY": ["consumer", "retail", "shopping", "e-commerce", "amazon", "tesla", "auto", "car",
            "electric vehicle", "ev", "spending", "holiday", "travel", "hotel", "restaurant",
            "entertainment", "media", "streaming", "netflix", "disney", "nike", "luxury"],
}
DEFAULT_FUND = "QQQ"


def lowered_text(text: str | Column) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return F.lower(F.coalesce(c, F.lit("")))


def keyword_hits(lowered: Column, words: Sequence[str]) -> Column:
    """How many of ``words`` occur in ``lowered`` as substrings (each at most once)."""
    return F.size(F.filter(F.array(*[F.lit(w) for w in words]), lambda w: F.instr(lowered, w) > 0))


def with_keyword_scores(df: DataFrame, text: str = "text", positive: Sequence[str] = POSITIVE_WORDS,
                        negative: Sequence[str] = NEGATIVE_WORDS, digits: int = 3) -> DataFrame:
    """Append ``score``, ``positive``, ``negative``, ``neutral`` of the keyword rule, rounded to ``digits``.

    ``T = p + n + 1``; the larger side gets ``0.5 + (count / T) * 0.4`` and the
    smaller ``0.1 + (count / T) * 0.2``; a tie gives both 0.33.  ``score`` is
    positive minus negative before normalising; neutral is
    ``max(0.1, 1 - positive - negative)``; the three shares are then divided by
    their sum.  The steps are separate projections so that each intermediate
    value is computed once rather than copied into every later expression.
    """
    low = lowered_text(text)
    counts = df.withColumn("_p", keyword_hits(low, positive).cast("double")).withColumn(
        "_n", keyword_hits(low, negative).cast("double"))
    p, n = F.col("_p"), F.col("_n")
    t = p + n + F.lit(1.0)
    big_p, small_p = F.lit(0.5) + (p / t) * F.lit(0.4), F.lit(0.1) + (p / t) * F.lit(0.2)
    big_n, small_n = F.lit(0.5) + (n / t) * F.lit(0.4), F.lit(0.1) + (n / t) * F.lit(0.2)
    shares = counts.withColumn("_pos", F.when(p > n, big_p).when(n > p, small_p).otherwise(F.lit(0.33))) \
        .withColumn("_neg", F.when(p > n, small_n).when(n > p, big_n).otherwise(F.lit(0.33)))
    pos, neg = F.col("_pos"), F.col("_neg")
    shares = shares.withColumn("_score", F.when(p == n, F.lit(0.0)).otherwise(pos - neg)) \
        .withColumn("_neu", F.greatest(F.lit(0.1), F.lit(1.0) - pos - neg))
    total = F.col("_pos") + F.col("_neg") + F.col("_neu")
    normal = shares.withColumn("_sp", F.col("_pos") / total).withColumn("_sn", F.col("_neg") / total) \
        .withColumn("_su", F.col("_neu") / total)
    out = normal.withColumn("score", round_half_even_exact(F.col("_score"), digits)) \
        .withColumn("positive", round_half_even_exact(F.col("_sp"), digits)) \
        .withColumn("negative", round_half_even_exact(F.col("_sn"), digits)) \
        .withColumn("neutral", round_half_even_exact(F.col("_su"), digits))
    return out.drop("_p", "_n", "_pos", "_neg", "_score", "_neu", "_sp", "_sn", "_su")


def keyword_sentiment(headlines: DataFrame, text: str = "text", id_col: str = "headline_id") -> DataFrame:
    """One row per headline: ``score``, ``positive``, ``negative``, ``neutral``."""
    return with_keyword_scores(headlines.select(id_col, text), text).select(
        id_col, "score", "positive", "negative", "neutral")


def route_column(text: str | Column, funds: Mapping[str, Sequence[str]] = FUND_KEYWORDS,
                 default: str = DEFAULT_FUND) -> Column:
    """The fund whose keywords occur most; ties go to the earlier fund, no hit to ``default``."""
    low = lowered_text(text)
    names = list(funds)
    candidates = F.array(*[
        F.struct(keyword_hits(low, funds[f]).alias("hits"), F.lit(-i).alias("priority"), F.lit(f).alias("fund"))
        for i, f in enumerate(names)])
    best = F.array_max(candidates)
    return F.when(best["hits"] > 0, best["fund"]).otherwise(F.lit(default))


def route_to_ticker(headlines: DataFrame, text: str = "text", id_col: str = "headline_id") -> DataFrame:
    """One row per headline with the routed ``ticker`` and its keyword hit count per fund."""
    low = lowered_text(text)
    return headlines.select(
        id_col, route_column(text).alias("ticker"),
        *[keyword_hits(low, words).alias(f"hits_{fund.lower()}") for fund, words in FUND_KEYWORDS.items()])


def sentiment_label_column(score: str | Column, bound: float = 0.1) -> Column:
    """Positive above ``bound``, Negative below ``-bound``, Neutral otherwise (bounds included)."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s > bound, "Positive").when(s < -bound, "Negative").otherwise("Neutral")


def sentiment_label(scored: DataFrame, id_col: str = "headline_id") -> DataFrame:
    return scored.select(id_col, "score", sentiment_label_column("score").alias("label"))
